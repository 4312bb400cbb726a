from __future__ import annotations

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from coilcast.llm import decontamination
from coilcast.llm.corpus import read_table
from coilcast.llm.decontamination import ItemMatcher


def reference_edit_distance(pattern: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def holds(text: str, item: str) -> bool:
    return item in text if len(item) > 15 else bool(item) and f" {item} " in f" {text} "


@given(st.text("abé", min_size=1, max_size=90), st.text("abé", max_size=90))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    masks = decontamination.build_position_masks(pattern)
    actual = decontamination.edit_distance_within(masks, len(pattern), text)
    assert actual == reference_edit_distance(pattern, text)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.text("ab", min_size=1, max_size=30), min_size=1, max_size=4),
    st.text("ab", min_size=20, max_size=80),
    st.sampled_from([0, 0.1, 0.2, 0.35]),
)
def test_substring_prefilter_has_no_false_negatives(items, text, error_rate):
    distances = [
        (n, reference_edit_distance(item, text)) for n, item in enumerate(items)
    ]
    expected = [(n, d) for n, d in distances if d <= int(error_rate * len(items[n]))]
    assert (
        sorted(ItemMatcher(list(enumerate(items)), error_rate).find(text)) == expected
    )


def test_matching_cost_is_linear_on_repetitive_text(monkeypatch):
    """The item's prefilter substrings occur throughout the text, but the full item never does."""
    item = "ka ri " * 20 + "lu " + "ka ri " * 20
    text = "ka ri " * 200
    original_edit_distance = decontamination.edit_distance_within
    scanned_lengths = []

    def edit_distance_spy(masks, pattern_length, window):
        scanned_lengths.append(len(window))
        return original_edit_distance(masks, pattern_length, window)

    monkeypatch.setattr(decontamination, "edit_distance_within", edit_distance_spy)
    assert ItemMatcher([(0, item)], 0.08).find(text) == [
        (0, reference_edit_distance(item, text))
    ]
    assert sum(scanned_lengths) <= 3 * (len(text) + len(item))
