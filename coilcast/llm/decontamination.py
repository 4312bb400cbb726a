"""Detect benchmark contamination in documents using approximate substring matching.

An item with an edit budget of ``k`` is split into ``k + 1`` segments, so any match must contain at
least one segment exactly. An Aho-Corasick automaton finds all segments in a single pass over a
text, and Myers' bit-parallel algorithm (1999) computes the edit distance around each hit. The
search does not shuffle documents.
"""

from __future__ import annotations

import string
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice, pairwise
from typing import Any

import ahocorasick
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coilcast.folders import materialize
from coilcast.llm.corpus import apply_text_udf, read_table, row_key
from coilcast.sources.tables import empty_frame

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)

# Unicode character name prefixes for scripts that do not separate words with spaces.
_UNSPACED_SCRIPTS = (
    *(
        "CJK",
        "IDEOGRAPHIC",
        "HIRAGANA",
        "KATAKANA",
        "HALFWIDTH KATAKANA",
        "BOPOMOFO",
        "YI ",
    ),
    *(
        "THAI",
        "LAO",
        "KHMER",
        "MYANMAR",
        "TIBETAN",
        "TAI ",
        "NEW TAI",
        "JAVANESE",
        "BALINESE",
    ),
)

# A benchmark item's id and its normalized text.
BenchmarkItem = tuple[Any, str]


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds and the benchmark block size per task.

    Attributes:
        error_rate: Maximum character edit distance, as a fraction of the item's length.
        min_item_chars: Minimum item length for fuzzy matching. Shorter items often occur by chance,
            so they must match exactly, and on word boundaries in space-delimited scripts.
        block_chars: Total characters of benchmark items sent to tasks per scan of the documents.
    """

    error_rate: float = 0.08
    min_item_chars: int = 16
    block_chars: int = 1_000_000

    def __post_init__(self) -> None:
        if not 0 <= self.error_rate < 1 or self.min_item_chars < 1:
            raise ValueError(
                "error_rate must be from 0 to below 1, and min_item_chars positive"
            )


def normalize_text(text: str) -> str:
    """Case-fold and collapse each run of whitespace and ASCII punctuation into one space."""
    return " ".join(
        text.casefold().encode().translate(_PUNCTUATION_TO_SPACE).decode().split()
    )


def _is_spaced_word_char(char: str) -> bool:
    is_word_char = unicodedata.category(char)[0] in "LMN"
    return is_word_char and not unicodedata.name(char, "").startswith(_UNSPACED_SCRIPTS)


def _is_inside_word(text: str, pos: int) -> bool:
    """Check if ``pos`` is between two letters, marks or digits of space-delimited scripts."""
    return 0 < pos < len(text) and all(
        map(_is_spaced_word_char, text[pos - 1 : pos + 1])
    )


def build_position_masks(pattern: str) -> dict[str, int]:
    """Map each character to a bitmask of its positions in ``pattern``."""
    masks: dict[str, int] = {}
    for pos, char in enumerate(pattern):
        masks[char] = masks.get(char, 0) | 1 << pos
    return masks


def edit_distance_within(masks: dict[str, int], length: int, text: str) -> int:
    """Return the minimum edit distance between a pattern and any substring of ``text``.

    The pattern is given by its position masks and length. The current column of the distance
    matrix is stored as two bit vectors: its positive and negative vertical deltas.
    """
    full_mask = (1 << length) - 1
    high_bit = 1 << (length - 1)
    v_pos = full_mask
    v_neg = 0
    distance = length
    min_distance = length
    for char in text:
        eq = masks.get(char, 0) | v_neg
        diag_zero = (((eq & v_pos) + v_pos) ^ v_pos) | eq
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        if h_pos & high_bit:
            distance += 1
        elif h_neg & high_bit:
            distance -= 1
            min_distance = min(min_distance, distance)
        h_pos <<= 1
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos)) & full_mask
        v_neg = h_pos & diag_zero & full_mask
    return min_distance


class ItemMatcher:
    """Matches one block of benchmark items against normalized texts."""

    def __init__(
        self, items: list[BenchmarkItem], error_rate: float, min_item_chars: int = 1
    ):
        self._items = items
        self._min_item_chars = min_item_chars
        self._cuts: list[list[int]] = []
        self._masks: dict[str, dict[str, int]] = {}
        inverted_index: dict[str, dict[int, list[int]]] = {}
        for item_idx, (_, item) in enumerate(items):
            n_segments = (
                1 if len(item) < min_item_chars else int(error_rate * len(item)) + 1
            )
            offsets = [
                len(item) * seg_idx // n_segments for seg_idx in range(n_segments + 1)
            ]
            self._cuts.append(offsets)
            for seg_idx, (start, end) in enumerate(pairwise(offsets)):
                inverted_index.setdefault(item[start:end], {}).setdefault(
                    item_idx, []
                ).append(seg_idx)
        self._pieces = ahocorasick.Automaton()
        for segment, postings in inverted_index.items():
            self._pieces.add_word(segment, list(postings.items()))
        self._pieces.make_automaton()

    def find(self, text: str) -> list[tuple[Any, int]]:
        """Return the id and minimum edit distance of each item that matches within its edit budget.

        Once verifying an item's hits has cost more than scanning the text, a single full scan
        replaces its remaining hits. This bounds the work on repetitive texts and items.
        """
        min_distances: dict[int, int] = {}
        cost_by_item: dict[int, int] = {}
        resolved: set[int] = set()
        for hit_end, item_idx, seg_idx in self._hits(text, resolved):
            distance, chars_read = self._verify(text, hit_end, item_idx, seg_idx)
            cost_by_item[item_idx] = cost_by_item.get(item_idx, 0) + chars_read
            if distance == 0:
                resolved.add(item_idx)
            elif cost_by_item[item_idx] > len(text):
                max_edits = len(self._cuts[item_idx]) - 2
                distance = self._within(self._items[item_idx][1], text, max_edits)
                resolved.add(item_idx)
            if distance is not None:
                min_distances[item_idx] = min(
                    distance, min_distances.get(item_idx, distance)
                )
        return [
            (self._items[item_idx][0], distance)
            for item_idx, distance in min_distances.items()
        ]

    def _hits(self, text: str, resolved: set[int]) -> Iterator[tuple[int, int, int]]:
        """Yield the end offset, item index and segment index of each exact segment hit.

        Items in ``resolved`` are skipped, including those added during iteration.
        """
        for last_pos, postings in self._pieces.iter(text):
            for item_idx, seg_indices in postings:
                for seg_idx in seg_indices:
                    if item_idx in resolved:
                        break
                    yield last_pos + 1, item_idx, seg_idx

    def _verify(
        self, text: str, hit_end: int, item_idx: int, seg_idx: int
    ) -> tuple[int | None, int]:
        """Return the edit distance around a hit (None if no match) and the characters scanned.

        Verification expands to 2, 4, 8, ... segments, so false positives are rejected early. No
        match is missed: if ``n`` segments match with fewer than ``n`` errors, the same property
        holds for one of their halves (Navarro and Baeza-Yates 1999).
        """
        item = self._items[item_idx][1]
        offsets = self._cuts[item_idx]
        n_segments = len(offsets) - 1
        origin = hit_end - offsets[seg_idx + 1]
        if len(item) < self._min_item_chars:
            inside_word = _is_inside_word(text, origin) or _is_inside_word(
                text, hit_end
            )
            return (None if inside_word else 0), 0
        width, distance, chars_read = 1, 0, 0
        while width < n_segments and distance is not None:
            width *= 2
            start = seg_idx - seg_idx % width
            end = min(start + width, n_segments)
            max_edits = end - start - 1
            window = text[
                max(0, origin + offsets[start] - max_edits) : origin
                + offsets[end]
                + max_edits
            ]
            distance = self._within(
                item[offsets[start] : offsets[end]], window, max_edits
            )
            chars_read += len(window)
        return distance, chars_read

    def _within(self, part: str, text: str, max_edits: int) -> int | None:
        """Return the substring edit distance of ``part`` in ``text``; None if over ``max_edits``."""
        if len(text) < len(part) - max_edits:
            return None
        if part not in self._masks:
            self._masks[part] = build_position_masks(part)
        distance = edit_distance_within(self._masks[part], len(part), text)
        return distance if distance <= max_edits else None


def _iter_benchmark_blocks(
    benchmark: DataFrame, config: MatchConfig
) -> Iterator[list[BenchmarkItem]]:
    """Yield size-bounded blocks of normalized items, fetching one partition at a time."""
    block, n_chars = [], 0
    for item_id, text in benchmark.select("item_id", "text").toLocalIterator():
        item = normalize_text(text or "")
        if not item:
            continue
        if block and n_chars + len(item) > config.block_chars:
            yield block
            block, n_chars = [], 0
        block.append((item_id, item))
        n_chars += len(item)
    if block:
        yield block


def _matches_type(benchmark: DataFrame) -> str:
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    return f"ARRAY<STRUCT<item_id: {id_type}, distance: INT>>"


def _iter_match_columns(benchmark: DataFrame, config: MatchConfig) -> Iterator[Column]:
    """Yield one array column per benchmark block, listing the block's items found in ``text``."""

    def build_match_column(block: list[BenchmarkItem]) -> Column:
        def make_match_fn():
            matcher = ItemMatcher(block, config.error_rate, config.min_item_chars)
            return lambda text: matcher.find(normalize_text(text))

        return apply_text_udf(F.col("text"), make_match_fn, _matches_type(benchmark))

    return map(build_match_column, _iter_benchmark_blocks(benchmark, config))


def _collect_matches(
    docs: DataFrame, benchmark: DataFrame, match_cols: Iterator[Column]
) -> DataFrame:
    """Materialize and union each block's matches in turn, so a task holds at most one block."""

    def explode_matches(col: Column) -> DataFrame:
        return docs.select(row_key(docs).alias("row_key"), F.inline(col))

    empty_df = empty_frame(
        docs.sparkSession,
        explode_matches(F.lit(None).cast(_matches_type(benchmark))).schema,
    )
    return reduce(
        lambda acc, col: acc.union(materialize(explode_matches(col))),
        match_cols,
        empty_df,
    )


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``row_key``, ``item_id`` and ``distance`` for each benchmark item in each document.

    Both sides are normalized with ``normalize_text``. An item matches if a substring of the
    document is within its edit budget, and ``distance`` is the minimum over all substrings. Short
    items follow the stricter rules in ``MatchConfig``. Items containing only ASCII punctuation are
    treated as empty.

    Null or empty items and documents never match. Long documents are not truncated. Duplicate
    documents and items produce duplicate rows, and null ids are preserved. Items with tied
    distances are all returned. Other columns are ignored, so their names cannot collide. The result
    is empty if either input is empty.
    """
    return _collect_matches(docs, benchmark, _iter_match_columns(benchmark, config))


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per input row, summarizing its matches from ``find_benchmark_matches``.

    The columns are ``doc_id``, ``contaminated``, ``n_items`` and ``items``. ``items`` is an array
    of distinct matches sorted by id and then distance, and is empty for a clean document.
    """
    items = F.sort_array(F.collect_set(F.struct("item_id", "distance"))).alias("items")
    matches = materialize(
        find_benchmark_matches(docs, benchmark, config).groupBy("row_key").agg(items)
    )
    keys = docs.select("doc_id", row_key(docs).alias("row_key"))
    items_or_empty = F.coalesce("items", F.array())
    return keys.join(matches.hint("shuffle_hash"), "row_key", "left").select(
        "doc_id",
        (F.size(items_or_empty) > 0).alias("contaminated"),
        F.size(items_or_empty).cast("long").alias("n_items"),
        items_or_empty.alias("items"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows of ``docs`` for which ``find_benchmark_matches`` finds a match.

    The first block is applied as a filter, so a single-block benchmark needs no join.
    """
    match_cols = _iter_match_columns(benchmark, config)
    clean_docs = docs
    for match_col in islice(match_cols, 1):
        clean_docs = docs.filter(F.size(match_col) == 0)
    other_matches = _collect_matches(docs, benchmark, match_cols)
    return clean_docs.join(
        other_matches, row_key(docs) == other_matches["row_key"], "left_anti"
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items found in each document."""
    docs = read_table(spark, data_dir, "documents")
    return flag_contaminated(docs, read_table(spark, data_dir, "benchmark"))
