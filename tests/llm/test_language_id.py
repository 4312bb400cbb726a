from __future__ import annotations

import random
import string
from collections import Counter
from zlib import crc32

import pytest

from coilcast.llm import language_id
from coilcast.llm.corpus import read_table
from coilcast.llm.language_id import LanguageFilter


def reference_ngrams(text: str) -> Counter:
    words = "".join(char if char.isalpha() else " " for char in text.lower()).split()
    padded = [f" {word} " for word in words]
    ngrams = [
        w[i : i + n] for w in padded for n in (1, 2, 3) for i in range(len(w) - n + 1)
    ]
    return Counter(ngram for ngram in ngrams if ngram != " ")


def sort_by_frequency(counts: Counter) -> list[str]:
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))


def reference_score(text: str, profile: list[str]) -> float:
    counts = reference_ngrams(text)
    max_distance = language_id.LANGUAGE_PROFILE
    rank_distances = [
        (
            abs(profile.index(ngram) - sum(n > counts[ngram] for n in counts.values()))
            if ngram in profile[:max_distance]
            else max_distance
        )
        for ngram in sort_by_frequency(counts)[: language_id.TEXT_PROFILE]
    ]
    return 1 - sum(rank_distances) / (len(rank_distances) * max_distance)


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and crc32(str(doc_id).encode()) % 4 == 2


def test_classifies_hundreds_of_labels_and_breaks_ties_alphabetically(spark):
    rows = [(n, f"{chr(0x4E00 + n)}ka", f"label {n}") for n in range(300)]
    tied_rows = [(300, "жира", "zeta"), (301, "жира", "alpha")]
    docs = spark.createDataFrame(
        rows + tied_rows, "doc_id BIGINT, text STRING, lang STRING"
    )
    language_filter = LanguageFilter.fit(docs)
    predictions = language_id.identify_languages(docs, language_filter.profiles).select(
        "doc_id", "lang_pred"
    )
    assert dict(predictions.collect()) == {n: lang for n, _, lang in rows} | {
        300: "alpha",
        301: "alpha",
    }
    assert language_filter.keep(docs).count() == 302
