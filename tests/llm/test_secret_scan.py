"""Tests for secret scanning. All keys and passwords in this module are fake."""

from __future__ import annotations

import base64
import math
import random
import re
import string
from collections import Counter
from itertools import pairwise

import pytest

from coilcast.llm import secret_scan
from coilcast.llm.corpus import read_table

RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 16),
}


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    return secret_scan.fit_randomness_model(
        secret_scan.generate_training_examples(docs)
    )


def test_model_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng = random.Random(0)
    keys = [
        base64.b64encode(rng.randbytes(rng.choice((18, 24, 30)))).decode()
        for _ in range(500)
    ]
    names = [
        name
        for x in (spark, spark.range(0), pytest)
        for name in dir(x)
        if len(name) >= 16
    ]
    assert sum(model.score(key) >= 10 for key in keys) >= 0.97 * len(keys)
    assert len(names) > 25 and sum(
        model.score(name) >= 10 for name in names
    ) <= 0.05 * len(names)


def reference_log_likelihood(value: str, examples: list[str]) -> float:
    char_classes = [
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits,
        "+/_-",
    ]
    class_of = {char: members for members in char_classes for char in members}

    def get_bigrams(text: str) -> list[tuple[str, str]]:
        return [
            pair
            for token in re.findall(r"[\w+/-]+", text, re.A)
            for pair in pairwise(token)
        ]

    counts = Counter(pair for example in examples for pair in get_bigrams(example))
    total = 0.0
    for a, b in get_bigrams(value):
        n_from_class = sum(n for (x, _), n in counts.items() if x in class_of[a])
        n_to_class = sum(
            n for (x, y), n in counts.items() if x in class_of[a] and y in class_of[b]
        )
        class_prob = (
            (n_to_class + len(class_of[b]) / 66) / (n_from_class + 1) / len(class_of[b])
        )
        char_prob = (counts[a, b] + 66 * class_prob) / (
            sum(counts[a, y] for y in class_of) + 66
        )
        total += math.log(0.3 * class_prob + 0.7 * char_prob)
    return total


def test_score_matches_reference_markov_log_likelihood_ratio(spark):
    keys = ["q7ZxK2vB9mTf", "0f3a9c+/Q", "ZZ9-q7"]
    names = ["getUser", "user_name.id", "naïve-user"]
    rows = [(value, value in keys) for value in keys + names]
    examples = spark.createDataFrame(rows, "value STRING, is_random BOOLEAN")
    model = secret_scan.fit_randomness_model(examples)
    for value in ("q7Zx9", "username", "a", "get.é-User_9f"):
        log_ratio = reference_log_likelihood(value, keys) - reference_log_likelihood(
            value, names
        )
        assert model.score(value) == pytest.approx(log_ratio)


def test_no_false_positives_on_ordinary_prose(spark, sample_dir, model):
    docs = read_table(spark, sample_dir, "documents").filter("NOT text RLIKE '[0-9]'")
    assert secret_scan.find_secrets(docs, model).filter("size(spans) > 0").count() == 0


def test_fit_ignores_examples_with_nulls(spark):
    examples = spark.createDataFrame(
        [(None, True), ("ab", None)], "value STRING, is_random BOOLEAN"
    )
    assert secret_scan.fit_randomness_model(examples).score("abab") == 0
