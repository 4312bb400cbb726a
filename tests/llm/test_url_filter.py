"""Tests for the URL filter. All URLs are synthetic."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from coilcast.llm import url_filter

BENIGN_WORDS = ["library", "garden", "school", "news", "recipes", "essex", "museum"]
SPAM_WORDS = ["casino", "pills", "bonus", "poker", "cheap", "sex"]
NEUTRAL_WORDS = ["best", "my", "online", "the"]


def reference_block_probability(words: list[str], examples: Counter) -> float:
    """Compute the naive Bayes probability from (words, label) counts, with additive smoothing."""
    counts_by_label = {True: Counter(), False: Counter()}
    for (tokens, blocked), count in examples.items():
        counts_by_label[blocked].update(
            {word: tokens.count(word) * count for word in tokens}
        )
    vocab = counts_by_label[True] + counts_by_label[False]
    joint = {}
    for blocked, counts in counts_by_label.items():
        prior = 1 + sum(
            count for (_, label), count in examples.items() if label == blocked
        )
        probs = (
            counts[word] / counts.total() + 1 / vocab.total()
            for word in words
            if word in vocab
        )
        joint[blocked] = prior * math.prod(probs)
    return joint[True] / sum(joint.values())


def test_labels_use_rules_and_content_not_hostname(spark):
    cases = {
        ("http://casino.test/", "<a href='casino'>garden news</a>"): False,
        ("http://garden.test/", "<p>Play <b>Poker</b>"): True,
        ("http://garden.test/en/", "<p>essex"): True,
        ("http://good.test/", "<p>poker"): False,
        ("http://casino.test/a", None): None,
    }
    pages = spark.createDataFrame(list(cases), "url STRING, html STRING")
    labelled = url_filter.label_pages(
        pages, {"good.test/": "allow", "test/en/": "block"}
    )
    assert [row.blocked for row in labelled.collect()] == list(cases.values())


def test_model_trained_on_content_labels_has_higher_recall_than_word_list(spark):
    rng, rows = random.Random(0), []
    for n in range(600):
        is_spam = rng.random() < 0.25
        topic = (
            ["casino", "poker", "bonus", "lucky", "spins", "vegas"]
            if is_spam
            else BENIGN_WORDS
        )
        words = [rng.choice(NEUTRAL_WORDS), *rng.sample(topic, 2)]
        html = f"<h1>{' '.join(words)}</h1>{'win the jackpot' if is_spam else 'opening hours'}"
        rows.append((f"http://{rng.choice(['', '-']).join(words)}.test/{n}", html))
    pages = spark.createDataFrame(rows, "url STRING, html STRING")
    labelled = url_filter.label_pages(pages, {})
    lexicon = url_filter.fit_page_lexicon(pages)
    model, baseline = sorted(
        url_filter.evaluate_on_holdout(labelled, lexicon).collect()
    )
    assert (model.method, baseline.method) == (
        "model",
        "word list",
    ) and model.n_pages > 100
    assert (
        min(model.precision, model.recall, baseline.precision) >= 0.95
        and baseline.recall < 0.5
    )
