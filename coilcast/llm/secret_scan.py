"""Detect secrets in text, using regex rules for known formats and a randomness score for the rest.

Two character-level Markov models are trained on labelled strings, one on random strings and one on
ordinary identifiers. A long token is reported if it is much more likely under the random model.
"""

from __future__ import annotations

import random
import re
import string
from bisect import bisect_left
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coilcast.llm.corpus import (
    sample_distinct,
    coalesce_empty,
    apply_text_udf,
    read_table,
)
from coilcast.llm.spans import SPANS_TYPE, summarize_spans

# Known secret formats: kind -> (pattern, minimum length of the captured value).
SECRET_RULES = {
    "assign": (
        re.compile(
            r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        12,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 18),
    "hex": (re.compile(r"([0-9a-f][0-9a-f]{15,})"), 16),
}

# Characters allowed in a token, grouped by character class.
_CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-")
_ALPHABET = "".join(_CHAR_CLASSES)
_TOKEN_CHAR_PATTERN = f"[{re.escape(_ALPHABET)}]"
_CHAR_TO_STATE = bytes.maketrans(_ALPHABET.encode(), bytes(range(len(_ALPHABET))))

# Alphabets of common key encodings: hex, base36, base62 and base64.
_KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.digits + string.ascii_lowercase,
    string.digits + string.ascii_uppercase,
    string.digits + string.ascii_letters,
    string.digits + string.ascii_letters + "+/",
    string.digits + string.ascii_letters + "-_",
)

# Words common in code identifiers, regardless of the language of the surrounding text.
_CODE_WORDS = """
    add array async buffer build cache callback check class client config copy count create data
    default delete error event exception field file flag format frame from function get global group
    handler index init input item job json key list load local lock map max message method mock
    module name new node object option output parse path project query queue read request row schema
    set size stack string sync table temp to type update user value view warning window with write
""".split()

# Interpolation weight of the class-level backoff model in each transition probability.
_CLASS_BACKOFF_WEIGHT = 0.3
_EXAMPLES_PER_TEXT = 16


def _transition_log_probs(counts: np.ndarray) -> np.ndarray:
    """Estimate log P(next | previous) from bigram counts, backing off to character classes."""
    membership = np.array(
        [[char in chars for chars in _CHAR_CLASSES] for char in _ALPHABET], float
    )
    class_probs = membership.T @ counts @ membership + membership.mean(axis=0)
    class_probs /= class_probs.sum(axis=1, keepdims=True)
    backoff_probs = membership @ (class_probs / membership.sum(axis=0)) @ membership.T
    char_probs = (counts + len(_ALPHABET) * backoff_probs) / (
        counts.sum(axis=1)[:, None] + len(_ALPHABET)
    )
    return np.log(
        _CLASS_BACKOFF_WEIGHT * backoff_probs + (1 - _CLASS_BACKOFF_WEIGHT) * char_probs
    )


@dataclass(frozen=True)
class RandomnessModel:
    """Per-bigram log-ratios of P(next | previous) in random versus ordinary strings."""

    log_ratios: np.ndarray

    def score(self, value: str) -> float:
        """Return the log-likelihood ratio, in nats, of ``value`` being random versus ordinary."""
        total = 0.0
        for token in re.findall(f"{_TOKEN_CHAR_PATTERN}+", value):
            states = np.frombuffer(token.encode().translate(_CHAR_TO_STATE), np.uint8)
            total += float(self.log_ratios[states[:-1], states[1:]].sum())
        return total


def fit_randomness_model(examples: DataFrame) -> RandomnessModel:
    """Fit the model on the ``value`` and ``is_random`` columns of ``examples``.

    Only the 2 x 66 x 66 bigram counts are collected to the driver. Rows with a null in either
    column are ignored. With no examples, every token scores 0.
    """
    bigrams = F.regexp_extract_all(
        "value", F.lit(f"(?=({_TOKEN_CHAR_PATTERN}{{2}}))"), 1
    )
    labelled = examples.select("is_random", F.explode(bigrams).alias("pair")).dropna()
    counts = np.zeros((2, len(_ALPHABET), len(_ALPHABET)))
    for is_random, bigram, n in labelled.groupBy("is_random", "pair").count().collect():
        counts[int(is_random), *map(_ALPHABET.index, bigram)] = n
    return RandomnessModel(
        _transition_log_probs(counts[1]) - _transition_log_probs(counts[0])
    )


def _generate_identifier(words: list[str], rng: random.Random) -> str:
    """Generate an identifier in a random style, such as snake_case, PascalCase or a path."""
    vocabulary = rng.choice((words or _CODE_WORDS, _CODE_WORDS))
    parts = [word.lower() for word in rng.choices(vocabulary, k=rng.randint(2, 5))]
    if rng.random() < 0.2:
        parts.append(str(rng.randrange(10 ** rng.randint(1, 8))))
    apply_case = rng.choice((str.lower, str.capitalize, str.capitalize, str.upper))
    prefix = rng.choice(("_", "__", "--", "/")) if rng.random() < 0.2 else ""
    return prefix + rng.choice(("", "", "_", "-", "/")).join(map(apply_case, parts))


def _generate_examples(text: str) -> list[tuple[str, bool]]:
    rng = random.Random(text)
    words = re.findall(r"\b[A-Za-z][a-z]{1,19}\b", text, re.ASCII)
    examples = []
    for _ in range(_EXAMPLES_PER_TEXT):
        key = "".join(rng.choices(rng.choice(_KEY_ALPHABETS), k=rng.randint(16, 48)))
        examples += [(key, True), (_generate_identifier(words, rng), False)]
    return examples


def generate_training_examples(
    docs: DataFrame, max_documents: int = 2_000
) -> DataFrame:
    """Generate synthetic training rows (``value``, ``is_random``) for an unlabelled corpus.

    Samples about ``max_documents`` texts and generates equal numbers of random keys and identifiers
    from each. Identifiers use either common programming words or the text's own words, so the model
    treats the corpus's language as ordinary. Texts with no Latin-alphabet words, including null
    texts, use only the programming words.
    """
    sample = sample_distinct(
        docs.select(coalesce_empty("text").alias("text")), max_documents
    )
    schema = "ARRAY<STRUCT<value: STRING, is_random: BOOLEAN>>"
    return sample.select(
        F.inline(apply_text_udf(F.col("text"), lambda: _generate_examples, schema))
    )


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_score: float = 10.0,
    min_chars: int = 16,
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans`` (kind, start, end and model score).

    Each rule in ``SECRET_RULES`` reports its leftmost matches independently, regardless of score.
    A token is reported as kind ``random`` if it has at least ``min_chars`` characters, contains a
    letter, overlaps no rule match and scores at least ``min_score``. Spans are sorted by start
    offset, then by rule order.

    Null and empty texts have no spans, and long texts are not truncated. Duplicate rows and rows
    with null ids are preserved. Only ``doc_id`` and ``text`` are read, so other columns can't cause
    name collisions. Empty input produces empty output.
    """
    token_pattern = re.compile(
        f"(?<!{_TOKEN_CHAR_PATTERN}){_TOKEN_CHAR_PATTERN}{{{min_chars},}}"
    )

    def scan(text: str) -> list[tuple[str, int, int, float]]:
        spans = [
            (kind, *match.span(), model.score(match[1]))
            for kind, (pattern, min_length) in SECRET_RULES.items()
            for match in pattern.finditer(text)
            if len(match[1]) >= min_length
        ]
        spans.sort(key=lambda span: span[1])
        starts = [span[1] for span in spans]
        max_ends = list(accumulate((span[2] for span in spans), max, initial=0))
        for token in token_pattern.finditer(text):
            overlaps_rule_match = (
                max_ends[bisect_left(starts, token.end())] > token.start()
            )
            if not overlaps_rule_match and re.search("[A-Za-z]", token[0]):
                score = model.score(token[0])
                if score >= min_score:
                    spans.append(("random", *token.span(), score))
        return sorted(spans, key=lambda span: span[1])

    return docs.select(
        "doc_id", apply_text_udf(docs["text"], lambda: scan, SPANS_TYPE).alias("spans")
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's match count per rule, plus all its secret spans."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_randomness_model(generate_training_examples(docs))
    return summarize_spans(find_secrets(docs, model), list(SECRET_RULES))
