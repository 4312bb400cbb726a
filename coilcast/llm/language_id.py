"""Language identification by character n-gram rank order (Cavnar and Trenkle 1994).

A profile lists the most frequent n-grams of a text or a language. A text is assigned the language
whose profile has the smallest out-of-place distance from its own.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coilcast.folders import materialize
from coilcast.llm.corpus import hash_sample_predicate, apply_text_udf, read_table

UNDETERMINED = "und"

# Number of n-grams in a text profile and in a language profile.
TEXT_PROFILE, LANGUAGE_PROFILE = 300, 600

# Profiles are sent to every task. Each entry holds an n-gram, a language index and a rank.
MAX_PROFILE_BYTES = 64 * 2**20
_ENTRY_BYTES = 8 + 4 + 2

# Short texts score lowest, so each holdout text is also scored on a few excerpts of this length.
_EXCERPT_CHARS, _EXCERPTS = 48, 4

_CODE_BITS, _EDGE = 21, ord(" ")
_CHAR_BATCH_SIZE = 1 << 18


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct character n-grams of a text's words, as packed integers, with counts.

    A word is a lowercased run of letters padded with a space on each side. N-grams have one to
    three characters and contain at least one letter.
    """
    padded = f" {text.lower()} "
    grams = counts = np.empty(0, np.int64)
    for offset in range(0, len(padded) - 2, _CHAR_BATCH_SIZE):
        codes = np.frombuffer(
            padded[offset : offset + _CHAR_BATCH_SIZE + 2].encode("utf-32-le"), "<u4"
        )
        codes = np.where(np.strings.isalpha(codes.view("<U1")), codes, _EDGE).astype(
            np.int64
        )
        letter_idx = np.flatnonzero(codes[1:-1] != _EDGE)
        prev_codes = codes[letter_idx]
        unigrams = codes[letter_idx + 1]
        next_codes = codes[letter_idx + 2]
        bigrams = unigrams << _CODE_BITS | next_codes
        leading_bigrams = _EDGE << _CODE_BITS | unigrams[prev_codes == _EDGE]
        trigrams = prev_codes << 2 * _CODE_BITS | bigrams
        new_grams, new_counts = np.unique(
            np.concatenate([unigrams, leading_bigrams, bigrams, trigrams]),
            return_counts=True,
        )
        if len(grams):
            new_grams, inverse = np.unique(
                np.concatenate([grams, new_grams]), return_inverse=True
            )
            new_counts = np.bincount(
                inverse, np.concatenate([counts, new_counts])
            ).astype(np.int64)
        grams, counts = new_grams, new_counts
    return grams, counts


@dataclass(frozen=True)
class LanguageProfiles:
    """Fitted n-gram profiles for a set of languages.

    Attributes:
        languages: Sorted language labels.
        grams: Sorted n-grams of all profiles, with one entry per profile that contains the n-gram.
        owners: The index into ``languages`` for each entry of ``grams``.
        ranks: The rank of each entry of ``grams`` within its language's profile.
    """

    languages: list[str]
    grams: np.ndarray
    owners: np.ndarray
    ranks: np.ndarray

    def nearest(self, text: str) -> tuple[str, float]:
        """Return the language with the smallest out-of-place distance, and its score.

        The score is ``1 - distance / maximum possible distance``. N-grams with equal counts share
        the best rank, and an n-gram missing from a language's profile gets the maximum penalty.
        """
        grams, counts = count_ngrams(text)
        if not len(grams) or not self.languages:
            return UNDETERMINED, 0.0
        top_idx = np.argsort(-counts, kind="stable")[:TEXT_PROFILE]
        grams = grams[top_idx]
        text_ranks = np.searchsorted(-counts[top_idx], -counts[top_idx])
        ends = self.grams.searchsorted(grams, "right")
        n_matches = ends - self.grams.searchsorted(grams)
        entry_idx = (ends - n_matches.cumsum()).repeat(n_matches)
        entry_idx += np.arange(len(entry_idx))
        match_scores = LANGUAGE_PROFILE - np.abs(
            self.ranks[entry_idx] - text_ranks.repeat(n_matches)
        )
        similarity = np.bincount(self.owners[entry_idx], match_scores, minlength=1)
        best_idx = similarity.argmax()
        return self.languages[best_idx], float(
            similarity[best_idx] / (len(top_idx) * LANGUAGE_PROFILE)
        )

    def predict(self, text: Column) -> Column:
        return apply_text_udf(
            text, lambda: self.nearest, "STRUCT<lang_pred: STRING, score: DOUBLE>"
        )


def fit_profiles(
    docs: DataFrame, max_documents: int = 2_000, max_bytes: int = MAX_PROFILE_BYTES
) -> LanguageProfiles:
    """Fit profiles on ``text`` and ``lang``, sampling about ``max_documents`` texts per language.

    Rows with a null in either column are ignored, and duplicates count once. Raises ``ValueError``
    if the profiles would exceed ``max_bytes``, which by default allows nearly 8,000 labels.
    """
    return _build_profiles(_sample_labelled_docs(docs, max_documents, max_bytes))


def _sample_labelled_docs(
    docs: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    labelled = docs.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).dropna()
    n_texts = F.approx_count_distinct("text").alias("n_texts")
    lang_counts = materialize(labelled.groupBy("lang").agg(n_texts))
    if (n_labels := lang_counts.count()) * LANGUAGE_PROFILE * _ENTRY_BYTES > max_bytes:
        raise ValueError(
            f"the profiles of {n_labels} values of lang exceed max_bytes={max_bytes}"
        )
    with_counts = labelled.join(F.broadcast(lang_counts), "lang")
    return with_counts.filter(
        hash_sample_predicate(max_documents / F.col("n_texts"), "text")
    ).distinct()


def _build_profiles(sample: DataFrame) -> LanguageProfiles:
    return_type = "STRUCT<gram: ARRAY<BIGINT>, n: ARRAY<BIGINT>>"
    gram_counts = apply_text_udf(F.col("text"), lambda: count_ngrams, return_type)
    totals = (
        sample.select("lang", F.inline(F.array(gram_counts)))
        .select("lang", F.inline(F.arrays_zip("gram", "n")))
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top_grams = totals.withColumn("place", rank).filter(
        F.col("place") <= LANGUAGE_PROFILE
    )
    ranked_grams = F.sort_array(F.collect_list(F.struct("place", "gram")))["gram"]
    profiles = (
        top_grams.groupBy("lang")
        .agg(ranked_grams.alias("grams"))
        .toArrow()
        .sort_by("lang")
    )

    gram_lists = profiles["grams"].combine_chunks()
    grams = gram_lists.flatten().to_numpy()
    lang_idx = gram_lists.value_parent_indices().to_numpy()
    ranks = np.arange(len(lang_idx)) - lang_idx.searchsorted(lang_idx)
    order = grams.argsort()
    entries = (
        grams[order],
        lang_idx[order].astype(np.int32),
        ranks[order].astype(np.int16),
    )
    return LanguageProfiles(profiles["lang"].to_pylist(), *entries)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Predict each row's language from its text: ``doc_id``, ``lang_pred`` and ``score`` (0 to 1).

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if ``profiles``
    is empty. Long texts are not truncated. Ties go to the language that sorts first. Duplicate rows
    and null IDs are preserved. Other columns are not read, so their names cannot conflict. Empty
    input produces empty output.
    """
    return docs.select("doc_id", F.inline(F.array(profiles.predict(docs["text"]))))


@dataclass(frozen=True)
class LanguageFilter:
    """Language profiles with a per-language score threshold that a text must exceed to match."""

    profiles: LanguageProfiles
    least_scores: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_documents: int = 2_000,
        max_bytes: int = MAX_PROFILE_BYTES,
        outlier_fraction: float = 0.01,
        margin: float = 1 / 3,
    ) -> LanguageFilter:
        """Fit profiles as in ``fit_profiles`` and calibrate a score threshold for each language.

        Half of the sampled texts are held out by hash and scored, in full and as short excerpts,
        against profiles fitted on the other half. The lowest ``outlier_fraction`` of scores is
        ignored because labels may be wrong, and the threshold is set a relative ``margin`` below
        the lowest remaining score. A language with too few texts for a holdout has threshold 0.
        """
        sampled_docs = _sample_labelled_docs(docs, max_documents, max_bytes)
        sample = materialize(
            sampled_docs.withColumn("held_back", F.xxhash64("text") % 2 == 0)
        )
        calibration_profiles = _build_profiles(sample.filter("NOT held_back"))

        def score_excerpts(text: str) -> list[float]:
            starts = np.linspace(
                0, max(len(text) - _EXCERPT_CHARS, 0), _EXCERPTS, dtype=int
            )
            excerpts = {
                text,
                *(text[start : start + _EXCERPT_CHARS] for start in starts),
            }
            return [
                score
                for _, score in map(calibration_profiles.nearest, excerpts)
                if score
            ]

        score_col = F.explode(
            apply_text_udf(F.col("text"), lambda: score_excerpts, "ARRAY<DOUBLE>")
        ).alias("score")
        holdout_scores = sample.filter("held_back").select("lang", score_col)
        thresholds = holdout_scores.groupBy("lang").agg(
            (1 - margin) * F.percentile("score", outlier_fraction)
        )
        return cls(_build_profiles(sample), dict(thresholds.collect()))

    def keep(
        self, docs: DataFrame, languages: Collection[str] | None = None
    ) -> DataFrame:
        """Keep rows whose predicted language is in ``languages`` and scores above its threshold.

        All fitted languages are allowed by default, so only texts that are null, have no letters or
        match no language are dropped. If no languages were fitted, only the first two cases apply.
        False positives are possible for a few random words or a closely related language.

        Ties go to the language that sorts first. Duplicate rows are kept or dropped together, and
        all columns are preserved regardless of name. Empty input produces empty output.
        """
        profiles = self.profiles
        thresholds = self.least_scores
        if not profiles.languages:
            return docs.filter(docs["text"].rlike(r"\p{L}"))
        allowed = set(profiles.languages if languages is None else languages)

        def should_keep(text: str) -> bool:
            language, score = profiles.nearest(text)
            return language in allowed and score > thresholds.get(language, 0.0)

        return docs.filter(apply_text_udf(docs["text"], lambda: should_keep, "BOOLEAN"))


def language_report(
    spark: SparkSession, data_dir: str, max_bytes: int = MAX_PROFILE_BYTES
) -> DataFrame:
    """Report each document's predicted language, with 25% ``held_out`` from training by ID."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(
        docs, fit_profiles(docs.filter(~held_out), max_bytes=max_bytes)
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
