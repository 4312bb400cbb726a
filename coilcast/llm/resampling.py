"""Select documents similar to a target corpus by importance resampling (Xie et al., 2023).

Word n-grams are hashed into buckets. A bucket's *gain* is the log-ratio of its relative frequency
in the target to that in the source corpus, and a document's weight is the mean gain of its n-grams.
The Gumbel-top-k trick then draws a weighted sample without replacement (Kool et al., 2019).

Texts are tokenized with Arrow kernels, and only the distinct n-grams in each batch are hashed. The
texts are scanned twice and never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coilcast.folders import materialize
from coilcast.llm.corpus import coalesce_empty, read_table
from coilcast.llm.lanes import get_shuffle_partitions
from coilcast.llm.segments import iter_bounded_slices, segment_sums
from coilcast.operators.skew import add_row_numbers_by_range

# Every ASCII character except digits and lowercase letters is a word separator.
_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Gains, weights and scores are fixed-point integers (1/1000 nat), so sums are order-independent.
_UNITS_PER_NAT = 1_000


@dataclass(frozen=True)
class HashedNgramFeatures:
    """Word n-grams of length 1 to ``max_words``, hashed into buckets with CRC-32."""

    max_words: int = 1
    n_buckets: int = 10_000

    def __post_init__(self) -> None:
        if min(self.max_words, self.n_buckets) < 1:
            raise ValueError("max_words and n_buckets must be positive")

    def buckets(self, texts: pa.BinaryArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length, yield flattened bucket ids and the n-gram count per text."""
        lowercased = pc.ascii_lower(texts.cast(pa.binary()).view(pa.string())).view(
            pa.binary()
        )
        token_lists = pc.split_pattern_regex(lowercased, _SEPARATOR_PATTERN)
        tokens = pc.list_flatten(token_lists)
        is_word = pc.greater(pc.binary_length(tokens), 0)
        text_ids = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
        words = pc.dictionary_encode(tokens.filter(is_word))
        vocab = words.dictionary.to_pylist()
        word_ids = words.indices.to_numpy()

        ends, ngram_ids, hashes = (
            np.arange(len(text_ids)),
            word_ids,
            list(map(crc32, vocab)),
        )
        for length in range(1, self.max_words + 1):
            if length > 1:
                # An n-gram is an (n-1)-gram plus the next word, so compute its CRC incrementally.
                has_next = np.append(text_ids[1:], -1)[ends] == text_ids[ends]
                ends = ends[has_next] + 1
                pairs = pc.dictionary_encode(
                    ngram_ids[has_next].astype(np.int64) << 32 | word_ids[ends]
                )
                unpacked = (
                    divmod(pair, 1 << 32) for pair in pairs.dictionary.to_pylist()
                )
                hashes = [
                    crc32(b" " + vocab[word], hashes[prefix])
                    for prefix, word in unpacked
                ]
                ngram_ids = pairs.indices.to_numpy()
            ngram_buckets = np.array(hashes, np.int64) % self.n_buckets
            yield ngram_buckets.take(ngram_ids), np.bincount(
                text_ids[ends], minlength=len(texts)
            )


def count_buckets(df: DataFrame, features: HashedNgramFeatures) -> np.ndarray:
    """Count the n-grams of the ``text`` column per bucket, pre-aggregating in each partition."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(features.n_buckets, np.int64)
        for batch in batches:
            for chunk in iter_bounded_slices(batch.column(0)):
                for buckets, _ in features.buckets(chunk):
                    totals += np.bincount(buckets, minlength=features.n_buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(totals), "n": totals[totals > 0]}
        )

    partial_counts = df.select(_text_bytes()).mapInArrow(
        count_partition, "bucket BIGINT, n BIGINT"
    )
    counts = np.zeros(features.n_buckets, np.int64)
    for bucket, n in partial_counts.groupBy("bucket").sum("n").collect():
        counts[bucket] = n
    return counts


@dataclass(frozen=True)
class ImportanceModel:
    """Importance model holding the gain (target/source log-ratio) of each feature bucket."""

    features: HashedNgramFeatures
    gains: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        target: DataFrame,
        features: HashedNgramFeatures = HashedNgramFeatures(),
    ) -> ImportanceModel:
        """Fit gains from the bucket counts of both DataFrames, with add-one smoothing.

        Texts are not deduplicated, and null texts have no features. A DataFrame with no features
        is treated as a uniform distribution over the buckets.
        """
        source_counts, target_counts = (
            (count_buckets(df, features) + 1.0).tolist() for df in (docs, target)
        )
        source_total = sum(source_counts)
        target_total = sum(target_counts)
        ratios = (
            t * source_total / (s * target_total)
            for s, t in zip(source_counts, target_counts)
        )
        return cls(
            features,
            np.array([math.floor(_UNITS_PER_NAT * math.log(r)) for r in ratios]),
        )

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``n_features`` and ``weight`` (the floored mean gain)."""
        gains_bc = docs.sparkSession.sparkContext.broadcast(self.gains)
        features = self.features

        def compute_weights(texts: pa.Array) -> pa.StructArray:
            ngrams = list(features.buckets(texts))
            totals = sum(
                segment_sums(gains_bc.value.take(buckets), n) for buckets, n in ngrams
            )
            counts = sum(n for _, n in ngrams)
            columns = [ngrams[0][1], counts, totals // np.maximum(counts, 1)]
            return pa.StructArray.from_arrays(
                columns, ["n_words", "n_features", "weight"]
            )

        @F.arrow_udf("STRUCT<n_words: BIGINT, n_features: BIGINT, weight: BIGINT>")
        def weights_udf(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [compute_weights(chunk) for chunk in iter_bounded_slices(texts)]
            )

        return docs.select("doc_id", F.inline(F.array(weights_udf(_text_bytes()))))


def resample(
    docs: DataFrame,
    model: ImportanceModel,
    percent: int,
    min_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Sample ``percent`` of the documents with at least ``min_words`` words, rounding down.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score``, ``rank`` and ``n_words`` for every
    input row. The score is the weight plus Gumbel noise derived from ``seed`` and the id. Sampled
    rows are ranked from 1 by descending score, with ties broken by ascending id. All other rows
    have a null ``rank``.

    Null and empty texts have no features and a weight of 0; long texts are not truncated. A null id
    gets the same noise as an empty id and sorts last in ties. Duplicate rows count separately and
    get consecutive ranks. Only ``doc_id`` and ``text`` are read, so other columns can't cause name
    collisions. Empty input produces empty output.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must lie between 0 and 100")
    scored = materialize(
        model.weigh(docs).withColumn("score", F.col("weight") + _gumbel_noise(seed))
    )
    is_eligible = F.col("n_words") >= min_words
    # Safe to collect: a score is two logarithms of 64-bit counts plus bounded noise, so there are
    # fewer than 210,000 distinct values.
    histogram = sorted(
        scored.filter(is_eligible).groupBy("score").count().collect(), reverse=True
    )
    cum_counts = list(accumulate(count for _, count in histogram))
    sample_size = percent * max(cum_counts, default=0) // 100
    cutoff = next(
        (row.score for row, n in zip(histogram, cum_counts) if n >= sample_size), 0
    )

    is_candidate = is_eligible & (F.col("score") >= cutoff)
    sort_keys = {"_falling": -F.col("score"), "_unnamed": F.col("doc_id").isNull()}
    candidates = scored.filter(is_candidate).withColumns(
        {"_all": F.lit(0), **sort_keys}
    )
    tiebreakers = ["doc_id", "n_features", "n_words"]
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    ranked = add_row_numbers_by_range(
        candidates, ["_all"], [*sort_keys, *tiebreakers], n_partitions
    )
    rank = F.when(F.col("pos") < sample_size, F.col("pos") + 1).alias("rank")
    combined = ranked.unionByName(
        scored.filter(~is_candidate), allowMissingColumns=True
    )
    return combined.select("doc_id", "n_features", "weight", "score", rank, "n_words")


def _text_bytes() -> Column:
    return coalesce_empty("text").cast("binary").alias("text")


def _gumbel_noise(seed: int) -> Column:
    """Return fixed-point standard Gumbel noise from the first 32 bits of SHA-256(seed:doc_id)."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), coalesce_empty("doc_id")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-_UNITS_PER_NAT * F.ln(-F.ln(uniform)))


def resampling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's importance weight against the benchmark and rank in a 10% sample."""
    docs, target = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return resample(docs, ImportanceModel.fit(docs, target), percent=10)


RESAMPLING_REPORT_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, doc_id, is_target, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT doc_id, text, false AS is_target FROM documents
        UNION ALL SELECT NULL, text, true FROM benchmark
    )
),
uses AS (SELECT serial, is_target, unnest(words) AS word FROM texts),
-- CRC-32 bit by bit: 3988292384 is its reflected polynomial.
buckets AS (
    SELECT word, xor(4294967295, list_reduce(
        [get_bit(bits, i // 8 * 8 + 7 - i % 8)::BIGINT FOR i IN positions],
        lambda crc, one: xor(crc >> 1, (xor(crc, one) & 1) * 3988292384),
        4294967295::BIGINT
    )) % 10000 AS bucket
    FROM (
        SELECT word, encode(word)::BIT AS bits, range(8 * strlen(word))::INT[] AS positions
        FROM (SELECT DISTINCT word FROM uses)
    )
),
counts AS (
    SELECT bucket, count_if(NOT is_target)::DOUBLE AS s, count_if(is_target)::DOUBLE AS t
    FROM uses JOIN buckets USING (word) GROUP BY bucket
),
gains AS (
    SELECT bucket, floor(1000 * ln(
        (t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000))
    )) AS gain
    FROM counts
),
weights AS (
    SELECT serial, floor(sum(gain) / count(*))::BIGINT AS mean_gain
    FROM uses JOIN buckets USING (word) JOIN gains USING (bucket) GROUP BY serial
),
scored AS (
    SELECT doc_id, len(words) AS n_features, coalesce(mean_gain, 0) AS weight,
        ('0x' || sha256(concat('2024:', doc_id))[:8])::BIGINT::DOUBLE AS h,
        weight + floor(-1000 * ln(-ln((h + 0.5) / 4294967296)))::BIGINT AS score,
        n_features >= 20 AS eligible
    FROM texts LEFT JOIN weights USING (serial) WHERE NOT is_target
),
placed AS (
    SELECT *, count_if(eligible) OVER () // 10 AS n_drawn,
        row_number() OVER (ORDER BY eligible DESC, score DESC, doc_id, n_features) AS place
    FROM scored
)
SELECT doc_id, n_features, weight, score, if(place <= n_drawn, place, NULL) AS rank,
    n_features AS n_words
FROM placed
"""
