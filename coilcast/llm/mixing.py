"""Mix sources to target weights using hash-based sampling, without sorting the documents.

Each source is repeated for a whole number of epochs, plus one extra copy of the documents whose
hash is below a threshold. The threshold comes from a histogram of word counts by hash bucket, in
which only the boundary bucket is refined. Mixtures are nested: a larger budget includes everything
that a smaller one does.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coilcast.folders import materialize
from coilcast.llm.corpus import coalesce_empty, read_table
from coilcast.llm.lanes import SaltingPlan
from coilcast.operators.skew import KeyStats

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_DRAW_BITS, _BUCKET_BITS = 60, 12


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("key")


def _sampling_hash(seed: int) -> Column:
    hashed = F.xxhash64(F.lit(seed), "doc_id", "text")
    return F.shiftrightunsigned(hashed, 64 - _DRAW_BITS).alias("draw")


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    source_names = docs.select(F.col("source").cast("string")).distinct()
    sources = materialize(
        source_names.withColumns({"all": F.lit(0), "last": F.col("source").isNull()})
    )
    numbered = KeyStats.take(sources, ["all"]).number(sources, ["last", "source"])
    weight = F.lit([float(weight) for weight in weights])[F.col("pos") % len(weights)]
    return numbered.select("source", weight.alias("weight"))


@dataclass(frozen=True)
class DataMixture:
    """A sampling plan that determines how many copies of each document to include.

    Attributes:
        docs: The input documents.
        seed: The seed combined with each document's ID and text to compute its sampling hash.
        sized: Per-document ``doc_id``, source ``key``, word count ``size`` and hash ``draw``.
        sources: Per-key ``n_docs``, ``source_size``, ``target``, full ``epochs``, ``threshold`` and
            ``n_tied``, the number of duplicate rows to sample whose hash equals the threshold.
    """

    docs: DataFrame
    seed: int
    sized: DataFrame
    sources: DataFrame

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weights: DataFrame,
        share: float,
        max_epochs: int,
        seed: int = 0,
    ) -> DataMixture:
        """Allocate a budget of ``share`` times the total word count across sources by ``weights``.

        Each target is capped at ``max_epochs`` times the source's size, and the excess is
        redistributed to the other sources by weight. Each source's sampled word count is within
        half a document of its target.

        Null is treated as a regular source, and sources without a positive weight are not sampled.
        Null and empty texts have size 0 and are never sampled; long texts are counted and included
        in full. Rows with the same ID and text share a hash, and ties at the threshold are broken.
        Empty input produces an empty mixture.
        """
        if share < 0 or max_epochs < 1:
            raise ValueError(
                "share must not be negative, and max_epochs must be at least 1"
            )
        word_count = (
            F.regexp_count(coalesce_empty("text"), F.lit(_WORD_PATTERN))
            .cast("long")
            .alias("size")
        )
        doc_sizes = materialize(
            docs.select("doc_id", _source_key(), word_count, _sampling_hash(seed))
        )
        totals = doc_sizes.groupBy("key").agg(
            F.count("*").alias("n_docs"), F.sum("size").alias("source_size")
        )
        source_weights = weights.groupBy(_source_key()).agg(
            F.sum("weight").alias("weight")
        )
        weighted = totals.join(source_weights, "key", "left")
        weighted = materialize(
            weighted.withColumn("weight", F.greatest("weight", F.lit(0.0)))
        )

        targets = weighted.withColumn(
            "target", _capped_targets(weighted, share, max_epochs)
        )
        epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
        targets = targets.withColumn("epochs", epochs)
        remainders = targets.selectExpr(
            "key", "target - epochs * source_size AS wanted"
        )
        sources = targets.join(
            _compute_sampling_thresholds(doc_sizes, remainders.filter("wanted > 0")),
            "key",
            "left",
        )
        return cls(
            docs,
            seed,
            doc_sizes,
            materialize(sources.fillna(0, ["threshold", "n_tied"])),
        )

    def decisions(self) -> DataFrame:
        """Return one row per document with its number of ``copies`` and total words ``taken``."""
        with_copies = self._with_copies(self.sized, F.col("size") > 0)
        sampled_words = (F.col("size") * F.col("copies")).alias("taken")
        return with_copies.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "key.source",
            "copies",
        )

    def corpus(self) -> DataFrame:
        """Return one row per sampled copy, with all document columns and the copy's index.

        The index column is named ``epoch``, with underscores appended to avoid name collisions.
        """
        epoch_col = "epoch"
        existing_cols = {column.lower() for column in self.docs.columns}
        while epoch_col in existing_cols:
            epoch_col += "_"
        packed = self.docs.select(
            _source_key(), _sampling_hash(self.seed), F.struct("*").alias("whole")
        )
        sampled = self._with_copies(
            packed, F.col("whole.text").rlike(_WORD_PATTERN)
        ).filter("copies > 0")
        copy_indices = F.sequence(F.lit(0), F.col("copies") - 1)
        return sampled.select("whole", F.explode(copy_indices).alias(epoch_col)).select(
            "whole.*", epoch_col
        )

    def _with_copies(self, df: DataFrame, has_words: Column) -> DataFrame:
        joined = SaltingPlan.plan(self.sources, "key", "n_docs").join(
            df, self.sources, spread="draw"
        )
        is_tied = F.expr("draw = threshold AND n_tied > 0")
        flagged = joined.filter(~is_tied).selectExpr(
            "*", "draw < threshold AS once_more"
        )
        if not self.sources.filter("n_tied > 0").isEmpty():
            flagged = flagged.unionByName(_break_ties(joined.filter(is_tied)))
        copies = F.col("epochs") + F.col("once_more").cast("long")
        return flagged.withColumn("copies", F.when(has_words, copies).otherwise(0))


def _break_ties(tied_df: DataFrame) -> DataFrame:
    """Set ``once_more`` on ``n_tied`` rows per source, by row number since their hashes match."""
    hashed_df = materialize(
        tied_df.withColumn("content", F.xxhash64(F.to_json(F.struct("*"))))
    )
    numbered = KeyStats.take(hashed_df, ["key"]).number(hashed_df, ["content"])
    return numbered.selectExpr(*tied_df.columns, "pos < n_tied AS once_more")


def _capped_targets(sources: DataFrame, share: float, max_epochs: int) -> Column:
    """Compute targets by raising words per unit weight until uncapped sources absorb the excess."""
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    scale = 0.0
    while True:
        is_capped = weight * scale > cap
        sums = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, weight))
        )
        capped_words, uncapped_weight = sums.first()
        next_scale = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else -math.inf
        )
        if next_scale <= scale:
            return F.least(weight * scale, cap)
        scale = next_scale


def _compute_sampling_thresholds(doc_sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Find the hash threshold per ``key`` in ``budgets`` that samples closest to ``wanted``."""
    thresholds = []
    cumulative_window = (
        Window.partitionBy("key")
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    for shift in range(_DRAW_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        doc_sizes = doc_sizes.select(
            "key", "size", "draw", F.shiftright("draw", shift).alias("bucket")
        )
        histogram = doc_sizes.groupBy("key", "bucket").agg(
            F.sum("size").alias("size"),
            F.count("*").alias("n"),
            F.min("draw").alias("draw"),
            (F.min("draw") == F.max("draw")).alias("indivisible"),
        )
        preceding_size = F.sum("size").over(cumulative_window) - F.col("size")
        boundaries = materialize(
            histogram.join(budgets.select("key", "wanted"), "key")
            .withColumn("wanted", F.col("wanted") - preceding_size)
            .filter("0 <= wanted AND wanted < size")
        )
        n_sampled = "floor(n * wanted / size + 0.5)"
        threshold_exprs = (
            f"draw + {n_sampled} DIV n AS threshold",
            f"{n_sampled} % n AS n_tied",
        )
        thresholds.append(
            boundaries.filter("indivisible").selectExpr("key", *threshold_exprs)
        )
        budgets = boundaries.filter("NOT indivisible")
        if budgets.isEmpty():
            break
        doc_sizes = materialize(doc_sizes.join(budgets, ["key", "bucket"], "left_semi"))
    return reduce(lambda acc, df: acc.union(df), thresholds)


def build_default_mixture(docs: DataFrame) -> DataMixture:
    """Plan a mixture with a 150% word budget, cyclic weights of 5, 2, 1 and at most two epochs."""
    return DataMixture.plan(
        docs, assign_cyclic_weights(docs, (5, 2, 1)), share=1.5, max_epochs=2
    )


def mixture_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report document size, source size and target, and words sampled by the default mixture."""
    return build_default_mixture(read_table(spark, data_dir, "documents")).decisions()
