"""Salted joins for skewed keys that have too many rows for a single task."""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coilcast.folders import materialize

_MIN_LANE_ROWS, _LANES_PER_PARTITION = 256, 8


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class SaltingPlan:
    """The number of salt buckets (lanes) for each hot value of the join column ``key``.

    Hot keys are stored by hash, with at most as many entries as there are shuffle partitions. An
    unlisted key therefore has no more than an even share of the rows, and the mapping is safe to
    broadcast.
    """

    key: str
    by_hash: dict[int, int]

    @classmethod
    def plan(cls, key_counts: DataFrame, key: str, count_col: str) -> SaltingPlan:
        """Build a plan from a table with one row per ``key`` and its row count in ``count_col``."""
        n_partitions = get_shuffle_partitions(key_counts.sparkSession)
        candidates = key_counts.filter(F.col(count_col) > _MIN_LANE_ROWS).select(
            F.xxhash64(key), count_col
        )
        hot_keys = candidates.orderBy(F.desc(count_col)).limit(n_partitions).collect()
        even_share = sum(n for _, n in hot_keys) / (_LANES_PER_PARTITION * n_partitions)
        rows_per_salt = max(_MIN_LANE_ROWS, even_share)
        return cls(
            key,
            {h: math.ceil(n / rows_per_salt) for h, n in hot_keys if n > rows_per_salt},
        )

    def join(
        self,
        skewed_df: DataFrame,
        lookup_df: DataFrame,
        spread: str,
        how: str = "inner",
    ) -> DataFrame:
        """Join ``skewed_df`` to ``lookup_df``, replicating hot-key lookup rows for each salt.

        A row's salt is derived from its ``spread`` column and its input partition ID, so it is
        stable across task retries.
        """
        if not self.by_hash:
            return skewed_df.join(lookup_df, self.key, how)
        salt = F.pmod(F.xxhash64(spread, F.spark_partition_id()), "_lanes")
        all_salts = F.explode(F.sequence(F.lit(0), F.col("_lanes") - 1))
        left = self._with_lanes(skewed_df).withColumn("_lane", salt).drop("_lanes")
        right = (
            self._with_lanes(lookup_df).withColumn("_lane", all_salts).drop("_lanes")
        )
        # Materialize the replicated side so Spark uses its actual size when choosing to broadcast.
        return left.join(materialize(right), [self.key, "_lane"], how).drop("_lane")

    def _with_lanes(self, df: DataFrame) -> DataFrame:
        hot_keys_json = json.dumps(
            [{"_hash": h, "_lanes": n} for h, n in self.by_hash.items()]
        )
        parsed = F.from_json(
            F.lit(hot_keys_json), "ARRAY<STRUCT<_hash: BIGINT, _lanes: BIGINT>>"
        )
        hot_keys = F.broadcast(df.sparkSession.tvf.inline(parsed))
        hashed_df = df.withColumn("_hash", F.xxhash64(self.key))
        return (
            hashed_df.join(hot_keys, "_hash", "left")
            .fillna(1, ["_lanes"])
            .drop("_hash")
        )
