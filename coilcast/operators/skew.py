"""Skew-aware joins and row numbering that stay parallel when one key dominates the data.

Non-skewed keys use the standard plan. Keys with more than ``spark.coilcast.maxGroupRows`` rows are
*hot*: their joins are salted and their sorts are range-partitioned. The results are the same.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from coilcast.folders import materialize
from coilcast.functions.text import comma_join, quoted
from coilcast.operators.grouping import aggregate

# Maximum number of hot keys to collect and broadcast; beyond it, all keys are range-partitioned.
MAX_LISTED_KEYS = 50_000

# A hot key is spread over salt buckets ("lanes"), each with its own copy of the key's lookup row.
# Using several buckets per task lets hash partitioning balance the tasks.
_LANES_PER_TASK, MAX_LANES = 16, 8_192

# Number of splits for one side of a join when both sides have many rows for a hot key.
_SPLIT_FACTOR = 8


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task should sort or join."""
    return int(spark.conf.get("spark.coilcast.maxGroupRows", "250000"))


@dataclass(frozen=True)
class KeyStats:
    """Key distribution statistics for a table, also valid for any subset of its rows.

    Attributes:
        largest: Row count of the largest key.
        tasks: Partition count for compute-heavy work: at least one per core, growing with the data.
        hot: Up to ``MAX_LISTED_KEYS`` hot keys, with salt bucket counts proportional to their
            share of the rows, or None if there are no hot keys.
        lists_all: Whether ``hot`` contains every hot key.
    """

    keys: list[str]
    largest: int
    tasks: int
    hot: DataFrame | None
    lists_all: bool

    @classmethod
    def take(cls, df: DataFrame, keys: Sequence[str]) -> KeyStats:
        """Compute statistics for ``df``. Only the keys are read; counts are combined map-side."""
        return cls.from_counts(aggregate(df, keys, "count(*) AS n"), keys)

    @classmethod
    def from_counts(cls, counts_df: DataFrame, keys: Sequence[str]) -> KeyStats:
        """Build statistics from a table with one row per key and its row count in ``n``."""
        spark = counts_df.sparkSession
        threshold = max_group_rows(spark)
        # One row per hot key, largest first, plus a final row that aggregates all other keys.
        hot_key_expr = (
            f"if(n > {threshold}, struct({comma_join(keys)}), NULL) AS hot_key"
        )
        groups_df = aggregate(
            counts_df, [hot_key_expr], "sum(n) AS total", "max(n) AS largest"
        )
        top_groups = (
            groups_df.orderBy(F.desc("largest")).limit(MAX_LISTED_KEYS).collect()
        )

        n_rows = sum(group.total for group in top_groups)
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        n_tasks = max(
            spark.sparkContext.defaultParallelism,
            min(math.ceil(n_rows / threshold), shuffle_partitions),
        )
        hot_keys_df = None
        hot_groups = [
            group.asDict(recursive=True) for group in top_groups if group.hot_key
        ]
        if hot_groups:
            arrow_table = pa.Table.from_pylist(
                hot_groups, to_arrow_schema(groups_df.schema)
            )
            n_buckets_expr = f"least(ceil(total / {n_rows} * {_LANES_PER_TASK * n_tasks}), {MAX_LANES})"
            hot_keys_df = spark.createDataFrame(arrow_table).selectExpr(
                "hot_key.*", f"{n_buckets_expr} AS _lanes"
            )
        max_key_rows = top_groups[0].largest if top_groups else 0
        return cls(
            list(keys),
            max_key_rows,
            n_tasks,
            hot_keys_df,
            len(hot_groups) < MAX_LISTED_KEYS,
        )

    @property
    def lanes(self) -> int:
        """Number of salt buckets needed to spread a key evenly, even if it held all the rows."""
        return min(_LANES_PER_TASK * self.tasks, MAX_LANES)

    def settled(self, df: DataFrame) -> DataFrame:
        """Materialize an expensive ``df`` if there are hot keys, as those take several jobs."""
        return df if self.hot is None else materialize(df)

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        how: str = "inner",
        also: Sequence[str] = (),
    ) -> DataFrame:
        """Join ``df`` (the left side, with no null keys) to a table with few rows per key.

        Rows of the keys in ``hot`` are salted, and their lookup rows are replicated to every salt
        bucket. Any hot key not listed there holds at most ``1 / MAX_LISTED_KEYS`` of the rows. The
        columns in ``also`` are additional join keys.
        """
        if self.hot is None:
            return df.join(lookup_df, [*self.keys, *also], how)
        # Hashing the input partition ID spreads exact duplicates, which a row hash alone would not.
        salt_expr = (
            "pmod(xxhash64(spark_partition_id(), *), coalesce(_lanes, 1)) AS _salt"
        )
        replicate_expr = "explode(sequence(0L, coalesce(_lanes, 1) - 1)) AS _salt"
        hot_keys_df = F.broadcast(self.hot)
        left_df = (
            df.join(hot_keys_df, self.keys, "left")
            .selectExpr("*", salt_expr)
            .drop("_lanes")
        )
        right_df = (
            lookup_df.join(hot_keys_df, self.keys, "left")
            .selectExpr("*", replicate_expr)
            .drop("_lanes")
        )
        # Materialize the replicated side so Spark decides whether to broadcast from its true size.
        return left_df.join(
            materialize(right_df), [*self.keys, *also, "_salt"], how
        ).drop("_salt")

    def pair(self, df: DataFrame, other_df: DataFrame) -> DataFrame:
        """Run an inner ``join`` where the right side may also have many rows per key.

        For each key in ``hot``, ``other_df`` is divided into splits and the rows of ``df`` are
        replicated and salted per split. This spreads the output pairs even if ``df`` has few rows
        or only identical ones.
        """
        if self.hot is None:
            return self.join(df, other_df)
        split_expr = f"nvl2(_lanes, 1 + pmod(xxhash64(*), {_SPLIT_FACTOR}), 0) AS _hand"
        flagged_df = other_df.join(F.broadcast(self.hot), self.keys, "left")
        split_df = flagged_df.selectExpr("*", split_expr).drop("_lanes")
        split_ids_df = F.broadcast(
            split_df.where("_hand > 0").selectExpr(*self.keys, "_hand").distinct()
        )
        replicated_df = df.join(split_ids_df, self.keys, "left").fillna({"_hand": 0})
        return self.join(replicated_df, split_df, also=["_hand"]).drop("_hand")

    def number(self, df: DataFrame, order: Sequence[str]) -> DataFrame:
        """Add ``pos``, the zero-based row number within each key, and ``n``, its row count."""
        if self.hot is None:
            return self._number_by_window(df, order)
        if not self.lists_all:
            return add_row_numbers_by_range(
                df, self.keys, order, self.tasks, few_keys=False
            )
        hot_keys_df = F.broadcast(self.hot)
        numbered_regular_df = self._number_by_window(
            df.join(hot_keys_df, self.keys, "left_anti"), order
        )
        hot_rows_df = df.join(hot_keys_df, self.keys, "left_semi")
        numbered_hot_df = add_row_numbers_by_range(
            hot_rows_df, self.keys, order, self.tasks
        )
        return numbered_regular_df.unionByName(numbered_hot_df)

    def _number_by_window(self, df: DataFrame, order: Sequence[str]) -> DataFrame:
        window = f"PARTITION BY {comma_join(self.keys)} ORDER BY {comma_join(order)}"
        unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        # Repartition explicitly so aggregates that need no row numbers can reuse the shuffle.
        return df.repartition(*self.keys).selectExpr(
            "*",
            f"row_number() OVER ({window}) - 1L AS pos",
            f"count(*) OVER ({window} {unbounded_frame}) AS n",
        )


def add_row_numbers_by_range(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    n_partitions: int,
    few_keys: bool = True,
) -> DataFrame:
    """Number rows like ``KeyStats.number``, using a range sort and per-partition offsets.

    The input partition ID is the last range column, so even a run of identical rows can be split.
    The sorted rows are materialized so that counting, numbering and retries all see the same
    partitions. Set ``few_keys`` only if there are at most ``MAX_LISTED_KEYS`` keys.
    """
    partition_keys = [*keys, "_slice"]
    sorted_df = materialize(
        df.selectExpr("*", "spark_partition_id() AS _source")
        .repartitionByRange(n_partitions, *keys, *order, "_source")
        .drop("_source")
        .sortWithinPartitions(*keys, *order)
        .selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _rank",
        )
    )
    partition_stats_df = aggregate(
        sorted_df, partition_keys, "count(*) AS _size", "max(_rank) AS _last_rank"
    )
    key_window = f"PARTITION BY {comma_join(keys)}"
    offsets_df = partition_stats_df.selectExpr(
        *partition_keys,
        f"sum(_size) OVER ({key_window} ORDER BY _slice) - 1 - _last_rank AS _offset",
        f"sum(_size) OVER ({key_window}) AS n",
    )
    if few_keys:
        # Small enough to broadcast: at most one row per key plus one per partition.
        offsets_df = F.broadcast(offsets_df)
    joined_df = sorted_df.join(offsets_df, partition_keys)
    return joined_df.selectExpr(*map(quoted, df.columns), "_rank + _offset AS pos", "n")
