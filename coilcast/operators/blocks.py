"""Split ordered series into bounded-size blocks that overlap by one window.

Operations with a fixed lookback run on blocks, never on whole series. Each block includes copies of
the rows that precede it, so it can be processed independently and still give exact results.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from coilcast.functions.text import comma_join
from coilcast.operators.grouping import aggregate
from coilcast.operators.panel import Panel
from coilcast.operators.skew import KeyStats

# One task processes this many packed blocks quickly enough that repartitioning isn't worth a shuffle.
_FEW_BLOCKS_THRESHOLD = 10


class RowRange(NamedTuple):
    """Row positions ``[first, stop)`` of a series, as SQL expressions over ``n`` and ``split``."""

    first: str
    stop: str


FULL_RANGE = RowRange("0L", "n")
TRAINING_RANGE = RowRange("0L", "split")
HOLDOUT_RANGE = RowRange("split", "n")


def get_packed_block_size(spark: SparkSession) -> int:
    """Return the number of rows per block packed into arrays as network input."""
    return int(spark.conf.get("spark.coilcast.blockRows", "2048"))


def build_weighted_census(counts: DataFrame, keys: Sequence[str]) -> KeyStats:
    """Build key statistics from counts ``n`` of packed blocks or networks, weighted by block size."""
    weight = get_packed_block_size(counts.sparkSession)
    return KeyStats.from_counts(counts.selectExpr(*keys, f"n * {weight} AS n"), keys)


def assign_overlapping_blocks(
    df: DataFrame,
    block_size: int | str,
    reach: int | str,
    row_range: RowRange = FULL_RANGE,
) -> DataFrame:
    """Assign rows in ``row_range`` to a ``block`` and replicate them to blocks within ``reach`` rows.

    ``own`` is true for a row in its primary block and false for the overlap copies.
    """
    index = f"(pos - {row_range.first})"
    last_index = f"({row_range.stop} - {row_range.first} - 1)"
    first_block = f"greatest({index}, 0) DIV {block_size}"
    overlap_end = f"least({index} + {reach}, {last_index})"
    return (
        df.filter(f"{index} BETWEEN -{reach} AND {last_index} AND {last_index} >= 0")
        .selectExpr(
            "*",
            f"explode(sequence({first_block}, {overlap_end} DIV {block_size})) AS block",
        )
        .selectExpr("*", f"{index} >= block * {block_size} AS own")
    )


def build_lookback_blocks(
    panel: Panel, df: DataFrame, reach: int, block_size: int | None = None
) -> tuple[DataFrame, str]:
    """Return blocks and a SQL window spec for window functions that look back ``reach`` rows."""
    block_size = block_size or _FEW_BLOCKS_THRESHOLD * get_packed_block_size(
        panel.spark
    )
    return (
        assign_overlapping_blocks(df, block_size, reach),
        f"PARTITION BY {comma_join(panel.keys)}, block ORDER BY pos",
    )


def pack_blocks(
    panel: Panel,
    per_series: DataFrame,
    row_range: RowRange,
    block_size: int | None = None,
    reach: int | None = None,
) -> DataFrame:
    """Pack each block of ``row_range`` into one row and join it to ``per_series``.

    ``per_series`` must contain ``n``. Each block holds ``times`` and channel-major ``values``
    arrays. These begin at position ``start``, up to ``reach`` rows before ``first_own``, the block's
    first non-overlap position. ``reach`` defaults to the series' window size.

    If all series are short, the aggregation and join reuse the partitioning from the shuffle that
    ordered them. Otherwise an extra shuffle salts the blocks by ``lane``, and each ``per_series``
    row (e.g. a model) is replicated once per lane. It is never replicated per reading or broadcast.
    """
    block_size = block_size or get_packed_block_size(panel.spark)
    key_stats = panel.census
    rows = panel.rows
    overlap = reach or panel.config.window
    if reach is None and panel.own_windows is not None:
        rows = key_stats.join(rows, panel.own_windows, "left")
        overlap = f"nvl(in_window, {overlap})"
    rows = assign_overlapping_blocks(rows, block_size, overlap, row_range)
    join_keys = panel.keys
    if key_stats.largest > _FEW_BLOCKS_THRESHOLD * block_size:
        join_keys = [*join_keys, "lane"]
        explode_salts = f"explode(sequence(0L, least((n - 1) DIV {block_size}, {key_stats.lanes - 1}))) AS lane"
        per_series = per_series.selectExpr("*", explode_salts).repartition(
            key_stats.tasks, *join_keys
        )
        salt_expr = f"block % {key_stats.lanes} AS lane"
        rows = rows.selectExpr("*", salt_expr).repartition(key_stats.tasks, *join_keys)
    packed = aggregate(
        rows,
        [*join_keys, "block"],
        "min(pos) AS start",
        "min(pos) FILTER (WHERE own) AS first_own",
        f"sort_array(collect_list(struct(pos, ts, {comma_join(panel.values)}))) AS packed",
    ).selectExpr(
        *join_keys,
        "block",
        "start",
        "first_own",
        "packed.ts AS times",
        f"array({comma_join(f'packed.{value}' for value in panel.values)}) AS values",
    )
    return packed.join(per_series.hint("merge"), join_keys)
