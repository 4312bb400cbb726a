"""Approximate fleet-wide statistics using mergeable sketches whose size is independent of group size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coilcast.functions.text import comma_join
from coilcast.operators.grouping import aggregate
from coilcast.operators.panel import Panel

# A quantile's relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000

# HyperLogLog with 2^14 registers has a standard error of about 0.8%.
_HLL_BITS = 14


def quantile_sketch_exprs(
    value_exprs: Sequence[str], quantiles: Mapping[str, float]
) -> list[str]:
    """Build one aggregate per expression in ``value_exprs`` that estimates all ``quantiles``."""
    probabilities = f"array({comma_join(f'{q}D' for q in quantiles.values())})"
    return [
        f"percentile_approx({value}, {probabilities}, {_QUANTILE_ACCURACY}) AS quantiles{index}"
        for index, value in enumerate(value_exprs)
    ]


def quantile_field_exprs(quantiles: Mapping[str, float]) -> list[str]:
    """Build ``Panel.per_channel`` fields that unpack the results of ``quantile_sketch_exprs``."""
    return [
        f"quantiles{{0}}[{index}] AS {name}" for index, name in enumerate(quantiles)
    ]


def estimate_channel_quantiles(
    panel: Panel, group_key: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Estimate each channel's quantiles per ``group_key``, plus overall rollup rows with a null key."""
    agg_exprs = [
        "count(*) AS n_values",
        *quantile_sketch_exprs(panel.values, quantiles),
    ]
    rollup_df = panel.readings.rollup(group_key).agg(*map(F.expr, agg_exprs))
    return rollup_df.selectExpr(
        group_key, panel.per_channel("n_values", *quantile_field_exprs(quantiles))
    )


def count_active_series_by_day(panel: Panel) -> DataFrame:
    """Return the row count and approximate distinct series counts for each day with readings.

    Series are counted for the day itself and for the trailing seven days, including that day.
    """
    daily_df = aggregate(
        panel.readings,
        ["CAST(ts AS DATE) AS day"],
        "count(*) AS n",
        f"hll_sketch_agg(xxhash64({comma_join(panel.keys)}), {_HLL_BITS}) AS seen",
    )
    rolling_week_df = aggregate(
        daily_df.selectExpr("*", "explode(sequence(0, 6)) AS later"),
        ["day + later AS reading_date"],
        "sum(n) FILTER (WHERE later = 0) AS n_rows",
        "max(hll_sketch_estimate(seen)) FILTER (WHERE later = 0) AS day_series",
        "hll_sketch_estimate(hll_union_agg(seen)) AS week_series",
    )
    return rolling_week_df.filter("n_rows IS NOT NULL")
