"""Time series analysis: hourly resampling, counter reset cycles and lagged correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame

from coilcast.folders import materialize
from coilcast.functions.text import comma_join
from coilcast.functions.times import hour_start, seconds_between
from coilcast.operators.blocks import build_lookback_blocks
from coilcast.operators.cleaning import alias_channels
from coilcast.operators.grouping import aggregate
from coilcast.operators.panel import Panel, filter_ready
from coilcast.operators.skew import max_group_rows

# Hours of one series per window partition, which bounds the sort when finding gaps to fill.
_HOURS_PER_PERIOD = 4_096


def resample_hourly(panel: Panel, max_gap_hours: int = 3) -> DataFrame:
    """Return hourly means, forward-filling gaps of up to ``max_gap_hours`` empty hours.

    Gaps are detected within fixed-length periods. Hours near the end of a period are replicated
    into the next one so that gaps crossing the boundary can be filled.
    """
    hourly = aggregate(
        panel.readings,
        [*panel.keys, f"{hour_start('ts')} AS hour_start"],
        "count(*) AS n_readings",
        f"array({comma_join(f'avg({value})' for value in panel.values)}) AS means",
    ).selectExpr(
        "*", "unix_date(CAST(hour_start AS DATE)) * 24L + hour(hour_start) AS hour_no"
    )
    base_period = f"floor(hour_no / {_HOURS_PER_PERIOD})"
    last_period = f"floor((hour_no + {max_gap_hours + 1}) / {_HOURS_PER_PERIOD})"
    window_spec = f"PARTITION BY {comma_join(panel.keys)}, period ORDER BY hour_no"
    gap = f"{seconds_between(f'lag(hour_start) OVER ({window_spec})', 'hour_start')} DIV 3600 - 1"
    fill_hours = f"if(n_empty <= {max_gap_hours}, int(n_empty), 0)"
    return (
        hourly.selectExpr(
            "*", f"explode(sequence({base_period}, {last_period})) AS period"
        )
        .selectExpr(
            "*", f"{gap} AS n_empty", f"lag(means) OVER ({window_spec}) AS earlier"
        )
        .filter(f"period = {base_period}")
        .selectExpr("*", f"explode(sequence(0, {fill_hours})) AS back")
        .selectExpr(
            *panel.keys,
            "hour_start - make_dt_interval(0, back) AS hour_start",
            "if(back = 0, n_readings, 0) AS n_readings",
            *alias_channels(panel.channels, "if(back = 0, means, earlier)[{}]"),
        )
    )


def summarise_reset_cycles(panel: Panel, counter: str) -> DataFrame:
    """Split each series into cycles wherever the ``counter`` channel decreases, and summarise them.

    Cycles are first aggregated per block; only hot keys span several blocks. A running total of
    cycle starts per block then numbers the cycles and merges those that cross block boundaries.
    """
    keys, target = panel.keys, panel.target
    counter_col = panel.values[panel.channels.index(counter)]
    blocks, window_spec = build_lookback_blocks(
        panel, panel.rows, 1, max_group_rows(panel.spark)
    )
    is_start = f"int(pos = 0 OR {counter_col} < lag({counter_col}) OVER ({window_spec})) AS begins"
    flagged = blocks.selectExpr("*", is_start).filter("own")
    partial_cycles = aggregate(
        flagged.selectExpr(
            "*", f"sum(begins) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS begun"
        ),
        [*keys, "block", "begun"],
        "min(ts) AS start_ts",
        "max(ts) AS end_ts",
        "count(*) AS n_rows",
        f"max({counter_col}) AS max_count",
        f"min_by({target}, pos) AS first_target",
        f"max_by({target}, pos) AS last_target",
        f"max({target}) AS peak_target",
    )
    if panel.census.hot is None:
        return partial_cycles.drop("block").withColumnRenamed("begun", "cycle_no")

    partial_cycles = materialize(partial_cycles)
    offset = f"sum(total) OVER (PARTITION BY {comma_join(keys)} ORDER BY block) - total AS earlier"
    totals = aggregate(partial_cycles, [*keys, "block"], "max(begun) AS total")
    return aggregate(
        partial_cycles.join(
            totals.selectExpr(*keys, "block", offset), [*keys, "block"]
        ),
        [*keys, "earlier + begun AS cycle_no"],
        "min(start_ts) AS start_ts",
        "max(end_ts) AS end_ts",
        "sum(n_rows) AS n_rows",
        "max(max_count) AS max_count",
        "min_by(first_target, block) AS first_target",
        "max_by(last_target, block) AS last_target",
        "max(peak_target) AS peak_target",
    )


def summarise_reset_levels(panel: Panel, counter: str) -> DataFrame:
    """Count ``counter`` resets per series, with the mean target ``level`` just before a reset."""
    counter_col = panel.values[panel.channels.index(counter)]
    blocks, window_spec = build_lookback_blocks(panel, panel.rows, 1)
    resets = blocks.selectExpr(
        "*",
        f"{counter_col} < lag({counter_col}) OVER ({window_spec}) AS falls",
        f"lag({panel.target}) OVER ({window_spec}) AS level",
    ).filter("own AND falls")
    return aggregate(resets, panel.keys, "count(*) AS n_resets", "avg(level) AS level")


def lag_correlations(panel: Panel) -> DataFrame:
    """Return the target's Pearson correlation with each feature at every lag within the window."""
    window = panel.config.window
    features = panel.values[:-1]
    blocks, window_spec = build_lookback_blocks(panel, panel.rows, window)
    lag_spec = f"{window_spec} ROWS BETWEEN {window} PRECEDING AND 1 PRECEDING"
    pairs = (
        blocks.selectExpr(
            "*",
            f"collect_list(struct({comma_join(features)})) OVER ({lag_spec}) AS past",
        )
        .filter("own")
        .selectExpr(
            *panel.keys,
            f"{panel.target} AS y",
            "posexplode(reverse(past)) AS (back, x)",
        )
    )
    correlations = [
        f"{_safe_correlation(f'x.{v}', 'y')} AS r{i}" for i, v in enumerate(features)
    ]
    by_lag = aggregate(
        pairs, [*panel.keys, "back"], "count(*) AS n_pairs", *correlations
    )
    per_feature = panel.per_channel(
        "back + 1 AS lag_rows",
        "n_pairs",
        "r{0} AS correlation",
        name="feature",
        count=len(features),
    )
    valid_df = by_lag.join(
        filter_ready(panel.series).hint("merge"), panel.keys, "left_semi"
    )
    return valid_df.selectExpr(*panel.keys, per_feature)


def _safe_correlation(x: str, y: str) -> str:
    """Return a ``corr``-like aggregate that is null for constant input and clamped to [-1, 1].

    Rounding can give a constant a merged variance just above zero, so compare min and max instead.
    """
    corr = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    both_vary = f"min({x}) < max({x}) AND min({y}) < max({y})"
    return f"if({both_vary}, sign({corr}) * least(abs({corr}), 1), NULL)"
