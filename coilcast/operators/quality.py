"""Data quality checks for issues that silently distort training or forecast timestamps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from coilcast.folders import materialize
from coilcast.functions.numbers import is_finite
from coilcast.functions.text import comma_join, literal, quoted
from coilcast.functions.times import seconds_between
from coilcast.operators.blocks import build_lookback_blocks
from coilcast.operators.cleaning import keys_not_null
from coilcast.operators.grouping import aggregate, keep_max_row
from coilcast.operators.panel import Panel


def profile_completeness(
    df: DataFrame, keys: Sequence[str], sensors: Sequence[str]
) -> DataFrame:
    """Count null, NaN and infinite values per group and sensor, with the finite min and max."""
    profiles = (
        f"""struct(
            {literal(sensor)} AS sensor,
            count(*) AS n_rows,
            count(*) - count({column}) AS n_null,
            count_if(isnan({column})) AS n_nan,
            count_if(abs({column}) = double('inf')) AS n_infinite,
            min({column}) FILTER (WHERE {is_finite(column)}) AS min_value,
            max({column}) FILTER (WHERE {is_finite(column)}) AS max_value)"""
        for sensor, column in zip(sensors, map(quoted, sensors))
    )
    grouped = aggregate(df, keys, f"array({comma_join(profiles)}) AS profiles")
    return grouped.selectExpr(*keys, "inline(profiles)")


def find_duplicate_timestamps(panel: Panel) -> DataFrame:
    """Return repeated timestamps per series. ``n_variants`` is 1 for exact duplicates."""
    variants = aggregate(
        panel.readings, [*panel.keys, "ts", *panel.values], "count(*) AS copies"
    )
    return aggregate(
        variants,
        [*panel.keys, "ts"],
        "sum(copies) AS n_rows",
        "count(*) AS n_variants",
        f"min({panel.target}) AS min_target",
        f"max({panel.target}) AS max_target",
    ).filter("n_rows > 1")


def count_irregular_windows(panel: Panel) -> DataFrame:
    """Return each series' modal and longest gap in seconds, and its count of irregular samples.

    A sample is regular only if all its gaps equal the modal gap. Counting evenly spaced samples by
    gap, alongside the gap frequencies, gives both results in one pass.
    """
    window = panel.config.window
    blocks, window_spec = build_lookback_blocks(
        panel, panel.rows.filter(f"n > {window}"), window
    )
    sample_spec = f"{window_spec} ROWS {window - 1} PRECEDING"
    is_uniform = f"pos >= {window} AND min(gap) OVER ({sample_spec}) = max(gap) OVER ({sample_spec})"
    gaps = (
        blocks.selectExpr(
            "*", f"{seconds_between(f'lag(ts) OVER ({window_spec})', 'ts')} AS gap"
        )
        .selectExpr("*", f"{is_uniform} AS is_even")
        .filter("own AND pos > 0")
    )
    by_gap = aggregate(
        gaps,
        [*panel.keys, "n", "gap"],
        "count(*) AS frequency",
        "count_if(is_even) AS n_even",
    )
    per_series = aggregate(
        by_gap,
        [*panel.keys, "n"],
        "max_by(struct(gap, n_even), struct(frequency, -gap)) FILTER (WHERE gap > 0) AS usual",
        "max(gap) AS longest_gap",
    )
    return per_series.selectExpr(
        *panel.keys,
        "usual.gap AS usual_gap",
        "longest_gap",
        f"n - {window} AS n_samples",
        f"n - {window} - coalesce(usual.n_even, 0) AS n_broken",
    )


def find_flatlined_channels(panel: Panel) -> DataFrame:
    """Return each series' channels that are constant for at least a full window and its label.

    ``n_frozen`` counts these samples, and ``first_ts`` and ``last_ts`` are label timestamps.
    """
    window = panel.config.window
    blocks, window_spec = build_lookback_blocks(panel, panel.rows, window)
    sample_spec = f"{window_spec} ROWS {window} PRECEDING"
    checks = (
        f"min({v}) OVER ({sample_spec}) = max({v}) OVER ({sample_spec})"
        for v in panel.values
    )
    samples = (
        blocks.selectExpr("*", f"array({comma_join(checks)}) AS frozen")
        .filter(f"own AND pos >= {window} AND array_contains(frozen, true)")
        .selectExpr(
            *panel.keys, "n", "ts", panel.per_channel("frozen[{0}] AS is_frozen")
        )
    )
    return aggregate(
        samples.filter("is_frozen"),
        [*panel.keys, "channel", f"n - {window} AS n_samples"],
        "count(*) AS n_frozen",
        "min(ts) AS first_ts",
        "max(ts) AS last_ts",
    )


def find_misspelled_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return series whose string keys differ from a larger series' only in case or padding.

    ``likely_<key>`` and ``likely_rows`` describe the largest series with the same normalised keys.
    """
    normalized = f"struct({comma_join(f'lower(trim({key})) AS {key}' for key in keys)}) AS spelling"
    row_counts = aggregate(df.filter(keys_not_null(keys)), keys, "count(*) AS n_rows")
    series = materialize(row_counts.selectExpr("*", normalized))
    aliases = [f"{key} AS likely_{key}" for key in keys] + ["n_rows AS likely_rows"]
    largest = keep_max_row(series, ["spelling"], ["n_rows", *keys]).selectExpr(
        "spelling", *aliases
    )
    return (
        series.join(largest, "spelling").filter("n_rows < likely_rows").drop("spelling")
    )
