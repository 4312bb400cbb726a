"""Min-max scaling per series and channel, and diagnostics for scaler fit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coilcast.folders import materialize
from coilcast.functions.numbers import all_finite, scaling_range, scaled, unscaled
from coilcast.functions.text import comma_join
from coilcast.operators.grouping import aggregate
from coilcast.operators.panel import Panel, validate_series, filter_ready


def scale_rows(panel: Panel, scalers_df: DataFrame, *carry: str) -> DataFrame:
    """Scale the ordered rows of the series in ``scalers_df``, passing through its ``carry`` columns."""
    joined_df = panel.census.join(
        panel.rows, scalers_df.selectExpr(*panel.keys, "lo", "span", *carry)
    )
    return joined_df.withColumns(
        {v: F.expr(scaled(v, i)) for i, v in enumerate(panel.values)}
    )


def unscale_rows(panel: Panel, scaled_df: DataFrame) -> DataFrame:
    """Invert ``scale_rows``, restoring the original units."""
    return scaled_df.withColumns(
        {v: F.expr(unscaled(v, i)) for i, v in enumerate(panel.values)}
    )


def compute_training_statistics(panel: Panel) -> DataFrame:
    """Compute each channel's ``train_lo``, ``train_hi`` and ``train_mean`` over the training rows."""
    agg_aliases = {"min": "train_lo", "max": "train_hi", "avg": "train_mean"}
    return aggregate(
        panel.rows.filter("pos < split"),
        panel.keys,
        *[
            f"array({comma_join(f'{agg}({value})' for value in panel.values)}) AS {name}"
            for agg, name in agg_aliases.items()
        ],
    )


def with_training_scaler(panel: Panel, series_df: DataFrame) -> DataFrame:
    """Refit the scalers in ``series_df`` on training rows only, to prevent holdout leakage."""
    joined_df = series_df.join(compute_training_statistics(panel), panel.keys, "left")
    span_expr = f"zip_with(train_lo, train_hi, (least, most) -> {scaling_range('least', 'most')})"
    scaler_cols = {
        "lo": F.expr("train_lo"),
        "hi": F.expr("train_hi"),
        "span": F.expr(span_expr),
    }
    return joined_df.withColumns(scaler_cols).selectExpr(*series_df.columns)


def compute_holdout_leakage(panel: Panel) -> DataFrame:
    """Compare the training-only and full-history scalers per series and channel.

    ``n_outside`` counts the holdout rows outside the training range.
    """

    def build_array_expr(template: str) -> str:
        return f"array({comma_join(template.format(index) for index in range(len(panel.values)))})"

    comparison_df = aggregate(
        panel.census.join(
            panel.rows.filter("pos >= split"), compute_training_statistics(panel)
        ),
        [*panel.keys, "n", "train_lo", "train_hi"],
        build_array_expr("least(min(v{0}), train_lo[{0}])") + " AS lo",
        build_array_expr("greatest(max(v{0}), train_hi[{0}])") + " AS hi",
        build_array_expr("count_if(v{0} NOT BETWEEN train_lo[{0}] AND train_hi[{0}])")
        + " AS n_outside",
    ).selectExpr("*", f"{panel.config.window} AS in_window")
    return filter_ready(
        validate_series(comparison_df, panel.config.holdout_ratio)
    ).selectExpr(
        *panel.keys,
        panel.per_channel(
            "train_lo[{0}] AS train_lo",
            scaling_range("train_lo[{0}]", "train_hi[{0}]") + " AS train_span",
            "lo[{0}] AS lo",
            "span[{0}] AS span",
            "n_outside[{0}] AS n_outside",
        ),
    )


def compute_out_of_range_stats(
    panel: Panel, scalers_df: DataFrame, *carry: str
) -> DataFrame:
    """Summarize, per series, the readings that fall outside [0, 1] when scaled with ``scalers_df``.

    ``n_outside`` counts readings with any channel out of range; ``n_below``, ``n_above``,
    ``min_scaled`` and ``max_scaled`` are arrays with one entry per channel. ``is_finite`` is true
    if all readings are finite.
    """
    # Without the model weights, the scalers may be small enough to broadcast and avoid a shuffle.
    lookup_df = materialize(scalers_df.selectExpr(*panel.keys, "lo", "span", *carry))
    scaled_df = panel.census.join(panel.readings, lookup_df).selectExpr(
        *panel.keys,
        *carry,
        f"{all_finite(panel.values)} AS is_finite",
        *[
            f"{scaled(value, index)} AS {value}"
            for index, value in enumerate(panel.values)
        ],
    )
    agg_templates = {
        "n_below": "count_if({} < 0)",
        "n_above": "count_if({} > 1)",
        "min_scaled": "min({})",
        "max_scaled": "max({})",
    }
    is_out_of_range = " OR ".join(
        f"{value} < 0 OR {value} > 1" for value in panel.values
    )
    return aggregate(
        scaled_df,
        [*panel.keys, *carry],
        "count(*) AS n_rows",
        f"count_if({is_out_of_range}) AS n_outside",
        "every(is_finite) AS is_finite",
        *[
            f"array({comma_join(map(agg.format, panel.values))}) AS {name}"
            for name, agg in agg_templates.items()
        ],
    )
