"""Views derived from forecasts: chart data, error bands, peaks and comparisons with actuals."""

from __future__ import annotations

from pyspark.sql import DataFrame

from coilcast.operators.blocks import RowRange
from coilcast.operators.forecasting import forecast
from coilcast.operators.grouping import aggregate
from coilcast.operators.panel import Panel
from coilcast.operators.scoring import score


def build_forecast_overlay(panel: Panel, series_models: DataFrame) -> DataFrame:
    """Return chart data: recent holdout ``actual`` and ``backtest`` values and the ``forecast``."""
    recent_range = RowRange(f"greatest(split, n - {panel.config.tail_rows})", "n")
    history = score(panel, series_models, recent_range).selectExpr(
        *panel.keys,
        "pos",
        "ts",
        "stack(2, 'actual', actual, 'backtest', prediction) AS (kind, target_value)",
    )
    forecasts = forecast(panel, series_models, ["n"]).selectExpr(
        *panel.keys,
        "'forecast' AS kind",
        "n - 1 + step AS pos",
        "ts",
        "prediction AS target_value",
    )
    return forecasts.unionByName(history)


def error_bands(
    panel: Panel, series_models: DataFrame, percentile: int = 90
) -> DataFrame:
    """Return forecasts with a ``margin``: a percentile of absolute holdout error times sqrt(step).

    The percentile is exact. It is selected by rank, which avoids collecting a series' errors.
    """
    series_models = panel.census.settled(series_models)
    errors = score(panel, series_models).selectExpr(
        *panel.keys, "abs(prediction - actual) AS miss"
    )
    ranked = panel.census.number(panel.census.settled(errors), ["miss"])
    quantiles = ranked.filter(f"pos = ({percentile} * n - 1) DIV 100").selectExpr(
        *panel.keys, "miss"
    )
    with_quantiles = series_models.join(quantiles.hint("merge"), panel.keys)
    return forecast(panel, with_quantiles, ["miss"], dated=False).selectExpr(
        *panel.keys, "step", "prediction", "miss * sqrt(step) AS margin"
    )


def find_highest_peaks(panel: Panel, series_models: DataFrame) -> DataFrame:
    """Group by all keys but the last and return the series with the highest forecast peak."""
    *group_keys, last_key = panel.keys
    forecasts = forecast(panel, series_models, ["last_actual"], dated=False)
    peaks = aggregate(
        forecasts, [*panel.keys, "last_actual"], "max(prediction) AS peak"
    )
    top_expr = f"min_by(struct({last_key}, peak, last_actual), struct(-peak, {last_key})) AS leader"
    groups = aggregate(
        peaks, group_keys, top_expr, "count(*) AS n_series", "avg(peak) AS mean_peak"
    )
    return groups.selectExpr(
        *group_keys,
        f"leader.{last_key}",
        "n_series",
        "leader.peak AS peak_prediction",
        "leader.last_actual",
        "mean_peak",
    )


def realised_errors(
    panel: Panel, series_models: DataFrame, actuals: DataFrame
) -> DataFrame:
    """Compute forecast errors per series. ``actuals`` has one ``actual`` per series and ``ts``."""
    forecasts = forecast(panel, series_models).selectExpr(
        *panel.keys, "ts", "prediction"
    )
    return aggregate(
        forecasts.join(actuals, [*panel.keys, "ts"], "left"),
        panel.keys,
        "count(actual) AS n_matched",
        "avg(abs(prediction - actual)) AS mae",
        "max(abs(prediction - actual)) AS max_error",
    )


def find_first_crossings(
    panel: Panel, series_models: DataFrame, limits: DataFrame
) -> DataFrame:
    """For each row of ``limits``, add the step and time the forecast first reaches ``level``."""
    limit_cols = [column for column in limits.columns if column not in panel.keys]
    forecasts = forecast(
        panel, series_models.join(limits.hint("merge"), panel.keys), limit_cols
    )
    return aggregate(
        forecasts,
        [*panel.keys, *limit_cols],
        "max(prediction) AS peak_prediction",
        "min(step) FILTER (WHERE prediction >= level) AS due_step",
        "min(ts) FILTER (WHERE prediction >= level) AS due_ts",
    )
