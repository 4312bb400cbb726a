"""Apply the forecaster to business tables by aggregating keyed records into time series."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from coilcast.folders import materialize
from coilcast.functions.numbers import all_finite
from coilcast.functions.times import hour_start, start_of_day
from coilcast.operators.blocks import TRAINING_RANGE
from coilcast.operators.forecasting import forecast_target
from coilcast.operators.grouping import aggregate
from coilcast.operators.panel import Panel, filter_ready
from coilcast.operators.scoring import compute_fit_metrics
from coilcast.operators.training import fit_models
from coilcast.settings import Cadence, ForecastConfig, SeriesSpec


def fit_and_forecast(
    df: DataFrame, spec: SeriesSpec, config: ForecastConfig
) -> DataFrame:
    """Return forecasts and ``train_mse`` for the series in ``df``, without saving the models."""
    panel = Panel.from_table(materialize(df), spec, config)
    models_df = fit_models(panel, filter_ready(panel.series), materialize)
    metrics_df = compute_fit_metrics(
        panel, models_df, stretch=TRAINING_RANGE
    ).selectExpr(*panel.keys, "train_mse")
    return forecast_target(panel, models_df).join(metrics_df, panel.keys)


def monthly_revenue_forecast(
    spark: SparkSession, data_dir: str, config: ForecastConfig = ForecastConfig()
) -> DataFrame:
    """Forecast revenue per return flag and line status.

    The inputs are monthly quantity, line count and revenue.
    """
    spec = SeriesSpec(
        ("l_returnflag", "l_linestatus"), "month", ("quantity", "n_lines"), "revenue"
    )
    line_items_df = spark.read.parquet(f"{data_dir}/lineitem.parquet")
    month_expr = start_of_day("trunc(CAST(l_shipdate AS DATE), 'MM')")
    monthly_df = aggregate(
        line_items_df.filter(all_finite(["l_quantity", "l_extendedprice"])),
        [*spec.keys, f"{month_expr} AS month"],
        "sum(l_quantity) AS quantity",
        "count(*) AS n_lines",
        "sum(l_extendedprice) AS revenue",
    )
    return fit_and_forecast(
        monthly_df, spec, replace(config, cadence=Cadence("month_start"))
    )


def hourly_event_forecast(
    spark: SparkSession, data_dir: str, config: ForecastConfig = ForecastConfig()
) -> DataFrame:
    """Forecast total value per event type from hourly event counts, peak values and totals."""
    spec = SeriesSpec(
        ("event_type",), "hour", ("n_events", "peak_value"), "total_value"
    )
    events_df = spark.read.parquet(f"{data_dir}/events.parquet")
    hourly_df = aggregate(
        events_df.filter(all_finite(["value"])),
        [*spec.keys, f"{hour_start('ts')} AS hour"],
        "count(*) AS n_events",
        "max(value) AS peak_value",
        "sum(value) AS total_value",
    )
    return fit_and_forecast(
        hourly_df, spec, replace(config, cadence=Cadence.every(timedelta(hours=1)))
    )
