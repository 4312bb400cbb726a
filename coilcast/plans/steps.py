"""Intermediate stages of the main job, for debugging unexpected forecasts or dropped rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coilcast.folders import new_scratch_path
from coilcast.functions.numbers import unscaled
from coilcast.functions.text import comma_join
from coilcast.furnace import (
    ALL_SENSORS_SPEC,
    KEY_SCHEMA,
    KEYS,
    DEFAULT_SPEC,
    build_coil_spec,
)
from coilcast.operators import cleaning, windows
from coilcast.operators.forecasting import forecast_target
from coilcast.operators.panel import Panel, filter_ready
from coilcast.operators.scaling import scale_rows, unscale_rows
from coilcast.operators.scoring import score
from coilcast.plans.forecast_job import forecast_from_saved
from coilcast.plans.retraining import training_curve
from coilcast.settings import ForecastConfig
from coilcast.sources.exports import Exports
from coilcast.sources.forecast_files import read_forecast_csv, write_forecast_csv
from coilcast.sources.model_store import ModelStore
from coilcast.sources.plant import Plant
from coilcast.sources.run_log import RunLog

_CHANNEL_EXPRS = cleaning.alias_channels(DEFAULT_SPEC.channels)


def exported_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the well-formed export lines with all ten sensors, before any cleaning."""
    return Exports(
        Plant(spark, data_dir).table("export_lines"), ALL_SENSORS_SPEC
    ).scan()


def selected_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the keys, unparsed timestamp, features and target from every raw row."""
    selected_df = cleaning.select_channels(
        Plant(spark, data_dir).table("coil_readings"), DEFAULT_SPEC
    )
    return selected_df.selectExpr(*KEYS, "ts", *_CHANNEL_EXPRS)


def parsed_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw timestamp string with its parsed value, which is null if invalid."""
    raw_df = Plant(spark, data_dir).table("coil_readings")
    return cleaning.parse_times(raw_df.selectExpr(*KEYS, "ts AS logged_ts", "ts"))


def complete_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned readings without writing any output."""
    return (
        Plant(spark, data_dir)
        .history()
        .readings.selectExpr(*KEYS, "ts", *_CHANNEL_EXPRS)
    )


def series_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys of all series with at least one clean reading."""
    return Plant(spark, data_dir).history().series.selectExpr(*KEYS)


def fleet_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with a run's counts of series, clean rows, channels and samples."""
    panel = Plant(spark, data_dir).history()
    return panel.series.selectExpr(
        "count(*) AS n_series",
        "count_if(status = 'ok') AS n_trainable",
        "coalesce(sum(n), 0) AS n_rows",
        f"{len(panel.channels)} AS n_channels",
        "coalesce(sum(split - in_window) FILTER (WHERE status = 'ok'), 0) AS train_samples",
        "coalesce(sum(n - split) FILTER (WHERE status = 'ok'), 0) AS holdout_samples",
    )


def requested_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean readings of every series referenced by a forecast request."""
    plant = Plant(spark, data_dir)
    panel = plant.history()
    requested_keys_df = plant.table("forecast_requests").selectExpr(*KEYS).distinct()
    return panel.census.join(panel.readings, requested_keys_df).selectExpr(
        *KEYS, "ts", *_CHANNEL_EXPRS
    )


def channel_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean reading as a model input vector, with the target last."""
    panel = Plant(spark, data_dir).history()
    return panel.readings.selectExpr(
        *KEYS, "ts", f"array({comma_join(panel.values)}) AS vector"
    )


def ordered_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean reading with its position in its series."""
    return (
        Plant(spark, data_dir)
        .history()
        .rows.selectExpr(*KEYS, "pos", "ts", *_CHANNEL_EXPRS)
    )


def ordered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid feed message with its position in its series.

    Timestamp ties are broken by ``sent_at``, so a correction sorts after the original reading
    regardless of their values.
    """
    feed_df = Plant(spark, data_dir).table("reading_feed")
    ordered_df = Panel.from_table(feed_df, build_coil_spec(tiebreak="sent_at")).rows
    return ordered_df.selectExpr(*KEYS, "pos", "ts", "_tie AS sent_at", *_CHANNEL_EXPRS)


def restored_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the trainable series through the scaler to expose precision loss from outliers."""
    panel = Plant(spark, data_dir).history()
    restored_df = unscale_rows(
        panel, scale_rows(panel, filter_ready(panel.series_of_rows))
    )
    return restored_df.selectExpr(*KEYS, "pos", "ts", *_CHANNEL_EXPRS)


def samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input windows and labels that the main job uses for training and evaluation."""
    panel = Plant(spark, data_dir).history()
    return windows.build_sliding_window_samples(
        panel, filter_ready(panel.series_of_rows)
    )


def fitted_models(
    spark: SparkSession, data_dir: str, config: ForecastConfig = ForecastConfig()
) -> DataFrame:
    """Train on the exports, starting from an empty store, and return the models and scalers."""
    scratch_dir = new_scratch_path(spark)
    training_curve(spark, data_dir, scratch_dir, config)
    models_df = ModelStore(spark, f"{scratch_dir}/models", KEY_SCHEMA).current()
    return models_df.drop("model_id", "saved_at", "in_window")


def logged_metrics(
    spark: SparkSession, data_dir: str, config: ForecastConfig = ForecastConfig()
) -> DataFrame:
    """Train on the exports and return the training and holdout losses logged for each series."""
    scratch_dir = new_scratch_path(spark)
    training_curve(spark, data_dir, scratch_dir, config)
    run_log = RunLog(spark, f"{scratch_dir}/tracking", KEYS)
    metrics_df = run_log.runs.read().join(run_log.metrics.read(), "run_id")
    return metrics_df.selectExpr(*KEYS, "metric_name", "step", "metric_value")


def logged_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast from the saved models and return the settings logged for each series."""
    scratch_dir = new_scratch_path(spark)
    forecast_from_saved(spark, data_dir, scratch_dir)
    runs_df = RunLog(spark, f"{scratch_dir}/tracking", KEYS).runs.read()
    return runs_df.drop("run_id", "started_at", "ended_at")


def copied_saves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the saved models to a writable store, as retraining does, and read them all back."""
    return (
        Plant(spark, data_dir)
        .copy_of_store(new_scratch_path(spark))
        .saves()
        .drop("in_window")
    )


def current_saves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current saved model for each series, including its weights."""
    return Plant(spark, data_dir).store.current_in_place().drop("in_window")


def holdout_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-step-ahead predictions for all channels of each holdout row, in original units."""
    panel, models_df = Plant(spark, data_dir).scored_history()
    prediction_exprs = cleaning.alias_channels(
        panel.channels, unscaled("predicted[{0}]", "{0}")
    )
    return score(panel, models_df, carry=["lo", "span"]).selectExpr(
        *KEYS, "pos", "ts", *prediction_exprs
    )


def holdout_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actuals and one-step predictions per holdout row and channel, in original units."""
    panel, models_df = Plant(spark, data_dir).scored_history()
    pairs_expr = panel.per_channel(
        "reading[{0}] AS actual", unscaled("predicted[{0}]", "{0}") + " AS prediction"
    )
    return score(panel, models_df, carry=["lo", "span"]).selectExpr(
        *KEYS, "pos", "ts", pairs_expr
    )


def forecast_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the saved models' forecast to CSV and read it back."""
    path = new_scratch_path(spark)
    write_forecast_csv(
        forecast_target(*Plant(spark, data_dir).served_history()), KEYS, path
    )
    return read_forecast_csv(spark, path, KEY_SCHEMA)
