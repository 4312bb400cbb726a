"""Generate forecasts from the saved models and refresh the published forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coilcast.folders import materialize, new_scratch_path
from coilcast.furnace import KEY_SCHEMA, KEYS, DEFAULT_SPEC, build_coil_spec
from coilcast.operators import outlook
from coilcast.operators.borrowing import assign_donor_models
from coilcast.operators.corrections import (
    apply_corrections,
    get_latest_messages,
    filter_valid_messages,
)
from coilcast.operators.forecasting import forecast, forecast_target
from coilcast.operators.models import filter_usable_models
from coilcast.operators.panel import Panel, filter_ready, skipped
from coilcast.operators.patterns import summarise_reset_levels
from coilcast.operators.replay import backtest_threshold_alerts
from coilcast.operators.scenarios import forecast_fixed_feature_scenarios
from coilcast.session import run_concurrently
from coilcast.sources.plant import Plant
from coilcast.sources.tables import KeyedTable, Table

_PUBLISHED_SCHEMA = (
    f"{KEY_SCHEMA}, step INT, ts TIMESTAMP_NTZ, prediction DOUBLE, refreshed BOOLEAN"
)


def recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every channel, not just the target, in scaled and original units.

    Returns one row per coil, ``step`` and ``channel``. No actual future feature values are used, so
    this shows the values that the model assumes for them.
    """
    panel, served_df = Plant(spark, data_dir).served_history()
    channels_expr = panel.per_channel(
        "predicted[{0}] AS scaled_value", "unscaled[{0}] AS prediction"
    )
    return forecast(panel, served_df, dated=False).selectExpr(
        *KEYS, "step", channels_expr
    )


def forecast_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each coil's chart data: recent actuals, their one-step predictions and the forecast.

    ``kind`` identifies the curve: ``actual``, ``backtest`` or ``forecast``.
    """
    return outlook.build_forecast_overlay(*Plant(spark, data_dir).scored_history())


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecasts with an error band derived from each coil's holdout errors.

    The band is ``prediction`` plus or minus ``margin``. It is indicative only and has no coverage
    guarantee.
    """
    return outlook.error_bands(*Plant(spark, data_dir).scored_history())


def pass_peak_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the coil with the highest forecast in each pass, which determines burn-off timing."""
    peaks_df = outlook.find_highest_peaks(*Plant(spark, data_dir).served_history())
    return peaks_df.withColumnRenamed("n_series", "n_coils")


def burn_off_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast when each coil will reach the pressure drop at which its coke is usually burnt off.

    That threshold, ``level``, is the mean of the final target values of its completed cycles.
    """
    panel, served_df = Plant(spark, data_dir).served_history()
    thresholds_df = summarise_reset_levels(panel, "cracking_days").withColumnRenamed(
        "n_resets", "n_burn_offs"
    )
    return outlook.find_first_crossings(panel, served_df, thresholds_df)


def burn_off_warning_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest burn-off warnings by replaying each past day with point-in-time data.

    Returns one row per coil and day, with the outlook as of that day's last reading and its
    ``outcome`` given the burn-offs that followed; see ``backtest_threshold_alerts``. Only the model
    is not point-in-time: the current one is used throughout.
    """
    plant = Plant(spark, data_dir)
    panel = plant.history()
    models_df = filter_usable_models(plant.store.current(), DEFAULT_SPEC.channels)
    series_models_df = panel.series_of_rows.select(*KEYS, "n").join(
        models_df.hint("merge"), panel.keys
    )
    backtest_df = backtest_threshold_alerts(panel, series_models_df, "cracking_days")
    return backtest_df.withColumnRenamed("level", "burn_off_level")


def feed_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each coil's pressure drop with the feed's ethane share held constant.

    Returns one row per coil, ``scenario`` and ``step``. ``feed_value`` is the coil's ``lowest``,
    ``latest`` or ``highest`` share, and ``base_prediction`` is the baseline forecast. The
    difference reflects associations that the model has learnt, which are not necessarily causal.
    """
    scenarios_df = forecast_fixed_feature_scenarios(
        *Plant(spark, data_dir).served_history(), "feed_c2h6"
    )
    return scenarios_df.withColumnRenamed("level", "feed_value")


def cold_start_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast coils that have no usable model with the best model from the same pass.

    All ``n_candidates`` models are evaluated on the coil's holdout. Each forecast row includes the
    selected model's ``model_id``, ``donor_coil`` and ``holdout_mse``. Coils in a pass with no
    usable model are omitted.
    """
    plant = Plant(spark, data_dir)
    history = plant.history()
    models_df = materialize(
        filter_usable_models(plant.store.current(), DEFAULT_SPEC.channels)
    )
    cold_start_df = history.census.join(
        history.readings, models_df.selectExpr(*KEYS), "left_anti"
    )
    panel = Panel(materialize(cold_start_df), DEFAULT_SPEC)
    donor_cols = ["n_candidates", "model_id", "donor_coil", "holdout_mse"]
    forecast_df = forecast(
        panel, assign_donor_models(panel, models_df, within=["pass"]), donor_cols
    )
    return forecast_df.selectExpr(*KEYS, "step", "ts", "prediction", *donor_cols)


def forecast_vs_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecasts made from the history with the readings that arrived afterwards.

    Returns one row per coil. Only steps whose timestamp exactly matches a message are evaluated;
    ``n_matched`` counts them.
    """
    plant = Plant(spark, data_dir)
    messages_df = filter_valid_messages(
        plant.table("reading_feed"), build_coil_spec(features=()), finite=True
    )
    actuals_df = get_latest_messages(messages_df, KEYS).selectExpr(
        *KEYS, "ts", "v0 AS actual"
    )
    return outlook.realised_errors(*plant.served_history(), actuals_df)


def forecast_stored_scaler(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast with each model's stored scaler, so that new extremes do not shift its inputs.

    Coils whose model has no stored scaler are written to ``skipped``, along with all other coils
    that cannot be forecast.
    """
    plant = Plant(spark, data_dir)
    panel = plant.history()
    series_df = materialize(plant.with_models(panel.series, stored_scaler=True))
    Table(spark, f"{output_dir or new_scratch_path(spark)}/skipped").replace(
        skipped(series_df, KEYS)
    )
    return forecast_target(panel, filter_ready(series_df))


def refresh_forecasts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish forecasts from the history once, then upsert new ones for coils with live messages.

    If a coil's messages make it ineligible, its forecast is deleted. Other coils' rows are not
    rewritten.
    """
    plant = Plant(spark, data_dir)
    path = f"{output_dir or new_scratch_path(spark)}/published_forecasts"
    published_table = KeyedTable(spark, path, KEYS, _PUBLISHED_SCHEMA)
    history = plant.history()

    def build_forecasts(panel: Panel, refreshed: bool) -> DataFrame:
        forecast_df = forecast_target(
            panel, filter_ready(plant.with_models(panel.series))
        )
        return forecast_df.selectExpr("*", f"{refreshed} AS refreshed")

    def build_corrected_panel() -> Panel:
        messages_df = filter_valid_messages(plant.table("reading_feed"), DEFAULT_SPEC)
        latest_df = materialize(get_latest_messages(messages_df, KEYS))
        affected_history_df = history.census.join(
            history.readings, latest_df.selectExpr(*KEYS).distinct()
        )
        return Panel(
            materialize(apply_corrections(affected_history_df, latest_df, KEYS)),
            DEFAULT_SPEC,
        )

    _, corrected_panel = run_concurrently(
        spark,
        lambda: published_table.upsert(build_forecasts(history, False), "history"),
        build_corrected_panel,
    )
    published_table.upsert(
        build_forecasts(corrected_panel, True), withdraw=corrected_panel.series
    )
    return published_table.read()
