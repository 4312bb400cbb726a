"""Data profiling jobs: completeness, duplicates, gaps, cycles and value ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coilcast.furnace import KEYS, SENSORS
from coilcast.operators.patterns import (
    resample_hourly,
    lag_correlations,
    summarise_reset_cycles,
)
from coilcast.operators.quality import (
    count_irregular_windows,
    profile_completeness,
    find_flatlined_channels,
    find_misspelled_keys,
    find_duplicate_timestamps,
)
from coilcast.operators.scaling import compute_holdout_leakage
from coilcast.operators.sketches import (
    count_active_series_by_day,
    estimate_channel_quantiles,
)
from coilcast.sources.plant import Plant


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile sensor completeness per pass, since selecting a sparse feature drops whole rows.

    All raw rows are counted, including invalid ones. Rows with a null pass form their own group.
    """
    return profile_completeness(
        Plant(spark, data_dir).table("coil_readings"), ["pass"], SENSORS
    )


def repeated_time_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate timestamps, which distort windows and force a daily forecast frequency."""
    return find_duplicate_timestamps(Plant(spark, data_dir).history())


def window_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the samples in each series that span an outage or a duplicate timestamp.

    These samples contain an interval other than the series' most frequent one, but the model
    assumes evenly spaced rows.
    """
    return count_irregular_windows(Plant(spark, data_dir).history())


def stuck_sensor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report channels that stay constant for entire samples, producing misleading training data."""
    return find_flatlined_channels(Plant(spark, data_dir).history())


def mistyped_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report likely misspelled series keys, whose readings never reach the correct coil's model."""
    return find_misspelled_keys(Plant(spark, data_dir).table("coil_readings"), KEYS)


def hourly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every series to an hourly grid, filling gaps of up to three hours.

    Windows over the grid cover equal durations. Filled hours have ``n_readings`` set to 0.
    """
    return resample_hourly(Plant(spark, data_dir).history(finite=True))


def cracking_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each coil's cycles between coke burn-offs, including the rise in pressure drop.

    A cycle starts whenever ``cracking_days`` decreases. Returns one row per coil and ``cycle_no``.
    """
    cycles_df = summarise_reset_cycles(
        Plant(spark, data_dir).history(finite=True), "cracking_days"
    )
    return cycles_df.withColumnRenamed("max_count", "max_days")


def feature_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's correlation with the target at every lag within the window.

    Useful for feature selection. Lags are measured in rows, and the correlation is undefined if
    either input is constant.
    """
    return lag_correlations(Plant(spark, data_dir).history())


def scaler_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where holdout extremes leak into a scaler fitted on the whole series.

    Per series and channel, ``n_outside`` counts holdout rows outside the training range.
    """
    return compute_holdout_leakage(Plant(spark, data_dir).history())


def approx_channel_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate channel quantiles per pass and fleet-wide, to show where outliers distort a scaler.

    Returns approximate 1st, 50th and 99th percentiles. Fleet-wide rows have a null pass.
    """
    quantiles = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    return estimate_channel_quantiles(
        Plant(spark, data_dir).history(finite=True), "pass", quantiles
    )


def approx_daily_series_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct coils with valid readings per day and over the trailing week.

    Coil counts are approximate, with about 1% error; ``n_rows`` is exact.
    """
    return count_active_series_by_day(Plant(spark, data_dir).history())
