"""On-demand forecast jobs: validate raw user requests, extract their data and serve them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coilcast.folders import new_scratch_path
from coilcast.furnace import ALL_SENSORS_SPEC
from coilcast.operators import requests
from coilcast.operators.panel import filter_ready
from coilcast.session import run_concurrently
from coilcast.sources.plant import Plant
from coilcast.sources.tables import Table


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's options, with defaults applied, and its validation status.

    ``status`` is ``bad_window``, ``bad_steps``, ``unknown_column``, ``no_series`` or ``ok``.
    """
    plant = Plant(spark, data_dir)
    resolved_df = requests.resolve_options(
        plant.table("forecast_requests"), ALL_SENSORS_SPEC
    )
    validated_df = requests.flag_missing_series(
        resolved_df, plant.table("coil_readings"), ALL_SENSORS_SPEC
    )
    return validated_df.drop(*ALL_SENSORS_SPEC.keys)


def request_series_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested coil's readings as vectors of the selected channels, target last.

    Only the selected channels must be present, so requests for one coil can return different rows.
    """
    plant = Plant(spark, data_dir)
    # Window and horizon do not affect an extract, so null them out to skip their validation.
    requests_df = plant.table("forecast_requests").selectExpr(
        "* EXCEPT (in_window, future_steps)",
        "NULL AS in_window",
        "NULL AS future_steps",
    )
    valid_requests_df = filter_ready(
        requests.resolve_options(requests_df, ALL_SENSORS_SPEC)
    )
    readings_df = plant.table("coil_readings")
    key_stats = requests.compute_join_key_stats(
        readings_df, valid_requests_df, ALL_SENSORS_SPEC
    )
    vectors_df = requests.select_channel_vectors(
        readings_df, valid_requests_df, ALL_SENSORS_SPEC, key_stats
    )
    return vectors_df.selectExpr("request_id", "ts", "channel_values")


def forecast_on_request(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Serve all predict-only requests in one run, and report those that cannot be served.

    The output is sorted by ``request_id`` rather than partitioned by it, so a filter on that column
    reads a single row group without creating one small file per request.
    """
    plant = Plant(spark, data_dir)
    base_dir = output_dir or new_scratch_path(spark)
    resolved_df = requests.resolve_options(
        plant.table("forecast_requests"), ALL_SENSORS_SPEC
    )
    result = requests.serve_requests(
        resolved_df.filter("run_mode = 'predict'"),
        plant.table("coil_readings"),
        plant.store.current(),
        ALL_SENSORS_SPEC,
    )
    sorted_df = result.forecasts.orderBy("request_id", "step")
    written_df, _ = run_concurrently(
        spark,
        lambda: Table(spark, f"{base_dir}/request_forecasts").replace(sorted_df),
        lambda: Table(spark, f"{base_dir}/skipped_requests").replace(result.skipped),
    )
    return written_df
