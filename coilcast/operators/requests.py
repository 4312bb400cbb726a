"""Serve forecast requests in bulk, each with its own series, channels, window and horizon.

A ``catalog`` is a ``SeriesSpec`` whose channels list every sensor that a request may reference and
whose target is the default for requests that do not specify one.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coilcast.folders import materialize
from coilcast.functions.text import comma_join, literal, string_array, words
from coilcast.operators.cadence import describe_tails
from coilcast.operators.cleaning import (
    keys_not_null,
    parse_times,
    select_channels,
    value_columns,
)
from coilcast.operators.forecasting import forecast_from_origins
from coilcast.operators.grouping import aggregate
from coilcast.operators.models import IS_VALID_MODEL, NETWORK_COLUMNS
from coilcast.operators.panel import validate_series, filter_ready
from coilcast.operators.skew import KeyStats
from coilcast.operators.windows import collect_window_sql
from coilcast.session import run_concurrently
from coilcast.settings import ForecastConfig, SeriesSpec

_STEPS_PER_CHUNK = 65_536


class ServedRequests(NamedTuple):
    forecasts: DataFrame
    skipped: DataFrame


def resolve_options(
    requests_df: DataFrame,
    catalog: SeriesSpec,
    defaults: ForecastConfig = ForecastConfig(),
) -> DataFrame:
    """Apply defaults, derive each request's ``channels`` and run the checks that need no readings."""
    target_expr = f"coalesce(target_name, {literal(catalog.target)})"
    unknown_channels = f"array_except(channels, {string_array(catalog.channels)})"
    return requests_df.selectExpr(
        "request_id",
        *catalog.keys,
        "if(train_flag = 0, 'predict', 'train') AS run_mode",
        f"coalesce(in_window, {defaults.window}) AS in_window",
        f"coalesce(future_steps, {defaults.horizon}) AS future_steps",
        f"array_append({words('in_features')}, {target_expr}) AS channels",
    ).selectExpr(
        "*",
        f"""CASE
            WHEN in_window < 1 THEN 'bad_window'
            WHEN future_steps < 1 THEN 'bad_steps'
            WHEN size({unknown_channels}) > 0 THEN 'unknown_column'
            WHEN NOT {keys_not_null(catalog.keys)} THEN 'no_series'
            ELSE 'ok' END AS status""",
    )


def flag_missing_series(
    resolved_df: DataFrame, source_df: DataFrame, catalog: SeriesSpec
) -> DataFrame:
    """Mark requests as ``no_series`` if their keys match no row of ``source_df``, valid or not."""
    keys = catalog.keys
    pending_df = filter_ready(resolved_df)
    known_keys_df = (
        source_df.selectExpr(*keys).distinct().selectExpr("*", "'ok' AS verdict")
    )
    joined_df = KeyStats.take(pending_df, keys).join(pending_df, known_keys_df, "left")
    flagged_df = joined_df.withColumn(
        "status", F.expr("coalesce(verdict, 'no_series')")
    ).drop("verdict")
    return resolved_df.filter("status != 'ok'").unionByName(flagged_df)


def extract_sensor_readings(source_df: DataFrame, catalog: SeriesSpec) -> DataFrame:
    """Return readings with non-null keys and a valid timestamp, with values in a ``sensors`` array."""
    keys = catalog.keys
    return (
        parse_times(select_channels(source_df, catalog).filter(keys_not_null(keys)))
        .filter("ts IS NOT NULL")
        .selectExpr(
            *keys,
            "ts",
            f"array({comma_join(value_columns(catalog.channels))}) AS sensors",
        )
    )


def compute_table_key_stats(source_df: DataFrame, catalog: SeriesSpec) -> KeyStats:
    """Compute key statistics from the key columns only; invalid rows cause a safe overestimate."""
    return KeyStats.take(source_df.filter(keys_not_null(catalog.keys)), catalog.keys)


def compute_join_key_stats(
    source_df: DataFrame, selections_df: DataFrame, catalog: SeriesSpec
) -> KeyStats:
    """Compute key statistics for the join output: each series' readings times its selections."""
    keys = list(catalog.keys)
    reading_counts_df = aggregate(source_df, keys, "count(*) AS n_readings")
    counts_df = reading_counts_df.join(
        aggregate(selections_df, keys, "count(*) AS n_choices"), keys
    )
    return KeyStats.from_counts(
        counts_df.selectExpr(*keys, "n_readings * n_choices AS n"), keys
    )


def select_channel_vectors(
    source_df: DataFrame,
    selections_df: DataFrame,
    catalog: SeriesSpec,
    key_stats: KeyStats,
) -> DataFrame:
    """Join each row of ``selections_df`` to its series' readings that have all of its ``channels``."""
    index_expr = f"int(array_position({string_array(catalog.channels)}, name)) - 1"
    indexed_df = selections_df.selectExpr(
        "*", f"transform(channels, name -> {index_expr}) AS picks"
    )
    return (
        key_stats.pair(
            extract_sensor_readings(source_df, catalog), indexed_df.drop("channels")
        )
        .selectExpr("*", f"{_select_sensors_sql('sensors')} AS channel_values")
        .filter("NOT array_contains(channel_values, double('nan'))")
    )


def _select_sensors_sql(array_col: str) -> str:
    return f"transform(picks, pick -> get({array_col}, pick))"


def serve_requests(
    resolved_df: DataFrame,
    source_df: DataFrame,
    models_df: DataFrame,
    catalog: SeriesSpec,
    config: ForecastConfig = ForecastConfig(),
) -> ServedRequests:
    """Generate forecasts for resolved requests using each series' model in ``models_df``.

    A request's channels must match the model's, so a series' readings are prepared once regardless
    of how many requests reference it. It is forecast once per window size, up to the longest horizon.
    """
    keys = list(catalog.keys)
    pending_df = filter_ready(resolved_df)
    variant_keys = [*keys, "in_window", "channels"]
    variants_df = aggregate(
        pending_df, variant_keys, "max(future_steps) AS horizon", "count(*) AS n"
    )
    model_status_df = materialize(_validate_models(variants_df, models_df, keys))
    (series_status_df, origins_df), key_stats = run_concurrently(
        source_df.sparkSession,
        lambda: _prepare_forecast_origins(
            filter_ready(model_status_df), source_df, catalog, config
        ),
        lambda: KeyStats.from_counts(model_status_df, variant_keys),
    )

    networks_df = models_df.selectExpr(*keys, *NETWORK_COLUMNS).hint("merge")
    variant_forecasts_df = forecast_from_origins(
        origins_df.join(networks_df, keys), variant_keys
    )
    steps_df = variant_forecasts_df.selectExpr(
        *variant_keys, "step", "ts", "prediction"
    ).hint("merge")
    forecasts_df = key_stats.join(
        _explode_steps(pending_df, filter_ready(series_status_df), key_stats),
        steps_df,
        also=["step"],
    )

    status_expr = (
        "if(status = 'ok', coalesce(verdict, 'no_readings'), status) AS status"
    )
    failures_df = (
        model_status_df.join(
            series_status_df.selectExpr(*variant_keys, "status AS verdict"),
            variant_keys,
            "left",
        )
        .selectExpr(*variant_keys, status_expr)
        .filter("status != 'ok'")
    )
    skipped_df = resolved_df.filter("status != 'ok'").unionByName(
        key_stats.join(pending_df.drop("status"), failures_df)
    )
    return ServedRequests(
        forecasts_df.selectExpr("request_id", "step", "ts", "prediction"),
        skipped_df.selectExpr("request_id", *keys, "status AS reason"),
    )


def _explode_steps(
    requests_df: DataFrame, servable_df: DataFrame, key_stats: KeyStats
) -> DataFrame:
    """Explode each servable request into one row per ``step``, in chunks to bound array size."""
    last_step = f"least(first_step + {_STEPS_PER_CHUNK - 1}, future_steps)"
    return (
        key_stats.join(requests_df, servable_df.selectExpr(*key_stats.keys))
        .selectExpr(
            "*",
            f"explode(sequence(1L, future_steps, {_STEPS_PER_CHUNK})) AS first_step",
        )
        .selectExpr(
            "*", f"explode(sequence(int(first_step), int({last_step}))) AS step"
        )
    )


def _validate_models(
    variants_df: DataFrame, models_df: DataFrame, keys: list[str]
) -> DataFrame:
    model_info_df = models_df.selectExpr(
        *keys, "channels AS model_channels", f"{IS_VALID_MODEL} AS is_sound"
    )
    return variants_df.join(model_info_df.hint("merge"), keys, "left").selectExpr(
        *variants_df.columns,
        """CASE
            WHEN is_sound IS NULL THEN 'no_model'
            WHEN NOT is_sound THEN 'unsound'
            WHEN NOT model_channels <=> channels THEN 'channel_mismatch'
            ELSE 'ok' END AS status""",
    )


def _prepare_forecast_origins(
    variants_df: DataFrame,
    source_df: DataFrame,
    catalog: SeriesSpec,
    config: ForecastConfig,
) -> tuple[DataFrame, DataFrame]:
    """Return the variants with their readings' status, and forecast origins for the servable ones.

    The status depends only on counts and min/max, so no rows are collected for a rejected variant.
    """
    keys = list(catalog.keys)
    sensor_indices = range(len(catalog.channels))
    variant_keys = [*keys, "in_window", "channels"]
    tail_length = f"{config.tail_windows}L * in_window"
    key_stats = compute_table_key_stats(source_df, catalog)
    selections_df = variants_df.selectExpr(*keys, "channels").distinct()
    vectors_df = materialize(
        select_channel_vectors(source_df, selections_df, catalog, key_stats)
    )

    bounds_df = aggregate(
        vectors_df,
        [*keys, "picks"],
        "count(*) AS n",
        f"array({comma_join(f'min(sensors[{index}])' for index in sensor_indices)}) AS least",
        f"array({comma_join(f'max(sensors[{index}])' for index in sensor_indices)}) AS most",
    ).selectExpr(
        *keys,
        "n",
        f"{_select_sensors_sql('least')} AS lo",
        f"{_select_sensors_sql('most')} AS hi",
    )
    variant_stats_df = variants_df.selectExpr(*variant_keys, "horizon").join(
        bounds_df.hint("merge"), keys
    )
    series_status_df = materialize(
        validate_series(variant_stats_df, config.holdout_ratio)
    )

    servable_df = filter_ready(series_status_df)
    max_tail_df = aggregate(servable_df, keys, f"max({tail_length}) AS longest_tail")
    readings_df = key_stats.join(vectors_df.drop("sensors", "picks"), max_tail_df)
    tails_df = (
        key_stats.number(readings_df, ["ts", "channel_values"])
        .filter("n - pos <= longest_tail")
        .selectExpr(*keys, "ts", "channel_values", "n - 1 - pos AS age")
        .join(servable_df.selectExpr(*variant_keys), keys)
        .filter(f"age < {tail_length}")
    )
    last_rows_expr = f"{collect_window_sql('channel_values', 'in_window')} AS last_rows"
    return series_status_df, describe_tails(
        tails_df, variant_keys, last_rows_expr
    ).join(servable_df.hint("merge"), variant_keys)
