"""Impute missing channel values with predictions from each series' network.

Incomplete readings that follow the same complete reading share an input window, so a million-row
sensor outage needs only one prediction. Finding that window requires only skew-safe row numbering.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from coilcast.folders import materialize
from coilcast.network.lstm import forecast_recursive
from coilcast.operators.blocks import FULL_RANGE, get_packed_block_size, pack_blocks
from coilcast.operators.cleaning import (
    keys_not_null,
    alias_channels,
    parse_times,
    select_channels,
    time_columns,
    value_columns,
)
from coilcast.operators.grouping import aggregate
from coilcast.operators.models import NETWORK_COLUMNS, attach_models, load_network
from coilcast.operators.panel import Panel, filter_ready
from coilcast.operators.skew import KeyStats
from coilcast.operators.tasks import Columns, Record, map_records
from coilcast.settings import ForecastConfig, SeriesSpec


def impute_missing_values(
    df: DataFrame,
    spec: SeriesSpec,
    models: DataFrame,
    config: ForecastConfig = ForecastConfig(),
) -> DataFrame:
    """Return all readings with keys and a valid timestamp, imputing nulls and NaNs where possible.

    Each row has the keys, ``pos`` (ordered by time, then by values with missing ones last), ``ts``,
    ``status``, ``n_absent`` and the channels by name. ``status`` is

    * ``complete`` if no value was missing;
    * ``filled`` if the missing channels were predicted from the last window of complete readings at
      earlier timestamps, however old, using the series' current model in ``models``;
    * ``unfilled``, with those channels null, if there is no such window or the series' complete
      readings could not be forecast.

    Existing values never change, and imputed readings are excluded from windows and scalers.
    """
    keys = list(spec.keys)
    values = value_columns(spec.channels)
    key_stats = KeyStats.take(
        select_channels(df, spec).filter(keys_not_null(keys)), keys
    )
    readings = materialize(_order_for_imputation(df, spec, key_stats))
    complete = readings.filter("is_complete")
    # ``n_before`` counts the complete readings that precede an incomplete one in ``_turn`` order.
    incomplete = materialize(
        key_stats.number(readings.filter("NOT is_complete"), ["_turn"]).selectExpr(
            *readings.columns, "_turn - pos AS n_before"
        )
    )
    outage_keys = [*keys, "n_before"]
    outages = aggregate(incomplete, outage_keys, "count(*) AS n")
    panel = Panel(
        complete.selectExpr(*keys, *time_columns(spec), *values), spec, config
    )
    series_models = filter_ready(
        attach_models(panel.series_of_rows, models, keys, spec.channels)
    )
    predictions = _predict_missing_rows(panel, series_models, outages)
    joined = KeyStats.from_counts(outages, outage_keys).join(
        incomplete, predictions, "left"
    )
    return complete.unionByName(joined, allowMissingColumns=True).selectExpr(
        *keys,
        "_place AS pos",
        "ts",
        "if(is_complete, 'complete', nvl2(expected, 'filled', 'unfilled')) AS status",
        "n_absent",
        *alias_channels(spec.channels, "if(isnan(v{0}), expected[{0}], v{0})"),
    )


def _order_for_imputation(
    df: DataFrame, spec: SeriesSpec, key_stats: KeyStats
) -> DataFrame:
    """Replace nulls with NaN, which Spark sorts last, and add two row numbers.

    ``_place`` is the standard order. ``_turn`` puts incomplete readings first within a timestamp.
    """
    times = time_columns(spec)
    values = value_columns(spec.channels)
    keyed = select_channels(df, spec).filter(keys_not_null(spec.keys))
    flagged = (
        parse_times(keyed)
        .filter("ts IS NOT NULL")
        .selectExpr(
            *spec.keys,
            *times,
            *[f"coalesce({v}, double('nan')) AS {v}" for v in values],
        )
        .selectExpr(
            "*", " + ".join(f"int(isnan({v}))" for v in values) + " AS n_absent"
        )
        .selectExpr("*", "n_absent = 0 AS is_complete")
    )
    ranked = key_stats.number(flagged, [*times, *values]).selectExpr(
        *flagged.columns, "pos AS _place"
    )
    reranked = key_stats.number(
        key_stats.settled(ranked), ["ts", "is_complete", "_place"]
    )
    return reranked.selectExpr(*ranked.columns, "pos AS _turn")


def _predict_missing_rows(
    panel: Panel, series_models: DataFrame, outages: DataFrame
) -> DataFrame:
    """Predict each outage's unscaled ``expected`` row, following ``n_before`` complete readings."""
    requests = aggregate(
        outages.filter(f"n_before >= {panel.config.window}"),
        [
            *panel.keys,
            f"(n_before - 1) DIV {get_packed_block_size(panel.spark)} AS block",
        ],
        "sort_array(collect_list(n_before)) AS wanted",
    )
    return map_records(
        pack_blocks(panel, series_models, FULL_RANGE).join(
            requests.hint("merge"), [*panel.keys, "block"]
        ),
        _predict_requested_positions,
        ["wanted", "start", "values", "lo", "span", "in_window", *NETWORK_COLUMNS],
        panel.keys,
        "n_before BIGINT, expected ARRAY<DOUBLE>",
    )


def _predict_requested_positions(block: Record) -> Columns:
    scaled = (block.values.T - block.lo) / block.span
    windows = scaled[
        block.wanted[:, None] - block.start + np.arange(-block.in_window, 0)
    ]
    preds = forecast_recursive(
        [load_network(block, len(block.lo))], windows.swapaxes(1, 2), 1
    )[:, :, 0]
    return {"n_before": block.wanted, "expected": preds * block.span + block.lo}
