"""Recursive multi-step forecasts that feed every predicted channel back as input.

The network's output activation is a sigmoid, so forecasts always stay within the scaler's range.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame

from coilcast.network.lstm import Network, forecast_recursive
from coilcast.operators.cadence import FORECAST_STEP_TIME
from coilcast.operators.models import NETWORK_COLUMNS, load_network
from coilcast.operators.panel import Panel
from coilcast.operators.tasks import TaskResult, Record, map_record_stream
from coilcast.operators.windows import get_forecast_origins

# Buffer size and batch size: buffered series of the same shape are batched to share NumPy calls.
_SERIES_IN_VIEW, _SERIES_AT_ONCE = 512, 32

# Forecast steps per emitted chunk. Only the last window is retained between chunks.
_STEP_CHUNK_SIZE = 1_024

# Columns needed to compute a forecast and its timestamps, respectively.
ORIGIN_COLUMNS = ("last_rows", "lo", "span", "horizon", *NETWORK_COLUMNS)
CADENCE_COLUMNS = ("last_ts", "cadence_kind", "cadence_n")

_STEP_SCHEMA = (
    "step INT, prediction DOUBLE, predicted ARRAY<DOUBLE>, unscaled ARRAY<DOUBLE>"
)


def roll_records(records: Iterator[Record]) -> Iterator[TaskResult]:
    """Yield each record's forecast in bounded-size chunks, regardless of horizon length."""
    for buffer in batched(records, _SERIES_IN_VIEW):
        records_by_shape = defaultdict(list)
        for record in buffer:
            shape = (
                record.last_rows.shape,
                record.hidden_size,
                record.n_layers,
                record.horizon,
            )
            records_by_shape[shape].append(record)
        for group in records_by_shape.values():
            for batch in batched(group, _SERIES_AT_ONCE):
                yield from _forecast_batch(batch)


def get_scaled_window(origin: Record) -> np.ndarray:
    """Return the scaled, channel-major input window at a forecast origin."""
    return ((origin.last_rows - origin.lo) / origin.span).T


def forecast_in_chunks(
    networks: Sequence[Network],
    windows: np.ndarray,
    horizon: int,
    fixed_inputs: np.ndarray | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Run ``forecast_recursive`` in bounded memory, yielding chunks of 1-based steps and forecasts."""
    for offset in range(0, horizon, _STEP_CHUNK_SIZE):
        steps = np.arange(offset, min(offset + _STEP_CHUNK_SIZE, horizon)) + 1
        forecasts = forecast_recursive(networks, windows, len(steps), fixed_inputs)
        windows = np.concatenate([windows, forecasts], axis=2)[:, :, len(steps) :]
        yield steps, forecasts


def _forecast_batch(records: Sequence[Record]) -> Iterator[TaskResult]:
    networks = [load_network(record, len(record.lo)) for record in records]
    windows = np.stack([get_scaled_window(record) for record in records])
    for steps, forecasts in forecast_in_chunks(networks, windows, records[0].horizon):
        for record, scaled in zip(records, forecasts):
            unscaled = scaled.T * record.span + record.lo
            channels = {"predicted": scaled.T, "unscaled": unscaled}
            yield record, {"step": steps, "prediction": unscaled[:, -1], **channels}


def forecast_from_origins(
    origins: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Forecast from rows that contain ``last_rows``, a scaler, a network and a ``horizon``.

    Returns one row per ``step`` with the target's ``prediction`` in original units, all channels as
    the arrays ``predicted`` (scaled) and ``unscaled``, and ``ts`` if the input has cadence columns.
    """
    if "cadence_kind" not in origins.columns:
        return map_record_stream(
            origins, roll_records, ORIGIN_COLUMNS, passthrough_cols, _STEP_SCHEMA
        )
    passthrough_cols = [*passthrough_cols, *CADENCE_COLUMNS]
    steps = map_record_stream(
        origins, roll_records, ORIGIN_COLUMNS, passthrough_cols, _STEP_SCHEMA
    )
    return steps.selectExpr("*", f"{FORECAST_STEP_TIME} AS ts")


def forecast(
    panel: Panel,
    series_models: DataFrame,
    passthrough_cols: Sequence[str] = (),
    dated: bool = True,
) -> DataFrame:
    """Forecast each series in ``series_models`` from its latest window; see ``forecast_from_origins``."""
    return forecast_from_origins(
        build_forecast_origins(panel, series_models, dated),
        [*panel.keys, *passthrough_cols],
    )


def build_forecast_origins(
    panel: Panel, series_models: DataFrame, dated: bool = True
) -> DataFrame:
    """Join ``series_models`` with the remaining columns that ``forecast_from_origins`` requires."""
    origins = get_forecast_origins(panel, dated).selectExpr(
        "*",
        f"{panel.config.horizon} AS horizon",
        "element_at(element_at(last_rows, -1), -1) AS last_actual",
    )
    return origins.join(series_models.drop("last_ts").hint("merge"), panel.keys)


def forecast_target(panel: Panel, series_models: DataFrame) -> DataFrame:
    """Return the forecast in its published schema: keys, ``step``, ``ts`` and target ``prediction``."""
    return forecast(panel, series_models).selectExpr(
        *panel.keys, "step", "ts", "prediction"
    )
