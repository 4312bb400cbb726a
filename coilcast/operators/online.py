"""Walk-forward online learning for saved networks: test on each batch, then train on it.

Ordering, scaling, batching and the frozen networks' losses are computed in parallel blocks. Only
the updates within a series are sequential. They run in stages (the ``leg`` column) of
``checkpoint_updates`` batches, streamed through a task, with a checkpoint after each stage.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from coilcast.folders import new_scratch_path
from coilcast.functions.text import comma_join
from coilcast.network.gradients import Objective, adam_update
from coilcast.operators.blocks import RowRange, get_packed_block_size, pack_blocks
from coilcast.operators.models import NETWORK_COLUMNS, load_network
from coilcast.operators.panel import Panel
from coilcast.operators.scoring import BLOCK_COLUMNS, get_scaled_window_values
from coilcast.operators.tasks import TaskResult, Record, map_record_stream
from coilcast.settings import ForecastConfig
from coilcast.sources.tables import Table

_STAGE_SCHEMA = """weights ARRAY<DOUBLE>, moments ARRAY<DOUBLE>, n_left BIGINT,
    batch_no ARRAY<BIGINT>, n_samples ARRAY<BIGINT>, online_mse ARRAY<DOUBLE>,
    frozen_mse ARRAY<DOUBLE>"""
_BATCH_COLUMNS = ("batch_no", "n_samples", "online_mse", "frozen_mse")


class WalkForwardResult(NamedTuple):
    """The ``losses`` per series and batch, and the final ``weights`` per series."""

    losses: DataFrame
    weights: DataFrame


def walk_forward(panel: Panel, series_models: DataFrame) -> WalkForwardResult:
    """Apply one Adam update per consecutive batch over all samples of each series with a model.

    Each batch reports ``batch_no``, ``n_samples``, ``online_mse`` (the loss just before its update)
    and ``frozen_mse`` (the loss under the initial weights). Weights, moments and the update count
    persist across the whole series, so block and stage boundaries do not affect the result.
    """
    spark = panel.spark
    keys = panel.keys
    config = panel.config
    batches = _materialize_batches(panel, series_models)
    passthrough_cols = [*keys, "hidden_size", "n_layers"]
    state = series_models.selectExpr(
        *passthrough_cols,
        "CAST(weights AS ARRAY<DOUBLE>) AS weights",
        "CAST(NULL AS ARRAY<DOUBLE>) AS moments",
        f"ceil((n - {config.window}) / {config.batch_size}) AS n_left",
    )
    max_batches = state.selectExpr("coalesce(max(n_left), 1)").first()[0]
    checkpoints = Table(spark, new_scratch_path(spark))
    for stage in range(math.ceil(max_batches / config.checkpoint_updates)):
        stream = state.selectExpr("*", "-1L AS batch_no").unionByName(
            batches.filter(f"leg = {stage}"), allowMissingColumns=True
        )
        updated = map_record_stream(
            stream.repartition(panel.census.tasks, *keys).sortWithinPartitions(
                *keys, "batch_no"
            ),
            partial(_train_stage, config, len(panel.channels)),
            ["batch_no", "values", "frozen_mse", "moments", "n_left", *NETWORK_COLUMNS],
            passthrough_cols,
            _STAGE_SCHEMA,
        )
        state = (
            checkpoints.append(updated).filter("n_left > 0").selectExpr(*state.columns)
        )
    results = checkpoints.read()
    return WalkForwardResult(
        results.selectExpr(*keys, f"inline(arrays_zip({comma_join(_BATCH_COLUMNS)}))"),
        results.filter("n_left = 0").selectExpr(*keys, "weights"),
    )


def _materialize_batches(panel: Panel, series_models: DataFrame) -> DataFrame:
    """Write one row per batch, partitioned by stage so that each stage reads only its batches."""
    spark, config = panel.spark, panel.config
    block_size = (
        math.ceil(get_packed_block_size(spark) / config.batch_size) * config.batch_size
    )
    batches = map_record_stream(
        pack_blocks(
            panel, series_models, RowRange(f"{config.window}L", "n"), block_size
        ),
        partial(_split_into_batches, config.batch_size),
        [*BLOCK_COLUMNS, *NETWORK_COLUMNS],
        panel.keys,
        "batch_no BIGINT, frozen_mse DOUBLE, values ARRAY<DOUBLE>",
    )
    with_stage = batches.selectExpr(
        "*", f"batch_no DIV {config.checkpoint_updates} AS leg"
    )
    return Table(spark, new_scratch_path(spark), partition_by=["leg"]).replace(
        with_stage
    )


def _split_into_batches(size: int, blocks: Iterator[Record]) -> Iterator[TaskResult]:
    """Yield each batch's scaled rows, including the lookback window, and its frozen-model loss."""
    for block in blocks:
        (first_pos, scaled), window = get_scaled_window_values(block), block.in_window
        errors = (
            load_network(block, len(scaled)).predict(scaled, window)
            - scaled[:, window:]
        )
        for start in range(0, errors.shape[1], size):
            batch = {
                "batch_no": [(first_pos - window + start) // size],
                "frozen_mse": [np.square(errors[:, start : start + size]).mean()],
                "values": [scaled[:, start : start + window + size].ravel()],
            }
            yield block, batch


def _train_stage(
    config: ForecastConfig, n_channels: int, stream: Iterator[Record]
) -> Iterator[TaskResult]:
    """Train for one stage. In ``stream``, each model must be followed by its batches, in order."""
    for model in stream:
        network = load_network(model, n_channels)
        batch_metrics = []
        moments = np.zeros((2, len(model.weights)))
        if model.moments is not None:
            moments.flat = model.moments
        objective = Objective(network, np.empty(0), config.window)
        for batch in islice(stream, min(model.n_left, config.checkpoint_updates)):
            objective.values = batch.values.reshape(n_channels, -1)
            label_indices = np.arange(config.window, objective.values.shape[1])
            loss, gradient = objective(label_indices)
            step = batch.batch_no + 1
            adam_update(
                network.parameters, moments, gradient, step, config.learning_rate
            )
            batch_metrics.append(
                (batch.batch_no, len(label_indices), loss, batch.frozen_mse)
            )
        n_left = model.n_left - len(batch_metrics)
        checkpoint = {
            "weights": network.weights(),
            "moments": moments.ravel() if n_left else np.empty(0),
            "n_left": n_left,
            **dict(zip(_BATCH_COLUMNS, zip(*batch_metrics))),
        }
        yield model, {name: [value] for name, value in checkpoint.items()}
