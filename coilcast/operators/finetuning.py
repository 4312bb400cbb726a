"""Fine-tune saved models with a few full-batch Adam updates over all training samples.

The gradient is a sum over samples, so for a long series the per-shard partial gradients add up to
the same gradient a single task would compute.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from coilcast.folders import materialize
from coilcast.network.gradients import Objective, adam_update
from coilcast.operators.models import NETWORK_COLUMNS, load_network
from coilcast.operators.panel import Panel
from coilcast.operators.shards import TrainingWorkload, sum_over_shards
from coilcast.operators.tasks import Columns, Record, map_records

# Samples per gradient accumulation batch. This bounds memory and does not affect the result.
_SAMPLE_BATCH_SIZE = 128

_STATE_COLUMNS = ("weights", "moments", "losses")
_STATE_SCHEMA = "weights ARRAY<DOUBLE>, moments ARRAY<DOUBLE>, losses ARRAY<DOUBLE>"


def finetune(panel: Panel, series_models: DataFrame, updates: int) -> DataFrame:
    """Fine-tune each model's ``weights`` and add ``losses``, the loss after 0, 1, ... updates."""
    empty_array = "CAST(array() AS ARRAY<DOUBLE>)"
    workload = TrainingWorkload.of(
        panel,
        series_models.selectExpr(
            "*", f"{empty_array} AS moments", f"{empty_array} AS losses"
        ),
    )
    passthrough_cols = [
        column for column in workload.models.columns if column not in _STATE_COLUMNS
    ]
    update_fn = partial(
        _update, len(panel.channels), panel.config.learning_rate, updates
    )
    gradient_cols = ["in_window", "n_samples", *NETWORK_COLUMNS]

    def finetune_unsharded(series: Record) -> Columns:
        for _ in range(updates + 1):
            series.total = _compute_shard_gradient(series)
            state = update_fn(series)
        return state

    input_cols = ["labelled", "values", *gradient_cols, *_STATE_COLUMNS]
    tuned = map_records(
        workload.whole_series(),
        finetune_unsharded,
        input_cols,
        passthrough_cols,
        _STATE_SCHEMA,
    )
    if workload.n_shards:
        shards = workload.divided_shards()
        models = workload.divided_models
        input_cols = ["total", *NETWORK_COLUMNS, *_STATE_COLUMNS]
        for _ in range(updates + 1):
            gradients = sum_over_shards(
                shards,
                models,
                workload.keys,
                workload.n_shards,
                _compute_shard_gradient,
                gradient_cols,
            )
            models = materialize(
                map_records(
                    gradients, update_fn, input_cols, passthrough_cols, _STATE_SCHEMA
                )
            )
        tuned = models.unionByName(tuned)
    return tuned.drop("moments")


def _compute_shard_gradient(shard: Record) -> np.ndarray:
    """Return a shard's contribution to its series' loss (first element) and gradient (the rest)."""
    network = load_network(shard, len(shard.values))
    objective = Objective(network, shard.values, shard.in_window)
    labels = np.flatnonzero(shard.labelled)
    total = np.zeros(1 + len(network.parameters))
    for start in range(0, len(labels), _SAMPLE_BATCH_SIZE):
        batch = labels[start : start + _SAMPLE_BATCH_SIZE]
        total += np.append(*objective(batch)) * (len(batch) / shard.n_samples)
    return total


def _update(n_channels: int, rate: float, updates: int, model: Record) -> Columns:
    """Record the loss from ``model.total`` and apply an Adam update, except on the final pass."""
    model.losses = np.append(model.losses, model.total[0])
    step = len(model.losses)
    if step <= updates:
        network = load_network(model, n_channels)
        moments = model.moments.copy() if step > 1 else np.zeros(2 * len(model.weights))
        adam_update(
            network.parameters, moments.reshape(2, -1), model.total[1:], step, rate
        )
        model.weights, model.moments = network.weights(), moments
    return {name: [getattr(model, name)] for name in _STATE_COLUMNS}
