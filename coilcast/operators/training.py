"""Train one model per series, or one shared model for the whole fleet.

Each series is trained with sequential mini-batch Adam, in an order that depends only on its keys,
the epoch and its sample count. Training runs in checkpointed rounds ("legs"); see ``timetable`` and
``legs``. The resulting model does not depend on how training is split or interrupted, or on any
other series.

Only the shared model is trained on shards whose results are averaged (local SGD:
McMahan et al., 2017; Stich, 2019).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import closing
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coilcast.folders import materialize, new_scratch_path
from coilcast.functions.text import comma_join, string_array
from coilcast.network.trainer import Trainer
from coilcast.operators.blocks import assign_overlapping_blocks
from coilcast.operators.legs import advance, pieces_by_leg
from coilcast.operators.models import NETWORK_COLUMNS
from coilcast.operators.panel import Panel
from coilcast.operators.scaling import scale_rows
from coilcast.operators.shards import (
    TRAINING_LABEL_RANGE,
    pack_shards,
    shard_count_sql,
    sum_over_shards,
    with_sample_counts,
)
from coilcast.operators.tasks import Columns, Record, map_records
from coilcast.operators.timetable import Timetable
from coilcast.session import run_concurrently
from coilcast.settings import ForecastConfig
from coilcast.sources.journal import Journal

_FITTED_SCHEMA = (
    "weights ARRAY<FLOAT>, mean_loss ARRAY<DOUBLE>, last_batch_loss ARRAY<DOUBLE>"
)

# With fair scheduling, a dedicated pool keeps a round's callbacks from queuing behind the next one.
_REPORT_POOL = "coilcast-reports"


def fit_models(
    panel: Panel,
    series_df: DataFrame,
    write_models: Callable[[DataFrame], object] | None = None,
    journal: Journal | None = None,
    on_progress: Callable[[DataFrame, bool], object] | None = None,
    until_epoch: int | None = None,
) -> DataFrame:
    """Train a model for each row of ``series_df``, a subset of ``panel.series``.

    Returns the rows whose training completed, with ``channels``, the network columns, ``n_updates``
    and the per-epoch arrays ``mean_loss`` and ``last_batch_loss`` added.

    Args:
        write_models: Persists completed models. It receives each model once, after the round in
            which its training completed.
        journal: Checkpoint store that rounds are saved to and resumed from. Defaults to a scratch
            location that lasts as long as the application.
        on_progress: Called with each round's models, including ``updates_before`` (the update count
            before that round), and whether they were restored from an earlier run, in which case
            it may already have received them.
        until_epoch: The epoch after which this run stops, leaving the models in the journal.
    """
    spark, epochs = panel.spark, panel.config.epochs
    journal = journal or Journal(spark, new_scratch_path(spark))
    counted_df = with_sample_counts(panel, with_model_metadata(panel, series_df))
    initial_df = materialize(journal.recall(panel, counted_df))
    schedule = Timetable.plan(panel, initial_df, min(epochs, until_epoch or epochs))

    def filter_completed(models_df: DataFrame) -> DataFrame:
        completed_df = models_df.filter(f"n_updates = {epochs} * n_batches")
        return completed_df.select(initial_df.columns).drop("moments")

    def build_callbacks(
        models_df: DataFrame, should_write: bool, restored: bool = False
    ) -> list[Callable]:
        callbacks = [partial(on_progress, models_df, restored)] if on_progress else []
        callbacks += (
            [partial(write_models, filter_completed(models_df))]
            if write_models and should_write
            else []
        )
        return [partial(_run_in_report_pool, panel, callback) for callback in callbacks]

    pending_callbacks, checkpoint_df = [], None
    if journal.has_earlier_legs:
        pending_callbacks = build_callbacks(
            initial_df.selectExpr("*", "0L AS updates_before"), True, restored=True
        )
    with closing(pieces_by_leg(panel, schedule)) as chunks_by_round:
        for round_idx, chunks in enumerate(chunks_by_round):
            active_df = _select_models_for_round(schedule, round_idx, checkpoint_df)
            save_checkpoint = partial(
                journal.write,
                round_idx,
                advance(panel, schedule, round_idx, active_df, chunks),
            )
            *_, checkpoint_df = run_concurrently(
                spark, *pending_callbacks, save_checkpoint
            )
            pending_callbacks = build_callbacks(
                checkpoint_df, round_idx in schedule.last_legs
            )
    run_concurrently(spark, *pending_callbacks)
    trained_df = filter_completed(journal.this_sitting(checkpoint_df.schema.toDDL()))
    return (
        trained_df.unionByName(filter_completed(initial_df))
        if journal.has_earlier_legs
        else trained_df
    )


def _select_models_for_round(
    schedule: Timetable, round_idx: int, previous_df: DataFrame | None
) -> DataFrame:
    """Return the models that start in this round, plus those unfinished after the previous one."""
    starting_df = schedule.series.filter(f"first_leg = {round_idx}")
    if previous_df is None:
        return starting_df
    unfinished_df = previous_df.filter(f"last_leg >= {round_idx}").select(
        starting_df.columns
    )
    return (
        unfinished_df.union(starting_df)
        if round_idx < schedule.n_cohorts
        else unfinished_df
    )


def _run_in_report_pool(panel: Panel, report: Callable[[], object]) -> None:
    panel.spark.sparkContext.setLocalProperty("spark.scheduler.pool", _REPORT_POOL)
    report()


def fit_shared_model(panel: Panel, series_df: DataFrame) -> DataFrame:
    """Train one model on all of ``series_df``, scaling each series separately; return one row."""
    config = panel.config
    totals_df = series_df.selectExpr("coalesce(sum(split - in_window), 0) AS n_samples")
    n_batches_expr = f"ceil(n_samples / {config.batch_size})"
    model_df = materialize(
        totals_df.filter("n_samples > 0").selectExpr(
            "'fleet' AS scope",
            f"{config.window} AS in_window",
            f"{config.seed}L AS seed",
            "n_samples",
            f"{shard_count_sql(n_batches_expr, config)} AS n_shards",
        )
    )
    n_shards = model_df.selectExpr("coalesce(max(n_shards), 1)").first()[0]
    scaled_df = scale_rows(panel, series_df, "in_window", "'fleet' AS scope")
    blocks_df = assign_overlapping_blocks(
        scaled_df, config.batch_size, "in_window", TRAINING_LABEL_RANGE
    )
    shard_expr = f"pmod(xxhash64({comma_join(panel.keys)}, block), {n_shards})"
    shards_df = materialize(pack_shards(panel, blocks_df, ["scope"], shard_expr))
    return with_model_metadata(
        panel, _fit_by_averaging(panel, shards_df, model_df, ["scope"], n_shards)
    )


def with_shared_model(series_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Attach the network in the single-row ``model_df`` to every series via a scalar subquery."""
    network_col = model_df.selectExpr(f"struct({comma_join(NETWORK_COLUMNS)})").scalar()
    return series_df.withColumn("_network", network_col).selectExpr(
        *series_df.columns, "_network.*"
    )


def explode_training_curves(
    models_df: DataFrame, config: ForecastConfig, *passthrough_cols: str
) -> DataFrame:
    """Return one row per trained model and 1-based ``epoch``, with its learning rate and losses."""
    n_decays_expr = f"elapsed DIV {config.decay_epochs}"
    return models_df.selectExpr(
        *passthrough_cols,
        "n_batches",
        "posexplode(arrays_zip(mean_loss, last_batch_loss)) AS (elapsed, loss)",
    ).selectExpr(
        *passthrough_cols,
        "elapsed + 1 AS epoch",
        f"{config.learning_rate!r}D * power({config.decay!r}D, {n_decays_expr}) AS learning_rate",
        "n_batches",
        "loss.*",
    )


def with_model_metadata(panel: Panel, series_df: DataFrame) -> DataFrame:
    """Add ``channels``, ``hidden_size`` and ``n_layers`` from the panel's settings."""
    return series_df.withColumns(
        {
            "channels": F.expr(string_array(panel.channels)),
            "hidden_size": F.lit(panel.config.hidden_size),
            "n_layers": F.lit(panel.config.n_layers),
        }
    )


def _fit_by_averaging(
    panel: Panel,
    shards_df: DataFrame,
    models_df: DataFrame,
    keys: Sequence[str],
    n_shards: int,
) -> DataFrame:
    """Train with local SGD, materializing each average so executor loss costs at most one round."""
    config = panel.config
    model_cols = models_df.columns
    models_df = models_df.selectExpr("*", "CAST(NULL AS ARRAY<DOUBLE>) AS state")
    input_cols = ["in_window", "seed", "state", "n_samples"]
    for start_epoch in range(0, config.epochs, config.sync_epochs):
        epochs = range(
            start_epoch, min(start_epoch + config.sync_epochs, config.epochs)
        )
        train_func = partial(_train_shard, config, epochs)
        summed_df = sum_over_shards(
            shards_df, models_df, keys, n_shards, train_func, input_cols
        )
        models_df = materialize(summed_df.selectExpr(*model_cols, "total AS state"))
    return _restore_fitted_models(panel, models_df, model_cols)


def _restore_fitted_models(
    panel: Panel, models_df: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    config = panel.config
    n_channels = len(panel.channels)
    return map_records(
        models_df,
        lambda model: _to_fitted_columns(
            Trainer(n_channels, config, model.seed, model.state)
        ),
        ["seed", "state"],
        passthrough_cols,
        _FITTED_SCHEMA,
    )


def _train_shard(config: ForecastConfig, epochs: range, shard: Record) -> np.ndarray:
    """Resume from the last average and return the state, weighted by the shard's sample share."""
    trainer = Trainer(len(shard.values), config, shard.seed, shard.state)
    label_indices = np.flatnonzero(shard.labelled)
    trainer.run(shard.values, label_indices, shard.in_window, epochs, shard.shard)
    return trainer.state * (len(label_indices) / shard.n_samples)


def _to_fitted_columns(trainer: Trainer) -> Columns:
    return {
        "weights": [trainer.network.weights()],
        "mean_loss": [trainer.mean_loss],
        "last_batch_loss": [trainer.last_batch_loss],
    }
