"""Experiment tracking jobs: log evaluation runs and report on tracked runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coilcast.folders import new_scratch_path
from coilcast.furnace import KEYS
from coilcast.operators.experiments import (
    get_best_and_latest_runs,
    compare_hyperparameters,
    summarise_loss_curves,
)
from coilcast.operators.scoring import compute_holdout_losses
from coilcast.sources.plant import Plant
from coilcast.sources.run_log import RunLog


def _read_tracking_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    plant = Plant(spark, data_dir)
    return plant.table("tracked_runs"), plant.table("tracked_metrics")


def log_evaluation_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    label: str = "evaluation",
) -> DataFrame:
    """Evaluate every saved model and log it as a new run in a copy of the tracking tables.

    Rerunning with the same ``label`` resumes that evaluation; a new label starts a new one.
    """
    run_log = RunLog(spark, f"{output_dir or new_scratch_path(spark)}/tracking", KEYS)
    run_log.start_from(*_read_tracking_tables(spark, data_dir))
    panel, models_df = Plant(spark, data_dir).served_history()
    losses_df = compute_holdout_losses(
        panel, models_df, ["in_window", "channels", "hidden_size", "n_layers"]
    )
    runs_df = run_log.record(losses_df, panel.config, label)
    return runs_df.selectExpr(*KEYS, "* EXCEPT (pass, coil, started_at, ended_at)")


def best_run_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best and the latest tracked run for each coil.

    Only finished runs with a finite holdout loss are considered.
    """
    return get_best_and_latest_runs(*_read_tracking_tables(spark, data_dir), KEYS)


def settings_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hyperparameters across the fleet by holdout loss and run failure rate."""
    return compare_hyperparameters(*_read_tracking_tables(spark, data_dir))


def convergence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's first, last and best training loss, and whether it diverged."""
    return summarise_loss_curves(*_read_tracking_tables(spark, data_dir), KEYS)
