"""Backtest the saved models against historical readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coilcast.furnace import KEYS
from coilcast.operators import evaluation
from coilcast.operators.blocks import FULL_RANGE
from coilcast.operators.cleaning import alias_channels
from coilcast.operators.linear import ridge_errors
from coilcast.operators.scoring import (
    compute_batch_losses,
    compute_holdout_losses,
    score,
)
from coilcast.sources.plant import Plant


def predict_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict all scaled channels of each historical row from its preceding window.

    Windows always contain actual readings; predictions are never fed back.
    """
    panel, served_df = Plant(spark, data_dir).scored_history()
    channel_exprs = alias_channels(panel.channels, "predicted[{}]")
    return score(panel, served_df, FULL_RANGE).selectExpr(
        *KEYS, "pos", "ts", *channel_exprs
    )


def holdout_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holdout reading's actual target and one-step prediction, in original units.

    ``row_mse`` is the row's mean squared error over all channels, in scaled units.
    """
    scores_df = score(*Plant(spark, data_dir).scored_history())
    return scores_df.selectExpr(*KEYS, "pos", "ts", "actual", "prediction", "row_mse")


def batch_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of each holdout batch.

    Returns one row per coil and batch of 128 consecutive holdout rows, with the batch's time range
    and scaled ``mse``.
    """
    return compute_batch_losses(*Plant(spark, data_dir).scored_history())


def holdout_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's holdout loss, both averaged over batches and pooled over rows.

    ``eval_loss``, the metric that runs log, gives a partial last batch full weight; ``mse`` weights
    all rows equally.
    """
    return compute_holdout_losses(
        *Plant(spark, data_dir).scored_history(), carry=["model_id"]
    )


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure error by forecast horizon, using rolling-origin forecasts over every holdout.

    Returns one row per ``step``, pooled over all coils, in scaled units of the target.
    """
    return evaluation.horizon_errors(*Plant(spark, data_dir).scored_history())


def skill_vs_last_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each coil's model with a naive baseline that repeats the previous reading.

    ``error_ratio`` is the ratio of their mean absolute holdout errors; below 1 the model is better.
    """
    return evaluation.skill_against_last_value(*Plant(spark, data_dir).scored_history())


def model_version_contest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all saved versions of each coil's model on the same holdout.

    Returns one row per usable version, with its ``mse``, ``model_rank`` and ``is_current`` flag.
    """
    plant = Plant(spark, data_dir)
    return evaluation.rank_versions(plant.history(), plant.store.saves())


def fleet_error_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up holdout accuracy by coil, by pass and for the whole fleet, in original units.

    ``scope_level`` identifies each row's aggregation level. All holdout rows are weighted equally.
    """
    return evaluation.error_rollup(*Plant(spark, data_dir).scored_history())


def residual_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find holdout readings whose pressure drop deviates strongly from the model's prediction.

    The threshold, ``error_limit``, is three times the model's RMSE on the coil's training rows.
    """
    return evaluation.find_anomalous_readings(*Plant(spark, data_dir).scored_history())


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each feature contributes to predicting the target.

    ``ablated_mse`` is the holdout error with that feature fixed at its training mean. The more it
    exceeds ``base_mse``, the more the model relies on the feature.
    """
    return evaluation.ablation_errors(*Plant(spark, data_dir).scored_history())


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fleet-wide quantiles of the one-step error for every channel.

    Returns the approximate 50th, 90th and 99th percentiles of the absolute scaled holdout errors.
    """
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return evaluation.error_quantiles(
        *Plant(spark, data_dir).scored_history(), quantiles
    )


def linear_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the errors of a per-coil ridge regression, a cheap baseline for the neural network.

    It predicts the scaled target from all values in the window, using the same train/holdout split.
    """
    return ridge_errors(Plant(spark, data_dir).history())
