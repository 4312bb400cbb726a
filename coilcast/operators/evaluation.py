"""Evaluate models by forecast horizon, by feature, by version and against naive baselines."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coilcast.network.lstm import forecast_recursive
from coilcast.operators.blocks import (
    HOLDOUT_RANGE,
    TRAINING_RANGE,
    get_packed_block_size,
    pack_blocks,
)
from coilcast.operators.grouping import aggregate
from coilcast.operators.models import (
    NETWORK_COLUMNS,
    load_network,
    filter_usable_models,
)
from coilcast.operators.panel import Panel, filter_ready
from coilcast.operators.scaling import compute_training_statistics
from coilcast.operators.scoring import (
    BLOCK_COLUMNS,
    score,
    score_blocks,
    get_scaled_window_values,
)
from coilcast.operators.sketches import quantile_field_exprs, quantile_sketch_exprs
from coilcast.operators.skew import KeyStats
from coilcast.operators.tasks import Columns, Record, map_records

# If any series has more saved versions than this, repartition by model and block before scoring.
_MANY_VERSIONS_THRESHOLD = 32


def horizon_errors(panel: Panel, series_models: DataFrame) -> DataFrame:
    """Compute scaled target errors per forecast step with a rolling-origin backtest on the holdout.

    ``last_value_mae`` is the error of a naive baseline that repeats the last actual target value
    before each forecast.
    """
    horizon = panel.config.horizon
    block_size = horizon * max(get_packed_block_size(panel.spark) // horizon, 1)
    errors = map_records(
        pack_blocks(panel, series_models, HOLDOUT_RANGE, block_size),
        partial(_backtest_block, horizon),
        [*BLOCK_COLUMNS, *NETWORK_COLUMNS],
        [],
        "step INT, error DOUBLE, last_value_error DOUBLE",
    )
    return aggregate(
        errors,
        ["step"],
        "count(*) AS n_points",
        "avg(abs(error)) AS mae",
        "sqrt(avg(error * error)) AS rmse",
        "avg(abs(last_value_error)) AS last_value_mae",
    )


def _backtest_block(horizon: int, block: Record) -> Columns:
    _, scaled = get_scaled_window_values(block)
    actual = scaled[-1, block.in_window :]
    origins = range(0, len(actual), horizon)
    windows = np.stack(
        [scaled[:, origin : origin + block.in_window] for origin in origins]
    )
    forecasts = forecast_recursive(
        [load_network(block, len(scaled))], windows, min(horizon, len(actual))
    )
    return {
        "step": np.arange(len(actual)) % horizon + 1,
        "error": forecasts[:, -1].ravel()[: len(actual)] - actual,
        "last_value_error": windows[:, -1, -1].repeat(horizon)[: len(actual)] - actual,
    }


def skill_against_last_value(panel: Panel, series_models: DataFrame) -> DataFrame:
    """Compare each series' holdout MAE with the last-value baseline; a ratio below 1 beats it."""
    return aggregate(
        score(panel, series_models),
        panel.keys,
        "count(*) AS n_holdout",
        "avg(abs(prediction - actual)) AS model_mae",
        "avg(abs(previous - actual)) AS last_value_mae",
    ).selectExpr("*", "try_divide(model_mae, last_value_mae) AS error_ratio")


def error_rollup(panel: Panel, series_models: DataFrame) -> DataFrame:
    """Roll up unscaled target holdout errors at each key level and for the whole fleet."""
    per_series = aggregate(
        score(panel, series_models),
        panel.keys,
        "count(*) AS n",
        "sum(abs(prediction - actual)) AS absolute",
        "sum(power(prediction - actual, 2)) AS squared",
    )
    level_cases = " ".join(
        f"WHEN grouping({key}) = 0 THEN '{key}'" for key in reversed(panel.keys)
    )
    agg_exprs = {
        "n_series": "count(*)",
        "n_holdout": "sum(n)",
        "mae": "sum(absolute) / sum(n)",
        "rmse": "sqrt(sum(squared) / sum(n))",
    }
    rolled_up = per_series.rollup(*panel.keys).agg(
        F.expr(f"CASE {level_cases} ELSE 'fleet' END AS scope_level"),
        *[F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()],
    )
    return rolled_up.selectExpr("scope_level", *panel.keys, *agg_exprs)


def error_quantiles(
    panel: Panel, series_models: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Estimate quantiles of each channel's absolute scaled holdout error across all series."""
    error_exprs = [f"abs(error[{index}])" for index in range(len(panel.channels))]
    sketches = score(panel, series_models).selectExpr(
        "count(*) AS n", *quantile_sketch_exprs(error_exprs, quantiles)
    )
    per_channel = panel.per_channel("n AS n_errors", *quantile_field_exprs(quantiles))
    return sketches.filter("n > 0").selectExpr(per_channel)


def find_anomalous_readings(
    panel: Panel, series_models: DataFrame, factor: float = 3.0
) -> DataFrame:
    """Return holdout rows whose absolute error exceeds ``factor`` times the training RMSE."""
    thresholds = aggregate(
        score(panel, series_models, TRAINING_RANGE),
        panel.keys,
        f"{factor}D * sqrt(avg(power(prediction - actual, 2))) AS error_limit",
    )
    with_thresholds = series_models.join(thresholds.hint("merge"), panel.keys)
    return (
        score(panel, with_thresholds, HOLDOUT_RANGE, ["error_limit"])
        .filter("abs(prediction - actual) > error_limit")
        .selectExpr(*panel.keys, "pos", "ts", "actual", "prediction", "error_limit")
    )


def ablation_errors(panel: Panel, series_models: DataFrame) -> DataFrame:
    """Compute the scaled target's holdout MSE, both as is and with each feature set to its mean."""
    blocks = pack_blocks(
        panel,
        series_models.join(compute_training_statistics(panel), panel.keys),
        HOLDOUT_RANGE,
    )
    errors = map_records(
        blocks,
        _ablate_block,
        [*BLOCK_COLUMNS, *NETWORK_COLUMNS, "train_lo", "train_hi", "train_mean"],
        panel.keys,
        "base DOUBLE, ablated ARRAY<DOUBLE>",
    )
    n_features = len(panel.spec.features)
    mean_errors = aggregate(
        errors,
        panel.keys,
        "avg(base) AS base_mse",
        *[f"avg(ablated[{index}]) AS ablated{index}" for index in range(n_features)],
    )
    per_feature = panel.per_channel(
        "base_mse", "ablated{0} AS ablated_mse", name="feature", count=n_features
    )
    return mean_errors.selectExpr(*panel.keys, per_feature)


def _ablate_block(block: Record) -> Columns:
    _, scaled = get_scaled_window_values(block)
    network = load_network(block, len(scaled))
    window = block.in_window
    # Clipping removes the rounding error from the mean of a constant feature.
    means = (
        block.train_mean.clip(block.train_lo, block.train_hi) - block.lo
    ) / block.span

    def squared_errors(ablated_feature: int | None) -> np.ndarray:
        inputs = scaled.copy()
        if ablated_feature is not None:
            inputs[ablated_feature] = means[ablated_feature]
        return np.square(network.predict(inputs, window)[-1] - scaled[-1, window:])

    ablated = [squared_errors(feature) for feature in range(len(scaled) - 1)]
    return {"base": squared_errors(None), "ablated": np.stack(ablated, axis=1)}


def rank_versions(panel: Panel, saved_models: DataFrame) -> DataFrame:
    """Rank each series' usable model versions by holdout MSE; newer versions rank first on ties."""
    keys = panel.keys
    key_stats = KeyStats.take(saved_models, panel.keys)
    latest_id_expr = "max_by(model_id, struct(model_version, model_id)) AS current_id"
    series = filter_ready(panel.series).join(
        aggregate(saved_models, keys, latest_id_expr), keys
    )
    usable_models = filter_usable_models(saved_models, panel.channels).drop(
        "lo", "span", "in_window"
    )
    blocks = pack_blocks(panel, key_stats.join(usable_models, series), HOLDOUT_RANGE)
    if key_stats.largest > _MANY_VERSIONS_THRESHOLD:
        blocks = blocks.repartition(panel.census.tasks, "model_id", "block")

    group_keys = ["model_id", *keys, "model_version", "current_id"]
    # Decimal sums are order-independent, so models with identical weights tie exactly.
    losses = aggregate(
        score_blocks(blocks, group_keys),
        group_keys,
        "double(sum(CAST(row_mse AS DECIMAL(28, 24)))) / count(*) AS mse",
    ).selectExpr("*", "~model_version AS version_age", "~model_id AS id_age")
    ranked = key_stats.number(
        key_stats.settled(losses), ["mse", "version_age", "id_age"]
    )
    return ranked.selectExpr(
        "model_id",
        *keys,
        "model_version",
        "mse",
        "int(pos + 1) AS model_rank",
        "model_id = current_id AS is_current",
    )
