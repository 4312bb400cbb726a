"""Model inventory jobs: import saved models, join them to coils and detect scaler drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coilcast.folders import new_scratch_path
from coilcast.furnace import KEY_SCHEMA, KEYS, DEFAULT_SPEC
from coilcast.operators.models import (
    IS_VALID_MODEL,
    layer_summary,
    model_status,
    filter_usable_models,
)
from coilcast.operators.scaling import compute_out_of_range_stats
from coilcast.sources.model_store import ModelStore
from coilcast.sources.plant import Plant


def model_store_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the plant's saved models into a store and read back each coil's current model.

    Initial versions are loaded first, then superseded by any retrained versions.
    """
    saved_models_df = Plant(spark, data_dir).store.saves()
    store = ModelStore(
        spark, f"{output_dir or new_scratch_path(spark)}/models", KEY_SCHEMA
    )
    store.load(saved_models_df.filter("model_version <= 1")).load(
        saved_models_df.filter("model_version > 1")
    )
    finite_abs_expr = "if(abs(weight) < double('inf'), abs(weight), 0)"
    return store.current().selectExpr(
        *KEYS,
        "model_id",
        "model_version",
        "saved_at",
        "channels",
        "bigint(array_size(weights)) AS n_weights",
        f"aggregate(weights, 0D, (total, weight) -> total + {finite_abs_expr}) AS weight_abs_sum",
    )


def attach_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join series to current models and report which coils cannot be served and why.

    ``status`` is ``no_readings``, ``no_model``, ``unsound``, ``channel_mismatch`` or ``ok``.
    """
    plant = Plant(spark, data_dir)
    models_df = plant.store.current().selectExpr(
        *KEYS,
        "model_id",
        "model_version",
        f"{model_status(DEFAULT_SPEC.channels)} AS verdict",
    )
    row_counts_df = plant.history().series.selectExpr(*KEYS, "n")
    return row_counts_df.join(models_df, list(KEYS), "full").selectExpr(
        *KEYS,
        "coalesce(n, 0) AS n_rows",
        "model_id",
        "model_version",
        "if(n IS NULL, 'no_readings', coalesce(verdict, 'no_model')) AS status",
    )


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layers and parameter counts of every valid current model."""
    models_df = Plant(spark, data_dir).store.current().filter(IS_VALID_MODEL)
    layers_df = layer_summary(models_df, *KEYS, "model_id")
    return layers_df.selectExpr(*KEYS, "layer", "model_id", "n_params", "total_params")


def scaler_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each channel has drifted outside the range of the coil's saved scaler.

    Out-of-range readings scale to below 0 or above 1, which the model never saw in training.
    """
    plant = Plant(spark, data_dir)
    panel = plant.history()
    scalers_df = filter_usable_models(
        plant.store.current(), panel.channels, needs_scaler=True
    )
    drift_df = compute_out_of_range_stats(panel, scalers_df, "model_id")
    metric_cols = ("n_below", "n_above", "min_scaled", "max_scaled")
    per_channel_expr = panel.per_channel(
        "model_id", "n_rows", *[f"{m}[{{0}}] AS {m}" for m in metric_cols]
    )
    return drift_df.filter("is_finite").selectExpr(*KEYS, per_channel_expr)
