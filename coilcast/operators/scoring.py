"""One-step-ahead predictions from observed history, and the losses computed from them."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from coilcast.operators.blocks import HOLDOUT_RANGE, FULL_RANGE, RowRange, pack_blocks
from coilcast.operators.grouping import aggregate
from coilcast.operators.models import NETWORK_COLUMNS, load_network
from coilcast.operators.panel import Panel
from coilcast.operators.tasks import Columns, Record, map_records

# Columns required by ``get_scaled_window_values``.
BLOCK_COLUMNS = ("start", "first_own", "values", "lo", "span", "in_window")

_SCORE_SCHEMA = """pos BIGINT, ts TIMESTAMP_NTZ, actual DOUBLE, previous DOUBLE, prediction DOUBLE,
    reading ARRAY<DOUBLE>, predicted ARRAY<DOUBLE>, error ARRAY<DOUBLE>, row_mse DOUBLE"""

# Subset of ``_SCORE_SCHEMA`` needed for losses. Spark cannot prune a Python task's output columns.
_LOSS_SCHEMA = "pos BIGINT, ts TIMESTAMP_NTZ, row_mse DOUBLE"


def get_scaled_window_values(block: Record) -> tuple[int, np.ndarray]:
    """Return a block's first predictable position and the scaled values from its input window onward."""
    first_pos = max(block.first_own, block.in_window)
    values = block.values[:, first_pos - block.in_window - block.start :]
    return first_pos, (values - block.lo[:, None]) / block.span[:, None]


def _score_block(block: Record) -> Columns:
    first_pos, scaled = get_scaled_window_values(block)
    predicted = load_network(block, len(scaled)).predict(scaled, block.in_window)
    error = predicted - scaled[:, block.in_window :]
    offset = first_pos - block.start
    target = block.values[-1]
    return {
        "pos": first_pos + np.arange(predicted.shape[1]),
        "ts": block.times[offset:],
        "actual": target[offset:],
        "previous": target[offset - 1 : -1],
        "prediction": predicted[-1] * block.span[-1] + block.lo[-1],
        "reading": block.values[:, offset:].T,
        "predicted": predicted.T,
        "error": error.T,
        "row_mse": np.square(error).mean(axis=0),
    }


def score_blocks(
    blocks_df: DataFrame,
    passthrough_cols: Sequence[str],
    output_schema: str = _SCORE_SCHEMA,
) -> DataFrame:
    """Score packed blocks that are joined to a model, excluding overlap rows; see ``score``."""
    input_cols = ("times", *BLOCK_COLUMNS, *NETWORK_COLUMNS)
    return map_records(
        blocks_df, _score_block, input_cols, passthrough_cols, output_schema
    )


def score(
    panel: Panel,
    models_df: DataFrame,
    stretch: RowRange = HOLDOUT_RANGE,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Predict each row in the range ``stretch`` from the preceding window of observed values.

    ``models_df`` contains the series to score, each with its scaler and network. Each output row
    has the keys, ``split``, the ``carry`` columns of ``models_df``, ``pos`` and ``ts``, and

    * in original units: the ``actual`` target, the ``previous`` row's target, the ``prediction``,
      and all channels of the ``reading``;
    * in scaled units: ``predicted`` and ``error`` per channel, and mean squared error ``row_mse``.
    """
    return score_blocks(
        pack_blocks(panel, models_df, stretch), [*panel.keys, "split", *carry]
    )


def compute_batch_losses(
    panel: Panel,
    models_df: DataFrame,
    carry: Sequence[str] = (),
    stretch: RowRange = HOLDOUT_RANGE,
) -> DataFrame:
    """Compute the MSE of consecutive batches in scaled units; the holdout starts at batch 0."""
    blocks_df = pack_blocks(panel, models_df, stretch)
    return aggregate(
        score_blocks(blocks_df, [*panel.keys, "split", *carry], _LOSS_SCHEMA),
        [
            *panel.keys,
            *carry,
            f"floor((pos - split) / {panel.config.batch_size}) AS batch_no",
        ],
        "count(*) AS n_samples",
        "min(ts) AS first_ts",
        "max(ts) AS last_ts",
        "avg(row_mse) AS mse",
    )


def compute_fit_metrics(
    panel: Panel,
    models_df: DataFrame,
    carry: Sequence[str] = (),
    stretch: RowRange = FULL_RANGE,
) -> DataFrame:
    """Compute each series' training and holdout sample counts and MSE in scaled units.

    ``holdout_mse`` weights rows equally; ``eval_loss`` weights batches equally, including a partial
    final batch.
    """
    agg_exprs = ["avg(mse) FILTER (WHERE batch_no >= 0) AS eval_loss"]
    for subset, predicate in (("train", "batch_no < 0"), ("holdout", "batch_no >= 0")):
        count_expr = f"sum(n_samples) FILTER (WHERE {predicate})"
        total_expr = f"sum(mse * n_samples) FILTER (WHERE {predicate})"
        agg_exprs += [
            f"{count_expr} AS n_{subset}",
            f"{total_expr} / {count_expr} AS {subset}_mse",
        ]
    group_keys = [*panel.keys, *carry]
    return aggregate(
        compute_batch_losses(panel, models_df, carry, stretch), group_keys, *agg_exprs
    ).selectExpr(
        *group_keys, "n_train", "n_holdout", "train_mse", "holdout_mse", "eval_loss"
    )


def compute_holdout_losses(
    panel: Panel, models_df: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Return the holdout metrics of ``compute_fit_metrics`` without scoring any training samples."""
    metrics_df = compute_fit_metrics(panel, models_df, carry, HOLDOUT_RANGE)
    return metrics_df.selectExpr(
        *panel.keys, *carry, "n_holdout", "eval_loss", "holdout_mse AS mse"
    )
