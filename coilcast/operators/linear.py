"""Per-series ridge regression baseline, fitted on the same windows as the networks.

The fit and its errors are computed from the Gram matrices of ``[1, window values, target]`` over
the training and holdout samples. These are additive, so a long series is summed across blocks.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from coilcast.operators.blocks import FULL_RANGE, get_packed_block_size, pack_blocks
from coilcast.operators.grouping import sum_vectors
from coilcast.operators.panel import Panel, filter_ready
from coilcast.operators.scoring import BLOCK_COLUMNS, get_scaled_window_values
from coilcast.operators.tasks import Columns, Record, map_records

# Rows are much cheaper to process here than in a network, so blocks can be this many times larger.
_BLOCK_FACTOR = 16

_RESULT_SCHEMA = (
    "n_train BIGINT, n_holdout BIGINT, train_mse DOUBLE, holdout_mse DOUBLE"
)


def ridge_errors(panel: Panel, penalty: float = 1.0) -> DataFrame:
    """Return sample counts and scaled MSE per series. The intercept is not penalised."""
    block_size = _BLOCK_FACTOR * get_packed_block_size(panel.spark)
    keys = panel.keys
    blocks = pack_blocks(panel, filter_ready(panel.series), FULL_RANGE, block_size)
    inputs = [*BLOCK_COLUMNS, "split"]
    solve = partial(_solve_ridge, penalty)

    # A short series' Gram matrices are larger than its rows, so solve it without shuffling them.
    short_df = blocks.filter(f"n <= {block_size}")
    errors = map_records(
        short_df, lambda b: solve(_gram_matrices(b)), inputs, keys, _RESULT_SCHEMA
    )
    if panel.census.largest <= block_size:
        return errors

    partial_grams = map_records(
        blocks.filter(f"n > {block_size}"),
        lambda block: {"part": [_gram_matrices(block)]},
        inputs,
        keys,
        "part ARRAY<DOUBLE>",
    )
    totals = sum_vectors(partial_grams, keys, "part")
    return errors.unionByName(
        map_records(
            totals, lambda series: solve(series.total), ["total"], keys, _RESULT_SCHEMA
        )
    )


def _gram_matrices(block: Record) -> np.ndarray:
    first_pos, scaled = get_scaled_window_values(block)
    window = block.in_window
    n_samples = max(scaled.shape[1] - block.in_window, 0)
    samples = np.ones((n_samples, len(scaled) * window + 2))
    if n_samples:
        windows = sliding_window_view(scaled.T[:-1], window, axis=0)
        samples[:, 1:-1] = windows.reshape(n_samples, -1)
        samples[:, -1] = scaled[-1, window:]
    subsets = np.split(samples, [max(block.split - first_pos, 0)])
    return np.concatenate([subset.T @ subset for subset in subsets], axis=None)


def _solve_ridge(penalty: float, matrices: np.ndarray) -> Columns:
    dim = math.isqrt(len(matrices) // 2)
    train_gram, holdout_gram = matrices.reshape(2, dim, dim)
    regularizer = np.diag([0.0] + [penalty] * (dim - 2))
    weights = np.linalg.solve(train_gram[:-1, :-1] + regularizer, train_gram[:-1, -1])
    residual_coefs = np.append(weights, -1.0)
    result = {}
    for name, gram in (("train", train_gram), ("holdout", holdout_gram)):
        result[f"n_{name}"] = [int(gram[0, 0])]
        result[f"{name}_mse"] = [
            max(residual_coefs @ gram @ residual_coefs, 0.0) / gram[0, 0]
        ]
    return result
