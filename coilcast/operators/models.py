"""Select and validate saved models, and join them to series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coilcast.functions.numbers import is_finite_array
from coilcast.functions.text import string_array
from coilcast.network.lstm import Network, NetworkShape
from coilcast.operators.skew import KeyStats
from coilcast.operators.tasks import Record

# Columns required by ``load_network``.
NETWORK_COLUMNS = ("hidden_size", "n_layers", "weights")

# Parameter counts, computed as doubles so that a huge size fails validation instead of overflowing.
_LSTM_PARAMS = """4D * hidden_size * (
    size(channels) + 2D + hidden_size + (n_layers - 1D) * (2D * hidden_size + 2))"""
_HEAD_PARAMS = "size(channels) * (hidden_size + 1D)"

# A saved model is valid if its weight count matches its architecture and all weights are finite.
IS_VALID_MODEL = f"""coalesce(
    least(size(channels), hidden_size, n_layers) >= 1
    AND size(weights) = {_LSTM_PARAMS} + {_HEAD_PARAMS}
    AND {is_finite_array("weights")}, false)"""

# A saved model has a scaler if each channel has a finite minimum and a finite, positive range.
HAS_SCALER = f"""coalesce(
    size(lo) = size(channels) AND size(span) = size(channels) AND array_min(span) > 0
    AND {is_finite_array("lo")} AND {is_finite_array("span")}, false)"""


def load_network(record: Record, n_channels: int) -> Network:
    shape = NetworkShape(n_channels, record.hidden_size, record.n_layers)
    return Network.from_weights(shape, record.weights)


def model_status(channels: Sequence[str], needs_scaler: bool = False) -> str:
    """Return a SQL expression giving ``ok`` or the reason a model is unusable for ``channels``."""
    return f"""CASE
        WHEN NOT {IS_VALID_MODEL} THEN 'unsound'
        WHEN NOT channels <=> {string_array(channels)} THEN 'channel_mismatch'
        WHEN {needs_scaler} AND NOT {HAS_SCALER} THEN 'no_scaler'
        ELSE 'ok' END"""


def filter_usable_models(
    models: DataFrame, channels: Sequence[str], needs_scaler: bool = False
) -> DataFrame:
    return models.filter(f"{model_status(channels, needs_scaler)} = 'ok'")


def attach_models(
    series: DataFrame,
    models: DataFrame,
    keys: Sequence[str],
    channels: Sequence[str],
    use_saved_scaler: bool = False,
    census: KeyStats | None = None,
    use_saved_windows: bool = False,
) -> DataFrame:
    """Left join each series to its model, and set its ``status`` if it has no usable model.

    With ``use_saved_scaler``, the model's scaler replaces the one fitted to the series.
    With ``use_saved_windows``, the model's window, if any, is used and the series is revalidated.
    Both sides scale with the number of series and arrive grouped by key, so this uses a sort-merge
    join, never a broadcast. If ``series`` may have many rows per model, pass its key statistics as
    ``census`` to handle the skew.
    """
    validated = models.selectExpr(
        *keys,
        "model_id",
        "model_version",
        "channels",
        *NETWORK_COLUMNS,
        *(["lo", "span"] if use_saved_scaler else []),
        *(["in_window AS saved_window"] if use_saved_windows else []),
        f"{model_status(channels, use_saved_scaler)} AS model_status",
    )
    left = series.drop("lo", "hi", "span") if use_saved_scaler else series
    status = "if(status = 'ok', coalesce(model_status, 'no_model'), status)"
    right = validated.hint("merge")
    joined = (
        census.join(left, right, "left")
        if census
        else left.join(right, list(keys), "left")
    )
    if use_saved_windows:
        window = "if(saved_window > 0, saved_window, in_window)"
        new_status = f"if(status = 'non_finite', status, if(split > {window}, 'ok', 'too_short'))"
        joined = joined.withColumns(
            {"in_window": F.expr(window), "status": F.expr(new_status)}
        )
    return joined.withColumn("status", F.expr(status)).drop(
        "model_status", "saved_window"
    )


def layer_summary(models: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return three rows per valid model, one per layer, with layer and total parameter counts."""
    param_counts = models.selectExpr(
        *passthrough_cols,
        f"bigint({_LSTM_PARAMS}) AS _lstm",
        f"bigint({_HEAD_PARAMS}) AS _head",
    )
    return param_counts.selectExpr(
        *passthrough_cols,
        "stack(3, 'lstm', _lstm, 'linear', _head, 'sigmoid', 0L) AS (layer, n_params)",
        "_lstm + _head AS total_params",
    )
