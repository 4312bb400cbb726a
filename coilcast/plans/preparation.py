"""Preprocessing jobs: sort, split, scale and window each series and generate future timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coilcast.folders import materialize, new_scratch_path
from coilcast.functions.numbers import scaled
from coilcast.furnace import KEYS
from coilcast.operators.cadence import describe_tails, generate_future_times
from coilcast.operators.cleaning import alias_channels
from coilcast.operators.panel import filter_ready, skipped
from coilcast.operators.scaling import scale_rows
from coilcast.operators.windows import (
    get_forecast_origins,
    build_sliding_window_samples,
)
from coilcast.session import run_concurrently
from coilcast.settings import ForecastConfig
from coilcast.sources.plant import Plant
from coilcast.sources.tables import Table


def series_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' row count, split index, sample counts and whether it is trainable.

    ``status`` is ``ok``, ``too_short`` or ``non_finite``; only ``ok`` series have sample counts.
    """
    count_exprs = {
        "train_samples": "split - in_window",
        "holdout_samples": "n - split",
        "test_rows": "n - split + in_window",
    }
    series_df = Plant(spark, data_dir).history().series
    return series_df.selectExpr(
        *KEYS,
        "n AS n_rows",
        "first_ts",
        "last_ts",
        "split AS split_idx",
        "status",
        *[
            f"if(status = 'ok', {expr}, NULL) AS {name}"
            for name, expr in count_exprs.items()
        ],
    )


def chrono_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each series' rows chronologically and flag the training and test rows.

    The test set overlaps the training set by one window so the first holdout row can be predicted.
    """
    panel = Plant(spark, data_dir).history()
    return panel.rows.selectExpr(
        *KEYS,
        "pos",
        "ts",
        "pos < split AS in_train",
        f"pos >= split - {panel.config.window} AS in_test",
        *alias_channels(panel.channels),
    )


def minmax_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a min-max scaler per channel for every series whose values are all finite.

    The divisor ``span`` is the range over all rows, holdout included, or 1 for a constant channel.
    """
    panel = Plant(spark, data_dir).history()
    scaler_expr = panel.per_channel(
        "n AS n_rows", "lo[{0}] AS lo", "hi[{0}] AS hi", "span[{0}] AS span"
    )
    return panel.series.filter("status != 'non_finite'").selectExpr(*KEYS, scaler_expr)


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale readings to [0, 1] per series, excluding series with non-finite values."""
    panel = Plant(spark, data_dir).history()
    scaled_df = scale_rows(panel, panel.series_of_rows.filter("status != 'non_finite'"))
    return scaled_df.selectExpr(*KEYS, "pos", "ts", *alias_channels(panel.channels))


def build_training_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, window: int = 20
) -> DataFrame:
    """Write the sliding-window samples, the scalers and a report of skipped series.

    Samples are partitioned into ``part=training`` and ``part=holdout``, to be read separately.
    """
    panel = Plant(spark, data_dir).history(ForecastConfig(window=window))
    base_dir = output_dir or new_scratch_path(spark)
    partition_expr = "if(is_holdout, 'holdout', 'training') AS part"
    series_df = materialize(panel.series)
    scalers_df = filter_ready(series_df).selectExpr(*KEYS, "lo", "span")
    samples_df = build_sliding_window_samples(panel, scalers_df).selectExpr(
        "*", partition_expr
    )
    written_df, _, _ = run_concurrently(
        spark,
        lambda: Table(spark, f"{base_dir}/samples", partition_by=["part"]).replace(
            samples_df
        ),
        lambda: Table(spark, f"{base_dir}/scalers").replace(scalers_df),
        lambda: Table(spark, f"{base_dir}/skipped").replace(skipped(series_df, KEYS)),
    )
    return written_df.drop("part")


def last_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scaled input window for each series' forecast, with its scaler parameters.

    ``x`` holds the last rows, oldest first; ``x * span + lo`` recovers the original values.
    """
    panel = Plant(spark, data_dir).history()
    scalers_df = filter_ready(panel.series).selectExpr(*KEYS, "lo", "span")
    scaled_window_expr = f"transform(last_rows, row -> transform(row, (value, i) -> {scaled('value', 'i')}))"
    origins_df = get_forecast_origins(panel, dated=False).join(
        scalers_df.hint("merge"), panel.keys
    )
    return origins_df.selectExpr(
        *KEYS, "last_ts", f"{scaled_window_expr} AS x", "lo", "span"
    )


def recent_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last ten windows of each series' target, with the forecast origin timestamp."""
    panel = Plant(spark, data_dir).history()
    tail_df = panel.tail(panel.config.tail_rows).join(
        panel.series.hint("merge"), panel.keys
    )
    return tail_df.selectExpr(
        *KEYS,
        "n - 1 - age AS pos",
        "ts",
        f"{panel.target} AS target_value",
        "last_ts AS origin_ts",
    )


def infer_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each series' frequency from its most recent timestamps.

    A single missing or duplicate timestamp yields ``fallback_daily``; see ``describe_tails``.
    """
    panel = Plant(spark, data_dir).history()
    return describe_tails(panel.tail(panel.config.tail_rows), KEYS)


def future_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate each series' forecast timestamps at its inferred frequency.

    Month-end series stay on month ends, business frequencies skip weekends, and irregular series
    fall back to daily steps.
    """
    return generate_future_times(
        infer_cadence(spark, data_dir), KEYS, ForecastConfig().horizon
    )
