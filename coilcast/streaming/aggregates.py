"""Streaming aggregations over the live feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coilcast.functions.text import comma_join
from coilcast.functions.times import hour_start
from coilcast.furnace import CHANNEL_SCHEMA, KEY_SCHEMA, KEYS, DEFAULT_SPEC
from coilcast.operators.cleaning import alias_channels
from coilcast.operators.grouping import aggregate
from coilcast.operators.panel import Panel
from coilcast.sources.plant import Plant
from coilcast.sources.tables import KeyedTable
from coilcast.streaming.job import UpsertStreamJob, get_distinct_valid_messages


class RunningScaler(UpsertStreamJob):
    """Maintains the minimum, maximum and scaling divisor per coil and channel."""

    def open_table(self) -> KeyedTable:
        schema = "channel STRING, n_messages BIGINT, lo DOUBLE, hi DOUBLE, span DOUBLE"
        return KeyedTable(
            self.spark, f"{self.folder}/scalers", KEYS, f"{KEY_SCHEMA}, {schema}"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        panel = Panel(get_distinct_valid_messages(stream_df), DEFAULT_SPEC)
        scaler_expr = panel.per_channel(
            "n AS n_messages", "lo[{0}] AS lo", "hi[{0}] AS hi", "span[{0}] AS span"
        )
        return panel.series.selectExpr(*KEYS, scaler_expr)


class HourlyMeans(UpsertStreamJob):
    """Maintains the mean of each channel per coil and event-time hour."""

    def open_table(self) -> KeyedTable:
        schema = f"{KEY_SCHEMA}, hour_start TIMESTAMP_NTZ, n_messages BIGINT, {CHANNEL_SCHEMA}"
        return KeyedTable(
            self.spark, f"{self.folder}/hours", [*KEYS, "hour_start"], schema
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return aggregate(
            get_distinct_valid_messages(stream_df),
            [*KEYS, f"{hour_start('ts')} AS hour_start"],
            "count(*) AS n_messages",
            *alias_channels(DEFAULT_SPEC.channels, "avg(v{})"),
        )


class ReportingSessions(UpsertStreamJob):
    """Sessionizes each coil's readings, starting a new session after a gap of more than 24 hours.

    A session window would need a watermark and would put a coil's whole stream in one task. A gap
    that long cannot occur within a calendar day, so the stream keeps one aggregate per coil and
    day, and merges them into sessions on read. A late message that bridges two sessions only
    updates its own day.
    """

    def open_table(self) -> KeyedTable:
        schema = (
            "day DATE, start_ts TIMESTAMP_NTZ, end_ts TIMESTAMP_NTZ, n_messages BIGINT"
        )
        path = f"{self.folder}/days"
        return KeyedTable(self.spark, path, [*KEYS, "day"], f"{KEY_SCHEMA}, {schema}")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return aggregate(
            get_distinct_valid_messages(stream_df),
            [*KEYS, "CAST(ts AS DATE) AS day"],
            "min(ts) AS start_ts",
            "max(ts) AS end_ts",
            "count(*) AS n_messages",
        )

    def result(self) -> DataFrame:
        window_spec = f"PARTITION BY {comma_join(KEYS)} ORDER BY day"
        gap_expr = f"start_ts - lag(end_ts) OVER ({window_spec})"
        daily_df = (
            self.table.read()
            .selectExpr("*", f"{gap_expr} > INTERVAL '24' HOUR AS after_outage")
            .selectExpr("*", f"count_if(after_outage) OVER ({window_spec}) AS spell")
        )
        return aggregate(
            daily_df,
            [*KEYS, "spell"],
            "min(start_ts) AS start_ts",
            "max(end_ts) AS end_ts",
            "sum(n_messages) AS n_messages",
        ).drop("spell")


def stream_running_scaler(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each coil's scaler statistics from the live feed.

    Returns one row per coil and channel. A correction counts as an additional reading.
    """
    return RunningScaler(spark, output_dir).catch_up(
        Plant(spark, data_dir).feed_stream()
    )


def stream_hourly_means(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resample the live feed to hourly means for forecasting.

    Returns one row per coil and event-time hour, including hours that are still open.
    """
    return HourlyMeans(spark, output_dir).catch_up(Plant(spark, data_dir).feed_stream())


def stream_reporting_spells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each coil's reporting sessions. Gaps between sessions are outages."""
    return ReportingSessions(spark, output_dir).catch_up(
        Plant(spark, data_dir).feed_stream()
    )
