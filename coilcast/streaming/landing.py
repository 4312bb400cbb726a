"""Ingest live messages and incoming CSV exports, and maintain the latest value of each reading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coilcast.functions.times import seconds_between, truncate_to_second
from coilcast.furnace import CHANNEL_SCHEMA, KEY_SCHEMA, KEYS, DEFAULT_SPEC
from coilcast.operators.cleaning import (
    alias_channels,
    parse_times,
    reading_status,
    select_channels,
)
from coilcast.operators.corrections import get_latest_messages
from coilcast.operators.grouping import aggregate
from coilcast.sources.exports import ExportFiles
from coilcast.sources.plant import FILE_STREAM_OPTIONS, Plant
from coilcast.sources.tables import KeyedTable, LandingTable, Table
from coilcast.sources.text_files import TextFiles, scan_text
from coilcast.streaming.job import (
    StreamJob,
    UpsertStreamJob,
    get_distinct_valid_messages,
    deduplicate_messages,
)

_READING_SCHEMA = f"{KEY_SCHEMA}, ts TIMESTAMP_NTZ"


class FeedIngest(StreamJob):
    """Deduplicates messages and writes each, with its status, to the clean or quarantine zone."""

    def open_table(self) -> LandingTable:
        schema = (
            f"message_id BIGINT, status STRING, {_READING_SCHEMA}, delay_seconds BIGINT"
        )
        return LandingTable(
            self.spark, f"{self.folder}/messages", f"{schema}, {CHANNEL_SCHEMA}"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        messages = deduplicate_messages(
            select_channels(stream, DEFAULT_SPEC, ["message_id", "sent_at"])
        )
        return (
            parse_times(messages)
            .selectExpr("*", f"{reading_status(DEFAULT_SPEC, finite=True)} AS status")
            .selectExpr(
                "message_id",
                "status",
                *KEYS,
                "ts",
                f"{seconds_between('ts', truncate_to_second('sent_at'))} AS delay_seconds",
                *alias_channels(DEFAULT_SPEC.channels, "if(status = 'ok', v{}, NULL)"),
            )
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("zone")


class LatestReadings(UpsertStreamJob):
    """Maintains one row per series and timestamp, taken from the latest message for that key."""

    def open_table(self) -> KeyedTable:
        schema = (
            f"{_READING_SCHEMA}, message_id BIGINT, n_messages BIGINT, {CHANNEL_SCHEMA}"
        )
        return KeyedTable(self.spark, f"{self.folder}/readings", [*KEYS, "ts"], schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        latest = get_latest_messages(
            get_distinct_valid_messages(stream), KEYS, "count(*) AS n_messages"
        )
        channel_exprs = alias_channels(DEFAULT_SPEC.channels)
        return latest.selectExpr(
            *KEYS, "ts", "message_id", "n_messages", *channel_exprs
        )


class ExportWatcher(StreamJob):
    """Loads each new CSV file into ``lines`` exactly once and maintains a per-series inventory.

    A file never spans micro-batches, so per-batch counts can be summed to get the inventory.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        schema = f"""file_id STRING, line_no BIGINT, status STRING, {_READING_SCHEMA},
            {CHANNEL_SCHEMA}, line_text STRING"""
        self.lines = LandingTable(spark, f"{self.folder}/lines", schema)

    def open_table(self) -> Table:
        schema = f"""{KEY_SCHEMA}, n_rows BIGINT, n_files BIGINT,
            first_ts TIMESTAMP_NTZ, last_ts TIMESTAMP_NTZ"""
        return Table(self.spark, f"{self.folder}/inventory", schema)

    def commit(self, batch: DataFrame, label: str) -> None:
        files = TextFiles.count(batch.sparkSession, batch)
        loaded_lines = self.lines.append(
            ExportFiles(files, DEFAULT_SPEC).parse(), label
        )
        batch_inventory = aggregate(
            loaded_lines.filter("zone = 'clean'"),
            KEYS,
            "count(*) AS n_rows",
            "count(DISTINCT file_id) AS n_files",
            "min(ts) AS first_ts",
            "max(ts) AS last_ts",
        )
        self.table.append(batch_inventory, label)

    def result(self) -> DataFrame:
        return aggregate(
            self.table.read(),
            KEYS,
            "sum(n_rows) AS n_rows",
            "sum(n_files) AS n_files",
            "min(first_ts) AS first_ts",
            "max(last_ts) AS last_ts",
        )


def watch_csv_folder(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load new CSV files from ``input_dir`` and return the cumulative inventory."""
    stream = scan_text(spark, input_dir, streaming=True, **FILE_STREAM_OPTIONS)
    return ExportWatcher(spark, output_dir).catch_up(stream)


def stream_ingest_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and deduplicate live messages, and return them with their status and delay."""
    return FeedIngest(spark, output_dir).catch_up(Plant(spark, data_dir).feed_stream())


def stream_latest_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new messages and corrections into the live readings table and return it."""
    return LatestReadings(spark, output_dir).catch_up(
        Plant(spark, data_dir).feed_stream()
    )
