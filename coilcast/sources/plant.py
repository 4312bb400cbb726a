"""Access to a plant's data directory, which has one Parquet file or directory per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coilcast.furnace import KEY_SCHEMA, KEYS, SENSORS, DEFAULT_SPEC
from coilcast.operators.models import attach_models
from coilcast.operators.panel import Panel, filter_ready
from coilcast.settings import ForecastConfig
from coilcast.sources.model_store import ModelStore

# Live message schema: the producer's message ID and send time, then the reading's columns.
FEED_SCHEMA = ", ".join(
    ["message_id BIGINT, sent_at TIMESTAMP_NTZ, ts STRING", KEY_SCHEMA]
    + [f"{sensor} DOUBLE" for sensor in SENSORS]
)

# Process a backlog in bounded micro-batches and accept files of any age. By default, Spark ignores
# files last modified more than a week before the newest one it has seen.
FILE_STREAM_OPTIONS = {"maxBytesPerTrigger": str(8 * 1024**3), "maxFileAge": "36500d"}


class Plant:
    """Read-only access to the ``<table>.parquet`` tables in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def path(self, table_name: str) -> str:
        return f"{self.data_dir}/{table_name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def history(
        self, config: ForecastConfig = ForecastConfig(), finite: bool = False
    ) -> Panel:
        """Return the historical readings as a panel of the default channels."""
        return Panel.from_table(
            self.table("coil_readings"), DEFAULT_SPEC, config, finite
        )

    @property
    def store(self) -> ModelStore:
        return ModelStore(self.spark, self.path("saved_models"), KEY_SCHEMA).existing()

    def copy_of_store(self, path: str) -> ModelStore:
        """Copy the plant's models into a writable store at ``path``, keeping any already there."""
        return ModelStore(self.spark, path, KEY_SCHEMA).load(self.store.saves())

    def with_models(self, df: DataFrame, stored_scaler: bool = False) -> DataFrame:
        """Join each series to its current model, validated against the default channels."""
        return attach_models(
            df, self.store.current(), KEYS, DEFAULT_SPEC.channels, stored_scaler
        )

    def served_history(self) -> tuple[Panel, DataFrame]:
        """Return the history panel and the series in it that have a usable current model."""
        panel = self.history()
        return panel, filter_ready(self.with_models(panel.series))

    def scored_history(self) -> tuple[Panel, DataFrame]:
        """Like ``served_history``, for jobs that sort all readings rather than only the latest."""
        panel = self.history()
        return panel, filter_ready(self.with_models(panel.series_of_rows))

    def feed_stream(self) -> DataFrame:
        """Read the live messages as a file stream."""
        reader = self.spark.readStream.schema(FEED_SCHEMA).options(
            **FILE_STREAM_OPTIONS
        )
        # A glob lets the source be either a directory or a single file.
        pattern = f"{self.data_dir}/{{reading_feed.parquet}}"
        return reader.parquet(pattern)
