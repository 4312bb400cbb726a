"""Base classes for streaming jobs: checkpointing, idempotent commits, and triggers.

Late messages must be processed regardless of their delay, so the jobs set no watermark. State
therefore grows with the feed, and is kept on disk in RocksDB unless the session configures another
state store.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coilcast.folders import new_scratch_path, short_lived_scratch
from coilcast.furnace import DEFAULT_SPEC
from coilcast.operators.corrections import filter_valid_messages
from coilcast.sources.tables import KeyedTable, Table

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages by ``message_id``, with no time limit between deliveries.

    Streaming deduplication does no partial aggregation before the shuffle, so a burst of
    redeliveries of one message would skew a single task. To limit this, duplicates are first
    dropped within each Arrow batch.
    """
    is_first = F.pandas_udf(
        lambda ids: ~ids.duplicated(), "boolean"
    ).asNondeterministic()
    return messages.where(is_first("message_id")).dropDuplicates(["message_id"])


def get_distinct_valid_messages(feed: DataFrame) -> DataFrame:
    """Return the deduplicated valid messages whose default channels are all finite."""
    return deduplicate_messages(filter_valid_messages(feed, DEFAULT_SPEC, finite=True))


class StreamJob(ABC):
    """A streaming job that maintains ``table``, with its tables and checkpoint under ``folder``.

    Each micro-batch is committed under a label derived from its batch ID. When Spark replays the
    last batch after a restart, already committed loads are skipped, so writes are idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_scratch_path(spark)
        self.table = self.open_table()

    @abstractmethod
    def open_table(self) -> Table:
        """Return the output table, which ``commit`` must write last."""

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query plan."""
        return stream

    def commit(self, batch: DataFrame, label: str) -> None:
        """Write one transformed micro-batch."""
        self.table.append(batch, label)

    def result(self) -> DataFrame:
        """Return the rows committed so far."""
        return self.table.read()

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the query, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**(trigger or {"processingTime": "1 minute"}))
            .foreachBatch(self._commit_once)
        )
        with _temporary_conf_defaults(self.spark, _STATE_SETTINGS):
            return writer.start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, stop, and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.result()

    def _commit_once(self, batch: DataFrame, batch_id: int) -> None:
        label = f"batch{batch_id}"
        if self.table.has_load(label):
            # Spark only saves the state of a replayed batch if it is evaluated, so force that.
            batch.write.format("noop").mode("append").save()
        else:
            with short_lived_scratch(self.spark):
                self.commit(batch, label)


class UpsertStreamJob(StreamJob):
    """A streaming aggregation that upserts only the groups changed by each micro-batch."""

    output_mode = "update"
    table: KeyedTable

    def commit(self, batch: DataFrame, label: str) -> None:
        self.table.upsert(batch, label)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings unset in the session, so a starting query inherits them."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
