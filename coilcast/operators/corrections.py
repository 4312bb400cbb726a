"""Convert live messages to readings, deduplicate them and upsert them into the history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from coilcast.operators.cleaning import filter_valid_readings
from coilcast.operators.grouping import keep_max_row
from coilcast.settings import SeriesSpec

# Sort order for deduplication: the last message for each reading is kept.
MESSAGE_ORDER = ("sent_at", "message_id")


def filter_valid_messages(
    feed: DataFrame, spec: SeriesSpec, finite: bool = False
) -> DataFrame:
    metadata_exprs = ["message_id", "CAST(sent_at AS TIMESTAMP_NTZ) AS sent_at"]
    return filter_valid_readings(feed, spec, finite, metadata_exprs)


def get_latest_messages(
    messages: DataFrame, keys: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Return the latest message for each series and timestamp."""
    return keep_max_row(messages, [*keys, "ts"], MESSAGE_ORDER, *agg_exprs)


def apply_corrections(
    readings: DataFrame, latest_messages: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``latest_messages``, replacing all readings with the same keys and timestamp.

    If ``latest_messages`` (from ``get_latest_messages``) is materialized, adaptive query execution
    can split partitions skewed by a heavily duplicated timestamp.
    """
    unchanged = readings.join(latest_messages, [*keys, "ts"], "left_anti")
    return unchanged.unionByName(latest_messages.selectExpr(*readings.columns))
