"""A table with one reading per coil and timestamp, upserted from live messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coilcast.folders import materialize
from coilcast.functions.text import comma_join
from coilcast.furnace import CHANNEL_SCHEMA, KEY_SCHEMA, KEYS, DEFAULT_SPEC
from coilcast.operators.cleaning import (
    alias_channels,
    filter_valid_readings,
    value_columns,
)
from coilcast.operators.corrections import (
    MESSAGE_ORDER,
    get_latest_messages,
    filter_valid_messages,
)
from coilcast.operators.grouping import keep_max_row
from coilcast.sources.tables import KeyedTable

_SCHEMA = f"""{KEY_SCHEMA}, ts TIMESTAMP_NTZ, {CHANNEL_SCHEMA},
    message_id BIGINT, sent_at TIMESTAMP_NTZ, outcome STRING"""


class ReadingsTable(KeyedTable):
    """Readings whose ``outcome`` records their origin: ``kept`` from the history, or ``updated``
    or ``inserted`` by a message. The result is independent of merge order."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, [*KEYS, "ts"], _SCHEMA)

    def load_history(self, history_df: DataFrame) -> None:
        """Run the one-time initial load, deduplicating to the greatest reading per key."""
        valid_df = filter_valid_readings(history_df, DEFAULT_SPEC)
        df = keep_max_row(
            valid_df, self.keys, value_columns(DEFAULT_SPEC.channels)
        ).selectExpr(
            *self.keys,
            *alias_channels(DEFAULT_SPEC.channels),
            "CAST(NULL AS BIGINT) AS message_id",
            "CAST(NULL AS TIMESTAMP_NTZ) AS sent_at",
            "'kept' AS outcome",
        )
        self.append(df, "history")

    def merge(self, df: DataFrame) -> None:
        """Upsert only the messages that have a new key or are newer than the stored row."""
        latest_df = materialize(
            get_latest_messages(filter_valid_messages(df, DEFAULT_SPEC), KEYS)
        )
        version_expr = f"struct({comma_join(MESSAGE_ORDER)})"
        # The semi-join lets a small feed filter the large table without shuffling it.
        existing_df = (
            self.read()
            .join(latest_df, self.keys, "left_semi")
            .selectExpr(*self.keys, "outcome AS was", f"{version_expr} AS held")
        )
        changes_df = latest_df.join(existing_df, self.keys, "left").filter(
            f"held.message_id IS NULL OR {version_expr} > held"
        )
        self.upsert(
            changes_df.selectExpr(
                *self.keys,
                *alias_channels(DEFAULT_SPEC.channels),
                "message_id",
                "sent_at",
                "if(was IN ('kept', 'updated'), 'updated', 'inserted') AS outcome",
            )
        )
