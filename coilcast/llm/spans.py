"""Summarize the spans that a scan detects in each document."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Offsets are zero-based and measured in code points. The end offset is exclusive.
SPANS_TYPE = "ARRAY<STRUCT<kind: STRING, start: INT, end: INT, score: DOUBLE>>"


def summarize_spans(spans_df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Flatten each document's ordered ``spans`` for an audit table.

    Returns ``doc_id``; an ``n_<kind>`` count for each base kind; ``base_sha256``, a digest of the
    base-kind spans for comparing scans; ``spans``, all spans serialized as ``kind:start:end,...``;
    and ``scores``, in the same order.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.concat_ws(",", entries)

    return spans_df.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(serialize(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        serialize(F.col("spans")).alias("spans"),
        F.transform("spans", lambda span: span["score"]).alias("scores"),
    )
