"""Normalize raw readings to the internal schema and filter out invalid rows.

Internally, a reading consists of its key columns, a time zone-naive timestamp ``ts`` and its
channels as the doubles ``v0``, ``v1``, ... Positional names allow a target to also be used as a
feature. The optional tiebreaker column for equal timestamps is named ``_tie``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from coilcast.functions.numbers import all_finite, all_present
from coilcast.functions.text import quoted
from coilcast.functions.times import parse_time
from coilcast.settings import SeriesSpec


def value_columns(channels: Sequence[str]) -> list[str]:
    return [f"v{index}" for index in range(len(channels))]


def time_columns(spec: SeriesSpec) -> list[str]:
    """Return the leading sort columns of a series, which take precedence over its values."""
    return ["ts", "_tie"] if spec.tiebreak else ["ts"]


def alias_channels(channels: Sequence[str], template: str = "v{}") -> list[str]:
    """Return expressions that restore channel names, formatting ``template`` with each index."""
    return [
        f"{template.format(index)} AS {quoted(name)}"
        for index, name in enumerate(channels)
    ]


def keys_not_null(keys: Sequence[str]) -> str:
    return "(" + " AND ".join(f"{key} IS NOT NULL" for key in keys) + ")"


def select_channels(
    df: DataFrame, spec: SeriesSpec, extra_exprs: Sequence[str] = ()
) -> DataFrame:
    """Select the keys, the unparsed timestamp, the channels and ``extra_exprs``."""
    spec.check(df.schema)
    return df.selectExpr(
        *spec.keys,
        f"{quoted(spec.time)} AS ts",
        *([f"{quoted(spec.tiebreak)} AS _tie"] if spec.tiebreak else []),
        *[
            f"double({quoted(name)}) AS v{index}"
            for index, name in enumerate(spec.channels)
        ],
        *extra_exprs,
    )


def parse_times(df: DataFrame) -> DataFrame:
    """Convert ``ts`` to ``TIMESTAMP_NTZ``. Unparseable strings become null."""
    if isinstance(df.schema["ts"].dataType, StringType):
        # The generator blocks predicate pushdown, which would otherwise parse each string twice.
        ts_expr = f"explode(array({parse_time('ts')})) AS ts"
    else:
        ts_expr = "CAST(ts AS TIMESTAMP_NTZ) AS ts"
    return df.selectExpr(
        *[ts_expr if column == "ts" else quoted(column) for column in df.columns]
    )


def filter_valid_readings(
    df: DataFrame,
    spec: SeriesSpec,
    finite: bool = False,
    extra_exprs: Sequence[str] = (),
) -> DataFrame:
    """Keep readings with all keys and channels and a valid timestamp; ``finite`` drops infinities."""
    has_values = (all_finite if finite else all_present)(value_columns(spec.channels))
    complete = select_channels(df, spec, extra_exprs).filter(
        f"{keys_not_null(spec.keys)} AND {has_values}"
    )
    return parse_times(complete).filter("ts IS NOT NULL")


def reading_status(spec: SeriesSpec, finite: bool = False) -> str:
    """Return SQL for the reason ``filter_valid_readings`` would drop a reading, or ``ok``.

    The expression applies to rows that have already been selected and parsed.
    """
    value_cols = value_columns(spec.channels)
    return f"""CASE
        WHEN NOT {keys_not_null(spec.keys)} THEN 'no_key'
        WHEN ts IS NULL THEN 'bad_time'
        WHEN NOT {all_present(value_cols)} THEN 'incomplete'
        WHEN {finite} AND NOT {all_finite(value_cols)} THEN 'non_finite'
        ELSE 'ok' END"""
