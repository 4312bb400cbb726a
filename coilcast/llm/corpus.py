"""Shared helpers for corpus operators: table loading, row keys, sampling and text UDFs."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def coalesce_empty(col_name: str) -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def row_key(docs: DataFrame) -> Column:
    """Build a join key from the id and text hash, which works even with null or duplicate ids."""
    return F.struct(
        docs["doc_id"].alias("doc_id"), F.xxhash64(docs["text"]).alias("text_hash")
    )


def bind_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return ``fn(value)``, evaluating ``value`` once even if ``fn`` references it in a loop."""
    return F.transform(F.array(value), lambda bound: fn(bound))[0]


def hash_sample_predicate(fraction: Column | float, *cols: str) -> Column:
    """Build a deterministic filter matching about ``fraction`` of the columns' distinct values."""
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit("sample"), *cols), 11) / 2.0**53
        < fraction
    )


def sample_distinct(df: DataFrame, size: int) -> DataFrame:
    """Sample distinct rows uniformly from ``df``, with an expected count of at most ``size``."""
    return df.where(
        hash_sample_predicate(size / max(df.count(), 1), *df.columns)
    ).distinct()


def apply_text_udf(
    text: Column, make_fn: Callable[[], Callable[[str], Any]], return_type: str
) -> Column:
    """Apply a Python function to each text using an Arrow UDF. No other column leaves the JVM.

    ``make_fn`` is called once per task to create the function. The function receives nulls as empty
    strings and must return a value of ``return_type``, using tuples for structs.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_to_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fn = make_fn()
        for batch in batches:
            texts = ((value.as_py() or b"").decode(errors="replace") for value in batch)
            yield pa.array([fn(text) for text in texts], arrow_type)

    return F.arrow_udf(apply_to_texts, spark_type)(text.cast("string").cast("binary"))
