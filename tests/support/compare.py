"""Compare results as multisets of rows, with a floating-point tolerance."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import numpy as np
from pyspark.sql import DataFrame, SparkSession

# Low thresholds make the test series count as hot keys with many blocks, and the model store as large.
TINY_LIMITS = {
    "spark.coilcast.maxGroupRows": "40",
    "spark.coilcast.blockRows": "7",
    "spark.coilcast.smallStoreBytes": "0",
}

# Simulate large tables with 16 fixed shuffle partitions and no automatic broadcast joins.
CLUSTER_LIKE_CONF = {
    **TINY_LIMITS,
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.maxPartitionBytes": "4m",
}


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def _flatten(value) -> Iterator:
    if isinstance(value, np.ndarray):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        yield len(value)
        for element in value:
            yield from _flatten(element)
    else:
        yield value


def _sort_flattened_rows(rows: Iterable) -> list[list]:
    def sort_key(row: list) -> tuple:
        exact = [str(value) for value in row if not isinstance(value, float)]
        return exact, [
            (1, 0) if math.isnan(v) else (0, v) for v in row if isinstance(v, float)
        ]

    return sorted((list(_flatten(row))[1:] for row in rows), key=sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: Iterable, tolerance=1e-9
) -> None:
    def values_match(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            is_close = math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
            return is_close or (math.isnan(a) and math.isnan(b))
        return a == b

    actual_rows = _sort_flattened_rows(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual
    )
    expected_rows = _sort_flattened_rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def run_in_parallel(func: Callable, items: Iterable) -> dict[object, Future]:
    """Run ``func`` on all items to completion, using threads since small Spark jobs mostly wait."""
    with ThreadPoolExecutor(6) as pool:
        return {item: pool.submit(func, item) for item in items}


def get_selected_params(request, param_name: str) -> list:
    """Return the distinct values of ``param_name`` in the requesting module's selected tests."""
    items = [item for item in request.session.items if item.module is request.module]
    values = [
        item.callspec.params.get(param_name)
        for item in items
        if hasattr(item, "callspec")
    ]
    return [value for value in dict.fromkeys(values) if value is not None]
