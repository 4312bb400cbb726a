"""Distributed generation of numeric surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from coilcast.functions.text import comma_join
from coilcast.operators.grouping import aggregate

# An unused ID range of this size is enough for any single job.
_ID_HEADROOM = 2**40


def with_new_ids(
    df: DataFrame, keys: Sequence[str], id_col: str, used_ids: DataFrame
) -> DataFrame:
    """Add an ``id_col`` column of IDs not in ``used_ids``. ``df`` must be unique on ``keys``.

    Rows are hashed into buckets with interleaved ID sequences, so the IDs are nearly contiguous
    and deterministic across retries, and no task has to process all the rows.
    """
    first_id = _find_first_free_id(used_ids, id_col)
    n_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rank_expr = (
        f"row_number() OVER (PARTITION BY _bucket ORDER BY {comma_join(keys)}) - 1L"
    )
    return (
        df.selectExpr(
            "*", f"pmod(xxhash64({comma_join(keys)}), {n_buckets}) AS _bucket"
        )
        .selectExpr(
            "*", f"{first_id}L + ({rank_expr}) * {n_buckets} + _bucket AS {id_col}"
        )
        .drop("_bucket")
    )


def _find_first_free_id(df: DataFrame, id_col: str) -> int:
    """Return the maximum ID plus one or, if that leaves too little headroom, a large gap's start.

    Gaps are found by splitting the ID space into 4,096 equal ranges and collecting at most one row
    of min/max bounds per range.
    """
    bounds = aggregate(
        df, [f"shiftright({id_col}, 52)"], f"min({id_col})", f"max({id_col})"
    ).collect()
    if not bounds:
        return 1
    _, min_ids, max_ids = zip(*sorted(bounds))
    gaps = zip(max_ids, [*min_ids[1:], 2**63])
    return (
        max((min(upper - lower, _ID_HEADROOM), lower) for lower, upper in gaps)[1] + 1
    )
