"""Cumulative min, max and sum per key that scale to any number of rows per key."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from coilcast.functions.text import comma_join
from coilcast.operators.grouping import aggregate
from coilcast.operators.skew import max_group_rows

# SQL templates for merging two partial aggregates. Null represents an empty input.
_MERGE_SQL_TEMPLATES = {
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
    "sum": "coalesce({0} + {1}, {0}, {1})",
}


def aggregate_preceding_and_following(
    df: DataFrame,
    keys: Sequence[str],
    index_col: str,
    index_bound: int,
    before: Mapping[str, str],
    after: Mapping[str, str],
) -> DataFrame:
    """Replace columns with their aggregate over the key's preceding or following rows (null if none).

    ``before`` and ``after`` map columns to ``min``, ``max`` or ``sum``. ``index_col`` must be unique
    within a key and lie between 0 and ``index_bound``. This is a hierarchical prefix scan (Blelloch,
    1990): rows are scanned in groups of bounded size, then the group totals are scanned recursively.
    """
    group_size = max(max_group_rows(df.sparkSession), 2)
    aggs = {**before, **after}
    index_exprs = [f"{index_col} AS _index", f"{index_col} DIV {group_size} AS _group"]
    grouped_df = df.selectExpr(*keys, *index_exprs, *aggs)
    group_keys = [*keys, "_group"]

    def build_window_expr(name: str) -> str:
        order = f"ORDER BY _index {'ASC' if name in before else 'DESC'}"
        frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        window = f"PARTITION BY {comma_join(group_keys)} {order} {frame}"
        return f"{aggs[name]}({name}) OVER ({window}) AS {name}"

    within_group_df = grouped_df.selectExpr(
        *group_keys, "_index", *map(build_window_expr, aggs)
    )
    if index_bound <= group_size:
        return within_group_df.selectExpr(*keys, f"_index AS {index_col}", *aggs)
    totals_df = aggregate(
        grouped_df,
        group_keys,
        *(f"{agg}({name}) AS {name}" for name, agg in aggs.items()),
    )
    cross_group_df = aggregate_preceding_and_following(
        totals_df, keys, "_group", math.ceil(index_bound / group_size), before, after
    )
    packed_df = cross_group_df.selectExpr(
        *group_keys, f"struct({comma_join(aggs)}) AS _beyond"
    )
    merge_exprs = (
        f"{_MERGE_SQL_TEMPLATES[agg].format(f'_beyond.{name}', name)} AS {name}"
        for name, agg in aggs.items()
    )
    return within_group_df.join(packed_df, group_keys).selectExpr(
        *keys, f"_index AS {index_col}", *merge_exprs
    )
