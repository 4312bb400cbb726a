"""Aggregations that use Spark's map-side partial aggregation, making them robust to key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coilcast.functions.text import comma_join, quoted


def aggregate(df: DataFrame, group_by: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group by the SQL expressions in ``group_by`` and compute the SQL aggregates ``agg_exprs``."""
    return df.groupBy(*map(F.expr, group_by)).agg(*map(F.expr, agg_exprs))


def keep_max_row(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Keep the row that sorts last by ``order_by`` in each group, with optional group aggregates."""
    non_key_cols = [quoted(column) for column in df.columns if column not in group_by]
    max_row_expr = f"max_by(struct({comma_join(non_key_cols)}), struct({comma_join(order_by)})) AS _winner"
    return (
        aggregate(df, group_by, max_row_expr, *agg_exprs)
        .selectExpr("*", "_winner.*")
        .drop("_winner")
    )


def sum_vectors(df: DataFrame, group_by: Sequence[str], vector_col: str) -> DataFrame:
    """Return the element-wise sum of an array column for each group as ``total``.

    Elements are exploded and summed as rows, so no task has to collect all of a group's arrays.
    """
    elements = df.selectExpr(
        *group_by, f"posexplode({vector_col}) AS (_entry, _addend)"
    )
    sums = aggregate(elements, [*group_by, "_entry"], "sum(_addend) AS total")
    return aggregate(
        sums, group_by, "sort_array(collect_list(struct(_entry, total))).total AS total"
    )
