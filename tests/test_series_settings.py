"""Tests for per-series window sizes and timestamp tiebreak columns, using synthetic data."""

from __future__ import annotations

import pytest

from coilcast import Panel, SeriesSpec
from tests.support.compare import TINY_LIMITS, assert_same_rows, collect_rows, settings
from tests.support.odd_plant import save, series
from tests.support.plain_plant import ScaledSeries

parametrize_limits = pytest.mark.parametrize(
    "limits", [{}, TINY_LIMITS], ids=["ordinary", "hot"]
)

# Maps each coil to its reading count and the window sizes of its saved models, oldest to current.
COILS = {
    "plain": (150, [10]),
    "unstated": (150, [None]),
    "once wide": (150, [90, 10]),
    "wide": (450, [40]),
    "narrow": (12, [3]),
    "too wide": (150, [120]),
}


@parametrize_limits
def test_equal_timestamps_are_ordered_by_tiebreak_then_values(spark, limits):
    df = spark.range(0, 90, 1, 4).selectExpr(
        "1 AS k",
        "DATE '2024-01-01' + int(id % 3) AS t",
        "nullif(id % 7, 4) AS `entry.no`",
        "double(hash(id)) AS v",
    )
    rows = collect_rows(df)
    by_entry = sorted(rows, key=lambda r: (r[1], r[2] is not None, r[2], r[3]))
    by_value = sorted(rows, key=lambda r: (r[1], r[3]))
    for tiebreak, expected in (("entry.no", by_entry), (None, by_value)):
        with settings(spark, limits):
            panel = Panel.from_table(df, SeriesSpec(["k"], "t", [], "v", tiebreak))
            values = [row[3] for row in expected]
            assert_same_rows(panel.rows.select("pos", "v0"), enumerate(values))
            assert_same_rows(
                panel.tail(35).select("age", "v0"), enumerate(values[:-36:-1])
            )


@pytest.mark.parametrize(
    "tiebreak, error", [("absent", ValueError), ("pairs", TypeError)]
)
def test_rejects_missing_or_unorderable_tiebreak_column(spark, tiebreak, error):
    df = spark.range(1).selectExpr("id", "current_date() AS t", "map(1, 2) AS pairs")
    with pytest.raises(error):
        Panel.from_table(df, SeriesSpec(["id"], "t", [], "id", tiebreak))
