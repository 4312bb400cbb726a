"""Test the daily backtest of burn-off warnings, using synthetic readings and weights."""

from __future__ import annotations

from datetime import datetime

import pytest

from coilcast.furnace import TARGET
from coilcast.operators.running import aggregate_preceding_and_following
from coilcast.plans.forecasts import burn_off_warning_backtest
from tests.support import brute_force
from tests.support.compare import TINY_LIMITS, assert_same_rows, collect_rows, settings
from tests.support.odd_plant import INF, hourly_timestamps, save, series, write_rows
from tests.support.plain_plant import PlainPlant
from tests.support.schedules import generate_times


def cycles(coil: str, times: list, cycle_lengths: list[int], **fixed) -> list[dict]:
    cracking_days = [float(day) for length in cycle_lengths for day in range(length)]
    rows = series(("P", coil), times, **fixed)
    return [{**row, "cracking_days": day} for row, day in zip(rows, cracking_days)]


@pytest.fixture(scope="module")
def plant(tmp_path_factory) -> PlainPlant:
    weekdays = generate_times("business_day", 1, datetime(2023, 1, 2, 7), 200)
    readings = {
        "weekdays": cycles("weekdays", weekdays, [18, 7, 70, 100]),
        "hourly": cycles("hourly", hourly_timestamps(400), [30, 200, 7, 163]),
        "constant": cycles("constant", weekdays, [5, 5, 5, 70], **{TARGET: 0.1}),
        "spoilt": cycles("spoilt", weekdays, [20, 20, 20]),
    }
    readings["spoilt"][30][TARGET] = INF
    readings["hourly"][29][TARGET] = 40.0
    readings["weekdays"][17][TARGET] = readings["weekdays"][24][TARGET] = 17.0
    del readings["weekdays"][40]
    folder = tmp_path_factory.mktemp("cycles")
    models = [
        {**save(("P", coil)), "model_id": model_id}
        for model_id, coil in enumerate(readings)
    ]
    write_rows(
        folder / "coil_readings.parquet", "coil_readings", sum(readings.values(), [])
    )
    write_rows(folder / "saved_models.parquet", "saved_models", models)
    return PlainPlant(str(folder))


@pytest.mark.parametrize("limits", [{}, TINY_LIMITS], ids=["ordinary", "hot"])
def test_backtest_uses_point_in_time_data(spark, plant, limits):
    with settings(spark, limits):
        actual = collect_rows(burn_off_warning_backtest(spark, plant.folder))
    assert_same_rows(actual, brute_force.burn_off_warning_backtest(plant))
    assert {row[4] for row in actual} == {
        "no_history",
        "reached",
        "expected",
        "not_expected",
    }
    assert {row[9] for row in actual} == {"open", "hit", "false_alarm", "miss", "quiet"}
    corrupt_series_rows = sorted(row for row in actual if row[1] == "spoilt")
    assert len(corrupt_series_rows) == 30 - 13 and corrupt_series_rows[-1][7] == 39 - 29


def test_three_level_running_aggregates_match_window_functions(spark):
    df = spark.range(200).selectExpr(
        "id % 2 AS k",
        "id DIV 2 AS i",
        "hash(id) AS a",
        "if(id % 23 = 5, id, NULL) AS b",
        "b AS c",
    )
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    preceding, following = (
        f"OVER (PARTITION BY k ORDER BY i {direction} {frame})"
        for direction in ("ASC", "DESC")
    )
    expected_df = df.selectExpr(
        "k", "i", f"max(a) {preceding}", f"sum(b) {preceding}", f"min(c) {following}"
    )
    with settings(spark, {"spark.coilcast.maxGroupRows": "5"}):
        actual_df = aggregate_preceding_and_following(
            df, ["k"], "i", 100, {"a": "max", "b": "sum"}, {"c": "min"}
        )
    assert_same_rows(actual_df, collect_rows(expected_df))
