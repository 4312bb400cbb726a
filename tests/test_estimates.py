"""Check that approximate aggregates are within their error bounds of the exact values."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pytest

from coilcast.plans import backtests, profiling
from tests.support.compare import collect_rows
from tests.support.plain_plant import (
    CHANNELS,
    PlainPlant,
    finite,
    group_by,
    key_of,
    usable,
)


@pytest.fixture(scope="module", params=["odd_dir", "sample_dir"])
def plant(request):
    return PlainPlant(request.getfixturevalue(request.param))


def assert_quantiles(values, count, estimates, probabilities):
    assert count == len(values) and list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities):
        min_rank = (values < estimate - 1e-9).sum() + 1
        max_rank = (values <= estimate + 1e-9).sum()
        tolerance = 0.002 * count + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= probability * count <= max_rank + tolerance
        )


def test_channel_quantiles(spark, plant):
    rows = usable(plant["coil_readings"], test=finite)
    groups = {**group_by(rows, lambda row: row["pass"]), None: rows}
    result = collect_rows(profiling.approx_channel_quantiles(spark, plant.folder))
    assert len({row[:2] for row in result}) == len(result) == 5 * len(groups)
    for pass_name, channel, count, *estimates in result:
        values = np.array([row[channel] for row in groups[pass_name]])
        assert_quantiles(values, count, estimates, [0.01, 0.5, 0.99])


def test_error_quantiles(spark, plant):
    errors = np.abs(np.concatenate([series.holdout_errors for series in plant.served]))
    result = collect_rows(backtests.approx_error_quantiles(spark, plant.folder))
    assert [row[0] for row in result] == CHANNELS
    for values, (_, count, *estimates) in zip(errors.T, result):
        assert_quantiles(values, count, estimates, [0.5, 0.9, 0.99])


def test_daily_series_counts(spark, plant):
    rows_by_day = dict(
        group_by(usable(plant["coil_readings"]), lambda row: row["time"].date())
    )
    result = collect_rows(profiling.approx_daily_series_count(spark, plant.folder))
    assert sorted(row[:2] for row in result) == sorted(
        (d, len(rows)) for d, rows in rows_by_day.items()
    )
    for day, _, *estimates in result:
        for estimate, window_days in zip(estimates, (1, 7)):
            window_dates = [
                day - timedelta(days=offset) for offset in range(window_days)
            ]
            exact = len(
                {
                    key_of(row)
                    for date in window_dates
                    for row in rows_by_day.get(date, [])
                }
            )
            assert abs(estimate - exact) <= max(0.05 * exact, 2)
