"""Check that inferred schedules and future timestamps match pandas."""

from __future__ import annotations

import pandas as pd
import pyarrow as pa

from coilcast.functions.numbers import split_index
from coilcast.operators.cadence import describe_tails, generate_future_times
from tests.support.compare import assert_same_rows

FREQUENCIES = "250ms 15min h 2D W-SUN B bh MS 2MS QS YS ME QE YE BMS BQS BME BYE WOM-1MON WOM-4SAT"
START_TIMES = [
    "1969-11-29 10:00",
    "2023-12-29 16:00",
    "2024-03-08 09:00",
    "2024-11-01 01:00",
]


def test_future_times_match_pandas(spark):
    cases = {
        f"{frequency} from {start}": pd.date_range(start, periods=45, freq=frequency)
        for frequency in FREQUENCIES.split()
        for start in START_TIMES
    }
    hourly = pd.date_range("2024-01-01", periods=30, freq="h")
    cases["gap"] = hourly.delete(7)
    cases["repeat"] = hourly.insert(7, hourly[7])
    cases["mid-month"] = pd.date_range(
        "2024-01-01", periods=9, freq="MS"
    ) + pd.Timedelta("14D")

    rows = [
        {"name": name, "ts": t.to_pydatetime()}
        for name, ts in cases.items()
        for t in ts
    ]
    tails_df = spark.createDataFrame(
        pa.Table.from_pylist(rows), "name STRING, ts TIMESTAMP_NTZ"
    )
    expected = [
        (name, step, time.to_pydatetime())
        for name, times in cases.items()
        for step, time in enumerate(
            pd.date_range(times[-1], periods=41, freq=pd.infer_freq(times))
        )
        if step
    ]
    assert_same_rows(
        generate_future_times(describe_tails(tails_df, ["name"]), ["name"], 40),
        expected,
    )


def test_split_index_truncates_floating_point_product(spark):
    splits_df = spark.range(200).selectExpr(
        "id", split_index("id", 0.2), split_index("id", 0.3)
    )
    assert_same_rows(
        splits_df, [(n, int(n * (1 - 0.2)), int(n * (1 - 0.3))) for n in range(200)]
    )
