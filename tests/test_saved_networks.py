"""Tests for reusing saved models: fine-tuning, imputation, cold-start forecasts and scenarios.

All readings, outages and model weights are synthetic.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from coilcast.furnace import FEATURES, TARGET
from coilcast.operators import borrowing
from coilcast.operators.panel import filter_ready
from coilcast.operators.scenarios import forecast_fixed_feature_scenarios
from coilcast.plans.forecasts import cold_start_forecast
from coilcast.plans.ingest import repair_readings
from coilcast.sources.plant import Plant
from coilcast.sources.tables import Table
from tests.support import brute_force
from tests.support.compare import (
    CLUSTER_LIKE_CONF,
    TINY_LIMITS,
    assert_same_rows,
    collect_records,
    collect_rows,
    settings,
)
from tests.support.odd_plant import (
    INF,
    NAN,
    hourly_timestamps,
    save,
    series,
    write_rows,
)
from tests.support.plain_plant import PlainPlant


def build_reference_plant(
    folder, readings: list[dict], models: list[dict]
) -> PlainPlant:
    write_rows(folder / "coil_readings.parquet", "coil_readings", readings)
    models_with_ids = [
        {**row, "model_id": model_id} for model_id, row in enumerate(models)
    ]
    write_rows(folder / "saved_models.parquet", "saved_models", models_with_ids)
    return PlainPlant(str(folder))


@pytest.mark.parametrize("limits", [{}, TINY_LIMITS], ids=["ordinary", "hot"])
def test_repair_uses_only_earlier_complete_readings(spark, tmp_path, limits):
    sparse_key = ("P", "patchy")
    times = hourly_timestamps(130)
    readings = series(sparse_key, times[:40]) + series(sparse_key, times[20:21]) * 12
    readings += series(sparse_key, times[:40], **{FEATURES[0]: None})
    readings += (
        series(sparse_key, times[20:21], **{FEATURES[0]: -INF, FEATURES[1]: NAN}) * 2
    )
    readings += series(sparse_key, times[40:], **{FEATURES[2]: NAN, TARGET: None})
    models = [save(sparse_key), save(("P", "short")), save(("P", "infinite"))]
    for coil, n, overrides in (
        ("short", 13, {}),
        ("infinite", 20, {TARGET: INF}),
        ("bare", 20, {}),
    ):
        readings += series(("P", coil), times[:n], **overrides)
        readings += series(
            ("P", coil), times[-1:], **dict.fromkeys([*FEATURES, TARGET])
        )
    plant = build_reference_plant(tmp_path, readings, models)
    with settings(spark, limits):
        repair_readings(spark, plant.folder, f"{tmp_path}/out")
    repaired_rows = collect_rows(
        Table(spark, f"{tmp_path}/out/repaired_readings").read()
    )
    assert Counter(row[4] for row in repaired_rows) == {
        "complete": 105,
        "filled": 122,
        "unfilled": 13,
    }
    assert_same_rows(repaired_rows, brute_force.repair_readings(plant))


@pytest.fixture
def crowded(tmp_path, monkeypatch) -> PlainPlant:
    """Build a plant with a multi-tile pass of duplicated donor models and a pass with no models."""
    monkeypatch.setattr(borrowing, "_TILE_SIDE", 2)
    readings = [
        row
        for i in range(12)
        for row in series(("P", f"new {i}"), hourly_timestamps(14 + 6 * i))
    ]
    models = [save(("P", f"old {i}"), layers=1 + i % 2) for i in range(10)]
    models += [{**model, "coil": f"twin of {model['coil']}"} for model in models]
    models += [
        save(("P", "new 0")),
        save(("P", "new 0"), 2, weights=None),
        save(("p", "other")),
    ]
    return build_reference_plant(
        tmp_path, readings + series(("Q", "alone"), hourly_timestamps(20)), models
    )


def test_cold_start_breaks_ties_by_highest_model_id(spark, crowded):
    with settings(spark, TINY_LIMITS):
        forecast_rows = collect_rows(cold_start_forecast(spark, crowded.folder))
    assert len(forecast_rows) == 12 * 50 and {
        (row[5], row[7][:4]) for row in forecast_rows
    } == {(20, "twin")}
    assert_same_rows(forecast_rows, brute_force.cold_start_forecast(crowded))


def test_block_donor_pairs_of_one_pass_are_spread_across_partitions(spark, crowded):
    plant = Plant(spark, crowded.folder)
    with settings(spark, {**CLUSTER_LIKE_CONF, "spark.coilcast.maxGroupRows": "100"}):
        panel = plant.history()
        donors_df = plant.store.saves().select("pass", "model_id")
        pairs_df = borrowing.pair_blocks_with_donors(
            panel, filter_ready(panel.series), donors_df, ["pass"]
        )
        assignments = collect_rows(
            pairs_df.selectExpr("coil", "block", "model_id", "spark_partition_id()")
        )
    n_blocks = sum(-(-(s.n - s.split) // 7) for s in crowded.history if s.key[0] == "P")
    assert len(assignments) == len({row[:3] for row in assignments}) == n_blocks * 22
    assert max(Counter(row[3] for row in assignments).values()) < 0.2 * len(assignments)


def test_scenarios_share_first_step_and_equal_levels_match_exactly(spark, odd_dir):
    levels = {"as now": "latest", "the same": "1 * latest", "raised": "2 * highest"}
    panel, served_df = Plant(spark, odd_dir).served_history()
    predictions = {}
    for row in collect_records(
        forecast_fixed_feature_scenarios(panel, served_df, FEATURES[0], levels)
    ):
        assert row["step"] > 1 or row["prediction"] == row["base_prediction"]
        step_key = row["pass"], row["coil"], row["step"]
        predictions.setdefault(row["scenario"], {})[step_key] = row["prediction"]
    assert predictions["as now"] == predictions["the same"] != predictions["raised"]
    with pytest.raises(ValueError, match="one of the features"):
        forecast_fixed_feature_scenarios(panel, served_df, TARGET)
