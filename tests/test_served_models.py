"""Tests that served models sync incrementally from the model store. All models are synthetic."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest

from coilcast.furnace import KEY_SCHEMA, KEYS, DEFAULT_SPEC
from coilcast.sources.model_store import ModelStore
from coilcast.sources.series_table import Selection
from coilcast.streaming.served import ServedModels
from tests.support.compare import settings
from tests.support.odd_plant import save, write_rows

INITIAL_MARKS = {coil: 1.0 for coil in range(30)}


class ModelStoreHarness:
    """Test model store that tags each model with an identifying ``mark`` in its scaler's ``lo``."""

    def __init__(self, spark, folder: Path):
        self.spark, self.folder = spark, folder
        coils_df = spark.range(40).selectExpr("'P' AS pass", "string(id) AS coil")
        self.everything = Selection.of(coils_df, KEYS)

    def add(self, version: int, coils, mark: float, **overrides) -> Path:
        path = self.folder / f"store/load={mark}/part.parquet"
        common_fields = {
            "model_version": version,
            "lo": [mark] * len(DEFAULT_SPEC.channels),
            **overrides,
        }
        rows = [
            {**save(("P", str(c))), "model_id": 100 * version + c, **common_fields}
            for c in coils
        ]
        write_rows(path, "saved_models", rows)
        return path

    def expire(self, path: Path) -> None:
        path.unlink()
        path.parent.rmdir()

    def marks(self) -> dict[int, float]:
        store = ModelStore(self.spark, f"{self.folder}/store", KEY_SCHEMA)
        served_models = ServedModels(
            store, f"{self.folder}/served", DEFAULT_SPEC.channels, ["lo", "weights"]
        )
        rows = served_models.of(self.everything).collect()
        assert len(rows) == len({row.coil for row in rows})
        return {int(row.coil): row.lo[0] for row in rows}

    def rows_per_load(self) -> list[int]:
        load_paths = map(str, sorted(self.folder.glob("served/load=*")))
        return [
            self.spark.read.parquet(path).filter("coil IS NOT NULL").count()
            for path in load_paths
        ]


@pytest.fixture
def fleet(spark, tmp_path) -> ModelStoreHarness:
    harness = ModelStoreHarness(spark, tmp_path)
    harness.add(1, range(30), 1.0)
    with settings(spark, {"spark.coilcast.bucketBytes": "10000"}):
        assert harness.marks() == INITIAL_MARKS
    return harness


def test_only_changed_models_are_copied(fleet):
    fleet.add(2, [3, 3, 35], 2.0)
    fleet.add(2, [4], 2.5, weights=None)
    fleet.add(0, [5], 0.5)
    expected = {coil: mark for coil, mark in INITIAL_MARKS.items() if coil != 4} | {
        3: 2.0,
        35: 2.0,
    }
    assert fleet.marks() == fleet.marks() == expected
    fleet.add(3, [6], 3.0)
    assert fleet.marks() == expected | {6: 3.0}
    assert fleet.rows_per_load() == [30, 3, 1]


def test_store_rollback_restores_previous_models(fleet):
    rollback_path = fleet.add(2, [3, 35], 2.0)
    assert fleet.marks() == INITIAL_MARKS | {3: 2.0, 35: 2.0}
    fleet.expire(rollback_path)
    assert fleet.marks() == INITIAL_MARKS


def test_detects_model_that_reuses_expired_id_and_version(fleet):
    rollback_path = fleet.add(2, [3], 2.0)
    assert fleet.marks()[3] == 2.0
    fleet.expire(rollback_path)
    fleet.add(2, [3, 4], 2.5, saved_at=datetime(2031, 1, 1))
    assert fleet.marks() == INITIAL_MARKS | {3: 2.5, 4: 2.5}
