"""Tests that table writes stay consistent across failures and retries."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from coilcast import folders
from coilcast.furnace import KEY_SCHEMA
from coilcast.plans import forecasts, ingest, on_request, preparation
from coilcast.sources.identifiers import with_new_ids
from coilcast.sources.model_store import ModelStore
from coilcast.sources.plant import Plant
from coilcast.sources.readings_table import ReadingsTable
from coilcast.sources.tables import KeyedTable, LandingTable, Table
from tests.support import brute_force
from tests.support.compare import (
    assert_same_rows,
    collect_records,
    collect_rows,
    settings,
)
from tests.support.plain_plant import key_of


def test_failed_load_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.append(spark.range(3), "first")
    failing_df = spark.range(0, 9, 1, 3).selectExpr(
        "if(id < 8, id, raise_error('stop')) AS id"
    )
    for write in (table.append, table.replace):
        with pytest.raises(PySparkException):
            write(failing_df)
    table.append(spark.range(50), "first")
    assert_same_rows(Table(spark, tmp_path).read(), [(0,), (1,), (2,)])


def test_keyed_table_upserts_deletes_and_compacts(spark, tmp_path):
    def make_df(values):
        return spark.sql(f"SELECT * FROM VALUES {values} AS t(k, v)")

    table = KeyedTable(spark, tmp_path, ["k"], "k STRING, v INT", max_loads=3)
    assert table.read().isEmpty()
    table.upsert(make_df("('a', 1), ('a', 2), ('b', 3), ('c', 4), ('d', 0)"))
    table.upsert(
        make_df("('a', 5), ('e', 6)"), withdraw=make_df("('a', 0), ('b', 0), ('c', 0)")
    )
    table.upsert(make_df("('c', 7), ('e', 8), ('e', 9)"))
    expected = [("a", 5), ("c", 7), ("d", 0), ("e", 8), ("e", 9)]
    assert_same_rows(table.read(), expected)
    assert table.superseded() == []
    table.upsert(make_df("('b', 1)"))
    assert_same_rows(table.read(), [*expected, ("b", 1)])
    assert [Path(path).is_dir() for path in table.superseded()] == [True] * 3


def test_model_store_is_independent_of_load_batching(spark, odd, tmp_path):
    models_df = Plant(spark, odd.folder).store.saves()
    store = ModelStore(spark, tmp_path / "store", KEY_SCHEMA)
    for predicate in (
        "model_version > 1",
        "model_id < 400",
        "model_id > 300",
        "model_id < 400",
    ):
        store.load(models_df.filter(predicate).drop("in_window"))
    for stored_df, expected in (
        (store.saves(), brute_force.copied_saves(odd)),
        (store.current(), brute_force.current_saves(odd)),
    ):
        assert_same_rows(stored_df, [(*row, None) for row in expected], tolerance=0)


def test_models_saved_before_job_failure_are_kept(spark, odd, tmp_path):
    """Use more tasks than cores so that some finish before the failing ones at the end start."""
    models_df = Plant(spark, odd.folder).store.saves().repartition(64, "model_id")
    store = ModelStore(spark, tmp_path, KEY_SCHEMA)
    with pytest.raises(PySparkException):
        store.save(models_df.filter("assert_true(spark_partition_id() < 58) IS NULL"))
    saved_ids = {model["model_id"] for model in collect_records(store.saves())}
    assert 0 < len(saved_ids) < len(odd["saved_models"])
    expected = [
        (m["model_id"], m["weights"])
        for m in odd["saved_models"]
        if m["model_id"] in saved_ids
    ]
    assert_same_rows(store.saves().select("model_id", "weights"), expected)


def test_merges_are_commutative_and_idempotent(spark, odd, tmp_path):
    plant = Plant(spark, odd.folder)
    table = ReadingsTable(spark, tmp_path)
    table.load_history(plant.table("coil_readings"))
    for predicate in ("sent_at > '2024-09-01'", "message_id > 200", "true"):
        table.merge(plant.table("reading_feed").filter(predicate))
    written_count = spark.read.parquet(str(tmp_path)).count()
    table.load_history(plant.table("coil_readings"))
    table.merge(plant.table("reading_feed"))
    assert spark.read.parquet(str(tmp_path)).count() == written_count
    assert_same_rows(table.read().drop("sent_at"), brute_force.readings_upsert(odd))


def test_files_are_loaded_once(spark, odd, tmp_path):
    lines_df = Plant(spark, odd.folder).table("export_lines")
    ingest.load_exports(
        lines_df.filter("file_id > 1"), LandingTable(spark, f"{tmp_path}/exports")
    )
    for _ in range(2):
        result_df = ingest.csv_ingest(spark, odd.folder, str(tmp_path))
    assert_same_rows(result_df, brute_force.csv_ingest(odd))
    quarantine_df = LandingTable(spark, f"{tmp_path}/exports").quarantine()
    assert (
        quarantine_df.join(lines_df, lines_df.columns).count()
        == result_df.filter("status != 'ok'").count()
    )


def test_valid_and_quarantined_counts_sum_to_input_count(spark, odd, tmp_path):
    valid_count = ingest.clean_readings(spark, odd.folder, str(tmp_path)).count()
    quarantine_df = LandingTable(spark, f"{tmp_path}/readings").quarantine()
    status_counts = dict(collect_rows(quarantine_df.groupBy("status").count()))
    assert status_counts == {"no_key": 2, "bad_time": 15, "incomplete": 4}
    assert valid_count + sum(status_counts.values()) == len(odd["coil_readings"])


def test_samples_scalers_and_skipped_series_are_written(spark, odd, tmp_path):
    preparation.build_training_windows(spark, odd.folder, str(tmp_path))
    eligible_series = [s for s in odd.history if s.fits(20)]
    [holdout_dir] = tmp_path.glob("samples/load=*/part=holdout")
    assert spark.read.parquet(str(holdout_dir)).count() == sum(
        s.n - s.split for s in eligible_series
    )
    scalers_df = Table(spark, f"{tmp_path}/scalers").read()
    assert_same_rows(scalers_df, [(*s.key, s.lo, s.span) for s in eligible_series])
    assert Table(spark, f"{tmp_path}/skipped").read().count() == len(odd.history) - len(
        eligible_series
    )


def test_skipped_series_are_reported_with_reason(spark, odd, tmp_path):
    result_df = forecasts.forecast_stored_scaler(spark, odd.folder, str(tmp_path))
    skipped_rows = collect_records(Table(spark, f"{tmp_path}/skipped").read())
    reasons = {key_of(row): row["reason"] for row in skipped_rows}
    assert len(skipped_rows) + result_df.count() // 50 == len(odd.history)
    assert reasons.items() >= {
        (("sizes", "13"), "too_short"),
        (("P3", "infinite"), "non_finite"),
        (("models", "absent"), "no_model"),
        (("models", "hole"), "unsound"),
        (("models", "swapped"), "channel_mismatch"),
        (("scalers", "zero"), "no_scaler"),
    }


def test_forecast_refresh_is_idempotent(spark, odd, tmp_path):
    for _ in range(2):
        result_df = forecasts.refresh_forecasts(spark, odd.folder, str(tmp_path))
    assert_same_rows(result_df, brute_force.refresh_forecasts(odd))
    [initial_load_dir] = tmp_path.glob("published_forecasts/load=*-history")
    published_df = spark.read.parquet(str(initial_load_dir)).drop("refreshed")
    assert_same_rows(published_df, brute_force.forecast_from_saved(odd))


def test_every_predict_request_is_served_or_reported(spark, odd, tmp_path):
    result_df = on_request.forecast_on_request(spark, odd.folder, str(tmp_path))
    served_ids = {row[0] for row in collect_rows(result_df)}
    skipped_rows = collect_records(Table(spark, f"{tmp_path}/skipped_requests").read())
    request_ids = [
        request["request_id"] for request in odd.requests if request["train_flag"] == 0
    ]
    assert sorted(
        [*served_ids, *(row["request_id"] for row in skipped_rows)]
    ) == sorted(request_ids)
    assert {row["reason"] for row in skipped_rows} == set(
        "bad_window bad_steps unknown_column no_series unsound channel_mismatch no_readings "
        "non_finite too_short".split()
    )


@pytest.mark.parametrize("taken", ["(7), (-3)", f"(1), ({2**63 - 1}), ({-(2**63)})"])
def test_new_ids_are_unique_and_unused(spark, taken):
    used_ids_df = spark.sql(
        f"SELECT bigint(run_id) AS run_id FROM VALUES {taken} AS t(run_id)"
    )
    new_ids_df = with_new_ids(spark.range(100), ["id"], "run_id", used_ids_df).select(
        "run_id"
    )
    assert new_ids_df.union(used_ids_df).distinct().count() == 100 + used_ids_df.count()


def test_intermediate_tables_are_written_to_shared_checkpoint_dir(spark):
    files = folders.materialize(spark.range(1)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_short_lived_scratch_deletes_only_its_own_tables(spark):
    retained_df = folders.materialize(spark.range(2))
    with folders.short_lived_scratch(spark):
        temp_files = folders.materialize(spark.range(1)).inputFiles()
    assert temp_files and not any(
        folders.HadoopPath(spark, file).exists() for file in temp_files
    )
    assert retained_df.count() == folders.materialize(retained_df).count() == 2


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        applicationId="other", master="yarn", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.new_scratch_path(SimpleNamespace(sparkContext=context, conf={}))
