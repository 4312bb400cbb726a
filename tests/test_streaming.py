"""Streams give the brute-force result whatever the arrival order, batching and restarts."""

from __future__ import annotations

import shutil
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from coilcast.furnace import KEY_SCHEMA, KEYS
from coilcast.sources.plant import Plant
from coilcast.sources.series_table import Selection
from coilcast.streaming import aggregates, landing, monitoring
from tests.support import brute_force
from tests.support.compare import (
    TINY_LIMITS,
    assert_same_rows,
    collect_rows,
    run_in_parallel,
    get_selected_params,
    settings,
)
from tests.support.jobs import STREAM_JOBS
from tests.support.odd_plant import HOT_KEY, hourly_timestamps, series, write_rows
from tests.support.plain_plant import PlainPlant, group_by


def _write_feed_file(folder: Path, part: int, messages: list[dict]) -> None:
    write_rows(
        folder / "reading_feed.parquet" / f"{part}.parquet", "reading_feed", messages
    )


@pytest.fixture(scope="module")
def piecemeal(request, spark, odd, tmp_path_factory):
    """Each job's result after the shuffled feed came in three parts, with a restart for each."""

    def run(job):
        folder = tmp_path_factory.mktemp(job.__name__)
        shutil.copy(f"{odd.folder}/saved_models.parquet", folder)
        for part in range(3):
            _write_feed_file(folder, part, odd["reading_feed"][part::3])
            result = job(spark, str(folder), str(folder / "out"))
        return collect_rows(result)

    with settings(spark, TINY_LIMITS):
        return run_in_parallel(run, get_selected_params(request, "job"))


@pytest.mark.parametrize("job", list(STREAM_JOBS.values()))
def test_final_result_equals_brute_force(piecemeal, odd, job):
    expected = list(getattr(brute_force, job.__name__)(odd))
    assert expected
    assert_same_rows(piecemeal[job].result(), expected)


def test_batch_that_was_written_but_not_checkpointed_counts_once(spark, odd, tmp_path):
    class StopsAfterWriting(aggregates.HourlyMeans):
        def commit(self, batch, label):
            super().commit(batch, label)
            raise RuntimeError("simulated stop")

    _write_feed_file(tmp_path, 0, odd["reading_feed"][::2])
    plant = Plant(spark, tmp_path)
    out = str(tmp_path / "out")
    with pytest.raises(StreamingQueryException, match="simulated stop"):
        StopsAfterWriting(spark, out).catch_up(plant.feed_stream())
    _write_feed_file(tmp_path, 1, odd["reading_feed"][1::2])
    result = aggregates.HourlyMeans(spark, out).catch_up(plant.feed_stream())
    assert_same_rows(result, brute_force.stream_hourly_means(odd))
    assert "RocksDB" in Path(out, "checkpoint/offsets/1").read_text()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_stop_between_window_and_forecast_loses_nothing(spark, odd, tmp_path):
    def stop(*_):
        raise RuntimeError("simulated stop")

    plant = Plant(spark, odd.folder)
    stopped = monitoring.LiveForecast(plant.store, str(tmp_path))
    stopped.table.upsert = stop
    with pytest.raises(StreamingQueryException, match="simulated stop"):
        stopped.catch_up(plant.feed_stream())
    result = monitoring.stream_live_forecast(spark, odd.folder, str(tmp_path))
    assert_same_rows(result, brute_force.stream_live_forecast(odd))


def test_forecast_is_not_rewritten_for_a_message_before_the_window(
    spark, odd, tmp_path
):
    shutil.copy(f"{odd.folder}/saved_models.parquet", tmp_path)
    readings = series(HOT_KEY, hourly_timestamps(12))
    messages = [
        {**row, "message_id": i, "sent_at": hourly_timestamps(1)[0]}
        for i, row in enumerate(readings)
    ]
    for part, delivery in enumerate([messages[1:], [messages[0], messages[-1]]]):
        _write_feed_file(tmp_path, part, delivery)
        monitoring.stream_live_forecast(spark, str(tmp_path), str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out/forecasts")).count() == 50


@pytest.mark.parametrize(
    "job, when",
    [
        (monitoring.stream_one_step_scores, datetime(2030, 1, 1)),
        (monitoring.stream_one_step_scores, datetime(2000, 1, 1)),
        (monitoring.stream_live_forecast, datetime(2030, 1, 1)),
        (monitoring.stream_range_alerts, datetime(2030, 1, 1)),
    ],
)
def test_one_message_reads_only_the_folders_of_its_series(
    spark, odd, tmp_path, job, when
):
    """Every file that should not be opened is deliberately corrupted, so that reading it fails."""
    store = Path(shutil.copy(f"{odd.folder}/saved_models.parquet", tmp_path))
    out = tmp_path / "out"
    _write_feed_file(tmp_path, 0, odd["reading_feed"])
    with settings(spark, {"spark.coilcast.bucketBytes": "400"}):
        job(spark, str(tmp_path), str(out))
    selection = Selection.of(spark.createDataFrame([HOT_KEY], KEY_SCHEMA), KEYS)
    own = {
        (f"depth={depth}", f"bucket={selection.buckets(depth)[0]}")
        for depth in range(21)
    }
    unneeded = [
        file
        for file in out.glob("*/load=*/depth=*/bucket=*/*.parquet")
        if file.parts[-3:-1] not in own
        or ("readings" in file.parts and when.year == 2030)
    ]
    assert len(unneeded) > 5
    for file in (store, *unneeded):
        file.write_bytes(b"unreadable")

    [reading] = series(HOT_KEY, [when], feed_c2h6=900.0)
    message = {**reading, "message_id": 10**9, "sent_at": when}
    _write_feed_file(tmp_path, 1, [message])
    _write_feed_file(tmp_path / "whole", 0, [*odd["reading_feed"], message])
    shutil.copy(f"{odd.folder}/saved_models.parquet", tmp_path / "whole")
    expected = getattr(brute_force, job.__name__)(PlainPlant(str(tmp_path / "whole")))
    assert_same_rows(job(spark, str(tmp_path), str(out)), expected)


def test_a_stream_sees_models_that_are_saved_later(spark, odd, tmp_path):
    write_rows(tmp_path / "saved_models.parquet/0.parquet", "saved_models", [])
    _write_feed_file(
        tmp_path, 0, [{**series(HOT_KEY, hourly_timestamps(1))[0], "message_id": 10**9}]
    )
    assert monitoring.stream_range_alerts(
        spark, str(tmp_path), f"{tmp_path}/out"
    ).isEmpty()
    write_rows(
        tmp_path / "saved_models.parquet/1.parquet", "saved_models", odd["saved_models"]
    )
    _write_feed_file(tmp_path, 1, odd["reading_feed"])
    alerts = monitoring.stream_range_alerts(spark, str(tmp_path), f"{tmp_path}/out")
    assert_same_rows(alerts, brute_force.stream_range_alerts(odd))


def test_clean_and_quarantined_messages_are_read_separately(spark, odd, tmp_path):
    job = landing.FeedIngest(spark, str(tmp_path))
    job.catch_up(Plant(spark, odd.folder).feed_stream())
    expected = [row[:2] for row in brute_force.stream_ingest_feed(odd)]
    quarantined = job.table.quarantine().select("message_id", "status")
    assert_same_rows(quarantined, [row for row in expected if row[1] != "ok"])
    assert job.table.clean().count() == sum(status == "ok" for _, status in expected)


def test_watched_folder_loads_each_file_once(spark, odd, tmp_path):
    inbox = tmp_path / "inbox"
    out = str(tmp_path / "out")
    inbox.mkdir()
    assert landing.watch_csv_folder(spark, str(inbox), out).isEmpty()

    in_order = sorted(odd["export_lines"], key=lambda line: line["line_no"])
    files = sorted(group_by(in_order, lambda line: line["file_id"]).items())
    for arrivals in (files[1::2], files[::2], []):
        for file_id, lines in arrivals:
            ending = "\r\n" if file_id % 2 else "\n"
            text = "".join(line["line_text"] + ending for line in lines)
            (inbox / f"export {file_id}.csv").write_bytes(text.encode())
        inventory = landing.watch_csv_folder(spark, str(inbox), out)
    assert_same_rows(inventory, brute_force.stream_csv_folder(odd))
    assert landing.ExportWatcher(spark, out).lines.clean().count() == len(
        odd.exported()
    )
