"""Tests that hot keys are split across partitions and that query plans scale to large inputs."""

from __future__ import annotations

import re

import pytest

from coilcast.operators import skew
from coilcast.operators.blocks import FULL_RANGE, pack_blocks
from coilcast.operators.panel import get_latest_rows
from coilcast.operators.skew import KeyStats
from coilcast.plans import backtests, forecasts, preparation, profiling
from coilcast.sources.plant import Plant
from tests.support import brute_force
from tests.support.compare import (
    CLUSTER_LIKE_CONF,
    TINY_LIMITS,
    assert_same_rows,
    collect_rows,
    settings,
)


def get_query_plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def get_largest_partition_share(df) -> float:
    sizes = collect_rows(
        df.selectExpr("spark_partition_id() AS part").groupBy("part").count()
    )
    return max(size for _, size in sizes) / sum(size for _, size in sizes)


@pytest.fixture(params=["id", "0L"], ids=["distinct", "copies"])
def skewed(request, spark):
    """Yield 3000 rows, a third of them under hot key -1 with either distinct or identical values."""
    df = spark.range(0, 3000, 1, 12).selectExpr(
        "if(id % 3 = 0, -1, id DIV 30) AS k",
        f"if(id % 3 = 0, {request.param}, -id) AS v",
    )
    with settings(spark, CLUSTER_LIKE_CONF):
        yield df


def compute_reference_row_numbers(df):
    position_expr = "row_number() OVER (PARTITION BY k ORDER BY v) - 1"
    return collect_rows(
        df.selectExpr("*", position_expr, "count(*) OVER (PARTITION BY k)")
    )


def test_row_numbering_splits_hot_key_across_partitions(skewed):
    numbered_df = KeyStats.take(skewed, ["k"]).number(skewed, ["v"])
    assert_same_rows(numbered_df, compute_reference_row_numbers(skewed))
    assert get_largest_partition_share(numbered_df) < 0.15


def test_join_splits_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(-1, 90).selectExpr("id AS k", "id * 2 AS looked_up")
    joined_df = KeyStats.take(skewed, ["k"]).join(skewed, lookup_df, "left")
    assert_same_rows(joined_df, collect_rows(skewed.join(lookup_df, "k", "left")))
    assert get_largest_partition_share(joined_df) < 0.15


def test_results_are_correct_when_hot_keys_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", 2)
    df = spark.range(230).selectExpr("id DIV 50 AS k", "hash(id) AS v")
    lookup_df = spark.range(5).selectExpr("id AS k", "-id AS looked_up")
    with settings(spark, TINY_LIMITS):
        key_stats = KeyStats.take(df, ["k"])
        assert key_stats.hot.count() == 2 and not key_stats.lists_all
        assert_same_rows(key_stats.number(df, ["v"]), compute_reference_row_numbers(df))
        assert_same_rows(
            key_stats.join(df, lookup_df), collect_rows(df.join(lookup_df, "k"))
        )


def test_hot_series_is_packed_into_bounded_blocks_across_partitions(spark, odd_dir):
    with settings(spark, CLUSTER_LIKE_CONF):
        blocks_df = pack_blocks(*Plant(spark, odd_dir).served_history(), FULL_RANGE)
        assignments = collect_rows(
            blocks_df.selectExpr("coil", "size(times)", "spark_partition_id()")
        )
    assert max(size for _, size, _ in assignments) == 7 + 10
    assert (
        len({partition_id for coil, _, partition_id in assignments if coil == "pilot"})
        > 12
    )


def test_results_are_recomputed_after_shuffle_output_loss(spark, odd):
    """Simulate executor loss by unregistering its map output, as Spark itself does."""
    with settings(spark, TINY_LIMITS):
        scores_df = backtests.holdout_backtest(spark, odd.folder)
        scores_df.collect()
        spark._jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
            spark.conf.get("spark.executor.id")
        )
        assert_same_rows(scores_df.collect(), brute_force.holdout_backtest(odd))


def test_scan_prunes_columns_and_pushes_down_filters(spark, odd_dir, capsys):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_query_plan(preparation.chrono_split(spark, odd_dir), capsys)
    assert "operator_note" not in plan and "feed_rate" not in plan
    assert "IsNotNull(pass)" in plan and "IsNotNull(pressure_drop_adjusted)" in plan


@pytest.mark.parametrize(
    "job, shuffles",
    [
        (preparation.chrono_split, 1),
        (preparation.future_timestamps, 1),
        (profiling.window_gap_audit, 1),
        (profiling.cracking_cycles, 1),
        (backtests.holdout_backtest, 3),
        (forecasts.recursive_forecast, 3),
    ],
)
def test_readings_of_short_series_are_shuffled_once(
    spark, odd_dir, capsys, job, shuffles
):
    """Jobs that use models add two shuffles: the models, and one summary row per series."""
    plan = get_query_plan(job(spark, odd_dir), capsys)
    assert len(re.findall(r"\bExchange\b", plan)) == shuffles
    assert not re.search("Broadcast|Cartesian|BatchEvalPython", plan)


@pytest.mark.parametrize(
    "job, scans",
    [
        (preparation.minmax_scale, 1),
        (backtests.holdout_loss, 1),
        (backtests.predict_next, 1),
        (forecasts.forecast_overlay, 2),
        (forecasts.forecast_intervals, 2),
    ],
)
def test_scalers_and_row_ordering_share_one_scan(spark, odd_dir, capsys, job, scans):
    """Forecasts add a second scan for the series tails, which are limited before the shuffle."""
    result_df = job(spark, odd_dir)
    result_df.collect()
    final_plan = get_query_plan(result_df, capsys).partition("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet \[ts#", final_plan)) == scans


@pytest.mark.parametrize(
    "job, tail",
    [
        (preparation.infer_cadence, 100),
        (preparation.recent_tail, 100),
        (preparation.last_window, 10),
        (forecasts.recursive_forecast, 10),
        (forecasts.forecast_vs_actuals, 100),
    ],
)
def test_tail_limit_is_applied_before_shuffle(spark, odd_dir, capsys, job, tail):
    assert re.search(
        f"WindowGroupLimit .* {tail}, Partial",
        get_query_plan(job(spark, odd_dir), capsys),
    )


def test_hot_key_tail_is_limited_per_salt_bucket_first(skewed, capsys):
    tails_df = get_latest_rows(skewed, ["k"], ["v"], 20)
    assert re.search(
        r"Exchange hashpartitioning\(k#\w+, _lane", get_query_plan(tails_df, capsys)
    )
    expected = [
        (k, v, n - 1 - pos)
        for k, v, pos, n in compute_reference_row_numbers(skewed)
        if n - pos <= 20
    ]
    assert_same_rows(tails_df, expected)


def test_tails_above_window_group_limit_fall_back_to_row_numbering(spark, odd):
    with settings(
        spark, {**TINY_LIMITS, "spark.sql.optimizer.windowGroupLimitThreshold": "50"}
    ):
        assert_same_rows(
            preparation.recent_tail(spark, odd.folder), brute_force.recent_tail(odd)
        )
