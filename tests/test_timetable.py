"""Tests for scheduling training across rounds and tasks, and the data this reads and shuffles."""

from __future__ import annotations

import re
from dataclasses import replace

from coilcast import ForecastConfig, Panel, SeriesSpec
from coilcast.operators.shards import assign_balanced_tasks

CONFIG = ForecastConfig(
    hidden_size=2, n_layers=1, epochs=40, batch_size=8, checkpoint_updates=400
)


def fleet(spark, config=CONFIG):
    """Build a skewed synthetic panel: series 0 has 4,000 rows, and 120 others have 20 each."""
    df = spark.range(6_400).selectExpr(
        "if(id < 4000, 0, id % 120 + 1) AS k",
        "timestamp_seconds(id) AS t",
        "id % 17 / 16 AS a",
    )
    return Panel.from_table(df, SeriesSpec(["k"], "t", [], "a"), config)


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_ranking_window_input_excludes_weights(spark, capsys):
    models_df = spark.range(50).selectExpr(
        "id AS k", "id AS seed", "array(id, -id) AS weights"
    )
    assigned_df = assign_balanced_tasks(models_df, ["k"], "k + 1", 50, 1_275)
    window_inputs = re.findall(
        r"\) Window\nInput (.*)", get_query_plan(assigned_df, capsys)
    )
    assert window_inputs and not any("weights" in columns for columns in window_inputs)
    assert (
        assigned_df.count()
        == assigned_df.filter("weights = array(k, -k)").count()
        == 50
    )


def test_tasks_per_round_depend_on_cohort_size_not_total_series(spark):
    def count_tasks_per_round(n_cohorts):
        n_series = 200 * n_cohorts
        series_df = spark.range(n_series).selectExpr("id AS k", "id AS seed")
        assigned_df = assign_balanced_tasks(
            series_df, ["k"], "4000", n_series, 4_000 * n_series, n_cohorts
        )
        return assigned_df.filter("_cohort = 0").select("task").distinct().count()

    assert count_tasks_per_round(8) == count_tasks_per_round(1)
