"""Tests for the output schema of scoring tasks."""

from __future__ import annotations

import re

from coilcast.operators.scoring import compute_fit_metrics
from coilcast.sources.plant import Plant


def test_fit_metrics_scoring_tasks_output_no_vector_columns(spark, odd_dir, capsys):
    compute_fit_metrics(*Plant(spark, odd_dir).scored_history()).explain()
    [output_attributes] = re.findall(
        r"MapInArrow .*?\)#\d+, \[(.*?)\]", capsys.readouterr().out
    )
    columns = re.findall(r"(\w+)#", output_attributes)
    assert columns == ["pass", "coil", "split", "pos", "ts", "row_mse"]
