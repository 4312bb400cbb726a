"""Check each deterministic batch job against its brute-force reference on edge-case data.

Each job runs twice: with the default limits, and with limits low enough to trigger skew handling.
"""

from __future__ import annotations

import pytest

from coilcast.plans import steps
from tests.support import brute_force
from tests.support.compare import (
    TINY_LIMITS,
    assert_same_rows,
    collect_rows,
    run_in_parallel,
    get_selected_params,
    settings,
)
from tests.support.jobs import BATCH_JOBS

JOBS = [job for name, job in BATCH_JOBS.items() if hasattr(brute_force, name)]


@pytest.fixture(scope="module", params=[{}, TINY_LIMITS], ids=["ordinary", "hot"])
def results(request, spark, odd_dir):
    with settings(spark, request.param):
        return run_in_parallel(
            lambda job: collect_rows(job(spark, odd_dir)),
            get_selected_params(request, "job"),
        )


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_brute_force(results, odd, job):
    expected = list(getattr(brute_force, job.__name__)(odd))
    assert expected
    assert_same_rows(results[job].result(), expected)


def test_holdout_actuals_match_readings_exactly(spark, odd):
    actuals_df = steps.holdout_pairs(spark, odd.folder).drop("prediction")
    assert_same_rows(
        actuals_df, [row[:-1] for row in brute_force.holdout_pairs(odd)], tolerance=0
    )
