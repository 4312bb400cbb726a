"""Check that every job handles empty input tables."""

from __future__ import annotations

import pytest

from tests.support.compare import collect_rows, run_in_parallel, get_selected_params
from tests.support.jobs import BATCH_JOBS, STREAM_JOBS
from tests.support.odd_plant import build_empty_dataset


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    folder = str(build_empty_dataset(tmp_path_factory.mktemp("empty_plant")))
    return run_in_parallel(
        lambda job: collect_rows(job(spark, folder)),
        get_selected_params(request, "job"),
    )


@pytest.mark.parametrize("job", [*BATCH_JOBS.values(), *STREAM_JOBS.values()])
def test_job_handles_empty_input(results, job):
    expected_totals = {"fleet_shape": [(0, 0, 0, 5, 0, 0)]}
    assert results[job].result() == expected_totals.get(job.__name__, [])
