"""Check the page, file and refresh jobs against their row-by-row reference implementations."""

import pytest

from forecourt.cli import discover_jobs
from tests import brute_force
from tests.support import assert_same_rows, run_jobs

JOB_NAMES = [name for name in discover_jobs() if hasattr(brute_force, name)]


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def run(request, spark):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, run_jobs(spark, JOB_NAMES, data_dir)


@pytest.mark.parametrize("name", JOB_NAMES)
def test_job_matches_brute_force(run, name):
    data_dir, results = run
    expected = getattr(brute_force, name)(data_dir)
    assert expected
    assert_same_rows(results[name].result(), expected)
