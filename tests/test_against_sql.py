"""Check that every job with a reference SQL query returns the same rows as that query."""

import pytest

from forecourt.cli import discover_jobs
from forecourt.operators.joins import BROADCAST_CONF_KEY
from forecourt.plans import sql
from tests.support import assert_same_rows, run_jobs, run_named_query

JOB_NAMES = [name for name in sql.names() if name in discover_jobs()]


@pytest.fixture(scope="module")
def on_sample(spark, sample_dir):
    return run_jobs(spark, JOB_NAMES, sample_dir)


@pytest.fixture(scope="module")
def on_odd_rows(spark, odd_dir):
    """Run jobs on edge-case data without broadcast joins or partition coalescing, to mimic large tables on a cluster."""
    session = spark.newSession()
    session.conf.set(BROADCAST_CONF_KEY, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return run_jobs(session, JOB_NAMES, odd_dir)


@pytest.mark.parametrize("name", JOB_NAMES)
def test_job_matches_sql_on_sample_data(on_sample, sample_dir, name):
    expected = run_named_query(sample_dir, name)
    assert expected
    assert_same_rows(on_sample[name].result(), expected)


@pytest.mark.parametrize("name", JOB_NAMES)
def test_job_matches_sql_on_edge_cases_without_broadcast_joins(
    on_odd_rows, odd_dir, name
):
    assert_same_rows(on_odd_rows[name].result(), run_named_query(odd_dir, name))
