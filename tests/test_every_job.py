"""Smoke tests for running jobs on empty tables, on edge-case data and from the command line."""

import inspect

import pytest

from forecourt import cli
from forecourt.plans import sql
from forecourt.sources.versions import read_published
from tests import brute_force
from tests.support import collect_rows, run_jobs

JOB_PARAMETERS = {
    name: inspect.signature(job).parameters for name, job in cli.discover_jobs().items()
}
BATCH_JOBS = [
    name
    for name, params in JOB_PARAMETERS.items()
    if "data_dir" in params and "landing_dir" not in params
]
# Jobs with a SQL or brute-force reference already run on edge-case data in their comparison tests.
INEXACT_JOBS = [
    name
    for name in BATCH_JOBS
    if name not in sql.names() and not hasattr(brute_force, name)
]


@pytest.fixture(scope="module")
def on_empty_tables(spark, empty_dir):
    return run_jobs(spark, BATCH_JOBS, empty_dir)


def test_cli_passes_typed_options_to_job(spark, tiny_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        [
            "price_band_count",
            tiny_dir,
            "--half-width",
            "7",
            "--save-result",
            str(tmp_path),
        ]
    )
    bands = collect_rows(read_published(spark, str(tmp_path), "result"))
    assert {band["price_upper"] - band["price_lower"] for band in bands} == {14}
