"""Tests that tree model training stays within executor memory and avoids redundant work."""

import threading
import time

import pytest
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import functions as F

from forecourt.models import datasets, memory, trees
from forecourt.runtime import run_in_parallel
from tests.support import collect_job_metrics

FOREST = trees.TreeSettings(trees.FOREST_REGRESSOR, trees=2, depth=2)
BOOSTED = trees.TreeSettings(trees.BOOSTED_REGRESSOR, trees=2, depth=2)


def _make_car_dataset(spark, n_rows, n_models):
    columns = [
        "string(id) AS list_id",
        "sin(id) AS x",
        f"string(id % {n_models}) AS model",
        "x + id % 3 AS y",
    ]
    return datasets.prepare_dataset(
        spark.range(n_rows).selectExpr(*columns), datasets.Task("y", ("x",), ("model",))
    )


def test_fits_run_sequentially_when_combined_size_exceeds_cache(spark, monkeypatch):
    dataset = _make_car_dataset(spark, 100, 3)
    active_fits = []
    concurrency_counts = []

    def mock_fit(estimator, _):
        active_fits.append(estimator)
        concurrency_counts.append(len(active_fits))
        time.sleep(0.5)
        active_fits.remove(estimator)

    monkeypatch.setattr(RandomForestRegressor, "fit", mock_fit)
    monkeypatch.setattr(memory, "cache_bytes", lambda _: 15_000)
    run_in_parallel(spark, lambda _: trees.fit_trees(dataset, FOREST), range(3))
    assert concurrency_counts == [1, 1, 1]


def test_small_fits_run_concurrently_after_oversized_fit_fails(spark):
    with pytest.raises(ArithmeticError), memory.reserving_cache(spark, 2**60):
        raise ArithmeticError
    barrier = threading.Barrier(3, timeout=20)

    def reserve_and_wait(_):
        with memory.reserving_cache(spark, 1_000_000):
            return barrier.wait()

    assert sorted(run_in_parallel(spark, reserve_and_wait, range(3))) == [0, 1, 2]


def test_partition_size_stays_bounded_for_large_vocabulary(spark):
    dataset = _make_car_dataset(spark, 120_000, 6_000)
    examples_df, n_rows = trees.prepare_training_examples(dataset)
    partition_sizes = [
        size
        for _, size in examples_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == n_rows == 120_000
    assert 4 * dataset.layout.width * max(partition_sizes) < 150e6


def test_training_examples_are_counted_without_rescan(spark):
    dataset = _make_car_dataset(spark, 1_000, 3)
    result = []
    doubled_dataset = dataset.with_rows(dataset.rows.union(dataset.rows))
    metrics = collect_job_metrics(
        spark, lambda: result.extend(trees.prepare_training_examples(doubled_dataset))
    )
    assert (result[1], metrics.bytes_read) == (2_000, 0)
    assert trees.prepare_training_examples(dataset.where(F.lit(False)))[1] == 0
