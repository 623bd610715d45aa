"""Test helpers for running jobs, comparing results and writing small tables."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path
from typing import Any, NamedTuple

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.cli import discover_jobs
from forecourt.models.datasets import VALUE_NUMERICS
from forecourt.plans import sql
from forecourt.sources import schemas

Row = dict[str, Any]

CONCURRENT_JOBS = 6


def collect_rows(df: DataFrame) -> list[Row]:
    """Collect a DataFrame as a list of dictionaries."""
    return df.toArrow().to_pylist()


def run_jobs(
    spark: SparkSession, names: Iterable[str], data_dir: str, **options: Row
) -> dict[str, Future[list[Row]]]:
    """Run jobs concurrently, with options keyed by job name. Failures are raised by ``Future.result()``."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        return {
            name: pool.submit(_run_job, spark, name, data_dir, options.get(name, {}))
            for name in names
        }


def _run_job(spark: SparkSession, name: str, data_dir: str, options: Row) -> list[Row]:
    return collect_rows(discover_jobs()[name](spark, data_dir, **options))


class JobMetrics(NamedTuple):
    """Spark job count and aggregated stage metrics for a workload."""

    jobs: int
    bytes_read: int
    rows_read: int
    rows_shuffled: int
    rows_written: int
    bytes_collected: int


def collect_job_metrics(spark: SparkSession, workload: Callable[[], Any]) -> JobMetrics:
    """Run ``workload`` and aggregate the metrics of the Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "measured")
    try:
        workload()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(job_group)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    metrics = (
        "inputBytes",
        "inputRecords",
        "shuffleWriteRecords",
        "outputRecords",
        "resultSize",
    )
    return JobMetrics(
        len(job_ids),
        *(sum(getattr(stage, metric)() for stage in stages) for metric in metrics),
    )


def make_dataframe(
    spark: SparkSession, schema: str | StructType, rows: Iterable[Row | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries. Missing keys become null."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def read_stored_rows(data_dir: str, table: str) -> list[Row]:
    """Read a Parquet table from ``data_dir`` without Spark, converting NaN to null."""
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    return [
        {name: None if _is_nan(value) else value for name, value in row.items()}
        for row in rows
    ]


def write_tables(output_dir: Path, **tables: Iterable[Row]) -> str:
    """Write the given rows as Parquet tables and return the directory path. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in schemas.TABLES.items():
        pq.write_table(
            pa.Table.from_pylist(list(tables.get(name, ())), to_arrow_schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def run_named_query(data_dir: str, name: str) -> list[Row]:
    """Run one of the library's SQL statements in DuckDB and return its rows."""
    with duckdb.connect() as connection:
        for table in schemas.TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.sql(sql.build_statement(name))
        return [dict(zip(result.columns, values)) for values in result.fetchall()]


def select_columns(rows: Iterable[Row], *columns: str) -> list[Row]:
    """Select the given columns from each row."""
    return [{name: row.get(name) for name in columns} for row in rows]


def distinct(rows: Iterable[Row]) -> list[Row]:
    """Deduplicate rows."""
    return list({repr(sorted(row.items())): row for row in rows}.values())


def compute_roc_auc(labels: ArrayLike, scores: ArrayLike) -> float:
    """Compute ROC AUC by comparing the scores of every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        np.mean(np.sign(scores[labels == 1, None] - scores[labels == 0]) + 1) / 2
    )


def build_value_design_matrix(
    pdf: pd.DataFrame, trained_models: Iterable[str]
) -> pd.DataFrame:
    """Build the dense feature matrix for the value model."""
    indicators = {
        f"model={model}": pdf["model"] == model
        for model in sorted(set(trained_models))[1:]
    }
    return pd.concat(
        [pdf[list(VALUE_NUMERICS)], pd.DataFrame(indicators)], axis=1
    ).astype(float)


def assert_same_rows(
    actual: DataFrame | list[Row], expected: Iterable[Row], tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order, including duplicate counts, with floats compared within ``tolerance``."""
    actual_rows, expected_rows = (
        sorted(rows, key=_sort_key)
        for rows in (
            collect_rows(actual) if isinstance(actual, DataFrame) else actual,
            expected,
        )
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert set(row) == set(
            expected_row
        ), f"columns {list(row)} are not {list(expected_row)}"
        mismatches = {
            name: (row[name], expected_row[name])
            for name in row
            if not _is_close(row[name], expected_row[name], tolerance)
        }
        assert (
            not mismatches
        ), f"{mismatches} in {row}; {len(actual_rows)} rows against {len(expected_rows)}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows against {len(expected_rows)}"


def _is_nan(value: Any) -> bool:
    return isinstance(value, float) and math.isnan(value)


def _sort_key(row: Row) -> tuple:
    values = [row[name] for name in sorted(row)]
    non_float_key = [
        str(value) if not isinstance(value, float) else "" for value in values
    ]
    return non_float_key, [
        float(f"{value:.7g}") for value in values if isinstance(value, float)
    ]


def _is_close(actual: Any, expected: Any, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance * 1e-3
        )
    return actual == expected
