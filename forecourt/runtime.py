"""Spark session setup and shared scratch storage for truncating lineage."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from types import ModuleType
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from forecourt.sources import folders

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if this adds a shuffle to the next aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Folds, batches and jobs reuse far more generated classes than fit in the default 100-entry cache.
    "spark.sql.codegen.cache.maxEntries": "600",
    # The JVM does not JIT-compile methods above this size, so Spark should not generate them.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording a Python call site for every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_JOBS = 8

_Item = TypeVar("_Item")
_Result = TypeVar("_Result")
_temp_dir_lock = threading.Lock()
_temp_dirs: dict[str, str] = {}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a session with the library's defaults; ``settings`` override them."""
    builder = SparkSession.builder.appName("forecourt").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    Only a local session may omit the setting. It then falls back to a temporary directory that is
    deleted on process exit.
    """
    sc = spark.sparkContext
    with _temp_dir_lock:
        checkpoint_dir = sc.getCheckpointDir()
        shared_dir = (
            spark.conf.get(CHECKPOINT_SETTING, None)
            or checkpoint_dir
            or _get_temp_dir(sc.master)
        )
        if checkpoint_dir is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def _get_temp_dir(master: str) -> str:
    if not re.fullmatch(r"local(\[.*\])?", master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors of {master} share."
        )
    temp_dir = tempfile.mkdtemp(prefix="forecourt-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory. Its contents are deleted on process exit."""
    shared_dir = get_shared_dir(spark)
    with _temp_dir_lock:
        if shared_dir not in _temp_dirs:
            _temp_dirs[shared_dir] = folders.create_temp_dir(spark, shared_dir)
    return f"{_temp_dirs[shared_dir]}/{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, int]:
    """Run :func:`checkpoint` and observe a count or sum over all rows in the same pass, avoiding an extra job."""
    observation = Observation()
    # toDF assigns new column IDs, without which Spark may fail to join the result back to its source.
    checkpointed = checkpoint(
        df.observe(observation, metric.alias("total")).toDF(*df.columns)
    )
    return checkpointed, observation.get["total"] or 0


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write a new Parquet table, by default in the shared directory, and return a scan of it.

    This has a higher startup cost than :func:`checkpoint`, but later reads benefit from column pruning.
    """
    path = path or new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Ensure that a scan has at least one partition per core before expensive per-row work.

    An input that already has enough partitions is returned unchanged, so only small inputs are
    shuffled. The plan of ``df`` should not contain a shuffle, as counting its partitions would execute it.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def create_local_dataframe(
    spark: SparkSession, schema: str, columns: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame from in-memory columns, such as model coefficients, given in ``schema`` order."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table([pa.array(column) for column in columns], struct_type.names),
        struct_type,
    )


def run_in_parallel(
    spark: SparkSession, job: Callable[[_Item], _Result], items: Iterable[_Item]
) -> list[_Result]:
    """Run independent Spark jobs concurrently to make use of otherwise idle executors."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def register_pickle_by_value(module: ModuleType) -> None:
    """Serialize a module's code with the tasks that use it, so that executors do not need it installed."""
    cloudpickle.register_pickle_by_value(module)
