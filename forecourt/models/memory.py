"""Limit concurrent model fits so that their cached data fits in executor storage memory."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from statistics import median_low

from pyspark.sql import SparkSession

# Leave headroom for concurrent sorts and joins.
_CACHE_FRACTION = 0.8

_reservations_changed = threading.Condition()
_reserved_bytes: list[int] = []


def cache_bytes(spark: SparkSession) -> float:
    """Estimate the executors' total cache capacity in bytes.

    Spark lists the driver with the executors, but it only runs tasks when it is the sole entry.
    """
    executors = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    storage_bytes = [executor.totalOnHeapStorageMemory() for executor in executors] or [
        0
    ]
    return _CACHE_FRACTION * median_low(storage_bytes) * max(len(storage_bytes) - 1, 1)


@contextmanager
def reserving_cache(spark: SparkSession, n_bytes: int) -> Iterator[None]:
    """Block until ``n_bytes`` of cache can be reserved. A request that exceeds the total capacity runs alone.

    Otherwise, concurrent fits would evict each other's cached rows and reread them from disk at every tree level.
    """
    with _reservations_changed:
        _reservations_changed.wait_for(
            lambda: not _reserved_bytes
            or sum(_reserved_bytes) + n_bytes <= cache_bytes(spark)
        )
        _reserved_bytes.append(n_bytes)
    try:
        yield
    finally:
        with _reservations_changed:
            _reserved_bytes.remove(n_bytes)
            _reservations_changed.notify_all()
