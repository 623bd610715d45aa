"""Temporary intermediate tables, stored in the shared directory so that they survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from forecourt.runtime import get_shared_dir
from forecourt.sources import folders


class WorkingTables:
    """Materializes intermediate results as Parquet to truncate their lineage, and manages their cleanup."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self._spark, self._folder = spark, base_dir
        self._removals: dict[DataFrame, ExitStack] = {}

    def hold(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to temporary Parquet files and return a DataFrame that reads them."""
        cleanup = ExitStack()
        path = cleanup.enter_context(folders.temporary(self._spark, self._folder))
        df.write.parquet(path, mode="append", compression="zstd")
        table = self._spark.read.schema(df.schema).parquet(path)
        self._removals[table] = cleanup
        return table

    def measure(
        self, df: DataFrame, **aggregates: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like :meth:`hold`, but also return global aggregates, observed during the write to avoid an extra job."""
        observation = Observation()
        table = self.hold(
            df.observe(
                observation, *(expr.alias(name) for name, expr in aggregates.items())
            )
        )
        return table, observation.get

    def release(self, *tables: DataFrame) -> None:
        """Delete tables materialized by this instance. They must not be read afterwards."""
        for table in tables:
            self._removals.pop(table).close()


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[WorkingTables]:
    """Yield a :class:`WorkingTables` instance and delete its remaining tables on exit."""
    with folders.temporary(spark, get_shared_dir(spark)) as temp_dir:
        yield WorkingTables(spark, temp_dir)
