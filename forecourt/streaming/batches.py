"""Process a file stream in micro-batches against a snapshot of the store taken when the stream first started."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forecourt.operators.joins import first_per_key
from forecourt.runtime import run_in_parallel
from forecourt.sources import schemas
from forecourt.sources.changes import MergeOnReadTable
from forecourt.sources.keyed import LookupKeys
from forecourt.sources.tables import UPSERT_KEYS, Store
from forecourt.sources.versions import read_settings, get_or_publish_settings

FILES_PER_BATCH = 1_000


@dataclass(frozen=True)
class FileStreamSource:
    """A landing directory for one table's Parquet files, with its batch size and trigger interval.

    Without an ``interval``, such as ``"1 minute"``, the stream processes all available files and then stops.
    """

    landing_dir: str
    files_per_batch: int = FILES_PER_BATCH
    interval: str | None = None

    def start(
        self,
        spark: SparkSession,
        table: str,
        state_dir: str,
        process_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch`` per micro-batch, resuming from the checkpoint in ``state_dir``."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            spark.readStream.schema(schemas.TABLES[table])
            .option("maxFilesPerTrigger", self.files_per_batch)
            .parquet(self.landing_dir)
            .writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", f"{state_dir}/progress")
            .trigger(**trigger)
            .start()
        )


def get_latest_per_advert(log_df: DataFrame) -> DataFrame:
    """Return the latest batch log row for each advert."""
    return first_per_key(log_df, "list_id", [-F.col("batch_id")])


@dataclass(frozen=True)
class BaselineSnapshot:
    """A snapshot of a store taken when a stream first started on it."""

    store: Store
    stream_name: str
    versions: dict[str, int]

    @classmethod
    def of(
        cls, store: Store, state_dir: str, lookup_tables: Iterable[str]
    ) -> BaselineSnapshot:
        """Load the table versions saved in ``state_dir``, or save the store's current versions on the first run.

        The ``lookup_tables``, which every batch queries, are first clustered by key. A store needs this only once.
        """
        spark = store.spark
        folder = f"{state_dir}/baseline"
        settings = read_settings(spark, folder)
        if settings is None:
            unclustered_tables = [
                store.tables[table]
                for table in lookup_tables
                if not store.tables[table].head().laid_out
            ]
            run_in_parallel(spark, MergeOnReadTable.compact, unclustered_tables)
            versions = {table: store.version(table) for table in UPSERT_KEYS}
            settings = get_or_publish_settings(
                spark,
                folder,
                {"stream_name": f"stream-{uuid.uuid4().hex}", "versions": versions},
            )
        return cls(store, **settings)

    def read(self, table: str, among: LookupKeys | None = None) -> DataFrame:
        """Read a table as it was before the stream's changes, optionally filtered to the keys in ``among``."""
        return self.store.read(table, self.versions[table], among)

    def tag(self, batch_id: int) -> str:
        """Return the idempotency tag for a batch's writes to the store."""
        return f"{self.stream_name}-{batch_id}"
