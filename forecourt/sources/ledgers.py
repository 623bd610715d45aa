"""Append-only tables that persist job state across batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.runtime import checkpoint
from forecourt.sources import folders
from forecourt.sources.keyed import KEY, KeyedTable, LookupKeys, build_key, scan_tables
from forecourt.sources.versions import get_last_committed_version, number_of


class BatchLog:
    """A table clustered by the ``key`` columns, to which each batch, starting from 0, appends exactly once.

    Every ``merge_every`` batches are also compacted into one segment, and segments are merged the same way in turn.
    Looking up a few keys therefore opens only a few files, regardless of the number of batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str | Column] = (),
        merge_every: int = 16,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.key = build_key(*key)
        self.merge_every = merge_every
        self._piece = lru_cache(self._open_piece)

    def record(self, batch_id: int, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Return the batch's rows, building and writing them unless an earlier attempt already committed them."""

        def write_batch(path: str) -> KeyedTable:
            metadata_columns = {"batch_id": F.lit(batch_id).cast("long"), KEY: self.key}
            return KeyedTable.write(build_df().withColumns(metadata_columns), path)

        return KeyedTable.once(
            self.spark, self._folder(batch_id, 1), write_batch
        ).read()

    def n_batches(self) -> int:
        """Return the number of committed batches, which is also the next batch ID."""
        started_ids = sorted(
            map(number_of, folders.glob(self.spark, f"{self.folder}/batch=*")),
            reverse=True,
        )
        return next(
            (
                batch_id + 1
                for batch_id in started_ids
                if get_last_committed_version(self.spark, self._folder(batch_id, 1))
            ),
            0,
        )

    def batch(self, batch_id: int) -> DataFrame:
        """Read the rows of one batch."""
        return self._piece(batch_id, 1).read()

    def keys_of(self, df: DataFrame) -> LookupKeys:
        """Build the lookup keys for ``df`` using this log's clustering key."""
        return LookupKeys.of(df, self.key)

    def read(
        self, through: int | None = None, among: LookupKeys | None = None
    ) -> DataFrame:
        """Read rows with their ``batch_id``, optionally up to batch ``through`` (inclusive) and for keys in ``among``."""
        end = self.n_batches() if through is None else through + 1
        size = 1
        segments = []
        if not end:
            raise FileNotFoundError(f"No batch has been recorded in {self.folder}.")
        while end:
            while end % (size * self.merge_every) == 0:
                size *= self.merge_every
            end -= size
            segments.append(self._piece(end, size))
        return scan_tables(segments, among).drop(KEY)

    def unseen(
        self, df: DataFrame, dedup_columns: list[str], batch_id: int
    ) -> DataFrame:
        """Deduplicate ``df`` against earlier batches on ``dedup_columns``, which must include the key columns."""
        if batch_id == 0:
            return df
        df = checkpoint(df)
        return df.join(
            self.read(batch_id - 1, self.keys_of(df)).select(dedup_columns),
            dedup_columns,
            "left_anti",
        )

    def _folder(self, first_id: int, size: int) -> str:
        return (
            f"{self.folder}/batch={first_id}"
            if size == 1
            else f"{self.folder}/batches={first_id}-{first_id + size - 1}"
        )

    def _open_piece(self, first_id: int, size: int) -> KeyedTable:
        def merge_segments(path: str) -> KeyedTable:
            if size == 1:
                raise FileNotFoundError(
                    f"Batch {first_id} has not been recorded in {self.folder}."
                )
            step = size // self.merge_every
            segments = [
                self._piece(start, step)
                for start in range(first_id, first_id + size, step)
            ]
            return KeyedTable.write(
                scan_tables(segments), path, sum(segment.n_rows for segment in segments)
            )

        return KeyedTable.once(self.spark, self._folder(first_id, size), merge_segments)
