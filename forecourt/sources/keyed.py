"""Parquet tables clustered by key, so that a lookup opens only the files that may contain its keys.

A table is range-partitioned and sorted by key, with a bounded row count per file. A small sidecar index
stores each file's min and max key. Within a file, Parquet's page index skips most non-matching rows.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import attrgetter, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.operators.joins import local_lookup
from forecourt.runtime import checkpoint_with_metric
from forecourt.sources import folders
from forecourt.sources.versions import (
    get_last_committed_version,
    get_latest_version_path,
    publishing,
)

KEY = "_key"
ROWS_PER_FILE_SETTING = "spark.forecourt.rowsPerFile"
DEFAULT_ROWS_PER_FILE = 100_000

# Together these limits bound the memory usage of a lookup.
MAX_KEY_LENGTH = 200
MAX_RANGES = 100_000

_MAX_PUSHDOWN_RANGES = 16
_SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": "1000",
    "parquet.dictionary.page.size": "65536",
}
_INDEX_FILE = "_index.json"


def build_key(*columns: str | Column) -> Column:
    """Concatenate columns into a key truncated to ``MAX_KEY_LENGTH``. Collisions only add a little overhead."""
    return F.left(F.concat_ws("/", *columns), F.lit(MAX_KEY_LENGTH))


@dataclass(frozen=True)
class LookupKeys:
    """A ``table`` of keys to look up and the sorted ``ranges`` that cover them. Falsy when empty."""

    table: DataFrame
    ranges: list[tuple[str, str]]

    @classmethod
    def of(
        cls, rows: DataFrame, key: Column, max_ranges: int = MAX_RANGES
    ) -> LookupKeys:
        """Build one range per distinct key, or one per key prefix if there are more than ``max_ranges`` keys."""
        keys_df = rows.select(key.alias(KEY)).distinct()
        keys = keys_df.limit(max_ranges + 1).toArrow().column(KEY).to_pylist()
        if len(keys) <= max_ranges:
            return cls(
                local_lookup(rows.sparkSession, f"{KEY} string", [keys]),
                sorted(zip(keys, keys)),
            )
        checkpointed_df, max_key_length = checkpoint_with_metric(
            keys_df, F.max(F.length(KEY))
        )
        return cls(
            checkpointed_df,
            _compute_covering_ranges(checkpointed_df, max_key_length, max_ranges),
        )

    def __bool__(self) -> bool:
        return bool(self.ranges)

    def select(self, rows: DataFrame) -> DataFrame:
        """Filter ``rows`` to the lookup keys, pushing a few coarse range predicates down to the scan."""
        chunk_size = math.ceil(len(self.ranges) / _MAX_PUSHDOWN_RANGES) or 1
        chunks = (
            self.ranges[start : start + chunk_size]
            for start in range(0, len(self.ranges), chunk_size)
        )
        in_range = reduce(
            or_,
            (F.col(KEY).between(chunk[0][0], chunk[-1][1]) for chunk in chunks),
            F.lit(False),
        )
        return rows.where(in_range).join(self.table, KEY, "left_semi")


def _compute_covering_ranges(
    keys_df: DataFrame, max_key_length: int, max_ranges: int
) -> list[tuple[str, str]]:
    """Return one range per key prefix, at the longest length that fits ``max_ranges``. Other lengths are only counted."""

    def key_prefix(length: int) -> Column:
        return F.left(KEY, F.lit(length)).alias("start")

    prefix_length = bisect_right(
        range(1, max_key_length),
        max_ranges,
        key=lambda n: keys_df.select(key_prefix(n)).distinct().count(),
    )
    ranges = (
        keys_df.groupBy(key_prefix(prefix_length))
        .agg(F.min(KEY), F.max(KEY))
        .drop("start")
        .toArrow()
    )
    return sorted(zip(*(column.to_pylist() for column in ranges.columns)))


class KeyedFile(NamedTuple):
    """The index entry for a file: its min key (``first``), max key (``last``), name and row count."""

    first: str
    last: str
    name: str
    n_rows: int


@dataclass(frozen=True)
class KeyedTable:
    """An immutable table whose ``files`` are ordered by the ``KEY`` column."""

    spark: SparkSession
    path: str
    schema: StructType
    files: list[KeyedFile]

    @classmethod
    def write(
        cls, rows: DataFrame, path: str, max_rows: int | None = None
    ) -> KeyedTable:
        """Write rows to a new directory, clustered by key.

        ``max_rows`` is a tight upper bound on the row count. Without it, the rows are checkpointed and counted first.
        """
        if max_rows is None:
            rows, max_rows = checkpoint_with_metric(rows, F.count("*"))
        spark = rows.sparkSession
        files = _write_files(rows, path, max_rows) if max_rows else []
        folders.write_json(
            spark,
            f"{path}/{_INDEX_FILE}",
            {"schema": rows.schema.jsonValue(), "files": files},
        )
        return cls(spark, path, rows.schema, files)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> KeyedTable:
        """Open a table from the index created by :meth:`write`."""
        index = folders.read_json(spark, f"{path}/{_INDEX_FILE}")
        return cls(
            spark,
            path,
            StructType.fromJson(index["schema"]),
            [KeyedFile(*file) for file in index["files"]],
        )

    @classmethod
    def once(
        cls, spark: SparkSession, folder: str, write_table: Callable[[str], KeyedTable]
    ) -> KeyedTable:
        """Open the table committed in ``folder``, or call ``write_table`` with a new version path if there is none."""
        if get_last_committed_version(spark, folder):
            return cls.open(spark, f"{get_latest_version_path(spark, folder)}/rows")
        with publishing(spark, folder) as path:
            return write_table(f"{path}/rows")

    @property
    def n_rows(self) -> int:
        """The total row count."""
        return sum(file.n_rows for file in self.files)

    def paths(self, among: LookupKeys | None = None) -> list[str]:
        """Return the paths to scan, pruning files outside the key ranges in ``among`` if given."""
        if among is None:
            return [self.path] if self.files else []
        file_indices: set[int] = set()
        for low, high in among.ranges:
            start = bisect_left(self.files, low, key=attrgetter("last"))
            file_indices.update(
                range(
                    start,
                    bisect_right(self.files, high, start, key=attrgetter("first")),
                )
            )
        if len(file_indices) == len(self.files):
            return self.paths()
        return [f"{self.path}/{self.files[i].name}" for i in sorted(file_indices)]

    def read(self, among: LookupKeys | None = None) -> DataFrame:
        """Read the table without its key column, optionally filtered to the keys in ``among``."""
        return scan_tables([self], among).drop(KEY)


def scan_tables(
    tables: Sequence[KeyedTable], among: LookupKeys | None = None
) -> DataFrame:
    """Read tables that share a schema in a single scan, including the ``KEY`` column."""
    spark, schema = tables[0].spark, tables[0].schema
    paths = [path for table in tables for path in table.paths(among)]
    df = spark.read.schema(schema).parquet(*paths) if paths else no_rows(spark, schema)
    return df if among is None else among.select(df)


def no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so that joins with it trigger no job."""
    return spark.createDataFrame([], schema).limit(0)


def _write_files(rows: DataFrame, path: str, max_rows: int) -> list[KeyedFile]:
    rows_per_file = int(
        rows.sparkSession.conf.get(ROWS_PER_FILE_SETTING, str(DEFAULT_ROWS_PER_FILE))
    )
    stats_exprs = (
        F.min(KEY).alias("first"),
        F.max(KEY).alias("last"),
        F.count("*").alias("n_rows"),
    )
    if max_rows <= rows_per_file:
        observation = Observation()
        rows.coalesce(1).sortWithinPartitions(KEY).observe(
            observation, *stats_exprs
        ).write.options(**_SMALL_PAGE_OPTIONS).parquet(path)
        return (
            [KeyedFile(name="", **observation.get)] if observation.get["n_rows"] else []
        )

    # Salt with the input partition ID, so that the rows of a hot key can span several files.
    salted_df = rows.withColumn("_split", F.spark_partition_id())
    partitioned_df = salted_df.repartitionByRange(
        math.ceil(max_rows / rows_per_file), KEY, "_split"
    ).drop("_split")
    partitioned_df.sortWithinPartitions(KEY).write.options(
        maxRecordsPerFile=2 * rows_per_file, **_SMALL_PAGE_OPTIONS
    ).parquet(path)
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    file_stats_df = written_df.groupBy(F.col("_metadata.file_name").alias("name")).agg(
        *stats_exprs
    )
    return sorted(KeyedFile(**file) for file in file_stats_df.toArrow().to_pylist())
