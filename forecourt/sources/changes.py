"""A merge-on-read table: a base snapshot plus sorted runs of later changes, all clustered by key.

Every commit creates a new version with a *manifest* listing the table's snapshot and runs, so neither
reads nor commits need to list earlier versions. When ``MERGE_EVERY`` runs accumulate at one level, the
commit merges them into a single run at the next level, which keeps the number of runs logarithmic.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import lru_cache, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.operators.joins import materialize_lookup
from forecourt.sources import folders
from forecourt.sources.keyed import KEY, KeyedTable, LookupKeys, no_rows, scan_tables
from forecourt.sources.versions import (
    is_committed,
    get_last_committed_version,
    number_of,
    publishing,
)

MERGE_EVERY = 8

_MANIFEST_FILE = "head.json"
_APPEND = "append"
_REPLACE = "replace"
_REMOVE = "remove"


class SortedRun(NamedTuple):
    """A keyed table of ``MERGE_EVERY ** level`` commits. ``supersedes`` is set if any of them is an upsert."""

    path: str
    level: int
    supersedes: bool


class TableManifest(NamedTuple):
    """A version's snapshot and runs, with table-relative paths. Without a ``snapshot``, the table's origin is used."""

    snapshot: str | None = None
    laid_out: bool = False
    runs: tuple[SortedRun, ...] = ()


class MergeOnReadTable:
    """A single-writer table in ``folder``, initialized from ``origin`` if given and otherwise empty.

    An upsert replaces rows that match on the ``identity`` columns, which must determine the clustering
    ``key``. A write with a ``tag`` is idempotent, so a restarted job can retry its writes without
    checking which ones were already committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        identity: Sequence[str],
        key: Column,
        origin: Callable[[], DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.identity = identity
        self.key = key
        self._origin = origin or partial(no_rows, spark, schema)
        self._open = lru_cache(lambda path: KeyedTable.open(spark, f"{folder}/{path}"))

    def version(self) -> int:
        """Return the last committed version number, or 0 if there are no commits."""
        return get_last_committed_version(self.spark, self.folder)

    def head(self, as_of: int | None = None) -> TableManifest:
        """Return the manifest of version ``as_of``, which defaults to the latest :meth:`version`."""
        version = self.version() if as_of is None else as_of
        if not version:
            return TableManifest()
        manifest_dict = folders.read_json(
            self.spark, f"{self.folder}/version={version}/{_MANIFEST_FILE}"
        )
        return TableManifest(**manifest_dict)._replace(
            runs=tuple(SortedRun(*run) for run in manifest_dict["runs"])
        )

    def has_change(self, tag: str) -> bool:
        """Return whether the change with this tag has been committed."""
        markers = folders.glob(self.spark, f"{self.folder}/tags/{tag}/version=*")
        return any(
            is_committed(self.spark, self.folder, number_of(marker))
            for marker in markers
        )

    def scan(
        self, as_of: int | None = None, among: LookupKeys | None = None
    ) -> DataFrame:
        """Read the latest :meth:`version` or version ``as_of``, optionally filtered to the keys in ``among``."""
        manifest = self.head(as_of)
        rows = self._base(manifest, among)
        if manifest.runs:
            changes = scan_tables(
                [self._open(run.path) for run in manifest.runs], among
            )
            rows = (
                self._as_change(rows, _APPEND)
                .withColumn("_version", F.lit(0))
                .unionByName(changes)
            )
            rows = self._without_superseded(rows, manifest.runs, among).where(
                F.col("_change") != _REMOVE
            )
        return rows.select(self.schema.names)

    def append(self, rows: DataFrame, tag: str | None = None) -> None:
        """Append rows to the table."""
        self._add_run(
            self._as_change(rows.select(self.schema.names), _APPEND), False, tag
        )

    def upsert(
        self, rows: DataFrame, removed: DataFrame | None = None, tag: str | None = None
    ) -> None:
        """Upsert ``rows``, replacing all rows that match on the identity columns, and delete those in ``removed``."""
        changes = self._as_change(rows.select(self.schema.names), _REPLACE)
        if removed is not None:
            tombstones = self._as_change(removed.select(*self.identity), _REMOVE)
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._add_run(changes, True, tag)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with an unclustered snapshot, avoiding a shuffle. Later reads skip all earlier data."""
        with self._committing(None) as version:
            rows.select(self.schema.names).write.parquet(
                f"{self.folder}/{version}/rows"
            )
            self._write_head(version, TableManifest(f"{version}/rows"))

    def compact(self) -> None:
        """Merge all changes into one snapshot clustered by key. Does nothing if the table is already compacted."""
        manifest = self.head()
        if manifest.laid_out and not manifest.runs:
            return
        max_rows = self._base(manifest, None).count() + sum(
            self._open(run.path).n_rows for run in manifest.runs
        )
        rows = self.scan().withColumn(KEY, self.key)
        with self._committing(None) as version:
            KeyedTable.write(rows, f"{self.folder}/{version}/rows", max_rows)
            self._write_head(version, TableManifest(f"{version}/rows", laid_out=True))

    def _base(self, manifest: TableManifest, among: LookupKeys | None) -> DataFrame:
        if manifest.laid_out:
            return self._open(manifest.snapshot).read(among)
        snapshot_path = f"{self.folder}/{manifest.snapshot}"
        rows = (
            self.spark.read.schema(self.schema).parquet(snapshot_path)
            if manifest.snapshot
            else self._origin()
        )
        return rows if among is None else among.select(rows.withColumn(KEY, self.key))

    def _as_change(self, rows: DataFrame, kind: str) -> DataFrame:
        return rows.withColumns({KEY: self.key, "_change": F.lit(kind)})

    def _without_superseded(
        self,
        rows: DataFrame,
        runs: Sequence[SortedRun],
        among: LookupKeys | None = None,
    ) -> DataFrame:
        upsert_tables = [self._open(run.path) for run in runs if run.supersedes]
        if not upsert_tables:
            return rows
        merge_key = F.struct(*self.identity)
        latest_versions = (
            scan_tables(upsert_tables, among)
            .where(F.col("_change") != _APPEND)
            .groupBy(merge_key.alias("_replaced"))
            .agg(F.max("_version").alias("_replaced_in"))
        )
        is_superseded = (merge_key == F.col("_replaced")) & (
            F.col("_version") < F.col("_replaced_in")
        )
        return rows.join(
            materialize_lookup(latest_versions) if among is None else latest_versions,
            is_superseded,
            "left_anti",
        )

    def _add_run(self, changes: DataFrame, supersedes: bool, tag: str | None) -> None:
        if tag and self.has_change(tag):
            return
        manifest = self.head()
        with self._committing(tag) as version:
            versioned_changes = changes.withColumn(
                "_version", F.lit(number_of(version))
            )
            if KeyedTable.write(
                versioned_changes, f"{self.folder}/{version}/rows"
            ).files:
                runs = (*manifest.runs, SortedRun(f"{version}/rows", 0, supersedes))
                manifest = manifest._replace(
                    runs=self._merged(runs, f"{version}/merged")
                )
            self._write_head(version, manifest)

    def _merged(self, runs: tuple[SortedRun, ...], path: str) -> tuple[SortedRun, ...]:
        """Merge the newest runs if they fill a level, cascading to each higher level that fills as a result."""
        start, level = len(runs) - 1, 0
        while [run.level for run in runs[:start]][1 - MERGE_EVERY :] == [level] * (
            MERGE_EVERY - 1
        ):
            start, level = start - MERGE_EVERY + 1, level + 1
        if not level:
            return runs
        tables = [self._open(run.path) for run in runs[start:]]
        rows = self._without_superseded(scan_tables(tables), runs[start:])
        KeyedTable.write(
            rows, f"{self.folder}/{path}", sum(table.n_rows for table in tables)
        )
        return *runs[:start], SortedRun(
            path, level, any(run.supersedes for run in runs[start:])
        )

    @contextmanager
    def _committing(self, tag: str | None) -> Iterator[str]:
        """Yield a new version's name. The tag marker is written before the commit but only takes effect after it."""
        with publishing(self.spark, self.folder) as path:
            version = path.rpartition("/")[2]
            yield version
            if tag:
                folders.create_marker(self.spark, f"{self.folder}/tags/{tag}/{version}")

    def _write_head(self, version: str, manifest: TableManifest) -> None:
        folders.write_json(
            self.spark, f"{self.folder}/{version}/{_MANIFEST_FILE}", manifest._asdict()
        )
