"""Table readers and a writable store layered over the source tables.

A *data directory* is read-only and contains one ``<table>.parquet`` per table. A :class:`Store` is a
copy-on-write view of one: it records changes in its own directory and shares all other rows
with the source. Every job accepts either kind of directory as input.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from forecourt.runtime import new_scratch_path
from forecourt.sources import folders, schemas
from forecourt.sources.changes import MergeOnReadTable
from forecourt.sources.keyed import LookupKeys, build_key
from forecourt.sources.versions import read_settings, get_or_publish_settings

# The writable tables of a store, and the key columns that an upsert matches on.
UPSERT_KEYS = {
    "listings": ["list_id"],
    "cars": ["list_id"],
    "dealers": schemas.DEALERS.names,
    "salespeople": schemas.SALESPEOPLE.names,
}

# Index columns that DataFrame libraries add to exported tables.
IGNORED_COLUMNS = ("index", "level_0")

_ORIGIN = "origin"


class SchemaMismatchError(ValueError):
    """Raised when a stored table does not match its declared schema."""


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table's declared columns from a data directory or store, replacing NaN with null."""
    return replace_nans_with_null(scan_table(spark, data_dir, table))


def scan_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table like :func:`read_table`, but keep NaN so that numeric filters are pushed down to Parquet."""
    store = Store.find(spark, data_dir)
    if store:
        return store.scan(table)
    return spark.read.schema(schemas.TABLES[table]).parquet(
        f"{data_dir}/{table}.parquet"
    )


def replace_nans_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Spark orders NaN above every number, so it would pass ``price > 5``."""
    return df.selectExpr(
        *(f"{_nan_to_null_expr(field)} AS `{field.name}`" for field in df.schema)
    )


def _nan_to_null_expr(field: StructField) -> str:
    return (
        f"nanvl(`{field.name}`, NULL)"
        if field.dataType == DoubleType()
        else f"`{field.name}`"
    )


def get_clustering_key(table: str) -> Column:
    """Return a table's clustering key: the advert ID, or the dealer ID plus a row hash to handle skewed dealers."""
    if UPSERT_KEYS[table] == ["list_id"]:
        return build_key("list_id")
    return build_key(
        "dealer_id",
        F.expr(
            f"hex(xxhash64({', '.join(map(_nan_to_null_expr, schemas.TABLES[table]))}))"
        ),
    )


def check_schema(spark: SparkSession, data_dir: str, table: str) -> None:
    """Raise :class:`SchemaMismatchError` unless the files match the declared schema, excluding ``IGNORED_COLUMNS``."""
    store = Store.find(spark, data_dir)
    if store:
        return check_schema(spark, store.origin, table)
    actual_types = dict(
        spark.read.parquet(f"{data_dir}/{table}.parquet").drop(*IGNORED_COLUMNS).dtypes
    )
    expected_types = {
        field.name: field.dataType.simpleString() for field in schemas.TABLES[table]
    }
    mismatches = [
        f"{name} is {actual_types.get(name, 'missing')}, declared {expected_types.get(name, 'nowhere')}"
        for name in {**expected_types, **actual_types}
        if actual_types.get(name) != expected_types.get(name)
    ]
    if mismatches:
        raise SchemaMismatchError(
            f"Table {table} in {data_dir}: {'; '.join(mismatches)}."
        )


@dataclass(frozen=True)
class Store:
    """A writable copy of a data directory. Supports only one writer at a time.

    Each of its ``tables`` is a :class:`~forecourt.sources.changes.MergeOnReadTable`. After compaction,
    the cost of a lookup by clustering key (see :func:`get_clustering_key`) scales with the matching rows.
    """

    spark: SparkSession
    folder: str
    origin: str

    @classmethod
    def copy_of(
        cls, spark: SparkSession, data_dir: str, store_dir: str | None = None
    ) -> Store:
        """Open the store in ``store_dir``, initializing it from ``data_dir`` if it does not exist."""
        folder = store_dir or new_scratch_path(spark)
        store = cls.find(spark, folder)
        if store:
            return store
        if folders.glob(spark, f"{folder}/*.parquet"):
            raise ValueError(
                f"{folder} is a data folder; a store needs a folder of its own."
            )
        absolute_paths = folders.glob(spark, data_dir)
        if not absolute_paths:
            raise FileNotFoundError(f"There is no folder {data_dir}.")
        return cls(
            spark,
            folder,
            get_or_publish_settings(spark, f"{folder}/{_ORIGIN}", absolute_paths[0]),
        )

    @classmethod
    def find(cls, spark: SparkSession, folder: str) -> Store | None:
        """Return the store in ``folder``, or ``None`` if there is none."""
        origin = read_settings(spark, f"{folder}/{_ORIGIN}")
        return cls(spark, folder, origin) if origin else None

    @cached_property
    def tables(self) -> dict[str, MergeOnReadTable]:
        """The writable tables, by name."""
        return {
            name: MergeOnReadTable(
                self.spark,
                f"{self.folder}/{name}",
                schemas.TABLES[name],
                upsert_keys,
                get_clustering_key(name),
                partial(scan_table, self.spark, self.origin, name),
            )
            for name, upsert_keys in UPSERT_KEYS.items()
        }

    def read(
        self, table: str, as_of: int | None = None, among: LookupKeys | None = None
    ) -> DataFrame:
        """Read a writable table with NaN as null, optionally as of a :meth:`version` and for the keys in ``among``."""
        return replace_nans_with_null(self.tables[table].scan(as_of, among))

    def scan(self, table: str) -> DataFrame:
        """Scan any table in the data directory, with all changes applied."""
        return (
            self.tables[table].scan()
            if table in UPSERT_KEYS
            else scan_table(self.spark, self.origin, table)
        )

    def version(self, table: str) -> int:
        """Return the table's latest version number, or 0 if it is unchanged."""
        return self.tables[table].version()

    def append(self, table: str, df: DataFrame, tag: str | None = None) -> None:
        """Append rows, unless a change with the same ``tag`` has already been committed."""
        self.tables[table].append(df, tag)

    def upsert(
        self,
        table: str,
        df: DataFrame,
        removed: DataFrame | None = None,
        tag: str | None = None,
    ) -> None:
        """Upsert ``df``, replacing all rows with matching keys, and delete ``removed`` keys. Idempotent per ``tag``."""
        self.tables[table].upsert(df, removed, tag)
