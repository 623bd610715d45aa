"""Jobs that copy tables between a relational database and Parquet. ``url`` is a JDBC URL."""

from __future__ import annotations

from pyspark.sql import SparkSession

from forecourt.sources import schemas
from forecourt.sources.jdbc import Database, build_partition_predicates
from forecourt.sources.tables import read_table


def import_table(
    spark: SparkSession,
    url: str,
    table: str,
    target_dir: str,
    stored_as: str | None = None,
    split_column: str | None = None,
    split_at: str = "",
) -> None:
    """Copy a database table to Parquet using its declared schema. The target table must not already exist.

    The read is partitioned on ``split_column``, which defaults to ``list_id`` if present, otherwise ``dealer_id``.
    ``split_at`` is a comma-separated list of partition boundaries. If it is omitted, the database is queried
    for boundaries that give evenly sized partitions. ``stored_as`` overrides the table name in the database.
    """
    database = Database(url)
    column = split_column or (
        "list_id" if "list_id" in schemas.TABLES[table].names else "dealer_id"
    )
    bounds = database.cuts(
        spark,
        stored_as or table,
        column,
        [bound for bound in split_at.split(",") if bound],
    )
    database.read(
        spark, table, build_partition_predicates(column, bounds), stored_as
    ).write.parquet(f"{target_dir}/{table}.parquet")


def export_table(
    spark: SparkSession,
    source_dir: str,
    table: str,
    url: str,
    stored_as: str | None = None,
) -> None:
    """Append a table from a data directory or store to the database."""
    Database(url).append(read_table(spark, source_dir, table), stored_as or table)
