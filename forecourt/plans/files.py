"""Jobs that load or export JSON and CSV files."""

from __future__ import annotations

from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators import index_pages, ingest, masters
from forecourt.runtime import run_in_parallel, materialize, ensure_min_partitions
from forecourt.sources import car_dumps, listing_files, master_files, schemas
from forecourt.sources.csv_tables import read_csv, write_csv
from forecourt.sources.documents import malformed_files, read_documents
from forecourt.sources.tables import read_table
from forecourt.sources.versions import (
    exporting,
    get_latest_version_path,
    publish_table,
    publish_tables,
    publishing,
)

_EXPORTED_TABLES = ("cars", "dealers", "salespeople")


def _load_listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_files.parse_listing_files(
        read_table(spark, data_dir, "listing_files")
    )


def _load_master_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return master_files.parse_master_files(
        ensure_min_partitions(read_table(spark, data_dir, "master_files"))
    )


def pack_files(
    spark: SparkSession, source: str, table_path: str, kind: str | None = None
) -> None:
    """Append the files matching ``source`` to a Parquet table with one row per file.

    ``kind`` must be master or daily for listing files, and car or seller for master files.
    """
    read_documents(spark, source, kind).write.mode("append").parquet(table_path)


def listing_json_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load entries from the JSON listing files, writing malformed files to ``quarantine`` with a reason."""
    parsed = _load_listing_files(spark, data_dir)
    publish_table(out_dir, "quarantine", malformed_files(parsed))
    return listing_files.explode_listing_entries(parsed)


def master_json_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load raw records from the JSON master files, writing malformed files to ``quarantine`` with a reason."""
    parsed = _load_master_files(spark, data_dir)
    publish_table(out_dir, "quarantine", malformed_files(parsed))
    return master_files.explode_master_records(parsed)


def master_cars_typed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Migrate the legacy scraper's car records to a typed ``cars`` table, writing malformed files to ``quarantine``."""
    parsed = _load_master_files(spark, data_dir).where(F.col("kind") == masters.CAR)
    cars = masters.parse_car_records(master_files.explode_master_records(parsed))
    return publish_tables(out_dir, cars=cars, quarantine=malformed_files(parsed))[
        "cars"
    ]


def car_csv_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the CSV dumps into a typed ``cars`` table, writing records with the wrong field count to ``quarantine``."""
    records = car_dumps.parse_dump_records(
        ensure_min_partitions(read_table(spark, data_dir, "car_csv_files"))
    )
    cars = car_dumps.parse_cars(records)
    malformed = car_dumps.get_malformed_records(records)
    return publish_tables(out_dir, cars=cars, quarantine=malformed)["cars"]


def csv_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export cars, dealers and salespeople as lossless CSV, and return the cars read back from the export.

    ``current.json`` in ``out_dir`` lists the files in the latest export.
    """
    with exporting(spark, out_dir, _EXPORTED_TABLES) as path:
        run_in_parallel(
            spark,
            lambda table: write_csv(
                read_table(spark, data_dir, table), f"{path}/{table}"
            ),
            _EXPORTED_TABLES,
        )
    return read_csv(spark, f"{path}/cars", schemas.CARS)


def listing_index_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export links to cars on sale as JSON listing files, and return each listing's occurrence count as ``copies``.

    ``current.json`` in ``out_dir`` lists the files in the latest export.
    """
    with exporting(spark, out_dir, ["listings"]) as path:
        links = index_pages.extract_on_sale_links(
            read_table(spark, data_dir, "raw_pages")
        )
        listing_files.write_listing_files(links, f"{path}/listings")
    exported = listing_files.parse_listing_files(
        read_documents(spark, f"{path}/listings", listing_files.MASTER)
    )
    return (
        listing_files.explode_listing_entries(exported)
        .groupBy(*schemas.LISTING_COLUMNS)
        .agg(F.count("*").alias("copies"))
    )


def bulk_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract cars, dealers and salespeople from the master listing files and raw pages, and write them as CSV.

    Also writes ``malformed_files`` and ``listings_without_page`` to the same directory. Returns the cars
    with their dealer ID and company.
    """
    parsed = _load_listing_files(spark, data_dir).where(
        F.col("kind") == listing_files.MASTER
    )
    pages = read_table(spark, data_dir, "raw_pages")
    staged = materialize(
        ingest.build_bulk_intake(listing_files.explode_listing_entries(parsed), pages)
    )
    listings_without_page = staged.where(~F.col("car_added")).select(
        *schemas.LISTING_COLUMNS
    )
    with publishing(spark, out_dir) as path:
        write_tasks = [
            lambda: write_csv(ingest.select_table_rows(staged, "cars"), f"{path}/cars"),
            lambda: write_csv(
                ingest.select_table_rows(staged, "dealers").distinct(),
                f"{path}/dealers",
            ),
            lambda: write_csv(
                ingest.select_table_rows(staged, "salespeople").distinct(),
                f"{path}/salespeople",
            ),
            lambda: malformed_files(parsed).write.parquet(f"{path}/malformed_files"),
            lambda: listings_without_page.write.parquet(
                f"{path}/listings_without_page"
            ),
        ]
        run_in_parallel(spark, call, write_tasks)
    return staged.where("car_added").select(*schemas.CARS.names, "dealer_id", "company")


def master_append(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    masters_dir: str | None = None,
) -> DataFrame:
    """Append raw records for the daily listing files to the JSON masters, and return the updated masters.

    Existing records are read from a previous run's output in ``masters_dir`` if given, otherwise from the
    stored master files. ``masters_dir`` may be the same as ``out_dir``. Records are not deduplicated.
    """
    if masters_dir:
        existing_df = master_files.read_masters(
            spark, f"{get_latest_version_path(spark, masters_dir)}/masters"
        )
    else:
        existing_df = master_files.explode_master_records(
            _load_master_files(spark, data_dir)
        )
    daily_files = _load_listing_files(spark, data_dir).where(
        F.col("kind") == listing_files.DAILY
    )
    new_df = masters.build_new_records(
        listing_files.explode_listing_entries(daily_files),
        read_table(spark, data_dir, "raw_pages"),
    )
    existing_df, new_df = (
        records.select(
            "kind", F.lit(origin).alias("origin"), *master_files.RECORD_COLUMNS
        )
        for origin, records in (("old", existing_df), ("new", new_df))
    )
    with publishing(spark, out_dir) as path:
        master_files.write_masters(existing_df.unionByName(new_df), f"{path}/masters")
    return master_files.read_masters(spark, f"{path}/masters")
