"""Jobs that query, audit and refresh the four stored tables.

Jobs that modify tables use a :class:`~forecourt.sources.tables.Store` in ``store_dir``, which is
initialized from ``data_dir`` on the first run. Crawled pages are always read from ``data_dir``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators import audit, index_pages, ingest, sold_status
from forecourt.operators.joins import as_lookup, exclude_existing_rows, with_membership
from forecourt.runtime import run_in_parallel, materialize
from forecourt.sources.changes import MergeOnReadTable
from forecourt.sources.keyed import LookupKeys
from forecourt.sources.tables import (
    Store,
    check_schema,
    get_clustering_key,
    read_table,
    scan_table,
    replace_nans_with_null,
)
from forecourt.sources.versions import (
    get_or_publish_table,
    publish_table,
    publish_tables,
)

_CAR_SEARCH_SQL = """
    SELECT list_id, model, brand, availability, price, engine_cap, power, curb_weight, date_posted
    FROM {cars}
    WHERE availability = :availability AND brand = :brand AND price BETWEEN :price_lower AND :price_upper
"""


def table_scan(
    spark: SparkSession,
    data_dir: str,
    availability: str = "Available",
    brand: str = "Land Rover",
    price_lower: float = 20_000.0,
    price_upper: float = 150_000.0,
) -> DataFrame:
    """Filter stored cars by availability, brand and price range. SQL parameters are bound, never interpolated."""
    check_schema(spark, data_dir, "cars")
    parameters = {
        "availability": availability,
        "brand": brand,
        "price_lower": price_lower,
        "price_upper": price_upper,
    }
    return replace_nans_with_null(
        spark.sql(_CAR_SEARCH_SQL, parameters, cars=scan_table(spark, data_dir, "cars"))
    )


def dedupe_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write listings, dealers and salespeople without exact duplicate rows, and count the duplicates per dealer."""
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ("listings", "dealers", "salespeople")
    }
    deduplicated = publish_tables(
        out_dir, **{name: df.distinct() for name, df in tables.items()}
    )
    counts = (
        audit.count_duplicates(tables[name], deduplicated[name]).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in tables
    )
    return reduce(DataFrame.unionByName, counts)


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each listing's cross-table inconsistencies left by interrupted or repeated runs."""
    return audit.find_inconsistencies(
        *(read_table(spark, data_dir, name) for name in ("listings", "cars", "dealers"))
    )


def new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first occurrence of each listing in the crawled index that is missing from ``listings``."""
    links = index_pages.extract_on_sale_links(read_table(spark, data_dir, "raw_pages"))
    return ingest.find_new_links(links, read_table(spark, data_dir, "listings")).select(
        "list_id",
        "list_query",
        "dealer_id",
        "query_url",
        F.col("fetched_at").alias("first_seen"),
    )


def available_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs and URLs of listings stored as available, for the crawler to monitor."""
    return sold_status.open_listings(
        read_table(spark, data_dir, "listings"), read_table(spark, data_dir, "cars")
    )


def newly_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings that are stored as available but now appear in the sold index."""
    pages, listings, cars = (
        read_table(spark, data_dir, name) for name in ("raw_pages", "listings", "cars")
    )
    return sold_status.find_sold_candidates(
        index_pages.extract_sold_links(pages), listings, cars
    )


def pending_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing pages that the crawler still has to fetch, each with a reason.

    A ``new_advert`` is on sale but has neither a stored car nor a fetched page. A ``sold_advert`` appears in
    the sold index, but no page fetched since then provides the sale date.
    """
    pages, listings, cars = (
        read_table(spark, data_dir, name) for name in ("raw_pages", "listings", "cars")
    )
    pending = {
        "new_advert": ingest.find_unfetched_links(pages, cars),
        "sold_advert": sold_status.find_sales(pages, listings, cars)[1],
    }
    labelled = (
        df.select("query_url", "list_id", F.lit(reason).alias("reason"))
        for reason, df in pending.items()
    )
    return reduce(DataFrame.unionByName, labelled)


def _append_intake(store: Store, intake: DataFrame, tag: str | None = None) -> None:
    def append(table_name: str) -> None:
        if tag and store.tables[table_name].has_change(tag):
            return
        df = ingest.select_table_rows(intake, table_name)
        store.append(
            table_name,
            (
                df
                if "list_id" in df.columns
                else exclude_existing_rows(store.read(table_name), df)
            ),
            tag,
        )

    # Write cars last: a stored car marks its page as processed, so a restart then retries any missing writes.
    run_in_parallel(store.spark, append, ["listings", "dealers", "salespeople"])
    append("cars")


def incremental_ingest(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Append the crawl's new listings to the four tables, and return one row per listing added.

    If a listing's page has not been fetched yet, the listing is added now and its car in a later run.
    The job is idempotent: a rerun, including after an interruption, adds only the missing rows.
    """
    store = Store.copy_of(spark, data_dir, store_dir)
    pages = read_table(spark, data_dir, "raw_pages")
    intake = materialize(
        ingest.find_intake(pages, store.read("listings"), store.read("cars"))
    )
    _append_intake(store, intake)
    return ingest.report(intake)


def sold_status_refresh(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Mark listings in the sold index as sold, record their sale dates, and overwrite the cars table.

    Candidates without a usable page are reported in the store's ``skipped_sales`` directory. Returns
    the updated table, with ``was_updated`` flagging the rows that this run changed.
    """
    store = Store.copy_of(spark, data_dir, store_dir)
    cars = store.read("cars")
    sales, skipped = sold_status.find_sales(
        read_table(spark, data_dir, "raw_pages"), store.read("listings"), cars
    )
    publish_table(f"{store.folder}/skipped_sales", "candidates", skipped)
    store.tables["cars"].replace(sold_status.mark_sold(cars, sales))
    refreshed_cars = store.read("cars").select(
        "list_id", "model", "availability", "price", *sold_status.SALE_COLUMNS
    )
    return with_membership(refreshed_cars, sales.select("list_id"), "was_updated")


def daily_refresh(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Ingest a crawl, mark its sold listings, and return the updated market summary per model.

    Each stage records its changes in a write-ahead journal keyed by crawl ID. A restart replays
    the journal without reparsing pages and returns the same summary.
    """
    store = Store.copy_of(spark, data_dir, store_dir)
    pages = read_table(spark, data_dir, "raw_pages")
    crawl_id = _compute_crawl_id(pages)
    journal_dir = f"{store.folder}/journal/{crawl_id}"

    intake = get_or_publish_table(
        spark,
        f"{journal_dir}/intake",
        lambda: ingest.find_intake(pages, store.read("listings"), store.read("cars")),
    )
    _append_intake(store, intake, f"{crawl_id}-ingest")

    cars = store.read("cars")
    sales = as_lookup(
        get_or_publish_table(
            spark,
            f"{journal_dir}/sales",
            lambda: sold_status.find_sales(pages, store.read("listings"), cars)[0],
        )
    )
    sold_cars = store.read(
        "cars", among=LookupKeys.of(sales, get_clustering_key("cars"))
    )
    store.upsert(
        "cars",
        sold_status.mark_sold(sold_cars, sales).where("was_updated"),
        tag=f"{crawl_id}-sales",
    )
    added_ids = as_lookup(intake.where("car_added").select("list_id"))
    return audit.summarize_refreshed_market(store.read("cars"), added_ids, sales)


def _compute_crawl_id(pages: DataFrame) -> str:
    fingerprint = F.sum(F.xxhash64("fetch_id", "fetched_at").cast("decimal(38, 0)"))
    return pages.select(
        F.concat(F.lit("crawl-"), F.hex(F.xxhash64(F.count("*"), fingerprint)))
    ).collect()[0][0]


def compact_store(spark: SparkSession, store_dir: str) -> None:
    """Compact each table into a snapshot clustered by key, so that reads no longer have to merge changes."""
    store = Store.find(spark, store_dir)
    if store is None:
        raise FileNotFoundError(f"There is no store in {store_dir}.")
    run_in_parallel(spark, MergeOnReadTable.compact, store.tables.values())
