"""Transform listings and their advert pages into rows for the four stored tables.

An *intake* is a staging DataFrame with one row per advert that is not yet fully stored. It holds the link,
the ``listing_added`` and ``car_added`` flags, and all page fields. Every table's rows are derived from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators import advert_pages, index_pages
from forecourt.operators.joins import (
    exclude_existing_keys,
    as_lookup,
    find_existing_keys,
    materialize_lookup,
    with_membership,
)
from forecourt.runtime import checkpoint
from forecourt.sources import schemas

REPORT_COLUMNS = (
    "list_id",
    "dealer_id",
    "listing_added",
    "car_added",
    "fetch_id",
    "company",
    "model",
    "availability",
    "price",
    "mileage",
    "reg_date",
    "date_posted",
    "days_to_sell",
)


def find_new_links(links: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the first link of each advert that is not in the ``existing`` table."""
    return exclude_existing_keys(
        existing, index_pages.get_first_link_per_advert(links), "list_id"
    )


def find_unfetched_links(pages: DataFrame, cars: DataFrame) -> DataFrame:
    """Return the first link of each advert on sale that has no stored car and no page in the crawl."""
    fetched_urls = (
        advert_pages.filter_advert_pages(pages)
        .select(F.col("url").alias("query_url"))
        .distinct()
    )
    return find_new_links(index_pages.extract_on_sale_links(pages), cars).join(
        fetched_urls, "query_url", "left_anti"
    )


def find_unstored_links(
    links: DataFrame, listings: DataFrame, cars: DataFrame
) -> DataFrame:
    """Return the first link of each advert missing from either table, with ``has_listing`` and ``has_car``.

    Each table is checked independently, so a rerun can recover from a failure between the two writes.
    """
    first_links = checkpoint(index_pages.get_first_link_per_advert(links))
    ids = as_lookup(first_links.select("list_id"))
    return filter_unstored_links(
        first_links, find_existing_keys(listings, ids), find_existing_keys(cars, ids)
    )


def filter_unstored_links(
    links: DataFrame, listing_ids: DataFrame, car_ids: DataFrame
) -> DataFrame:
    """Add ``has_listing`` and ``has_car``, and keep the links where either is false.

    ``listing_ids`` and ``car_ids`` must each contain distinct ``list_id`` values.
    """
    return (
        links.transform(with_membership, listing_ids, "has_listing")
        .transform(with_membership, car_ids, "has_car")
        .where(~(F.col("has_listing") & F.col("has_car")))
    )


def get_required_urls(links: DataFrame) -> DataFrame:
    """Return the page URLs of the links from :func:`find_unstored_links` that have no stored car."""
    return links.where(~F.col("has_car")).select(F.col("query_url").alias("url"))


def get_fetched_urls(pages: DataFrame) -> DataFrame:
    """Return the ``url`` of each advert page and the ``list_id`` extracted from it."""
    return advert_pages.filter_advert_pages(pages).select(
        "url", index_pages.extract_list_id(F.col("url")).alias("list_id")
    )


def match_pages(links: DataFrame, adverts: DataFrame) -> DataFrame:
    """Build the intake by left joining the links from :func:`find_unstored_links` to extracted adverts.

    ``adverts`` must have at most one row per URL from :func:`get_required_urls`.
    """
    return (
        links.select(
            *schemas.LISTING_COLUMNS, (~F.col("has_listing")).alias("listing_added")
        )
        .join(adverts.withColumnRenamed("url", "query_url"), "query_url", "left")
        .withColumn("car_added", F.isnotnull("fetch_id"))
    )


def find_intake(pages: DataFrame, listings: DataFrame, cars: DataFrame) -> DataFrame:
    """Build the incremental intake for a crawl, parsing only the pages of adverts with no stored car."""
    links = checkpoint(
        find_unstored_links(index_pages.extract_on_sale_links(pages), listings, cars)
    )
    return match_pages(
        links, advert_pages.extract_adverts(pages, get_required_urls(links))
    )


def build_bulk_intake(listings: DataFrame, pages: DataFrame) -> DataFrame:
    """Build the intake for an initial load: every distinct listing, with the first page fetched from its URL."""
    links = checkpoint(listings.select(*schemas.LISTING_COLUMNS).distinct())
    urls = links.select(F.col("query_url").alias("url")).distinct()
    adverts = materialize_lookup(advert_pages.extract_adverts(pages, urls))
    return match_pages(links.withColumn("has_listing", F.lit(False)), adverts)


def select_table_rows(intake: DataFrame, table_name: str) -> DataFrame:
    """Select a table's rows from the intake. Dealer rows are repeated for each of the dealer's adverts."""
    rows = intake.where("listing_added" if table_name == "listings" else "car_added")
    if table_name == "salespeople":
        rows = rows.select("dealer_id", F.inline("contacts"))
    return rows.select(schemas.TABLES[table_name].names)


def report(intake: DataFrame) -> DataFrame:
    """Return the adverts for which the intake adds a listing or a car, with the main fields of each new car."""
    return intake.where(F.col("listing_added") | F.col("car_added")).select(
        *REPORT_COLUMNS
    )
