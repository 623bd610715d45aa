"""Detect sales and mark stored adverts as sold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators import advert_pages, index_pages
from forecourt.operators.eligibility import filter_on_sale
from forecourt.operators.joins import (
    first_per_key,
    join_materialized,
    find_existing_keys,
    materialize_lookup,
)
from forecourt.runtime import checkpoint
from forecourt.sources.schemas import ADVERT_DATES, SOLD

SALE_COLUMNS = (*ADVERT_DATES, "days_to_sell")


def open_listings(listings: DataFrame, cars: DataFrame) -> DataFrame:
    """Return the distinct ``(list_id, query_url)`` pairs of adverts stored as available."""
    available_ids = filter_on_sale(cars).select("list_id").distinct()
    return (
        listings.select("list_id", "query_url")
        .distinct()
        .join(available_ids, "list_id", "left_semi")
    )


def first_seen_sold(sold_links: DataFrame) -> DataFrame:
    """Return the time each ``query_url`` first appeared in the sold index."""
    return sold_links.groupBy("query_url").agg(
        F.min("fetched_at").alias("first_seen_sold")
    )


def find_sold_candidates(
    sold_links: DataFrame, listings: DataFrame, cars: DataFrame
) -> DataFrame:
    """Return the :func:`open_listings` whose URL is in the sold index, with ``first_seen_sold``.

    Both stored tables are filtered by the day's links before either is shuffled.
    """
    sold_urls = materialize_lookup(first_seen_sold(sold_links))
    matched = checkpoint(
        listings.join(sold_urls, "query_url")
        .select("list_id", "query_url", "first_seen_sold")
        .distinct()
    )
    available_ids = find_existing_keys(
        filter_on_sale(cars), materialize_lookup(matched.select("list_id").distinct())
    )
    return matched.join(available_ids, "list_id", "left_semi")


def dated_pages(pages: DataFrame, urls: DataFrame) -> DataFrame:
    """Return the advert pages at the materialized ``urls`` that have both ``date_posted`` and ``date_updated``."""
    return (
        advert_pages.with_dates(advert_pages.parse_advert_pages(pages, urls))
        .select("url", *advert_pages.PAGE_ORDER, *ADVERT_DATES)
        .dropna(subset=["date_posted", "date_updated"])
    )


def confirm_sales(candidates: DataFrame, page_dates: DataFrame) -> DataFrame:
    """Return one sale per candidate, using its first dated page fetched at or after ``first_seen_sold``.

    ``candidates`` must be materialized.
    """
    eligible_pages = (
        join_materialized(
            page_dates, candidates.withColumnRenamed("query_url", "url"), "url"
        )
        .where(F.col("fetched_at") >= F.col("first_seen_sold"))
        .select("list_id", *advert_pages.PAGE_ORDER, *ADVERT_DATES)
    )
    return first_per_key(eligible_pages, "list_id", advert_pages.PAGE_ORDER).select(
        "list_id",
        "fetch_id",
        *ADVERT_DATES,
        F.datediff("date_updated", "date_posted").alias("days_to_sell"),
    )


def find_sales(
    pages: DataFrame, listings: DataFrame, cars: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return a lookup of the sales confirmed by a crawl, and the candidates that have no usable page."""
    candidates = checkpoint(
        find_sold_candidates(index_pages.extract_sold_links(pages), listings, cars)
    )
    candidate_urls = candidates.select(F.col("query_url").alias("url"))
    sales = materialize_lookup(
        confirm_sales(candidates, dated_pages(pages, candidate_urls))
    )
    return sales, candidates.join(sales, "list_id", "left_anti")


def mark_sold(cars: DataFrame, sales: DataFrame) -> DataFrame:
    """Merge the ``sales`` lookup into ``cars``, returning all cars with a ``was_updated`` flag."""
    updates = sales.select(
        "list_id",
        F.struct(F.lit(SOLD).alias("availability"), *SALE_COLUMNS).alias("sale"),
    )
    has_sale = F.isnotnull("sale")
    merged_columns = {
        name: F.when(has_sale, F.col(f"sale.{name}")).otherwise(F.col(name))
        for name in ("availability", *SALE_COLUMNS)
    }
    return (
        join_materialized(cars, updates, "list_id", "left")
        .withColumns({**merged_columns, "was_updated": has_sale})
        .drop("sale")
    )
