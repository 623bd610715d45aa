"""Dealer sales volume and time-to-sell metrics.

Companies are grouped by name, so branches of one company are aggregated together and a renamed
dealer is counted under each of its names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.eligibility import filter_sold
from forecourt.operators.joins import (
    first_per_key,
    join_lookup,
    materialize_lookup,
    salted_join,
)
from forecourt.operators.ordering import with_position

QUICK_SALE_DAYS = 7
LOW_SALES_THRESHOLD = 10


def _is_quick_sale(days_col: str) -> Column:
    return F.when(F.col(days_col) <= QUICK_SALE_DAYS, 1).otherwise(0)


def get_company_names(dealers: DataFrame) -> DataFrame:
    """Return the distinct ``(dealer_id, company)`` pairs across dealer snapshots."""
    return (
        dealers.where(F.isnotnull("company")).select("dealer_id", "company").distinct()
    )


def get_advert_companies(listings: DataFrame, dealers: DataFrame) -> DataFrame:
    """Return the distinct ``(list_id, dealer_id, company)`` combinations."""
    company_listings = join_lookup(listings, get_company_names(dealers), "dealer_id")
    return company_listings.select("list_id", "dealer_id", "company").distinct()


def sales_by_company(
    cars: DataFrame, listings: DataFrame, dealers: DataFrame
) -> DataFrame:
    """Left join sold cars to each company that advertised them and add the ``quick_sale`` flag."""
    sales = salted_join(
        filter_sold(cars), get_advert_companies(listings, dealers), "list_id", "left"
    )
    return sales.withColumn("quick_sale", _is_quick_sale("days_to_sell"))


def compute_company_speed(sales: DataFrame) -> DataFrame:
    """Compute ``n_sold``, ``mean_days`` and ``is_top_dealer`` for companies above ``LOW_SALES_THRESHOLD``."""
    return (
        sales.where(F.isnotnull("company"))
        .groupBy("company")
        .agg(F.count("*").alias("n_sold"), F.avg("days_to_sell").alias("mean_days"))
        .where(F.col("n_sold") > LOW_SALES_THRESHOLD)
        .withColumn("is_top_dealer", _is_quick_sale("mean_days"))
    )


def rank_by_speed(speeds: DataFrame) -> DataFrame:
    """Add ``speed_rank`` to :func:`compute_company_speed` output, where 1 is the fastest."""
    return with_position(
        speeds, "speed_rank", [F.asc_nulls_last("mean_days"), "company"], start=1
    )


def with_top_dealer(sales: DataFrame, judged_on: DataFrame | None = None) -> DataFrame:
    """Set ``is_top_dealer``: whether the row's company sells within a week on average.

    The flag is derived from ``days_to_sell``, which the sale models predict. When using a holdout set,
    pass the training rows as ``judged_on`` to avoid target leakage.
    """
    speeds = compute_company_speed(sales if judged_on is None else judged_on)
    top_dealers = speeds.where(F.col("is_top_dealer") == 1).select(
        "company", "is_top_dealer"
    )
    return join_lookup(
        sales.drop("is_top_dealer"), top_dealers, "company", "left"
    ).fillna(0, ["is_top_dealer"])


def get_top_dealer_per_model(
    cars: DataFrame, listings: DataFrame, dealers: DataFrame
) -> DataFrame:
    """Return each model's ``top_dealer`` by number of listings of sold adverts (``top_dealer_sold``).

    Listings are pre-aggregated before each join, so a high-volume dealer or advert is shuffled as one weighted row.
    """
    sold_adverts = (
        filter_sold(cars)
        .where(F.isnotnull("model"))
        .select("list_id", "model")
        .distinct()
    )
    listing_counts = listings.groupBy("list_id", "dealer_id").agg(
        F.count("*").alias("listed")
    )
    per_company = (
        sold_adverts.join(listing_counts, "list_id")
        .groupBy("model", "dealer_id")
        .agg(F.sum("listed").alias("listed"))
        .join(materialize_lookup(get_company_names(dealers)), "dealer_id")
        .groupBy("model", F.col("company").alias("top_dealer"))
        .agg(F.sum("listed").alias("top_dealer_sold"))
    )
    return first_per_key(
        per_company, "model", [-F.col("top_dealer_sold"), "top_dealer"]
    )
