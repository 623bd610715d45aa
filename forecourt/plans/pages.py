"""Reports on the stored raw pages. Each report deduplicates pages that were delivered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators import advert_pages as adverts
from forecourt.operators import index_pages
from forecourt.operators.car_cells import TYPED_LABELS
from forecourt.sources.schemas import ADVERT_DATES
from forecourt.sources.tables import read_table


def _load_adverts(spark: SparkSession, data_dir: str) -> DataFrame:
    return adverts.parse_advert_pages(read_table(spark, data_dir, "raw_pages"))


def _load_live_adverts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_adverts(spark, data_dir).where(adverts.is_live())


def _load_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return adverts.with_seller_cells(
        _load_adverts(spark, data_dir).where(adverts.has_seller())
    )


def listing_links(
    spark: SparkSession, data_dir: str, base_url: str = index_pages.BASE_URL
) -> DataFrame:
    """Extract all advert links from the index pages, with their advert and dealer IDs."""
    return index_pages.extract_advert_links(
        read_table(spark, data_dir, "raw_pages"), base_url=base_url
    )


def page_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each advert page as complete, expired, missing dates or missing a seller."""
    classified = adverts.with_status(_load_adverts(spark, data_dir))
    return adverts.deduplicate_fetches(
        classified, "url", "detail_tables", "has_dates", "status"
    )


def page_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all label-value pairs from the car and seller tables on the advert pages."""
    return adverts.attributes(read_table(spark, data_dir, "raw_pages")).drop(
        "fetched_at"
    )


def label_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each label on the advert pages, to detect when the portal adds a field."""
    return adverts.count_labels(
        adverts.attributes(read_table(spark, data_dir, "raw_pages"))
    )


def title_brand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title, brand, model and tags from each live advert page."""
    parsed = adverts.with_tags(adverts.with_title(_load_live_adverts(spark, data_dir)))
    return adverts.deduplicate_fetches(
        parsed, "list_title", "brand", "model", "car_tags"
    )


def image_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each live advert's image URLs, both from its gallery and by matching the URL path."""
    return adverts.deduplicate_fetches(
        adverts.with_images(_load_live_adverts(spark, data_dir)),
        "img_links",
        "legacy_links",
    )


def post_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live advert's posting, update and fetch dates, plus days to sell for sold cars."""
    parsed = adverts.with_days_to_sell(
        adverts.with_car_cells(adverts.with_dates(_load_live_adverts(spark, data_dir)))
    )
    return adverts.deduplicate_fetches(parsed, *ADVERT_DATES, "days_to_sell")


def parsed_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each advert page into one typed row, with nulls for missing or unparseable values."""
    parsed = adverts.with_typed_cells(
        adverts.with_car_cells(_load_adverts(spark, data_dir))
    )
    return adverts.deduplicate_fetches(parsed, *TYPED_LABELS, "extra")


def dealer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the dealer's name, address and self-reported vehicle counts from each advert page with a seller."""
    dealers = adverts.with_dealer(_load_sellers(spark, data_dir))
    return adverts.deduplicate_fetches(
        dealers, "company", "address", "sold_vehicles", "available_vehicles"
    )


def salesperson_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the salesperson names and IDs from each advert page."""
    contacts = adverts.deduplicate_fetches(
        adverts.with_contacts(_load_sellers(spark, data_dir)), "contacts"
    )
    return contacts.select("fetch_id", F.inline("contacts"))
