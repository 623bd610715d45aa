"""Extract fields from stored advert pages.

:func:`parse_advert_pages` extracts the two detail tables from each page, and each ``with_`` step adds
one group of columns to its result. The steps are narrow transformations, so a job only pays for the
ones it chains, and pages are reduced to their extracted fields before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions import markup
from forecourt.functions.arrays import evaluate_once, deduplicate_by_label
from forecourt.functions.dates import named_month_date, utc_date
from forecourt.functions.text import (
    extract_all_matches,
    to_column_name,
    first_word,
    has_value,
    nfkd,
    split_part,
)
from forecourt.operators import car_cells
from forecourt.operators.joins import first_per_key, join_materialized
from forecourt.operators.steps import ColumnSteps, column_step
from forecourt.runtime import checkpoint, ensure_min_partitions
from forecourt.sources import schemas

PAGE_ORDER = ("fetched_at", "fetch_id")

# Selectors for the sections of the portal's advert pages.
DETAIL_TABLE = markup.has_attributes(cellspacing="0", cellpadding="5", width="100%")
TITLE_LINK = markup.has_class("link_redbanner")
GALLERY_DIV = markup.has_attributes(id="gallery_holder")
DATES_DIV = markup.has_attributes(id="usedcar_postdate")
TAGS_DIV = markup.has_attributes(id="cartags")
CAR_LABEL_CLASS = "label"
SELLER_LABEL_CLASS = "sellerlabel"

# Literal text and token positions within those sections.
TAGS_PREFIX = "Tags:"
POSTED_TOKEN, UPDATED_TOKEN = 2, 9
PHOTO_FOLDER = "cars_used"
SOLD_BADGE = "sold_tag.gif"
COMPANY_SEPARATOR = "» "
ADDRESS_LINK_TEXT = "Search cars nearby this location"
CONTACT_LABEL = "contact_person(s)"

CAR_FIELDS = [name for name in schemas.CARS.names if name != "list_id"]
DEALER_FIELDS = [name for name in schemas.DEALERS.names if name != "dealer_id"]


def filter_advert_pages(pages: DataFrame) -> DataFrame:
    """Filter the stored pages to advert pages."""
    return pages.where(F.col("kind") == schemas.ADVERT)


def parse_advert_pages(
    pages: DataFrame, filter_keys: DataFrame | None = None
) -> DataFrame:
    """Parse advert pages into ``markup``, ``car_table`` and ``seller_table``.

    Expired adverts have neither table. If ``filter_keys`` is given (a materialized table of distinct
    ``url`` or ``fetch_id`` values), non-matching pages are dropped before parsing.
    """
    adverts = ensure_min_partitions(filter_advert_pages(pages))
    if filter_keys is not None:
        adverts = join_materialized(
            adverts, filter_keys, *filter_keys.columns, "left_semi"
        )
    return _with_tables(adverts).drop("kind", "html")


def parse_first_fetches(pages: DataFrame, urls: DataFrame) -> DataFrame:
    """Apply :func:`parse_advert_pages` to the first fetch of each of the distinct ``urls``, duplicates included.

    The first fetch is selected without reading any markup, so refetching a URL adds no parsing cost.
    """
    first_fetches = (
        filter_advert_pages(pages)
        .groupBy("url")
        .agg(F.min(F.struct(*PAGE_ORDER))["fetch_id"].alias("fetch_id"))
    )
    return parse_advert_pages(
        pages,
        checkpoint(first_fetches.join(urls, "url", "left_semi").select("fetch_id")),
    )


@column_step
def _with_tables() -> ColumnSteps:
    yield {"markup": markup.clean_html(F.col("html"))}
    yield {
        "tables": evaluate_once(
            markup.extract_first_elements(F.col("markup"), 2, "table", DETAIL_TABLE)
        )
    }
    yield {"car_table": F.get("tables", 0), "seller_table": F.get("tables", 1)}


def is_live() -> Column:
    """Return whether a parsed page still has its car table."""
    return F.isnotnull("car_table")


def has_seller() -> Column:
    """Return whether a parsed page has a seller table."""
    return F.isnotnull("seller_table")


@column_step
def with_status() -> ColumnSteps:
    """Add ``detail_tables``, ``has_dates`` and the derived ``status``."""
    yield {
        "detail_tables": F.coalesce(
            markup.count_elements(F.col("markup"), "table", DETAIL_TABLE), F.lit(0)
        ),
        "has_dates": F.isnotnull(
            markup.extract_first_element(F.col("car_table"), "div", DATES_DIV)
        ),
    }
    error_status = (
        F.when(~is_live(), "expired")
        .when(~F.col("has_dates"), "no_dates")
        .when(~has_seller(), "no_seller")
    )
    yield {"status": error_status.otherwise("ok")}


def _extract_cells(table_col: str, label_class: str, one_line: bool) -> Column:
    def to_entry(pair: Column) -> Column:
        cell = (
            F.trim(F.regexp_replace(pair["cell"], r"[\r\n\t]", " "))
            if one_line
            else pair["cell"]
        )
        return F.struct(
            to_column_name(pair["label"]).alias("label"),
            cell.alias("cell"),
            pair["label"].alias("raw_label"),
        )

    return deduplicate_by_label(
        F.transform(
            markup.extract_labelled_cells(F.col(table_col), label_class), to_entry
        )
    )


@column_step
def with_car_cells() -> ColumnSteps:
    """Add ``car_cells``: ``(label, cell, raw_label)`` structs, with each cell trimmed and joined into one line.

    Also add ``car_facts``, a map from label to cell that excludes placeholders.
    """
    yield {"car_cells": _extract_cells("car_table", CAR_LABEL_CLASS, one_line=True)}
    yield {"car_facts": car_cells.drop_placeholder_cells(F.col("car_cells"))}


@column_step
def with_seller_cells() -> ColumnSteps:
    """Add ``seller_cells`` and ``seller_facts``, as in :func:`with_car_cells` but preserving whitespace."""
    yield {
        "seller_cells": _extract_cells(
            "seller_table", SELLER_LABEL_CLASS, one_line=False
        )
    }
    yield {"seller_facts": car_cells.drop_placeholder_cells(F.col("seller_cells"))}


@column_step
def with_typed_cells() -> ColumnSteps:
    """Parse ``car_facts`` into typed car columns and put the unmapped cells in ``extra``."""
    facts = F.col("car_facts")
    yield {
        **car_cells.parse_typed_columns(facts),
        "extra": car_cells.get_unmapped_cells(facts),
    }


@column_step
def with_title() -> ColumnSteps:
    """Add ``list_title`` and the ``brand`` and ``model`` parsed from it."""
    yield {
        "list_title": F.when(
            is_live(),
            markup.extract_text(
                markup.extract_first_element(F.col("markup"), "a", TITLE_LINK)
            ),
        )
    }
    title = F.col("list_title")
    # Match and keep an unclosed parenthesis with the rest of the title, so later ones don't each rescan for a ")".
    stripped_title = F.regexp_replace(title, r"\([^)]*+\)|(\([^)]*+)", "$1")
    yield {
        "brand": car_cells.expand_brand_name(first_word(title)),
        "model": F.trim(stripped_title),
    }


@column_step
def with_tags() -> ColumnSteps:
    """Add ``car_tags``: the tag text with its prefix and spaces removed."""
    tags_text = markup.extract_text(
        markup.extract_first_element(F.col("car_table"), "div", TAGS_DIV)
    )
    yield {"car_tags": F.regexp_replace(tags_text, rf"\A{TAGS_PREFIX}| ", "")}


@column_step
def with_images() -> ColumnSteps:
    """Add ``img_links`` (gallery images) and ``legacy_links`` (photos matched by URL path)."""

    def is_photo(src: Column) -> Column:
        return (split_part(src, "/", 3) == PHOTO_FOLDER) & (
            split_part(src, "/", 4) != SOLD_BADGE
        )

    gallery = F.coalesce(
        markup.extract_first_element(F.col("markup"), "div", GALLERY_DIV), F.lit("")
    )
    link_columns = {
        "img_links": markup.extract_attribute_values(gallery, "img", "src"),
        "legacy_links": F.filter(
            markup.extract_attribute_values(F.col("markup"), "img", "src"), is_photo
        ),
    }
    yield {
        name: F.when(is_live(), F.sort_array(F.array_distinct(links)))
        for name, links in link_columns.items()
    }


@column_step
def with_dates() -> ColumnSteps:
    """Add ``date_posted`` and ``date_updated`` from the page, and ``date_scraped`` from the fetch timestamp."""
    dates_text = nfkd(
        markup.extract_text(
            markup.extract_first_element(F.col("car_table"), "div", DATES_DIV)
        )
    )
    yield {"date_words": F.split(dates_text, " ")}
    yield {
        "date_posted": named_month_date(F.get("date_words", POSTED_TOKEN)),
        "date_updated": named_month_date(F.get("date_words", UPDATED_TOKEN)),
        "date_scraped": F.when(is_live(), utc_date(F.col("fetched_at"))),
    }


@column_step
def with_days_to_sell() -> ColumnSteps:
    """Add ``days_to_sell`` from the dates and ``car_facts``, using a sold advert's last update as its sale date."""
    is_sold = F.col("car_facts")["availability"] == schemas.SOLD
    yield {"days_to_sell": F.when(is_sold, F.datediff("date_updated", "date_posted"))}


@column_step
def with_dealer() -> ColumnSteps:
    """Parse ``seller_facts`` into ``company``, ``address`` and the dealer's reported vehicle counts.

    The company cell has the format ``Name » Profile » 120 sold, 35 available``.
    """
    facts = F.col("seller_facts")
    yield {"company_parts": F.split(nfkd(facts["company"]), COMPANY_SEPARATOR)}
    counts = extract_all_matches(F.get("company_parts", 2), "[0-9]+")
    yield {
        "company": F.trim(F.get("company_parts", 0)),
        "address": F.trim(F.replace(facts["address"], F.lit(ADDRESS_LINK_TEXT))),
        "sold_vehicles": F.get(counts, 0).cast("double"),
        "available_vehicles": F.get(counts, 1).cast("double"),
    }


@column_step
def with_contacts() -> ColumnSteps:
    """Parse ``seller_facts`` into ``contacts``: distinct ``(salesperson_name, person_id)`` structs.

    Names and IDs alternate in the cell. If their counts differ, they cannot be paired and ``contacts``
    is null. ID 0 is a placeholder and is dropped.
    """
    cell = F.col("seller_facts")[CONTACT_LABEL]
    yield {
        "names": extract_all_matches(cell, "[ a-zA-Z]+"),
        "ids": extract_all_matches(cell, "[0-9]+"),
    }
    pairs = F.zip_with(
        "names",
        "ids",
        lambda name, person_id: F.struct(
            F.trim(name).alias("salesperson_name"), person_id.alias("person_id")
        ),
    )
    contacts = F.array_distinct(F.filter(pairs, lambda pair: pair["person_id"] != "0"))
    yield {"contacts": F.when(F.array_size("names") == F.array_size("ids"), contacts)}


def deduplicate_fetches(adverts: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` with one row per ``fetch_id``. Duplicate deliveries of a fetch are identical."""
    return adverts.select("fetch_id", *columns).distinct()


def attributes(pages: DataFrame) -> DataFrame:
    """Return one row per fetch, ``section`` (car or seller) and ``label``, with its ``cell`` value."""
    adverts = with_seller_cells(with_car_cells(parse_advert_pages(pages)))
    sections = F.create_map(
        F.lit("car"), F.col("car_cells"), F.lit("seller"), F.col("seller_cells")
    )
    return (
        deduplicate_fetches(adverts, "fetched_at", "car_cells", "seller_cells")
        .select("fetch_id", "fetched_at", F.explode(sections).alias("section", "cells"))
        .select("fetch_id", "fetched_at", "section", F.inline("cells"))
        .drop("raw_label")
    )


def count_labels(cells: DataFrame) -> DataFrame:
    """Aggregate :func:`attributes` by section and label: page count, populated count, and first and last seen."""
    return cells.groupBy("section", "label").agg(
        F.count("*").alias("n_pages"),
        F.count_if(has_value(F.col("cell"))).alias("n_stated"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )


def get_first_fetch_per_url(adverts: DataFrame) -> DataFrame:
    """Return the earliest fetch for each URL."""
    return first_per_key(adverts, "url", PAGE_ORDER)


def extract_adverts(pages: DataFrame, urls: DataFrame) -> DataFrame:
    """Extract the car fields, dealer fields and ``contacts`` from the first fetch of each URL in ``urls``."""
    adverts = (
        parse_first_fetches(pages, urls)
        .transform(with_title)
        .transform(with_tags)
        .transform(with_images)
        .transform(with_dates)
        .transform(with_seller_cells)
        .transform(with_dealer)
        .transform(with_contacts)
        .transform(with_car_cells)
        .transform(with_days_to_sell)
        .transform(with_typed_cells)
    )
    return get_first_fetch_per_url(
        adverts.select("url", *PAGE_ORDER, *CAR_FIELDS, *DEALER_FIELDS, "contacts")
    )
