"""Build and parse raw car and seller records in the legacy collector's format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.arrays import bind, deduplicate_by_label
from forecourt.functions.dates import parse_day_first_date, utc_date
from forecourt.functions.text import to_column_name, first_word
from forecourt.operators import advert_pages, car_cells
from forecourt.operators.joins import join_lookup
from forecourt.operators.steps import ColumnSteps, column_step
from forecourt.runtime import checkpoint

CAR, SELLER = "car", "seller"


def _build_cell(label: Column, cell: Column) -> Column:
    return F.struct(label.alias("label"), cell.alias("cell"))


def _key_by_raw_label(cells_column: str) -> Column:
    return F.transform(
        cells_column, lambda entry: _build_cell(entry["raw_label"], entry["cell"])
    )


def _build_record(kind: str, cells: Column, image_links: Column) -> Column:
    # The img_links key is reserved for the record's image array, so drop text cells with that label.
    text_cells = F.filter(
        cells,
        lambda entry: F.isnotnull(entry["cell"]) & (entry["label"] != "img_links"),
    )
    return F.struct(
        F.lit(kind).alias("kind"),
        F.isnull(cells).alias("is_null"),
        F.sort_array(deduplicate_by_label(text_cells)).alias("cells"),
        image_links.cast("array<string>").alias("img_links"),
    )


@column_step
def _with_records() -> ColumnSteps:
    header_cells = F.array(
        _build_cell(F.lit("list_title"), F.col("list_title")),
        _build_cell(F.lit("brand"), first_word(F.col("list_title"))),
        _build_cell(
            F.lit("date_of_listing"),
            F.date_format(utc_date(F.col("fetched_at")), "dd-MM-yyyy"),
        ),
    )
    car_record = _build_record(
        CAR,
        F.concat(header_cells, _key_by_raw_label("car_cells")),
        F.col("legacy_links"),
    )
    yield {
        "records": F.array(
            car_record,
            _build_record(SELLER, _key_by_raw_label("seller_cells"), F.lit(None)),
        )
    }


def build_new_records(entries: DataFrame, pages: DataFrame) -> DataFrame:
    """Build a car and a seller record for each listing entry with an advert page, preserving duplicates."""
    entries = checkpoint(entries.select(F.col("query_url").alias("url")))
    adverts = (
        advert_pages.parse_first_fetches(pages, entries.distinct())
        .transform(advert_pages.with_title)
        .transform(advert_pages.with_images)
        .transform(advert_pages.with_car_cells)
        .transform(advert_pages.with_seller_cells)
        .transform(_with_records)
    )
    first_fetches = advert_pages.get_first_fetch_per_url(
        adverts.select("url", *advert_pages.PAGE_ORDER, "records")
    )
    return join_lookup(entries, first_fetches.select("url", "records"), "url").select(
        F.inline("records")
    )


@column_step
def _with_typed_car() -> ColumnSteps:
    def parse_car(cells: Column) -> Column:
        columns = {
            "list_title": cells["list_title"],
            "brand": car_cells.expand_brand_name(cells["brand"]),
            **car_cells.parse_typed_columns(cells),
            "date_of_listing": parse_day_first_date(cells["date_of_listing"]),
        }
        return F.struct(*(column.alias(name) for name, column in columns.items()))

    normalized_cells = F.transform(
        "cells",
        lambda entry: _build_cell(to_column_name(entry["label"]), entry["cell"]),
    )
    yield {
        "car": bind(
            car_cells.drop_placeholder_cells(deduplicate_by_label(normalized_cells)),
            parse_car,
        )
    }


def parse_car_records(records: DataFrame) -> DataFrame:
    """Parse each car record into a typed row. Null records keep only ``file_id`` and ``record_no``."""
    return _with_typed_car(records.where(F.col("kind") == CAR)).select(
        "file_id", "record_no", "car.*"
    )
