"""Explicit table schemas. The library never infers a schema from data."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SOLD = "SOLD"
AVAILABLE = "Available"

AVAILABLE_INDEX = "index_available"
SOLD_INDEX = "index_sold"
ADVERT = "advert"

LISTING_COLUMNS = ("list_query", "list_id", "dealer_id", "query_url")

# Car columns parsed from the labelled cells of an advert, grouped by type.
CAR_STRING_COLUMNS = (
    "availability",
    "category",
    "type_of_veh",
    "opc_scheme",
    "fuel_type",
)
CAR_NUMERIC_COLUMNS = (
    "arf",
    "coe",
    "curb_weight",
    "depreciation",
    "dereg_value",
    "engine_cap",
    "mileage",
    "no_of_owners",
    "omv",
    "power",
    "price",
    "road_tax",
)
REGISTRATION_DATES = ("reg_date", "org_reg_date")

ADVERT_DATES = ("date_posted", "date_updated", "date_scraped")
ADVERT_OPTIONS = (
    "is_premium_ad_car",
    "is_direct_owner_sale",
    "is_consignment_car",
    "is_top_dealer",
)
COE_CATEGORIES = ("cat_a", "cat_b", "cat_c", "cat_d", "cat_e")


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


def _string_fields(*names: str) -> list[StructField]:
    return _fields(StringType(), *names)


CARS = StructType(
    _string_fields(
        "list_id", "list_title", "model", "brand", "car_tags", *CAR_STRING_COLUMNS
    )
    + _fields(DoubleType(), *CAR_NUMERIC_COLUMNS)
    + _fields(IntegerType(), "manufactured", "days_to_sell")
    + _fields(DateType(), *REGISTRATION_DATES, *ADVERT_DATES)
    + _fields(ArrayType(StringType()), "img_links")
    + _fields(ArrayType(StructType(_string_fields("label", "cell"))), "extra")
)
LISTINGS = StructType(_string_fields(*LISTING_COLUMNS))
DEALERS = StructType(
    _string_fields("dealer_id", "address", "company")
    + _fields(DoubleType(), "available_vehicles", "sold_vehicles")
)
SALESPEOPLE = StructType(_string_fields("salesperson_name", "person_id", "dealer_id"))
COE_WIDE = StructType(
    _fields(IntegerType(), "bid_year")
    + _string_fields("bid_month")
    + _fields(DoubleType(), *COE_CATEGORIES)
)
RAW_PAGES = StructType(
    _fields(LongType(), "fetch_id")
    + _string_fields("url", "kind", "html")
    + _fields(TimestampType(), "fetched_at")
)

ADVERT_HISTORY = StructType(
    _string_fields("list_id")
    + _fields(IntegerType(), "version_no")
    + _fields(DoubleType(), "price")
    + _string_fields("availability")
    + _fields(TimestampType(), "valid_from", "last_seen", "valid_to")
    + _fields(DoubleType(), "price_change")
)

_REQUEST_FIELDS = _fields(LongType(), "request_id") + _fields(
    TimestampType(), "requested_at"
)
QUOTE_REQUESTS = StructType(
    _REQUEST_FIELDS
    + _string_fields("model", "reg_month", "reg_year", "coe_extend")
    + _string_fields(
        "mileage",
        "coe",
        "omv",
        "power",
        "engine_cap",
        "curb_weight",
        "price",
        *ADVERT_OPTIONS,
    )
)
AUTOFILL_REQUESTS = StructType(
    _REQUEST_FIELDS
    + _string_fields("model", "brand", "reg_month", "reg_year", "coe_extend")
)

_FILE_FIELDS = _fields(LongType(), "file_id") + _string_fields("file_name")
JSON_FILES = StructType(_FILE_FIELDS + _string_fields("kind", "content"))
CSV_FILES = StructType(_FILE_FIELDS + _string_fields("content"))

TABLES = {
    "cars": CARS,
    "listings": LISTINGS,
    "dealers": DEALERS,
    "salespeople": SALESPEOPLE,
    "coe_wide": COE_WIDE,
    "raw_pages": RAW_PAGES,
    "quote_requests": QUOTE_REQUESTS,
    "autofill_requests": AUTOFILL_REQUESTS,
    "listing_files": JSON_FILES,
    "master_files": JSON_FILES,
    "car_csv_files": CSV_FILES,
}
