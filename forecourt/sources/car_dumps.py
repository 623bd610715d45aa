"""Parse CSV dumps of older cars, stored one file per row, each with its own header.

Spark's CSV reader binds columns by position and ``from_csv`` takes a single record, so this module
splits the files into records and looks up fields by header name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.arrays import evaluate_once
from forecourt.functions.dates import parse_day_first_date, parse_year_first_date
from forecourt.functions.text import extract_all_matches, first_word, full_match_or_null

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?:\A\ufeff)?({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"


def _parse_text(field: Column) -> Column:
    return F.nullif(field, F.lit(""))


def _parse_number(field: Column) -> Column:
    return full_match_or_null(field, r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)").cast(
        "double"
    )


def _parse_stored_date(field: Column) -> Column:
    return parse_year_first_date(first_word(field))


def _parse_scrape_date(field: Column) -> Column:
    return parse_day_first_date(first_word(field))


_COLUMN_PARSERS = {
    "list_id": _parse_text,
    "list_title": _parse_text,
    "availability": _parse_text,
    "price": _parse_number,
    "mileage": _parse_number,
    "omv": _parse_number,
    "reg_date": _parse_stored_date,
    "date_posted": _parse_stored_date,
    "date_updated": _parse_stored_date,
    "date_scraped": _parse_scrape_date,
    "description": _parse_text,
}


def _fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        unquoted = F.regexp_replace(field, r'\A"((?:[^"]++|"")*+)"?', "$1")
        return F.when(
            field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
        ).otherwise(field)

    return F.transform(
        extract_all_matches(F.concat(F.lit(","), record), f",({_FIELD_PATTERN})", 1),
        unquote,
    )


def parse_dump_records(files: DataFrame) -> DataFrame:
    """Return one row per record with its raw text, ``fields`` and file ``header``. Blank lines are skipped."""
    lines = F.array_remove(
        extract_all_matches(F.col("content"), _RECORD_PATTERN, 1), ""
    )
    return (
        files.select("file_id", lines.alias("lines"))
        .withColumn("header", _fields(F.get("lines", 0)))
        .select(
            "file_id",
            "header",
            F.posexplode_outer("lines").alias("record_no", "record"),
        )
        .where(F.col("record_no") > 0)
        .withColumn("fields", evaluate_once(_fields(F.col("record"))))
    )


def parse_cars(records: DataFrame) -> DataFrame:
    """Parse the known columns of records whose field count matches the header. Invalid values become null."""

    def get_field(name: str) -> Column:
        return F.get("fields", F.array_position("header", name).cast("int") - 1).alias(
            name
        )

    return (
        records.where(F.size("fields") == F.size("header"))
        .select("file_id", *map(get_field, _COLUMN_PARSERS))
        .withColumns(
            {name: parser(F.col(name)) for name, parser in _COLUMN_PARSERS.items()}
        )
    )


def get_malformed_records(records: DataFrame) -> DataFrame:
    """Return the records to quarantine for having more or fewer fields than their header."""
    field_count_diff = F.size("fields") - F.size("header")
    reason = F.when(field_count_diff > 0, "too_many_fields").otherwise("too_few_fields")
    return records.where(field_count_diff != 0).select(
        "file_id", "record_no", reason.alias("reason"), "record"
    )
