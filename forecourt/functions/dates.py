"""Date parsing and calendar-month arithmetic, independent of the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.text import full_match_or_null

_YEAR = r"(?!0000)[0-9]{4}"
_DAY_OR_MONTH = r"[0-9]{1,2}"
_SECONDS_PER_DAY = 86_400


def named_month_date(text: Column) -> Column:
    """Parse dates like ``05-Mar-2008`` or ``5-mar-2008``; return null for other formats and invalid dates."""
    return F.try_to_date(
        full_match_or_null(text, rf"{_DAY_OR_MONTH}-[A-Za-z]{{3}}-{_YEAR}"),
        "d-MMM-yyyy",
    )


def parse_day_first_date(text: Column) -> Column:
    """Parse dates like ``31-01-2018``, with or without zero padding."""
    return F.try_to_date(
        full_match_or_null(text, f"{_DAY_OR_MONTH}-{_DAY_OR_MONTH}-{_YEAR}"), "d-M-yyyy"
    )


def parse_year_first_date(text: Column) -> Column:
    """Parse dates like ``2018-01-31``, with or without zero padding."""
    return F.try_to_date(
        full_match_or_null(text, f"{_YEAR}-{_DAY_OR_MONTH}-{_DAY_OR_MONTH}"), "yyyy-M-d"
    )


def parse_month_start(text: Column) -> Column:
    """Parse a month like ``03/2028`` or ``3/2028`` and return its first day."""
    return F.try_to_date(full_match_or_null(text, f"{_DAY_OR_MONTH}/{_YEAR}"), "M/yyyy")


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: Column) -> Column:
    """Return the timestamp of midnight UTC at the start of ``day``."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * _SECONDS_PER_DAY)


def calendar_months(later: Column, earlier: Column) -> Column:
    """Count the month boundaries between two dates. Unlike ``months_between``, this ignores the day of month."""
    return calendar_year_diff(later, earlier) * 12 + F.month(later) - F.month(earlier)


def calendar_year_diff(later: Column, earlier: Column) -> Column:
    """Count the year boundaries between two dates."""
    return F.year(later) - F.year(earlier)
