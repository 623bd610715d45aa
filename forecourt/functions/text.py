"""Cleaning and type conversion for page cells and form fields. Invalid input gives null, never an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.arrays import bind

# Placeholders that the portal displays for missing values.
MISSING_VALUE_PLACEHOLDERS = ("-", "N.A.")

# Static Java methods bundled with Spark, for two operations that have no Spark SQL built-in.
_UNESCAPE_HTML = ("org.apache.commons.text.StringEscapeUtils", "unescapeHtml4")
_DECOMPOSE = ("com.ibm.icu.text.Normalizer", "decompose")

# Matches the start of a numeric reference that may exceed the Unicode range, which would make the decoder fail.
_OUT_OF_RANGE_REFERENCE = (
    r"&(?=#0*+(?:[0-9]{7}|[xX]0*+(?!10[0-9a-fA-F]{4};)[0-9a-fA-F]{6}))"
)


def full_match_or_null(text: Column, pattern: str) -> Column:
    """Return ``text`` if it fully matches ``pattern``, otherwise null."""
    return F.when(F.rlike(text, F.lit(rf"\A(?:{pattern})\z")), text)


def extract_all_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Extract the given capture group from every match, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def split_part(text: Column, separator: str, index: int) -> Column:
    """Split ``text`` on a regex and return the part at zero-based ``index``, or null if out of range."""
    return F.get(F.split(text, separator), index)


def first_word(text: Column) -> Column:
    """Return the text before the first space."""
    return F.substring_index(text, " ", 1)


def before_bracket(text: Column) -> Column:
    """Return the text before the first opening or closing parenthesis."""
    return F.regexp_extract(text, r"\A[^()]*", 0)


def decode_entities(text: Column) -> Column:
    """Decode numeric character references and XHTML named entities."""

    def decode(raw: Column) -> Column:
        ampersand, escaped = F.lit("&"), F.lit("&amp;")
        sanitised = F.regexp_replace(
            F.replace(raw, F.lit("&apos;"), F.lit("'")),
            _OUT_OF_RANGE_REFERENCE,
            escaped,
        )
        decoded = F.reflect(*map(F.lit, _UNESCAPE_HTML), sanitised)
        has_other_entities = F.contains(F.replace(raw, escaped), ampersand)
        return F.when(has_other_entities, decoded).otherwise(
            F.replace(raw, escaped, ampersand)
        )

    return bind(text, decode)


def nfkd(text: Column) -> Column:
    """Apply Unicode compatibility decomposition (NFKD), which converts non-breaking spaces to regular ones."""
    return bind(
        text,
        lambda raw: F.when(
            F.isnotnull(raw), F.reflect(*map(F.lit, _DECOMPOSE), raw, F.lit(True))
        ),
    )


def to_column_name(label: Column) -> Column:
    """Convert a page label to a column name: ``No. of Owners`` becomes ``no_of_owners``."""
    return F.replace(F.lower(F.replace(label, F.lit("."))), F.lit(" "), F.lit("_"))


def has_value(cell: Column) -> Column:
    """Check that a cell is not a missing-value placeholder. An empty string counts as a value."""
    return ~cell.isin(*MISSING_VALUE_PLACEHOLDERS)


def loose_number(cell: Column) -> Column:
    """Parse a number from a cell's digits and dots: ``$68,800`` becomes 68800. Minus signs are dropped."""
    return F.regexp_replace(cell, r"[^0-9.]+", "").try_cast("double")


def trim_to_null(text: Column) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def parse_integer(field: Column) -> Column:
    """Parse an optional minus sign and up to nine digits as a long."""
    return full_match_or_null(field, r"-?[0-9]{1,9}").cast("long")


def parse_decimal(field: Column) -> Column:
    """Parse a number with an optional fractional part as a double."""
    return full_match_or_null(field, r"-?[0-9]{1,9}(?:\.[0-9]+)?").cast("double")
