"""Parse a variable-length list of labelled text cells into typed car columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.dates import named_month_date
from forecourt.functions.text import (
    before_bracket,
    has_value,
    loose_number,
    full_match_or_null,
)
from forecourt.sources.schemas import (
    CAR_NUMERIC_COLUMNS,
    CAR_STRING_COLUMNS,
    REGISTRATION_DATES,
)

TYPED_LABELS = (
    *CAR_STRING_COLUMNS,
    *CAR_NUMERIC_COLUMNS,
    "manufactured",
    *REGISTRATION_DATES,
)

# These cells include a second value in parentheses, e.g. "110.0 kW (147 bhp)".
_DUAL_VALUE_LABELS = ("power", "mileage")

# Multi-word brand names, keyed by the first word of the advert title.
MULTI_WORD_BRANDS = {"Land": "Land Rover"}


def drop_placeholder_cells(cells: Column) -> Column:
    """Return a map from label to cell, excluding placeholders. Labels in ``cells`` must be unique."""
    populated = F.filter(cells, lambda entry: has_value(entry["cell"]))
    return F.map_from_entries(
        F.transform(populated, lambda entry: F.struct(entry["label"], entry["cell"]))
    )


def parse_typed_columns(cell_map: Column) -> dict[str, Column]:
    """Parse the ``TYPED_LABELS`` columns from :func:`drop_placeholder_cells` output. Unparseable cells become null."""

    def parse_number(label: str) -> Column:
        return loose_number(
            before_bracket(cell_map[label])
            if label in _DUAL_VALUE_LABELS
            else cell_map[label]
        )

    return {
        **{label: cell_map[label] for label in CAR_STRING_COLUMNS},
        **{label: parse_number(label) for label in CAR_NUMERIC_COLUMNS},
        "manufactured": full_match_or_null(cell_map["manufactured"], "[0-9]{4}").cast(
            "int"
        ),
        **{
            label: named_month_date(F.trim(before_bracket(cell_map[label])))
            for label in REGISTRATION_DATES
        },
    }


def get_unmapped_cells(cell_map: Column) -> Column:
    """Return the cells that do not map to a typed column, sorted by label."""
    unmapped = F.map_filter(cell_map, lambda label, _: ~label.isin(*TYPED_LABELS))
    return F.sort_array(
        F.map_entries(unmapped).cast("array<struct<label: string, cell: string>>")
    )


def expand_brand_name(word: Column) -> Column:
    """Map the first word of a title to the full brand name."""
    return F.coalesce(
        *(F.when(word == prefix, brand) for prefix, brand in MULTI_WORD_BRANDS.items()),
        word,
    )
