"""COE terms, road tax and rebates for stored cars, as of the advert's posting date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions import tariffs
from forecourt.functions.arrays import bind
from forecourt.functions.dates import (
    calendar_months,
    calendar_year_diff,
    parse_month_start,
)
from forecourt.functions.tariffs import COE_MONTHS, SHORT_RENEWAL_YEARS, RoadTaxSchedule
from forecourt.operators.steps import ColumnSteps, column_step
from forecourt.sources.schemas import COE_CATEGORIES

# Title substrings that indicate a renewed COE, keyed by flag column.
RENEWAL_NOTES = {
    "has_5yr_coe": "New 5-yr COE",
    "has_10yr_coe": "New 10-yr COE",
    "has_coe_date": "COE till",
}

# Category flags used downstream. These columns are always created, even if no advert has the label.
CATEGORY_FLAGS = (
    "is_coe_car",
    "is_low_mileage_car",
    "is_premium_ad_car",
    "is_direct_owner_sale",
    "is_consignment_car",
)

_COE_EXPIRY_PATTERN = f"{RENEWAL_NOTES['has_coe_date']} ([0-9]+/[0-9]+)?"


def unpivot_premiums(wide_df: DataFrame) -> DataFrame:
    """One row per month and category, keyed like ``Mar-2012-CAT_A``. Null premiums keep their rows."""
    categories = [F.col(name).alias(name.upper()) for name in COE_CATEGORIES]
    return wide_df.unpivot(
        ["bid_month", "bid_year"], categories, "coe_cat", "value"
    ).select(
        F.concat_ws("-", "bid_month", "bid_year", "coe_cat").alias("coe_my_cat"),
        "coe_cat",
        "value",
    )


@column_step
def with_category_flags() -> ColumnSteps:
    """Add ``flags``, a sorted array with a flag name per category label, and the 0/1 ``CATEGORY_FLAGS`` columns."""

    def build_standard_flags(labels: Column) -> Column:
        return F.struct(
            *(
                F.contains(labels, F.lit(f"X{flag}X")).cast("int").alias(flag)
                for flag in CATEGORY_FLAGS
            )
        )

    # "X" cannot occur in lowercased text, so it is a safe delimiter. Each flag is then a substring check.
    padded = F.lower(
        F.concat(F.lit(", "), F.coalesce("category", F.lit("")), F.lit(", "))
    )
    delimited = F.replace(
        F.replace(padded, F.lit(", "), F.lit("Xis_")), F.lit(" "), F.lit("_")
    )
    flag_names = F.array_except(F.split(delimited, "X"), F.lit(["", "is_"]))
    yield {
        "flags": F.sort_array(flag_names),
        "standard_flags": bind(delimited, build_standard_flags),
    }
    yield {flag: F.col("standard_flags")[flag] for flag in CATEGORY_FLAGS}


@column_step
def with_coe_terms() -> ColumnSteps:
    """Add the vehicle age, COE renewal flags, COE expiry and the join key for the premium lookup.

    The COE purchase month is the posting month for a new renewal, ten years after registration for
    an earlier renewal, and the registration month for an original COE.
    """
    date_posted = F.col("date_posted")
    reg_date = F.col("reg_date")
    title = F.coalesce("list_title", F.lit(""))
    has_5yr_coe, has_10yr_coe, has_prior_renewal = map(F.col, RENEWAL_NOTES)
    original_expiry = F.add_months(reg_date, COE_MONTHS)
    expiry_date = (
        F.when(has_5yr_coe, F.add_months(date_posted, 12 * SHORT_RENEWAL_YEARS))
        .when(has_10yr_coe, F.add_months(date_posted, COE_MONTHS))
        .when(
            has_prior_renewal,
            parse_month_start(F.regexp_extract(title, _COE_EXPIRY_PATTERN, 1)),
        )
        .otherwise(original_expiry)
    )
    purchase_date = (
        F.when(has_5yr_coe | has_10yr_coe, date_posted)
        .when(has_prior_renewal, original_expiry)
        .otherwise(reg_date)
    )
    yield {flag: title.contains(note) for flag, note in RENEWAL_NOTES.items()}
    yield {
        "veh_age": calendar_year_diff(date_posted, reg_date),
        "veh_age_mths": calendar_months(date_posted, reg_date),
        "has_renewed_coe": has_5yr_coe | has_10yr_coe | has_prior_renewal,
        "coe_expiry_date": expiry_date,
        "coe_my_cat": tariffs.premium_key(purchase_date, F.col("engine_cap")),
    }
    yield {
        "month_to_coe_expiry": calendar_months(F.col("coe_expiry_date"), date_posted)
    }


def with_premium(rows: DataFrame, premiums: DataFrame) -> DataFrame:
    """Add ``premium`` with a left join on ``coe_my_cat``. It is null if the month has no premium.

    The premium table is broadcast because it has only five rows per month, regardless of the number of cars.
    """
    return rows.join(
        F.broadcast(premiums.select("coe_my_cat", F.col("value").alias("premium"))),
        "coe_my_cat",
        "left",
    )


def fill_coe(
    cars: DataFrame, premiums: DataFrame, halve_all: bool = False
) -> DataFrame:
    """Impute missing ``coe`` values from the purchase month's premium. Requires :func:`with_coe_terms`.

    ``halve_all`` halves every imputed premium, for comparison with results calculated that way.
    """
    premium_paid = tariffs.premium_paid(
        F.col("premium"), F.lit(True) if halve_all else F.col("has_5yr_coe")
    )
    return (
        with_premium(cars, premiums)
        .withColumn("coe", F.coalesce("coe", premium_paid))
        .drop("premium")
    )


@column_step
def fill_road_tax(schedule: RoadTaxSchedule = RoadTaxSchedule()) -> ColumnSteps:
    """Impute missing ``road_tax`` values from engine capacity and vehicle age at posting."""
    age = calendar_year_diff(F.col("date_posted"), F.col("reg_date"))
    yield {
        "road_tax": F.coalesce(
            "road_tax", tariffs.road_tax(F.col("engine_cap"), age, schedule)
        )
    }


@column_step
def fill_dereg_value() -> ColumnSteps:
    """Add the COE and PARF rebates, and impute missing ``dereg_value`` values with their sum.

    Requires :func:`with_category_flags` and :func:`with_coe_terms`.
    """
    term_months = F.when(F.col("has_5yr_coe"), 12 * SHORT_RENEWAL_YEARS).otherwise(
        COE_MONTHS
    )
    yield {
        "coe_rebate": tariffs.coe_rebate(
            F.col("coe"), F.col("month_to_coe_expiry"), term_months
        ),
        "parf_rebate": tariffs.parf_rebate(
            F.col("arf"), F.col("veh_age"), F.col("is_coe_car") == 1
        ),
    }
    yield {
        "dereg_value": F.coalesce(
            "dereg_value", F.col("coe_rebate") + F.col("parf_rebate")
        )
    }
