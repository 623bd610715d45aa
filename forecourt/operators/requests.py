"""Validate submitted forms and derive model features from them.

An invalid request never fails a job. It gets a ``reject_reason`` and keeps only its ``request_id``.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions import tariffs
from forecourt.functions.dates import calendar_months, named_month_date, utc_date
from forecourt.functions.tariffs import COE_MONTHS, COE_YEARS, SHORT_RENEWAL_YEARS
from forecourt.functions.text import parse_decimal, trim_to_null, parse_integer
from forecourt.operators import catalog
from forecourt.operators.joins import join_lookup, with_membership
from forecourt.operators.steps import ColumnSteps, column_step
from forecourt.operators.valuation import with_premium
from forecourt.sources.schemas import ADVERT_OPTIONS

INTEGER_FIELDS = ("coe", "omv")
DECIMAL_FIELDS = ("mileage", "power", "engine_cap", "curb_weight")
REQUIRED_FIELDS = ("model", "reg_month", "reg_year", *INTEGER_FIELDS, *DECIMAL_FIELDS)
TYPED_FIELDS = (
    "model",
    "reg_month",
    "reg_year",
    "coe_extend",
    *INTEGER_FIELDS,
    "price",
    *DECIMAL_FIELDS,
    *ADVERT_OPTIONS,
)
DERIVED_FIELDS = (
    "veh_age_mths",
    "month_to_coe_expiry",
    "has_renewed_coe",
    "arf",
    "coe_rebate",
    "parf_rebate",
    "dereg_value",
    "dereg_dollars",
)

FIRST_YEAR, LAST_YEAR = 1000, 9999
DAYS_PER_YEAR = 365.25


def any_null(columns: Iterable[str | Column]) -> Column:
    """Return whether any of the given columns is null."""
    return reduce(or_, map(F.isnull, columns))


@column_step
def _trim_fields(names: tuple[str, ...]) -> ColumnSteps:
    yield {name: trim_to_null(F.col(name)) for name in names}


def _trim_string_columns(requests: DataFrame) -> DataFrame:
    return _trim_fields(
        requests,
        tuple(name for name, data_type in requests.dtypes if data_type == "string"),
    )


def _has_invalid_renewal() -> Column:
    return ~F.col("coe_extend").isin(str(SHORT_RENEWAL_YEARS), str(COE_YEARS))


def is_accepted() -> Column:
    """Return whether a validated request has no ``reject_reason``."""
    return F.isnull("reject_reason")


def reject(requests: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Set ``reject_reason`` on requests that match ``condition``, preserving any earlier reason."""
    return requests.withColumn(
        "reject_reason", F.coalesce("reject_reason", F.when(condition, reason))
    )


def build_response(requests: DataFrame, *columns: str) -> DataFrame:
    """Select ``request_id``, ``reject_reason`` and ``columns``, setting ``columns`` to null for rejected requests."""
    masked_exprs = (
        f"if(reject_reason IS NULL, {name}, NULL) AS {name}" for name in columns
    )
    return requests.selectExpr("request_id", "reject_reason", *masked_exprs)


def validate_quote_forms(requests: DataFrame, models: DataFrame) -> DataFrame:
    """Validate pricing requests, returning one row for each with ``requested_at`` and the ``TYPED_FIELDS``.

    ``models`` is a lookup of the models that can be priced. ``reg_month`` is zero-based, as in the form's menu.
    Requests are deduplicated after parsing, when the rows are much smaller.
    """
    parsed = _parse_quote_fields(_trim_string_columns(requests)).select(
        "request_id", "reject_reason", "requested_at", *TYPED_FIELDS
    )
    validated = reject(
        with_membership(parsed.distinct(), models, "on_menu"),
        ~F.col("on_menu"),
        "unknown_model",
    )
    return build_response(validated, "requested_at", *TYPED_FIELDS)


@column_step
def _parse_quote_fields() -> ColumnSteps:
    yield {
        "lacks_field": any_null(REQUIRED_FIELDS),
        "states_price": F.isnotnull("price"),
        "bad_renewal": _has_invalid_renewal(),
    }
    yield {
        **{
            name: parse_integer(F.col(name)).cast("int")
            for name in ("reg_month", "reg_year", "coe_extend")
        },
        **{name: parse_integer(F.col(name)) for name in (*INTEGER_FIELDS, "price")},
        **{name: parse_decimal(F.col(name)) for name in DECIMAL_FIELDS},
        **{name: F.col(name).eqNullSafe("1").cast("int") for name in ADVERT_OPTIONS},
    }
    has_invalid_price = F.col("states_price") & F.isnull("price")
    has_valid_date = F.col("reg_month").between(0, 11) & F.col("reg_year").between(
        FIRST_YEAR, LAST_YEAR
    )
    yield {
        "reject_reason": F.when(F.col("lacks_field"), "missing_field")
        .when(
            any_null([*INTEGER_FIELDS, *DECIMAL_FIELDS]) | has_invalid_price,
            "bad_number",
        )
        .when(~has_valid_date.eqNullSafe(True), "bad_date")
        .when(F.col("bad_renewal"), "bad_renewal")
    }


def get_rejected_forms(requests: DataFrame, validated: DataFrame) -> DataFrame:
    """Return the rejected requests as submitted, with their ``reject_reason``, for quarantine."""
    return requests.distinct().join(
        validated.where(~is_accepted()).select("request_id", "reject_reason"),
        "request_id",
    )


@column_step
def with_derived_fields(day_count_years: bool = False) -> ColumnSteps:
    """Add ``DERIVED_FIELDS`` to validated requests, as of each request's month rather than the current date.

    ``day_count_years`` computes COE expiry with 365.25-day years instead of calendar years, for
    comparison with results calculated that way. This makes expiry a month early for many cars.
    """
    request_date = utc_date(F.col("requested_at"))
    reg_date = F.make_date("reg_year", F.col("reg_month") + 1, F.lit(1))
    is_renewed = F.isnotnull("coe_extend")
    total_coe_years = COE_YEARS + F.coalesce("coe_extend", F.lit(0))
    if day_count_years:
        expiry_date = F.date_add(
            reg_date, (total_coe_years * DAYS_PER_YEAR).cast("int")
        )
    else:
        expiry_date = F.add_months(reg_date, total_coe_years * 12)
    term_months = F.coalesce(F.col("coe_extend") * 12, F.lit(COE_MONTHS))
    total_rebate = F.col("coe_rebate") + F.col("parf_rebate")
    yield {
        "veh_age_mths": calendar_months(request_date, reg_date),
        "month_to_coe_expiry": calendar_months(expiry_date, request_date),
        "has_renewed_coe": is_renewed.cast("int"),
        "arf": tariffs.arf_from_omv(F.col("omv")),
    }
    yield {
        "coe_rebate": tariffs.coe_rebate(
            F.col("coe"), F.col("month_to_coe_expiry"), term_months
        ),
        "parf_rebate": tariffs.parf_rebate(
            F.col("arf"), F.floor(F.col("veh_age_mths") / 12), is_renewed
        ),
    }
    yield {
        "dereg_value": total_rebate,
        "dereg_dollars": tariffs.whole_dollars(total_rebate),
    }


def with_implied_value(requests: DataFrame) -> DataFrame:
    """Reject requests without a ``price``, and add ``value``, the price minus the deregistration value."""
    validated = reject(requests, F.isnull("price"), "no_price")
    return validated.withColumn("value", F.col("price") - F.col("dereg_dollars"))


def asking_price_bands(requests: DataFrame, half_width: int) -> DataFrame:
    """Build a ``price`` +/- ``half_width`` band for each request with a valid price, ignoring its other fields."""
    price = F.col("price")
    return (
        requests.select("request_id", parse_integer(F.trim(price)).alias("price"))
        .dropna()
        .distinct()
        .select(
            "request_id",
            (price - half_width).alias("price_lower"),
            (price + half_width).alias("price_upper"),
        )
    )


def validate_autofill_forms(
    requests: DataFrame, cars: DataFrame, premiums: DataFrame
) -> DataFrame:
    """Validate autofill requests, returning one row for each with its model's median specifications and ``est_coe``.

    ``reg_month`` is a month name here. A renewed COE is treated as purchased ten years after registration.
    """
    key = F.struct(*catalog.ENTRY_KEY).alias("entry")
    menu_cars = join_lookup(
        cars.select("*", key),
        catalog.get_menu_entries(cars).select(key),
        "entry",
        "left_semi",
    )
    median_specs = (
        catalog.compute_specification_medians(menu_cars)
        .select("*", key)
        .drop(*catalog.ENTRY_KEY)
    )
    reg_date = F.col("registered")
    reason = (
        F.when(any_null(["model", "brand", "reg_month", "reg_year"]), "missing_field")
        .when(F.isnull(reg_date) | (F.year(reg_date) < FIRST_YEAR), "bad_date")
        .when(_has_invalid_renewal(), "bad_renewal")
        .when(F.isnull("adverts"), "unknown_model")
    )
    coe_date = F.nvl2("coe_extend", F.add_months(reg_date, COE_MONTHS), reg_date)
    premium_paid = tariffs.premium_paid(
        F.col("premium"), F.col("coe_extend") == str(SHORT_RENEWAL_YEARS)
    )
    return (
        _trim_string_columns(requests)
        .distinct()
        .select("*", key)
        .transform(join_lookup, median_specs, "entry", "left")
        .drop("entry")
        .withColumn(
            "registered",
            named_month_date(F.concat_ws("-", F.lit("1"), "reg_month", "reg_year")),
        )
        .withColumns(
            {
                "reject_reason": reason,
                "coe_my_cat": tariffs.premium_key(coe_date, F.col("est_engine_cap")),
            }
        )
        .transform(with_premium, premiums)
        .withColumn("est_coe", tariffs.nearest_dollar(premium_paid))
    )
