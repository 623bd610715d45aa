"""Impute missing values in stored cars. Existing numeric values are never overwritten."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.text import first_word
from forecourt.operators import valuation
from forecourt.operators.eligibility import select_eligible
from forecourt.operators.joins import materialize_lookup
from forecourt.operators.steps import ColumnSteps, column_step
from forecourt.sources.schemas import CAR_NUMERIC_COLUMNS

# Maps each grouping column to the columns imputed with the group mean.
MEAN_IMPUTATION_GROUPS = {
    "brand": ("power", "depreciation"),
    "type_of_veh": ("curb_weight",),
}

DEFAULT_OWNERS = 1.0
DEFAULT_FUEL, DIESEL = "Petrol", "Diesel"

# All stored columns that an imputation step can modify.
IMPUTED_COLUMNS = (
    "power",
    "depreciation",
    "curb_weight",
    "no_of_owners",
    "fuel_type",
    "coe",
    "road_tax",
    "dereg_value",
    "mileage",
)

CLEANED_COLUMNS = (
    "list_id",
    "model",
    "brand",
    "availability",
    "type_of_veh",
    "fuel_type",
    *CAR_NUMERIC_COLUMNS,
    "manufactured",
    "days_to_sell",
    "veh_age",
    "veh_age_mths",
    "month_to_coe_expiry",
    "has_renewed_coe",
    *valuation.CATEGORY_FLAGS,
    "coe_rebate",
    "parf_rebate",
    "value",
)


def fill_group_means(cars: DataFrame) -> DataFrame:
    """Impute the ``MEAN_IMPUTATION_GROUPS`` columns. Nulls remain if the key is null or the group has no values.

    A single aggregation computes the means for all groupings. Joining them back avoids the shuffle
    of ``cars`` that a window partitioned by brand would require.
    """
    keys = list(MEAN_IMPUTATION_GROUPS)
    mean_exprs = [
        F.avg(name).alias(f"mean_{name}")
        for names in MEAN_IMPUTATION_GROUPS.values()
        for name in names
    ]
    means = materialize_lookup(
        cars.groupingSets([[key] for key in keys], *keys).agg(*mean_exprs)
    )
    imputed = cars
    for key, names in MEAN_IMPUTATION_GROUPS.items():
        group_means = means.where(F.isnotnull(key)).select(
            key, *(f"mean_{name}" for name in names)
        )
        fill_exprs = {name: F.coalesce(name, f"mean_{name}") for name in names}
        imputed = imputed.join(group_means, key, "left").withColumns(fill_exprs)
    return imputed.selectExpr(*cars.columns)


@column_step
def fill_defaults() -> ColumnSteps:
    """Default missing values to one owner and petrol, and strip the emission class from diesel fuel types."""
    fuel = F.coalesce("fuel_type", F.lit(DEFAULT_FUEL))
    yield {
        "no_of_owners": F.coalesce("no_of_owners", F.lit(DEFAULT_OWNERS)),
        "fuel_type": F.when(first_word(fuel) == DIESEL, DIESEL).otherwise(fuel),
    }


def with_value(eligible: DataFrame, premiums: DataFrame) -> DataFrame:
    """Run all imputation steps except mileage and add ``value``: asking price minus deregistration value."""
    return (
        eligible.transform(fill_group_means)
        .transform(fill_defaults)
        .transform(valuation.with_category_flags)
        .transform(valuation.with_coe_terms)
        .transform(valuation.fill_coe, premiums)
        .transform(valuation.fill_road_tax)
        .transform(valuation.fill_dereg_value)
        .withColumn("value", F.col("price") - F.col("dereg_value"))
    )


def clean(cars: DataFrame, premiums: DataFrame) -> DataFrame:
    """Impute missing values for eligible cars and keep those with a positive ``value``."""
    return (
        with_value(select_eligible(cars), premiums)
        .selectExpr(*CLEANED_COLUMNS)
        .where(F.col("value") > 0)
    )


def fill_mileage(cleaned: DataFrame, fitted_on: DataFrame | None = None) -> DataFrame:
    """Impute missing ``mileage`` by linear regression on age, fitted per ``is_low_mileage_car`` group.

    Groups with fewer than two distinct ages fall back to the global fit. Predictions are not
    clamped. The regressions are fitted in one pass over ``fitted_on``, which defaults to ``cleaned``.
    """
    age = F.col("veh_age_mths")
    low_mileage = F.col("is_low_mileage_car")
    fits = (
        (cleaned if fitted_on is None else fitted_on)
        .dropna(subset=["mileage", "veh_age_mths"])
        .rollup(low_mileage)
        .agg(
            F.regr_intercept("mileage", age).alias("intercept"),
            F.regr_slope("mileage", age).alias("slope"),
            (F.min(age) < F.max(age)).alias("has_line"),
        )
        .where("has_line")
    )
    fits_by_group = {fit.is_low_mileage_car: fit for fit in fits.collect()}

    def predict(group: int) -> Column:
        group_fit = fits_by_group.get(group) or fits_by_group.get(None)
        return group_fit.intercept + group_fit.slope * age if group_fit else F.lit(None)

    return cleaned.withColumn(
        "mileage",
        F.coalesce(
            "mileage", F.when(low_mileage == 1, predict(1)).otherwise(predict(0))
        ),
    )
