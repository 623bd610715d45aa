"""The cleaning job and a standalone report for each cleaning rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.models.datasets import VALUE_NUMERICS
from forecourt.operators import audit, cleaning, eligibility, valuation
from forecourt.plans.inputs import JobInputs
from forecourt.runtime import materialize
from forecourt.sources.csv_tables import read_premiums_csv
from forecourt.sources.tables import read_table
from forecourt.sources.versions import publish_table


def _with_missing_flag(rows: DataFrame, column: str) -> DataFrame:
    return rows.withColumn("was_missing", F.isnull(column))


def _build_imputation_report(
    rows: DataFrame, column: str, *extra_cols: str
) -> DataFrame:
    return rows.select(
        "list_id",
        *extra_cols,
        column,
        (F.col("was_missing") & F.isnotnull(column)).alias("was_filled"),
    )


def clean_cars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``cleaned_cars``: eligible adverts priced above their deregistration value, with missing values imputed."""
    return publish_table(out_dir, "cleaned_cars", JobInputs(spark, data_dir).cleaned)


def eligibility_funnel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the stored cars that each rule filters out before training, and write those rows to ``removed``."""
    inputs = JobInputs(spark, data_dir)
    outcomes = audit.with_outcome(inputs.cars, inputs.premiums, VALUE_NUMERICS)
    publish_table(out_dir, "removed", outcomes.where(F.col("outcome") != audit.KEPT))
    return audit.count_outcomes(outcomes)


def quality_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return adverts of any model that pass the quality checks: recent, validly priced, registered and not off-peak."""
    return read_table(spark, data_dir, "cars").where(eligibility.is_sound())


def frequent_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return models with more than ten adverts, flagging those with a sold advert that passes the quality checks."""
    return eligibility.frequent_models(read_table(spark, data_dir, "cars"))


def eligible_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the adverts eligible for modelling: valid rows of frequent models with at least one sale."""
    return eligibility.select_eligible(read_table(spark, data_dir, "cars"))


def group_mean_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute eligible cars' power, depreciation, weight, owner count and fuel type using group means and defaults."""
    imputed = cleaning.fill_defaults(
        cleaning.fill_group_means(eligible_cars(spark, data_dir))
    )
    return imputed.select(
        "list_id",
        "brand",
        "type_of_veh",
        "power",
        "depreciation",
        "curb_weight",
        "no_of_owners",
        "fuel_type",
    )


def category_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each advert's category labels as flags."""
    flagged = valuation.with_category_flags(read_table(spark, data_dir, "cars"))
    return flagged.select("list_id", "flags", *valuation.CATEGORY_FLAGS)


def coe_unpivot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Unpivot premiums from the stored table or a CSV file and write ``coe_long``, keyed by month and category."""
    wide_df = (
        read_premiums_csv(spark, csv_path)
        if csv_path
        else read_table(spark, data_dir, "coe_wide")
    )
    return publish_table(out_dir, "coe_long", valuation.unpivot_premiums(wide_df))


def coe_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each car's age, COE renewal flags, COE expiry and the join key for the premium lookup."""
    return valuation.with_coe_terms(read_table(spark, data_dir, "cars")).select(
        "list_id",
        "veh_age",
        "veh_age_mths",
        *valuation.RENEWAL_NOTES,
        "has_renewed_coe",
        "coe_expiry_date",
        "month_to_coe_expiry",
        "coe_my_cat",
    )


def coe_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each car's COE price, imputing missing values from the purchase month's premium."""
    inputs = JobInputs(spark, data_dir)
    imputed = valuation.fill_coe(
        valuation.with_coe_terms(_with_missing_flag(inputs.cars, "coe")),
        inputs.premiums,
    )
    return _build_imputation_report(imputed, "coe", "coe_my_cat")


def road_tax_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each car's road tax, imputing missing values from engine capacity and age."""
    imputed = valuation.fill_road_tax(
        _with_missing_flag(read_table(spark, data_dir, "cars"), "road_tax")
    )
    return _build_imputation_report(imputed, "road_tax")


def dereg_value_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each car's COE and PARF rebates and its deregistration value, imputed as their sum if missing."""
    inputs = JobInputs(spark, data_dir)
    return (
        inputs.cars.transform(valuation.with_category_flags)
        .transform(valuation.with_coe_terms)
        .transform(valuation.fill_coe, inputs.premiums)
        .transform(valuation.fill_dereg_value)
        .select("list_id", "coe_rebate", "parf_rebate", "dereg_value")
    )


def impute_mileage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned car's mileage, imputing missing values from age and the low-mileage flag."""
    predictors = ("veh_age_mths", "is_low_mileage_car")
    cars = materialize(
        JobInputs(spark, data_dir).cleaned.select("list_id", *predictors, "mileage")
    )
    return _build_imputation_report(
        cleaning.fill_mileage(_with_missing_flag(cars, "mileage")),
        "mileage",
        *predictors,
    )
