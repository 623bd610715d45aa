"""Data quality reports on the stored tables and the rows excluded from training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators import cleaning, eligibility
from forecourt.operators.joins import join_lookup, with_membership
from forecourt.runtime import create_local_dataframe, materialize

KEPT = "kept"

# Possible outcomes of the training filters for a stored row, in rule evaluation order.
OUTCOMES = (
    "no_model",
    "rare_model",
    "too_old",
    "no_price",
    "no_reg_date",
    "off_peak",
    "no_arf",
    "never_sold",
    "no_dereg_value",
    "no_value",
    "incomplete",
    KEPT,
)


def with_outcome(
    cars: DataFrame, premiums: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Label each stored row with the first matching entry in ``OUTCOMES``, preserving its original values.

    A row is incomplete if any of ``features`` is still null after imputation. Valuations are computed
    once and materialized to a scratch table, so the result is cheap to reuse.
    """
    exclusion_reason = F.when(F.isnull("model"), "no_model").when(
        F.isnull("has_sold"), "rare_model"
    )
    for name, rule in eligibility.validity_rules().items():
        exclusion_reason = exclusion_reason.when(~rule.eqNullSafe(True), name)
    flagged = join_lookup(
        cars, eligibility.frequent_models(cars), "model", "left"
    ).withColumns(
        {
            "breach": exclusion_reason.when(~F.col("has_sold"), "never_sold"),
            "stored": F.struct(*cleaning.IMPUTED_COLUMNS),
        }
    )
    derived_cols = ["value", "veh_age_mths", "is_low_mileage_car", *features]
    required_cols = dict.fromkeys([*cars.columns, "breach", "stored", *derived_cols])
    eligible = cleaning.with_value(flagged.where(F.isnull("breach")), premiums).select(
        *required_cols
    )
    valued = materialize(
        eligible.unionByName(
            flagged.where(F.isnotnull("breach")), allowMissingColumns=True
        )
    )

    imputed = cleaning.fill_mileage(valued, fitted_on=valued.where(F.col("value") > 0))
    outcome = (
        F.when(F.isnull("value"), "no_dereg_value")
        .when(F.col("value") <= 0, "no_value")
        .when(F.greatest(*map(F.isnull, features)), "incomplete")
        .otherwise(KEPT)
    )
    original_cols = [
        f"stored.{name}" if name in cleaning.IMPUTED_COLUMNS else name
        for name in cars.columns
    ]
    return imputed.select(
        *original_cols, F.coalesce("breach", outcome).alias("outcome")
    )


def count_outcomes(outcomes: DataFrame) -> DataFrame:
    """Count rows and distinct adverts per outcome, including zero counts. ``step_no`` starts at 1."""
    steps = create_local_dataframe(
        outcomes.sparkSession,
        "step_no int, outcome string",
        [range(1, len(OUTCOMES) + 1), OUTCOMES],
    )
    counts = outcomes.groupBy("outcome").agg(
        F.count("*").alias("n_rows"), F.count_distinct("list_id").alias("adverts")
    )
    return (
        steps.join(counts, "outcome", "left")
        .fillna(0)
        .select("step_no", "outcome", "n_rows", "adverts")
    )


def find_inconsistencies(
    listings: DataFrame, cars: DataFrame, dealers: DataFrame
) -> DataFrame:
    """Return one row per advert and failed cross-table consistency check.

    Unioning listings and cars and aggregating once takes a single shuffle, with duplicates combined map-side.
    """
    known_dealers = dealers.select(
        "dealer_id", F.lit(True).alias("dealer_known")
    ).distinct()
    flagged_listings = join_lookup(listings, known_dealers, "dealer_id", "left").fillna(
        False, ["dealer_known"]
    )
    unioned = flagged_listings.select(
        "list_id", "dealer_id", "dealer_known"
    ).unionByName(
        cars.select("list_id", "availability", F.lit(True).alias("is_car")),
        allowMissingColumns=True,
    )
    checks = {
        "listing_without_car": F.count("is_car") == 0,
        "car_without_listing": F.count("dealer_known") == 0,
        "several_dealers": F.min("dealer_id") != F.max("dealer_id"),
        "unknown_dealer": ~F.bool_and("dealer_known"),
        "repeated_car": F.count("is_car") > 1,
        "status_conflict": F.bool_or(eligibility.is_sold())
        & F.bool_or(eligibility.is_on_sale()),
    }
    violations = F.array(
        *(F.when(condition, name) for name, condition in checks.items())
    )
    per_advert = unioned.groupBy("list_id").agg(violations.alias("found"))
    return per_advert.select("list_id", F.explode("found").alias("problem")).dropna()


def count_duplicates(original: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Count rows per ``dealer_id`` before and after deduplication."""
    rows_before = original.groupBy("dealer_id").agg(F.count("*").alias("rows_before"))
    return rows_before.join(
        deduplicated.groupBy("dealer_id").agg(F.count("*").alias("rows_after")),
        "dealer_id",
    )


def summarize_refreshed_market(
    cars: DataFrame, added: DataFrame, updated: DataFrame
) -> DataFrame:
    """Summarize stock and sales per model, with counts of rows matching the ``added`` and ``updated`` lookups."""
    return (
        cars.where(F.isnotnull("model"))
        .transform(with_membership, added.select("list_id"), "added")
        .transform(with_membership, updated.select("list_id"), "updated")
        .groupBy("model")
        .agg(
            F.count_if(eligibility.is_on_sale()).alias("n_available"),
            F.count_if(eligibility.is_sold()).alias("n_sold"),
            F.count_if("added").alias("n_added"),
            F.count_if("updated").alias("n_updated"),
            F.avg(F.when(eligibility.is_sold(), F.col("days_to_sell"))).alias(
                "mean_days_to_sell"
            ),
        )
    )
