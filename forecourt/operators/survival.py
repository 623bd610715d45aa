"""Survival analysis of time to sale, treating unsold adverts as right-censored."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.operators.eligibility import is_on_sale, is_sold


def compute_advert_durations(cars: DataFrame, as_of: date) -> DataFrame:
    """Return each advert's ``model``, ``sold`` flag and ``day_no``, the days until sale or, if unsold, ``as_of``.

    Adverts that are neither sold nor on sale, or have no duration, are dropped. Negative durations are clamped to 0.
    """
    days = F.when(is_sold(), F.col("days_to_sell")).when(
        is_on_sale(), F.datediff(F.lit(as_of), "date_posted")
    )
    day_no = F.greatest(days, F.lit(0)).alias("day_no")
    return cars.where(F.isnotnull(days)).select(
        "model", is_sold().alias("sold"), day_no
    )


def compute_sale_curves(durations: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate of ``share_sold`` at each observed duration, market-wide and per model.

    A single aggregation computes daily counts for both scopes, so the windows process one row per day
    regardless of how many adverts a group has.
    """
    is_market_scope = F.grouping("model") == 1
    daily_counts = durations.groupingSets(
        [["model", "day_no"], ["day_no"]], "model", "day_no"
    ).agg(
        F.when(is_market_scope, "market").otherwise("model").alias("scope"),
        F.count_if("sold").alias("n_sold"),
        F.count_if(~F.col("sold")).alias("n_unsold"),
    )
    group_window = Window.partitionBy("scope", "model")
    running_window = group_window.orderBy("day_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    n_exits = F.col("n_sold") + F.col("n_unsold")
    return daily_counts.withColumn(
        "at_risk",
        F.sum(n_exits).over(group_window)
        - F.sum(n_exits).over(running_window)
        + n_exits,
    ).select(
        "scope",
        F.when(F.col("scope") == "market", "all")
        .otherwise(F.col("model"))
        .alias("group_name"),
        "day_no",
        "at_risk",
        "n_sold",
        "n_unsold",
        (
            1 - F.product(1 - F.col("n_sold") / F.col("at_risk")).over(running_window)
        ).alias("share_sold"),
    )
