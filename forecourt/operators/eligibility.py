"""Eligibility rules for the adverts and car models used in modelling."""

from __future__ import annotations

from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.joins import join_lookup
from forecourt.sources.schemas import AVAILABLE, SOLD

MANUFACTURE_YEAR_CUTOFF = 2000
PLACEHOLDER_PRICE = 5
RARE_MODEL_THRESHOLD = 10


def is_sold() -> Column:
    """Return whether an advert's status is exactly ``SOLD``."""
    return F.col("availability") == SOLD


def is_on_sale() -> Column:
    """Return whether an advert's status is exactly ``Available``."""
    return F.col("availability") == AVAILABLE


def filter_sold(cars: DataFrame) -> DataFrame:
    """Return the sold adverts."""
    return cars.where(is_sold())


def filter_on_sale(cars: DataFrame) -> DataFrame:
    """Return the adverts that are still on sale."""
    return cars.where(is_on_sale())


def validity_rules() -> dict[str, Column]:
    """Return the conditions a training row must satisfy, keyed by failure reason.

    Dealers enter a placeholder price to mean "call for price", and off-peak cars sell on different terms.
    """
    return {
        "too_old": F.col("manufactured") > MANUFACTURE_YEAR_CUTOFF,
        "no_price": F.col("price") > PLACEHOLDER_PRICE,
        "no_reg_date": F.isnotnull("reg_date"),
        "off_peak": F.isnull("opc_scheme"),
        "no_arf": F.isnotnull("arf"),
    }


@cache
def is_sound() -> Column:
    """Return whether a row satisfies all :func:`validity_rules`."""
    return reduce(and_, validity_rules().values())


def frequent_models(
    cars: DataFrame, rare_threshold: int = RARE_MODEL_THRESHOLD
) -> DataFrame:
    """Return the models whose unfiltered ``adverts`` count exceeds ``rare_threshold``.

    ``has_sold`` indicates whether the model has at least one valid, sold advert.
    """
    return (
        cars.where(F.isnotnull("model"))
        .groupBy("model")
        .agg(
            F.count("*").alias("adverts"),
            (F.count_if(is_sound() & is_sold()) > 0).alias("has_sold"),
        )
        .where(F.col("adverts") > rare_threshold)
    )


def priceable_models(cars: DataFrame) -> DataFrame:
    """Return the frequent models with a valid sale. The engine trains on and quotes prices for these models."""
    return frequent_models(cars).where("has_sold").select("model")


def select_eligible(cars: DataFrame) -> DataFrame:
    """Return the valid rows, sold or unsold, for priceable models."""
    return join_lookup(
        cars.where(is_sound()), priceable_models(cars), "model", "left_semi"
    ).selectExpr(*cars.columns)
