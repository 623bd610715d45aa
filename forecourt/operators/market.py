"""Market statistics for supply, competition and price levels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators import quantiles
from forecourt.operators.dealers import get_top_dealer_per_model
from forecourt.operators.eligibility import filter_on_sale
from forecourt.operators.joins import join_lookup
from forecourt.operators.ordering import with_position, with_running_total
from forecourt.runtime import checkpoint

WIDE_POWER_SPREAD_KW = 10.0


def count_supply(cars: DataFrame) -> DataFrame:
    """Count the adverts on sale for each model, as ``num_models``."""
    return (
        filter_on_sale(cars)
        .where(F.isnotnull("model"))
        .groupBy("model")
        .agg(F.count("*").alias("num_models"))
    )


def with_model_market(
    rows: DataFrame, cars: DataFrame, listings: DataFrame, dealers: DataFrame
) -> DataFrame:
    """Add the supply and the best-selling dealer for each row's ``model``. Missing counts default to 0.

    ``cars`` is first filtered to the models in ``rows``, so ``rows`` should be cheap to scan twice.
    """
    matched_cars = join_lookup(
        cars, rows.select("model").distinct(), "model", "left_semi"
    )
    stats = count_supply(matched_cars).join(
        get_top_dealer_per_model(matched_cars, listings, dealers), "model", "full"
    )
    return join_lookup(rows, stats, "model", "left").fillna(
        0, ["num_models", "top_dealer_sold"]
    )


def with_competition(bands: DataFrame, cars: DataFrame) -> DataFrame:
    """Add ``price_comp``, the number of cars on sale between ``price_lower`` and ``price_upper`` inclusive.

    ``bands`` has one row per ``request_id``. A range join would compare every band with every car.
    Instead, the band bounds are sorted together with the distinct prices, and a band's count is the
    running total of cars at its upper bound minus the total at its lower bound.
    """
    bands = checkpoint(bands)
    price_counts = (
        filter_on_sale(cars)
        .where(F.isnotnull("price"))
        .groupBy("price")
        .agg(F.count("*").alias("cars"))
        .withColumn("side", F.lit(0))
    )
    # On equal prices, lower bounds sort before the cars and upper bounds after, making both inclusive.
    sides = F.create_map(
        F.lit(-1),
        F.col("price_lower").cast("double"),
        F.lit(1),
        F.col("price_upper").cast("double"),
    )
    bounds = bands.where(F.col("price_lower") <= F.col("price_upper")).select(
        "request_id", F.explode(sides).alias("side", "price"), F.lit(0).alias("cars")
    )
    band_counts = (
        bounds.unionByName(price_counts, allowMissingColumns=True)
        .transform(with_running_total, F.col("cars"), ["price", "side", "request_id"])
        .where(F.col("side") != 0)
        .groupBy("request_id")
        .agg(F.sum(F.col("side") * F.col("preceding")).alias("price_comp"))
    )
    return bands.join(band_counts, "request_id", "left").fillna(0, ["price_comp"])


def rank_brands(cleaned_cars: DataFrame) -> DataFrame:
    """Compute each brand's advert count and exact median price, and rank by each, breaking ties by name."""
    prices = cleaned_cars.where(F.isnotnull("brand")).select(
        "brand", F.col("price").alias("x")
    )
    return (
        quantiles.exact_quantiles(
            quantiles.value_counts(prices, ["brand"]), ["brand"], quantiles.MEDIAN
        )
        .select(
            "brand",
            F.col("n_rows").alias("adverts"),
            F.col("median").alias("median_price"),
        )
        .transform(with_position, "count_rank", [F.desc("adverts"), "brand"], start=1)
        .transform(with_position, "price_rank", ["median_price", "brand"], start=1)
        .withColumns(
            {name: F.col(name).cast("int") for name in ("count_rank", "price_rank")}
        )
    )


def sketch_brand_quartiles(
    cleaned_cars: DataFrame, rank_error: float = quantiles.RANK_ERROR
) -> DataFrame:
    """Compute the exact minimum and maximum and the approximate quartiles of price, OMV and value per brand."""
    approx_quartiles = quantiles.approx_quantile(
        "x", list(quantiles.QUARTILES.values()), rank_error
    )
    quartile_columns = [
        F.get("sketch", i).alias(name) for i, name in enumerate(quantiles.QUARTILES)
    ]
    return (
        cleaned_cars.unpivot("brand", ["price", "omv", "value"], "measure", "x")
        .dropna()
        .groupBy("brand", "measure")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("x").alias("lowest"),
            approx_quartiles.alias("sketch"),
            F.max("x").alias("highest"),
        )
        .select("brand", "measure", "n_rows", "lowest", *quartile_columns, "highest")
    )


def find_mixed_power_adverts(
    cars: DataFrame, threshold_kw: float = WIDE_POWER_SPREAD_KW
) -> DataFrame:
    """Return adverts for models whose sample standard deviation of power, ``power_sd``, exceeds ``threshold_kw``."""
    mixed_models = (
        cars.groupBy("model")
        .agg(F.stddev_samp("power").alias("power_sd"))
        .where(F.col("power_sd") > threshold_kw)
    )
    return join_lookup(cars, mixed_models, "model").select(
        "list_id", "model", "power", "power_sd"
    )
