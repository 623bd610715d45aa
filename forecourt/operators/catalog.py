"""Build the menu of priceable models and compute their median specifications."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators import quantiles
from forecourt.operators.eligibility import frequent_models, is_sound, filter_sold
from forecourt.operators.ordering import with_position

BASELINE_BRAND = "Toyota"
SPECIFICATIONS = ("engine_cap", "power", "curb_weight")
ENTRY_KEY = ["model", "brand"]


def _get_frequent_entries(df: DataFrame, cars: DataFrame) -> DataFrame:
    return (
        df.where(is_sound())
        .select(ENTRY_KEY)
        .distinct()
        .join(frequent_models(cars), "model", "left_semi")
    )


def get_menu_entries(cars: DataFrame) -> DataFrame:
    """Return the distinct ``(model, brand)`` pairs among valid, sold adverts of frequent models."""
    return _get_frequent_entries(filter_sold(cars), cars)


def build_indexed_menu(cars: DataFrame) -> DataFrame:
    """Return :func:`get_menu_entries` with a sequential ``model_id``, ordered by model, then brand."""
    order_by = ["model", F.asc_nulls_last("brand")]
    return with_position(get_menu_entries(cars), "model_id", order_by).select(
        "model_id", *ENTRY_KEY
    )


def nest_by_brand(menu: DataFrame) -> DataFrame:
    """Group :func:`build_indexed_menu` output by brand, collecting the entries into ``children``.

    Array size scales with a brand's number of priceable models, not its number of adverts.
    """
    child = F.struct(F.col("model_id").alias("id"), F.col("model").alias("text"))
    return (
        menu.groupBy("brand")
        .agg(
            F.min("model_id").alias("first_id"),
            F.sort_array(F.collect_list(child)).alias("children"),
        )
        .select("first_id", "brand", "children")
    )


def get_indicator_brands(cars: DataFrame, baseline: str = BASELINE_BRAND) -> DataFrame:
    """Return the brands in valid adverts of frequent models, excluding ``baseline`` and indexed from 0."""
    brands = (
        _get_frequent_entries(cars, cars)
        .select("brand")
        .where(F.col("brand") != baseline)
        .distinct()
    )
    return with_position(brands, "brand_no", ["brand"]).withColumn(
        "brand_no", F.col("brand_no").cast("int")
    )


def compute_specification_medians(cars: DataFrame) -> DataFrame:
    """Compute the ``adverts`` count and the exact median of each specification per model and brand."""
    unpivoted = cars.dropna(subset=ENTRY_KEY).unpivot(
        ENTRY_KEY, list(SPECIFICATIONS), "specification", "x"
    )
    group_cols = [*ENTRY_KEY, "specification"]
    medians = quantiles.exact_quantiles(
        quantiles.value_counts(unpivoted, group_cols), group_cols, quantiles.MEDIAN
    )
    estimates = (
        F.max(F.when(F.col("specification") == name, F.col("median"))).alias(
            f"est_{name}"
        )
        for name in SPECIFICATIONS
    )
    pivoted = medians.groupBy(ENTRY_KEY).agg(*estimates)
    advert_counts = (
        cars.dropna(subset=ENTRY_KEY)
        .groupBy(ENTRY_KEY)
        .agg(F.count("*").alias("adverts"))
    )
    return advert_counts.join(pivoted, ENTRY_KEY, "left")


def approx_specification_medians(
    cars: DataFrame, rank_error: float = quantiles.RANK_ERROR
) -> DataFrame:
    """Approximate :func:`compute_specification_medians` to within ``rank_error`` in a single aggregation."""
    medians = [
        quantiles.approx_quantile(name, 0.5, rank_error).alias(f"est_{name}")
        for name in SPECIFICATIONS
    ]
    return (
        cars.dropna(subset=ENTRY_KEY)
        .groupBy(ENTRY_KEY)
        .agg(F.count("*").alias("adverts"), *medians)
    )
