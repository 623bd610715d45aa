"""Batch scoring of requests and cars with the published models."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.tariffs import nearest_dollar, whole_dollars
from forecourt.models.intervals import interval_half_width
from forecourt.models.mixes import predict_flag_combinations
from forecourt.models.release import PricingModel
from forecourt.models.trees import TreeModel
from forecourt.operators import requests
from forecourt.operators.catalog import SPECIFICATIONS
from forecourt.operators.eligibility import filter_on_sale
from forecourt.runtime import checkpoint
from forecourt.sources.schemas import ADVERT_OPTIONS

ESTIMATE_COLUMNS = {name: f"est_{name}" for name in (*SPECIFICATIONS, "omv", "coe")}
RANGE_COLUMNS = ("leverage", "residual_variance", "price_lower", "price_upper")
QUOTE_COLUMNS = ("dereg_dollars", "value", "price", "price_text", *RANGE_COLUMNS)
SWEEP_STEPS = 10

_UNTRAINED_REASON = "untrained_model"
_PREDICTIONS_PER_TASK = 2_000_000


def with_estimated_omv(validated_df: DataFrame, omv_model: TreeModel) -> DataFrame:
    """Add ``est_omv`` to validated autofill requests, predicted from the car model's median specifications."""
    scored_df = omv_model.predict(
        validated_df.withColumns(
            {name: F.col(ESTIMATE_COLUMNS[name]) for name in SPECIFICATIONS}
        )
    )
    return scored_df.withColumn("est_omv", nearest_dollar(F.col("predicted"))).drop(
        "predicted"
    )


def suggest_specifications(validated_df: DataFrame, omv_model: TreeModel) -> DataFrame:
    """Build responses to validated autofill requests: the car model's median specifications, estimated OMV and COE."""
    return requests.build_response(
        with_estimated_omv(validated_df, omv_model), *ESTIMATE_COLUMNS.values()
    )


def with_suggested_price(cars_df: DataFrame, pricer: PricingModel) -> DataFrame:
    """Add ``predicted_value``, ``suggested_price`` (that value plus ``dereg_dollars``) and its prediction interval."""
    price = F.col("suggested_price")
    half_width = nearest_dollar(interval_half_width(pricer.residual_variance))
    return (
        pricer.leverage.add_to(pricer.model.predict(cars_df))
        .withColumn("predicted_value", nearest_dollar(F.col("predicted")))
        .withColumn(
            "suggested_price", F.col("predicted_value") + F.col("dereg_dollars")
        )
        .withColumns(
            {
                "residual_variance": F.lit(pricer.residual_variance).cast("double"),
                "price_lower": price - half_width,
                "price_upper": price + half_width,
            }
        )
        .drop("predicted")
    )


def quote_prices(
    forms_df: DataFrame, menu_df: DataFrame, pricer: PricingModel
) -> DataFrame:
    """Validate pricing forms and add ``QUOTE_COLUMNS``. The quoted price overwrites the seller's asking price."""
    return with_quote(
        requests.with_derived_fields(requests.validate_quote_forms(forms_df, menu_df)),
        pricer,
    )


def with_quote(forms_df: DataFrame, pricer: PricingModel) -> DataFrame:
    """Add ``QUOTE_COLUMNS`` to typed forms that have their derived fields. Reject car models not seen in training."""
    priced_df = with_suggested_price(forms_df, pricer).withColumns(
        {
            "value": F.col("predicted_value"),
            "price": F.col("suggested_price"),
            "price_text": F.format_number("suggested_price", 0),
        }
    )
    return requests.reject(priced_df, F.isnull("value"), _UNTRAINED_REASON)


def _to_rounded_percent(probability_col: str) -> Column:
    return F.rint(100 * F.col(probability_col)).cast("int")


def with_sale_probability(offers_df: DataFrame, sale_model: TreeModel) -> DataFrame:
    """Add ``proba``, the probability of a quick sale as an integer percentage."""
    return sale_model.predict(offers_df, "proba").withColumn(
        "proba", _to_rounded_percent("proba")
    )


def estimate_sale_probability(
    forms_df: DataFrame, menu_df: DataFrame, sale_model: TreeModel
) -> DataFrame:
    """Return ``proba`` for each pricing form: the percent probability of a quick sale at the asking price."""
    offers_df = requests.with_implied_value(
        requests.with_derived_fields(requests.validate_quote_forms(forms_df, menu_df))
    )
    scored_df = requests.reject(
        with_sale_probability(offers_df, sale_model),
        F.isnull("proba"),
        _UNTRAINED_REASON,
    )
    return requests.build_response(scored_df, "price", "value", "proba")


def sweep_prices(
    quotes_df: DataFrame, sale_model: TreeModel, n_steps: int = SWEEP_STEPS
) -> DataFrame:
    """Predict the quick-sale probability at evenly spaced prices in each quoted range, for every option combination."""
    vocabulary = sale_model.layout.vocabulary
    valid_df = checkpoint(vocabulary.encode(quotes_df)).where(
        requests.is_accepted() & vocabulary.is_known()
    )
    n_combinations = 2 ** len(ADVERT_OPTIONS)
    # Size partitions by the output row count, which is far larger than the input row count.
    n_partitions = math.ceil(
        valid_df.count() * (n_steps + 1) * n_combinations / _PREDICTIONS_PER_TASK
    )
    price = F.col("price_lower") + F.expr(
        f"step_no * (price_upper - price_lower) div {int(n_steps)}"
    )
    offers_df = (
        valid_df.repartition(
            max(n_partitions, quotes_df.sparkSession.sparkContext.defaultParallelism),
            "request_id",
        )
        .withColumn("step_no", F.explode(F.sequence(F.lit(0), F.lit(n_steps))))
        .withColumns({"price": price, "value": price - F.col("dereg_dollars")})
    )
    return predict_flag_combinations(
        sale_model, offers_df, ADVERT_OPTIONS, "proba"
    ).select(
        "request_id",
        "step_no",
        *ADVERT_OPTIONS,
        "dereg_dollars",
        "price",
        _to_rounded_percent("proba").alias("proba"),
    )


def reprice_stock(cars_df: DataFrame, pricer: PricingModel) -> DataFrame:
    """Price the cleaned cars that are on sale and label each asking price as below, within or above its range."""
    price = F.col("price")
    out_of_range_label = F.when(price < F.col("price_lower"), "below").when(
        price > F.col("price_upper"), "above"
    )
    stock_df = filter_on_sale(cars_df).withColumn(
        "dereg_dollars", whole_dollars(F.col("dereg_value"))
    )
    return with_suggested_price(stock_df, pricer).select(
        "list_id",
        "model",
        "price",
        "dereg_value",
        "predicted_value",
        "suggested_price",
        *RANGE_COLUMNS,
        out_of_range_label.otherwise("within").alias("verdict"),
    )
