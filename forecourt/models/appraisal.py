"""Appraise cars given only their model and registration month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.models import scoring
from forecourt.models.release import PricingModel
from forecourt.models.trees import TreeModel
from forecourt.operators import requests
from forecourt.operators.cleaning import fill_mileage
from forecourt.sources.schemas import ADVERT_OPTIONS

APPRAISAL_COLUMNS = (
    "est_omv",
    "est_coe",
    "veh_age_mths",
    "mileage",
    "dereg_dollars",
    "value",
    "price",
    "price_lower",
    "price_upper",
    "proba",
)


def fill_pricing_forms(
    validated_df: DataFrame, omv_model: TreeModel, cleaned_cars_df: DataFrame
) -> DataFrame:
    """Convert validated autofill requests into typed pricing forms with derived fields.

    Specifications, OMV and COE are filled from their estimates. Mileage is imputed from vehicle age, using a
    linear fit to the reported mileages in ``cleaned_cars_df``. Forms with missing values are rejected.
    """
    estimated_df = scoring.with_estimated_omv(validated_df, omv_model)
    autofill_df = requests.build_response(
        estimated_df,
        "requested_at",
        "model",
        "registered",
        "coe_extend",
        *scoring.ESTIMATE_COLUMNS.values(),
    )
    fields = {
        **{
            name: F.col(estimate_col)
            for name, estimate_col in scoring.ESTIMATE_COLUMNS.items()
        },
        "reg_month": F.month("registered") - 1,
        "reg_year": F.year("registered"),
        "coe_extend": F.col("coe_extend").cast("int"),
        "mileage": F.lit(None).cast("double"),
        "is_low_mileage_car": F.lit(0),
    }
    forms_df = fill_mileage(
        requests.with_derived_fields(autofill_df.withColumns(fields)),
        fitted_on=cleaned_cars_df,
    )
    return requests.reject(
        forms_df,
        requests.any_null(["mileage", *scoring.ESTIMATE_COLUMNS]),
        "no_estimate",
    )


def appraise(
    forms_df: DataFrame, pricing_model: PricingModel, sale_model: TreeModel
) -> DataFrame:
    """Score filled pricing forms and return responses with ``model`` and the ``APPRAISAL_COLUMNS``.

    ``proba`` is the probability, in percent, of a quick sale at the quoted price with all advert options enabled.
    It is null for car models unseen by the sale model; those forms are not rejected.
    """
    quotes_df = scoring.with_quote(forms_df, pricing_model).withColumns(
        dict.fromkeys(ADVERT_OPTIONS, F.lit(1))
    )
    return requests.build_response(
        scoring.with_sale_probability(quotes_df, sale_model),
        "model",
        *APPRAISAL_COLUMNS,
    )
