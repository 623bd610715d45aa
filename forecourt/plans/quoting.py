"""Batch scoring jobs for seller requests.

Jobs that need a model load it from ``model_dir``. If no model exists, they first train and publish one
at the size given by ``preset``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.models import appraisal, metrics, neighbours, scoring
from forecourt.models.features import FeatureScaler
from forecourt.models.release import Release
from forecourt.operators import market, requests
from forecourt.operators.eligibility import priceable_models
from forecourt.operators.joins import materialize_lookup
from forecourt.plans.inputs import JobInputs
from forecourt.plans.training import MODEL_NAMES, open_release
from forecourt.runtime import checkpoint
from forecourt.sources.versions import publish_table, read_published

_MARKET_METRIC_COLUMNS = ("num_models", "price_comp", "top_dealer", "top_dealer_sold")


def _load_validated_quote_forms(inputs: JobInputs) -> DataFrame:
    return checkpoint(
        requests.validate_quote_forms(
            inputs.table("quote_requests"),
            materialize_lookup(priceable_models(inputs.cars)),
        )
    )


def _load_validated_autofill_forms(inputs: JobInputs) -> DataFrame:
    return requests.validate_autofill_forms(
        inputs.table("autofill_requests"), inputs.cars, inputs.premiums
    )


def _compute_quotes(inputs: JobInputs, release: Release) -> DataFrame:
    return scoring.quote_prices(
        inputs.table("quote_requests"), release.menu(), release.pricer()
    )


def _publish_quotes(
    inputs: JobInputs, model_dir: str | None, out_dir: str | None, preset: str | None
) -> DataFrame:
    quotes = _compute_quotes(inputs, open_release(inputs, model_dir, preset, "value"))
    return publish_table(
        out_dir,
        "quotes",
        requests.build_response(quotes, "model", *scoring.QUOTE_COLUMNS),
    )


def _with_market_metrics(quotes: DataFrame, inputs: JobInputs) -> DataFrame:
    return (
        quotes.where(requests.is_accepted())
        .transform(
            market.with_model_market,
            inputs.cars,
            inputs.table("listings"),
            inputs.table("dealers"),
        )
        .transform(market.with_competition, inputs.cars)
    )


def validate_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cast and validate pricing forms. Write invalid ones to ``quarantine`` with their raw values and reject reason."""
    inputs = JobInputs(spark, data_dir)
    validated = _load_validated_quote_forms(inputs)
    publish_table(
        out_dir,
        "quarantine",
        requests.get_rejected_forms(inputs.table("quote_requests"), validated),
    )
    return validated.drop("requested_at")


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive age, remaining COE months, fee, rebates and deregistration value for each valid pricing request."""
    accepted = _load_validated_quote_forms(JobInputs(spark, data_dir)).where(
        requests.is_accepted()
    )
    return requests.with_derived_fields(accepted).select(
        "request_id", *requests.DERIVED_FIELDS
    )


def coe_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each autofill request and look up the COE premium for its model and registration month."""
    return requests.build_response(
        _load_validated_autofill_forms(JobInputs(spark, data_dir)),
        "coe_my_cat",
        "est_coe",
    )


def autofill(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    out_dir: str | None = None,
    preset: str | None = None,
) -> DataFrame:
    """Write ``suggestions`` of engine size, power, weight, OMV and COE for the autofill requests."""
    inputs = JobInputs(spark, data_dir)
    model = open_release(inputs, model_dir, preset, "omv").model("omv")
    return publish_table(
        out_dir,
        "suggestions",
        scoring.suggest_specifications(_load_validated_autofill_forms(inputs), model),
    )


def price_quote(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    out_dir: str | None = None,
    preset: str | None = None,
) -> DataFrame:
    """Write ``quotes``: a suggested asking price and a price range for every pricing request."""
    return _publish_quotes(JobInputs(spark, data_dir), model_dir, out_dir, preset).drop(
        "model"
    )


def market_metrics(
    spark: SparkSession,
    data_dir: str,
    quotes_dir: str | None = None,
    out_dir: str | None = None,
    preset: str | None = None,
) -> DataFrame:
    """Write ``dashboard`` metrics per quote: the model's supply and top dealer, and competing cars in the price range.

    ``quotes_dir`` is the output of :func:`price_quote`. If it is omitted, the quotes are computed first.
    """
    inputs = JobInputs(spark, data_dir)
    quotes = (
        read_published(spark, quotes_dir, "quotes")
        if quotes_dir
        else _publish_quotes(inputs, None, None, preset)
    )
    quote_columns = ("request_id", "model", "price_lower", "price_upper")
    enriched_quotes = _with_market_metrics(
        quotes.select(*quote_columns, "reject_reason"), inputs
    )
    return publish_table(
        out_dir,
        "dashboard",
        enriched_quotes.select(*quote_columns, *_MARKET_METRIC_COLUMNS),
    )


def fleet_appraisal(
    spark: SparkSession,
    data_dir: str,
    requests_dir: str | None = None,
    model_dir: str | None = None,
    out_dir: str | None = None,
    preset: str | None = None,
) -> DataFrame:
    """Write ``appraisals``, one per autofill request, from only the car's model and registration month.

    Fills a pricing form with the suggested specifications, then adds a price, price range, quick-sale probability
    and market metrics. All models come from one release. Requests are read from ``requests_dir``, which
    defaults to ``data_dir``.
    """
    inputs = JobInputs(spark, data_dir)
    release = open_release(inputs, model_dir, preset, *MODEL_NAMES)
    autofill_requests = JobInputs(spark, requests_dir or data_dir).table(
        "autofill_requests"
    )
    validated = requests.validate_autofill_forms(
        autofill_requests, inputs.cars, inputs.premiums
    )
    forms = checkpoint(
        appraisal.fill_pricing_forms(
            validated, release.model("omv"), inputs.cars_with_stated_mileage
        )
    )
    appraised = checkpoint(
        appraisal.appraise(forms, release.pricer(), release.model("sale"))
    )
    rejected = appraised.where(~requests.is_accepted())
    results = _with_market_metrics(appraised, inputs).unionByName(
        rejected, allowMissingColumns=True
    )
    columns = (*appraisal.APPRAISAL_COLUMNS, *_MARKET_METRIC_COLUMNS)
    return publish_table(
        out_dir, "appraisals", requests.build_response(results, *columns)
    )


def sale_probability(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    out_dir: str | None = None,
    preset: str | None = None,
) -> DataFrame:
    """Write ``probabilities``: the probability (in percent) of a sale within seven days at each seller's price."""
    inputs = JobInputs(spark, data_dir)
    release = open_release(inputs, model_dir, preset, "sale")
    probabilities = scoring.estimate_sale_probability(
        inputs.table("quote_requests"), release.menu(), release.model("sale")
    )
    return publish_table(out_dir, "probabilities", probabilities)


def price_sweep(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    steps: int = scoring.SWEEP_STEPS,
    preset: str | None = None,
) -> DataFrame:
    """Estimate each request's quick-sale probability across the quoted price range and the four listing options."""
    inputs = JobInputs(spark, data_dir)
    release = open_release(inputs, model_dir, preset, "value", "sale")
    return scoring.sweep_prices(
        _compute_quotes(inputs, release), release.model("sale"), steps
    )


def stock_repricing(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    preset: str | None = None,
) -> DataFrame:
    """Quote every car currently on sale and flag asking prices outside the quoted range."""
    inputs = JobInputs(spark, data_dir)
    pricer = open_release(inputs, model_dir, preset, "value").pricer()
    return scoring.reprice_stock(inputs.dataset("value").rows, pricer)


def _find_nearest_sold(
    inputs: JobInputs, k: int, factor: float = 1.0, max_cells: int | None = None
) -> DataFrame:
    sales = inputs.dataset("sale")
    scaler = FeatureScaler.fit(sales.rows, sales.layout.numerics)
    vocabulary = sales.layout.vocabulary
    forms = requests.with_implied_value(
        requests.with_derived_fields(_load_validated_quote_forms(inputs))
    )
    queries = vocabulary.encode(forms).where(
        requests.is_accepted() & vocabulary.is_known()
    )
    approximate = factor > 1 or max_cells is not None
    index = neighbours.NeighbourIndex.build(
        sales.with_rows(scaler.apply(sales.rows)), k, approximate=approximate
    )
    return index.search(scaler.apply(queries), "request_id", factor, max_cells)


def knn_classifier(
    spark: SparkSession, data_dir: str, k: int = neighbours.NEIGHBOURS
) -> DataFrame:
    """Estimate each priced request's quick-sale probability by an exact ``k``-nearest-neighbour vote over sold cars."""
    votes = neighbours.vote(
        _find_nearest_sold(JobInputs(spark, data_dir), k), "request_id"
    )
    return votes.withColumn("predicted", metrics.is_likely())


def approx_nearest_sold(
    spark: SparkSession,
    data_dir: str,
    k: int = neighbours.NEIGHBOURS,
    factor: float = neighbours.APPROXIMATE_FACTOR,
    max_cells: int = neighbours.APPROXIMATE_CELLS,
) -> DataFrame:
    """Find ``k`` approximate nearest sold cars per priced request, probing the ``max_cells`` closest index cells."""
    return _find_nearest_sold(
        JobInputs(spark, data_dir), k, factor, max_cells
    ).withColumnRenamed("label", "quick_sale")
