"""Reports on car models, brands and dealers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import catalog, dealers, firms, market, requests, survival
from forecourt.operators.eligibility import select_eligible, filter_sold
from forecourt.operators.joins import join_materialized
from forecourt.operators.quantiles import RANK_ERROR
from forecourt.plans.inputs import JobInputs
from forecourt.runtime import checkpoint, materialize
from forecourt.sources.menu_file import write_menu
from forecourt.sources.tables import read_table
from forecourt.sources.versions import publish_tables, publishing
from forecourt.working import working_tables


def _read_market_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name) for name in ("cars", "listings", "dealers")
    ]


def _sales(inputs: JobInputs, *columns: str) -> DataFrame:
    cars = filter_sold(inputs.cleaned).select(
        "list_id", "availability", "days_to_sell", *columns
    )
    return inputs.sales_of(materialize(cars))


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of cars on sale and the top-selling dealer for each model that can be priced."""
    overview = market.with_model_market(
        model_catalog(spark, data_dir), *_read_market_tables(spark, data_dir)
    )
    return overview.select(
        "model_id", "model", "brand", "num_models", "top_dealer", "top_dealer_sold"
    )


def model_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the models that can be priced and their menu IDs, with one row per brand and model."""
    return catalog.build_indexed_menu(read_table(spark, data_dir, "cars"))


def model_tree(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the model menu for the request forms, nested by brand, and write it to ``menu`` as one JSON array."""
    tree = checkpoint(catalog.nest_by_brand(model_catalog(spark, data_dir)))
    with publishing(spark, out_dir) as path:
        write_menu(tree, f"{path}/menu")
    return tree


def model_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the adverts on sale for each model, including rare models."""
    return market.count_supply(read_table(spark, data_dir, "cars"))


def model_spec_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median engine capacity, power and weight for each model."""
    return catalog.compute_specification_medians(read_table(spark, data_dir, "cars"))


def approx_spec_medians(
    spark: SparkSession, data_dir: str, rank_error: float = RANK_ERROR
) -> DataFrame:
    """Approximate each model's median specifications in a single pass, to within ``rank_error``."""
    return catalog.approx_specification_medians(
        read_table(spark, data_dir, "cars"), rank_error
    )


def power_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return adverts for models whose power varies widely, which suggests several variants share a model name."""
    return market.find_mixed_power_adverts(read_table(spark, data_dir, "cars"))


def brand_vocabulary(
    spark: SparkSession, data_dir: str, baseline: str = catalog.BASELINE_BRAND
) -> DataFrame:
    """Return the brands that are one-hot encoded for the OMV model, with ``baseline`` as the reference category."""
    return catalog.get_indicator_brands(read_table(spark, data_dir, "cars"), baseline)


def brand_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the brands of the cleaned cars by advert count and by median asking price."""
    return market.rank_brands(JobInputs(spark, data_dir).cleaned)


def approx_brand_quartiles(
    spark: SparkSession, data_dir: str, rank_error: float = RANK_ERROR
) -> DataFrame:
    """Approximate the quartiles of price, OMV and value per brand in a single pass, to within ``rank_error``."""
    return market.sketch_brand_quartiles(JobInputs(spark, data_dir).cleaned, rank_error)


def listing_dealers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each advert to all current and historical company names of its dealers."""
    return dealers.get_advert_companies(
        read_table(spark, data_dir, "listings"), read_table(spark, data_dir, "dealers")
    )


def dealer_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank companies with more than ten sales by days to sell, fastest first. Top dealers average a week at most."""
    return dealers.rank_by_speed(
        dealers.compute_company_speed(_sales(JobInputs(spark, data_dir)))
    )


def sold_with_dealer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned cars that have sold, with their company, top-dealer flag and quick-sale label."""
    sales = materialize(_sales(JobInputs(spark, data_dir), "model", "price", "value"))
    return dealers.with_top_dealer(sales).select(
        "list_id",
        "dealer_id",
        "company",
        "model",
        "price",
        "value",
        "days_to_sell",
        "is_top_dealer",
        "quick_sale",
    )


def top_dealer_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company with the most sales for each model."""
    return dealers.get_top_dealer_per_model(*_read_market_tables(spark, data_dir))


def dealer_firms(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resolve renamed dealers and their branches into firms, and return each dealer with its firm's stock and sales.

    Publishes ``members``, the dealer-to-firm mapping, and ``firms``, with each firm's name and metrics.
    """
    cars, listings, snapshots = _read_market_tables(spark, data_dir)
    with working_tables(spark) as tables:
        name_counts = tables.hold(firms.count_dealer_names(snapshots))
        dealer_ids = snapshots.select("dealer_id").union(listings.select("dealer_id"))
        members = tables.hold(firms.resolve_firms(dealer_ids, name_counts, tables))
        published = publish_tables(
            out_dir,
            members=members,
            firms=firms.compute_firm_metrics(members, name_counts, listings, cars),
        )
    return join_materialized(
        published["members"], published["firms"], "firm_id"
    ).select("dealer_id", *published["firms"].columns)


def price_band_count(
    spark: SparkSession, data_dir: str, half_width: int = 5_000
) -> DataFrame:
    """Count the cars on sale priced within ``half_width`` of each quote request's asking price."""
    bands = requests.asking_price_bands(
        read_table(spark, data_dir, "quote_requests"), half_width
    )
    return market.with_competition(bands, read_table(spark, data_dir, "cars"))


def time_to_sale(
    spark: SparkSession, data_dir: str, as_of: str = "2019-02-28"
) -> DataFrame:
    """Estimate the cumulative share of eligible adverts sold by days since posting, overall and per model.

    Adverts still available on ``as_of``, the snapshot date of the stored tables, are right-censored at that date.
    """
    eligible = select_eligible(read_table(spark, data_dir, "cars"))
    return survival.compute_sale_curves(
        survival.compute_advert_durations(eligible, date.fromisoformat(as_of))
    )
