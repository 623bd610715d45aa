"""Source tables for the exploratory charts, computed on the full data without sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators import cleaning, correlation, dealers, distributions, market
from forecourt.operators.joins import join_lookup
from forecourt.operators.quantiles import value_counts
from forecourt.plans.inputs import JobInputs
from forecourt.runtime import materialize
from forecourt.sources.schemas import CAR_NUMERIC_COLUMNS

_DERIVED_NUMERIC_COLUMNS = (
    "coe_rebate",
    "month_to_coe_expiry",
    "parf_rebate",
    "value",
    "veh_age",
    "veh_age_mths",
)
NUMERIC_COLUMNS = sorted(
    [*CAR_NUMERIC_COLUMNS, "days_to_sell", "manufactured", *_DERIVED_NUMERIC_COLUMNS]
)

_BOX_PLOT_KEYS = ["chart", "group_name"]


def _count_measure_values(inputs: JobInputs) -> DataFrame:
    """Return value counts for OMV, value, their logarithms and days to sell."""
    cars = materialize(
        inputs.cleaned.select("list_id", "availability", "omv", "value", "days_to_sell")
    )
    amount_cols = [
        "omv",
        F.log("omv").alias("ln_omv"),
        "value",
        F.log10("value").alias("log10_value"),
    ]
    days_cols = [F.col("days_to_sell").cast("double").alias("days_to_sell")]
    amounts = cars.unpivot([], amount_cols, "measure", "x")
    durations = inputs.sales_of(cars).unpivot([], days_cols, "measure", "x")
    return value_counts(amounts.unionByName(durations), ["measure"])


def _count_box_plot_values(inputs: JobInputs) -> DataFrame:
    def unpivot_by_chart(df: DataFrame, **charts: tuple[Column, Column]) -> DataFrame:
        structs = (
            F.struct(
                F.lit(chart).alias("chart"),
                group.cast("string").alias("group_name"),
                x.cast("double").alias("x"),
            )
            for chart, (x, group) in charts.items()
        )
        return df.select(F.inline(F.array(*structs)))

    cars = materialize(
        inputs.cleaned.select(
            "list_id",
            "availability",
            "brand",
            "no_of_owners",
            "omv",
            "value",
            "days_to_sell",
        )
    )
    sales = materialize(inputs.sales_of(cars).select("company", "days_to_sell"))
    ranked_sales = join_lookup(
        sales, dealers.compute_company_speed(sales), "company", "left_semi"
    )
    prices = unpivot_by_chart(
        cars,
        omv_by_brand=(F.col("omv"), F.col("brand")),
        value_by_brand=(F.col("value"), F.col("brand")),
        log10_value_by_owners=(
            F.log10("value"),
            F.col("no_of_owners").try_cast("long"),
        ),
    )
    powers = unpivot_by_chart(
        market.find_mixed_power_adverts(inputs.cars),
        power_by_model=(F.col("power"), F.col("model")),
    )
    days = unpivot_by_chart(
        ranked_sales, days_by_company=(F.col("days_to_sell"), F.col("company"))
    )
    return value_counts(
        prices.unionByName(powers).unionByName(days).where(F.isnotnull("group_name")),
        _BOX_PLOT_KEYS,
    )


def _prepare_numeric_columns(inputs: JobInputs) -> DataFrame:
    return cleaning.fill_mileage(
        materialize(inputs.cleaned.select(*NUMERIC_COLUMNS, "is_low_mileage_car"))
    )


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of OMV, value, their logarithms and days to sell."""
    return distributions.compute_histogram(
        _count_measure_values(JobInputs(spark, data_dir)), ["measure"]
    )


def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Gaussian kernel density estimates of OMV, value, their logarithms and days to sell."""
    return distributions.compute_gaussian_kde(
        _count_measure_values(JobInputs(spark, data_dir)), ["measure"]
    )


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plots of OMV and value by brand, value by owner count, power by model and days to sell by company."""
    return distributions.compute_box_plot_stats(
        _count_box_plot_values(JobInputs(spark, data_dir)), _BOX_PLOT_KEYS
    )


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outliers beyond the :func:`box_stats` whiskers, which are plotted as individual points."""
    return distributions.find_outliers(
        _count_box_plot_values(JobInputs(spark, data_dir)), _BOX_PLOT_KEYS
    )


def corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the numeric columns of the cleaned cars."""
    return correlation.compute_correlations(
        _prepare_numeric_columns(JobInputs(spark, data_dir)), NUMERIC_COLUMNS
    )


def trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit simple linear regressions of value and OMV on each numeric column.

    OMV is set before a car is priced, so ``price`` and ``value`` are excluded from its predictors.
    """
    features_by_target = {
        "value": [name for name in NUMERIC_COLUMNS if name != "value"],
        "omv": [
            name for name in NUMERIC_COLUMNS if name not in ("omv", "price", "value")
        ],
    }
    return correlation.fit_simple_regressions(
        _prepare_numeric_columns(JobInputs(spark, data_dir)), features_by_target
    )
