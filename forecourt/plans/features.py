"""Jobs that prepare training data."""

from __future__ import annotations

from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.models import datasets, splits
from forecourt.models.features import FeatureScaler
from forecourt.models.intervals import IntervalStats
from forecourt.plans.inputs import JobInputs
from forecourt.sources.versions import publish_json, publish_table


def design_matrix(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    baseline: str | None = None,
) -> DataFrame:
    """Build the value model's training data: seven numeric features, the car model's one-hot index and the target.

    Writes the vocabulary and the incomplete row count to ``dataset.json``. ``baseline`` is the car model
    used as the reference category, which has no indicator. It defaults to the first model.
    """
    task = (
        replace(datasets.VALUE, baselines={"model": baseline})
        if baseline
        else datasets.VALUE
    )
    dataset = datasets.prepare_dataset(
        JobInputs(spark, data_dir).modelling_cars, task
    ).on_log_scale()
    layout = dataset.layout
    publish_json(spark, out_dir, "dataset.json", dataset.description())
    return layout.encode(dataset.rows).select(
        "list_id",
        "model",
        *(F.col(name).cast("double") for name in layout.numerics),
        layout.positions()[0].alias("model_position"),
        F.lit(layout.width).alias("width"),
        "value",
        "ln_value",
    )


def _load_complete_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        JobInputs(spark, data_dir).rows_for("sale").where(datasets.SALE.is_complete())
    )


def standardize(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Scale the quick-sale features to z-scores, and write their means and standard deviations to ``scaling.json``."""
    sales = _load_complete_sales(spark, data_dir)
    scaler = FeatureScaler.fit(sales, datasets.SALE_NUMERICS)
    publish_json(spark, out_dir, "scaling.json", asdict(scaler))
    z_score_cols = (f"z_{name}" for name in datasets.SALE_NUMERICS)
    return scaler.apply(sales, "z_").select(
        "list_id", "company", "model", "quick_sale", *z_score_cols
    )


def holdout_split(
    spark: SparkSession, data_dir: str, seed: int = splits.SEED
) -> DataFrame:
    """Assign cleaned adverts to a reproducible random train/test split, holding out 25% for testing."""
    adverts = (
        JobInputs(spark, data_dir)
        .cleaned.groupBy("list_id")
        .agg(F.count("*").alias("n_rows"))
    )
    return adverts.withColumn("split", splits.holdout_side(seed))


def stratified_split(
    spark: SparkSession, data_dir: str, seed: int = splits.SEED
) -> DataFrame:
    """Assign sold adverts to a reproducible stratified train/test split, holding out 20% of each class for testing."""
    return splits.stratified_sides(_load_complete_sales(spark, data_dir), seed).drop(
        "fold"
    )


def interval_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the Gram matrix of the value model's features and its inverse, used for price prediction intervals."""
    stats = IntervalStats.fit(JobInputs(spark, data_dir).dataset("value"))
    return publish_table(out_dir, "interval_stats", stats.table(spark))
