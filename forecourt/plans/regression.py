"""Jobs that evaluate the OMV and value regression models on held-out listings."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.models import comparison, datasets, intervals, linear
from forecourt.models.datasets import Dataset
from forecourt.models.splits import hashed_fold, holdout_side, is_training
from forecourt.models.trees import TreeSettings, fit_trees, get_preset_settings
from forecourt.plans.inputs import JobInputs
from forecourt.runtime import create_local_dataframe, materialize
from forecourt.sources.versions import publish_json, publish_table


def _fit_with_holdout(dataset: Dataset, settings: TreeSettings) -> DataFrame:
    """Fit on the training split and return all rows with their ``split``, prediction and residual."""
    split_dataset = dataset.with_rows(dataset.rows.withColumn("split", holdout_side()))
    predictions = fit_trees(split_dataset.where(is_training()), settings).predict(
        split_dataset.rows
    )
    return predictions.withColumn(
        "residual", F.col(dataset.target) - F.col("predicted")
    )


def omv_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    preset: str | None = None,
) -> DataFrame:
    """Predict each car's OMV from engine size, power, weight and brand with a random forest."""
    dataset = JobInputs(spark, data_dir).dataset("omv")
    publish_json(spark, out_dir, "dataset.json", dataset.description())
    predictions = _fit_with_holdout(dataset, get_preset_settings(preset, "omv"))
    return predictions.select(
        "list_id", "brand", "split", "omv", "predicted", "residual"
    )


def value_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    preset: str | None = None,
    log_target: bool = False,
) -> DataFrame:
    """Predict each car's value with boosted trees, on a log scale if ``log_target`` is set."""
    dataset = JobInputs(spark, data_dir).dataset("value")
    dataset = dataset.on_log_scale() if log_target else dataset
    publish_json(spark, out_dir, "dataset.json", dataset.description())
    predictions = _fit_with_holdout(dataset, get_preset_settings(preset, "value"))
    return predictions.select(
        "list_id", "model", "split", dataset.target, "predicted", "residual"
    )


def interval_coverage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    preset: str | None = None,
) -> DataFrame:
    """Check whether each car's actual value is within its prediction interval, and write ``coverage`` per split."""
    dataset = JobInputs(spark, data_dir).dataset("value")
    predictions = dataset.with_rows(
        materialize(_fit_with_holdout(dataset, get_preset_settings(preset, "value")))
    )
    training = predictions.where(is_training())
    variance = intervals.residual_variance(
        training.rows, dataset.target, dataset.layout.width
    )
    prediction_intervals = (
        intervals.IntervalStats.fit(training)
        .leverage()
        .add_to(predictions.rows)
        .withColumn("half_width", intervals.interval_half_width(variance))
        .withColumn("covered", F.abs("residual") <= F.col("half_width"))
    )
    coverage_rate = F.avg(F.col("covered").cast("int")).alias("covered_share")
    publish_table(
        out_dir,
        "coverage",
        prediction_intervals.groupBy("split").agg(
            F.count("*").alias("n_rows"), coverage_rate
        ),
    )
    return prediction_intervals.select(
        "list_id", "split", "value", "predicted", "half_width", "covered"
    )


def _tune_linear_model(
    inputs: JobInputs,
    out_dir: str | None,
    tune: Callable[[Sequence[linear.SufficientStats]], linear.Search],
    num_folds: int,
    param_names: Sequence[str],
    metric_name: str,
) -> DataFrame:
    """Tune a linear model of log value, write all ``scores``, and return the refit coefficients and best parameters."""
    dataset = inputs.dataset("value").on_log_scale()
    fold_stats = linear.compute_fold_stats(dataset, hashed_fold(num_folds), num_folds)
    search = tune(fold_stats)
    publish_table(
        out_dir, "scores", search.score_table(inputs.spark, param_names, metric_name)
    )
    tuning_summary = {
        "alpha_max": linear.merge_stats(fold_stats).alpha_max(),
        **dict(
            zip(param_names, np.atleast_1d(search.candidates[search.best]).tolist())
        ),
        f"cv_{metric_name}": search.best_score,
    }
    term_names = [*dataset.layout.names, "intercept"]
    coefficients = create_local_dataframe(
        inputs.spark, "term string, coefficient double", [term_names, search.fit]
    )
    return coefficients.withColumns(
        {name: F.lit(value).cast("double") for name, value in tuning_summary.items()}
    )


def ridge_cv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit ridge coefficients for log value, selecting the best of 50 penalties by 10-fold CV R-squared."""
    coefficients = _tune_linear_model(
        JobInputs(spark, data_dir), out_dir, linear.tune_ridge, 10, ["alpha"], "r2"
    )
    return coefficients.drop("alpha_max")


def lasso_cv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit lasso coefficients for log value, selecting the best of 500 penalties by 10-fold CV MSE."""
    coefficients = _tune_linear_model(
        JobInputs(spark, data_dir),
        out_dir,
        linear.tune_lasso,
        10,
        ["alpha", "l1_ratio"],
        "mse",
    )
    return coefficients.drop("l1_ratio")


def elastic_net_cv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit elastic-net coefficients for log value, selecting from 20 L1 ratios and 100 penalties by 5-fold CV MSE."""
    return _tune_linear_model(
        JobInputs(spark, data_dir),
        out_dir,
        linear.tune_elastic_net,
        5,
        ["alpha", "l1_ratio"],
        "mse",
    )


def _compare_models(
    dataset: Dataset, ensembles: dict[str, TreeSettings], out_dir: str | None
) -> DataFrame:
    predictions = publish_table(
        out_dir, "predictions", comparison.predict_out_of_sample(dataset, ensembles)
    )
    return comparison.summarize_regressions(
        predictions, dataset.target, dataset.rows.count()
    )


def omv_model_comparison(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    preset: str | None = None,
) -> DataFrame:
    """Compare random forest, ridge and lasso for log OMV by 5-fold CV and holdout error in dollars."""
    cars = JobInputs(spark, data_dir).modelling_cars.where(F.col("omv") > 0)
    dataset = datasets.prepare_dataset(cars, datasets.OMV_STUDY).on_log_scale()
    return _compare_models(
        dataset, {"forest": get_preset_settings(preset, "omv")}, out_dir
    )


def value_model_comparison(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    preset: str | None = None,
) -> DataFrame:
    """Compare boosted trees, random forest, ridge and lasso for log value by 5-fold CV and holdout error in dollars."""
    ensembles = {
        "boosted": get_preset_settings(preset, "value"),
        "forest": get_preset_settings(preset, "omv"),
    }
    return _compare_models(
        JobInputs(spark, data_dir).dataset("value").on_log_scale(), ensembles, out_dir
    )
