"""Backtest the published models on adverts collected after training."""

from __future__ import annotations

from functools import partial, reduce
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.models import metrics
from forecourt.operators.dealers import with_top_dealer
from forecourt.operators.joins import join_lookup
from forecourt.plans.inputs import TASKS, JobInputs
from forecourt.plans.store import daily_refresh
from forecourt.plans.training import MODEL_NAMES, open_release
from forecourt.runtime import (
    run_in_parallel,
    create_local_dataframe,
    materialize,
    new_scratch_path,
)
from forecourt.sources.versions import publish_tables

_SCORES_SCHEMA = "model_name string, known_rows long, score double"


def _get_unseen_rows(
    training: JobInputs, refreshed: JobInputs, model_name: str
) -> DataFrame:
    """Return a model's complete rows from the refreshed data, excluding adverts it was trained on.

    Top-dealer flags come from the pre-refresh sales, because including the new sales would leak their labels.
    """
    is_complete = TASKS[model_name].is_complete()
    df = (
        with_top_dealer(refreshed.sales(), training.sales())
        if model_name == "sale"
        else refreshed.rows_for(model_name)
    )
    training_ids = (
        training.rows_for(model_name).where(is_complete).select("list_id").distinct()
    )
    return join_lookup(df.where(is_complete), training_ids, "list_id", "left_anti")


def model_backtest(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    store_dir: str | None = None,
    out_dir: str | None = None,
    preset: str | None = None,
) -> DataFrame:
    """Evaluate the published models on newly crawled adverts and sales to show whether they need retraining.

    ``data_dir`` contains the training tables for the models in ``model_dir`` and a later crawl, which is ingested
    into the store in ``store_dir``. The input tables and models are not modified. Writes ``predictions`` and
    ``scores``. Rows with a brand or model unseen in training have ``known`` set to false and no prediction.
    ``score`` is the R-squared on the remaining rows (ROC AUC for the sale model), and is null unless they have
    at least two distinct target values.
    """
    training = JobInputs(spark, data_dir)
    refreshed = JobInputs(spark, store_dir or new_scratch_path(spark))
    load_release = partial(open_release, training, model_dir, preset, *MODEL_NAMES)
    release, _ = run_in_parallel(
        spark,
        call,
        [load_release, partial(daily_refresh, spark, data_dir, refreshed.data_dir)],
    )

    def evaluate_model(name: str) -> tuple[DataFrame, tuple]:
        model = release.model(name)
        predictions = materialize(
            model.predict(_get_unseen_rows(training, refreshed, name)).select(
                F.lit(name).alias("model_name"),
                "list_id",
                F.isnotnull("predicted").alias("known"),
                F.col(TASKS[name].target).cast("double").alias("actual"),
                "predicted",
            )
        )
        known_count, _, score = metrics.fit_summary(
            predictions.where("known"), "actual", model.settings.classifies
        )
        return predictions.withColumn("score", F.lit(score).cast("double")), (
            name,
            known_count,
            score,
        )

    prediction_dfs, summaries = zip(
        *run_in_parallel(spark, evaluate_model, MODEL_NAMES)
    )
    scores = create_local_dataframe(spark, _SCORES_SCHEMA, zip(*summaries))
    return publish_tables(
        out_dir,
        predictions=reduce(DataFrame.unionByName, prediction_dfs),
        scores=scores,
    )["predictions"]
