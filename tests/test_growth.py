"""Tests that ensembles on large datasets train without dense features and match MLlib."""

from dataclasses import replace

import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from forecourt.models import datasets, growth, trees
from forecourt.models.features import FeatureMismatchError, FeatureLayout
from forecourt.models.mixes import predict_flag_combinations

TASK = datasets.Task("y", ("x", "age", "flag"), ("model", "brand"))


def _make_car_dataset(spark, n_rows=3_000, n_models=7, classes=False):
    columns = [
        "string(id) AS list_id",
        "sin(id) AS x",
        "least(id % 97, 60) AS age",
        "pmod(hash(id), 2) AS flag",
        f"string(id % {n_models}) AS model",
        "string(id % 5) AS brand",
        "3 * x + age / 20 + flag + 4 * int(model = '3') - 3 * int(brand = '2') + cos(7 * id) AS worth",
        "int(worth > 2) AS y" if classes else "worth AS y",
    ]
    return datasets.prepare_dataset(spark.range(n_rows).selectExpr(*columns), TASK)


def _fit_without_cache(dataset, settings):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(trees, "_MAX_CACHE_BYTES", 0)
        patch.setattr(trees, "_MAX_TASK_ROWS", 1_000)
        return trees.fit_trees(dataset, settings)


def _collect_predictions(model, dataset):
    return dict(model.predict(dataset.rows).select("list_id", "predicted").collect())


def test_large_fit_uses_all_rows_without_dense_features(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(
        GBTRegressor,
        "fit",
        lambda *_: pytest.fail("Every indicator of every row was cached."),
    )
    dataset = _make_car_dataset(spark, n_rows=40_000, n_models=2_003)
    model = trees.fit_trees(
        dataset, trees.TreeSettings(trees.BOOSTED_REGRESSOR, trees=1, depth=2)
    )
    model.save(spark, f"{tmp_path}/model")
    root = (
        spark.read.parquet(f"{tmp_path}/model/trees/data")
        .select("nodeData.*")
        .where("id = 0")
        .first()
    )
    assert root.rawCount == 40_000
    assert (root.prediction, root.impurity) == pytest.approx(
        tuple(dataset.rows.agg(F.avg("y"), F.var_pop("y")).first())
    )


@pytest.mark.parametrize("learner", [trees.BOOSTED_REGRESSOR, trees.BOOSTED_CLASSIFIER])
def test_uncached_boosted_trees_match_mllib(spark, learner):
    settings = trees.TreeSettings(
        learner, trees=5, depth=3, min_gain=3.0, min_leaf_rows=20
    )
    dataset = _make_car_dataset(spark, classes=settings.classifies)
    uncached_model = _fit_without_cache(dataset, settings)
    mllib_model = trees.fit_trees(dataset, settings)
    assert _collect_predictions(uncached_model, dataset) == pytest.approx(
        _collect_predictions(mllib_model, dataset), abs=1e-8
    )
    assert uncached_model.importances() == pytest.approx(
        mllib_model.importances(), abs=1e-8
    )
    truncated_predictions = [
        _collect_predictions(model.stopped_after(2), dataset)
        for model in (uncached_model, mllib_model)
    ]
    assert truncated_predictions[0] == pytest.approx(truncated_predictions[1], abs=1e-8)


def test_uncached_fit_is_independent_of_partitioning_and_pass_size(
    spark, set_conf, monkeypatch
):
    dataset = _make_car_dataset(spark)
    settings = trees.TreeSettings(trees.BOOSTED_REGRESSOR, trees=2, depth=2)
    expected = _collect_predictions(_fit_without_cache(dataset, settings), dataset)
    set_conf("spark.sql.files.minPartitionNum", 1)
    monkeypatch.setattr(growth, "_PASS_BYTES", 1)
    assert (
        _collect_predictions(
            _fit_without_cache(
                dataset.with_rows(dataset.rows.repartition(3)), settings
            ),
            dataset,
        )
        == expected
    )


def test_uncached_forest_is_consistent_across_refit_reload_and_flag_combinations(
    spark, tmp_path
):
    dataset = datasets.prepare_dataset(
        _make_car_dataset(spark, classes=True).rows,
        replace(TASK, categories=("model",)),
    )
    settings = trees.TreeSettings(trees.FOREST_CLASSIFIER, trees=4, depth=3)
    model = _fit_without_cache(dataset, settings)
    model.save(spark, f"{tmp_path}/model")
    expected = _collect_predictions(model, dataset)
    assert (
        _collect_predictions(trees.TreeModel.load(spark, f"{tmp_path}/model"), dataset)
        == expected
    )
    assert (
        _collect_predictions(
            _fit_without_cache(
                dataset.with_rows(dataset.rows.repartition(3)), settings
            ),
            dataset,
        )
        == expected
    )
    assert (
        _collect_predictions(
            _fit_without_cache(dataset, replace(settings, seed=1)), dataset
        )
        != expected
    )
    combinations_df = predict_flag_combinations(
        model, dataset.rows.withColumn("stated", F.col("flag")), ["flag"]
    ).where("flag = stated")
    assert dict(combinations_df.select("list_id", "predicted").collect()) == expected


@pytest.mark.parametrize(
    "learner",
    [
        trees.FOREST_REGRESSOR,
        trees.FOREST_CLASSIFIER,
        trees.BOOSTED_REGRESSOR,
        trees.BOOSTED_CLASSIFIER,
    ],
)
def test_uncached_model_matches_mllib_predictions_without_feature_vectors(
    spark, learner, monkeypatch, tmp_path, set_conf
):
    settings = trees.TreeSettings(learner, trees=2, depth=3)
    dataset = _make_car_dataset(spark, classes=settings.classifies)
    model = _fit_without_cache(dataset, settings)
    model.save(spark, f"{tmp_path}/model")
    edge_cases = {
        "x": F.expr(
            "CASE int(list_id) WHEN 0 THEN NULL WHEN 1 THEN double('nan') WHEN 2 THEN -1e300 ELSE x END"
        ),
        "age": F.col("age") + 0.5,
        "model": F.expr(
            "CASE int(list_id) WHEN 3 THEN NULL WHEN 4 THEN 'unseen' ELSE model END"
        ),
    }
    expected_df = trees.TreeModel(model.layout, settings, model.ensemble).predict(
        dataset.rows.withColumns(edge_cases), "expected"
    )
    monkeypatch.setattr(
        FeatureLayout,
        "vectorize",
        lambda *_: pytest.fail("A vector was built for every row."),
    )
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    predictions_df = trees.TreeModel.load(spark, f"{tmp_path}/model").predict(
        model.predict(expected_df, "fitted"), "loaded"
    )
    expected, fitted, loaded = zip(
        *predictions_df.select("expected", "fitted", "loaded").collect()
    )
    assert (
        fitted
        == loaded
        == pytest.approx(expected, abs=0 if settings.is_forest else 1e-14)
    )
    assert fitted.count(None) == 3
    with pytest.raises(FeatureMismatchError):
        model.predict(dataset.rows.drop("x"))
