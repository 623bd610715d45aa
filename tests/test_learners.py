"""Test the model training algorithms against dense NumPy reference solutions."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from forecourt.models import datasets, linear, logistic, splits, trees
from forecourt.models.features import FeatureMismatchError, FeatureScaler, Vocabulary
from forecourt.models.intervals import IntervalStats, Leverage, pseudo_inverse
from forecourt.models.moments import cross_products
from tests.support import make_dataframe, collect_rows

LEVELS = ["", "a", "b", "é"]
TASK = datasets.Task("y", ("u", "v", "w"), ("model",))
SCHEMA = (
    "row_no long, list_id string, u double, v double, w double, model string, fold int"
)


def _build_design_matrix(numerics, levels):
    return np.column_stack([numerics, np.eye(len(LEVELS))[levels, 1:]])


def _make_dataset(spark, numerics, levels, target):
    rows = [
        (i, str(i % 97), *values, LEVELS[level], i % 5, y)
        for i, (values, level, y) in enumerate(
            zip(numerics.tolist(), levels, target.tolist())
        )
    ]
    df = make_dataframe(
        spark, f"{SCHEMA}, y {'int' if target.dtype == int else 'double'}", rows
    )
    return datasets.prepare_dataset(df, TASK)


def _compute_cross_products(design, target):
    augmented = np.column_stack([design, np.ones(len(target)), target])
    return augmented.T @ np.delete(augmented, slice(3, 2 + len(LEVELS)), axis=1)


def _make_sample(design, target):
    return linear.SufficientStats(
        _compute_cross_products(design, target), first_level=3
    )


def _collect_column(df, column):
    return np.array(
        [row[column] for row in collect_rows(df.orderBy("row_no").select(column))]
    )


@pytest.fixture(scope="module")
def regression_problem():
    """Generate regression data with widely varying feature scales and one feature nearly collinear with the level."""
    rng = np.random.default_rng(1)
    levels = rng.integers(len(LEVELS), size=400)
    numerics = np.column_stack(
        [
            rng.normal(1e5, 4e4, 400),
            1600 + 400 * levels + rng.normal(0, 5, 400),
            rng.normal(0, 1, 400),
        ]
    )
    return (
        numerics,
        levels,
        _build_design_matrix(numerics, levels) @ [-5e-6, 4e-4, 0.3, 0.2, -0.4, 0.1]
        + rng.normal(10, 0.1, 400),
    )


@pytest.fixture(scope="module")
def class_problem():
    rng = np.random.default_rng(2)
    levels = rng.integers(len(LEVELS), size=600)
    numerics = rng.normal(0, 0.7, (600, 3))
    log_odds = 2 * numerics[:, 0] + numerics[:, 1] ** 2 - (levels == 2)
    return numerics, levels, (log_odds + rng.logistic(size=600) > 0).astype(int)


def test_vocabulary_baselines():
    assert Vocabulary.of("brand", ["b", "é", "B", "b"]) == Vocabulary(
        "brand", "B", ("b", "é")
    )
    assert Vocabulary.of("brand", ["b", "a"], baseline="b") == Vocabulary(
        "brand", "b", ("a",)
    )
    assert Vocabulary.of("brand", ["b", "a"], baseline="absent") == Vocabulary(
        "brand", None, ("a", "b")
    )


def test_vectors_cross_products_and_leverage_match_dense_design_matrix(
    spark, regression_problem
):
    numerics, levels, target = regression_problem
    dataset = _make_dataset(spark, *regression_problem)
    design = _build_design_matrix(numerics, levels)
    vectors_df = dataset.layout.vectorize(dataset.rows).withColumn(
        "features", vector_to_array("features")
    )
    np.testing.assert_array_equal(_collect_column(vectors_df, "features"), design)
    expected = [
        _compute_cross_products(design[fold::5], target[fold::5]) for fold in range(5)
    ]
    np.testing.assert_allclose(
        cross_products(dataset, F.col("fold"), 5), expected, rtol=1e-10
    )
    expected_leverage = np.sum(np.linalg.qr(design).Q ** 2, axis=1)
    np.testing.assert_allclose(
        _collect_column(
            IntervalStats.fit(dataset).leverage().add_to(dataset.rows), "leverage"
        ),
        expected_leverage,
        rtol=1e-8,
    )


def test_leverage_rejects_mismatched_feature_layout(spark, regression_problem):
    dataset = _make_dataset(spark, *regression_problem)
    with pytest.raises(FeatureMismatchError):
        Leverage.from_table(
            IntervalStats.fit(dataset).table(spark),
            replace(dataset.layout, numerics=("v", "u", "w")),
        )


def test_incomplete_rows_are_counted_and_excluded_from_vocabulary(spark):
    rows = [
        (1.0, 1.0, 1.0, "a", 1.0),
        (None, 1.0, 1.0, "b", 1.0),
        (1.0, 1.0, 1.0, None, 1.0),
        (1.0, 1.0, 1.0, "c", None),
    ]
    dataset = datasets.prepare_dataset(
        make_dataframe(
            spark, "u double, v double, w double, model string, y double", rows
        ),
        TASK,
    )
    assert (dataset.rows.count(), dataset.dropped_rows, dataset.layout.width) == (
        1,
        3,
        3,
    )


def test_pseudo_inverse_handles_collinear_and_zero_columns():
    rng = np.random.default_rng(3)
    levels = rng.integers(3, size=50)
    feature = rng.normal(size=50)
    design = _build_design_matrix(
        np.column_stack([feature, 2 * feature + 3 * (levels == 1), np.zeros(50)]),
        levels,
    )
    diagonal, left, right = pseudo_inverse(
        design.T @ design[:, :3], design[:, 3:].sum(axis=0)
    )
    np.testing.assert_allclose(
        np.diag(diagonal) + left @ right.T,
        np.linalg.pinv(design.T @ design, 1e-10),
        atol=1e-12,
    )


def test_ridge_and_least_squares_match_direct_solution(regression_problem):
    numerics, levels, target = regression_problem
    design = np.column_stack(
        [
            _build_design_matrix(numerics, levels),
            numerics[:, 2],
            np.full(len(target), 0.1),
        ]
    )
    stats = _make_sample(design, target)
    with_intercept = np.column_stack([design, np.ones(len(target))])
    for alpha, coefs in [
        (0.0, stats.least_squares()),
        *zip(linear.RIDGE_ALPHAS, stats.ridge(linear.RIDGE_ALPHAS)),
    ]:
        augmented = np.vstack(
            [
                with_intercept,
                np.sqrt(alpha) * np.eye(*(design.shape[1], design.shape[1] + 1)),
            ]
        )
        expected_coefs = np.linalg.lstsq(
            augmented, np.append(target, np.zeros(design.shape[1]))
        )[0]
        np.testing.assert_allclose(
            with_intercept @ coefs, with_intercept @ expected_coefs, atol=1e-6
        )


@pytest.mark.parametrize("absent", [0, 2], ids=["baseline", "indicator"])
def test_least_squares_handles_absent_level_and_collinear_feature(
    regression_problem, absent
):
    numerics, levels, target = (
        array[regression_problem[1] != absent] for array in regression_problem
    )
    design = np.column_stack(
        [_build_design_matrix(numerics, levels), 900.0 + 200 * levels]
    )
    with_intercept = np.column_stack([design, np.ones(len(target))])
    expected = with_intercept @ np.linalg.lstsq(with_intercept, target)[0]
    np.testing.assert_allclose(
        with_intercept @ _make_sample(design, target).least_squares(),
        expected,
        atol=1e-6,
    )


@pytest.mark.parametrize("ratio", [1.0, 0.5, 0.05])
def test_elastic_net_satisfies_kkt_conditions(regression_problem, ratio):
    numerics, levels, target = regression_problem
    design = np.column_stack(
        [_build_design_matrix(numerics, levels), numerics[:, 2] + (levels == 1)]
    )
    penalties = np.array([(alpha, ratio) for alpha in np.logspace(5, -4, 40)])
    for (alpha, _), coefs in zip(
        penalties, _make_sample(design, target).elastic_net(penalties)
    ):
        slopes = coefs[:-1]
        residuals = target - design @ coefs[:-1] - coefs[-1]
        subgradient = (
            (design - design.mean(axis=0)).T @ residuals / len(target)
            - alpha * (1 - ratio) * slopes
        ) / (alpha * ratio)
        np.testing.assert_allclose(
            subgradient[slopes != 0], np.sign(slopes[slopes != 0]), atol=1e-2
        )
        assert (
            np.all(np.abs(subgradient[slopes == 0]) <= 1 + 1e-6)
            and abs(residuals.mean()) < 1e-9
        )


def test_cross_validation_scores_out_of_fold_and_skips_empty_folds(regression_problem):
    numerics, levels, target = regression_problem
    design = _build_design_matrix(numerics, levels)
    fold_stats = [
        _make_sample(design[rows], target[rows])
        for rows in (slice(100), slice(0), slice(100, None))
    ]
    cv_result = linear.tune_ridge(fold_stats)
    coefs = fold_stats[2].ridge(linear.RIDGE_ALPHAS)
    mse = np.mean(
        (design[:100] @ coefs[:, :-1].T + coefs[:, -1] - target[:100, None]) ** 2,
        axis=0,
    )
    assert cv_result.folds == [0, 2]
    np.testing.assert_allclose(
        cv_result.scores[0], 1 - mse / target[:100].var(), atol=1e-8
    )
    assert cv_result.best_score == cv_result.scores.mean(axis=0).max()


def test_logistic_regression_matches_dense_newton_solver(spark, class_problem):
    numerics, levels, labels = class_problem
    design = np.column_stack(
        [_build_design_matrix(numerics, levels), np.ones(len(labels))]
    )

    def fit_dense(mask, strength):
        coefs = np.zeros(design.shape[1])
        penalty = np.diag([1 / strength] * (design.shape[1] - 1) + [0])
        for _ in range(30):
            probs = 1 / (1 + np.exp(-design[mask] @ coefs))
            hessian = (design[mask].T * probs * (1 - probs)) @ design[mask] + penalty
            coefs -= np.linalg.solve(
                hessian, design[mask].T @ (probs - labels[mask]) + penalty @ coefs
            )
        return coefs

    cv_result = logistic.tune_logistic(_make_dataset(spark, *class_problem))
    fold_ids = np.arange(len(labels)) % 5
    expected_accuracy = [
        [
            np.mean(
                (design @ fit_dense(fold_ids != fold, strength) > 0)[fold_ids == fold]
                == labels[fold_ids == fold]
            )
            for strength in logistic.STRENGTHS
        ]
        for fold in range(5)
    ]
    np.testing.assert_allclose(cv_result.scores, expected_accuracy)
    np.testing.assert_allclose(
        cv_result.fit,
        fit_dense(fold_ids >= 0, logistic.STRENGTHS[cv_result.best]),
        atol=5e-3,
    )


def test_tree_model_ignores_row_order_and_rejects_mismatched_features(
    spark, regression_problem
):
    dataset = _make_dataset(spark, *regression_problem)
    settings = trees.TreeSettings(trees.FOREST_REGRESSOR, trees=3, depth=4)
    model, shuffled_model = (
        trees.fit_trees(dataset.with_rows(df), settings)
        for df in (dataset.rows, dataset.rows.repartition(5))
    )
    np.testing.assert_array_equal(
        *(
            _collect_column(m.predict(dataset.rows), "predicted")
            for m in (model, shuffled_model)
        )
    )

    invalid_df = (
        dataset.rows.limit(1)
        .withColumn("model", F.lit("unseen"))
        .union(dataset.rows.limit(1).withColumn("u", F.lit(None)))
    )
    assert _collect_column(model.predict(invalid_df), "predicted").tolist() == [
        None,
        None,
    ]
    with pytest.raises(FeatureMismatchError):
        model.predict(dataset.rows.drop("u"))
    with pytest.raises(FeatureMismatchError):
        replace(model, layout=replace(model.layout, numerics=("u", "v")))


def _generate_dataset(spark, n_rows, n_models):
    columns = [
        "sin(id) AS u",
        "cos(3 * id) AS v",
        "double(id % 7) AS w",
        f"string(id % {n_models}) AS model",
    ]
    df = spark.range(n_rows).selectExpr(
        "id AS row_no", *columns, f"u + sin(id % {n_models}) AS y"
    )
    return datasets.prepare_dataset(df, TASK)


def test_high_cardinality_feature_avoids_quadratic_memory(spark):
    dataset = _generate_dataset(spark, 18_000, 6_000)
    fold_stats = linear.compute_fold_stats(dataset, F.pmod(F.hash("row_no"), 10), 10)
    tracemalloc.start()
    cv_result = linear.tune_ridge(fold_stats)
    interval_stats = IntervalStats.fit(dataset)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (
        cv_result.best_score > 0.98
        and len(cv_result.fit)
        == len(interval_stats.leverage().with_itself) + 1
        == 6_003
    )
    assert peak_bytes + sum(stats.products.nbytes for stats in fold_stats) < 30e6

    one_row_per_level = dataset.where(F.col("row_no") < 6_000)
    model = trees.fit_trees(
        one_row_per_level, trees.TreeSettings(trees.BOOSTED_REGRESSOR, trees=1, depth=2)
    )
    assert (
        model.predict(one_row_per_level.rows).agg(F.corr("y", "predicted")).first()[0]
        > 0.6
    )


def test_tree_fit_is_independent_of_default_parallelism(spark, monkeypatch):
    dataset = _generate_dataset(spark, 60_000, 5)
    predictions = []
    for parallelism in (4, 64):
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        model = trees.fit_trees(
            dataset, trees.TreeSettings(trees.FOREST_REGRESSOR, trees=2, depth=3)
        )
        predictions.append(
            _collect_column(model.predict(dataset.rows.limit(100)), "predicted")
        )
    np.testing.assert_allclose(*predictions, rtol=1e-9)


@pytest.mark.parametrize("name", ["sale", "boosted_sale"])
def test_duplicate_rows_contribute_to_tree_fit(spark, name):
    labels = np.arange(2_000) % 2
    dataset = _make_dataset(spark, np.outer(labels, np.ones(3)), labels, labels)
    negative_score, positive_score = _collect_column(
        trees.fit_trees(dataset, trees.PRESETS["compact"][name]).predict(dataset.rows),
        "predicted",
    )[:2]
    assert negative_score < 0.1 and positive_score > 0.9


def test_heavily_duplicated_row_is_spread_across_partitions(spark):
    dataset = _generate_dataset(spark, 1, 1)
    examples_df, n_rows = trees.prepare_training_examples(
        dataset.with_rows(dataset.rows.selectExpr("*", "explode(sequence(1, 50001))"))
    )
    partition_sizes = [
        row["count"]
        for row in collect_rows(examples_df.groupBy(F.spark_partition_id()).count())
    ]
    assert (
        sum(partition_sizes) == n_rows == 50_001 and max(partition_sizes) < n_rows / 4
    )


def test_preset_defaults_to_full_and_excessive_depth_raises(monkeypatch):
    monkeypatch.delenv(trees.PRESET_ENV_VAR)
    assert (
        trees.get_preset_settings(None, "omv").trees,
        trees.get_preset_settings("compact", "omv").trees,
    ) == (500, 12)
    with pytest.raises(ValueError, match="at most 30"):
        trees.TreeSettings(trees.FOREST_REGRESSOR, trees=1, depth=31)


def test_save_and_load_preserve_full_forest_size_and_depth(
    spark, regression_problem, tmp_path
):
    dataset = _make_dataset(spark, *(array[:30] for array in regression_problem))
    trees.fit_trees(dataset, trees.get_preset_settings("full", "omv")).save(
        spark, str(tmp_path)
    )
    loaded = trees.TreeModel.load(spark, str(tmp_path))
    assert (loaded.ensemble.getNumTrees, loaded.ensemble.getMaxDepth()) == (
        500,
        loaded.settings.depth,
    )


def test_constant_feature_scales_to_zero(spark):
    df = make_dataframe(
        spark, "flat double, step int", [(0.1, 0), (0.1, 0), (0.1, 2), (0.1, 2)]
    )
    scaled = collect_rows(FeatureScaler.fit(df, df.columns).apply(df))
    assert [(row["flat"], row["step"]) for row in scaled] == [
        (0, -1),
        (0, -1),
        (0, 1),
        (0, 1),
    ]


def test_splits_depend_on_seed_but_not_on_partitioning(spark):
    adverts_df = spark.range(2_000).selectExpr(
        "string(id) AS list_id", "int(id % 10 = 0) AS quick_sale"
    )

    def collect_splits(df, seed):
        splits_df = splits.stratified_sides(df, seed).withColumn(
            "holdout", splits.holdout_side(seed)
        )
        return collect_rows(splits_df.orderBy("list_id"))

    baseline = collect_splits(adverts_df, 1)
    assert (
        baseline
        == collect_splits(adverts_df.repartition(3), 1)
        != collect_splits(adverts_df, 2)
    )
    quick_sale_folds = [row["fold"] for row in baseline if row["quick_sale"]]
    assert [quick_sale_folds.count(fold) for fold in (None, *range(5))] == [
        40,
        32,
        32,
        32,
        32,
        32,
    ]
