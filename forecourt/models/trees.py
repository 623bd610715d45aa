"""Random forests and gradient-boosted trees as MLlib models. Training on large datasets uses :mod:`growth`."""

from __future__ import annotations

import math
import os
from collections.abc import Collection, Iterator
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.ml import Estimator, Model, classification, regression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.models import growth
from forecourt.models.batch_scores import BatchScorer
from forecourt.models.datasets import Dataset
from forecourt.models.ensembles import write_ensemble
from forecourt.models.features import FEATURES, FeatureMismatchError, FeatureLayout
from forecourt.models.memory import reserving_cache
from forecourt.models.splits import SEED
from forecourt.runtime import checkpoint_with_metric, new_scratch_path
from forecourt.sources import folders

FOREST_REGRESSOR = "forest_regressor"
BOOSTED_REGRESSOR = "boosted_regressor"
FOREST_CLASSIFIER = "forest_classifier"
BOOSTED_CLASSIFIER = "boosted_classifier"

_ESTIMATOR_CLASSES: dict[str, tuple[type[Estimator], Any]] = {
    FOREST_REGRESSOR: (
        regression.RandomForestRegressor,
        regression.RandomForestRegressionModel,
    ),
    BOOSTED_REGRESSOR: (regression.GBTRegressor, regression.GBTRegressionModel),
    FOREST_CLASSIFIER: (
        classification.RandomForestClassifier,
        classification.RandomForestClassificationModel,
    ),
    BOOSTED_CLASSIFIER: (
        classification.GBTClassifier,
        classification.GBTClassificationModel,
    ),
}

# The maximum tree depth that MLlib supports.
MAX_DEPTH = 30

_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}
_MIN_TASK_ROWS, _MAX_TASK_ROWS = 5_000, 250_000
_MAX_TASK_BYTES = 128 * 1024 * 1024
_SMALL_FIT_TASKS = 8
_COPIES_PER_CHUNK = 100
# MLlib caches each row as a few objects, with one integer per feature (even if zero) and one per tree in a forest.
_ROW_BYTES, _INTEGER_BYTES = 100, 4
# Train with MLlib up to this cache size, since its passes have less startup overhead.
_MAX_CACHE_BYTES = 256 * 1024 * 1024


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for a tree ensemble. ``learning_rate`` applies to boosting only."""

    learner: str
    trees: int
    depth: int
    learning_rate: float = 0.15
    min_gain: float = 0.0
    min_leaf_rows: int = 1
    bins: int = 32
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.depth > MAX_DEPTH:
            raise ValueError(
                f"Trees can be at most {MAX_DEPTH} levels deep, not {self.depth}."
            )

    @property
    def classifies(self) -> bool:
        """Whether predictions are probabilities of class 1."""
        return self.learner in (FOREST_CLASSIFIER, BOOSTED_CLASSIFIER)

    @property
    def is_forest(self) -> bool:
        """Whether the ensemble is a random forest rather than gradient-boosted trees."""
        return self.learner in (FOREST_REGRESSOR, FOREST_CLASSIFIER)

    @property
    def step(self) -> float:
        """The boosting step size. MLlib's squared loss has no 1/2 factor, so its gradient is twice the residual."""
        return self.learning_rate if self.classifies else self.learning_rate / 2

    @property
    def tree_weights(self) -> list[float]:
        """The weight of each tree in the ensemble."""
        return [1.0] + [1.0 if self.is_forest else self.step] * (self.trees - 1)

    def estimator(self, n_rows: int) -> Estimator:
        """Build the MLlib estimator for a training set of ``n_rows`` rows."""
        if self.is_forest:
            ensemble_params = {
                "numTrees": self.trees,
                "featureSubsetStrategy": "sqrt",
                "bootstrap": True,
            }
        else:
            ensemble_params = {"maxIter": self.trees, "stepSize": self.step}
        return _ESTIMATOR_CLASSES[self.learner][0](
            maxDepth=self.depth,
            maxBins=self.bins,
            minInstancesPerNode=self.min_leaf_rows,
            # min_gain is a reduction in total loss, whereas MLlib measures gain per row.
            minInfoGain=self.min_gain / n_rows,
            seed=self.seed,
            **ensemble_params,
        )


# "full" is for production runs. "compact" trades a little accuracy for much faster training.
PRESETS = {
    "full": {
        "omv": TreeSettings(FOREST_REGRESSOR, trees=500, depth=MAX_DEPTH),
        "value": TreeSettings(BOOSTED_REGRESSOR, trees=500, depth=6),
        "sale": TreeSettings(FOREST_CLASSIFIER, trees=500, depth=MAX_DEPTH),
        "boosted_sale": TreeSettings(
            BOOSTED_CLASSIFIER, trees=500, depth=6, min_gain=0.1, min_leaf_rows=3
        ),
    },
    "compact": {
        "omv": TreeSettings(FOREST_REGRESSOR, trees=12, depth=10),
        "value": TreeSettings(BOOSTED_REGRESSOR, trees=12, depth=6),
        "sale": TreeSettings(FOREST_CLASSIFIER, trees=48, depth=12),
        "boosted_sale": TreeSettings(
            BOOSTED_CLASSIFIER, trees=10, depth=4, min_gain=0.1, min_leaf_rows=3
        ),
    },
}
DEFAULT_PRESET = "full"
PRESET_ENV_VAR = "FORECOURT_PRESET"


def get_preset_settings(preset: str | None, model_name: str) -> TreeSettings:
    """Return a model's settings from ``preset``, falling back to ``FORECOURT_PRESET`` and then to ``full``."""
    return PRESETS[preset or os.environ.get(PRESET_ENV_VAR) or DEFAULT_PRESET][
        model_name
    ]


@dataclass(frozen=True)
class TreeModel:
    """A fitted ensemble with its feature layout and settings. ``ensemble`` is ``None`` if the training set was empty.

    A model trained on a large dataset is expected to score large datasets too, so it has a batch ``scorer``.
    """

    layout: FeatureLayout
    settings: TreeSettings
    ensemble: Model | None
    scorer: BatchScorer | None = None

    def __post_init__(self) -> None:
        if self.ensemble is not None and self.ensemble.numFeatures != self.layout.width:
            raise FeatureMismatchError(
                f"The trees take {self.ensemble.numFeatures} features but the layout has {self.layout.width}; retrain."
            )

    def predict(self, rows: DataFrame, name: str = "predicted") -> DataFrame:
        """Add a prediction column, which is null where a feature is null or a level was not seen in training."""
        if self.ensemble is None:
            return rows.withColumn(name, F.lit(None).cast("double"))
        if self.scorer:
            self.layout.check(rows)
            scored_df = self.layout.encode(rows)
            prediction = self.scorer.prediction(self.layout, self.settings)
        else:
            # MLlib sets a model's parameters on every call, so use a copy for thread safety.
            scored_df = self.ensemble.copy().transform(self.layout.vectorize(rows))
            prediction = (
                F.get(vector_to_array("probability"), 1)
                if self.settings.classifies
                else F.col("prediction")
            )
        return scored_df.select(
            *rows.columns, F.when(self.can_predict(), prediction).alias(name)
        )

    def can_predict(self) -> Column:
        """Return whether an encoded row has no null features and no unseen categorical levels."""
        is_valid = F.expr(
            " AND ".join(f"{column} IS NOT NULL" for column in self.layout.numerics)
        )
        for vocabulary in self.layout.vocabularies:
            is_valid &= vocabulary.is_known()
        return is_valid

    def stopped_after(self, trees: int) -> TreeModel:
        """Return the boosted model truncated to the given number of trees."""
        settings = replace(self.settings, trees=trees)
        if self.ensemble is None or settings == self.settings:
            return replace(self, settings=settings)
        java_model = self.ensemble._java_obj
        args = (
            java_model.uid(),
            java_model.trees()[:trees],
            java_model.treeWeights()[:trees],
            java_model.numFeatures(),
        )
        truncated_model = self.ensemble._new_java_obj(
            java_model.getClass().getName(), *args
        )
        return TreeModel(
            self.layout, settings, type(self.ensemble)(truncated_model), self.scorer
        )

    def importances(self) -> dict[str, float]:
        """Return the normalized impurity-based importance of each feature."""
        if self.ensemble is None:
            return dict.fromkeys(self.layout.names, 0.0)
        return dict(
            zip(self.layout.names, self.ensemble.featureImportances.toArray().tolist())
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the trees, settings, feature order and vocabularies to a new directory."""
        metadata = {
            "layout": asdict(self.layout),
            "settings": asdict(self.settings),
            "fitted": self.ensemble is not None,
            "grown": self.scorer is not None,
        }
        folders.write_json(spark, f"{path}/model.json", metadata)
        if self.ensemble is not None:
            self.ensemble.copy().write().session(spark).save(f"{path}/trees")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TreeModel:
        """Load a model written by :meth:`save`."""
        metadata = folders.read_json(spark, f"{path}/model.json")
        layout = FeatureLayout.from_json(metadata["layout"])
        settings = TreeSettings(**metadata["settings"])
        reader = _ESTIMATOR_CLASSES[settings.learner][1].read().session(spark)
        ensemble = reader.load(f"{path}/trees") if metadata["fitted"] else None
        scorer = (
            BatchScorer.read(spark, f"{path}/trees", layout, settings)
            if metadata.get("grown")
            else None
        )
        return cls(layout, settings, ensemble, scorer)


def save_settings(spark: SparkSession, path: str, settings: TreeSettings) -> None:
    """Write only the settings to ``model.json``, where a saved model would store them."""
    folders.write_json(spark, f"{path}/model.json", {"settings": asdict(settings)})


def load_settings(spark: SparkSession, path: str) -> TreeSettings:
    """Load a saved model's settings without loading its trees."""
    return TreeSettings(**folders.read_json(spark, f"{path}/model.json")["settings"])


def prepare_training_examples(data: Dataset) -> tuple[DataFrame, int]:
    """Return the features and ``label`` of every row, including duplicates, and the row count.

    Learners sample by partition and row position. Here both depend only on the row contents and the
    row count, so training is reproducible on any cluster. Duplicates are distributed in numbered
    chunks so that a heavily duplicated row does not cause partition skew. Partition size is capped by the
    bytes of cached features, so a larger vocabulary produces more tasks rather than larger ones.
    """
    columns = [*data.layout.columns, "label"]
    labelled_df = data.rows.withColumn("label", F.col(data.target).cast("double"))
    counts_df, n_rows = checkpoint_with_metric(
        labelled_df.groupBy(columns).agg(F.count("*").alias("copies")), F.sum("copies")
    )
    rows_per_partition = min(
        _MAX_TASK_ROWS, _MAX_TASK_BYTES / (_INTEGER_BYTES * data.layout.width)
    )
    n_partitions = max(
        1,
        min(_SMALL_FIT_TASKS, n_rows // _MIN_TASK_ROWS),
        math.ceil(n_rows / rows_per_partition),
    )
    copies = F.col("copies")
    chunk_start = F.col("first_copy")
    chunk_size = F.greatest(F.ceil(F.sqrt(copies)), F.lit(_COPIES_PER_CHUNK))
    # Cast to float to drop the last digits of imputed means, which depend on summation order.
    float_cols = (
        F.col(name).cast("float") for name in (*data.layout.numerics, "label")
    )
    partition_key = F.xxhash64(
        *float_cols,
        *(vocabulary.column for vocabulary in data.layout.vocabularies),
        chunk_start,
    )
    examples_df = (
        counts_df.withColumn(
            "first_copy", F.explode(F.sequence(F.lit(0), copies - 1, chunk_size))
        )
        .repartition(n_partitions, partition_key)
        .sortWithinPartitions(partition_key)
        .withColumn(
            "copy",
            F.explode(
                F.sequence(chunk_start, F.least(chunk_start + chunk_size, copies) - 1)
            ),
        )
    )
    return examples_df.select(columns), n_rows


def fit_trees(data: Dataset, settings: TreeSettings) -> TreeModel:
    """Fit an ensemble on all rows of ``data``."""
    return _fit_ensemble(data, *prepare_training_examples(data), settings)


def fit_candidates(
    data: Dataset, candidates: Collection[TreeSettings]
) -> Iterator[TreeModel]:
    """Fit each candidate as :func:`fit_trees` would, preparing the training examples only once.

    Boosting never modifies earlier trees, so candidates that differ only in tree count reuse the largest model.
    """
    examples_df, n_rows = prepare_training_examples(data)
    boosted_models: dict[TreeSettings, TreeModel] = {}
    for settings in candidates:
        if settings.is_forest:
            yield _fit_ensemble(data, examples_df, n_rows, settings)
            continue
        max_trees = max(
            other.trees
            for other in candidates
            if replace(other, trees=settings.trees) == settings
        )
        largest_settings = replace(settings, trees=max_trees)
        if largest_settings not in boosted_models:
            boosted_models[largest_settings] = _fit_ensemble(
                data, examples_df, n_rows, largest_settings
            )
        yield boosted_models[largest_settings].stopped_after(settings.trees)


def _fit_ensemble(
    data: Dataset, examples_df: DataFrame, n_rows: int, settings: TreeSettings
) -> TreeModel:
    if n_rows == 0:
        return TreeModel(data.layout, settings, None)
    ints_per_row = data.layout.width + (settings.trees if settings.is_forest else 1)
    cached_bytes = n_rows * (_ROW_BYTES + _INTEGER_BYTES * ints_per_row)
    if cached_bytes > _MAX_CACHE_BYTES and settings.depth:
        return _grow_ensemble(data.layout, examples_df, n_rows, settings)
    label = F.col("label").alias(
        "label", metadata=_BINARY_LABEL_METADATA if settings.classifies else {}
    )
    train_df = data.layout.vectorize(examples_df).select(FEATURES, label)
    with reserving_cache(train_df.sparkSession, cached_bytes):
        return TreeModel(
            data.layout, settings, settings.estimator(n_rows).fit(train_df)
        )


def _grow_ensemble(
    layout: FeatureLayout, examples_df: DataFrame, n_rows: int, settings: TreeSettings
) -> TreeModel:
    spark = examples_df.sparkSession
    estimator = settings.estimator(n_rows)
    model_class = _ESTIMATOR_CLASSES[settings.learner][1]
    bin_edges = growth.compute_bin_edges(examples_df, n_rows, layout, settings)
    path = new_scratch_path(spark)
    trees = growth.grow_trees(examples_df, n_rows, layout, bin_edges, settings)
    write_ensemble(
        spark, path, trees, bin_edges, layout.width, settings, estimator, model_class
    )
    ensemble = model_class.read().session(spark).load(path)
    return TreeModel(
        layout, settings, ensemble, BatchScorer.read(spark, path, layout, settings)
    )
