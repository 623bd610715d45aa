"""Score rows for every combination of a set of binary features."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.models import forks
from forecourt.models.trees import FOREST_CLASSIFIER, TreeModel
from forecourt.runtime import new_scratch_path, register_pickle_by_value

register_pickle_by_value(forks)


def predict_flag_combinations(
    model: TreeModel, df: DataFrame, flags: Sequence[str], output_col: str = "predicted"
) -> DataFrame:
    """Return one row per input row and 0/1 combination of ``flags``, scored as by :meth:`TreeModel.predict`.

    A random forest classifier traverses each tree once per input row, since the combinations share most of their path.
    """
    layout = model.layout
    n_combinations = 2 ** len(flags)
    flag_cols = {
        flag: F.getbit("_mix", F.lit(bit)).cast("int") for bit, flag in enumerate(flags)
    }
    df = df.withColumns(dict.fromkeys(flags, F.lit(0)))
    if (
        model.ensemble is None
        or model.settings.learner != FOREST_CLASSIFIER
        or len(flags) > forks.MAX_FLAGS
    ):
        exploded_df = df.withColumn(
            "_mix", F.explode(F.sequence(F.lit(0), F.lit(n_combinations - 1)))
        )
        return model.predict(
            exploded_df.withColumns(flag_cols).drop("_mix"), output_col
        )

    broadcast_nodes = df.sparkSession.sparkContext.broadcast(
        _load_forest_nodes(df.sparkSession, model)
    )
    flag_indices = [layout.numerics.index(flag) for flag in flags]

    @F.arrow_udf("array<double>")
    def predict_proba(vectors: pa.Array, levels: pa.Array) -> pa.Array:
        numerics = (
            vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
        )
        flat_probas = broadcast_nodes.value.probabilities(
            numerics, levels.to_numpy(), flag_indices
        ).ravel()
        return pa.ListArray.from_arrays(
            np.arange(0, len(flat_probas) + 1, n_combinations, dtype=np.int32),
            flat_probas,
        )

    points_df = layout.as_points(df, *df.columns, model.can_predict().alias("_usable"))
    exploded_probas = F.posexplode(
        predict_proba(F.col("vector").cast("array<double>"), "level")
    ).alias("_mix", "_chance")
    exploded_df = points_df.select(*df.columns, "_usable", exploded_probas).withColumns(
        flag_cols
    )
    return exploded_df.select(
        *df.columns, F.when(F.col("_usable"), F.col("_chance")).alias(output_col)
    )


def _load_forest_nodes(spark: SparkSession, model: TreeModel) -> forks.TreeNodes:
    """Save the forest to a scratch path and load its nodes from MLlib's Parquet output."""
    path = new_scratch_path(spark)
    model.save(spark, path)
    # A split on a one-hot feature stores the single category that goes left instead of a threshold.
    split_value = F.get("split.leftCategoriesOrThreshold", 0)
    is_categorical = F.col("split.numCategories") > 0
    swap_children = is_categorical & (split_value == 1)
    left = F.col("leftChild")
    right = F.col("rightChild")
    class_counts = [F.get("impurityStats", label) for label in (0, 1)]
    table = (
        spark.read.parquet(f"{path}/trees/data")
        .select("treeID", "nodeData.*")
        .select(
            "treeID",
            "id",
            "split.featureIndex",
            F.when(is_categorical, 0.5).otherwise(split_value),
            F.when(swap_children, right).otherwise(left),
            F.when(swap_children, left).otherwise(right),
            *(
                F.coalesce(
                    F.try_divide(count, class_counts[0] + class_counts[1]), F.lit(0.0)
                )
                for count in class_counts
            ),
        )
        .toArrow()
        .sort_by([("treeID", "ascending"), ("id", "ascending")])
    )
    _, node_id, feature, threshold, left_id, right_id, *class_probas = (
        column.to_numpy() for column in table.columns
    )
    root = np.arange(len(node_id)) - node_id
    return forks.TreeNodes(
        np.unique(root),
        feature.astype(np.int64),
        threshold,
        root + left_id,
        root + right_id,
        *class_probas,
    )
