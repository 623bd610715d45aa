"""Write trained trees in MLlib's persistence format so they load, score and save like native MLlib models."""

from __future__ import annotations

import json
import time
from collections.abc import Sequence
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import SparkSession

from forecourt.models.histograms import Tree, compute_split_gains
from forecourt.runtime import create_local_dataframe

if TYPE_CHECKING:
    from forecourt.models.trees import TreeSettings

_NODE_SQL_TEMPLATE = """
    struct(
        int(id) AS id, prediction, {impurity} AS impurity, {stats} AS impurityStats, bigint(weight) AS rawCount,
        if(feature < 0, -1d, {gain}) AS gain,
        int(if(feature < 0, -1, child)) AS leftChild, int(if(feature < 0, -1, child + 1)) AS rightChild,
        struct(
            int(feature) AS featureIndex, if(feature < 0, array(), array(threshold)) AS leftCategoriesOrThreshold,
            -1 AS numCategories
        ) AS split
    ) AS nodeData
"""
_GINI_EXPRESSIONS = {
    "impurity": "2 * mean * (1 - mean)",
    "stats": "array(weight - total, total)",
    "gain": "2 * gain",
}
_VARIANCE_EXPRESSIONS = {
    "impurity": "greatest(squares / greatest(weight, 1) - mean * mean, 0)",
    "stats": "array(weight, total, squares)",
    "gain": "gain",
}


def write_ensemble(
    spark: SparkSession,
    path: str,
    trees: Sequence[Tree],
    edges: Sequence[np.ndarray],
    num_features: int,
    settings: TreeSettings,
    estimator: Estimator,
    model_class: type,
) -> None:
    """Write a new model directory that ``model_class`` can load, using the parameters of ``estimator``."""
    is_forest_classifier = settings.is_forest and settings.classifies
    param_map = {
        param.name: value for param, value in estimator.extractParamMap().items()
    }
    extra_metadata = {
        "numFeatures": num_features,
        "numTrees": len(trees),
        **({"numClasses": 2} if is_forest_classifier else {}),
    }
    model_metadata = _build_metadata_json(
        spark, model_class, estimator.uid, paramMap=param_map, **extra_metadata
    )
    create_local_dataframe(spark, "value string", [[model_metadata]]).write.text(
        f"{path}/metadata"
    )
    tree_class = (
        DecisionTreeClassificationModel
        if is_forest_classifier
        else DecisionTreeRegressionModel
    )
    tree_metadata = [
        _build_metadata_json(spark, tree_class, f"{estimator.uid}_{tree_id}")
        for tree_id in range(len(trees))
    ]
    tree_columns = [range(len(trees)), tree_metadata, settings.tree_weights]
    create_local_dataframe(
        spark, "treeID int, metadata string, weights double", tree_columns
    ).write.parquet(f"{path}/treesMetadata")

    thresholds = np.full((num_features, settings.bins), 0.5)
    for feature, bin_edges in enumerate(edges):
        thresholds[feature, : len(bin_edges)] = bin_edges
    nodes = pa.concat_tables(
        _build_node_table(tree_id, tree, thresholds, is_forest_classifier)
        for tree_id, tree in enumerate(trees)
    )
    node_expr = _NODE_SQL_TEMPLATE.format(
        **(_GINI_EXPRESSIONS if is_forest_classifier else _VARIANCE_EXPRESSIONS)
    )
    spark.createDataFrame(nodes).selectExpr(
        "int(tree) AS treeID", node_expr
    ).write.parquet(f"{path}/data")


def _build_metadata_json(
    spark: SparkSession, model_class: type, uid: str, **extra_metadata: object
) -> str:
    jvm_class_name = f"{model_class.__module__.replace('pyspark', 'org.apache.spark')}.{model_class.__name__}"
    header = {
        "class": jvm_class_name,
        "timestamp": round(1000 * time.time()),
        "sparkVersion": spark.version,
        "uid": uid,
    }
    return json.dumps(
        {**header, "paramMap": {}, "defaultParamMap": {}, **extra_metadata}
    )


def _build_node_table(
    tree_id: int, tree: Tree, thresholds: np.ndarray, is_forest_classifier: bool
) -> pa.Table:
    """Build a tree's node table. As in MLlib, sibling leaves with equal predictions are merged into their parent."""
    prediction = (
        (tree.means > 0.5).astype(float) if is_forest_classifier else tree.means
    )
    feature = tree.feature.copy()
    left = tree.child
    right = tree.child + (feature >= 0)
    keep_mask = np.ones(len(feature), dtype=bool)
    for _ in range(tree.depth[-1]):
        is_prunable = (
            (feature >= 0)
            & (feature[left] < 0)
            & (feature[right] < 0)
            & (prediction[left] == prediction[right])
        )
        (
            feature[is_prunable],
            keep_mask[left[is_prunable]],
            keep_mask[right[is_prunable]],
        ) = (-1, False, False)
    node_ids = np.cumsum(keep_mask) - 1
    columns = {
        "tree": np.full(len(node_ids), tree_id),
        "id": node_ids,
        "child": node_ids[left],
        "feature": feature,
        "threshold": thresholds[feature, tree.cut],
        "gain": compute_split_gains(tree.tally[:, left], tree.tally[:, right]),
        "prediction": prediction,
        "mean": tree.means,
        **dict(zip(("weight", "total", "squares"), tree.tally)),
    }
    return pa.table(columns).filter(keep_mask)
