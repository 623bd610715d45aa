"""Vectorised batch scoring for trained tree ensembles.

MLlib builds a feature vector for each row and searches it at every node. Here each task bins its rows by the
ensemble's split thresholds and traverses each tree with the whole batch, as it does during training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from forecourt.models import histograms
from forecourt.models.features import FeatureLayout
from forecourt.models.histograms import BinnedFeatures, Tree
from forecourt.runtime import register_pickle_by_value

if TYPE_CHECKING:
    from forecourt.models.trees import TreeSettings

register_pickle_by_value(histograms)

# Evaluating a split has a nearly fixed cost, so score several Arrow batches together to amortise it.
_BATCHES_PER_CHUNK = 8


@dataclass(frozen=True, eq=False)
class BatchScorer:
    """Ensemble scorer. Tree cuts index into each numeric feature's ``edges``; ``outputs`` holds per-node values."""

    edges: list[np.ndarray]
    trees: list[Tree]
    outputs: list[np.ndarray]

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        path: str,
        layout: FeatureLayout,
        settings: TreeSettings,
    ) -> BatchScorer:
        """Load a trained ensemble's nodes from a saved MLlib model directory."""
        counts = [F.get("impurityStats", label) for label in (0, 1)]
        class_probs = [
            F.coalesce(F.try_divide(count, counts[0] + counts[1]), F.lit(0.0))
            for count in counts
        ]
        output_cols = (
            class_probs
            if settings.is_forest and settings.classifies
            else ["prediction"]
        )
        split_cols = (
            "split.featureIndex",
            F.get("split.leftCategoriesOrThreshold", 0),
            "leftChild",
            "rightChild",
        )
        nodes_df = (
            spark.read.parquet(f"{path}/data")
            .select("treeID", "nodeData.*")
            .select("treeID", "id", *split_cols, *output_cols)
        )
        table = nodes_df.toArrow().sort_by(
            [("treeID", "ascending"), ("id", "ascending")]
        )
        _, node_id, feature, threshold, left, right, *outputs = (
            column.to_numpy() for column in table.columns
        )

        edges, split_bin = [], np.zeros_like(feature)
        for feature_index in range(len(layout.numerics)):
            bin_edges, split_bin[feature == feature_index] = np.unique(
                threshold[feature == feature_index], return_inverse=True
            )
            edges.append(bin_edges)
        roots = np.arange(len(node_id)) - node_id
        children, outputs = np.column_stack([roots + left, roots + right]), np.stack(
            outputs
        )
        trees, node_orders = zip(
            *(
                _build_tree_breadth_first(root, feature, split_bin, children)
                for root in np.unique(roots)
            )
        )
        return cls(
            edges, list(trees), [outputs.take(order, axis=1) for order in node_orders]
        )

    def prediction(self, layout: FeatureLayout, settings: TreeSettings) -> Column:
        """Build a column that scores encoded rows with the first ``settings.trees`` trees, aggregated as in MLlib."""
        edges = self.edges
        ensemble = list(zip(self.trees, self.outputs, settings.tree_weights))
        is_forest = settings.is_forest
        is_classifier = settings.classifies
        bin_dtype = np.min_scalar_type(max(layout.width, settings.bins))

        def score(columns: list[np.ndarray]) -> np.ndarray:
            bin_matrix = np.stack(
                [*map(np.searchsorted, edges, columns), *columns[len(edges) :]]
            ).astype(bin_dtype)
            features = BinnedFeatures(bin_matrix, len(edges))
            total = sum(
                (weight * outputs).take(tree.leaves(features), axis=1)
                for tree, outputs, weight in ensemble
            )
            if is_forest:
                return total[-1] / (
                    total.sum(axis=0) if is_classifier else len(ensemble)
                )
            return 1 / (1 + np.exp(-2 * total[0])) if is_classifier else total[0]

        @F.arrow_udf("double")
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
                yield pa.array(
                    score(
                        [
                            column.to_numpy()
                            for column in pa.chunked_array(chunk).flatten()
                        ]
                    )
                )

        numeric_cols = (F.col(name).cast("double") for name in layout.numerics)
        return predict(
            F.struct(
                *numeric_cols,
                *(
                    F.coalesce(position, F.lit(layout.width))
                    for position in layout.positions()
                ),
            )
        )


def _build_tree_breadth_first(
    root: int, feature: np.ndarray, split_bin: np.ndarray, children: np.ndarray
) -> tuple[Tree, np.ndarray]:
    """Return the tree at ``root`` in breadth-first order, and each node's index in the saved node arrays."""
    levels = [np.array([root])]
    while len(parents := levels[-1][feature[levels[-1]] >= 0]):
        levels.append(children[parents].ravel())
    order = np.concatenate(levels)
    depth = np.repeat(np.arange(len(levels)), list(map(len, levels)))
    is_split = feature[order] >= 0
    child = np.where(is_split, 2 * np.cumsum(is_split) - 1, np.arange(len(order)))
    return Tree(feature[order], split_bin[order], child, depth, np.empty((3, 0))), order
