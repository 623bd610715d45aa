"""Distributed tree ensemble training, with a per-row cost independent of categorical cardinality.

MLlib caches an integer for every indicator of every row and scans them whether or not they are set. Here the
rows are written once to shared storage, with one value per categorical column. Each tree level is one job:
tasks build partial histograms, a shuffle sums them by tree, and only the best splits are collected to the driver.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from operator import attrgetter
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.models import histograms
from forecourt.models.features import FeatureLayout
from forecourt.models.histograms import (
    Block,
    BinnedFeatures,
    Frontier,
    GrowthParams,
    Tree,
)
from forecourt.runtime import register_pickle_by_value
from forecourt.working import WorkingTables, working_tables

if TYPE_CHECKING:
    from forecourt.models.trees import TreeSettings

register_pickle_by_value(histograms)

# As in MLlib, bin edges are computed from a sample of this size. The trees are trained on all rows.
_EDGE_SAMPLE_ROWS = 10_000
_PASS_BYTES = 256 * 1024 * 1024
_TREES_PER_CHECKPOINT = 4

_BLOCK_SCHEMA = "number long, cells binary, labels binary, margins binary"
_SPLIT_SCHEMA = "tree long, node long, feature long, cut long, sides array<double>"

_Batches = Iterator[pa.RecordBatch]
_RowValuesFn = Callable[[Block], np.ndarray]


def compute_bin_edges(
    train_df: DataFrame, n_rows: int, layout: FeatureLayout, settings: TreeSettings
) -> list[np.ndarray]:
    """Return the candidate split thresholds for each numeric feature."""
    fraction = min(1.0, max(_EDGE_SAMPLE_ROWS, settings.bins**2) / n_rows)
    sample = train_df.select(*layout.numerics).sample(fraction, settings.seed).toArrow()
    return [
        _compute_feature_edges(column.to_numpy().astype(float), settings.bins)
        for column in sample.columns
    ]


def _compute_feature_edges(sample: np.ndarray, bins: int) -> np.ndarray:
    """Return midpoints between adjacent distinct values, using equal-frequency bins if the values exceed ``bins``."""
    values, counts = np.unique(sample, return_counts=True)
    midpoints = (values[:-1] + values[1:]) / 2
    edges = []
    if len(values) <= bins:
        return midpoints
    for edge, rank in zip(midpoints, np.cumsum(counts)[:-1] + counts[1:] / 2):
        if rank > (len(edges) + 1) * len(sample) / bins:
            edges.append(edge)
    return np.array(edges)


def grow_trees(
    train_df: DataFrame,
    n_rows: int,
    layout: FeatureLayout,
    edges: Sequence[np.ndarray],
    settings: TreeSettings,
) -> list[Tree]:
    """Train a tree ensemble with MLlib's semantics. The partitions of ``train_df`` must be bounded in size."""
    params = GrowthParams(
        n_numerics=len(layout.numerics),
        width=layout.width,
        bins=settings.bins,
        tried=(
            math.ceil(math.sqrt(layout.width)) if settings.is_forest else layout.width
        ),
        min_leaf_rows=settings.min_leaf_rows,
        # For binary labels, the Gini impurity is twice the variance.
        min_gain=settings.min_gain
        / n_rows
        / (2 if settings.is_forest and settings.classifies else 1),
        bootstrap=settings.is_forest,
        seed=settings.seed % 2**64,
    )
    if settings.classifies and not settings.is_forest:
        train_df = train_df.withColumn("label", 2 * F.col("label") - 1)
    with working_tables(train_df.sparkSession) as tables:
        rows = _BinnedRows(tables, train_df, layout, edges, params)
        if settings.is_forest:
            return rows.grow(settings.trees, settings.depth, attrgetter("labels"))
        return _fit_boosted_trees(rows, settings)


def _fit_boosted_trees(rows: _BinnedRows, settings: TreeSettings) -> list[Tree]:
    """Fit the first tree to the labels (-1 and 1 for classification), and the rest to the loss's negative gradient."""
    is_classifier = settings.classifies

    def compute_margins(
        pending_trees: Sequence[tuple[Tree, float]], block: Block
    ) -> np.ndarray:
        updates = (
            (weight * tree.means).take(tree.leaves(block.cells))
            for tree, weight in pending_trees
        )
        return sum(updates, block.margins)

    def compute_residuals(
        pending_trees: Sequence[tuple[Tree, float]], block: Block
    ) -> np.ndarray:
        margin = compute_margins(pending_trees, block)
        return 2 * (block.labels - (np.tanh(margin) if is_classifier else margin))

    trees, pending_trees = [], []
    for weight in settings.tree_weights:
        if len(pending_trees) == _TREES_PER_CHECKPOINT:
            rows.store_margins(partial(compute_margins, pending_trees))
            pending_trees = []
        trees += rows.grow(
            1,
            settings.depth,
            (
                partial(compute_residuals, pending_trees)
                if trees
                else attrgetter("labels")
            ),
        )
        pending_trees.append((trees[-1], weight))
    return trees


class _BinnedRows:
    """Binned training data, materialized as a working table with one block per input partition."""

    def __init__(
        self,
        tables: WorkingTables,
        train_df: DataFrame,
        layout: FeatureLayout,
        edges: Sequence[np.ndarray],
        params: GrowthParams,
    ) -> None:
        cell_dtype = np.min_scalar_type(max(params.width, params.bins))

        def pack_partition(batches: _Batches) -> _Batches:
            if not (batches := list(batches)):
                return
            labels, *columns = (
                column.to_numpy() for column in pa.Table.from_batches(batches).columns
            )
            if not all(np.isfinite(column).all() for column in (labels, *columns)):
                raise ValueError("Features and targets must be finite numbers.")
            cells = np.stack(
                [*map(np.searchsorted, edges, columns), *columns[len(edges) :]]
            ).astype(cell_dtype)
            fields = [
                TaskContext.get().partitionId(),
                cells.tobytes(),
                labels.tobytes(),
                bytes(labels.nbytes),
            ]
            yield pa.record_batch(
                [[field] for field in (*fields, np.abs(labels).sum())],
                [*Block._fields, "mass"],
            )

        def unpack_blocks(batches: _Batches) -> Iterator[Block]:
            for batch in batches:
                for block_id, cells, *float_fields in zip(
                    *map(batch.column, Block._fields)
                ):
                    labels, margins = (
                        np.frombuffer(field.as_buffer()) for field in float_fields
                    )
                    matrix = np.frombuffer(cells.as_buffer(), cell_dtype).reshape(
                        -1, len(labels)
                    )
                    yield Block(
                        block_id.as_py(),
                        BinnedFeatures(matrix, params.n_numerics),
                        labels,
                        margins,
                    )

        numerics = (F.col(name).cast("double") for name in ("label", *layout.numerics))
        indices = (
            F.coalesce(index, F.lit(layout.width)) for index in layout.positions()
        )
        blocks_df = (
            layout.encode(train_df)
            .select(*numerics, *indices)
            .mapInArrow(pack_partition, f"{_BLOCK_SCHEMA}, mass double")
        )
        self.rules = params
        self._tables = tables
        self._unpack = unpack_blocks
        self._blocks, metrics = tables.measure(blocks_df, mass=F.sum("mass"))
        # Multiples of this power of two sum exactly, so the histogram merge order cannot affect the splits.
        self._grain = 8 * math.ulp(metrics["mass"] or 1.0)

    def store_margins(self, margin_fn: _RowValuesFn) -> None:
        """Checkpoint the updated margins by rewriting the working table."""
        unpack_blocks = self._unpack
        previous_df = self._blocks

        def update_margins(batches: _Batches) -> _Batches:
            for block in unpack_blocks(batches):
                fields = (
                    [array.tobytes()]
                    for array in (block.cells.columns, block.labels, margin_fn(block))
                )
                yield pa.record_batch([[block.number], *fields], list(Block._fields))

        self._blocks = self._tables.hold(
            previous_df.mapInArrow(update_margins, _BLOCK_SCHEMA)
        )
        self._tables.release(previous_df)

    def grow(self, n_trees: int, depth: int, target_fn: _RowValuesFn) -> list[Tree]:
        """Grow trees in parallel. Each pass processes as many leaves as fit in a task's histogram memory budget."""
        params = self.rules
        trees = [Tree.root()] * n_trees
        offsets = [0] * n_trees
        bytes_per_leaf = 5 * params.width + 24 * (
            min(params.n_numerics, params.tried) * params.bins + params.tried
        )
        while True:
            frontiers = {}
            leaf_budget = max(_PASS_BYTES // bytes_per_leaf, 1)
            for tree_id, tree in enumerate(trees):
                if n_leaves := min(
                    int(np.searchsorted(tree.depth, depth)) - offsets[tree_id],
                    leaf_budget,
                ):
                    frontiers[tree_id] = Frontier(
                        params, tree_id, tree, offsets[tree_id], n_leaves
                    )
                    offsets[tree_id], leaf_budget = (
                        offsets[tree_id] + n_leaves,
                        leaf_budget - n_leaves,
                    )
            if not frontiers:
                return trees
            tree_ids, *splits = self._best_splits(frontiers, target_fn)
            for tree_id in frontiers:
                trees[tree_id] = trees[tree_id].split(
                    *(column[tree_ids == tree_id] for column in splits)
                )

    def _best_splits(
        self, frontiers: dict[int, Frontier], target_fn: _RowValuesFn
    ) -> list[np.ndarray]:
        unpack_blocks = self._unpack
        quantization_step = self._grain

        def build_histograms(batches: _Batches) -> _Batches:
            hists = {}
            for block in unpack_blocks(batches):
                quantized_targets = (
                    np.rint(target_fn(block) / quantization_step) * quantization_step
                )
                for tree_id, frontier in frontiers.items():
                    hists[tree_id] = frontier.tally(
                        block, quantized_targets, hists.get(tree_id)
                    )
            for tree_id, hist in hists.items():
                yield pa.record_batch({"tree": [tree_id], "tally": [hist.tobytes()]})

        def select_splits(batches: _Batches) -> _Batches:
            hists = defaultdict(float)
            for batch in batches:
                for tree_id, hist in zip(*batch.columns):
                    hists[tree_id.as_py()] += np.frombuffer(hist.as_buffer()).reshape(
                        3, -1
                    )
            for tree_id, hist in hists.items():
                node, feature, cut, stats = frontiers[tree_id].best_splits(hist)
                splits = {
                    "node": node,
                    "feature": feature,
                    "cut": cut,
                    "sides": stats.tolist(),
                }
                yield pa.record_batch({"tree": np.full(len(node), tree_id), **splits})

        n_tasks = min(
            len(frontiers), self._blocks.sparkSession.sparkContext.defaultParallelism
        )
        hists_df = self._blocks.mapInArrow(
            build_histograms, "tree long, tally binary"
        ).repartition(n_tasks, "tree")
        *columns, stats = (
            hists_df.mapInArrow(select_splits, _SPLIT_SCHEMA)
            .toArrow()
            .sort_by("node")
            .columns
        )
        return [
            *(column.to_numpy() for column in columns),
            stats.combine_chunks().flatten().to_numpy().reshape(-1, 6),
        ]
