"""Executor-side tree training: build histograms by node and bin, and select the best splits from merged histograms.

A row is stored as ``cells``: the bin index of each numeric feature, then for each categorical column the feature
vector index of its active indicator, or the vector's width if none is set. A histogram (``tally``) holds the sums
of the weights, targets and squared targets.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cache, cached_property
from typing import NamedTuple

import numpy as np

_BOOTSTRAP_TABLE_SIZE = 2**16
_POISSON_CDF = np.cumsum([1 / (math.e * math.factorial(count)) for count in range(12)])
_BOOTSTRAP_COUNTS = np.searchsorted(
    _POISSON_CDF, (np.arange(_BOOTSTRAP_TABLE_SIZE) + 0.5) / _BOOTSTRAP_TABLE_SIZE
).astype(np.uint8)

# Bitset partitioning costs time per split, and row traversal per level. Beyond these limits traversal is cheaper.
_PARTED_LEVELS, _PARTED_SPLITS = 14, 512


class GrowthParams(NamedTuple):
    """Tree training parameters. Each node considers ``tried`` random features. Gain is variance reduction."""

    n_numerics: int
    width: int
    bins: int
    tried: int
    min_leaf_rows: int
    min_gain: float
    bootstrap: bool
    seed: int


class BinnedFeatures:
    """Binned feature values in columnar layout. Split predicate results are cached and shared across trees."""

    def __init__(self, columns: np.ndarray, n_numerics: int) -> None:
        self.columns = columns
        self.n_numerics = n_numerics
        self._above: dict[tuple[int, int], np.ndarray] = {}

    def __len__(self) -> int:
        return self.columns.shape[1]

    def above(self, feature: int, cut: int) -> np.ndarray:
        """Return a bitset of the rows whose bin is above ``cut``, or whose indicator is set."""
        if (feature, cut) not in self._above:
            if feature < self.n_numerics:
                goes_right = self.columns[feature] > cut
            else:
                goes_right = (self.columns[self.n_numerics :] == feature).any(axis=0)
            self._above[feature, cut] = np.packbits(goes_right)
        return self._above[feature, cut]


class Block(NamedTuple):
    """A block of rows with their current boosting ``margins``. Its ``number`` seeds the bootstrap sampling."""

    number: int
    cells: BinnedFeatures
    labels: np.ndarray
    margins: np.ndarray


class Tree(NamedTuple):
    """Node arrays in breadth-first order. A leaf's ``feature`` is -1, and its ``child`` points to itself.

    A row goes to the right child, ``child + 1``, if its bin is above ``cut`` or its indicator is set.
    """

    feature: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    depth: np.ndarray
    tally: np.ndarray

    @classmethod
    def root(cls) -> Tree:
        """Create an untrained tree with only a root node."""
        return cls(
            np.array([-1]),
            np.array([0]),
            np.array([0]),
            np.array([0]),
            np.zeros((3, 1)),
        )

    @property
    def means(self) -> np.ndarray:
        """Each node's mean target."""
        return self.tally[1] / np.maximum(self.tally[0], 1)

    def leaves(
        self, cells: BinnedFeatures, rows: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the leaf index of every row, or only of the given ``rows``."""
        wide_levels = np.flatnonzero(
            np.bincount(self.depth[self.feature >= 0]) > _PARTED_SPLITS
        )
        n_levels = min(self.depth[-1], _PARTED_LEVELS, *wide_levels)
        paths = self._paths(cells, n_levels)
        lookup = np.zeros(1, dtype=np.intp)
        for _ in range(n_levels):
            lookup = np.column_stack(
                [self.child[lookup], self.child[lookup] + (self.feature[lookup] >= 0)]
            ).ravel()
        node = _at(lookup, paths if rows is None else _at(paths, rows))
        if n_levels == self.depth[-1]:
            return node
        return self._walk(
            cells,
            np.arange(len(cells)) if rows is None else rows,
            node,
            self.depth[-1] - n_levels,
        )

    def _paths(self, cells: BinnedFeatures, n_levels: int) -> np.ndarray:
        """Encode each row's path through the first ``n_levels`` as bits. Each split partitions a bitset of rows."""
        all_rows = np.packbits(np.ones(len(cells), dtype=bool))
        level_masks = [np.zeros_like(all_rows) for _ in range(n_levels)]
        stack = [(0, all_rows)] if n_levels else []
        n_nodes = int(np.searchsorted(self.depth, n_levels))
        feature, cut, child, depth = (array[:n_nodes].tolist() for array in self[:4])
        while stack:
            node, node_mask = stack.pop()
            right_mask = node_mask & cells.above(feature[node], cut[node])
            left_child = child[node]
            level_masks[depth[node]] |= right_mask
            if left_child < n_nodes and feature[left_child] >= 0:
                stack.append((left_child, node_mask ^ right_mask))
            if left_child < n_nodes and feature[left_child + 1] >= 0:
                stack.append((left_child + 1, right_mask))
        paths = np.zeros(len(cells), dtype=np.uint16)
        for level_mask in level_masks:
            paths += paths
            paths += np.unpackbits(level_mask, count=len(cells))
        return paths

    def _walk(
        self, cells: BinnedFeatures, rows: np.ndarray, node: np.ndarray, n_levels: int
    ) -> np.ndarray:
        """Traverse ``n_levels`` down from each row's current ``node`` and return the nodes reached."""
        matrix = cells.columns
        is_indicator = self.feature >= cells.n_numerics
        offsets = np.clip(self.feature, 0, cells.n_numerics) * len(cells)
        low = np.where(is_indicator, self.feature, self.cut + 1).astype(matrix.dtype)
        high = np.where(
            is_indicator, self.feature, (self.feature >= 0) * np.iinfo(matrix.dtype).max
        ).astype(matrix.dtype)
        for _ in range(n_levels):
            values = _at(matrix, rows + _at(offsets, node))
            lower_bound = _at(low, node)
            goes_right = (values >= lower_bound) & (values <= _at(high, node))
            for category_col in matrix[cells.n_numerics + 1 :]:
                goes_right |= (_at(category_col, rows) == lower_bound) & _at(
                    is_indicator, node
                )
            node = _at(self.child, node) + goes_right
        return node

    def split(
        self,
        nodes: np.ndarray,
        features: np.ndarray,
        cuts: np.ndarray,
        sides: np.ndarray,
    ) -> Tree:
        """Return a new tree with the splits from :meth:`Frontier.best_splits` applied."""
        parents = nodes[features >= 0]
        sides = sides.reshape(-1, 2, 3)
        children = len(self.child) + np.arange(2 * len(parents))
        stats = sides[features >= 0].reshape(-1, 3).T
        new_nodes = (
            np.full_like(children, -1),
            0 * children,
            children,
            np.repeat(self.depth[parents] + 1, 2),
            stats,
        )
        tree = Tree(*(np.concatenate(pair, axis=-1) for pair in zip(self, new_nodes)))
        tree.feature[nodes], tree.cut[nodes], tree.child[parents] = (
            features,
            cuts,
            children[::2],
        )
        tree.tally[:, nodes] = sides.sum(axis=1).T
        return tree


def compute_split_gains(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the variance reduction of each split, given its left and right child statistics."""
    mean_diff = left[1] / np.maximum(left[0], 1) - right[1] / np.maximum(right[0], 1)
    return left[0] * right[0] * (mean_diff / np.maximum(left[0] + right[0], 1)) ** 2


@dataclass
class Frontier:
    """The leaves considered for splitting in one pass: ``size`` nodes from index ``start`` in tree ``number``.

    Its histogram has one slot per leaf, then one per candidate indicator, then the bins of each numeric candidate.
    Only the root fills its own slot, since any other leaf's statistics are known from its parent's split.
    """

    rules: GrowthParams
    number: int
    tree: Tree
    start: int
    size: int

    @cached_property
    def _tried(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """The leaf and feature indices of the sampled candidates: numeric features first, then indicators."""
        params = self.rules
        rng = np.random.default_rng([self.rules.seed, 0, self.number, self.start])
        is_sampled = rng.permuted(
            np.tile(np.arange(params.width) < params.tried, (self.size, 1)), axis=1
        )
        leaf, feature = np.nonzero(is_sampled)
        return [
            (leaf[mask], feature[mask])
            for mask in (feature < params.n_numerics, feature >= params.n_numerics)
        ]

    @cached_property
    def _indicator_slots(self) -> np.ndarray:
        """Each indicator's histogram slot by leaf and feature index, or 0 if it was not sampled for that leaf."""
        slots, (leaf, feature) = (
            np.zeros((self.size, self.rules.width + 1), dtype=np.int32),
            self._tried[1],
        )
        slots[leaf, feature] = self.size + np.arange(len(leaf))
        return slots

    def tally(
        self, block: Block, targets: np.ndarray, tally: np.ndarray | None = None
    ) -> np.ndarray:
        """Accumulate a block into the histogram ``tally``, creating it if needed. Unset indicators add no cost."""
        params, cells, counts = (
            self.rules,
            block.cells,
            np.ones(len(targets), dtype=np.uint8),
        )
        if params.bootstrap:
            rng = np.random.default_rng([params.seed, 1, self.number, block.number])
            counts = _at(
                _BOOTSTRAP_COUNTS,
                rng.bit_generator.random_raw(len(cells) // 4 + 1).view(np.uint16),
            )
        rows = np.flatnonzero(counts[: len(cells)] > 0)
        leaf = self.tree.leaves(cells, rows) - self.start
        rows, leaf = _filter_arrays((leaf >= 0) & (leaf < self.size), rows, leaf)

        (numeric_leaves, numeric_features), (indicator_leaves, _) = self._tried
        bin_offset = self.size + len(indicator_leaves)
        if tally is None:
            tally = np.zeros((3, bin_offset + len(numeric_leaves) * params.bins))

        def compute_stats(row_subset: np.ndarray) -> tuple[np.ndarray, ...]:
            weight = _at(counts, row_subset).astype(float)
            target = _at(targets, row_subset)
            return (
                weight,
                (weighted_target := weight * target),
                weighted_target * target,
            )

        def accumulate(slots: np.ndarray, row_subset: np.ndarray) -> None:
            for sums, values in zip(
                tally,
                get_all_stats() if row_subset is rows else compute_stats(row_subset),
            ):
                np.add.at(sums, slots, values)

        get_all_stats = cache(lambda: compute_stats(rows))
        if self.start == 0:
            accumulate(leaf, rows)
        for category_col in cells.columns[params.n_numerics :]:
            slots = _at(
                self._indicator_slots,
                leaf * (params.width + 1) + _at(category_col, rows),
            )
            accumulate(*_filter_arrays(slots > 0, slots, rows))
        if params.tried == params.width:
            offsets = bin_offset + leaf * (params.n_numerics * params.bins)
            for column, bins in enumerate(cells.columns[: params.n_numerics]):
                accumulate(
                    offsets
                    + column * params.bins
                    + (bins if len(rows) == len(cells) else _at(bins, rows)),
                    rows,
                )
            return tally
        bounds, row_subset = (
            np.searchsorted(numeric_leaves, np.arange(self.size + 1)),
            rows,
        )
        for rank in range(np.diff(bounds).max()):
            row_subset, leaf = _filter_arrays(
                _at(np.diff(bounds) > rank, leaf), row_subset, leaf
            )
            candidates = bounds[:-1] + rank
            bins = _at(
                cells.columns,
                row_subset + _at(_at(numeric_features, candidates) * len(cells), leaf),
            )
            accumulate(
                _at(bin_offset + candidates * params.bins, leaf) + bins, row_subset
            )
        return tally

    def best_splits(self, tally: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each leaf's node index, best feature (-1 if none), bin threshold and child statistics.

        Ties go to the first candidate.
        """
        params, ((numeric_leaves, numeric_features), (leaf, feature)) = (
            self.rules,
            self._tried,
        )
        totals, indicator_stats, bin_stats = np.split(
            tally, [self.size, self.size + len(leaf)], axis=1
        )
        if self.start:
            totals = self.tree.tally[:, self.start : self.start + self.size]
        cumulative = bin_stats.reshape(3, -1, params.bins).cumsum(axis=2)
        right = np.hstack(
            [
                0 * totals,
                (cumulative[:, :, -1:] - cumulative).reshape(3, -1),
                indicator_stats,
            ]
        )
        leaves = np.arange(self.size)
        cut = np.concatenate(
            [0 * leaves, np.tile(np.arange(params.bins), len(numeric_leaves)), 0 * leaf]
        )
        feature = np.concatenate(
            [np.full(self.size, -1), np.repeat(numeric_features, params.bins), feature]
        )
        leaf = np.concatenate([leaves, np.repeat(numeric_leaves, params.bins), leaf])
        left = totals[:, leaf] - right
        gain = compute_split_gains(left, right)
        gain[
            (np.minimum(left[0], right[0]) < params.min_leaf_rows)
            | (gain < params.min_gain)
        ] = 0
        order = np.lexsort([-gain, leaf])
        best = order[np.searchsorted(leaf[order], leaves)]
        return (
            self.start + leaves,
            feature[best],
            cut[best],
            np.vstack([left[:, best], right[:, best]]).T,
        )


def _filter_arrays(mask: np.ndarray, *arrays: np.ndarray) -> tuple[np.ndarray, ...]:
    if mask.all():
        return arrays
    indices = np.flatnonzero(mask)
    return tuple(_at(array, indices) for array in arrays)


def _at(array: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Gather elements by flat index. Wrap mode is cheaper than bounds checking."""
    return array.take(places, mode="wrap")
