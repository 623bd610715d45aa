"""Tests for leaf assignment, histogram aggregation and their per-row cost."""

import numpy as np
import pytest

from forecourt.models import histograms
from forecourt.models.histograms import Block, Frontier, GrowthParams, Tree

N_ROWS, NUMERICS, WIDTH, BINS = 1_003, 3, 9, 8


def _make_cells():
    rng = np.random.default_rng(0)
    category_indices = [
        rng.choice(levels, N_ROWS) for levels in ([3, 4, 5, WIDTH], [6, 7, 8, WIDTH])
    ]
    matrix = np.vstack([rng.integers(BINS, size=(NUMERICS, N_ROWS)), *category_indices])
    return histograms.BinnedFeatures(matrix.astype(np.uint8), NUMERICS)


def _make_tree(depth, split_probability):
    rng = np.random.default_rng(depth)
    tree = Tree.root()
    for level in range(depth):
        nodes = np.flatnonzero(tree.depth == level)
        split_mask = (rng.random(len(nodes)) < split_probability) | (nodes == nodes[0])
        features = np.where(split_mask, rng.integers(WIDTH, size=len(nodes)), -1)
        thresholds = rng.integers(BINS - 1, size=len(nodes)) * (
            split_mask & (features < NUMERICS)
        )
        tree = tree.split(nodes, features, thresholds, np.zeros((len(nodes), 6)))
    return tree


def _find_leaf(tree, row):
    node = 0
    while (feature := tree.feature[node]) >= 0:
        node = tree.child[node] + (
            row[feature] > tree.cut[node]
            if feature < NUMERICS
            else feature in row[NUMERICS:]
        )
    return node


@pytest.fixture
def looked_up(monkeypatch):
    """Record the array and the number of indices for each `histograms._at` call."""
    lookups, original_at = [], histograms._at
    monkeypatch.setattr(
        histograms,
        "_at",
        lambda array, indices: lookups.append((array, len(indices)))
        or original_at(array, indices),
    )
    return lookups


@pytest.mark.parametrize(
    ("depth", "split_share"), [(0, 1), (1, 1), (6, 0.8), (12, 1), (30, 0.55)]
)
def test_assigns_correct_leaves_in_shallow_wide_and_deep_trees(depth, split_share):
    binned_features = _make_cells()
    tree = _make_tree(depth, split_share)
    expected = [_find_leaf(tree, row) for row in binned_features.columns.T]
    assert tree.leaves(binned_features).tolist() == expected
    assert (
        tree.leaves(binned_features, np.arange(0, N_ROWS, 3)).tolist() == expected[::3]
    )


def test_leaf_assignment_uses_one_lookup_per_row(looked_up):
    _make_tree(12, 0.7).leaves(_make_cells())
    assert sum(count for _, count in looked_up) == N_ROWS


def test_leaf_statistics_come_from_parent_split():
    binned_features = _make_cells()
    targets = np.random.default_rng(1).integers(100, size=N_ROWS).astype(float)
    params, tree, n_processed = (
        GrowthParams(NUMERICS, WIDTH, BINS, 3, 1, 0.0, False, 0),
        Tree.root(),
        0,
    )
    for _ in range(4):
        frontier = Frontier(params, 0, tree, n_processed, len(tree.depth) - n_processed)
        n_processed = len(tree.depth)
        histogram = frontier.tally(
            Block(0, binned_features, targets, 0 * targets), targets
        )
        assert histogram[0, : frontier.size].sum() == (0 if frontier.start else N_ROWS)
        tree = tree.split(*frontier.best_splits(histogram))
    expected_stats = np.stack(
        [
            np.bincount(tree.leaves(binned_features), targets**power)
            for power in range(3)
        ]
    )
    assert tree.depth[-1] == 4 and np.array_equal(
        tree.tally * (tree.feature < 0), expected_stats
    )
