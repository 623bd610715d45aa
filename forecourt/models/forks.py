"""Score a forest for every combination of binary flags, with one traversal per tree that forks only at flag splits.

In combination ``m``, flag ``i`` is bit ``i`` of ``m``. A set of combinations is a bitmask with one bit for each.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

MAX_FLAGS = 5


class TreeNodes(NamedTuple):
    """Node arrays for all trees. Values <= ``threshold`` go to the ``below`` child. A leaf's ``feature`` is -1."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    below: np.ndarray
    above: np.ndarray
    against: np.ndarray
    in_favour: np.ndarray

    def probabilities(
        self, numerics: np.ndarray, levels: np.ndarray, flags: list[int]
    ) -> np.ndarray:
        """Return the class 1 probability per row and flag combination. ``flags`` holds feature indices."""
        combos = np.arange(2 ** len(flags))
        unset_masks = np.zeros(numerics.shape[1] + 1, dtype=np.int64)
        unset_masks[flags] = [
            np.sum(1 << combos[combos >> bit & 1 == 0]) for bit in range(len(flags))
        ]
        points = np.column_stack([numerics, levels + numerics.shape[1]])
        negative_votes, positive_votes = np.zeros((2, len(points), len(combos)))
        for root in self.roots:
            leaves = self._leaves(root, points, unset_masks, len(combos))
            negative_votes += self.against[leaves]
            positive_votes += self.in_favour[leaves]
        return positive_votes / (negative_votes + positive_votes)

    def _leaves(
        self, root: int, points: np.ndarray, unset_masks: np.ndarray, n_combos: int
    ) -> np.ndarray:
        """Return one tree's leaf index for each row and flag combination.

        The last column of ``points`` holds the feature index of the row's active indicator.
        ``unset_masks`` holds, for each flag column, the bitmask of combinations in which that flag is 0.
        """
        last_col, finished = points.shape[1] - 1, []
        row, node, masks = (
            np.arange(len(points)),
            np.full(len(points), root),
            np.full(len(points), 2**n_combos - 1),
        )
        while len(row):
            feature = self.feature[node]
            if (is_leaf := feature < 0).any():
                finished.append((row[is_leaf], node[is_leaf], masks[is_leaf]))
                row, node, masks, feature = (
                    array[~is_leaf] for array in (row, node, masks, feature)
                )
            column = np.minimum(feature, last_col)
            values = points[row, column]
            unset_mask = unset_masks[column]
            goes_left = (
                np.where(column == last_col, values == feature, values)
                <= self.threshold[node]
            )
            left_masks = np.where(unset_mask, masks & unset_mask, masks * goes_left)
            fork_indices = np.flatnonzero((left_masks != 0) & (left_masks != masks))
            row = np.append(row, row[fork_indices])
            node = np.append(
                np.where(left_masks, self.below[node], self.above[node]),
                self.above[node[fork_indices]],
            )
            masks = np.append(
                np.where(left_masks, left_masks, masks),
                masks[fork_indices] ^ left_masks[fork_indices],
            )

        row, node, masks = map(np.concatenate, zip(*finished))
        leaves = np.empty((len(points), n_combos), dtype=np.int64)
        for combo in range(n_combos):
            matches = np.flatnonzero(masks & 1 << combo != 0)
            leaves[row[matches], combo] = node[matches]
        return leaves
