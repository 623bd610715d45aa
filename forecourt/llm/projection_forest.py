"""A forest of random-projection trees for maximum inner product search.

An extra coordinate gives every indexed vector the same norm (Bachrach et al., 2014). It is zero for
queries, which reduces maximum inner product search to the nearest neighbour search that the trees perform.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class Forest(NamedTuple):
    """Complete binary trees. Node 1 is a tree's root, and node ``n`` has the children ``2n`` and ``2n + 1``.

    Leaves are numbered consecutively across the forest, tree by tree, from left to right.
    """

    normals: np.ndarray
    cuts: np.ndarray
    radius: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, radius: float, trees: int, depth: int, seed: int
    ) -> Forest:
        """Split each node at the median projection onto the line through two of its points. ``radius`` bounds all norms."""
        rng = np.random.default_rng(seed)
        points = _augment_to_unit_sphere(sample, radius)
        normals = rng.normal(size=(trees, 2**depth, points.shape[1]))
        thresholds = np.zeros((trees, 2**depth))
        for tree in range(trees):
            points_by_node = {1: points}
            for node in range(1, 2**depth):
                node_points = points_by_node.pop(node)
                normal = normals[tree, node]
                # The small random jitter only matters when the two points coincide.
                if len(node_points):
                    normal[:] = 1e-6 * normal + np.subtract(
                        *node_points[rng.integers(len(node_points), size=2)]
                    )
                normal /= np.linalg.norm(normal)
                projections = node_points @ normal
                thresholds[tree, node] = (
                    np.median(projections) + 1e-9 if len(node_points) else 0.0
                )
                is_right = projections > thresholds[tree, node]
                points_by_node |= {
                    2 * node: node_points[~is_right],
                    2 * node + 1: node_points[is_right],
                }
        return cls(normals, thresholds, radius)

    @property
    def dimensions(self) -> int:
        """The dimensionality of the input vectors."""
        return self.normals.shape[2] - 1

    @property
    def leaves_per_tree(self) -> int:
        """The number of leaves in each tree."""
        return self.cuts.shape[1]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Return each indexed vector's leaf in every tree."""
        points = _augment_to_unit_sphere(vectors, self.radius)
        n_leaves = self.leaves_per_tree
        leaf_ids = np.ones((len(self.cuts), len(points)), np.int64)
        for tree, nodes in enumerate(leaf_ids):
            for _ in range(n_leaves.bit_length() - 1):
                nodes += nodes + (
                    np.vecdot(points, self.normals[tree, nodes])
                    > self.cuts[tree, nodes]
                )
            nodes += (tree - 1) * n_leaves
        return leaf_ids.T

    def search(self, query: np.ndarray) -> Iterator[int]:
        """Yield the leaves of all trees in best-first order, using a shared priority queue.

        A branch's priority is the sum of squared distances to the hyperplanes that separate it from the query.
        """
        point = np.append(query / (np.linalg.norm(query) or 1), 0.0)
        n_leaves = self.leaves_per_tree
        queue = [(0.0, tree, 1) for tree in range(len(self.cuts))]
        while queue:
            distance, tree, node = heapq.heappop(queue)
            while node < n_leaves:
                margin = float(
                    self.normals[tree, node].dot(point) - self.cuts[tree, node]
                )
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (distance + margin * margin, tree, node ^ 1))
            yield (tree - 1) * n_leaves + node


class Subtree(NamedTuple):
    """A tree that splits an oversized leaf into *subleaves*. ``rows`` holds the vector indices of each subleaf."""

    tree: Forest
    rows: list[np.ndarray]

    @classmethod
    def fit(
        cls, vectors: np.ndarray, radius: float, subleaf_size: int, seed: int
    ) -> Subtree:
        """Split the vectors into subleaves of about ``subleaf_size``. The splits do not depend on input order."""
        depth = int(np.log2(max(len(vectors) / subleaf_size, 1)))
        tree = Forest.fit(vectors[np.lexsort(vectors.T)], radius, 1, depth, seed)
        subleaves = tree.leaves(vectors)[:, 0]
        return cls(
            tree,
            np.split(
                np.argsort(subleaves),
                np.cumsum(np.bincount(subleaves, minlength=2**depth))[:-1],
            ),
        )

    def search(self, query: np.ndarray) -> Iterator[int]:
        """Yield the non-empty subleaves in best-first order."""
        return (
            subleaf for subleaf in self.tree.search(query) if len(self.rows[subleaf])
        )


def _augment_to_unit_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    scaled = vectors / radius
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - np.vecdot(scaled, scaled), 0))]
    )
