"""Size-aware set similarity join (Deng, Tao and Li, 2018) within one tile of sets.

With shingles in one global order, two sufficiently similar sets share at least two shingles within short
prefixes. A *light* set, whose prefix is small, enumerates the prefix's two-element subsets, and its candidates
are the light sets that share one of them. A *heavy* set scans the inverted lists of its prefix, and its
candidates are the sets that appear in at least two lists. Candidate pairs are then verified on the full sets.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from forecourt.llm import buffers

SUBSET_SIZE = 2


class JoinRule(NamedTuple):
    """The Jaccard similarity threshold, in percent, and the maximum prefix length of a light set."""

    percent: int
    boundary: int

    def linked(
        self, overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        """Return whether sets with the given sizes and overlap meet the similarity threshold."""
        return overlap * (100 + self.percent) >= (size + other_size) * self.percent

    def spanning_links(self, tile: pa.Table) -> pa.Table:
        """Return edges between the tile's ``component`` ids that preserve the connectivity of all its similar pairs.

        Pairs that are already connected are skipped, so a cluster of near-duplicates costs one pass.
        """
        shingles, offsets = buffers.flatten_lists(tile["shared"])
        vocabulary, shingles = np.unique(shingles, return_inverse=True)
        lengths = np.diff(offsets)
        component = tile["component"].to_numpy().copy()
        size, prefix_lengths, light_mask = (
            tile[name].to_numpy() for name in ("size", "prefix", "light")
        )
        prefixes = [
            shingles[start : start + length]
            for start, length in zip(offsets, prefix_lengths)
        ]
        pairs = [
            _pair_keys(prefix, len(vocabulary)) if is_light else prefix[:0]
            for prefix, is_light in zip(prefixes, light_mask)
        ]
        prefix_index = _InvertedIndex(prefixes)
        pair_index = _InvertedIndex(pairs)

        merges: list[tuple[int, int]] = []
        visited = np.zeros(len(tile), bool)
        in_probe = np.zeros(len(vocabulary), bool)
        for probe in np.argsort(-tile["centrality"].to_numpy()):
            eligible = (component != component[probe]) & self.linked(
                np.minimum(lengths, lengths[probe]), size, size[probe]
            )
            eligible &= ~visited if light_mask[probe] else ~visited | light_mask
            visited[probe] = True
            if not eligible.any():
                continue
            min_hits = SUBSET_SIZE if size[probe] * self.percent > 100 else 1
            candidates = np.flatnonzero(
                eligible
                & (
                    pair_index.hits(probe) > 0
                    if light_mask[probe]
                    else prefix_index.hits(probe) >= min_hits
                )
            )
            probe_shingles = shingles[offsets[probe] : offsets[probe + 1]]
            in_probe[probe_shingles] = True
            matches = in_probe[
                shingles[buffers.ranges(offsets[candidates], lengths[candidates])]
            ]
            in_probe[probe_shingles] = False
            overlap = np.add.reduceat(
                matches,
                buffers.lengths_to_offsets(lengths[candidates])[:-1],
                dtype=np.int64,
            )
            for matched_component in set(
                component[
                    candidates[self.linked(overlap, size[candidates], size[probe])]
                ].tolist()
            ):
                merges.append((matched_component, component[probe]))
                component[component == matched_component] = component[probe]
        return _merges_to_star_edges(merges)


class _InvertedIndex:
    """An index from each key to the sets that contain it."""

    def __init__(self, keys: list[np.ndarray]) -> None:
        flat_keys = np.concatenate(keys)
        order = np.argsort(flat_keys)
        self._keys, self._sorted = keys, flat_keys[order]
        self._owners = np.repeat(
            np.arange(len(keys)), [len(set_keys) for set_keys in keys]
        )[order]

    def hits(self, probe: int) -> np.ndarray:
        """Count the keys that each set shares with the set at index ``probe``."""
        starts, ends = (
            np.searchsorted(self._sorted, self._keys[probe], side)
            for side in ("left", "right")
        )
        return np.bincount(
            self._owners[buffers.ranges(starts, ends - starts)],
            minlength=len(self._keys),
        )


def _pair_keys(prefix: np.ndarray, base: int) -> np.ndarray:
    return np.add.outer(prefix * base, prefix)[np.less.outer(prefix, prefix)]


def _merges_to_star_edges(merges: list[tuple[int, int]]) -> pa.Table:
    """Convert ordered (source, target) merges into an edge from every member of a component to its smallest member."""
    roots: dict[int, int] = {}
    for source, target in reversed(merges):
        roots[source] = roots.setdefault(target, target)
    min_by_root = {root: member for member, root in sorted(roots.items(), reverse=True)}
    edges = {
        "one": list(roots),
        "other": [min_by_root[root] for root in roots.values()],
    }
    return pa.table(edges, pa.schema({"one": pa.int64(), "other": pa.int64()}))
