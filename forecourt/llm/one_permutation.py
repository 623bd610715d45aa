"""One-permutation MinHash signatures with optimal densification (Shrivastava, 2017), and LSH banding.

The 64-bit shingle hashes serve as the permutation. Their range is split into bins, and a set's signature
is its minimum hash in each bin. An empty bin probes the others in its own random order, which is the same
for all sets, and copies the value of the first non-empty bin. Two signatures then match in a bin with a
probability equal to the Jaccard similarity of their sets.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from forecourt.llm import buffers

TYPICAL_BANDS = 32
MAX_BAND_BINS = 16


class Sketcher(NamedTuple):
    """Computes MinHash signatures with ``bands`` equal-sized bands. Row ``i`` of ``probes`` is bin ``i``'s probe order."""

    bands: int
    probes: np.ndarray

    @classmethod
    def for_similarity(
        cls, percent: int, max_miss_rate: float, seed: int = 0
    ) -> Sketcher:
        """Choose the most selective banding that misses pairs at ``percent`` similarity at a rate of at most ``max_miss_rate``."""
        similarity = min(percent, 99) / 100
        max_band_width = math.log(1 - max_miss_rate ** (1 / TYPICAL_BANDS)) / math.log(
            similarity
        )
        bins_per_band = min(max(int(max_band_width), 1), MAX_BAND_BINS)
        bands = math.ceil(
            math.log(max_miss_rate) / math.log(1 - similarity**bins_per_band)
        )
        bins = np.arange(bands * bins_per_band, dtype=np.int16)
        return cls(
            bands,
            np.random.default_rng(seed).permuted(np.tile(bins, (len(bins), 1)), axis=1),
        )

    def signatures(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return one signature row per set of sorted hashes. An empty set has an all-zero signature."""
        n_bins = len(self.probes)
        hashes = np.concatenate(sets)
        bins = ((hashes >> 32) * np.uint64(n_bins) >> 32).view(np.int64)
        flat_indices = (
            np.repeat(
                np.arange(len(sets)) * n_bins, [len(hash_set) for hash_set in sets]
            )
            + bins
        )
        is_bin_min = buffers.changes(flat_indices)
        signatures = np.zeros((len(sets), n_bins), np.uint64)
        filled = np.zeros((len(sets), n_bins), bool)
        (
            signatures.flat[flat_indices[is_bin_min]],
            filled.flat[flat_indices[is_bin_min]],
        ) = (hashes[is_bin_min], True)

        # Entry (j, i) is the position of bin j in bin i's probe order.
        probe_ranks = np.ascontiguousarray(np.argsort(self.probes, axis=1).T, np.int16)
        for row in np.flatnonzero(filled.any(axis=1) & ~filled.all(axis=1)):
            empty_bins = np.flatnonzero(~filled[row])
            source_bins = self.probes[
                empty_bins, probe_ranks[filled[row]].min(axis=0)[empty_bins]
            ]
            signatures[row, empty_bins] = signatures[row, source_bins]
        return signatures

    def buckets(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return an LSH bucket key per set and band: a 64-bit hash of the band's index and signature values."""
        signatures = self.signatures(sets).reshape(len(sets), -1, self.bands)
        keys = np.arange(self.bands, dtype=np.uint64)
        for values in signatures.swapaxes(0, 1):
            keys = (keys + values) * buffers.HASH_MULTIPLIER
            keys ^= keys >> 32
        return keys.view(np.int64)
