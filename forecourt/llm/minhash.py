"""Near-duplicate removal with MinHash LSH: banding, star-shaped candidate edges and exact verification.

1. One scan computes a :mod:`~forecourt.llm.one_permutation` signature per document. Identical sets become one node.
2. Nodes that match in a band share a bucket. A bucket of ``m`` nodes produces ``m - 1`` edges, all to its most
   central member, so a node has at most one edge per band regardless of bucket size.
3. Only nodes with an edge are shingled again, and their edges are verified against the full shingle sets.
4. Two members of a star may be similar even though neither is similar to its centre. Each member that remains
   unconnected therefore becomes the centre of another star over the others, in the bounded-size tiles of
   :mod:`~forecourt.llm.neighbourhoods`. The groups are the same as if every pair in every bucket were verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm import buffers
from forecourt.llm.frames import document_key, limit_arrow_batch_size, store, workspace
from forecourt.llm.neighbourhoods import Tiling
from forecourt.llm.one_permutation import Sketcher
from forecourt.llm.set_groups import label_documents
from forecourt.llm.shingles import compute_shingle_sets
from forecourt.operators.groups import GroupStats
from forecourt.working import WorkingTables

# Minimum shingle count charged per set when packing tiles, which also caps the number of sets per tile.
MIN_LOAD = 1024

_SKETCH_SCHEMA = "document struct<doc_id: long, text_hash: long>, set_id binary, size long, buckets array<long>"


def find_minhash_groups(
    docs: DataFrame,
    width: int = 5,
    percent: int = 85,
    miss: float = 1e-6,
    tile_shingles: int = 1 << 18,
    seed: int = 0,
) -> DataFrame:
    """Group documents that are connected by a Jaccard similarity of at least ``percent``.

    Each document is represented by its distinct ``width``-word shingles, with A-Z lowercased; a shorter text is one
    shingle. Shingles are compared by 64-bit hash. Every edge is verified against the full sets. ``miss`` is the
    approximate false-negative rate for a pair at the threshold; more similar pairs are missed far less often.
    ``tile_shingles`` only affects performance.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its
    component), ``component_size``, ``kept`` (whether it is that document) and ``document``, the join key for
    :func:`~forecourt.llm.frames.filter_documents`.

    Texts are never truncated, and the threshold is inclusive. Null or blank texts match nothing and are
    kept. Duplicate rows belong to the same group and get the same result. Null ids sort last.
    Other columns are ignored, and empty input produces an empty result.
    """
    if not 0 < percent <= 100 or not 0 < miss < 1:
        raise ValueError(
            f"percent must be from 1 to 100 and miss between 0 and 1, not {percent} and {miss}"
        )
    texts = limit_arrow_batch_size(
        docs.select(document_key().alias("document"), "text")
    )
    with workspace(docs.sparkSession) as tables:
        sketches = tables.hold(
            _compute_sketches(
                texts, width, Sketcher.for_similarity(percent, miss, seed)
            )
        )
        distinct_sketches = sketches.where("size > 0").dropDuplicates(["set_id"])
        nodes = tables.hold(
            distinct_sketches.withColumn("node", F.monotonically_increasing_id())
        )
        edges = tables.hold(build_star_edges(nodes, tables))
        candidates = nodes.select("node", "document").join(edges, "node", "left_semi")
        full_sets = tables.hold(
            _compute_node_shingles(
                texts.join(candidates.hint("shuffle_hash"), "document"), width
            )
        )

        def find_tile_edges(tiles: DataFrame) -> DataFrame:
            members = tiles.select("centre", "tile", "node", "component")
            grouped_tiles = members.join(full_sets, "node").groupBy("centre", "tile")
            return grouped_tiles.applyInArrow(
                lambda tile: _verify_candidates(tile, percent), "one long, other long"
            )

        tiling = Tiling(tables, tile_shingles)
        pruning_filters = [
            lambda members: _prune_dissimilar_members(members, full_sets, percent)
        ]
        components = tiling.connect(
            tiling.size_up(edges), find_tile_edges, pruning_filters
        )
        return store(label_documents(sketches, nodes.join(components, "node"), tables))


def _compute_sketches(texts: DataFrame, width: int, sketcher: Sketcher) -> DataFrame:
    """Return each row's ``document``, ``set_id`` (128-bit shingle set hash), ``size`` and one LSH bucket per band."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in buffers.slice_batches(batches):
            sets = list(compute_shingle_sets(batch["text"], width))
            offsets = np.arange(len(sets) + 1) * sketcher.bands
            yield pa.record_batch(
                {
                    "document": batch["document"],
                    "set_id": [
                        xxhash.xxh3_128_digest(shingle_set) for shingle_set in sets
                    ],
                    "size": [len(shingle_set) for shingle_set in sets],
                    "buckets": buffers.to_list_array(
                        sketcher.buckets(sets).ravel(), offsets
                    ),
                }
            )

    return texts.mapInArrow(sketch_batches, _SKETCH_SCHEMA)


def build_star_edges(nodes: DataFrame, tables: WorkingTables) -> DataFrame:
    """Return ``centre``, ``node`` and ``load`` for each member of a shared bucket, including the centre itself.

    The centre is the member whose shared ``buckets`` have the most members in total. Among edited copies, that is
    the text closest to the original, so most buckets pick the same centre and their edges deduplicate.
    """
    node_buckets = nodes.select("node", "size", F.explode("buckets").alias("bucket"))
    bucket_sizes = node_buckets.groupBy("bucket").agg(F.count("*").alias("members"))
    collisions = GroupStats.hold(
        tables, bucket_sizes.where("members > 1"), "bucket"
    ).attach(node_buckets, ["node"])
    centrality = F.sum("members").over(Window.partitionBy("node"))
    bucket_members = tables.hold(
        collisions.select("bucket", "node", "size", centrality.alias("centrality"))
    )
    centres = bucket_members.groupBy("bucket").agg(
        F.max(F.struct("centrality", "node"))["node"].alias("centre"),
        F.count("*").alias("members"),
    )
    edges = GroupStats.hold(tables, centres, "bucket").attach(bucket_members, ["node"])
    return edges.select(
        "centre", "node", F.greatest("size", F.lit(MIN_LOAD)).alias("load")
    ).distinct()


def _compute_node_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Compute the ``shingles`` of each ``node``."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in buffers.slice_batches(batches):
            sets = list(compute_shingle_sets(batch["text"], width))
            shingles = buffers.to_list_array(
                np.concatenate(sets).view(np.int64),
                buffers.lengths_to_offsets(list(map(len, sets))),
            )
            yield pa.record_batch({"node": batch["node"], "shingles": shingles})

    return (
        texts.select("node", "text")
        .dropDuplicates(["node"])
        .mapInArrow(shingle_batches, "node long, shingles array<long>")
    )


def _prune_dissimilar_members(
    members: DataFrame, full_sets: DataFrame, percent: int
) -> DataFrame:
    """Filter out members with too many unshared shingles to be similar to any other member.

    This eliminates the stars that form when otherwise unrelated documents share a passage.
    """
    node_shingles = full_sets.join(members, "node", "left_semi").select(
        "node",
        F.size("shingles").cast("long").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    node_aggs = (F.min(name).alias(name) for name in ("node", "size"))
    shingle_counts = node_shingles.groupBy("shingle").agg(
        F.count("*").alias("n"), *node_aggs
    )
    unshared_counts = (
        shingle_counts.where("n = 1")
        .groupBy("node", "size")
        .agg(F.count("*").alias("own"))
    )
    dissimilar_nodes = unshared_counts.where(
        100 * (F.col("size") - F.col("own")) < percent * F.col("size")
    )
    return members.drop("members").join(dissimilar_nodes, "node", "left_anti")


def _verify_candidates(tile: pa.Table, percent: int) -> pa.Table:
    """Return spanning edges between the ``component`` ids that are connected by similar pairs in a tile.

    The centre is compared first, which resolves most tiles. Each remaining member is then compared with
    the later members that are not yet in its component.
    """
    tile = tile.take(
        np.argsort(tile["node"].to_numpy() != tile["centre"].to_numpy(), kind="stable")
    )
    shingles, offsets = buffers.flatten_lists(tile["shingles"])
    sizes = np.diff(offsets)
    bitsets = _build_shingle_bitsets(shingles, offsets)
    initial_labels = tile["component"].to_numpy()
    labels = initial_labels.copy()
    for pivot in range(len(tile) - 1):
        candidates = pivot + np.flatnonzero(labels[pivot:] != labels[pivot])
        if not len(candidates):
            break
        overlap = np.bitwise_count(bitsets[candidates] & bitsets[pivot]).sum(
            axis=1, dtype=np.int64
        )
        matches = candidates[
            100 * overlap >= percent * (sizes[candidates] + sizes[pivot] - overlap)
        ]
        if len(matches):
            labels_to_merge = labels[np.append(matches, pivot)]
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    _, first_indices = np.unique(initial_labels, return_index=True)
    changed_indices = first_indices[
        labels[first_indices] != initial_labels[first_indices]
    ]
    return pa.table(
        {"one": initial_labels[changed_indices], "other": labels[changed_indices]}
    )


def _build_shingle_bitsets(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Encode each set as a row of 64-bit words, with one bit per shingle that occurs in at least two sets."""
    _, inverse, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    is_shared = counts > 1
    mask = is_shared[inverse]
    positions = (np.cumsum(is_shared) - 1)[inverse[mask]]
    bitsets = np.zeros((len(offsets) - 1, is_shared.sum() // 64 + 1), np.uint64)
    np.add.at(
        bitsets,
        (buffers.offsets_to_parent_indices(offsets)[mask], positions >> 6),
        np.uint64(1) << (positions & 63).astype(np.uint64),
    )
    return bitsets
