"""Approximate nearest neighbour search by inner product, using a forest of random-projection trees.

The forest is fitted on a bounded sample and broadcast, and every vector is indexed in every tree. A
query probes leaves in the order of the forest's priority queue. Spark then shuffles the queries to the
*cells* (ranges of adjacent leaves) that they probe, where the vectors in the probed leaves are ranked exactly.

The sample size bounds the forest's depth, so a large table produces oversized leaves. The task that
processes such a leaf fits a subtree on all its vectors, and a query probes only the best *subleaves*.

The numbers of leaves and subleaves to probe are not configured. Both are calibrated on each run to reach
the target recall, using a brute-force search for a sample of the queries as ground truth.
"""

from __future__ import annotations

import logging
import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from forecourt.functions.arrays import bind
from forecourt.llm import buffers
from forecourt.llm.frames import large_literal, store
from forecourt.llm.projection_forest import Forest, Subtree
from forecourt.runtime import create_local_dataframe

CALIBRATION_QUERIES = 256
MAX_SCORES = 1 << 20
MERGE_FAN_IN = 8
# A leaf is split further once it exceeds this multiple of the target leaf size.
OVERSIZED_LEAF_FACTOR = 4

_CANDIDATES_SCHEMA = (
    "query_id long, found array<struct<distance: double, vec_id: long>>"
)
_CALIBRATION_PROBES_SCHEMA = "vec_id long, embedding array<double>, cell long, leaves array<long>, sought array<long>"
_RANKS_SCHEMA = "query_id long, vec_id long, rank long"
_TileFunction = Callable[[pa.Table, pa.Table], pa.Table]

logger = logging.getLogger(__name__)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.96,
    trees: int = 8,
    leaf_size: int = 64,
    max_sample: int = 32_768,
    tile_rows: int = 16_384,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top ``k`` by inner product: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    Both inputs have ``vec_id`` and ``embedding``, and a query never matches its own id. The forest is fitted
    on at most ``max_sample`` vectors. An oversized cell is split into tiles of up to twice ``tile_rows`` vectors
    and as many queries, all of which are searched. Scores are exact, in double precision.

    A query has fewer than ``k`` rows only if there are fewer candidates, and ties go to the smaller id. A
    row is dropped if its id or vector is null, or its vector is empty, zero, or contains a null or
    non-finite number. Shorter vectors are zero-padded. Duplicate ids are deduplicated, keeping the best
    score. Other columns are ignored, and an empty input gives an empty result.
    """
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    count, dim, radius = vectors.agg(
        F.count("*"), F.max(F.size("embedding")), F.sqrt(F.max(squared_norm))
    ).first()
    if not count:
        return _merge_top_k(
            vectors.sparkSession.createDataFrame([], _CANDIDATES_SCHEMA), k
        )

    downsampled = vectors.where(
        F.pmod(_sampling_hash(seed), 2**40) < 2**40 * (1.2 * max_sample + 100) / count
    )
    sample = _to_matrix(
        _sample_by_hash(downsampled, max_sample, seed)["embedding"], dim
    )
    depth = int(math.log2(max(1, min(count / leaf_size, len(sample) / 4))))
    forest = Forest.fit(sample, radius, trees, depth, seed)
    broadcast_forest = vectors.sparkSession.sparkContext.broadcast(tuple(forest))
    ground_truth = _compute_ground_truth(
        forest, vectors, _sample_by_hash(queries, CALIBRATION_QUERIES, seed + 1), k
    )
    n_probes = _calibrate_leaf_probes(forest, ground_truth, recall)

    leaves_per_cell = 2 ** min(
        depth, int(math.log2(max(1, 2**depth * tile_rows / count)))
    )
    indexed = _index_vectors(vectors, broadcast_forest, leaves_per_cell)
    leaf_sizes = _to_dense_counts(
        indexed.groupBy("leaf").agg(F.count_distinct("vec_id")), trees * 2**depth
    )
    routed_queries = store(
        _route_queries(
            queries, broadcast_forest, leaves_per_cell, n_probes, leaf_sizes, k
        )
    )

    cell_sizes = leaf_sizes.reshape(-1, leaves_per_cell).sum(axis=1)
    cell_query_counts = _to_dense_counts(
        routed_queries.groupBy("cell").count(), len(cell_sizes)
    )
    grid = {
        "row": _blocks(cell_sizes, tile_rows),
        "column": _blocks(cell_query_counts, tile_rows),
    }

    def apply_per_tile(
        query_df: DataFrame, vector_df: DataFrame, tile_fn: _TileFunction, schema: str
    ) -> DataFrame:
        tiles = _group_by_tile(query_df, grid, "column", "row").cogroup(
            _group_by_tile(vector_df, grid, "row", "column")
        )
        return tiles.applyInArrow(lambda left, right: tile_fn(left, right), schema)

    search = _LeafSearch(dim, radius, leaf_size, k, seed)
    if leaf_sizes.max() > OVERSIZED_LEAF_FACTOR * leaf_size and (
        probes := list(
            _find_ground_truth_probes(forest, ground_truth, n_probes, leaves_per_cell)
        )
    ):
        probes_df = create_local_dataframe(
            vectors.sparkSession, _CALIBRATION_PROBES_SCHEMA, zip(*probes)
        )
        probed_vectors = indexed.join(
            F.broadcast(probes_df.select(F.explode("leaves").alias("leaf"))),
            "leaf",
            "left_semi",
        )
        search = search._replace(
            twigs=_calibrate_subleaf_probes(
                apply_per_tile(
                    probes_df, probed_vectors, search.twig_ranks, _RANKS_SCHEMA
                ),
                recall,
            )
        )
    return _merge_top_k(
        apply_per_tile(routed_queries, indexed, search.rerank, _CANDIDATES_SCHEMA), k
    )


def _to_dense_counts(counts: DataFrame, length: int) -> np.ndarray:
    """Collect per-leaf or per-cell counts into a dense array. The forest's sample size bounds its length."""
    return np.bincount(
        *(column.to_numpy() for column in counts.toArrow().columns), length
    )


def _blocks(cell_sizes: np.ndarray, tile_rows: int) -> Column:
    """Return the number of blocks that a row's ``cell`` is split into."""
    counts = (cell_sizes // (2 * tile_rows) + 1).astype(int).tolist()
    return large_literal(counts, "array<long>")[F.col("cell").cast("int")]


def _group_by_tile(
    df: DataFrame, grid: dict[str, Column], hash_axis: str, replicate_axis: str
) -> GroupedData:
    """Group rows by tile of their cell's grid, hashing them along ``hash_axis`` and replicating along ``replicate_axis``."""
    salted = df.withColumn(hash_axis, F.pmod(F.xxhash64("vec_id"), grid[hash_axis]))
    return salted.withColumn(
        replicate_axis, F.explode(F.sequence(F.lit(0), grid[replicate_axis] - 1))
    ).groupBy("cell", *grid)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    with_id = df.select(F.col("vec_id").cast("long"), "embedding").where(
        F.isnotnull("vec_id")
    )
    return with_id.where(is_finite & F.exists("embedding", lambda x: x != 0))


def _sampling_hash(seed: int) -> Column:
    return F.xxhash64("vec_id", F.lit(seed))


def _sample_by_hash(df: DataFrame, limit: int, seed: int) -> pa.Table:
    return df.orderBy(_sampling_hash(seed), "embedding").limit(limit).toArrow()


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    values, offsets = buffers.flatten_lists(embeddings)
    lengths = np.minimum(np.diff(offsets), dim)
    matrix = np.zeros((len(lengths), dim))
    matrix[np.arange(dim) < lengths[:, None]] = values[
        buffers.ranges(offsets[:-1], lengths)
    ]
    return matrix


class _CalibrationQuery(NamedTuple):
    """A sampled query and its true ``neighbours``. ``homes`` holds each neighbour's leaf in every tree."""

    query_id: int
    point: np.ndarray
    neighbours: np.ndarray
    homes: np.ndarray


def _compute_ground_truth(
    forest: Forest, vectors: DataFrame, queries: pa.Table, k: int
) -> list[_CalibrationQuery]:
    """Find the exact top ``k`` neighbours of the sampled ``queries`` by brute force."""
    dim = forest.dimensions
    ids = queries["vec_id"].to_numpy()
    points = _to_matrix(queries["embedding"], dim)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = _TopKCandidates(ids, points, k)
        for batch in batches:
            top_k.offer(
                np.arange(len(ids)),
                batch["vec_id"].to_numpy(),
                _to_matrix(batch["embedding"], dim),
            )
        yield from top_k.table().to_batches()

    true_pairs = _merge_top_k(
        vectors.mapInArrow(scan_partition, _CANDIDATES_SCHEMA), k
    ).select("query_id", "vec_id")
    neighbour_vectors = vectors.join(F.broadcast(true_pairs), "vec_id")
    neighbours = (
        neighbour_vectors.groupBy("query_id", "vec_id")
        .agg(F.max("embedding"))
        .toArrow()
    )
    leaves = forest.leaves(_to_matrix(neighbours.column(2), dim))
    query_ids = neighbours["query_id"].to_numpy()
    neighbour_ids = neighbours["vec_id"].to_numpy()
    return [
        _CalibrationQuery(
            qid, point, neighbour_ids[query_ids == qid], leaves[query_ids == qid]
        )
        for qid, point in zip(ids.tolist(), points)
    ]


def _calibrate_leaf_probes(
    forest: Forest, ground_truth: list[_CalibrationQuery], recall: float
) -> int:
    """Return the number of leaves the sampled queries must probe to reach the target ``recall``."""
    required_probes = [1]
    for query in ground_truth:
        pending = list(map(set, query.homes.tolist()))
        for n_probes, leaf in enumerate(forest.search(query.point), 1):
            remaining = [leaves for leaves in pending if leaf not in leaves]
            required_probes += [n_probes] * (len(pending) - len(remaining))
            if not (pending := remaining):
                break
    n_probes = max(
        int(np.quantile(required_probes, recall, method="higher")), len(forest.cuts)
    )
    achieved_recall = np.mean(np.array(required_probes) <= n_probes)
    logger.info(
        "%d of %d leaves give a recall of %.3f on the sampled queries.",
        n_probes,
        forest.cuts.size,
        achieved_recall,
    )
    return n_probes


def _find_ground_truth_probes(
    forest: Forest,
    ground_truth: list[_CalibrationQuery],
    n_probes: int,
    leaves_per_cell: int,
) -> Iterator[tuple]:
    """Yield a row for each sampled query and probed leaf that contains true neighbours, with those neighbours' ids."""
    for query in ground_truth:
        for leaf in np.intersect1d(
            query.homes, list(islice(forest.search(query.point), n_probes))
        ).tolist():
            target_ids = query.neighbours[(query.homes == leaf).any(axis=1)]
            yield query.query_id, query.point, leaf // leaves_per_cell, [
                leaf
            ], target_ids


def _calibrate_subleaf_probes(ranks: DataFrame, recall: float) -> int:
    """Return the number of subleaves to probe per leaf to lose at most half as much recall as leaf selection does."""
    required_probes = (
        ranks.groupBy("query_id", "vec_id")
        .agg(F.min("rank").alias("rank"))
        .toArrow()["rank"]
        .to_numpy()
    )
    n_probes = int(np.quantile(required_probes, (1 + recall) / 2, method="higher"))
    logger.info(
        "%d twigs of each leaf reach %.3f of the neighbours in those leaves.",
        n_probes,
        np.mean(required_probes <= n_probes),
    )
    return n_probes


def _index_vectors(
    vectors: DataFrame, broadcast_forest: Broadcast, leaves_per_cell: int
) -> DataFrame:
    """Return one row per vector and tree, with its ``leaf`` and ``cell``."""

    def assign_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = Forest(*broadcast_forest.value)
        for batch in batches:
            leaves = forest.leaves(_to_matrix(batch["embedding"], forest.dimensions))
            offsets = np.arange(len(batch) + 1) * leaves.shape[1]
            yield batch.append_column(
                "leaves", buffers.to_list_array(leaves.ravel(), offsets)
            )

    with_leaves = vectors.mapInArrow(
        assign_leaves, f"{vectors.schema.toDDL()}, leaves array<long>"
    )
    entries = with_leaves.select(
        "vec_id", "embedding", F.explode("leaves").alias("leaf")
    )
    return entries.withColumn("cell", F.floor(F.col("leaf") / leaves_per_cell))


def _route_queries(
    queries: DataFrame,
    broadcast_forest: Broadcast,
    leaves_per_cell: int,
    n_probes: int,
    leaf_sizes: np.ndarray,
    k: int,
) -> DataFrame:
    """Return one row per query and probed ``cell``, with the ``leaves`` to probe in that cell.

    To guarantee ``k`` results, probing continues past ``n_probes`` until one tree's probed leaves hold ``k`` other ids.
    """

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = Forest(*broadcast_forest.value)

        def select_leaves(point: np.ndarray) -> list[int]:
            leaves = []
            candidates_per_tree = Counter()
            has_enough = False
            for leaf in forest.search(point):
                leaves.append(leaf)
                if not has_enough:
                    candidates_per_tree[leaf // forest.leaves_per_tree] += leaf_sizes[
                        leaf
                    ]
                    has_enough = max(candidates_per_tree.values()) > k
                if has_enough and len(leaves) >= n_probes:
                    break
            return sorted(leaves)

        for chunk in (
            batch.slice(start, 256)
            for batch in batches
            for start in range(0, len(batch), 256)
        ):
            points = _to_matrix(chunk["embedding"], forest.dimensions)
            leaves, offsets = buffers.flatten_lists(
                pa.array(list(map(select_leaves, points)))
            )
            query_indices = buffers.offsets_to_parent_indices(offsets)
            cells = leaves // leaves_per_cell
            group_starts = np.flatnonzero(
                buffers.changes(query_indices) | buffers.changes(cells)
            )
            grouped_leaves = buffers.to_list_array(
                leaves, np.append(group_starts, len(leaves))
            )
            query_rows = chunk.take(query_indices[group_starts])
            yield query_rows.append_column(
                "cell", pa.array(cells[group_starts])
            ).append_column("leaves", grouped_leaves)

    return queries.mapInArrow(
        route_partition, f"{queries.schema.toDDL()}, cell long, leaves array<long>"
    )


class _LeafSearch(NamedTuple):
    """Searches the leaves of a tile. ``twigs`` is the number of subleaves to probe per oversized leaf, or None for all."""

    width: int
    radius: float
    leaf_size: int
    k: int
    seed: int
    twigs: int | None = None

    def rerank(self, query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
        """Return each query's top ``k`` among the tile's vectors in the leaves and subleaves that it probes."""
        points = _to_matrix(query_table["embedding"], self.width)
        top_k = _TopKCandidates(query_table["vec_id"].to_numpy(), points, self.k)
        for query_indices, ids, vectors in self._visited_leaves(
            query_table, vector_table
        ):
            if self.twigs is None or len(ids) <= OVERSIZED_LEAF_FACTOR * self.leaf_size:
                top_k.offer(query_indices, ids, vectors)
                continue
            subtree = self._subtree(vectors)
            queries_by_subleaf = defaultdict(list)
            for query_index in query_indices:
                for subleaf in self._twigs_for(points[query_index], subtree, ids):
                    queries_by_subleaf[subleaf].append(query_index)
            for subleaf, queries in queries_by_subleaf.items():
                top_k.offer(
                    np.array(queries),
                    ids[subtree.rows[subleaf]],
                    vectors[subtree.rows[subleaf]],
                )
        return top_k.table()

    def twig_ranks(self, query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
        """Return the number of subleaves each query must probe within a leaf to find each id in ``sought``."""
        points = _to_matrix(query_table["embedding"], self.width)
        ranks = []
        query_ids = query_table["vec_id"].to_pylist()
        target_ids = query_table["sought"].to_pylist()
        for query_indices, ids, vectors in self._visited_leaves(
            query_table, vector_table
        ):
            subtree = self._subtree(vectors)
            ids_in_leaf = set(ids.tolist())
            for query_index in query_indices:
                pending = ids_in_leaf.intersection(target_ids[query_index])
                for rank, subleaf in enumerate(subtree.search(points[query_index]), 1):
                    found = pending.intersection(ids[subtree.rows[subleaf]].tolist())
                    ranks += [
                        (query_ids[query_index], vec_id, rank) for vec_id in found
                    ]
                    if not (pending := pending - found):
                        break
        return pa.table(
            list(np.array(ranks, np.int64).reshape(-1, 3).T.copy()),
            ["query_id", "vec_id", "rank"],
        )

    def _visited_leaves(
        self, query_table: pa.Table, vector_table: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the query indices, vector ids and vectors for each probed leaf."""
        probed_leaves, offsets = buffers.flatten_lists(query_table["leaves"])
        query_indices = buffers.offsets_to_parent_indices(offsets)
        leaves = vector_table["leaf"].to_numpy()
        ids = vector_table["vec_id"].to_numpy()
        vectors = _to_matrix(vector_table["embedding"], self.width)
        for leaf in np.intersect1d(probed_leaves, leaves):
            yield query_indices[probed_leaves == leaf], ids[leaves == leaf], vectors[
                leaves == leaf
            ]

    def _subtree(self, vectors: np.ndarray) -> Subtree:
        subleaf_size = (
            self.leaf_size
            if len(vectors) > OVERSIZED_LEAF_FACTOR * self.leaf_size
            else len(vectors)
        )
        return Subtree.fit(vectors, self.radius, subleaf_size, self.seed)

    def _twigs_for(
        self, point: np.ndarray, subtree: Subtree, ids: np.ndarray
    ) -> Iterator[int]:
        """Yield subleaves to probe. To guarantee ``k`` results, continue past ``twigs`` until they hold ``k`` other ids."""
        seen_ids: set[int] = set()
        for n_probed, subleaf in enumerate(subtree.search(point), 1):
            yield subleaf
            if len(seen_ids) <= self.k:
                seen_ids.update(ids[subtree.rows[subleaf][: self.k + 1]].tolist())
            if n_probed >= self.twigs and len(seen_ids) > self.k:
                return


class _TopKCandidates:
    """Tracks the running top ``k`` ids for each query in a block.

    The matrix product is only a prefilter. Candidates that pass are rescored by sequential summation, so
    equal vectors get bit-identical scores regardless of the batch they appear in.
    """

    def __init__(self, ids: np.ndarray, points: np.ndarray, k: int) -> None:
        self._ids, self._points, self._k = ids, points, k
        self._slack = 1e-12 * np.abs(points).sum(axis=1)
        self._floor = np.full(len(ids), -np.inf)
        self._entries = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        self._size = 0

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        """Score the vectors against the queries at ``query_indices`` and update their candidates."""
        chunk_size = max(1, MAX_SCORES // max(1, len(query_indices) * vectors.shape[1]))
        for start in range(0, len(ids), chunk_size):
            chunk_ids = ids[start : start + chunk_size]
            chunk = vectors[start : start + chunk_size]
            thresholds = (
                self._floor[query_indices]
                - self._slack[query_indices] * np.abs(chunk).max()
            )
            meets_threshold = (
                self._points[query_indices] @ chunk.T >= thresholds[:, None]
            )
            rows, columns = np.nonzero(
                meets_threshold & (self._ids[query_indices, None] != chunk_ids)
            )
            scores = np.cumsum(
                self._points[query_indices[rows]] * chunk[columns], axis=1
            )[:, -1].copy()
            self._entries.append((query_indices[rows], chunk_ids[columns], scores))
            self._size += len(rows)
            if self._size > 2 * self._k * len(self._ids):
                self._trim()

    def table(self) -> pa.Table:
        """Return ``query_id`` and ``found``, where ``distance`` is the negated score so the best match sorts first."""
        self._trim()
        query_indices, ids, scores = self._entries[0]
        candidates = pa.StructArray.from_arrays(
            [0.0 - scores, ids], ["distance", "vec_id"]
        )
        offsets = np.searchsorted(query_indices, np.arange(len(self._ids) + 1))
        return pa.table(
            {"query_id": self._ids, "found": buffers.to_list_array(candidates, offsets)}
        )

    def _trim(self) -> None:
        query_indices, ids, scores = map(np.concatenate, zip(*self._entries))
        order = np.lexsort((-scores, ids, query_indices))
        order = order[
            buffers.changes(query_indices[order]) | buffers.changes(ids[order])
        ]
        order = order[np.lexsort((-scores[order], query_indices[order]))]
        ranks = np.arange(len(order)) - np.searchsorted(
            query_indices[order], query_indices[order]
        )
        kth_best = order[ranks == self._k - 1]
        top_k = order[ranks < self._k]
        self._floor[query_indices[kth_best]] = scores[kth_best]
        self._entries, self._size = [
            (query_indices[top_k], ids[top_k], scores[top_k])
        ], len(top_k)


def _merge_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Merge each query's candidate lists into its top ``k``, aggregating in two stages to limit group size."""

    def select_top_k(entries: Column) -> Column:
        def take_first_distinct(ids: Column) -> Column:
            top_ids = F.slice(F.array_distinct(ids), 1, k)
            return F.transform(
                top_ids,
                lambda vec_id: F.element_at(
                    entries, F.array_position(ids, vec_id).cast("int")
                ),
            )

        return bind(entries["vec_id"], take_first_distinct)

    merged = bind(F.sort_array(F.flatten(F.collect_list("found"))), select_top_k).alias(
        "found"
    )
    partial_top_k = candidates.groupBy(
        "query_id", F.pmod(F.hash("found"), MERGE_FAN_IN)
    ).agg(merged)
    entries = (
        partial_top_k.groupBy("query_id")
        .agg(merged)
        .select("query_id", F.posexplode("found"))
    )
    return entries.selectExpr(
        "query_id", "pos + 1 AS rank", "col.vec_id", "0 - col.distance AS score"
    )
