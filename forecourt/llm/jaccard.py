"""Exact n-gram Jaccard similarity self-join that groups documents into connected components.

1. :mod:`~forecourt.llm.shingles` sorts each set by ascending shingle frequency. Identical sets become one node.
2. A cost model picks the size boundary between light and heavy sets.
3. Light sets are blocked on the 2-subsets of their prefix, and heavy sets are matched against all others through
   inverted lists. The members of each subset or list are assigned to the neighbourhood of its most central member.
4. :mod:`~forecourt.llm.size_aware` joins each neighbourhood in bounded-size tiles and returns only
   spanning edges, so the similar pairs are never materialised.
5. By then, most of a multi-tile neighbourhood is connected through its centre. The remaining members are
   compared with all the others by :mod:`~forecourt.llm.neighbourhoods`, so no connection is missed.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.frames import store, workspace
from forecourt.llm.neighbourhoods import Tiling
from forecourt.llm.set_groups import label_documents
from forecourt.llm.shingles import find_shared_shingles
from forecourt.llm.size_aware import SUBSET_SIZE, JoinRule
from forecourt.operators.groups import GroupStats
from forecourt.working import WorkingTables

# Time cost of a subset (shuffled as a row) relative to an inverted-list entry (only read from an array).
SUBSET_COST = 100
# Maximum prefix size considered for subset enumeration.
MAX_LIGHT_PREFIX = 256
# Minimum shingle count charged per set when packing tiles, which also caps the number of sets per tile.
MIN_LOAD = 512


def find_near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    percent: int = 75,
    boundary: int | None = None,
    tile_shingles: int = 1 << 18,
) -> DataFrame:
    """Group documents that are connected by a Jaccard similarity of at least ``percent``.

    Each document is represented by its distinct ``width``-word shingles, with A-Z lowercased; a shorter text is one
    shingle. Shingles are compared by 64-bit hash. ``boundary`` and ``tile_shingles`` only affect performance.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its
    component), ``component_size``, ``kept`` (whether it is that document) and ``document``, the join key for
    :func:`~forecourt.llm.frames.filter_documents`.

    Texts are never truncated, and the threshold is inclusive. Null or blank texts match nothing and are
    kept. Duplicate rows belong to the same group and get the same result. Null ids sort last.
    Other columns are ignored, and empty input produces an empty result.
    """
    if not 0 < percent <= 100:
        raise ValueError(f"percent must be from 1 to 100, not {percent}")
    with workspace(docs.sparkSession) as tables:
        sets = tables.hold(find_shared_shingles(docs, width, percent))
        nodes = tables.hold(_build_candidate_nodes(sets, percent))
        rule = JoinRule(
            percent, choose_size_boundary(nodes) if boundary is None else boundary
        )
        nodes = nodes.withColumn(
            "light",
            (F.col("prefix") <= rule.boundary)
            & (F.col("least_overlap") >= SUBSET_SIZE),
        )

        def find_tile_edges(tiles: DataFrame) -> DataFrame:
            node_attrs = nodes.select(
                "node", "size", "prefix", "light", "centrality", "shared"
            )
            members = tiles.select("centre", "tile", "node", "component")
            grouped_tiles = members.join(node_attrs, "node").groupBy("centre", "tile")
            return grouped_tiles.applyInArrow(
                lambda tile: rule.spanning_links(tile), "one long, other long"
            )

        tiling = Tiling(tables, tile_shingles)
        components = tiling.connect(
            tiling.size_up(tables.hold(_build_neighbourhoods(nodes, rule, tables))),
            find_tile_edges,
        )
        return store(label_documents(sets, nodes.join(components, "node"), tables))


def _build_candidate_nodes(sets: DataFrame, percent: int) -> DataFrame:
    """Assign a ``node`` id to each distinct set that shares enough shingles to possibly match another."""
    min_overlap = F.ceil(F.col("size") * percent / 100)
    n_shared = F.size("shared")
    node_columns = {
        "node": F.monotonically_increasing_id(),
        "least_overlap": min_overlap,
        "prefix": F.least(n_shared - min_overlap + SUBSET_SIZE, n_shared).cast("int"),
        "centrality": F.col("scan_cost") / F.col("size"),
    }
    return (
        sets.where(F.isnotnull("shared"))
        .drop("document")
        .dropDuplicates(["set_id"])
        .withColumns(node_columns)
    )


def choose_size_boundary(nodes: DataFrame) -> int:
    """Return the prefix size cutoff that maximises total savings from enumerating subsets instead of scanning lists."""
    saving = (
        F.col("scan_cost") - SUBSET_COST * F.col("prefix") * (F.col("prefix") - 1) / 2
    )
    by_size = sorted(
        nodes.where(F.col("prefix") <= MAX_LIGHT_PREFIX)
        .groupBy("prefix")
        .agg(F.sum(saving))
        .collect()
    )
    cumulative_savings = accumulate(saved for _, saved in by_size)
    return max([(0.0, 0), *zip(cumulative_savings, (size for size, _ in by_size))])[1]


def _generate_signatures(nodes: DataFrame) -> DataFrame:
    """Return one row per set and blocking ``key``: each prefix shingle and, for light sets, each 2-subset.

    ``most`` is an upper bound on the set's overlap with another whose first common shingles are ``key``.
    A key is searched only if some set ``opens`` it: light sets open their subsets, heavy sets their inverted lists.
    """
    shared = F.col("shared")
    n_shared = F.size("shared")
    is_light = F.col("light")

    def make_signature(key: Column, max_overlap: Column, opens_key: Column) -> Column:
        return F.struct(
            key.alias("key"),
            max_overlap.cast("long").alias("most"),
            opens_key.alias("opens"),
        )

    def make_subset_signatures(pos: Column) -> Column:
        preceding = F.slice(shared, 1, pos)
        second = shared[pos]
        return F.transform(
            preceding,
            lambda first: make_signature(
                F.xxhash64(first, second), n_shared - pos + 1, is_light
            ),
        )

    prefix = F.slice(shared, 1, (n_shared - F.col("least_overlap") + 1).cast("int"))
    shingle_signatures = F.transform(
        prefix, lambda shingle, pos: make_signature(shingle, n_shared - pos, ~is_light)
    )
    subset_signatures = F.flatten(
        F.transform(F.sequence(F.lit(1), F.col("prefix") - 1), make_subset_signatures)
    )
    signatures = F.when(
        is_light, F.concat(shingle_signatures, subset_signatures)
    ).otherwise(shingle_signatures)
    nodes_with_load = nodes.withColumn("load", F.greatest(n_shared, F.lit(MIN_LOAD)))
    return nodes_with_load.select(
        "node", "size", "centrality", "load", F.inline(signatures)
    )


def _build_neighbourhoods(
    nodes: DataFrame, rule: JoinRule, tables: WorkingTables
) -> DataFrame:
    """Return ``centre``, ``node`` and ``load`` rows such that any two similar sets share a centre.

    The smaller of two similar sets is a leader: it could meet the threshold against a set of its own size.
    Members that cannot meet it against the smallest leader for their key are pruned.
    """
    signatures = _generate_signatures(nodes)
    max_overlap = F.col("most")
    size = F.col("size")
    is_leader = rule.linked(max_overlap, size, size)
    key_stats = signatures.groupBy("key").agg(
        F.count("*").alias("members"),
        F.bool_or("opens").alias("open"),
        F.min(F.when(is_leader, size)).alias("smallest"),
        F.max(F.when(is_leader, F.struct("centrality", "node")))["node"].alias(
            "centre"
        ),
    )
    active_keys = GroupStats.hold(
        tables, key_stats.where("members > 1 AND open AND smallest IS NOT NULL"), "key"
    )
    candidates = active_keys.attach(signatures, ["node"]).where(
        rule.linked(max_overlap, size, F.col("smallest"))
    )
    return candidates.select("centre", "node", "load").distinct()
