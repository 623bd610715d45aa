"""Find line templates as exact connected components of similar lines, using only DataFrame functions.

A leaf that fits in one tile is compared directly. Larger leaves are first bucketed by signature: two lines
that differ in at most ``d`` positions must match exactly in one of any ``d + 1`` disjoint bands. If a bucket
still has many dissimilar lines, as happens with shared boilerplate, the bands are reassigned so that each
includes some of the most variable positions. Lines are only compared within the bounded tiles of
:mod:`~forecourt.llm.neighbourhoods`, and only edges that merge two components are written.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.arrays import bind
from forecourt.llm.neighbourhoods import Neighbourhoods, Tiling
from forecourt.operators.groups import GroupStats
from forecourt.working import WorkingTables

TILE_LINES = 64
TILE_TOKENS = 1 << 18
# These only affect performance: how often an oversized bucket is re-split, and how many lines are sampled to pick bands.
MAX_RESPLITS = 3
SAMPLE_LINES = 32

_ROUNDING_TOLERANCE = 1e-9


class Templates(NamedTuple):
    """Templates that match more than one line.

    ``lines`` maps each ``line`` to its ``template``. ``fields`` lists the ``variable`` positions of
    each ``template``, where its lines have different tokens.
    """

    lines: DataFrame
    fields: DataFrame


def find_templates(
    lines: DataFrame,
    with_tokens: Callable[[DataFrame], DataFrame],
    depth: int,
    similarity: float,
    tables: WorkingTables,
) -> Templates:
    """Cluster each ``leaf`` by linking lines whose fraction of matching token positions is at least ``similarity``.

    ``lines`` is a materialised table with one row per ``line``, including its ``leaf`` and ``n_tokens``. Only rows
    that share a leaf are passed to ``with_tokens``, which adds ``tokens``, an array of token hashes.
    """
    tiling, edge_dfs = Tiling(tables, TILE_TOKENS), []

    def find_edges(tiles: DataFrame) -> DataFrame:
        sorted_lines = F.sort_array(F.collect_set(F.struct("component", "tokens")))
        lines_by_tile = tiles.groupBy("centre", "tile").agg(sorted_lines.alias("lines"))
        edge_dfs.append(
            tables.hold(
                lines_by_tile.select(
                    F.inline(_spanning_links(F.col("lines"), similarity))
                )
            )
        )
        return edge_dfs[-1].select("one", "other")

    def resplit(oversized: DataFrame) -> DataFrame:
        rankings = GroupStats.hold(
            tables, _rank_positions_by_diversity(oversized), "centre"
        )
        with_positions = tables.hold(
            rankings.attach(oversized, ["node"]).select(
                "centre", "node", "load", "tokens", "places"
            )
        )
        return _split_by_signature(
            with_positions,
            F.transform("places", lambda pos: F.col("tokens")[pos]),
            similarity,
            tables,
        )

    load = F.least(
        F.greatest("n_tokens", F.lit(TILE_TOKENS // TILE_LINES)),
        F.lit(TILE_TOKENS // 2),
    )
    leaves = tiling.size_up(
        lines.withColumnsRenamed({"line": "node", "leaf": "centre"}).withColumn(
            "load", load
        )
    )
    members = tables.hold(
        with_tokens(leaves.members).select("centre", "node", "load", "tokens", "blocks")
    )
    neighbourhoods = Neighbourhoods(members.where("blocks = 1"), divided=False)
    if leaves.divided:
        suffix_tokens = F.slice("tokens", depth + 1, F.size("tokens"))
        buckets = tiling.size_up(
            tables.hold(
                _split_by_signature(
                    members.where("blocks > 1"), suffix_tokens, similarity, tables
                )
            )
        )
        neighbourhoods = buckets._replace(
            members=buckets.members.unionByName(neighbourhoods.members)
        )

    components = tiling.connect(
        neighbourhoods, find_edges, [resplit] * MAX_RESPLITS
    ).toDF("line", "template")
    edges = (
        reduce(DataFrame.union, edge_dfs)
        .withColumnRenamed("one", "line")
        .join(components, "line")
    )
    variable_positions = edges.select("template", F.explode("differing").alias("place"))
    return Templates(
        components,
        variable_positions.groupBy("template").agg(
            F.collect_set("place").alias("variable")
        ),
    )


def _min_matching_tokens(tokens: Column, similarity: float) -> Column:
    return F.ceil(F.size(tokens) * similarity - _ROUNDING_TOLERANCE).cast("int")


def _split_by_signature(
    members: DataFrame, ordered_tokens: Column, similarity: float, tables: WorkingTables
) -> DataFrame:
    """Split neighbourhoods into buckets of lines that share a signature, each keyed by its smallest node id.

    ``ordered_tokens`` holds a line's tokens in the order in which they are assigned round-robin to bands.
    """
    n_bands = F.size("tokens") - _min_matching_tokens(F.col("tokens"), similarity) + 1

    def band_signatures(tokens: Column) -> Column:
        def hash_band(band: Column) -> Column:
            positions = F.sequence(band, F.greatest(F.size(tokens) - 1, band), n_bands)
            return F.xxhash64(
                "centre", band, F.transform(positions, lambda pos: F.get(tokens, pos))
            )

        return F.transform(F.sequence(F.lit(0), n_bands - 1), hash_band)

    signatures = members.select(
        "node", F.explode(bind(ordered_tokens, band_signatures)).alias("signature")
    )
    buckets = signatures.groupBy("signature").agg(
        F.min("node").alias("centre"), F.count("*").alias("members")
    )
    assignments = GroupStats.hold(
        tables, buckets.where("members > 1"), "signature"
    ).attach(signatures, ["node"])
    lines = members.select("node", "load", "tokens").dropDuplicates(["node"])
    return assignments.select("centre", "node").distinct().join(lines, "node")


def _rank_positions_by_diversity(oversized: DataFrame) -> DataFrame:
    """Rank the token positions (``places``) of each ``centre`` from most to least variable in a sample of its lines."""
    rank = F.row_number().over(Window.partitionBy("centre").orderBy("node"))
    sampled = oversized.withColumn("rank", rank).where(F.col("rank") <= SAMPLE_LINES)
    samples_by_centre = sampled.groupBy("centre", "members").agg(
        F.collect_list("tokens").alias("lines")
    )
    lines = F.col("lines")

    def count_changes(_: Column, pos: Column) -> Column:
        changes = F.filter(
            lines, lambda tokens, i: tokens[pos] != F.get(lines, i - 1)[pos]
        )
        return F.struct(F.size(changes).alias("changes"), pos.alias("place"))

    ranked = F.sort_array(F.transform(lines[0], count_changes), asc=False)
    return samples_by_centre.select(
        "centre", "members", ranked["place"].alias("places")
    )


def _spanning_links(lines: Column, similarity: float) -> Column:
    """Build an edge from each component in a tile to the first component of its connected group.

    ``lines`` must be sorted by ``component``. Each edge has the endpoints ``one`` and ``other``, and the
    ``differing`` token positions of their representative lines.
    """

    def is_component_start(i: Column) -> Column:
        return lines[i]["component"] != F.get(lines, i - 1)["component"]

    def group_edges(group: Column) -> Column:
        def edges_to_root(root: Column) -> Column:
            def build_edge(i: Column) -> Column:
                src, dst = lines[i], lines[root]
                mismatches = F.transform(
                    src["tokens"],
                    lambda token, pos: F.when(token != dst["tokens"][pos], pos),
                )
                endpoints = src["component"].alias("one"), dst["component"].alias(
                    "other"
                )
                return F.struct(
                    *endpoints, F.array_compact(mismatches).alias("differing")
                )

            return F.transform(
                F.filter(group, lambda i: (i > root) & is_component_start(i)),
                build_edge,
            )

        return bind(F.array_min(group), edges_to_root)

    return F.flatten(F.transform(_connected_components(lines, similarity), group_edges))


def _connected_components(lines: Column, similarity: float) -> Column:
    """Group the indices of ``lines`` into connected components. Each line merges all groups it is connected to."""

    def is_connected(left: Column, right: Column) -> Column:
        matches = F.zip_with(left["tokens"], right["tokens"], lambda x, y: x == y)
        is_similar = F.size(F.array_remove(matches, False)) >= _min_matching_tokens(
            left["tokens"], similarity
        )
        return (left["component"] == right["component"]) | is_similar

    def add_line(groups: Column, i: Column) -> Column:
        def merge_groups(connected_mask: Column) -> Column:
            merged = F.concat(
                F.array(i),
                F.flatten(
                    F.filter(groups, lambda _, group_idx: connected_mask[group_idx])
                ),
            )
            return F.concat(
                F.array(merged),
                F.filter(groups, lambda _, group_idx: ~connected_mask[group_idx]),
            )

        def connects_to_group(group: Column) -> Column:
            return F.exists(group, lambda j: is_connected(lines[i], lines[j]))

        return bind(F.transform(groups, connects_to_group), merge_groups)

    return F.aggregate(
        F.sequence(F.lit(0), F.size(lines) - 1),
        F.array().cast("array<array<int>>"),
        add_line,
    )
