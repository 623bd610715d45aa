"""Find the exact connected components of neighbourhood members without materialising all pairs.

A *neighbourhood* is the set of rows that share a ``centre``. Each row has a ``node`` and its ``load``, and
any two linked nodes share at least one neighbourhood. Members are compared in *tiles* of bounded load, and
a tile returns only enough edges to preserve the connectivity of its linked pairs.

A neighbourhood too large for one tile is hash-partitioned into ``blocks``, with its centre replicated to
each. This connects a cluster of any size in linear work. Members still outside the largest component are
then compared with all the others block by block, so no edge is missed. If there are many such members, the
calling operator can first refine the neighbourhoods into smaller ones.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.components import connected_components, with_component
from forecourt.operators.groups import GroupStats
from forecourt.working import WorkingTables

# Up to this many blocks of unconnected members, direct comparison is cheaper than refining the neighbourhood.
SMALL_NEIGHBOURHOOD_BLOCKS = 4

_Transform = Callable[[DataFrame], DataFrame]


class Neighbourhoods(NamedTuple):
    """The ``members`` of non-singleton neighbourhoods with their ``blocks`` count, and whether any count exceeds one."""

    members: DataFrame
    divided: bool


class Tiling(NamedTuple):
    """Compares neighbourhood members in blocks with a total load of about ``capacity``."""

    tables: WorkingTables
    capacity: int

    def size_up(self, members: DataFrame) -> Neighbourhoods:
        """Count the blocks needed for each neighbourhood in a materialised table."""
        blocks = self._blocks(F.sum("load")).alias("blocks")
        sizes = members.groupBy("centre").agg(F.count("*").alias("members"), blocks)
        group_stats, max_blocks = self._hold(sizes.where("members > 1"), "blocks")
        return Neighbourhoods(
            group_stats.attach(members, ["node"]).drop("members"), max_blocks > 1
        )

    def connect(
        self,
        neighbourhoods: Neighbourhoods,
        find_edges: _Transform,
        refinements: Sequence[_Transform] = (),
    ) -> DataFrame:
        """Return the connected components of all linked pairs, as ``node`` and ``component``.

        ``find_edges`` takes members with their ``tile`` and current ``component``. It compares those that share a
        ``centre`` and ``tile``, and returns edges between their components. Each of ``refinements`` regroups
        materialised members, with their count in ``members``, into smaller neighbourhoods such that linked
        nodes still share one.
        """
        edges = find_edges(
            _build_star_tiles(
                neighbourhoods.members.withColumn("component", F.col("node"))
            )
        )
        components, pending_refinements = connected_components(
            edges, self.tables
        ), list(refinements)

        def merge_components(tiles: DataFrame) -> DataFrame:
            edges, metrics = self.tables.measure(find_edges(tiles), found=F.count("*"))
            return (
                connected_components(components.union(edges), self.tables)
                if metrics["found"]
                else components
            )

        while neighbourhoods.divided:
            oversized = neighbourhoods.members.where("blocks > 1").drop("blocks")
            labelled = self.tables.hold(with_component(oversized, components))
            unresolved, max_outer_blocks = self._hold(
                self._unsettled(labelled), "outer_blocks"
            )
            if not max_outer_blocks:
                break
            members = unresolved.attach(labelled, ["node"])
            if (
                max_outer_blocks <= SMALL_NEIGHBOURHOOD_BLOCKS
                or not pending_refinements
            ):
                return merge_components(_build_block_pair_tiles(members))
            refined = pending_refinements.pop(0)(
                self.tables.hold(members.select(*oversized.columns, "members"))
            )
            neighbourhoods = self.size_up(self.tables.hold(refined))
            components = merge_components(
                _build_star_tiles(with_component(neighbourhoods.members, components))
            )
        return components

    def _blocks(self, load: Column) -> Column:
        return F.ceil(load / self.capacity)

    def _hold(self, stats: DataFrame, blocks_col: str) -> tuple[GroupStats, int]:
        table, metrics = self.tables.measure(
            stats, largest=F.max("members"), blocks=F.max(blocks_col)
        )
        return (
            GroupStats(table, "centre", metrics["largest"] or 0),
            metrics["blocks"] or 0,
        )

    def _unsettled(self, members: DataFrame) -> DataFrame:
        """Return neighbourhoods with members outside their largest component (``core``), with core and outer block counts."""
        component_stats = members.groupBy("centre", "component").agg(
            F.sum("load").alias("load"), F.count("*").alias("members")
        )
        sizes = component_stats.groupBy("centre").agg(
            F.sum("members").alias("members"),
            F.max_by("component", "load").alias("core"),
            self._blocks(F.max("load")).alias("core_blocks"),
            self._blocks(F.sum("load") - F.max("load")).alias("outer_blocks"),
        )
        return sizes.where("outer_blocks > 0")


def _build_star_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition a neighbourhood's members into ``blocks`` tiles, replicating its centre to each."""
    node, blocks = F.col("node"), F.col("blocks")
    tiles = F.when(node == F.col("centre"), _index_range(blocks)).otherwise(
        F.array(F.pmod(F.xxhash64(node), blocks))
    )
    return members.withColumn("tile", F.explode(tiles))


def _build_block_pair_tiles(members: DataFrame) -> DataFrame:
    """Pair every outer block with every block. Pairs of core blocks are skipped because they are already connected."""
    in_core = F.col("component") == F.col("core")
    outer_blocks = F.col("outer_blocks")
    node_hash = F.xxhash64("node")
    block = F.when(in_core, outer_blocks + F.pmod(node_hash, "core_blocks")).otherwise(
        F.pmod(node_hash, outer_blocks)
    )
    paired_blocks = _index_range(
        F.when(in_core, outer_blocks).otherwise(outer_blocks + F.col("core_blocks"))
    )
    tiles = F.transform(
        paired_blocks, lambda paired_block: F.array_sort(F.array(block, paired_block))
    )
    return members.withColumn("tile", F.explode(tiles))


def _index_range(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)
