"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.groups import GroupStats
from forecourt.working import WorkingTables


def connected_components(raw_edges: DataFrame, tables: WorkingTables) -> DataFrame:
    """Label each ``node`` in the two-column edge list with its ``component``, the smallest reachable node.

    Nodes may be of any orderable type. Nodes with only self-loops or edges to null are omitted. The result is
    valid for the lifetime of ``tables``. Each iteration's tables are released once the next ones are written.

    Each iteration hooks every node to its smallest neighbour, shortcuts that edge to the grandparent, and
    redirects the other edges to the parents of their endpoints. The algorithm converges when every component
    is a star, after O(log² n) iterations in the worst case (Liu and Tarjan, 2019).
    """
    edges = tables.hold(_canonicalize_edges(raw_edges))
    while True:
        endpoints = edges.selectExpr(
            "stack(2, child, parent, parent, NULL) AS (node, above)"
        )
        nodes, metrics = tables.measure(
            endpoints.groupBy("node").agg(
                F.min("above").alias("best"), F.count("*").alias("members")
            ),
            largest=F.max("members"),
            unfinished=F.expr("bool_or(best IS NOT NULL AND members > 1)"),
        )
        if not metrics["unfinished"]:
            tables.release(edges)
            return nodes.selectExpr("node", "coalesce(best, node) AS component")

        child_stats = nodes.selectExpr("node AS child", "best AS hook", "members")
        parent_stats = nodes.selectExpr(
            "node AS parent", "coalesce(best, node) AS grandparent", "members"
        )
        with_hooks = (
            GroupStats(child_stats, "child", metrics["largest"])
            .attach(edges, ["parent"])
            .drop("members")
        )
        with_grandparents = GroupStats(
            parent_stats, "parent", metrics["largest"]
        ).attach(with_hooks, ["child"])
        next_edges = tables.hold(
            _canonicalize_edges(
                with_grandparents.selectExpr(
                    "IF(parent = hook, child, hook)", "grandparent"
                )
            )
        )
        tables.release(edges, nodes)
        edges = next_edges


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``. An isolated node is its own component."""
    return df.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    valid_edges = edges.toDF("one", "other").where("one != other")
    return valid_edges.selectExpr(
        "greatest(one, other) AS child", "least(one, other) AS parent"
    ).distinct()
