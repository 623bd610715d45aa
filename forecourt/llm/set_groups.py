"""Map the connected components of distinct shingle sets back to their documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.frames import document_sort_key
from forecourt.operators.groups import GroupStats
from forecourt.working import WorkingTables


def label_documents(
    sets: DataFrame, components: DataFrame, tables: WorkingTables
) -> DataFrame:
    """Label each row of ``sets`` with its duplicate group.

    ``sets`` has each ``document`` with its ``set_id`` and ``size``, and ``components`` has the ``component`` of
    every ``set_id`` that is linked to another. A group is identified by its first document. Documents with
    empty sets are never grouped together. The output columns are ``doc_id``, ``n_shingles``, ``component_id``,
    ``component_size``, ``kept`` and ``document``.
    """
    set_stats = sets.groupBy("set_id").agg(
        F.min(document_sort_key()).alias("first"), F.count("*").alias("members")
    )
    set_stats = tables.hold(
        set_stats.join(components.select("set_id", "component"), "set_id", "left")
    )
    isolated_sets = set_stats.where(F.isnull("component")).selectExpr(
        "set_id", "members", "first", "members AS total"
    )
    linked_sets = set_stats.where(F.isnotnull("component")).withColumnRenamed(
        "members", "copies"
    )
    component_stats = linked_sets.groupBy("component").agg(
        F.min("first").alias("first"),
        F.sum("copies").alias("total"),
        F.count("*").alias("members"),
    )
    labelled_sets = GroupStats.hold(tables, component_stats, "component").attach(
        linked_sets.drop("first"), ["set_id"]
    )
    groups = isolated_sets.unionByName(
        labelled_sets.selectExpr("set_id", "copies AS members", "first", "total")
    )

    is_empty = F.col("size") == 0
    first_doc = F.when(is_empty, F.col("document")).otherwise(F.col("first.document"))
    labelled = GroupStats.hold(tables, groups, "set_id").attach(
        sets.select("document", "set_id", "size"), ["document"]
    )
    return labelled.select(
        "document.doc_id",
        F.col("size").alias("n_shingles"),
        first_doc["doc_id"].alias("component_id"),
        F.when(is_empty, 1).otherwise(F.col("total")).alias("component_size"),
        (first_doc == F.col("document")).alias("kept"),
        "document",
    )
