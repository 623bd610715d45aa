"""Distributed running totals and row numbers over groups of any size.

A window over a whole table or a skewed group runs in a single task. To avoid that, rows are
range-partitioned, the window runs within each partition, and only the per-partition totals
are accumulated across partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.runtime import checkpoint


def with_running_total(
    rows: DataFrame,
    weight: Column,
    order: Sequence[str | Column],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add ``preceding``, the sum of ``weight`` over the group's earlier rows, and ``total``, the group's sum."""
    # Range bounds are sampled, so checkpoint to give both downstream reads the same partitions.
    partitioned = checkpoint(
        rows.repartitionByRange(*groups, *order).withColumns(
            {
                "_group": F.struct(*groups) if groups else F.lit(0),
                "_slice": F.spark_partition_id(),
                "_weight": weight,
            }
        )
    )
    weight_sum = F.sum("_weight")
    group_window = Window.partitionBy("_group")
    offsets = (
        partitioned.groupBy("_group", "_slice")
        .agg(weight_sum.alias("_weight"))
        .select(
            "_group",
            "_slice",
            (weight_sum.over(group_window.orderBy("_slice")) - F.col("_weight")).alias(
                "_offset"
            ),
            weight_sum.over(group_window).alias("total"),
        )
    )
    running_window = (
        Window.partitionBy("_group", "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(offsets, ["_group", "_slice"])
        .withColumn(
            "preceding",
            F.col("_offset") + weight_sum.over(running_window) - F.col("_weight"),
        )
        .select(*rows.columns, "preceding", "total")
    )


def with_position(
    rows: DataFrame,
    name: str,
    order: Sequence[str | Column],
    groups: Sequence[str] = (),
    start: int = 0,
) -> DataFrame:
    """Number the rows of each group from ``start``, without gaps."""
    numbered = with_running_total(rows, F.lit(1), order, groups)
    return numbered.select(*rows.columns, (F.col("preceding") + start).alias(name))
