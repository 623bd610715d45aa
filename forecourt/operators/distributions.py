"""Compute the data for histograms, density curves and box plots.

Every operator takes the output of :func:`forecourt.operators.quantiles.value_counts`, so its cost
scales with the number of distinct values and is unaffected by skew in their frequencies.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.joins import materialize_lookup
from forecourt.operators.quantiles import QUARTILES, exact_quantiles
from forecourt.runtime import checkpoint, ensure_min_partitions

MAX_BINS = 50
CURVE_POINTS = 100
CURVE_MARGIN_BANDWIDTHS = 3
NEGLIGIBLE_DENSITY = 1e-15
FENCE_IQRS = 1.5
FENCE_TOLERANCE = 1e-9


def compute_histogram(
    counts: DataFrame, group_cols: Sequence[str], max_bins: int = MAX_BINS
) -> DataFrame:
    """Compute a histogram per group using the Freedman-Diaconis bin width. Empty bins are included."""
    counts = checkpoint(counts)
    min_value = F.col("lowest")
    num_bins = F.col("bins")
    bin_no = F.col("bin_no")
    span = F.col("highest") - min_value
    bin_width = 2 * (F.col("q3") - F.col("q1")) / F.pow("n_rows", 1 / 3)
    target_bins = (
        F.when(span == 0, 1.0)
        .when(bin_width == 0, F.floor(F.sqrt("n_rows")))
        .otherwise(span / bin_width)
    )
    bin_params = materialize_lookup(
        exact_quantiles(counts, group_cols, QUARTILES).select(
            *group_cols,
            "lowest",
            "highest",
            F.ceil(F.least(target_bins, F.lit(max_bins))).cast("int").alias("bins"),
        )
    )
    bin_index = F.least(
        F.floor(F.try_divide((F.col("x") - min_value) * num_bins, span)), num_bins - 1
    ).cast("int")
    bin_counts = (
        counts.join(bin_params, list(group_cols))
        .groupBy(*group_cols, bin_index.alias("bin_no"))
        .agg(F.sum("n").alias("n_rows"))
    )
    return (
        bin_params.withColumn("bin_no", F.explode(F.sequence(F.lit(0), num_bins - 1)))
        .withColumn("n_rows", F.lit(0))
        .select(*group_cols, "bin_no", "n_rows")
        .unionByName(bin_counts)
        .groupBy(*group_cols, "bin_no")
        .agg(F.sum("n_rows").alias("n_rows"))
        .join(bin_params, list(group_cols))
        .select(
            *group_cols,
            "bin_no",
            (min_value + bin_no * span / num_bins).alias("bin_lower"),
            (min_value + (bin_no + 1) * span / num_bins).alias("bin_upper"),
            "n_rows",
        )
    )


def compute_gaussian_kde(
    counts: DataFrame, group_cols: Sequence[str], num_points: int = CURVE_POINTS
) -> DataFrame:
    """Compute an exact kernel density estimate per group with Scott's bandwidth. Constant groups are omitted.

    Kernel values are partially aggregated per grid point before the shuffle.
    """
    counts = checkpoint(counts)
    x = F.col("x")
    n = F.col("n")
    bandwidth = F.col("bandwidth")
    group_stats = counts.groupBy(*group_cols).agg(
        F.sum(n).alias("total"),
        (F.sum(x * n) / F.sum(n)).alias("mean"),
        F.min(x).alias("lowest"),
        F.max(x).alias("highest"),
    )
    stddev = F.sqrt(F.sum(n * F.pow(x - F.col("mean"), 2)) / (F.col("total") - 1))
    kde_params = materialize_lookup(
        counts.join(
            materialize_lookup(group_stats.where(F.col("lowest") < F.col("highest"))),
            list(group_cols),
        )
        .groupBy(*group_cols, "total", "lowest", "highest")
        .agg((stddev * F.pow("total", -1 / 5)).alias("bandwidth"))
    )
    start = F.col("lowest") - CURVE_MARGIN_BANDWIDTHS * bandwidth
    end = F.col("highest") + CURVE_MARGIN_BANDWIDTHS * bandwidth
    grid_x = start + F.col("point_no") * (end - start) / (num_points - 1)
    density = F.col("kernels") / (F.col("total") * bandwidth * math.sqrt(2 * math.pi))
    return (
        ensure_min_partitions(counts)
        .join(kde_params, list(group_cols))
        .withColumn("point_no", F.explode(F.sequence(F.lit(0), F.lit(num_points - 1))))
        .groupBy(*group_cols, "point_no")
        .agg(F.sum(n * F.exp(-F.pow((grid_x - x) / bandwidth, 2) / 2)).alias("kernels"))
        .join(kde_params, list(group_cols))
        .select(
            *group_cols,
            "point_no",
            grid_x.alias("x"),
            F.when(density < NEGLIGIBLE_DENSITY, 0.0)
            .otherwise(density)
            .alias("density"),
        )
    )


def _join_quartiles(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    counts = checkpoint(counts)
    return counts.join(
        materialize_lookup(exact_quantiles(counts, group_cols, QUARTILES)),
        list(group_cols),
    )


def _is_outlier() -> Column:
    x, q1, q3 = F.col("x"), F.col("q1"), F.col("q3")
    fence_offset = FENCE_IQRS * (q3 - q1)
    return (
        F.greatest((q1 - fence_offset) - x, x - (q3 + fence_offset)) > FENCE_TOLERANCE
    )


def compute_box_plot_stats(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each group's exact quartiles, whiskers (the extremes within the fences) and ``outliers`` count."""
    inlier_value = F.when(~_is_outlier(), F.col("x"))
    return (
        _join_quartiles(counts, group_cols)
        .groupBy(*group_cols, "n_rows", *QUARTILES)
        .agg(
            F.least("q1", F.min(inlier_value)).alias("whisker_low"),
            F.greatest("q3", F.max(inlier_value)).alias("whisker_high"),
            F.sum(F.when(_is_outlier(), F.col("n")).otherwise(0)).alias("outliers"),
        )
    )


def find_outliers(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the values beyond the box plot whiskers, with their row counts."""
    side = F.when(F.col("x") < F.col("q1"), "low").otherwise("high")
    return (
        _join_quartiles(counts, group_cols)
        .where(_is_outlier())
        .select(*group_cols, "x", side.alias("side"), F.col("n").alias("n_rows"))
    )
