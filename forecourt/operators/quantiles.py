"""Exact and approximate quantiles per group.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. The exact version
here computes value counts first and then ranks the values with a distributed running total.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.ordering import with_running_total

MEDIAN = {"median": 0.5}
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Maximum rank error of approximate quantiles, as a fraction of the group's row count.
RANK_ERROR = 0.001


def value_counts(rows: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Count the occurrences of each non-null ``x`` per group, as ``n``."""
    return (
        rows.where(F.isnotnull("x"))
        .groupBy(*group_columns, "x")
        .agg(F.count("*").alias("n"))
    )


def exact_quantiles(
    counts: DataFrame, group_columns: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute ``n_rows``, ``lowest``, ``highest`` and each named quantile from :func:`value_counts` output.

    The quantile for probability ``p`` is linearly interpolated at the zero-based rank ``p * (n_rows - 1)``.
    """

    def get_value_at(rank: Column) -> Column:
        return F.max(F.when(F.col("preceding") <= rank, F.col("x")))

    def interpolate_quantile(probability: float) -> Column:
        rank = (F.col("total") - 1) * probability
        lower = get_value_at(F.floor(rank))
        upper = get_value_at(F.ceil(rank))
        return lower + (upper - lower) * F.max(rank - F.floor(rank))

    return (
        with_running_total(counts, F.col("n"), ["x"], group_columns)
        .groupBy(*group_columns)
        .agg(
            F.sum("n").alias("n_rows"),
            F.min("x").alias("lowest"),
            F.max("x").alias("highest"),
            *(
                interpolate_quantile(probability).alias(name)
                for name, probability in probabilities.items()
            ),
        )
    )


def approx_quantile(
    column: str, probability: float | list[float], rank_error: float = RANK_ERROR
) -> Column:
    """Return a bounded-memory quantile aggregate with a relative rank error of at most ``rank_error``."""
    return F.percentile_approx(column, probability, int(1 / rank_error))
