"""Correlations and simple linear regressions between numeric columns, using pairwise-complete rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.runtime import create_local_dataframe, ensure_min_partitions


def _compute_pair_statistics(
    df: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute the moments of each ``(y, x)`` column pair in one pass, always returning one row per pair.

    A few aggregates grouped by pair compile to a tight loop, whereas code generation would fail on
    hundreds of aggregate columns. Each task shuffles only one row per pair.
    """
    columns = sorted({name for pair in pairs for name in pair})
    values = F.array(*(F.col(name).cast("double") for name in columns))
    pair_indices = F.expr(
        f"array({', '.join(f'array({columns.index(y)}, {columns.index(x)})' for y, x in pairs)})"
    )
    moments = (
        ensure_min_partitions(df.select(values.alias("values")))
        .select("values", F.posexplode(pair_indices).alias("pair_no", "places"))
        .selectExpr("pair_no", "values[places[0]] AS y", "values[places[1]] AS x")
        .where(F.isnotnull("x") & F.isnotnull("y"))
        .groupBy("pair_no")
        .agg(
            F.count("*").alias("n_rows"),
            F.covar_pop("x", "y").alias("covariance"),
            *(F.avg(axis).alias(f"mean_{axis}") for axis in "xy"),
            # Floating-point error can give a constant column a tiny nonzero variance, so compare min and max.
            *(
                F.when(F.min(axis) < F.max(axis), F.var_pop(axis)).alias(
                    f"variance_{axis}"
                )
                for axis in "xy"
            ),
        )
    )
    pair_names = create_local_dataframe(
        df.sparkSession,
        "pair_no int, y string, x string",
        [range(len(pairs)), *zip(*pairs)],
    )
    return pair_names.join(moments, "pair_no", "left").fillna(0, ["n_rows"])


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column with every preceding one; null if either is constant."""
    pairs = [(col_a, col_b) for i, col_a in enumerate(columns) for col_b in columns[:i]]
    correlation = F.try_divide(
        "covariance", F.sqrt(F.col("variance_x") * F.col("variance_y"))
    )
    return _compute_pair_statistics(df, pairs).select(
        F.col("y").alias("var_a"),
        F.col("x").alias("var_b"),
        "n_rows",
        correlation.alias("correlation"),
    )


def fit_simple_regressions(
    df: DataFrame, features_by_target: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Fit a least-squares regression per target and feature. Coefficients are null for a constant feature."""
    pairs = [
        (target, feature)
        for target, features in features_by_target.items()
        for feature in features
    ]
    slope = F.try_divide("covariance", "variance_x")
    return _compute_pair_statistics(df, pairs).select(
        F.col("y").alias("target"),
        F.col("x").alias("feature"),
        "n_rows",
        slope.alias("slope"),
        (F.col("mean_y") - slope * F.col("mean_x")).alias("intercept"),
    )
