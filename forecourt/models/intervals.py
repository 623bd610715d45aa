"""Price ranges: a linear model's prediction interval, centered on the gradient-boosted prediction.

The half-width is ``1.96 * sqrt(s2 * (1 + x'Cx))``, where ``C`` is the inverse of ``X'X`` and ``s2``
the variance of the trees' training residuals. This combination is not calibrated, so measure its coverage.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.models.datasets import Dataset
from forecourt.models.features import FeatureMismatchError, FeatureLayout
from forecourt.models.moments import cross_products
from forecourt.operators.joins import local_lookup

NORMAL_95 = 1.96

# Eigenvalues below this tolerance, relative to the features' sums of squares, indicate linear dependence.
_RANK_TOLERANCE = 1e-12
_ENTRIES_PER_TASK = 1_000_000


class FactoredMatrix(NamedTuple):
    """A symmetric matrix in diagonal plus low-rank form: ``diag(diagonal) + left @ right.T``."""

    diagonal: np.ndarray
    left: np.ndarray
    right: np.ndarray


def pseudo_inverse(gram: np.ndarray, counts: np.ndarray) -> FactoredMatrix:
    """Compute the Moore-Penrose inverse of ``X'X`` for numeric features followed by a single one-hot encoded column.

    ``gram`` holds the numeric columns of ``X'X``. The indicator block is ``diag(counts)``, so eliminating it
    leaves a Schur complement over the numeric features only. Its rank is determined after scaling, so that
    large-magnitude features such as mileage do not make the other columns look negligible.
    """
    n_numerics = gram.shape[1]
    reciprocals = np.divide(1.0, counts, out=np.zeros_like(counts), where=counts > 0)
    level_sums = gram[n_numerics:]
    level_means = level_sums * reciprocals[:, None]
    schur_complement = gram[:n_numerics] - level_sums.T @ level_means

    scale = np.sqrt(gram.diagonal())
    scale[scale == 0] = 1.0
    eigenvalues, eigenvectors = np.linalg.eigh(
        schur_complement / np.outer(scale, scale)
    )
    directions = np.vstack([np.eye(n_numerics), -level_means]) @ (
        eigenvectors / scale[:, None]
    )
    is_nonzero = eigenvalues > _RANK_TOLERANCE

    # This yields a generalized inverse. Projecting out the null space on both sides gives the Moore-Penrose inverse.
    diagonal = np.concatenate([np.zeros(n_numerics), reciprocals])
    null_space = np.linalg.qr(directions[:, ~is_nonzero]).Q
    projected = directions[:, is_nonzero] - null_space @ (
        null_space.T @ directions[:, is_nonzero]
    )
    scaled_null_space = diagonal[:, None] * null_space
    correction = null_space @ (null_space.T @ scaled_null_space) / 2 - scaled_null_space
    left = np.hstack([projected / eigenvalues[is_nonzero], null_space, correction])
    return FactoredMatrix(
        diagonal, left, np.hstack([projected, correction, null_space])
    )


@dataclass(frozen=True)
class IntervalStats:
    """A dataset's Gram matrix ``X'X``, without an intercept, and its inverse; see :func:`pseudo_inverse`."""

    layout: FeatureLayout
    gram: np.ndarray
    counts: np.ndarray
    inverse: FactoredMatrix

    @classmethod
    def fit(cls, dataset: Dataset) -> IntervalStats:
        """Compute both matrices from one aggregation."""
        products = cross_products(dataset)[0, :-2]
        k = len(dataset.layout.numerics)
        gram, counts = products[:, :k], products[k:, k]
        return cls(dataset.layout, gram, counts, pseudo_inverse(gram, counts))

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per pair of feature indices, with their names. Empty if there was no training data.

        Entries are computed on the executors, so the full square matrices exist only in the table.
        """
        width = self.layout.width if self.gram.any() or self.counts.any() else 0
        k = self.gram.shape[1]
        diagonal, left, right = self.inverse
        names = self.layout.names
        counts = np.pad(self.counts, (k, 0))
        lookup_df = local_lookup(
            spark,
            "at int, name string, gram array<double>, n double, diagonal double, l array<double>, r array<double>",
            [
                range(len(names)),
                names,
                [*self.gram],
                counts,
                diagonal,
                [*left],
                [*right],
            ],
        )
        products = [
            f"(a.l[{idx}] * b.r[{idx}] + b.l[{idx}] * a.r[{idx}]) / 2"
            for idx in range(left.shape[1])
        ]
        return (
            spark.range(width, numPartitions=1 + width**2 // _ENTRIES_PER_TASK)
            .selectExpr("int(id) AS i", f"explode(sequence(0, {width - 1})) AS j")
            .join(lookup_df.alias("a"), F.expr("i = a.at"))
            .join(lookup_df.alias("b"), F.expr("j = b.at"))
            .selectExpr(
                "i",
                "j",
                "a.name AS feature_i",
                "b.name AS feature_j",
                "coalesce(get(a.gram, j), get(b.gram, i), if(i = j, a.n, 0)) AS gram",
                " + ".join([*products, "if(i = j, a.diagonal, 0) AS inverse"]),
            )
        )

    def leverage(self) -> Leverage:
        """Extract the entries of the inverse needed for scoring."""
        diagonal, left, right = self.inverse
        return Leverage(
            self.layout,
            left @ right[: len(self.layout.numerics)].T,
            diagonal + np.vecdot(left, right),
        )


@dataclass(frozen=True)
class Leverage:
    """The numeric columns and diagonal of ``C``. These suffice because a row has at most one active indicator."""

    layout: FeatureLayout
    with_numerics: np.ndarray
    with_itself: np.ndarray

    @classmethod
    def from_table(cls, stats_df: DataFrame, layout: FeatureLayout) -> Leverage:
        """Load from a saved :meth:`IntervalStats.table`, whose features must match ``layout``."""
        k = len(layout.numerics)
        entries = stats_df.where(
            (F.col("j") < k) | (F.col("i") == F.col("j"))
        ).collect()
        if entries and {(entry.i, entry.feature_i) for entry in entries} != set(
            enumerate(layout.names)
        ):
            raise FeatureMismatchError(
                "The interval statistics were made for other features than the model's; retrain."
            )
        numeric_block = np.zeros((layout.width, k))
        diagonal = np.zeros(layout.width)
        for entry in entries:
            if entry.j < k:
                numeric_block[entry.i, entry.j] = entry.inverse
            if entry.j == entry.i:
                diagonal[entry.i] = entry.inverse
        return cls(layout, numeric_block, diagonal)

    def add_to(self, df: DataFrame) -> DataFrame:
        """Add the ``leverage`` column, ``x'Cx``, by joining a lookup table with one row per level."""
        numerics = self.layout.numerics
        vocabulary = self.layout.vocabulary
        k = len(self.layout.numerics)
        lookup_df = local_lookup(
            df.sparkSession,
            f"{vocabulary.column} string, _with_numerics array<double>, _with_itself double",
            [vocabulary.levels, list(self.with_numerics[k:]), self.with_itself[k:]],
        )

        def build_weight_expr(i: int) -> str:
            products = (
                f"{float(self.with_numerics[i, j])!r}D * {name}"
                for j, name in enumerate(numerics)
            )
            return " + ".join([*products, f"2 * coalesce(_with_numerics[{i}], 0)"])

        terms = [
            *(f"{name} * ({build_weight_expr(i)})" for i, name in enumerate(numerics)),
            "coalesce(_with_itself, 0)",
        ]
        return (
            df.join(lookup_df, vocabulary.column, "left")
            .withColumn("leverage", F.expr(" + ".join(terms)))
            .drop("_with_numerics", "_with_itself")
        )


def residual_variance(
    scored_df: DataFrame, target_col: str, n_features: int
) -> float | None:
    """Return the residual sum of squares divided by ``n_rows - n_features``, or ``None`` if that is not positive."""
    n_rows, rss = scored_df.agg(
        F.count("*"), F.sum(F.pow(F.col(target_col) - F.col("predicted"), 2))
    ).collect()[0]
    return rss / (n_rows - n_features) if n_rows > n_features else None


def interval_half_width(variance: float | None) -> Column:
    """Return the half-width of the prediction interval, given a row's ``leverage``."""
    return NORMAL_95 * F.sqrt(F.lit(variance).cast("double") * (1 + F.col("leverage")))
