"""Least squares, ridge, lasso and elastic net, with penalties chosen by cross-validation.

All fits are computed from :func:`forecourt.models.moments.cross_products`. These sums are additive across
folds and determine both the coefficients and the squared error, so a search over 10,000 fits scans the data once.
Features are not scaled, and the intercept is never penalized. The one-hot car model features are
eliminated from every linear system, so time and memory grow only linearly with their cardinality.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.models.datasets import Dataset
from forecourt.models.features import FeatureLayout
from forecourt.models.moments import cross_products
from forecourt.operators.joins import local_lookup
from forecourt.runtime import create_local_dataframe

RIDGE_ALPHAS = np.logspace(-2, 7, 50)
LASSO_PATH_LENGTH = 500
ELASTIC_NET_RATIOS = np.linspace(0.05, 0.95, 20)
ELASTIC_NET_PATH_LENGTH = 100
PATH_DECADES = 3

_RANK_TOLERANCE = 1e-12
_STEPS_PER_FEATURE = 20


@dataclass(frozen=True)
class Covariances:
    """A feature covariance matrix that does not materialize the one-hot block of one categorical feature.

    ``columns`` holds the covariances of all features with each feature not flagged in ``is_level``.
    The one-hot block is ``diag(m) - m m'``, where ``m`` holds the ``means`` of the one-hot features.
    """

    columns: np.ndarray
    is_level: np.ndarray
    means: np.ndarray

    @cached_property
    def diagonal(self) -> np.ndarray:
        """The variance of each feature."""
        variances = self.means * (1 - self.means)
        variances[~self.is_level] = self.columns[~self.is_level].diagonal()
        return variances

    def times(self, coefs: np.ndarray) -> np.ndarray:
        """Multiply the full covariance matrix by a vector."""
        level_means = self.means * self.is_level
        level_coefs = coefs * self.is_level
        product = self.columns @ coefs[~self.is_level] + level_means * (
            level_coefs - level_means @ level_coefs
        )
        product[~self.is_level] += level_coefs @ self.columns
        return product

    def solve(self, active: np.ndarray, l2: float, rhs: np.ndarray) -> np.ndarray:
        """Solve ``(C + l2 * I) b = rhs`` over the ``active`` features. All other coefficients are 0."""
        level_idx = np.flatnonzero(active & self.is_level)
        dense_idx = np.flatnonzero(active & ~self.is_level)
        active_cols = active[~self.is_level]
        level_means = self.means[level_idx]
        cross_cov = self.columns[level_idx][:, active_cols]

        # Invert the one-hot block with the Sherman-Morrison formula.
        level_diag = level_means + l2
        eliminated = np.column_stack([cross_cov, rhs[level_idx]]) / level_diag[:, None]
        denominator = max(1 - level_means @ (level_means / level_diag), _RANK_TOLERANCE)
        eliminated += np.outer(
            level_means / level_diag, level_means @ eliminated / denominator
        )

        # Rescale the Schur complement so that large mileage values do not make the other columns look collinear.
        scale = np.sqrt(self.diagonal[dense_idx] + l2)
        schur = (
            self.columns[dense_idx][:, active_cols]
            + l2 * np.eye(len(dense_idx))
            - cross_cov.T @ eliminated[:, :-1]
        )
        eigenvalues, eigenvectors = np.linalg.eigh(schur / np.outer(scale, scale))
        projected_rhs = (
            (rhs[dense_idx] - cross_cov.T @ eliminated[:, -1]) / scale @ eigenvectors
        )
        coefs = np.zeros(len(rhs))
        coefs[dense_idx] = (
            eigenvectors
            @ (projected_rhs / np.maximum(eigenvalues, _RANK_TOLERANCE))
            / scale
        )
        coefs[level_idx] = eliminated[:, -1] - eliminated[:, :-1] @ coefs[dense_idx]
        return coefs


@dataclass(frozen=True)
class SufficientStats:
    """The cross products of a set of rows. One-hot features whose columns are omitted start at ``first_level``.

    A weight vector holds one coefficient per feature, followed by the intercept. Methods that accept or
    return several fits use one weight vector per row.
    """

    products: np.ndarray
    first_level: int = 0

    @property
    def n_rows(self) -> int:
        """The row count."""
        return int(self.products[-2, -2])

    @property
    def means(self) -> np.ndarray:
        """The means of the features, the constant term and the target; all zeros if there are no rows."""
        return self.products[:, -2] / max(self.n_rows, 1)

    @cached_property
    def _is_level(self) -> np.ndarray:
        n_terms, n_columns = self.products.shape
        return np.repeat(
            [False, True, False],
            [self.first_level, n_terms - n_columns, n_columns - self.first_level],
        )

    def covariances(self) -> tuple[Covariances, np.ndarray, float]:
        """Return the population feature covariances, feature-target covariances and target variance."""
        means, is_dense = self.means, ~self._is_level
        matrix = self.products / max(self.n_rows, 1) - np.outer(means, means[is_dense])
        # Centering leaves floating-point error in constant columns, so zero them out.
        has_variance = (
            Covariances(matrix, self._is_level, means).diagonal
            > _RANK_TOLERANCE * means**2
        )
        matrix *= np.outer(has_variance, has_variance[is_dense])
        return (
            Covariances(matrix[:-2, :-2].copy(), self._is_level[:-2], means[:-2]),
            matrix[:-2, -1],
            matrix[-1, -1],
        )

    def mean_squared_error(self, weights: np.ndarray) -> np.ndarray:
        """Return the mean squared error of each weight vector on these rows."""
        augmented = np.column_stack([weights, -np.ones(len(weights))])
        is_level = self._is_level
        dense_terms = np.sum(
            (augmented * (1 + is_level)) @ self.products * augmented[:, ~is_level],
            axis=1,
        )
        return (
            dense_terms + augmented[:, is_level] ** 2 @ self.products[is_level, -2]
        ) / self.n_rows

    def r_squared(self, weights: np.ndarray) -> np.ndarray:
        """Return the R-squared of each weight vector, or 0 if the target is constant."""
        variance = self.covariances()[2]
        return (
            1 - self.mean_squared_error(weights) / variance
            if variance
            else np.zeros(len(weights))
        )

    def alpha_max(self) -> float:
        """Return the smallest lasso penalty at which every coefficient is 0."""
        return float(np.abs(self.covariances()[1]).max())

    def least_squares(self) -> np.ndarray:
        """Fit ordinary least squares. Collinear features share their effect; predictions are still unique."""
        return self.ridge(np.zeros(1))[0]

    def ridge(self, alphas: np.ndarray) -> np.ndarray:
        """Fit ridge regression for each alpha, minimizing the sum of squared errors plus ``alpha * |b|^2``."""
        cov_xx, cov_xy, _ = self.covariances()
        coefs = [
            cov_xx.solve(cov_xx.diagonal > 0, alpha / max(self.n_rows, 1), cov_xy)
            for alpha in alphas
        ]
        return self._with_intercepts(np.array(coefs))

    def elastic_net(self, penalties: np.ndarray) -> np.ndarray:
        """Fit an elastic net for each ``(alpha, l1_ratio)``, minimizing half the mean squared error plus
        ``alpha * (l1_ratio * |b|_1 + (1 - l1_ratio) * |b|^2 / 2)``. A ratio of 1 is the lasso.
        """
        cov_xx, cov_xy, _ = self.covariances()
        coef_path = np.zeros((len(penalties), len(cov_xy)))
        coefs = np.zeros(len(cov_xy))
        for i, (alpha, ratio) in enumerate(penalties):
            coefs = _feature_sign_search(
                cov_xx, cov_xy, alpha * ratio, alpha * (1 - ratio), coefs
            )
            coef_path[i] = coefs
        return self._with_intercepts(coef_path)

    def _with_intercepts(self, coefs: np.ndarray) -> np.ndarray:
        return np.column_stack([coefs, self.means[-1] - coefs @ self.means[:-2]])


def compute_fold_stats(
    data: Dataset, fold_col: Column | None = None, n_folds: int = 1
) -> list[SufficientStats]:
    """Compute the sufficient statistics of each fold in a single pass."""
    return [
        SufficientStats(products, len(data.layout.numerics))
        for products in cross_products(data, fold_col, n_folds)
    ]


def merge_stats(partial_stats: Sequence[SufficientStats]) -> SufficientStats:
    """Merge sufficient statistics by summing their cross products."""
    return replace(
        partial_stats[0], products=sum(stats.products for stats in partial_stats)
    )


def _feature_sign_search(
    cov_xx: Covariances, cov_xy: np.ndarray, l1: float, l2: float, start: np.ndarray
) -> np.ndarray:
    """Solve one L1-penalized problem exactly from a warm start (Lee, Battle, Raina and Ng, 2006).

    Given the signs of the non-zero coefficients, the problem is a linear system. Each step either drops a
    coefficient whose sign would flip or activates the inactive feature with the largest absolute gradient.
    """
    coefs = start
    for _ in range(_STEPS_PER_FEATURE * len(coefs)):
        active = coefs != 0
        solution = cov_xx.solve(active, l2, cov_xy - l1 * np.sign(coefs))
        sign_flips = np.flatnonzero(active & (solution * coefs <= 0))
        if len(sign_flips):
            step_sizes = coefs[sign_flips] / (coefs[sign_flips] - solution[sign_flips])
            coefs = coefs + step_sizes.min() * (solution - coefs)
            coefs[sign_flips[step_sizes.argmin()]] = 0.0
            continue
        coefs = solution
        neg_gradient = np.where(active, 0.0, cov_xy - cov_xx.times(solution))
        best_feature = np.abs(neg_gradient).argmax()
        violation = abs(neg_gradient[best_feature]) - l1
        if violation <= 1e-9 * l1:
            return coefs
        coefs[best_feature] = (
            np.sign(neg_gradient[best_feature])
            * violation
            / (cov_xx.diagonal[best_feature] + l2)
        )
    raise ArithmeticError("The penalized fit did not converge.")


@dataclass(frozen=True)
class Search:
    """Cross-validation results. ``scores`` has one row per entry of ``folds`` and one column per candidate."""

    candidates: np.ndarray
    folds: list[int]
    scores: np.ndarray
    best: int
    fit: np.ndarray

    @property
    def best_score(self) -> float | None:
        """The best candidate's mean score, or ``None`` if there were too few rows to hold any out."""
        return float(self.scores[:, self.best].mean()) if self.folds else None

    def score_table(
        self, spark: SparkSession, param_names: Sequence[str], score_name: str
    ) -> DataFrame:
        """Return one row per fold and candidate, using the given parameter and score column names."""
        fold_idx, candidate_idx = np.indices(self.scores.shape).reshape(2, -1)
        values = self.candidates.reshape(len(self.candidates), -1)[candidate_idx].T
        schema = ", ".join(
            ["fold int", *(f"{name} double" for name in (*param_names, score_name))]
        )
        return create_local_dataframe(
            spark,
            schema,
            [np.array(self.folds, dtype=int)[fold_idx], *values, self.scores.ravel()],
        )


_Fitter = Callable[[SufficientStats, np.ndarray], np.ndarray]


def _grid_search(
    by_fold: Sequence[SufficientStats],
    candidates: np.ndarray,
    fitter: _Fitter,
    scorer: _Fitter,
    select_best: Callable,
) -> Search:
    total_stats = merge_stats(by_fold)
    folds = [
        fold
        for fold, stats in enumerate(by_fold)
        if 0 < stats.n_rows < total_stats.n_rows
    ]
    scores = np.zeros((len(folds), len(candidates)))
    for i, fold in enumerate(folds):
        scores[i] = scorer(
            by_fold[fold],
            fitter(merge_stats([*by_fold[:fold], *by_fold[fold + 1 :]]), candidates),
        )
    best_idx = int(select_best(scores.sum(axis=0)))
    return Search(
        candidates,
        folds,
        scores,
        best_idx,
        fitter(total_stats, candidates[[best_idx]])[0],
    )


def tune_ridge(
    by_fold: Sequence[SufficientStats], alphas: np.ndarray = RIDGE_ALPHAS
) -> Search:
    """Select the alpha with the highest mean out-of-fold R-squared (the first on ties) and refit."""
    return _grid_search(
        by_fold, alphas, SufficientStats.ridge, SufficientStats.r_squared, np.argmax
    )


def tune_elastic_net(
    by_fold: Sequence[SufficientStats],
    ratios: np.ndarray = ELASTIC_NET_RATIOS,
    path_length: int = ELASTIC_NET_PATH_LENGTH,
) -> Search:
    """Select the ``(alpha, l1_ratio)`` with the lowest mean out-of-fold squared error and refit.

    Each ratio's regularization path starts at the alpha that zeroes every coefficient and
    decreases by ``PATH_DECADES`` orders of magnitude.
    """
    l1_path = merge_stats(by_fold).alpha_max() * np.logspace(
        0, -PATH_DECADES, path_length
    )
    penalties = np.array([(l1 / ratio, ratio) for ratio in ratios for l1 in l1_path])
    return _grid_search(
        by_fold,
        penalties,
        SufficientStats.elastic_net,
        SufficientStats.mean_squared_error,
        np.argmin,
    )


def tune_lasso(
    by_fold: Sequence[SufficientStats], path_length: int = LASSO_PATH_LENGTH
) -> Search:
    """Run :func:`tune_elastic_net` with a pure L1 penalty."""
    return tune_elastic_net(by_fold, np.ones(1), path_length)


def with_linear_prediction(
    df: DataFrame,
    layout: FeatureLayout,
    weights: np.ndarray,
    output_col: str = "predicted",
) -> DataFrame:
    """Add a linear model's prediction. Categorical coefficients are joined from one lookup table per feature."""
    coefs = dict(zip(layout.names, weights.tolist()))
    terms = [
        f"{float(weights[-1])!r}D",
        *(f"{coefs[column]!r}D * {column}" for column in layout.numerics),
    ]
    joined_df = df
    for vocabulary in layout.vocabularies:
        effects_df = local_lookup(
            df.sparkSession,
            f"{vocabulary.column} string, _{vocabulary.column}_effect double",
            [vocabulary.levels, [coefs[indicator] for indicator in vocabulary.names]],
        )
        joined_df = joined_df.join(effects_df, vocabulary.column, "left")
        terms.append(f"coalesce(_{vocabulary.column}_effect, 0)")
    return joined_df.select(*df.columns, F.expr(" + ".join(terms)).alias(output_col))
