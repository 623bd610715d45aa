"""L2-regularized logistic regression with the regularization strength chosen by cross-validation."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from forecourt.models.datasets import Dataset
from forecourt.models.derivatives import Loss, plain_examples
from forecourt.models.linear import Search
from forecourt.models.newton import Problems
from forecourt.models.splits import FOLDS

STRENGTHS = np.logspace(-4, 4, 10)

_TOLERANCE = 1e-7


def tune_logistic(
    data: Dataset, c_values: np.ndarray = STRENGTHS, n_folds: int = FOLDS
) -> Search:
    """Select the ``C`` with the highest mean accuracy across the folds in ``fold`` and refit on all rows.

    ``C`` is the inverse regularization strength: each fit minimizes ``C`` times the summed log loss
    plus half the sum of squared coefficients, excluding the intercept.
    """
    # The extra fold ID matches no rows, so its classifiers are the refits on the full dataset.
    held_out_fold = np.repeat(np.arange(n_folds + 1), len(c_values))
    problems = Problems.over(
        data,
        F.col("fold"),
        plain_examples,
        np.tile(c_values, n_folds + 1),
        held_out_fold,
    )
    weights, sums = problems.minimize(Loss(), _TOLERANCE)

    n_correct, n_scored = (
        counts.reshape(n_folds + 1, -1)
        for counts in (sums.held_out_right, sums.held_out_rows)
    )
    nonempty_folds = np.flatnonzero(n_scored[:, 0]).tolist()
    accuracy = n_correct[nonempty_folds] / n_scored[nonempty_folds]
    best_idx = int(accuracy.sum(axis=0).argmax())
    refit = weights[n_folds * len(c_values) + best_idx]
    intercept_idx = problems.dense - 1
    return Search(
        c_values,
        nonempty_folds,
        accuracy,
        best_idx,
        np.append(np.delete(refit, intercept_idx), refit[intercept_idx]),
    )
