"""Weak supervision: learn from noisy, conflicting labelers without ground truth.

Both models are fitted on distinct patterns and their counts, so the input size depends on
the number of labelers and features rather than on the corpus size.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

PRIOR_ACCURACY = 0.85
PRIOR_SHARE = 0.3
PRIOR_WEIGHT = 50.0
RIDGE = 0.1
MAX_STEPS = 500


class LabelModel(NamedTuple):
    """Each labeler's accuracy when it does not abstain, and each group's positive rate."""

    accuracies: np.ndarray
    shares: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, groups: np.ndarray, counts: np.ndarray
    ) -> LabelModel:
        """Fit by expectation-maximisation (Dawid and Skene, 1979) on ``votes`` of 1, -1 or 0 and one-hot ``groups``.

        A prior with a pseudo-count of ``PRIOR_WEIGHT`` regularises labelers that rarely vote. Accuracies are
        clipped to at least 0.5, which rules out the label-flipped solution.
        """
        model = cls(
            np.full(votes.shape[1], PRIOR_ACCURACY),
            np.full(groups.shape[1], PRIOR_SHARE),
        )
        for _ in range(MAX_STEPS):
            probs = model.posterior(votes, groups)[:, None]
            p_correct = (votes > 0) * probs + (votes < 0) * (1 - probs)
            accuracies = (counts @ p_correct + PRIOR_WEIGHT * PRIOR_ACCURACY) / (
                counts @ np.abs(votes) + PRIOR_WEIGHT
            )
            shares = (counts @ (groups * probs) + PRIOR_WEIGHT * PRIOR_SHARE) / (
                counts @ groups + PRIOR_WEIGHT
            )
            prev_model = model
            model = cls(np.maximum(accuracies, 0.5), shares)
            if np.allclose(prev_model.log_odds(), model.log_odds(), rtol=0, atol=1e-7):
                break
        return model

    def log_odds(self) -> np.ndarray:
        """Return the log-odds weight of each labeler, followed by that of each group."""
        probs = np.concatenate(self)
        return np.log(probs / (1 - probs))

    def posterior(self, votes: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each example is positive."""
        return _sigmoid(np.hstack([votes, groups]) @ self.log_odds())


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray, prior_mean: np.ndarray
) -> np.ndarray:
    """Fit logistic regression weights to soft labels by damped Newton steps, L2-regularised towards ``prior_mean``."""
    weights = prior_mean
    for _ in range(MAX_STEPS):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - labels)) + RIDGE * (
            weights - prior_mean
        )
        hessian = (
            features.T * (counts * probs * (1 - probs))
        ) @ features + RIDGE * np.eye(len(prior_mean))
        step = np.linalg.solve(hessian, gradient)
        weights = weights - step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-8:
            break
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(log_odds / 2))
