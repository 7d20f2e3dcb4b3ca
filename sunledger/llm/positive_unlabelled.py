"""Fitting a linear classifier to positive and unlabelled examples, within one task.

The share of positives among the unlabelled is found by best-bin estimation (Garg et al., "Mixture Proportion
Estimation and PU Learning", 2021). The fit minimises the non-negative risk estimate (Kiryo et al.,
"Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017). Feature 0 must be the constant 1.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

_NUM_STEPS = 300
_LEARNING_RATE = 0.05
_WEIGHT_DECAY = 3e-3
# Keeps a feature that hardly varies from being scaled up into noise.
_MIN_SCALE = 0.05
_CONFIDENCE = 0.9


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_classifier(
    positive: np.ndarray, unlabelled: np.ndarray
) -> tuple[np.ndarray, float]:
    """The weights, and the estimated class prior. Both inputs need two rows at least, in no meaningful order."""
    centre = positive.mean(axis=0)
    scale = unlabelled.std(axis=0) + _MIN_SCALE
    centre[0], scale[0] = 0, 1
    positive, unlabelled = (positive - centre) / scale, (unlabelled - centre) / scale

    ranking = _fit_logistic_regression(positive[::2], unlabelled[::2])
    prior = estimate_prior(positive[1::2] @ ranking, unlabelled[1::2] @ ranking)
    weights = (
        _minimize_with_adam(
            lambda weights: _risk_gradient(weights, positive, unlabelled, prior),
            ranking,
        )
        / scale
    )
    weights[0] -= weights @ centre
    return weights, prior


def estimate_prior(positive_scores: np.ndarray, unlabelled_scores: np.ndarray) -> float:
    """Above a score that only positives reach, the two samples' shares are in the ratio of the prior.

    The score is chosen for the lowest upper confidence bound on that ratio.
    """
    cuts = np.sort(positive_scores)
    positive_share = 1 - np.searchsorted(cuts, cuts) / len(cuts)
    unlabelled_share = 1 - np.searchsorted(np.sort(unlabelled_scores), cuts) / len(
        unlabelled_scores
    )
    slack = sum(
        np.sqrt(np.log(4 / (1 - _CONFIDENCE)) / (2 * len(sample)))
        for sample in (cuts, unlabelled_scores)
    )
    best = np.argmin((unlabelled_share + slack) / positive_share)
    return float(min(1.0, unlabelled_share[best] / positive_share[best]))


def _fit_logistic_regression(
    positive: np.ndarray, unlabelled: np.ndarray
) -> np.ndarray:
    """Logistic regression of one sample against the other, which ranks examples as the true classes would."""

    def gradient(weights: np.ndarray) -> np.ndarray:
        pull = sigmoid(-(positive @ weights)) @ positive / len(positive)
        return sigmoid(unlabelled @ weights) @ unlabelled / len(unlabelled) - pull

    return _minimize_with_adam(gradient, np.zeros(positive.shape[1], positive.dtype))


def _risk_gradient(
    weights: np.ndarray, positive: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """The gradient of ``prior * (1 - p) + max(0, u - prior * p)``, where p and u are the samples' mean scores.

    The second term is the unbiased estimate of the sigmoid loss on negatives. Below zero the model is memorising
    the positives, and the step goes back up that term instead.
    """
    (p, p_slope), (u, u_slope) = _mean_score_and_gradient(
        weights, positive
    ), _mean_score_and_gradient(weights, unlabelled)
    negative_slope = u_slope - prior * p_slope
    return negative_slope - prior * p_slope if u >= prior * p else -negative_slope


def _mean_score_and_gradient(
    weights: np.ndarray, examples: np.ndarray
) -> tuple[float, np.ndarray]:
    scores = sigmoid(examples @ weights)
    return scores.mean(), (scores * (1 - scores)) @ examples / len(examples)


def _minimize_with_adam(
    gradient: Callable[[np.ndarray], np.ndarray], start: np.ndarray
) -> np.ndarray:
    """Adam, with a step that shrinks to nothing and a penalty on all weights but the constant's."""
    weights = start.copy()
    mean = np.zeros_like(start)
    square = np.zeros_like(start)
    for step in range(1, _NUM_STEPS + 1):
        slope = gradient(weights)
        slope[1:] += _WEIGHT_DECAY * weights[1:]
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        direction = mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights -= _LEARNING_RATE * (1 - step / _NUM_STEPS) * direction
    return weights
