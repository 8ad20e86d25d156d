"""Ordinal regression with a cumulative logit link, on sparse binary features.

All grades share one weight per feature. An example's score is the sum of its feature weights,
and P(grade >= k) = sigmoid(score - thresholds[k - 1]), where the thresholds increase with the grade.
"""

import numpy as np


def fit_cumulative_link(
    row_indices: np.ndarray,
    col_indices: np.ndarray,
    grades: np.ndarray,
    n_features: int,
    l1_penalty: float = 0.3,
    l2_penalty: float = 0.001,
    n_steps: int = 400,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and thresholds that maximize the penalized likelihood.

    Example `row_indices[i]` has feature `col_indices[i]` (COO format). `grades` start at 0, and every
    grade must occur. The penalties are relative to the log-likelihood summed over all examples. The L1
    penalty keeps the weights of irrelevant words at zero, so noise does not accumulate in long documents.

    Thresholds are parameterized as the first threshold plus positive gaps, which keeps them ordered. The
    optimizer is deterministic: full-batch gradient descent with momentum and per-parameter learning rates.
    """
    tail_fractions = 1 - np.cumsum(np.bincount(grades))[:-1] / len(grades)
    thresholds = np.log((1 - tail_fractions) / tail_fractions)
    parameters = np.concatenate(
        [np.zeros(n_features), thresholds[:1], np.log(np.diff(thresholds))]
    )
    weights = parameters[:n_features]
    spacing = parameters[n_features:]
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, n_steps + 1):
        scores = np.bincount(row_indices, weights[col_indices], len(grades))
        score_grad, threshold_grad = _loss_gradients(
            scores, _spacing_to_thresholds(spacing), grades
        )
        spacing_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
            1, np.exp(spacing[1:])
        )
        gradient = np.append(
            np.bincount(col_indices, score_grad[row_indices], n_features)
            + l2_penalty * weights,
            spacing_grad,
        )

        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        learning_rates = (
            0.5
            * (1 - step / (n_steps + 1))
            / (np.sqrt(second_moment / (1 - 0.95**step)) + l1_penalty + 1e-6)
        )
        parameters -= learning_rates * first_moment
        weights -= np.clip(
            weights,
            -l1_penalty * learning_rates[:n_features],
            l1_penalty * learning_rates[:n_features],
        )
    return weights, _spacing_to_thresholds(spacing)


def _spacing_to_thresholds(spacing: np.ndarray) -> np.ndarray:
    return np.cumsum(np.append(spacing[:1], np.exp(spacing[1:])))


def _loss_gradients(
    scores: np.ndarray, thresholds: np.ndarray, grades: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the negative log-likelihood with respect to the scores and thresholds."""
    bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
    prob_at_least, prob_above = (
        0.5 + 0.5 * np.tanh((scores - bounds[grades + offset]) / 2) for offset in (0, 1)
    )
    gaps = np.diff(bounds)
    gap_term = (np.exp(-gaps) / -np.expm1(-gaps))[grades]
    lower_grad = np.bincount(grades, 1 - prob_at_least + gap_term)[1:]
    upper_grad = np.bincount(grades, -prob_above - gap_term)[:-1]
    return prob_at_least + prob_above - 1, lower_grad + upper_grad
