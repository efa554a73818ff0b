"""Cumulative-link ordinal regression on sparse binary features.

All grades share one weight per feature and are separated by ordered thresholds:
``P(grade > k) = sigmoid(score - threshold k)``.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crosstally.llm import arrays

STEPS, STEP_SIZE, MOMENTUM = 150, 0.5, 0.9
_MIN_THRESHOLD_GAP = 0.01


@dataclass(frozen=True)
class OrdinalModel:
    """Ordinal model with one weight per feature and a threshold between adjacent ``grades`` (sorted ascending)."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def probabilities(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the probability of each grade, with one row per text."""
        columns, bounds = lookup_features(self.features, features, bounds)
        exceedance_probs = _sigmoid(
            _row_sums(self.weights[columns], bounds)[:, None] - self.thresholds
        )
        return -np.diff(exceedance_probs, prepend=1, append=0)


def fit_ordinal(
    features: np.ndarray, bounds: np.ndarray, ratings: np.ndarray, penalty: float
) -> OrdinalModel:
    """Fit by maximum likelihood with an L1 ``penalty`` on the weights, using adaptive proximal gradient descent."""
    grades, levels = np.unique(ratings, return_inverse=True)
    vocabulary = arrays.sorted_distinct(features)
    columns, bounds = lookup_features(vocabulary, features, bounds)
    row_sizes = np.diff(bounds)

    cumulative_probs = np.cumsum(np.bincount(levels))[:-1] / len(levels)
    parameters = np.concatenate(
        [np.zeros(len(vocabulary)), np.log(cumulative_probs / (1 - cumulative_probs))]
    )
    weights = parameters[: len(vocabulary)]
    thresholds = parameters[len(vocabulary) :]
    avg_grad, avg_sq_grad = np.zeros((2, len(parameters)))
    for step in range(1, STEPS + 1):
        lower, upper = _threshold_gradients(
            _row_sums(weights.take(columns), bounds), thresholds, levels
        )
        gradient = np.concatenate(
            [
                np.bincount(
                    columns, np.repeat(upper - lower, row_sizes), len(vocabulary)
                ),
                np.bincount(levels, lower)[1:] - np.bincount(levels, upper)[:-1],
            ]
        )
        avg_grad += (1 - MOMENTUM) * (gradient - avg_grad)
        avg_sq_grad += (1 - MOMENTUM) * (gradient**2 - avg_sq_grad)
        step_sizes = (
            STEP_SIZE * (1 - step / STEPS) / (np.sqrt(avg_sq_grad) + penalty + 1e-9)
        )
        parameters -= step_sizes * avg_grad
        weights -= np.clip(
            weights,
            -penalty * step_sizes[: len(vocabulary)],
            penalty * step_sizes[: len(vocabulary)],
        )
        gaps = _MIN_THRESHOLD_GAP * np.arange(len(thresholds))
        thresholds[:] = np.maximum.accumulate(thresholds - gaps) + gaps
    return OrdinalModel(
        vocabulary[weights != 0], weights[weights != 0], thresholds.copy(), grades
    )


def _threshold_gradients(
    scores: np.ndarray, thresholds: np.ndarray, levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's loss gradient for its grade's lower threshold and the negated gradient for the upper one."""
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    gap_term = (1 / np.expm1(np.minimum(np.diff(edges), 700)))[levels]
    return (
        _sigmoid(edges[levels] - scores) + gap_term,
        _sigmoid(scores - edges[levels + 1]) + gap_term,
    )


def lookup_features(
    vocabulary: np.ndarray, features: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features' ``vocabulary`` indices and updated row bounds, dropping out-of-vocabulary features."""
    vocab_indices = (
        pc.index_in(pa.array(features), pa.array(vocabulary)).fill_null(-1).to_numpy()
    )
    matched_positions = np.flatnonzero(vocab_indices >= 0)
    return vocab_indices[matched_positions].astype(np.intp), np.searchsorted(
        matched_positions, bounds
    )


def _row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(bounds) - 1)
    is_nonempty = arrays.is_run_start(bounds)[1:]
    sums[is_nonempty] = np.add.reduceat(values, bounds[:-1][is_nonempty])
    return sums


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
