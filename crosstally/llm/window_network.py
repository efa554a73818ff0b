"""A small neural network that predicts a token from its left and right context.

The context embeddings feed a single hidden layer. A two-level hierarchical softmax predicts the token's group and then
its index within the group, which gives exact probabilities over 4,096 tokens from 128 outputs.
"""

import math
from itertools import pairwise

import numpy as np

from crosstally.llm import arrays

GROUPS = GROUP_SIZE = 64
VOCABULARY_SIZE = GROUPS * GROUP_SIZE
# Fills context positions beyond either end of a text.
PADDING_TOKEN = VOCABULARY_SIZE
RADIUS, EMBEDDING, HIDDEN = 2, 16, 32

_CONTEXT_OFFSETS = np.array([*range(-RADIUS, 0), *range(1, RADIUS + 1)])
_PARAMETER_SHAPES = {
    "embeddings": (VOCABULARY_SIZE + 1, EMBEDDING),
    "hidden": (HIDDEN, 2 * RADIUS * EMBEDDING),
    # The last column of each output layer is the bias.
    "groups": (GROUPS, HIDDEN + 1),
    "places": (GROUPS, GROUP_SIZE, HIDDEN + 1),
}
_PARAMETER_BOUNDS = arrays.counts_to_bounds(
    [math.prod(shape) for shape in _PARAMETER_SHAPES.values()]
)


def init_parameters(token_counts: np.ndarray, seed: int) -> np.ndarray:
    """Return a flat parameter vector initialized to predict the smoothed unigram distribution."""
    parameters = np.zeros(_PARAMETER_BOUNDS[-1], np.float32)
    layers = _layers(parameters)
    rng = np.random.default_rng(seed)
    layers["embeddings"][:] = rng.normal(0, 0.5, _PARAMETER_SHAPES["embeddings"])
    layers["hidden"][:] = rng.normal(
        0, _PARAMETER_SHAPES["hidden"][1] ** -0.5, _PARAMETER_SHAPES["hidden"]
    )
    smoothed_counts = token_counts.reshape(GROUPS, GROUP_SIZE) + 0.1
    layers["groups"][:, -1] = np.log(
        smoothed_counts.sum(axis=1) / smoothed_counts.sum()
    )
    layers["places"][:, :, -1] = np.log(
        smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
    )
    return parameters


def build_contexts(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return each token's context window, excluding the token itself. Windows never cross text boundaries."""
    positions = np.arange(len(tokens)) + RADIUS * (
        arrays.bounds_to_text_indices(bounds) + 1
    )
    padded = np.full(len(tokens) + RADIUS * len(bounds), PADDING_TOKEN, tokens.dtype)
    padded[positions] = tokens
    return np.column_stack(
        [padded.take(positions + offset) for offset in _CONTEXT_OFFSETS]
    )


class ForwardPass:
    """A forward pass over one batch. Activations are stored with one column per example, sorted by target group."""

    def __init__(
        self, parameters: np.ndarray, contexts: np.ndarray, targets: np.ndarray
    ):
        self._layers = layers = _layers(parameters)
        self._order = np.argsort(
            (targets // GROUP_SIZE).astype(np.uint8), kind="stable"
        )
        self._neighbours = contexts.take(self._order, axis=0)
        groups, indices_in_group = np.divmod(targets[self._order], GROUP_SIZE)
        self._of_group = [
            slice(*span)
            for span in pairwise(
                np.searchsorted(groups, np.arange(GROUPS + 1)).tolist()
            )
        ]
        self._true = (
            np.arange(2)[:, None],
            np.stack([groups, indices_in_group]),
            np.arange(len(targets)),
        )

        self._inputs = (
            layers["embeddings"]
            .take(self._neighbours, axis=0)
            .reshape(len(targets), -1)
        )
        self._hidden = hidden = np.ones((HIDDEN + 1, len(targets)), parameters.dtype)
        np.tanh(layers["hidden"] @ self._inputs.T, out=hidden[:-1])
        logits = np.empty((2, GROUPS, len(targets)), parameters.dtype)
        np.matmul(layers["groups"], hidden, out=logits[0])
        for weights, group_slice in zip(layers["places"], self._of_group):
            np.matmul(weights, hidden[:, group_slice], out=logits[1, :, group_slice])
        logits -= logits.max(axis=1, keepdims=True)
        self._true_logits = logits[self._true]
        self._odds = np.exp(logits, out=logits)
        self._totals = self._odds.sum(axis=1)

    def log_probabilities(self) -> np.ndarray:
        """Return the natural log-probability of each target given its context."""
        log_probs = np.empty(len(self._order))
        log_probs[self._order] = (self._true_logits - np.log(self._totals)).sum(axis=0)
        return log_probs

    def gradient(self) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood, in the same layout as the parameter vector."""
        layers, hidden = self._layers, self._hidden
        logit_grads = self._odds / self._totals[:, None]
        logit_grads[self._true] -= 1
        gradient = np.zeros(_PARAMETER_BOUNDS[-1], logit_grads.dtype)
        layer_grads = _layers(gradient)
        layer_grads["groups"][:] = logit_grads[0] @ hidden.T
        hidden_grads = layers["groups"].T @ logit_grads[0]
        for group, group_slice in enumerate(self._of_group):
            layer_grads["places"][group] = (
                logit_grads[1, :, group_slice] @ hidden[:, group_slice].T
            )
            hidden_grads[:, group_slice] += (
                layers["places"][group].T @ logit_grads[1, :, group_slice]
            )
        hidden_grads = hidden_grads[:-1] * (1 - hidden[:-1] ** 2)
        layer_grads["hidden"][:] = hidden_grads @ self._inputs
        flat_indices = self._neighbours.astype(np.intp)[
            :, :, None
        ] * EMBEDDING + np.arange(EMBEDDING)
        np.add.at(
            layer_grads["embeddings"].ravel(),
            flat_indices.ravel(),
            (hidden_grads.T @ layers["hidden"]).ravel(),
        )
        gradient /= len(self._order)
        return gradient


def _layers(parameters: np.ndarray) -> dict[str, np.ndarray]:
    spans = pairwise(_PARAMETER_BOUNDS)
    return {
        name: parameters[start:stop].reshape(shape)
        for (name, shape), (start, stop) in zip(_PARAMETER_SHAPES.items(), spans)
    }
