"""A small convolutional network that classifies fixed-length byte windows (based on Kim, 2014).

The architecture is a byte embedding, convolutions with several filter widths, global max pooling
and a softmax output layer.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

WINDOW = 128
# This byte never occurs in UTF-8, so it is safe for padding short windows.
PADDING = 0xFF
FILTER_WIDTHS = (2, 3, 5)
FILTERS_PER_WIDTH = 16
EMBEDDING_SIZE = 8
MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
WINDOWS_PER_BATCH = 32

# All filters share one weight matrix; this mask zeroes the weights beyond each filter's width.
_FILTER_MASK = np.arange(MAX_FILTER_WIDTH).repeat(EMBEDDING_SIZE)[:, None] < np.repeat(
    FILTER_WIDTHS, FILTERS_PER_WIDTH
)


class ByteNetwork(NamedTuple):
    """Network parameters, also used to hold their gradients."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    class_weights: np.ndarray
    class_biases: np.ndarray

    @classmethod
    def untrained(cls, n_classes: int, rng: np.random.Generator) -> ByteNetwork:
        n_filters = _FILTER_MASK.shape[1]
        params = (
            rng.normal(0, 0.5, (256, EMBEDDING_SIZE)),
            rng.normal(0, 0.2, _FILTER_MASK.shape) * _FILTER_MASK,
            np.zeros(n_filters),
            rng.normal(0, 0.1, (n_filters, n_classes)),
            np.zeros(n_classes),
        )
        return cls(*(param.astype(np.float32) for param in params))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities for each window, using small batches that fit in the CPU cache."""
        batches = np.split(
            windows, range(WINDOWS_PER_BATCH, len(windows), WINDOWS_PER_BATCH)
        )
        max_responses = np.concatenate(
            [self._responses(batch).max(axis=0) for batch in batches]
        )
        return self._classify(max_responses)[1]

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> ByteNetwork:
        """Return the mean cross-entropy gradient, backpropagating only through each filter's argmax."""
        responses = self._responses(windows)
        argmax_positions = responses.argmax(axis=0)
        pooled, grad_logits = self._classify(responses.max(axis=0))
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)
        grad_max = (grad_logits @ self.class_weights.T) * (pooled > 0)

        argmax_bytes = sliding_window_view(windows, MAX_FILTER_WIDTH, axis=1)[
            np.arange(len(windows))[:, None], argmax_positions
        ]
        patches = self.embeddings.take(argmax_bytes, axis=0).reshape(
            *grad_max.shape, -1
        )
        grad_patches = (grad_max[:, :, None] * self.filters.T).reshape(
            -1, EMBEDDING_SIZE
        )
        return ByteNetwork(
            np.column_stack(
                [
                    np.bincount(argmax_bytes.ravel(), column, 256)
                    for column in grad_patches.T
                ]
            ),
            np.einsum("wf,wfp->pf", grad_max, patches) * _FILTER_MASK,
            grad_max.sum(axis=0),
            pooled.T @ grad_logits,
            grad_logits.sum(axis=0),
        )

    def _responses(self, windows: np.ndarray) -> np.ndarray:
        """Return the convolution outputs with shape (positions, windows, filters)."""
        patches = self.embeddings.take(
            sliding_window_view(windows.T, MAX_FILTER_WIDTH, axis=0), axis=0
        )
        responses = patches.reshape(-1, len(self.filters)) @ self.filters
        return responses.reshape(*patches.shape[:2], self.filters.shape[1])

    def _classify(self, max_responses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.maximum(max_responses + self.filter_biases, 0)
        logits = pooled @ self.class_weights + self.class_biases
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return pooled, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train(
    windows: np.ndarray,
    labels: np.ndarray,
    n_steps: int,
    batch_size: int = 64,
    learning_rate: float = 0.02,
) -> ByteNetwork:
    """Train a network with Adam, using class-balanced sampling over labels 0, 1, ...

    Most steps truncate their windows to a prefix so the model also learns to classify short texts.
    """
    rng = np.random.default_rng(0)
    class_counts = np.bincount(labels)
    sorted_idx = labels.argsort(kind="stable")
    network = ByteNetwork.untrained(len(class_counts), rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(1, n_steps + 1):
        batch_labels = rng.integers(len(class_counts), size=batch_size)
        batch_idx = sorted_idx[
            (class_counts.cumsum() - class_counts)[batch_labels]
            + rng.integers(class_counts[batch_labels])
        ]
        batch = np.pad(
            windows[batch_idx, : WINDOW >> step % 4],
            ((0, 0), (0, MAX_FILTER_WIDTH)),
            constant_values=PADDING,
        )
        grads = network.gradient(batch[:, :WINDOW], batch_labels)
        step_size = (
            learning_rate
            * (1 - (step - 1) / n_steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
    return network
