"""A small convolutional network over bytes: embedding, filters of several widths, max pooling and a softmax."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from sundown.llm.fitting import descend, softmax

CHANNELS = 8
KERNEL_WIDTHS = (2, 3, 4)
FILTERS_PER_WIDTH = 16
SPACE_BYTE = ord(" ")
WINDOW_BATCH_SIZE = 64
STEPS_PER_CLASS = 125
LEARNING_RATE = 0.02


@dataclass(frozen=True)
class ByteNetwork:
    """Byte-level CNN classifier. Filters are the columns of one matrix, with narrower ones zero-padded at the end."""

    embedding: np.ndarray
    filters: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def train(
        cls,
        windows: np.ndarray,
        labels: np.ndarray,
        filters_per_width: int = FILTERS_PER_WIDTH,
        seed: int = 0,
    ) -> Self:
        """Train on byte windows with zero-based ``labels``. About half of each batch is truncated to mimic text endings."""
        rng = np.random.default_rng(seed)
        num_classes = labels.max() + 1
        filter_mask = (
            np.arange(max(KERNEL_WIDTHS) * CHANNELS)[:, None]
            < np.repeat(KERNEL_WIDTHS, filters_per_width) * CHANNELS
        )
        parameters = [
            rng.normal(0, 0.5, (256, CHANNELS)),
            rng.normal(0, 1, filter_mask.shape)
            * filter_mask
            / np.sqrt(filter_mask.sum(axis=0)),
            np.zeros(filter_mask.shape[1]),
            rng.normal(0, 0.05, (filter_mask.shape[1], num_classes)),
            np.zeros(num_classes),
        ]
        parameters = [values.astype(np.float32) for values in parameters]
        network = cls(*parameters)

        def compute_gradients() -> list[np.ndarray]:
            batch_indices = rng.integers(len(windows), size=WINDOW_BATCH_SIZE)
            lengths = rng.integers(
                2 * max(KERNEL_WIDTHS),
                2 * windows.shape[1],
                size=(WINDOW_BATCH_SIZE, 1),
            )
            batch = np.where(
                np.arange(windows.shape[1]) < lengths,
                windows[batch_indices],
                SPACE_BYTE,
            )
            embedding_grad, filter_grad, *other_grads = network.gradients(
                batch, labels[batch_indices]
            )
            return [embedding_grad, filter_grad * filter_mask, *other_grads]

        descend(
            parameters, compute_gradients, STEPS_PER_CLASS * num_classes, LEARNING_RATE
        )
        return network

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict class probabilities per window, in batches small enough for their activations to fit in CPU cache."""
        batches = (
            windows[start : start + WINDOW_BATCH_SIZE]
            for start in range(0, len(windows), WINDOW_BATCH_SIZE)
        )
        pooled = np.concatenate(
            [self._responses(self._patches(batch)).max(axis=2).T for batch in batches]
        )
        return softmax(
            np.maximum(pooled - self.thresholds, 0).astype(np.float64) @ self.weights
            + self.biases
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return mean cross-entropy gradients in field order. Max pooling backpropagates only through the argmax."""
        patches = self._patches(windows)
        row_indices = np.arange(len(windows))[:, None]
        feature_maps = self._responses(patches)
        max_positions = feature_maps.argmax(axis=2).T
        features = np.maximum(feature_maps.max(axis=2).T - self.thresholds, 0)
        logit_grad = (
            softmax(features @ self.weights + self.biases)
            - np.eye(len(self.biases))[labels]
        ) / len(windows)
        pooled_grad = logit_grad @ self.weights.T * (features > 0)
        argmax_bytes = sliding_window_view(windows, max(KERNEL_WIDTHS), axis=1)[
            row_indices, max_positions
        ].astype(np.intp)
        flat_indices = argmax_bytes[..., None] * CHANNELS + np.arange(CHANNELS)
        embedding_grad = np.bincount(
            flat_indices.ravel(),
            (pooled_grad[..., None] * self.filters.T).ravel(),
            self.embedding.size,
        )
        filter_grad = np.einsum(
            "wf,wft->tf", pooled_grad, patches[row_indices, max_positions]
        )
        return [
            embedding_grad.reshape(-1, CHANNELS),
            filter_grad,
            -pooled_grad.sum(axis=0),
            features.T @ logit_grad,
            logit_grad.sum(axis=0),
        ]

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Extract embedded byte patches with shape (windows, positions, max kernel width * channels)."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        return np.ascontiguousarray(
            sliding_window_view(embedded, len(self.filters), axis=1)[:, ::CHANNELS]
        )

    def _responses(self, patches: np.ndarray) -> np.ndarray:
        """Return the convolution outputs with shape (filters, windows, positions)."""
        return (self.filters.T @ patches.reshape(-1, len(self.filters)).T).reshape(
            -1, *patches.shape[:2]
        )
