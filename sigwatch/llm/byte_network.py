"""A small convolutional network over bytes: embeddings, filters of several widths, max pooling and a softmax."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

WINDOW = 64
WIDTHS = (1, 2, 3, 5)
FILTERS_PER_WIDTH = 16
EMBEDDING = 8
WINDOWS_PER_STEP = 64

_PAD_ID = 256
_MAX_FILTER_WIDTH = max(WIDTHS)
_CASE_FOLD = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.intp)
# All filters share one weight matrix; the mask keeps weights beyond each filter's width at zero.
_FILTER_MASK = np.arange(_MAX_FILTER_WIDTH * EMBEDDING)[
    :, None
] < EMBEDDING * np.repeat(WIDTHS, FILTERS_PER_WIDTH)


def extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the lowercased bytes in the receptive field at each position of each window, padded past its end."""
    positions = starts + np.arange(WINDOW + _MAX_FILTER_WIDTH - 1)[:, None]
    return sliding_window_view(
        np.where(
            positions < ends, _CASE_FOLD[data.take(positions, mode="clip")], _PAD_ID
        ),
        _MAX_FILTER_WIDTH,
        axis=0,
    )


class ByteCNN(NamedTuple):
    """The network weights. Also used for arrays of the same shapes, such as gradients."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def initial(cls, num_classes: int, rng: np.random.Generator) -> ByteCNN:
        """Create a network with randomly initialized weights."""
        num_filters = _FILTER_MASK.shape[1]
        weights = (
            rng.normal(size=(_PAD_ID + 1, EMBEDDING)),
            rng.normal(size=_FILTER_MASK.shape)
            * _FILTER_MASK
            / np.sqrt(_FILTER_MASK.sum(axis=0)),
            np.zeros(num_filters),
            rng.normal(size=(num_filters, num_classes)) / num_filters,
            np.zeros(num_classes),
        )
        return cls(*(weight.astype(np.float32) for weight in weights))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window."""
        return self._forward(windows)[-1]

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> ByteCNN:
        """Compute the gradient of the mean cross-entropy loss over the windows."""
        inputs, conv_out, pooled, grad_logits = self._forward(windows)
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)
        grad_pooled = (grad_logits @ self.output.T) * (pooled > 0)
        grad_conv = np.zeros_like(conv_out)
        np.put_along_axis(
            grad_conv, conv_out.argmax(axis=0)[None], grad_pooled[None], axis=0
        )
        grad_inputs = (grad_conv @ self.filters.T).reshape(-1, EMBEDDING)
        byte_ids = windows.ravel()
        return ByteCNN(
            np.column_stack(
                [np.bincount(byte_ids, column, _PAD_ID + 1) for column in grad_inputs.T]
            ),
            (inputs.transpose(0, 2, 1) @ grad_conv).sum(axis=0) * _FILTER_MASK,
            grad_pooled.sum(axis=0),
            pooled.T @ grad_logits,
            grad_logits.sum(axis=0),
        )

    def _forward(self, windows: np.ndarray) -> tuple[np.ndarray, ...]:
        inputs = self.embeddings.take(windows, axis=0).reshape(
            WINDOW, -1, _MAX_FILTER_WIDTH * EMBEDDING
        )
        # One small matrix multiplication per position fits in cache and runs single-threaded.
        conv_out = inputs @ self.filters
        pooled = np.maximum(conv_out.max(axis=0) + self.filter_bias, 0)
        logits = pooled @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return (
            inputs,
            conv_out,
            pooled,
            exp_logits / exp_logits.sum(axis=1, keepdims=True),
        )


def fit(
    data: np.ndarray, offsets: np.ndarray, labels: np.ndarray, num_steps: int, seed: int
) -> ByteCNN:
    """Train with Adam on random windows of labelled, non-empty texts. Many are truncated to mimic short texts."""
    rng = np.random.default_rng(seed)
    network = ByteCNN.initial(labels.max() + 1, rng)
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in network] for _ in range(2)
    )
    for step in range(1, num_steps + 1):
        batch_idx = rng.integers(len(labels), size=WINDOWS_PER_STEP)
        lengths = np.minimum(
            WINDOW + _MAX_FILTER_WIDTH,
            WINDOW * 2 ** rng.uniform(-3, 1.5, len(batch_idx)),
        ).astype(int)
        text_starts = offsets[batch_idx]
        text_ends = offsets[batch_idx + 1]
        starts = rng.integers(
            text_starts, np.maximum(text_starts, text_ends - lengths), endpoint=True
        )
        gradients = network.gradient(
            extract_windows(data, starts, np.minimum(text_ends, starts + lengths)),
            labels[batch_idx],
        )
        learning_rate = (
            0.02
            * (1 - (step - 1) / num_steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for weight, grad, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad * grad - second_moment)
            weight -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network
