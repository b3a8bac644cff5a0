"""A small convolutional network that classifies whole documents from their UTF-8 bytes.

1. Filters run over one-hot encoded bytes, so a convolution is a sum of lookup table rows. An extra
   input channel flags repeats of recent bytes, which the narrow filters could not detect.
2. Each filter is max-pooled over chunks, which overlap by half and cover the whole text.
3. A leaky ReLU layer maps each chunk's pooled activations to features.
4. The features' means and maxima across chunks, plus the text length, produce one probability.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from starmart.llm.tasks import sizes_to_offsets

FILTERS, FILTER_WIDTH, FEATURES = 32, 4, 16
# A chunk is two consecutive strides, so overlapping chunks can reuse convolution results.
STRIDE = 64
# A byte is a repeat if the 8-byte sequence it starts also starts at most this many bytes earlier.
REPEAT_WINDOW = 24

# Pad the end of each text with a byte that never occurs in valid UTF-8.
_PADDING = b"\xff"
_STRIDE_BATCH_SIZE = 1024
# Avoids dying ReLUs, where a few early steps can permanently deactivate a feature.
_LEAKY_RELU_SLOPE = 0.1
_WARM_UP_STEPS = 20
_TYPICAL_LOG_LENGTH = 7.0
_LONG_TEXT_BYTES = 64 << 10


class Network(NamedTuple):
    """The weights of the network, or the gradients of a loss with respect to them."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Predict the probability of label 1 for each text."""
        chunks = _Chunks(texts)
        stride_maxima = _max_pool(_build_symbol_tables(self.filters), chunks.strides)
        return self._combine(chunks, stride_maxima)[-1]

    def gradients(
        self, texts: Sequence[bytes], labels: np.ndarray, weights: np.ndarray
    ) -> Network:
        """Compute the gradients of the weighted cross-entropy loss, summed over the texts."""
        chunks = _Chunks(texts)
        positions, stride_maxima = _max_pool_with_indices(
            _build_symbol_tables(self.filters), chunks.strides
        )
        pooled, features, doc_features, probs = self._combine(chunks, stride_maxima)

        d_logits = (probs - labels) * weights
        d_doc_features = np.repeat(
            np.outer(d_logits, self.output), chunks.counts, axis=0
        )
        is_max = features == np.repeat(
            doc_features[:, FEATURES:-1], chunks.counts, axis=0
        )
        tie_counts = np.repeat(
            np.add.reduceat(is_max, chunks.starts), chunks.counts, axis=0
        )
        d_features = (
            d_doc_features[:, :FEATURES]
            / np.repeat(chunks.counts, chunks.counts)[:, None]
        )
        d_features += d_doc_features[:, FEATURES:-1] * is_max / tie_counts
        d_features *= np.where(features > 0, 1, _LEAKY_RELU_SLOPE)
        d_pooled = d_features @ self.hidden.T

        # Gradients flow only to the bytes at each filter's maximum activation in a chunk.
        first_is_max = stride_maxima[chunks.first] >= stride_maxima[chunks.second]
        stride_idx = np.where(
            first_is_max, chunks.first[:, None], chunks.second[:, None]
        )
        filter_idx = np.arange(FILTERS)
        d_filters = np.zeros(self.filters.shape)
        for tap in range(FILTER_WIDTH):
            symbols = chunks.strides[
                stride_idx, positions[stride_idx, filter_idx] + tap
            ]
            np.add.at(d_filters[tap], (symbols % 256, filter_idx), d_pooled)
            d_filters[tap, 256] = (d_pooled * (symbols >= 256)).sum(axis=0)
        return Network(
            d_filters,
            pooled.T @ d_features,
            d_features.sum(axis=0),
            doc_features.T @ d_logits,
            d_logits.sum(keepdims=True),
        )

    def _combine(
        self, chunks: _Chunks, stride_maxima: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        pooled = np.maximum(stride_maxima[chunks.first], stride_maxima[chunks.second])
        features = pooled @ self.hidden + self.hidden_bias
        np.maximum(features, _LEAKY_RELU_SLOPE * features, out=features)
        means = np.add.reduceat(features, chunks.starts) / chunks.counts[:, None]
        maxima = np.maximum.reduceat(features, chunks.starts)
        doc_features = np.column_stack([means, maxima, chunks.shortness])
        logits = doc_features @ self.output + self.output_bias
        return pooled, features, doc_features, (1 + np.tanh(logits / 2)) / 2


def train(
    texts: Sequence[bytes],
    labels: np.ndarray,
    steps: int = 400,
    batch_size: int = 16,
    learning_rate: float = 0.01,
    seed: int = 0,
    max_bytes_read: int | None = None,
) -> Network:
    """Fit a network to labels in [0, 1] using Adam with learning rate warm-up and decay.

    Both classes are sampled equally often and reweighted to their true proportions, so a rare
    class is learned and the output is still a probability. With no examples, the network predicts
    0.5. Texts are never truncated, but very long ones are sampled less often. Training runs all
    `steps` regardless of text length, unless it is expected to exceed `max_bytes_read`. In that
    case it runs fewer steps and emits a warning.
    """
    rng = np.random.default_rng(seed)
    network = Network(
        rng.normal(0, 0.1, (FILTER_WIDTH, 257, FILTERS)).astype(np.float32),
        rng.normal(0, FILTERS**-0.5, (FILTERS, FEATURES)),
        np.full(FEATURES, 0.5),
        np.zeros(2 * FEATURES + 1),
        np.log([(labels.sum() + 1) / ((1 - labels).sum() + 1)]),
    )
    if not len(texts):
        return network
    classes = (labels >= 0.5).astype(int)
    class_weights = np.bincount(classes)[classes] * len(set(classes)) / len(texts)
    lengths = np.array([len(text) + 1 for text in texts])
    sample_probs = np.minimum(_LONG_TEXT_BYTES / lengths, 1) / class_weights
    sample_probs /= sample_probs.sum()
    bytes_per_step = np.minimum(batch_size * sample_probs, 1) @ lengths
    max_steps = (
        steps if max_bytes_read is None else int(max_bytes_read / bytes_per_step) + 1
    )
    if max_steps < steps:
        warnings.warn(
            f"max_bytes_read allows only {max_steps} of {steps} steps", stacklevel=2
        )
        steps = max_steps
    exp_avgs, exp_avg_sqs = (
        [np.zeros(param.shape) for param in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        sample_idx = rng.choice(len(texts), batch_size, p=sample_probs)
        batch, sample_counts = np.unique(sample_idx, return_counts=True)
        weights = class_weights[batch] * sample_counts / batch_size
        gradients = network.gradients(
            [texts[row] for row in batch], labels[batch], weights
        )
        lr = (
            learning_rate
            * (1 - step / (steps + 1))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        lr *= min(step / _WARM_UP_STEPS, 1)
        for param, gradient, exp_avg, exp_avg_sq in zip(
            network, gradients, exp_avgs, exp_avg_sqs
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
            param -= lr * exp_avg / (np.sqrt(exp_avg_sq) + 1e-6)
    return network


class _Chunks:
    """Texts split into strides, with the `first` and `second` stride index of each chunk."""

    def __init__(self, texts: Sequence[bytes]):
        lengths = np.array([len(text) for text in texts])
        stride_counts = np.maximum(-(-lengths // STRIDE), 1)
        padding = _PADDING * (STRIDE + FILTER_WIDTH + 8)
        symbols = _encode_symbols(padding.join([*texts, b""]))
        first_strides = sizes_to_offsets(stride_counts)[:-1]
        shifts = sizes_to_offsets(lengths + len(padding))[:-1] - STRIDE * first_strides
        positions = STRIDE * np.arange(stride_counts.sum()) + np.repeat(
            shifts, stride_counts
        )
        self.strides = sliding_window_view(symbols, STRIDE + FILTER_WIDTH - 1)[
            positions
        ]

        self.counts = np.maximum(stride_counts - 1, 1)
        self.starts = sizes_to_offsets(self.counts)[:-1]
        stride_offsets = first_strides - self.starts
        self.first = np.arange(self.counts.sum()) + np.repeat(
            stride_offsets, self.counts
        )
        self.second = self.first + np.repeat(stride_counts > 1, self.counts)
        self.shortness = np.maximum(_TYPICAL_LOG_LENGTH - np.log1p(lengths), 0)


def _encode_symbols(content: bytes) -> np.ndarray:
    """Encode all but the last seven bytes as symbols, adding 256 to those flagged as repeats."""
    windows = np.ndarray(len(content) - 7, "<u8", content, strides=(1,))
    hashes = (windows % 65_521).astype(np.uint16)
    is_repeat = np.zeros(len(hashes), bool)
    for lag in range(1, REPEAT_WINDOW + 1):
        is_repeat[lag:] |= hashes[lag:] == hashes[:-lag]
    raw_bytes = np.frombuffer(content, np.uint8, len(hashes))
    return raw_bytes + np.uint16(256) * (is_repeat & (raw_bytes != _PADDING[0]))


def _build_symbol_tables(filters: np.ndarray) -> np.ndarray:
    """Build a symbol-to-weights lookup table per filter tap. Channel 256 is the repeat flag."""
    return np.hstack([filters[:, :256], filters[:, :256] + filters[:, 256:]])


def _convolve(tables: np.ndarray, columns: np.ndarray, positions: slice) -> np.ndarray:
    """Convolve strides (one per column) at `positions`, giving shape (position, stride, filter)."""
    total = tables[0].take(columns[positions], axis=0)
    for tap in range(1, FILTER_WIDTH):
        total += tables[tap].take(columns[tap:][positions], axis=0)
    return total


def _max_pool_with_indices(
    tables: np.ndarray, strides: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and value of each filter's maximum activation in each stride."""
    positions, maxima = [], []
    for start in range(0, len(strides), _STRIDE_BATCH_SIZE):
        activations = _convolve(
            tables, strides[start : start + _STRIDE_BATCH_SIZE].T, slice(STRIDE)
        )
        positions.append(activations.argmax(axis=0))
        maxima.append(activations.max(axis=0))
    return np.concatenate(positions), np.concatenate(maxima)


def _max_pool(tables: np.ndarray, strides: np.ndarray) -> np.ndarray:
    """Max-pool each stride without tracking positions, so batches can fit in the CPU cache."""
    maxima = np.full((len(strides), FILTERS), -np.inf, tables.dtype)
    for start in range(0, len(strides), _STRIDE_BATCH_SIZE):
        batch = slice(start, start + _STRIDE_BATCH_SIZE)
        columns = np.ascontiguousarray(strides[batch].T)
        for position in range(STRIDE):
            activations = _convolve(tables, columns, slice(position, position + 1))[0]
            np.maximum(maxima[batch], activations, out=maxima[batch])
    return maxima
