"""A small byte-level convolutional network implemented in numpy.

Each text is split into overlapping chunks, which pass through a byte embedding, a convolution, max pooling and a
hidden layer. The mean over all chunks feeds a single logistic unit, so each part of a text is weighted by its
length and one outlier line cannot dominate the score of a long document.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from chartveil.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from chartveil.llm.texts import TextBatch

CHUNK_BYTES, OVERLAP_BYTES = 128, 8
FILTER_BYTES = 6
FILTERS = 32
EMBEDDING = 8
HIDDEN = 24
# Padding symbol for texts shorter than one chunk.
PADDING = 256

BATCH_TEXTS, BATCH_CHUNKS_PER_TEXT = 48, 4
LEARNING_RATE, WEIGHT_DECAY = 0.01, 0.1
# Number of chunks scored per batch, kept small to fit in the CPU cache.
_CHUNK_BATCH_SIZE = 32


class ByteConvNet(NamedTuple):
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> ByteConvNet:
        """Initialize random feature weights and a zero output layer, so every text has probability 0.5."""
        fan_in = FILTER_BYTES * EMBEDDING
        weights = (
            rng.normal(0, 0.5, (PADDING + 1, EMBEDDING)),
            rng.normal(0, fan_in**-0.5, (fan_in, FILTERS)),
            np.full(FILTERS, -0.5),
            rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN)),
            np.zeros(HIDDEN),
            np.zeros(HIDDEN),
            np.zeros(1),
        )
        return cls(*(weight.astype(np.float32) for weight in weights))

    def probabilities(self, texts: TextBatch) -> np.ndarray:
        """Return the probability of label 1 for each text, using all of its chunks."""
        chunks, counts = chunk_texts(texts)
        max_activations = np.empty((len(chunks), FILTERS))
        for start in range(0, len(chunks), _CHUNK_BATCH_SIZE):
            batch = slice(start, start + _CHUNK_BATCH_SIZE)
            max_activations[batch] = self._convolve(chunks[batch])[1].max(axis=1)
        logit_sums = np.bincount(
            lengths_to_segment_ids(counts),
            self._layers(max_activations)[1] @ self.output,
            len(counts),
        )
        return _sigmoid(logit_sums / counts + self.output_bias)

    def gradient(self, chunks: np.ndarray, labels: np.ndarray) -> ByteConvNet:
        """Compute the gradient of the mean log loss. Every labelled text must have the same number of ``chunks``."""
        chunks_per_text = len(chunks) // len(labels)
        windows, activations = self._convolve(chunks)
        chunk_idx = np.arange(len(chunks))[:, None]
        max_idx = activations.argmax(axis=1)
        pooled, hidden = self._layers(
            activations[chunk_idx, max_idx, np.arange(FILTERS)]
        )
        features = hidden.reshape(len(labels), chunks_per_text, HIDDEN).mean(axis=1)

        grad_output = (
            _sigmoid(features @ self.output + self.output_bias) - labels
        ) / len(labels)
        grad_hidden = (
            np.repeat(grad_output / chunks_per_text, chunks_per_text)[:, None]
            * self.output
            * (1 - hidden**2)
        )
        grad_pooled = grad_hidden @ self.hidden.T * (pooled > 0)
        # Max pooling propagates the gradient only to the window with each filter's highest activation.
        grad_embedded = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, EMBEDDING
        )
        symbols = (
            sliding_window_view(chunks, FILTER_BYTES, axis=1)[chunk_idx, max_idx]
            .ravel()
            .astype(np.int64)
        )
        return ByteConvNet(
            np.column_stack(
                [
                    np.bincount(symbols, column, PADDING + 1)
                    for column in grad_embedded.T
                ]
            ),
            np.einsum("cfi,cf->if", windows[chunk_idx, max_idx], grad_pooled),
            grad_pooled.sum(axis=0),
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            features.T @ grad_output,
            grad_output.sum(keepdims=True),
        )

    def _convolve(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded input windows and the filter activations, both indexed by chunk and position."""
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        windows = np.ascontiguousarray(
            sliding_window_view(embedded, len(self.filters), axis=1)[:, ::EMBEDDING]
        )
        return windows, (windows.reshape(-1, len(self.filters)) @ self.filters).reshape(
            len(chunks), -1, FILTERS
        )

    def _layers(self, max_activations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.maximum(max_activations + self.filter_bias, 0)
        return pooled, np.tanh(pooled @ self.hidden + self.hidden_bias)


def chunk_texts(
    texts: TextBatch, max_chunks: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into evenly spaced chunks of symbols, and return the chunks and the chunk count per text.

    Chunks overlap and cover the whole text, unless that needs more than ``max_chunks``. An empty text has one chunk.
    """
    max_starts = np.maximum(texts.lengths - CHUNK_BYTES, 0)
    counts = np.clip(-(-max_starts // (CHUNK_BYTES - OVERLAP_BYTES)) + 1, 1, max_chunks)
    rows = lengths_to_segment_ids(counts)
    starts = (
        texts.offsets[rows]
        + concat_ranges(0, counts) * max_starts[rows] // np.maximum(counts - 1, 1)[rows]
    )
    chunks = sliding_window_view(np.pad(texts.data, (0, CHUNK_BYTES)), CHUNK_BYTES)[
        starts
    ].astype(np.uint16)
    lengths = texts.lengths[rows]
    short_idx = np.flatnonzero(lengths < CHUNK_BYTES)
    chunks[short_idx] = np.where(
        np.arange(CHUNK_BYTES) < lengths[short_idx, None], chunks[short_idx], PADDING
    )
    return chunks, counts


def fit(
    chunks: np.ndarray, counts: np.ndarray, labels: np.ndarray, steps: int, seed: int
) -> ByteConvNet:
    """Train with AdamW on random chunks of randomly sampled texts. Text i has ``counts[i]`` chunks."""
    rng = np.random.default_rng(seed)
    network = ByteConvNet.untrained(rng)
    chunk_offsets = lengths_to_offsets(counts)
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in network] for _ in range(2)
    )
    for step in range(1, steps + 1 if len(labels) else 0):
        text_idx = rng.integers(len(labels), size=BATCH_TEXTS)
        rows = np.repeat(text_idx, BATCH_CHUNKS_PER_TEXT)
        grads = network.gradient(
            chunks[chunk_offsets[rows] + rng.integers(counts[rows])], labels[text_idx]
        )
        learning_rate = LEARNING_RATE * min(1, 2 * (1 - step / (steps + 1)))
        for weight, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
            weight -= learning_rate * (update + WEIGHT_DECAY * weight)
    return network


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
