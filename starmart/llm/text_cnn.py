"""Convolutional text classifier (Kim, 2014) with hashed word embeddings.

Each word vector is the sum of two embedding rows, indexed by the hashes of the word and its stem,
so no vocabulary is needed and the model generalises to unseen inflections. Filters of several
widths are convolved over the full text, max-pooled, and passed to a logistic output layer.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starmart.llm.learning import Adam, minibatches, init_weights, sigmoid
from starmart.llm.words import Ragged, concat_ranges, split_on_punctuation

STEM_BYTES = 4
# Embedding row 0 is always zero and is used as padding, so no filter window spans two texts.
PADDING = 0
POSITIONS_PER_BATCH = 1 << 13


@dataclass(frozen=True)
class CnnSettings:
    buckets: int = 1 << 19
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    steps: int = 600
    batch_size: int = 32
    learning_rate: float = 0.02
    embedding_rate: float = 0.5
    word_dropout: float = 0.05
    seed: int = 0

    def embedding_rows(self, texts: pa.Array) -> Ragged:
        """Return each word's two embedding indices, packed into one 64-bit value."""
        words = split_on_punctuation(texts)
        hashes = np.stack(
            [words.hashes().values, ~words.hashes(STEM_BYTES).values], axis=1
        )
        indices = (
            (hashes >> np.uint64(32)) * np.uint64(self.buckets - 1) >> np.uint64(32)
        ) + 1
        return Ragged(indices.astype(np.int32).view(np.int64).ravel(), words.offsets)


class TextCnn:
    """Binary CNN text classifier. Predicts probability 0 for every text until fitted."""

    def __init__(self, settings: CnnSettings):
        self.settings = settings
        self._rng = np.random.default_rng(settings.seed)
        widths = np.repeat(settings.widths, settings.filters_per_width)
        self._reach = int(widths.max())
        # All filters are stored at the maximum width, with unused taps masked to zero.
        self._taps = (np.arange(self._reach)[:, None] < widths)[:, :, None]
        shape = (self._reach, len(widths), settings.dimensions)
        self.embeddings = np.zeros((settings.buckets, settings.dimensions), np.float32)
        self.weights = {
            "filters": init_weights(self._rng, settings.dimensions, *shape)
            * self._taps,
            "filter_bias": np.zeros(len(widths), np.float32),
            "output": np.full(len(widths), 1 / len(widths), np.float32),
            "output_bias": np.full(1, -np.inf, np.float32),
        }

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        padded = self._padded(self.settings.embedding_rows(texts))
        pooled = np.full((len(texts), len(self.weights["output"])), -np.inf, np.float32)
        text_ids = padded.owners[: len(padded.values) - self._reach + 1]
        for start in range(0, len(text_ids), POSITIONS_PER_BATCH):
            batch_ids = text_ids[start : start + POSITIONS_PER_BATCH]
            conv = self._convolve(
                padded.values[start : start + len(batch_ids) + self._reach - 1]
            )
            text_starts = np.flatnonzero(np.diff(batch_ids, prepend=-1))
            batch_max = np.maximum.reduceat(conv, text_starts, axis=1).T
            pooled[batch_ids[text_starts]] = np.maximum(
                pooled[batch_ids[text_starts]], batch_max
            )
        return self._classify(pooled.astype(np.float64))[1]

    def fit(self, texts: Ragged, labels: np.ndarray, positive_rate: float) -> TextCnn:
        """Train on `CnnSettings.embedding_rows` output and correct for the population class prior.

        ``positive_rate`` is the fraction of the population with label 1. If the training data has
        only one class, the model always predicts that class.
        """
        settings = self.settings
        bias = self.weights["output_bias"]
        if len(np.unique(labels)) < 2:
            bias[:] = np.inf if labels.any() else -np.inf
            return self
        self._seed_embeddings(texts, labels)
        bias[:] = _log_odds(labels.mean())
        optimiser = Adam(
            self.weights, settings.learning_rate, settings.steps, decay=0.01
        )
        for batch in minibatches(
            self._rng, len(labels), settings.batch_size, settings.steps
        ):
            optimiser.step(self._learn_from(texts.take(batch), labels[batch]))
        bias += _log_odds(positive_rate) - _log_odds(labels.mean())
        return self

    def _seed_embeddings(self, texts: Ragged, labels: np.ndarray) -> None:
        """Initialise the embeddings, seeding dimension 0 with each bucket's link to label 1.

        The seed is how far the Wilson lower bound of the bucket's positive rate exceeds the base
        rate. Max pooling backpropagates to only one window per filter, so with purely random
        initialisation a rare but predictive word in a long text would almost never be updated.
        """
        counts = np.zeros((2, self.settings.buckets))
        for i, label in enumerate(labels):
            counts[label, texts[i].view(np.int32)] += 1
        total = counts.sum(axis=0)
        base_rate = labels.mean()
        z = 3.0
        margin = z * np.sqrt(counts[0] * counts[1] / np.maximum(total, 1) + z * z / 4)
        wilson_bound = (counts[1] + z * z / 2 - margin) / (total + z * z)
        used = np.flatnonzero(total)
        self.embeddings[used] = self._rng.normal(
            0, 0.01, (len(used), self.settings.dimensions)
        )
        self.embeddings[:, 0] = (
            2 * np.maximum(wilson_bound - base_rate, 0) / (1 - base_rate)
        )
        self.weights["filters"][:, :, 0] = np.abs(self.weights["filters"][:, :, 0])

    def _learn_from(self, texts: Ragged, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Update the embeddings selected by max pooling and return the other weights' gradients."""
        padded = self._padded(texts)
        indices = padded.values.view(np.int32).reshape(-1, 2)
        indices[self._rng.random(indices.shape) < self.settings.word_dropout] = PADDING
        conv = self._convolve(padded.values)
        bounds = zip(padded.offsets, padded.offsets[1:])
        max_positions = np.stack(
            [start + conv[:, start:end].argmax(1) for start, end in bounds]
        )
        features, predicted = self._classify(
            np.take_along_axis(conv.T, max_positions, axis=0)
        )

        logit_grad = ((predicted - labels) / len(labels)).astype(np.float32)
        pooled_grad = logit_grad[:, None] * self.weights["output"] * (features > 0)
        window_indices = indices[
            max_positions[:, None, :] + np.arange(self._reach)[:, None]
        ]
        windows = self.embeddings[window_indices].sum(axis=3)
        word_grad = (
            pooled_grad[:, None, :, None, None] * self.weights["filters"][:, :, None, :]
        )
        np.subtract.at(
            self.embeddings, window_indices, self.settings.embedding_rate * word_grad
        )
        self.embeddings[PADDING] = 0
        return {
            "filters": np.einsum("bf,btfd->tfd", pooled_grad, windows) * self._taps,
            "filter_bias": pooled_grad.sum(axis=0),
            "output": logit_grad @ features,
            "output_bias": logit_grad.sum(keepdims=True),
        }

    def _padded(self, texts: Ragged) -> Ragged:
        """Pad both ends of each text so its windows are independent of adjacent texts."""
        sizes = texts.sizes + 2 * self._reach - 1
        padded = Ragged.of_sizes(np.full(sizes.sum(), PADDING, np.int64), sizes)
        padded.values[
            concat_ranges(padded.offsets[:-1] + self._reach - 1, texts.sizes)
        ] = texts.values
        return padded

    def _convolve(self, packed: np.ndarray) -> np.ndarray:
        """Return the convolution output, shaped (filters, positions), for full windows only."""
        rows = packed.view(np.int32)
        vectors = self.embeddings.take(rows[::2], axis=0) + self.embeddings.take(
            rows[1::2], axis=0
        )
        num_positions = len(packed) - self._reach + 1
        taps = enumerate(self.weights["filters"])
        return sum(
            filters @ vectors[tap : tap + num_positions].T for tap, filters in taps
        )

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.weights["filter_bias"], 0)
        return features, sigmoid(
            features @ self.weights["output"] + self.weights["output_bias"]
        )


def _log_odds(probability: float) -> float:
    return float(np.log(probability / (1 - probability)))
