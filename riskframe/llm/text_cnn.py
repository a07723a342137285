"""A convolutional text classifier with hashed embeddings, several filter widths and max pooling (Kim, 2014).

Each word is embedded twice, in full and by its prefix, so that unseen inflections are recognised. Max pooling only
backpropagates through the argmax windows, so it would be slow to discover a few predictive words in long texts.
The first embedding dimension is therefore computed from label counts instead of learned: it measures how reliably the
word indicates the positive class.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from riskframe.functions.draws import DEFAULT_SEED
from riskframe.llm.batches import SLICE_BYTES, slice_by_size, offsets_to_row_indices
from riskframe.llm.words import WordBatch

# Bucket reserved for the zero vector that pads each text.
_PADDING = 0
_WINDOWS_PER_BLOCK = 1 << 13
_WILSON_Z_SCORE = 2.0
_WORDS_PER_VOTE = 500


@dataclass(frozen=True)
class CnnSettings:
    buckets: int = 1 << 21
    dimensions: int = 4
    stem_letters: int = 5
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    steps: int = 400
    texts_per_step: int = 32
    learning_rate: float = 0.02
    embedding_rate: float = 0.005
    seed: int = DEFAULT_SEED

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's two hash buckets and the text offsets. Each text is left-padded by one window."""
        words = WordBatch.of(texts)
        padding = max(self.widths)
        offsets = words.bounds + padding * np.arange(len(words.bounds))
        hashes = np.column_stack(
            [words.hashes(), words.hashes(self.stem_letters) >> 32]
        )
        buckets = np.full((offsets[-1], 2), _PADDING, np.int32)
        buckets[
            np.arange(len(hashes))
            + padding * (offsets_to_row_indices(words.bounds) + 1)
        ] = (hashes % (self.buckets - 1) + 1)
        return buckets, offsets


@dataclass(frozen=True)
class TextCnn:
    """A text CNN model. ``filters`` has one row per filter, zero-padded to the maximum filter width."""

    settings: CnnSettings
    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the probability of label 1. Windows are built in blocks to bound their memory use on long texts."""
        buckets, offsets = self.settings.encode(texts)
        pooled = np.zeros((len(texts), len(self.filters)), np.float32)
        for start in range(0, len(buckets), _WINDOWS_PER_BLOCK):
            stop = min(start + _WINDOWS_PER_BLOCK, len(buckets))
            windows = self.windows(
                self.embeddings.take(
                    buckets[start : stop + max(self.settings.widths)], axis=0
                )
            )
            rows = slice(
                offsets.searchsorted(start, "right") - 1, offsets.searchsorted(stop)
            )
            responses = self.filters @ windows[: stop - start].T
            block_max = np.maximum.reduceat(
                responses, np.maximum(offsets[rows] - start, 0), axis=1
            )
            pooled[rows] = np.maximum(pooled[rows], block_max.T)
        return pa.array(self.head(pooled)[1])

    def windows(self, embedded: np.ndarray) -> np.ndarray:
        """Return one row per word: the concatenated embeddings of the widest window starting at that word."""
        window_size = self.filters.shape[1]
        stride = 2 * self.settings.dimensions
        return sliding_window_view(
            np.pad(embedded.ravel(), (0, window_size - stride)), window_size
        )[::stride].copy()

    def head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute the ReLU features and probabilities from each text's max-pooled filter responses."""
        features = np.maximum(pooled + self.filter_biases, 0)
        return features, 0.5 + 0.5 * np.tanh(
            0.5 * (features.astype(np.float64) @ self.weights + self.bias)
        )


def train_cnn(texts: pa.Array, labels: np.ndarray, settings: CnnSettings) -> TextCnn:
    """Train on untruncated texts in class-balanced mini-batches. If a class is missing, every text scores 0.5."""
    rng = np.random.default_rng(settings.seed)
    model, filter_mask = _init_model(settings, rng)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, class_indices)):
        return model

    encoded = []
    for chunk in slice_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES):
        buckets, offsets = settings.encode(texts[chunk])
        encoded += np.split(buckets, offsets[1:-1])
    word_weights = list(map(_compute_word_weights, encoded))
    counts = np.zeros((2, settings.buckets), np.float32)
    for buckets, weights, label in zip(encoded, word_weights, labels, strict=True):
        counts[label, buckets] += weights
    base_rate = len(class_indices[1]) / len(labels)

    dense_params = [model.filters, model.filter_biases, model.weights, model.bias]
    moments = [np.zeros((2, *param.shape)) for param in dense_params]
    for step in range(1, settings.steps + 1):
        batch = np.concatenate(
            [
                rng.choice(indices, settings.texts_per_step // 2)
                for indices in class_indices
            ]
        )
        buckets, weights = (
            np.concatenate([arrays[row] for row in batch])
            for arrays in (encoded, word_weights)
        )
        offsets = np.cumsum([0, *(len(encoded[row]) for row in batch)])
        # Leave-one-out counts prevent target leakage, so training texts look like unseen texts to the filters.
        word_labels = labels[batch][offsets_to_row_indices(offsets), None]
        loo_counts = (
            counts[label].take(buckets) - weights * (word_labels == label)
            for label in (0, 1)
        )
        embedded = model.embeddings.take(buckets, axis=0)
        embedded[..., 0] = _wilson_lift(*loo_counts, base_rate)

        grads, positions, embedding_grads = compute_gradients(
            model, embedded, offsets, labels[batch]
        )
        grads[0] *= filter_mask
        _adam_step(
            dense_params,
            grads,
            moments,
            step,
            settings.learning_rate * (1 - step / settings.steps),
        )
        np.subtract.at(
            model.embeddings,
            buckets[positions],
            settings.embedding_rate * embedding_grads,
        )
        model.embeddings[_PADDING] = 0
    model.embeddings[:, 0] = _wilson_lift(*counts, base_rate)
    return model


def _init_model(
    settings: CnnSettings, rng: np.random.Generator
) -> tuple[TextCnn, np.ndarray]:
    """Return a model with random filters biased towards the count-based dimension, and the filter width mask."""
    widths = np.repeat(settings.widths, settings.filters_per_width)[:, None]
    indices = np.arange(widths.max() * 2 * settings.dimensions)
    filter_mask = indices < widths * 2 * settings.dimensions
    filters = (
        rng.normal(0, 0.3, filter_mask.shape)
        + (indices % settings.dimensions == 0) / widths
    )
    embeddings = np.zeros((settings.buckets, settings.dimensions), np.float32)
    head_params = (np.zeros(size, np.float32) for size in (len(widths), len(widths), 1))
    return (
        TextCnn(
            settings,
            embeddings,
            (filters * filter_mask).astype(np.float32),
            *head_params,
        ),
        filter_mask,
    )


def _compute_word_weights(buckets: np.ndarray) -> np.ndarray:
    """Return a text's contribution to each word's count: capped at 1, and lower for rare words in long texts."""
    _, inverse, counts = np.unique(buckets, return_inverse=True, return_counts=True)
    return np.minimum(counts * _WORDS_PER_VOTE / len(buckets), 1).astype(np.float32)[
        inverse
    ]


def _wilson_lift(
    negatives: np.ndarray, positives: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the excess of the positive rate's Wilson lower bound over the base rate, scaled to [0, 1]."""
    total = negatives + positives
    z_squared = _WILSON_Z_SCORE**2
    margin = _WILSON_Z_SCORE * np.sqrt(
        positives * negatives / np.maximum(total, 1) + z_squared / 4
    )
    return np.maximum(
        (positives + z_squared / 2 - margin) / (total + z_squared) - base_rate, 0
    ) / (1 - base_rate)


def compute_gradients(
    model: TextCnn, embedded: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Backpropagate the mean log loss.

    Returns the dense parameter gradients, the word positions in the argmax windows, and their embedding gradients.
    """
    windows = model.windows(embedded)
    responses = model.filters @ windows.T
    argmax = np.array(
        [
            start + responses[:, start:stop].argmax(axis=1)
            for start, stop in pairwise(offsets)
        ]
    )
    features, probabilities = model.head(responses[np.arange(len(responses)), argmax])

    errors = (probabilities - labels) / len(labels)
    d_pooled = errors[:, None] * model.weights * (features > 0)
    grads = [
        np.einsum("tf,tfe->fe", d_pooled, windows[argmax]),
        d_pooled.sum(axis=0),
        errors @ features,
        errors.sum(),
    ]
    positions = np.minimum(
        argmax[..., None] + np.arange(max(model.settings.widths)), len(embedded) - 1
    )
    return (
        grads,
        positions,
        (d_pooled[..., None] * model.filters).reshape(
            *positions.shape, *embedded.shape[1:]
        ),
    )


def _adam_step(
    params: Sequence, grads: Sequence, moments: Sequence, step: int, rate: float
) -> None:
    """Apply one Adam update in place, with the decay rates of Kingma and Ba (2015)."""
    for param, grad, (first_moment, second_moment) in zip(
        params, grads, moments, strict=True
    ):
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.001 * (grad**2 - second_moment)
        param -= (
            rate
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
        )
