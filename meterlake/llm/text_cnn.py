"""A small convolutional network over hashed word embeddings, with max pooling (Kim, 2014)."""

from __future__ import annotations

import dataclasses
import math

import numpy as np
import pyarrow as pa

from meterlake.llm import arrays, batches
from meterlake.llm.words import Words

WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
# The embedding table takes 32 MB.
DIMENSIONS = 8
BUCKET_BITS = 20
# A word vector sums the embeddings of the word and its stems, which generalise to unseen forms.
_STEM_BYTES = (None, 4, 6)

_MAX_WIDTH = max(WIDTHS)
# Restricts each filter to its own width within a window of the maximum width.
_FILTER_MASK = (
    np.arange(_MAX_WIDTH * DIMENSIONS)
    < np.repeat(WIDTHS, FILTERS_PER_WIDTH)[:, None] * DIMENSIONS
)
_BATCH_SIZE = 32
_MIN_STEPS = 400
_LEARNING_RATE = 0.1
_EMBEDDING_LEARNING_RATE = 0.02
# Additive smoothing for the initial embeddings, as a pseudo-count of texts.
_SMOOTHING = 20
# Standard deviation of the noise added to the initial embedding of a frequent feature.
_NOISE = 0.2


@dataclasses.dataclass(frozen=True)
class EncodedTexts:
    """The hash buckets of each word. Each text is followed by padding tokens (bucket 0)."""

    features: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedTexts:
        """Encode texts by hashing their words, ignoring case and punctuation."""
        features = [np.zeros((0, len(_STEM_BYTES)), np.int32)]
        lengths = [np.zeros(0, np.int64)]
        for chunk in batches.iter_slices(texts):
            words = Words.normalised(texts[chunk])
            offsets = arrays.lengths_to_offsets(words.counts + _MAX_WIDTH)
            positions = arrays.concat_ranges(offsets[:-1], words.counts)
            chunk_features = np.zeros((offsets[-1], len(_STEM_BYTES)), np.int32)
            for column, stem_bytes in enumerate(_STEM_BYTES):
                hashes = arrays.mix64(words.hashes(stem_bytes) + np.uint64(column))
                chunk_features[positions, column] = np.maximum(
                    arrays.hash_buckets(hashes, BUCKET_BITS), 1
                )
            features.append(chunk_features)
            lengths.append(np.diff(offsets))
        return cls(
            np.concatenate(features), arrays.lengths_to_offsets(np.concatenate(lengths))
        )

    def take(self, indices: np.ndarray) -> EncodedTexts:
        """Return the texts at the given indices."""
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        positions = arrays.concat_ranges(self.offsets[indices], lengths)
        return EncodedTexts(
            self.features.take(positions, axis=0), arrays.lengths_to_offsets(lengths)
        )


@dataclasses.dataclass(frozen=True)
class TextCNN:
    """A binary text classifier with embedding, convolution and logistic output layers."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, texts: EncodedTexts) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        activations = self.filters @ self._windows(texts).T
        return self._output(
            np.maximum.reduceat(activations, texts.offsets[:-1], axis=1).T
        )[1]

    def gradients(
        self, texts: EncodedTexts, labels: np.ndarray, shifts: np.ndarray | float = 0
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the affected buckets and the gradients of the summed log loss, in field order.

        The embedding gradient is sparse, with one row per returned bucket.
        ``shifts`` are added to the word vectors.
        """
        windows = self._windows(texts, shifts)
        activations = self.filters @ windows.T
        spans = zip(texts.offsets, texts.offsets[1:])
        max_indices = np.array(
            [start + activations[:, start:end].argmax(axis=1) for start, end in spans]
        )
        hidden, probabilities = self._output(
            activations[np.arange(len(self.filters)), max_indices]
        )

        errors = probabilities - labels
        pooled_grads = errors[:, None] * self.weights * (hidden > 0)
        filter_grads = (
            np.einsum("tf,tfv->fv", pooled_grads, windows[max_indices]) * _FILTER_MASK
        )
        masked_grads = pooled_grads * (texts.features[max_indices, 0] > 0)
        word_grads = (masked_grads[:, :, None] * self.filters).reshape(-1, DIMENSIONS)
        positions = np.minimum(
            max_indices[:, :, None] + np.arange(_MAX_WIDTH), len(texts.features) - 1
        )
        buckets, inverse = np.unique(
            texts.features[positions.ravel()], return_inverse=True
        )
        bucket_grads = np.zeros((len(buckets), DIMENSIONS))
        np.add.at(
            bucket_grads, inverse.reshape(len(word_grads), -1), word_grads[:, None]
        )
        bucket_grads[buckets == 0] = 0
        return buckets, [
            bucket_grads,
            filter_grads,
            pooled_grads.sum(0),
            errors @ hidden,
            errors.sum(),
        ]

    def _windows(
        self, texts: EncodedTexts, shifts: np.ndarray | float = 0
    ) -> np.ndarray:
        num_tokens = len(texts.features)
        vectors = np.zeros((num_tokens + _MAX_WIDTH, DIMENSIONS), self.embeddings.dtype)
        vectors[:num_tokens] = shifts
        for buckets in texts.features.T:
            vectors[:num_tokens] += self.embeddings.take(buckets, axis=0)
        windows = np.lib.stride_tricks.sliding_window_view(
            vectors.ravel(), _MAX_WIDTH * DIMENSIONS
        )
        windows = windows[::DIMENSIONS][:num_tokens].copy()
        # Zero out windows that start in padding, since they could overlap the next text.
        windows[texts.features[:, 0] == 0] = 0
        return windows

    def _output(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_biases, 0).astype(float)
        return hidden, 0.5 + 0.5 * np.tanh(
            ((hidden * self.weights).sum(axis=1) + self.bias) / 2
        )


def train(
    texts: EncodedTexts, labels: np.ndarray, epochs: int = 3, seed: int = 0
) -> TextCNN:
    """Train a model with mini-batch AdaGrad. The result is deterministic for a given input and seed.

    The embeddings are initialised from counts over the training labels, so each text gets a
    leave-one-out correction. Otherwise target leakage would make the model expect a stronger signal
    than unseen texts provide.
    """
    rng = np.random.default_rng(seed)
    doc_freqs = np.zeros((2, 1 << BUCKET_BITS), np.float32)
    prior = (labels.sum() + 1) / (len(labels) + 2)
    if len(set(labels)) < 2:
        return _init_network(doc_freqs, prior, rng)
    for label, start, end in zip(labels, texts.offsets, texts.offsets[1:]):
        doc_freqs[label][texts.features[start : end - _MAX_WIDTH]] += 1
    model = _init_network(doc_freqs, prior, rng)
    corrections = _log_count_ratios(
        np.maximum(doc_freqs - 1, 0), prior
    ) - _log_count_ratios(doc_freqs, prior)

    dense_params = [model.filters, model.filter_biases, model.weights, model.bias]
    accumulators = [np.ones_like(param) for param in dense_params]
    bucket_accumulators = np.ones((len(model.embeddings), 1), np.float32)
    steps_per_epoch = math.ceil(len(labels) / _BATCH_SIZE)
    for _ in range(max(epochs, _MIN_STEPS // steps_per_epoch)):
        for indices in np.array_split(rng.permutation(len(labels)), steps_per_epoch):
            batch = texts.take(indices)
            word_labels = np.repeat(labels[indices], np.diff(batch.offsets))
            shifts = sum(
                _build_embeddings(ids, corrections[word_labels, ids])
                for ids in batch.features.T
            )
            buckets, (bucket_grads, *dense_grads) = model.gradients(
                batch, labels[indices], shifts
            )
            for param, accumulator, grad in zip(
                dense_params, accumulators, dense_grads
            ):
                accumulator += grad**2
                param -= _LEARNING_RATE * grad / np.sqrt(accumulator)
            bucket_accumulators[buckets] += (bucket_grads**2).mean(
                axis=1, keepdims=True
            )
            update = (
                _EMBEDDING_LEARNING_RATE
                * bucket_grads
                / np.sqrt(bucket_accumulators[buckets])
            )
            model.embeddings[buckets] -= update
    return model


def _log_count_ratios(doc_freqs: np.ndarray, prior: float) -> np.ndarray:
    """Return each label's smoothed contribution to the log-odds of label 1, per bucket."""
    pseudo_counts = _SMOOTHING * np.array([[1 - prior], [prior]], np.float32)
    return np.log1p(doc_freqs / pseudo_counts) * np.array([[-1], [1]], np.float32)


def _build_embeddings(buckets: np.ndarray, log_ratios: np.ndarray) -> np.ndarray:
    """Build embeddings with the log-count ratio in dimension 0 and one bucket-dependent dimension.

    Different words then activate different filters, so their effects add up despite max pooling.
    """
    vectors = np.zeros((len(buckets), DIMENSIONS), np.float32)
    vectors[:, 0] = vectors[np.arange(len(buckets)), 1 + buckets % (DIMENSIONS - 1)] = (
        log_ratios
    )
    return vectors


def _init_network(
    doc_freqs: np.ndarray, prior: float, rng: np.random.Generator
) -> TextCNN:
    """Initialise a model from each bucket's log-count ratio (Wang and Manning, 2012).

    Max pooling only propagates gradients to the words that already activate most in a long text,
    so some filters are initialised to read these ratios: one of width 1 per dimension, and the
    first of every width. Frequent words also get random noise, so that phrases made of them can be
    learned. Embeddings of unseen words stay at zero.
    """
    embeddings = _build_embeddings(
        np.arange(1 << BUCKET_BITS), _log_count_ratios(doc_freqs, prior).sum(axis=0)
    )
    seen = np.flatnonzero(doc_freqs.any(axis=0))
    counts = doc_freqs.sum(axis=0)[seen, None]
    noise = rng.standard_normal((len(seen), DIMENSIONS), np.float32)
    embeddings[seen] += _NOISE * noise * counts / (counts + _SMOOTHING)

    is_preset = np.zeros_like(_FILTER_MASK)
    np.fill_diagonal(is_preset[:DIMENSIONS], True)
    is_preset[::FILTERS_PER_WIDTH, ::DIMENSIONS] = True
    filters = (
        np.where(is_preset, 0.5, 0.1 * rng.standard_normal(_FILTER_MASK.shape))
        * _FILTER_MASK
    )
    weights = np.where(
        is_preset.any(axis=1), 0.5, 0.1 * rng.standard_normal(len(filters))
    )
    filter_biases = np.zeros(len(filters), np.float32)
    bias = np.array([math.log(prior / (1 - prior))])
    return TextCNN(embeddings, filters.astype(np.float32), filter_biases, weights, bias)
