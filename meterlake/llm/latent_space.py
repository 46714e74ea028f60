"""TF-IDF passage vectors and latent semantic analysis using a distributed randomised SVD."""

from __future__ import annotations

import dataclasses
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meterlake.llm import arrays, batches
from meterlake.llm.words import Words

# Passages are sliding windows of up to 32 words with a stride of 16.
STRIDE = 16
WIDTH = 2 * STRIDE

_TERM_BITS = 20
_OVERSAMPLING = 16
# Sized so that a batch of dense rows fits in the CPU cache while being summed.
_ROWS_PER_BATCH = 512


@dataclasses.dataclass(frozen=True)
class Passages:
    """Overlapping passages stored as ``strides``, zero-padded rows of 16 word hashes.

    Passage ``i`` spans strides ``firsts[i]`` and ``firsts[i] + 1``, starting at word ``starts[i]``
    of text ``owners[i]``. Texts are separated by empty strides, so the strides adjacent to a
    passage never contain words from another text.
    """

    strides: np.ndarray
    firsts: np.ndarray
    owners: np.ndarray
    starts: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array) -> Passages:
        """Split texts into overlapping passages covering all words, ignoring case and punctuation."""
        words = Words.normalised(texts)
        stride_counts = -(-words.counts // STRIDE)
        stride_offsets = arrays.lengths_to_offsets(np.maximum(stride_counts, 2) + 1) + 1
        strides = np.zeros((stride_offsets[-1], STRIDE), np.uint64)
        strides.ravel()[
            arrays.concat_ranges(stride_offsets[:-1] * STRIDE, words.counts)
        ] = words.hashes()
        passage_counts = np.maximum(stride_counts - 1, stride_counts > 0)
        text_indices = np.repeat(np.arange(len(passage_counts)), passage_counts)
        positions = arrays.concat_ranges(0, passage_counts)
        return cls(
            strides,
            stride_offsets[text_indices] + positions,
            text_indices,
            positions * STRIDE,
        )

    @classmethod
    def of_words(cls, word_hashes: np.ndarray) -> Passages:
        """Build passages from a :meth:`words` matrix, treating each row as a separate text."""
        row_ids = np.arange(len(word_hashes))
        return cls(
            word_hashes.reshape(-1, STRIDE),
            2 * row_ids,
            row_ids,
            np.zeros_like(row_ids),
        )

    def words(
        self, selection: np.ndarray | slice = slice(None), margin: int = 0
    ) -> np.ndarray:
        """Return a row of word hashes per selected passage, with ``margin`` strides on each side."""
        stride_indices = self.firsts[selection, None] + np.arange(-margin, 2 + margin)
        return self.strides.take(stride_indices, axis=0).reshape(
            len(stride_indices), WIDTH * (1 + margin)
        )

    def term_counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the passage-term matrix in CSR form: row offsets, column indices and counts."""
        terms = np.sort(term_buckets(self.words()).astype(np.int32), axis=1).ravel()
        is_run_start = np.ones(len(terms) + 1, bool)
        is_run_start[1:-1] = terms[1:] != terms[:-1]
        is_run_start[::WIDTH] = True
        run_offsets = np.flatnonzero(is_run_start)
        row_offsets = run_offsets.searchsorted(WIDTH * np.arange(len(self.firsts) + 1))
        return (
            row_offsets,
            terms[run_offsets[:-1]],
            np.diff(run_offsets).astype(np.float32),
        )


def term_buckets(word_hashes: np.ndarray) -> np.ndarray:
    """Map word hashes to term buckets. Padding maps to bucket 0, which has zero weight."""
    return arrays.hash_buckets(word_hashes, _TERM_BITS)


def compute_idf(texts: DataFrame) -> np.ndarray:
    """Compute each term's inverse document frequency, treating every passage as a document."""

    def accumulate_counts(counts: np.ndarray, partition: batches.Batches) -> None:
        for batch in batches.slice_batches(partition):
            passages = Passages.of_texts(batch["text"])
            np.add.at(counts, passages.term_counts()[1], 1.0)
            counts[-1] += len(passages.firsts)

    counts = batches.total(texts, accumulate_counts, ((1 << _TERM_BITS) + 1,))
    idf = np.log1p((counts[-1] + 1) / (counts[:-1] + 1)).astype(np.float32)
    idf[0] = 0
    return idf


@dataclasses.dataclass(frozen=True)
class Vocabulary:
    """IDF weights for all terms, the indexed ``terms``, and a term-to-column map (-1 if absent)."""

    weights: np.ndarray
    terms: np.ndarray
    columns: np.ndarray

    @classmethod
    def of(cls, queries: Passages, weights: np.ndarray) -> Vocabulary:
        """Index only query terms, since other terms affect cosine similarity only via the norms."""
        terms = np.setdiff1d(term_buckets(queries.strides), [0])
        columns = np.full(len(weights), -1, np.int32)
        columns[terms] = np.arange(len(terms))
        return cls(weights, terms, columns)


class TfIdf:
    """Sparse TF-IDF matrix of passages, L2-normalised over all terms, even out-of-vocabulary ones."""

    def __init__(self, passages: Passages, vocabulary: Vocabulary) -> None:
        offsets, terms, counts = passages.term_counts()
        norms = np.sqrt(
            arrays.row_sums((vocabulary.weights.take(terms) * counts) ** 2, offsets)
        )
        self._scales = 1 / np.maximum(norms, np.float32(1e-9))[:, None]
        self._weights = vocabulary.weights[vocabulary.terms, None]
        self._firsts = passages.firsts
        self._stride_count = len(passages.strides)
        columns = vocabulary.columns.take(term_buckets(passages.strides)).ravel()
        flat_indices = np.flatnonzero(columns >= 0)
        self._strides = flat_indices // STRIDE
        self._columns = columns[flat_indices]

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Compute ``matrix @ dense``, reusing each stride's sum for both passages that contain it."""
        stride_sums = _sum_rows(
            dense * self._weights, self._columns, self._strides, self._stride_count
        )
        product = stride_sums.take(self._firsts, axis=0)
        product += stride_sums.take(self._firsts + 1, axis=0)
        product *= self._scales
        return product

    def transposed_times(self, dense: np.ndarray) -> np.ndarray:
        """Compute ``matrix.T @ dense``."""
        per_stride = np.zeros((self._stride_count, dense.shape[1]), np.float32)
        per_stride[self._firsts] = dense * self._scales
        per_stride[1:] += per_stride[:-1]
        n_terms = len(self._weights)
        order = self._columns.astype(np.min_scalar_type(n_terms)).argsort(kind="stable")
        term_sums = _sum_rows(
            per_stride, self._strides[order], self._columns[order], n_terms
        )
        return term_sums * self._weights


def singular_vectors(
    texts: DataFrame,
    queries: Passages,
    vocabulary: Vocabulary,
    rank: int,
    seed: int = 0,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top singular values and right singular vectors of the corpus and query passages.

    Corpus rows are scaled to the same total weight as the query rows, so that a large corpus does
    not dominate the latent space.

    The corpus is read once. Each task multiplies its rows ``A`` by a shared random test matrix and
    returns ``A.T @ A @ test_matrix``. The decomposition is computed from the sum of these sketches
    using the Nystrom method (Halko, Martinsson and Tropp, 2011).
    """
    query_matrix = TfIdf(queries, vocabulary)
    gaussian = np.random.default_rng(seed).standard_normal(
        (len(queries.firsts), rank + _OVERSAMPLING)
    )
    test_matrix = np.linalg.qr(query_matrix.transposed_times(gaussian))[0]
    broadcast_inputs = texts.sparkSession.sparkContext.broadcast(
        (vocabulary, test_matrix)
    )

    def accumulate_sketch(sums: np.ndarray, partition: batches.Batches) -> None:
        task_vocabulary, projection = broadcast_inputs.value
        for batch in batches.slice_batches(partition):
            passages = Passages.of_texts(batch["text"])
            matrix = TfIdf(passages, task_vocabulary)
            sums[:-1] += matrix.transposed_times(matrix.times(projection)).ravel()
            sums[-1] += len(passages.firsts)

    sums = batches.total(texts, accumulate_sketch, (test_matrix.size + 1,))
    broadcast_inputs.unpersist()
    sketch = (
        sums[:-1].reshape(test_matrix.shape) * len(queries.firsts) / max(sums[-1], 1)
    )
    sketch += query_matrix.transposed_times(query_matrix.times(test_matrix))
    eigenvalues, eigenvectors = np.linalg.eigh(test_matrix.T @ sketch)
    is_significant = eigenvalues > 1e-5 * eigenvalues.max(initial=0)
    factor = sketch @ (
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
    vectors, values, _ = np.linalg.svd(factor, full_matrices=False)
    return values[:rank], np.ascontiguousarray(vectors[:, :rank], np.float32)


def _sum_rows(
    matrix: np.ndarray, sources: np.ndarray, targets: np.ndarray, n_targets: int
) -> np.ndarray:
    """Add ``matrix[sources[i]]`` to row ``targets[i]`` of the result. ``targets`` must be sorted.

    Targets with the same number of source rows are batched, which is much faster than ``reduceat``.
    """
    sums = np.zeros((n_targets, matrix.shape[1]), np.float32)
    run_offsets = arrays.run_offsets(targets)
    order = np.diff(run_offsets).argsort()
    starts = run_offsets[order]
    lengths = np.diff(run_offsets)[order]
    for group_start, group_end in pairwise(arrays.run_offsets(lengths)):
        positions = np.arange(lengths[group_start])[:, None]
        runs_per_batch = -(-_ROWS_PER_BATCH // len(positions))
        for i in range(group_start, group_end, runs_per_batch):
            batch_starts = starts[i:group_end][:runs_per_batch]
            sums[targets[batch_starts]] = matrix.take(
                sources[batch_starts + positions], axis=0
            ).sum(axis=0)
    return sums
