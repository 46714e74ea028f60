"""Licence text and notice detection using the Dice coefficient over word bigrams.

A licence rarely spans a whole document, so matching is done on candidate passages: lines,
paragraphs, contiguous runs of known bigrams (those found in any template), and runs of sentences
with a high proportion of known bigrams. Case and punctuation are ignored, and bigrams are compared
as multisets.

Two size filters prune nearly all comparisons with no false negatives: a passage must contain enough
known bigrams, and it is only compared with templates of similar length. The scan runs in a single
pass with no shuffle.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from meterlake.llm import arrays, batches, corpus, license_templates
from meterlake.llm.license_templates import CATEGORIES, LicenseTemplate
from meterlake.llm.words import Words

_RESULT_SCHEMA = (
    "license string, category string, similarity double, "
    "matches array<struct<license: string, start: int, length: int, similarity: double>>"
)
_FILTER_BITS = 20
_ROUNDING_TOLERANCE = 1e-9


def scan(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    threshold: float = 0.8,
) -> DataFrame:
    """Scan the full ``text`` and add licence ``matches`` in order, with word offsets and lengths.

    A passage matches its most similar template if the similarity is at least ``threshold``. When
    matches overlap, the one with the most shared bigrams minus differing bigrams is kept; ties go
    to the earlier passage and the shorter template. ``license``, ``category`` and ``similarity``
    describe the most restrictive match, since it determines how the document may be used.

    If there is no match, including for null or empty text, those columns are null, null and 0. All
    rows and other columns are preserved; existing columns with the four output names are
    overwritten.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and up to 1")
    templates = (
        license_templates.standard_templates() if templates is None else templates
    )
    catalogue = docs.sparkSession.sparkContext.broadcast(
        Catalogue(templates, threshold)
    )
    return batches.with_computed_columns(
        docs, corpus.text(), lambda texts: catalogue.value.scan(texts), _RESULT_SCHEMA
    )


@dataclasses.dataclass(frozen=True)
class _Match:
    template: LicenseTemplate
    start: int
    length: int
    similarity: float
    net_bigrams: int

    def overlaps(self, other: _Match) -> bool:
        return (
            self.start < other.start + other.length
            and other.start < self.start + self.length
        )


class Catalogue:
    """Licence templates sorted by length, with an inverted index of their bigrams."""

    def __init__(self, templates: Sequence[LicenseTemplate], threshold: float) -> None:
        if unknown_categories := {template.category for template in templates} - set(
            CATEGORIES
        ):
            raise ValueError(
                f"categories must be among {CATEGORIES}, not {sorted(unknown_categories)}"
            )
        hashed = [(_hash_words(template.text), template) for template in templates]
        hashed = [(words, template) for words, template in hashed if len(words) > 1]
        hashed.sort(key=lambda pair: len(pair[0]))
        if not hashed:
            raise ValueError("no template has two words")
        self.threshold = threshold - _ROUNDING_TOLERANCE
        self.templates = [template for _, template in hashed]
        self.names = [
            set(_hash_words(template.name).tolist()) for template in self.templates
        ]
        self.sizes = np.array([len(words) - 1 for words, _ in hashed])

        bigrams = np.concatenate([_hash_bigrams(words) for words, _ in hashed])
        self.bigrams, bigram_ids = np.unique(bigrams, return_inverse=True)
        flat_indices = bigram_ids * len(hashed) + np.repeat(
            np.arange(len(hashed)), self.sizes
        )
        self.cells, self.cell_counts = np.unique(flat_indices, return_counts=True)
        self.may_be_known = np.zeros(1 << _FILTER_BITS, bool)
        self.may_be_known[arrays.hash_buckets(self.bigrams, _FILTER_BITS)] = True

    def scan(self, texts: pa.Array) -> batches.Columns:
        """Scan a batch of texts and return the result columns."""
        words = _tokenize(texts)
        hashes = words.hashes()
        bigram_ids = self._codes(hashes, words.offsets)
        matches_by_text: list[list[_Match]] = [[] for _ in range(len(texts))]
        for start, end in self._passages(words, bigram_ids >= 0):
            text_index = words.offsets.searchsorted(start, "right") - 1
            start_in_text = int(start - words.offsets[text_index])
            if match := self._best(
                hashes[start:end], bigram_ids[start : end - 1], start_in_text
            ):
                matches_by_text[text_index].append(match)
        return list(zip(*map(_summarise_matches, matches_by_text)))

    def _codes(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the id of the template bigram starting at each word, or -1 if there is none."""
        bigrams = _hash_bigrams(hashes)
        bigram_ids = np.full(len(hashes), -1)
        candidates = np.flatnonzero(
            self.may_be_known[arrays.hash_buckets(bigrams, _FILTER_BITS)]
        )
        positions = self.bigrams.searchsorted(bigrams[candidates]) % len(self.bigrams)
        bigram_ids[candidates] = np.where(
            self.bigrams[positions] == bigrams[candidates], positions, -1
        )
        bigram_ids[offsets[offsets > 0] - 1] = -1
        return bigram_ids

    def _passages(self, words: Words, is_known: np.ndarray) -> np.ndarray:
        """Return the ``[start, end)`` word spans of passages with enough known bigrams to match."""
        known_prefix_sums = arrays.lengths_to_offsets(is_known)

        def split_at(byte_offsets: np.ndarray) -> np.ndarray:
            boundaries = np.union1d(
                words.starts.searchsorted(byte_offsets), words.offsets
            )
            return np.column_stack([boundaries[:-1], boundaries[1:]])

        def count_bigrams(passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            first_indices = passages[:, 0]
            last_indices = passages[:, 1] - 1
            return (
                known_prefix_sums[last_indices] - known_prefix_sums[first_indices],
                last_indices - first_indices,
            )

        newlines = np.flatnonzero(words.data == ord("\n"))
        blank_lines = newlines[1:][np.diff(words.starts.searchsorted(newlines)) == 0]
        periods = np.flatnonzero(words.data == ord("."))
        sentences = split_at(
            np.append(periods[words.data[periods + 1] <= ord(" ")], blank_lines)
        )
        known_counts, sizes = count_bigrams(sentences)
        sentence_runs = self._chains(
            sentences[2 * known_counts >= sizes], words.offsets
        )
        bigram_runs = np.flatnonzero(np.diff(is_known, prepend=False)).reshape(
            -1, 2
        ) + (0, 1)

        passages = np.concatenate(
            [split_at(newlines), split_at(blank_lines), bigram_runs, *sentence_runs]
        )
        known_counts, sizes = count_bigrams(passages)
        min_totals = sizes + np.maximum(known_counts, self.sizes[0])
        return np.unique(
            passages[2 * known_counts >= self.threshold * min_totals], axis=0
        )

    def _chains(self, sentences: np.ndarray, text_ends: np.ndarray) -> list[np.ndarray]:
        """Return all runs of adjacent sentences within a text, grown until too long to match."""
        max_length = self.sizes[-1] * (2 - self.threshold) / self.threshold + 1
        starts, ends = sentences.T
        has_next = (np.roll(starts, -1) == ends) & ~np.isin(ends, text_ends)
        sentence_runs = []
        last_indices = np.arange(len(sentences))
        while len(last_indices):
            sentence_runs.append(np.column_stack([starts, ends[last_indices]]))
            can_extend = has_next[last_indices] & (
                ends[last_indices] - starts < max_length
            )
            starts = starts[can_extend]
            last_indices = last_indices[can_extend] + 1
        return sentence_runs

    def _best(
        self, word_hashes: np.ndarray, bigram_ids: np.ndarray, start: int
    ) -> _Match | None:
        max_size_ratio = (2 - self.threshold) / self.threshold
        low, high = self.sizes.searchsorted(
            [len(bigram_ids) / max_size_ratio, len(bigram_ids) * max_size_ratio]
        )
        known_ids, counts = np.unique(bigram_ids[bigram_ids >= 0], return_counts=True)
        starts, ends = (
            self.cells.searchsorted(known_ids * len(self.sizes) + bound)
            for bound in (low, high)
        )
        postings = arrays.concat_ranges(starts, ends - starts)
        shared_counts = np.minimum(
            self.cell_counts[postings], np.repeat(counts, ends - starts)
        )
        intersection_sizes = np.bincount(
            self.cells[postings] % len(self.sizes) - low, shared_counts, high - low
        )
        totals = len(bigram_ids) + self.sizes[low:high]
        dice = 2 * intersection_sizes / totals
        for i in sorted(np.flatnonzero(dice >= self.threshold), key=lambda i: -dice[i]):
            if self.names[low + i].issubset(word_hashes.tolist()):
                net_bigrams = int(3 * intersection_sizes[i] - totals[i])
                return _Match(
                    self.templates[low + i],
                    start,
                    len(word_hashes),
                    float(dice[i]),
                    net_bigrams,
                )
        return None


def _summarise_matches(matches: list[_Match]) -> tuple:
    if not matches:
        return None, None, 0.0, []
    non_overlapping: list[_Match] = []
    for match in sorted(matches, key=lambda m: -m.net_bigrams):
        if not any(map(match.overlaps, non_overlapping)):
            non_overlapping.append(match)
    non_overlapping.sort(key=lambda m: m.start)
    strictest = max(
        non_overlapping,
        key=lambda m: (CATEGORIES.index(m.template.category), m.similarity),
    )
    match_records = [
        (m.template.license, m.start, m.length, m.similarity) for m in non_overlapping
    ]
    return (
        strictest.template.license,
        strictest.template.category,
        strictest.similarity,
        match_records,
    )


def _tokenize(texts: pa.Array) -> Words:
    return Words.normalised(
        pc.replace_substring(pc.ascii_lower(texts), "licence", "license")
    )


def _hash_words(text: str) -> np.ndarray:
    return _tokenize(pa.array([text])).hashes()


def _hash_bigrams(word_hashes: np.ndarray) -> np.ndarray:
    return word_hashes[:-1] * arrays.GOLDEN_RATIO_64 + word_hashes[1:]
