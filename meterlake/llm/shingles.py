"""Represent texts as sorted arrays of hashed word shingles, and compute their signatures."""

from __future__ import annotations

import dataclasses
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from meterlake.llm import arrays, batches
from meterlake.llm.words import Fingerprints, Words

_WORD_BITS = 20


def word_frequency_levels(texts: DataFrame) -> np.ndarray:
    """Return the corpus-wide word frequency of each hash bucket as a log-scale level below 128."""

    def count_words(counts: np.ndarray, record_batches: batches.Batches) -> None:
        for batch in batches.slice_batches(record_batches):
            np.add.at(
                counts,
                arrays.hash_buckets(_tokenize(batch["text"]).hashes(), _WORD_BITS),
                1.0,
            )

    return (
        2 * np.log2(batches.total(texts, count_words, (1 << _WORD_BITS,)) + 1)
    ).astype(np.int8)


@dataclasses.dataclass(frozen=True)
class SortedSets:
    """Sorted integer sets, stored as a flat array of values with per-set offsets."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(
        cls, texts: pa.Array, shingle_words: int, frequency_levels: np.ndarray
    ) -> SortedSets:
        """Build each text's shingle set. A text shorter than ``shingle_words`` is a single shingle.

        A shingle is encoded as its words' mean frequency level followed by a 56-bit hash. This gives
        all sets one global ordering, with the shingles least likely to match by chance first.
        """
        words = _tokenize(texts)
        lengths = np.minimum(words.counts, shingle_words)
        shingle_counts = words.counts - lengths + (lengths > 0)
        starts = arrays.concat_ranges(words.offsets[:-1], shingle_counts)
        lengths = np.repeat(lengths, shingle_counts)
        level_cumsum = arrays.lengths_to_offsets(
            frequency_levels[arrays.hash_buckets(words.hashes(), _WORD_BITS)]
        )
        values = (
            level_cumsum[starts + lengths] - level_cumsum[starts]
        ) // lengths << 56
        values |= arrays.hash_buckets(Fingerprints(words).of(starts, lengths), 56)

        offsets = arrays.lengths_to_offsets(shingle_counts)
        for start, end in zip(offsets, offsets[1:]):
            values[start:end].sort()
        distinct_indices = arrays.run_offsets(values, arrays.owners(offsets))[:-1]
        return cls(values[distinct_indices], distinct_indices.searchsorted(offsets))

    @property
    def sizes(self) -> np.ndarray:
        """The number of values in each set."""
        return np.diff(self.offsets)

    def digests(self) -> pa.Array:
        """Return a 128-bit digest of each set, for identifying equal sets."""
        mixed = arrays.mix64(self.values.view(np.uint64) + arrays.GOLDEN_RATIO_64)
        halves = [
            arrays.row_sums(hashes, self.offsets)
            for hashes in (mixed, arrays.mix64(mixed))
        ]
        data = pa.py_buffer(np.column_stack(halves))
        return pa.FixedSizeBinaryArray.from_buffers(
            pa.binary(16), len(self.sizes), [None, data]
        )

    def prefixes(self, threshold: Fraction) -> pa.Array:
        """Return each set's prefix, long enough that the prefixes of similar sets must overlap."""
        distance_numerator = threshold.denominator - threshold.numerator
        lengths = np.minimum(
            self.sizes * distance_numerator // threshold.denominator + 1, self.sizes
        )
        prefix_values = self.values[arrays.concat_ranges(self.offsets[:-1], lengths)]
        return arrays.to_list_array(prefix_values, arrays.lengths_to_offsets(lengths))

    def bitmaps(self, min_bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Build a bitmap per set, setting one bit per value. Returns 64-bit words and their offsets.

        Widths are powers of two, so that a wide bitmap can be folded onto a narrower one.
        """
        widths = 1 << np.ceil(np.log2(np.maximum(min_bits, 128))).astype(np.int64)
        bit_offsets = arrays.lengths_to_offsets(widths)
        bits = np.zeros(bit_offsets[-1], bool)
        bit_indices = self.values & np.repeat(widths - 1, self.sizes)
        bits[np.repeat(bit_offsets[:-1], self.sizes) + bit_indices] = True
        return np.packbits(bits).view(np.int64), bit_offsets // 64

    def departures(self) -> SortedSets:
        """Return each set's symmetric difference from the majority set, renumbering values from 0.

        The majority set holds the values found in over half of the sets. Pairwise symmetric
        differences are preserved. For near-duplicates the results are small, which makes both
        bitmaps and intersections cheap.
        """
        n_sets = len(self.sizes)
        _, codes, value_counts = np.unique(
            self.values, return_inverse=True, return_counts=True
        )
        row_offsets = np.arange(n_sets + 1) * len(value_counts)
        majority_keys = (
            row_offsets[:-1, None] + np.flatnonzero(2 * value_counts > n_sets)
        ).ravel()
        diff_keys = np.setxor1d(
            np.repeat(row_offsets[:-1], self.sizes) + codes,
            majority_keys,
            assume_unique=True,
        )
        return SortedSets(
            diff_keys % len(value_counts), diff_keys.searchsorted(row_offsets)
        )

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute exact intersection sizes for pairs of renumbered sets using binary search."""
        sizes = self.sizes
        stride = self.values.max(initial=0) + 1
        keys = np.append(arrays.owners(self.offsets) * stride + self.values, -1)
        probe_keys = self.values[arrays.concat_ranges(self.offsets[left], sizes[left])]
        probe_keys += np.repeat(right * stride, sizes[left])
        is_found = keys[keys[:-1].searchsorted(probe_keys)] == probe_keys
        return arrays.row_sums(
            is_found, arrays.lengths_to_offsets(sizes[left]), np.int64
        )


def _tokenize(texts: pa.Array) -> Words:
    return Words.between_spaces(pc.ascii_lower(texts))
