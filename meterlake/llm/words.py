"""Vectorised tokenisation and hashing of text batches, without creating a Python object per word."""

from __future__ import annotations

import dataclasses

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterlake.llm import arrays

# UTF-8 prefixes of Latin-1 symbols, general punctuation and CJK punctuation, as
# (lead byte, min second byte, max second byte, character length in bytes).
_PUNCTUATION = ((0xC2, 0x80, 0xBF, 2), (0xE2, 0x80, 0x81, 3), (0xE3, 0x80, 0x80, 3))


@dataclasses.dataclass(frozen=True)
class Words:
    """A batch of tokenised texts, stored as offsets into one byte buffer.

    Word ``j`` is ``data[starts[j]:ends[j]]``, and the words of text ``i`` start at index
    ``offsets[i]``. In ``data``, text ``i`` begins at ``text_starts[i]`` and is newline-terminated.
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Words:
        """Split texts on ASCII whitespace without normalising them. A null text has no words."""
        data, text_starts = _to_terminated_bytes(texts)
        return cls._where(
            data, text_starts, (data != 0x20) & (data - np.uint8(0x09) > 4)
        )

    @classmethod
    def normalised(cls, texts: pa.Array) -> Words:
        """Lowercase texts and split them on whitespace and punctuation. A null text has no words."""
        data, text_starts = _to_terminated_bytes(pc.utf8_lower(texts))
        in_word = (
            (data - np.uint8(ord("a")) < 26)
            | (data - np.uint8(ord("0")) < 10)
            | (data > 127)
        )
        for lead_byte, low, high, length in _PUNCTUATION:
            positions = np.flatnonzero(data[:-length] == lead_byte)
            positions = positions[
                (data[positions + 1] >= low) & (data[positions + 1] <= high)
            ]
            in_word[positions[:, None] + np.arange(length)] = False
        return cls._where(data, text_starts, in_word)

    @classmethod
    def _where(
        cls, data: np.ndarray, text_starts: np.ndarray, in_word: np.ndarray
    ) -> Words:
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(data, text_starts, starts, ends, starts.searchsorted(text_starts))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_bytes`` bytes."""
        windows = arrays.uint64_windows(self.data)
        lengths = self.ends - self.starts
        if prefix_bytes:
            lengths = np.minimum(lengths, prefix_bytes)

        def hash_chunks(
            positions: np.ndarray, remaining_bytes: np.ndarray
        ) -> np.ndarray:
            chunks = windows[positions] << (
                64 - 8 * np.minimum(remaining_bytes, 8)
            ).view(np.uint64)
            return arrays.mix64(
                chunks + remaining_bytes.view(np.uint64) * arrays.GOLDEN_RATIO_64
            )

        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) >> 3
        word_idx = np.repeat(long_words, extra_chunks)
        byte_offsets = 8 * arrays.concat_ranges(1, extra_chunks)
        tail_hashes = hash_chunks(
            self.starts[word_idx] + byte_offsets, lengths[word_idx] - byte_offsets
        )
        np.add.at(hashes, word_idx, tail_hashes * arrays.GOLDEN_RATIO_64)
        return hashes

    def strings(self) -> pa.Array:
        """Return all words as a flat Arrow string array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        words_and_separators = arrays.to_string_array(self.data, boundaries)
        return words_and_separators.take(
            np.arange(0, len(words_and_separators), 2)
        ).cast(pa.string())

    def joined(self, span_starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Join each span of words into a string separated by single spaces."""
        span_words = self.strings().take(arrays.concat_ranges(span_starts, lengths))
        return pc.binary_join(
            arrays.to_list_array(span_words, arrays.lengths_to_offsets(lengths)), " "
        )


class Fingerprints:
    """64-bit Karp-Rabin fingerprints of word spans, each computed in constant time."""

    _INVERSE = np.uint64(pow(int(arrays.GOLDEN_RATIO_64), -1, 2**64))

    def __init__(self, words: Words) -> None:
        hashes = words.hashes()
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes * np.full(len(hashes), arrays.GOLDEN_RATIO_64).cumprod(),
            out=self._sums[1:],
        )
        self._undo = np.full(len(hashes) + 1, self._INVERSE).cumprod()

    def of(self, span_starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return the fingerprints of the spans that begin at the word indices ``span_starts``."""
        return arrays.mix64(
            (self._sums[span_starts + lengths] - self._sums[span_starts])
            * self._undo[span_starts]
        )


def _to_terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.cast(pa.string()).fill_null("")
    return arrays.from_string_array(pc.binary_join_element_wise(texts, "", "\n"))
