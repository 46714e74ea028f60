"""SentencePiece encoding and decoding, with a lookup table of distinct chunks for encoding.

A *chunk* is a word of the normalised text with its leading whitespace markers. Provided that no
piece spans a word and the following marker, a text's ids are the concatenation of its chunks' ids.
A corpus has far fewer distinct chunks than words.

Spark aggregates chunks across batches. Chunks found in multiple batches are segmented once into a
broadcast lookup table. Each batch segments its distinct table misses locally and reassembles the
ids by position. Texts are never shuffled, and the table's size limit affects only performance.
"""

from __future__ import annotations

import dataclasses
import itertools
from collections.abc import Callable, Iterator, Mapping
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from meterlake.llm import arrays, batches, corpus
from meterlake.sources import workspace

SPACE_MARKER = "▁"
# Limits for the broadcast lookup table: number of chunks and bytes per chunk.
TABLE_CHUNKS = 1 << 20
_TABLE_CHUNK_BYTES = 32
_SLICE_SIZE = 8 * batches.SLICE_SIZE
_SEGMENT_BATCH_SIZE = 1 << 18
# Appending this protobuf to a model file disables its normaliser (field 3): no character
# map (2), no dummy prefix (3) and no whitespace removal (4).
_WITHOUT_NORMALISER = bytes.fromhex("1a06 1200 1800 2000")


@dataclasses.dataclass(frozen=True)
class Tokenizer:
    """A SentencePiece model, serialised with the job so that executors need no model file."""

    model: bytes

    @classmethod
    def load(cls, path: str | Path) -> Tokenizer:
        """Load a model file. Raises ``ValueError`` if its pieces can cross word boundaries."""
        tokenizer = cls(Path(path).read_bytes())
        processor = _load_processor(tokenizer.model)
        pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
        if SPACE_MARKER not in pieces or any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in pieces
        ):
            raise ValueError(f"the pieces of {path} can cross white-space markers")
        return tokenizer

    def chunks(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Normalise the texts and return their dictionary-encoded chunks and per-text offsets."""
        normalised = _load_processor(self.model).normalize(texts.to_pylist())
        data, offsets = arrays.from_string_array(
            pa.array(normalised, pa.large_string())
        )
        first_byte, second_byte, third_byte = SPACE_MARKER.encode()
        marker_starts = np.flatnonzero(data == first_byte)
        marker_starts = marker_starts[
            (data[marker_starts + 1] == second_byte)
            & (data[marker_starts + 2] == third_byte)
        ]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[marker_starts[np.diff(marker_starts, prepend=-4) > 3]] = (
            is_boundary[offsets]
        ) = True
        boundaries = np.flatnonzero(is_boundary)
        return arrays.to_string_array(
            data, boundaries
        ).dictionary_encode(), boundaries.searchsorted(offsets)

    def segment(self, chunks: pa.Array) -> pa.Array:
        """Encode each chunk as token ids without normalising it."""
        processor = _load_processor(self.model, normalises=False)
        ids_type = pa.list_(pa.int32())
        id_batches = (
            processor.encode(chunks[batch_slice].to_pylist(), num_threads=1)
            for batch_slice in batches.iter_slices(chunks, _SEGMENT_BATCH_SIZE)
        )
        return pa.array(
            itertools.chain.from_iterable(id_batches), ids_type, size=len(chunks)
        )

    def encode(self, texts: pa.Array, chunk_table: pa.Table) -> pa.Array:
        """Encode each text using a ``chunk`` to ``ids`` lookup table, segmenting any misses."""
        encoded, offsets = self.chunks(texts)
        indices = arrays.lookup_indices(encoded.dictionary, chunk_table["chunk"])
        hits = np.flatnonzero(indices >= 0)
        misses = np.flatnonzero(indices < 0)
        miss_ids = self.segment(encoded.dictionary.take(misses))
        ids_by_chunk = pa.concat_arrays(
            [
                *chunk_table["ids"].take(indices[hits]).cast(miss_ids.type).chunks,
                miss_ids,
            ]
        )
        indices[np.concatenate([hits, misses])] = np.arange(len(indices))
        ids, id_offsets = arrays.from_list_array(
            ids_by_chunk.take(indices[encoded.indices.to_numpy()])
        )
        return arrays.to_list_array(ids, id_offsets[offsets])

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        processor, (values, offsets) = _load_processor(
            self.model
        ), arrays.from_list_array(ids)
        texts = [
            processor.decode(row_ids.tolist()) or ""
            for row_ids in np.split(values, offsets[1:-1])
        ]
        return pa.array(texts, pa.string())


def encode(
    docs: DataFrame, tokenizer: Tokenizer, max_table_chunks: int = TABLE_CHUNKS
) -> DataFrame:
    """Add ``ids``, the SentencePiece encoding of the full ``text`` without BOS or EOS tokens.

    A null or empty text gives an empty array. All rows are preserved, including duplicates. An
    existing ``ids`` column is replaced and all other columns are preserved.
    """
    return _encode_documents(docs, tokenizer, max_table_chunks, {})


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add or replace the ``decoded`` column with the SentencePiece decoding of ``ids``.

    A null or empty array decodes to an empty string, and null elements are skipped. An id outside
    the vocabulary raises an error.
    """
    broadcast_tokenizer = df.sparkSession.sparkContext.broadcast(tokenizer)
    ids = F.col("ids")
    # ``array_contains`` is null only for arrays with nulls, so other arrays avoid the copy.
    ids = F.when(F.array_contains(ids, -1).isNull(), F.array_compact(ids)).otherwise(
        ids
    )
    return batches.with_computed_columns(
        df,
        ids,
        lambda batch: [broadcast_tokenizer.value.decode(batch)],
        "decoded string",
    )


def encode_and_decode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode` in one Python worker per task instead of two."""
    extra_columns = {
        "decoded string": lambda worker_tokenizer, texts, ids: worker_tokenizer.decode(
            ids
        )
    }
    return _encode_documents(docs, tokenizer, TABLE_CHUNKS, extra_columns)


def encode_and_verify(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Apply :func:`encode` and add ``round_trips``, which is true if decoding restores the text.

    It is false if normalisation changes the text or the text contains the whitespace marker.
    """
    extra_columns = {
        "round_trips boolean": lambda worker_tokenizer, texts, ids: pc.equal(
            worker_tokenizer.decode(ids), texts
        )
    }
    return _encode_documents(docs, tokenizer, TABLE_CHUNKS, extra_columns)


def _encode_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    max_table_chunks: int,
    extra_columns: Mapping[str, Callable[[Tokenizer, pa.Array, pa.Array], pa.Array]],
) -> DataFrame:
    """Add ``ids`` and any ``extra_columns``, which are computed from the texts and their ids."""
    chunk_table = _build_chunk_table(
        docs.select(corpus.text().alias("text")), tokenizer, max_table_chunks
    )
    broadcast_state = docs.sparkSession.sparkContext.broadcast((tokenizer, chunk_table))

    def encode_batch(texts: pa.Array) -> batches.Columns:
        worker_tokenizer, worker_table = broadcast_state.value
        ids = worker_tokenizer.encode(texts, worker_table)
        return [
            ids,
            *(
                compute(worker_tokenizer, texts, ids)
                for compute in extra_columns.values()
            ),
        ]

    schema = ", ".join(["ids array<int>", *extra_columns])
    return batches.with_computed_columns(
        docs, corpus.text(), encode_batch, schema, _SLICE_SIZE
    )


def _build_chunk_table(texts: DataFrame, tokenizer: Tokenizer, limit: int) -> pa.Table:
    """Build a lookup table of token ids for the chunks that occur in the most batches."""
    broadcast_tokenizer = texts.sparkSession.sparkContext.broadcast(tokenizer)

    def iter_distinct_chunks(
        record_batches: batches.Batches,
    ) -> Iterator[batches.Columns]:
        for batch in batches.slice_batches(record_batches, size=_SLICE_SIZE):
            yield [broadcast_tokenizer.value.chunks(batch["text"])[0].dictionary]

    def segment(chunks: pa.Array) -> batches.Columns:
        return [broadcast_tokenizer.value.segment(chunks)]

    chunks = batches.transform(texts, iter_distinct_chunks, "chunk string")
    counts = (
        chunks.filter(F.octet_length("chunk") <= _TABLE_CHUNK_BYTES)
        .groupBy("chunk")
        .count()
    )
    with workspace.staging(texts.sparkSession) as stage:
        top_chunks = corpus.most_frequent(
            stage(counts.filter(F.col("count") > 1)), "count", limit
        )
        chunk_table = batches.with_computed_columns(
            top_chunks.select("chunk"), F.col("chunk"), segment, "ids array<int>"
        )
        return chunk_table.toArrow().combine_chunks()


@lru_cache(maxsize=4)
def _load_processor(model: bytes, normalises: bool = True) -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_proto=model if normalises else model + _WITHOUT_NORMALISER
    )
