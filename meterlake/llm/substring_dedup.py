"""Remove long repeated word sequences using prefix-partitioned suffix trees.

A *window* is ``min_words`` consecutive words of one document. It is repeated if and only if its
suffix has a parent node at least that deep. Sending every suffix to its subtree would shuffle the
corpus ``min_words`` times, so suffixes that cannot start a maximal repeat are pruned:

- A window's *anchor* is its minimizer, the half-length n-gram with the smallest hash. A *passage*
  is a run of consecutive windows with the same anchor. Equal windows have equal anchors, so a
  window whose anchor occurs only once cannot be repeated.
- Equal passages are deduplicated and flagged as repeated before entering the tree. This prevents
  task skew even when a third of all documents share the same text.
- If all passages of an anchor are equal, each later suffix is always preceded by the same word, so
  only the first can start a maximal repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm import arrays, batches, corpus, suffix_trees
from meterlake.llm.corpus import KEY_COLUMNS
from meterlake.llm.words import Fingerprints, Words
from meterlake.schema import to_ddl
from meterlake.sources import workspace
from meterlake.sources.workspace import Stage

_PASSAGE_KEY = ["anchor", "fingerprint"]
_OCCURRENCE_SCHEMA = "key_id bigint, key_hash bigint, start int, length int, anchor bigint, fingerprint bigint"
_RESULT_FIELDS = {
    "text": "string",
    "n_words": "bigint",
    "n_removed": "bigint",
    "removed_spans": "array<struct<start: int, length: int>>",
}


def remove_repeated_substrings(
    docs: DataFrame, min_words: int = 35, group_bytes: int = suffix_trees.GROUP_BYTES
) -> DataFrame:
    """Remove from ``text`` every sequence of ``min_words`` words that occurs more than once.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including
    repeats within a single document. Repeats are detected in the input only, not after removal. A
    word is removed with its trailing whitespace; all other bytes are preserved. Adds ``n_words``,
    ``n_removed`` and ``removed_spans`` (in zero-based word positions), replacing any columns of the
    same names.

    Returns one row per input row, even if ``doc_id`` is null or duplicated. Identical rows count as
    repeats of each other. A null text has no words and stays null.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    with workspace.staging(docs.sparkSession) as stage:
        texts = docs.select(*corpus.key_columns(), corpus.text().alias("text"))
        repeated_spans = workspace.stage(
            _find_repeated_spans(texts, min_words, group_bytes, stage)
        )

    # The row is buffered while Python processes its text, so replace the text with a not-null flag.
    packed_row = F.struct("*").withField("text", F.isnotnull("text")).alias("row")
    keyed_docs = docs.select(
        *corpus.key_columns(), corpus.text().alias("text"), packed_row
    )
    keyed_docs = keyed_docs.join(repeated_spans, KEY_COLUMNS, "left")
    input_column = F.struct("text", "spans")
    result_columns = {name: F.col(name) for name in _RESULT_FIELDS}
    result_columns["text"] = F.when(F.col("row.text"), F.col("text"))
    return corpus.unpack_row(
        batches.with_computed_columns(
            keyed_docs, input_column, _remove_spans, to_ddl(_RESULT_FIELDS)
        ),
        result_columns,
    )


def deduplicate_substrings(docs: DataFrame, min_words: int = 35) -> DataFrame:
    """Apply :func:`remove_repeated_substrings` and drop documents that lose all their words.

    Returns only the input columns. If present, ``n_chars`` is recomputed for modified texts.
    """
    packed_row = F.struct("*").withField("text", F.lit("")).alias("row")
    cleaned = remove_repeated_substrings(
        docs.select("doc_id", "text", packed_row), min_words
    )
    is_unchanged = F.col("n_removed") == 0
    result_columns = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        result_columns["n_chars"] = F.when(
            is_unchanged, F.col("row.n_chars")
        ).otherwise(F.length("text"))
    return corpus.unpack_row(
        cleaned.filter(is_unchanged | (F.col("n_removed") < F.col("n_words"))),
        result_columns,
    )


def _find_repeated_spans(
    texts: DataFrame, min_words: int, group_bytes: int, stage: Stage
) -> DataFrame:
    """Return the possibly overlapping ``spans`` of repeated words for each document with repeats."""
    occurrences = stage(
        batches.transform(
            texts, lambda rows: _iter_occurrences(rows, min_words), _OCCURRENCE_SCHEMA
        )
    )
    repeated_anchors = occurrences.groupBy("anchor").count().filter(F.col("count") > 1)
    # Stage the anchors so that Spark can split skewed keys in the join.
    occurrences = stage(
        occurrences.join(stage(repeated_anchors.select("anchor")), "anchor", "semi")
    )

    distinct_passages = occurrences.groupBy(*_PASSAGE_KEY).agg(
        (F.count("*") > 1).alias("is_repeated"),
        F.min(F.struct(*KEY_COLUMNS, "start", "length")).alias("at"),
    )
    distinct_passages = stage(
        distinct_passages.select(*_PASSAGE_KEY, "is_repeated", "at.*")
    )
    anchors = stage(
        distinct_passages.groupBy("anchor").agg((F.count("*") > 1).alias("varies"))
    )
    passages = stage(
        _with_passage_words(distinct_passages.join(anchors, "anchor"), texts)
    )

    # If an anchor's passages differ, truncate suffixes to min_words, enough to detect a repeat.
    # Longer repeats appear as chains of overlapping windows.
    suffix_length = F.when(F.col("varies"), min_words).otherwise(F.col("length"))
    passage_prefix = F.call_function(
        "substring_index", "words", F.lit(" "), F.col("offset") + suffix_length
    )
    suffix = F.call_function(
        "substring_index", passage_prefix, F.lit(" "), -suffix_length
    )
    offsets = F.sequence(F.lit(0), F.col("length") - suffix_length)
    suffixes = passages.withColumn("offset", F.explode(offsets))
    suffixes = suffixes.select(
        *_PASSAGE_KEY, "offset", "is_repeated", suffix.alias("suffix")
    )
    leaves = suffix_trees.find_deep_leaves(suffixes, min_words, stage, group_bytes)

    # Every window of a passage contains its anchor, so its repeats overlap and merge into one span.
    passage_spans = leaves.groupBy(*_PASSAGE_KEY).agg(
        F.min("offset").alias("first"),
        F.max(F.col("offset") + F.col("depth")).alias("end"),
    )
    span = F.array(F.col("start") + F.col("first"), F.col("start") + F.col("end"))
    occurrence_spans = occurrences.join(stage(passage_spans), _PASSAGE_KEY)
    return occurrence_spans.groupBy(*KEY_COLUMNS).agg(
        F.flatten(F.collect_set(span)).alias("spans")
    )


def _iter_occurrences(
    rows: batches.Batches, min_words: int
) -> Iterator[batches.Columns]:
    """Yield the location of each passage, with fingerprints of its anchor and its full text."""
    anchor_words = (min_words + 1) // 2
    for batch in batches.slice_batches(rows):
        words = Words.between_spaces(batch["text"])
        window_starts = arrays.concat_ranges(
            words.offsets[:-1], np.maximum(words.counts - min_words + 1, 0)
        )
        if not len(window_starts):
            continue
        fingerprints = Fingerprints(words)
        hashes = fingerprints.of(
            np.arange(len(words.starts) - anchor_words + 1), anchor_words
        )
        anchor_positions = _minimizer_positions(hashes, min_words - anchor_words + 1)[
            window_starts
        ]
        run_offsets = arrays.run_offsets(anchor_positions)
        passage_starts = window_starts[run_offsets[:-1]]
        lengths = np.diff(run_offsets) + min_words - 1
        doc_indices = words.offsets.searchsorted(passage_starts, "right") - 1
        yield (
            *batch.select(KEY_COLUMNS).take(doc_indices).columns,
            passage_starts - words.offsets[doc_indices],
            lengths,
            hashes[anchor_positions[run_offsets[:-1]]].view(np.int64),
            fingerprints.of(passage_starts, lengths).view(np.int64),
        )


def _minimizer_positions(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of each sliding window's leftmost minimum, comparing the upper 32 bits."""
    minima = hashes >> np.uint64(32) << np.uint64(32) | np.arange(
        len(hashes), dtype=np.uint64
    )
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        minima = np.minimum(minima[:-step], minima[step:])
        current_size += step
    return minima.astype(np.uint32)


def _with_passage_words(passages: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the ``words`` of each passage, extracted from the document that it references."""
    passage_schema = passages.drop(*KEY_COLUMNS).schema
    passages_by_doc = passages.groupBy(*KEY_COLUMNS).agg(
        F.collect_list(F.struct(*passage_schema.names)).alias("passages")
    )

    def extract_words(rows: batches.Batches) -> Iterator[batches.Columns]:
        for batch in batches.slice_batches(rows):
            words = Words.between_spaces(batch["text"])
            batch_passages = batch["passages"].flatten()
            doc_starts = np.repeat(
                words.offsets[:-1], batch["passages"].value_lengths().to_numpy()
            )
            passage_starts = doc_starts + batch_passages.field("start").to_numpy()
            lengths = batch_passages.field("length").to_numpy()
            yield *batch_passages.flatten(), words.joined(passage_starts, lengths)

    # Duplicate rows would each emit the passage. It is flagged as repeated, so one copy is enough.
    source_docs = (
        texts.join(passages_by_doc, KEY_COLUMNS)
        .dropDuplicates(KEY_COLUMNS)
        .select("text", "passages")
    )
    return batches.transform(
        source_docs, extract_words, f"{passage_schema.toDDL()}, words string"
    )


def _remove_spans(rows: pa.StructArray) -> batches.Columns:
    """Remove the words in ``spans``, a flat list of alternating start and exclusive end positions."""
    words = Words.between_spaces(rows.field("text"))
    bounds, offsets = arrays.from_list_array(rows.field("spans"))
    bounds = bounds + np.repeat(words.offsets[:-1], np.diff(offsets))
    start_counts, end_counts = (
        np.bincount(bounds[i::2], minlength=len(words.starts) + 1) for i in (0, 1)
    )
    removed_indices = np.flatnonzero(np.cumsum(start_counts - end_counts))

    doc_indices = words.offsets.searchsorted(removed_indices, "right") - 1
    run_offsets = arrays.run_offsets(
        doc_indices, removed_indices - np.arange(len(removed_indices))
    )
    span_starts = removed_indices[run_offsets[:-1]]
    lengths = np.diff(run_offsets)
    doc_indices = doc_indices[run_offsets[:-1]]
    span_offsets = span_starts.searchsorted(words.offsets)
    relative_starts = span_starts - words.offsets[doc_indices]
    spans = pa.StructArray.from_arrays([relative_starts, lengths], ["start", "length"])

    text_ends = words.text_starts[1:] - 1
    next_word_starts = np.append(words.starts, len(words.data))[span_starts + lengths]
    removed_bytes = (
        np.minimum(next_word_starts, text_ends[doc_indices]) - words.starts[span_starts]
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[arrays.concat_ranges(words.starts[span_starts], removed_bytes)] = (
        keep_mask[text_ends]
    ) = False
    remaining_bytes = (
        np.diff(words.text_starts) - 1 - arrays.row_sums(removed_bytes, span_offsets)
    )
    return (
        arrays.to_string_array(
            words.data[keep_mask], arrays.lengths_to_offsets(remaining_bytes)
        ),
        words.counts,
        arrays.row_sums(lengths, span_offsets),
        arrays.to_list_array(spans, span_offsets),
    )
