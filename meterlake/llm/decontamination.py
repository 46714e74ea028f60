"""Detect documents that contain verbatim or paraphrased benchmark items.

Documents and items are split into overlapping passages. Latent semantic retrieval generates
candidate pairs by cosine similarity, and two lexical checks verify them. An item passage has leaked
if most of its words appear in the document in the same order, or if half of them do and the item's
answer follows. A long contiguous quote from the passage also counts as a leak.

The words surrounding a copy can make its cosine similarity arbitrarily low, so an inverted index of
the items' words adds every pair with enough shared words to pass a check. The detected leaks are
the same as those of an exhaustive pairwise comparison.

Items are processed in blocks of bounded size, each with its own latent space, so memory use and
recall do not depend on the benchmark size. Each block scans the corpus twice.
"""

from __future__ import annotations

import dataclasses
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions import frames
from meterlake.llm import arrays, batches, corpus, latent_space
from meterlake.llm.corpus import KEY_COLUMNS
from meterlake.llm.latent_space import STRIDE, WIDTH, Passages, TfIdf, Vocabulary
from meterlake.llm.words import Words
from meterlake.schema import to_ddl
from meterlake.sources import workspace

# An item without an answer is treated as a cloze task, with its last words as the answer.
_CLOZE_WORDS = 4
# Number of passage pairs per batch for cosine scoring and for word comparison.
_SCORE_BATCH_SIZE = 1 << 19
_COMPARE_BATCH_SIZE = 1 << 11
# Exceeds the floating-point error in a sum of a passage's normalized weights.
_ROUNDING_TOLERANCE = 1e-4

_LEAK_FIELDS = {
    "key_id": "bigint",
    "key_hash": "bigint",
    "doc_id": "bigint",
    "item_id": "bigint",
    "start": "int",
    "cosine": "double",
    "overlap": "double",
    "has_answer": "boolean",
}


@dataclasses.dataclass(frozen=True)
class Settings:
    """Candidate retrieval settings and leak detection thresholds."""

    rank: int = 128
    block_passages: int = 1024
    # Pairs below this cosine are still checked, unless they share too few words to be a leak.
    min_cosine: float = 0.2
    # Fraction of a passage's words in the longest common subsequence, without and with the answer.
    min_overlap: float = 0.65
    min_overlap_with_answer: float = 0.5
    # A passage with fewer words than this must match in full.
    min_common_words: int = 8
    # Fraction of a passage's weight that must match, so stop words alone cannot flag a leak.
    min_weight: float = 0.4
    # This many consecutive matching words, up to a passage's 32, are a leak regardless of overlap.
    min_quoted_words: int = 13

    def is_leak(self, num_common: int, num_words: int, has_answer: bool) -> bool:
        """Return whether a common subsequence is long enough for a passage of ``num_words`` words."""
        threshold = self.min_overlap_with_answer if has_answer else self.min_overlap
        return (
            num_common >= min(self.min_common_words, num_words)
            and num_common / num_words >= threshold
        )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return one row per document and leaked item, with evidence from their best passage pair.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. The result has ``doc_id``,
    ``item_id``, ``start`` (the word offset of the document passage), its ``cosine`` and ``overlap``
    with the item passage, and ``has_answer``. Ties on overlap go to the earliest passage.

    Documents and items whose text is null or has no words never match. Null ids are preserved.
    Duplicate rows produce a single result, and other columns are ignored.
    """
    return _compute_leaks(docs, benchmark, settings).drop(*KEY_COLUMNS)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Add ``contaminated``, sorted ``item_ids`` and the maximum ``overlap`` (or 0) to every row.

    Existing columns with these names are replaced. See :func:`find_leaks` for nulls and duplicates.
    """
    leaks = _compute_leaks(docs, benchmark, settings).groupBy(*KEY_COLUMNS)
    leaks = leaks.agg(
        F.collect_set("item_id").alias("items"), F.max("overlap").alias("overlap")
    )
    keyed_docs = docs.select(*corpus.key_columns(), F.struct("*").alias("row"))
    result_columns = {
        "contaminated": F.col("overlap").isNotNull(),
        "item_ids": F.sort_array(F.coalesce("items", F.array())),
        "overlap": F.coalesce("overlap", F.lit(0.0)),
    }
    return corpus.unpack_row(
        keyed_docs.join(workspace.stage(leaks), KEY_COLUMNS, "left"), result_columns
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Drop the rows in which :func:`find_leaks` detects a leak, leaving the rest unchanged."""
    contaminated_keys = _compute_leaks(docs, benchmark, settings).select(*KEY_COLUMNS)
    keyed_docs = docs.select(*corpus.key_columns(), F.struct("*").alias("row"))
    return keyed_docs.join(contaminated_keys, KEY_COLUMNS, "anti").select("row.*")


def lcs_length(first: Sequence[int], second: Sequence[int]) -> int:
    """Return the longest common subsequence length, storing each DP row in one integer bitmask."""
    position_masks: dict[int, int] = {}
    for position, word in enumerate(first):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    unmatched = full_mask = (1 << len(first)) - 1
    for word in second:
        if matches := unmatched & position_masks.get(word, 0):
            unmatched = (unmatched + matches | unmatched - matches) & full_mask
    return len(first) - unmatched.bit_count()


def _has_consecutive_matches(is_equal: np.ndarray, min_length: int) -> np.ndarray:
    """Return whether each word equality matrix has ``min_length`` consecutive matches."""
    run_length = 1
    while run_length < min_length:
        step = min(run_length, min_length - run_length)
        is_equal = is_equal[:, :-step, :-step] & is_equal[:, step:, step:]
        run_length += step
    return is_equal.any(axis=(1, 2))


def _compute_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: Settings
) -> DataFrame:
    spark = docs.sparkSession
    texts = docs.select(
        *corpus.key_columns(),
        F.col("doc_id").cast("bigint"),
        corpus.text().alias("text"),
    )
    with workspace.staging(spark) as stage:
        items = stage(_item_passages(benchmark))
        idf_weights = latent_space.compute_idf(texts.select("text"))
        num_blocks = math.ceil(items.count() / settings.block_passages)
        leak_dfs = [frames.from_rows(spark, _LEAK_FIELDS)]
        for block_id in range(num_blocks):
            block = items.filter(
                F.pmod(F.xxhash64(*items.columns), num_blocks) == block_id
            )
            block = (
                block.withColumn("order", F.xxhash64("words"))
                .toArrow()
                .sort_by("order")
            )
            if len(block):
                leak_dfs.append(
                    stage(
                        _PassageIndex.of(block, texts, idf_weights, settings).search(
                            texts
                        )
                    )
                )

        sort_key = F.struct("overlap", -F.col("start"), "has_answer", "cosine")
        evidence = F.max_by(
            F.struct("start", "cosine", "overlap", "has_answer"), sort_key
        )
        best_matches = (
            frames.union_by_name(leak_dfs)
            .groupBy(*KEY_COLUMNS, "doc_id", "item_id")
            .agg(evidence.alias("best"))
        )
        return workspace.stage(
            best_matches.select(*KEY_COLUMNS, "doc_id", "item_id", "best.*")
        )


def _item_passages(benchmark: DataFrame) -> DataFrame:
    """Return each item's distinct passages, with the word count from passage start to item end."""

    def split_passages(rows: batches.Batches) -> Iterator[batches.Columns]:
        for batch in batches.slice_batches(rows):
            passages = Passages.of_texts(batch["text"])
            texts, answers = (_word_lists(batch[name]) for name in ("text", "answer"))
            answers = [
                answer_words or text[-_CLOZE_WORDS:]
                for text, answer_words in zip(texts, answers)
            ]
            yield (
                batch["item_id"].take(passages.owners),
                passages.words().view(np.int64).tolist(),
                np.array(list(map(len, texts)))[passages.owners] - passages.starts,
                [answers[text_index] for text_index in passages.owners],
            )

    answer = corpus.text("answer") if "answer" in benchmark.columns else F.lit("")
    items = benchmark.select(
        "item_id", corpus.text().alias("text"), answer.alias("answer")
    )
    schema = "item_id bigint, words array<bigint>, words_left int, answer array<bigint>"
    return batches.transform(items, split_passages, schema).distinct()


def _word_lists(texts: pa.Array) -> list[list[int]]:
    words = Words.normalised(texts)
    return arrays.to_list_array(
        words.hashes().view(np.int64), words.offsets
    ).to_pylist()


@dataclasses.dataclass(frozen=True)
class _Postings:
    """An inverted index from term column to passages (``items``) and normalized weights (``shares``).

    A leak matches either ``min_weight`` of a passage or a quoted span, so the smaller of the two
    weights is a lower bound. The most common words, up to half of that bound, are assumed to match
    every text and are not indexed. Indexed words must supply the remaining weight, ``needed``.
    """

    offsets: np.ndarray
    items: np.ndarray
    shares: np.ndarray
    needed: np.ndarray

    @classmethod
    def of(
        cls, words: np.ndarray, vocabulary: Vocabulary, settings: Settings
    ) -> _Postings:
        terms, span_length = latent_space.term_buckets(words), settings.min_quoted_words
        weights = vocabulary.weights[terms].astype(float)
        weights /= np.maximum(weights.sum(axis=1, keepdims=True), 1e-9)
        lower_bounds = np.full(len(words), float(settings.min_weight))
        for end in range(span_length, WIDTH + 1):
            span_weights = weights[:, end - span_length : end].sum(axis=1)
            np.minimum(
                lower_bounds,
                span_weights,
                out=lower_bounds,
                where=words[:, end - 1] > 0,
            )

        sort_order = weights.argsort(axis=1)
        terms, weights = (
            np.take_along_axis(values, sort_order, axis=1)
            for values in (terms, weights)
        )
        is_indexed = weights.cumsum(axis=1) > lower_bounds[:, None] / 2
        thresholds = (
            lower_bounds - weights.sum(axis=1, where=~is_indexed) - _ROUNDING_TOLERANCE
        )
        columns = vocabulary.columns[terms[is_indexed]].astype(np.int64)
        flat_indices = columns * len(words) + is_indexed.nonzero()[0]
        flat_indices, inverse = np.unique(flat_indices, return_inverse=True)
        columns, item_rows = np.divmod(flat_indices, len(words))
        offsets = columns.searchsorted(np.arange(len(vocabulary.terms) + 1))
        return cls(
            offsets, item_rows, np.bincount(inverse, weights[is_indexed]), thresholds
        )

    def may_leak(
        self, passages: Passages, chunk: slice, vocabulary: Vocabulary
    ) -> np.ndarray:
        """Return a (chunk passages, item passages) mask, false only where lexical checks must fail."""
        first_strides = passages.firsts[chunk]
        num_items = len(self.needed)
        strides = passages.strides[first_strides[0] - 1 : first_strides[-1] + 3]
        columns = vocabulary.columns.take(latent_space.term_buckets(strides)).ravel()
        in_vocab = np.flatnonzero(columns >= 0)
        columns = columns[in_vocab]
        lengths = np.diff(self.offsets).take(columns)
        posting_indices = arrays.concat_ranges(self.offsets.take(columns), lengths)
        flat_indices = np.repeat(
            in_vocab // STRIDE * num_items, lengths
        ) + self.items.take(posting_indices)
        matched_weights = np.zeros((len(strides), num_items), np.float32)
        np.add.at(
            matched_weights.ravel(),
            flat_indices,
            self.shares.take(posting_indices).astype(np.float32),
        )
        # The checks cover four strides: the passage's two, plus one on each side.
        matched_weights = matched_weights[:-1] + matched_weights[1:]
        meets_threshold = matched_weights[:-2] + matched_weights[
            2:
        ] >= self.needed.astype(np.float32)
        return meets_threshold[first_strides - first_strides[0]]


@dataclasses.dataclass(frozen=True)
class _PassageIndex:
    """Latent vectors and an inverted index for one block of item passages."""

    items: pa.Table
    words: np.ndarray
    vocabulary: Vocabulary
    basis: np.ndarray
    vectors: np.ndarray
    postings: _Postings
    settings: Settings

    @classmethod
    def of(
        cls,
        items: pa.Table,
        texts: DataFrame,
        idf_weights: np.ndarray,
        settings: Settings,
    ) -> _PassageIndex:
        words = items["words"].combine_chunks().flatten().to_numpy().view(np.uint64)
        passages = Passages.of_words(words.reshape(-1, WIDTH))
        vocabulary = Vocabulary.of(passages, idf_weights)
        corpus_texts = texts.select("text")
        _, basis = latent_space.singular_vectors(
            corpus_texts, passages, vocabulary, settings.rank
        )
        vectors = TfIdf(passages, vocabulary).times(basis)
        # Compensate for the norm lost in projection, so that a passage has cosine 1 with itself.
        vectors /= np.maximum((vectors**2).sum(axis=1, keepdims=True), 1e-9)
        metadata = items.drop_columns("words")
        postings = _Postings.of(passages.words(), vocabulary, settings)
        return cls(
            metadata, passages.words(), vocabulary, basis, vectors, postings, settings
        )

    def search(self, texts: DataFrame) -> DataFrame:
        """Match every passage in ``texts`` against every passage in this block."""
        broadcast_index = texts.sparkSession.sparkContext.broadcast(self)

        def scan_partition(rows: batches.Batches) -> Iterator[batches.Columns]:
            for batch in batches.slice_batches(rows):
                if matches := list(
                    broadcast_index.value.leaks(Passages.of_texts(batch["text"]))
                ):
                    text_indices, *evidence = zip(*matches)
                    yield *batch.drop_columns("text").take(
                        list(text_indices)
                    ).columns, *evidence

        return batches.transform(texts, scan_partition, to_ddl(_LEAK_FIELDS))

    def leaks(self, passages: Passages) -> Iterator[tuple]:
        """Yield the candidates that pass the lexical checks, each prefixed with its text index."""
        settings = self.settings
        for doc_rows, item_rows, cosines in self._candidates(passages):
            doc_words = passages.words(doc_rows, margin=1)
            item_words = self.words[item_rows]
            is_equal = (item_words[:, :, None] == doc_words[:, None, :]) & (
                item_words[:, :, None] > 0
            )
            is_quoted = _has_consecutive_matches(is_equal, settings.min_quoted_words)
            weights = self.vocabulary.weights[latent_space.term_buckets(item_words)]
            matched_weights = (weights * is_equal.any(axis=2)).sum(
                axis=1
            ) / weights.sum(axis=1)
            for i in np.flatnonzero(
                is_quoted | (matched_weights >= settings.min_weight)
            ):
                unpadded_words = item_words[i][item_words[i] > 0].tolist()
                num_common = lcs_length(unpadded_words, doc_words[i].tolist())
                has_answer = self._has_answer(passages, doc_rows[i], item_rows[i])
                if is_quoted[i] or settings.is_leak(
                    num_common, len(unpadded_words), has_answer
                ):
                    item_id = self.items["item_id"][item_rows[i]].as_py()
                    evidence = (
                        min(float(cosines[i]), 1.0),
                        num_common / len(unpadded_words),
                        has_answer,
                    )
                    yield passages.owners[doc_rows[i]], item_id, passages.starts[
                        doc_rows[i]
                    ], *evidence

    def _candidates(self, passages: Passages) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield bounded batches of candidate pairs: document and item passage indices, and cosines."""
        doc_vectors = TfIdf(passages, self.vocabulary).times(self.basis)
        for chunk in arrays.chunk_by_size(
            np.full(len(doc_vectors), len(self.vectors)), _SCORE_BATCH_SIZE
        ):
            cosines = (doc_vectors[chunk] @ self.vectors.T).ravel()
            may_leak = self.postings.may_leak(passages, chunk, self.vocabulary).ravel()
            candidates = np.flatnonzero(
                (cosines >= self.settings.min_cosine) | may_leak
            )
            for flat_indices in np.split(
                candidates,
                range(_COMPARE_BATCH_SIZE, len(candidates), _COMPARE_BATCH_SIZE),
            ):
                doc_rows, item_rows = np.divmod(flat_indices, len(self.vectors))
                yield doc_rows + chunk.start, item_rows, cosines[flat_indices]

    def _has_answer(self, passages: Passages, doc_row: int, item_row: int) -> bool:
        """Return whether the answer appears in the item's span or within a passage length after it."""
        answer = self.items["answer"][item_row].values.to_numpy()
        window_size = (
            self.items["words_left"][item_row].as_py() + len(answer) + 2 * WIDTH
        )
        last_passage = (
            passages.owners.searchsorted(passages.owners[doc_row], "right") - 1
        )
        remaining_strides = passages.strides[
            passages.firsts[doc_row] - 1 : passages.firsts[last_passage] + 2
        ]
        return answer.tobytes() in remaining_strides.ravel()[:window_size].tobytes()
