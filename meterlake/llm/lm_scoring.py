"""Score documents by likelihood under corpus-trained language models to measure typicality."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm import arrays, batches, context_mixing, corpus
from meterlake.sources import workspace

# Limits for the broadcast word-count table: number of words and bytes per word.
MAX_COMMON_WORDS = 1 << 19
_COMMON_WORD_BYTES = 48
# Maximum number of events in the broadcast code-length table, at 16 bytes each.
MAX_COMMON_EVENTS = 1 << 21
# Words are never empty, so the empty string is safe to use as the end-of-text token.
_END_TOKEN = ""
# Large slices amortise lookups: each distinct event and word is looked up once per slice.
_SLICE_SIZE = 6 * batches.SLICE_SIZE

_PARTIAL_SCORE_SCHEMA = (
    "n_tokens bigint, n_known bigint, log_counts double, rare_words array<string>, "
    "bits double, n_bytes bigint"
)


def score(
    docs: DataFrame,
    is_training: Column,
    keep: Sequence[str] = ("doc_id",),
    common_words: int = MAX_COMMON_WORDS,
    table_bits: tuple[int, ...] | None = None,
    common_events: int = MAX_COMMON_EVENTS,
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then score the full ``text`` of every row.

    Tokens are the ASCII-lowercased words plus one end-of-text token. Returns one row per input row,
    with the columns in ``keep`` and:

    - ``score``: the log10 probability under the context-mixing model, and ``bits_per_byte``;
    - ``base_score``: the log10 probability under a baseline unigram model with add-one smoothing;
    - ``n_tokens``, ``n_known`` (those seen in training) and ``train_tokens`` (the training total).

    A null text is treated as empty and has only the end token. A null ``is_training`` is treated as
    false. Duplicate rows are each used for training and each scored. Without training rows a byte
    costs eight bits and ``base_score`` is 0. Result columns replace kept columns of the same name.

    Word counts are exact. Counts for the top ``common_words`` words are broadcast; the remaining
    words are too rare to cause skew and use a shuffle join. Context counts are also exact: code
    lengths for the top ``common_events`` events are broadcast and the rest are joined. If
    ``table_bits`` is given, contexts are instead counted approximately in hash tables of those sizes.
    """
    is_training = F.coalesce(is_training, F.lit(False)).alias("is_training")
    input_df = docs.select(
        F.struct(*keep).alias("kept"), is_training, corpus.text().alias("text")
    )
    with workspace.staging(docs.sparkSession) as stage:
        if table_bits is None:
            events = context_mixing.compute_surprisals(input_df, stage)
            top_events = corpus.most_frequent(events, "seen", common_events)
            model = context_mixing.SurprisalTable.of(top_events)
            schema = f"{_PARTIAL_SCORE_SCHEMA}, rare_events array<bigint>"
        else:
            model = context_mixing.fit(
                input_df.filter("is_training").select("text"), stage, table_bits
            )
            schema = _PARTIAL_SCORE_SCHEMA
        vocabulary = stage(_build_vocabulary(input_df))
        n_train_tokens, vocab_size, n_end_tokens = vocabulary.agg(
            F.coalesce(F.sum("trained"), F.lit(0)),
            F.count_if(F.col("trained") > 0),
            F.coalesce(
                F.sum(F.when(F.col("word") == _END_TOKEN, F.col("trained"))), F.lit(0)
            ),
        ).first()
        short_words = vocabulary.filter(F.octet_length("word") <= _COMMON_WORD_BYTES)
        top_words = (
            corpus.most_frequent(short_words, "seen", common_words)
            .drop("seen")
            .toArrow()
        )
        broadcast_state = docs.sparkSession.sparkContext.broadcast(
            (model, top_words.combine_chunks())
        )

        partial_scores = batches.with_computed_columns(
            input_df,
            F.col("text"),
            lambda texts: _score_batch(*broadcast_state.value, texts),
            schema,
            _SLICE_SIZE,
        )
        partial_scores = stage(
            partial_scores.drop("text").withColumn(
                "row", F.monotonically_increasing_id()
            )
        )
        rare_word_stats = (
            partial_scores.select("row", F.explode("rare_words").alias("word"))
            .join(vocabulary.filter(F.col("trained") > 0), "word")
            .groupBy("row")
            .agg(
                F.count("*").alias("rare"),
                F.sum(F.log10(F.col("trained") + 1)).alias("rare_logs"),
            )
        )
        log_counts = (
            F.col("log_counts") + F.col("rare_logs") + math.log10(n_end_tokens + 1)
        )
        result_columns = {
            "n_tokens": F.col("n_tokens"),
            "n_known": F.col("n_known") + F.col("rare") + int(n_end_tokens > 0),
            "train_tokens": F.lit(n_train_tokens).cast("bigint"),
            "base_score": log_counts
            - F.col("n_tokens") * math.log10(n_train_tokens + vocab_size + 1),
            "score": -F.col("bits") * math.log10(2),
            "bits_per_byte": F.col("bits") / F.col("n_bytes"),
        }
        columns = {name: F.col("kept")[name] for name in keep} | result_columns
        scored = partial_scores.join(rare_word_stats, "row", "left").fillna(
            0, ["rare", "rare_logs"]
        )
        if table_bits is None:
            rare_event_bits = (
                partial_scores.select("row", F.explode("rare_events").alias("event"))
                .join(events, "event")
                .groupBy("row")
                .agg(F.sum("bits").alias("rare_bits"))
            )
            scored = scored.join(rare_event_bits, "row", "left").fillna(
                0, ["rare_bits"]
            )
            scored = scored.withColumn("bits", F.col("bits") + F.col("rare_bits"))
        return workspace.stage(
            scored.select(*(c.alias(name) for name, c in columns.items()))
        )


def _build_vocabulary(df: DataFrame) -> DataFrame:
    """Count each token in all texts (``seen``) and in the training texts (``trained``)."""

    def count_tokens(record_batches: batches.Batches) -> Iterator[batches.Columns]:
        for batch in batches.slice_batches(record_batches, size=2 * _SLICE_SIZE):
            words = context_mixing.tokenize(batch["text"])
            is_training = batch["is_training"].to_numpy(zero_copy_only=False)
            encoded = words.strings().dictionary_encode()
            codes = encoded.indices.to_numpy()
            n_distinct = len(encoded.dictionary)
            train_counts = np.bincount(
                codes[np.repeat(is_training, words.counts)], minlength=n_distinct
            )
            yield encoded.dictionary, np.bincount(codes), train_counts
            yield [_END_TOKEN], [len(batch)], [is_training.sum()]

    schema = "word string, seen bigint, trained bigint"
    partial_counts = batches.transform(
        df.select("is_training", "text"), count_tokens, schema
    )
    return partial_counts.groupBy("word").agg(
        *(F.sum(name).alias(name) for name in ("seen", "trained"))
    )


def _score_batch(
    model: context_mixing.Model | context_mixing.SurprisalTable,
    top_words: pa.Table,
    texts: pa.Array,
) -> batches.Columns:
    words = context_mixing.tokenize(texts)
    encoded = words.strings().dictionary_encode()
    codes = encoded.indices.to_numpy()
    table_indices = arrays.lookup_indices(encoded.dictionary, top_words["word"])
    train_counts = np.append(top_words["trained"].to_numpy(), 0)[table_indices]
    rare_indices = np.flatnonzero((table_indices < 0)[codes])
    return (
        words.counts + 1,
        arrays.row_sums((train_counts > 0)[codes], words.offsets, np.int64),
        arrays.row_sums(np.log10(train_counts + 1)[codes], words.offsets),
        arrays.to_list_array(
            encoded.dictionary.take(codes[rare_indices]),
            rare_indices.searchsorted(words.offsets),
        ),
        *model.code_lengths(words),
    )
