"""Tests for language-model scoring: a brute-force unigram check and context-mixing properties."""

import math
import random
import string
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meterlake.llm import context_mixing, lm_scoring, queries
from meterlake.sources import workspace
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    lowercase_ascii,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, values

SMALL_TABLE_BITS = (12, 14, 16, 16, 17)


def fit_model(spark, partitions):
    texts = create_documents_df(
        spark, [(n, generate_text(n, 300)) for n in range(20)], partitions
    ).select("text")
    with workspace.staging(spark) as stage:
        return context_mixing.fit(texts, stage, SMALL_TABLE_BITS)


@pytest.fixture(scope="module")
def model(spark):
    return fit_model(spark, partitions=3)


def bits_per_byte(model, *texts):
    bits, n_bytes = model.code_lengths(context_mixing.tokenize(pa.array(texts)))
    return list(bits / n_bytes)


def test_base_score_matches_unigram_formula_for_common_and_rare_words(spark):
    rows = EDGE_CASE_DOCUMENTS + [
        (1, "The cat the CAT É é"),
        (2, "the dog sat"),
        (4, "unseen " * 50),
    ]
    tokenized_docs = [[*words_of(lowercase_ascii(text)), None] for _, text in rows]
    counts = Counter(
        token
        for (doc_id, _), tokens in zip(rows, tokenized_docs)
        if doc_id and doc_id % 2
        for token in tokens
    )
    smoothed_total = counts.total() + len(counts) + 1
    expected = [
        (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            math.fsum(
                math.log10((counts[token] + 1) / smoothed_total) for token in tokens
            ),
        )
        for (doc_id, _), tokens in zip(rows, tokenized_docs)
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    scored = lm_scoring.score(
        docs, F.col("doc_id") % 2 != 0, ("doc_id", "score"), 50, SMALL_TABLE_BITS
    )
    columns = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score")
    assert_same_rows(values(scored, *columns), expected)
    assert all(-math.inf < score < 0 for (score,) in values(scored, "score"))
    assert len(set(values(scored.filter("n_tokens = 1"), "score"))) == 1


@pytest.mark.parametrize("before", [b"kalo ", b"\n\n\n\n\n", b"#?!@~"])
def test_next_byte_probabilities_sum_to_one(model, before):
    events = np.frombuffer(
        b"".join(b"\0\0" + before + bytes([n]) for n in range(256)), "<u8"
    )
    assert (2 ** -model.bits(events)).sum() == pytest.approx(1, abs=1e-4)


def test_in_domain_text_compresses_better_than_reversed_text(model):
    text = generate_text("held out", 300)
    in_domain_bpb, reversed_bpb = bits_per_byte(model, text, text[::-1])
    assert in_domain_bpb < 2.2 and reversed_bpb > 2 * in_domain_bpb


def test_online_learning_improves_on_uniform_initial_weights(model):
    initial_model = replace(model, parameters=context_mixing.initial_parameters())
    text = generate_text("held out", 2000)
    assert bits_per_byte(model, text) < bits_per_byte(initial_model, text)


def test_score_is_independent_of_batch_case_and_whitespace(model):
    _, batched_bpb, reformatted_bpb = bits_per_byte(
        model, "other", "kalo mi", "\n KALO \t mi "
    )
    assert (
        bits_per_byte(model, "kalo mi")
        == pytest.approx([batched_bpb])
        == [reformatted_bpb]
    )


def test_model_is_independent_of_partitioning(spark, model):
    assert np.array_equal(fit_model(spark, partitions=1).parameters, model.parameters)


@pytest.mark.parametrize("rows", [[], [(1, "two words")]], ids=len)
def test_untrained_model_scores_eight_bits_per_byte(spark, rows):
    scored = lm_scoring.score(
        create_documents_df(spark, rows), F.lit(False), table_bits=SMALL_TABLE_BITS
    )
    actual = values(scored, "n_known", "train_tokens", "base_score", "bits_per_byte")
    assert actual == [(0, 0, 0.0, pytest.approx(8))] * len(rows)


def test_unseen_contexts_do_not_collide_with_training_contexts(spark):
    # Train on random text with enough contexts for several shards, then score
    # permutations of letters that are absent from the training data.
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices(string.ascii_lowercase, k=25_000))) for n in range(10)
    ]
    letters = "βγδεζηθικλμνξοπρστυφχψω"
    rows += [
        (-n, "α" + "".join(rng.sample(letters, len(letters)))) for n in range(1, 9)
    ]
    scored = lm_scoring.score(create_documents_df(spark, rows), F.col("doc_id") >= 0)
    scores = [score for (score,) in values(scored.filter("doc_id < 0"), "score")]
    assert scores == pytest.approx([scores[0]] * 8, rel=1e-6)


@pytest.mark.parametrize("order", range(1, 6))
def test_exact_counts_match_brute_force_bit_counts(order):
    data = f"{generate_text('counted', 200)} é日本 \x00".encode() + b"\xff" * 7
    ngrams = [data[i : i + 6] for i in range(len(data) - 5)]
    frequencies = np.arange(len(ngrams)) % 3
    context_bit_pairs = [(ngram[5 - order : 5], f"{ngram[5]:08b}") for ngram in ngrams]
    counts = Counter()
    for (context, bits), frequency in zip(context_bit_pairs, frequencies):
        counts.update({(context, bits[:end]): frequency for end in range(1, 9)})
    events = np.frombuffer(b"".join(b"\0\0" + ngram for ngram in ngrams), "<u8")
    event_counts = pa.table({"event": events.view(np.int64), "times": frequencies})
    actual_counts, indices = context_mixing._ContextCounts.of(
        event_counts, order
    ).look_up(events)
    assert actual_counts[:, indices].tolist() == [
        [
            [counts[context, bits[:end] + bit] for bit in "01"]
            for context, bits in context_bit_pairs
        ]
        for end in range(8)
    ]


def test_join_and_broadcast_lookups_give_same_scores(spark):
    docs = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_DOCUMENTS))
    is_training = F.col("doc_id") % 2 != 0
    join_scores, broadcast_scores = (
        values(
            lm_scoring.score(docs, is_training, common_events=limit), "doc_id", "score"
        )
        for limit in (50, lm_scoring.MAX_COMMON_EVENTS)
    )
    assert len(join_scores) == len(EDGE_CASE_DOCUMENTS)
    assert_same_rows(join_scores, broadcast_scores)


@pytest.mark.parametrize("rows", [[], [(1, "two words")]], ids=len)
def test_untrained_exact_count_model_scores_eight_bits_per_byte(spark, rows):
    scored = lm_scoring.score(create_documents_df(spark, rows), F.lit(False))
    assert values(scored, "bits_per_byte") == [(pytest.approx(8),)] * len(rows)


def test_held_out_documents_compress_nearly_as_well_as_training_documents(
    spark, sample_dir
):
    scores = queries.language_model_scores(spark, sample_dir)
    dtypes = [dtype for _, dtype in scores.dtypes]
    assert dtypes == ["bigint", "boolean"] + 3 * ["bigint"] + 3 * ["double"]
    (_, train_bpb), (_, held_out_bpb) = values(
        scores.groupBy("held_out").avg("bits_per_byte")
    )
    assert train_bpb < held_out_bpb < 1.25 * train_bpb < 4
