"""Tests for the toxicity classifier. Harmless placeholder words stand in for toxic terms."""

from dataclasses import astuple, replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meterlake.llm import queries, text_cnn, toxicity
from meterlake.llm.text_cnn import EncodedTexts
from meterlake.queries.inputs import table
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import values


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


def pad_with_random_text(seed, words):
    return f"{generate_text(seed, 20)} {words} {generate_text(-seed - 1, 20)}"


def test_held_out_toxic_documents_score_higher(spark, sample_dir):
    result = queries.toxicity_scores(spark, sample_dir)
    assert [dtype for _, dtype in result.dtypes[:4]] == [
        "bigint",
        "boolean",
        "double",
        "int",
    ]
    rows = (
        result.filter("held_out")
        .join(table(spark, sample_dir, "labels"), "doc_id")
        .collect()
    )
    toxic_scores, non_toxic_scores = (
        np.array([row.score for row in rows if row.toxic == label]) for label in (1, 0)
    )
    assert (toxic_scores[:, None] > non_toxic_scores).mean() > 0.85
    assert np.mean([row.predicted == row.toxic for row in rows]) > 0.93
    assert all(row.predicted == (row.score >= 0.7) for row in rows)


def test_wide_filters_learn_word_order():
    texts = EncodedTexts.of(
        pa.array(
            pad_with_random_text(n, "soggy turnip" if n % 2 else "turnip soggy")
            for n in range(700)
        )
    )
    labels = np.arange(700) % 2
    model = text_cnn.train(texts.take(np.arange(600)), labels[:600])
    assert ((model.predict(texts)[600:] > 0.5) == labels[600:]).mean() > 0.95


def test_score_accumulates_across_non_adjacent_toxic_words():
    rng = np.random.default_rng(0)
    labels = np.arange(900) % 2
    toxic_words = [f"{n:02}kale" for n in range(60)]
    word_samples = (
        rng.choice(toxic_words, 6 if label else 1, replace=False) for label in labels
    )
    texts = EncodedTexts.of(
        pa.array(" and so on ".join(["", *words, ""]) for words in word_samples)
    )
    model = text_cnn.train(texts.take(np.arange(700)), labels[:700])
    assert (
        (model.predict(texts)[700:] >= toxicity.DEFAULT_THRESHOLD) == labels[700:]
    ).mean() > 0.98


def test_false_positive_rate_is_low_with_words_unique_to_one_document():
    labels = np.arange(400) % 2
    texts = EncodedTexts.of(pa.array(f"{n:03}a {n:03}b {n:03}c" for n in range(400)))
    model = text_cnn.train(texts.take(np.arange(300)), labels[:300])
    assert (model.predict(texts)[300:] >= toxicity.DEFAULT_THRESHOLD).mean() < 0.1


def test_score_is_independent_of_other_texts_in_batch():
    model = text_cnn.train(
        EncodedTexts.of(pa.array(["kale", "turnip"] * 20)), np.arange(40) % 2
    )
    unbatched_score = model.predict(EncodedTexts.of(pa.array(["kale"])))
    assert model.predict(EncodedTexts.of(pa.array(["turnip", "kale", "turnip"])))[
        1
    ] == pytest.approx(unbatched_score)


def test_gradients_match_finite_differences():
    texts = EncodedTexts.of(pa.array([generate_text(n, 9) for n in range(4)]))
    labels = np.array([0, 1, 1, 0])
    initial_model = text_cnn.train(texts, np.zeros(4, int))
    rng = np.random.default_rng(0)
    model = text_cnn.TextCNN(
        *(weights.astype(float) for weights in astuple(initial_model))
    )
    model.embeddings[1:] = rng.standard_normal(model.embeddings[1:].shape)
    buckets, gradients = model.gradients(texts, labels)

    def compute_loss(candidate_model):
        return -np.log(np.abs(1 - labels - candidate_model.predict(texts))).sum()

    for name, gradient in zip(vars(model), gradients):
        perturbed = getattr(model, name).copy()
        perturbed[buckets if name == "embeddings" else ...] += 1e-7 * gradient
        slope = (
            compute_loss(replace(model, **{name: perturbed})) - compute_loss(model)
        ) / 1e-7
        assert slope == pytest.approx((gradient**2).sum(), rel=1e-3)


def test_handles_edge_cases_and_detects_toxic_word_at_end_of_long_text(spark):
    rows = [
        (n, pad_with_random_text(n, "turnip" if n % 4 == 0 else "")) for n in range(200)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(200)]
    labels += [(0, 0), (1, None), (None, 1), (900, 0), (905, 0), (7777, 1)]
    model = toxicity.fit(
        with_conflicting_columns(
            create_documents_df(spark, rows + EDGE_CASE_DOCUMENTS)
        ),
        create_labels_df(spark, labels),
    )

    eval_rows = [*EDGE_CASE_DOCUMENTS, (1, f"{generate_text('far', 50_000)} TURNIP!")]
    scored = toxicity.score(
        with_conflicting_columns(create_documents_df(spark, eval_rows)), model
    )
    assert_columns_preserved(scored, replaced=["score"])
    assert values(scored.filter("score >= 0.7"), "doc_id") == [(1,)]
    assert scored.filter(F.col("score").between(0, 1)).count() == len(eval_rows)
    assert len(set(values(scored.filter("doc_id IN (900, 901, 902)"), "score"))) == 1


@pytest.mark.parametrize(
    ("rows", "bounds", "share"),
    [(0, {}, 1 / 2), (9, {"sample_texts": 3}, 4 / 5), (9, {"sample_bytes": 12}, 3 / 4)],
)
def test_single_class_model_predicts_smoothed_prior_of_bounded_sample(
    spark, rows, bounds, share
):
    docs = create_documents_df(spark, [(n, f"text {n}") for n in range(rows)])
    model = toxicity.fit(
        docs, create_labels_df(spark, [(n, 1) for n in range(rows)]), **bounds
    )
    assert model.predict(EncodedTexts.of(pa.array(["anything"]))) == pytest.approx(
        [share]
    )
    assert toxicity.score(docs, model).filter("score > 0").count() == rows


def test_calibrates_thresholds_per_language(spark):
    cases = [
        ("en", 0.9, 1),
        ("en", 0.8, 0),
        ("de", 0.4, 1),
        ("de", 0.1, 0),
        (None, 0.2, 1),
    ]
    rows = [
        (n, *case)
        for n, case in enumerate(cases * 5 + [("fr", 0.7, 1), ("fr", 0.6, 0)])
    ]
    scored = spark.createDataFrame(
        rows, "doc_id bigint, lang string, score double, toxic int"
    )
    flagged = toxicity.flag_toxic(scored, toxicity.calibrate_thresholds(scored, scored))
    assert values(
        flagged.select("lang", "threshold", "toxic", "flagged").distinct()
    ) == [
        (None, 0.7, 1, False),
        ("de", 0.4, 0, False),
        ("de", 0.4, 1, True),
        ("en", 0.81, 0, False),
        ("en", 0.81, 1, True),
        ("fr", 0.7, 0, False),
        ("fr", 0.7, 1, True),
    ]
