"""Tests for language identification: held-out accuracy and a naive Bayes reference."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from meterlake.llm import language_id, queries
from meterlake.queries.inputs import table
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, values

LABELLED_DOCUMENTS = [
    (1, "The cat, the hat", "en"),
    (2, "that one", "en"),
    (3, "Die Kätzin hat", "de"),
]


@pytest.fixture(scope="module")
def model(spark):
    unlabelled = [(4, "le chat", None)]
    return language_id.fit(
        with_conflicting_columns(
            create_documents_df(spark, LABELLED_DOCUMENTS + unlabelled)
        )
    )


def extract_ngrams(text):
    padded = f" {' '.join(re.findall(r'[a-zä]+', text.lower()))} "
    ngrams = (padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1))
    return [ngram for ngram in ngrams if ngram != " "]


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    result = queries.document_languages(spark, sample_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "boolean",
        "string",
        "double",
    ]
    predictions = result.filter("held_out").join(
        table(spark, sample_dir, "documents"), "doc_id"
    )
    assert (
        predictions.agg(
            F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
        ).first()[0]
        > 0.98
    )


def test_score_matches_naive_bayes_posterior(spark, model):
    counts = {"de": Counter(), "en": Counter()}
    for _, text, lang in LABELLED_DOCUMENTS:
        counts[lang].update(extract_ngrams(text))
    smoothing_mass = 0.1 * (len(counts["de"] + counts["en"]) + 1)

    def compute_unnormalised_posterior(lang, prior):
        likelihoods = (
            (counts[lang][ngram] + 0.1) / (counts[lang].total() + smoothing_mass)
            for ngram in extract_ngrams("HAT!")
        )
        return prior * math.prod(likelihoods) ** (1 / 3)

    english = compute_unnormalised_posterior("en", 2 / 3)
    german = compute_unnormalised_posterior("de", 1 / 3)
    evidence = english + german + 1e-3 * 2 ** (-17 * len(extract_ngrams("HAT!")) / 3)
    row = language_id.identify_language(
        create_documents_df(spark, [(1, "HAT!", "de")]), model
    ).first()
    assert (row.lang_pred, row.score) == ("en", pytest.approx(english / evidence))


def test_only_texts_without_letters_are_undetermined(spark, model):
    result = language_id.identify_language(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_DOCUMENTS)), model
    )
    assert_columns_preserved(result, replaced=["lang_pred", "score"])
    rows = result.collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS)
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred != "und") == (0.5 <= row.score <= 1) == has_letter


def test_breaks_ties_alphabetically(spark):
    docs = create_documents_df(spark, [(1, "same", "nl"), (1, "same", "af")])
    predictions = language_id.identify_language(docs, language_id.fit(docs))
    assert values(predictions, "lang_pred", "score") == [("af", pytest.approx(0.5))] * 2


def test_filter_keeps_rows_in_requested_languages_unchanged(spark, model):
    docs = with_conflicting_columns(
        create_documents_df(spark, [*LABELLED_DOCUMENTS, (4, "42"), (5, None)])
    )
    assert values(language_id.filter_by_language(docs, model), "doc_id") == [
        (1,),
        (2,),
        (3,),
    ]
    german_docs = language_id.filter_by_language(docs, model, languages=["de"])
    assert german_docs.collect() == docs.filter("doc_id = 3").collect()


def test_filter_drops_script_unseen_in_training(spark):
    docs = create_documents_df(
        spark,
        [
            (1, generate_text(1, 5000), "xx"),
            (2, generate_text(2, 9)),
            (3, "слова и ещё слова"),
        ],
    )
    filtered_docs = language_id.filter_by_language(docs, language_id.fit(docs))
    assert values(filtered_docs, "doc_id") == [(1,), (2,)]


def test_model_fitted_on_empty_input_predicts_undetermined(spark):
    empty_df = create_documents_df(spark, [])
    docs = create_documents_df(spark, [(1, "word"), (2, "7")])
    model = language_id.fit(empty_df)
    assert language_id.identify_language(empty_df, model).collect() == []
    assert (
        values(language_id.identify_language(docs, model), "lang_pred", "score")
        == [("und", 0.0)] * 2
    )
    assert values(language_id.filter_by_language(docs, model), "doc_id") == [(1,)]


def test_prediction_avoids_shuffle_and_prunes_columns(spark, sample_dir, model):
    predictions = language_id.identify_language(
        table(spark, sample_dir, "documents"), model
    )
    plan = get_physical_plan(predictions.select("doc_id", "score"))
    assert "Exchange" not in plan and "struct<doc_id:bigint,text:string>" in plan
