"""Tests for benchmark contamination detection. The items and their paraphrases are synthetic."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterlake.llm import decontamination, latent_space, queries
from meterlake.llm.decontamination import Settings
from meterlake.llm.latent_space import Passages, TfIdf, Vocabulary
from meterlake.queries.inputs import table
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    create_documents_df,
    replace_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, values

QUESTION = generate_text("question", 30)
ANSWER = "forty two moons"
BENCHMARK_ITEMS = [
    (1, QUESTION, ANSWER),
    (2, generate_text("essay", 300), None),
    (3, None, None),
    (4, "?!", ""),
]


def create_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id bigint, text string, answer string")


def make_contaminated_text(seed, passage):
    return f"{generate_text(f'before {seed}', 100 + seed % 16)} {passage} {generate_text(f'after {seed}', 60)}"


def test_query_flags_exactly_the_documents_containing_a_benchmark_item(
    spark, sample_dir
):
    def load_normalised_texts(table_name):
        rows = table(spark, sample_dir, table_name).collect()
        return [
            (row[0], " ".join(re.findall(r"\w+", row.text.lower()))) for row in rows
        ]

    items = sorted(load_normalised_texts("benchmark"))
    matches = [
        (doc_id, [item_id for item_id, item in items if item in text])
        for doc_id, text in load_normalised_texts("documents")
    ]
    assert any(item_ids for _, item_ids in matches)
    result = queries.benchmark_contamination(spark, sample_dir)
    expected = [(doc_id, item_ids, bool(item_ids)) for doc_id, item_ids in matches]
    assert_same_rows(values(result, "doc_id", "item_ids", "contaminated"), expected)


def test_detects_paraphrases_and_ignores_incidental_word_overlap(spark):
    loose_paraphrase = replace_words(QUESTION, range(1, 27, 2))
    passages = [
        QUESTION.upper().replace(" ", ",\n"),
        replace_words(QUESTION, range(0, 30, 4)),
        f"{loose_paraphrase} so it is {ANSWER}",
        " ".join(BENCHMARK_ITEMS[1][1].split()[100:150]),
        " ".join(QUESTION.split()[5:18]),
        loose_paraphrase,
        ANSWER,
        " ".join(reversed(QUESTION.split())),
        " ".join(QUESTION.split()[:12]),
    ]
    docs = create_documents_df(
        spark,
        [(n, make_contaminated_text(n, passage)) for n, passage in enumerate(passages)],
    )
    leaks = decontamination.find_leaks(docs, create_benchmark_df(spark))
    assert values(leaks, "doc_id", "item_id", "overlap", "has_answer") == [
        (0, 1, 1.0, False),
        (1, 1, 22 / 30, False),
        (2, 1, 17 / 30, True),
        (3, 2, 1.0, False),
        (4, 1, pytest.approx(13 / 30, abs=0.11), False),
    ]


def test_recall_stays_high_with_multiple_blocks_of_far_more_passages_than_dimensions(
    spark,
):
    items = [(n, generate_text(f"item {n}", 14 + n % 46), None) for n in range(1000)]
    contaminated_rows = [
        (n, make_contaminated_text(n, replace_words(text, range(5, 14 + n % 46, 6))))
        for n, text, _ in items[::3]
    ]
    clean_rows = [(n, generate_text(n, 300)) for n in range(2000, 2300)]
    leaks = decontamination.find_leaks(
        create_documents_df(spark, contaminated_rows + clean_rows),
        create_benchmark_df(spark, items),
    )
    matches = values(leaks, "doc_id", "item_id")
    assert all(doc_id == item_id for doc_id, item_id in matches) and len(
        matches
    ) >= 0.99 * len(contaminated_rows)


def test_detects_short_items_among_repeated_words_at_every_offset(spark):
    items = [(n, generate_text(f"short {n}", n), None) for n in (3, 8, 15, 20)]
    longest_text = items[-1][1]
    passages = [(n, text) for n, text, _ in items]
    passages += [
        (20, " ".join(longest_text.split()[4:17])),
        (20, replace_words(longest_text, range(2, 20, 5))),
    ]
    rows, expected = [], []
    for item_id, passage in passages:
        for offset in range(16):
            # Synthetic padding: one rare word, repeated so it outweighs the item in every passage.
            padding = f" junk{len(rows)} "
            expected.append((len(rows), item_id))
            rows.append((len(rows), padding * (32 + offset) + passage + padding * 40))
    docs, items = create_documents_df(
        spark, [*rows, (-1, "junk " * 90)]
    ), create_benchmark_df(spark, items)
    assert (
        values(decontamination.find_leaks(docs, items), "doc_id", "item_id") == expected
    )
    assert values(decontamination.drop_contaminated(docs, items), "doc_id") == [(-1,)]


def test_leaks_match_all_pairs_search_regardless_of_cosine_similarity(spark):
    items = [
        (n, generate_text(f"item {n}", 2 + n, syllables="abc"), None) for n in range(60)
    ]
    items.append((60, f"{'a b ' * 7}{generate_text('rare words', 18)}", None))
    rows = [(-1, make_contaminated_text(0, "a b " * 7))]
    for n, text, _ in items:
        for step in (2, 3, 5, 14):
            paraphrase = replace_words(text, range(0, len(text.split()) - 4, step))
            rows.append(
                (len(rows), f"{generate_text(n, 40 + n, syllables='abc')} {paraphrase}")
            )
    docs, items = create_documents_df(spark, rows), create_benchmark_df(spark, items)
    all_pairs_leaks, leaks_without_retrieval = (
        values(
            decontamination.find_leaks(docs, items, Settings(min_cosine=threshold)),
            *("doc_id", "item_id", "start", "overlap", "has_answer"),
        )
        for threshold in (-np.inf, np.inf)
    )
    assert all_pairs_leaks[0][:2] == (-1, 60) and len(all_pairs_leaks) > 150
    assert leaks_without_retrieval == all_pairs_leaks


def test_handles_edge_case_documents_and_benchmark_items(spark):
    items = create_benchmark_df(
        spark,
        [
            *BENCHMARK_ITEMS,
            BENCHMARK_ITEMS[0],
            (None, generate_text("twice", 60), None),
        ],
    )
    rows = [*EDGE_CASE_DOCUMENTS, (None, QUESTION)]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    flagged = decontamination.flag_contaminated(
        docs, with_conflicting_columns(items), Settings(rank=16)
    )
    assert_columns_preserved(flagged, replaced=["overlap"])
    assert flagged.count() == len(rows)
    leaks = values(flagged.filter("contaminated"), "doc_id", "item_ids")
    assert leaks == [(None, [1]), (905, []), (905, [])]


@pytest.mark.parametrize(
    ("rows", "items"), [([], BENCHMARK_ITEMS), ([(1, QUESTION)], [])], ids=len
)
def test_nothing_is_dropped_if_either_table_is_empty(spark, rows, items):
    result = decontamination.drop_contaminated(
        create_documents_df(spark, rows), create_benchmark_df(spark, items)
    )
    assert values(result, "doc_id", "text") == rows


def test_sketched_svd_matches_dense_svd(spark):
    texts = [generate_text(n, 90, syllables="ab") for n in range(30)]
    benchmark_passages = Passages.of_texts(
        pa.array([generate_text(-n, 20, syllables="ab") for n in range(80)])
    )
    corpus = create_documents_df(spark, list(enumerate(texts))).select("text")
    vocabulary = Vocabulary.of(benchmark_passages, latent_space.compute_idf(corpus))

    def build_dense_tfidf(passages):
        terms = latent_space.term_buckets(passages.words())
        counts = (terms[:, :, None] == vocabulary.terms).sum(axis=1)
        tfidf = counts * vocabulary.weights[vocabulary.terms]
        tfidf /= np.linalg.norm(tfidf, axis=1, keepdims=True)
        assert np.allclose(
            TfIdf(passages, vocabulary).times(np.eye(tfidf.shape[1])), tfidf
        )
        return tfidf / np.sqrt(len(tfidf) / len(benchmark_passages.firsts))

    matrix = np.vstack(
        [
            build_dense_tfidf(Passages.of_texts(pa.array(texts))),
            build_dense_tfidf(benchmark_passages),
        ]
    )
    singular_values, basis = latent_space.singular_vectors(
        corpus, benchmark_passages, vocabulary, rank=50
    )
    assert singular_values == pytest.approx(np.linalg.svd(matrix)[1][:50], rel=1e-3)
    assert np.linalg.norm(matrix @ basis, axis=0) == pytest.approx(
        singular_values, rel=1e-3
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 4)), st.lists(st.integers(0, 4)))
def test_lcs_length_matches_dynamic_programming_reference(left, right):
    row = [0] * (len(right) + 1)
    for left_word in left:
        previous_row, row = row, [0]
        for j, right_word in enumerate(right):
            row.append(
                previous_row[j] + 1
                if left_word == right_word
                else max(row[j], previous_row[j + 1])
            )
    assert decontamination.lcs_length(left, right) == row[-1]
