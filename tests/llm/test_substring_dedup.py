"""Tests for substring deduplication against brute-force window counts, and for its suffix trees."""

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterlake.llm import definitions, queries, substring_dedup, suffix_trees
from meterlake.sources import workspace
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    run_reference_sql,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, values


def assert_equals_brute_force(result, rows, width):
    tokenized_docs = [words_of(text) for _, text in rows]
    windows = [
        [" ".join(words[i : i + width]) for i in range(len(words) - width + 1)]
        for words in tokenized_docs
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    expected = []
    for (doc_id, _), words, doc_windows in zip(rows, tokenized_docs, windows):
        removed_positions = {
            i + offset
            for i, window in enumerate(doc_windows)
            if counts[window] > 1
            for offset in range(width)
        }
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        expected.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                remaining_words,
                sorted(removed_positions),
            )
        )
    actual = [
        (
            *(row[name] for name in ("doc_id", "n_words", "n_removed")),
            words_of(row.text),
            [
                i
                for start, length in row.removed_spans
                for i in range(start, start + length)
            ],
        )
        for row in result.collect()
    ]
    assert_same_rows(actual, expected)


def test_query_matches_reference_sql(spark, sample_dir):
    result = queries.repeated_substrings(spark, sample_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "string",
    ]
    expected = run_reference_sql(
        definitions.REPEATED_SUBSTRINGS_SQL, sample_dir, "documents"
    )
    assert_same_rows(result.collect(), expected)


def test_respects_minimum_repeat_length_and_handles_edge_cases(spark):
    at_threshold = generate_text(1, 35)
    below_threshold = generate_text(2, 34)
    intra_doc_repeat = generate_text(3, 40)
    rows = EDGE_CASE_DOCUMENTS + [
        (1, f"one\n\n{at_threshold} two\t{below_threshold} three"),
        (2, f"{below_threshold} four {at_threshold.replace(' ', '  ')}"),
        (3, at_threshold.upper()),
        (4, f"{intra_doc_repeat} between {intra_doc_repeat}"),
        (5, "la " * 35),
        (6, "lu " * 36),
    ]
    result = substring_dedup.remove_repeated_substrings(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    assert_equals_brute_force(result, rows, 35)
    assert_columns_preserved(result, replaced=["n_removed"])
    texts = dict(values(result, "doc_id", "text"))
    assert texts[1] == f"one\n\ntwo\t{below_threshold} three"
    assert [texts[n] for n in (900, 902, 5, 6)] == [
        None,
        dict(EDGE_CASE_DOCUMENTS)[902],
        "la " * 35,
        "",
    ]


@pytest.mark.parametrize(("width", "alphabet"), [(1, range(3000)), (11, "ab")])
def test_matches_brute_force_on_skewed_random_text_with_small_groups(
    spark, width, alphabet
):
    rng = random.Random(width)
    frequent_passage = generate_text("hot", 14)

    def generate_noise():
        return " ".join(map(str, rng.choices(alphabet, k=rng.randint(0, 16))))

    rows = [
        (
            n,
            f"{generate_noise()} {frequent_passage if n % 3 == 0 else ''} {generate_noise()}",
        )
        for n in range(150)
    ]
    result = substring_dedup.remove_repeated_substrings(
        create_documents_df(spark, rows), width, group_bytes=400
    )
    assert_equals_brute_force(result, rows, width)


def test_empty_input_returns_no_rows(spark):
    assert (
        substring_dedup.remove_repeated_substrings(
            create_documents_df(spark, [])
        ).collect()
        == []
    )


def test_partitioning_extends_frequent_prefixes_to_bound_group_size(spark):
    rows = [(n, f"of the same old w{n} end", False) for n in range(600)]
    rows += [(n, "all of these six are equal", False) for n in range(600, 900)]
    suffixes = spark.createDataFrame(rows, "n int, suffix string, is_repeated boolean")
    with workspace.staging(spark) as stage:
        grouped = suffix_trees.partition(suffixes, 6, stage, group_bytes=1000)
        sizes = values(
            grouped.groupBy("group").agg(F.sum(F.length("suffix")).alias("n")), "n"
        )
        assert values(grouped.filter("is_repeated"), "n") == [
            (n,) for n in range(600, 900)
        ]
    assert max(sizes) < (2000,)


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(["a", "a\x01", "é" * 9]), min_size=1), min_size=1)
)
def test_leaf_parent_depth_equals_longest_common_prefix_length(suffixes):
    expected = [
        max((len(os.path.commonprefix([suffix, other])) for other in others), default=0)
        for i, suffix in enumerate(suffixes)
        for others in [suffixes[:i] + suffixes[i + 1 :]]
    ]
    strings = pa.array(map(" ".join, suffixes))
    assert (
        list(suffix_trees.parent_depths(strings, np.zeros(len(strings), bool)))
        == expected
    )
