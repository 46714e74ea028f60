"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterlake.llm import arrays, definitions, jaccard_join, queries, tiles
from meterlake.llm.shingles import SortedSets
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    run_reference_sql,
    create_documents_df,
    replace_words,
    lowercase_ascii,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, values


def brute_force_jaccard_join(rows, width, threshold):
    tokenized_texts = [words_of(lowercase_ascii(text)) for _, text in rows]
    shingle_sets = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width, 0) + bool(words))
        }
        for words in tokenized_texts
    ]

    def is_similar(a, b):
        intersection_size = len(a & b)
        return intersection_size > 0 and intersection_size >= Fraction(
            str(threshold)
        ) * (len(a) + len(b) - intersection_size)

    neighbours = [
        {j for j, b in enumerate(shingle_sets) if i != j and is_similar(a, b)}
        for i, a in enumerate(shingle_sets)
    ]
    expected = []
    for i, (doc_id, _) in enumerate(rows):
        visited = {i}
        while frontier := set().union(*(neighbours[j] for j in visited)) - visited:
            visited |= frontier
        component_id = min(
            (rows[j][0] for j in visited if rows[j][0] is not None), default=None
        )
        expected.append(
            (doc_id, len(shingle_sets[i]), component_id, len(neighbours[i]))
        )
    return expected


def test_query_matches_reference_sql(spark, sample_dir):
    result = queries.similar_documents(spark, sample_dir)
    assert {dtype for _, dtype in result.dtypes} == {"bigint"}
    expected = run_reference_sql(
        definitions.SIMILAR_DOCUMENTS_SQL, sample_dir, "documents"
    )
    assert_same_rows(result.collect(), expected)


def test_clusters_transitive_matches_at_exact_threshold_with_edge_case_rows(spark):
    words = [f"w{n}" for n in range(102)]
    # Sets of 100, 90 and 81 shingles cluster transitively; 72 falls just below the threshold.
    rows = [
        (n, " ".join(words[: size + 2])) for n, size in enumerate((100, 90, 81, 72))
    ]
    rows += [
        (10, "Two Words"),
        (11, "two\nwords"),
        (12, "É"),
        (13, "é"),
        *EDGE_CASE_DOCUMENTS,
    ]
    result = jaccard_join.cluster_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, rows)), 3, 0.9
    )
    assert_same_rows(result.collect(), brute_force_jaccard_join(rows, 3, 0.9))
    component_ids = dict(values(result, "doc_id", "component_id"))
    assert [component_ids[n] for n in (0, 1, 2, 3, 11, 13, 901)] == [
        0,
        0,
        0,
        3,
        10,
        13,
        901,
    ]


@pytest.mark.parametrize(("width", "threshold"), [(5, 0.8), (1, 0.55)])
def test_large_near_duplicate_clusters_with_small_block_size(spark, width, threshold):
    rng, rows = random.Random(width), []
    for n in range(240):
        num_words = (70, 70, 130, 8)[n % 4]
        text = replace_words(
            generate_text(num_words, num_words),
            rng.sample(range(num_words), rng.randint(0, 3)),
        )
        rows.append((n, " ".join(text.split()[rng.randint(0, num_words // 5) :])))
    result = jaccard_join.cluster_near_duplicates(
        create_documents_df(spark, rows), width, threshold, block_sets=16
    )
    assert_same_rows(result.collect(), brute_force_jaccard_join(rows, width, threshold))


def test_drop_near_duplicates_keeps_one_unchanged_row_per_cluster(spark):
    text = generate_text("original", 200)
    rows = [
        (3, text),
        (2, replace_words(text, [7])),
        (2, replace_words(text, [90])),
        (None, text),
        *EDGE_CASE_DOCUMENTS,
    ]
    result = jaccard_join.drop_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    assert_columns_preserved(result)
    assert_same_rows(
        values(result, "doc_id"),
        [(2,), *((doc_id,) for doc_id, _ in set(EDGE_CASE_DOCUMENTS))],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        jaccard_join.cluster_near_duplicates(create_documents_df(spark, [])).collect()
        == []
    )


@settings(deadline=None)
@given(st.lists(st.sets(st.integers(0, 400)), min_size=2, max_size=5))
def test_symmetric_difference_is_lower_bounded_by_bitmaps_and_preserved_by_delta_sets(
    input_sets,
):
    flat_values = np.array(
        [value for input_set in input_sets for value in sorted(input_set)], np.int64
    )
    sets = SortedSets(
        flat_values, arrays.lengths_to_offsets(list(map(len, input_sets)))
    )
    left, right = np.triu_indices(len(input_sets), 1)
    expected = np.array(
        [len(input_sets[a] ^ input_sets[b]) for a, b in zip(left, right)]
    )
    bitmaps = sets.bitmaps(np.ones(len(input_sets)))[0].reshape(len(input_sets), -1)
    assert (tiles.min_symmetric_difference(bitmaps, left, right) <= expected).all()
    delta_sets = sets.departures()
    assert (
        delta_sets.sizes[left]
        + delta_sets.sizes[right]
        - 2 * delta_sets.overlaps(left, right)
        == expected
    ).all()
