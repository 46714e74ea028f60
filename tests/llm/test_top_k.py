"""Tests comparing histogram-based top-k selection with a full sort of the scores."""

import math
import random

import pytest
from pyspark.sql import functions as F

from meterlake.llm import definitions, queries, top_k
from tests.llm.support import run_reference_sql, with_conflicting_columns
from tests.support import assert_same_rows, values


def vectors(spark, rows):
    df = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
    return with_conflicting_columns(df.coalesce(3))


def brute_force_top_k(rows, query_rows, k):
    return [
        (query_id, rank, vec_id, -negated_score)
        for query_id, query in query_rows
        for candidates in [
            [(-sum(map(int.__mul__, query, v)), n) for n, v in rows if n != query_id]
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(candidates)[:k], 1)
    ]


def test_query_matches_reference_sql(spark, sample_dir):
    result = queries.nearest_embeddings(spark, sample_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    expected = run_reference_sql(
        definitions.NEAREST_EMBEDDINGS_SQL, sample_dir, "embeddings"
    )
    assert_same_rows(result.collect(), expected)


def test_breaks_ties_by_lowest_id_with_many_duplicate_vectors(spark):
    rng = random.Random(5)
    ids = rng.sample(range(-500, 500), 300)
    rows = [
        (n, [2, 2, -1] if n % 3 == 0 else rng.choices(range(-2, 3), k=3)) for n in ids
    ]
    result = top_k.search(
        vectors(spark, rows), vectors(spark, rows[:30]), k=7, block_queries=16
    )
    assert_same_rows(result.collect(), brute_force_top_k(rows, rows[:30], 7))


def test_scores_are_exact_beyond_double_precision(spark):
    rows = [(n, [2**29, n]) for n in range(1, 9)]
    result = top_k.search(vectors(spark, rows), vectors(spark, rows[:1]), k=2)
    assert values(result) == [(1, 1, 8, 2**58 + 8), (1, 2, 7, 2**58 + 7)]


def test_handles_edge_cases_and_fewer_than_k_candidates(spark):
    valid_rows = [(1, [-3, 4]), (2, []), (3, [5]), (3, [5]), (4, [1, 1, 9])]
    df = vectors(spark, [*valid_rows, (5, None), (6, [1, None]), (None, [7, 7])])
    assert_same_rows(
        top_k.search(df, df, 9).collect(),
        brute_force_top_k(valid_rows, dict(valid_rows).items(), 9),
    )


@pytest.mark.parametrize(
    ("rows", "asked"), [([], [(1, [1])]), ([(1, [1])], [])], ids=len
)
def test_empty_candidates_or_queries_return_no_rows(spark, rows, asked):
    assert (
        top_k.search(vectors(spark, rows), vectors(spark, asked), k=3).collect() == []
    )


def test_raises_when_scores_could_overflow(spark):
    df = vectors(spark, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(ValueError, match="62 bits"):
        top_k.search(df, df, k=1)


def test_quantise_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    embeddings = [
        [0.5, -0.001, 0.0039],
        [math.nan],
        [1.0, -math.inf],
        [1.0, None],
        None,
    ]
    df = spark.createDataFrame([(vector,) for vector in embeddings], "v array<float>")
    assert values(df.select(top_k.quantise(F.col("v")))) == [(None,)] * 4 + [
        ([128, -1, 0],)
    ]
