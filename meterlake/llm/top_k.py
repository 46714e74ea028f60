"""Exact top-k search by inner product, using distributed histogram selection.

The full set of scores is never shuffled or sorted. For each block of queries, every task scores its
vectors and builds one histogram per query. The merged histograms identify the bin containing each
query's k-th score, and each subsequent pass refines only that bin, until it is one value wide. A
final pass selects the scores at or above that value.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions import frames
from meterlake.llm import arrays, batches
from meterlake.schema import to_ddl
from meterlake.sources import workspace

# Average number of queries broadcast and processed together. Their histograms take 16 MB.
BLOCK_QUERIES = 4096

_BIN_BITS = 9
_SCORE_BATCH_SIZE = 1 << 19
_CANDIDATE_FIELDS = {
    "query_id": "bigint",
    "query": "bigint",
    "vec_id": "bigint",
    "score": "bigint",
}


def quantise(vector: Column, steps: int = 256) -> Column:
    """Map each component to ``floor(steps * x)``; return null if any is null, infinite or NaN."""
    vector = vector.cast("array<double>")
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.when(is_finite, F.transform(vector, lambda x: F.floor(x * steps)))


def search(
    vectors: DataFrame, queries: DataFrame, k: int, block_queries: int = BLOCK_QUERIES
) -> DataFrame:
    """Return up to ``k`` highest-scoring matches per query as ``query_id, rank, vec_id, score``.

    Both DataFrames need a ``vec_id`` and an integer ``vector``; other columns are ignored. A query
    never matches rows with its own id, and ties are broken by the smaller ``vec_id``. Rows with a
    null id, vector or component are dropped. Shorter vectors are zero-padded. Queries are
    deduplicated, while duplicate vectors are each ranked separately. Raises ``ValueError`` if the
    scores might not fit in 62 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = vectors.sparkSession
    with workspace.staging(spark) as stage:
        vectors, queries = stage(_filter_valid_vectors(vectors)), stage(
            _filter_valid_vectors(queries).distinct()
        )
        # Cauchy-Schwarz bound on the absolute score, with a margin for rounding errors.
        score_bound = int(_max_norm(vectors) * _max_norm(queries) * 1.000001) + 1
        if score_bound >= 2**61:
            raise ValueError(
                "the inner products may not fit 62 bits; quantise more coarsely"
            )

        num_blocks = math.ceil(queries.count() / block_queries)
        candidate_dfs = [frames.from_rows(spark, _CANDIDATE_FIELDS)]
        for block_id in range(num_blocks):
            block = queries.filter(
                F.pmod(F.xxhash64(*queries.columns), num_blocks) == block_id
            ).toArrow()
            if len(block):
                candidates = stage(_top_k_candidates(vectors, block, k, score_bound))
                candidate_dfs.append(
                    candidates.withColumn(
                        "query", F.col("query") * num_blocks + block_id
                    )
                )

        window = Window.partitionBy("query_id", "query").orderBy(
            F.desc("score"), "vec_id"
        )
        ranked = frames.union_by_name(candidate_dfs).withColumn(
            "rank", F.row_number().over(window)
        )
        top_matches = ranked.filter(F.col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score"
        )
        return workspace.stage(top_matches)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    return df.dropna().filter(F.forall("vector", lambda x: x.isNotNull()))


def _max_norm(df: DataFrame) -> float:
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return math.sqrt(df.agg(F.max(squared_norm)).first()[0] or 0)


def _top_k_candidates(
    vectors: DataFrame, block: pa.Table, k: int, score_bound: int
) -> DataFrame:
    """Return the matches above each query's k-th score, plus enough ties to fill the top k."""
    query_ids = block["vec_id"].to_numpy()
    matrix = _to_padded_matrix(block["vector"].combine_chunks())
    broadcast_queries = vectors.sparkSession.sparkContext.broadcast(matrix)

    def score_batches(
        record_batches: batches.Batches,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield sorted ids and a query-by-vector score matrix. Self-matches score out of range."""
        # Doubles multiply much faster, and are exact while all partial sums stay below 2 ** 53.
        query_matrix = broadcast_queries.value.astype(
            float if score_bound < 2**53 else np.int64
        )
        for batch in batches.slice_batches(record_batches, "vector"):
            batch = batch.sort_by("vec_id")
            ids = batch["vec_id"].to_numpy()
            vector_matrix = _to_padded_matrix(batch["vector"], query_matrix.shape[1])
            for chunk in arrays.chunk_by_size(
                np.full(len(ids), len(query_matrix)), _SCORE_BATCH_SIZE
            ):
                scores = (
                    query_matrix @ vector_matrix[chunk].T.astype(query_matrix.dtype)
                ).astype(np.int64)
                scores[query_ids[:, None] == ids[chunk]] = -score_bound - 1
                yield ids[chunk], scores

    def compute_histograms(
        lower_bounds: np.ndarray, span_bits: int, shift: int
    ) -> np.ndarray:
        def update_counts(counts: np.ndarray, record_batches: batches.Batches) -> None:
            for _, scores in score_batches(record_batches):
                relative_scores = (scores - lower_bounds[:, None]).ravel()
                in_range = np.flatnonzero(relative_scores >> span_bits == 0)
                bin_indices = (in_range // scores.shape[1] << _BIN_BITS) + (
                    relative_scores[in_range] >> shift
                )
                np.add.at(counts.ravel(), bin_indices, 1.0)

        return batches.total(
            vectors, update_counts, (len(lower_bounds), 1 << _BIN_BITS)
        )

    # Invariant: the k-th score is the ``ranks``-th highest in ``[lower_bounds, lower_bounds + 2 ** span)``.
    lower_bounds, ranks, span = (
        np.full(len(block), -score_bound),
        np.full(len(block), k),
        score_bound.bit_length() + 1,
    )
    while span:
        shift = max(span - _BIN_BITS, 0)
        counts = compute_histograms(lower_bounds, span, shift)
        suffix_sums = counts[:, ::-1].cumsum(axis=1)[:, ::-1]
        bins = np.maximum((suffix_sums >= ranks[:, None]).sum(axis=1) - 1, 0)
        ranks = ranks - (suffix_sums - counts)[np.arange(len(bins)), bins]
        lower_bounds, span = lower_bounds + (bins << shift), shift

    def select_candidates(record_batches: batches.Batches) -> Iterator[batches.Columns]:
        for ids, scores in score_batches(record_batches):
            is_tied = scores == lower_bounds[:, None]
            is_tied_candidate = is_tied & (is_tied.cumsum(axis=1) <= ranks[:, None])
            query_idx, vector_idx = np.nonzero(
                (scores > lower_bounds[:, None]) | is_tied_candidate
            )
            yield query_ids[query_idx], query_idx, ids[vector_idx], scores[
                query_idx, vector_idx
            ]

    return batches.transform(vectors, select_candidates, to_ddl(_CANDIDATE_FIELDS))


def _to_padded_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Convert a list array to a zero-padded matrix with one row per list.

    Components beyond ``width`` are truncated, since they would only be multiplied by zeros.
    """
    values, offsets = arrays.from_list_array(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros(
        (len(lengths), lengths.max() if width is None else width), np.int64
    )
    has_value = np.arange(matrix.shape[1]) < lengths[:, None]
    matrix[has_value] = values[arrays.concat_ranges(0, lengths) < matrix.shape[1]]
    return matrix
