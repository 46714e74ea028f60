"""General-purpose helpers for creating and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlake.functions.columns import ColumnOrName, all_of
from meterlake.schema import to_ddl

_KEY_BUCKETS = 4096
_SKEW_THRESHOLD_ROWS = 100_000


def from_rows(
    spark: SparkSession,
    columns: Mapping[str, str],
    rows: Iterable[Iterable[object]] = (),
) -> DataFrame:
    """Create a single-partition DataFrame from a few metadata rows.

    Avoids ``createDataFrame``, which would start Python workers.
    """
    row_type = f"struct<{to_ddl(columns)}>"
    structs = [F.struct(*map(F.lit, row)).cast(row_type) for row in rows]
    array_literal = F.array(*structs).cast(f"array<{row_type}>")
    return spark.range(1 if structs else 0, numPartitions=1).select(
        F.inline(array_literal)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def combine_single_rows(dfs: Iterable[DataFrame]) -> DataFrame:
    """Combine the columns of single-row DataFrames into one row, computing them in parallel."""
    union_df = union_by_name(dfs)
    return union_df.agg(*(F.max(name).alias(name) for name in union_df.columns))


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row for each key in the given order. Null keys are treated as equal.

    Spark plans this as a window group limit before and after the shuffle. Each map task emits one
    row per key, so even a skewed key with a third of all rows does not overload a task.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def find_skewed_keys(df: DataFrame, key_cols: Sequence[str]) -> Column | None:
    """Return a predicate that matches all skewed keys, or ``None`` if no skew is found.

    Rows are counted per hash bucket of their key, so only counts are shuffled and collected. The
    predicate also matches other keys in an oversized bucket.
    """
    bucket = F.pmod(F.xxhash64(*key_cols), F.lit(_KEY_BUCKETS))
    bucket_counts = dict(df.groupBy(bucket).count().collect())
    threshold = sum(bucket_counts.values()) / _KEY_BUCKETS + _SKEW_THRESHOLD_ROWS
    skewed_buckets = [
        bucket_id for bucket_id, count in bucket_counts.items() if count > threshold
    ]
    return bucket.isin(skewed_buckets) if skewed_buckets else None


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Join with null-safe key equality, dropping the key columns of ``right_df``."""
    right_aliases = {name: f"_other_{name}" for name in join_keys}
    condition = all_of(
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    )
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), condition, how
    ).drop(*right_aliases.values())


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a newly read DataFrame if it has too few partitions to use all cores.

    This is worthwhile before parsing, which costs far more per row than a shuffle. Large inputs
    already have enough partitions and are returned unchanged, as are streaming DataFrames, whose
    partition count is not yet known.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism)
