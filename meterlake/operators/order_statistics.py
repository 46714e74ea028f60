"""Exact quantiles per group, without sorting or collecting a group's raw rows in one task.

Rows are pre-aggregated into counts per distinct value before the shuffle. Each window partition
then holds one row per distinct fare or duration, regardless of the number of trips in the group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.columns import ColumnOrName, as_column


def build_histogram(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: ColumnOrName,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Count ``trips`` and sum ``sum_cols`` per group and value. ``value_col`` must not be null."""
    sum_exprs = (F.sum(name).alias(name) for name in sum_cols)
    grouped = df.groupBy(*group_cols, as_column(value_col).alias("value"))
    return grouped.agg(F.count("*").alias("trips"), *sum_exprs)


def compute_percentiles(
    histogram_df: DataFrame,
    group_cols: Sequence[str],
    percentiles: Mapping[str, int],
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute ``trips``, named percentiles and sums per group from :func:`build_histogram` output.

    Uses the nearest-rank method, without interpolation: percentile ``p`` of ``n`` values is the
    value at position ``ceil(n * p / 100)``. The grouping may be coarser than the histogram's.
    """
    group_window = Window.partitionBy(*group_cols)
    cumulative_window = group_window.orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    value = F.col("value")
    cumulative_count = F.col("reached")
    group_size = F.col("size")
    percentile_exprs = (
        F.min(F.when(cumulative_count * 100 >= group_size * percentile, value)).alias(
            name
        )
        for name, percentile in percentiles.items()
    )
    trip_count = F.sum("trips")
    return (
        histogram_df.withColumns(
            {
                "reached": trip_count.over(cumulative_window),
                "size": trip_count.over(group_window),
            }
        )
        .groupBy(*group_cols)
        .agg(
            trip_count.alias("trips"),
            *percentile_exprs,
            *(F.sum(name).alias(name) for name in sum_cols),
        )
    )
