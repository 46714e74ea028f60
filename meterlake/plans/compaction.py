"""Compact fragmented silver partitions into a few files with non-overlapping time ranges."""

from __future__ import annotations

import itertools
import logging
import math
from collections.abc import Callable, Mapping
from contextlib import AbstractContextManager, nullcontext
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions import exact, frames
from meterlake.functions.columns import div
from meterlake.schema import PICKUP_TIME, PICKUP_MONTH_COLUMNS, Month
from meterlake.sources import workspace
from meterlake.sources.tables import Table

log = logging.getLogger(__name__)

_FILE_NAME_COLUMN = "_metadata.file_name"


class CompactionError(RuntimeError):
    """Raised when a month's rewritten row count does not match the original."""


class CompactionResult(NamedTuple):
    """Compaction metrics for one month."""

    month: Month
    rows: int
    files_before: int
    files_after: int


def compact(
    table: Table,
    target_rows: int,
    guard: Callable[[set[Month]], AbstractContextManager] = nullcontext,
) -> list[CompactionResult]:
    """Compact months into time-ordered files of about ``target_rows`` and return metrics for each.

    A month is skipped if its files do not overlap in time, it has no more files than needed, and no
    file has over twice the target row count before its last pickup time. Trips with the same pickup
    time share a file. Rows are staged and counted before any existing file is removed. The partition
    swap runs inside the ``guard`` context manager, which receives the affected months.
    """
    if target_rows < 1:
        raise ValueError("target_rows must be at least 1")
    layout = _inspect_file_layout(table.read(), target_rows)
    row_counts = {month: count for month, (count, _) in layout.items()}
    files_before = {month: _count_files(table, month) for month in layout}
    rewrite_counts = {
        month: count
        for month, (count, is_ordered) in layout.items()
        if not is_ordered or files_before[month] > math.ceil(count / target_rows)
    }
    if rewrite_counts:
        with workspace.staging(table.spark) as stage:
            trips = table.read_partitions(rewrite_counts, as_stored=True)
            numbered_df, file_count = _with_file_numbers(
                trips, rewrite_counts, target_rows
            )
            staged_df = stage(numbered_df)
            _verify_row_counts(staged_df, rewrite_counts)
            with guard(set(rewrite_counts)):
                compacted_df = staged_df.repartitionById(
                    file_count, "file_number"
                ).drop("file_number")
                compacted_df = compacted_df.sortWithinPartitions(
                    *PICKUP_MONTH_COLUMNS, PICKUP_TIME
                )
                table.replace_partitions(compacted_df, rewrite_counts, rebalance=False)
                _verify_row_counts(
                    table.read_partitions(rewrite_counts), rewrite_counts
                )

    results = [
        CompactionResult(m, row_counts[m], files_before[m], _count_files(table, m))
        for m in sorted(layout)
    ]
    for result in results:
        log.info("%s: %d rows, from %d files to %d", *result)
    return results


def summarize_data_files(table: Table) -> DataFrame:
    """Return the month, pickup time range, row count and revenue of each non-empty data file."""
    return (
        table.read()
        .groupBy(*PICKUP_MONTH_COLUMNS, F.col(_FILE_NAME_COLUMN).alias("file"))
        .agg(
            F.min(PICKUP_TIME).alias("first_pickup"),
            F.max(PICKUP_TIME).alias("last_pickup"),
            F.count("*").alias("row_count"),
            exact.exact_sum("total_amount").alias("total_revenue"),
        )
        .drop("file")
    )


def _inspect_file_layout(
    trips: DataFrame, target_rows: int
) -> dict[Month, tuple[int, bool]]:
    """Return each month's row count and whether its files are small enough and disjoint in time."""
    file_stats_df = (
        trips.groupBy(
            *PICKUP_MONTH_COLUMNS, F.col(_FILE_NAME_COLUMN).alias("file"), PICKUP_TIME
        )
        .count()
        .groupBy(*PICKUP_MONTH_COLUMNS, "file")
        .agg(
            F.min(PICKUP_TIME).alias("first"),
            F.max(PICKUP_TIME).alias("last"),
            F.sum("count").alias("rows"),
            F.max_by("count", PICKUP_TIME).alias("at_last"),
        )
    )
    previous_end = F.lag("last").over(
        Window.partitionBy(*PICKUP_MONTH_COLUMNS).orderBy("first", "last")
    )
    is_disjoint = F.coalesce(previous_end < F.col("first"), F.lit(True))
    is_within_limit = F.col("rows") - F.col("at_last") <= 2 * target_rows
    grouped = file_stats_df.withColumn(
        "is_ordered", is_disjoint & is_within_limit
    ).groupBy(*PICKUP_MONTH_COLUMNS)
    month_stats = grouped.agg(F.sum("rows"), F.bool_and("is_ordered")).collect()
    return {
        Month(year, month): (row_count, is_ordered)
        for year, month, row_count, is_ordered in month_stats
    }


def _with_file_numbers(
    trips: DataFrame, sizes: Mapping[Month, int], target_rows: int
) -> tuple[DataFrame, int]:
    """Assign each trip a file number, unique across months, from the count of earlier pickups.

    Cumulative counts are computed within each day and then across days, so no task processes a whole
    month. Each day is reduced to the few start times of its files, which are broadcast.
    """
    files_per_month = (
        math.ceil(row_count / target_rows) for row_count in sizes.values()
    )
    *file_offsets, file_count = itertools.accumulate(files_per_month, initial=0)
    offset_schema = dict.fromkeys([*PICKUP_MONTH_COLUMNS, "first_file"], "int")
    month_offsets_df = frames.from_rows(
        trips.sparkSession,
        offset_schema,
        [(*m, n) for m, n in zip(sizes, file_offsets)],
    )

    day_cols = [*PICKUP_MONTH_COLUMNS, "pickup_date"]
    count = F.col("count")
    pickup_counts_df = trips.groupBy(*day_cols, PICKUP_TIME).count()
    offset_in_month = (
        F.sum(count).over(
            Window.partitionBy(*PICKUP_MONTH_COLUMNS).orderBy("pickup_date")
        )
        - count
    )
    daily_df = pickup_counts_df.groupBy(*day_cols).agg(F.sum(count).alias("count"))
    daily_df = daily_df.select(*day_cols, offset_in_month.alias("earlier"))
    offset_in_day = (
        F.sum(count).over(Window.partitionBy(*day_cols).orderBy(PICKUP_TIME)) - count
    )
    file_number = F.col("first_file") + div(
        F.col("earlier") + offset_in_day, target_rows
    )
    file_starts_df = (
        pickup_counts_df.join(
            daily_df.join(month_offsets_df, list(PICKUP_MONTH_COLUMNS)), day_cols
        )
        .withColumn("number", file_number.cast("int"))
        .groupBy(*day_cols, "number")
        .agg(F.min(PICKUP_TIME).alias("time"))
        .groupBy(*day_cols)
        .agg(F.collect_list(F.struct("time", "number")).alias("file_starts"))
    )
    candidate_files = F.filter(
        "file_starts", lambda start: start.time <= F.col(PICKUP_TIME)
    )
    assigned_file = F.array_max(candidate_files).number.alias("file_number")
    return (
        trips.join(F.broadcast(file_starts_df), day_cols).select(
            *trips.columns, assigned_file
        ),
        file_count,
    )


def _verify_row_counts(trips: DataFrame, sizes: Mapping[Month, int]) -> None:
    count_rows = trips.groupBy(*PICKUP_MONTH_COLUMNS).count().collect()
    actual_counts = {Month(year, month): count for year, month, count in count_rows}
    if actual_counts != sizes:
        raise CompactionError(f"expected {dict(sizes)} rows, but found {actual_counts}")


def _count_files(table: Table, month: Month) -> int:
    return len(table.partition(*month).read().inputFiles())
