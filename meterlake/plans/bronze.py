"""The bronze layer: raw delivered rows stored unchanged by source month, with a load history."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions import clock, exact, frames
from meterlake.schema import (
    AUDIT_SCHEMA,
    FILE_PREFIX,
    FILE_SUFFIX,
    PICKUP_TIME,
    SOURCE_MONTH_COLUMNS,
    Month,
)
from meterlake.sources import summaries, workspace
from meterlake.sources.deliveries import Delivery, SchemaError
from meterlake.sources.lake import LOAD_HISTORY_SCHEMA, Lake

log = logging.getLogger(__name__)


class LoadError(RuntimeError):
    """Raised when a month cannot be loaded as requested."""


class LoadRecord(NamedTuple):
    """One entry of the load history."""

    version: int
    operation: str
    source_year: int
    source_month: int
    source_file: str
    rows_written: int
    rows_removed: int
    table_rows: int
    loaded_at: datetime

    @property
    def month(self) -> Month:
        """The month that was loaded."""
        return Month(self.source_year, self.source_month)


def with_audit_columns(raw_df: DataFrame) -> DataFrame:
    """Add the ingestion timestamp and source file name to each row."""
    file_name = F.concat(
        F.lit(FILE_PREFIX), clock.month_label(*SOURCE_MONTH_COLUMNS), F.lit(FILE_SUFFIX)
    )
    audit_exprs = {"ingested_at": F.current_timestamp(), "source_file": file_name}
    return raw_df.drop(*AUDIT_SCHEMA).withColumns(audit_exprs)


def ingest(
    lake: Lake, delivery: Delivery, months: Sequence[Month] | None = None
) -> list[LoadRecord]:
    """Load the given months, or all available months, in one pass without a shuffle or a sort.

    Existing month partitions are overwritten, so reloading a month is safe. A load is recorded in
    the history only after its rows have been read back and counted.
    """
    raw_df = delivery.read(months)
    _require_matching_types(lake, raw_df)
    delivered_counts = delivery.sizes(months)
    if missing_months := sorted(set(months or ()) - delivered_counts.keys()):
        raise LoadError(
            f"the delivery has no rows for {[str(Month(*month)) for month in missing_months]}"
        )
    _write_and_verify(lake, raw_df, delivered_counts)
    return _record_loads(lake, delivered_counts)


def ingest_sequentially(
    lake: Lake, delivery: Delivery, months: Sequence[Month] | None = None
) -> list[LoadRecord]:
    """Run :func:`ingest` one month at a time, in ascending order.

    Each month is written, verified and recorded before the next begins, so after a failure the
    history shows exactly which months completed.
    """
    selected_months = delivery.months() if months is None else sorted(set(months))
    return [
        load for month in selected_months for load in ingest(lake, delivery, [month])
    ]


def read_load_history(lake: Lake) -> list[LoadRecord]:
    """Return all completed loads, oldest first."""
    if not lake.loads.exists():
        return []
    return sorted(LoadRecord(*row) for row in lake.loads.read().collect())


def get_completed_months(lake: Lake) -> set[Month]:
    """Return the months whose stored row count matches their latest load record.

    A month is incomplete if it has files but no history entry, or an entry whose files are missing.
    """
    recorded_counts = _get_latest_row_counts(read_load_history(lake))
    if not recorded_counts:
        return set()
    stored_counts = _get_stored_row_counts(lake)
    return {
        month
        for month, row_count in recorded_counts.items()
        if stored_counts.get(month) == row_count
    }


def filings(lake: Lake) -> frozenset[tuple[Month, Month]]:
    """Return the distinct (source month, pickup month) pairs in the bronze layer."""
    return frozenset(
        (source_month, Month(month_index // 12, month_index % 12 + 1))
        for source_month, stats in _get_month_stats(lake).items()
        for month_index in stats["pickup_months"]
    )


def read_for_pickup_months(lake: Lake, pickup_months: Collection[Month]) -> DataFrame:
    """Read only the source month partitions that contain pickups in ``pickup_months``."""
    source_months = {
        source for source, pickup in filings(lake) if pickup in pickup_months
    }
    return lake.raw_trips.read_partitions(source_months, as_stored=True)


def reconcile_loads(lake: Lake) -> DataFrame:
    """Reconcile each source month's stored row count with its latest load record.

    The result includes a grand total row with a null year and month.
    """
    latest_loads = {load.month: load for load in read_load_history(lake)}.values()
    recorded_df = frames.from_rows(
        lake.spark, LOAD_HISTORY_SCHEMA, latest_loads
    ).select(*SOURCE_MONTH_COLUMNS, "rows_written")
    stored_df = lake.raw_trips.read_or_empty().groupBy(*SOURCE_MONTH_COLUMNS).count()
    loaded_rows = F.zeroifnull("rows_written")
    stored_rows = F.zeroifnull("count")
    return (
        recorded_df.join(stored_df, list(SOURCE_MONTH_COLUMNS), "full")
        .groupingSets([SOURCE_MONTH_COLUMNS, ()], *SOURCE_MONTH_COLUMNS)
        .agg(
            F.sum(loaded_rows).alias("loaded_rows"),
            F.sum(stored_rows).alias("stored_rows"),
            F.bool_and(loaded_rows == stored_rows).alias("is_intact"),
        )
    )


def summarize_load_impact(lake: Lake, loads: Sequence[LoadRecord]) -> DataFrame:
    """Report each stored month's row counts before and after ``loads``, and its current fare metrics."""
    return (
        lake.raw_trips.read()
        .groupBy(*SOURCE_MONTH_COLUMNS)
        .agg(
            F.count("*").alias("rows_after"),
            F.count_if(F.isnull("fare_amount")).alias("null_fares_after"),
            exact.sum_state("total_amount").alias("total_amount"),
        )
        .join(
            frames.from_rows(lake.spark, LOAD_HISTORY_SCHEMA, loads),
            list(SOURCE_MONTH_COLUMNS),
            "left",
        )
        .select(
            *SOURCE_MONTH_COLUMNS,
            F.isnotnull("version").alias("reloaded"),
            F.coalesce("rows_removed", "rows_after").alias("rows_before"),
            "rows_after",
            "null_fares_after",
            exact.total("total_amount").alias("total_amount_after"),
        )
    )


def _get_month_stats(lake: Lake) -> dict[Month, dict]:
    """Return row counts and pickup months per partition. Each is scanned once, right after writing."""
    pickup_month = clock.month_index(F.year(PICKUP_TIME), F.month(PICKUP_TIME)) - 1
    agg_exprs = {"rows": F.count("*"), "pickup_months": F.collect_set(pickup_month)}
    return summaries.get_monthly_stats(lake.raw_trips, "contents", agg_exprs)


def _get_stored_row_counts(lake: Lake) -> dict[Month, int]:
    return {month: stats["rows"] for month, stats in _get_month_stats(lake).items()}


def _write_and_verify(
    lake: Lake, raw_df: DataFrame, delivered_counts: dict[Month, int]
) -> None:
    """Overwrite the month partitions and verify that the stored row counts match the delivery."""
    with workspace.unsorted_writes(raw_df.sparkSession):
        lake.raw_trips.replace_partitions(
            with_audit_columns(raw_df), delivered_counts, rebalance=False
        )
    stored_counts = {
        month: count
        for month, count in _get_stored_row_counts(lake).items()
        if month in delivered_counts
    }
    if stored_counts != delivered_counts:
        raise LoadError(
            f"read {delivered_counts} rows from the delivery, but {stored_counts} were stored"
        )


def _record_loads(lake: Lake, row_counts: dict[Month, int]) -> list[LoadRecord]:
    loads = _build_load_records(read_load_history(lake), row_counts)
    lake.loads.append(frames.from_rows(lake.spark, LOAD_HISTORY_SCHEMA, loads))
    for load in loads:
        log.info(
            "%s: %s of %d rows", load.source_file, load.operation, load.rows_written
        )
    log.info("loaded %d rows in %d months", sum(row_counts.values()), len(loads))
    return loads


def _get_latest_row_counts(loads: Sequence[LoadRecord]) -> dict[Month, int]:
    return {load.month: load.rows_written for load in loads}


def _build_load_records(
    previous_loads: Sequence[LoadRecord], delivered_counts: dict[Month, int]
) -> list[LoadRecord]:
    row_counts = _get_latest_row_counts(previous_loads)
    now = datetime.now(timezone.utc)
    loads = []
    for version, (month, rows_written) in enumerate(
        sorted(delivered_counts.items()), start=len(previous_loads)
    ):
        operation = "replace" if month in row_counts else "append"
        rows_removed = row_counts.get(month, 0)
        row_counts[month] = rows_written
        table_rows = sum(row_counts.values())
        loads.append(
            LoadRecord(
                version,
                operation,
                *month,
                month.file_name,
                rows_written,
                rows_removed,
                table_rows,
                now,
            )
        )
    return loads


def _require_matching_types(lake: Lake, raw_df: DataFrame) -> None:
    """Reject extra columns that differ from their stored type, as they make the table unreadable."""
    table = lake.raw_trips
    extra_types = {
        name: dtype for name, dtype in raw_df.dtypes if name not in table.columns
    }
    if not extra_types or not table.exists():
        return
    stored_types = dict(table.read(as_stored=True).dtypes)
    mismatches = [
        f"{name} is {dtype}, not {stored_types[name]}"
        for name, dtype in extra_types.items()
        if stored_types.get(name, dtype) != dtype
    ]
    if mismatches:
        raise SchemaError(
            f"the delivery does not match the raw layer: {'; '.join(mismatches)}"
        )
