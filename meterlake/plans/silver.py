"""Silver layer: full, incremental, per-month and quality-gated builds of the cleaned trips."""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from meterlake.functions import frames
from meterlake.functions.columns import isin_tuples
from meterlake.operators import checks, cleaning
from meterlake.operators.checks import Thresholds
from meterlake.operators.cleaning import Rules
from meterlake.plans import bronze
from meterlake.schema import PICKUP_MONTH_COLUMNS, SOURCE_MONTH_COLUMNS, Month
from meterlake.sources import archive
from meterlake.sources.deliveries import require_columns
from meterlake.sources.lake import REMOVAL_SUMMARY_SCHEMA, Lake
from meterlake.sources.tables import Table

log = logging.getLogger(__name__)


def write_cleaned_trips(table: Table, raw_df: DataFrame, rules: Rules) -> None:
    """Clean the raw rows and overwrite ``table`` with the result.

    A single shuffle, range-partitioned by pickup time, co-locates rows by both business key and
    day. Each task therefore writes few files, and a single-day read skips most of its month.
    """
    table.replace(_to_silver_rows(raw_df, rules), rebalance=False)


def rebuild(lake: Lake, rules: Rules | None = None) -> Row:
    """Rebuild the silver table from all bronze rows, then record and return the removal counts."""
    rules = rules or Rules()
    raw_df = lake.raw_trips.read(as_stored=True)
    write_cleaned_trips(lake.cleaned_trips, raw_df, rules)
    return _record_removals(lake, "all", raw_df, lake.cleaned_trips.read(), rules)


def audit_removals(
    lake: Lake,
    source_months: Collection[Month],
    pickup_months: Collection[Month],
    rules: Rules,
) -> Row:
    """Record and return removal counts for source months whose trips fall in ``pickup_months``."""
    raw_df = lake.raw_trips.read_partitions(source_months)
    silver_df = lake.cleaned_trips.read_partitions(pickup_months)
    retained_df = silver_df.filter(isin_tuples(SOURCE_MONTH_COLUMNS, source_months))
    return _record_removals(
        lake, " ".join(map(str, sorted(source_months))), raw_df, retained_df, rules
    )


def rebuild_months(lake: Lake, pickup_months: Collection[Month], rules: Rules) -> None:
    """Rebuild the given pickup month partitions from bronze, leaving other partitions unchanged.

    Each business key belongs to one pickup month, so the result matches a full rebuild. Only source
    months containing those pickups are read, and other trips are filtered out before the shuffle.
    """
    _overwrite_months(
        lake, pickup_months, bronze.read_for_pickup_months(lake, pickup_months), rules
    )


def merge_source_months(
    lake: Lake,
    pickup_months: Collection[Month],
    source_months: Collection[Month],
    rules: Rules,
) -> None:
    """Merge the raw rows of ``source_months`` into the given pickup month partitions.

    No other raw rows are read. Existing trips were already deduplicated against all earlier rows
    with the same key, so new rows only need to be compared with those trips.
    """
    incoming_df = cleaning.cast_trip_columns(
        lake.raw_trips.read_partitions(source_months, as_stored=True)
    )
    existing_df = lake.cleaned_trips.read_partitions(pickup_months, as_stored=True)
    _overwrite_months(
        lake, pickup_months, frames.union_by_name([incoming_df, existing_df]), rules
    )


def clean_month(lake: Lake, year: int, month: int, rules: Rules | None = None) -> None:
    """Clean one source month into the silver table that is partitioned by source month.

    Only that month is read, and only its partition is overwritten. Trips are not deduplicated
    across months, so a trip that appears in two source months is kept in both.
    """
    raw_df = lake.raw_trips.partition(year, month).read(as_stored=True)
    trips = _to_silver_rows(raw_df, rules or Rules())
    lake.monthly_cleaned_trips.partition(year, month).replace(trips, rebalance=False)


def summarize_monthly_removals(
    lake: Lake, months: Collection[Month], rules: Rules
) -> DataFrame:
    """Return removal counts per source month for months processed by :func:`clean_month`."""
    raw_df = lake.raw_trips.read_partitions(months)
    silver_df = lake.monthly_cleaned_trips.read_or_empty().filter(
        isin_tuples(SOURCE_MONTH_COLUMNS, months)
    )
    return cleaning.summarize_removals(
        raw_df, silver_df, rules, by=SOURCE_MONTH_COLUMNS
    )


def promote(
    lake: Lake, raw_df: DataFrame, rules: Rules, thresholds: Thresholds
) -> DataFrame:
    """Build the silver table from months that pass the quality gate and return a per-month report.

    Failed months are filtered out before cleaning, so they do not affect deduplication.
    """
    gate_df = checks.evaluate_monthly_gate(raw_df, thresholds)
    gate_rows = gate_df.collect()
    passed_months = []
    for row in gate_rows:
        month = Month(row.source_year, row.source_month)
        if row.promoted:
            passed_months.append(month)
        else:
            log.warning("%s is held back: it failed %s", month, row.failed_checks)
    write_cleaned_trips(
        lake.cleaned_trips,
        raw_df.filter(isin_tuples(SOURCE_MONTH_COLUMNS, passed_months)),
        rules,
    )
    counts_df = (
        lake.cleaned_trips.read()
        .groupBy(*SOURCE_MONTH_COLUMNS)
        .agg(F.count("*").alias("silver_rows"))
    )
    results_df = frames.from_rows(lake.spark, dict(gate_df.dtypes), gate_rows)
    return results_df.join(counts_df, list(SOURCE_MONTH_COLUMNS), "left").fillna(
        {"silver_rows": 0}
    )


def quarantine(lake: Lake, raw_df: DataFrame, rules: Rules) -> None:
    """Overwrite the quarantine table with the rows rejected during cleaning."""
    lake.rejected_trips.replace(
        cleaning.get_rejected_rows(raw_df, rules).hint("rebalance")
    )


def backfill(lake: Lake, archive_df: DataFrame, rules: Rules) -> None:
    """Cast and clean string-typed archive rows, then overwrite the archived trips table."""
    require_columns(archive_df, "the archive")
    write_cleaned_trips(
        lake.archived_trips,
        bronze.with_audit_columns(archive.cast_to_raw_schema(archive_df)),
        rules,
    )


def _record_removals(
    lake: Lake, label: str, raw_df: DataFrame, retained_df: DataFrame, rules: Rules
) -> Row:
    """Record and return counts of rows read, removed per rule, removed as duplicates and written.

    The counts come from a separate scan of five columns, because metrics collected before a shuffle
    would double-count rows that Spark recomputes after losing an executor.
    """
    summary = cleaning.summarize_removals(raw_df, retained_df, rules).first()
    audit_row = (label, *summary, datetime.now(timezone.utc))
    lake.removals.append(
        frames.from_rows(lake.spark, REMOVAL_SUMMARY_SCHEMA, [audit_row])
    )
    log.info("cleaned source months %s: %s", label, summary.asDict())
    return summary


def _overwrite_months(
    lake: Lake, months: Collection[Month], df: DataFrame, rules: Rules
) -> None:
    trips = _to_silver_rows(df, rules).filter(isin_tuples(PICKUP_MONTH_COLUMNS, months))
    lake.cleaned_trips.replace_partitions(trips, months, rebalance=False)
    log.info("rewrote the pickups of %s", ", ".join(map(str, sorted(months))))


def _to_silver_rows(raw_df: DataFrame, rules: Rules) -> DataFrame:
    return cleaning.clean(raw_df, rules, in_time_order=True).withColumns(
        {
            "correction_id": F.lit(None).cast("bigint"),
            "silver_processed_at": F.current_timestamp(),
        }
    )
