"""Merge corrections into the silver layer and refresh the aggregates of the affected days."""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.operators import corrections
from meterlake.operators.cleaning import Rules
from meterlake.plans import builds, gold, history
from meterlake.schema import Month
from meterlake.sources import pickup_days
from meterlake.sources.lake import Lake

log = logging.getLogger(__name__)


def apply(lake: Lake, raw_corrections_df: DataFrame, rules: Rules) -> DataFrame:
    """Upsert and delete cleaned trips, and return each affected ``pickup_date``.

    Only pickup months with corrections are read and rewritten. Valid corrections are persisted and
    resolved against those of earlier calls, so duplicate or superseded ones have no effect. They
    are also added to the version history, if the lake has one.
    """
    builds.require_complete_silver(lake)
    _quarantine(lake, corrections.get_rejected_corrections(raw_corrections_df, rules))
    valid_df = corrections.get_valid_corrections(raw_corrections_df, rules)
    affected_days_df = pickup_days.of(valid_df)
    if months := pickup_days.months(affected_days_df):
        with builds.rewriting(lake, months):
            # Persist corrections only after the merge, so a failed merge does not record them.
            _merge(
                lake,
                months,
                valid_df.unionByName(_read_stored_corrections(lake, months)),
                rules,
            )
            lake.corrections.append(valid_df)
        if lake.trip_versions.is_complete():
            history.add(lake, valid_df)
    return affected_days_df


def reapply(lake: Lake, rules: Rules, months: Collection[Month] | None = None) -> None:
    """Reapply stored corrections to the given rebuilt pickup months, or to all months by default."""
    if lake.corrections.exists():
        stored_df = _read_stored_corrections(lake, months)
        if affected_months := pickup_days.months(stored_df):
            _merge(lake, affected_months, stored_df, rules)


def refresh_daily_revenue(lake: Lake, days_df: DataFrame) -> None:
    """Recompute the stored daily revenue for the given days from the silver layer."""
    gold.refresh_days(lake.aggregate("daily_revenue"), days_df, lake.cleaned_trips)


def _read_stored_corrections(lake: Lake, months: Collection[Month] | None) -> DataFrame:
    if months is None or not lake.corrections.exists():
        return lake.corrections.read_or_empty()
    return lake.corrections.read_partitions(months)


def _merge(
    lake: Lake, months: Collection[Month], valid_df: DataFrame, rules: Rules
) -> None:
    trips = lake.cleaned_trips.read_partitions(months, as_stored=True)
    merged_df = corrections.merge(
        trips, corrections.get_latest_per_trip(valid_df), rules
    ).withColumn(
        "silver_processed_at", F.coalesce("silver_processed_at", F.current_timestamp())
    )
    lake.cleaned_trips.replace_partitions(merged_df, months)
    log.info("applied corrections to %d months", len(months))


def _quarantine(lake: Lake, rejected_df: DataFrame) -> None:
    table = lake.rejected_corrections
    table.append(rejected_df.join(table.read_or_empty(), "correction_id", "anti"))
