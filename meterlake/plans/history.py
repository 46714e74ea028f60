"""Maintain the trip version history used to reproduce results as of any earlier time."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.columns import isin_tuples
from meterlake.operators import cleaning, versions
from meterlake.operators.cleaning import Rules
from meterlake.plans import bronze
from meterlake.schema import PICKUP_MONTH_COLUMNS, Month
from meterlake.sources import pickup_days
from meterlake.sources.lake import Lake


def start(lake: Lake, raw_df: DataFrame, rules: Rules) -> None:
    """Clean the raw rows and overwrite the history with their initial, uncorrected versions."""
    lake.trip_versions.replace(
        versions.create_initial_versions(cleaning.clean(raw_df, rules))
    )


def add(lake: Lake, corrections_df: DataFrame) -> None:
    """Merge valid corrections into the history, rewriting only their pickup month partitions.

    The result does not depend on how the corrections are ordered or batched.
    """
    table = lake.trip_versions.require_complete()
    months = pickup_days.months(corrections_df)
    versions_df = versions.add_correction_versions(
        table.read_partitions(months), corrections_df
    )
    table.replace_partitions(versions_df, months)


def rebuild(lake: Lake, rules: Rules, months: Collection[Month] | None = None) -> None:
    """Rebuild the given pickup months (default: all) from raw rows and stored corrections."""
    raw_df = (
        lake.raw_trips.read()
        if months is None
        else bronze.read_for_pickup_months(lake, months)
    )
    month_filter = (
        F.lit(True) if months is None else isin_tuples(PICKUP_MONTH_COLUMNS, months)
    )
    initial_df = versions.create_initial_versions(cleaning.clean(raw_df, rules)).filter(
        month_filter
    )
    versions_df = versions.add_correction_versions(
        initial_df, lake.corrections.read_or_empty().filter(month_filter)
    )
    if months is None:
        lake.trip_versions.replace(versions_df)
    else:
        lake.trip_versions.replace_partitions(versions_df, months)


def read_trips_as_of(lake: Lake, timestamp: datetime, rules: Rules) -> DataFrame:
    """Return a snapshot of the cleaned trips as of ``timestamp``, with derived columns."""
    versions_df = lake.trip_versions.require_complete().read()
    return cleaning.with_derived_columns(versions.as_of(versions_df, timestamp), rules)
