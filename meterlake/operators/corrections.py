"""Validate and apply trip corrections (upserts and deletes) by business key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions import exact, frames, text
from meterlake.operators import cleaning
from meterlake.operators.cleaning import Rules
from meterlake.schema import (
    CORRECTION_SCHEMA,
    PICKUP_TIME,
    PICKUP_MONTH_COLUMNS,
    TRIP_KEY,
    TYPED_TRIP_SCHEMA,
)


def get_valid_corrections(raw_corrections: DataFrame, rules: Rules) -> DataFrame:
    """Return valid upserts, and deletes that have a pickup time.

    Non-key trip columns are set to null for deletes.
    """
    is_upsert = ~F.col("is_deleted")
    value_columns = {
        name: F.when(is_upsert, F.col(name))
        for name in TYPED_TRIP_SCHEMA
        if name not in TRIP_KEY
    }
    return (
        _validate_corrections(raw_corrections, rules)
        .filter(F.isnull("reject_reason"))
        .withColumns(value_columns | cleaning.pickup_date_parts())
        .select(
            *CORRECTION_SCHEMA,
            "is_deleted",
            *TYPED_TRIP_SCHEMA,
            "pickup_date",
            *PICKUP_MONTH_COLUMNS,
        )
    )


def get_rejected_corrections(raw_corrections: DataFrame, rules: Rules) -> DataFrame:
    """Return invalid corrections with a ``reject_reason``, deduplicated by ``correction_id``."""
    rejected = _validate_corrections(raw_corrections, rules).filter(
        F.isnotnull("reject_reason")
    )
    return rejected.drop("is_deleted").dropDuplicates(["correction_id"])


def get_latest_per_trip(corrections: DataFrame) -> DataFrame:
    """Return the most recently issued correction for each trip, breaking ties by highest id."""
    newest_first = [F.desc("issued_at"), F.desc("correction_id")]
    return frames.first_per_key(corrections, TRIP_KEY, newest_first)


def merge(trips: DataFrame, latest_corrections: DataFrame, rules: Rules) -> DataFrame:
    """Apply one correction per key to cleaned trips. Columns missing from an upsert become null.

    Keys are unique on both sides, so the join is not skewed.
    """
    unchanged = frames.null_safe_join(
        trips, latest_corrections.select(*TRIP_KEY), TRIP_KEY, "anti"
    )
    upserts = latest_corrections.filter(~F.col("is_deleted")).select(
        *TYPED_TRIP_SCHEMA, "correction_id"
    )
    return frames.union_by_name(
        [unchanged, cleaning.with_derived_columns(upserts, rules)]
    )


def compare_daily_revenue(daily_before: DataFrame, daily_after: DataFrame) -> DataFrame:
    """Join two versions of the daily revenue table by date and compute the change in revenue."""
    revenue_change = exact.row_sum(
        [F.zeroifnull("new.total_revenue"), -F.zeroifnull("old.total_revenue")]
    )
    return (
        daily_before.alias("old")
        .join(daily_after.alias("new"), "pickup_date", "full")
        .select(
            "pickup_date",
            F.zeroifnull("old.total_trips").alias("trips_before"),
            F.zeroifnull("new.total_trips").alias("trips_after"),
            F.col("old.total_revenue").alias("revenue_before"),
            F.col("new.total_revenue").alias("revenue_after"),
            revenue_change.alias("revenue_change"),
        )
    )


def _validate_corrections(raw_corrections: DataFrame, rules: Rules) -> DataFrame:
    change_kind = F.col("change_kind")
    is_delete = text.matches_word(change_kind, "delete")
    reject_reason = (
        F.when(text.matches_word(change_kind, "upsert"), rules.reject_reason())
        .when(is_delete, F.when(F.isnull(PICKUP_TIME), "invalid_pickup_time"))
        .otherwise("unknown_change_kind")
    )
    status_columns = {"is_deleted": is_delete, "reject_reason": reject_reason}
    return cleaning.cast_trip_columns(raw_corrections).withColumns(status_columns)
