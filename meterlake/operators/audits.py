"""Record-level audits: row count reconciliation, duplicate detection and reporting gaps."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions import exact, frames
from meterlake.functions.columns import (
    all_of,
    all_not_null,
    is_false_or_null,
    isin_tuples,
)
from meterlake.operators import aggregates, cleaning, joins, sessions
from meterlake.operators.cleaning import Rules
from meterlake.schema import (
    PICKUP_TIME,
    RAW_DELIVERY_SCHEMA,
    ROUTE_KEY,
    SOURCE_MONTH_COLUMNS,
    TRIP_KEY,
    TYPED_TRIP_SCHEMA,
)

# Maps each untruncated aggregate table to its trip count column in the reconciliation report.
_RECONCILED_COUNT_COLUMNS = {
    "daily_revenue": "daily_trips",
    "hourly_patterns": "hourly_trips",
    "payment_analysis": "payment_trips",
    "distance_bands": "band_trips",
}


def reconcile_row_counts(
    raw_df: DataFrame,
    cleaned_df: DataFrame,
    gold_tables: Mapping[str, DataFrame],
    rules: Rules,
    corrections: DataFrame | None = None,
) -> DataFrame:
    """Reconcile row counts across the raw, cleaned and aggregate tables in a single-row report.

    Rejects and duplicates are counted from the raw rows alone, so a cleaned table that lost or
    gained rows is reported as unbalanced. Its expected row count is adjusted for the trips that the
    deduplicated ``corrections`` insert or delete.
    """
    is_valid = rules.is_valid()
    valid_key_count = F.count_distinct(F.when(is_valid, F.struct(*TRIP_KEY)))
    raw_counts = cleaning.cast_trip_columns(raw_df).agg(
        F.count("*").alias("bronze_rows"),
        F.count_if(is_false_or_null(is_valid)).alias("rejected_rows"),
        (F.count_if(is_valid) - valid_key_count).alias("duplicate_rows"),
    )
    if corrections is None:
        adjustment_df = frames.from_rows(
            raw_df.sparkSession, {"net_inserts": "bigint"}, [[0]]
        )
    else:
        existing_keys = cleaning.get_distinct_valid_keys(raw_df, rules).select(
            *TRIP_KEY, F.lit(1).alias("is_known")
        )
        net_inserts = F.count_if(~F.col("is_deleted")) - F.count("is_known")
        adjustment_df = frames.null_safe_join(
            corrections, existing_keys, TRIP_KEY, "left"
        )
        adjustment_df = adjustment_df.agg(net_inserts.alias("net_inserts"))
    cleaned_counts = cleaned_df.agg(
        F.count("*").alias("silver_rows"),
        F.count_if("is_outlier").alias("outlier_rows"),
    )
    aggregate_counts = []
    for spec in aggregates.UNTRUNCATED_AGGREGATES:
        trip_count = F.zeroifnull(F.sum(spec.count_column)).alias(
            _RECONCILED_COUNT_COLUMNS[spec.name]
        )
        aggregate_counts.append(gold_tables[spec.name].agg(trip_count))

    accounted_rows = (
        F.col("rejected_rows") + F.col("duplicate_rows") + F.col("silver_rows")
    )
    non_outlier_rows = F.col("silver_rows") - F.col("outlier_rows")
    is_balanced = (
        F.col("bronze_rows") + F.col("net_inserts") == accounted_rows
    ) & all_of(
        F.col(column) == non_outlier_rows
        for column in _RECONCILED_COUNT_COLUMNS.values()
    )
    counts = frames.combine_single_rows(
        [raw_counts, cleaned_counts, *aggregate_counts, adjustment_df]
    )
    return counts.withColumn("balanced", is_balanced).drop("net_inserts")


def find_duplicate_keys(raw_df: DataFrame, rules: Rules) -> DataFrame:
    """Find business keys with more than one valid row.

    ``versions`` is 1 for exact duplicates and higher for conflicting records. A key-only scan finds
    the few duplicate keys first, so only their rows are compared in full.
    """
    valid_df = cleaning.filter_valid_trips(raw_df, rules)
    duplicate_keys = (
        valid_df.groupBy(*TRIP_KEY)
        .agg(F.count("*").alias("trips"))
        .filter(F.col("trips") > 1)
    )
    return (
        joins.lookup(valid_df, duplicate_keys, TRIP_KEY, "semi")
        .groupBy("vendor_id", PICKUP_TIME)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(F.struct(*TYPED_TRIP_SCHEMA)).alias("versions"),
            F.count_distinct(*SOURCE_MONTH_COLUMNS).alias("source_months"),
            F.min("total_amount").alias("min_total"),
            F.max("total_amount").alias("max_total"),
        )
    )


def find_near_duplicate_trips(
    cleaned_df: DataFrame, max_gap: timedelta = timedelta(seconds=10)
) -> DataFrame:
    """Find groups of cleaned trips that look like duplicates with slightly shifted pickup times."""
    float_columns = ("total_amount", "trip_distance")
    match_keys = (*float_columns, *ROUTE_KEY, "vendor_id")
    # Adding zero normalises -0.0 to 0.0, which a window would otherwise treat as distinct keys.
    trips = cleaned_df.filter(all_not_null(match_keys)).withColumns(
        {c: F.col(c) + 0.0 for c in float_columns}
    )
    return sessions.sessionize(
        trips, match_keys, PICKUP_TIME, max_gap, min_events=2
    ).select(
        "vendor_id",
        F.col("first_time").alias("first_pickup"),
        F.col("last_time").alias("last_pickup"),
        *ROUTE_KEY,
        "trip_distance",
        "total_amount",
        F.col("events").alias("trips"),
    )


def build_vendor_scorecard(
    raw_df: DataFrame, cleaned_df: DataFrame, rules: Rules
) -> DataFrame:
    """Count rejected, duplicate, kept, outlier and misfiled rows per vendor and source month."""
    by = ("vendor_id", *SOURCE_MONTH_COLUMNS)
    raw_flags = cleaning.cast_trip_columns(raw_df).select(
        *by,
        is_false_or_null(rules.is_valid()).alias("is_invalid"),
        (cleaning.pickup_month_offset() != 0).alias("is_misfiled"),
    )
    # After the union, is_invalid is non-null only for raw rows, is_outlier only for cleaned rows.
    raw_count = F.count("is_invalid")
    invalid_count = F.count_if("is_invalid")
    cleaned_count = F.count("is_outlier")
    return (
        frames.union_by_name([raw_flags, cleaned_df.select(*by, "is_outlier")])
        .groupBy(*by)
        .agg(
            raw_count.alias("raw_rows"),
            invalid_count.alias("rejected_rows"),
            (raw_count - invalid_count - cleaned_count).alias("duplicate_rows"),
            cleaned_count.alias("kept_rows"),
            F.count_if("is_outlier").alias("outlier_rows"),
            F.count_if("is_misfiled").alias("misfiled_rows"),
            F.try_divide(cleaned_count, raw_count).alias("kept_share"),
        )
    )


def find_reporting_gaps(cleaned_df: DataFrame) -> DataFrame:
    """Find date ranges with no trips between each vendor's first and last reported days.

    Trips picked up outside their source month are excluded, since their timestamps are unreliable.
    """
    next_day = F.lead("pickup_date").over(
        Window.partitionBy("vendor_id").orderBy("pickup_date")
    )
    return (
        cleaned_df.filter(
            F.isnotnull("vendor_id") & (cleaning.pickup_month_offset() == 0)
        )
        .groupBy("vendor_id", "pickup_date")
        .agg(F.count("*").alias("trips_day_before"))
        .withColumn("next_day", next_day)
        .select(
            "vendor_id",
            F.date_add("pickup_date", 1).alias("gap_start"),
            F.date_sub("next_day", 1).alias("gap_end"),
            (F.datediff("next_day", "pickup_date") - 1).alias("gap_days"),
            "trips_day_before",
        )
        .filter(F.col("gap_days") > 0)
    )


def reissue_diff(original_df: DataFrame, reissued_df: DataFrame) -> DataFrame:
    """Count unchanged, removed and added raw rows per reissued month and vendor.

    Both versions are counted per distinct row in one aggregation, so duplicates are matched one to
    one without a join. Only the reissued months are read from ``original_df``.
    """
    months = reissued_df.select(*SOURCE_MONTH_COLUMNS).distinct().collect()
    old_df = original_df.filter(isin_tuples(SOURCE_MONTH_COLUMNS, months)).withColumn(
        "side", F.lit(-1)
    )
    combined_df = frames.union_by_name(
        [old_df, reissued_df.withColumn("side", F.lit(1))]
    )
    by = (*SOURCE_MONTH_COLUMNS, "vendorid")
    side = F.col("side")
    row_counts = (
        combined_df.groupBy(*RAW_DELIVERY_SCHEMA)
        .agg(F.count_if(side < 0).alias("old"), F.count_if(side > 0).alias("new"))
        .select(*by, "old", "new")
    )
    signed_amounts = combined_df.select(
        *by, (side * F.col("total_amount")).alias("change")
    )
    unchanged_count = F.sum(F.least("old", "new"))
    return (
        frames.union_by_name([row_counts, signed_amounts])
        .groupBy(*by)
        .agg(
            F.sum("old").alias("old_rows"),
            F.sum("new").alias("new_rows"),
            unchanged_count.alias("unchanged_rows"),
            (F.sum("old") - unchanged_count).alias("removed_rows"),
            (F.sum("new") - unchanged_count).alias("added_rows"),
            F.zeroifnull(exact.exact_sum("change")).alias("total_amount_change"),
        )
    )
