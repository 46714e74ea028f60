"""Data profiling: summary statistics, null counts, value frequencies and time ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions import exact
from meterlake.functions.columns import named_struct, explode_structs
from meterlake.operators import cleaning, tallies
from meterlake.schema import PICKUP_TIME, RAW_TRIP_SCHEMA, SOURCE_MONTH_COLUMNS

MAIN_MEASURES = (
    "fare_amount",
    "trip_distance",
    "passenger_count",
    "total_amount",
    "tip_amount",
)
CRITICAL_COLUMNS = ("fare_amount", PICKUP_TIME, "trip_distance", "passenger_count")
NUMERIC_COLUMNS = tuple(
    name for name, dtype in RAW_TRIP_SCHEMA.items() if dtype in ("bigint", "double")
)


def describe(rows: DataFrame, columns: Sequence[str] = MAIN_MEASURES) -> DataFrame:
    """Compute count, mean, sample standard deviation, min and max per numeric column in one pass."""

    def build_stats_struct(name: str) -> Column:
        value = F.col(name).cast("double")
        return named_struct(
            column_name=F.lit(name),
            value_count=F.count(value),
            mean_value=F.avg(value),
            stddev_value=F.stddev_samp(value),
            min_value=F.min(value),
            max_value=F.max(value),
        )

    return rows.agg(*(build_stats_struct(name).alias(name) for name in columns)).select(
        explode_structs(columns)
    )


def describe_derived(trips: DataFrame) -> DataFrame:
    """Compute statistics for duration (all cleaned trips) and fare per mile (excluding outliers)."""
    non_outlier_rate = F.when(~F.col("is_outlier"), F.col("fare_per_mile"))
    measures_df = trips.select(
        "trip_duration_minutes", non_outlier_rate.alias("fare_per_mile")
    )
    return describe(measures_df, measures_df.columns)


def null_counts(
    rows: DataFrame, columns: Sequence[str] = CRITICAL_COLUMNS
) -> DataFrame:
    """Return a single row with the null count of each column."""
    return rows.agg(*(F.count_if(F.isnull(name)).alias(name) for name in columns))


def profile_columns(
    raw_df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Compute null, zero and negative counts, min and max per source month and numeric column."""

    def build_profile_struct(name: str) -> Column:
        value = F.col(name)
        return named_struct(
            column_name=F.lit(name),
            row_count=F.count("*"),
            null_values=F.count("*") - F.count(value),
            zero_values=F.count_if(value == 0),
            negative_values=F.count_if(value < 0),
            min_value=F.min(value).cast("double"),
            max_value=F.max(value).cast("double"),
        )

    profile_exprs = (build_profile_struct(name).alias(name) for name in columns)
    return (
        raw_df.groupBy(*SOURCE_MONTH_COLUMNS)
        .agg(*profile_exprs)
        .select(*SOURCE_MONTH_COLUMNS, explode_structs(columns))
    )


def count_by_value(
    rows: DataFrame, column: str, count_column: str = "row_count"
) -> DataFrame:
    """Count the rows for each value of a column, including null."""
    return rows.groupBy(column).agg(F.count("*").alias(count_column))


def profile_pickup_range(raw_df: DataFrame) -> DataFrame:
    """Return each source month's pickup time range and row counts before, within and after it."""
    month_offset = cleaning.pickup_month_offset()
    return raw_df.groupBy(*SOURCE_MONTH_COLUMNS).agg(
        F.min(PICKUP_TIME).alias("earliest_pickup"),
        F.max(PICKUP_TIME).alias("latest_pickup"),
        F.count_if(month_offset < 0).alias("rows_before"),
        F.count_if(month_offset == 0).alias("rows_within"),
        F.count_if(month_offset > 0).alias("rows_after"),
        F.count_if(F.isnull(PICKUP_TIME)).alias("null_pickups"),
    )


def summarize_stored_months(bronze_df: DataFrame) -> DataFrame:
    """Summarize row counts, null fares and pickup time ranges per source file in the bronze layer."""
    return bronze_df.groupBy(*SOURCE_MONTH_COLUMNS, "source_file").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("fare_amount")).alias("null_fares"),
        F.min(PICKUP_TIME).alias("earliest_pickup"),
        F.max(PICKUP_TIME).alias("latest_pickup"),
    )


def summarize_payments(trips: DataFrame) -> DataFrame:
    """Compute the trip count and average tip per payment type label."""
    return tallies.compute_partials(
        trips, ["payment_type_label"], ["tip_amount"]
    ).select("payment_type_label", "trips", exact.mean("tip_amount").alias("avg_tip"))


def outlier_rate(trips: DataFrame) -> DataFrame:
    """Compute the count and percentage of cleaned trips flagged as fare outliers."""
    return trips.agg(
        F.count("*").alias("silver_rows"),
        F.count_if("is_outlier").alias("outlier_rows"),
    ).withColumn("outlier_pct", exact.percent("outlier_rows", "silver_rows", places=4))
