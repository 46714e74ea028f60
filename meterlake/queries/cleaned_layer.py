"""Queries that build, correct and profile the silver layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators import aggregates, cleaning, profiling, sketches
from meterlake.operators.checks import Thresholds
from meterlake.operators.corrections import compare_daily_revenue, get_valid_corrections
from meterlake.plans import bronze, corrections, history, parallel, refresh, silver
from meterlake.queries.inputs import (
    RULES,
    read_cleaned_keys,
    cleaned_trips,
    create_empty_lake,
    create_silver_lake,
    create_bronze_lake,
    raw_trips,
    table,
)
from meterlake.schema import (
    DERIVED_SCHEMA,
    PICKUP_TIME,
    SOURCE_MONTH_COLUMNS,
    TRIP_KEY,
    TYPED_TRIP_SCHEMA,
    VERSION_SCHEMA,
)
from meterlake.sources import archive, workspace
from meterlake.sources.deliveries import DataFrameDelivery


def silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze, rebuild silver from it, and return the silver table."""
    lake = create_bronze_lake(spark, data_dir)
    silver.rebuild(lake, RULES)
    return lake.cleaned_trips.read().select(
        *TYPED_TRIP_SCHEMA, *SOURCE_MONTH_COLUMNS, *DERIVED_SCHEMA
    )


def silver_clean_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each source month independently into one table and summarize the removed rows."""
    lake = create_bronze_lake(spark, data_dir)
    months = [load.month for load in bronze.read_load_history(lake)]
    parallel.for_each(
        spark, lambda month: silver.clean_month(lake, *month, RULES), months
    )
    return silver.summarize_monthly_removals(lake, months, RULES)


def silver_removal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of rows removed per rule and by deduplication across all months."""
    raw_df = raw_trips(spark, data_dir)
    return cleaning.summarize_removals(
        raw_df, cleaning.get_distinct_valid_keys(raw_df, RULES), RULES
    )


def silver_refresh_reissued(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest reissued files, refresh only the affected pickup months, and restate daily revenue."""
    lake = create_bronze_lake(spark, data_dir)

    def refresh_daily_revenue() -> DataFrame:
        refresh.refresh_silver(lake, RULES)
        return aggregates.daily_revenue(
            cleaning.exclude_outliers(lake.cleaned_trips.read())
        )

    before_df = workspace.checkpoint(refresh_daily_revenue())
    bronze.ingest(lake, DataFrameDelivery(table(spark, data_dir, "reissued_trips")))
    return compare_daily_revenue(before_df, refresh_daily_revenue())


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rows rejected by cleaning and return them with their rejection reasons."""
    lake = create_empty_lake(spark)
    silver.quarantine(lake, raw_trips(spark, data_dir), RULES)
    return lake.rejected_trips.read()


def monthly_gate_promotion(
    spark: SparkSession, data_dir: str, min_rows: int = 100
) -> DataFrame:
    """Run the quality gate on each monthly file and promote only those that pass to silver."""
    raw_df = bronze.with_audit_columns(raw_trips(spark, data_dir))
    gate_results_df = silver.promote(
        create_empty_lake(spark), raw_df, RULES, Thresholds(min_rows=min_rows)
    )
    return gate_results_df.drop("failed_checks")


def archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and clean the string-typed archive into a silver table and return that table."""
    lake = create_empty_lake(spark)
    silver.backfill(lake, table(spark, data_dir, "archive_trips"), RULES)
    return lake.archived_trips.read().select(
        *TYPED_TRIP_SCHEMA, *SOURCE_MONTH_COLUMNS, *DERIVED_SCHEMA
    )


def archive_cast_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the string values that would become null when cast, per archive file and column."""
    return archive.profile_cast_failures(table(spark, data_dir, "archive_trips"))


def silver_upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver table, upsert the corrections into it, and return the result."""
    lake = create_silver_lake(spark, data_dir)
    corrections.apply(lake, table(spark, data_dir, "trip_corrections"), RULES)
    return lake.cleaned_trips.read().select(
        *TYPED_TRIP_SCHEMA, *DERIVED_SCHEMA, "correction_id"
    )


def trip_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a history table from cleaned trips, apply corrections, and return all versions."""
    lake = create_empty_lake(spark)
    history.start(lake, raw_trips(spark, data_dir), RULES)
    history.add(
        lake, get_valid_corrections(table(spark, data_dir, "trip_corrections"), RULES)
    )
    value_columns = [name for name in TYPED_TRIP_SCHEMA if name not in TRIP_KEY]
    return lake.trip_versions.read().select(
        "vendor_id", PICKUP_TIME, *VERSION_SCHEMA, *value_columns
    )


def silver_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for duration and fare per mile after cleaning."""
    return profiling.describe_derived(
        cleaned_trips(spark, data_dir, through="fare_amount")
    )


def trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned trips by pickup hour."""
    return profiling.count_by_value(
        read_cleaned_keys(spark, data_dir), "pickup_hour", "trip_count"
    )


def silver_payment_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cleaned trip count and mean tip per payment method, including outliers."""
    return profiling.summarize_payments(
        cleaned_trips(spark, data_dir, through="tip_amount")
    )


def outlier_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many cleaned trips are excluded from the aggregates as fare outliers."""
    return profiling.outlier_rate(cleaned_trips(spark, data_dir, through="fare_amount"))


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and tail quantiles of fare, distance and duration per monthly file."""
    return sketches.estimate_monthly_quantiles(cleaned_trips(spark, data_dir))
