"""Queries that profile monthly files and ingest them into the bronze layer."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators import audits, headers, profiling, sketches
from meterlake.plans import bronze
from meterlake.queries.inputs import (
    create_empty_lake,
    create_bronze_lake,
    raw_trips,
    table,
)
from meterlake.schema import RAW_DELIVERY_SCHEMA
from meterlake.sources.deliveries import DataFrameDelivery

log = logging.getLogger(__name__)


def schema_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each monthly file's present, missing and extra columns, and whether it is loadable."""
    return headers.validate(table(spark, data_dir, "source_files"))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect added columns, removed columns and type changes between consecutive monthly files."""
    return headers.detect_schema_drift(table(spark, data_dir, "source_files"))


def raw_preview(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Log the raw schema and return up to ``rows`` raw rows."""
    raw_df = raw_trips(spark, data_dir)
    log.info(
        "raw columns: %s", ", ".join(f"{name} {dtype}" for name, dtype in raw_df.dtypes)
    )
    return raw_df.limit(rows)


def raw_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the main measures before cleaning."""
    return profiling.describe(raw_trips(spark, data_dir))


def raw_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the raw fare, pickup time, distance and passenger count columns."""
    return profiling.null_counts(raw_trips(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, zeros, negative values and min/max of each numeric column per monthly file."""
    return profiling.profile_columns(raw_trips(spark, data_dir))


def raw_payment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows per payment code, including codes that have no label."""
    return profiling.count_by_value(raw_trips(spark, data_dir), "payment_type")


def raw_pickup_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each monthly file's pickup time range and number of out-of-month pickups."""
    return profiling.profile_pickup_range(raw_trips(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct keys and routes per file to detect duplicated or partial loads."""
    return sketches.estimate_distinct_counts(raw_trips(spark, data_dir))


def reissue_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff a reissued monthly file against the current data, per vendor, before ingesting it."""
    reissued_df = table(spark, data_dir, "reissued_trips")
    return audits.reissue_diff(raw_trips(spark, data_dir), reissued_df)


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all monthly files into bronze and return the rows with their source file names."""
    bronze_df = create_bronze_lake(spark, data_dir).raw_trips.read()
    return bronze_df.select(*RAW_DELIVERY_SCHEMA, "source_file")


def bronze_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all monthly files and reconcile each month's row count with the load history."""
    return bronze.reconcile_loads(create_bronze_lake(spark, data_dir))


def bronze_reload_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite months with their reissued files and summarize every month before and after."""
    lake = create_bronze_lake(spark, data_dir)
    loads = bronze.ingest(
        lake, DataFrameDelivery(table(spark, data_dir, "reissued_trips"))
    )
    return bronze.summarize_load_impact(lake, loads)


def bronze_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the original and then the reissued files one by one, and return the load history."""
    lake = create_empty_lake(spark)
    for table_name in ("raw_trips", "reissued_trips"):
        bronze.ingest_sequentially(
            lake, DataFrameDelivery(table(spark, data_dir, table_name))
        )
    return lake.loads.read_or_empty().drop("loaded_at")
