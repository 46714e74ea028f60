"""Input readers and lake setup for the built-in queries.

If ``data_dir`` is the root of a lake, raw and cleaned trips are read from its stored layers.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators import cleaning
from meterlake.operators.cleaning import Rules
from meterlake.plans import bronze, builds, silver
from meterlake.schema import AUDIT_SCHEMA
from meterlake.sources import files, workspace
from meterlake.sources.deliveries import DataFrameDelivery
from meterlake.sources.lake import Lake

# Validate trips against a fixed as-of time so that query results don't depend on the run date.
RULES = Rules(as_of=datetime(2025, 1, 1))


def get_input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return files.join(data_dir, f"{table_name}.parquet")


def table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table using the schema of its Parquet files."""
    return spark.read.parquet(get_input_path(data_dir, table_name))


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw trips of all monthly files."""
    bronze_table = Lake.under(spark, data_dir).raw_trips
    return (
        bronze_table.read().drop(*AUDIT_SCHEMA)
        if bronze_table.exists()
        else table(spark, data_dir, "raw_trips")
    )


def cleaned_trips(
    spark: SparkSession, data_dir: str, through: str | None = None
) -> DataFrame:
    """Return cleaned trips, including fare outliers, with their columns up to ``through``."""
    lake = Lake.under(spark, data_dir)
    if lake.cleaned_trips.exists():
        return builds.require_complete_silver(lake).read()
    return cleaning.clean(raw_trips(spark, data_dir), RULES, through)


def read_cleaned_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned trips for callers that need only the business key and date parts."""
    lake = Lake.under(spark, data_dir)
    if lake.cleaned_trips.exists():
        return builds.require_complete_silver(lake).read()
    return cleaning.get_distinct_valid_keys(raw_trips(spark, data_dir), RULES)


def regular_trips(
    spark: SparkSession, data_dir: str, through: str | None = None
) -> DataFrame:
    """Return cleaned trips, excluding fare outliers, with their columns up to ``through``."""
    return cleaning.exclude_outliers(cleaned_trips(spark, data_dir, through))


def create_empty_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in a scratch directory."""
    return Lake.under(spark, workspace.create_scratch_dir(spark))


def create_bronze_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake with all monthly files ingested into bronze."""
    lake = create_empty_lake(spark)
    bronze.ingest(lake, DataFrameDelivery(raw_trips(spark, data_dir)))
    return lake


def create_silver_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake containing only the silver table, built directly from the monthly files."""
    lake = create_empty_lake(spark)
    silver.write_cleaned_trips(
        lake.cleaned_trips, bronze.with_audit_columns(raw_trips(spark, data_dir)), RULES
    )
    return lake
