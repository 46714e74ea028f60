"""Queries that build the gold tables and the reports derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators import aggregates, reports
from meterlake.operators.aggregates import AggregateSpec
from meterlake.operators.corrections import compare_daily_revenue
from meterlake.plans import corrections, gold
from meterlake.queries.inputs import (
    RULES,
    cleaned_trips,
    create_empty_lake,
    create_silver_lake,
    regular_trips,
    table,
)
from meterlake.schema import Month
from meterlake.sources import workspace


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all five gold tables from the silver layer and return their row and trip counts."""
    return gold.build(create_silver_lake(spark, data_dir))


def gold_build_month(
    spark: SparkSession, data_dir: str, year: int = 2024, month: int = 1
) -> DataFrame:
    """Build all five gold tables from one pickup month of the silver layer."""
    return gold.build(create_silver_lake(spark, data_dir), Month(year, month))


def gold_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, trip count and per-trip averages for each day."""
    return _materialize_aggregate(
        spark, data_dir, aggregates.daily_revenue, through="total_amount"
    )


def gold_hourly_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand by hour of day and day of week."""
    return _materialize_aggregate(
        spark, data_dir, aggregates.hourly_patterns, through="fare_amount"
    )


def gold_payment_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, tip metrics and share of trips per payment method."""
    return _materialize_aggregate(
        spark, data_dir, aggregates.payment_analysis, through="total_amount"
    )


def gold_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 pickup and dropoff zone pairs by trip count."""
    return _materialize_aggregate(
        spark, data_dir, aggregates.top_routes, through="tip_amount"
    )


def gold_distance_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count, fare metrics and share of trips per distance band."""
    return _materialize_aggregate(
        spark, data_dir, aggregates.distance_bands, through="tip_amount"
    )


def gold_refresh_changed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply corrections, refresh the affected days and compare daily revenue before and after."""
    lake = create_silver_lake(spark, data_dir)
    gold.write_aggregates(lake, lake.cleaned_trips.read(), [aggregates.daily_revenue])
    daily_table = lake.aggregate("daily_revenue")
    before_df = workspace.checkpoint(daily_table.read())
    affected_days = corrections.apply(
        lake, table(spark, data_dir, "trip_corrections"), RULES
    )
    corrections.refresh_daily_revenue(lake, affected_days)
    return compare_daily_revenue(before_df, daily_table.read())


def business_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of key business metrics from the gold tables."""
    lake = create_empty_lake(spark)
    gold.write_aggregates(
        lake,
        cleaned_trips(spark, data_dir, through="total_amount"),
        aggregates.UNTRUNCATED_AGGREGATES,
    )
    return gold.business_summary(lake)


def daily_revenue_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue and its rolling average over the last seven days with trips."""
    trips = regular_trips(spark, data_dir, through="total_amount")
    return reports.compute_rolling_revenue(aggregates.daily_revenue(trips))


def busiest_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five busiest hours of the week."""
    trips = regular_trips(spark, data_dir, through="fare_amount")
    return reports.busiest_slots(aggregates.hourly_patterns(trips))


def routes_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 routes, each ranked within its pickup zone."""
    trips = regular_trips(spark, data_dir, through="tip_amount")
    return reports.rank_routes(aggregates.top_routes(trips))


def top_destination_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five busiest routes that rank first in their pickup zone."""
    trips = regular_trips(spark, data_dir, through="tip_amount")
    return reports.leading_routes(aggregates.top_routes(trips))


def _materialize_aggregate(
    spark: SparkSession, data_dir: str, aggregate: AggregateSpec, through: str
) -> DataFrame:
    lake = create_empty_lake(spark)
    gold.write_aggregates(lake, cleaned_trips(spark, data_dir, through), [aggregate])
    return lake.aggregate(aggregate.name).read()
