"""Queries that run a streaming job over an input table until all available data is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators import profiling
from meterlake.queries.inputs import RULES, get_input_path
from meterlake.schema import CORRECTION_SCHEMA, PICKUP_TIME
from meterlake.sources import workspace
from meterlake.streaming.base import StreamJob
from meterlake.streaming.live_feed import CleanedTrips, FeedParser, QualityMonitor
from meterlake.streaming.trip_files import DailyRevenue, LatestCorrections, RawIngest
from meterlake.streaming.zone_activity import BusySpells, ZoneDemand


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest trip files into bronze as they arrive and summarize each stored month."""
    return profiling.summarize_stored_months(
        _run_stream_job(RawIngest, spark, data_dir, "raw_trips")
    )


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily revenue table as trip files arrive."""
    return _run_stream_job(DailyRevenue, spark, data_dir, "raw_trips")


def stream_apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest correction for each trip from an out-of-order stream."""
    return _run_stream_job(
        LatestCorrections, spark, data_dir, "trip_corrections"
    ).select(
        "vendor_id",
        PICKUP_TIME,
        *CORRECTION_SCHEMA,
        "is_deleted",
        "fare_amount",
        "tip_amount",
        "total_amount",
    )


def stream_feed_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each feed message into a typed row with a status, quarantining malformed messages."""
    return _run_stream_job(FeedParser, spark, data_dir, "trip_feed")


def stream_silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a cleaned trip table from the live feed, deduplicated by business key."""
    return _run_stream_job(CleanedTrips, spark, data_dir, "trip_feed")


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly data quality and lateness metrics for the live feed."""
    return _run_stream_job(QualityMonitor, spark, data_dir, "trip_feed")


def stream_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per zone in one-hour windows that slide every 15 minutes."""
    return _run_stream_job(ZoneDemand, spark, data_dir, "trip_feed")


def stream_zone_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each zone's pickups into periods of continuous demand."""
    return _run_stream_job(BusySpells, spark, data_dir, "trip_feed")


def _run_stream_job(
    job: type[StreamJob], spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    return job(spark, workspace.create_scratch_dir(spark), RULES).catch_up(
        get_input_path(data_dir, name)
    )
