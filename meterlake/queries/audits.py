"""Audit queries for completeness, duplicates and monetary amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators import aggregates, audits, cleaning, drift, money, timeliness
from meterlake.plans import gold, medallion
from meterlake.queries.inputs import (
    RULES,
    read_cleaned_keys,
    cleaned_trips,
    create_silver_lake,
    raw_trips,
    regular_trips,
    table,
)
from meterlake.sources import feed
from meterlake.sources.lake import Lake


def trip_conservation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts across the stored layers to account for every raw row.

    An existing lake is audited as is. For a directory of input tables, the layers are built first.
    """
    lake = Lake.under(spark, data_dir)
    if not lake.cleaned_trips.exists():
        lake = create_silver_lake(spark, data_dir)
        gold.write_aggregates(
            lake, lake.cleaned_trips.read(), aggregates.UNTRUNCATED_AGGREGATES
        )
    return medallion.reconcile_layers(lake, raw_trips(spark, data_dir), RULES)


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find business keys shared by valid rows, distinguishing exact duplicates from conflicts."""
    return audits.find_duplicate_keys(raw_trips(spark, data_dir), RULES)


def resent_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips resent with slightly shifted timestamps, which key-based deduplication misses."""
    return audits.find_near_duplicate_trips(
        cleaned_trips(spark, data_dir, through="total_amount")
    )


def vendor_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid, duplicate and out-of-month rows per vendor and monthly file."""
    raw_df = raw_trips(spark, data_dir)
    return audits.build_vendor_scorecard(raw_df, cleaning.clean(raw_df, RULES), RULES)


def vendor_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive days with no trips from a vendor, a data loss that row counts miss."""
    return audits.find_reporting_gaps(cleaned_trips(spark, data_dir))


def daily_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily volume with the same weekday in prior weeks; missing days are flagged as low."""
    return timeliness.detect_volume_anomalies(
        read_cleaned_keys(spark, data_dir), raw_trips(spark, data_dir)
    )


def late_filing_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each pickup month's trips by arrival in its own, an earlier or a later file."""
    return timeliness.summarize_late_arrivals(regular_trips(spark, data_dir))


def feed_delay_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute live feed latency from dropoff to message arrival for each vendor."""
    return timeliness.compute_feed_latency(
        feed.parse(table(spark, data_dir, "trip_feed"))
    )


def monthly_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the payment, distance, hour and zone distributions between monthly files."""
    return drift.compute_population_stability(regular_trips(spark, data_dir))


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match refunds to their original charges, which still count as revenue after cleaning."""
    return money.match_refunds(raw_trips(spark, data_dir))


def daily_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue, both gross and net of refunded trips."""
    trips_df = regular_trips(spark, data_dir, through="total_amount")
    return money.compute_net_revenue(trips_df, raw_trips(spark, data_dir))


def missing_fare_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips rejected for a missing fare, with the fare derived from their total."""
    return money.recover_missing_fares(raw_trips(spark, data_dir), RULES)


def total_amount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips whose total differs from the sum of their charges, per vendor and month."""
    return money.reconcile_totals(cleaned_trips(spark, data_dir, through="airport_fee"))


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find per-route fare outliers that a single global threshold misses."""
    return money.route_fare_outliers(
        cleaned_trips(spark, data_dir, through="fare_amount")
    )
