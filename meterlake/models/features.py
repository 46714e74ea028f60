"""Trip filters and features shared by several models."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions import clock
from meterlake.schema import PICKUP_TIME, WEEKEND_DAYS


def filter_plausible_trips(
    trips: DataFrame, max_miles: int = 100, max_minutes: int = 180
) -> DataFrame:
    """Filter out trips with an implausible distance or duration."""
    miles = F.col("trip_distance")
    minutes = F.col("trip_duration_minutes")
    return trips.filter((miles > 0) & (miles <= max_miles) & (minutes <= max_minutes))


def split_by_pickup_time(
    trips: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split trips into those picked up before the cutoff and those picked up at or after it."""
    is_before_cutoff = F.col(PICKUP_TIME) < clock.timestamp_lit(cutoff)
    return trips.filter(is_before_cutoff), trips.filter(~is_before_cutoff)


def time_slot() -> Column:
    """Return the pickup hour, offset by 24 at weekends."""
    return F.col("pickup_hour") + F.when(
        F.col("pickup_dow").isin(*WEEKEND_DAYS), 24
    ).otherwise(0)


def safe_log(column: str) -> Column:
    """Return the natural log of a non-negative column, kept finite at zero, infinity and NaN."""
    return F.ln(F.least(column, F.lit(1e6)) + 0.1)


def log_bucket(column: str, fineness: int = 4) -> Column:
    """Bucket a column on a log scale, with ``fineness`` buckets per factor of e."""
    return F.floor(safe_log(column) * fineness)
