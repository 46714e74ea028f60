"""Reports built from the aggregate tables.

Their inputs have one row per day, hour of the week, label, band or top route, so unpartitioned
windows stay small regardless of trip volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions import exact, frames
from meterlake.operators.aggregates import SHORTEST_BAND
from meterlake.schema import ROUTE_KEY


def compute_rolling_revenue(daily: DataFrame, days: int = 7) -> DataFrame:
    """Return daily revenue with its trailing average. The window skips days without trips."""
    trailing_window = Window.orderBy("pickup_date").rowsBetween(
        1 - days, Window.currentRow
    )
    return daily.withColumn(
        "recent", exact.sum_state("total_revenue", over=trailing_window)
    ).select(
        "pickup_date",
        "total_trips",
        "total_revenue",
        exact.mean("recent").alias(f"revenue_{days}day_avg"),
    )


def busiest_slots(hourly: DataFrame, count: int = 5) -> DataFrame:
    """Return the top hours of the week by trip count, ranked from 1; ties go to the earlier hour."""
    rank_window = Window.orderBy(F.desc("total_trips"), "pickup_dow", "pickup_hour")
    return hourly.select(
        F.row_number().over(rank_window).alias("slot_rank"),
        "pickup_dow",
        "pickup_hour",
        "day_of_week_label",
        "total_trips",
        "avg_fare",
        "avg_distance",
        "avg_duration",
    ).filter(F.col("slot_rank") <= count)


def rank_routes(routes: DataFrame) -> DataFrame:
    """Rank routes by trip count within their pickup zone; tied routes share a rank."""
    zone_window = Window.partitionBy("pickup_location_id").orderBy(F.desc("trip_count"))
    return routes.withColumn("rank_within_pickup_zone", F.rank().over(zone_window))


def leading_routes(routes: DataFrame, count: int = 5) -> DataFrame:
    """Return the busiest routes among those ranked first in their pickup zone."""
    return (
        rank_routes(routes)
        .filter(F.col("rank_within_pickup_zone") == 1)
        .drop("rank_within_pickup_zone")
        .orderBy(F.desc("trip_count"), *ROUTE_KEY)
        .limit(count)
    )


def summarize_daily_totals(daily: DataFrame) -> DataFrame:
    """Aggregate daily metrics into one row of totals and averages, weighting each day equally."""
    measures = ("total_revenue", "avg_fare", "avg_distance_miles")
    return daily.agg(
        F.zeroifnull(F.sum("total_trips")).alias("total_trips"),
        *(exact.sum_state(measure).alias(measure) for measure in measures),
    ).select(
        "total_trips",
        exact.total("total_revenue").alias("total_revenue"),
        exact.mean("total_revenue").alias("avg_daily_revenue"),
        exact.mean("avg_fare").alias("avg_fare"),
        exact.mean("avg_distance_miles").alias("avg_distance_miles"),
    )


def build_business_summary(
    daily: DataFrame, hourly: DataFrame, payments: DataFrame, bands: DataFrame
) -> DataFrame:
    """Build a single row of KPIs: totals, top payment method, peak hour and short-trip share."""
    payment_sort_key = F.struct(-F.col("trip_count"), "payment_type_label")
    top_payment_df = payments.agg(
        F.min_by("payment_type_label", payment_sort_key).alias("top_payment"),
        F.min_by("share_of_trips_pct", payment_sort_key).alias("top_payment_pct"),
    )
    hour_sort_key = F.struct(-F.col("total_trips"), "pickup_dow", "pickup_hour")
    peak_hour_df = hourly.agg(
        F.min_by("day_of_week_label", hour_sort_key).alias("peak_day"),
        F.min_by("pickup_hour", hour_sort_key).alias("peak_hour"),
    )
    short_trips_df = bands.filter(F.col("distance_band") == SHORTEST_BAND).agg(
        F.zeroifnull(F.max("share_pct")).alias("short_trip_pct")
    )
    return frames.combine_single_rows(
        [summarize_daily_totals(daily), top_payment_df, peak_hour_df, short_trips_df]
    )
