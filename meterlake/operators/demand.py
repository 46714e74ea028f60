"""Demand metrics over time: concurrent trips, wait until the next pickup, and surges.

Window partitions hold at most one clock hour of distinct timestamps, or one row per hour or day.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions import clock
from meterlake.functions.columns import named_struct, explode_structs
from meterlake.schema import DROPOFF_TIME, PICKUP_TIME
from meterlake.sources import workspace

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


def compute_peak_concurrency(trips: DataFrame) -> DataFrame:
    """Compute each day's peak concurrent trips, measured at pickups, and when it first occurred.

    Concurrency is a running sum of pickups minus dropoffs. It is computed within each hour and then
    rolled up to days, so the global window that carries it across midnight has one row per day.
    """
    net_change = F.col("net")
    has_pickups = F.col("pickups") > 0
    events = [
        named_struct(start=PICKUP_TIME, net=F.lit(1)),
        named_struct(start=DROPOFF_TIME, net=F.lit(-1)),
    ]
    event_counts = (
        trips.select(explode_structs(events))
        .groupBy("start")
        .agg(
            F.count_if(net_change > 0).alias("pickups"), F.sum(net_change).alias("net")
        )
        .withColumns(
            {"peak": F.when(has_pickups, net_change), "peak_at": F.col("start")}
        )
    )
    daily_peaks = _merge_periods(_merge_periods(event_counts, clock.HOUR), clock.DAY)
    carryover = (
        F.sum(net_change).over(Window.orderBy("start").rowsBetween(*_CUMULATIVE_FRAME))
        - net_change
    )
    return (
        daily_peaks.withColumn("peak_trips", F.col("peak") + carryover)
        .filter(has_pickups)
        .select(
            F.to_date("start").alias("pickup_date"),
            F.col("pickups").alias("trips_started"),
            "peak_trips",
            "peak_at",
        )
    )


def _merge_periods(periods: DataFrame, period_length: timedelta) -> DataFrame:
    """Roll up periods into longer ones. ``peak`` is relative to the concurrency at period start."""
    running_window = (
        Window.partitionBy("period").orderBy("start").rowsBetween(*_CUMULATIVE_FRAME)
    )
    concurrency = F.col("level")
    peak_sort_key = F.when(concurrency.isNotNull(), F.struct(-concurrency, "peak_at"))
    return (
        periods.withColumn("period", clock.period_index("start", period_length))
        .withColumn(
            "level", F.col("peak") + F.sum("net").over(running_window) - F.col("net")
        )
        .groupBy("period")
        .agg(
            F.min("start").alias("start"),
            F.sum("pickups").alias("pickups"),
            F.sum("net").alias("net"),
            F.max(concurrency).alias("peak"),
            F.min_by("peak_at", peak_sort_key).alias("peak_at"),
        )
        .drop("period")
    )


def compute_next_pickup_wait(
    trips: DataFrame, horizon: timedelta = clock.HOUR
) -> DataFrame:
    """Count dropoffs with a pickup within ``horizon`` and average the wait, by zone and hour of day.

    This is a forward as-of match without a join. Time is bucketed into slots of length ``horizon``,
    so a dropoff matches either a later pickup in its own slot or the first pickup of the next. That
    pickup is appended to each slot as a boundary row, and the slot is scanned in reverse time order.
    """
    slot_length = clock.interval_lit(horizon)
    dropoff_fields = {
        "zone": "dropoff_location_id",
        "pickup": F.lit(None),
        "dropoffs": F.lit(1),
    }
    pickup_fields = {
        "zone": "pickup_location_id",
        "pickup": PICKUP_TIME,
        "dropoffs": F.lit(0),
    }
    events = [
        named_struct(
            slot=clock.floor_to_period(DROPOFF_TIME, horizon),
            time=DROPOFF_TIME,
            **dropoff_fields,
        ),
        named_struct(slot="pickup_slot", time=PICKUP_TIME, **pickup_fields),
        named_struct(
            slot=F.col("pickup_slot") - slot_length, time="pickup_slot", **pickup_fields
        ),
    ]
    lookahead_window = (
        Window.partitionBy("slot", "zone")
        .orderBy(F.desc("time"))
        .rowsBetween(*_CUMULATIVE_FRAME)
    )
    wait, dropoffs = F.col("wait"), F.col("dropoffs")
    matched_dropoffs = F.when(wait <= horizon.total_seconds(), dropoffs).otherwise(0)
    return (
        trips.withColumn("pickup_slot", clock.floor_to_period(PICKUP_TIME, horizon))
        .select(explode_structs(events))
        .filter(F.isnotnull("zone"))
        .groupBy("zone", "slot", "time")
        .agg(F.min("pickup").alias("pickup"), F.sum(dropoffs).alias("dropoffs"))
        .withColumn(
            "wait",
            clock.seconds_between("time", F.min("pickup").over(lookahead_window)),
        )
        .filter(dropoffs > 0)
        .groupBy(
            F.col("zone").alias("dropoff_location_id"),
            F.hour("time").alias("dropoff_hour"),
        )
        .agg(
            F.sum(dropoffs).alias("dropoffs"),
            F.sum(matched_dropoffs).alias("matched_dropoffs"),
            F.try_divide(F.sum(wait * matched_dropoffs), F.sum(matched_dropoffs)).alias(
                "avg_wait_seconds"
            ),
        )
    )


def surge_hours(trips: DataFrame, factor: int = 3, min_trips: int = 5) -> DataFrame:
    """Find hours when a zone had at least ``factor`` times its mean trips for that hour of the week.

    The mean is over all dates of that weekday on which any zone had a pickup.
    """
    hourly_counts = workspace.checkpoint(
        trips.filter(F.isnotnull("pickup_location_id"))
        .groupBy("pickup_location_id", "pickup_date", "pickup_dow", "pickup_hour")
        .agg(F.count("*").alias("trips"))
    )
    dates_per_weekday = hourly_counts.groupBy("pickup_dow").agg(
        F.count_distinct("pickup_date").alias("dates")
    )
    slot_window = Window.partitionBy("pickup_location_id", "pickup_dow", "pickup_hour")
    hour_trips = F.col("trips")
    slot_trips = F.col("slot_trips")
    date_count = F.col("dates")
    midnight = F.col("pickup_date").cast("timestamp_ntz")
    return (
        hourly_counts.withColumn("slot_trips", F.sum(hour_trips).over(slot_window))
        .join(F.broadcast(dates_per_weekday), "pickup_dow")
        .filter(
            (hour_trips >= min_trips) & (hour_trips * date_count >= factor * slot_trips)
        )
        .select(
            "pickup_location_id",
            (midnight + clock.interval_lit(clock.HOUR) * F.col("pickup_hour")).alias(
                "hour_start"
            ),
            "trips",
            (slot_trips / date_count).alias("expected_trips"),
            (hour_trips * date_count / slot_trips).alias("surge_ratio"),
        )
    )
