"""Completeness and timeliness checks: daily volumes, late-arriving trips and feed latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions import clock, exact
from meterlake.functions.columns import div
from meterlake.operators import cleaning, order_statistics, tallies
from meterlake.schema import DROPOFF_TIME, PICKUP_MONTH_COLUMNS, SOURCE_MONTH_COLUMNS
from meterlake.sources.workspace import checkpoint


def detect_volume_anomalies(
    trips: DataFrame,
    source_months_df: DataFrame,
    weeks: int = 4,
    tolerance_pct: int = 25,
) -> DataFrame:
    """Compare each day's trip count to the median of the last ``weeks`` same weekdays with trips.

    A monthly row count check can pass with a whole day missing; here that day is flagged ``low``
    with zero trips. Every day from the start of the first source month to the end of the last gets
    a row, with status ``no_baseline`` until its weekday has had trips. Days with trips outside that
    range are flagged ``stray``. The baseline uses only delivered months, because a missing month
    has just the few trips that arrived in other months' files. The windows run on daily aggregates.
    """
    month_start = F.try_to_date(
        clock.month_label(*SOURCE_MONTH_COLUMNS), "yyyy-MM"
    ).alias("month")
    delivered_months_df = checkpoint(
        source_months_df.select(*SOURCE_MONTH_COLUMNS).distinct().select(month_start)
    )
    date_range_df = delivered_months_df.agg(
        F.sequence(F.min("month"), F.last_day(F.max("month"))).alias("days")
    )
    calendar_df = date_range_df.select(
        F.explode("days").alias("pickup_date"), F.lit(True).alias("is_due")
    )
    daily_counts_df = trips.groupBy("pickup_date").agg(F.count("*").alias("trips"))

    weekday_window = Window.partitionBy(F.dayofweek("pickup_date")).orderBy(
        "pickup_date"
    )
    preceding_window = weekday_window.rowsBetween(Window.unboundedPreceding, -1)
    baseline_counts = F.collect_list(F.when(F.isnotnull("month"), F.col("trips")))
    recent_counts = F.slice(F.reverse(baseline_counts.over(preceding_window)), 1, weeks)
    middle_values = [
        F.get("recent", div(F.size("recent") - n, 2).cast("int")) for n in (0, 1)
    ]
    scaled_count = F.zeroifnull("trips") * 100
    baseline = F.col("usual_trips")
    status = (
        F.when(F.isnull("is_due"), "stray")
        .when(baseline.isNull(), "no_baseline")
        .when(scaled_count < baseline * (100 - tolerance_pct), "low")
        .when(scaled_count > baseline * (100 + tolerance_pct), "high")
        .otherwise("usual")
    )
    return (
        calendar_df.join(daily_counts_df, "pickup_date", "full")
        .join(
            delivered_months_df,
            F.trunc("pickup_date", "month") == F.col("month"),
            "left",
        )
        .withColumn("recent", F.sort_array(recent_counts))
        .withColumn("usual_trips", F.when(F.col("is_due"), sum(middle_values) / 2))
        .select(
            "pickup_date",
            F.zeroifnull("trips").alias("trips"),
            baseline,
            status.alias("status"),
        )
    )


def summarize_late_arrivals(trips: DataFrame) -> DataFrame:
    """Report each pickup month's completeness as files arrive, to show when it can be finalized.

    ``months_late`` is 0 for the month's own file, and negative for trips in an earlier file.
    ``complete_pct`` is the cumulative share of the month's trips up to and including that file.
    """
    month_window = Window.partitionBy(*PICKUP_MONTH_COLUMNS)
    cumulative_trips = F.sum("trips").over(month_window.orderBy("months_late"))
    total_trips = F.sum("trips").over(month_window)
    group_cols = [
        *PICKUP_MONTH_COLUMNS,
        (-cleaning.pickup_month_offset()).alias("months_late"),
    ]
    return tallies.compute_partials(trips, group_cols, ["total_amount"]).select(
        *PICKUP_MONTH_COLUMNS,
        "months_late",
        "trips",
        exact.total("total_amount").alias("revenue"),
        exact.percent(cumulative_trips, total_trips).alias("complete_pct"),
    )


def compute_feed_latency(parsed_messages_df: DataFrame) -> DataFrame:
    """Compute exact per-vendor percentiles of dropoff-to-message latency, in whole seconds.

    These show how long a live report must wait before its results are final. A negative latency
    means that the meter's clock runs ahead.
    """
    histogram_df = order_statistics.build_histogram(
        parsed_messages_df.filter(F.isnotnull(DROPOFF_TIME)),
        ["vendor_id"],
        clock.whole_seconds_between(DROPOFF_TIME, "received_at"),
    )
    percentiles = {"median_seconds": 50, "p90_seconds": 90, "p99_seconds": 99}
    vendor_latency_df = order_statistics.compute_percentiles(
        histogram_df, ["vendor_id"], percentiles
    )
    return vendor_latency_df.withColumnRenamed("trips", "messages")
