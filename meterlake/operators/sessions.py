"""Gap-based sessionization of events.

A window partitioned only by key would send all events of a hot key to one task. Events are
therefore sessionized per day first, and only the sessions near midnight are merged across days.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions import clock
from meterlake.functions.columns import is_false_or_null


def sessionize_by_day(
    events_df: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    gap: timedelta,
    weight: str | None = None,
) -> DataFrame:
    """Build sessions per key and ``day``, with ``first_time``, ``last_time`` and ``events``.

    Each row counts as one event, unless ``weight`` names a column of simultaneous event counts.
    """
    day_window = Window.partitionBy(*key_cols, "day").orderBy(time_col)
    cumulative_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    event_time = F.col(time_col)
    gap_interval = clock.interval_lit(gap)
    event_count = F.col(weight) if weight else F.lit(1)
    is_session_start = F.col("opens")
    cumulative_count = F.col("seen")
    return (
        events_df.withColumn("day", F.to_date(time_col))
        .withColumns(
            {
                "seen": F.sum(event_count).over(cumulative_window),
                "opens": is_false_or_null(
                    event_time <= F.lag(time_col).over(day_window) + gap_interval
                ),
                "closes": is_false_or_null(
                    F.lead(time_col).over(day_window) <= event_time + gap_interval
                ),
            }
        )
        .withColumns(
            {
                "first_time": F.max(F.when(is_session_start, event_time)).over(
                    cumulative_window
                ),
                "events": cumulative_count
                - F.max(F.when(is_session_start, cumulative_count - event_count)).over(
                    cumulative_window
                ),
            }
        )
        .filter("closes")
        .select(*key_cols, "first_time", event_time.alias("last_time"), "events", "day")
    )


def merge_daily_sessions(
    daily_sessions_df: DataFrame, key_cols: Sequence[str], gap: timedelta
) -> DataFrame:
    """Merge per-day sessions that continue across midnight.

    A key's sessions near midnight share one window partition, which holds at most two per day. All
    other sessions are already complete and stay partitioned by day.
    """
    merge_window = Window.partitionBy(*key_cols, "lane").orderBy("first_time")
    cumulative_window = merge_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    first_time = F.col("first_time")
    continues_previous = first_time <= F.lag("last_time").over(
        merge_window
    ) + clock.interval_lit(gap)
    return (
        daily_sessions_df.withColumn(
            "lane", F.when(~_is_near_midnight(gap), F.col("day"))
        )
        .withColumn("opening", F.when(is_false_or_null(continues_previous), first_time))
        .withColumn("first_time", F.max("opening").over(cumulative_window))
        .groupBy(*key_cols, "lane", "first_time")
        .agg(F.max("last_time").alias("last_time"), F.sum("events").alias("events"))
        .drop("lane")
    )


def sessionize(
    events_df: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    gap: timedelta,
    min_events: int = 1,
) -> DataFrame:
    """Return the complete sessions with at least ``min_events`` events."""
    has_min_events = F.col("events") >= min_events
    daily_sessions_df = sessionize_by_day(events_df, key_cols, time_col, gap).filter(
        has_min_events | _is_near_midnight(gap)
    )
    return merge_daily_sessions(daily_sessions_df, key_cols, gap).filter(has_min_events)


def _is_near_midnight(gap: timedelta) -> Column:
    day = F.col("day")
    gap_interval = clock.interval_lit(gap)
    is_near_day_start = F.to_date(F.col("first_time") - gap_interval) < day
    is_near_day_end = F.to_date(F.col("last_time") + gap_interval) > day
    return is_near_day_start | is_near_day_end
