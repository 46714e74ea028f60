"""Streaming jobs that track pickup activity per zone."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake import schema
from meterlake.functions.clock import DAY
from meterlake.operators import sessions
from meterlake.schema import PICKUP_TIME, TRIP_KEY, TYPED_TRIP_SCHEMA
from meterlake.sources import workspace
from meterlake.sources.tables import Table
from meterlake.streaming.base import ForeachBatchJob
from meterlake.streaming.live_feed import filter_valid_messages

_ZONE_COLUMN = "pickup_location_id"
_PICKUP_EVENT_SCHEMA = {
    name: TYPED_TRIP_SCHEMA[name] for name in (*TRIP_KEY, _ZONE_COLUMN)
}


class _PickupJob(ForeachBatchJob):
    """Base job that stores the feed's pickups by day. Subclasses aggregate the affected days.

    Pickups are deduplicated on read, so duplicate messages and replayed batches count only once.
    """

    input_columns = schema.FEED_SCHEMA

    @property
    def pickups(self) -> Table:
        """The vendor, time and zone of every valid message with a non-null pickup zone."""
        return self.table("pickups", _PICKUP_EVENT_SCHEMA | {"day": "date"}, "day")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Append the batch's pickups and recompute the aggregates for the affected days."""
        pickups_df = (
            filter_valid_messages(batch, self.rules)
            .filter(F.isnotnull(_ZONE_COLUMN))
            .select(*_PICKUP_EVENT_SCHEMA, F.to_date(PICKUP_TIME).alias("day"))
        )
        with workspace.cached(pickups_df):
            self.pickups.append(pickups_df, rebalance=False)
            days = {day for (day,) in pickups_df.select("day").distinct().collect()}
        self._summarise(days)

    @abstractmethod
    def _summarise(self, days: set[date]) -> None:
        """Recompute all output that depends on the pickups of the given days."""

    def _pickups_on(self, days: Iterable[date]) -> DataFrame:
        return (
            self.pickups.read_partitions((day,) for day in days).drop("day").distinct()
        )


class ZoneDemand(_PickupJob):
    """Count pickups per zone in 60-minute windows that slide every 15 minutes."""

    @property
    def windows(self) -> Table:
        """The pickup counts, partitioned by window start date."""
        bounds = {"window_start": "timestamp_ntz", "window_end": "timestamp_ntz"}
        columns = {_ZONE_COLUMN: "bigint", **bounds, "pickups": "bigint", "day": "date"}
        return self.table("windows", columns, "day")

    def result(self) -> DataFrame:
        """Return one row per zone and window with at least one pickup."""
        return self.windows.read_or_empty().drop("day")

    def _summarise(self, days: set[date]) -> None:
        # The last windows of a day extend past midnight, so the previous day is affected too.
        affected_days = days | {day - DAY for day in days if day > date.min}
        counts_df = (
            self._pickups_on(affected_days | {day + DAY for day in affected_days})
            .groupBy(_ZONE_COLUMN, F.window(PICKUP_TIME, "60 minutes", "15 minutes"))
            .count()
            .select(
                _ZONE_COLUMN,
                "window.start",
                "window.end",
                "count",
                F.to_date("window.start"),
            )
            .toDF(*self.windows.columns)
            .filter(
                F.unix_date("day").isin(
                    [(day - date(1970, 1, 1)).days for day in affected_days]
                )
            )
        )
        self.windows.replace_partitions(counts_df, [(day,) for day in affected_days])


class BusySpells(_PickupJob):
    """Sessionize each zone's pickups with a ten-minute inactivity gap.

    Stored sessions are split at midnight, so a late message rewrites only its own day, even if it
    connects two sessions in a zone that stays busy for weeks. Daily sessions are merged on read.
    """

    gap = timedelta(minutes=10)

    @property
    def daily_spells(self) -> Table:
        """The sessions within each day."""
        bounds = {"first_time": "timestamp_ntz", "last_time": "timestamp_ntz"}
        columns = {_ZONE_COLUMN: "bigint", **bounds, "events": "bigint", "day": "date"}
        return self.table("daily_spells", columns, "day")

    def result(self) -> DataFrame:
        """Return one row per session, merged across day boundaries."""
        sessions_df = sessions.merge_daily_sessions(
            self.daily_spells.read_or_empty(), [_ZONE_COLUMN], self.gap
        )
        return sessions_df.toDF(_ZONE_COLUMN, "first_pickup", "last_pickup", "pickups")

    def _summarise(self, days: set[date]) -> None:
        # Feed timestamps are whole seconds, so this yields at most 86,400 rows per zone and day.
        counts_per_second_df = (
            self._pickups_on(days).groupBy(_ZONE_COLUMN, PICKUP_TIME).count()
        )
        sessions_df = sessions.sessionize_by_day(
            counts_per_second_df, [_ZONE_COLUMN], PICKUP_TIME, self.gap, weight="count"
        )
        self.daily_spells.replace_partitions(sessions_df, [(day,) for day in days])
