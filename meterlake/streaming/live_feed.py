"""Streaming jobs that turn the live feed into typed trips, cleaned trips and quality metrics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from meterlake import schema
from meterlake.functions import clock, frames
from meterlake.functions.columns import is_false_or_null
from meterlake.operators import checks, cleaning
from meterlake.operators.checks import Thresholds
from meterlake.operators.cleaning import Rules
from meterlake.schema import (
    DROPOFF_TIME,
    PICKUP_TIME,
    PICKUP_MONTH_COLUMNS,
    TRIP_KEY,
    TYPED_TRIP_SCHEMA,
)
from meterlake.sources import feed, pickup_days, workspace
from meterlake.sources.tables import Table
from meterlake.streaming.base import ForeachBatchJob

_HOURLY_QUALITY_SCHEMA = {
    "hour_start": "timestamp_ntz",
    "messages": "bigint",
    "ok_messages": "bigint",
    "null_fares": "bigint",
    "null_pickups": "bigint",
    "invalid_trips": "bigint",
    "late_messages": "bigint",
    "status": "string",
}


def filter_valid_messages(messages: DataFrame, rules: Rules) -> DataFrame:
    """Parse messages and keep valid trips. Only ``ok`` messages have values that can pass."""
    return feed.parse(messages).filter(rules.is_valid())


class FeedParser(ForeachBatchJob):
    """Write ``ok`` messages to a typed table and quarantine the rest with their raw payload.

    Each micro-batch overwrites its own partition in both tables, so replays create no duplicates.
    """

    input_columns = schema.FEED_SCHEMA

    @property
    def typed_messages(self) -> Table:
        """Successfully parsed messages with their typed trip columns."""
        columns = schema.MESSAGE_SCHEMA | {"status": "string"} | TYPED_TRIP_SCHEMA
        return self.table(
            "typed_messages", columns | {"batch_id": "bigint"}, "batch_id"
        )

    @property
    def quarantine(self) -> Table:
        """Malformed and incomplete messages with their raw payload."""
        columns = schema.FEED_SCHEMA | {"status": "string"}
        return self.table("quarantine", columns | {"batch_id": "bigint"}, "batch_id")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Parse the micro-batch once and write to both tables."""
        is_ok = F.col("status") == "ok"
        parsed_df = feed.parse(batch).withColumn(
            "payload", F.when(~is_ok, F.col("payload"))
        )
        with workspace.cached(parsed_df):
            for table, condition in (
                (self.typed_messages, is_ok),
                (self.quarantine, ~is_ok),
            ):
                partition = table.partition(batch_id)
                partition.replace(
                    parsed_df.filter(condition).select(*partition.columns)
                )

    def result(self) -> DataFrame:
        """Return all messages with their status, including trip values for ``ok`` messages."""
        quarantined_df = self.quarantine.read_or_empty().drop("payload")
        combined_df = self.typed_messages.read_or_empty().unionByName(
            quarantined_df, allowMissingColumns=True
        )
        return combined_df.drop("batch_id")


class CleanedTrips(ForeachBatchJob):
    """Maintain a cleaned table with the first valid message for each business key.

    The table doubles as deduplication state: each micro-batch appends only new keys. This drops
    duplicates however late they arrive, and lets a replay complete a partially written batch.
    """

    input_columns = schema.FEED_SCHEMA

    @property
    def trips(self) -> Table:
        """Cleaned trips with their source message ID."""
        columns = TYPED_TRIP_SCHEMA | schema.DERIVED_SCHEMA | {"message_id": "bigint"}
        return self.table("trips", columns, *PICKUP_MONTH_COLUMNS)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Append trips with new keys, reading existing keys only for the batch's pickup dates."""
        valid_df = filter_valid_messages(batch, self.rules)
        deduped_df = frames.first_per_key(
            valid_df, TRIP_KEY, ["received_at", "message_id"]
        )
        incoming_df = cleaning.with_derived_columns(deduped_df, self.rules).select(
            *self.trips.columns
        )
        if not self.trips.exists():
            self.trips.append(incoming_df, rebalance=False)
            return
        with workspace.cached(incoming_df):
            self.trips.append(self._not_stored(incoming_df))

    def result(self) -> DataFrame:
        """Return the cleaned trips."""
        return self.trips.read_or_empty().select(*self.trips.columns)

    def _not_stored(self, incoming_df: DataFrame) -> DataFrame:
        existing_keys = pickup_days.read(
            self.trips, pickup_days.of(incoming_df)
        ).select(*TRIP_KEY)
        return frames.null_safe_join(incoming_df, existing_keys, TRIP_KEY, "anti")


class QualityMonitor(ForeachBatchJob):
    """Track unparseable, invalid and late messages per arrival hour, with a status for each hour.

    The state is only one row of counts per hour (8,760 a year), so it stays in Spark's state store
    and the output table is fully overwritten after each micro-batch.
    """

    input_columns = schema.FEED_SCHEMA
    limits = Thresholds()
    late_after = timedelta(hours=1)

    @property
    def hours(self) -> Table:
        """Message counts and quality status, with one row per hour."""
        return self.table("hours", _HOURLY_QUALITY_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Aggregate the stream into running counts and a quality status per hour."""
        is_ok = F.col("status") == "ok"
        is_late = F.col("received_at") > F.col(DROPOFF_TIME) + clock.interval_lit(
            self.late_after
        )
        highest_null_rate = F.try_divide(
            F.greatest("null_fares", "null_pickups"), "ok_messages"
        )
        return (
            feed.parse(stream)
            .groupBy(
                clock.floor_to_period("received_at", clock.HOUR).alias("hour_start")
            )
            .agg(
                F.count("*").alias("messages"),
                F.count_if(is_ok).alias("ok_messages"),
                F.count_if(is_ok & F.isnull("fare_amount")).alias("null_fares"),
                F.count_if(is_ok & F.isnull(PICKUP_TIME)).alias("null_pickups"),
                F.count_if(is_ok & is_false_or_null(self.rules.is_valid())).alias(
                    "invalid_trips"
                ),
                F.count_if(is_late).alias("late_messages"),
            )
            .withColumn(
                "status", checks.status(highest_null_rate < self.limits.max_null_rate)
            )
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build a complete-mode writer that passes all hourly aggregates to :meth:`process`."""
        return super().writer(self.prepare(stream)).outputMode("complete")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Overwrite the hourly table, writing a single file instead of one per state partition."""
        self.hours.replace(batch.repartition(1))

    def result(self) -> DataFrame:
        """Return the hourly quality metrics."""
        return self.hours.read_or_empty()
