"""Streaming jobs that process raw trip files and correction files."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from meterlake import schema
from meterlake.functions import exact, frames
from meterlake.operators import aggregates, cleaning, corrections, joins, tallies
from meterlake.plans import bronze
from meterlake.schema import PICKUP_MONTH_COLUMNS, SOURCE_MONTH_COLUMNS, TRIP_KEY
from meterlake.sources import deliveries, pickup_days, workspace
from meterlake.sources.lake import CLEANED_TRIP_SCHEMA, VALID_CORRECTION_SCHEMA
from meterlake.sources.tables import Table
from meterlake.streaming.base import ForeachBatchJob

_BATCH_SCHEMA = {"batch_id": "bigint"}
_DEDUP_COLUMNS = cleaning.columns_through("total_amount")
_DEDUPED_TRIP_SCHEMA = {
    name: CLEANED_TRIP_SCHEMA[name]
    for name in (*_DEDUP_COLUMNS, "pickup_date", *PICKUP_MONTH_COLUMNS)
} | _BATCH_SCHEMA
_DAILY_GROUP_SCHEMA = {"pickup_date": "date", "is_outlier": "boolean"}
_MEASURES = aggregates.daily_revenue.measures


class RawIngest(ForeachBatchJob):
    """Ingest every row of every file into a raw table exactly once, adding audit columns.

    A declared schema would turn a missing column into nulls and fail on type drift. The stream
    therefore only selects the files of each micro-batch, which are then validated and cast as in
    a batch load. A rejected file fails the job before any file in its batch is written. Each batch
    overwrites its own partitions within the source months, so replaying a batch is idempotent.
    """

    input_columns = schema.RAW_DELIVERY_SCHEMA

    @property
    def trips(self) -> Table:
        """The raw trips table."""
        columns = schema.RAW_DELIVERY_SCHEMA | schema.AUDIT_SCHEMA | _BATCH_SCHEMA
        return self.table("trips", columns, *SOURCE_MONTH_COLUMNS, *_BATCH_SCHEMA)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build a writer over each row's file path only, so no data columns are read."""
        return super().writer(stream.select("_metadata.file_path"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Write the batch's files directly to the table, without shuffling or sorting rows."""
        paths = [unquote(path) for (path,) in batch.distinct().collect()]
        if paths:
            raw_df = bronze.with_audit_columns(
                deliveries.read_files(batch.sparkSession, paths)
            )
            raw_df = raw_df.withColumn("batch_id", F.lit(batch_id))
            with workspace.unsorted_writes(batch.sparkSession):
                self.trips.replace_partitions(raw_df, [], rebalance=False)

    def result(self) -> DataFrame:
        """Return the ingested rows."""
        return self.trips.read_or_empty().drop(*_BATCH_SCHEMA)


class DailyRevenue(ForeachBatchJob):
    """Incrementally maintain daily revenue, matching the batch job's output for the same rows.

    A later row can supersede an earlier one with the same key, so incoming rows are deduplicated
    against the stored rows for their keys only. The new rows are added to exact daily partial
    aggregates, and the superseded rows are retracted.

    The partial aggregates of the last two batches are stored in two alternating tables. A batch
    starts from the previous batch's aggregates and ignores rows stored under its own batch ID, so
    replaying it is idempotent.
    """

    input_columns = schema.RAW_DELIVERY_SCHEMA

    @property
    def winners(self) -> Table:
        """Each row that ranked first for its key after a batch, up to the last column revenue needs."""
        return self.table("winners", _DEDUPED_TRIP_SCHEMA, *PICKUP_MONTH_COLUMNS)

    @property
    def daily_revenue(self) -> Table:
        """The daily revenue table, with one row per pickup date."""
        return self.table("daily_revenue", schema.AGGREGATE_SCHEMAS["daily_revenue"])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply the batch's changes to the aggregates of the affected pickup dates."""
        previous_partials_df = self._tallies(batch_id - 1).read_or_empty()
        deduped_df = cleaning.deduplicate(
            cleaning.filter_valid_trips(batch, self.rules).select(*_DEDUP_COLUMNS)
        )
        extra_columns = cleaning.pickup_date_parts() | {
            "batch_id": F.lit(batch_id).cast("bigint")
        }
        with workspace.staging(batch.sparkSession) as stage:
            changes_df = stage(
                deduped_df.withColumns(extra_columns).select(*_DEDUPED_TRIP_SCHEMA)
            ).withColumn("place", F.lit(1))
            if self.winners.exists():
                changes_df = self._against_stored(
                    changes_df, previous_partials_df, batch_id, stage
                )
            added_df, retracted_df = (
                changes_df.filter(F.col("place") == rank).drop("place")
                for rank in (1, 2)
            )
            partials = [
                previous_partials_df,
                self._tally(added_df),
                tallies.negate_partials(self._tally(retracted_df), _MEASURES),
            ]
            partials_table = self._tallies(batch_id)
            partials_table.replace(
                tallies.roll_up(
                    frames.union_by_name(partials), list(_DAILY_GROUP_SCHEMA), _MEASURES
                )
            )
            self.winners.append(added_df)
        daily_partials_df = cleaning.exclude_outliers(partials_table.read()).filter(
            F.col("trips") > 0
        )
        self.daily_revenue.replace(
            aggregates.daily_revenue.from_tallies(daily_partials_df)
        )

    def result(self) -> DataFrame:
        """Return the daily revenue table."""
        return self.daily_revenue.read_or_empty()

    def _against_stored(
        self,
        incoming_df: DataFrame,
        known_days_df: DataFrame,
        batch_id: int,
        stage: workspace.Stage,
    ) -> DataFrame:
        """Return incoming rows that rank first (``place`` 1) and rows they supersede (``place`` 2)."""
        late_df = pickup_days.join(
            incoming_df, known_days_df.select("pickup_date"), "semi"
        )
        stored_df = self.winners.read_partitions(pickup_days.months(late_df))
        history_df = joins.filter_by_keys(
            stored_df.filter(F.col("batch_id") < batch_id), late_df, TRIP_KEY
        )
        current_df = stage(cleaning.deduplicate(history_df))
        matched_df = joins.filter_by_keys(incoming_df, current_df, TRIP_KEY)

        # Break ties in favour of the stored row.
        dedup_window = Window.partitionBy(*TRIP_KEY).orderBy(
            *_DEDUP_COLUMNS[len(TRIP_KEY) :], "batch_id"
        )
        rank_columns = {
            "place": F.row_number().over(dedup_window),
            "won": F.first("batch_id").over(dedup_window),
        }
        ranked_df = frames.union_by_name([matched_df, current_df]).withColumns(
            rank_columns
        )
        updates_df = stage(ranked_df.filter(F.col("won") == batch_id).drop("won"))
        return joins.filter_by_keys(
            incoming_df, current_df, TRIP_KEY, "anti"
        ).unionByName(updates_df)

    def _tally(self, trips_df: DataFrame) -> DataFrame:
        return tallies.compute_partials(
            cleaning.with_derived_columns(trips_df, self.rules),
            list(_DAILY_GROUP_SCHEMA),
            _MEASURES,
        )

    def _tallies(self, batch_id: int) -> Table:
        columns = (
            _DAILY_GROUP_SCHEMA
            | {"trips": "bigint"}
            | dict.fromkeys(_MEASURES, exact.SUM_STATE_TYPE)
        )
        return self.table(f"tallies_{batch_id % 2}", columns)


class LatestCorrections(ForeachBatchJob):
    """Maintain the latest correction for each trip, regardless of arrival order.

    A delete stays in the table as a tombstone, so that an older upsert cannot restore the trip.
    """

    input_columns = schema.RAW_CORRECTION_SCHEMA

    @property
    def received(self) -> Table:
        """All valid corrections received so far. Only read to recover from an interrupted batch."""
        return self.table("received", VALID_CORRECTION_SCHEMA, *PICKUP_MONTH_COLUMNS)

    @property
    def winners(self) -> Table:
        """The latest correction for each business key."""
        return self.table("winners", VALID_CORRECTION_SCHEMA, *PICKUP_MONTH_COLUMNS)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Merge the batch's valid corrections into their month partitions, keeping the latest per trip."""
        valid_df = corrections.get_valid_corrections(batch, self.rules)
        self.received.append(valid_df)
        months = pickup_days.months(valid_df)
        start_marker = {"batch_id": batch_id}
        if self.winners.note("begun") == start_marker:
            # The previous attempt may have failed while swapping the output partition directories.
            candidates_df = self.received.read_partitions(months)
        else:
            self.winners.write_note("begun", start_marker)
            candidates_df = valid_df.unionByName(self.winners.read_partitions(months))
        self.winners.replace_partitions(
            corrections.get_latest_per_trip(candidates_df), months
        )

    def result(self) -> DataFrame:
        """Return the latest correction for each trip, with all its trip columns."""
        return self.winners.read_or_empty()
