"""Test that streaming results are independent of batching, arrival order, restarts and replays."""

import random
import re
from datetime import datetime
from pathlib import Path

import pytest

from meterlake.operators import profiling
from meterlake.queries.catalog import QUERIES
from meterlake.queries.inputs import RULES
from meterlake.schema import (
    DERIVED_SCHEMA,
    DROPOFF_TIME,
    PICKUP_TIME,
    RAW_TRIP_SCHEMA,
    SOURCE_MONTH_COLUMNS,
    TRIP_KEY,
    TYPED_TRIP_SCHEMA,
    Month,
)
from meterlake.streaming.live_feed import CleanedTrips, FeedParser, QualityMonitor
from meterlake.streaming.trip_files import DailyRevenue, LatestCorrections, RawIngest
from meterlake.streaming.zone_activity import BusySpells, ZoneDemand
from tests import awkward
from tests.support import assert_same_rows, get_reference_rows, message, trip, values


class StreamingJobHarness:
    """Write files to a landing directory and restart the streaming job for each one."""

    def __init__(self, spark, folder, job_type):
        self.job = job_type(spark, str(folder / "job"), RULES)
        self.folder = folder / "landing"
        self.files = 0

    def deliver(self, rows):
        awkward.write_parquet(
            self.folder / f"{self.files}.parquet", self.job.input_columns, rows
        )
        self.files += 1
        return self.job.catch_up(str(self.folder))

    def lose_last_commit(self):
        """Simulate a crash between writing and committing the last batch, so Spark replays it."""
        for path in Path(self.job.folder, "checkpoint", "commits").glob(
            f"*{self.files - 1}*"
        ):
            path.unlink()


def run_with_restarts(spark, folder, job_type, table):
    rows = awkward.tables()[table]
    random.Random(3).shuffle(rows)
    harness = StreamingJobHarness(spark, folder, job_type)
    harness.deliver(rows[: len(rows) // 3])
    harness.lose_last_commit()
    return harness.deliver(rows[len(rows) // 3 :])


@pytest.mark.parametrize(
    ("job_type", "table", "definition"),
    [
        (RawIngest, "raw_trips", "bronze_ingest"),
        (DailyRevenue, "raw_trips", "gold_daily_revenue"),
        (LatestCorrections, "trip_corrections", "stream_apply_corrections"),
        (FeedParser, "trip_feed", "stream_feed_parse"),
        (QualityMonitor, "trip_feed", "stream_quality_monitor"),
        (ZoneDemand, "trip_feed", "stream_zone_demand"),
        (BusySpells, "trip_feed", "stream_zone_busy_spells"),
    ],
)
def test_streaming_result_matches_batch_result(
    spark, tmp_path, awkward_dir, job_type, table, definition
):
    expected = get_reference_rows(awkward_dir, definition)
    result_df = run_with_restarts(spark, tmp_path, job_type, table).select(*expected[0])
    assert_same_rows(result_df.collect(), [row.values() for row in expected])


@pytest.mark.parametrize("run", ["rough", "plain"])
def test_cleaned_feed_keeps_one_valid_message_per_key(
    spark, tmp_path, awkward_dir, run
):
    if run == "rough":
        trips_df = run_with_restarts(spark, tmp_path, CleanedTrips, "trip_feed")
    else:
        trips_df = QUERIES["stream_silver_clean"](spark, awkward_dir)
    assert trips_df.dtypes == [
        *TYPED_TRIP_SCHEMA.items(),
        *DERIVED_SCHEMA.items(),
        ("message_id", "bigint"),
    ]
    assert all(
        re.search(r"pickup_year=\d+/pickup_month=\d+/", path)
        for path in trips_df.inputFiles()
    )
    valid_messages = {
        row["message_id"]: row
        for row in get_reference_rows(awkward_dir, "valid_messages")
    }
    expected_keys = {
        tuple(row[name] for name in TRIP_KEY) for row in valid_messages.values()
    }
    assert_same_rows(values(trips_df, *TRIP_KEY), expected_keys)
    for record in trips_df.collect():
        assert all(
            record[name] == valid_messages[record.message_id][name]
            for name in TYPED_TRIP_SCHEMA
        )
        start = record[PICKUP_TIME]
        end = record[DROPOFF_TIME]
        assert record.trip_duration_minutes == round(
            (end - start).total_seconds() / 60, 2
        )
        assert (record.pickup_date, record.pickup_hour) == (start.date(), start.hour)
        assert record.is_outlier == (record.fare_amount > 500)


@pytest.mark.parametrize(
    ("job_type", "table", "definition"),
    [
        (DailyRevenue, "raw_trips", "gold_daily_revenue"),
        (LatestCorrections, "trip_corrections", "stream_apply_corrections"),
    ],
)
def test_ten_micro_batches_with_replay_match_batch_result(
    spark, tmp_path, awkward_dir, job_type, table, definition
):
    rows = awkward.tables()[table]
    harness = StreamingJobHarness(spark, tmp_path, job_type)
    random.Random(4).shuffle(rows)
    for batch_id in range(10):
        result_df = harness.deliver(rows[batch_id::10])
        if batch_id == 6:
            harness.lose_last_commit()
    expected = get_reference_rows(awkward_dir, definition)
    assert_same_rows(
        values(result_df, *expected[0]), [row.values() for row in expected]
    )


def test_ingest_derives_month_from_file_name_and_rejects_missing_columns(
    spark, tmp_path
):
    job = RawIngest(spark, str(tmp_path / "job"))
    landing_dir = tmp_path / "in box"
    march = Month(2024, 3)
    drifted_schema = RAW_TRIP_SCHEMA | {"payment_type": "double"}
    awkward.write_parquet(landing_dir / march.file_name, drifted_schema, [trip()])
    expected = [(*march, march.file_name, 1)]
    columns = (*SOURCE_MONTH_COLUMNS, "source_file", "payment_type")
    assert values(job.catch_up(str(landing_dir)), *columns) == expected

    del drifted_schema["fare_amount"]
    awkward.write_parquet(
        landing_dir / Month(2024, 4).file_name, drifted_schema, [trip()]
    )
    with pytest.raises(
        Exception, match=r"lacks the required columns \['fare_amount'\]"
    ):
        job.catch_up(str(landing_dir))
    assert values(job.result(), *columns) == expected


def test_ingest_respects_max_files_per_batch(spark, tmp_path):
    for i in range(3):
        awkward.write_parquet(
            tmp_path / "in" / f"{i}.parquet", RawIngest.input_columns, [trip()]
        )
    ingested_df = RawIngest(spark, str(tmp_path / "job")).catch_up(
        str(tmp_path / "in"), 2
    )
    assert values(
        profiling.count_by_value(ingested_df, "ingested_at"), "row_count"
    ) == [(1,), (2,)]


def test_daily_revenue_drops_day_when_late_row_makes_its_only_trip_an_outlier(
    spark, tmp_path
):
    harness = StreamingJobHarness(spark, tmp_path, DailyRevenue)
    assert harness.deliver([trip(), trip("2024-02-10")]).count() == 2
    assert harness.deliver([trip(fare_amount=None)]).count() == 2
    daily_df = harness.deliver([trip(minutes=5, fare_amount=900.0)])
    assert [day.month for (day,) in values(daily_df, "pickup_date")] == [2]


def test_late_message_merges_sessions_across_midnight(spark, tmp_path):
    first_pickup = datetime(2024, 4, 1, 23, 50)
    last_pickup = datetime(2024, 4, 2, 0, 10)
    harness = StreamingJobHarness(spark, tmp_path, BusySpells)
    assert (
        harness.deliver(
            [message(1, trip(first_pickup)), message(2, trip(last_pickup))]
        ).count()
        == 2
    )
    assert values(harness.deliver([message(3, trip("2024-04-02 00:00"))])) == [
        (10, first_pickup, last_pickup, 3)
    ]


def test_windows_spanning_midnight_count_pickups_from_both_days(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, ZoneDemand)
    harness.deliver([message(1, trip("2024-04-02 00:10"))])
    windows_df = harness.deliver([message(2, trip("2024-04-01 23:50"))])
    assert [count for _, count in values(windows_df, "window_start", "pickups")] == [
        1,
        2,
        2,
        2,
        1,
    ]


def test_year_one_timestamp_gets_separate_windows(spark, tmp_path):
    messages = [
        message(1, trip("0001-01-01 01:00")),
        message(2, trip("2024-04-01 08:00")),
    ]
    windows_df = StreamingJobHarness(spark, tmp_path, ZoneDemand).deliver(messages)
    assert [start.year for (start,) in values(windows_df, "window_start")] == [
        1
    ] * 4 + [2024] * 4
