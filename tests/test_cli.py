"""Tests for CLI commands and exit codes."""

from datetime import datetime
from pathlib import Path

import pytest

from meterlake import cli, schema
from meterlake.plans.views import VIEWS
from meterlake.queries.catalog import QUERIES
from meterlake.schema import RAW_TRIP_SCHEMA, Month
from meterlake.sources.lake import Lake
from tests import awkward
from tests.support import message, trip, values


@pytest.fixture
def command(spark, tmp_path):
    """Write two monthly files and return a CLI runner that expands ``@`` to ``tmp_path``."""
    for month in (Month(2024, 1), Month(2024, 2)):
        rows = [trip(f"{month}-15"), trip(f"{month}-16", trip_distance=-1.0)]
        awkward.write_parquet(
            tmp_path / "files" / month.file_name, RAW_TRIP_SCHEMA, rows
        )
    return lambda line: cli.main(
        [arg.replace("@", str(tmp_path)) for arg in line.split()], spark
    )


def test_run_exit_codes_for_success_failed_checks_and_bad_input(command, lake, capsys):
    run_command = "run --source @/files --lake @/lake"
    assert command(f"{run_command} --month 2024-03") == cli.BAD_INPUT
    assert command(f"{run_command} --month 2024-01") == cli.CHECK_FAILED
    assert command(f"{run_command} --month 2024-01 --month 2024-02 --min-rows 4") == 0
    assert lake.aggregate("daily_revenue").read().count() == 2

    assert command("check --lake @/lake --layer gold") == 0
    assert command("check --lake @/lake") == cli.CHECK_FAILED
    assert {command(f"show {view} --lake @/lake") for view in VIEWS} == {0}
    stdout = capsys.readouterr().out
    assert "Credit card" in stdout and "yellow_tripdata_2024-02.parquet" in stdout


def test_stages_run_individually_with_custom_layer_path(spark, command, tmp_path):
    path_args = "--lake @/lake --gold @/marts"
    assert command(f"aggregate {path_args}") == cli.BAD_INPUT
    (tmp_path / "lake/silver/trips/_temporary").mkdir(parents=True)
    assert command(f"check --layer silver {path_args}") == cli.BAD_INPUT
    assert command(f"aggregate {path_args}") == cli.BAD_INPUT
    for stage in (
        "ingest --source @/files",
        "clean",
        "quarantine",
        "aggregate --month 2024-02",
    ):
        assert command(f"{stage} {path_args}") == 0
    for maintenance_command in (
        "compact",
        "versions",
        "rewind --to 2024-06-01 --output @/then",
    ):
        assert command(f"{maintenance_command} {path_args}") == 0
    assert spark.read.parquet(str(tmp_path / "then")).count() == 2

    lake = Lake(
        spark, f"{tmp_path}/lake/bronze", f"{tmp_path}/lake/silver", f"{tmp_path}/marts"
    )
    assert (
        values(lake.rejected_trips.read(), "reject_reason")
        == [("negative_distance",)] * 2
    )
    assert values(lake.aggregate("daily_revenue").read(), "total_trips") == [(1,)]


def test_single_source_month_is_processed_through_all_layers(command, lake):
    for stage in (
        "ingest --source @/files",
        "clean --month 2024-01",
        "check --layer silver --by-source-month",
        "aggregate --by-source-month",
    ):
        assert command(f"{stage} --lake @/lake") == 0
    assert lake.aggregate("daily_revenue").read().first().pickup_date.month == 1
    assert command("clean --month 2024-03 --lake @/lake") == cli.BAD_INPUT


def test_corrects_promoted_months_and_backfills_archive(command, lake, tmp_path):
    correction_metadata = {
        "change_kind": "upsert",
        "correction_id": 1,
        "issued_at": datetime(2024, 4, 1),
    }
    upsert = trip("2024-01-15", total_amount=5.0) | correction_metadata
    awkward.write_parquet(
        tmp_path / "changes.parquet", schema.RAW_CORRECTION_SCHEMA, [upsert]
    )
    historical_trip = trip("2021-10-05")
    archive_row = historical_trip | {
        name: str(historical_trip[name]) for name in RAW_TRIP_SCHEMA
    }
    awkward.write_parquet(
        tmp_path / "old.parquet", awkward.SCHEMAS["archive_trips"], [archive_row]
    )
    for stage in (
        "ingest --source @/files",
        "promote --min-rows 2",
        "correct --source @/changes.parquet --daily-only",
        "correct --source @/changes.parquet",
        "backfill --source @/old.parquet",
    ):
        assert command(f"{stage} --lake @/lake") == 0

    assert values(lake.aggregate("daily_revenue").read(), "total_revenue") == [
        (5.0,),
        (12.0,),
    ]
    assert values(lake.aggregate("payment_analysis").read(), "total_revenue") == [
        (17.0,)
    ]
    archived_df, current_df = (
        t.read(as_stored=True) for t in (lake.archived_trips, lake.cleaned_trips)
    )
    assert archived_df.count() == 1 and dict(archived_df.dtypes) == dict(
        current_df.dtypes
    )


def test_stream_processes_available_data_and_exits(spark, command, tmp_path):
    awkward.write_parquet(
        tmp_path / "feed" / "1.parquet", schema.FEED_SCHEMA, [message(1, trip())]
    )
    assert command("stream cleaned-trips --source @/feed --folder @/job") == 0
    assert spark.read.parquet(f"{tmp_path}/job/trips").count() == 1


def test_query_writes_full_result(spark, command, tmp_path, awkward_dir):
    assert (
        command(f"query raw_pickup_range --source {awkward_dir} --output @/result") == 0
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == 4


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in QUERIES if f"| `{name}` |" not in query_docs] == []
