"""Tests for compacting a cleaned table into a few files with non-overlapping time ranges."""

from datetime import datetime

import pytest

from meterlake.plans import compaction
from meterlake.schema import Month
from tests.support import create_cleaned_trips_df, list_data_files, trip, values

JANUARY, FEBRUARY = Month(2024, 1), Month(2024, 2)
# Five trips share the same pickup timestamp on January 3.
ROWS = [trip(datetime(2024, 1, day, day % 3)) for day in range(1, 9)] + [
    trip("2024-02-01")
]
ROWS += [trip(datetime(2024, 1, 3), vendorid=vendor) for vendor in range(2, 6)]


@pytest.fixture
def table(spark, lake):
    fragmented_df = create_cleaned_trips_df(spark, ROWS).repartitionById(
        3, "pickup_hour"
    )
    lake.cleaned_trips.replace(fragmented_df, rebalance=False)
    return lake.cleaned_trips


def test_compacts_only_fragmented_partitions_into_non_overlapping_files(table):
    original_rows = values(table.read(as_stored=True))
    february_files = list_data_files(table.partition(*FEBRUARY))
    assert compaction.compact(table, 4) == [(JANUARY, 12, 3, 3), (FEBRUARY, 1, 1, 1)]
    assert values(table.read(as_stored=True)) == original_rows
    assert list_data_files(table.partition(*FEBRUARY)) == february_files
    january_stats = values(
        compaction.summarize_data_files(table).filter("pickup_month = 1")
    )
    assert [
        (first.day, last.day, row_count, revenue)
        for *_, first, last, row_count, revenue in january_stats
    ] == [
        (1, 3, 7, 84.0),
        (4, 4, 1, 12.0),
        (5, 8, 4, 48.0),
    ]

    compacted_files = list_data_files(table)
    compaction.compact(table, 4)
    assert list_data_files(table) == compacted_files
    assert compaction.compact(table, 100)[0] == (JANUARY, 12, 3, 1)


def test_row_loss_aborts_compaction_and_preserves_original_files(table, monkeypatch):
    with_file_numbers = compaction._with_file_numbers
    original_files = list_data_files(table)

    def drop_rows_and_number_files(df, *args):
        return with_file_numbers(df.filter("vendor_id = 1"), *args)

    monkeypatch.setattr(compaction, "_with_file_numbers", drop_rows_and_number_files)
    with pytest.raises(compaction.CompactionError):
        compaction.compact(table, 4)
    assert list_data_files(table) == original_files
