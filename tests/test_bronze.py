"""Tests for ingesting monthly files into the bronze layer."""

import shutil
from collections import Counter
from datetime import datetime

import pytest
from pyspark import TaskContext

from meterlake.plans import bronze
from meterlake.queries.raw_layer import raw_preview
from meterlake.schema import (
    PICKUP_TIME,
    RAW_DELIVERY_SCHEMA,
    RAW_TRIP_SCHEMA,
    TRIP_COLUMNS,
    Month,
)
from meterlake.sources.deliveries import (
    MonthlyFileDelivery,
    DataFrameDelivery,
    SchemaError,
    count_rows_by_month,
)
from tests import awkward
from tests.support import list_data_files, delivery, create_df, trip, values

JANUARY, FEBRUARY = Month(2024, 1), Month(2024, 2)
REQUIRED_SOURCE_SCHEMA = {
    column.published: column.raw_type for column in TRIP_COLUMNS if column.required
}


@pytest.fixture
def publish(spark, tmp_path):
    """Return a factory that writes a one-trip monthly file and returns its delivery."""

    def write_monthly_file(month, schema=REQUIRED_SOURCE_SCHEMA, **overrides):
        row = trip(f"{month}-15 09:00", **overrides)
        source_row = {name: row.get(name.lower()) for name in schema}
        awkward.write_parquet(
            tmp_path / "files" / month.file_name, schema, [source_row]
        )
        return MonthlyFileDelivery(spark, str(tmp_path / "files"))

    return write_monthly_file


def test_ingest_merges_files_with_different_types_and_extra_columns(lake, publish):
    publish(JANUARY)
    drifted_schema = REQUIRED_SOURCE_SCHEMA | {
        "VendorID": "int",
        "passenger_count": "bigint",
    }
    extra_columns = {"Airport_fee": "double", "Fleet": "string"}
    bronze.ingest(
        lake,
        publish(FEBRUARY, drifted_schema | extra_columns, passenger_count=3, fleet="A"),
    )

    stored_df = lake.raw_trips.read(as_stored=True)
    assert RAW_TRIP_SCHEMA.items() <= dict(stored_df.dtypes).items()
    assert values(
        stored_df, "source_file", "passenger_count", "airport_fee", "fleet"
    ) == [
        (JANUARY.file_name, 1.0, None, None),
        (FEBRUARY.file_name, 3.0, 0.0, "A"),
    ]
    assert stored_df.filter("ingested_at IS NULL").isEmpty()


def test_timestamps_are_converted_to_ntz_in_session_time_zone(lake, publish):
    bronze.ingest(
        lake, publish(JANUARY, REQUIRED_SOURCE_SCHEMA | {PICKUP_TIME: "timestamp"})
    )
    assert values(lake.raw_trips.read(), PICKUP_TIME) == [(datetime(2024, 1, 15, 3),)]


def test_missing_column_fails_load_before_any_write(lake, publish):
    publish(JANUARY)
    file_delivery = publish(
        FEBRUARY,
        {
            name: dtype
            for name, dtype in REQUIRED_SOURCE_SCHEMA.items()
            if name != "extra"
        },
    )
    with pytest.raises(
        SchemaError, match=r"2024-02.* \['extra'\]; it has \['VendorID'"
    ):
        bronze.ingest(lake, file_delivery)
    assert not lake.raw_trips.exists()


def test_incompatible_column_type_is_rejected(lake, publish):
    with pytest.raises(SchemaError, match="mta_tax as string"):
        bronze.ingest(
            lake,
            publish(
                JANUARY, REQUIRED_SOURCE_SCHEMA | {"mta_tax": "string"}, mta_tax="0.5"
            ),
        )
    bronze.ingest(lake, publish(JANUARY, REQUIRED_SOURCE_SCHEMA | {"fleet": "string"}))
    with pytest.raises(SchemaError, match="fleet is int, not string"):
        bronze.ingest(
            lake,
            publish(FEBRUARY, REQUIRED_SOURCE_SCHEMA | {"fleet": "int"}),
            [FEBRUARY],
        )


def test_lossless_numeric_cast_is_accepted(lake, publish):
    bronze.ingest(
        lake,
        publish(
            JANUARY,
            REQUIRED_SOURCE_SCHEMA | {"payment_type": "double"},
            payment_type=2.0,
        ),
    )
    assert values(lake.raw_trips.read(), "payment_type") == [(2,)]


@pytest.mark.parametrize(
    ("name", "kind", "value"),
    [
        ("payment_type", "double", 1.5),
        ("payment_type", "double", float("nan")),
        ("payment_type", "double", 2.0**63),
        ("passenger_count", "bigint", 2**53 + 1),
    ],
)
def test_file_requiring_lossy_numeric_cast_is_rejected(
    lake, publish, name, kind, value
):
    with pytest.raises(SchemaError, match=f"1 values of {name}"):
        bronze.ingest(
            lake,
            publish(JANUARY, REQUIRED_SOURCE_SCHEMA | {name: kind}, **{name: value}),
        )
    assert not lake.raw_trips.exists()


def test_sequential_ingest_stops_at_failed_month_and_keeps_earlier_loads(lake, publish):
    publish(JANUARY)
    publish(FEBRUARY, REQUIRED_SOURCE_SCHEMA | {"mta_tax": "string"}, mta_tax="0.5")
    with pytest.raises(SchemaError):
        bronze.ingest_sequentially(lake, publish(Month(2024, 3)))
    assert [load.month for load in bronze.read_load_history(lake)] == [JANUARY]
    assert count_rows_by_month(lake.raw_trips.read()) == {JANUARY: 1}


def test_month_missing_from_delivery_raises(spark, lake, publish):
    with pytest.raises(FileNotFoundError, match=FEBRUARY.file_name):
        bronze.ingest(lake, publish(JANUARY), [FEBRUARY])
    with pytest.raises(bronze.LoadError, match="2024-02"):
        bronze.ingest(lake, delivery(spark, [trip()]), [JANUARY, FEBRUARY])


def test_reloading_month_overwrites_only_its_partition(spark, lake):
    bronze.ingest(lake, delivery(spark, [trip(), trip(), trip("2024-02-01")]))
    february_files = list_data_files(lake.raw_trips.partition(*FEBRUARY))
    bronze.ingest(lake, delivery(spark, [trip(fare_amount=7.0)]))

    assert values(lake.raw_trips.read(), "source_month", "fare_amount") == [
        (1, 7.0),
        (2, 10.0),
    ]
    assert list_data_files(lake.raw_trips.partition(*FEBRUARY)) == february_files
    assert values(lake.loads.read().drop("source_file", "loaded_at")) == [
        (0, "append", *JANUARY, 2, 0, 2),
        (1, "append", *FEBRUARY, 1, 0, 3),
        (2, "replace", *JANUARY, 1, 2, 2),
    ]


def test_task_retry_does_not_duplicate_rows(spark, lake):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    df = create_df(spark, [trip(), trip(), trip("2024-02-01")]).coalesce(1)
    flaky_df = df.mapInArrow(fail_at_end_of_first_attempt, df.schema)
    bronze.ingest(lake, DataFrameDelivery(flaky_df))
    assert count_rows_by_month(lake.raw_trips.read()) == {JANUARY: 2, FEBRUARY: 1}


def test_load_reconciliation_detects_deleted_partition(spark, lake):
    bronze.ingest(lake, delivery(spark, [trip(), trip(), trip("2024-02-01")]))
    shutil.rmtree(lake.raw_trips.partition(*FEBRUARY).path)
    assert values(bronze.reconcile_loads(lake)) == [
        (None, None, 3, 2, False),
        (2024, 1, 2, 2, True),
        (2024, 2, 1, 0, False),
    ]
    assert bronze.get_completed_months(lake) == {JANUARY}


@pytest.mark.parametrize("size", [0, 3, 9])
def test_preview_returns_up_to_five_unmodified_rows(spark, tmp_path, size):
    rows = [
        trip(vendorid=n // 2, fare_amount=None, store_and_fwd_flag=" n")
        for n in range(size)
    ]
    awkward.write_parquet(tmp_path / "raw_trips.parquet", RAW_DELIVERY_SCHEMA, rows)
    preview_counts = Counter(values(raw_preview(spark, str(tmp_path))))
    assert preview_counts.total() == min(size, 5)
    assert preview_counts <= Counter(tuple(row.values()) for row in rows)
