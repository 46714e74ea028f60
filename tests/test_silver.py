"""Test silver layer updates: loads by source month, incremental refreshes and corrections."""

import shutil
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from meterlake.functions import frames
from meterlake.operators.checks import Thresholds
from meterlake.plans import (
    bronze,
    builds,
    corrections,
    gold,
    history,
    quality,
    refresh,
    silver,
)
from meterlake.queries.catalog import QUERIES
from meterlake.queries.inputs import RULES
from meterlake.schema import RAW_CORRECTION_SCHEMA, VERSION_SCHEMA, Month
from meterlake.sources.deliveries import DataFrameDelivery
from meterlake.sources.tables import IncompleteTableError
from tests import awkward
from tests.support import (
    assert_same_rows,
    list_data_files,
    get_reference_rows,
    delivery,
    create_df,
    trip,
    values,
)

JANUARY, FEBRUARY, MARCH = (Month(2024, month) for month in (1, 2, 3))


def read_fares(table):
    return values(table.read(), "pickup_month", "fare_amount")


def create_correction_df(spark, correction_id, change_kind, issued_on=1, **overrides):
    issued_at = datetime(2024, 4, issued_on)
    row = trip(
        correction_id=correction_id,
        issued_at=issued_at,
        change_kind=change_kind,
        **overrides,
    )
    return create_df(spark, [row], RAW_CORRECTION_SCHEMA)


@pytest.fixture
def built(spark, lake):
    """Return a lake with one cleaned trip in January and one in February."""
    bronze.ingest(lake, delivery(spark, [trip(), trip("2024-02-10")]))
    assert refresh.refresh_silver(lake, RULES) is None
    return lake


def test_late_arriving_trips_do_not_overwrite_their_pickup_month(spark, lake):
    late_trip = trip("2024-01-31", source_month=2, fare_amount=5.0)
    bronze.ingest(lake, delivery(spark, [trip(), late_trip, trip("2024-02-10")]))
    for month in (JANUARY, FEBRUARY, FEBRUARY):
        silver.clean_month(lake, *month, RULES)
    assert read_fares(lake.monthly_cleaned_trips) == [(1, 5.0), (1, 10.0), (2, 10.0)]

    gold.build(lake, JANUARY, source=lake.monthly_cleaned_trips)
    days = values(lake.aggregate("daily_revenue").read(), "pickup_date")
    assert days == [(date(2024, 1, 15),), (date(2024, 1, 31),)]


def test_audit_and_extra_columns_propagate_to_silver(spark, lake):
    bronze.ingest(
        lake,
        DataFrameDelivery(
            create_df(spark, [trip(), trip()]).withColumn("fleet", F.lit("A"))
        ),
    )
    metrics = silver.rebuild(lake, RULES)
    assert (metrics.bronze_rows, metrics.duplicates_removed, metrics.silver_rows) == (
        2,
        1,
        1,
    )
    stored_row = lake.cleaned_trips.read(as_stored=True).first()
    assert (stored_row.fleet, stored_row.source_file) == ("A", JANUARY.file_name)
    assert stored_row.ingested_at < stored_row.silver_processed_at


def test_multi_year_load_writes_one_file_per_month(spark, lake):
    months = [
        f"{year}-{month:02d}-05" for year in (2022, 2023) for month in range(1, 13)
    ]
    rows = [trip(month, vendorid=vendor) for month in months for vendor in range(8)]
    silver.write_cleaned_trips(lake.cleaned_trips, create_df(spark, rows), RULES)
    assert lake.cleaned_trips.read().count() == len(rows)
    assert len(list_data_files(lake.cleaned_trips)) == len(months)


def test_month_failing_quality_checks_is_excluded_from_deduplication(spark, lake):
    february_rows = [trip(source_month=2, fare_amount=fare) for fare in (1.0, None)]
    report_df = silver.promote(
        lake, create_df(spark, [trip(), *february_rows]), RULES, Thresholds(min_rows=1)
    )
    assert values(report_df, "source_month", "failed_checks", "silver_rows") == [
        (1, "", 1),
        (2, "fare_amount_null_rate", 0),
    ]
    assert read_fares(lake.cleaned_trips) == [(1, 10.0)]


def test_refresh_rewrites_only_affected_pickup_months(spark, built):
    assert refresh.refresh_silver(built, RULES) == set()
    february_files = list_data_files(built.cleaned_trips.partition(*FEBRUARY))

    lower_fare_duplicate = trip(source_month=3, fare_amount=4.0)
    bronze.ingest(built, delivery(spark, [trip("2024-03-01"), lower_fare_duplicate]))
    assert refresh.refresh_silver(built, RULES) == {JANUARY, MARCH}
    assert read_fares(built.cleaned_trips) == [(1, 4.0), (2, 10.0), (3, 10.0)]

    bronze.ingest(built, delivery(spark, [trip("2024-03-01", fare_amount=None)]))
    assert refresh.refresh_silver(built, RULES) == {JANUARY, MARCH}
    assert read_fares(built.cleaned_trips) == [(1, 10.0), (2, 10.0)]
    assert list_data_files(built.cleaned_trips.partition(*FEBRUARY)) == february_files


def test_new_month_is_cleaned_without_earlier_raw_files(spark, built):
    shutil.rmtree(built.raw_trips.partition(*JANUARY).path)
    late_trips = [
        trip(source_month=3, fare_amount=40.0),
        trip("2024-01-31", source_month=3),
    ]
    bronze.ingest(built, delivery(spark, late_trips))
    assert refresh.refresh_silver(
        built, replace(RULES, as_of=datetime(2025, 2, 1))
    ) == {JANUARY}
    assert read_fares(built.cleaned_trips) == [(1, 10.0), (1, 10.0), (2, 10.0)]


def test_as_of_change_refreshes_affected_months_and_rule_change_rebuilds_all(built):
    assert refresh.refresh_silver(
        built, replace(RULES, as_of=datetime(2024, 2, 1))
    ) == {FEBRUARY}
    assert read_fares(built.cleaned_trips) == [(1, 10.0)]
    assert refresh.refresh_silver(built, RULES) == {FEBRUARY}
    assert refresh.refresh_silver(built, replace(RULES, outlier_fare=5.0)) is None
    assert values(built.cleaned_trips.read(), "is_outlier") == [(True,), (True,)]


def test_interrupted_rewrite_leaves_silver_incomplete_until_refreshed(built):
    with pytest.raises(TimeoutError), builds.rewriting(built, [JANUARY]):
        shutil.rmtree(built.cleaned_trips.partition(*JANUARY).path)
        raise TimeoutError
    with pytest.raises(IncompleteTableError, match="2024-01"):
        gold.build(built)
    with pytest.raises(IncompleteTableError, match="2024-01"):
        quality.run_checks(built, "silver")
    assert refresh.refresh_silver(built, RULES) == {JANUARY}
    assert read_fares(builds.require_complete_silver(built)) == [(1, 10.0), (2, 10.0)]


def test_incremental_refresh_matches_full_rebuild(spark, awkward_dir, tmp_path):
    tables = awkward.tables()
    reissued_rows = tables["reissued_trips"]
    months = {row["source_month"] for row in reissued_rows}
    final_rows = [
        row for row in tables["raw_trips"] if row["source_month"] not in months
    ] + reissued_rows
    final_dir = awkward.write(tmp_path, tables | {"raw_trips": final_rows})

    restated_rows = QUERIES["silver_refresh_reissued"](spark, awkward_dir).collect()
    for suffix, data_dir in (("before", awkward_dir), ("after", final_dir)):
        trips_col, revenue_col = f"trips_{suffix}", f"revenue_{suffix}"
        assert_same_rows(
            [
                (row.pickup_date, row[trips_col], row[revenue_col])
                for row in restated_rows
                if row[trips_col] > 0
            ],
            [
                (row["pickup_date"], row["total_trips"], row["total_revenue"])
                for row in get_reference_rows(data_dir, "gold_daily_revenue")
            ],
        )


def test_out_of_order_correction_does_not_override_newer_one(spark, built):
    february_files = list_data_files(built.cleaned_trips.partition(*FEBRUARY))
    affected_dates_df = corrections.apply(
        built, create_correction_df(spark, 1, "delete", issued_on=2), RULES
    )
    corrections.apply(
        built, create_correction_df(spark, 2, "upsert", issued_on=1), RULES
    )
    assert values(affected_dates_df) == [(date(2024, 1, 15),)]
    assert read_fares(built.cleaned_trips) == [(2, 10.0)]
    assert list_data_files(built.cleaned_trips.partition(*FEBRUARY)) == february_files


def test_corrections_persist_across_refresh_and_rebuild(spark, built):
    corrections.apply(
        built, create_correction_df(spark, 1, " UPSERT", fare_amount=30.0), RULES
    )
    bronze.ingest(built, delivery(spark, [trip(fare_amount=4.0), trip("2024-02-10")]))
    assert refresh.refresh_silver(built, RULES) == {JANUARY, FEBRUARY}
    assert read_fares(built.cleaned_trips) == [(1, 30.0), (2, 10.0)]
    refresh.refresh_silver(built, RULES, whole=True)
    assert read_fares(built.cleaned_trips) == [(1, 30.0), (2, 10.0)]


def test_correction_supports_minimum_pickup_timestamp(spark, built):
    correction_df = create_correction_df(
        spark, 1, "upsert", pickup=datetime.min, fare_amount=7.0
    )
    assert values(corrections.apply(built, correction_df, RULES)) == [(date.min,)]
    assert read_fares(built.cleaned_trips) == [(1, 7.0), (1, 10.0), (2, 10.0)]


def test_lake_queries_read_corrected_trips(spark, built):
    corrections.apply(
        built, create_correction_df(spark, 1, "upsert", fare_amount=900.0), RULES
    )
    root = str(Path(built.silver).parent)
    assert values(QUERIES["outlier_rate"](spark, root)) == [(2, 1, 50.0)]
    assert all(
        "/silver/" in path
        for path in QUERIES["trips_by_hour"](spark, root).inputFiles()
    )
    assert values(QUERIES["raw_payment_distribution"](spark, root)) == [(1, 2)]


def test_reconciliation_passes_after_corrections_and_detects_data_loss(spark, built):
    def reconcile_row_counts():
        audit_df = QUERIES["trip_conservation"](spark, str(Path(built.silver).parent))
        return values(audit_df, "bronze_rows", "silver_rows", "daily_trips", "balanced")

    kinds = ["delete", "upsert", "upsert", "delete"]
    correction_dfs = (
        create_correction_df(spark, n, kind, vendorid=n)
        for n, kind in enumerate(kinds, 1)
    )
    corrections.apply(built, frames.union_by_name(correction_dfs), RULES)
    refresh.refresh_gold(built)
    assert reconcile_row_counts() == [(2, 3, 3, True)]
    daily_table = built.aggregate("daily_revenue")
    daily_table.replace(daily_table.read().limit(0))
    assert reconcile_row_counts() == [(2, 3, 0, False)]


def test_late_correction_is_inserted_into_history_in_order_without_duplicates(
    spark, built
):
    history.start(built, built.raw_trips.read(), RULES)
    late_df = create_correction_df(spark, 9, "upsert", issued_on=1, fare_amount=30.0)
    for correction_df in (
        create_correction_df(spark, 1, "delete", issued_on=3),
        late_df,
        late_df,
    ):
        corrections.apply(built, correction_df, RULES)

    upserted_at = datetime(2024, 4, 1)
    deleted_at = datetime(2024, 4, 3)
    assert values(
        built.trip_versions.read().filter("pickup_month = 1"), *VERSION_SCHEMA
    ) == [
        (1, "original", None, None, upserted_at),
        (2, "upsert", 9, upserted_at, deleted_at),
        (3, "delete", 1, deleted_at, None),
    ]
    snapshots = (
        history.read_trips_as_of(built, as_of, RULES)
        for as_of in (datetime(2024, 3, 31), upserted_at, deleted_at)
    )
    assert [values(snapshot_df, "fare_per_mile") for snapshot_df in snapshots] == [
        [(5.0,), (5.0,)],
        [(5.0,), (15.0,)],
        [(5.0,)],
    ]


def test_trip_loaded_after_its_correction_becomes_first_version(spark, built):
    history.rebuild(built, RULES)
    corrections.apply(
        built, create_correction_df(spark, 1, "delete", pickup="2024-03-01"), RULES
    )
    bronze.ingest(built, delivery(spark, [trip("2024-03-01")]))
    refresh.refresh_silver(built, RULES)
    assert values(
        built.trip_versions.read(), "pickup_month", "version_no", "change_kind"
    ) == [
        *((month, 1, "original") for month in (1, 2, 3)),
        (3, 2, "delete"),
    ]


def test_invalid_corrections_are_quarantined_once(spark, built):
    invalid_df = create_correction_df(spark, 1, "amend").union(
        create_correction_df(spark, 2, "upsert", fare_amount=0.0)
    )
    for _ in range(2):
        assert corrections.apply(built, invalid_df.union(invalid_df), RULES).isEmpty()
    assert values(
        built.rejected_corrections.read(), "correction_id", "reject_reason"
    ) == [
        (1, "unknown_change_kind"),
        (2, "negative_fares"),
    ]
