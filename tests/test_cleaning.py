"""Tests for type casting, validation rules, deduplication and derived columns."""

import math
from datetime import date, datetime, timedelta
from itertools import permutations

import pytest

from meterlake.operators import cleaning
from meterlake.operators.cleaning import Rules
from meterlake.queries.inputs import RULES, raw_trips
from meterlake.schema import (
    DERIVED_SCHEMA,
    DROPOFF_TIME,
    PICKUP_TIME,
    REQUIRED_COLUMNS,
    TYPED_TRIP_SCHEMA,
)
from tests.support import (
    assert_same_rows,
    create_cleaned_trips_df,
    create_df,
    trip,
    values,
)

VALIDATION_CASES = [
    ({"fare_amount": 0.01}, None),
    ({"fare_amount": 0.0}, "negative_fares"),
    ({"fare_amount": None}, "negative_fares"),
    ({"fare_amount": -5.0, "passenger_count": 0.0}, "negative_fares"),
    ({"trip_distance": 0.0}, None),
    ({"trip_distance": -0.1}, "negative_distance"),
    ({"trip_distance": None}, "negative_distance"),
    ({"pickup": "2025-01-01 00:00:00"}, None),
    ({"pickup": "2025-01-01 00:00:01"}, "invalid_pickup_time"),
    ({PICKUP_TIME: None}, "invalid_pickup_time"),
    ({"minutes": 0}, "dropoff_before_pickup"),
    ({DROPOFF_TIME: None}, "dropoff_before_pickup"),
    ({"passenger_count": 8.9}, None),
    ({"passenger_count": 0.9}, "invalid_passengers"),
    ({"passenger_count": 9.0}, "invalid_passengers"),
    ({"passenger_count": math.nan}, "invalid_passengers"),
    ({"passenger_count": 1e12}, "invalid_passengers"),
]


def test_reject_reason_is_first_failed_rule(spark):
    rows = [
        trip(vendorid=index, **overrides)
        for index, (overrides, _) in enumerate(VALIDATION_CASES)
    ]
    rejected_df = cleaning.get_rejected_rows(create_df(spark, rows), RULES)
    reasons = dict(values(rejected_df, "vendor_id", "reject_reason"))
    assert [reasons.get(index) for index in range(len(rows))] == [
        reason for _, reason in VALIDATION_CASES
    ]
    valid_ids = {
        vendor_id
        for (vendor_id,) in values(create_cleaned_trips_df(spark, rows), "vendor_id")
    }
    assert valid_ids == set(range(len(rows))) - reasons.keys()


def test_removal_summary_reconciles_row_counts(spark):
    valid_rows = [trip(), trip(), trip(vendorid=2), trip(vendorid=3)]
    invalid_rows = [
        trip(fare_amount=-5.0),
        trip(passenger_count=0.0),
        trip(minutes=-15),
    ]
    raw_df = create_df(spark, valid_rows + invalid_rows)
    assert cleaning.summarize_removals(
        raw_df, cleaning.clean(raw_df, RULES), RULES
    ).first().asDict() == {
        "bronze_rows": 7,
        "negative_fares": 1,
        "negative_distance": 0,
        "invalid_pickup_time": 0,
        "dropoff_before_pickup": 1,
        "invalid_passengers": 1,
        "total_removed": 3,
        "duplicates_removed": 1,
        "silver_rows": 3,
        "rows_removed": 4,
        "removal_rate_pct": 57.14,
    }


def test_deduplication_is_independent_of_row_order(spark):
    duplicates = [trip(vendorid=None, tip_amount=tip) for tip in (1.0, None, -1.0)]
    for rows in permutations(duplicates):
        assert values(
            create_cleaned_trips_df(spark, rows), "vendor_id", "tip_amount"
        ) == [(None, None)]


def test_valid_row_is_kept_over_invalid_duplicate(spark):
    rows = [trip(fare_amount=-10.0), trip(fare_amount=10.0)]
    assert values(create_cleaned_trips_df(spark, rows), "fare_amount") == [(10.0,)]


def test_derived_columns(spark):
    row = trip(
        "2024-03-10 01:50:00.9", minutes=80.01, fare_amount=10.05, payment_type=2
    )
    assert values(create_cleaned_trips_df(spark, [row]), *DERIVED_SCHEMA) == [
        (80.02, 5.03, date(2024, 3, 10), 1, 1, 3, 2024, "Cash", False)
    ]


def test_outliers_are_flagged_and_undefined_rates_and_labels_are_null(spark):
    rows = [
        trip(vendorid=1, fare_amount=500.0, trip_distance=0.0, payment_type=0),
        trip(vendorid=2, fare_amount=500.01, payment_type=None),
        trip(vendorid=3, fare_amount=math.nan, payment_type=5),
    ]
    columns = ("vendor_id", "is_outlier", "fare_per_mile", "payment_type_label")
    assert values(create_cleaned_trips_df(spark, rows), *columns) == [
        (1, False, None, None),
        (2, True, 250.01, None),
        (3, True, None, "Unknown"),
    ]


def test_cast_accepts_source_column_names_and_preserves_extra_columns(spark):
    source_df = create_df(spark, [trip()]).select(*REQUIRED_COLUMNS, "source_year")
    typed_df = cleaning.cast_trip_columns(source_df.toDF(*REQUIRED_COLUMNS, "Fleet"))
    assert dict(typed_df.dtypes) == TYPED_TRIP_SCHEMA | {"Fleet": "int"}


@pytest.mark.parametrize(
    "rules", [Rules(), Rules(as_of=None)], ids=["at start", "running clock"]
)
def test_future_pickup_cutoff_defaults_to_current_time(spark, rules):
    rows = [
        trip(datetime.now() + timedelta(days=days), vendorid=days) for days in (-2, 2)
    ]
    assert values(cleaning.clean(create_df(spark, rows), rules), "vendor_id") == [(-2,)]


def test_cleaning_is_idempotent(spark, awkward_dir):
    cleaned_df = cleaning.clean(raw_trips(spark, awkward_dir), RULES)
    assert_same_rows(cleaning.clean(cleaned_df, RULES).collect(), cleaned_df.collect())


def test_pruning_trailing_columns_preserves_remaining_values(spark, awkward_dir):
    raw_df = raw_trips(spark, awkward_dir)
    pruned_df = cleaning.clean(raw_df, RULES, through="fare_amount")
    assert_same_rows(
        pruned_df.collect(),
        cleaning.clean(raw_df, RULES).select(pruned_df.columns).collect(),
    )
