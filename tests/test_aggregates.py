"""Tests for the aggregate tables and their reports, using inputs small enough to verify by hand."""

from dataclasses import replace
from datetime import date

import pytest

from meterlake import schema
from meterlake.operators import aggregates, cleaning, reports
from meterlake.plans import gold, refresh, silver
from meterlake.queries.inputs import RULES, cleaned_trips, raw_trips
from tests.support import assert_same_rows, create_cleaned_trips_df, trip, values

EXPECTED = {
    "daily_revenue": [(date(2024, 1, 15), 3, 55.5, 66.9, 7.5, 18.5, 5.4, 25.0, 2.0)],
    "hourly_patterns": [
        (9, 2, 2, 15.25, 4.35, 22.5, "Monday"),
        (10, 2, 1, 25.0, 7.5, 30.0, "Monday"),
    ],
    "payment_analysis": [
        ("Cash", 1, 19.3, 19.3, 0.0, 0.0, 33.33),
        ("Credit card", 2, 47.6, 23.8, 3.75, 20.0, 66.67),
    ],
    "top_routes": [(10, 20, 3, 18.5, 5.4, 2.5)],
    "distance_bands": [
        ("3–7 miles", 2, 15.25, 1.25, 22.5, 66.67),
        ("7–15 miles", 1, 25.0, 5.0, 30.0, 33.33),
    ],
}


@pytest.fixture(scope="module")
def morning(spark):
    columns = ("passenger_count", "trip_distance", "payment_type")
    columns += ("fare_amount", "tip_amount", "total_amount")
    rows = [
        ("2024-01-15 09:30", 15, (2.0, 3.5, 1, 12.5, 2.5, 16.3)),
        ("2024-01-15 09:31", 30, (1.0, 5.2, 2, 18.0, 0.0, 19.3)),
        ("2024-01-15 10:30", 30, (3.0, 7.5, 1, 25.0, 5.0, 31.3)),
    ]
    return create_cleaned_trips_df(
        spark,
        [
            trip(pickup, minutes, **dict(zip(columns, row)))
            for pickup, minutes, row in rows
        ],
    )


@pytest.mark.parametrize(
    "table", aggregates.ALL_AGGREGATES, ids=lambda table: table.name
)
def test_aggregate_has_expected_schema_and_values(morning, table):
    result = table(morning)
    assert result.dtypes == list(schema.AGGREGATE_SCHEMAS[table.name].items())
    assert values(result) == EXPECTED[table.name]


def test_business_summary_reads_stored_aggregates(lake, morning):
    gold.write_aggregates(lake, morning)
    assert values(gold.business_summary(lake)) == [
        (3, 66.9, 66.9, 18.5, 5.4, "Credit card", 66.67, "Monday", 9, 0.0)
    ]


def test_aggregates_built_together_match_individual_builds(spark, lake, awkward_dir):
    trips = cleaned_trips(spark, awkward_dir)
    gold.write_aggregates(lake, trips)
    for aggregate in aggregates.ALL_AGGREGATES:
        expected = aggregate(cleaning.exclude_outliers(trips))
        assert_same_rows(
            lake.aggregate(aggregate.name).read().collect(), expected.collect()
        )


def test_incremental_refresh_recomputes_only_changed_months_and_matches_full_rebuild(
    spark, lake, awkward_dir
):
    table = lake.cleaned_trips
    silver.write_cleaned_trips(table, raw_trips(spark, awkward_dir), RULES)
    assert refresh.refresh_gold(lake) == set(
        values(table.read(), *schema.PICKUP_MONTH_COLUMNS)
    )

    updated_partition = (2024, 1)
    deleted_partition = (2023, 11)
    cash_trips = table.read_partitions([updated_partition]).filter("payment_type = 2")
    table.replace_partitions(cash_trips, [updated_partition, deleted_partition])
    assert refresh.refresh_gold(lake) == {updated_partition, deleted_partition}
    for aggregate in aggregates.ALL_AGGREGATES:
        expected = aggregate(cleaning.exclude_outliers(table.read()))
        assert_same_rows(
            lake.aggregate(aggregate.name).read().collect(), expected.collect()
        )


def test_boundary_distance_falls_in_higher_band(spark):
    miles = [0.0, 0.99, 1.0, 3.0, 7.0, 14.99, 15.0]
    trips = create_cleaned_trips_df(
        spark, [trip(vendorid=n, trip_distance=m) for n, m in enumerate(miles)]
    )
    bands = values(
        aggregates.with_distance_band(trips), "trip_distance", "distance_band"
    )
    assert [band for _, band in bands] == [
        *("< 1 mile", "< 1 mile", "1–3 miles", "3–7 miles"),
        *("7–15 miles", "7–15 miles", "15+ miles"),
    ]


def test_top_routes_breaks_ties_by_lowest_zone_id(spark):
    zones = [9, 9, 5, None, 3]
    trips = create_cleaned_trips_df(
        spark, [trip(vendorid=n, pulocationid=zone) for n, zone in enumerate(zones)]
    )
    top_three = replace(aggregates.top_routes, top=3)(trips)
    assert values(top_three, "pickup_location_id", "trip_count") == [
        (None, 1),
        (3, 1),
        (9, 2),
    ]


def test_rolling_average_window_uses_rows_not_calendar_days(spark):
    revenue = {"2023-06-01": 1.0, "2024-01-02": 2.01, "2024-01-09": 4.0}
    trips = create_cleaned_trips_df(
        spark, [trip(day, total_amount=amount) for day, amount in revenue.items()]
    )
    rolling_revenue = reports.compute_rolling_revenue(
        aggregates.daily_revenue(trips), days=2
    )
    assert values(rolling_revenue, "revenue_2day_avg") == [(1.0,), (1.51,), (3.01,)]
