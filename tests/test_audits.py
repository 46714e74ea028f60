"""Tests that audits detect data quality issues injected into otherwise valid trips."""

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from meterlake.operators import aggregates, audits, cleaning, money, timeliness
from meterlake.queries.inputs import RULES, cleaned_trips
from meterlake.schema import TRIP_KEY
from tests.support import create_cleaned_trips_df, create_df, trip, values


def test_reconciliation_detects_missing_silver_row(spark):
    rows = [trip(vendorid=1), trip(vendorid=2)]
    incomplete_df = create_cleaned_trips_df(spark, rows[:1])
    tables = {
        table.name: table(incomplete_df) for table in aggregates.UNTRUNCATED_AGGREGATES
    }
    reconciliation_df = audits.reconcile_row_counts(
        create_df(spark, rows), incomplete_df, tables, RULES
    )
    assert values(
        reconciliation_df, "bronze_rows", "duplicate_rows", "silver_rows", "balanced"
    ) == [(2, 0, 1, False)]


def test_near_duplicates_are_grouped_transitively_across_midnight(spark):
    start = datetime(2023, 12, 31, 23, 59, 45)
    pickups = [start + timedelta(seconds=offset) for offset in (0, 10, 20, 30, 41)]
    groups_df = audits.find_near_duplicate_trips(
        create_cleaned_trips_df(spark, map(trip, pickups))
    )
    assert values(groups_df, "first_pickup", "last_pickup", "trips") == [
        (start, pickups[3], 4)
    ]


def get_volume_alerts(spark, daily_counts, *out_of_month_trips):
    rows = [
        trip(str(day), vendorid=n)
        for day, count in daily_counts.items()
        for n in range(count)
    ]
    raw_df = create_df(spark, [*rows, *out_of_month_trips])
    return timeliness.detect_volume_anomalies(cleaning.clean(raw_df, RULES), raw_df)


def get_dates_in_month(month):
    days = (date(2024, month, 1) + timedelta(days=n) for n in range(31))
    return [day for day in days if day.month == month]


def test_missing_and_doubled_days_trigger_volume_alerts(spark):
    missing_day = date(2024, 1, 24)
    doubled_day = date(2024, 1, 29)
    boundary_counts = {date(2024, 1, 30): 3, date(2024, 1, 31): 5}
    alerts_df = get_volume_alerts(
        spark,
        dict.fromkeys(get_dates_in_month(1), 4)
        | {missing_day: 0, doubled_day: 8}
        | boundary_counts,
    )
    assert values(alerts_df.filter(F.col("status") != "usual")) == [
        *((day, 4, None, "no_baseline") for day in get_dates_in_month(1)[:7]),
        (missing_day, 0, 4.0, "low"),
        (doubled_day, 8, 4.0, "high"),
    ]


def test_missing_month_is_flagged_low_and_out_of_month_trips_do_not_skew_alerts(spark):
    doubled_day = date(2024, 4, 10)
    out_of_month_trips = [
        trip(str(day), source_month=4)
        for day in (*get_dates_in_month(3)[10:], date(2024, 9, 1))
    ]
    alerts_df = get_volume_alerts(
        spark,
        dict.fromkeys(get_dates_in_month(2) + get_dates_in_month(4), 4)
        | {doubled_day: 8},
        *out_of_month_trips
    )
    assert values(
        alerts_df.filter("pickup_date > '2024-02-29'"), "pickup_date", "status"
    ) == [
        *((day, "low") for day in get_dates_in_month(3)),
        *(
            (day, "high" if day == doubled_day else "usual")
            for day in get_dates_in_month(4)
        ),
        (date(2024, 9, 1), "stray"),
    ]


def test_duplicate_refund_is_applied_once(spark):
    refund = trip(fare_amount=-10.0, total_amount=-12.0)
    rows = [trip(), trip(vendorid=2, total_amount=20.0), refund, refund]
    net_revenue_df = money.compute_net_revenue(
        create_cleaned_trips_df(spark, rows), create_df(spark, rows)
    )
    assert values(net_revenue_df) == [(date(2024, 1, 15), 2, 1, 32.0, 12.0, 20.0)]
    assert values(money.match_refunds(create_df(spark, rows)), "status") == [
        ("over_refunded",)
    ]


def test_most_missing_fares_are_recovered_exactly(spark, sample_dir):
    expected_df = cleaning.exclude_outliers(cleaned_trips(spark, sample_dir))
    null_fares_df = expected_df.withColumn("fare_amount", F.lit(None).cast("double"))
    joined_df = money.recover_missing_fares(null_fares_df, RULES).join(
        expected_df, list(TRIP_KEY)
    )
    match_count = joined_df.filter(
        F.col("recovered_fare") == F.col("fare_amount")
    ).count()
    assert match_count >= 0.9 * expected_df.count()
