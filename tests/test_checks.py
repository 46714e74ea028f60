"""Tests for data quality checks, in isolation and against persisted layers."""

import pytest
from pyspark.sql import functions as F

from meterlake.operators import checks
from meterlake.operators.checks import Check, Thresholds
from meterlake.plans import bronze, quality
from meterlake.queries.inputs import RULES
from meterlake.schema import PICKUP_TIME
from tests.support import delivery, trip, values


def get_check_statuses(df, suite):
    return dict(values(checks.evaluate(df, "any", suite), "check_name", "status"))


def test_comparison_operators_below_at_and_above_threshold(spark):
    suite = [
        Check(f"{comparison} {threshold}", "Rows", F.count("*"), comparison, threshold)
        for comparison in checks.COMPARISONS
        for threshold in (1, 2, 3)
    ]
    passed = {
        name
        for name, status in get_check_statuses(spark.range(2), suite).items()
        if status == "PASS"
    }
    assert passed == {"lt 3", "lte 2", "lte 3", "gt 1", "gte 1", "gte 2", "eq 2"}


def test_unknown_comparison_operator_raises(spark):
    with pytest.raises(ValueError, match="'ne'.*lt, lte, gt, gte, eq"):
        Check("rows", "Rows", F.count("*"), "ne", 0)


def test_single_duplicate_key_in_millions_of_rows_fails_check(spark):
    key_columns = {
        "vendor_id": F.col("id") % 2_500_000,
        PICKUP_TIME: F.lit(None).cast("timestamp_ntz"),
    }
    trips_df = spark.range(2_500_001).withColumns(key_columns)
    assert (
        get_check_statuses(trips_df, checks.build_silver_checks(Thresholds(), RULES))[
            "duplicate_rate"
        ]
        == "FAIL"
    )


@pytest.mark.parametrize(("nulls", "status"), [(198, "PASS"), (199, "FAIL")])
def test_null_rate_is_rounded_before_threshold_comparison(spark, nulls, status):
    df = spark.range(20_000).select(
        F.when(F.col("id") >= nulls, 1.0).alias("fare_amount")
    )
    assert (
        get_check_statuses(df, checks.build_delivery_checks(Thresholds()))[
            "fare_amount_null_rate"
        ]
        == status
    )


def test_missing_tables_fail_every_check(lake):
    findings = quality.run_checks(lake)
    assert [finding.status for finding in findings] == ["FAIL"] * 17
    with pytest.raises(quality.QualityGateError, match="gold.daily_revenue_has_rows"):
        quality.require_passed(findings)


def test_check_results_are_appended_with_timestamps(spark, lake):
    bronze.ingest(lake, delivery(spark, [trip()]))
    quality.require_passed(quality.run_checks(lake, "bronze", Thresholds(min_rows=1)))
    quality.run_checks(lake, "bronze")
    history_df = (
        lake.check_results("bronze")
        .read()
        .filter(F.col("check_name") == "minimum_row_count")
    )
    assert [
        row[1:]
        for row in values(history_df, "checked_at", "status", "metric", "threshold")
    ] == [
        ("PASS", 1.0, 1.0),
        ("FAIL", 1.0, 100_000.0),
    ]


def test_unknown_layer_raises(lake):
    with pytest.raises(ValueError, match="bronze, silver, gold"):
        quality.run_checks(lake, "platinum")
