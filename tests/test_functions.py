"""Tests for timestamp_ntz arithmetic, strict string parsing and general-purpose helpers."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from meterlake.functions import clock, frames, text
from meterlake.functions.columns import isin_tuples
from meterlake.schema import Month
from tests.support import create_df, values


def apply_column_function(spark, function, inputs, dtype="string"):
    df = create_df(spark, ({"x": value} for value in inputs), {"x": dtype})
    return [value for (value,) in df.select(function(F.col("x"))).collect()]


def test_timestamps_in_session_dst_gap_are_not_shifted(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
    ]
    assert apply_column_function(
        spark,
        lambda x: clock.floor_to_period(x, clock.HOUR),
        timestamps,
        "timestamp_ntz",
    ) == [
        datetime(2024, 3, 10, 2),
        datetime(1969, 12, 31, 23),
    ]


def test_fractional_and_whole_seconds_between_timestamps(spark):
    start = clock.timestamp_lit(datetime(2024, 3, 10, 1, 59, 59, 750_000))
    end = clock.timestamp_lit(datetime(2024, 3, 10, 3))
    durations = clock.seconds_between(start, end), clock.whole_seconds_between(
        start, end
    )
    assert values(spark.range(1).select(*durations)) == [(3600.25, 3601)]


def test_number_parsing_accepts_only_plain_decimal_notation(spark):
    # Deliberately malformed test inputs.
    invalid_inputs = ["", "1e3", "NaN", "12,50", "$9", "１２", ".5", "5.", "1\n", None]
    inputs = ["2.0", "-0.9", "+7", "4294967295", "9" * 400, *invalid_inputs]
    nulls = [None] * len(invalid_inputs)
    assert apply_column_function(spark, lambda x: text.number(x, "int"), inputs) == [
        2,
        0,
        7,
        None,
        None,
        *nulls,
    ]
    doubles = apply_column_function(spark, lambda x: text.number(x, "double"), inputs)
    assert doubles == [2.0, -0.9, 7.0, 4294967295.0, None, *nulls]


def test_timestamp_parsing_requires_valid_date_and_exact_format(spark):
    inputs = [
        "2024-02-29T08:15:00",
        "2023-02-29T08:15:00",
        "2024-02-29 08:15:00",
        "2024-02-29",
    ]
    timestamps = apply_column_function(
        spark, lambda x: text.parse_timestamp_ntz(x, separators="T"), inputs
    )
    assert timestamps == [datetime(2024, 2, 29, 8, 15), None, None, None]


def test_isin_tuples_matches_on_all_columns(spark):
    months = [(2023, 1), (2023, 12), (2024, 1), (2024, 12)]
    df = frames.from_rows(spark, {"year": "int", "month": "int"}, months)
    assert values(df.filter(isin_tuples(df.columns, months[1:3]))) == months[1:3]
    assert values(df.filter(isin_tuples(df.columns, []))) == []


def test_month_parses_and_formats_as_yyyy_mm():
    assert Month.parse("2024-03").file_name == "yellow_tripdata_2024-03.parquet"
    for invalid_month in ("2024-3", "2024-13", "2024"):
        with pytest.raises(ValueError, match="YYYY-MM"):
            Month.parse(invalid_month)
