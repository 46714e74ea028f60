"""Tests that sums, means and comparisons of amounts match decimal arithmetic."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from meterlake.functions import exact
from tests.support import create_df, values


def printed(value):
    """Return the decimal ``repr`` of a double as an exact fraction."""
    return Fraction(repr(value))


def round_half_up(number, scale=2):
    """Round to ``scale`` decimal places, with ties rounded away from zero."""
    unscaled = math.floor(abs(number) * 10**scale + Fraction(1, 2))
    return math.copysign(unscaled / 10**scale, number)


def create_amounts_df(spark, groups):
    rows = [
        {"id": group_id, "x": x} for group_id, group in enumerate(groups) for x in group
    ]
    return create_df(spark, rows, {"id": "int", "x": "double"})


def collect_totals_and_means(state_df):
    return values(state_df.select("id", exact.total("x"), exact.mean("x")))


@pytest.mark.parametrize("partitions", [1, 7])
def test_totals_and_means_are_exact_under_any_partitioning(spark, partitions):
    rng = random.Random(1)
    groups = [
        [1.005],
        [-1.005],
        [0.1, 0.2, 0.015],
        [2.675, 0.0],
        [0.0049999999, 0.0000000001],
    ]
    groups += [[123456789012.34, 0.01], [999999999.995, 1000000000.01], [4.35] * 1001]
    for _ in range(600):
        scale, magnitude = rng.choice([2, 2, 3, 7, 12]), rng.choice([1, 100, 1e6, 1e11])
        count = rng.choice([1, 2, 4, 10])
        groups.append(
            [round(rng.uniform(-magnitude, magnitude), scale) for _ in range(count)]
        )
    expected_sums = [sum(map(printed, group)) for group in groups]

    df = create_amounts_df(spark, groups).repartition(partitions)
    assert collect_totals_and_means(
        df.groupBy("id").agg(exact.sum_state("x").alias("x"))
    ) == [
        (group_id, round_half_up(total), round_half_up(total / len(group)))
        for group_id, (group, total) in enumerate(zip(groups, expected_sums))
    ]


def test_merged_partial_states_match_full_aggregation(spark):
    df = create_amounts_df(
        spark, [[0.004, 0.0009999999, 0.0000000001, None], [None, math.nan]]
    )
    partial_df = df.groupBy("id", F.col("x").alias("part")).agg(
        exact.sum_state("x").alias("x")
    )
    merged_df = partial_df.groupBy("id").agg(exact.merged("x").alias("x"))
    assert collect_totals_and_means(merged_df) == [(0, 0.01, 0.0), (1, None, None)]


def test_aggregation_skips_non_finite_values_and_includes_large_values(spark):
    df = create_amounts_df(
        spark, [[1.5, math.nan, math.inf, -math.inf, None], [1e300, 1e300], [3e15, 1.0]]
    )
    assert collect_totals_and_means(
        df.groupBy("id").agg(exact.sum_state("x").alias("x"))
    ) == [
        (0, 1.5, 1.5),
        (1, 2e300, 1e300),
        (2, 3e15 + 1, 1.5e15 + 0.5),
    ]


def test_sum_with_large_value_preserves_precision_of_small_values(spark):
    df = create_amounts_df(
        spark, [[large_value, *[10.40] * 100] for large_value in (1e15, 1e17, 2e18)]
    )
    totals = values(df.groupBy("id").agg(exact.exact_sum("x")))
    assert totals == [(0, 1000000000001040.0), (1, 1e17 + 1040), (2, 2e18 + 1040)]


def test_negated_state_retracts_values_exactly(spark):
    def create_state_df(*groups):
        return (
            create_amounts_df(spark, groups)
            .groupBy("id")
            .agg(exact.sum_state("x").alias("x"))
        )

    negated_df = create_state_df([1e300, 0.004], [5.0]).withColumn(
        "x", exact.negate_state("x")
    )
    union_df = create_state_df([1e300, 0.004, 1.005], [5.0, None]).union(negated_df)
    merged_df = union_df.groupBy("id").agg(exact.merged("x").alias("x"))
    assert collect_totals_and_means(merged_df) == [(0, 1.01, 1.01), (1, None, None)]


def test_percent_avoids_double_rounding_just_below_tie(spark):
    pairs = [(1, 800), (1_249_999_999_999, 10**15), (-1, 800), (2, 3), (5, 0)]
    df = create_df(
        spark, ({"a": a, "b": b} for a, b in pairs), {"a": "bigint", "b": "bigint"}
    )
    percents = [percent for (percent,) in df.select(exact.percent("a", "b")).collect()]
    assert percents == [0.13, 0.12, -0.13, 66.67, None]


def test_quotients_row_sums_and_signs_are_exact(spark):
    fares = [cents / 100 for cents in range(795, 1015, 5)] + [1.005, 0.125]
    pairs = [
        (fare, operand)
        for fare in fares
        for operand in (0.08, 0.4, 1.66, 2.0, 2.01, 1.6)
    ]
    df = create_df(
        spark, ({"a": a, "b": b} for a, b in pairs), {"a": "double", "b": "double"}
    )
    result_df = df.select(
        exact.quotient("a", "b"),
        exact.row_sum(["a", "b"]),
        exact.weighted_sum_sign(a=-1, b=5),
    )
    assert list(map(tuple, result_df.collect())) == [
        (round_half_up(a / b), round_half_up(a + b), (5 * b > a) - (5 * b < a))
        for a, b in (map(printed, pair) for pair in pairs)
    ]
