"""Test the query plan properties that let jobs scale to very large or skewed input."""

import re

import pytest
from pyspark.sql import functions as F

from meterlake.functions import frames
from meterlake.operators import aggregates, joins
from meterlake.queries.inputs import cleaned_trips, regular_trips
from tests.support import get_physical_plan, values


def get_physical_operators(df):
    """Return the physical operator names, ordered from the scan upwards."""
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def test_cleaning_partially_deduplicates_before_single_shuffle(spark, sample_dir):
    operators = get_physical_operators(cleaned_trips(spark, sample_dir))
    assert operators.count("Exchange") == 1
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_cleaning_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_physical_plan(cleaned_trips(spark, sample_dir, through="fare_amount"))
    assert "GreaterThan(fare_amount,0.0)" in re.search("PushedFilters: .*", plan)[0]
    assert "tip_amount" not in re.search("ReadSchema: .*", plan)[0]


def test_pickup_month_filter_is_pushed_below_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        cleaned_trips(spark, sample_dir).filter(F.col("pickup_month") == 2)
    )
    assert "month(" in re.search("Condition : .*", plan)[0]


def test_top_routes_avoids_global_sort(spark, sample_dir):
    operators = get_physical_operators(
        aggregates.top_routes(regular_trips(spark, sample_dir))
    )
    assert "TakeOrderedAndProject" in operators and operators.count("Exchange") == 2


def test_ensure_parallelism_repartitions_only_with_fewer_partitions_than_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    assert (
        frames.ensure_parallelism(
            spark.range(100, numPartitions=1)
        ).rdd.getNumPartitions()
        == cores
    )
    assert "Exchange" not in get_physical_operators(
        frames.ensure_parallelism(spark.range(100, numPartitions=cores))
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_lookup_above_broadcast_threshold_matches_null_safe_join(spark, how):
    is_hot_key = F.col("id") % 3 == 0
    skewed_df = spark.range(300).withColumn(
        "zone", F.when(~is_hot_key, F.col("id") % 40)
    )
    counts_df = skewed_df.groupBy("zone").agg(F.count("*").alias("trips"))
    lookup_df = counts_df.filter(~F.col("zone").eqNullSafe(7))

    joined_df = joins.lookup(skewed_df, lookup_df, ["zone"], how, broadcast_rows=10)
    assert "Union" in get_physical_operators(joined_df)
    assert values(joined_df) == values(
        frames.null_safe_join(skewed_df, lookup_df, ["zone"], how)
    )
