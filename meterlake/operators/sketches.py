"""Low-cost monitoring metrics: quantiles, distinct counts and frequent routes in bounded task memory."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions import clock, frames
from meterlake.functions.columns import all_not_null, named_struct, explode_structs
from meterlake.schema import PICKUP_TIME, ROUTE_KEY, SOURCE_MONTH_COLUMNS
from meterlake.sources import workspace

QUANTILE_COLUMNS = ("fare_amount", "trip_distance", "trip_duration_minutes")
PERCENTILES = (25, 50, 75, 90, 99)


def estimate_monthly_quantiles(
    trips: DataFrame,
    columns: Sequence[str] = QUANTILE_COLUMNS,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 4000,
) -> DataFrame:
    """Estimate quantiles per source month and column, with a rank error of about ``1 / accuracy``."""
    fractions = [percentile / 100 for percentile in percentiles]

    # The sketch cannot order NaN, so replace it with infinity and restore it afterwards by rank.
    def build_summary_struct(name: str) -> Column:
        non_nan_value = F.nanvl(name, F.lit(None))
        return named_struct(
            column_name=F.lit(name),
            value_count=F.count(name),
            numbers=F.count(non_nan_value),
            largest=F.max(non_nan_value),
            quantiles=F.percentile_approx(
                F.nanvl(name, F.lit(math.inf)), fractions, accuracy
            ),
        )

    is_non_nan_rank = (
        F.col("value_count") * F.col("percent_point") <= F.col("numbers") * 100
    )
    quantile_value = F.when(is_non_nan_rank, F.least("quantile", "largest")).otherwise(
        math.nan
    )
    return (
        trips.groupBy(*SOURCE_MONTH_COLUMNS)
        .agg(*(build_summary_struct(name).alias(name) for name in columns))
        .select(*SOURCE_MONTH_COLUMNS, explode_structs(columns))
        .select("*", F.posexplode("quantiles").alias("place", "quantile"))
        .withColumn("percent_point", F.get(F.lit(list(percentiles)), "place"))
        .withColumn("quantile_value", quantile_value)
        .select(
            *SOURCE_MONTH_COLUMNS,
            "column_name",
            "percent_point",
            "value_count",
            "quantile_value",
        )
    )


def estimate_distinct_counts(raw_df: DataFrame, precision: int = 15) -> DataFrame:
    """Count rows and estimate distinct keys and routes, per source month and overall (``all``).

    The monthly HyperLogLog sketches are merged for the overall estimate, so the data is scanned
    once. With ``2 ** precision`` registers the standard error is about 0.6 percent by default.
    """

    def build_pair_sketch(first_col: str, second_col: str) -> Column:
        # xxhash64 skips nulls, so add a null flag to distinguish (null, x) from (x, null).
        return F.hll_sketch_agg(
            F.xxhash64(first_col, F.isnull(first_col), second_col), precision
        )

    monthly_df = workspace.checkpoint(
        raw_df.groupBy(*SOURCE_MONTH_COLUMNS).agg(
            clock.month_label(*SOURCE_MONTH_COLUMNS).alias("period_label"),
            F.count("*").alias("row_count"),
            build_pair_sketch("vendorid", PICKUP_TIME).alias("keys"),
            build_pair_sketch("pulocationid", "dolocationid").alias("routes"),
        )
    )
    overall_df = monthly_df.agg(
        F.lit("all").alias("period_label"),
        F.zeroifnull(F.sum("row_count")).alias("row_count"),
        F.hll_union_agg("keys").alias("keys"),
        F.hll_union_agg("routes").alias("routes"),
    )
    return frames.union_by_name([monthly_df, overall_df]).select(
        "period_label",
        "row_count",
        F.hll_sketch_estimate("keys").alias("approx_keys"),
        F.hll_sketch_estimate("routes").alias("approx_routes"),
    )


def find_frequent_routes(trips: DataFrame, support_denominator: int = 500) -> DataFrame:
    """Return the routes that account for at least ``1 / support_denominator`` of trips.

    The counters per task are bounded by the number of zone pairs and need little more memory than a
    sufficiently accurate sketch, so the counts are computed exactly.
    """
    route_counts_df = workspace.checkpoint(
        trips.filter(all_not_null(ROUTE_KEY))
        .groupBy(*ROUTE_KEY)
        .agg(F.count("*").alias("approx_trips"))
    )
    total_trips = route_counts_df.agg(F.sum("approx_trips")).scalar()
    is_frequent = F.col("approx_trips") * support_denominator >= F.col("total_trips")
    return route_counts_df.withColumn("total_trips", total_trips).filter(is_frequent)
