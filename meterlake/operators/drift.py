"""Measure drift in trip distributions between consecutive monthly files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.columns import named_struct, explode_structs
from meterlake.operators.aggregates import with_distance_band
from meterlake.schema import SOURCE_MONTH_COLUMNS

DIMENSIONS = (
    "payment_type_label",
    "distance_band",
    "pickup_hour",
    "pickup_location_id",
)


def compute_population_stability(
    trips: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Compute each dimension's population stability index against the previous available month.

    Add-one smoothing keeps the index finite when a value appears in only one of the two months.
    The first aggregation reduces the data to one row per month and dimension value.
    """
    dimension_values = (
        named_struct(dimension=F.lit(name), value=F.col(name).cast("string"))
        for name in dimensions
    )
    counts = (
        with_distance_band(trips)
        .select(*SOURCE_MONTH_COLUMNS, explode_structs(dimension_values))
        .groupBy(*SOURCE_MONTH_COLUMNS, "dimension", "value")
        .agg(F.count("*").alias("trips"))
    )
    comparison_window = Window.partitionBy("dimension", "step")
    shares = {
        name: F.col(name) / F.sum(name).over(comparison_window)
        for name in ("now", "past")
    }
    current, previous = F.col("now"), F.col("past")
    return (
        _align_with_previous_month(counts)
        .withColumns({"now": current + 1, "past": previous + 1})
        .withColumns(shares)
        .groupBy("dimension", "step")
        .agg(
            F.max("month").alias("month"),
            F.count("*").alias("categories"),
            F.sum((current - previous) * F.ln(current / previous)).alias(
                "stability_index"
            ),
        )
        .filter((F.col("step") > 1) & F.isnotnull("month"))
        .select("month.*", "dimension", "categories", "stability_index")
    )


def _align_with_previous_month(counts: DataFrame) -> DataFrame:
    """Pair each value's trip counts for the current (``now``) and previous (``past``) month.

    ``step`` is the month's rank. Each count is emitted twice: for its own step and as the baseline
    for the next. ``month`` is null for values that appear only in the previous month.
    """
    month_rank = F.col("place")
    zero = F.lit(0).cast("bigint")
    comparison_rows = [
        named_struct(
            step=month_rank,
            month=F.struct(*SOURCE_MONTH_COLUMNS),
            now="trips",
            past=zero,
        ),
        named_struct(step=month_rank + 1, month=F.lit(None), now=zero, past="trips"),
    ]
    rank_window = Window.partitionBy("dimension").orderBy(*SOURCE_MONTH_COLUMNS)
    return (
        counts.withColumn("place", F.dense_rank().over(rank_window))
        .select("dimension", "value", explode_structs(comparison_rows))
        .groupBy("dimension", "step", "value")
        .agg(
            F.max("month").alias("month"),
            F.sum("now").alias("now"),
            F.sum("past").alias("past"),
        )
    )
