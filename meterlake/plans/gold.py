"""Gold layer: five small aggregate tables built from the cleaned trips, excluding outliers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions import frames
from meterlake.operators import aggregates, cleaning, reports
from meterlake.operators.aggregates import AggregateSpec
from meterlake.plans import builds, parallel
from meterlake.schema import PICKUP_MONTH_COLUMNS, Month
from meterlake.sources import pickup_days, workspace
from meterlake.sources.lake import Lake
from meterlake.sources.tables import Table


def build(
    lake: Lake,
    month: Month | None = None,
    source: Table | None = None,
    top_routes_limit: int = aggregates.TOP_ROUTES_LIMIT,
) -> DataFrame:
    """Rebuild the five gold tables from the silver layer and return their row and trip counts.

    If ``month`` is given, only that pickup month is read. ``source`` overrides the default silver
    table.
    """
    source = source or builds.require_complete_silver(lake)
    trips = (
        source.read()
        if month is None
        else source.read_where(PICKUP_MONTH_COLUMNS, [month])
    )
    write_aggregates(
        lake,
        trips,
        [
            *aggregates.UNTRUNCATED_AGGREGATES,
            replace(aggregates.top_routes, top=top_routes_limit),
        ],
    )
    return sizes(lake)


def write_aggregates(
    lake: Lake,
    silver_df: DataFrame,
    specs: Sequence[AggregateSpec] = aggregates.ALL_AGGREGATES,
) -> None:
    """Aggregate the cleaned trips in at most two scans and overwrite the given gold tables."""
    trips = cleaning.exclude_outliers(silver_df)

    def write_scan_group(group_specs: Sequence[AggregateSpec]) -> None:
        if len(group_specs) == 1:
            lake.aggregate(group_specs[0].name).replace(group_specs[0](trips))
        else:
            partials_df = workspace.checkpoint(
                aggregates.compute_shared_partials(trips, group_specs)
            )
            write_from_partials(lake, partials_df, group_specs)

    parallel.for_each(
        lake.spark, write_scan_group, aggregates.group_tables_by_scan(specs).values()
    )


def write_from_partials(
    lake: Lake, partials_df: DataFrame, specs: Sequence[AggregateSpec]
) -> None:
    """Overwrite the given gold tables from partial aggregates at a grain fine enough for each."""

    def write_table(spec: AggregateSpec) -> None:
        lake.aggregate(spec.name).replace(spec.from_tallies(partials_df))

    parallel.for_each(lake.spark, write_table, specs)


def sizes(lake: Lake) -> DataFrame:
    """Return the row count and total trip count of each gold table."""

    def read_trip_counts(spec: AggregateSpec) -> DataFrame:
        gold_df = lake.aggregate(spec.name).read()
        return gold_df.select(F.lit(spec.name), spec.count_column).toDF(
            "table_name", "trips"
        )

    # Add a placeholder row per table so that empty tables still appear in the result.
    name_rows = [[spec.name] for spec in aggregates.ALL_AGGREGATES]
    placeholder_df = frames.from_rows(lake.spark, {"table_name": "string"}, name_rows)
    return (
        frames.union_by_name(
            [placeholder_df, *map(read_trip_counts, aggregates.ALL_AGGREGATES)]
        )
        .groupBy("table_name")
        .agg(
            F.count("trips").alias("row_count"),
            F.zeroifnull(F.sum("trips")).alias("trip_count"),
        )
    )


def business_summary(lake: Lake) -> DataFrame:
    """Return the key business metrics from the gold tables."""
    return reports.build_business_summary(
        daily=lake.aggregate("daily_revenue").read(),
        hourly=lake.aggregate("hourly_patterns").read(),
        payments=lake.aggregate("payment_analysis").read(),
        bands=lake.aggregate("distance_bands").read(),
    )


def refresh_days(daily_table: Table, days_df: DataFrame, silver_table: Table) -> None:
    """Recompute daily revenue for the given days, dropping any day that no longer has trips.

    Falls back to a full rebuild if the daily revenue table is missing or incomplete.
    """

    def compute_revenue(trips: DataFrame) -> DataFrame:
        return aggregates.daily_revenue(cleaning.exclude_outliers(trips))

    if not daily_table.is_complete():
        daily_table.replace(compute_revenue(silver_table.read()))
        return
    unchanged_df = pickup_days.join(daily_table.read(), days_df, "anti")
    daily_table.replace(
        unchanged_df.unionByName(
            compute_revenue(pickup_days.read(silver_table, days_df))
        )
    )
