"""Small views of the lake for display, sorted on read because stored tables are unordered."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.operators import profiling, reports
from meterlake.operators.aggregates import DISTANCE_BANDS, LONGEST_BAND
from meterlake.operators.cleaning import Rules
from meterlake.plans import bronze, builds, gold, medallion
from meterlake.schema import ROUTE_KEY, SOURCE_MONTH_COLUMNS
from meterlake.sources.lake import Lake

View = Callable[[Lake], DataFrame]
Transform = Callable[[DataFrame], DataFrame]


def _bronze_view(transform: Transform) -> View:
    return lambda lake: transform(lake.raw_trips.read())


def _silver_view(transform: Transform) -> View:
    return lambda lake: transform(builds.require_complete_silver(lake).read())


def _gold_view(name: str, transform: Transform) -> View:
    return lambda lake: transform(lake.aggregate(name).require_complete().read())


def _count_by_payment_type(raw: DataFrame) -> DataFrame:
    return profiling.count_by_value(raw, "payment_type").orderBy(
        F.desc("row_count"), "payment_type"
    )


def _summarize_payment_methods(trips: DataFrame) -> DataFrame:
    return profiling.summarize_payments(trips).orderBy(
        F.desc("trips"), "payment_type_label"
    )


def _count_by_pickup_hour(trips: DataFrame) -> DataFrame:
    return profiling.count_by_value(trips, "pickup_hour", "trip_count").orderBy(
        "pickup_hour"
    )


def _sort_routes_by_trip_count(routes: DataFrame) -> DataFrame:
    return reports.rank_routes(routes).orderBy(F.desc("trip_count"), *ROUTE_KEY)


def _sort_distance_bands(bands: DataFrame) -> DataFrame:
    band_order = F.lit([*DISTANCE_BANDS, LONGEST_BAND])
    return bands.orderBy(F.array_position(band_order, F.col("distance_band")))


VIEWS: dict[str, View] = {
    "loads": lambda lake: lake.loads.read().orderBy(F.desc("version")),
    "ledger": lambda lake: bronze.reconcile_loads(lake).orderBy(*SOURCE_MONTH_COLUMNS),
    "removals": lambda lake: lake.removals.read().orderBy(F.desc("cleaned_at")),
    "control-totals": lambda lake: medallion.compute_control_totals(lake).orderBy(
        *SOURCE_MONTH_COLUMNS
    ),
    "table-totals": medallion.table_totals,
    "conservation": lambda lake: medallion.reconcile_layers(
        lake, lake.raw_trips.read(), Rules()
    ),
    "raw-statistics": _bronze_view(profiling.describe),
    "raw-nulls": _bronze_view(profiling.null_counts),
    "raw-payments": _bronze_view(_count_by_payment_type),
    "raw-pickups": _bronze_view(
        lambda df: profiling.profile_pickup_range(df).orderBy(*SOURCE_MONTH_COLUMNS)
    ),
    "cleaned-statistics": _silver_view(profiling.describe_derived),
    "cleaned-hours": _silver_view(_count_by_pickup_hour),
    "cleaned-payments": _silver_view(_summarize_payment_methods),
    "outliers": _silver_view(profiling.outlier_rate),
    "daily-revenue": _gold_view("daily_revenue", lambda df: df.orderBy("pickup_date")),
    "rolling-revenue": _gold_view(
        "daily_revenue",
        lambda df: reports.compute_rolling_revenue(df).orderBy("pickup_date"),
    ),
    "hourly-patterns": _gold_view(
        "hourly_patterns", lambda df: df.orderBy("pickup_dow", "pickup_hour")
    ),
    "busiest-slots": _gold_view(
        "hourly_patterns", lambda df: reports.busiest_slots(df).orderBy("slot_rank")
    ),
    "payment-analysis": _gold_view(
        "payment_analysis", lambda df: df.orderBy(F.desc("trip_count"))
    ),
    "top-routes": _gold_view("top_routes", _sort_routes_by_trip_count),
    "leading-routes": _gold_view("top_routes", reports.leading_routes),
    "distance-bands": _gold_view("distance_bands", _sort_distance_bands),
    "summary": gold.business_summary,
}
