"""Revenue, flows and travel times by zone, route and district.

Trips are pre-aggregated by zone id before joining the zone lookup table, so joins never process
trip-level rows and busy zones cannot skew them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions import clock, exact
from meterlake.functions.columns import all_not_null, named_struct, explode_structs
from meterlake.operators import order_statistics, tallies
from meterlake.schema import AIRPORT, DROPOFF_TIME, PICKUP_MONTH_COLUMNS, ROUTE_KEY


def zone_revenue_trend(trips: DataFrame) -> DataFrame:
    """Compute monthly revenue per pickup zone, with running total, month-over-month growth and rank."""
    group_columns = ("pickup_location_id", *PICKUP_MONTH_COLUMNS)
    zone_window = Window.partitionBy("pickup_location_id").orderBy("month_index")
    rank_window = Window.partitionBy("month_index").orderBy(F.desc("revenue"))
    previous_revenue = F.max("revenue").over(zone_window.rangeBetween(-1, -1))
    return (
        tallies.compute_partials(trips, group_columns, ["total_amount"])
        .withColumn("revenue", F.zeroifnull(exact.total("total_amount")))
        .withColumn("month_index", clock.month_index(*PICKUP_MONTH_COLUMNS))
        .withColumns(
            {
                "so_far": exact.sum_state("revenue", over=zone_window),
                "previous": previous_revenue,
            }
        )
        .select(
            *group_columns,
            "trips",
            "revenue",
            exact.total("so_far").alias("running_revenue"),
            F.try_divide(F.col("revenue") - F.col("previous"), "previous").alias(
                "growth"
            ),
            F.rank().over(rank_window).alias("revenue_rank"),
        )
    )


def district_revenue_cube(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate revenue by month, pickup district and payment label, with all subtotals.

    ``rolled_up`` is the grouping id, which distinguishes subtotal nulls from nulls in the data. Its
    bits mark the rolled-up dimensions: 4 for month, 2 for district and 1 for payment label.
    """
    measures = ("total_amount", "tip_amount", "fare_amount")
    dimensions = ("month_start", "district", "payment_type_label")
    grain = [
        F.trunc("pickup_date", "month").alias("month_start"),
        F.col("pickup_location_id").alias("location_id"),
        "payment_type_label",
    ]
    return (
        tallies.compute_partials(trips, grain, measures)
        .join(zones.select("location_id", "district"), "location_id", "left")
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            *tallies.merge_expressions(measures),
        )
        .select(
            "rolled_up",
            *dimensions,
            "trips",
            exact.total("total_amount").alias("total_revenue"),
            exact.total("tip_amount").alias("total_tips"),
            exact.mean("fare_amount").alias("avg_fare"),
        )
    )


def district_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips, revenue and duration by district pair. Unmapped zones get a null district."""
    measures = ("total_amount", "trip_duration_minutes")
    district_columns = ("pickup_district", "dropoff_district")
    routes = tallies.compute_partials(trips, ROUTE_KEY, measures)
    for zone_column, district_column in zip(ROUTE_KEY, district_columns):
        district_lookup = zones.select("location_id", "district").toDF(
            zone_column, district_column
        )
        routes = routes.join(district_lookup, zone_column, "left")
    origin_trips = F.sum("trips").over(Window.partitionBy("pickup_district"))
    return tallies.roll_up(routes, district_columns, measures).select(
        *district_columns,
        "trips",
        exact.total("total_amount").alias("total_revenue"),
        exact.mean("trip_duration_minutes").alias("avg_duration"),
        exact.percent("trips", origin_trips).alias("share_of_origin_pct"),
    )


def zone_net_flow(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count departures and arrivals per zone and hour of day, with cumulative net arrivals."""
    events = [
        named_struct(
            location_id="pickup_location_id", hour_of_day="pickup_hour", cabs=F.lit(-1)
        ),
        named_struct(
            location_id="dropoff_location_id",
            hour_of_day=F.hour(DROPOFF_TIME),
            cabs=F.lit(1),
        ),
    ]
    running_window = Window.partitionBy("location_id").orderBy("hour_of_day")
    return (
        trips.select(explode_structs(events))
        .filter(F.isnotnull("location_id"))
        .groupBy("location_id", "hour_of_day")
        .agg(
            F.count_if(F.col("cabs") < 0).alias("departures"),
            F.count_if(F.col("cabs") > 0).alias("arrivals"),
            F.sum("cabs").alias("net_arrivals"),
        )
        .join(zones.select("location_id", "zone_name"), "location_id", "left")
        .select(
            "location_id",
            "hour_of_day",
            "zone_name",
            "departures",
            "arrivals",
            "net_arrivals",
            F.sum("net_arrivals").over(running_window).alias("running_net"),
        )
    )


def airport_traffic(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count trips ``from`` and ``to`` each airport per hour of day, with mean fare and duration.

    Trips from an airport use the pickup hour, and trips to an airport use the dropoff hour.
    """
    group_columns = ("location_id", "direction", "hour_of_day")
    measures = ("fare_amount", "trip_duration_minutes")
    events = [
        named_struct(
            location_id=ROUTE_KEY[0], direction=F.lit("from"), hour_of_day="pickup_hour"
        ),
        named_struct(
            location_id=ROUTE_KEY[1],
            direction=F.lit("to"),
            hour_of_day=F.hour(DROPOFF_TIME),
        ),
    ]
    airports = zones.filter(F.col("service_zone") == AIRPORT).select(
        "location_id", "zone_name"
    )
    return (
        tallies.compute_partials(
            trips.select(*measures, explode_structs(events)), group_columns, measures
        )
        .join(airports, "location_id")
        .select(
            *group_columns,
            "zone_name",
            "trips",
            exact.mean("fare_amount").alias("avg_fare"),
            exact.mean("trip_duration_minutes").alias("avg_duration"),
        )
    )


def route_travel_times(trips: DataFrame) -> DataFrame:
    """Compute the exact median and 90th percentile duration and the overall speed of each route."""
    percentiles = {"median_minutes": 50, "p90_minutes": 90}
    sum_columns = ("trip_distance", "trip_duration_minutes")
    trips_with_route = trips.filter(all_not_null(ROUTE_KEY))
    histogram = order_statistics.build_histogram(
        trips_with_route, ROUTE_KEY, "trip_duration_minutes", sum_columns
    )
    speed = F.try_divide(60 * F.col("trip_distance"), "trip_duration_minutes")
    return order_statistics.compute_percentiles(
        histogram, ROUTE_KEY, percentiles, sum_columns
    ).select(*ROUTE_KEY, "trips", *percentiles, speed.alias("speed_mph"))
