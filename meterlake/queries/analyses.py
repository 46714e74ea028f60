"""Analytical queries on trip geography, demand, tipping and the route network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators import demand, geography, money, network, sketches
from meterlake.queries.inputs import regular_trips, table


def zone_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per pickup zone, with running total, growth and rank."""
    return geography.zone_revenue_trend(
        regular_trips(spark, data_dir, through="total_amount")
    )


def district_revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a revenue cube by month, district and payment method, including all subtotals."""
    trips = regular_trips(spark, data_dir, through="total_amount")
    return geography.district_revenue_cube(trips, table(spark, data_dir, "zones"))


def district_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return origin-destination flows between districts."""
    trips = regular_trips(spark, data_dir, through="total_amount")
    return geography.district_flows(trips, table(spark, data_dir, "zones"))


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net flow by zone and time of day, showing taxi surpluses and shortages."""
    trips = regular_trips(spark, data_dir, through="fare_amount")
    return geography.zone_net_flow(trips, table(spark, data_dir, "zones"))


def airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic to and from each airport by time of day, for sizing taxi queues."""
    trips = regular_trips(spark, data_dir, through="fare_amount")
    return geography.airport_traffic(trips, table(spark, data_dir, "zones"))


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typical and upper-percentile travel times, and speed, for each route."""
    return geography.route_travel_times(
        regular_trips(spark, data_dir, through="fare_amount")
    )


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that account for at least 0.2 percent of all trips."""
    return sketches.find_frequent_routes(
        regular_trips(spark, data_dir, through="fare_amount")
    )


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent trips for each day."""
    return demand.compute_peak_concurrency(
        regular_trips(spark, data_dir, through="fare_amount")
    )


def dropoff_to_next_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wait time between a dropoff and the next pickup in the same zone."""
    return demand.compute_next_pickup_wait(
        regular_trips(spark, data_dir, through="fare_amount")
    )


def surge_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in which a zone's demand is at least three times its baseline."""
    return demand.surge_hours(regular_trips(spark, data_dir, through="fare_amount"))


def tip_rate_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of card tips as a share of the fare, by trip length."""
    return money.compute_tip_rate_distribution(
        regular_trips(spark, data_dir, through="tip_amount")
    )


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PageRank of each zone in the passenger flow graph."""
    return network.compute_pagerank(
        regular_trips(spark, data_dir, through="fare_amount")
    )


def zone_fastest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shortest-path travel times between all connected zones, using observed routes."""
    return network.find_shortest_paths(
        regular_trips(spark, data_dir, through="fare_amount")
    )


def zone_service_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into service areas by their largest outgoing flows."""
    return network.find_service_areas(
        regular_trips(spark, data_dir, through="fare_amount")
    )
