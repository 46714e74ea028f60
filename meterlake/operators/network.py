"""Graph algorithms on the zone network: PageRank, shortest paths and connected service areas.

Trips are scanned once and aggregated to one edge per route. Each algorithm then runs iterative
joins over those edges until convergence, with a reliable checkpoint between passes.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from meterlake.functions import clock, frames
from meterlake.functions.columns import all_not_null, div, named_struct, explode_structs
from meterlake.operators import order_statistics
from meterlake.schema import DROPOFF_TIME, PICKUP_TIME, ROUTE_KEY
from meterlake.sources.workspace import checkpoint, stage

_EDGE_COLUMNS = ("origin", "destination")
_CHECKPOINT_INTERVAL = 5


def compute_pagerank(
    trips: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute trip-weighted PageRank: the share of time a random walk spends in each zone.

    Restarts are uniform across zones. Each iteration adds one unit of restart mass per zone, so the
    ranks converge to a multiple of the final scores. Ranks are joined to the edges and incoming
    contributions summed until the scores' L1 error bound is below ``tolerance``.
    """
    edges = checkpoint(_count_trips_by_route(trips))
    zones = checkpoint(_compute_zone_traffic(edges))
    transitions = edges.join(
        zones.withColumnRenamed("location_id", "origin"), "origin"
    ).select(
        *_EDGE_COLUMNS, (damping * F.col("trips") / F.col("departures")).alias("chance")
    )
    # A zero-weight self-loop keeps each zone in every iteration and holds its restart probability.
    restart_probability = F.when(F.col("departures") > 0, 1 - damping).otherwise(1.0)
    self_loops = zones.select(
        "location_id", "location_id", F.lit(0.0), restart_probability
    )
    links = stage(
        frames.union_by_name(
            [transitions, self_loops.toDF(*_EDGE_COLUMNS, "chance", "restarting")]
        )
    )

    rank = F.col("cabs")
    is_self_loop = F.isnotnull("restarting")
    ranks = zones.select("location_id", F.lit(1.0).alias("cabs"))
    total_rank = 1.0
    restart_mass = 1.0
    error = math.inf
    while error >= tolerance:
        # Normalizing to unit restart mass per zone removes the slowest-decaying error component.
        ranks = ranks.select("location_id", (rank / restart_mass).alias("cabs"))
        for _ in range(_CHECKPOINT_INTERVAL):
            ranks = (
                links.join(
                    ranks.select(F.col("location_id").alias("origin"), rank), "origin"
                )
                .groupBy(F.col("destination").alias("location_id"))
                .agg(
                    (1 + F.sum(rank * F.col("chance"))).alias("cabs"),
                    F.max(F.when(is_self_loop, rank)).alias("before"),
                    F.max("restarting").alias("restarting"),
                )
            )
        ranks = checkpoint(ranks)
        total_rank, restart_mass, l1_delta = ranks.agg(
            F.sum(rank),
            F.avg(rank * F.col("restarting")),
            F.sum(F.abs(rank - F.col("before"))),
        ).first()
        error = (
            2 * l1_delta / total_rank * damping / (1 - damping) if total_rank else 0.0
        )
    scores = ranks.select("location_id", (rank / F.lit(total_rank)).alias("score"))
    return scores.join(zones, "location_id")


def find_shortest_paths(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Find all-pairs shortest paths between zones by travel time, breaking ties by fewest legs.

    A leg is a route with at least ``min_trips`` trips, weighted by its median duration. Each
    iteration extends only the paths that improved in the previous one.
    """
    leaves_zone = F.col("origin") != F.col("destination")
    histogram = order_statistics.build_histogram(
        _to_edges(trips).filter(leaves_zone),
        _EDGE_COLUMNS,
        clock.whole_seconds_between(PICKUP_TIME, DROPOFF_TIME),
    )
    medians = order_statistics.compute_percentiles(
        histogram, _EDGE_COLUMNS, {"seconds": 50}
    )
    legs = checkpoint(medians.filter(F.col("trips") >= min_trips).drop("trips"))

    # Encode cost as seconds * base + legs, so a single min orders paths by time and then leg count.
    # A shortest path never revisits a zone, so its leg count is always less than the base.
    base = legs.select("origin").distinct().count() + 1
    direct_paths = legs.select(
        *_EDGE_COLUMNS, (F.col("seconds") * base + 1).alias("cost")
    )
    next_legs = direct_paths.toDF("via", "destination", "leg_cost")
    best_paths = direct_paths.withColumn("improved", F.lit(True))
    has_improved = base > 1
    while has_improved:
        extended_paths = (
            best_paths.filter("improved")
            .withColumnRenamed("destination", "via")
            .join(next_legs, "via")
            .filter(leaves_zone)
            .select(*_EDGE_COLUMNS, (F.col("cost") + F.col("leg_cost")).alias("cost"))
        )
        known_paths = best_paths.select(
            *_EDGE_COLUMNS, "cost", F.col("cost").alias("known")
        )
        min_cost = F.min("cost")
        observation = Observation()
        best_paths = checkpoint(
            frames.union_by_name([known_paths, extended_paths])
            .groupBy(*_EDGE_COLUMNS)
            .agg(
                min_cost.alias("cost"),
                (~min_cost.eqNullSafe(F.min("known"))).alias("improved"),
            )
            .observe(observation, F.bool_or("improved").alias("any"))
        )
        has_improved = observation.get["any"]
    return best_paths.join(legs, list(_EDGE_COLUMNS), "left").select(
        F.col("origin").alias("from_location_id"),
        F.col("destination").alias("to_location_id"),
        div("cost", base).alias("travel_seconds"),
        (F.col("cost") % base).cast("int").alias("legs"),
        F.col("seconds").alias("direct_seconds"),
    )


def find_service_areas(trips: DataFrame) -> DataFrame:
    """Find the connected components formed by linking each zone to its most frequent destination.

    Each component is labeled with its lowest zone id. All paths in a component lead to the same
    cycle. Pointer jumping doubles the path length each iteration, so the number of iterations is
    logarithmic in the number of zones.
    """
    edges = _count_trips_by_route(trips).filter(F.col("origin") != F.col("destination"))
    busiest_first = named_struct(rarity=-F.col("trips"), destination="destination")
    endpoints = [
        named_struct(location_id="origin", choice=busiest_first),
        named_struct(location_id="destination", choice=F.lit(None)),
    ]
    zones = checkpoint(
        edges.select(explode_structs(endpoints))
        .groupBy("location_id")
        .agg(F.min("choice").getField("destination").alias("main_destination_id"))
    )
    # ``lowest`` is the minimum id on the path to ``ahead``; ``loop`` is the minimum over the next
    # segment of equal length. Once that length reaches the zone count, the segment covers the cycle.
    paths = zones.withColumns(
        {
            "ahead": F.coalesce("main_destination_id", "location_id"),
            "lowest": F.col("location_id"),
        }
    )
    for _ in range(zones.count().bit_length() + 1):
        next_segments = paths.select("location_id", "ahead", "lowest").toDF(
            "ahead", "further", "loop"
        )
        paths = checkpoint(
            paths.drop("loop")
            .join(next_segments, "ahead")
            .withColumns(
                {"ahead": F.col("further"), "lowest": F.least("lowest", "loop")}
            )
            .drop("further")
        )
    areas = paths.groupBy("loop").agg(
        F.min("location_id").alias("area_id"), F.count("*").alias("area_zones")
    )
    return paths.join(areas, "loop").select(*zones.columns, "area_id", "area_zones")


def _to_edges(trips: DataFrame) -> DataFrame:
    return trips.filter(all_not_null(ROUTE_KEY)).withColumnsRenamed(
        dict(zip(ROUTE_KEY, _EDGE_COLUMNS))
    )


def _count_trips_by_route(trips: DataFrame) -> DataFrame:
    return _to_edges(trips).groupBy(*_EDGE_COLUMNS).agg(F.count("*").alias("trips"))


def _compute_zone_traffic(edges: DataFrame) -> DataFrame:
    endpoints = [
        named_struct(location_id="origin", departures="trips", arrivals=F.lit(0)),
        named_struct(location_id="destination", departures=F.lit(0), arrivals="trips"),
    ]
    return (
        edges.select(explode_structs(endpoints))
        .groupBy("location_id")
        .agg(
            F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")
        )
    )
