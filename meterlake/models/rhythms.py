"""Cluster zones by daily demand profile, using k-means on their hourly pickup shares."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.columns import div, named_struct
from meterlake.sources import workspace

HOURS = 24
NUM_CLUSTERS = 4

# A squared distance below this is floating-point noise, not a different profile.
_EPSILON = 1e-28

Centroids = Mapping[int, Sequence[float]]


def cluster_zones(trips: DataFrame, min_trips: int = 20) -> DataFrame:
    """Assign each zone with at least ``min_trips`` pickups to one of four clusters.

    Lloyd's algorithm is initialised by grouping zones by their peak six-hour block, and runs until
    the assignments converge. It therefore needs no seed and never does worse than that initial
    grouping. Only the four centroids are collected to the driver between iterations.
    """
    profiles = workspace.checkpoint(_build_hourly_profiles(trips, min_trips))
    centroids, fingerprint = _compute_centroids(profiles, F.col("peak_block"))
    seen_fingerprints = set()
    while fingerprint not in seen_fingerprints:
        seen_fingerprints.add(fingerprint)
        nearest = _nearest_centroid(_reseed_empty_clusters(profiles, centroids))
        centroids, fingerprint = _compute_centroids(
            profiles, nearest.getField("cluster_id")
        )
    return profiles.withColumn("best", _nearest_centroid(centroids)).select(
        "pickup_location_id",
        "trips",
        "peak_block",
        "best.cluster_id",
        "best.squared_distance",
    )


def _build_hourly_profiles(trips: DataFrame, min_trips: int) -> DataFrame:
    count = F.col("count")

    def count_by_period(period: Column, num_periods: int) -> Column:
        sums = (
            F.sum(F.when(period == index, count).otherwise(0))
            for index in range(num_periods)
        )
        return F.array(*sums)

    first_peak_block = F.array_position("blocks", F.array_max("blocks")) - 1
    return (
        trips.filter(F.isnotnull("pickup_location_id"))
        .groupBy("pickup_location_id", "pickup_hour")
        .count()
        .groupBy("pickup_location_id")
        .agg(
            F.sum(count).alias("trips"),
            count_by_period(F.col("pickup_hour"), HOURS).alias("hours"),
            count_by_period(
                div("pickup_hour", HOURS // NUM_CLUSTERS), NUM_CLUSTERS
            ).alias("blocks"),
        )
        .filter(F.col("trips") >= min_trips)
        .select(
            "pickup_location_id",
            "trips",
            first_peak_block.cast("int").alias("peak_block"),
            F.transform("hours", lambda pickups: pickups / F.col("trips")).alias(
                "profile"
            ),
        )
    )


def _compute_centroids(
    profiles: DataFrame, cluster_id: Column
) -> tuple[Centroids, frozenset[int]]:
    """Return the mean profile of each cluster and a fingerprint of the cluster memberships."""
    clusters = profiles.groupBy(cluster_id.alias("cluster_id")).agg(
        F.array(*(F.avg(F.get("profile", hour)) for hour in range(HOURS))).alias(
            "centre"
        ),
        F.bit_xor(F.xxhash64("pickup_location_id")).alias("members"),
    )
    rows = clusters.collect()
    return {row.cluster_id: row.centre for row in rows}, frozenset(
        row.members for row in rows
    )


def _reseed_empty_clusters(profiles: DataFrame, centroids: Centroids) -> Centroids:
    """Reseed each empty cluster with the profile farthest from its nearest centroid."""
    centroids = dict(centroids)
    for cluster_id in sorted(set(range(NUM_CLUSTERS)) - centroids.keys()):
        candidate = named_struct(
            distance=_nearest_centroid(centroids).getField("squared_distance"),
            profile="profile",
        )
        (farthest,) = profiles.agg(F.max(candidate)).first()
        if farthest is not None and farthest.distance > _EPSILON:
            centroids[cluster_id] = farthest.profile
    return centroids


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return the ``squared_distance`` and ``cluster_id`` of a profile's nearest centroid."""

    def build_candidate(cluster_id: int, centroid: Sequence[float]) -> Column:
        squared_diffs = F.zip_with(
            "profile", F.lit(list(centroid)), lambda a, b: (a - b) * (a - b)
        )
        squared_distance = F.aggregate(
            squared_diffs, F.lit(0.0), lambda acc, x: acc + x
        )
        return named_struct(
            squared_distance=squared_distance, cluster_id=F.lit(cluster_id)
        )

    candidates = centroids or {0: [0.0] * HOURS}
    return F.array_min(
        F.array(*(build_candidate(*entry) for entry in sorted(candidates.items())))
    )
