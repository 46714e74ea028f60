"""Detect meter faults that fixed rules miss, by comparing each trip with its peer group.

Three signals are checked, each against its own peer group:

``distance``  against trips on the same route;
``duration``  against trips of similar distance at the same time of day;
``fare``      against trips of similar distance under the same tariff.

Peer groups are summarised by their quartiles on a log scale, which are robust to outliers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.columns import div, named_struct, explode_structs
from meterlake.models import features
from meterlake.operators import joins, order_statistics
from meterlake.schema import PICKUP_TIME, ROUTE_KEY
from meterlake.sources import workspace

# Maps each signal to its measure column and the two keys that define its peer group.
SIGNALS = {
    "distance": ("trip_distance", *ROUTE_KEY),
    "duration": ("trip_duration_minutes", "length", "time_of_day"),
    "fare": ("fare_amount", "length", "rate_code_id"),
}

_OUTPUT_COLUMNS = (
    "vendor_id",
    PICKUP_TIME,
    *ROUTE_KEY,
    "fare_amount",
    "trip_distance",
    "trip_duration_minutes",
)
_PEER_KEYS = ("first", "second")
_QUARTILES = {"low": 25, "centre": 50, "high": 75}

# Log values are quantised to 1% steps, which bounds the histogram size for the quartiles.
_QUANTISATION_SCALE = 100

# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349

# Floor the spread at 10%, or a flat fare would make any other fare look extreme.
_MIN_SPREAD = 0.1 * _QUANTISATION_SCALE


def score_trips(
    cleaned_df: DataFrame, min_peers: int = 10, threshold: float = 6.0
) -> DataFrame:
    """Compute an anomaly score for every cleaned trip.

    ``distance_z``, ``duration_z`` and ``fare_z`` are robust z-scores relative to the trip's peer
    group, or to all trips if that group is smaller than ``min_peers``. ``anomaly_score`` is their
    Euclidean norm, ``main_signal`` names the largest in magnitude, and ``is_anomaly`` is true for
    scores above ``threshold``.
    """
    trips = workspace.stage(
        cleaned_df.select(
            *_OUTPUT_COLUMNS,
            "rate_code_id",
            features.log_bucket("trip_distance").alias("length"),
            div("pickup_hour", 3).alias("time_of_day"),
        )
    )
    readings = trips.select(explode_structs(map(_quantise_signal, SIGNALS)))
    histogram = workspace.checkpoint(
        order_statistics.build_histogram(readings, ("signal", *_PEER_KEYS), "reading")
    )
    for signal in SIGNALS:
        trips = _with_z_score(
            trips, signal, histogram.filter(F.col("signal") == signal), min_peers
        )

    z_scores = {signal: F.col(f"{signal}_z") for signal in SIGNALS}
    magnitudes = (
        named_struct(size=F.abs(z), signal=F.lit(signal))
        for signal, z in z_scores.items()
    )
    return trips.select(
        *_OUTPUT_COLUMNS,
        *z_scores.values(),
        F.sqrt(sum(z * z for z in z_scores.values())).alias("anomaly_score"),
        F.greatest(*magnitudes).getField("signal").alias("main_signal"),
    ).withColumn("is_anomaly", F.col("anomaly_score") > threshold)


def _quantise_signal(signal: str) -> Column:
    measure, first_key, second_key = SIGNALS[signal]
    return named_struct(
        signal=F.lit(signal),
        first=F.col(first_key).cast("bigint"),
        second=F.col(second_key).cast("bigint"),
        reading=F.rint(features.safe_log(measure) * _QUANTISATION_SCALE),
    )


def _with_z_score(
    trips: DataFrame, signal: str, histogram: DataFrame, min_peers: int
) -> DataFrame:
    """Add the signal's ``_z`` column, given the histogram of its readings."""
    peer_baselines = _compute_baselines(histogram, *_PEER_KEYS).filter(
        F.col("trips") >= min_peers
    )
    global_histogram = histogram.groupBy("signal", "value").agg(
        F.sum("trips").alias("trips")
    )
    baseline = F.coalesce(
        "norm", _compute_baselines(global_histogram, "signal").select("norm").scalar()
    )
    z_score = (F.col("reading") - baseline.getField("centre")) / baseline.getField(
        "spread"
    )
    quantised_df = trips.select("*", explode_structs([_quantise_signal(signal)]))
    return joins.lookup(quantised_df, peer_baselines, _PEER_KEYS, "left").select(
        *trips.columns, z_score.alias(f"{signal}_z")
    )


def _compute_baselines(histogram: DataFrame, *by: str) -> DataFrame:
    """Return each group's ``trips`` count and ``norm``, the median and spread of its readings."""
    robust_stddev = (F.col("high") - F.col("low")) / _IQR_PER_STDDEV
    baseline = named_struct(
        centre="centre", spread=F.greatest(robust_stddev, F.lit(_MIN_SPREAD))
    )
    quartiles = order_statistics.compute_percentiles(histogram, by, _QUARTILES)
    return quartiles.select(*by, "trips", baseline.alias("norm"))
