"""Queries that fit models on the cleaned trips."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from meterlake.models import anomalies, forecast, rhythms, tariffs, trips
from meterlake.queries.inputs import cleaned_trips, regular_trips

# Models are trained on trips before this timestamp and evaluated on those after it.
TRAINING_CUTOFF = datetime(2024, 3, 1)


def fare_tariff_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each tariff's base charge and per-mile and per-minute rates from the fares."""
    return tariffs.fit_tariffs(regular_trips(spark, data_dir, through="fare_amount"))


def trip_duration_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the duration of trips after the cutoff from distance, zones and pickup time."""
    return trips.predict_durations(
        regular_trips(spark, data_dir, through="fare_amount"), cutoff
    )


def generous_tip_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability of a tip of at least 20% of the fare for post-cutoff card trips."""
    return trips.predict_generous_tips(
        regular_trips(spark, data_dir, through="tip_amount"), cutoff
    )


def zone_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TRAINING_CUTOFF,
    days: int = 31,
) -> DataFrame:
    """Forecast daily pickups per zone for ``days`` days from the cutoff."""
    history_df = regular_trips(spark, data_dir, through="fare_amount")
    return forecast.forecast_demand(history_df, cutoff.date(), days)


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster zones by daily demand profile, such as commuter or nightlife zones."""
    return rhythms.cluster_zones(regular_trips(spark, data_dir, through="fare_amount"))


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each cleaned trip's mix of fare, distance, duration and route is."""
    return anomalies.score_trips(cleaned_trips(spark, data_dir, through="fare_amount"))
