"""Trip-level models, trained on the trips before a cutoff and scored on the rest."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions import exact
from meterlake.models import features
from meterlake.models.additive import AdditiveModel
from meterlake.operators.money import filter_card_trips
from meterlake.schema import PICKUP_TIME, ROUTE_KEY

# Traffic has a multiplicative effect on duration, hence the log transforms. All features are known
# at pickup time, given the destination.
DURATION_MODEL = AdditiveModel(
    target="log_minutes",
    factors=("time_slot", *ROUTE_KEY, "length"),
    slopes=("log_miles",),
)

GENEROUS_TIP_MODEL = AdditiveModel(
    target="is_generous",
    factors=("pickup_hour", "pickup_location_id", "party", "price"),
    slopes=("log_fare",),
    family="binomial",
    prior_trips=20.0,
)


def predict_durations(trips: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the actual and predicted minutes for each plausible trip at or after the cutoff."""
    features_df = features.filter_plausible_trips(trips).withColumns(
        {
            "log_minutes": F.ln(F.greatest("trip_duration_minutes", F.lit(0.01))),
            "log_miles": features.safe_log("trip_distance"),
            "length": features.log_bucket("trip_distance"),
            "time_slot": features.time_slot(),
        }
    )
    train_df, test_df = features.split_by_pickup_time(features_df, cutoff)
    return DURATION_MODEL.predict(DURATION_MODEL.fit(train_df), test_df).select(
        "vendor_id",
        PICKUP_TIME,
        F.col("trip_duration_minutes").alias("actual_minutes"),
        F.exp("estimate").alias("predicted_minutes"),
    )


def predict_generous_tips(trips: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the probability of a tip of 20% or more for each card trip at or after the cutoff."""
    features_df = filter_card_trips(trips).withColumns(
        {
            "is_generous": exact.weighted_sum_sign(tip_amount=5, fare_amount=-1) >= 0,
            "log_fare": features.safe_log("fare_amount"),
            "price": features.log_bucket("fare_amount", fineness=3),
            "party": F.least("passenger_count", F.lit(3)),
        }
    )
    train_df, test_df = features.split_by_pickup_time(features_df, cutoff)
    return GENEROUS_TIP_MODEL.predict(GENEROUS_TIP_MODEL.fit(train_df), test_df).select(
        "vendor_id", PICKUP_TIME, "is_generous", F.col("estimate").alias("probability")
    )
