"""Estimate each tariff's rates by linear regression on the fares charged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.models.features import filter_plausible_trips

# Miles and minutes are treated as collinear unless 1 - r^2 exceeds this tolerance.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_tariffs(trips: DataFrame, min_trips: int = 30) -> DataFrame:
    """Fit the base fare and per-mile and per-minute rates for each rate code, and report the RMSE.

    A single aggregation computes the means and covariances of all tariffs, which give the
    least-squares solution in closed form. If it is not unique, the coefficients and RMSE are null.
    """
    miles = "trip_distance"
    minutes = "trip_duration_minutes"
    fare = "fare_amount"
    miles_var = F.var_pop(miles)
    minutes_var = F.var_pop(minutes)
    miles_minutes_cov = F.covar_pop(miles, minutes)
    miles_fare_cov = F.covar_pop(miles, fare)
    minutes_fare_cov = F.covar_pop(minutes, fare)

    determinant = miles_var * minutes_var - miles_minutes_cov * miles_minutes_cov
    # Check the range: merging partial aggregates can give a constant a tiny non-zero variance.
    both_vary = (F.min(miles) < F.max(miles)) & (F.min(minutes) < F.max(minutes))
    divisor = F.when(
        both_vary & (determinant > _COLLINEARITY_TOLERANCE * miles_var * minutes_var),
        determinant,
    )
    per_mile = (
        miles_fare_cov * minutes_var - minutes_fare_cov * miles_minutes_cov
    ) / divisor
    per_minute = (
        minutes_fare_cov * miles_var - miles_fare_cov * miles_minutes_cov
    ) / divisor
    base_fare = F.avg(fare) - per_mile * F.avg(miles) - per_minute * F.avg(minutes)
    residual_var = (
        F.var_pop(fare) - per_mile * miles_fare_cov - per_minute * minutes_fare_cov
    )
    return (
        filter_plausible_trips(trips)
        .filter(F.isnotnull("rate_code_id"))
        .groupBy("rate_code_id")
        .agg(
            F.count("*").alias("trips"),
            base_fare.alias("base_fare"),
            per_mile.alias("per_mile"),
            per_minute.alias("per_minute"),
            F.sqrt(F.abs(residual_var)).alias("rmse"),
        )
        .filter(F.col("trips") >= min_trips)
    )
