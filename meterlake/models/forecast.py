"""Forecast daily pickups per zone.

A zone's forecast is its weekday level, extrapolated along a linear trend. Both are fitted by
weighted least squares, which needs only sums. Both are also shrunk towards the citywide estimates,
so that noise is not mistaken for seasonality or trend in a low-volume zone. Weights decay
exponentially with age, and outlier days such as holidays and outages get zero weight.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.sources import workspace

_ZONE_COLUMN = "pickup_location_id"

# Pseudo-count of trips that shrinks a zone's weekday seasonality towards the city's.
_PRIOR_TRIPS = 20

# Prior standard deviation of daily growth: around zero for the city, around the city's for a zone.
_CITY_GROWTH_SPREAD = 0.001
_ZONE_GROWTH_SPREAD = 0.0003

# A day is an outlier only if citywide trips differ from the rolling median by more than this share.
_OUTLIER_THRESHOLD = 0.2


def forecast_demand(
    trips: DataFrame, start_date: date, days: int, half_life_days: int = 120
) -> DataFrame:
    """Forecast each zone's pickups for ``days`` days from ``start_date``, using only earlier trips.

    For comparison, each row also has the actual pickups and a seasonal naive baseline: the pickups
    on the same weekday in the last week before ``start_date``.
    """
    day = F.col("day")
    daily_counts = workspace.checkpoint(
        trips.filter(F.isnotnull(_ZONE_COLUMN))
        .groupBy(
            _ZONE_COLUMN,
            "pickup_dow",
            F.datediff("pickup_date", F.lit(start_date)).alias("day"),
        )
        .agg(F.count("*").alias("trips"))
    )
    history = daily_counts.filter(day < 0)
    city_daily = workspace.checkpoint(_daily_city_stats(history, half_life_days))
    zone_daily = history.join(city_daily.drop("trips"), ["day", "pickup_dow"])
    zone_weekday_stats = zone_daily.groupBy(_ZONE_COLUMN, "pickup_dow").agg(
        _weighted_trips().alias("on_weekday"),
        F.sum(F.when(day >= -7, F.col("trips"))).alias("last_week"),
    )

    expected_trips = F.col("in_all") * F.col("weekday_share")
    seasonal_factor = (F.zeroifnull("on_weekday") + _PRIOR_TRIPS) / (
        expected_trips + _PRIOR_TRIPS
    )
    level = F.try_divide(expected_trips, "dates") * seasonal_factor
    growth = _estimate_growth(
        F.col("rise"), F.col("evidence"), F.col("city_growth"), _ZONE_GROWTH_SPREAD
    )
    forecast = F.greatest(level * (1 + growth * (day - F.col("mean_day"))), F.lit(0.0))
    return (
        zone_daily.groupBy(_ZONE_COLUMN)
        .agg(*_trend_sums())
        .withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .withColumn("forecast_date", F.date_add(F.lit(start_date), day))
        .withColumn("pickup_dow", F.dayofweek("forecast_date"))
        .join(F.broadcast(_weekday_stats(city_daily)), "pickup_dow", "left")
        .join(zone_weekday_stats, [_ZONE_COLUMN, "pickup_dow"], "left")
        .join(daily_counts, [_ZONE_COLUMN, "pickup_dow", "day"], "left")
        .select(
            _ZONE_COLUMN,
            "forecast_date",
            F.zeroifnull("trips").alias("actual_trips"),
            F.zeroifnull("last_week").alias("naive_trips"),
            forecast.alias("forecast_trips"),
        )
    )


def _daily_city_stats(history: DataFrame, half_life_days: int) -> DataFrame:
    """Return daily trips and ``weight``, with each weekday's weighted ``day`` mean and variance."""
    day, weight = F.col("day"), F.col("weight")
    weekday_window = Window.partitionBy("pickup_dow")
    median = F.percentile("trips", 0.5).over(
        weekday_window.orderBy(day).rangeBetween(-21, 21)
    )
    # Poisson noise alone can exceed the relative threshold when counts are small.
    is_inlier = F.abs(F.col("trips") - median) <= F.greatest(
        _OUTLIER_THRESHOLD * median, 3 * F.sqrt(median)
    )

    def weekday_mean(value: Column) -> Column:
        return F.try_divide(
            F.sum(weight * value).over(weekday_window),
            F.sum(weight).over(weekday_window),
        )

    return (
        history.groupBy("pickup_dow", day)
        .agg(F.sum("trips").alias("trips"))
        .withColumn(
            "weight", F.when(is_inlier, F.pow(2.0, day / half_life_days)).otherwise(0.0)
        )
        .withColumn("mean_day", weekday_mean(day))
        .withColumn("day_variance", weekday_mean((day - F.col("mean_day")) ** 2))
    )


def _weekday_stats(city_daily: DataFrame) -> DataFrame:
    """Return each weekday's weighted date count and trip share, with the citywide growth rate."""

    def sum_over_week(column: str) -> Column:
        return F.sum(column).over(Window.partitionBy())

    growth = _estimate_growth(
        sum_over_week("rise"),
        sum_over_week("evidence"),
        F.lit(0.0),
        _CITY_GROWTH_SPREAD,
    )
    return (
        city_daily.groupBy("pickup_dow")
        .agg(
            *_trend_sums(),
            F.sum("weight").alias("dates"),
            F.max("mean_day").alias("mean_day"),
        )
        .select(
            "pickup_dow",
            "dates",
            "mean_day",
            F.try_divide("in_all", sum_over_week("in_all")).alias("weekday_share"),
            growth.alias("city_growth"),
        )
    )


def _weighted_trips(multiplier: Column | int = 1) -> Column:
    return F.sum(F.col("weight") * F.col("trips") * multiplier)


def _trend_sums() -> list[Column]:
    """Return the weighted sums that give the least-squares daily growth as ``rise / evidence``."""
    return [
        _weighted_trips().alias("in_all"),
        _weighted_trips(F.col("day") - F.col("mean_day")).alias("rise"),
        _weighted_trips(F.col("day_variance")).alias("evidence"),
    ]


def _estimate_growth(
    numerator: Column, data_precision: Column, prior_mean: Column, prior_stddev: float
) -> Column:
    """Estimate daily growth, shrinking it more towards ``prior_mean`` when data is sparse."""
    prior_precision = prior_stddev**-2
    return (numerator + prior_precision * prior_mean) / (
        data_precision + prior_precision
    )
