"""Test the models against reference solutions and on held-out trips."""

import math
import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from meterlake.models import anomalies, forecast, tariffs, trips
from meterlake.queries.catalog import QUERIES
from meterlake.queries.predictions import TRAINING_CUTOFF
from meterlake.schema import PICKUP_TIME
from tests.support import create_cleaned_trips_df, get_reference_rows, trip, values

MODELS = [
    "fare_tariff_fit",
    "trip_duration_model",
    "generous_tip_model",
    "zone_demand_forecast",
    "zone_demand_clusters",
    "trip_anomaly_scores",
]


def run_query_as_pandas(spark, data_dir, query_name):
    return pd.DataFrame(
        row.asDict() for row in QUERIES[query_name](spark, data_dir).collect()
    )


def load_plausible_trips(data_dir):
    trips_pdf = pd.DataFrame(get_reference_rows(data_dir, "regular_trips"))
    return trips_pdf.query("0 < trip_distance <= 100 and trip_duration_minutes <= 180")


@pytest.mark.parametrize("name", MODELS)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_tariffs_match_least_squares_solution(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    fits = {
        rate_code: fit
        for rate_code, *fit in QUERIES["fare_tariff_fit"](spark, data_dir).collect()
    }
    for rate_code, rows in load_plausible_trips(data_dir).groupby("rate_code_id"):
        if len(rows) >= 30:
            design_matrix = rows.assign(one=1)[
                ["one", "trip_distance", "trip_duration_minutes"]
            ]
            coefficients, (residual_sum_squares,), *_ = np.linalg.lstsq(
                design_matrix, rows.fare_amount
            )
            expected = [
                len(rows),
                *coefficients,
                math.sqrt(residual_sum_squares / len(rows)),
            ]
            assert fits.pop(rate_code) == pytest.approx(expected, abs=1e-7)
    assert not fits


@pytest.mark.parametrize(
    "miles", [lambda n: 0.1 * n, lambda n: 0.7], ids=["speed", "distance"]
)
def test_tariff_is_null_when_speed_or_distance_is_constant(spark, miles):
    rows = [
        trip(vendorid=n, trip_distance=miles(n), minutes=3 * n) for n in range(1, 41)
    ]
    fits_df = tariffs.fit_tariffs(create_cleaned_trips_df(spark, rows).repartition(13))
    assert values(fits_df) == [(1, 40, None, None, None, None)]


def test_duration_model_beats_constant_speed_baseline(spark, sample_dir):
    pdf = load_plausible_trips(sample_dir)
    train_pdf = pdf[pdf[PICKUP_TIME] < TRAINING_CUTOFF]
    test_pdf = pdf[pdf[PICKUP_TIME] >= TRAINING_CUTOFF]
    minutes_per_mile = (
        train_pdf.trip_duration_minutes.sum() / train_pdf.trip_distance.sum()
    )
    baseline_mae = (
        (test_pdf.trip_distance * minutes_per_mile - test_pdf.trip_duration_minutes)
        .abs()
        .mean()
    )

    scored_pdf = run_query_as_pandas(spark, sample_dir, "trip_duration_model")
    assert len(scored_pdf) == len(test_pdf)
    assert (
        scored_pdf.predicted_minutes - scored_pdf.actual_minutes
    ).abs().mean() <= 0.8 * baseline_mae


def test_tip_model_meets_auc_and_calibration_thresholds(spark, sample_dir):
    scored_pdf = run_query_as_pandas(spark, sample_dir, "generous_tip_model")
    num_positive = scored_pdf.is_generous.sum()
    num_negative = (~scored_pdf.is_generous).sum()
    rank_sum = scored_pdf.probability.rank()[scored_pdf.is_generous].sum()
    auc = (rank_sum - num_positive * (num_positive + 1) / 2) / (
        num_positive * num_negative
    )
    assert auc >= 0.65
    assert scored_pdf.probability.mean() == pytest.approx(
        scored_pdf.is_generous.mean(), abs=0.05
    )


def test_edge_case_trips_get_valid_predictions(spark, awkward_dir):
    minutes = run_query_as_pandas(
        spark, awkward_dir, "trip_duration_model"
    ).predicted_minutes
    assert np.isfinite(minutes).all() and (minutes > 0).all()
    assert (
        run_query_as_pandas(spark, awkward_dir, "generous_tip_model")
        .probability.between(0, 1)
        .all()
    )


def test_models_train_on_single_trip_without_label_leakage(spark):
    test_rows = [
        trip("2024-03-05", vendorid=1, pulocationid=77, minutes=5, tip_amount=0.0),
        trip("2024-03-05", vendorid=2, pulocationid=77, minutes=50, tip_amount=2.0),
    ]
    trips_df = create_cleaned_trips_df(spark, [trip(pulocationid=None), *test_rows])
    minutes = values(
        trips.predict_durations(trips_df, TRAINING_CUTOFF), "predicted_minutes"
    )
    assert minutes == [(pytest.approx(15.0),)] * 2
    tips = values(
        trips.predict_generous_tips(trips_df, TRAINING_CUTOFF),
        "is_generous",
        "probability",
    )
    assert tips == [(False, pytest.approx(1, abs=0.01)), (True, tips[0][1])]


def test_high_cardinality_zones_keep_separate_effects_and_unseen_zones_have_none(spark):
    rows = [trip(minutes=60, vendorid=n, pulocationid=10) for n in range(300)]
    rows += [trip(minutes=10, vendorid=n, pulocationid=n) for n in range(2000, 6200)]
    rows += [
        trip("2024-03-04 09:00", vendorid=zone, pulocationid=zone)
        for zone in (10, 500, 1031)
    ]
    predictions_df = trips.predict_durations(
        create_cleaned_trips_df(spark, rows), TRAINING_CUTOFF
    )
    minutes = dict(values(predictions_df, "vendor_id", "predicted_minutes"))
    assert minutes[500] == minutes[1031] < 15 and minutes[10] > 45


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    forecast_pdf = run_query_as_pandas(spark, sample_dir, "zone_demand_forecast")
    trips_pdf = pd.DataFrame(get_reference_rows(sample_dir, "regular_trips"))
    pickups = trips_pdf.groupby(["pickup_location_id", "pickup_date"]).size().to_dict()
    assert (
        len(forecast_pdf)
        == 31
        * trips_pdf[
            trips_pdf[PICKUP_TIME] < TRAINING_CUTOFF
        ].pickup_location_id.nunique()
    )
    for zone, day, actual, naive, _ in forecast_pdf.itertuples(index=False):
        baseline_date = day - timedelta(weeks=(day.day + 6) // 7)
        assert (actual, naive) == (
            pickups.get((zone, day), 0),
            pickups.get((zone, baseline_date), 0),
        )
    errors = (
        forecast_pdf[["forecast_trips", "naive_trips"]]
        .sub(forecast_pdf.actual_trips, axis=0)
        .pow(2)
        .sum()
    )
    assert (
        errors.forecast_trips < errors.naive_trips
        and (forecast_pdf.forecast_trips >= 0).all()
    )


def test_forecast_follows_weekly_seasonality_and_ignores_future_data(spark):
    days = [datetime(2024, 3, 1) + timedelta(days=offset) for offset in range(-28, 1)]
    daily_counts = {
        day: 50 if day.month == 3 else 6 if day.weekday() == 5 else 2 for day in days
    }
    rows = [
        trip(day, vendorid=n)
        for day, count in daily_counts.items()
        for n in range(count)
    ]
    forecast_df = forecast.forecast_demand(
        create_cleaned_trips_df(spark, rows), date(2024, 3, 1), days=3
    )
    predictions = [
        demand for _, demand in values(forecast_df, "forecast_date", "forecast_trips")
    ]
    assert predictions == pytest.approx([2, 6, 2])


def test_forecast_follows_trend_despite_holiday_outlier(spark):
    start = date(2024, 3, 1)
    day_offset = F.col("id").cast("int")
    volume = F.when(day_offset == -7, 300).otherwise(3000 + 10 * day_offset)
    trips_df = (
        spark.range(-140, 0)
        .select(
            F.date_add(F.lit(start), day_offset).alias("pickup_date"),
            volume.alias("volume"),
        )
        .withColumn("pickup_dow", F.dayofweek("pickup_date"))
        .withColumn("pickup_location_id", F.explode(F.array_repeat(F.lit(1), "volume")))
    )
    predictions = values(
        forecast.forecast_demand(trips_df, start, days=31), "forecast_trips"
    )
    assert [demand for (demand,) in predictions] == pytest.approx(
        range(3000, 3310, 10), rel=0.01
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_zones_are_assigned_to_nearest_centroid(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    hourly_counts = defaultdict(lambda: np.zeros(24))
    for row in get_reference_rows(data_dir, "regular_trips"):
        hourly_counts[row["pickup_location_id"]][row["pickup_hour"]] += 1
    zones_pdf = run_query_as_pandas(spark, data_dir, "zone_demand_clusters")
    eligible_zones = {
        zone
        for zone, counts in hourly_counts.items()
        if zone is not None and counts.sum() >= 20
    }
    assert set(zones_pdf.pickup_location_id) == eligible_zones and set(
        zones_pdf.cluster_id
    ) == {0, 1, 2, 3}

    counts = np.array([hourly_counts[zone] for zone in zones_pdf.pickup_location_id])
    assert list(zones_pdf.peak_block) == list(
        counts.reshape(-1, 4, 6).sum(axis=2).argmax(axis=1)
    )
    profiles_pdf = pd.DataFrame(counts / counts.sum(axis=1, keepdims=True))
    centroids = profiles_pdf.groupby(zones_pdf.cluster_id).mean().to_numpy()
    distances = ((profiles_pdf.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert list(zones_pdf.cluster_id) == list(distances.argmin(axis=1))
    assert list(zones_pdf.squared_distance) == pytest.approx(distances.min(axis=1))
    baseline_residuals = profiles_pdf - profiles_pdf.groupby(
        zones_pdf.peak_block
    ).transform("mean")
    assert zones_pdf.squared_distance.sum() <= (baseline_residuals**2).to_numpy().sum()


def test_only_injected_meter_faults_are_flagged_as_anomalies(spark):
    rng = random.Random(5)

    def create_random_trip(
        vendor_id, fare_factor=1.0, distance_factor=1.0, duration_factor=1.0
    ):
        miles = rng.uniform(1.9, 2.1)
        return trip(
            vendorid=vendor_id,
            trip_distance=miles * distance_factor,
            minutes=5 * miles * duration_factor * rng.uniform(0.85, 1.15),
            fare_amount=(3 + 3 * miles) * fare_factor,
        )

    faults = [
        create_random_trip(1, fare_factor=6),
        create_random_trip(2, duration_factor=8),
        create_random_trip(3, distance_factor=0.05),
    ]
    scores_df = anomalies.score_trips(
        create_cleaned_trips_df(
            spark, [*faults, *map(create_random_trip, range(10, 210))]
        )
    )
    assert values(scores_df.where("is_anomaly"), "vendor_id", "main_signal") == [
        (1, "fare"),
        (2, "duration"),
        (3, "distance"),
    ]


def test_every_trip_gets_a_finite_score(spark, awkward_dir):
    scores = run_query_as_pandas(
        spark, awkward_dir, "trip_anomaly_scores"
    ).anomaly_score
    assert len(scores) == len(get_reference_rows(awkward_dir, "silver_clean"))
    assert np.isfinite(scores).all()
