"""Audits and distributions of trip charges: refunds, totals, fare outliers and tips."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions import exact, frames
from meterlake.functions.columns import all_not_null
from meterlake.operators import cleaning, joins, order_statistics
from meterlake.operators.aggregates import with_distance_band
from meterlake.operators.cleaning import Rules
from meterlake.schema import (
    CARD_PAYMENT,
    CHARGE_COLUMNS,
    DROPOFF_TIME,
    PICKUP_TIME,
    PICKUP_MONTH_COLUMNS,
    ROUTE_KEY,
    SOURCE_MONTH_COLUMNS,
    TRIP_KEY,
)
from meterlake.sources import workspace


def match_refunds(raw: DataFrame) -> DataFrame:
    """Match refunds to charges with the same vendor and timestamps and the opposite fare.

    Grouping by absolute fare counts refunds and charges in a single aggregation, which avoids a
    self-join.
    """
    match_key = ("vendorid", PICKUP_TIME, DROPOFF_TIME)
    fare = F.col("fare_amount")
    refund_rows = F.col("refund_rows")
    charge_rows = F.col("charge_rows")
    status = (
        F.when(charge_rows == 0, "orphan")
        .when(refund_rows > charge_rows, "over_refunded")
        .otherwise("matched")
    )
    return (
        raw.filter(fare != 0)
        .groupBy(*match_key, F.abs(fare).alias("refunded_fare"))
        .agg(
            F.count_if(fare < 0).alias("refund_rows"),
            F.count_if((fare > 0) & all_not_null(match_key)).alias("charge_rows"),
        )
        .filter(refund_rows > 0)
        .withColumn("status", status)
    )


def compute_net_revenue(trips: DataFrame, raw: DataFrame) -> DataFrame:
    """Compute daily gross, refunded and net revenue by matching cleaned trips to raw refunds.

    Cleaning drops a refund for its negative fare but keeps the charge, so gross revenue overstates
    earnings. Duplicate refunds are applied only once.
    """
    join_key = [PICKUP_TIME, "vendor_id", DROPOFF_TIME, "fare_amount"]
    fare = F.col("fare_amount")
    is_refunded = F.col("is_refunded")
    total_amount = F.col("total_amount")
    refund_rows = (
        cleaning.cast_trip_columns(raw)
        .filter(fare < 0)
        .withColumn("fare_amount", -fare)
    )
    refunded_keys = (
        refund_rows.select(*join_key).distinct().withColumn("is_refunded", F.lit(True))
    )
    amounts = {
        "gross_revenue": total_amount,
        "refunded_revenue": F.when(is_refunded, total_amount),
        "net_revenue": F.when(is_refunded.isNull(), total_amount),
    }
    return (
        trips.join(refunded_keys, join_key, "left")
        .withColumns(amounts)
        .groupBy("pickup_date")
        .agg(
            F.count("*").alias("trips"),
            F.count(is_refunded).alias("refunded_trips"),
            *(exact.sum_state(name).alias(name) for name in amounts),
        )
        .withColumns({name: F.zeroifnull(exact.total(name)) for name in amounts})
    )


def recover_missing_fares(raw: DataFrame, rules: Rules) -> DataFrame:
    """Impute fares for trips that cleaning rejects only because the fare is missing.

    The imputed fare is the total minus all other charges. Trips that also have a valid row are
    excluded, since they are already in the cleaned data.
    """
    missing_fares = cleaning.cast_trip_columns(raw).filter(F.isnull("fare_amount"))
    other_charges = [charge for charge in CHARGE_COLUMNS if charge != "fare_amount"]
    imputed = _with_total_discrepancy(missing_fares, other_charges).withColumn(
        "fare_amount", F.col("gap")
    )
    candidates = workspace.checkpoint(
        cleaning.deduplicate(imputed.filter(rules.is_valid()))
    )
    valid_keys = cleaning.filter_valid_trips(raw, rules).select(*TRIP_KEY)
    existing_keys = joins.filter_by_keys(valid_keys, candidates, TRIP_KEY).distinct()
    return frames.null_safe_join(candidates, existing_keys, TRIP_KEY, "anti").select(
        "vendor_id",
        PICKUP_TIME,
        *SOURCE_MONTH_COLUMNS,
        "total_amount",
        F.col("gap").alias("recovered_fare"),
    )


def reconcile_totals(cleaned: DataFrame) -> DataFrame:
    """Reconcile trip totals against the sum of their charges, per vendor and pickup month."""
    discrepancy = F.col("gap")
    return (
        _with_total_discrepancy(cleaned, CHARGE_COLUMNS)
        .groupBy("vendor_id", *PICKUP_MONTH_COLUMNS)
        .agg(
            F.count("*").alias("trips"),
            F.count_if(discrepancy.isNull()).alias("missing_totals"),
            F.count_if(discrepancy > 0).alias("over_trips"),
            F.count_if(discrepancy < 0).alias("under_trips"),
            F.zeroifnull(exact.exact_sum("gap")).alias("net_gap"),
            F.zeroifnull(F.max(F.abs(discrepancy))).alias("largest_gap"),
        )
    )


def route_fare_outliers(
    cleaned: DataFrame, iqr_multiplier: int = 3, min_trips: int = 10
) -> DataFrame:
    """Find trips whose fare is more than ``iqr_multiplier`` IQRs outside their route's quartiles."""
    trips = workspace.stage(
        cleaned.filter(all_not_null(ROUTE_KEY)).select(
            "vendor_id", PICKUP_TIME, *ROUTE_KEY, "fare_amount"
        )
    )
    histogram = order_statistics.build_histogram(trips, ROUTE_KEY, "fare_amount")
    quartiles = order_statistics.compute_percentiles(
        histogram, ROUTE_KEY, {"q1_fare": 25, "q3_fare": 75}
    ).filter((F.col("trips") >= min_trips) & exact.is_finite("q3_fare"))
    is_high = (
        exact.weighted_sum_sign(
            fare_amount=1, q3_fare=-1 - iqr_multiplier, q1_fare=iqr_multiplier
        )
        > 0
    )
    is_low = (
        exact.weighted_sum_sign(
            fare_amount=-1, q1_fare=1 + iqr_multiplier, q3_fare=-iqr_multiplier
        )
        > 0
    )
    direction = F.when(is_high, "high").when(is_low, "low")
    return (
        joins.lookup(trips, quartiles, ROUTE_KEY)
        .select(*trips.columns, "q1_fare", "q3_fare", direction.alias("direction"))
        .filter(F.isnotnull("direction"))
    )


def filter_card_trips(trips: DataFrame) -> DataFrame:
    """Return card-paid trips with a finite tip amount. Cash tips are not recorded."""
    return trips.filter(
        (F.col("payment_type") == CARD_PAYMENT) & exact.is_finite("tip_amount")
    )


def compute_tip_rate_distribution(trips: DataFrame) -> DataFrame:
    """Count card trips per distance band in 5% tip rate buckets, the last covering 30% and above."""
    tip, bucket = F.col("tip_amount"), F.col("step")
    # Round to the nearest bucket boundary in floating point, then check exactly if the tip is below it.
    nearest_bucket = F.least(F.rint(20 * tip / F.col("fare_amount")), F.lit(6.0)).cast(
        "int"
    )
    is_below_boundary = exact.weighted_sum_sign(tip_amount=20, fare_amount=-bucket) < 0
    band_trips = F.sum("trips").over(Window.partitionBy("distance_band"))
    return (
        with_distance_band(filter_card_trips(trips).filter(tip >= 0))
        .withColumn("step", nearest_bucket)
        .groupBy(
            "distance_band",
            (5 * (bucket - is_below_boundary.cast("int"))).alias("tip_pct_from"),
        )
        .agg(F.count("*").alias("trips"), F.count_if(tip == 0).alias("untipped_trips"))
        .withColumn("share_of_band", F.col("trips") / band_trips)
    )


def _with_total_discrepancy(trips: DataFrame, charges: Sequence[str]) -> DataFrame:
    """Add ``gap``, the total minus the sum of ``charges``. Missing charges are treated as zero."""
    negated = {
        f"_less_{charge}": -F.zeroifnull(exact.finite_or_null(charge))
        for charge in charges
    }
    discrepancy = F.when(
        exact.is_finite("total_amount"), exact.row_sum(["total_amount", *negated])
    )
    return trips.withColumns(negated).withColumn("gap", discrepancy).drop(*negated)
