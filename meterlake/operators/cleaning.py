"""Clean raw trips: cast types, apply validation rules, deduplicate and add derived columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions import clock, exact, frames
from meterlake.functions.columns import all_of, is_false_or_null, lookup
from meterlake.schema import (
    DROPOFF_TIME,
    PAYMENT_LABELS,
    PICKUP_TIME,
    PICKUP_MONTH_COLUMNS,
    SOURCE_MONTH_COLUMNS,
    TRIP_COLUMNS,
    TRIP_KEY,
    TYPED_TRIP_SCHEMA,
)

# Deduplication keeps the first row per business key, sorted ascending by these columns.
TIEBREAK_COLUMNS = tuple(
    name for name in (*TYPED_TRIP_SCHEMA, *SOURCE_MONTH_COLUMNS) if name not in TRIP_KEY
)


@dataclass(frozen=True)
class Rules:
    """Trip validation rules and the fare outlier threshold.

    ``as_of`` is the wall-clock cutoff for rejecting future pickups. It defaults to the time the
    rules are created, so every step of a run uses the same cutoff. ``None`` uses the current time
    of each query or micro-batch, which suits long-running streams.
    """

    as_of: datetime | None = field(default_factory=datetime.now)
    min_passengers: int = 1
    max_passengers: int = 8
    outlier_fare: float = 500.0

    def conditions(self) -> dict[str, Column]:
        """Map each reject reason, in priority order, to the condition a typed row must satisfy.

        Nulls fail every condition. ``negative_fares`` also covers zero and missing fares.
        """
        pickup = F.col(PICKUP_TIME)
        passengers = F.col("passenger_count")
        now = (
            F.localtimestamp()
            if self.as_of is None
            else clock.timestamp_lit(self.as_of)
        )
        return {
            "negative_fares": F.col("fare_amount") > 0,
            "negative_distance": F.col("trip_distance") >= 0,
            "invalid_pickup_time": pickup <= now,
            "dropoff_before_pickup": F.col(DROPOFF_TIME) > pickup,
            "invalid_passengers": passengers.between(
                self.min_passengers, self.max_passengers
            ),
        }

    def is_valid(self) -> Column:
        """Return a predicate for valid rows that can be pushed down to the Parquet scan."""
        return all_of(self.conditions().values())

    def reject_reason(self) -> Column:
        """Return the name of the first rule a row fails, or null if the row is valid."""
        reasons = (
            F.when(is_false_or_null(rule), reason)
            for reason, rule in self.conditions().items()
        )
        return F.coalesce(*reasons)


def cast_trip_columns(raw: DataFrame) -> DataFrame:
    """Rename and cast trip columns to the cleaned schema; other columns pass through.

    Values that cannot be cast become null and are left to the validation rules. Missing optional
    columns are added as nulls.
    """
    renamed = raw.withColumnsRenamed(
        {column.raw: column.name for column in TRIP_COLUMNS}
    )
    source_types = dict(renamed.dtypes)
    casts = {}
    for column in TRIP_COLUMNS:
        if column.name not in source_types and not column.required:
            casts[column.name] = F.lit(None).cast(column.type)
        elif source_types.get(column.name) != column.type:
            casts[column.name] = F.col(column.name).try_cast(column.type)
    return renamed.withColumns(casts)


def filter_valid_trips(raw: DataFrame, rules: Rules) -> DataFrame:
    """Return the typed rows that pass every validation rule, including duplicates."""
    return cast_trip_columns(raw).filter(rules.is_valid())


def deduplicate(trips: DataFrame, key: Sequence[str] = TRIP_KEY) -> DataFrame:
    """Keep one row per business key, breaking ties by value so input order does not matter."""
    columns = set(trips.columns)
    return frames.first_per_key(
        trips, key, [name for name in TIEBREAK_COLUMNS if name in columns]
    )


def columns_through(last_column: str) -> tuple[str, ...]:
    """Return the key and tiebreak columns up to and including ``last_column``, for column pruning.

    In :func:`deduplicate`, later columns only break ties among rows that match on all earlier ones,
    so they cannot change these values. Catalyst cannot infer this and would read, sort and shuffle
    them all.
    """
    return TRIP_KEY + TIEBREAK_COLUMNS[: TIEBREAK_COLUMNS.index(last_column) + 1]


def pickup_date_parts() -> dict[str, Column]:
    """Return date part expressions for the pickup time. Day of week starts at 1 for Sunday."""
    return {
        "pickup_date": F.to_date(PICKUP_TIME),
        "pickup_hour": F.hour(PICKUP_TIME),
        "pickup_dow": F.dayofweek(PICKUP_TIME),
        "pickup_month": F.month(PICKUP_TIME),
        "pickup_year": F.year(PICKUP_TIME),
    }


def pickup_month_offset() -> Column:
    """Return the months from the source month to the pickup month; null if pickup time is null."""
    return clock.month_index(
        F.year(PICKUP_TIME), F.month(PICKUP_TIME)
    ) - clock.month_index(*SOURCE_MONTH_COLUMNS)


def with_derived_columns(trips: DataFrame, rules: Rules) -> DataFrame:
    """Add duration, fare per mile, pickup date parts, payment label and outlier flag."""
    return trips.withColumns(_derived_columns(rules.outlier_fare))


@cache
def _derived_columns(outlier_fare: float) -> dict[str, Column]:
    fare = F.col("fare_amount")
    miles = F.col("trip_distance")
    # Whole seconds * 100 / 60 is always a multiple of 1/3, so rounding never hits a .5 tie.
    minute_hundredths = F.rint(
        clock.whole_seconds_between(PICKUP_TIME, DROPOFF_TIME) * 100 / 60
    )
    has_rate = (miles > 0) & exact.is_finite(miles) & exact.is_finite(fare)
    return {
        "trip_duration_minutes": minute_hundredths / 100,
        "fare_per_mile": F.when(has_rate, exact.quotient(fare, miles)),
        **pickup_date_parts(),
        "payment_type_label": lookup("payment_type", PAYMENT_LABELS),
        "is_outlier": fare > outlier_fare,
    }


def clean(
    raw: DataFrame,
    rules: Rules,
    through: str | None = None,
    in_time_order: bool = False,
) -> DataFrame:
    """Validate, deduplicate and enrich raw trips in a single shuffle.

    Set ``through`` to the last column needed, such as ``fare_amount``, to prune later columns from
    the scan. See :func:`columns_through`.

    With ``in_time_order``, the output is range-partitioned and sorted by pickup time, ready for a
    write partitioned by month. Computing the ranges takes two extra scans, one of them eager.
    """
    trips = filter_valid_trips(raw, rules)
    if through is not None:
        trips = trips.select(*columns_through(through))
    if not in_time_order:
        return with_derived_columns(deduplicate(trips), rules)
    partitioned = with_derived_columns(
        _deduplicate_hot_keys(trips).repartitionByRange(*TRIP_KEY), rules
    )
    # The key determines the month. Sorting by month first avoids another sort in a partitioned write.
    return deduplicate(partitioned, PICKUP_MONTH_COLUMNS + TRIP_KEY)


def _deduplicate_hot_keys(trips: DataFrame) -> DataFrame:
    """Deduplicate skewed keys (e.g. from a stuck clock), which range partitioning cannot split."""
    is_skewed = frames.find_skewed_keys(trips, TRIP_KEY)
    if is_skewed is None:
        return trips
    return trips.filter(~is_skewed).unionByName(deduplicate(trips.filter(is_skewed)))


def get_distinct_valid_keys(raw: DataFrame, rules: Rules) -> DataFrame:
    """Return distinct valid trip keys with their date parts; no tiebreaking is needed."""
    return (
        filter_valid_trips(raw, rules)
        .select(*TRIP_KEY)
        .distinct()
        .withColumns(pickup_date_parts())
    )


def exclude_outliers(trips: DataFrame) -> DataFrame:
    """Filter out trips flagged as outliers, which do not count towards the aggregates."""
    return trips.filter(~F.col("is_outlier"))


def get_rejected_rows(raw: DataFrame, rules: Rules) -> DataFrame:
    """Return each invalid row, typed, with its first failed rule and the number of failed rules."""
    failure_count = sum(
        is_false_or_null(rule).cast("int") for rule in rules.conditions().values()
    )
    return (
        cast_trip_columns(raw)
        .filter(is_false_or_null(rules.is_valid()))
        .withColumns(
            {"reject_reason": rules.reject_reason(), "rules_failed": failure_count}
        )
    )


def summarize_removals(
    raw: DataFrame, cleaned: DataFrame, rules: Rules, by: Sequence[str] = ()
) -> DataFrame:
    """Reconcile raw and cleaned row counts, broken down by removal reason.

    Each invalid row is counted under the first rule it fails. Returns one row per ``by`` group, or
    a single row if ``by`` is empty. Only the five validated columns are read, and only counts are
    shuffled.
    """
    raw_rows = cast_trip_columns(raw).select(
        *by, F.lit(True).alias("is_raw"), rules.reject_reason().alias("why")
    )
    cleaned_rows = cleaned.select(*by, F.lit(False).alias("is_raw"))
    is_raw = F.col("is_raw")
    reject_reason = F.col("why")
    raw_count = F.count_if(is_raw)
    invalid_count = F.count(reject_reason)
    cleaned_count = F.count_if(~is_raw)
    return (
        frames.union_by_name([raw_rows, cleaned_rows])
        .groupBy(*by)
        .agg(
            raw_count.alias("bronze_rows"),
            *(
                F.count_if(reject_reason == reason).alias(reason)
                for reason in rules.conditions()
            ),
            invalid_count.alias("total_removed"),
            (raw_count - invalid_count - cleaned_count).alias("duplicates_removed"),
            cleaned_count.alias("silver_rows"),
            (raw_count - cleaned_count).alias("rows_removed"),
        )
        .withColumn("removal_rate_pct", exact.percent("rows_removed", "bronze_rows"))
    )
