"""Declarative data quality checks. All checks on a table are evaluated in one aggregation."""

from __future__ import annotations

import operator
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions import exact
from meterlake.functions.columns import is_false_or_null, named_struct, explode_structs
from meterlake.operators.cleaning import Rules
from meterlake.schema import AUDIT_SCHEMA, PICKUP_TIME, SOURCE_MONTH_COLUMNS, TRIP_KEY


class Comparison(NamedTuple):
    """An operator that compares a metric with its threshold, and its wording in messages."""

    holds: Callable[[Column, Column], Column]
    wording: str


COMPARISONS = {
    "lt": Comparison(operator.lt, "below"),
    "lte": Comparison(operator.le, "at most"),
    "gt": Comparison(operator.gt, "above"),
    "gte": Comparison(operator.ge, "at least"),
    "eq": Comparison(operator.eq, "exactly"),
}


@dataclass(frozen=True)
class Thresholds:
    """Configurable thresholds for the data quality checks."""

    min_rows: int = 100_000
    max_null_rate: float = 0.01
    max_bad_duration_rate: float = 0.001
    min_avg_fare: float = 2.0
    max_avg_fare: float = 200.0


@dataclass(frozen=True, eq=False)
class Check:
    """A data quality check that compares the aggregate expression ``metric`` with a threshold.

    If the table lacks a column listed in ``needs``, the metric is ``if_missing``. A null metric
    fails. If ``finish`` is set, the aggregate is a count, and ``finish`` derives the final metric
    from it and the row count. This lets the metric be computed from per-partition counts.
    """

    name: str
    subject: str
    metric: Column
    comparison: str
    threshold: float
    needs: tuple[str, ...] = ()
    if_missing: float | None = None
    finish: Callable[[Column, Column], Column] | None = None

    def __post_init__(self) -> None:
        if self.comparison not in COMPARISONS:
            supported = ", ".join(COMPARISONS)
            raise ValueError(
                f"comparison {self.comparison!r} of {self.name} is not one of {supported}"
            )

    @property
    def message(self) -> str:
        """A human-readable description of the requirement."""
        return f"{self.subject} must be {COMPARISONS[self.comparison].wording} {self.threshold}"

    def metric_on(
        self, columns: Collection[str], value: Column, rows: Column
    ) -> Column:
        """Return the final metric, or ``if_missing`` if ``columns`` lacks a required column."""
        if not set(self.needs).issubset(columns):
            return F.lit(self.if_missing).cast("double")
        return (self.finish(value, rows) if self.finish else value).cast("double")

    def outcome(self, layer: str, value: Column) -> Column:
        """Build the check result struct for a metric value."""
        threshold = F.lit(float(self.threshold))
        return named_struct(
            check_name=F.lit(self.name),
            layer=F.lit(layer),
            status=status(COMPARISONS[self.comparison].holds(value, threshold)),
            metric=value,
            threshold=threshold,
            message=F.lit(self.message),
        )


def status(passed: Column) -> Column:
    """Return ``PASS`` where the condition is true, and ``FAIL`` where it is false or null."""
    return F.when(passed, "PASS").otherwise("FAIL")


def evaluate(
    df: DataFrame, layer: str, checks: Sequence[Check], by: Sequence[str] = ()
) -> DataFrame:
    """Return one result row per check, or per check and ``by`` group. Failures do not raise."""
    columns = df.columns
    metrics = [check.metric_on(columns, check.metric, F.count("*")) for check in checks]
    return _build_check_results(df, layer, checks, metrics, by)


def evaluate_counts(
    df: DataFrame, layer: str, checks: Sequence[Check], rows: int, counts: Sequence[int]
) -> DataFrame:
    """Like :func:`evaluate`, but use precomputed counts instead of scanning the table."""
    columns = df.columns
    row_count = F.lit(rows).cast("bigint")
    count_literals = (F.lit(count).cast("bigint") for count in counts)
    metrics = [
        check.metric_on(columns, count, row_count)
        for check, count in zip(checks, count_literals)
    ]
    return _build_check_results(
        df.sparkSession.range(1, numPartitions=1), layer, checks, metrics
    )


def build_delivery_checks(thresholds: Thresholds) -> list[Check]:
    """Build the raw data checks: minimum row count, and null rates for fare and pickup time."""

    def null_rate_check(name: str, column: str) -> Check:
        subject = f"The share of rows without {column}"
        null_count = F.count_if(F.isnull(column))
        return Check(
            name,
            subject,
            null_count,
            "lt",
            thresholds.max_null_rate,
            (column,),
            finish=_safe_ratio,
        )

    return [
        Check(
            "minimum_row_count",
            "The number of rows",
            F.count("*"),
            "gte",
            thresholds.min_rows,
        ),
        null_rate_check("fare_amount_null_rate", "fare_amount"),
        null_rate_check("pickup_datetime_null_rate", PICKUP_TIME),
    ]


def build_bronze_checks(thresholds: Thresholds) -> list[Check]:
    """Build the delivery checks, plus a check that the audit columns are present."""
    return [
        *build_delivery_checks(thresholds),
        _required_columns_check("audit_columns_present", *AUDIT_SCHEMA),
    ]


def build_silver_checks(thresholds: Thresholds, rules: Rules) -> list[Check]:
    """Build checks that cleaned trips satisfy the business rules and have the derived columns."""
    min_passengers = rules.min_passengers
    max_passengers = rules.max_passengers
    # Wrap the key in a struct so that count_distinct includes keys containing nulls.
    duplicate_count = F.count("*") - F.count_distinct(F.struct(*TRIP_KEY))
    return [
        _no_violations_check(
            "no_negative_fares",
            "a fare of 0 or less",
            "fare_amount",
            lambda fare: fare <= 0,
        ),
        _no_violations_check(
            "no_null_pickup_datetimes", "no pickup time", PICKUP_TIME, F.isnull
        ),
        _no_violations_check(
            "passenger_count_in_range",
            f"other than {min_passengers} to {max_passengers} passengers",
            "passenger_count",
            lambda passengers: ~passengers.between(min_passengers, max_passengers),
        ),
        # Not rounded: a single duplicate among billions of trips must still fail.
        Check(
            name="duplicate_rate",
            subject="The share of trips that repeat a business key",
            metric=duplicate_count,
            finish=lambda count, rows: F.zeroifnull(F.try_divide(count, rows)),
            comparison="eq",
            threshold=0,
            needs=TRIP_KEY,
        ),
        Check(
            name="trip_duration_positive_rate",
            subject="The share of trips without a positive duration",
            metric=F.count_if(is_false_or_null(F.col("trip_duration_minutes") > 0)),
            finish=_safe_ratio,
            comparison="lt",
            threshold=thresholds.max_bad_duration_rate,
            needs=("trip_duration_minutes",),
        ),
        *(
            _required_columns_check(f"{column}_column_exists", column)
            for column in ("fare_per_mile", "trip_duration_minutes", "pickup_year")
        ),
    ]


def build_gold_checks(thresholds: Thresholds) -> dict[str, list[Check]]:
    """Build sanity checks on the business metrics, keyed by aggregate table name."""
    rows = F.count("*")
    revenue = F.zeroifnull(exact.exact_sum("total_revenue"))
    avg_fare = F.zeroifnull(exact.exact_mean("avg_fare"))

    def avg_fare_check(name: str, comparison: str, threshold: float) -> Check:
        return Check(
            name,
            "The mean of the daily fares",
            avg_fare,
            comparison,
            threshold,
            ("avg_fare",),
        )

    return {
        "daily_revenue": [
            Check("daily_revenue_has_rows", "The number of days", rows, "gte", 1),
            Check(
                "total_revenue_positive",
                "Total revenue",
                revenue,
                "gt",
                0,
                ("total_revenue",),
            ),
            avg_fare_check("avg_fare_reasonable_low", "gt", thresholds.min_avg_fare),
            avg_fare_check("avg_fare_reasonable_high", "lt", thresholds.max_avg_fare),
        ],
        "payment_analysis": [
            Check(
                "payment_analysis_has_types", "The number of methods", rows, "gte", 1
            ),
        ],
    }


def summarize_results(results: DataFrame) -> DataFrame:
    """Count passed and failed checks per layer, and for ``all`` layers together."""
    passed = F.col("status") == "PASS"
    return (
        results.withColumn("layer", F.explode(F.array("layer", F.lit("all"))))
        .groupBy("layer")
        .agg(
            F.count("*").alias("total_checks"),
            F.count_if(passed).alias("passed"),
            F.count_if(~passed).alias("failed"),
            _failed_check_names().alias("failed_checks"),
            F.bool_and(passed).alias("all_passed"),
        )
    )


def evaluate_monthly_gate(raw_df: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Validate each source month and return its metrics, promotion status and failed checks."""

    def get_metric(check_name: str) -> Column:
        return F.max(F.when(F.col("check_name") == check_name, F.col("metric")))

    return (
        evaluate(
            raw_df, "bronze", build_delivery_checks(thresholds), by=SOURCE_MONTH_COLUMNS
        )
        .groupBy(*SOURCE_MONTH_COLUMNS)
        .agg(
            get_metric("minimum_row_count").cast("bigint").alias("row_count"),
            get_metric("fare_amount_null_rate").alias("fare_null_rate"),
            get_metric("pickup_datetime_null_rate").alias("pickup_null_rate"),
            F.bool_and(F.col("status") == "PASS").alias("promoted"),
            _failed_check_names().alias("failed_checks"),
        )
    )


def _build_check_results(
    df: DataFrame,
    layer: str,
    checks: Sequence[Check],
    metrics: Sequence[Column],
    by: Sequence[str] = (),
) -> DataFrame:
    aliased_metrics = (
        metric.alias(f"_{index}") for index, metric in enumerate(metrics)
    )
    outcomes = (
        check.outcome(layer, F.col(f"_{index}")) for index, check in enumerate(checks)
    )
    return df.groupBy(*by).agg(*aliased_metrics).select(*by, explode_structs(outcomes))


def _failed_check_names() -> Column:
    """Aggregate the failed check names into a sorted, comma-separated string.

    Each group has one row per check, so the collected list is bounded by the number of checks.
    """
    failed_name = F.when(F.col("status") == "FAIL", F.col("check_name"))
    return F.array_join(F.sort_array(F.collect_list(failed_name)), ",")


def _safe_ratio(count: Column, rows: Column) -> Column:
    """Return ``count / rows`` to four decimal places, or 1.0 so that an empty table fails."""
    return F.coalesce(exact.ratio(count, rows, places=4), F.lit(1.0))


def _no_violations_check(
    name: str, description: str, column: str, is_violation: Callable[[Column], Column]
) -> Check:
    subject = f"The number of trips with {description}"
    return Check(
        name, subject, F.count_if(is_violation(F.col(column))), "eq", 0, needs=(column,)
    )


def _required_columns_check(name: str, *columns: str) -> Check:
    subject = f"The presence of {' and '.join(columns)}"
    return Check(
        name, subject, F.count("*"), "eq", 1, columns, 0, finish=lambda *_: F.lit(1)
    )
