"""Run data quality checks on the stored layers, persist the results and enforce quality gates."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions import frames
from meterlake.operators import checks
from meterlake.operators.checks import Check, Thresholds
from meterlake.operators.cleaning import Rules
from meterlake.plans import builds, parallel
from meterlake.schema import PICKUP_MONTH_COLUMNS, SOURCE_MONTH_COLUMNS
from meterlake.sources import summaries
from meterlake.sources.lake import CHECK_RESULT_SCHEMA, LAYERS, Lake
from meterlake.sources.tables import Table

log = logging.getLogger(__name__)


class CheckResult(NamedTuple):
    """The result of a single data quality check."""

    check_name: str
    layer: str
    status: str
    metric: float | None
    threshold: float
    message: str
    checked_at: datetime

    @property
    def passed(self) -> bool:
        """Whether the check passed."""
        return self.status == "PASS"


class QualityGateError(RuntimeError):
    """Raised when any check fails. ``findings`` holds all check results, including passes."""

    def __init__(self, findings: Sequence[CheckResult]) -> None:
        self.findings = list(findings)
        failures = (
            f"{f.layer}.{f.check_name} = {f.metric}" for f in findings if not f.passed
        )
        super().__init__(f"failed checks: {', '.join(failures)}")


def evaluate_layer(
    lake: Lake,
    layer: str,
    thresholds: Thresholds = Thresholds(),
    rules: Rules | None = None,
    cleaned: Table | None = None,
    changes_only: bool = False,
) -> DataFrame:
    """Return the check results for one stored layer. A missing table fails its checks.

    Raises ``IncompleteTableError`` if a table is only partially written. ``cleaned`` overrides the
    default silver table.

    With ``changes_only``, the underlying counts are cached per month of the bronze and silver
    tables, and only months whose files have changed are read. Metrics still cover the entire layer:
    each business key belongs to one pickup month, so even duplicate counts are additive.
    """
    if layer == "bronze":
        suites = [(lake.raw_trips, checks.build_bronze_checks(thresholds))]
    elif layer == "silver":
        table = _require_complete(lake, cleaned or lake.cleaned_trips)
        suites = [(table, checks.build_silver_checks(thresholds, rules or Rules()))]
    elif layer == "gold":
        suites_by_table = checks.build_gold_checks(thresholds)
        suites = [
            (_require_complete(lake, lake.aggregate(name)), suite)
            for name, suite in suites_by_table.items()
        ]
    else:
        raise ValueError(f"{layer!r} is not one of the layers {', '.join(LAYERS)}")
    return frames.union_by_name(
        _evaluate(table, layer, suite, changes_only) for table, suite in suites
    )


def run_checks(
    lake: Lake,
    layer: str = "all",
    thresholds: Thresholds = Thresholds(),
    rules: Rules | None = None,
    cleaned: Table | None = None,
    changes_only: bool = False,
) -> list[CheckResult]:
    """Run the checks for one layer or ``all``, appending to each layer's check results table."""

    def check_layer(name: str) -> list[CheckResult]:
        rows = evaluate_layer(
            lake, name, thresholds, rules, cleaned, changes_only
        ).collect()
        results = [CheckResult(*row, datetime.now(timezone.utc)) for row in rows]
        lake.check_results(name).append(to_dataframe(lake.spark, results))
        for r in results:
            level = logging.INFO if r.passed else logging.WARNING
            log.log(
                level,
                "%s %s.%s = %s: %s",
                r.status,
                name,
                r.check_name,
                r.metric,
                r.message,
            )
        return results

    layer_results = parallel.for_each(
        lake.spark, check_layer, LAYERS if layer == "all" else [layer]
    )
    return [result for results in layer_results for result in results]


def require_passed(results: Sequence[CheckResult]) -> None:
    """Raise :class:`QualityGateError` if any check failed."""
    if not all(result.passed for result in results):
        raise QualityGateError(results)


def to_dataframe(spark: SparkSession, results: Sequence[CheckResult]) -> DataFrame:
    """Convert check results to a DataFrame."""
    return frames.from_rows(spark, CHECK_RESULT_SCHEMA, results)


def _evaluate(
    table: Table, layer: str, suite: Sequence[Check], changes_only: bool
) -> DataFrame:
    if not changes_only or table.partition_by not in (
        SOURCE_MONTH_COLUMNS,
        PICKUP_MONTH_COLUMNS,
    ):
        return checks.evaluate(_read_or_empty(table), layer, suite)
    metrics = {"rows": F.count("*")} | {check.subject: check.metric for check in suite}
    monthly_stats = summaries.get_monthly_stats(table, "check_counts", metrics).values()
    row_count, *counts = (
        sum(stats[name] for stats in monthly_stats) for name in metrics
    )
    return checks.evaluate_counts(
        _read_or_empty(table), layer, suite, row_count, counts
    )


def _require_complete(lake: Lake, table: Table) -> Table:
    """Raise if the table is partially written, since checks could pass on incomplete data."""
    if not table.exists():
        return table
    if table == lake.cleaned_trips:
        return builds.require_complete_silver(lake)
    if table != lake.monthly_cleaned_trips:
        return table.require_complete()
    for source_month in {
        values[: len(SOURCE_MONTH_COLUMNS)] for values in table.listing()
    }:
        table.partition(*source_month).require_complete()
    return table


def _read_or_empty(table: Table) -> DataFrame:
    """Read the table, or return a DataFrame with no rows or columns if it does not exist."""
    return (
        table.read(as_stored=True) if table.exists() else table.spark.range(0).select()
    )
