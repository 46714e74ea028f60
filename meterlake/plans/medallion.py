"""Run monthly files through bronze, silver and gold, with a quality gate after each layer."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions import exact, frames
from meterlake.operators import aggregates, audits, corrections
from meterlake.operators.checks import Thresholds
from meterlake.operators.cleaning import Rules
from meterlake.plans import bronze, builds, gold, quality, refresh
from meterlake.plans.quality import CheckResult
from meterlake.schema import SOURCE_MONTH_COLUMNS, Month
from meterlake.sources.deliveries import Delivery
from meterlake.sources.lake import LAYERS, Lake

_REPORT_SCHEMA = {
    "table_name": "string",
    "layer": "string",
    "status": "string",
    "row_count": "bigint",
    "trip_count": "bigint",
    "checks_passed": "bigint",
    "checks_failed": "bigint",
}


class CompletedStep(NamedTuple):
    """A completed pipeline step. ``action`` is ``stored`` or ``checked``."""

    layer: str
    action: str
    findings: Sequence[CheckResult] = ()


@dataclass(frozen=True)
class Medallion:
    """A pipeline run that can be interrupted at any point and resumed with the same arguments.

    All progress is persisted in the lake. Completed months are not reloaded, and only changed
    pickup months are cleaned, counted and aggregated again. Each quality gate re-evaluates its
    entire layer from those counts, so a restart cannot bypass a failed gate.

    Attributes:
        months: Source months to load. Defaults to all available months.
        skip_checks: Skip the data quality checks, bypassing every gate.
        reload: Reload completed months, e.g. after their files were republished.
        months_per_load: Maximum months per batch. Limits the work lost to an interruption.
        trial_load: Load the earliest month in its own batch first, so a long backfill fails fast.
        keep_tallies: Persist monthly partial aggregates for incremental runs. Not needed for a
            one-off build.
    """

    lake: Lake
    delivery: Delivery
    months: Sequence[Month] | None = None
    rules: Rules = field(default_factory=Rules)
    limits: Thresholds = Thresholds()
    skip_checks: bool = False
    reload: bool = False
    months_per_load: int = 12
    trial_load: bool = False
    keep_tallies: bool = True

    def run(self) -> list[CheckResult]:
        """Run the pipeline to completion and return all check results.

        Raises ``QualityGateError`` after a layer's checks if any of them failed. Downstream layers
        are not written in that case.
        """
        return [result for step in self.steps() for result in step.findings]

    def steps(self) -> Iterator[CompletedStep]:
        """Run the pipeline, yielding each step once its output has been persisted."""
        results: list[CheckResult] = []
        stages = {"bronze": self._load, "silver": self._clean, "gold": self._aggregate}
        for layer, stage in stages.items():
            yield from stage()
            if not self.skip_checks:
                layer_results = quality.run_checks(
                    self.lake, layer, self.limits, self.rules, changes_only=True
                )
                results += layer_results
                quality.require_passed(results)
                yield CompletedStep(layer, "checked", layer_results)

    def _load(self) -> Iterator[CompletedStep]:
        for months in self._pending_loads():
            bronze.ingest(self.lake, self.delivery, months)
            yield CompletedStep("bronze", "stored")
        if not self.lake.raw_trips.exists():
            # No data has ever been ingested. Write an empty table so the checks can report that.
            self.lake.raw_trips.replace(self.lake.raw_trips.read_or_empty())
            yield CompletedStep("bronze", "stored")

    def _pending_loads(self) -> Iterator[list[Month]]:
        requested = set(self.delivery.months() if self.months is None else self.months)
        pending = sorted(
            requested
            if self.reload
            else requested - bronze.get_completed_months(self.lake)
        )
        if self.trial_load and pending and pending[0] == min(requested):
            yield [pending.pop(0)]
        for start in range(0, len(pending), self.months_per_load):
            yield pending[start : start + self.months_per_load]

    def _clean(self) -> Iterator[CompletedStep]:
        refresh.refresh_silver(self.lake, self.rules)
        yield CompletedStep("silver", "stored")

    def _aggregate(self) -> Iterator[CompletedStep]:
        if self.keep_tallies:
            refresh.refresh_gold(self.lake)
        else:
            gold.write_aggregates(self.lake, self.lake.cleaned_trips.read())
        yield CompletedStep("gold", "stored")


def build_run_report(lake: Lake, results: Sequence[CheckResult]) -> DataFrame:
    """Build a run report with one row per table. Layers without check results are ``SKIPPED``."""

    def build_layer_report(layer: str) -> DataFrame:
        outcomes = [result.passed for result in results if result.layer == layer]
        if not outcomes:
            table_names = (
                [spec.name for spec in aggregates.ALL_AGGREGATES]
                if layer == "gold"
                else [layer]
            )
            rows = [
                (name, layer, "SKIPPED", None, None, None, None) for name in table_names
            ]
            return frames.from_rows(lake.spark, _REPORT_SCHEMA, rows)
        status_columns = {
            "layer": F.lit(layer),
            "status": F.lit("PASS" if all(outcomes) else "FAIL"),
            "checks_passed": F.lit(outcomes.count(True)).cast("bigint"),
            "checks_failed": F.lit(outcomes.count(False)).cast("bigint"),
        }
        return (
            _count_layer_rows(lake, layer)
            .withColumns(status_columns)
            .select(*_REPORT_SCHEMA)
        )

    return frames.union_by_name(map(build_layer_report, LAYERS))


def count_rows_by_month(lake: Lake) -> DataFrame:
    """Count the rows from each source month that reach each layer."""
    raw_df = lake.raw_trips.read().select(
        *SOURCE_MONTH_COLUMNS, F.lit(True).alias("is_raw")
    )
    silver_df = lake.cleaned_trips.read().select(*SOURCE_MONTH_COLUMNS, "is_outlier")
    return (
        frames.union_by_name([raw_df, silver_df])
        .groupBy(*SOURCE_MONTH_COLUMNS)
        .agg(
            F.count("is_raw").alias("bronze_rows"),
            F.count("is_outlier").alias("silver_rows"),
            F.count_if(~F.col("is_outlier")).alias("gold_trips"),
        )
    )


def compute_control_totals(lake: Lake) -> DataFrame:
    """Compute counts and sums per source file to detect values lost in type casts."""
    sum_aliases = {
        "passenger_count": "passenger_sum",
        "ratecodeid": "rate_code_sum",
        "payment_type": "payment_type_sum",
    }
    raw_df = lake.raw_trips.read_or_empty().select(
        *SOURCE_MONTH_COLUMNS, "source_file", "airport_fee", *sum_aliases
    )
    silver_df = lake.cleaned_trips.read_or_empty().select(
        *SOURCE_MONTH_COLUMNS, "is_outlier", "total_amount"
    )
    return (
        frames.union_by_name([raw_df, silver_df])
        .groupBy(*SOURCE_MONTH_COLUMNS)
        .agg(
            F.max("source_file").alias("source_file"),
            F.count("source_file").alias("bronze_rows"),
            F.count("airport_fee").alias("airport_fee_rows"),
            *(
                F.zeroifnull(exact.exact_sum(column)).alias(alias)
                for column, alias in sum_aliases.items()
            ),
            F.count("is_outlier").alias("silver_rows"),
            F.zeroifnull(exact.exact_sum("total_amount")).alias("silver_revenue"),
        )
    )


def table_totals(lake: Lake) -> DataFrame:
    """Return the row count, trip count and fare sum of the silver table and each gold table."""
    silver_df = builds.require_complete_silver(lake).read()
    dfs_by_table = {"silver": silver_df.select(F.lit(1).cast("bigint"), "fare_amount")}
    for spec in aggregates.ALL_AGGREGATES:
        gold_df = lake.aggregate(spec.name).require_complete().read()
        dfs_by_table[spec.name] = gold_df.select(spec.count_column, "avg_fare")
    return frames.union_by_name(
        df.toDF("trips", "fare").agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.zeroifnull(F.sum("trips")).alias("trip_count"),
            F.zeroifnull(exact.exact_sum("fare")).alias("fare_sum"),
        )
        for name, df in dfs_by_table.items()
    )


def reconcile_layers(lake: Lake, raw_df: DataFrame, rules: Rules) -> DataFrame:
    """Reconcile raw row counts with the silver and gold tables, accounting for corrections.

    ``rules`` is used only if the lake has no saved build state. A missing gold table is treated as
    empty.
    """
    last_state = builds.last(lake)
    table_names = [spec.name for spec in aggregates.UNTRUNCATED_AGGREGATES]
    return audits.reconcile_row_counts(
        raw_df,
        builds.require_complete_silver(lake).read(),
        {name: lake.aggregate(name).read_or_empty() for name in table_names},
        last_state.rules if last_state else rules,
        (
            corrections.get_latest_per_trip(lake.corrections.read())
            if lake.corrections.exists()
            else None
        ),
    )


def _count_layer_rows(lake: Lake, layer: str) -> DataFrame:
    if layer == "gold":
        return gold.sizes(lake)
    table = lake.raw_trips if layer == "bronze" else lake.cleaned_trips
    return table.read().agg(
        F.lit(layer).alias("table_name"),
        F.count("*").alias("row_count"),
        F.count("*").alias("trip_count"),
    )
