"""End-to-end pipeline runs, from monthly files to aggregates, and their data quality checks."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators import aggregates, checks, cleaning
from meterlake.operators.checks import Thresholds
from meterlake.plans import gold, medallion, quality, silver
from meterlake.plans.medallion import Medallion
from meterlake.plans.quality import QualityGateError
from meterlake.queries.inputs import (
    RULES,
    cleaned_trips,
    create_empty_lake,
    create_silver_lake,
    create_bronze_lake,
    raw_trips,
)
from meterlake.sources.deliveries import DataFrameDelivery


def medallion_run(
    spark: SparkSession, data_dir: str, min_rows: int = 1000
) -> DataFrame:
    """Run each layer and its quality gate; report each table as passed, failed or skipped."""
    pipeline = replace(
        _create_one_off_pipeline(spark, data_dir), limits=Thresholds(min_rows=min_rows)
    )
    try:
        findings = pipeline.run()
    except QualityGateError as error:
        findings = error.findings
    return medallion.build_run_report(pipeline.lake, findings)


def medallion_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test recovery: interrupt the pipeline twice, finish it, and count rows per month and layer.

    The first run stops after one month is ingested, the second after silver is written.
    Each run resumes solely from the state persisted in the lake.
    """
    pipeline = replace(
        _create_one_off_pipeline(spark, data_dir), skip_checks=True, trial_load=True
    )
    for stop_layer in ("bronze", "silver"):
        for step in pipeline.steps():
            if step.layer == stop_layer:
                break
    pipeline.run()
    return medallion.count_rows_by_month(pipeline.lake)


def dq_bronze(
    spark: SparkSession, data_dir: str, limits: Thresholds = Thresholds()
) -> DataFrame:
    """Check the stored bronze layer for volume, nulls in critical columns and audit columns."""
    return quality.evaluate_layer(create_bronze_lake(spark, data_dir), "bronze", limits)


def dq_silver(
    spark: SparkSession, data_dir: str, limits: Thresholds = Thresholds()
) -> DataFrame:
    """Check that the stored silver layer meets the cleaning rules and has its derived columns."""
    return quality.evaluate_layer(
        create_silver_lake(spark, data_dir), "silver", limits, RULES
    )


def dq_gold(
    spark: SparkSession, data_dir: str, limits: Thresholds = Thresholds()
) -> DataFrame:
    """Check the stored daily revenue and payment tables against business rules."""
    lake = create_empty_lake(spark)
    aggregates_to_check = [aggregates.daily_revenue, aggregates.payment_analysis]
    gold.write_aggregates(
        lake,
        cleaned_trips(spark, data_dir, through="total_amount"),
        aggregates_to_check,
    )
    return quality.evaluate_layer(lake, "gold", limits)


def dq_report(spark: SparkSession, data_dir: str, layer: str = "all") -> DataFrame:
    """Build all layers without quality gates, run checks, and report per-layer and overall status."""
    lake = create_bronze_lake(spark, data_dir)
    silver.write_cleaned_trips(lake.cleaned_trips, lake.raw_trips.read(), RULES)
    gold.write_aggregates(lake, lake.cleaned_trips.read())
    return checks.summarize_results(
        quality.to_dataframe(spark, quality.run_checks(lake, layer, rules=RULES))
    )


def dq_silver_on_uncleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver checks on an unfiltered delivery to measure its quality before cleaning."""
    uncleaned_df = cleaning.with_derived_columns(
        cleaning.cast_trip_columns(raw_trips(spark, data_dir)), RULES
    )
    return checks.evaluate(
        uncleaned_df, "silver", checks.build_silver_checks(Thresholds(), RULES)
    )


def _create_one_off_pipeline(spark: SparkSession, data_dir: str) -> Medallion:
    delivery = DataFrameDelivery(raw_trips(spark, data_dir))
    return Medallion(
        create_empty_lake(spark), delivery, rules=RULES, keep_tallies=False
    )
