"""End-to-end tests for the medallion pipeline's quality gates and restart behavior."""

from dataclasses import replace
from datetime import datetime
from itertools import islice
from pathlib import Path

import pytest

from meterlake.operators.checks import Thresholds
from meterlake.plans import bronze, gold, medallion, quality
from meterlake.plans.medallion import Medallion
from meterlake.plans.quality import QualityGateError
from meterlake.queries.inputs import RULES
from meterlake.sources.tables import IncompleteTableError
from tests.support import list_data_files, delivery, create_df, trip, values

TRIPS = [trip(), trip(), trip("2024-02-10"), trip("2024-02-11", fare_amount=900.0)]
ROWS_BY_MONTH = [(2024, 1, 2, 1, 1), (2024, 2, 2, 2, 1)]


@pytest.fixture
def job(spark, lake):
    return Medallion(
        lake, delivery(spark, TRIPS), rules=RULES, limits=Thresholds(min_rows=1)
    )


def test_failed_quality_gate_blocks_downstream_layers_on_every_run(lake, job):
    strict_job = replace(job, limits=Thresholds(min_rows=5))
    for _ in range(2):
        with pytest.raises(
            QualityGateError, match="bronze.minimum_row_count = 4"
        ) as exc_info:
            strict_job.run()
    assert not Path(lake.silver).exists() and not Path(lake.gold).exists()
    report_df = medallion.build_run_report(lake, exc_info.value.findings)
    assert set(values(report_df, "layer", "status")) == {
        ("bronze", "FAIL"),
        ("silver", "SKIPPED"),
        ("gold", "SKIPPED"),
    }


def test_failed_gold_check_fails_run(job):
    with pytest.raises(
        QualityGateError, match="gold.avg_fare_reasonable_high"
    ) as exc_info:
        replace(job, limits=Thresholds(min_rows=1, max_avg_fare=10.0)).run()
    assert len(exc_info.value.findings) == 17


@pytest.mark.parametrize(
    "small_loads", [{"months_per_load": 1}, {"trial_load": True}], ids=str
)
def test_restart_skips_completed_steps(lake, job, small_loads):
    job = replace(job, skip_checks=True, **small_loads)
    list(islice(job.steps(), 1))
    january_files = list_data_files(lake.raw_trips)
    assert [step.layer for step in islice(job.steps(), 2)] == ["bronze", "silver"]
    silver_files = list_data_files(lake.cleaned_trips)
    assert not Path(lake.gold).exists()

    assert job.run() == []
    assert (
        january_files < list_data_files(lake.raw_trips)
        and len(bronze.read_load_history(lake)) == 2
    )
    assert list_data_files(lake.cleaned_trips) == silver_files
    assert values(medallion.count_rows_by_month(lake)) == ROWS_BY_MONTH
    assert ("daily_revenue", 2, 2) in values(gold.sizes(lake))


def test_partial_writes_are_not_treated_as_complete(spark, lake, job):
    lake.raw_trips.append(bronze.with_audit_columns(create_df(spark, TRIPS[:1])))
    Path(lake.cleaned_trips.path, "_temporary").mkdir(parents=True)
    with pytest.raises(IncompleteTableError):
        gold.build(lake)

    assert all(finding.passed for finding in job.run())
    assert values(medallion.count_rows_by_month(lake)) == ROWS_BY_MONTH


def test_incremental_run_validates_full_layers_without_scanning_other_months(
    spark, lake, job
):
    job = replace(job, limits=Thresholds(min_rows=1, max_null_rate=0.5))
    job.run()
    january_partitions = [
        table.partition(2024, 1) for table in (lake.raw_trips, lake.cleaned_trips)
    ]
    paths = [
        Path(partition.path, name)
        for partition in january_partitions
        for name in list_data_files(partition)
    ]
    original_contents = {path: path.read_bytes() for path in paths}
    # Deliberately corrupt January's row data, leaving only the Parquet footers with the schema.
    for path, content in original_contents.items():
        footer_size = int.from_bytes(content[-8:-4], "little") + 8
        path.with_name(f".{path.name}.crc").unlink()
        path.write_bytes(content[-footer_size:].rjust(len(content), b"\xff"))

    march_rows = [trip("2024-03-05")] * 2 + [trip("2024-03-06", fare_amount=None)]
    rows = [trip("2024-02-12"), trip("2024-02-29", source_month=3), *march_rows]
    updated_rules = replace(RULES, as_of=datetime(2025, 2, 1))
    findings = replace(
        job, delivery=delivery(spark, rows), rules=updated_rules, reload=True
    ).run()

    for path, content in original_contents.items():
        path.write_bytes(content)
    full_scan_findings = quality.run_checks(lake, "all", job.limits, updated_rules)
    assert len(findings) == 17 and [finding[:-1] for finding in findings] == [
        finding[:-1] for finding in full_scan_findings
    ]
    columns = (
        "source_months",
        "bronze_rows",
        "negative_fares",
        "duplicates_removed",
        "silver_rows",
    )
    assert values(lake.removals.read(), *columns) == [
        ("2024-02 2024-03", 5, 1, 1, 3),
        ("all", 4, 0, 1, 3),
    ]
