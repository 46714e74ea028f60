"""Tests for the shuffles and sorts in the physical plans of table writes."""

import re
import uuid

import pytest
from pyspark.sql import functions as F

from meterlake.operators import cleaning
from meterlake.plans import bronze, silver
from meterlake.queries.catalog import QUERIES
from meterlake.queries.inputs import RULES, raw_trips
from meterlake.schema import to_ddl
from meterlake.sources.deliveries import DataFrameDelivery
from meterlake.sources.tables import Table
from tests.support import assert_same_rows, delivery, create_df, trip, values


@pytest.fixture
def writes(monkeypatch):
    """Record the Sort and Exchange operators in each partitioned write's plan, from the scan up."""
    plan_operators = []
    original_arranged = Table.arranged

    def capture_write_plan(table, df, rebalance):
        df = original_arranged(table, df, rebalance)
        if table.partition_by:
            spark = df.sparkSession
            table_name = f"target_{uuid.uuid4().hex}"
            schema_ddl = to_ddl(dict(df.dtypes))
            partition_columns = ", ".join(table.partition_by)
            spark.sql(
                f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet PARTITIONED BY ({partition_columns})"
            )
            explain_sql = (
                f"EXPLAIN FORMATTED INSERT INTO {table_name} SELECT * FROM {{rows}}"
            )
            (plan,) = spark.sql(
                explain_sql, rows=df.select(spark.table(table_name).columns)
            ).first()
            assert "WriteFiles" in plan
            plan_operators.append(
                re.findall(r"^\(\d+\) (Sort|Exchange)\b", plan, re.MULTILINE)
            )
        return df

    monkeypatch.setattr(Table, "arranged", capture_write_plan)
    return plan_operators


def test_write_cleaned_trips_uses_one_shuffle_and_one_sort(
    spark, lake, awkward_dir, writes
):
    raw_df = raw_trips(spark, awkward_dir)
    silver.write_cleaned_trips(lake.cleaned_trips, raw_df, RULES)
    assert writes == [["Exchange", "Sort"]]
    expected_df = cleaning.clean(raw_df, RULES)
    assert_same_rows(
        values(lake.cleaned_trips.read(), *expected_df.columns), expected_df.collect()
    )


def test_skewed_pickup_time_is_deduplicated_before_sorting_by_time(spark, lake, writes):
    row_id = F.col("id")
    overrides = {
        "vendorid": F.when(row_id < 3, row_id),
        "fare_amount": 150_000.0 - row_id,
    }
    raw_df = (
        spark.range(150_000)
        .crossJoin(F.broadcast(create_df(spark, [trip()])))
        .withColumns(overrides)
    )
    silver.write_cleaned_trips(lake.cleaned_trips, raw_df.drop("id"), RULES)
    assert writes == [["Sort", "Exchange", "Sort", "Exchange", "Sort"]]
    assert values(lake.cleaned_trips.read(), "vendor_id", "fare_amount") == [
        (None, 1.0),
        *((vendor_id, 150_000.0 - vendor_id) for vendor_id in range(3)),
    ]


def test_ingest_does_not_sort_or_shuffle(spark, lake, writes):
    bronze.ingest(lake, delivery(spark, [trip(), trip("2024-02-01"), trip()]))
    assert writes == [[]]


def test_ingest_preserves_rows_when_partitions_exceed_max_concurrent_writers(
    spark, lake
):
    days = [
        f"{year}-{month:02d}-05" for year in range(2018, 2024) for month in range(1, 13)
    ]
    df = create_df(
        spark, [trip(day, vendorid=vendor_id) for vendor_id in (1, 2) for day in days]
    )
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_value = spark.conf.get(conf_key)
    bronze.ingest(lake, DataFrameDelivery(df.coalesce(1)))
    assert values(lake.raw_trips.read(), *df.columns) == values(df)
    assert spark.conf.get(conf_key) == original_value


def test_reloading_reissued_month_does_not_sort_or_shuffle(spark, awkward_dir, writes):
    QUERIES["bronze_reload_month"](spark, awkward_dir)
    assert writes == [[], []]


def test_bronze_write_for_quality_checks_does_not_sort_or_shuffle(
    spark, awkward_dir, writes
):
    assert QUERIES["dq_bronze"](spark, awkward_dir).count() == 4
    assert writes == [[]]


def test_clean_month_sorts_only_after_shuffle(spark, lake, writes):
    bronze.ingest(lake, delivery(spark, [trip(), trip(fare_amount=4.0)]))
    silver.clean_month(lake, 2024, 1, RULES)
    assert writes == [[], ["Exchange", "Sort"]]
    assert values(lake.monthly_cleaned_trips.read(), "fare_amount") == [(4.0,)]


def test_streaming_ingest_does_not_sort_or_shuffle(spark, awkward_dir, writes):
    QUERIES["stream_bronze_ingest"](spark, awkward_dir)
    assert writes == [[]]
