"""Helpers for building small inputs and comparing results."""

import json
import math
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from functools import cache
from io import StringIO
from pathlib import Path

import duckdb

from meterlake.operators import cleaning
from meterlake.queries import definitions
from meterlake.queries.inputs import RULES
from meterlake.schema import (
    DROPOFF_TIME,
    PICKUP_TIME,
    RAW_DELIVERY_SCHEMA,
    TRIP_COLUMNS,
    to_ddl,
)
from meterlake.sources.deliveries import DataFrameDelivery
from tests import awkward


def trip(pickup="2024-01-15 09:00", minutes=15, **values):
    """Build a synthetic raw trip row from valid defaults, overridden by ``values``."""
    if isinstance(pickup, str):
        pickup = datetime.fromisoformat(pickup)
    defaults = {
        "vendorid": 1,
        PICKUP_TIME: pickup,
        DROPOFF_TIME: pickup + timedelta(minutes=minutes),
        "passenger_count": 1.0,
        "trip_distance": 2.0,
        "ratecodeid": 1.0,
        "store_and_fwd_flag": "N",
        "pulocationid": 10,
        "dolocationid": 20,
        "payment_type": 1,
        "fare_amount": 10.0,
        "tip_amount": 2.0,
        "total_amount": 12.0,
        "source_year": pickup.year,
        "source_month": pickup.month,
    }
    return dict.fromkeys(RAW_DELIVERY_SCHEMA, 0.0) | defaults | values


def message(message_id, row):
    """Build a streaming message from a raw row, using its dropoff time as ``received_at``."""
    fields = {column.published: row[column.raw] for column in TRIP_COLUMNS}
    payload = json.dumps(fields, default=datetime.isoformat)
    return {
        "message_id": message_id,
        "received_at": row[DROPOFF_TIME],
        "payload": payload,
    }


def create_df(spark, rows, columns=RAW_DELIVERY_SCHEMA):
    """Create a DataFrame from rows given as dicts."""
    return spark.createDataFrame(awkward.to_arrow_table(columns, rows), to_ddl(columns))


def delivery(spark, rows):
    """Wrap raw rows in a ``DataFrameDelivery`` for ingestion."""
    return DataFrameDelivery(create_df(spark, rows))


def create_cleaned_trips_df(spark, rows):
    """Create a DataFrame from raw trip rows and apply the cleaning rules."""
    return cleaning.clean(create_df(spark, rows), RULES)


def values(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()),
        key=_row_sort_key,
    )


def list_data_files(table):
    """Return the relative paths of a table's Parquet data files. Each write uses new file names."""
    root = Path(table.path)
    relative_paths = (path.relative_to(root) for path in root.rglob("*.parquet"))
    return {path for path in relative_paths if not str(path).startswith("_")}


def get_physical_plan(df):
    """Return a DataFrame's physical plan as printed by ``explain("formatted")``."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@cache
def database(data_dir):
    """Return a cached in-memory DuckDB connection with the input tables from ``data_dir``."""
    connection = duckdb.connect()
    for name in awkward.SCHEMAS:
        connection.execute(f"CREATE TABLE {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def get_reference_rows(data_dir, query_name):
    """Run the named reference SQL query in DuckDB and return its rows as dicts."""
    cursor = database(data_dir).execute(definitions.build_statement(query_name))
    column_names = [column[0] for column in cursor.description]
    return [dict(zip(column_names, row)) for row in cursor.fetchall()]


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, with a floating-point tolerance well below a cent."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-12)
    return type(got) is type(wanted) and got == wanted


def _row_sort_key(row):
    return [
        (0,) if value is None else (2,) if value != value else (1, value)
        for value in row
    ]
