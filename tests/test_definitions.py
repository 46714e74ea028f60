"""Tests that each query with a SQL definition matches that definition's result in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from meterlake.queries import definitions
from meterlake.queries.catalog import QUERIES
from tests.support import assert_same_rows, database

# Maps DuckDB type names to their Spark equivalents.
SPARK_TYPES = {
    "BOOLEAN": "boolean",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield futures for the dtypes and rows of the selected queries.

    Queries run concurrently because a single query cannot use all cores on small inputs.
    """

    def run_query(name, data_dir):
        result_df = QUERIES[name](spark, data_dir)
        return result_df.dtypes, result_df.collect()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["folder"])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (name, folder): pool.submit(run_query, name, request.getfixturevalue(folder))
        for name, folder in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", [name for name in QUERIES if definitions.exists(name)])
def test_query_matches_sql_definition(results, request, name, folder):
    dtypes, rows = results[name, folder].result()
    cursor = database(request.getfixturevalue(folder)).execute(
        definitions.build_statement(name)
    )
    assert dtypes == [
        (column, SPARK_TYPES[str(dtype)]) for column, dtype, *_ in cursor.description
    ]
    assert_same_rows(rows, cursor.fetchall())
