"""Shared fixtures for the Spark session and the input data directories."""

import os
from pathlib import Path

import pytest

from meterlake.session import get_session
from meterlake.sources.lake import Lake
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A time zone with DST exposes any step that treats wall-clock times as instants.
        "spark.sql.session.timeZone": "America/Chicago",
        # The inputs are tiny, so the JVM's optimising compiler would cost more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        # Retain few completed queries, as their plans would otherwise fill the heap.
        "spark.sql.ui.retainedExecutions": "10",
    }
    # Retry a failed task once, to mimic task retries on a cluster.
    session = get_session("meterlake-tests", "local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def lake(spark, tmp_path):
    return Lake.under(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of realistic tables with about 30,000 trips."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of small tables with many ties, nulls, NaNs, duplicates and boundary values."""
    return awkward.write(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory in which every input table is empty."""
    return awkward.write(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(awkward.SCHEMAS, [])
    )
