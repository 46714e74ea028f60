"""Test table reads and writes, and staging directories."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from meterlake.functions import frames
from meterlake.sources import files, workspace
from meterlake.sources.tables import IncompleteTableError, Table
from tests.support import list_data_files, values

COLUMNS = {"value": "string", "part": "int"}


@pytest.fixture
def rows(spark):
    return lambda *records: frames.from_rows(spark, COLUMNS, records)


@pytest.fixture
def table(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path / "table"), COLUMNS, ("part",))
    table.replace(rows(("a", 1), ("b", 2), ("c", 3)))
    return table


def test_replace_partitions_can_clear_a_partition_and_preserves_others(table, rows):
    original_files = list_data_files(table.partition(3))
    table.replace_partitions(rows(("new", 1)), [(1,), (2,)])
    assert values(table.read()) == [("c", 3), ("new", 1)]
    assert list_data_files(table.partition(3)) == original_files


def test_replace_ignores_session_partition_overwrite_mode(spark, table, rows):
    config_key = "spark.sql.sources.partitionOverwriteMode"
    spark.conf.set(config_key, "dynamic")
    try:
        table.replace(rows(("new", 1)))
    finally:
        spark.conf.unset(config_key)
    assert values(table.read()) == [("new", 1)]


def test_append_does_not_commit_orphaned_task_output(table, rows):
    orphaned_task_dir = Path(
        table.path, "_temporary", "0", "task_202401010000_0001_m_000000"
    )
    shutil.copytree(table.partition(1).path, orphaned_task_dir / "part=9")
    table.append(rows(("d", 4)))
    assert values(table.read(), "part") == [(1,), (2,), (3,), (4,)]


def test_read_partitions_scans_only_requested_partitions(table):
    selected_df = table.read_partitions([(2,), (7,)])
    assert values(selected_df) == [("b", 2)]
    assert all("part=2" in path for path in selected_df.inputFiles())


def test_empty_table_preserves_schema(table, rows):
    table.replace(rows())
    assert (
        table.read().dtypes
        == table.read(as_stored=True).dtypes
        == list(COLUMNS.items())
    )


@pytest.mark.parametrize("partition_by", [("part",), ()], ids=len)
def test_failed_write_preserves_existing_rows_and_leaves_no_partial_output(
    spark, tmp_path, rows, partition_by
):
    table = Table(spark, str(tmp_path / "table"), COLUMNS, partition_by)
    table.replace(rows(("a", 1), ("b", 2)))
    failing_df = spark.range(8).selectExpr(
        "if(id < 7, 'x', raise_error('lost')) AS value", "1 AS part"
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df.coalesce(1), rebalance=False)
    assert values(table.require_complete().read()) == [("a", 1), ("b", 2)]
    table.append(rows(("c", 3)))
    assert table.is_complete()

    table.replace(rows(("new", 1)))
    assert values(table.require_complete().read()) == [("new", 1)]
    assert len(list(tmp_path.rglob("*.parquet"))) == len(table.read().inputFiles())


def test_retry_removes_failed_write_staging_dirs_and_keeps_older_ones(table, rows):
    preexisting_dir, orphaned_dir = (
        Path(table.path, f".spark-staging-{name}") for name in ("older", "late")
    )
    preexisting_dir.mkdir()
    with pytest.raises(Exception, match="lost"):
        table.replace(rows(("x", 1)).filter("raise_error('lost') IS NULL"))
    orphaned_dir.mkdir()
    table.replace(rows(("new", 1)))
    assert preexisting_dir.exists() and not orphaned_dir.exists()


def test_crash_during_directory_swap_leaves_table_incomplete(table, rows, monkeypatch):
    def raise_timeout(*_):
        raise TimeoutError

    with monkeypatch.context() as patch, pytest.raises(TimeoutError):
        patch.setattr(Table, "_empty", raise_timeout)
        table.replace(rows(("new", 1)))
    with pytest.raises(IncompleteTableError):
        table.require_complete()
    table.replace(rows(("new", 1)))
    assert values(table.require_complete().read()) == [("new", 1)]


def test_staging_context_removes_only_its_own_files(spark):
    with workspace.staging(spark) as stage:
        scoped_df = stage(spark.range(1, numPartitions=1))
        (path,), retained_df = scoped_df.inputFiles(), workspace.stage(scoped_df)
    assert not files.exists(spark, path) and values(retained_df) == [(0,)]


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path / "absent"), COLUMNS).read()


def test_stage_writes_to_checkpoint_dir(spark):
    (staged_path,) = workspace.stage(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get(workspace.CHECKPOINT_DIR_KEY) in staged_path


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_DIR_KEY):
        workspace.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
