"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from meterlake.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

Stage = Callable[[DataFrame], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, setting it on the SparkContext if needed.

    Only a local session, whose tasks all share one disk, may fall back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = _create_temp_dir(spark, tempfile.gettempdir())
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a subdirectory of the checkpoint directory that is deleted on application exit."""
    return _create_temp_dir(spark, get_checkpoint_dir(spark))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so it is computed only once."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet. Use instead of :func:`checkpoint` for input-sized data."""
    return _materialize_to_parquet(rows, create_scratch_dir(rows.sparkSession))


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like :func:`stage` whose output is deleted when the context exits.

    Intended for jobs with many large steps. Within the context, Spark also deletes each step's
    shuffle files as soon as the step is written, instead of waiting for garbage collection.
    """
    scratch_dir = create_scratch_dir(spark)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield lambda rows: _materialize_to_parquet(rows, scratch_dir)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)
        fs, hadoop_path = files.resolve_hadoop_path(spark, scratch_dir)
        fs.delete(hadoop_path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Persist a DataFrame within the context. Partitions on a lost executor are recomputed."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


@contextmanager
def unsorted_writes(spark: SparkSession, open_files: int = 64) -> Iterator[None]:
    """Enable concurrent file writers within the context, so partitioned writes skip the sort.

    Otherwise each task buffers all its rows, uncompressed, to sort them by partition. A task that
    reaches ``open_files`` partitions still sorts its remaining rows, spilling to disk if needed.
    """
    previous_setting = spark.conf.get(_MAX_FILE_WRITERS_KEY)
    spark.conf.set(_MAX_FILE_WRITERS_KEY, max(open_files, int(previous_setting)))
    try:
        yield
    finally:
        spark.conf.set(_MAX_FILE_WRITERS_KEY, previous_setting)


def _materialize_to_parquet(rows: DataFrame, directory: str) -> DataFrame:
    path = files.join(directory, uuid.uuid4().hex)
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _create_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory that is deleted on application exit."""
    temp_dir = files.join(parent, f"meterlake-{uuid.uuid4().hex}")
    fs, hadoop_path = files.resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_dir
