"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import closing
from itertools import groupby

from pyspark.sql import SparkSession


def join(directory: str, *parts: str) -> str:
    """Join path segments onto a directory path or URI."""
    return "/".join([str(directory).rstrip("/"), *parts])


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI that resolves the same way on every node."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file."""
    fs, hadoop_path = resolve_hadoop_path(spark, require_exists(spark, path))
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_exists(spark: SparkSession, path: str) -> str:
    """Return the path, or raise ``FileNotFoundError`` if it does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"there is nothing at {path}")
    return path


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a regular file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's immediate children."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def filter_existing(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """Filter sorted paths to those that exist, listing each parent directory once."""
    existing = []
    for parent, children in groupby(paths, key=lambda path: path.rpartition("/")[0]):
        names = set(list_names(spark, parent)) if exists(spark, parent) else set()
        existing += [path for path in children if path.rpartition("/")[2] in names]
    return existing
