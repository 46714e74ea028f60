"""Read and write partitioned Parquet tables.

Rows are always replaced using Spark's dynamic partition overwrite, which writes to a staging
directory, swaps the partition directories once all tasks succeed, and discards its output on
failure. To support this, even unpartitioned tables store their rows in one partition directory.
"""

from __future__ import annotations

import dataclasses
import hashlib
import json
import secrets
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from meterlake.functions import frames
from meterlake.functions.columns import isin_tuples
from meterlake.schema import DROPOFF_TIME, PICKUP_TIME, to_ddl
from meterlake.sources import files

Partition = tuple[object, ...]

_SINGLE_PARTITION = "edition=current"
_WRITE_OPTIONS = {
    "compression": "zstd",
    # These timestamps have high cardinality, so Parquet would build a dictionary only to discard it.
    f"parquet.enable.dictionary#{PICKUP_TIME}": "false",
    f"parquet.enable.dictionary#{DROPOFF_TIME}": "false",
}

# Pre-existing staging directories for each path whose overwrite has started but not yet succeeded.
_external_staging_dirs: dict[str, set[str]] = {}


class IncompleteTableError(RuntimeError):
    """Raised when a table was never fully written, or a job failed while committing an overwrite."""


@dataclasses.dataclass(frozen=True)
class Table:
    """A Parquet table that is read with the schema in ``columns``.

    Read methods accept ``as_stored`` to use the merged file schema instead. This exposes extra and
    missing columns, at the cost of scanning the Parquet footers.

    Write methods accept ``rebalance`` to first co-locate rows by ``cluster_by``, or by partition if
    it is unset, so that tasks write a few well-sized files. Disable it to avoid a shuffle when each
    task already holds rows from only a few partitions.
    """

    spark: SparkSession
    path: str
    columns: Mapping[str, str]
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()

    def exists(self) -> bool:
        """Return whether the table's data directory exists."""
        return files.exists(self.spark, self._folder)

    def edition(self) -> str | None:
        """Return the version token set by the last :meth:`replace`, or ``None`` if incomplete."""
        state = self.note("state")
        if (
            state is None
            or "replacing" in state
            and state["replacing"] != _digest(self.listing())
        ):
            return None
        return state["edition"]

    def is_complete(self) -> bool:
        """Return whether a :meth:`replace` has finished and no later one failed mid-commit."""
        return self.edition() is not None

    def require_complete(self) -> Table:
        """Return this table, or raise if it is missing or incomplete."""
        files.require_exists(self.spark, self.path)
        if not self.is_complete():
            raise IncompleteTableError(
                f"the table at {self.path} was not written to its end"
            )
        return self

    def read(self, as_stored: bool = False) -> DataFrame:
        """Read all rows, or raise ``FileNotFoundError`` if the table does not exist."""
        return self._read([files.require_exists(self.spark, self._folder)], as_stored)

    def read_or_empty(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table does not exist."""
        return self.read() if self.exists() else self._no_rows()

    def read_partitions(
        self, partitions: Iterable[Partition], as_stored: bool = False
    ) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        files.require_exists(self.spark, self.path)
        paths = (self.partition(*values).path for values in sorted(set(partitions)))
        existing_paths = files.filter_existing(self.spark, paths)
        return (
            self._read(existing_paths, as_stored) if existing_paths else self._no_rows()
        )

    def read_where(
        self, columns: tuple[str, ...], values: Iterable[Partition]
    ) -> DataFrame:
        """Read the rows where ``columns`` match one of the tuples in ``values``."""
        if columns == self.partition_by[: len(columns)]:
            return self.read_partitions(values)
        return self.read().filter(isin_tuples(columns, values))

    def partition(self, *values: object) -> Table:
        """Return a table scoped to the given values of the leading partition columns."""
        spec = dict(zip(self.partition_by[: len(values)], values, strict=True))
        return dataclasses.replace(
            self,
            path=files.join(
                self.path, *(f"{name}={value}" for name, value in spec.items())
            ),
            columns={
                name: dtype for name, dtype in self.columns.items() if name not in spec
            },
            partition_by=self.partition_by[len(values) :],
        )

    def listing(
        self, partitions: Iterable[Partition] | None = None
    ) -> dict[tuple[str, ...], str]:
        """Map each partition with files to a digest of its file names, which changes on every write.

        Keys are the partition values as they appear in the directory names. No files are opened.
        """
        if not self.exists():
            return {}
        is_full_table = partitions is None or not self.partition_by
        rows = self.read() if is_full_table else self.read_partitions(partitions)
        partition_files = defaultdict(list)
        for path in rows.inputFiles():
            *dirs, name = path.split("/")[-1 - len(self.partition_by) :]
            partition_files[
                tuple(directory.partition("=")[2] for directory in dirs)
            ].append(name)
        return {
            values: _digest(sorted(names))
            for values, names in sorted(partition_files.items())
        }

    def replace(self, rows: DataFrame, rebalance: bool = True) -> None:
        """Overwrite the table, including its schema. Existing rows are kept if the write fails."""
        old_listing = self.listing()
        if (state := self.note("state")) and "replacing" not in state:
            self.write_note("state", state | {"replacing": _digest(old_listing)})
        self._overwrite(rows, rebalance, old_listing)
        if not self.exists():
            self._empty(rows)
        self.write_note("state", {"edition": secrets.token_hex(8)})

    def append(self, rows: DataFrame, rebalance: bool = True) -> None:
        """Append rows to the table."""
        self._forget_failed_replace()
        writer = _parquet_writer(self.arranged(rows, rebalance)).partitionBy(
            *self.partition_by
        )
        # With the default attempt ID, the commit would also publish a killed job's partial output.
        writer.option("mapreduce.job.application.attempt.id", secrets.randbits(31))
        writer.save(self._folder, mode="append")

    def replace_partitions(
        self, rows: DataFrame, partitions: Collection[Partition], rebalance: bool = True
    ) -> None:
        """Overwrite the given partitions with ``rows``, leaving the others untouched.

        ``rows`` may be derived from this table: old files are kept until all new ones are written.
        """
        self._forget_failed_replace()
        self._overwrite(rows, rebalance, self.listing(partitions))

    def arranged(self, rows: DataFrame, rebalance: bool) -> DataFrame:
        """Optionally rebalance and sort rows by the clustering and partition columns for writing."""
        rebalance_columns = self.cluster_by or self.partition_by
        if not rebalance or not rebalance_columns:
            return rows
        # Unlike repartition, the rebalance hint splits skewed keys across multiple tasks.
        rows = rows.hint("rebalance", *rebalance_columns)
        return rows.sortWithinPartitions(*self.partition_by, *self.cluster_by)

    def note(self, name: str) -> dict | None:
        """Read a hidden JSON metadata file of the table. Return ``None`` if missing or corrupt."""
        try:
            return json.loads(files.read_bytes(self.spark, self._note_path(name)))
        except (FileNotFoundError, json.JSONDecodeError):
            return None

    def write_note(self, name: str, metadata: dict) -> None:
        """Write a JSON metadata file that can be read with :meth:`note`."""
        files.write_bytes(
            self.spark, self._note_path(name), json.dumps(metadata).encode()
        )

    def _forget_failed_replace(self) -> None:
        """Clear the in-progress marker left by a :meth:`replace` that failed before committing.

        Otherwise the next file change would be mistaken for a partial commit of that overwrite.
        """
        if "replacing" in (self.note("state") or {}) and (version := self.edition()):
            self.write_note("state", {"edition": version})

    def _note_path(self, name: str) -> str:
        return files.join(self.path, f"_{name}.json")

    @property
    def _folder(self) -> str:
        is_partition = "=" in self.path.rpartition("/")[2]
        if self.partition_by or is_partition:
            return self.path
        return files.join(self.path, _SINGLE_PARTITION)

    def _overwrite(
        self, rows: DataFrame, rebalance: bool, old_listing: Mapping[tuple, str]
    ) -> None:
        output_df = self.arranged(rows, rebalance)
        root = self.path
        partition_by = self.partition_by
        if not partition_by:
            root, _, partition_dir = self._folder.rpartition("/")
            name, _, value = partition_dir.partition("=")
            output_df = output_df.withColumn(name, F.lit(value))
            partition_by = (name,)
        writer = _parquet_writer(output_df).partitionBy(*partition_by)
        with _cleanup_staging_on_success(self.spark, root):
            writer.save(root, mode="overwrite", partitionOverwriteMode="dynamic")
        # Dynamic overwrite skips partitions with no output rows, so truncate them explicitly.
        for values, _ in (
            old_listing.items() & self.listing(old_listing).items()
            if old_listing
            else ()
        ):
            self.partition(*values)._empty(rows.drop(*self.partition_by))

    def _empty(self, rows: DataFrame) -> None:
        writer = _parquet_writer(rows.limit(0)).partitionBy(*self.partition_by)
        writer.save(self._folder, mode="overwrite", partitionOverwriteMode="static")

    def _no_rows(self) -> DataFrame:
        return frames.from_rows(self.spark, self.columns)

    def _read(self, paths: list[str], as_stored: bool) -> DataFrame:
        reader = self.spark.read.option("basePath", self._folder)
        if not as_stored:
            return reader.schema(to_ddl(self.columns)).parquet(*paths)
        try:
            return reader.parquet(*paths, mergeSchema=True)
        except AnalysisException as error:
            # An empty partitioned table has no files to infer a schema from.
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return self._no_rows()


@contextmanager
def _cleanup_staging_on_success(spark: SparkSession, root: str) -> Iterator[None]:
    """After a successful write, delete staging directories left by this process's failed attempts.

    Spark deletes a failed write's staging directory, but a task that is still shutting down can
    recreate it. Directories that predate the first attempt belong to other writers and are kept.
    """

    def list_staging_dirs() -> set[str]:
        names = files.list_names(spark, root) if files.exists(spark, root) else []
        return {name for name in names if name.startswith(".spark-staging-")}

    _external_staging_dirs.setdefault(root, list_staging_dirs())
    yield
    for name in list_staging_dirs() - _external_staging_dirs.pop(root):
        fs, hadoop_path = files.resolve_hadoop_path(spark, files.join(root, name))
        fs.delete(hadoop_path, True)


def _parquet_writer(rows: DataFrame) -> DataFrameWriter:
    return rows.write.format("parquet").options(**_WRITE_OPTIONS)


def _digest(value: object) -> str:
    return hashlib.sha1(repr(value).encode()).hexdigest()
