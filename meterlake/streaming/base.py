"""Base classes for streaming jobs, covering the file source, triggers and checkpoints.

No job uses a watermark: it would drop trips that arrive months late, and timestamps that are decades
off would advance it too far. Without one, per-trip streaming state would grow unbounded. Jobs store
that state in time-partitioned Parquet tables instead, and each micro-batch reads only the affected
partitions.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from meterlake.operators.cleaning import Rules
from meterlake.schema import to_ddl
from meterlake.sources import files
from meterlake.sources.tables import Table


class StreamJob(ABC):
    """A resumable streaming job that stores its tables and checkpoint in one directory.

    If ``rules`` is omitted, each micro-batch is validated as of its processing time.
    """

    input_columns: ClassVar[Mapping[str, str]]

    # Limits the micro-batch size, and therefore how much is reprocessed after a failure.
    files_per_batch: ClassVar[int] = 1000

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.rules = rules or Rules(as_of=None)

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from its tables."""

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the writer for a stream with the ``input_columns`` schema."""

    def read_files(self, path: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the Parquet files at ``path`` as a stream, using the job's input schema."""
        if files.is_file(self.spark, path):
            # The file source requires a directory or a glob, so express a single file as a glob.
            directory, separator, name = path.rpartition("/")
            path = f"{directory}{separator}{{{name}}}"
        reader = self.spark.readStream.schema(to_ddl(self.input_columns))
        max_files = files_per_batch or self.files_per_batch
        return reader.option("maxFilesPerTrigger", max_files).parquet(path)

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``5 minutes``.

        Without an interval, the query processes all available data and then stops.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer(stream).trigger(**trigger)
        return writer.option(
            "checkpointLocation", files.join(self.folder, "checkpoint")
        ).start()

    def catch_up(self, path: str, files_per_batch: int | None = None) -> DataFrame:
        """Process the files added to ``path`` since the last run and return the result."""
        query = self.start(self.read_files(path, files_per_batch))
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    def table(self, name: str, columns: Mapping[str, str], *partition_by: str) -> Table:
        """Return a table stored under the job's directory."""
        return Table(self.spark, files.join(self.folder, name), columns, partition_by)


class ForeachBatchJob(StreamJob):
    """A streaming job that writes its tables using ``foreachBatch``."""

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch.

        Implementations must be idempotent: Spark replays the batch after a failure, and the earlier
        attempt may have written none, some or all of its output.
        """

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build a writer that passes each micro-batch to :meth:`process`."""
        return stream.writeStream.foreachBatch(self.process)
