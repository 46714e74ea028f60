"""Helpers for running NumPy code on Arrow batches inside Spark tasks, in slices of bounded size.

Callbacks return their columns as a sequence of NumPy arrays, Arrow arrays or lists, in schema
order. Schemas are given as DDL strings.
"""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import meterlake
from meterlake.llm import arrays
from meterlake.sources import files, workspace

Columns = Sequence[object]
Batches = Iterator[pa.RecordBatch]

# Text bytes or list items per slice, small enough for the working arrays to fit in the CPU cache.
SLICE_SIZE = 1 << 19
# Fixed per-row overhead, so that empty rows also count towards the slice size.
ROW_SIZE = 128
# Number of array elements per stripe. Each stripe is summed by a single task.
_STRIPE = 1 << 13

_shipped_to: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def iter_slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield row slices of a string or list array, each limited to ``size``.

    A row larger than ``size`` gets its own slice. Structs are sized by their first field.
    """
    values = values.field(0) if pa.types.is_struct(values.type) else values
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return arrays.chunk_by_size(
        length_func(values).fill_null(0).to_numpy() + ROW_SIZE, size
    )


def slice_batches(
    batches: Batches, column: str = "text", size: int = SLICE_SIZE
) -> Batches:
    """Split batches into slices based on the size of one column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch[column], size)
    )


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key_col: str) -> Batches:
    """Rebatch input that is sorted by a numeric key, so that no group spans multiple batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key_col].to_numpy()
        last_group_start = int(keys.searchsorted(keys[-1]))
        if last_group_start or pending and pending[-1][key_col][0].as_py() != keys[0]:
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def groups(batches: Iterable[pa.RecordBatch], key_col: str) -> Batches:
    """Like :func:`rebatch_by_key`, but yield one batch per group."""
    for batch in rebatch_by_key(batches, key_col):
        offsets = arrays.run_offsets(batch[key_col].to_numpy())
        yield from (batch[start:end] for start, end in zip(offsets, offsets[1:]))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, for steps costlier than their size suggests."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], Columns],
    schema: str,
    size: int = SLICE_SIZE,
) -> DataFrame:
    """Add columns computed from ``input_col``, replacing existing columns with the same names.

    Only ``input_col`` is serialized to the Python workers, and there is no shuffle.
    """
    spark_type, arrow_schema = _prepare(df.sparkSession, schema)

    @F.arrow_udf(spark_type)
    def compute_columns(values: pa.Array) -> pa.Array:
        batches = (
            _to_record_batch(func(values[row_slice]), arrow_schema)
            for row_slice in iter_slices(values, size)
        )
        with _release_arrow_memory():
            return pa.concat_batches(list(batches)).to_struct_array()

    # The temporary name is longer than any existing column name, so it cannot collide. The UDF is
    # marked nondeterministic because Spark would otherwise re-evaluate it for a filter.
    temp_col = "_" * (1 + max(map(len, df.columns)))
    df = df.withColumn(temp_col, compute_columns.asNondeterministic()(input_col))
    return df.withColumns(
        {name: F.col(temp_col)[name] for name in spark_type.names}
    ).drop(temp_col)


def transform(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's batches, producing any number of output batches."""
    spark_type, arrow_schema = _prepare(df.sparkSession, schema)

    def process_partition(batches: Batches) -> Batches:
        with _release_arrow_memory():
            yield from (
                _to_record_batch(columns, arrow_schema) for columns in func(batches)
            )

    return df.mapInArrow(process_partition, spark_type)


def apply_per_group(
    df: DataFrame, key_col: str, func: Callable[[Batches], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group's batches, producing one output batch per group."""
    spark_type, arrow_schema = _prepare(df.sparkSession, schema)

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _to_record_batch(func(batches), arrow_schema)

    return df.groupBy(key_col).applyInArrow(process_group, spark_type)


def total(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, Batches], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Accumulate each partition into an array of doubles, and return the element-wise sum.

    The partial arrays are summed on the executors in fixed-size stripes, so the driver collects
    only one array regardless of the number of tasks. Counts stay exact up to 2 ** 53.
    """
    schema = "start bigint, stripe binary"

    def compute_partial_sums(batches: Batches) -> Iterator[Columns]:
        partial_sums = np.zeros(shape)
        accumulate(partial_sums, batches)
        for start in range(0, partial_sums.size, _STRIPE):
            if (stripe := partial_sums.ravel()[start : start + _STRIPE]).any():
                yield [start], [stripe.tobytes()]

    def merge_partial_sums(batches: Batches) -> Columns:
        stripe = 0.0
        for batch in batches:
            stripe = sum(
                (np.frombuffer(value.as_buffer()) for value in batch["stripe"]), stripe
            )
        return batch["start"][:1], [stripe.tobytes()]

    sums_df = apply_per_group(
        transform(df, compute_partial_sums, schema), "start", merge_partial_sums, schema
    )
    result = np.zeros(shape)
    for start, stripe in sums_df.collect():
        result.ravel()[start : start + _STRIPE] = np.frombuffer(stripe)
    return result


@contextmanager
def _release_arrow_memory() -> Iterator[None]:
    """Release unused Arrow memory on exit, which reused Python workers would otherwise retain."""
    yield
    pa.default_memory_pool().release_unused()


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    typed_columns = [
        (
            column.cast(data_type)
            if isinstance(column, pa.Array)
            else pa.array(column, data_type)
        )
        for column, data_type in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(typed_columns, schema=schema)


def _prepare(spark: SparkSession, schema: str) -> tuple[StructType, pa.Schema]:
    _ship_library(spark)
    spark_type = StructType.fromDDL(schema)
    return spark_type, to_arrow_schema(spark_type)


def _ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors so they can import it without having it installed."""
    if spark.sparkContext in _shipped_to:
        return
    package_dir = Path(meterlake.__file__).parent
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    scratch_dir = workspace.create_scratch_dir(spark)
    zip_path = files.join(scratch_dir, f"{scratch_dir.rpartition('/')[2]}.zip")
    files.write_bytes(spark, zip_path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(files.qualify_path(spark, zip_path))
    _shipped_to.add(spark.sparkContext)
