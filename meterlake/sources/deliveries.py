"""Raw trip deliveries: a directory of monthly files, or a single table with source month columns."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from meterlake.functions import frames
from meterlake.functions.columns import isin_tuples
from meterlake.schema import (
    FILE_PREFIX,
    FILE_SUFFIX,
    RAW_TRIP_SCHEMA,
    REQUIRED_COLUMNS,
    SOURCE_MONTH_COLUMNS,
    Month,
)
from meterlake.sources import files

_FILE_NAME_PATTERN = re.compile(
    f"{re.escape(FILE_PREFIX)}([0-9]{{4}}-[0-9]{{2}}){re.escape(FILE_SUFFIX)}"
)

# Source column types drift between months. This maps each bronze type to the types that always
# cast to it losslessly. A timestamp becomes the wall-clock time in the session time zone.
_LOSSLESS_CASTS = {
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "float"},
    "timestamp_ntz": {"timestamp"},
    "string": set(),
}


class SchemaError(ValueError):
    """Raised when a delivery does not conform to the required schema."""


def require_columns(
    df: DataFrame, source_name: str, required: Sequence[str] = REQUIRED_COLUMNS
) -> None:
    """Raise :class:`SchemaError` if a required column is missing. Case-insensitive, like Spark."""
    actual = df.columns
    present = {name.lower() for name in actual}
    missing = [name for name in required if name.lower() not in present]
    if missing:
        raise SchemaError(
            f"{source_name} lacks the required columns {missing}; it has {actual}"
        )


def count_rows_by_month(df: DataFrame) -> dict[Month, int]:
    """Return the row count for each source month."""
    counts = df.groupBy(*SOURCE_MONTH_COLUMNS).count().collect()
    return {Month(year, month): count for year, month, count in counts}


class Delivery(Protocol):
    """A source of raw trips, organized by source month."""

    def months(self) -> list[Month]:
        """Return the available months in order."""

    def sizes(self, months: Sequence[Month] | None = None) -> dict[Month, int]:
        """Return the row count for each selected month, omitting empty months."""

    def read(self, months: Sequence[Month] | None = None) -> DataFrame:
        """Read the selected months (all by default) with bronze column names and types.

        Raises :class:`SchemaError` if a required column is missing, or if a value cannot be
        cast losslessly.
        """


@dataclass(frozen=True)
class DataFrameDelivery:
    """A delivery backed by a DataFrame that already has the source month columns."""

    rows: DataFrame
    _all_sizes: dict[Month, int] = field(default_factory=dict, init=False, repr=False)

    def __post_init__(self) -> None:
        require_columns(
            self.rows, "the delivery", REQUIRED_COLUMNS + SOURCE_MONTH_COLUMNS
        )

    def months(self) -> list[Month]:
        """Return the months that have rows."""
        return sorted(self.sizes())

    def sizes(self, months: Sequence[Month] | None = None) -> dict[Month, int]:
        """Return row counts per month. Counts from a full scan are cached and reused."""
        if months is not None and not self._all_sizes:
            return count_rows_by_month(
                self.rows.filter(isin_tuples(SOURCE_MONTH_COLUMNS, months))
            )
        self._all_sizes.update(self._all_sizes or count_rows_by_month(self.rows))
        return {
            m: count
            for m, count in self._all_sizes.items()
            if months is None or m in months
        }

    def read(self, months: Sequence[Month] | None = None) -> DataFrame:
        """Read the selected months; the filter is pushed down to the scan."""
        df = _conform_schema(self.rows, "the delivery")
        return (
            df
            if months is None
            else df.filter(isin_tuples(SOURCE_MONTH_COLUMNS, months))
        )


@dataclass(frozen=True)
class MonthlyFileDelivery:
    """A delivery backed by a directory with one Parquet file or dataset per month."""

    spark: SparkSession
    folder: str

    def months(self) -> list[Month]:
        """Return the months that have a file in the directory."""
        matches = map(
            _FILE_NAME_PATTERN.fullmatch, files.list_names(self.spark, self.folder)
        )
        return [Month.parse(match[1]) for match in matches if match]

    def sizes(self, months: Sequence[Month] | None = None) -> dict[Month, int]:
        """Return row counts per month, read from the Parquet footers."""
        month_dfs = (
            df.select().withColumns(_source_month_literals(m))
            for m, df in self._files(months)
        )
        return count_rows_by_month(frames.union_by_name(month_dfs))

    def read(self, months: Sequence[Month] | None = None) -> DataFrame:
        """Read each file with its own schema and union by name; missing columns become null."""
        return frames.union_by_name(
            _normalize_monthly_file(df, month) for month, df in self._files(months)
        )

    def _files(
        self, months: Sequence[Month] | None
    ) -> Iterator[tuple[Month, DataFrame]]:
        selected_months = (
            self.months()
            if months is None
            else sorted({Month(*month) for month in months})
        )
        if not selected_months:
            raise FileNotFoundError(f"no monthly file to read in {self.folder}")
        for month in selected_months:
            path = files.require_exists(
                self.spark, files.join(self.folder, month.file_name)
            )
            yield month, self.spark.read.parquet(path)


def open_delivery(spark: SparkSession, path: str) -> Delivery:
    """Open the delivery at ``path`` as either a directory of monthly files or a single table."""
    file_delivery = MonthlyFileDelivery(spark, files.require_exists(spark, path))
    if not files.is_file(spark, path) and file_delivery.months():
        return file_delivery
    return DataFrameDelivery(spark.read.parquet(path))


def read_files(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Read individual Parquet files in either delivery format, like :meth:`Delivery.read`.

    The source month comes from the file or parent directory name, falling back to the file's
    source month columns. Files with the same month and schema are read together.
    """
    path_groups = defaultdict(list)
    for path in sorted(paths):
        match = next(
            filter(None, map(_FILE_NAME_PATTERN.fullmatch, path.split("/")[-2:])), None
        )
        path_groups[
            match and Month.parse(match[1]), spark.read.parquet(path).schema
        ].append(path)
    dfs = []
    for (month, file_schema), file_paths in path_groups.items():
        df = spark.read.schema(file_schema).parquet(*file_paths)
        if month is None:
            require_columns(df, file_paths[0], REQUIRED_COLUMNS + SOURCE_MONTH_COLUMNS)
        dfs.append(
            _conform_schema(df, file_paths[0])
            if month is None
            else _normalize_monthly_file(df, month)
        )
    return frames.union_by_name(dfs)


def is_lossless_cast(value: Column, source_type: str, target_type: str) -> Column:
    """Check whether a numeric value casts to ``target_type`` without loss. True for nulls."""
    converted = value.try_cast(target_type)
    round_trips = converted.try_cast(source_type).eqNullSafe(value)
    if "bigint" in (source_type, target_type) and {source_type, target_type} & {
        "float",
        "double",
    }:
        # 2 ** 63 and the max bigint (2 ** 63 - 1) cast to each other, so a round trip hides the loss.
        return round_trips & ~value.cast("double").eqNullSafe(2.0**63)
    return round_trips


def _normalize_monthly_file(df: DataFrame, month: Month) -> DataFrame:
    require_columns(df, month.file_name)
    return _conform_schema(df, month.file_name).withColumns(
        _source_month_literals(month)
    )


def _source_month_literals(month: Month) -> dict[str, Column]:
    return dict(zip(SOURCE_MONTH_COLUMNS, map(F.lit, month)))


def _conform_schema(df: DataFrame, source_name: str) -> DataFrame:
    """Lowercase column names and losslessly cast to the bronze types shared by all months.

    Only numeric columns with a potentially lossy cast are scanned for validation.
    """
    df = df.toDF(*map(str.lower, df.columns))
    casts, loss_exprs = {}, []
    for column in df.schema:
        name = column.name
        source_type = column.dataType.simpleString()
        target_type = RAW_TRIP_SCHEMA.get(name, source_type)
        if source_type == target_type:
            continue
        casts[name] = F.col(name).cast(target_type)
        if source_type in _LOSSLESS_CASTS[target_type]:
            continue
        if target_type not in ("bigint", "double") or not isinstance(
            column.dataType, NumericType
        ):
            raise SchemaError(
                f"{source_name} holds {name} as {source_type}, not as {target_type}"
            )
        loss_exprs.append(
            F.count_if(~is_lossless_cast(F.col(name), source_type, target_type)).alias(
                name
            )
        )
    for name, loss_count in (
        df.agg(*loss_exprs).first().asDict().items() if loss_exprs else ()
    ):
        if loss_count:
            raise SchemaError(
                f"{source_name} has {loss_count} values of {name} that no {RAW_TRIP_SCHEMA[name]} holds"
            )
    return df.withColumns(casts)
