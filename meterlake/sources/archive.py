"""Parsing of archived monthly files, which store every value as a string."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions import frames, text
from meterlake.functions.columns import (
    with_pushdown_barrier,
    named_struct,
    explode_structs,
)
from meterlake.schema import SOURCE_MONTH_COLUMNS, TRIP_COLUMNS, TripColumn


def cast_to_raw_schema(archive_df: DataFrame) -> DataFrame:
    """Cast archive rows to the bronze schema. Unparseable values become null."""
    present_columns = {name.lower() for name in archive_df.columns}
    cast_exprs = {
        column.raw: (
            _read(column) if column.raw in present_columns else F.lit(None)
        ).cast(column.raw_type)
        for column in TRIP_COLUMNS
    }
    return frames.ensure_parallelism(archive_df).select(
        with_pushdown_barrier(**cast_exprs), *SOURCE_MONTH_COLUMNS
    )


def profile_cast_failures(archive_df: DataFrame) -> DataFrame:
    """Count null, blank, parseable and unparseable values per file and column."""
    columns = [
        column for column in TRIP_COLUMNS if column.required and column.type != "string"
    ]

    def count_parse_outcomes(column: TripColumn) -> Column:
        non_null_count = F.count(column.raw)
        blank_count = F.count_if(F.trim(column.raw) == "")
        parsed_count = F.count(_read(column))
        return named_struct(
            column_name=F.lit(column.raw),
            null_values=F.count("*") - non_null_count,
            blank_values=blank_count,
            typed_values=parsed_count,
            unreadable_values=non_null_count - blank_count - parsed_count,
        )

    return (
        frames.ensure_parallelism(archive_df)
        .groupBy(*SOURCE_MONTH_COLUMNS)
        .agg(*(count_parse_outcomes(column).alias(column.raw) for column in columns))
        .select(
            *SOURCE_MONTH_COLUMNS, explode_structs(column.raw for column in columns)
        )
    )


def _read(column: TripColumn) -> Column:
    """Parse a column as its silver type, trimming spaces around numbers and timestamps."""
    if column.type == "string":
        return F.col(column.raw)
    if column.type == "timestamp_ntz":
        return text.parse_timestamp_ntz(F.trim(column.raw), separators=" T")
    return text.number(F.trim(column.raw), column.type)
