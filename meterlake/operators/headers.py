"""Schema validation and drift detection for monthly files, run before any are loaded.

The input has one row per ``source_file`` with its ``header_fields``, an array of
``(field_name, field_type)``. Names are compared exactly, so case changes and invisible characters
are detected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.schema import REQUIRED_COLUMNS


def validate(
    headers: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Mark each file's columns as present, missing or extra. Extra columns never fail validation."""
    required_names = F.lit(list(required))
    column_name = F.col("column_name")
    status = (
        F.when(~F.array_contains(required_names, column_name), "extra")
        .when(F.array_contains("found", column_name), "present")
        .otherwise("missing")
    )
    return (
        headers.withColumn("found", _named_fields().getField("field_name"))
        .withColumn(
            "file_accepted", F.size(F.array_except(required_names, "found")) == 0
        )
        .withColumn("column_name", F.explode(F.array_union(required_names, "found")))
        .select("source_file", "column_name", status.alias("status"), "file_accepted")
    )


def detect_schema_drift(headers: DataFrame) -> DataFrame:
    """Find columns added, removed or retyped between consecutive files, ordered by file name.

    Files without a readable header are skipped. For duplicate column names, the first occurrence is
    used. The unpartitioned window holds only one row per monthly file.
    """

    def find_field(fields_column: str) -> Column:
        return F.get(
            F.filter(
                fields_column, lambda field: field.field_name == F.col("column_name")
            ),
            0,
        )

    file_window = Window.orderBy("source_file")
    column_name = F.explode(
        F.array_union("fields.field_name", "previous_fields.field_name")
    )
    old_field = find_field("previous_fields")
    new_field = find_field("fields")
    change_type = (
        F.when(old_field.isNull(), "added")
        .when(new_field.isNull(), "removed")
        .when(~old_field.field_type.eqNullSafe(new_field.field_type), "retyped")
    )
    return (
        headers.select("source_file", _named_fields().alias("fields"))
        .filter(F.size("fields") > 0)
        .withColumn("previous_file", F.lag("source_file").over(file_window))
        .withColumn("previous_fields", F.lag("fields").over(file_window))
        .filter(F.isnotnull("previous_file"))
        .withColumn("column_name", column_name)
        .select(
            "source_file",
            "column_name",
            "previous_file",
            change_type.alias("change_type"),
            old_field.field_type.alias("old_type"),
            new_field.field_type.alias("new_type"),
        )
        .filter(F.isnotnull("change_type"))
    )


def _named_fields() -> Column:
    fields = F.coalesce("header_fields", F.array())
    return F.filter(fields, lambda field: field.field_name.isNotNull())
