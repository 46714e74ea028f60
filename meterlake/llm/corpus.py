"""Shared helpers for operators on document tables with ``doc_id`` and ``text`` columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Identifies a document even when ids are null or duplicated. Only identical rows share a key.
KEY_COLUMNS = ["key_id", "key_hash"]


def text(column: str = "text") -> Column:
    """Return the document text, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def key_columns() -> list[Column]:
    """Return the expressions for :data:`KEY_COLUMNS`, which are never null."""
    key_id = F.coalesce(F.col("doc_id").cast("bigint"), F.crc32(text()))
    return [
        key_id.alias(KEY_COLUMNS[0]),
        F.xxhash64(text(), F.isnull("doc_id")).alias(KEY_COLUMNS[1]),
    ]


def unpack_row(df: DataFrame, result_columns: Mapping[str, Column]) -> DataFrame:
    """Expand the ``row`` struct into columns, adding or overwriting those in ``result_columns``.

    Operators wrap their input in this struct to avoid name collisions with their own columns.
    """
    row = F.col("row")
    for name, column in result_columns.items():
        row = row.withField(name, column)
    return df.select(row.alias("row")).select("row.*")


def most_frequent(counts: DataFrame, count_column: str, limit: int) -> DataFrame:
    """Return at most ``limit`` rows with the highest counts.

    The cutoff comes from a histogram of a few hundred logarithmic bins, which avoids a global sort.
    """
    log_bin = F.floor(8 * F.log2(count_column))
    min_bin, total_rows = float("inf"), 0
    for bin_id, num_rows in sorted(
        counts.groupBy(log_bin).count().collect(), reverse=True
    ):
        total_rows += num_rows
        if total_rows > limit:
            break
        min_bin = bin_id
    return counts.filter(log_bin >= min_bin)
