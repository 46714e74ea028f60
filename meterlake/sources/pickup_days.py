"""Filter large tables by pickup date.

Bad timestamps can produce many distinct dates, so the dates are not collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.schema import Month
from meterlake.sources import workspace
from meterlake.sources.tables import Table


def of(df: DataFrame) -> DataFrame:
    """Return the distinct ``pickup_date`` values, checkpointed to avoid recomputation."""
    return workspace.checkpoint(df.select("pickup_date").distinct())


def months(df: DataFrame) -> set[Month]:
    """Collect the distinct pickup months."""
    months_df = df.select(F.year("pickup_date"), F.month("pickup_date")).distinct()
    return {Month(*row) for row in months_df.collect()}


def join(df: DataFrame, dates_df: DataFrame, how: str) -> DataFrame:
    """Keep (``semi``) or exclude (``anti``) the rows whose pickup date is in ``dates_df``.

    The dates are safe to broadcast: even two thousand years have fewer than a million days.
    """
    return df.join(F.broadcast(dates_df), "pickup_date", how).select(*df.columns)


def read(table: Table, dates_df: DataFrame) -> DataFrame:
    """Read the rows for the given pickup dates from a table partitioned by pickup month."""
    return join(table.read_partitions(months(dates_df)), dates_df, "semi")
