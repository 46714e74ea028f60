"""Skew-aware helpers for joining per-group aggregates back onto trips."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions import frames
from meterlake.sources import workspace

# Row limit for broadcast joins, assuming narrow rows of a few numeric columns.
MAX_BROADCAST_ROWS = 1_000_000


def filter_by_keys(
    df: DataFrame,
    other: DataFrame,
    join_key: Sequence[str],
    how: str = "semi",
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Filter ``df`` by the keys in ``other`` using a null-safe semi or anti join.

    ``other`` is scanned twice, to count and to join. If it has at most ``broadcast_rows`` rows, its
    keys are broadcast to avoid shuffling ``df``.
    """
    keys = other.select(*join_key)
    can_broadcast = keys.count() <= broadcast_rows
    return frames.null_safe_join(
        df, F.broadcast(keys) if can_broadcast else keys, join_key, how
    )


def lookup(
    df: DataFrame,
    group_stats: DataFrame,
    join_key: Sequence[str],
    how: str = "inner",
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join each row to its group's aggregates using null-safe key equality.

    ``group_stats`` has one narrow row per key, with the group's row count in ``trips``. If it has at
    most ``broadcast_rows`` rows, it is broadcast to avoid shuffling ``df``.

    Otherwise only the skewed groups are broadcast, and the rest use a shuffle join. A group is
    skewed if it holds more than ``1 / broadcast_rows`` of all trips, which guarantees fewer than
    ``broadcast_rows`` such groups.
    """
    group_stats = workspace.checkpoint(group_stats)
    group_count, total_trips = group_stats.agg(F.count("*"), F.sum("trips")).first()
    if group_count <= broadcast_rows:
        return frames.null_safe_join(df, F.broadcast(group_stats), join_key, how)

    is_skewed = F.col("trips") > total_trips / broadcast_rows
    skewed_groups = F.broadcast(group_stats.filter(is_skewed))
    remaining = frames.null_safe_join(df, skewed_groups, join_key, "anti")
    skewed_joined = frames.null_safe_join(
        df, skewed_groups, join_key, "inner" if how == "left" else how
    )
    return skewed_joined.unionByName(
        frames.null_safe_join(remaining, group_stats.filter(~is_skewed), join_key, how)
    )
