"""Arithmetic on ``timestamp_ntz`` values that is independent of the session time zone.

``date_trunc`` and ``timestampdiff`` first convert a ``timestamp_ntz`` to the session time zone,
which shifts timestamps around a DST transition. These functions avoid that conversion.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlake.functions.columns import ColumnOrName, as_column, div

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# A midnight origin earlier than any real timestamp keeps offsets positive, so integer division
# always rounds down.
_ORIGIN = datetime.min


def timestamp_lit(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. ``lit`` would apply Python's local time zone."""
    return F.to_timestamp_ntz(F.lit(timestamp.isoformat()))


def interval_lit(duration: timedelta) -> Column:
    """Return an interval literal for the duration."""
    return F.expr(f"INTERVAL {duration // MICROSECOND} MICROSECONDS")


def period_index(timestamp: ColumnOrName, period: timedelta) -> Column:
    """Return the index of the fixed-length period that contains the timestamp."""
    return div(as_column(timestamp) - timestamp_lit(_ORIGIN), interval_lit(period))


def floor_to_period(timestamp: ColumnOrName, period: timedelta) -> Column:
    """Round the timestamp down to the start of its fixed-length period."""
    return timestamp_lit(_ORIGIN) + interval_lit(period) * period_index(
        timestamp, period
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return div(as_column(end) - as_column(start), interval_lit(MICROSECOND)) / (
        SECOND / MICROSECOND
    )


def whole_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, after truncating both to whole seconds."""
    return period_index(end, SECOND) - period_index(start, SECOND)


def month_index(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Return an index that increases by one with each calendar month."""
    return as_column(year).cast("bigint") * 12 + as_column(month)


def month_label(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Format the year and month as ``YYYY-MM``."""
    return F.concat(year, F.lit("-"), F.lpad(month, 2, "0"))
