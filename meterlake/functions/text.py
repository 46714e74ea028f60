"""Strict parsers for numbers and timestamps in string columns.

Spark's casts are lenient: they accept ``1e3``, ``NaN``, ``2021-12`` and many other formats. Each
parser here accepts a single format and returns null for anything else, without failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlake.functions import exact

_NUMBER_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def number(text: Column, data_type: str) -> Column:
    """Parse a plain decimal string as ``double``, or truncate it to ``int`` or ``bigint``."""
    if data_type == "double":
        value = exact.finite_or_null(text.try_cast(data_type))
    else:
        value = F.substring_index(text, ".", 1).try_cast(data_type)
    return F.when(_full_match(text, _NUMBER_PATTERN), value)


def parse_timestamp_ntz(text: Column, separators: str) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS``, returning null for invalid dates.

    The date and time must be separated by one of the characters in ``separators``.
    """
    pattern = f"{_DATE_PATTERN}[{separators}]{_TIME_PATTERN}"
    return F.when(_full_match(text, pattern), text.try_cast("timestamp_ntz"))


def matches_word(text: Column, word: str) -> Column:
    """Check whether the text matches ``word``, ignoring ASCII case and surrounding spaces."""
    return _full_match(text, f" *(?i:{word}) *")


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")
