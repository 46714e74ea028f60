"""Registry of built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from meterlake.queries import (
    aggregate_layer,
    analyses,
    audits,
    cleaned_layer,
    predictions,
    raw_layer,
    runs,
    streams,
)

_MODULES = (
    runs,
    raw_layer,
    cleaned_layer,
    aggregate_layer,
    audits,
    analyses,
    predictions,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
