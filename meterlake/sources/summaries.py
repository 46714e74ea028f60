"""Monthly table statistics, cached until the month's files change."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column

from meterlake.schema import Month
from meterlake.sources.tables import Table


def get_monthly_stats(
    table: Table, cache_name: str, metrics: Mapping[str, Column]
) -> dict[Month, dict]:
    """Return the aggregate ``metrics`` for each non-empty month of a month-partitioned table.

    Results are cached in the table's metadata file ``cache_name``. A month is only read if its
    files or the metric names have changed, so rename a metric whenever its definition changes.
    """
    digests = {
        Month(*map(int, values)): digest for values, digest in table.listing().items()
    }
    cache_keys = {month: f"{month} {digest}" for month, digest in digests.items()}
    metadata = table.note(cache_name) or {}
    cache = metadata["months"] if metadata.get("figures") == list(metrics) else {}
    stale_months = [month for month, key in cache_keys.items() if key not in cache]
    if stale_months:
        stats_df = (
            table.read_partitions(stale_months)
            .groupBy(*table.partition_by)
            .agg(*metrics.values())
        )
        for year, month, *values in stats_df.collect():
            cache[cache_keys[year, month]] = dict(zip(metrics, values))
        cache = {key: cache.get(key) for key in cache_keys.values()}
        table.write_note(cache_name, {"figures": list(metrics), "months": cache})
    return {month: cache[key] for month, key in cache_keys.items() if cache[key]}
