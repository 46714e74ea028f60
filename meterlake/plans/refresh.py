"""Incrementally refresh the silver and gold layers from their upstream layers."""

from __future__ import annotations

import dataclasses
from collections.abc import Collection
from datetime import datetime

from pyspark.sql import functions as F

from meterlake.functions import clock
from meterlake.operators import aggregates, cleaning
from meterlake.operators.cleaning import Rules
from meterlake.plans import bronze, builds, corrections, gold, history, parallel, silver
from meterlake.plans.builds import BuildState
from meterlake.schema import PICKUP_TIME, PICKUP_MONTH_COLUMNS, Month
from meterlake.sources import pickup_days
from meterlake.sources.lake import Lake


def refresh_silver(lake: Lake, rules: Rules, whole: bool = False) -> set[Month] | None:
    """Refresh the silver table to match a full rebuild from bronze with corrections applied.

    Rewrites and returns only the pickup months that new loads, a changed ``as_of`` or an
    interrupted job can affect. Runs a full rebuild and returns ``None`` if ``whole`` is set, a rule
    has changed, or the build state or load history is missing. In both cases, removal counts for
    the newly processed raw rows are appended to ``lake.removals``.
    """
    rules = dataclasses.replace(rules, as_of=rules.as_of or datetime.now())
    loads = bronze.read_load_history(lake)
    target_state = BuildState(len(loads), rules, bronze.filings(lake))
    last_state = None if whole else builds.last(lake)
    if last_state is None or not _can_refresh_incrementally(last_state, target_state):
        silver.rebuild(lake, rules)
        _reapply_corrections(lake, rules, None)
        builds.save_state(lake, target_state)
        return None
    if last_state == target_state:
        return set()

    loaded_months = {load.month for load in loads[last_state.loads :]}
    stale_months = (
        _get_affected_pickup_months(last_state, loaded_months)
        | _get_months_between_cutoffs(lake, last_state, rules)
        | last_state.unsettled
    )
    merge_months = (
        _get_affected_pickup_months(target_state, loaded_months) - stale_months
    )
    with builds.rewriting(lake, stale_months | merge_months, target_state):
        if stale_months:
            silver.rebuild_months(lake, stale_months, rules)
        if merge_months:
            silver.merge_source_months(lake, merge_months, loaded_months, rules)
        if loaded_months:
            silver.audit_removals(
                lake, loaded_months, stale_months | merge_months, rules
            )
        if stale_months | merge_months:
            _reapply_corrections(lake, rules, stale_months | merge_months)
    return stale_months | merge_months


def refresh_gold(lake: Lake) -> set[Month]:
    """Refresh the five gold tables to match a full rebuild from the silver table.

    The tables are rolled up from partial aggregates stored per pickup month. Only months whose
    silver files have changed are recomputed, and those months are returned. File digests are saved
    after the partial aggregates, so an interrupted refresh is safe to rerun.
    """
    silver_table = builds.require_complete_silver(lake)
    current_digests = {
        (*map(int, month), digest) for month, digest in silver_table.listing().items()
    }
    scan_groups = aggregates.group_tables_by_scan(aggregates.ALL_AGGREGATES)

    def refresh_scan_group(name: str) -> set[Month]:
        metadata = lake.monthly_tallies(name, {}).note("tallied") or {"files": []}
        previous_digests = set(map(tuple, metadata["files"]))
        changed_months = {
            Month(year, month) for year, month, _ in current_digests ^ previous_digests
        }
        trips = cleaning.exclude_outliers(silver_table.read_partitions(changed_months))
        partials_df = aggregates.compute_shared_partials(
            trips, scan_groups[name], also_by=PICKUP_MONTH_COLUMNS
        )
        partials_table = lake.monthly_tallies(name, dict(partials_df.dtypes))
        partials_table.replace_partitions(partials_df, changed_months)
        partials_table.write_note("tallied", {"files": sorted(current_digests)})
        all_partials_df = partials_table.read_partitions(
            (year, month) for year, month, _ in current_digests
        )
        gold.write_from_partials(lake, all_partials_df, scan_groups[name])
        return changed_months

    return set().union(*parallel.for_each(lake.spark, refresh_scan_group, scan_groups))


def _reapply_corrections(lake: Lake, rules: Rules, months: set[Month] | None) -> None:
    """Reapply corrections to the rewritten months and rebuild their version history, if any."""
    corrections.reapply(lake, rules, months)
    if lake.trip_versions.is_complete():
        history.rebuild(lake, rules, months)


def _can_refresh_incrementally(
    last_state: BuildState, target_state: BuildState
) -> bool:
    rules_unchanged = (
        dataclasses.replace(last_state.rules, as_of=target_state.rules.as_of)
        == target_state.rules
    )
    return rules_unchanged and 0 < last_state.loads <= target_state.loads


def _get_affected_pickup_months(
    state: BuildState, source_months: Collection[Month]
) -> set[Month]:
    """Return the pickup months that the source months can contribute trips to in this build."""
    cutoff_month = Month.of(state.rules.as_of)
    return {
        pickup
        for source, pickup in state.filings
        if source in source_months and pickup <= cutoff_month
    }


def _get_months_between_cutoffs(
    lake: Lake, last_state: BuildState, rules: Rules
) -> set[Month]:
    """Return the months with a pickup between the previous and current ``as_of`` cutoffs.

    Reads only the source partitions that can contain such pickups.
    """
    if last_state.rules.as_of == rules.as_of:
        return set()
    start, end = sorted([last_state.rules.as_of, rules.as_of])
    start_month = Month.of(start)
    end_month = Month.of(end)
    source_months = {
        source
        for source, pickup in last_state.filings
        if start_month <= pickup <= end_month
    }
    pickup_filter = F.col(PICKUP_TIME).between(
        clock.timestamp_lit(start), clock.timestamp_lit(end)
    )
    raw_df = lake.raw_trips.read_partitions(source_months).filter(pickup_filter)
    return pickup_days.months(raw_df.withColumns(cleaning.pickup_date_parts()))
