"""Build state of the silver table: its inputs and any months with incomplete rewrites."""

from __future__ import annotations

import dataclasses
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import datetime
from typing import NamedTuple

from meterlake.operators.cleaning import Rules
from meterlake.schema import Month
from meterlake.sources.lake import Lake
from meterlake.sources.tables import IncompleteTableError, Table


class BuildState(NamedTuple):
    """State of a silver table built from the first ``loads`` load history entries using ``rules``.

    The ``unsettled`` pickup months are the exception: their rewrite has started but not completed.
    ``filings`` holds the (source month, pickup month) pairs that existed at build time.
    """

    loads: int
    rules: Rules
    filings: frozenset[tuple[Month, Month]]
    unsettled: frozenset[Month] = frozenset()


def last(lake: Lake) -> BuildState | None:
    """Return the saved build state, or ``None`` if it is missing or the table was since replaced."""
    metadata = lake.cleaned_trips.note("build")
    if metadata is None or metadata["edition"] != lake.cleaned_trips.edition():
        return None
    return BuildState(
        metadata["loads"],
        Rules(datetime.fromisoformat(metadata["as_of"]), **metadata["limits"]),
        frozenset(
            (Month(*source), Month(*pickup)) for source, pickup in metadata["filings"]
        ),
        frozenset(Month(*month) for month in metadata["unsettled"]),
    )


def save_state(lake: Lake, state: BuildState) -> None:
    """Overwrite the saved build state. The rules must specify a fixed ``as_of``."""
    limits = dataclasses.asdict(state.rules)
    metadata = {
        "edition": lake.cleaned_trips.require_complete().edition(),
        "loads": state.loads,
        "as_of": limits.pop("as_of").isoformat(),
        "limits": limits,
        "filings": sorted(state.filings),
        "unsettled": sorted(state.unsettled),
    }
    lake.cleaned_trips.write_note("build", metadata)


def require_complete_silver(lake: Lake) -> Table:
    """Return the silver table, raising if a partition rewrite is in progress or was interrupted."""
    table = lake.cleaned_trips.require_complete()
    state = last(lake)
    if state is not None and state.unsettled:
        months = ", ".join(map(str, sorted(state.unsettled)))
        raise IncompleteTableError(
            f"the rewriting of {months} at {table.path} has not ended"
        )
    return table


@contextmanager
def rewriting(
    lake: Lake, months: Collection[Month], result: BuildState | None = None
) -> Iterator[None]:
    """Mark ``months`` as ``unsettled`` during a rewrite, then save ``result`` as the build state.

    Partitions are swapped one at a time. If the job fails midway, the marker makes the next refresh
    rebuild those months from the bronze layer. The previous state is restored if ``result`` is
    omitted or a failure changed no files. No state is saved for a table that had none.
    """
    previous_state = last(lake)
    if previous_state is None:
        yield
        return
    listing_before = lake.cleaned_trips.listing()
    save_state(
        lake, previous_state._replace(unsettled=previous_state.unsettled.union(months))
    )
    try:
        yield
    except Exception:
        if lake.cleaned_trips.listing() == listing_before:
            save_state(lake, previous_state)
        raise
    save_state(lake, result or previous_state)
