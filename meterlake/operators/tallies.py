"""Exact partial aggregates of trips that can be rolled up to any coarser grouping."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions import exact
from meterlake.functions.columns import ColumnOrName


def compute_partials(
    trips: DataFrame, group_cols: Sequence[ColumnOrName], measures: Iterable[str]
) -> DataFrame:
    """Compute each group's ``trips`` count and a sum state per measure, named after the measure."""
    state_exprs = (exact.sum_state(measure).alias(measure) for measure in measures)
    return trips.groupBy(*group_cols).agg(F.count("*").alias("trips"), *state_exprs)


def merge_expressions(measures: Iterable[str]) -> list[Column]:
    """Return aggregate expressions that merge :func:`compute_partials` rows, preserving the schema."""
    state_exprs = (exact.merged(measure).alias(measure) for measure in measures)
    return [F.sum("trips").alias("trips"), *state_exprs]


def roll_up(
    partials_df: DataFrame, group_cols: Sequence[str], measures: Iterable[str]
) -> DataFrame:
    """Roll up :func:`compute_partials` output to a coarser grouping without rescanning the trips."""
    return partials_df.groupBy(*group_cols).agg(*merge_expressions(measures))


def negate_partials(partials_df: DataFrame, measures: Iterable[str]) -> DataFrame:
    """Negate partial aggregates so that rolling them up with others subtracts their trips."""
    negated_states = {measure: exact.negate_state(measure) for measure in measures}
    return partials_df.withColumns(negated_states | {"trips": -F.col("trips")})
