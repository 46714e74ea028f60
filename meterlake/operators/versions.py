"""Trip version history (SCD Type 2): each cleaned row and its corrections, with validity intervals."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions import clock, frames
from meterlake.functions.columns import is_false_or_null
from meterlake.schema import PICKUP_MONTH_COLUMNS, TRIP_KEY, TYPED_TRIP_SCHEMA


def create_initial_versions(cleaned_df: DataFrame) -> DataFrame:
    """Create version 1 of each cleaned trip, with an unbounded validity interval."""
    null_timestamp = F.lit(None).cast("timestamp_ntz")
    return cleaned_df.select(
        *TYPED_TRIP_SCHEMA, "pickup_date", *PICKUP_MONTH_COLUMNS
    ).withColumns(
        {
            "change_kind": F.lit("original"),
            "correction_id": F.lit(None).cast("bigint"),
            "valid_from": null_timestamp,
            "version_no": F.lit(1),
            "valid_to": null_timestamp,
        }
    )


def add_correction_versions(
    versions_df: DataFrame, valid_corrections_df: DataFrame
) -> DataFrame:
    """Insert valid corrections into the version history. Already recorded corrections are no-ops.

    Only the versions of corrected trips are renumbered.
    """
    change_kind = F.when(F.col("is_deleted"), "delete").otherwise("upsert")
    incoming_df = valid_corrections_df.withColumn("change_kind", change_kind).drop(
        "is_deleted"
    )
    corrected_keys_df = valid_corrections_df.select(*TRIP_KEY).distinct()
    affected_df = frames.null_safe_join(
        versions_df, corrected_keys_df, TRIP_KEY, "semi"
    )
    unaffected_df = frames.null_safe_join(
        versions_df, corrected_keys_df, TRIP_KEY, "anti"
    )
    combined_df = frames.union_by_name(
        [affected_df, incoming_df.withColumnRenamed("issued_at", "valid_from")]
    )
    return unaffected_df.unionByName(
        _sequence_versions(combined_df.dropDuplicates([*TRIP_KEY, "correction_id"]))
    )


def as_of(versions_df: DataFrame, timestamp: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the trips, with all corrections issued by ``timestamp``."""
    snapshot_time = clock.timestamp_lit(timestamp)
    is_effective = is_false_or_null(
        F.col("valid_from") > snapshot_time
    ) & is_false_or_null(F.col("valid_to") <= snapshot_time)
    return versions_df.filter(is_effective & (F.col("change_kind") != "delete"))


def _sequence_versions(versions_df: DataFrame) -> DataFrame:
    """Number each trip's versions and set ``valid_to`` to the next version's ``valid_from``.

    A stuck clock can create a hot key with any number of corrections. To limit skew, versions are
    ordered within their hour of issue, and the per-trip window sees only one row per hour.
    """
    partition_cols = [*TRIP_KEY, "hour"]
    versions_df = versions_df.withColumn(
        "hour", clock.period_index("valid_from", clock.HOUR)
    )
    trip_window = Window.partitionBy(*TRIP_KEY).orderBy("hour")
    hour_offsets_df = (
        versions_df.groupBy(*partition_cols)
        .agg(F.count("*").alias("versions"), F.min("valid_from").alias("start"))
        .select(
            *partition_cols,
            (F.sum("versions").over(trip_window) - F.col("versions")).alias("earlier"),
            F.lead("start").over(trip_window).alias("next_start"),
        )
    )
    hour_window = Window.partitionBy(*partition_cols).orderBy(
        "valid_from", "correction_id"
    )
    version_exprs = {
        "version_no": (F.col("earlier") + F.row_number().over(hour_window)).cast("int"),
        "valid_to": F.coalesce(F.lead("valid_from").over(hour_window), "next_start"),
    }
    sequenced_df = frames.null_safe_join(
        versions_df, hour_offsets_df, partition_cols, "inner"
    ).withColumns(version_exprs)
    return sequenced_df.drop("hour", "earlier", "next_start")
