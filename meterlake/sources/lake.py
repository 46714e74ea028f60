"""Table definitions and storage locations for the bronze, silver and gold layers."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

from meterlake import schema
from meterlake.sources import files
from meterlake.sources.tables import Table

LAYERS = ("bronze", "silver", "gold")

_PICKUP_DATE_SCHEMA = {
    "pickup_date": "date",
    "pickup_year": "int",
    "pickup_month": "int",
}

LOAD_HISTORY_SCHEMA = {
    "version": "bigint",
    "operation": "string",
    **schema.SOURCE_MONTH_SCHEMA,
    "source_file": "string",
    "rows_written": "bigint",
    "rows_removed": "bigint",
    "table_rows": "bigint",
    "loaded_at": "timestamp",
}
CLEANED_TRIP_SCHEMA = {
    **schema.TYPED_TRIP_SCHEMA,
    **schema.SOURCE_MONTH_SCHEMA,
    **schema.AUDIT_SCHEMA,
    **schema.DERIVED_SCHEMA,
    "correction_id": "bigint",
    "silver_processed_at": "timestamp",
}
REMOVAL_SUMMARY_SCHEMA = {
    "source_months": "string",
    "bronze_rows": "bigint",
    "negative_fares": "bigint",
    "negative_distance": "bigint",
    "invalid_pickup_time": "bigint",
    "dropoff_before_pickup": "bigint",
    "invalid_passengers": "bigint",
    "total_removed": "bigint",
    "duplicates_removed": "bigint",
    "silver_rows": "bigint",
    "rows_removed": "bigint",
    "removal_rate_pct": "double",
    "cleaned_at": "timestamp",
}
REJECTED_TRIP_SCHEMA = {
    **schema.TYPED_TRIP_SCHEMA,
    **schema.SOURCE_MONTH_SCHEMA,
    "reject_reason": "string",
    "rules_failed": "int",
}
VALID_CORRECTION_SCHEMA = {
    **schema.CORRECTION_SCHEMA,
    "is_deleted": "boolean",
    **schema.TYPED_TRIP_SCHEMA,
    **_PICKUP_DATE_SCHEMA,
}
TRIP_VERSION_SCHEMA = {
    **schema.TYPED_TRIP_SCHEMA,
    **schema.VERSION_SCHEMA,
    **_PICKUP_DATE_SCHEMA,
}
REJECTED_CORRECTION_SCHEMA = {
    **schema.CORRECTION_SCHEMA,
    "change_kind": "string",
    **schema.TYPED_TRIP_SCHEMA,
    "reason_text": "string",
    "reject_reason": "string",
}
CHECK_RESULT_SCHEMA = {
    "check_name": "string",
    "layer": "string",
    "status": "string",
    "metric": "double",
    "threshold": "double",
    "message": "string",
    "checked_at": "timestamp",
}


@dataclass(frozen=True)
class Lake:
    """A data lake with one directory of tables per layer."""

    spark: SparkSession
    bronze: str
    silver: str
    gold: str

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> Lake:
        """Create a lake whose layers are subdirectories of ``root``."""
        return cls(spark, *(files.join(root, layer) for layer in LAYERS))

    @property
    def raw_trips(self) -> Table:
        """All ingested rows, unmodified, with audit columns."""
        path = files.join(self.bronze, "trips")
        return Table(
            self.spark,
            path,
            schema.RAW_DELIVERY_SCHEMA | schema.AUDIT_SCHEMA,
            schema.SOURCE_MONTH_COLUMNS,
        )

    @property
    def loads(self) -> Table:
        """Load history, with one row per completed load of a month into the bronze layer."""
        return Table(self.spark, files.join(self.bronze, "loads"), LOAD_HISTORY_SCHEMA)

    @property
    def cleaned_trips(self) -> Table:
        """Valid trips, deduplicated by business key across months and clustered by pickup date."""
        path = files.join(self.silver, "trips")
        return Table(
            self.spark,
            path,
            CLEANED_TRIP_SCHEMA,
            schema.PICKUP_MONTH_COLUMNS,
            ("pickup_date",),
        )

    @property
    def removals(self) -> Table:
        """Input, removed and output row counts for each cleaning run."""
        return Table(
            self.spark, files.join(self.silver, "removals"), REMOVAL_SUMMARY_SCHEMA
        )

    @property
    def trip_versions(self) -> Table:
        """The version history of every trip, with each version's validity period."""
        path = files.join(self.silver, "trip_versions")
        return replace(self.cleaned_trips, path=path, columns=TRIP_VERSION_SCHEMA)

    @property
    def monthly_cleaned_trips(self) -> Table:
        """Valid trips, deduplicated by business key within each source month.

        The table is partitioned by source month first, so cleaning a month overwrites a single
        directory even if its pickups fall in other months.
        """
        path = files.join(self.silver, "trips_by_source_month")
        partition_columns = schema.SOURCE_MONTH_COLUMNS + schema.PICKUP_MONTH_COLUMNS
        return replace(self.cleaned_trips, path=path, partition_by=partition_columns)

    @property
    def archived_trips(self) -> Table:
        """Archived cleaned trips, with the same schema and partitioning as ``cleaned_trips``."""
        return replace(
            self.cleaned_trips, path=files.join(self.silver, "archived_trips")
        )

    @property
    def rejected_trips(self) -> Table:
        """Rows that failed validation, with the rejection reason."""
        return Table(
            self.spark, files.join(self.silver, "rejected_trips"), REJECTED_TRIP_SCHEMA
        )

    @property
    def corrections(self) -> Table:
        """The valid corrections received so far."""
        path = files.join(self.silver, "corrections")
        return Table(
            self.spark, path, VALID_CORRECTION_SCHEMA, schema.PICKUP_MONTH_COLUMNS
        )

    @property
    def rejected_corrections(self) -> Table:
        """Corrections that could not be applied, with the rejection reason."""
        path = files.join(self.silver, "rejected_corrections")
        return Table(self.spark, path, REJECTED_CORRECTION_SCHEMA)

    def aggregate(self, name: str) -> Table:
        """Return the gold aggregate table with the given name."""
        return Table(
            self.spark, files.join(self.gold, name), schema.AGGREGATE_SCHEMAS[name]
        )

    def monthly_tallies(self, name: str, columns: Mapping[str, str]) -> Table:
        """Return a table of partial aggregates per pickup month, used to roll up the gold tables."""
        path = files.join(self.gold, "monthly_tallies", name)
        return Table(self.spark, path, columns, schema.PICKUP_MONTH_COLUMNS)

    def check_results(self, layer: str) -> Table:
        """Return the table with the full history of a layer's data quality check results."""
        return Table(
            self.spark,
            files.join(getattr(self, layer), "check_results"),
            CHECK_RESULT_SCHEMA,
        )
