"""Column names, data types and code mappings for trip records in each layer."""

from __future__ import annotations

import re
from collections.abc import Mapping
from datetime import date
from typing import NamedTuple


class TripColumn(NamedTuple):
    """A trip column's name and type in the source files and in the silver layer."""

    published: str
    raw_type: str
    name: str
    type: str
    required: bool = True

    @property
    def raw(self) -> str:
        """The bronze column name, which is the source name in lowercase."""
        return self.published.lower()


# The columns of a monthly file, in source order.
TRIP_COLUMNS = (
    TripColumn("VendorID", "bigint", "vendor_id", "bigint"),
    TripColumn(
        "tpep_pickup_datetime", "timestamp_ntz", "tpep_pickup_datetime", "timestamp_ntz"
    ),
    TripColumn(
        "tpep_dropoff_datetime",
        "timestamp_ntz",
        "tpep_dropoff_datetime",
        "timestamp_ntz",
    ),
    TripColumn("passenger_count", "double", "passenger_count", "int"),
    TripColumn("trip_distance", "double", "trip_distance", "double"),
    TripColumn("RatecodeID", "double", "rate_code_id", "int"),
    TripColumn("store_and_fwd_flag", "string", "store_and_fwd_flag", "string"),
    TripColumn("PULocationID", "bigint", "pickup_location_id", "bigint"),
    TripColumn("DOLocationID", "bigint", "dropoff_location_id", "bigint"),
    TripColumn("payment_type", "bigint", "payment_type", "int"),
    TripColumn("fare_amount", "double", "fare_amount", "double"),
    TripColumn("extra", "double", "extra", "double"),
    TripColumn("mta_tax", "double", "mta_tax", "double"),
    TripColumn("tip_amount", "double", "tip_amount", "double"),
    TripColumn("tolls_amount", "double", "tolls_amount", "double"),
    TripColumn("improvement_surcharge", "double", "improvement_surcharge", "double"),
    TripColumn("total_amount", "double", "total_amount", "double"),
    TripColumn("congestion_surcharge", "double", "congestion_surcharge", "double"),
    TripColumn("airport_fee", "double", "airport_fee", "double", required=False),
)

REQUIRED_COLUMNS = tuple(column.published for column in TRIP_COLUMNS if column.required)

PICKUP_TIME = "tpep_pickup_datetime"
DROPOFF_TIME = "tpep_dropoff_datetime"

# The business key of a trip. Pickup time comes first because it is nearly unique, which lets Spark
# resolve almost every sort comparison on the leading column alone.
TRIP_KEY = (PICKUP_TIME, "vendor_id")
ROUTE_KEY = ("pickup_location_id", "dropoff_location_id")
SOURCE_MONTH_COLUMNS = ("source_year", "source_month")
PICKUP_MONTH_COLUMNS = ("pickup_year", "pickup_month")

# The charges that should add up to total_amount.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)

# Payment codes and their labels. Any other code has no label.
PAYMENT_LABELS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
CARD_PAYMENT = 1

# Day names, keyed by Spark's dayofweek value.
DAY_NAMES = {
    1: "Sunday",
    2: "Monday",
    3: "Tuesday",
    4: "Wednesday",
    5: "Thursday",
    6: "Friday",
    7: "Saturday",
}
WEEKEND_DAYS = (1, 7)

# The service_zone that marks a zone as an airport.
AIRPORT = "Airport"

# A monthly file is named <prefix>YYYY-MM<suffix>.
FILE_PREFIX = "yellow_tripdata_"
FILE_SUFFIX = ".parquet"

RAW_TRIP_SCHEMA = {column.raw: column.raw_type for column in TRIP_COLUMNS}
TYPED_TRIP_SCHEMA = {column.name: column.type for column in TRIP_COLUMNS}
SOURCE_MONTH_SCHEMA = dict.fromkeys(SOURCE_MONTH_COLUMNS, "int")
AUDIT_SCHEMA = {"ingested_at": "timestamp", "source_file": "string"}
DERIVED_SCHEMA = {
    "trip_duration_minutes": "double",
    "fare_per_mile": "double",
    "pickup_date": "date",
    "pickup_hour": "int",
    "pickup_dow": "int",
    "pickup_month": "int",
    "pickup_year": "int",
    "payment_type_label": "string",
    "is_outlier": "boolean",
}

RAW_DELIVERY_SCHEMA = RAW_TRIP_SCHEMA | SOURCE_MONTH_SCHEMA
MESSAGE_SCHEMA = {"message_id": "bigint", "received_at": "timestamp_ntz"}
FEED_SCHEMA = MESSAGE_SCHEMA | {"payload": "string"}
CORRECTION_SCHEMA = {"correction_id": "bigint", "issued_at": "timestamp_ntz"}
RAW_CORRECTION_SCHEMA = (
    CORRECTION_SCHEMA
    | {"change_kind": "string"}
    | RAW_TRIP_SCHEMA
    | {"reason_text": "string"}
)
VERSION_SCHEMA = {
    "version_no": "int",
    "change_kind": "string",
    "correction_id": "bigint",
    "valid_from": "timestamp_ntz",
    "valid_to": "timestamp_ntz",
}

# The schemas of the five gold aggregate tables.
AGGREGATE_SCHEMAS = {
    "daily_revenue": {
        "pickup_date": "date",
        "total_trips": "bigint",
        "total_fare_revenue": "double",
        "total_revenue": "double",
        "total_tips": "double",
        "avg_fare": "double",
        "avg_distance_miles": "double",
        "avg_duration_minutes": "double",
        "avg_passengers": "double",
    },
    "hourly_patterns": {
        "pickup_hour": "int",
        "pickup_dow": "int",
        "total_trips": "bigint",
        "avg_fare": "double",
        "avg_distance": "double",
        "avg_duration": "double",
        "day_of_week_label": "string",
    },
    "payment_analysis": {
        "payment_type_label": "string",
        "trip_count": "bigint",
        "total_revenue": "double",
        "avg_fare": "double",
        "avg_tip": "double",
        "tip_rate_pct": "double",
        "share_of_trips_pct": "double",
    },
    "top_routes": {
        "pickup_location_id": "bigint",
        "dropoff_location_id": "bigint",
        "trip_count": "bigint",
        "avg_fare": "double",
        "avg_distance": "double",
        "avg_tip": "double",
    },
    "distance_bands": {
        "distance_band": "string",
        "trip_count": "bigint",
        "avg_fare": "double",
        "avg_tip": "double",
        "avg_duration_min": "double",
        "share_pct": "double",
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a Spark DDL schema string from a mapping of column names to types."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


class Month(NamedTuple):
    """A calendar month, such as the source month of a monthly file."""

    year: int
    month: int

    @classmethod
    def parse(cls, text: str) -> Month:
        """Parse a ``YYYY-MM`` string."""
        match = re.fullmatch(r"([0-9]{4})-(0[1-9]|1[0-2])", text)
        if match is None:
            raise ValueError(f"{text!r} is not a month in the form YYYY-MM")
        return cls(int(match[1]), int(match[2]))

    @classmethod
    def of(cls, day: date) -> Month:
        """Return the month containing a date or datetime."""
        return cls(day.year, day.month)

    @property
    def file_name(self) -> str:
        """The source file name for this month's trips."""
        return f"{FILE_PREFIX}{self}{FILE_SUFFIX}"

    def __str__(self) -> str:
        return f"{self.year}-{self.month:02d}"
