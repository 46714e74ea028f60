"""Input tables that are made up for the tests, with deliberately corrupted values and payloads.

Values come from short lists, so that ties, repeated keys and exact boundaries are common.
"""

import json
import math
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from meterlake import schema
from meterlake.schema import DROPOFF_TIME, PICKUP_TIME, REQUIRED_COLUMNS, TRIP_COLUMNS

NAN, INF = math.nan, math.inf

_HEADER_TYPE = pa.list_(
    pa.struct({"field_name": pa.string(), "field_type": pa.string()})
)
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "timestamp": pa.timestamp("us", "UTC"),
    "date": pa.date32(),
    "header": _HEADER_TYPE,
}
SCHEMAS = {
    "raw_trips": schema.RAW_DELIVERY_SCHEMA,
    "reissued_trips": schema.RAW_DELIVERY_SCHEMA,
    "trip_corrections": schema.RAW_CORRECTION_SCHEMA,
    "archive_trips": {name.lower(): "string" for name in REQUIRED_COLUMNS}
    | schema.SOURCE_MONTH_SCHEMA,
    "trip_feed": schema.FEED_SCHEMA,
    "zones": {"location_id": "bigint"}
    | dict.fromkeys(["district", "zone_name", "service_zone"], "string"),
    "source_files": {
        "source_file": "string",
        **schema.SOURCE_MONTH_SCHEMA,
        "header_fields": "header",
    },
}

# Timestamps shortly before the epoch, two DST transitions, a new year, the end of a leap day and
# the cutoff for future pickups, followed by three on ordinary Sundays.
_EDGE_CASE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 40),
    datetime(2023, 11, 5, 0, 40),
    datetime(2024, 3, 10, 1, 40),
    datetime(2023, 12, 31, 23, 40),
    datetime(2024, 2, 29, 23, 40),
    datetime(2024, 12, 31, 23, 40),
    datetime(2024, 1, 7, 8, 40),
    datetime(2024, 1, 14, 13, 40),
    datetime(2024, 1, 21, 19, 40),
]
_MONTHS = [(2023, 11), (2023, 12), (2024, 1), (2024, 3)]
_ZONES = [1, 1, 1, 1, 2, 2, 3, 4, 5, 6, 7, 8, 0, 999, None]
_EDGE_CASE_AMOUNTS = [
    None,
    NAN,
    INF,
    -INF,
    0.0,
    -0.0,
    -2.5,
    1.005,
    -1.005,
    0.125,
    12345.67,
    0.0001,
]
_EDGE_CASE_STRINGS = [
    *(
        None,
        "",
        "  ",
        "N/A",
        "NULL",
        "NaN",
        "Infinity",
        "1e3",
        "12,50",
        "$9.80",
        "１２",
        ".5",
        "5.",
    ),
    *(
        "+3",
        "-0.9",
        "007",
        "4294967295",
        "9" * 25,
        "1\n",
        "\t1",
        "1 2",
        "2021-12",
        "1d",
    ),
    *(
        "2021-02-30 08:00:00",
        "2021-10-05 24:00:00",
        "2021-10-05 08:15:00.5",
        "2021-10-5 08:15:00",
    ),
]
_EDGE_CASE_JSON_VALUES = [
    *(None, "7", "", "NaN", True, [1], {"fare_amount": 1}, 2.9, -0.9, 1e3, 2**40, 1e30),
    *(
        "2024-02-30T08:00:00",
        "2024-04-01 08:00:00",
        "2024-04-01T08:00:00Z",
        "2024-04-01T08:00",
    ),
]


def tables(seed=7):
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    raw_trips = _assign_source_months(rng, _generate_trips(rng, 2400))
    return {
        "raw_trips": raw_trips,
        "reissued_trips": _generate_reissue(rng, raw_trips),
        "trip_corrections": _generate_corrections(rng, raw_trips),
        "archive_trips": [
            _stringify_row(rng, row)
            for row in _assign_source_months(rng, _generate_trips(rng, 700))
        ],
        "trip_feed": _generate_feed(rng, _generate_trips(rng, 900)),
        "zones": [
            dict(zip(SCHEMAS["zones"], zone))
            for zone in zip(
                range(1, 8),
                ["Port", "port", "Côte", "Port", None, "Côte ", "Hills"],
                ["Quay", "Quay", None, "Dock", "Moor", "Bay", "Peak"],
                ["Airport", "Core", "Airport", "airport", None, "Outer", "Core"],
            )
        ],
        "source_files": [
            _generate_header(rng, 2019 + month_index // 12, 1 + month_index % 12)
            for month_index in range(24)
        ],
    }


def write(output_dir, rows_by_table):
    """Write each table as one Parquet file and return the directory path."""
    for name, rows in rows_by_table.items():
        write_parquet(output_dir / f"{name}.parquet", SCHEMAS[name], rows)
    return str(output_dir)


def write_parquet(path, columns, rows):
    """Write rows, given as dicts, to a Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(columns, rows), path)


def to_arrow_table(columns, rows):
    """Convert rows, given as dicts, to an Arrow table."""
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}
    )
    return pa.Table.from_pylist(list(rows), arrow_schema)


def _generate_trip(rng):
    def sample_value(typical_values, edge_cases):
        return rng.choice(edge_cases if rng.random() < 0.08 else typical_values)

    step = rng.choice([5, 10, 60, 600])
    pickup = rng.choice(_EDGE_CASE_TIMESTAMPS) + timedelta(
        seconds=1200 + step * rng.randint(-12, 12)
    )
    pickup += timedelta(microseconds=sample_value([0], [1, 500_000, 999_999]))
    duration_seconds = sample_value(
        [60, 61, 300, 600, 1199, 3600], [0, -60, 0.4, 1, 90_000, 400_000]
    )
    row = {
        "vendorid": sample_value([1, 1, 2, 3, 4], [None, 2**40]),
        PICKUP_TIME: pickup,
        DROPOFF_TIME: sample_value(
            [pickup + timedelta(seconds=duration_seconds)],
            [None, pickup + timedelta(hours=2)],
        ),
        "passenger_count": sample_value(
            [1.0, 1.0, 2.0, 8.0], [None, 0.0, 0.9, 8.9, 9.0, NAN, 1e12]
        ),
        "trip_distance": sample_value(
            [0.0, 0.8, 1.0, 2.0, 3.0, 6.99, 7.0, 15.0], _EDGE_CASE_AMOUNTS
        ),
        "ratecodeid": sample_value(
            [1.0, 1.0, 2.0], [None, 99.0, 1.9, 4294967295.0, NAN]
        ),
        "store_and_fwd_flag": sample_value(["N"], [None, "Y", "n", " N", "", "é"]),
        "pulocationid": rng.choice(_ZONES),
        "dolocationid": rng.choice(_ZONES),
        "payment_type": sample_value([1, 1, 1, 2], [None, 0, 3, 4, 5, 6, 7, 2**32 + 1]),
        "fare_amount": sample_value(
            [8.3, 8.3, 10.05, 11.0, 12.35], [500.0, 500.01, *_EDGE_CASE_AMOUNTS[1:]]
        ),
        "tip_amount": sample_value(
            [0.0, 0.55, 1.66, 2.01, 2.2, 2.47, 3.3, 9.0], _EDGE_CASE_AMOUNTS
        ),
    }
    for charge in schema.CHARGE_COLUMNS:
        row.setdefault(charge, sample_value([0.0, 0.0, 0.0, 0.3], _EDGE_CASE_AMOUNTS))
    total_charges = sum(row[charge] or 0 for charge in schema.CHARGE_COLUMNS)
    return row | {
        "total_amount": sample_value(
            [round(total_charges, 2), 12.0], _EDGE_CASE_AMOUNTS
        )
    }


def _generate_trips(rng, count):
    rows = [_generate_trip(rng)]
    while len(rows) < count:
        base_row = rng.choice(rows)
        random_value = rng.random()
        if random_value < 0.08:
            rows.append(base_row)
        elif random_value < 0.25:
            column = rng.choice(list(base_row))
            rows.append(base_row | {column: _generate_trip(rng)[column]})
        elif random_value < 0.35:
            shift = timedelta(seconds=rng.choice([1, 5, 10, 10.000001, 11]))
            rows.append(base_row | {PICKUP_TIME: base_row[PICKUP_TIME] + shift})
        else:
            rows.append(_generate_trip(rng))
    return rows


def _assign_source_months(rng, trips):
    """Assign each trip a random source month. Only December gets null fares and pickup times."""
    rows = []
    for trip in trips:
        year, month = rng.choice(_MONTHS)
        if month == 12 and rng.random() < 0.03:
            trip = trip | {rng.choice(["fare_amount", PICKUP_TIME]): None}
        rows.append(trip | {"source_year": year, "source_month": month})
    return rows


def _generate_reissue(rng, raw_trips):
    december_rows = [row for row in raw_trips if row["source_month"] == 12]
    unchanged_rows = rng.sample(december_rows, len(december_rows) * 3 // 4)
    updated_rows = [row | {"tip_amount": 4.0} for row in december_rows[:30]]
    new_month_rows = [
        row | {"source_year": 2024, "source_month": 2} for row in raw_trips[:40]
    ]
    return unchanged_rows + unchanged_rows[:20] + updated_rows + new_month_rows


def _generate_corrections(rng, raw_trips):
    change_kinds = (
        ["upsert"] * 6
        + ["delete"] * 3
        + [" Upsert ", "DELETE", "delete\t", "", "amend", None]
    )
    rows = []
    for correction_id in rng.sample(range(10_000), 500):
        target = rng.choice(raw_trips[:250])
        key = {"vendorid": target["vendorid"], PICKUP_TIME: target[PICKUP_TIME]}
        rows.append(
            _generate_trip(rng)
            | rng.choice(
                [key, key, target | {"fare_amount": 600.0}, {}, {PICKUP_TIME: None}]
            )
            | {
                "correction_id": correction_id,
                "issued_at": datetime(2024, 4, rng.randint(1, 3)),
                "change_kind": rng.choice(change_kinds),
                "reason_text": rng.choice([None, "meter reset"]),
            }
        )
    # Delete every trip from 1969, which empties a day and a whole month.
    rows_to_delete = [
        row
        for row in raw_trips + rows
        if row[PICKUP_TIME] and row[PICKUP_TIME].year == 1969
    ]
    deletes = [
        row
        | {
            "correction_id": correction_id,
            "issued_at": datetime(2024, 5, 1),
            "change_kind": "delete",
        }
        for correction_id, row in enumerate(rows_to_delete, start=10_000)
    ]
    return rows + deletes + rows[:40]


def _stringify_row(rng, row):
    def format_value(value):
        if rng.random() < 0.04:
            return rng.choice(_EDGE_CASE_STRINGS)
        if isinstance(value, datetime):
            value = value.isoformat(rng.choice(" T"), "seconds")
        return (
            None if value is None else rng.choice(["{}", "{}", " {}  "]).format(value)
        )

    return row | {name: format_value(row[name]) for name in schema.RAW_TRIP_SCHEMA}


def _generate_feed(rng, trips):
    messages = []
    for message_id, trip in enumerate(trips):
        delay = timedelta(seconds=rng.choice([0.25, 60, 3600, 3600.000001, 200_000]))
        received_at = (trip[DROPOFF_TIME] or trip[PICKUP_TIME]).replace(
            microsecond=0
        ) + delay
        payload = _generate_payload(rng, trip)
        messages.append(
            {"message_id": message_id, "received_at": received_at, "payload": payload}
        )
    return messages


def _generate_payload(rng, trip):
    fields = {}
    for column in rng.sample(TRIP_COLUMNS, len(TRIP_COLUMNS)):
        value = trip[column.raw]
        random_value = rng.random()
        if isinstance(value, datetime):
            value = value.isoformat("T", "seconds")
        if random_value < 0.02 or isinstance(value, float) and not math.isfinite(value):
            value = rng.choice(_EDGE_CASE_JSON_VALUES)
        fields[
            column.published.upper() if random_value > 0.997 else column.published
        ] = value
    if rng.random() < 0.1:
        fields["device"] = {"VendorID": 9, "notes": ['"}]', "señal"]}
    text = json.dumps(fields, indent=rng.choice([None, 1]))
    malformed = [
        None,
        "",
        "null",
        "{}",
        "plain words",
        f"[{text}]",
        text[:-1],
        text[:70],
    ]
    with_trailing_content = [
        f"{text} x",
        f"{text}{text}",
        f"{text},{text}",
        f"{text}]",
        f" {text}\n",
    ]
    return rng.choice(malformed + with_trailing_content) if rng.random() < 0.1 else text


def _generate_header(rng, year, month):
    fields = []
    for name in [
        *REQUIRED_COLUMNS,
        *rng.choice([[], ["airport_fee"], ["extra", "Airport_fee"]]),
    ]:
        if rng.random() < 0.04:
            name = rng.choice([None, name.upper(), f"{name} ", f"\ufeff{name}"])
        dtype = rng.choice(["double"] * 8 + ["int", None])
        fields.append({"field_name": name, "field_type": dtype})
    return {
        "source_file": schema.Month(year, month).file_name,
        "source_year": year,
        "source_month": month,
        "header_fields": {3: None, 6: [], 7: [None], 9: [None, *fields[::-1]]}.get(
            month, fields
        ),
    }
