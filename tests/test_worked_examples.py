"""Query tests on small synthetic inputs with hand-computed results. Each covers a boundary case."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from typing import NamedTuple

import pytest

from meterlake.queries.catalog import QUERIES
from meterlake.schema import DROPOFF_TIME, PICKUP_TIME, REQUIRED_COLUMNS
from tests import awkward
from tests.support import assert_same_rows, message, trip

NINE = datetime(2024, 1, 15, 9)
JANUARY = date(2024, 1, 1)
ZONES = [
    {
        "location_id": 10,
        "district": "North",
        "zone_name": "Quay",
        "service_zone": "Core",
    },
    {
        "location_id": 20,
        "district": "South",
        "zone_name": "Field",
        "service_zone": "Airport",
    },
    {"location_id": 30, "district": None, "zone_name": "Marsh", "service_zone": None},
]


class Example(NamedTuple):
    """Query input (raw trips or tables by name) and the rows expected after the ``shown`` filter."""

    given: list | dict
    expected: list
    shown: str = "true"


def fleet(*overrides):
    """Build one trip per dict of overrides, each with a distinct vendor ID to avoid duplicate keys."""
    return [
        trip(**{"vendorid": vendor_id} | override)
        for vendor_id, override in enumerate(overrides)
    ]


def make_route_trips(route_counts):
    """Build the given number of trips for each (pickup, dropoff) route."""
    routes = (route for route, count in route_counts.items() for _ in range(count))
    return fleet(
        *(
            {"pulocationid": pickup, "dolocationid": dropoff}
            for pickup, dropoff in routes
        )
    )


def make_source_file_row(file_name, *fields):
    """Build a ``source_files`` row from (column name, data type) pairs."""
    header = [
        {"field_name": name, "field_type": data_type} for name, data_type in fields
    ]
    return {
        "source_file": file_name,
        "source_year": 2024,
        "source_month": 1,
        "header_fields": header,
    }


def make_delayed_message(number, delay_seconds):
    """Build a feed message received ``delay_seconds`` after the trip's dropoff."""
    return message(number, trip()) | {
        "received_at": trip()[DROPOFF_TIME] + timedelta(seconds=delay_seconds)
    }


ZONE_EXAMPLES = {
    # Zones missing from the lookup or lacking a district are grouped under null; 24.005 rounds up.
    "district_flows": Example(
        fleet(
            {},
            {"dolocationid": 30, "minutes": 10},
            {"dolocationid": 99, "total_amount": 12.005},
        ),
        [
            ("North", "South", 1, 12.0, 15.0, 33.33),
            ("North", None, 2, 24.01, 12.5, 66.67),
        ],
    ),
    # A null district in the data is distinguished from the null in a subtotal row.
    "district_revenue_cube": Example(
        fleet({}, {"pulocationid": 99, "fare_amount": 10.01}),
        [
            (1, JANUARY, "North", None, 1, 12.0, 2.0, 10.0),
            (1, JANUARY, None, None, 1, 12.0, 2.0, 10.01),
            (3, JANUARY, None, None, 2, 24.0, 4.0, 10.01),
            (6, None, None, "Credit card", 2, 24.0, 4.0, 10.01),
        ],
        "rolled_up IN (1, 3, 6)",
    ),
    # A dropoff after midnight counts in hour 0. A pickup still counts if the dropoff zone is null.
    "zone_net_flow": Example(
        fleet(
            {"pickup": "2024-01-15 23:50", "dolocationid": 10}, {"dolocationid": None}
        ),
        [
            (10, 0, "Quay", 0, 1, 1, 1),
            (10, 9, "Quay", 1, 0, -1, 0),
            (10, 23, "Quay", 1, 0, -1, -1),
        ],
    ),
    # Growth is computed across a year boundary but not an empty month. Tied revenues share a rank.
    "zone_revenue_trend": Example(
        fleet(
            {"pickup": "2023-12-31", "total_amount": 8.0},
            {},
            {"pulocationid": None},
            {"pickup": "2024-03-01"},
        ),
        [
            (10, 2023, 12, 1, 8.0, 8.0, None, 1),
            (10, 2024, 1, 1, 12.0, 20.0, 0.5, 1),
            (None, 2024, 1, 1, 12.0, 12.0, None, 1),
            (10, 2024, 3, 1, 12.0, 32.0, None, 1),
        ],
    ),
    # A trip within the airport zone counts as "from" in its pickup hour and "to" in its dropoff hour.
    "airport_traffic": Example(
        fleet({"pulocationid": 20, "minutes": 60}, {"dolocationid": 10}),
        [
            (20, "from", 9, "Field", 1, 10.0, 60.0),
            (20, "to", 10, "Field", 1, 10.0, 60.0),
        ],
    ),
    # With ten trips, the median is the fifth value and the 90th percentile is the ninth.
    "route_travel_times": Example(
        fleet(*({"minutes": minutes} for minutes in range(1, 11))),
        [(10, 20, 10, 5.0, 9.0, 60 * 20 / 55)],
    ),
    # Three of 1,500 trips are exactly 0.2 percent, and one is below 0.1 percent.
    "approx_heavy_routes": Example(
        make_route_trips({(1, 1): 1496, (1, 2): 3, (2, 1): 1, (None, 1): 9}),
        [(1, 1, 1496, 1500), (1, 2, 3, 1500)],
    ),
}

DEMAND_EXAMPLES = {
    # A trip still running from the previous day counts. Back-to-back trips do not overlap.
    "peak_concurrent_trips": Example(
        fleet(
            {"pickup": "2024-01-14 23:00", "minutes": 700},
            {},
            {"pickup": "2024-01-15 09:15"},
        ),
        [
            (date(2024, 1, 14), 1, 1, datetime(2024, 1, 14, 23)),
            (NINE.date(), 2, 2, NINE),
        ],
    ),
    # Waits of 0 and exactly 3600 seconds are matched; a wait of 3601 seconds is not.
    "dropoff_to_next_pickup": Example(
        fleet(
            {"minutes": 75},
            {"minutes": 15},
            {DROPOFF_TIME: datetime(2024, 1, 15, 9, 14, 59)},
            {"pickup": "2024-01-15 10:15", "pulocationid": 20, "dolocationid": None},
        ),
        [(20, 9, 2, 1, 3600.0), (20, 10, 1, 1, 0.0)],
    ),
    # Five trips on one of three Mondays are exactly 3x the mean. Four are below the minimum count.
    "surge_hours": Example(
        make_route_trips({(10, 1): 5, (20, 1): 4})
        + [trip("2024-01-01"), trip("2024-01-08")],
        [(10, NINE, 5, 5 / 3, 3.0)],
    ),
    # Ties are broken by day of week (Sunday first), then by the earlier hour.
    "busiest_slots": Example(
        fleet(
            {},
            {},
            {"pickup": "2024-01-14 23:00"},
            *({"pickup": NINE.replace(hour=hour)} for hour in range(4)),
        ),
        [
            (1, 2, 9, "Monday", 2, 10.0, 2.0, 15.0),
            (2, 1, 23, "Sunday", 1, 10.0, 2.0, 15.0),
            *((3 + hour, 2, hour, "Monday", 1, 10.0, 2.0, 15.0) for hour in range(3)),
        ],
    ),
    # Tied routes share a rank, and the next rank is skipped.
    "routes_ranked": Example(
        make_route_trips({(1, 1): 2, (1, 2): 2, (1, 3): 1, (None, 1): 1}),
        [
            (1, 1, 2, 10.0, 2.0, 2.0, 1),
            (1, 2, 2, 10.0, 2.0, 2.0, 1),
            (1, 3, 1, 10.0, 2.0, 2.0, 3),
            (None, 1, 1, 10.0, 2.0, 2.0, 1),
        ],
    ),
    # A zone's runner-up is excluded at any volume. The top-five limit breaks ties by ID, nulls first.
    "top_destination_per_zone": Example(
        make_route_trips(
            {
                (1, 1): 3,
                (1, 2): 3,
                (1, 3): 2,
                (2, 1): 1,
                (3, 1): 1,
                (4, 1): 1,
                (None, 1): 1,
            }
        ),
        [
            (*route, 10.0, 2.0, 2.0)
            for route in [(1, 1, 3), (1, 2, 3), (None, 1, 1), (2, 1, 1), (3, 1, 1)]
        ],
    ),
}

MONEY_EXAMPLES = {
    # 1.14 is exactly 20 percent of 5.70, although floating-point division gives slightly less.
    "tip_rate_distribution": Example(
        fleet(
            *(
                {"fare_amount": 5.7, "tip_amount": tip}
                for tip in (1.14, 1.13, 0.0, 9.0, -1.0, None)
            )
        ),
        [("1–3 miles", rate, 1, int(rate == 0), 0.25) for rate in (0, 15, 20, 30)],
    ),
    # Quartiles of 10.1 and 10.2 put the outlier bounds at exactly 9.8 and 10.5.
    "route_fare_outliers": Example(
        fleet(
            *(
                {"fare_amount": fare}
                for fare in (9.79, 10.51, 9.8, 10.5, *[10.1, 10.2] * 3)
            )
        ),
        [
            (0, NINE, 10, 20, 9.79, 10.1, 10.2, "low"),
            (1, NINE, 10, 20, 10.51, 10.1, 10.2, "high"),
        ],
    ),
    # A difference of half a cent is a mismatch; anything smaller is within tolerance.
    "total_amount_reconciliation": Example(
        [
            trip(f"2024-01-0{day}", total_amount=total)
            for day, total in enumerate((12.005, 12.004, 11.5, None), 1)
        ],
        [(1, 2024, 1, 4, 1, 1, 1, -0.49, 0.5)],
    ),
}

AUDIT_EXAMPLES = {
    # One of two duplicates is removed, and a modified row counts as both removed and added.
    "reissue_diff": Example(
        {
            "raw_trips": [trip(), trip(), trip("2024-01-16"), trip("2024-02-01")],
            "reissued_trips": [trip(), trip("2024-01-16", total_amount=12.5)],
        },
        [(2024, 1, 1, 3, 2, 1, 2, 1, -11.5)],
    ),
    # A passenger count of 1.9 is cast to 1, creating a duplicate. Invalid rows are excluded.
    "duplicate_key_audit": Example(
        [
            trip(),
            trip(passenger_count=1.9, source_month=2),
            trip(total_amount=9.0),
            trip(fare_amount=0.0),
        ],
        [(1, NINE, 3, 2, 2, 9.0, 12.0)],
    ),
    # Deduplication keeps the trip from the earlier file. A fare of exactly 500 is not an outlier.
    "vendor_quality_scorecard": Example(
        [trip(fare_amount=500.0, source_month=month) for month in (1, 2)]
        + [trip("2024-01-16", fare_amount=500.01), trip(minutes=0)],
        [(1, 2024, 1, 3, 1, 0, 2, 1, 0, 2 / 3), (1, 2024, 2, 1, 0, 1, 0, 0, 1, 0.0)],
    ),
    # The gap includes the leap day, and a trip filed under the wrong month does not split it.
    "vendor_reporting_gaps": Example(
        [
            *map(trip, ("2024-02-27", "2024-02-28", "2024-03-02")),
            trip("2024-03-01", source_month=2),
        ],
        [(1, date(2024, 2, 29), date(2024, 3, 1), 2, 1)],
    ),
    # The shares 2/3 and 1/3 are swapped. March is compared with January because February is missing.
    "monthly_mix_drift": Example(
        [trip(), trip("2024-03-15 09:00", payment_type=None)],
        [
            (2024, 3, "payment_type_label", 2, 2 / 3 * math.log(2)),
            *(
                (2024, 3, unchanged_column, 1, 0.0)
                for unchanged_column in (
                    "distance_band",
                    "pickup_hour",
                    "pickup_location_id",
                )
            ),
        ],
    ),
    # A January trip filed under the previous December has a lag of -1 month.
    "late_filing_by_month": Example(
        fleet({"source_year": 2023, "source_month": 12}, {}, {"source_month": 3}),
        [
            (2024, 1, lag, 1, 12.0, share)
            for lag, share in [(-1, 33.33), (0, 66.67), (2, 100.0)]
        ],
    ),
    # With ten delays, one of them negative, the percentiles are the 5th, 9th and 10th values.
    "feed_delay_by_vendor": Example(
        {
            "trip_feed": [
                make_delayed_message(i, seconds)
                for i, seconds in enumerate([-5, *range(1, 9), 900.9])
            ]
        },
        [(1, 10, 4, 8, 900)],
    ),
}

PROFILE_EXAMPLES = {
    # A case mismatch is reported as both missing and extra. Extra columns alone do not fail a file.
    "schema_validation": Example(
        {
            "source_files": [
                make_source_file_row(
                    "a",
                    *(
                        (name, "x")
                        for name in ("vendorid", None, *REQUIRED_COLUMNS[1:])
                    ),
                ),
                make_source_file_row(
                    "b", *((name, "x") for name in ("fee", "fee", *REQUIRED_COLUMNS))
                ),
            ]
        },
        [
            ("a", "VendorID", "missing", False),
            ("a", "vendorid", "extra", False),
            ("b", "fee", "extra", True),
        ],
        "status != 'present'",
    ),
    # Empty headers are skipped, a duplicate column keeps its first type, and null counts as a type.
    "schema_drift": Example(
        {
            "source_files": [
                make_source_file_row(
                    "a", ("same", "int"), ("old", "int"), ("blank", None)
                ),
                make_source_file_row("b"),
                make_source_file_row(
                    "c",
                    ("blank", "int"),
                    ("same", "int"),
                    ("same", "text"),
                    ("new", None),
                ),
            ]
        },
        [
            ("c", "old", "a", "removed", "int", None),
            ("c", "blank", "a", "retyped", None, "int"),
            ("c", "new", "a", "added", None, None),
        ],
    ),
    # A space-padded, signed value casts successfully; a decimal comma and a tab do not.
    "archive_cast_losses": Example(
        {
            "archive_trips": [
                dict.fromkeys(awkward.SCHEMAS["archive_trips"])
                | {"fare_amount": fare, "source_year": 2021, "source_month": 10}
                for fare in (None, "", "  ", " -3.5 ", "3,5", "N/A", "\t")
            ]
        },
        [(2021, 10, "fare_amount", 1, 2, 1, 3), (2021, 10, "extra", 7, 0, 0, 0)],
        "column_name IN ('fare_amount', 'extra')",
    ),
    # Negative values are included, and the standard deviation of a single value is null.
    "raw_describe": Example(
        [
            trip(fare_amount=fare, tip_amount=tip)
            for fare, tip in [(-2.0, 1.5), (1.0, None), (4.0, None)]
        ],
        [
            ("fare_amount", 3, 1.0, 3.0, -2.0, 4.0),
            ("tip_amount", 1, 1.5, None, 1.5, 1.5),
        ],
        "column_name IN ('fare_amount', 'tip_amount')",
    ),
    # Outliers and zero-distance trips are included only in the duration statistics.
    "silver_describe": Example(
        fleet(
            {"minutes": 10},
            {"minutes": 20, "fare_amount": 600.0},
            {"minutes": 30, "trip_distance": 0.0},
        ),
        [
            ("trip_duration_minutes", 3, 20.0, 10.0, 10.0, 30.0),
            ("fare_per_mile", 1, 5.0, None, 5.0, 5.0),
        ],
    ),
    # Zero and NaN are not null.
    "raw_null_counts": Example(
        fleet(
            {"fare_amount": None, PICKUP_TIME: None},
            {"fare_amount": None, "trip_distance": math.nan},
        ),
        [(2, 1, 0, 0)],
    ),
    # Negative zero counts as zero.
    "raw_column_profile": Example(
        [trip(extra=extra) for extra in (None, -0.0, -0.5, 2.5)],
        [(2024, 1, "extra", 4, 1, 1, 1, -0.5, 2.5)],
        "column_name = 'extra'",
    ),
    # Null and unmapped codes form one group, separate from "Unknown"; -0.005 rounds away from zero.
    "silver_payment_breakdown": Example(
        fleet(
            {"payment_type": 5, "fare_amount": 900.0},
            {"payment_type": None, "tip_amount": -0.01},
            {"payment_type": 7, "tip_amount": 0.0},
        ),
        [("Unknown", 1, 2.0), (None, 2, -0.01)],
    ),
}

EXAMPLES = (
    ZONE_EXAMPLES | DEMAND_EXAMPLES | MONEY_EXAMPLES | AUDIT_EXAMPLES | PROFILE_EXAMPLES
)


@pytest.fixture(scope="module")
def results(spark, request, tmp_path_factory):
    """Run the selected examples concurrently and yield their futures, keyed by query name."""

    def run_example(name, data_dir):
        input_data, _, row_filter = EXAMPLES[name]
        tables = dict.fromkeys(awkward.SCHEMAS, []) | {"zones": ZONES}
        tables |= (
            input_data if isinstance(input_data, dict) else {"raw_trips": input_data}
        )
        return (
            QUERIES[name](spark, awkward.write(data_dir, tables))
            .filter(row_filter)
            .collect()
        )

    module_items = (
        item for item in request.session.items if item.module is request.module
    )
    names = [item.callspec.params["name"] for item in module_items]
    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
            for name in names
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name].expected)
