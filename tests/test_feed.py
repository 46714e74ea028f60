"""Tests for parsing live feed messages. Payloads are synthetic; most are deliberately corrupted."""

from meterlake.schema import FEED_SCHEMA, PICKUP_TIME
from meterlake.sources import feed
from tests.support import create_df, message, trip, values

VALID_PAYLOAD = message(0, trip())["payload"]


def parse_payloads(spark, payloads, *columns):
    rows = [
        message(message_id, trip()) | {"payload": payload}
        for message_id, payload in enumerate(payloads)
    ]
    return [
        row[1:]
        for row in values(
            feed.parse(create_df(spark, rows, FEED_SCHEMA)), "message_id", *columns
        )
    ]


def test_payload_must_be_single_valid_json_object(spark):
    malformed = [
        None,
        "",
        "null",
        "7",
        "words",
        f"[{VALID_PAYLOAD}]",
        VALID_PAYLOAD[:-1],
        VALID_PAYLOAD.replace('"', "'"),
    ]
    malformed += [
        f"{VALID_PAYLOAD} x",
        f"{VALID_PAYLOAD}]",
        f"{VALID_PAYLOAD},{VALID_PAYLOAD}",
        VALID_PAYLOAD + ',{"_seal":1}]',
    ]
    malformed += [
        VALID_PAYLOAD.replace('"VendorID": 1', '"VendorID": [1,x]'),
        VALID_PAYLOAD.replace('"N"', '"N\n'),
    ]
    assert parse_payloads(spark, malformed, "status", "fare_amount") == [
        ("malformed", None)
    ] * len(malformed)


def test_required_fields_are_nullable_top_level_and_case_sensitive(spark):
    payloads = [
        VALID_PAYLOAD.replace('"VendorID": 1', '"VendorID": null'),
        VALID_PAYLOAD.replace('"VendorID": 1', '"vendorid": 1'),
        VALID_PAYLOAD.replace('"VendorID": 1', '"meter": {"VendorID": 1}'),
        VALID_PAYLOAD.replace('"airport_fee": 0.0', f'"log": "{"x" * 50_000}"'),
        VALID_PAYLOAD.replace('"VendorID": 1', '"VendorID": 1, "VendorID": 1'),
    ]
    assert parse_payloads(spark, payloads, "status", "vendor_id", "fare_amount") == [
        ("ok", None, 10.0),
        ("incomplete", None, None),
        ("incomplete", None, None),
        ("ok", 1, 10.0),
        ("ok", 1, 10.0),
    ]


def test_type_mismatch_nulls_only_affected_fields(spark):
    invalid_fields = {
        "vendorid": "7",
        "fare_amount": "NaN",
        "store_and_fwd_flag": 1,
        "ratecodeid": 2**32,
    }
    payload = message(0, trip(**invalid_fields))["payload"].replace(
        "01-15T09:00", "02-30T09:00"
    )
    columns = (
        "vendor_id",
        "fare_amount",
        "store_and_fwd_flag",
        "rate_code_id",
        PICKUP_TIME,
    )
    assert parse_payloads(spark, [payload], "status", "tip_amount", *columns) == [
        ("ok", 2.0, *[None] * 5)
    ]


def test_ids_keep_full_precision_and_fractions_are_truncated(spark):
    vendor_ids = [2**63 - 1, 2**63, 2.9, -2.9, True]
    payloads = [
        message(0, trip(vendorid=vendor_id))["payload"] for vendor_id in vendor_ids
    ]
    assert parse_payloads(spark, payloads, "vendor_id") == [
        (2**63 - 1,),
        (None,),
        (2,),
        (-2,),
        (None,),
    ]


def test_numbers_near_boundary_are_not_rounded_into_range(spark):
    payload = VALID_PAYLOAD.replace(
        '"passenger_count": 1.0', '"passenger_count": 0.99999999999999999999'
    )
    payload = payload.replace('"VendorID": 1', '"VendorID": 9.223372036854775808e18')
    assert parse_payloads(
        spark, [payload], "status", "passenger_count", "vendor_id"
    ) == [("ok", 0, None)]


def test_deeply_nested_unknown_field_is_accepted_if_valid_json(spark):
    def build_nested_payload(inner_json, closed_levels=550):
        return VALID_PAYLOAD.replace(
            "{", '{"log": ' + '[{"a":' * 550 + inner_json + "}]" * closed_levels + ", "
        )

    payloads = [
        build_nested_payload(r'"]\"}"'),
        build_nested_payload("[" * 900 + "]" * 900),
        build_nested_payload("x"),
        build_nested_payload("1", 549),
    ]
    parsed_rows = parse_payloads(spark, payloads, "status", "fare_amount")
    assert parsed_rows == [("ok", 10.0)] * 2 + [("malformed", None)] * 2
