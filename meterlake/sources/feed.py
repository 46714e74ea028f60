"""Parse live trip messages, whose ``payload`` is a JSON object of the published trip columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions import exact, frames, text
from meterlake.functions.columns import (
    all_not_null,
    with_pushdown_barrier,
    named_struct,
)
from meterlake.schema import REQUIRED_COLUMNS, TRIP_COLUMNS, TripColumn, to_ddl

# The JSON read type for each column type. Variant preserves what the other types would lose: full
# numeric precision, and the distinction between the string "5" and the number 5.
_JSON_READ_TYPES = {
    "bigint": "variant",
    "string": "variant",
    "int": "variant",
    "double": "double",
    "timestamp_ntz": "string",
}
_PAYLOAD_SCHEMA = {
    column.published: _JSON_READ_TYPES[column.type] for column in TRIP_COLUMNS
}
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Matches a JSON string, a bracket, or a run of any other characters.
_JSON_TOKEN_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"|[^"\[\]{}]++|.'
# Spark's JSON parsers fail at a nesting depth of 1,000.
_MAX_JSON_DEPTH = 500


def parse(messages: DataFrame) -> DataFrame:
    """Add ``status`` and the typed trip columns to a batch or streaming DataFrame of messages.

    The status is ``malformed`` unless the payload is exactly one JSON object, ``incomplete`` if a
    required key is missing, and ``ok`` otherwise. Only ``ok`` messages have trip values. A value of
    the wrong type becomes null without affecting the other fields.
    """
    # from_json returns null for an explicit null, a missing key, and a skipped value with invalid
    # syntax. Only messages with a null field are parsed again to distinguish these cases.
    keys = F.json_object_keys("json")
    status = (
        F.when(F.isnull("trip"), "malformed")
        .when(all_not_null(f"trip.{key}" for key in _PAYLOAD_SCHEMA), "ok")
        .when(
            F.array_size(F.array_except(F.lit(list(REQUIRED_COLUMNS)), keys)) == 0, "ok"
        )
        .when(keys.isNull(), "malformed")
        .otherwise("incomplete")
    )
    is_ok = F.col("verdict") == "ok"
    values = {
        column.name: F.when(is_ok, _extract_field(column)) for column in TRIP_COLUMNS
    }
    return (
        _with_parsed_trip(frames.ensure_parallelism(messages))
        .withColumn("verdict", status)
        .select(*messages.columns, with_pushdown_barrier(status="verdict", **values))
    )


def _with_parsed_trip(messages: DataFrame) -> DataFrame:
    """Add ``trip``, a struct of the payload's fields that is null for a malformed payload.

    The parser ignores anything after the first JSON value. To detect trailing content, the payload
    is wrapped in an array before a sentinel, which is only reached if the payload is a single value.
    """
    sentinel = F.xxhash64("json")
    wrapped_json = F.concat(
        F.lit("["), "json", F.lit(',{"_seal":'), sentinel, F.lit("}]")
    )
    json_schema = f"array<struct<{to_ddl(_PAYLOAD_SCHEMA | {'_seal': 'bigint'})}>>"
    is_well_formed = (F.size("items") == 2) & (
        F.get("items", 1).getField("_seal") == sentinel
    )
    return (
        messages.withColumn("json", _replace_deeply_nested_values(F.col("payload")))
        .withColumn(
            "items", F.from_json(wrapped_json, json_schema, _STRICT_JSON_OPTIONS)
        )
        .withColumn("trip", F.when(is_well_formed, F.get("items", 0)))
        .drop("items")
    )


def _replace_deeply_nested_values(payload: Column) -> Column:
    """Replace each value nested beyond the depth limit with ``0``, or ``?`` if it is invalid JSON.

    No trip column is nested that deeply. Only payloads with enough brackets to exceed the limit
    are tokenized.
    """

    def consume_token(acc: Column, token: Column) -> Column:
        is_open = token.isin("[", "{")
        is_close = token.isin("]", "}")
        outer_depth = acc.depth - is_close.cast("int")
        is_at_limit = (outer_depth > 0) & (outer_depth % _MAX_JSON_DEPTH == 0)
        stack_size = F.size(acc.texts)
        innermost = F.concat(acc.texts[0], token)
        placeholder = F.when(
            F.isnull(F.json_array_length(F.format_string("[%s]", innermost))), "?"
        )
        parent = F.concat(F.get(acc.texts, 1), F.lit(" "), placeholder.otherwise("0 "))
        stack = (
            F.when(is_at_limit & is_open, F.array_prepend(acc.texts, token))
            .when(
                is_at_limit & is_close,
                F.array_prepend(F.slice(acc.texts, 3, stack_size), parent),
            )
            .otherwise(F.array_prepend(F.slice(acc.texts, 2, stack_size), innermost))
        )
        return named_struct(depth=outer_depth + is_open.cast("int"), texts=stack)

    initial = named_struct(depth=F.lit(0), texts=F.array(F.lit("")))
    tokens = F.regexp_extract_all(payload, F.lit(_JSON_TOKEN_PATTERN), 0)
    pruned = F.aggregate(
        tokens, initial, consume_token, lambda acc: F.when(acc.depth == 0, acc.texts[0])
    )
    is_long = F.octet_length(payload) > 2 * _MAX_JSON_DEPTH
    may_exceed_depth = is_long & (
        F.regexp_count(payload, F.lit(r"[\[{]")) > _MAX_JSON_DEPTH
    )
    return F.when(may_exceed_depth, pruned).otherwise(payload)


def _extract_field(column: TripColumn) -> Column:
    field = F.col(f"trip.{column.published}")
    match column.type:
        case "bigint" | "int":
            variant_type = F.schema_of_variant(field)
            # A cast would clamp the double 2 ** 63 to the maximum bigint.
            is_overflow = (variant_type == "DOUBLE") & (
                field.try_cast("double") >= 2.0**63
            )
            # Only a cast to bigint truncates a long decimal without first rounding it to a double.
            int_value = field.try_cast("bigint").try_cast(column.type)
            return F.when(
                ~variant_type.isin("STRING", "BOOLEAN") & ~is_overflow, int_value
            )
        case "string":
            return F.when(F.schema_of_variant(field) == "STRING", field.cast("string"))
        case "double":
            return exact.finite_or_null(field)
        case _:
            return text.parse_timestamp_ntz(field, separators="T")
