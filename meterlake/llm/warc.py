"""Write pages as WARC 1.1 archives, one gzip member per record, and read records by byte range."""

from __future__ import annotations

import base64
import hashlib
import itertools
from collections.abc import Iterator, Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm import arrays, batches, members
from meterlake.sources import files, workspace

RESPONSE, REVISIT = "response", "revisit"
# Below this payload size, a revisit record saves no space.
MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 1 << 30

# The standard WARC profile for identical-payload revisits, and the HTTP header of every record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_BLANK_LINE = b"\r\n\r\n"
_ROWS_PER_BATCH = 4096
# Records that start in the same 2 ** bits byte range of an archive are read by the same task.
_STRETCH_BITS = 18

_CAPTURE_SCHEMA = "url string, file string, offset bigint, length bigint"
_RECORD_SCHEMA = (
    "record_id string, record_type string, page_id bigint, url string, refers_to_record string, "
    "payload binary"
)


class DamagedRecordError(ValueError):
    """Raised when the record in a capture's byte range is truncated or corrupt."""


def target_uri(url: Column) -> Column:
    """Replace spaces and control characters with ``%20``; return ``about:blank`` if null or empty."""
    escaped = F.regexp_replace(
        F.make_valid_utf8(url.cast("string")), r"[\x00-\x20]", "%20"
    )
    return F.coalesce(F.nullif(escaped, F.lit("")), F.lit("about:blank"))


def write(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the row with the largest ``page_id`` becomes the
    response, and the others become revisits. Null ids sort lowest. Rows tied for the largest id are
    all responses, so identical rows produce identical records. Other columns are ignored.

    Returns the captures: the ``url``, ``captured_at``, ``file``, ``offset`` and ``length`` of each
    record. They are saved alongside the archives as ``captures.parquet``, even for empty input.
    """
    spark = pages.sparkSession
    timestamp = (captured_at or datetime.now()).astimezone(timezone.utc)
    date = f"{timestamp:%Y-%m-%dT%H:%M:%SZ}"
    uri = files.qualify_path(spark, output_dir)

    def write_archives(partition: batches.Batches) -> Iterator[tuple]:
        records = (
            row
            for batch in batches.slice_batches(partition, "payload")
            for row in batch.to_pylist()
        )
        for first in records:
            with members.new_file(uri, ".warc.gz") as file:
                for row in itertools.chain([first], records):
                    yield row["url"], file.uri, *file.append(_format_record(row, date))
                    if file.size >= archive_bytes:
                        break

    path = files.join(output_dir, "captures.parquet")
    with workspace.staging(spark) as stage:
        records = _build_records(pages, min_revisit_bytes, stage)
        captures = batches.transform(
            records,
            lambda rows: _to_column_batches(write_archives(rows)),
            _CAPTURE_SCHEMA,
        )
        captures.withColumn(
            "captured_at", F.lit(f"{timestamp:%Y%m%d%H%M%S}")
        ).write.parquet(path)
    return spark.read.parquet(path)


def list_captures(archives: DataFrame) -> DataFrame:
    """List the captures in external archives for indexing, in the format :func:`write` returns.

    ``file`` holds each archive's URI; nulls and duplicates are ignored. Files are streamed one
    record at a time. Only responses and revisits are listed, and a truncated file raises an error.
    """

    def scan_archives(partition: batches.Batches) -> Iterator[tuple]:
        for uri in (uri for batch in partition for uri in batch["file"].to_pylist()):
            for offset, length, record in members.scan(uri):
                fields, _ = _split_record(record)
                if fields["WARC-Type"] in (RESPONSE, REVISIT):
                    date_digits = "".join(filter(str.isdigit, fields["WARC-Date"]))
                    yield fields["WARC-Target-URI"].strip(
                        "<>"
                    ), uri, offset, length, date_digits[:14]

    distinct_files = archives.select("file").dropna().distinct()
    partitioned = distinct_files.repartition(
        batches.get_shuffle_partitions(archives), "file"
    )
    schema = f"{_CAPTURE_SCHEMA}, captured_at string"
    return batches.transform(
        partitioned, lambda rows: _to_column_batches(scan_archives(rows)), schema
    )


def read(captures: DataFrame) -> DataFrame:
    """Read the record at each ``file``, ``offset`` and ``length``, verifying its SHA-1 digest.

    Returns ``record_id``, ``record_type``, ``page_id``, ``url``, ``refers_to_record`` and
    ``payload``, which is null for a revisit.
    """
    location_columns = ("file", "offset", "length")

    def fetch_records(partition: batches.Batches) -> Iterator[batches.Columns]:
        for batch in partition:
            for chunk in arrays.chunk_by_size(
                batch["length"].to_numpy(), batches.SLICE_SIZE
            ):
                locations = zip(
                    *(batch[name][chunk].to_pylist() for name in location_columns)
                )
                yield list(zip(*map(_parse_record, members.read(locations))))

    offset_bucket = F.shiftright("offset", _STRETCH_BITS)
    sorted_captures = (
        captures.select(*location_columns)
        .repartition(batches.get_shuffle_partitions(captures), "file", offset_bucket)
        .sortWithinPartitions(*location_columns)
    )
    return batches.transform(sorted_captures, fetch_records, _RECORD_SCHEMA)


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` from its response, whose page id is added as ``refers_to``.

    These are null if the response is missing from ``records``. To avoid staging or shuffling
    payloads, derive the required columns from them first and pass those as ``columns``.
    """
    records = workspace.stage(records)
    is_revisit = F.col("record_type") == REVISIT
    revisits = records.filter(is_revisit).drop(*columns)
    responses = records.filter(~is_revisit)
    originals = responses.select(
        F.col("record_id").alias("refers_to_record"),
        F.col("page_id").alias("refers_to"),
        *columns,
    )
    originals = originals.join(
        revisits.select("refers_to_record").distinct(), "refers_to_record"
    )
    originals = workspace.stage(originals.dropDuplicates(["refers_to_record"]))
    resolved = revisits.join(originals, "refers_to_record", "left")
    return responses.unionByName(resolved, allowMissingColumns=True)


def _build_records(
    pages: DataFrame, min_revisit_bytes: int, stage: workspace.Stage
) -> DataFrame:
    """Build the fields of each record. A revisit has an ``original`` instead of a payload."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    records = pages.select(
        F.col("page_id").cast("bigint"),
        target_uri(F.col("url")).alias("url"),
        payload.alias("payload"),
        F.octet_length(payload).alias("bytes"),
        F.sha1(payload).alias("digest"),
    )
    name_hash = F.md5(F.concat_ws(" ", "digest", "url", "page_id"))
    # Name-based UUID (v3): the version and variant replace two of the hex digits.
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    uuid = F.regexp_replace(name_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
    records = records.withColumn("record_id", uuid)

    # The lookup table holds only duplicated payloads. Once it is staged, Spark broadcasts it if it
    # is small, and otherwise splits the skewed digests in the join.
    max_record = F.max(F.struct("page_id", "url", "record_id"))
    originals = (
        records.filter(F.col("bytes") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(max_record.alias("original"), F.count("*").alias("n"))
        .filter(F.col("n") > 1)
    )
    records = records.join(stage(originals.drop("n")), "digest", "left")
    original = F.when(
        ~F.col("original.page_id").eqNullSafe(F.col("page_id")), F.col("original")
    )
    response_payload = F.when(original.isNull(), F.col("payload"))
    return records.withColumns({"original": original, "payload": response_payload})


def _format_record(row: dict, date: str) -> bytes:
    block = _HTTP_HEADER % row["bytes"] + _BLANK_LINE + (row["payload"] or b"")
    fields = {
        "WARC-Type": REVISIT if row["original"] else RESPONSE,
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": row["url"],
        "WARC-Payload-Digest": _format_digest(bytes.fromhex(row["digest"])),
        "Page-ID": row["page_id"],
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if original := row["original"]:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": date,
        }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def _to_column_batches(rows: Iterator[tuple]) -> Iterator[batches.Columns]:
    while batch := list(itertools.islice(rows, _ROWS_PER_BATCH)):
        yield list(zip(*batch))


def _split_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Split a record into its header fields and content block."""
    header, _, rest = record.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.partition(": ")[::2] for line in lines)
    length = int(fields.get("Content-Length", -1))
    if not version.startswith("WARC/") or rest[length:] != _BLANK_LINE:
        raise DamagedRecordError(f"not a whole WARC record: {record[:80]!r}")
    return fields, rest[:length]


def _parse_record(record: bytes) -> tuple:
    (fields, block), payload = _split_record(record), None
    if fields["WARC-Type"] != REVISIT:
        payload = block.partition(_BLANK_LINE)[2]
        expected_digest = fields.get("WARC-Payload-Digest", "")
        if expected_digest.startswith("sha1:") and expected_digest != _format_digest(
            hashlib.sha1(payload).digest()
        ):
            raise DamagedRecordError(
                f"the payload of {fields['WARC-Record-ID']} has changed"
            )
    return (
        fields["WARC-Record-ID"],
        fields["WARC-Type"],
        int(fields["Page-ID"]) if "Page-ID" in fields else None,
        fields["WARC-Target-URI"],
        fields.get("WARC-Refers-To"),
        payload,
    )


def _format_digest(digest: bytes) -> str:
    return f"sha1:{base64.b32encode(digest).decode()}"
