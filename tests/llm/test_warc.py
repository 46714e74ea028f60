"""Round-trip tests for WARC archives and the capture index. All pages and URLs are synthetic."""

import gzip
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from meterlake.llm import capture_index, definitions, members, queries, warc
from meterlake.llm.capture_index import CaptureIndex
from tests.llm.support import run_reference_sql, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, values

LARGE, SMALL = "é" * 500, "a" * 999
PAGES = [
    (1, "http://example.org/first", LARGE),
    (3, "http://example.org/third", LARGE),
    (2, None, LARGE),
    (4, "", SMALL),
    (5, "not a\r\nWARC-Type: url", SMALL),
    (6, "http://bücher.example/ 日本", None),
    (7, "https://shop.example.org:8443/", "\r\n\r\nWARC/1.1\r\n\x00\r\n\r\n"),
    (8, "http://example.organic/", generate_text("page", 200_000)),
    *((n, "http://hot.example.net/", f"visit {n}") for n in range(100, 160)),
    *((n, f"http://site{n}.example.com/", f"page {n}") for n in range(200, 300)),
]
DUPLICATE_PAGES = [PAGES[0], PAGES[1], (None, "http://example.org/no-id", LARGE)]


def create_pages_df(spark, rows):
    return spark.createDataFrame(
        rows, "page_id bigint, url string, html string"
    ).coalesce(3)


def create_string_column_df(spark, column_name, *column_values):
    return spark.createDataFrame(
        [(value,) for value in column_values], f"{column_name} string"
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("crawl") / "with a blank"


@pytest.fixture(scope="module")
def index(spark, folder):
    pages = with_conflicting_columns(create_pages_df(spark, PAGES + DUPLICATE_PAGES))
    capture_time = datetime(2024, 5, 6, 7, 8, 9, tzinfo=timezone.utc)
    captures = warc.write(
        pages, str(folder / "archives"), capture_time, archive_bytes=10_000
    )
    return CaptureIndex.build(captures, str(folder / "index"), block_lines=7, shards=6)


@pytest.mark.parametrize("rows", [PAGES, []], ids=len)
def test_query_matches_reference_sql(spark, tmp_path, rows):
    pq.write_table(create_pages_df(spark, rows).toArrow(), tmp_path / "pages.parquet")
    result = queries.archived_pages(spark, str(tmp_path))
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "bigint",
        "string",
        "string",
        "bigint",
    ]
    assert_same_rows(
        result.collect(),
        run_reference_sql(definitions.ARCHIVED_PAGES_SQL, tmp_path, "pages"),
    )


def test_all_pages_round_trip_through_index(spark, index):
    records = warc.resolve_revisits(
        warc.read(index.lookup(create_pages_df(spark, PAGES + DUPLICATE_PAGES)))
    )
    expected = [
        (page_id, (html or "").encode(), 3 if html == LARGE and page_id != 3 else None)
        for page_id, _, html in PAGES + DUPLICATE_PAGES
    ]
    assert_same_rows(values(records, "page_id", "payload", "refers_to"), expected)


def test_archives_are_gzip_streams_of_valid_warc_records(index, folder):
    archives = list((folder / "archives").glob("*.warc.gz"))
    headers = []
    for archive in archives:
        with gzip.open(archive) as stream:
            while version := stream.readline():
                lines = (line.decode()[:-2] for line in iter(stream.readline, b"\r\n"))
                headers.append(dict(line.split(": ", 1) for line in lines))
                block = stream.read(int(headers[-1]["Content-Length"]))
                assert version == b"WARC/1.1\r\n" and block.startswith(b"HTTP/")
                assert stream.read(4) == b"\r\n\r\n"
    assert len(archives) > 3 and len(headers) == len(PAGES + DUPLICATE_PAGES)
    assert {header["WARC-Date"] for header in headers} == {"2024-05-06T07:08:09Z"}
    headers_by_page = {header.get("Page-ID"): header for header in headers}
    assert (
        headers_by_page["1"]["WARC-Refers-To"] == headers_by_page["3"]["WARC-Record-ID"]
    )
    assert (
        headers_by_page["1"]["WARC-Payload-Digest"]
        == headers_by_page["3"]["WARC-Payload-Digest"]
    )


def test_archive_scan_matches_written_captures(spark, index, folder):
    written_captures = spark.read.parquet(str(folder / "archives" / "captures.parquet"))
    assert values(warc.list_captures(written_captures)) == values(written_captures)


def test_scan_raises_on_truncated_file(tmp_path):
    (tmp_path / "cut.gz").write_bytes((gzip.compress(b"whole") * 2)[:-1])
    gzip_members = members.scan((tmp_path / "cut.gz").as_uri())
    assert next(gzip_members) == (0, len(gzip.compress(b"whole")), b"whole")
    with pytest.raises(EOFError):
        next(gzip_members)


def test_url_key_reverses_host_and_normalises_url(spark):
    expected_keys = {
        "https://user@www.Example.org:443/A?z=1&b=2#top": "org,example)/a?b=2&z=1",
        "example.org": "org,example)/",
        "http://m.example.org.:8080?q": "org,example,m:8080)/?q",
        "http://[::1]/a b": "[::1])/a%20b",
    }
    result = create_string_column_df(spark, "url", *expected_keys).select(
        "url", capture_index.url_key(F.col("url"))
    )
    assert dict(result.collect()) == expected_keys


def test_lookup_reads_only_blocks_containing_key(spark, index):
    keys = create_string_column_df(
        spark, "low", "com,example,site250)/", "net,example,hot)/", "zz)/"
    )
    blocks = index.blocks_for(keys.withColumn("high", F.col("low")))
    rare_key_stats, hot_key_stats = values(
        blocks.groupBy("low").agg(F.count("*"), F.count_distinct("file"))
    )
    assert (
        rare_key_stats[1:] == (1, 1)
        and 9 <= hot_key_stats[1] <= 13
        and hot_key_stats[2] > 1
    )
    lookup_urls = create_string_column_df(
        spark,
        "url",
        "HOT.example.net",
        "https://hot.example.net/#top",
        "absent.example",
    )
    assert index.lookup(lookup_urls).count() == 60


def test_domain_lookup_includes_subdomains_and_excludes_other_hosts(spark, index):
    result = index.lookup_domains(
        create_string_column_df(spark, "domain", "Example.org", None)
    )
    paths = ("first", "first", "no-id", "third", "third")
    expected_keys = [
        *(f"org,example)/{path}" for path in paths),
        "org,example,shop:8443)/",
    ]
    assert values(result, "url_key") == [(key,) for key in expected_keys]


@pytest.mark.parametrize("damage", [b"page 2x0", b"page"])
def test_read_raises_on_corrupt_record(spark, index, tmp_path, folder, damage):
    # Corrupt the record, then recompress it so that the gzip member itself is valid.
    capture = index.lookup(
        create_string_column_df(spark, "url", "site200.example.com")
    ).first()
    archive = (folder / "archives" / capture.file.rpartition("/")[2]).read_bytes()
    record = gzip.decompress(archive[capture.offset :][: capture.length])
    size = (tmp_path / "bad.gz").write_bytes(
        gzip.compress(record.replace(b"page 200", damage))
    )
    captures = spark.createDataFrame(
        [((tmp_path / "bad.gz").as_uri(), 0, size)], ["file", "offset", "length"]
    )
    with pytest.raises(Exception, match="DamagedRecordError"):
        warc.read(captures).collect()
