"""A two-level index from URLs to their record locations in WARC archives.

The lower level has one line per capture, ``key timestamp json``, sorted by a reversed-host URL key
and stored in compressed blocks. The upper level is a sparse block index with the first key, last
key and byte range of each block. A lookup binary-searches the block index, reads only the matching
blocks, and binary-searches those.

The index is range-partitioned into shards on the full line, so even the captures of a single URL
can span many shards. Each shard has its own block index, and only the shard list is broadcast.
"""

from __future__ import annotations

import dataclasses
import itertools
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm import batches, members, warc
from meterlake.sources import files

BLOCK_LINES = 1000

_LOCATION_SCHEMA = "url string, file string, offset bigint, length bigint"
_BLOCK_ENTRY_SCHEMA = (
    "first string, last string, file string, offset bigint, length bigint"
)
# Sorts after every other character.
_MAX_UNICODE_CHAR = "\U0010ffff"
# Captures the host, port, path and query of a URL, skipping the scheme and user info.
_URL_PATTERN = r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(\[.*?\]|[^/?#:]*)([^/?#]*)([^?#]*)\??([^#]*)"


class _BlockEntry(NamedTuple):
    """The key range and file location of a gzip member."""

    first: str
    last: str
    file: str
    offset: int
    length: int


def url_key(url: Column) -> Column:
    """``https://www.Example.org:443/a?z=1&b=2#top`` as ``org,example)/a?b=2&z=1``.

    Scheme, user, ``www.``, the usual ports, fragment, case and the order of parameters do not
    count. Any text has a key, and a null has that of ``about:blank``.
    """
    url = F.lower(warc.target_uri(url))
    host, port, path, query = (
        F.regexp_extract(url, _URL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    sorted_query = F.array_join(F.sort_array(F.split(query, "&")), "&")
    return F.concat(
        _reverse_host(host),
        F.regexp_replace(port, r"^:(80|443)?\z", ""),
        F.lit(")"),
        F.regexp_replace(path, r"^\z", "/"),
        F.regexp_replace(sorted_query, r"(?s)^(?=.)", "?"),
    )


def _reverse_host(host: Column) -> Column:
    labels = F.split(F.regexp_replace(host, r"^www\d*\.|\.\z", ""), r"\.")
    return F.array_join(F.reverse(labels), ",")


@dataclasses.dataclass(frozen=True)
class CaptureIndex:
    """A capture index stored in a folder. Lookups return ``url_key`` and the capture columns."""

    spark: SparkSession
    folder: str

    @classmethod
    def build(
        cls,
        captures: DataFrame,
        folder: str,
        block_lines: int = BLOCK_LINES,
        shards: int | None = None,
    ) -> CaptureIndex:
        """Index all captures returned by :func:`warc.write`, including duplicates, in a new folder.

        Writes at most ``shards`` shards, which defaults to the number of shuffle partitions.
        """
        index = cls(captures.sparkSession, folder)
        uri = files.qualify_path(index.spark, folder)

        def write_shard(rows: batches.Batches) -> Iterator[batches.Columns]:
            lines = (line for batch in rows for line in batch["line"].to_pylist())
            block, entries = list(itertools.islice(lines, block_lines)), []
            if not block:
                return
            with members.new_file(uri, ".cdxj.gz") as file:
                while block:
                    byte_range = file.append(
                        "".join(f"{line}\n" for line in block).encode()
                    )
                    entries.append(
                        _BlockEntry(
                            _parse_key(block[0]),
                            _parse_key(block[-1]),
                            file.uri,
                            *byte_range,
                        )
                    )
                    block = list(itertools.islice(lines, block_lines))
            with members.new_file(uri, ".idx.gz") as file:
                byte_range = file.append(
                    "".join("%s %s %s %d %d\n" % entry for entry in entries).encode()
                )
            yield [
                [value]
                for value in (entries[0].first, entries[-1].last, file.uri, *byte_range)
            ]

        location_json = F.to_json(F.struct("url", "file", "offset", "length"))
        line = F.concat_ws(
            " ", url_key(F.col("url")), "captured_at", location_json
        ).alias("line")
        num_shards = shards or batches.get_shuffle_partitions(captures)
        partitioned_lines = captures.select(line).repartitionByRange(num_shards, "line")
        sorted_lines = partitioned_lines.sortWithinPartitions("line")
        batches.transform(sorted_lines, write_shard, _BLOCK_ENTRY_SCHEMA).write.parquet(
            index._shard_list
        )
        return index

    def lookup(self, urls: DataFrame) -> DataFrame:
        """Return all captures matching the key of any ``url``. Lookup keys are deduplicated."""
        keys = urls.select(url_key(F.col("url")).alias("low")).distinct()
        return self._between(keys.withColumn("high", F.col("low")))

    def lookup_domains(self, domains: DataFrame) -> DataFrame:
        """Return all captures of each distinct ``domain`` and its subdomains, ignoring nulls."""
        host = _reverse_host(F.lower("domain"))
        prefixes = F.explode(
            F.array(*(F.concat(host, F.lit(separator)) for separator in "),:"))
        )
        key_ranges = domains.select(prefixes.alias("low")).dropna().distinct()
        return self._between(
            key_ranges.withColumn("high", F.concat("low", F.lit(_MAX_UNICODE_CHAR)))
        )

    @property
    def _shard_list(self) -> str:
        return files.join(self.folder, "shards.parquet")

    def blocks_for(self, key_ranges: DataFrame) -> DataFrame:
        """Pair each inclusive key range, ``low`` to ``high``, with every block that overlaps it."""
        shards = sorted(
            _BlockEntry(*row)
            for row in self.spark.read.parquet(self._shard_list).collect()
        )
        broadcast_shards = self.spark.sparkContext.broadcast(shards)

        def find_blocks(rows: batches.Batches) -> Iterator[batches.Columns]:
            get_block_index = lru_cache(maxsize=4)(_read_block_index)
            for batch in rows:
                matches = [
                    (low, high, *block[2:])
                    for low, high in zip(
                        batch["low"].to_pylist(), batch["high"].to_pylist()
                    )
                    for shard in _find_overlapping_blocks(
                        broadcast_shards.value, low, high
                    )
                    for block in _find_overlapping_blocks(
                        get_block_index(shard), low, high
                    )
                ]
                if matches:
                    yield list(zip(*matches))

        # Sort the ranges so each task reads the block indexes of only a few shards, sequentially.
        schema = "low string, high string, file string, offset bigint, length bigint"
        return batches.transform(key_ranges.orderBy("low"), find_blocks, schema)

    def _between(self, key_ranges: DataFrame) -> DataFrame:
        def read_matching_lines(rows: batches.Batches) -> Iterator[batches.Columns]:
            lookups = (
                row for batch in rows for row in zip(*batch.to_pydict().values())
            )
            for location, block_lookups in itertools.groupby(
                lookups, key=lambda row: row[2:]
            ):
                lines = _read_block_lines(location)
                keys = list(map(_parse_key, lines))
                line_ranges = (
                    (bisect_left(keys, low), bisect_right(keys, high))
                    for low, high, *_ in block_lookups
                )
                yield [
                    [line for start, end in line_ranges for line in lines[start:end]]
                ]

        blocks = self.blocks_for(key_ranges)
        blocks = blocks.repartition(
            batches.get_shuffle_partitions(blocks), "file", "offset"
        )
        blocks = blocks.sortWithinPartitions("file", "offset")
        lines = batches.transform(blocks, read_matching_lines, "line string")
        parts = F.split("line", " ", 3)
        fields = [parts[0].alias("url_key"), parts[1].alias("captured_at")]
        parsed = lines.select(
            *fields, F.inline(F.array(F.from_json(parts[2], _LOCATION_SCHEMA)))
        )
        return parsed.select(
            "url_key", "url", "file", "offset", "length", "captured_at"
        )


def _find_overlapping_blocks(
    entries: Sequence[_BlockEntry], low: str, high: str
) -> Sequence[_BlockEntry]:
    start = bisect_left(entries, low, key=lambda entry: entry.last)
    return entries[
        start : bisect_right(entries, high, start, key=lambda entry: entry.first)
    ]


def _read_block_index(shard: _BlockEntry) -> list[_BlockEntry]:
    rows = (line.split(" ") for line in _read_block_lines(shard[2:]))
    return [
        _BlockEntry(first, last, file, int(offset), int(length))
        for first, last, file, offset, length in rows
    ]


def _read_block_lines(location: tuple[str, int, int]) -> list[str]:
    (content,) = members.read([location])
    return content.decode().split("\n")[:-1]


def _parse_key(line: str) -> str:
    return line.partition(" ")[0]
