"""Read and write multi-member gzip files in tasks, with random access to members by byte range."""

from __future__ import annotations

import gzip
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby

import pyarrow as pa
from pyarrow.fs import FileSystem

from meterlake.sources import files

_COMPRESSION_LEVEL = 2
_READ_BUFFER_BYTES = 1 << 14


class GzipMemberWriter:
    """Appends gzip members to the file at ``uri`` and tracks the bytes written in ``size``."""

    def __init__(self, uri: str, stream: pa.NativeFile) -> None:
        self.uri, self.size, self._stream = uri, 0, stream

    def append(self, content: bytes) -> tuple[int, int]:
        """Compress and write one member, and return its offset and length."""
        offset = self.size
        self.size += self._stream.write(
            gzip.compress(content, _COMPRESSION_LEVEL, mtime=0)
        )
        return offset, self.size - offset


@contextmanager
def new_file(folder: str, suffix: str) -> Iterator[GzipMemberWriter]:
    """Open a writer on a uniquely named file, so that task attempts never collide.

    Only files listed in the table that the job commits are valid, so a file orphaned by a lost
    executor is never read.
    """
    uri = files.join(folder, f"{uuid.uuid4().hex}{suffix}")
    fs, path = FileSystem.from_uri(uri)
    fs.create_dir(path.rpartition("/")[0])
    with fs.open_output_stream(path, compression=None, buffer_size=1 << 20) as stream:
        yield GzipMemberWriter(uri, stream)


def read(locations: Iterable[tuple[str, int, int]]) -> Iterator[bytes]:
    """Yield the decompressed content of the member at each ``(uri, offset, length)``."""
    for uri, file_locations in groupby(locations, key=lambda location: location[0]):
        fs, path = FileSystem.from_uri(uri)
        with fs.open_input_file(path) as stream:
            for _, offset, length in file_locations:
                yield gzip.decompress(stream.read_at(length, offset))


def scan(uri: str) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each member in file order."""
    fs, path = FileSystem.from_uri(uri)
    with fs.open_input_stream(path, compression=None, buffer_size=1 << 20) as stream:
        offset, buffer = 0, b""
        while buffer := buffer or stream.read(_READ_BUFFER_BYTES):
            decompressor, length = zlib.decompressobj(16 + zlib.MAX_WBITS), len(buffer)
            parts = [decompressor.decompress(buffer)]
            while not decompressor.eof:
                if not (chunk := stream.read(_READ_BUFFER_BYTES)):
                    raise EOFError(f"{uri} ends within the member at byte {offset}")
                parts.append(decompressor.decompress(chunk))
                length += len(chunk)
            buffer = decompressor.unused_data
            yield offset, length - len(buffer), b"".join(parts)
            offset += length - len(buffer)
