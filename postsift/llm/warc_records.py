"""Parsing and serialization of WARC records (ISO 28500): header fields, then a block of ``Content-Length`` bytes."""

from __future__ import annotations

import gzip
import io
import re
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO
from urllib.parse import quote

Headers = dict[str, str]
# Exceptions raised when reading a truncated or malformed archive.
CORRUPTION_ERRORS = (ValueError, EOFError, zlib.error, gzip.BadGzipFile)

_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header with a single extra field, "sl", which stores the member's compressed and uncompressed lengths.
_MEMBER_START = _GZIP_MAGIC + b"\x08\x04\0\0\0\0\0\xff"
_SKIP_FIELD = b"\x0c\0sl\x08\0"
_SKIP_LENGTHS_FORMAT = "<II"
_SKIP_LENGTHS_BYTES = struct.calcsize(_SKIP_LENGTHS_FORMAT)
_MEMBER_HEADER_BYTES = len(_MEMBER_START) + len(_SKIP_FIELD) + _SKIP_LENGTHS_BYTES
_MAX_LINE_BYTES = 16 * 1024 * 1024
_READ_BYTES = 512


def compress_record(
    headers: Iterable[tuple[str, str | None]], block: bytes, level: int
) -> bytes:
    """Serialize a record as a skippable gzip member, omitting null headers and escaping header control characters."""
    fields = [
        (name, value)
        for name, value in headers
        if value is not None and name.lower() != "content-length"
    ]
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields),
        f"Content-Length: {len(block)}",
    ]
    head = "".join(
        re.sub(r"[\x00-\x1f]", lambda match: quote(match[0]), line) + "\r\n"
        for line in lines
    )
    record = b"".join([head.encode(), b"\r\n", block, b"\r\n\r\n"])
    deflated = zlib.compress(record, level, wbits=-zlib.MAX_WBITS)
    lengths = struct.pack(
        _SKIP_LENGTHS_FORMAT,
        _MEMBER_HEADER_BYTES + len(deflated) + _SKIP_LENGTHS_BYTES,
        len(record),
    )
    trailer = struct.pack(_SKIP_LENGTHS_FORMAT, zlib.crc32(record), len(record))
    return b"".join([_MEMBER_START, _SKIP_FIELD, lengths, deflated, trailer])


def read_records(
    file: BinaryIO, predicate: Callable[[Headers], bool], include_blocks: bool
) -> Iterator[tuple[Headers, bytes | None]]:
    """Yield the headers (with lowercase names) and, if requested, the block of each record matching ``predicate``.

    Unneeded blocks are skipped by seeking in uncompressed files and in gzip members that store their length.
    In other gzip files they must be decompressed, but are never held in memory.
    """
    for stream, is_single_record in _iter_streams(file):
        while (headers := _read_headers(stream)) is not None:
            length = int(headers["content-length"])
            is_match = predicate(headers)
            block = None
            if is_match and include_blocks:
                block = stream.read(length)
                _validate_record_end(stream)
            elif not is_single_record:
                stream.seek(length, io.SEEK_CUR)
                _validate_record_end(stream)
            if is_match:
                yield headers, block
            if is_single_record and block is None:
                break


def split_block(headers: Headers, block: bytes) -> tuple[str | None, bytes]:
    """Split a block into its HTTP status line and headers (None for a non-HTTP block) and its payload."""
    if not headers.get("content-type", "").lower().startswith("application/http"):
        return None, block
    head, *payload = re.split(rb"\r?\n\r?\n", block, maxsplit=1)
    return head.decode("latin-1"), b"".join(payload)


def _iter_streams(file: BinaryIO) -> Iterator[tuple[BinaryIO, bool]]:
    """Yield the file's decompressed streams, each with a flag for whether it is known to contain a single record."""
    size, offset = file.seek(0, io.SEEK_END), 0
    while offset < size:
        file.seek(offset)
        header = file.read(_MEMBER_HEADER_BYTES)
        file.seek(offset)
        has_skip_field = (
            header[:4] == _MEMBER_START[:4]
            and header[len(_MEMBER_START) : -_SKIP_LENGTHS_BYTES] == _SKIP_FIELD
        )
        if not has_skip_field:
            yield (
                gzip.GzipFile(fileobj=file, mode="rb")
                if header.startswith(_GZIP_MAGIC)
                else file
            ), False
            return
        length, _ = struct.unpack(_SKIP_LENGTHS_FORMAT, header[-_SKIP_LENGTHS_BYTES:])
        if not _MEMBER_HEADER_BYTES < length <= size - offset:
            raise EOFError("A compressed record is cut off.")
        yield io.BufferedReader(_GzipMember(file), _READ_BYTES), True
        offset += length


class _GzipMember(io.RawIOBase):
    """A stream that lazily decompresses a single gzip member."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(len(buffer))
            data = self._inflater.decompress(compressed, len(buffer))
            if not compressed and not data:
                raise EOFError("A compressed record is cut off.")
        buffer[: len(data)] = data
        return len(data)


def _read_headers(stream: BinaryIO) -> Headers | None:
    while (line := stream.readline(_MAX_LINE_BYTES)) in (b"\r\n", b"\n"):
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"Expected a WARC record, found {line[:40]!r}.")
    headers, name = {}, None
    while (
        line := stream.readline(_MAX_LINE_BYTES).decode(errors="replace").rstrip("\r\n")
    ):
        if line[0] in " \t" and name:
            headers[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name, value = name.lower(), value.strip(" \t")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("A record has no valid Content-Length.")
    return headers


def _validate_record_end(stream: BinaryIO) -> None:
    if stream.read(1) not in (b"\r", b"\n"):
        raise EOFError("A record does not end where its Content-Length says.")
