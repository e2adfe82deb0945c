"""Streaming reader for the records in a byte range of a WARC file (ISO 28500).

Only one record is held in memory at a time. After corrupt data, the reader resynchronizes at the
next gzip member or version line. Starting mid-file works similarly, so a range begins at its first
valid record and ends before the first valid record of the next range.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import deque
from collections.abc import Iterator
from typing import BinaryIO

# Maps output columns to the WARC header fields they are copied from.
FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "profile": "warc-profile",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}

_CHUNK_BYTES = 1 << 16
_MAX_HEAD_BYTES = 1 << 20

# Maximum size of a single column value.
_MAX_BLOCK_BYTES = (1 << 31) - 1

_GZIP_MEMBER = re.compile(rb"\x1f\x8b\x08")
_VERSION_LINE = re.compile(rb"WARC/[0-9]\.[0-9]{1,2}\r?\n")
_MAX_MARKER_BYTES = len(b"WARC/0.18\r\n")
_NOT_BLANK = re.compile(rb"\S")
_BLANK_LINE = re.compile(rb"\n\r?\n")
_RECORD_END = re.compile(rb"\r?\n\r?\n|\r?\nWA|\s*\Z")
_STATUS_LINE = re.compile(rb"HTTP/[0-9.]+ +([0-9]{3})\b.*")


class _StreamBuffer:
    """A buffer over a chunked stream: ``data`` holds unread bytes starting at ``position``."""

    def __init__(self, chunks: Iterator[bytes], position: int = 0) -> None:
        self._chunks = chunks
        self.data = bytearray()
        self.position = position

    def fill(self, size: int) -> bool:
        """Buffer at least ``size`` bytes; return False if the stream ends first."""
        while len(self.data) < size and (chunk := next(self._chunks, None)) is not None:
            self.data += chunk
        return len(self.data) >= size

    def drop(self, size: int) -> None:
        """Discard ``size`` bytes and advance the position."""
        del self.data[:size]
        self.position += size

    def skip_to(self, pattern: re.Pattern) -> bool:
        """Advance to the next match of a short pattern; return False if there is none."""
        while not (match := pattern.search(self.data)):
            self.drop(max(len(self.data) - _MAX_MARKER_BYTES, 0))
            if not self.fill(len(self.data) + 1):
                return False
        self.drop(match.start())
        return True


def read_records(
    file: BinaryIO, name: str = "", start: int = 0, stop: float = math.inf
) -> Iterator[dict]:
    """Yield the records whose ``offset`` is in a byte range, and a ``problem`` per corrupt region.

    In a gzipped file, a record's offset is that of the gzip member in which it begins.
    """
    is_gzipped = name.endswith(".gz") or _GZIP_MEMBER.match(next(_chunks(file, 0), b""))
    previous_valid = start == 0
    records = (
        _read_gzip_records(file, start)
        if is_gzipped
        else _read_plain_records(_StreamBuffer(_chunks(file, start), start))
    )
    for record in records:
        is_valid = "problem" not in record
        if record["offset"] >= stop and (is_valid or not previous_valid):
            return
        if is_valid or previous_valid:
            yield record
        previous_valid = is_valid


def _chunks(file: BinaryIO, offset: int) -> Iterator[bytes]:
    file.seek(offset)
    while chunk := file.read(_CHUNK_BYTES):
        yield chunk


def _read_gzip_records(file: BinaryIO, offset: int) -> Iterator[dict]:
    compressed = _StreamBuffer(_chunks(file, offset), offset)
    while True:
        members = deque()
        try:
            for record in _read_plain_records(
                _StreamBuffer(_decompress_members(compressed, members))
            ):
                while len(members) > 1 and members[1][0] <= record["offset"]:
                    members.popleft()
                yield record | {"offset": members[0][1]}
            return
        except zlib.error as error:
            offset = members[-1][1]
            yield {"offset": offset, "problem": f"a gzip member is damaged: {error}"}
        compressed = _StreamBuffer(_chunks(file, offset + 1), offset + 1)
        if not compressed.skip_to(_GZIP_MEMBER):
            return


def _decompress_members(
    compressed: _StreamBuffer, members: deque[tuple[int, int]]
) -> Iterator[bytes]:
    """Yield decompressed chunks from consecutive gzip members.

    Appends each member's start to ``members`` as (decompressed offset, file offset).
    """
    decompressed_offset = 0
    while compressed.fill(1):
        members.append((decompressed_offset, compressed.position))
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        while not decompressor.eof:
            has_more = compressed.fill(1)
            chunk = decompressor.decompress(compressed.data, _CHUNK_BYTES)
            if not (has_more or chunk):
                raise zlib.error("it is cut off")
            unread = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            compressed.drop(len(compressed.data) - len(unread))
            decompressed_offset += len(chunk)
            yield chunk


def _read_plain_records(buffer: _StreamBuffer) -> Iterator[dict]:
    while buffer.skip_to(_NOT_BLANK):
        offset = buffer.position
        try:
            yield {"offset": offset, **_parse_record(buffer)}
        except ValueError as error:
            yield {"offset": offset, "problem": str(error)}
            buffer.drop(1)
            if not buffer.skip_to(_VERSION_LINE):
                return


def _parse_record(buffer: _StreamBuffer) -> dict:
    """Parse the record at the start of the buffer, advancing only if the record is valid."""
    buffer.fill(_MAX_MARKER_BYTES)
    if not _VERSION_LINE.match(buffer.data):
        raise ValueError("a record does not start with its version")
    while not (separator := _BLANK_LINE.search(buffer.data)):
        if len(buffer.data) > _MAX_HEAD_BYTES or not buffer.fill(len(buffer.data) + 1):
            raise ValueError("a record is cut off")
    if _VERSION_LINE.search(buffer.data, 1, separator.end()):
        raise ValueError("a record is cut off")
    fields = dict(_parse_headers(buffer.data[: separator.start()]))
    length = fields.get("content-length", "")
    if not length.isdecimal() or int(length) > _MAX_BLOCK_BYTES:
        raise ValueError("a record does not state a length that can be read")
    end = separator.end() + int(length)
    buffer.fill(end + len(b"\r\n\r\n"))
    if len(buffer.data) < end or not _RECORD_END.match(buffer.data, end):
        raise ValueError("a record is cut off")
    block = bytes(buffer.data[separator.end() : end])
    buffer.drop(end)
    return {
        column: fields.get(name) for column, name in FIELDS.items()
    } | _parse_http_response(block)


def _parse_http_response(block: bytes) -> dict:
    if not (status := _STATUS_LINE.match(block)):
        return {"payload": block}
    separator = _BLANK_LINE.search(block)
    body_start = separator.end() if separator else len(block)
    headers = _parse_headers(block[status.end() : body_start])
    return {"status": int(status[1]), "headers": headers, "payload": block[body_start:]}


def _parse_headers(raw_headers: bytes) -> list[tuple[str, str]]:
    """Parse ``Name: value`` lines, unfolding continuation lines that start with whitespace."""
    headers = []
    for line in raw_headers.decode(errors="replace").split("\n"):
        name, colon, value = line.partition(":")
        if headers and line.startswith((" ", "\t")):
            headers[-1] = (headers[-1][0], f"{headers[-1][1]} {line.strip()}")
        elif colon:
            headers.append((name.strip().lower(), value.strip()))
    return headers
