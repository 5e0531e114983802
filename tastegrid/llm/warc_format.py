"""Serialization and parsing of WARC 1.1 records (ISO 28500) and their HTTP responses (RFC 9112)."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator, Mapping

from tastegrid.functions.batches import register_pickle_by_value

BLANK_LINE = b"\r\n\r\n"

_VERSION = b"WARC/1."
_GZIP_WINDOW = 31
_HTTP_HEAD = b"\r\n".join(
    [
        b"HTTP/1.1 200 OK",
        b"Content-Type: text/html; charset=utf-8",
        b"Transfer-Encoding: chunked",
    ]
)
_STATUS_LINE = re.compile(rb"HTTP/[\d.]+ +(\d{3})")
_HEAD_END = re.compile(rb"\r?\n\r?\n")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse the header fields after the start line into a dict keyed by lowercase name."""
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\n")[1:])
    return {name.strip().lower(): value.strip(" \t\r") for name, _, value in pairs}


def whole_number(value: str | None) -> int | None:
    """Parse a field as a signed 64-bit integer, or return None if it is missing or invalid."""
    is_int64 = (
        value
        and re.fullmatch(r"-?[0-9]{1,19}", value)
        and -(2**63) <= int(value) < 2**63
    )
    return int(value) if is_int64 else None


def build_record(fields: Mapping[str, object], block: bytes, gzip_level: int) -> bytes:
    """Serialize a record as a standalone gzip member, omitting fields whose value is None."""
    all_fields = {**fields, "Content-Length": len(block)}
    lines = [
        f"{name}: {value}" for name, value in all_fields.items() if value is not None
    ]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        b"".join([header, BLANK_LINE, block, BLANK_LINE]), gzip_level, _GZIP_WINDOW
    )


def parse_records(
    chunks: Iterable[bytes],
) -> Iterator[tuple[dict[str, str], bytes, bool]]:
    """Yield `(fields, block, is_intact)` for each record in a byte stream.

    A record is intact if it ends at its declared Content-Length. Records are buffered one at a
    time, and bytes between records are skipped.
    """
    buffer = bytearray()
    fields = None
    content_length = 0
    for chunk in chunks:
        buffer += chunk
        while True:
            if fields is None:
                start = buffer.find(_VERSION)
                del buffer[: start if start >= 0 else -len(_VERSION)]
                end = buffer.find(BLANK_LINE) if start >= 0 else -1
                if end < 0:
                    break
                fields = parse_fields(buffer[:end])
                content_length = max(whole_number(fields.get("content-length")) or 0, 0)
                del buffer[: end + len(BLANK_LINE)]
            if len(buffer) < content_length + len(BLANK_LINE):
                break
            yield fields, bytes(buffer[:content_length]), buffer.startswith(
                BLANK_LINE, content_length
            )
            del buffer[:content_length]
            fields = None
    if fields is not None:
        yield fields, bytes(buffer[:content_length]), False


def build_http_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Build an HTTP response for an HTML payload, using chunked transfer encoding."""
    chunks = [
        payload[pos : pos + chunk_bytes] for pos in range(0, len(payload), chunk_bytes)
    ]
    return (
        _HTTP_HEAD
        + BLANK_LINE
        + b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in [*chunks, b""])
    )


def decode_chunks(body: bytes) -> bytes | None:
    """Decode a chunked body, discarding extensions and trailers. Return None if it is malformed."""
    chunks, pos = [], 0
    while size_line := _CHUNK_SIZE.match(body, pos):
        end = size_line.end() + int(size_line[1], 16)
        if end == size_line.end():
            return b"".join(chunks)
        if not body.startswith(b"\r\n", end):
            break
        chunks.append(body[size_line.end() : end])
        pos = end + 2
    return None


def parse_response(block: bytes) -> tuple[int | None, bytes | None]:
    """Return an HTTP response's status code and payload, or `(None, block)` for any other block."""
    status_line = _STATUS_LINE.match(block)
    if not status_line:
        return None, block
    header, body, *_ = *_HEAD_END.split(block, maxsplit=1), b""
    is_chunked = (
        parse_fields(header).get("transfer-encoding", "").lower().endswith("chunked")
    )
    return int(status_line[1]), decode_chunks(body) if is_chunked and body else body


register_pickle_by_value(__name__)
