"""Serialize and parse individual WARC records (ISO 28500) and the HTTP responses they contain."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b"
_CRLF = b"\r\n"
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_CHUNK_START_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
_CHUNK_END_PATTERN = re.compile(rb"\r?\n")
_LINE_FOLDING_PATTERN = re.compile(r"\r?\n[ \t]+")


class MalformedDataError(ValueError):
    """Raised when data doesn't conform to the expected format."""


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is None."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return (
        "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode()
        + block
        + 2 * _CRLF
    )


def parse_archive(stream: io.BufferedReader) -> Iterator[tuple[dict[str, str], bytes]]:
    """Parse a plain or gzipped archive. Corrupt data raises ``MalformedDataError``; storage errors propagate as is."""
    try:
        yield from parse_records(
            gzip.GzipFile(fileobj=stream)
            if stream.peek().startswith(_GZIP_MAGIC)
            else stream
        )
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise MalformedDataError(f"the compression is broken: {error}") from error


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise MalformedDataError(f"expected a record, found {line[:40]!r}")
        lines = []
        while (line := stream.readline()).rstrip(_CRLF):
            lines.append(line)
        fields = _fields(b"".join(lines))
        length = fields.get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise MalformedDataError(
                f"record {fields.get('warc-record-id')} has no length or is cut short"
            )
        yield fields, block


def format_response_header(content_type: str) -> bytes:
    return f"HTTP/1.1 200 OK\r\nContent-Type: {content_type}\r\nTransfer-Encoding: chunked\r\n\r\n".encode()


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def parse_http_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split an HTTP message into its header fields and raw body."""
    if not (header_end := _HEADER_END_PATTERN.search(message)):
        raise MalformedDataError("the HTTP header doesn't end")
    return _fields(message[: header_end.start()]), message[header_end.end() :]


def extract_http_payload(message: bytes) -> bytes:
    """Return an HTTP message's body with chunked transfer encoding removed. Any content encoding is preserved."""
    fields, body = parse_http_message(message)
    if "chunked" not in fields.get("transfer-encoding", "").lower():
        return body
    chunks, position = [], 0
    while start_match := _CHUNK_START_PATTERN.match(body, position):
        data_end = start_match.end() + int(start_match[1], 16)
        if data_end == start_match.end():
            return b"".join(chunks)
        if data_end > len(body) or not (
            end_match := _CHUNK_END_PATTERN.match(body, data_end)
        ):
            break
        chunks.append(body[start_match.end() : data_end])
        position = end_match.end()
    raise MalformedDataError("the chunked framing is broken")


def sha1_digest(payload: bytes) -> str:
    return base32(hashlib.sha1(payload).digest())


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _fields(header: bytes) -> dict[str, str]:
    lines = (
        line.partition(":")
        for line in _LINE_FOLDING_PATTERN.sub(
            " ", header.decode("utf-8", "replace")
        ).split("\n")
    )
    return {name.lower(): value.strip(" \t\r") for name, colon, value in lines if colon}
