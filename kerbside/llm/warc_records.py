"""Serialize and parse individual WARC 1.1 records and the HTTP responses they contain."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO

_LINE_BREAK = re.compile("[\r\n]")
_HEADER_END = re.compile(rb"\r?\n\r?\n")
_STATUS_LINE = re.compile(rb"HTTP/\S+ +(\d{3})")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
_CHUNK_END = re.compile(rb"\r?\n")
_MAX_LINE_BYTES = 1 << 20


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting fields whose value is None. Line breaks in values are percent-encoded."""
    lines = ["WARC/1.1"]
    for name, value in {**fields, "Content-Length": len(block)}.items():
        if value is not None:
            lines.append(
                _LINE_BREAK.sub(
                    lambda match: f"%{ord(match[0]):02X}", f"{name}: {value}"
                )
            )
    return b"".join(["\r\n".join(lines).encode(), b"\r\n\r\n", block, b"\r\n\r\n"])


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield (fields, block) for each record, with lowercase field names. Raise ValueError on invalid framing."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.strip():
            if not line.startswith(b"WARC/"):
                raise ValueError("a record does not start with its version")
            fields = _fields(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
            length = int(fields.get("content-length", ""))
            block = stream.read(max(length, 0))
            if len(block) != length:
                raise ValueError("a record is not as long as it says")
            yield fields, block


def _fields(lines: Iterable[bytes]) -> dict[str, str]:
    fields, name = {}, None
    for line in lines:
        text = line.decode(errors="replace")
        if text.startswith((" ", "\t")) and name:
            fields[name] += " " + text.strip(" \t")
        else:
            name, _, value = text.partition(":")
            name = name.lower()
            fields[name] = value.strip(" \t")
    return fields


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return (
        b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
        + b"0\r\n\r\n"
    )


def decode_chunked(body: bytes) -> bytes:
    """Decode a body in chunked transfer encoding, discarding chunk extensions and trailers."""
    chunks, offset = [], 0
    while size_line := _CHUNK_SIZE.match(body, offset):
        size = int(size_line[1], 16)
        if size == 0:
            return b"".join(chunks)
        chunk_end = size < len(body) and _CHUNK_END.match(body, size_line.end() + size)
        if not chunk_end:
            break
        chunks.append(body[size_line.end() : chunk_end.start()])
        offset = chunk_end.end()
    raise ValueError("broken chunks")


def parse_http_response(block: bytes) -> tuple[int | None, bytes]:
    """Return the status code and payload of an HTTP response, or (None, block) for any other block."""
    status_match = _STATUS_LINE.match(block)
    if not status_match:
        return None, block
    header, body, *_ = *_HEADER_END.split(block, maxsplit=1), b""
    encodings = _fields(header.splitlines()[1:]).get("transfer-encoding", "")
    return int(status_match[1]), (
        decode_chunked(body) if encodings.lower().endswith("chunked") and body else body
    )
