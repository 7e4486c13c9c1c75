"""Encode and decode individual WARC 1.1 records (ISO 28500) and the HTTP responses they contain (RFC 9112)."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator, Mapping
from hashlib import sha1
from typing import NamedTuple

CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]{1,16})[ \t]*(?:;[^\r\n]*)?\r?\n")
LINE_END_PATTERN = re.compile(rb"\r?\n")
HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
CHUNKED_ENCODING_PATTERN = re.compile(
    rb"^transfer-encoding:[^\n]*\bchunked\s*$", re.IGNORECASE | re.MULTILINE
)
MAX_BLOCK_BYTES = 2**31 - 2**20


class CorruptRecordError(ValueError):
    """Raised when a record cannot be fully parsed. The message gives the reason."""


class Record(NamedTuple):
    """A WARC record's header fields and content block. Field names are lowercase."""

    fields: dict[str, str]
    block: bytes

    def number(self, name: str) -> int | None:
        value = self.fields.get(name, "")
        return (
            int(value)
            if re.fullmatch(r"-?[0-9]{1,19}", value) and -(2**63) <= int(value) < 2**63
            else None
        )


def payload_digest(payload: bytes) -> str:
    return b32encode(sha1(payload, usedforsecurity=False).digest()).decode()


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"%b%b\r\n\r\n" % (
        f"WARC/1.1\r\n{header}Content-Length: {len(block)}\r\n\r\n".encode(),
        block,
    )


def decode_records(archive: bytes) -> Iterator[Record]:
    """Yield the records of a plain or gzipped archive, raising ``CorruptRecordError`` at the first unreadable one."""
    stream = io.BytesIO(archive)
    stream = (
        gzip.GzipFile(fileobj=stream) if archive.startswith(b"\x1f\x8b") else stream
    )
    try:
        for line in stream:
            if line.isspace():
                continue
            if not line.startswith(b"WARC/"):
                raise CorruptRecordError("no record begins here")
            header = Record(_read_fields(stream), b"")
            length = header.number("content-length")
            if (
                length is None
                or not 0 <= length <= MAX_BLOCK_BYTES
                or len(block := stream.read(length)) < length
            ):
                raise CorruptRecordError("record is cut short")
            yield Record(header.fields, block)
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise CorruptRecordError("compressed data is damaged") from error


def _read_fields(stream: io.IOBase) -> dict[str, str]:
    fields, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            fields[name] = f"{fields[name]} {line.strip()}".lstrip()
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip(" \t")
    return fields


def encode_chunks(payload: bytes, chunk_size: int) -> bytes:
    chunks = (
        payload[start : start + chunk_size]
        for start in range(0, len(payload), chunk_size)
    )
    return (
        b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
        + b"0\r\n\r\n"
    )


def extract_http_payload(block: bytes) -> bytes:
    """Return the HTTP response body without chunk framing, extensions or trailers. Non-HTTP blocks pass through."""
    if not block.startswith(b"HTTP/"):
        return block
    if not (header_end := HEADER_END_PATTERN.search(block)):
        raise CorruptRecordError("HTTP head has no end")
    if not CHUNKED_ENCODING_PATTERN.search(block, 0, header_end.start()):
        return block[header_end.end() :]
    chunks, delimiter = [], header_end
    while delimiter and (size_line := CHUNK_SIZE_PATTERN.match(block, delimiter.end())):
        if not (chunk_size := int(size_line[1], 16)):
            return b"".join(chunks)
        chunks.append(block[size_line.end() : size_line.end() + chunk_size])
        delimiter = LINE_END_PATTERN.match(block, size_line.end() + len(chunks[-1]))
    raise CorruptRecordError("chunk framing is broken")
