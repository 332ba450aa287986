"""Encode and parse WARC 1.1 records, each stored as one gzip member and framed by Content-Length."""

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

_HEADER_TERMINATOR = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_CHUNK_BYTES = 16_384


class CorruptRecordError(ValueError):
    """Raised when a gzip member does not contain exactly one valid WARC record."""


@dataclass
class Record:
    """A parsed record with lowercase header names, or the parse error at the given offset."""

    offset: int
    headers: dict[str, str] = field(default_factory=dict)
    http_headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    payload_sha1: str | None = None
    error: str | None = None


def encode_headers(first_line: str, headers: Mapping[str, object]) -> bytes:
    """Serialize WARC or HTTP headers, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _HEADER_TERMINATOR


def format_sha1_digest(digest: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value (``sha1:<base32>``)."""
    return "sha1:" + base64.b32encode(digest).decode()


def gzip_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Compress a record into one gzip member, adding block digest and content length headers."""
    block_headers = {
        "WARC-Block-Digest": format_sha1_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    record = (
        encode_headers("WARC/1.1", {**headers, **block_headers})
        + block
        + _HEADER_TERMINATOR
    )
    return zlib.compress(record, level, _GZIP_WINDOW)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Read an archive sequentially, keeping one record in memory at a time.

    Corrupt data yields a record with ``error`` set, and reading resumes at the next gzip member.
    """
    offset = 0
    while stream.read(1):
        stream.seek(offset)
        try:
            yield _verify_record(offset, *_parse_member(_GzipMemberReader(stream)))
        except (ValueError, zlib.error) as exc:
            yield Record(offset, error=str(exc))
            _seek_member(stream, offset + 1)
        offset = stream.tell()


class _GzipMemberReader:
    """Reader that decompresses a single gzip member on demand."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._inflater = zlib.decompressobj(_GZIP_WINDOW)

    def read(self, size: int) -> bytes:
        inflater, chunks = self._inflater, []
        while size > 0 and not inflater.eof:
            compressed = self._stream.read(_CHUNK_BYTES)
            chunks.append(inflater.decompress(compressed, min(size, 1 << 30)))
            if not (compressed or chunks[-1] or inflater.eof):
                raise CorruptRecordError("the archive ends inside a record")
            unread = inflater.unused_data if inflater.eof else inflater.unconsumed_tail
            self._stream.seek(-len(unread), io.SEEK_CUR)
            size -= len(chunks[-1])
        return b"".join(chunks)


def _parse_member(reader: _GzipMemberReader) -> tuple[dict[str, str], bytes]:
    buffer = reader.read(_CHUNK_BYTES)
    if not buffer.startswith(b"WARC/"):
        raise CorruptRecordError("the member is no WARC record")
    while _HEADER_TERMINATOR not in buffer:
        chunk = reader.read(len(buffer))
        if not chunk:
            raise CorruptRecordError("the header does not end")
        buffer += chunk
    headers, body = _split_header(buffer)
    if not headers.get("content-length", "").isdecimal():
        raise CorruptRecordError("the record has no content length")
    length = int(headers["content-length"])
    # Request one extra byte so the decompressor reaches the end of the member and checks its CRC.
    body += reader.read(length + len(_HEADER_TERMINATOR) + 1 - len(body))
    if body[length:] != _HEADER_TERMINATOR:
        raise CorruptRecordError("the record does not end at its content length")
    return headers, body[:length]


def _verify_record(offset: int, headers: dict[str, str], block: bytes) -> Record:
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = _split_header(block) if is_http else ({}, block)
    _check_digest(headers, "warc-block-digest", block)
    if headers.get("warc-type") == "revisit":
        digest = headers.get("warc-payload-digest", "")
        sha1 = (
            _parse_digest(digest)[1].hex()
            if digest.lower().startswith("sha1:")
            else None
        )
        return Record(offset, headers, http_headers, payload_sha1=sha1)
    if "warc-truncated" not in headers:
        _check_digest(headers, "warc-payload-digest", payload)
    return Record(
        offset, headers, http_headers, payload, hashlib.sha1(payload).hexdigest()
    )


def _check_digest(headers: dict[str, str], name: str, content: bytes) -> None:
    if name in headers:
        algorithm, expected = _parse_digest(headers[name])
        if hashlib.new(algorithm, content).digest() != expected:
            raise CorruptRecordError(f"{name} does not match")


def _parse_digest(header_value: str) -> tuple[str, bytes]:
    """Parse a base32 or hex digest header value into its algorithm name and raw bytes."""
    algorithm, _, value = header_value.partition(":")
    if len(value) == 2 * hashlib.new(algorithm).digest_size and "=" not in value:
        return algorithm.lower(), bytes.fromhex(value)
    return algorithm.lower(), base64.b32decode(
        value + "=" * (-len(value) % 8), casefold=True
    )


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(_HEADER_TERMINATOR)
    unfolded = (
        head.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, body


def _seek_member(stream: BinaryIO, offset: int) -> None:
    """Seek to the first gzip header at or after ``offset``, or to EOF if there is none."""
    while True:
        stream.seek(offset)
        data = stream.read(_CHUNK_BYTES)
        if _GZIP_MAGIC in data:
            stream.seek(offset + data.index(_GZIP_MAGIC))
            return
        if len(data) < _CHUNK_BYTES:
            return
        offset += len(data) - len(_GZIP_MAGIC) + 1
