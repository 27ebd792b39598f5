"""Serialize and parse individual WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO

WarcFields = dict[str, object]

_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_CHUNKED_HEADER_PATTERN = re.compile(
    rb"^transfer-encoding:[^\r\n]*\bchunked[ \t]*\r?$", re.IGNORECASE | re.MULTILINE
)


def record_id(*key_parts: object) -> str:
    """Return a deterministic record id derived from `key_parts`, so that task retries write the same id."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts))}>"


def format_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value."""
    return f"sha1:{base64.b32encode(sha1).decode()}"


def is_digest_mismatch(stated_digest: str | None, payload: bytes) -> bool:
    """Return whether `stated_digest` is a SHA-1 digest (base32 or hex) that does not match `payload`."""
    algorithm, _, value = (stated_digest or "").lower().partition(":")
    sha1 = hashlib.sha1(payload).digest()
    return algorithm == "sha1" and value not in (
        sha1.hex(),
        base64.b32encode(sha1).decode().lower(),
    )


def format_record(fields: WarcFields, block: bytes) -> bytes:
    """Serialize one record, omitting fields whose value is None."""
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{header}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def format_segments(
    fields: WarcFields, block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Yield one record, or a first segment and its continuation records if `block` exceeds `segment_bytes`."""
    if len(block) <= segment_bytes:
        yield format_record(fields, block)
        return
    yield format_record(fields | {"WARC-Segment-Number": 1}, block[:segment_bytes])
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": record_id(fields["WARC-Record-ID"], segment_number),
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield format_record(continuation, block[start : start + segment_bytes])


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes] | None]:
    """Yield `(fields, block)` for each record, with lowercase field names, and None once per corrupt region."""
    in_corrupt_region = False
    for line in stream:
        if not line.strip():
            continue
        record = _parse_record(stream) if line.startswith(b"WARC/1.") else None
        if record or not in_corrupt_region:
            yield record
        in_corrupt_region = record is None


def _parse_record(stream: BinaryIO) -> tuple[dict[str, str], bytes] | None:
    fields, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if name and line[0] in " \t":
            fields[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip(" \t")
    length = parse_int64(fields.get("content-length"))
    if length is None or not 0 <= length < 1 << 31:
        return None
    block = stream.read(length)
    return (fields, block) if stream.read(4) == b"\r\n\r\n" else None


def parse_int64(value: str | None) -> int | None:
    """Parse a field value as a signed 64-bit integer, returning None if it is missing or invalid."""
    if (
        value
        and re.fullmatch(r"-?[0-9]{1,19}", value)
        and -(1 << 63) <= int(value) < 1 << 63
    ):
        return int(value)
    return None


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode `payload` with chunked transfer encoding (RFC 9112)."""
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def extract_http_payload(message: bytes) -> bytes | None:
    """Return the HTTP message body without chunk framing, extensions or trailers, or None if the framing is malformed."""
    header, separator, body = message.partition(b"\r\n\r\n")
    if not separator:
        return None
    if not _CHUNKED_HEADER_PATTERN.search(header):
        return body
    chunks, position = [], 0
    while size_line := _CHUNK_SIZE_PATTERN.match(body, position):
        end = size_line.end() + int(size_line[1], 16)
        if end == size_line.end():
            return b"".join(chunks)
        if body[end : end + 2] != b"\r\n":
            break
        chunks.append(body[size_line.end() : end])
        position = end + 2
    return None
