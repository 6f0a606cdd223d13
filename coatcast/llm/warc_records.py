"""Build, parse and validate individual WARC 1.1 (Web ARChive) records."""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

# Standard WARC profile for revisit records with an identical payload.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# Punctuation allowed in a URI without percent-encoding.
_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"

_HEADER_TERMINATOR = b"\r\n\r\n"


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def build_record_id(*key_parts: object) -> str:
    """Derive a deterministic record id from ``key_parts``, stable across runs and tasks."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts))}>"


def build_target_uri(url: str | None, page_id: int | None) -> str:
    """Percent-encode the URL for safe use in a header, or return a URN if the URL is missing."""
    return (
        quote(url, _URI_SAFE_CHARS)
        if url
        else f"urn:page:{'unknown' if page_id is None else page_id}"
    )


def build_http_header(payload: bytes) -> bytes:
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )


def compress_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as a standalone gzip member, omitting ``None`` fields and adding the length and digest."""
    fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return zlib.compress(
        _HEADER_TERMINATOR.join(["\r\n".join(lines).encode(), block, b""]),
        level,
        wbits=31,
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """The fields, by lower-case name, and the block of each record. A cut or altered record raises ValueError."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, but found {version[:40]!r}.")
        fields = _parse_fields(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
        block = stream.read(int(fields.get("content-length", 0)))
        if stream.read(len(_HEADER_TERMINATOR)) != _HEADER_TERMINATOR or fields.get(
            "warc-block-digest"
        ) != digest(block):
            raise ValueError(
                f"Record {fields.get('warc-record-id')} is cut or altered."
            )
        yield fields, block


def parse_response(block: bytes) -> tuple[dict[str, str], bytes]:
    """Parse an HTTP response into its header fields and payload."""
    header, _, payload = block.partition(_HEADER_TERMINATOR)
    return _parse_fields(iter(header.split(b"\r\n")[1:])), payload


def _parse_fields(lines: Iterator[bytes]) -> dict[str, str]:
    parts = (line.decode().partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in parts}
