"""Serialization and parsing of WARC 1.1 (ISO 28500) response and revisit records."""

import base64
import hashlib
from urllib.parse import quote

from pyspark.sql.types import BinaryType, LongType, StringType, StructType

RESPONSE, REVISIT = "response", "revisit"

# The payload size and hex SHA-1 digest always describe the full payload, which only response records store.
RECORD_SCHEMA = (
    StructType()
    .add("record_id", StringType())
    .add("record_type", StringType())
    .add("page_id", LongType())
    .add("url", StringType())
    .add("date", StringType())
    .add("payload_bytes", LongType())
    .add("payload_digest", StringType())
    .add("refers_to_record", StringType())
    .add("payload", BinaryType())
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="
_PLACEHOLDER_URL = "about:blank"
_HEADER_TERMINATOR = b"\r\n\r\n"


def format_record(record: dict) -> bytes:
    """Serialize a record matching ``RECORD_SCHEMA`` to WARC bytes, percent-encoding invalid characters in its URL."""
    block = _HTTP_HEADER.format(record["payload_bytes"]).encode() + (
        record["payload"] or b""
    )
    is_revisit = record["record_type"] == REVISIT
    headers = {
        "WARC-Type": record["record_type"],
        "WARC-Record-ID": f"<{record['record_id']}>",
        "WARC-Date": record["date"],
        "WARC-Target-URI": quote(record["url"] or _PLACEHOLDER_URL, _URI_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(record['payload_digest'])).decode()}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": f"<{record['refers_to_record']}>" if is_revisit else None,
        "Page-ID": record["page_id"],
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return b"".join(
        ["\r\n".join(lines).encode(), _HEADER_TERMINATOR, block, _HEADER_TERMINATOR]
    )


def parse_record(data: bytes, start: int) -> tuple[dict, int]:
    """Parse the record at ``start`` and return it with the offset of the next record.

    Raises ``ValueError`` if the record or its payload is corrupt.
    """
    if not data.startswith(b"WARC/1.", start):
        raise ValueError(f"no record starts at offset {start}")
    headers, block_start = _parse_header(data, start)
    block_end = block_start + int(headers["content-length"])
    if not data.startswith(_HEADER_TERMINATOR, block_end):
        raise ValueError(
            f"the record at offset {start} does not have its stated length"
        )
    http_headers, payload_start = _parse_header(data, block_start)
    payload = (
        data[payload_start:block_end] if headers["warc-type"] == RESPONSE else None
    )
    digest = base64.b32decode(headers["warc-payload-digest"].removeprefix("sha1:"))
    if payload is not None and hashlib.sha1(payload).digest() != digest:
        raise ValueError(
            f"the payload of the record at offset {start} does not match its digest"
        )
    record = {
        "record_id": headers["warc-record-id"].strip("<>"),
        "record_type": headers["warc-type"],
        "page_id": int(headers["page-id"]) if "page-id" in headers else None,
        "url": (
            None
            if headers["warc-target-uri"] == _PLACEHOLDER_URL
            else headers["warc-target-uri"]
        ),
        "date": headers["warc-date"],
        "payload_bytes": (
            int(http_headers["content-length"]) if payload is None else len(payload)
        ),
        "payload_digest": digest.hex(),
        "refers_to_record": headers.get("warc-refers-to", "").strip("<>") or None,
        "payload": payload,
    }
    return record, block_end + len(_HEADER_TERMINATOR)


def _parse_header(data: bytes, start: int) -> tuple[dict[str, str], int]:
    end = data.index(_HEADER_TERMINATOR, start)
    lines = (line.partition(":") for line in data[start:end].decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in lines}, end + len(
        _HEADER_TERMINATOR
    )
