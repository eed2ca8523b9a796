"""Serialise and parse WARC 1.1 records. Output is deterministic and uses no system clock or random numbers."""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

_WARC_VERSION_LINE = b"WARC/1.1\r\n"
_DOUBLE_CRLF = b"\r\n\r\n"
# Standard profile URI for a revisit record whose payload is identical to that of the record it refers to.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    + _DOUBLE_CRLF
)

PAGE_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
    "payload_digest string, payload binary"
)


class DamagedArchiveError(ValueError):
    """Raised when an archive fails a length or digest check, or does not match its manifest."""


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of each file."""
    headers = {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
    block = b"software: statloom\r\nformat: WARC File Format 1.1\r\n"
    return _record("warcinfo", _record_id(file_name, date), date, headers, block)


def build_page_record(
    page_id: int, url: bytes, payload: bytes, date: str, original: Mapping | None = None
) -> bytes:
    """Build a response record, or a revisit record with no payload if ``original`` (``page_id``, ``url``) is given."""
    headers = {
        "WARC-Target-URI": _format_target_uri(page_id, url),
        "WARC-Payload-Digest": _digest(payload),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    record_id = _record_id(page_id, url, date)
    http_header = _HTTP_HEADER_TEMPLATE % len(payload)
    if original is None:
        return _record("response", record_id, date, headers, http_header + payload)
    headers |= {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(original["page_id"], original["url"], date),
        "WARC-Refers-To-Target-URI": _format_target_uri(
            original["page_id"], original["url"]
        ),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return _record("revisit", record_id, date, headers, http_header)


def read_pages(stream: BinaryIO) -> Iterator[dict]:
    """Yield response and revisit records from an uncompressed stream as ``PAGE_SCHEMA`` rows, verifying digests."""
    while version := stream.readline():
        lines = iter(lambda: stream.readline().rstrip(b"\r\n"), b"")
        headers = dict(line.decode().partition(": ")[::2] for line in lines)
        block = stream.read(int(headers.get("Content-Length", 0)))
        if (
            version != _WARC_VERSION_LINE
            or stream.read(len(_DOUBLE_CRLF)) != _DOUBLE_CRLF
            or headers.get("WARC-Block-Digest") != _digest(block)
        ):
            raise DamagedArchiveError(
                f"Record {headers.get('WARC-Record-ID')} is cut off or altered."
            )
        if headers["WARC-Type"] != "warcinfo":
            yield _parse_page_record(headers, block)


def _parse_page_record(headers: Mapping[str, str], block: bytes) -> dict:
    http_header, _, payload = block.partition(_DOUBLE_CRLF)
    is_revisit = headers["WARC-Type"] == "revisit"
    if not is_revisit and headers["WARC-Payload-Digest"] != _digest(payload):
        raise DamagedArchiveError(
            f"The payload of record {headers['WARC-Record-ID']} does not match its digest."
        )
    return {
        "page_id": int(headers["Page-ID"]),
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "refers_to": int(headers["Refers-To-Page-ID"]) if is_revisit else None,
        "payload_bytes": int(http_header.rpartition(b" ")[2]),
        "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload": None if is_revisit else payload,
    }


def _record(
    record_type: str,
    record_id: str,
    date: str,
    headers: Mapping[str, object],
    block: bytes,
) -> bytes:
    common_headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
    }
    headers = {
        **common_headers,
        **headers,
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    return (
        _WARC_VERSION_LINE
        + "\r\n".join(f"{name}: {value}" for name, value in headers.items()).encode()
        + _DOUBLE_CRLF
        + block
        + _DOUBLE_CRLF
    )


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _format_target_uri(page_id: int, url: bytes) -> str:
    """Percent-encode URL characters that could break a header line. An empty URL becomes ``urn:page:<id>``."""
    return quote(url, safe=string.punctuation) or f"urn:page:{page_id}"


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
