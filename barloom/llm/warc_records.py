"""Serialize and parse WARC 1.1 records, with one record and one gzip member per page."""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# WARC requires a target URI, so pages without a URL use this placeholder.
_FALLBACK_TARGET_URI = "about:invalid"
# The wbits value for a gzip wrapper, which zlib writes without a timestamp.
_GZIP_WBITS = 31


class Capture(NamedTuple):
    """A record's identity. Only duplicate rows share a ``key``; ``repeat`` numbers them."""

    key: str
    page_id: int | None
    url: str | None
    repeat: int = 0

    @property
    def record_id(self) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.key}/{self.repeat}').urn}>"

    @property
    def target(self) -> str:
        """The URL, with whitespace, control and non-ASCII characters percent-encoded."""
        return (
            _FALLBACK_TARGET_URI
            if self.url is None
            else quote(self.url, safe=string.punctuation)
        )


def _digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _build_gzip_member(fields: dict[str, object], block: bytes, level: int) -> bytes:
    fields = fields | {
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    record = b"".join((_VERSION, header.encode(), _BLANK_LINE, block, _BLANK_LINE))
    return zlib.compress(record, level, wbits=_GZIP_WBITS)


def build_warcinfo_member(label: str, date: str, level: int) -> bytes:
    """Build the ``warcinfo`` record that starts a file; ``label`` makes its id unique."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": Capture(f"warcinfo/{label}", None, None).record_id,
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        fields, b"software: barloom\r\nformat: WARC File Format 1.1\r\n", level
    )


def page_member(
    capture: Capture, payload: bytes, original: Capture | None, date: str, level: int
) -> bytes:
    """Build a response record with the payload, or a revisit record if ``original`` is given."""
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": capture.target,
        "WARC-Payload-Digest": _digest(payload),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": capture.page_id,
    }
    if original is None:
        return _build_gzip_member(fields, block + payload, level)
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original.record_id,
        "WARC-Refers-To-Target-URI": original.target,
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original.page_id,
    }
    return _build_gzip_member(fields, block, level)


def _fields(lines: Iterator[bytes]) -> dict[str, str]:
    fields = {}
    for line in lines:
        if not line.strip():
            break
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)


def read_pages(stream: BinaryIO) -> Iterator[dict[str, object]]:
    """Yield responses and revisits from a decompressed stream, raising on a digest mismatch."""
    while version := stream.readline():
        if version != _VERSION:
            raise ValueError(f"expected a WARC record, found {version[:40]!r}")
        fields = _fields(iter(stream))
        record_id = fields["warc-record-id"]
        record_type = fields["warc-type"]
        block = stream.read(int(fields["content-length"]))
        if (
            stream.read(4) != _BLANK_LINE
            or _digest(block) != fields["warc-block-digest"]
        ):
            raise ValueError(f"the block of record {record_id} is damaged")
        if record_type not in (RESPONSE, REVISIT):
            continue
        http_headers, _, payload = block.partition(_BLANK_LINE)
        if (
            record_type == RESPONSE
            and _digest(payload) != fields["warc-payload-digest"]
        ):
            raise ValueError(f"the payload of record {record_id} is damaged")
        target_uri = fields["warc-target-uri"]
        yield {
            "page_id": _parse_optional_int(fields.get("page-id")),
            "url": None if target_uri == _FALLBACK_TARGET_URI else target_uri,
            "record_type": record_type,
            "record_id": record_id,
            "payload_bytes": int(
                _fields(iter(http_headers.splitlines()))["content-length"]
            ),
            "payload_digest": fields["warc-payload-digest"],
            "refers_to": _parse_optional_int(fields.get("refers-to-page-id")),
            "refers_to_record": fields.get("warc-refers-to"),
            "payload": payload if record_type == RESPONSE else None,
        }
