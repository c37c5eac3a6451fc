"""Serialize and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from hashlib import sha256
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

# Standard profile URI for revisit records with an identical payload digest.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_MISSING_URL = "about:invalid"
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")
_GZIP_WBITS = 31
_BLANK_LINE = b"\r\n\r\n"


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or fails an integrity check."""


def build_warcinfo_record(name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of each file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(name, date),
        "WARC-Date": date,
    }
    block = b"software: tallyhouse\r\nformat: WARC File Format 1.1\r\n"
    return _build_gzip_member(
        fields | {"Content-Type": "application/warc-fields"}, block
    )


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: Mapping | None,
    date: str,
) -> bytes:
    """Build a response record, or a revisit with no payload if ``original`` (``page_id`` and ``url``) is given."""
    digest = _digest(payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page_id, url, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(url),
        "WARC-Payload-Digest": digest,
        "Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    http_head = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if not original:
        return _build_gzip_member(fields, http_head + payload)
    fields |= {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(
            original["page_id"], original["url"], digest, date
        ),
        "WARC-Refers-To-Target-URI": _format_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return _build_gzip_member(fields, http_head)


def read_pages(chunks: Iterable[bytes]) -> Iterator[dict]:
    """Yield the response and revisit records in one file, validating each record's length and digests."""
    for offset, record in _iter_gzip_members(chunks):
        warc_head, _, rest = record.partition(_BLANK_LINE)
        fields = _parse_headers(warc_head)
        block = rest.removesuffix(_BLANK_LINE)
        if (fields.get("Content-Length"), fields.get("WARC-Block-Digest")) != (
            str(len(block)),
            _digest(block),
        ):
            raise CorruptArchiveError(
                f"The block at offset {offset} doesn't match its header"
            )
        if fields["WARC-Type"] not in ("response", "revisit"):
            continue

        http_head, _, payload = block.partition(_BLANK_LINE)
        is_response = fields["WARC-Type"] == "response"
        if is_response and _digest(payload) != fields["WARC-Payload-Digest"]:
            raise CorruptArchiveError(
                f"The payload at offset {offset} doesn't match its digest"
            )
        yield {
            "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
            "url": (
                None
                if fields["WARC-Target-URI"] == _MISSING_URL
                else fields["WARC-Target-URI"]
            ),
            "record_type": fields["WARC-Type"],
            "refers_to": None if is_response else int(fields["Refers-To-Page-ID"]),
            "payload": payload if is_response else None,
            "payload_bytes": (
                len(payload)
                if is_response
                else int(_parse_headers(http_head)["Content-Length"])
            ),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
            "offset": offset,
        }


def _build_gzip_member(fields: Mapping[str, object], block: bytes) -> bytes:
    fields = {
        **fields,
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return zlib.compress(
        "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE,
        wbits=_GZIP_WBITS,
    )


def _iter_gzip_members(chunks: Iterable[bytes]) -> Iterator[tuple[int, bytes]]:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    parts = []
    start = 0
    position = 0
    for chunk in chunks:
        while chunk:
            try:
                parts.append(decompressor.decompress(chunk))
            except zlib.error as error:
                raise CorruptArchiveError(
                    f"The record at offset {start} can't be unpacked"
                ) from error
            position += len(chunk) - len(decompressor.unused_data)
            chunk = decompressor.unused_data
            if decompressor.eof:
                yield start, b"".join(parts)
                decompressor = zlib.decompressobj(_GZIP_WBITS)
                parts = []
                start = position
    if parts:
        raise CorruptArchiveError(f"The record at offset {start} is cut short")


def _parse_headers(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def _digest(data: bytes) -> str:
    return f"sha256:{sha256(data).hexdigest()}"


def _record_id(*key_parts: object) -> str:
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, ascii(key_parts))}>"


def _format_target_uri(url: str | None) -> str:
    return (
        _MISSING_URL
        if url is None
        else _UNSAFE_IN_URL.sub(lambda match: quote(match[0]), url)
    )
