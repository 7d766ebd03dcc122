"""Serialize and parse WARC 1.1 records, one gzip member per record. Serialization is deterministic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import string
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

COMPRESSION_LEVEL = 6
# Profile URI that the WARC spec defines for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_VERSION_LINE = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"


def build_page_record(
    page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str
) -> bytes:
    """Build a response record, or a revisit record if ``refers_to`` gives the page that stores the payload.

    The extension fields ``Page-ID``, ``Refers-To-Page-ID`` and ``Payload-Length`` let each record be parsed
    independently.
    """
    digest = _sha1(payload)
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode()
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(f"{page_id} {digest}"),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or f"urn:page:{page_id}", safe=string.punctuation),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
        "Payload-Length": len(payload),
    }
    if refers_to is None:
        return _build_gzip_member(fields, http_header + _BLANK_LINE + payload)
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(f"{refers_to} {digest}"),
        "Refers-To-Page-ID": refers_to,
    }
    return _build_gzip_member(fields, http_header + _BLANK_LINE)


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of each file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        fields, b"software: wattshed\r\nformat: WARC File Format 1.1\r\n"
    )


def read_pages(compressed_stream: BinaryIO) -> Iterator[dict]:
    """Yield the response and revisit records of one file. Raise ``ValueError`` on a digest mismatch."""
    with gzip.open(compressed_stream) as stream:
        while version_line := stream.readline():
            if version_line != _VERSION_LINE:
                raise ValueError(f"expected a WARC record, found {version_line[:40]!r}")
            fields = dict(
                line.decode().rstrip("\r\n").split(": ", 1)
                for line in iter(stream.readline, b"\r\n")
            )
            block = stream.read(int(fields["Content-Length"]))
            if (
                stream.read(len(_BLANK_LINE)) != _BLANK_LINE
                or _sha1(block) != fields["WARC-Block-Digest"]
            ):
                raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
            if fields["WARC-Type"] != "warcinfo":
                yield _parse_page(fields, block)


def _parse_page(fields: dict[str, str], block: bytes) -> dict:
    is_response = fields["WARC-Type"] == "response"
    payload = block.partition(_BLANK_LINE)[2] if is_response else None
    if is_response and _sha1(payload) != fields["WARC-Payload-Digest"]:
        raise ValueError(f"the payload of record {fields['WARC-Record-ID']} is damaged")
    return {
        "page_id": int(fields["Page-ID"]),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": None if is_response else int(fields["Refers-To-Page-ID"]),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload_bytes": len(payload) if is_response else int(fields["Payload-Length"]),
        "payload": payload,
    }


def _build_gzip_member(fields: dict, block: bytes) -> bytes:
    fields = fields | {"WARC-Block-Digest": _sha1(block), "Content-Length": len(block)}
    header = "\r\n".join(f"{name}: {value}" for name, value in fields.items()).encode()
    return gzip.compress(
        _VERSION_LINE + header + _BLANK_LINE + block + _BLANK_LINE,
        COMPRESSION_LEVEL,
        mtime=0,
    )


def _sha1(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
