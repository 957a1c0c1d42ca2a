"""Serialize and parse WARC 1.1 records (ISO 28500). Each record is compressed as a separate gzip member."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_DOUBLE_CRLF = b"\r\n\r\n"


class Page(NamedTuple):
    page_id: int | None
    url: str | None

    @property
    def target_uri(self) -> str:
        return _UNSAFE_IN_HEADER.sub(
            lambda match: quote(match[0]), self.url or "about:blank"
        )

    def record_id(self, payload_digest: str, occurrence: int = 0) -> str:
        return _record_id(f"{self.page_id} {self.url!a} {payload_digest} {occurrence}")


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _encode_header(first_line: str, fields: dict) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _DOUBLE_CRLF


def _parse_header_fields(header: bytes) -> dict[str, str]:
    return dict(
        line.split(": ", 1) for line in header.decode().split("\r\n")[1:] if line
    )


def _compress_record(fields: dict, block: bytes) -> bytes:
    header = _encode_header(
        "WARC/1.1",
        {**fields, "WARC-Block-Digest": _digest(block), "Content-Length": len(block)},
    )
    # This `wbits` value selects the gzip format, which zlib writes without a timestamp.
    return zlib.compress(header + block + _DOUBLE_CRLF, wbits=16 + zlib.MAX_WBITS)


def build_warcinfo_record(first_record: bytes, date: str) -> bytes:
    """Build the warcinfo record that starts a file. Its id is derived from the record that follows it."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(_digest(first_record)),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _compress_record(
        fields, b"software: leadloom\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page: Page, payload: bytes, date: str, canonical_page: Page | None, occurrence: int
) -> bytes:
    """Build a response record, or a revisit record with only the HTTP header if `canonical_page` is given.

    `occurrence` gives duplicate rows distinct record ids.
    """
    digest = _digest(payload)
    http_header = _encode_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    fields = {
        "WARC-Type": "revisit" if canonical_page else "response",
        "WARC-Record-ID": page.record_id(digest, occurrence),
        "WARC-Date": date,
        "WARC-Target-URI": page.target_uri,
        "WARC-Payload-Digest": digest,
        "Page-ID": page.page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if not canonical_page:
        return _compress_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": canonical_page.record_id(digest),
        "WARC-Refers-To-Target-URI": canonical_page.target_uri,
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": canonical_page.page_id,
    }
    return _compress_record(fields | revisit_fields, http_header)


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield (header fields, content block) per record in a decompressed stream. Raises ValueError if one is corrupt."""
    while header := stream.readline():
        while not header.endswith(_DOUBLE_CRLF) and (line := stream.readline()):
            header += line
        if not (header.startswith(b"WARC/") and header.endswith(_DOUBLE_CRLF)):
            raise ValueError(f"Not a WARC header: {header[:80]!r}")
        fields = _parse_header_fields(header)
        block = stream.read(int(fields["Content-Length"]))
        if (
            stream.read(len(_DOUBLE_CRLF)) != _DOUBLE_CRLF
            or _digest(block) != fields["WARC-Block-Digest"]
        ):
            raise ValueError(f"Record {fields['WARC-Record-ID']} is damaged")
        yield fields, block


def parse_page_record(fields: dict[str, str], block: bytes) -> dict:
    """Parse a response or revisit record into a page row."""
    http_header, _, payload = block.partition(_DOUBLE_CRLF)
    is_response = fields["WARC-Type"] == "response"
    if is_response and _digest(payload) != fields["WARC-Payload-Digest"]:
        raise ValueError(
            f"The payload of record {fields['WARC-Record-ID']} doesn't match its digest"
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "payload_bytes": (
            len(payload)
            if is_response
            else int(_parse_header_fields(http_header)["Content-Length"])
        ),
        "payload_digest": base64.b32decode(
            fields["WARC-Payload-Digest"].removeprefix("sha1:")
        ).hex(),
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to,
        "url": fields["WARC-Target-URI"],
        "payload": payload if is_response else None,
    }
