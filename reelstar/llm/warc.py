"""Serialize and parse individual WARC 1.1 records (ISO 28500) and their CDXJ index entries."""

from __future__ import annotations

import base64
import hashlib
import json
import re
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime
from urllib.parse import quote, unquote

from reelstar.llm.zip_directory import BadArchive

RESPONSE, REVISIT = "response", "revisit"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b"
_URL_PATTERN = re.compile(r"https?://(?:www\.)?([^/?#:]*)(:\d+)?/?([^#]*)")
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")


@dataclass(frozen=True)
class Record:
    """A serialized WARC record, stored as a single gzip member so it can be decompressed independently."""

    url: str
    captured_at: datetime
    media_type: str
    digest: str
    content: bytes

    def index_line(self, filename: str, offset: int) -> str:
        location = {"filename": filename, "offset": offset, "length": len(self.content)}
        fields = {
            "url": self.url,
            "mime": self.media_type,
            "status": 200,
            "digest": f"sha1:{self.digest}",
            **location,
        }
        return f"{_sort_key(self.url)} {self.captured_at:%Y%m%d%H%M%S} {json.dumps(fields)}\n"


def build_page_record(
    page_id: str | None,
    url: str | None,
    html: bytes,
    original_id: str | None,
    timestamp: datetime,
) -> Record:
    """Build a page's response record, or a revisit record if ``original_id`` names a page with the same payload."""
    digest = payload_digest(html)
    target_uri = quote(url or f"urn:page:{page_id or ''}", safe=string.punctuation)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    is_revisit = original_id is not None
    block = http if is_revisit else http + html
    headers = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": f"{timestamp:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": target_uri,
        "WARC-Page-ID": None if page_id is None else quote(page_id),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(original_id, digest) if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in headers.items()
                if value is not None
            ),
        ]
    )
    content = zlib.compress(
        head.encode() + _BLANK_LINE + block + _BLANK_LINE, level=4, wbits=_GZIP
    )
    return Record(
        target_uri,
        timestamp,
        "warc/revisit" if is_revisit else "text/html",
        digest,
        content,
    )


def parse_record(content: bytes) -> dict[str, str | bytes | None]:
    """Parse one gzipped or uncompressed record. The payload and digest are ``None`` for revisit records."""
    if content.startswith(_GZIP_MAGIC):
        content = zlib.decompress(content, _GZIP)
    head, _, body = content.partition(_BLANK_LINE)
    version, *lines = _FOLDED_LINE.sub(" ", head.decode(errors="replace")).split("\r\n")
    headers = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = headers.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not length.isdecimal()
        or len(body) < int(length)
    ):
        raise BadArchive("no whole WARC record begins here")
    payload = body[: int(length)]
    if headers.get("content-type", "").startswith("application/http"):
        payload = payload.partition(_BLANK_LINE)[2]
    is_revisit = headers.get("warc-type") == REVISIT
    return {
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "refers_to_record": headers.get("warc-refers-to"),
        "page_id": (
            unquote(headers["warc-page-id"]) if "warc-page-id" in headers else None
        ),
        "url": headers.get("warc-target-uri"),
        "captured_at": headers.get("warc-date"),
        "payload": None if is_revisit else payload,
        "payload_digest": None if is_revisit else payload_digest(payload),
    }


def parse_index_entries(blocks: Iterable[bytes], gzipped: bool) -> Iterator[dict]:
    """Yield the JSON entries of a CDXJ index streamed in blocks of any size."""
    for line in _iter_lines(_gunzip_blocks(blocks) if gzipped else blocks):
        if line.strip() and not line.startswith(b"!"):
            yield json.loads(line.split(b" ", 2)[-1])


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: str | None, digest: str) -> str:
    """Return a deterministic record id, so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'urn:sha1:{digest}#{page_id!r}').urn}>"


def _sort_key(url: str) -> str:
    """Return the URL in SURT form (host reversed), so a site's pages sort together in the index."""
    # Escape "!" because CDXJ treats lines that start with it as metadata.
    key = url.lower().replace("!", "%21")
    if not (url_match := _URL_PATTERN.match(key)):
        return key
    host, port, path = url_match.groups("")
    return f"{','.join(reversed(host.split('.')))}{port})/{path}"


def _gunzip_blocks(blocks: Iterable[bytes]) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(_GZIP)
    for block in blocks:
        while block:
            yield decompressor.decompress(block)
            block = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(_GZIP)


def _iter_lines(blocks: Iterable[bytes]) -> Iterator[bytes]:
    partial_line = b""
    for block in blocks:
        *lines, partial_line = (partial_line + block).split(b"\n")
        yield from lines
    yield partial_line
