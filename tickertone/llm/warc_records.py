"""Serialize and parse individual WARC 1.1 (ISO 28500) records."""

import base64
import gzip
import hashlib
import io
import string
import uuid
from collections.abc import Iterator
from urllib.parse import quote

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"
# A gzip member ends with the high byte of its uncompressed size. This limit keeps it zero, the frame terminator.
_MEMBER_BYTES = (1 << 24) - 1


def format_record(page: dict, warc_date: str) -> bytes:
    """Serialize a page as a gzipped response record, or as a revisit record if its ``original`` is set."""
    digest = base64.b32encode(page["digest"]).decode()
    original = page["original"]
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}"
    block = http_header.encode() + _BLANK_LINE + (b"" if original else page["payload"])
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], digest, warc_date),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _format_target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{_base32_sha1(block)}",
    }
    if original:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _make_record_id(original["page_id"], digest, warc_date),
            "WARC-Refers-To-Target-URI": _format_target_uri(original["url"]),
            "WARC-Refers-To-Date": warc_date,
        }
    fields |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    warc_header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    record = warc_header.encode() + _BLANK_LINE + block + _BLANK_LINE
    chunks = (
        record[start : start + _MEMBER_BYTES]
        for start in range(0, len(record), _MEMBER_BYTES)
    )
    return b"".join(gzip.compress(chunk, compresslevel=3, mtime=0) for chunk in chunks)


def parse_records(archive: bytes) -> Iterator[dict]:
    """Yield the response and revisit records in a plain or gzipped archive. Response digests are recomputed."""
    stream = io.BytesIO(archive)
    if archive.startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 16)
    for fields, block in _iter_raw_records(stream):
        record_type = fields.get("warc-type")
        page_id = fields.get("warc-page-id", "")
        if record_type not in ("response", "revisit"):
            continue
        payload = None
        digest = (
            fields.get("warc-payload-digest", "").rpartition(":")[2].upper() or None
        )
        if record_type == "response":
            is_http = fields.get("content-type", "").startswith("application/http")
            payload = block.partition(_BLANK_LINE)[2] if is_http else block
            digest = _base32_sha1(payload)
        yield {
            "record_id": fields.get("warc-record-id"),
            "record_type": record_type,
            "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
            "url": fields.get("warc-target-uri"),
            "payload_digest": digest,
            "payload_bytes": None if payload is None else len(payload),
            "payload": payload,
        }


def _iter_raw_records(
    stream: io.BufferedIOBase,
) -> Iterator[tuple[dict[str, str], bytes]]:
    for version in filter(bytes.strip, stream):
        if not version.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, found {version[:40]!r}")
        fields, name = {}, None
        while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
            if name and line[0] in " \t":
                fields[name] = f"{fields[name]} {line.strip()}".strip()
            else:
                name, _, value = line.partition(":")
                name = name.lower()
                fields[name] = value.strip()
        length = int(fields.get("content-length", -1))
        if length < 0 or len(block := stream.read(length)) < length:
            raise ValueError(
                f"The WARC record {fields.get('warc-record-id')} is cut short"
            )
        yield fields, block


def _base32_sha1(content: bytes) -> str:
    return base64.b32encode(
        hashlib.sha1(content, usedforsecurity=False).digest()
    ).decode()


def _make_record_id(page_id: int, digest: str, warc_date: str) -> str:
    """Build a deterministic record id, so that task retries write the same id and revisits can reference it."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{warc_date}/{page_id}/{digest}').urn}>"


def _format_target_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else "about:blank"
