import base64
import gzip
import hashlib
import re

import pytest

from tests.llm.corpora import (
    sort_rows,
    rows_of,
    read_sample_rows,
    table,
    drop_null_ids,
    with_edge_case_rows,
)
from tickertone.llm.queries import archived_pages
from tickertone.llm.warc import (
    read_pages,
    read_records,
    resolve_revisits,
    write_archives,
)
from tickertone.llm.warc_records import format_record, parse_records

PAGE_SCHEMA = "page_id long, html string, url string"
RESOLVED_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)
# Synthetic test page whose body looks like the start of another WARC record.
HTML_WITH_WARC_HEADER = (
    "<p>\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\n</p>"
)


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def brute_force_records(rows, min_bytes=0):
    payloads = [
        (page_id, (html or "").encode()) for page_id, html, *_ in drop_null_ids(rows)
    ]
    latest_ids = {payload: page_id for page_id, payload in sorted(payloads)}
    for page_id, payload in payloads:
        is_revisit = len(payload) >= min_bytes and latest_ids[payload] != page_id
        yield page_id, len(payload), digest(payload), *(
            ("revisit", latest_ids[payload]) if is_revisit else ("response", None)
        )


def make_edge_case_pages():
    rows = with_edge_case_rows(
        [HTML_WITH_WARC_HEADER] * 30 + ["tiny", "tiny", "<p>once</p>"]
    )
    return [
        (
            page_id,
            html,
            f"https://example.org/{page_id}" if page_id and page_id % 2 else None,
        )
        for page_id, html in rows
    ]


def test_archived_pages_matches_brute_force(spark, data_dir):
    expected = brute_force_records(
        read_sample_rows(data_dir, "pages", "page_id", "html")
    )
    assert rows_of(archived_pages(spark, data_dir)) == sort_rows(expected)


def test_payloads_are_deduplicated_on_write_and_restored_on_read(
    spark, tmp_path, no_broadcasts
):
    rows = make_edge_case_pages()
    archive_dir = tmp_path / "archives"
    write_archives(table(spark, rows, PAGE_SCHEMA), str(archive_dir))
    assert rows_of(
        resolve_revisits(read_records(spark, str(archive_dir))).select(
            *RESOLVED_COLUMNS
        )
    ) == sort_rows(brute_force_records(rows))
    expected_pages = [
        (page_id, url or "about:blank", (html or "").encode())
        for page_id, html, url in drop_null_ids(rows)
    ]
    assert rows_of(read_pages(spark, str(archive_dir))) == sort_rows(expected_pages)
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in archive_dir.glob("*.warc.gz")
    )
    assert decompressed.count(HTML_WITH_WARC_HEADER.encode()) == 1
    assert set(re.findall(rb"WARC-Refers-To: (\S+)", decompressed)) < set(
        re.findall(rb"WARC-Record-ID: (\S+)", decompressed)
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = make_edge_case_pages()
    path = str(tmp_path / "archives")
    write_archives(table(spark, rows, PAGE_SCHEMA), path, min_revisit_bytes=5)
    assert rows_of(
        resolve_revisits(read_records(spark, path)).select(*RESOLVED_COLUMNS)
    ) == sort_rows(brute_force_records(rows, 5))


def test_resolves_revisits_in_third_party_archives(spark, tmp_path):
    # Synthetic records: a warcinfo, a response, its revisit with a folded header, and an orphaned revisit.
    (tmp_path / "crawl.warc").write_bytes(
        b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
        b"WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID: <a>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
        b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Record-ID: <b>\r\nWARC-Payload-Digest:\r\n sha1:%s\r\n"
        b"Content-Length: 0\r\n\r\n\r\n\r\n"
        b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Record-ID: <c>\r\nContent-Length: 0\r\n\r\n"
        % digest(b"abc").encode()
    )
    resolved_df = resolve_revisits(read_records(spark, str(tmp_path)))
    actual = rows_of(
        resolved_df.select("record_id", "payload_bytes", "refers_to_record")
    )
    assert actual == [("<a>", 3, None), ("<b>", 3, "<a>"), ("<c>", None, None)]


def test_handles_large_payloads_header_injection_and_truncated_records():
    payload = b"x" * (17 << 20)
    # Synthetic URL that attempts CRLF header injection.
    page = {
        "page_id": 1,
        "url": "http://example.org/a b\r\nWARC-Type: revisit",
        "original": None,
        "payload": payload,
    }
    record = format_record(
        page
        | {"digest": hashlib.sha1(payload).digest(), "payload_bytes": len(payload)},
        "2024",
    )
    (parsed,) = parse_records(record)
    assert record.endswith(b"\0") and (parsed["record_type"], parsed["payload"]) == (
        "response",
        payload,
    )
    with pytest.raises(ValueError, match="cut short"):
        list(parse_records(gzip.decompress(record)[:5000]))


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(table(spark, [], PAGE_SCHEMA), str(tmp_path / "archives"))
    assert (
        resolve_revisits(read_records(spark, str(tmp_path / "archives"))).count() == 0
    )
