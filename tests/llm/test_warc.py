"""WARC read and write tests. All pages and records are synthetic, and some are deliberately corrupted."""

import gzip
import random
import re
import zlib
from base64 import b32encode
from hashlib import sha1

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm.warc import HTTP_HEAD, ArchiveLayout, read_archives, write_archives
from panelcast.llm.warc_records import (
    CorruptRecordError,
    encode_chunks,
    extract_http_payload,
)
from tests.compare import assert_rows_equal
from tests.llm.corpora import generate_prose, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
CHUNKED_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\nTRANSFER-ENCODING: Chunked\r\n\r\n"
CHUNKED_RESPONSE_HEADER += (
    b"4;x=1\r\nWiki\r\nA\r\npedia \r\nin\r\n0\r\nTrailer: 1\r\n\r\n"
)


def make_warc_record(kind, record_id, block=b"", **fields):
    header = "".join(
        f"WARC-{field.replace('_', '-')}: {value}\r\n"
        for field, value in fields.items()
    )
    header = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID:\r\n {record_id}\r\n{header}Content-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def segments(record_id, total=len(CHUNKED_RESPONSE_HEADER)):
    continuation_fields = {"segment_origin_id": record_id}
    return [
        make_warc_record(
            "response", record_id, CHUNKED_RESPONSE_HEADER[:20], segment_number=1
        ),
        make_warc_record(
            "continuation",
            f"{record_id}2",
            CHUNKED_RESPONSE_HEADER[20:60],
            segment_number=2,
            **continuation_fields,
        ),
        make_warc_record(
            "continuation",
            f"{record_id}3",
            CHUNKED_RESPONSE_HEADER[60:],
            segment_number=3,
            segment_total_length=total,
            **continuation_fields,
        ),
    ]


def test_write_read_round_trip_preserves_pages(spark, table, tmp_path):
    adversarial_text = "é\0\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n0\r\n\r\n"
    long_text = generate_prose(random.Random(0), 100_000)
    pages = {
        -5: adversarial_text,
        1: None,
        2: "",
        3: long_text,
        4: long_text,
        5: adversarial_text,
        6: "ab",
        7: "ab",
        2**62: "x" * 1000,
    }
    rows = [
        (page_id, f"http://a.example/{page_id}", html)
        for page_id, html in pages.items()
    ]
    rows += [
        rows[0],
        (None, "http://lost.example/", "x"),
        (8, None, "<p>"),
        (9, "http://a.example/é \r\nx: y", "<b>"),
    ]
    layout = ArchiveLayout(segment_bytes=1000, chunk_bytes=333, revisit_from_bytes=3)
    write_archives(
        with_conflicting_columns(table(PAGES_SCHEMA, *rows).repartition(3)),
        f"{tmp_path}/warc",
        layout,
    )

    rows_by_id = {
        row.page_id: row for row in read_archives(spark, f"{tmp_path}/warc").collect()
    }
    assert rows_by_id.keys() == {*pages, 8, 9} and not any(
        row.problem for row in rows_by_id.values()
    )
    for page_id, html in pages.items():
        row, payload, original_id = (
            rows_by_id[page_id],
            (html or "").encode(),
            {4: 3, 5: -5}.get(page_id),
        )
        assert (row.payload, row.payload_bytes, row.url) == (
            payload,
            len(payload),
            f"http://a.example/{page_id}",
        )
        assert row.payload_digest == b32encode(sha1(payload).digest()).decode()
        assert (row.record_type, row.refers_to) == (
            "revisit" if original_id else "response",
            original_id,
        )
    assert (rows_by_id[8].url, rows_by_id[9].url) == (
        "about:blank",
        "http://a.example/é%20%0D%0Ax:%20y",
    )

    member_count = 0
    for data in (path.read_bytes() for path in (tmp_path / "warc").glob("*.warc.gz")):
        while data:
            decompressor = zlib.decompressobj(31)
            header, _, block = decompressor.decompress(data).partition(b"\r\n\r\n")
            assert (
                decompressor.eof
                and header.startswith(b"WARC/1.1\r\n")
                and block.endswith(b"\r\n\r\n")
            )
            assert (
                int(re.search(rb"Content-Length: (\d+)", header)[1])
                == len(block) - 4
                <= 1000
            )
            data = decompressor.unused_data
            member_count = member_count + 1
    assert member_count > len(long_text) / 1000


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    valid_segments = segments("whole")
    conflicting_segment = make_warc_record(
        "continuation", "x", b"?", segment_origin_id="two", segment_number=2
    )
    records_a = [
        valid_segments[2],
        make_warc_record("warcinfo", "info"),
        *segments("gap")[::2],
        *segments("headless")[1:],
        valid_segments[1],
    ]
    records_b = [
        valid_segments[1],
        valid_segments[0],
        *segments("endless")[:2],
        *segments("short", total=999),
    ]
    records_b += [*segments("two"), conflicting_segment]
    records_b += [
        make_warc_record("revisit", "again", refers_to="whole"),
        make_warc_record("revisit", "orphan", refers_to="gap"),
    ]
    records_b += [
        make_warc_record("response", "torn", CHUNKED_RESPONSE_HEADER[:70]),
        make_warc_record("resource", "file", b"HTTP/ is no framing here"),
    ]
    records_b += [
        make_warc_record(
            "response",
            "forged",
            CHUNKED_RESPONSE_HEADER,
            payload_digest=f"sha1:{'A' * 32}",
        )
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records_a) + valid_segments[0][:-9])
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(records_b)))
    (tmp_path / "c.warc.gz").write_bytes(gzip.compress(valid_segments[0])[:30])
    expected = [
        (record_id, b"Wikipedia \r\nin", None) for record_id in ("whole", "again")
    ]
    expected += [
        (record_id, None, "segments are missing")
        for record_id in ("gap", "headless", "endless")
    ]
    expected += [
        ("file", b"HTTP/ is no framing here", None),
        ("short", None, "total length differs"),
        ("two", None, "segments conflict"),
        ("orphan", None, "no original with this payload"),
        ("torn", None, "chunk framing is broken"),
        ("forged", None, "payload digest differs"),
        (None, None, "record is cut short"),
        (None, None, "compressed data is damaged"),
    ]
    assert_rows_equal(
        read_archives(spark, str(tmp_path)).select("record_id", "payload", "problem"),
        expected,
    )


def test_empty_input_writes_empty_archive_and_overwrite_is_rejected(
    spark, table, tmp_path
):
    write_archives(table(PAGES_SCHEMA), f"{tmp_path}/warc")
    assert read_archives(spark, f"{tmp_path}/warc").isEmpty()
    with pytest.raises(Exception, match="already exists"):
        write_archives(table(PAGES_SCHEMA), f"{tmp_path}/warc")


@given(st.binary(max_size=60), st.integers(1, 20))
@settings(deadline=None, database=None)
def test_chunked_encoding_round_trips_and_raises_on_truncation(payload, chunk_size):
    block = HTTP_HEAD + encode_chunks(payload, chunk_size)
    assert extract_http_payload(block) == payload
    for end in range(len(HTTP_HEAD), len(block) - 2):
        with pytest.raises(CorruptRecordError):
            extract_http_payload(block[:end])
