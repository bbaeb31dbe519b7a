"""Tests for WARC I/O, using round trips and handwritten records. All pages and corrupt records are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import random

import pytest

from kerbside.llm.warc import read_archives, resolve_revisits, write_archives
from kerbside.llm.warc_records import encode_chunked, decode_chunked
from kerbside.sources.scratch import write_scratch_table
from tests.support import assert_rows, make_df, to_tuples

PAGE_SCHEMA = "page_id long, url string, html string, payload string, digest string, original string"
HTTP_HEADERS = b"HTTP/1.1 404 Gone\r\ntransfer-encoding: Chunked\r\n\r\n"
RESPONSE = HTTP_HEADERS + b"4;x=1\r\nbus \r\nA\r\nstop\r\n0\r\n!\r\n0\r\nA: b\r\n\r\n"


def record(block: bytes, *headers: str) -> bytes:
    return (
        "\r\n".join(
            ["WARC/1.0", *headers, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def make_segmented_records(
    record_id: str, block: bytes = RESPONSE, total: int | None = None
) -> list[bytes]:
    first, *rest = (block[start : start + 8] for start in range(0, len(block), 8))
    records = [
        record(
            first,
            "WARC-Type: response",
            f"WARC-Record-ID: {record_id}",
            "WARC-Segment-Number: 1",
        )
    ]
    for number, segment in enumerate(rest, 2):
        final_headers = [f"WARC-Segment-Total-Length: {total or len(block)}"] * (
            number == len(rest) + 1
        )
        origin_header = f"warc-segment-origin-id: {record_id}"
        records.append(
            record(
                segment,
                "WARC-Type: continuation",
                origin_header,
                f"WARC-Segment-Number: {number}",
                *final_headers,
            )
        )
    return records


def test_segmented_pages_round_trip_across_multiple_files(spark, tmp_path):
    page = "<p>é</p>" * 50
    delimiter_page = "\r\n\r\nWARC/1.1\r\n0\r\n\r\n" * 20
    cases = [
        ((5, "http://a/\r\nX-Page-ID: 1", page), "revisit", 3),
        ((3, "http://b/", page), "response", None),
        ((3, "http://b/", page), "response", None),
        ((3, "http://c/", page), "revisit", 3),
        ((None, None, page), "revisit", 3),
        ((6, None, None), "response", None),
        ((7, "", ""), "response", None),
        ((8, "u", "x" * 99), "response", None),
        ((9, "u", "x" * 99), "response", None),
        ((10, "u", "é" * 50), "response", None),
        ((11, "u", "é" * 50), "revisit", 10),
        ((-12, "u", delimiter_page), "response", None),
        ((13, "u", "long " * 40_000), "response", None),
    ]
    pages_df = make_df(spark, PAGE_SCHEMA, [row for row, _, _ in cases]).coalesce(2)
    manifest_df = write_archives(
        pages_df,
        f"{tmp_path}/web archive",
        segment_bytes=150,
        chunk_bytes=37,
        file_bytes=60_000,
    )
    records_df = write_scratch_table(read_archives(manifest_df))
    resolved_df = resolve_revisits(records_df, "payload", "payload_digest")

    expected = []
    for (page_id, _, html), record_type, original_page_id in cases:
        payload = (html or "").encode()
        expected.append(
            (
                page_id,
                payload,
                hashlib.sha256(payload).hexdigest(),
                record_type,
                original_page_id,
                None,
            )
        )
    columns = (
        "page_id",
        "payload",
        "payload_digest",
        "record_type",
        "original_page_id",
        "problem",
    )
    assert_rows(to_tuples(resolved_df, *columns), expected)
    assert manifest_df.count() > 4 and max(to_tuples(records_df, "n_segments")) > (
        1000,
    )


def test_reassembles_segments_in_order_and_reports_corrupt_records(spark, tmp_path):
    records = [
        *make_segmented_records("<whole>"),
        make_segmented_records("<whole>")[4],
        *make_segmented_records("<short>", total=7),
        *make_segmented_records("<headless>")[1:],
    ]
    records += [
        *make_segmented_records("<endless>")[:-1],
        *make_segmented_records("<torn>", RESPONSE[:60]),
        *make_segmented_records("<twofold>"),
    ]
    records += [
        make_segmented_records("<twofold>", RESPONSE.upper())[3],
        record(b"x", "WARC-Record-ID: <plain>"),
    ]
    records += [
        record(RESPONSE, "WARC-Record-ID: <forged>", "WARC-Payload-Digest: sha1:AAAA")
    ]
    random.Random(1).shuffle(records)
    (tmp_path / "a.warc").write_bytes(b"".join(records[:30]) + record(b"cut off")[:-8])
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records[30:])))

    manifest_df = make_df(
        spark, "path string", [(None,), *((str(path),) for path in tmp_path.iterdir())]
    )
    assert_rows(
        to_tuples(
            read_archives(manifest_df), "record_id", "status", "payload", "problem"
        ),
        [
            ("<whole>", 404, b"bus stop\r\n0\r\n!", None),
            ("<plain>", None, b"x", None),
            ("<short>", None, None, "wrong total length"),
            ("<headless>", None, None, "missing segments"),
            ("<endless>", None, None, "missing segments"),
            ("<twofold>", None, None, "conflicting segments"),
            ("<torn>", None, None, "broken chunks"),
            ("<forged>", 404, None, "wrong digest"),
            (None, None, None, "broken framing"),
        ],
    )


@pytest.mark.parametrize(
    "body",
    [b"", b"5\r\nab\r\n0\r\n\r\n", b"zz\r\n", b"1\r\na\r\n", b"f" * 40 + b"\r\n"],
)
def test_malformed_chunked_body_raises(body):
    assert decode_chunked(encode_chunked(body, 3)) == body
    with pytest.raises(ValueError):
        decode_chunked(body)


def test_empty_input_produces_no_files_or_rows(spark, tmp_path):
    assert (
        read_archives(
            write_archives(make_df(spark, PAGE_SCHEMA, []), str(tmp_path))
        ).collect()
        == []
    )
