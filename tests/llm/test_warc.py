"""Test WARC write/read round trips, and the reader on hand-written files."""

import gzip
import hashlib
from collections import Counter

import pyarrow as pa
import pytest

from kerbstone.llm.warc import WarcLayout, list_captures, read_warc, write_warc
from kerbstone.llm.warc_format import extract_http_payload
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_TEXTS, table

CHUNKED_HEADER = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    CHUNKED_HEADER
    + b"4;note=x\r\nWiki\r\nA\r\npedia\r\n in\r\n0\r\nExpires: never\r\n\r\n"
)


def pages(spark, rows):
    columns = {
        name: [row[i] for row in rows]
        for i, name in enumerate(("page_id", "url", "html"))
    }
    return table(spark, columns, page_id=pa.int64())


def make_warc_record(record_id, block, *fields):
    header_lines = [
        "WARC/1.0",
        f"WARC-Record-ID: <{record_id}>",
        *fields,
        f"Content-Length: {len(block)}",
        "",
        "",
    ]
    return "\r\n".join(header_lines).encode() + block + b"\r\n\r\n"


def response(record_id, block, *fields):
    return make_warc_record(
        record_id,
        block,
        "WARC-Type: response",
        "Content-Type: application/http;\r\n msgtype=response",
        *fields,
    )


def segments(record_id, total_length):
    """Yield `CHUNKED_RESPONSE` as twelve segments, so that chunk-size lines are split and 10 must sort after 9."""
    blocks = [CHUNKED_RESPONSE[start : start + 8] for start in range(0, 88, 8)] + [
        CHUNKED_RESPONSE[88:]
    ]
    yield response(record_id, blocks[0], "WARC-Segment-Number: 1")
    for number, block in enumerate(blocks[1:], 2):
        fields = [
            "WARC-Type: continuation",
            f"WARC-Segment-Origin-ID: <{record_id}>",
            f"WARC-Segment-Number: {number}",
        ]
        yield make_warc_record(
            f"{record_id}{number}",
            block,
            *fields,
            *[f"WARC-Segment-Total-Length: {total_length}"] * (number == 12),
        )


def test_pages_round_trip_with_revisit_records(spark, tmp_path):
    looks_like_framing = "0\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 40
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        LONG_TEXT,
        looks_like_framing,
        *["é" * 500] * 3,
        *["x" * 999] * 2,
    ]
    rows = [
        (page_id, f"http://example.com/{page_id}", html)
        for page_id, html in enumerate(texts)
    ]
    rows += [
        (-5, None, "no url"),
        (99, "http://example.com/a b\r\nWARC-Type: x", "odd url"),
        (None, "", "é" * 500),
    ]
    archive_dir = tmp_path / "archive"
    layout = WarcLayout(chunk_bytes=333, segment_bytes=700, file_bytes=150_000)
    write_warc(
        pages(spark, [*rows, rows[4], rows[9], rows[10]]), str(archive_dir), layout
    )

    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = max(
            other_id
            for other_id, _, text in rows
            if text == html and other_id is not None
        )
        refers_to = (
            canonical_id
            if len(payload) >= 1000 and page_id not in (None, canonical_id)
            else None
        )
        record_type = "revisit" if refers_to else "response"
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                record_type,
                refers_to,
                "ok",
            )
        )
    assert Counter(
        map(tuple, list_captures(read_warc(spark, str(archive_dir))).collect())
    ) == Counter(expected)

    contents = [
        gzip.decompress(file.read_bytes()) for file in archive_dir.glob("*.warc.gz")
    ]
    assert all(
        content.startswith(b"WARC/1.1\r\n") and content.endswith(b"\r\n\r\n")
        for content in contents
    )
    assert any(
        content.startswith(b"WARC/1.1\r\nWARC-Type: continuation")
        for content in contents
    )


def test_reassembles_segments_across_files_and_reports_error_statuses(spark, tmp_path):
    # All of these records are synthetic, and most are deliberately corrupted.
    complete, with_gap, truncated = (
        list(segments(name, len(CHUNKED_RESPONSE)))
        for name in ("whole", "gap", "unended")
    )
    (tmp_path / "a.warc").write_bytes(
        b"".join(
            [
                *complete[::-2],
                b"stray\r\ntext\r\n",
                *with_gap[:3],
                *with_gap[4:],
                complete[0],
            ]
        )
    )
    other_records = [
        *complete[::2],
        *truncated[:-1],
        *segments("short", len(CHUNKED_RESPONSE) + 1),
        response("framing", CHUNKED_HEADER + b"5\r\nab\r\n"),
        response("digest", CHUNKED_RESPONSE, "WARC-Payload-Digest: sha1:" + "A" * 32),
        response("plain", b"HTTP/1.1 200 OK\r\n\r\n4\r\n"),
    ]
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, other_records)) + gzip.compress(complete[0])[:30]
    )
    assert Counter(
        map(
            tuple,
            read_warc(spark, str(tmp_path))
            .select("record_id", "status", "payload")
            .collect(),
        )
    ) == {
        ("<whole>", "ok", b"Wikipedia\r\n in"): 1,
        ("<plain>", "ok", b"4\r\n"): 1,
        ("<gap>", "broken_segments", None): 1,
        ("<unended>", "broken_segments", None): 1,
        ("<short>", "length_mismatch", None): 1,
        ("<framing>", "bad_framing", None): 1,
        ("<digest>", "digest_mismatch", None): 1,
        (None, "unreadable", None): 2,
    }


@pytest.mark.parametrize(
    "body", [b"", b"3\r\nabc\r\n", b"3\r\nabcd\r\n0\r\n\r\n", b"x\r\n", b"-1\r\n\r\n"]
)
def test_malformed_chunked_encoding_returns_none(body):
    assert extract_http_payload(CHUNKED_HEADER + body) is None


def test_empty_input_produces_no_records(spark, tmp_path):
    write_warc(pages(spark, []), f"{tmp_path}/archive")
    assert list_captures(read_warc(spark, f"{tmp_path}/archive")).collect() == []
