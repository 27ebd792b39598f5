"""Write pages as WARC (Web ARChive) files, and read WARC files back into complete payloads.

A large record is stored as segments that may span several files. The reader groups them by origin
id, sorts them by segment number and verifies the total length. Only then does it decode the chunked
transfer encoding, since chunks can cross segment boundaries. Unsegmented records are never shuffled.
"""

import gzip
import hashlib
import io
import string
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    collect_list,
    isnotnull,
    length,
    lit,
    min_by,
    nvl2,
    sequence,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from kerbstone.filesystem import published
from kerbstone.llm import warc_format
from kerbstone.llm.batches import MAX_BATCH_BYTES, limit_batch_size
from kerbstone.llm.binary_files import FILES_SCHEMA, read_files, write_files
from kerbstone.llm.frames import lean_steps, text_or_empty
from kerbstone.operators.joins import skew_safe_join
from kerbstone.workspace import delete_materialized, materialize

_HTTP_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
# Standard WARC profile for a revisit whose payload is identical to that of an earlier record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_HEADER_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "content_type": pa.string(),
        "stated_digest": pa.string(),
        "refers_to_id": pa.string(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    [*_HEADER_SCHEMA, ("payload", pa.binary()), ("status", pa.string())]
)
_SEGMENTS_SCHEMA = pa.schema(
    [
        *_HEADER_SCHEMA,
        ("origin_id", pa.string()),
        ("number", pa.int64()),
        ("total", pa.int64()),
        ("block", pa.binary()),
    ]
)


@dataclass(frozen=True)
class WarcLayout:
    """Size settings for WARC output, in bytes. Each task holds one file in memory when writing or reading."""

    min_revisit_bytes: int = 1000
    chunk_bytes: int = 4096
    segment_bytes: int = 16 << 10
    file_bytes: int = 16 << 20


def write_warc(
    pages: DataFrame,
    folder: str,
    layout: WarcLayout = WarcLayout(),
    date: datetime | None = None,
) -> None:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) to `.warc.gz` files in a new `folder`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the largest `page_id` is
    written as the response and the others as revisit records. A null `html` becomes an empty payload,
    a null `url` becomes `about:blank`, and a page with a null `page_id` is always a response.
    Duplicate rows are written again with the same record id. Other columns are ignored. Empty input
    produces a folder with no WARC files. `date` defaults to the current time.
    """
    pages = pages.select(
        col("page_id").cast("bigint").alias("page_id"),
        col("url").cast("string").alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with lean_steps(pages.sparkSession), published(
        pages.sparkSession, folder
    ) as staging_dir:
        large_pages = pages.where(length("payload") >= layout.min_revisit_bytes)
        digests = materialize(large_pages.select("page_id", "digest"), "digests")
        responses = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"))
        revisits = (
            skew_safe_join(digests, responses, "digest")
            .where("page_id != refers_to")
            .distinct()
        )
        revisits = materialize(revisits, "revisits")
        # Including `page_id` in the join key avoids skew from duplicate payloads.
        captures = pages.join(revisits, ["page_id", "digest"], "left").drop("digest")
        # A gzip member ends with the most significant byte of its uncompressed size, which is zero below 16 MiB.
        write_files(
            captures.mapInArrow(
                partial(_build_warc_files, layout=layout, stamp=timestamp), FILES_SCHEMA
            ),
            staging_dir,
            "\0",
        )
    delete_materialized(digests, revisits)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files under `path` into one row per record, reassembling segments.

    The columns are `file`, `record_id`, `record_type`, `page_id`, `url`, `content_type`,
    `stated_digest`, `refers_to_id`, `payload` and `status`. Revisit records have no payload. `status`
    is `ok` or the reason the payload is null: `broken_segments` (a segment is missing, or two with
    the same number differ), `length_mismatch`, `bad_framing`, `digest_mismatch`, or `unreadable`
    (part of a file cannot be parsed as a record). Identical segments are deduplicated.
    """
    files = read_files(spark, path, "*.{warc,warc.gz}")
    unsegmented = files.mapInArrow(
        _read_unsegmented_records, from_arrow_schema(_RECORDS_SCHEMA)
    )
    segments = files.mapInArrow(_read_segments, from_arrow_schema(_SEGMENTS_SCHEMA))
    return unsegmented.union(
        _group_segments(segments).mapInArrow(
            _reassemble_records, from_arrow_schema(_RECORDS_SCHEMA)
        )
    )


def list_captures(records: DataFrame) -> DataFrame:
    """Return one summary row per distinct response or revisit in `records`.

    The columns are `page_id`, `payload_bytes`, `payload_digest` (hex SHA-1), `record_type`,
    `refers_to` (the response's `page_id`) and `status`. A revisit takes its size and digest from the
    response it refers to. If no valid response exists, both are null and `status` is `missing_response`.
    """
    size = length("payload").cast("bigint").alias("payload_bytes")
    digest = F.sha1("payload").alias("payload_digest")
    captures = records.select(
        "record_id", "record_type", "page_id", "refers_to_id", "status", size, digest
    )
    captures = materialize(captures.distinct(), "captures")
    responses = captures.where("record_type = 'response'")
    valid_responses = responses.where("status = 'ok'").selectExpr(
        "record_id AS refers_to_id",
        "page_id AS refers_to",
        "payload_bytes",
        "payload_digest",
    )
    revisits = captures.where("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    revisits = skew_safe_join(revisits, valid_responses, "refers_to_id", "left")
    revisits = revisits.withColumn(
        "status", nvl2("payload_bytes", col("status"), lit("missing_response"))
    )
    return responses.unionByName(revisits, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "status",
    )


def _group_segments(segments: DataFrame) -> DataFrame:
    """Return one row per segmented record: the first segment's header, the ordered `blocks`, and any error in `fault`."""
    grouped = segments.groupBy("origin_id").agg(
        min_by(struct(*_HEADER_SCHEMA.names), struct("number", "file")).alias("header"),
        array_distinct(sort_array(collect_list(struct("number", "block")))).alias(
            "parts"
        ),
        F.max("total").alias("total"),
    )
    parts = col("parts")
    is_complete = parts["number"].eqNullSafe(
        sequence(lit(1), F.size(parts).cast("bigint"))
    ) & isnotnull("total")
    actual_length = aggregate(
        parts["block"], lit(0).cast("bigint"), lambda acc, block: acc + length(block)
    )
    error = when(~is_complete, "broken_segments").when(
        actual_length != col("total"), "length_mismatch"
    )
    return grouped.select(
        "header.*", parts["block"].alias("blocks"), error.alias("fault")
    )


def _build_warc_files(
    batches: Iterator[pa.RecordBatch], layout: WarcLayout, stamp: str
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in limit_batch_size(batches, "payload")
        for page in batch.to_pylist()
    )
    gzip_members = (
        zlib.compress(record, 1, wbits=31)
        for page in pages
        for record in _format_page_records(page, layout, stamp)
    )
    for file_index, first_member in enumerate(gzip_members):
        content = bytearray(first_member)
        while len(content) < layout.file_bytes and (member := next(gzip_members, None)):
            content += member
        if content[-1]:
            content += zlib.compress(b"", wbits=31)
        file_name = f"{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.gz"
        yield pa.record_batch(
            {"name": [file_name], "content": pa.array([content], pa.binary())}
        )


def _format_page_records(page: dict, layout: WarcLayout, stamp: str) -> Iterable[bytes]:
    sha1 = hashlib.sha1(page["payload"]).digest()
    fields = {
        "WARC-Type": "response" if page["refers_to"] is None else "revisit",
        "WARC-Record-ID": warc_format.record_id(page["page_id"], sha1),
        "WARC-Date": stamp,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": warc_format.format_digest(sha1),
        "Content-Type": "application/http; msgtype=response",
    }
    if page["refers_to"] is not None:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": warc_format.record_id(page["refers_to"], sha1),
        }
        return [warc_format.format_record(fields, _HTTP_RESPONSE_HEADER)]
    block = _HTTP_RESPONSE_HEADER + warc_format.encode_chunked(
        page["payload"], layout.chunk_bytes
    )
    return warc_format.format_segments(fields, block, layout.segment_bytes)


def _read_unsegmented_records(
    files: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return _to_record_batches(
        (
            _decode_payload(row)
            for row in _iter_raw_records(files)
            if not row["origin_id"]
        ),
        _RECORDS_SCHEMA,
    )


def _read_segments(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _to_record_batches(
        (row for row in _iter_raw_records(files) if row["origin_id"]), _SEGMENTS_SCHEMA
    )


def _reassemble_records(groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in groups for row in batch.to_pylist())
    return _to_record_batches(
        (_decode_payload(row | {"block": b"".join(row["blocks"])}) for row in rows),
        _RECORDS_SCHEMA,
    )


def _iter_raw_records(files: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in files:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            stream = io.BytesIO(content.as_py())
            if path.endswith(".gz"):
                stream = gzip.GzipFile(fileobj=stream)
            unreadable_row = {
                "file": path,
                "origin_id": None,
                "block": b"",
                "fault": "unreadable",
            }
            try:
                for record in warc_format.parse_records(stream):
                    yield _record_to_row(path, *record) if record else unreadable_row
            except (EOFError, gzip.BadGzipFile, zlib.error):
                yield unreadable_row


def _record_to_row(path: str, fields: dict[str, str], block: bytes) -> dict:
    default_origin_id = (
        fields.get("warc-record-id") if "warc-segment-number" in fields else None
    )
    return {
        "file": path,
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": warc_format.parse_int64(fields.get("warc-page-id")),
        "url": fields.get("warc-target-uri"),
        "content_type": fields.get("content-type"),
        "stated_digest": fields.get("warc-payload-digest"),
        "refers_to_id": fields.get("warc-refers-to"),
        "origin_id": fields.get("warc-segment-origin-id", default_origin_id),
        "number": warc_format.parse_int64(fields.get("warc-segment-number")),
        "total": warc_format.parse_int64(fields.get("warc-segment-total-length")),
        "block": block,
        "fault": None,
    }


def _decode_payload(row: dict) -> dict:
    if row["fault"] or row["record_type"] == "revisit":
        return row | {"status": row["fault"] or "ok"}
    is_http = (row["content_type"] or "").lower().startswith("application/http")
    payload = (
        warc_format.extract_http_payload(row["block"]) if is_http else row["block"]
    )
    if payload is None:
        return row | {"status": "bad_framing"}
    if warc_format.is_digest_mismatch(row["stated_digest"], payload):
        return row | {"status": "digest_mismatch"}
    return row | {"payload": payload, "status": "ok"}


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffered_rows, buffered_bytes = [], 0
    for row in rows:
        buffered_rows.append(row)
        buffered_bytes += len(row["block"])
        if buffered_bytes >= MAX_BATCH_BYTES or len(buffered_rows) >= 10_000:
            yield pa.RecordBatch.from_pylist(buffered_rows, schema)
            buffered_rows, buffered_bytes = [], 0
    if buffered_rows:
        yield pa.RecordBatch.from_pylist(buffered_rows, schema)
