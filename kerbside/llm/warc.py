"""Write pages to WARC archives and read them back, reassembling segmented records.

A large record is stored as a first segment plus `continuation` records, which may be in other files. The reader groups
segments by origin ID, sorts them by segment number, validates the total length and then decodes the chunked transfer
encoding, since chunks can span segment boundaries. Only segments are shuffled; unsegmented records are not.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    first,
    length,
    md5,
    sha2,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from kerbside.llm import files
from kerbside.llm.batches import (
    SLICE_BYTES,
    Batches,
    map_batches,
    slice_batches,
    encode_utf8,
)
from kerbside.llm.warc_records import (
    encode_chunked,
    read_records,
    serialize_record,
    parse_http_response,
)
from kerbside.operators.joins import join_dimension
from kerbside.operators.ranking import keep_first
from kerbside.sources.scratch import workspace

# The standard WARC profile for a revisit of an already stored payload, and our custom header for the page ID.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_FIELD = "X-Page-ID"

_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_GZIP_WBITS = zlib.MAX_WBITS + 16

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.string(),
        "n_segments": pa.int32(),
        "status": pa.int32(),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
        "problem": pa.string(),
    }
)
_SEGMENT_SCHEMA = pa.schema(
    {
        "origin": pa.string(),
        "number": pa.int64(),
        "path": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "block": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 100,
    segment_bytes: int = 16 << 10,
    chunk_bytes: int = 4 << 10,
    file_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row and return a manifest with each archive's `path`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest ID is written as a `response`
    and the others as `revisit` records that refer to it. NULL IDs sort last and ties are broken by URL. Records are
    split into segments of `segment_bytes`, each a separate gzip member, and files roll over after `file_bytes`.

    NULL html is written as an empty payload, and the header for a NULL ID or URL is omitted. Duplicate rows produce
    duplicate records. Empty input produces no archives. Other columns are ignored.
    """
    spark = pages.sparkSession
    uri = files.prepare_output_dir(spark, output_dir)
    records = (
        pages.select(
            col("page_id").cast("long"), "url", encode_utf8("html").alias("payload")
        )
        .withColumn("digest", sha2("payload", 256))
        .withColumn("name", md5(to_json(struct("page_id", "url", "digest"))))
    )
    precedence = struct(
        col("page_id").isNull().alias("unnamed"), "page_id", "url", "name"
    )
    originals = (
        records.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min(precedence).alias("first"), count("*").alias("n_pages"))
        .where("n_pages > 1")
        .selectExpr("digest", "first.name as original", "first.url as original_url")
    )
    date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    size_options = {
        "file_bytes": file_bytes,
        "segment_bytes": segment_bytes,
        "chunk_bytes": chunk_bytes,
    }
    with workspace(spark) as materialize:
        with_originals = records.join(materialize(originals), "digest", "left")
        manifest = map_batches(
            with_originals,
            _write_files,
            "path string",
            uri=uri,
            date=date,
            **size_options,
        )
        manifest.write.parquet(f"{output_dir}/{files.MANIFEST}")
    return spark.read.parquet(f"{output_dir}/{files.MANIFEST}")


def read_archives(manifest: DataFrame) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files listed in the `path` column, returning one row per logical record.

    Each row has the `path` of the first segment, `record_id`, `record_type`, `page_id`, `url`, `refers_to`,
    `n_segments`, the HTTP `status`, the `payload` and its SHA-256 as `payload_digest`. Revisit records have no
    payload; see `resolve_revisits`. Corrupt data does not fail the job: a record with missing or conflicting segments,
    a total length mismatch, malformed chunks or a digest mismatch has a NULL payload and reports the error in
    `problem`. A file with invalid framing yields the records before the corruption, plus one error row.
    """
    paths = files.repartition_by_file(manifest.select("path").dropna())
    schema = from_arrow_schema(_RECORD_SCHEMA)
    segments = map_batches(paths, _read_segments, from_arrow_schema(_SEGMENT_SCHEMA))
    # Deduplicate segments so that a repeated segment is shuffled once, with its copy count.
    distinct_segments = segments.groupBy(
        "origin", "number", xxhash64("block").alias("content")
    ).agg(
        count("*").alias("n_copies"),
        first(struct("path", "fields", "block")).alias("segment"),
    )
    segment_struct = struct(
        "number", "n_copies", "segment.path", "segment.fields", "segment.block"
    )
    groups = distinct_segments.groupBy("origin").agg(
        collect_list(segment_struct).alias("segments")
    )
    return map_batches(paths, _read_whole_records, schema).unionByName(
        map_batches(groups, _reassemble_records, schema)
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill NULLs in each revisit's `columns` from the response it refers to, and add `original_page_id`.

    `records` is scanned three times, so pass a materialized table with only the required columns.
    """
    responses = records.where("record_type = 'response'").select(
        col("record_id").alias("refers_to"),
        struct("page_id", *columns).alias("original"),
    )
    originals = keep_first(responses, ["refers_to"], [desc("original")])
    filled_columns = {name: coalesce(name, col("original")[name]) for name in columns}
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = join_dimension(
        records.where(is_revisit), originals, "refers_to", "left", hot=True
    )
    resolved = revisits.withColumns(
        {**filled_columns, "original_page_id": col("original.page_id")}
    ).drop("original")
    return records.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _record_id(page_hash: str, segment_number: int = 1) -> str:
    return f"<{uuid.uuid5(uuid.UUID(page_hash), str(segment_number)).urn}>"


def _serialize_page(
    page: dict, date: str, segment_bytes: int, chunk_bytes: int
) -> Iterator[bytes]:
    """Serialize a page as a revisit record, a single response record or a segmented response."""
    common_fields = {"WARC-Date": date, "WARC-Target-URI": page["url"]}
    first_fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page["name"]),
        **common_fields,
        PAGE_ID_FIELD: page["page_id"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http;msgtype=response",
    }
    if page["original"] not in (None, page["name"]):
        reference = {
            "WARC-Refers-To": _record_id(page["original"]),
            "WARC-Refers-To-Target-URI": page["original_url"],
        }
        yield serialize_record(
            {
                **first_fields,
                "WARC-Type": "revisit",
                "WARC-Profile": REVISIT_PROFILE,
                **reference,
            },
            _HTTP_HEADER,
        )
        return

    block = _HTTP_HEADER + encode_chunked(page["payload"], chunk_bytes)
    offsets = range(0, len(block), segment_bytes)
    yield serialize_record(
        {**first_fields, "WARC-Segment-Number": 1 if len(offsets) > 1 else None},
        block[:segment_bytes],
    )
    for segment_number, offset in enumerate(offsets[1:], 2):
        fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _record_id(page["name"], segment_number),
            **common_fields,
            "WARC-Segment-Origin-ID": first_fields["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if segment_number == len(offsets) else None
            ),
        }
        yield serialize_record(fields, block[offset : offset + segment_bytes])


def _write_files(batches: Batches, uri: str, file_bytes: int, **options) -> Batches:
    pages = chain.from_iterable(
        batch.to_pylist() for batch in slice_batches(batches, "payload")
    )
    members = (
        zlib.compress(record, 1, _GZIP_WBITS)
        for page in pages
        for record in _serialize_page(page, **options)
    )
    for first_member in members:
        path = f"{uri}/{files.new_attempt_name()}.warc.gz"
        with files.open_output(path) as archive:
            bytes_written = archive.write(first_member)
            while bytes_written < file_bytes and (member := next(members, None)):
                bytes_written += archive.write(member)
        yield pa.record_batch({"path": [path]})


def _read_physical_records(
    batches: Batches,
) -> Iterator[tuple[str, dict[str, str], bytes | None]]:
    """Yield (path, fields, block) for each physical record. A block of None signals invalid framing."""
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        with files.open_input(path) as stream:
            try:
                for fields, block in read_records(
                    gzip.open(stream) if path.endswith(".gz") else stream
                ):
                    yield path, fields, block
            except (ValueError, OverflowError, EOFError, gzip.BadGzipFile, zlib.error):
                yield path, {}, None


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema, content_column: str
) -> Batches:
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += 256 + len(row.get(content_column) or b"")
        if n_bytes >= 4 * SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _read_whole_records(batches: Batches) -> Batches:
    records = (
        (
            _decode_record(path, fields, block)
            if block is not None
            else {"path": path, "problem": "broken framing"}
        )
        for path, fields, block in _read_physical_records(batches)
        if "warc-segment-number" not in fields
    )
    return _to_record_batches(records, _RECORD_SCHEMA, "payload")


def _read_segments(batches: Batches) -> Batches:
    segments = (
        {
            "origin": fields.get("warc-segment-origin-id")
            or fields.get("warc-record-id")
            or path,
            "number": _parse_int64(fields["warc-segment-number"]) or 0,
            "path": path,
            "fields": fields,
            "block": block,
        }
        for path, fields, block in _read_physical_records(batches)
        if "warc-segment-number" in fields
    )
    return _to_record_batches(segments, _SEGMENT_SCHEMA, "block")


def _reassemble_records(batches: Batches) -> Batches:
    groups = chain.from_iterable(
        zip(batch["origin"], batch["segments"]) for batch in batches
    )
    records = chain.from_iterable(
        _merge_segments(origin.as_py(), segments.as_py()) for origin, segments in groups
    )
    return _to_record_batches(records, _RECORD_SCHEMA, "payload")


def _merge_segments(origin_id: str, segments: list[dict]) -> Iterator[dict]:
    """Validate and merge segments into one record, emitted once per stored copy of the first segment."""
    segments.sort(key=lambda segment: segment["number"])
    first_segment = segments[0]
    segment_numbers = [segment["number"] for segment in segments]
    block = b"".join(segment["block"] for segment in segments)
    total_length = _parse_int64(
        dict(segments[-1]["fields"]).get("warc-segment-total-length")
    )
    fields = {**dict(first_segment["fields"]), "warc-record-id": origin_id}
    if len(set(segment_numbers)) < len(segment_numbers):
        record = {
            **_parse_record_metadata(first_segment["path"], fields),
            "problem": "conflicting segments",
        }
    elif (
        segment_numbers != list(range(1, len(segment_numbers) + 1))
        or total_length is None
    ):
        record = {
            **_parse_record_metadata(first_segment["path"], fields),
            "problem": "missing segments",
        }
    elif total_length != len(block):
        record = {
            **_parse_record_metadata(first_segment["path"], fields),
            "problem": "wrong total length",
        }
    else:
        record = _decode_record(first_segment["path"], fields, block)
    return (
        {**record, "n_segments": len(segments)}
        for _ in range(first_segment["n_copies"])
    )


def _parse_int64(text: str | None) -> int | None:
    is_integer = (
        text is not None and len(text) <= 20 and text.removeprefix("-").isdecimal()
    )
    return int(text) if is_integer and -(1 << 63) <= int(text) < 1 << 63 else None


def _parse_record_metadata(path: str, fields: dict[str, str]) -> dict:
    return {
        "path": path,
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": _parse_int64(fields.get(PAGE_ID_FIELD.lower())),
        "url": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "n_segments": 1,
    }


def _decode_record(path: str, fields: dict[str, str], block: bytes) -> dict:
    record = _parse_record_metadata(path, fields)
    try:
        record["status"], payload = parse_http_response(block)
    except ValueError:
        return {**record, "problem": "broken chunks"}
    if record["record_type"] == "revisit":
        return record
    digest = hashlib.sha256(payload)
    algorithm, _, expected = (
        fields.get("warc-payload-digest", "").lower().partition(":")
    )
    if algorithm in ("sha1", "sha256"):
        actual = (digest if algorithm == "sha256" else hashlib.sha1(payload)).digest()
        if expected != actual.hex() and expected.rstrip("=") != base64.b32encode(
            actual
        ).decode().lower().rstrip("="):
            return {**record, "problem": "wrong digest"}
    return {**record, "payload": payload, "payload_digest": digest.hexdigest()}
