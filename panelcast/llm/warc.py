"""Write web pages as WARC archives, and read archives back with segmented records reassembled.

An oversized record is stored as a first segment plus continuation records, which may be in other files. The reader
decodes unsegmented records in the task that reads them. Only segments are shuffled: they are grouped by origin
record id, sorted, validated against the declared total length, and then decoded like any other record.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    length,
    lit,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from panelcast.llm import warc_records
from panelcast.llm.tables import ScratchWorkspace, deduplicate_by_id
from panelcast.llm.warc_records import CorruptRecordError, Record
from panelcast.llm.words import SLICE_BYTES, slice_batches
from panelcast.operators.joins import join_skewed
from panelcast.sources import files

HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
# The standard WARC profile for a revisit of a record with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INVALID_URI_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f]")
# Renames are I/O-bound, and on an object store each one is a copy.
MAX_CONCURRENT_RENAMES = 64

CAPTURE_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to_record": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)
# Segment rows have these columns in addition to the capture columns, and use the origin record's id as ``record_id``.
SEGMENT_SCHEMA = pa.schema(
    {"segment": pa.int64(), "total_length": pa.int64(), "block": pa.binary()}
)
STORED_RECORD_SCHEMA = pa.unify_schemas([CAPTURE_SCHEMA, SEGMENT_SCHEMA])
Row = dict[str, Any]


@dataclass(frozen=True)
class ArchiveLayout:
    """Maximum record block and HTTP chunk sizes, and the minimum payload size for writing duplicates as revisits."""

    segment_bytes: int = 16 * 1024
    chunk_bytes: int = 8 * 1024
    revisit_from_bytes: int = 0


def write_archives(
    pages: DataFrame,
    path: str,
    layout: ArchiveLayout = ArchiveLayout(),
    captured_at: datetime | None = None,
) -> None:
    """Write ``page_id``, ``url`` and ``html`` to the new directory ``path``, as one ``.warc.gz`` file per task.

    Among pages with identical payloads, the lowest id is written as a response and the rest as revisits of it. Null
    html becomes an empty payload and a null url becomes ``about:blank``; spaces and control characters in a url are
    percent-encoded. Rows are deduplicated on ``page_id`` with ``deduplicate_by_id``. Other columns are ignored.
    """
    scratch = ScratchWorkspace(pages.sparkSession)
    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    pages = deduplicate_by_id(pages, "page_id", "html", "url").select(
        "page_id", "url", payload
    )
    digests = pages.where(length("payload") >= layout.revisit_from_bytes)
    digests = scratch.save(
        digests.select("page_id", unhex(sha2("payload", 256)).alias("digest")),
        "digests",
    )
    originals = digests.groupBy("digest").agg(F.min("page_id").alias("original"))
    revisits = (
        join_skewed(digests, originals, ["digest"])
        .where("page_id != original")
        .select("page_id", "original")
    )
    pages = scratch.look_up(
        pages, scratch.save(revisits, "revisits"), ["page_id"], "left"
    )

    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    members = pages.mapInArrow(
        partial(_encode_page_batches, layout, date, uuid.uuid4()), "member binary"
    )
    # Spark's text writer commits files safely on any file system, but appends a separator to each row. The gzip
    # members are emitted without their last byte, which is always zero, so the NUL separator restores it.
    members.select(col("member").cast("string")).write.text(
        path, compression="none", lineSep="\0"
    )
    part_paths = files.glob_paths(pages.sparkSession, f"{path}/part-*.txt")
    archive_paths = [
        f"{part_path.removesuffix('.txt')}.warc.gz" for part_path in part_paths
    ]
    with ThreadPoolExecutor(MAX_CONCURRENT_RENAMES) as pool:
        list(
            pool.map(
                partial(files.rename, pages.sparkSession), part_paths, archive_paths
            )
        )


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read plain or gzipped archives into one ``CAPTURE_SCHEMA`` row per response, resource or revisit record.

    A revisit gets the payload of the record it references, and that record's page id as ``refers_to``. If
    ``payloads`` is false, only payload sizes and digests are kept. Corrupt data never fails the job: a record with
    invalid segments, framing or digest, or whose original is missing, has a null payload and the reason in
    ``problem``. A truncated file yields the records read so far plus one such error row with its path as ``url``.
    Duplicate segments are dropped. Each file is read by a single task and is limited to 2 GB.
    """
    scratch = ScratchWorkspace(spark)
    archives = spark.read.format("binaryFile").load(path).select("path", "content")
    records = scratch.save(
        archives.mapInArrow(
            partial(_read_archive_batches, payloads),
            from_arrow_schema(STORED_RECORD_SCHEMA),
        ),
        "records",
    )
    segments = collect_set(struct(*STORED_RECORD_SCHEMA.names)).alias("segments")
    grouped_segments = (
        records.where("segment IS NOT NULL").groupBy("record_id").agg(segments)
    )
    reassembled = grouped_segments.mapInArrow(
        partial(_reassemble_batches, payloads), from_arrow_schema(CAPTURE_SCHEMA)
    )
    captures = (
        records.where("segment IS NULL")
        .select(*CAPTURE_SCHEMA.names)
        .union(scratch.save(reassembled, "reassembled"))
    )

    is_revisit = col("record_type").eqNullSafe("revisit")
    referenced_ids = (
        captures.where(is_revisit)
        .selectExpr("refers_to_record AS record_id")
        .distinct()
    )
    valid_originals = captures.where(~is_revisit & col("problem").isNull()).join(
        referenced_ids, "record_id", "left_semi"
    )
    original = F.min(
        struct("page_id", "payload_bytes", "payload_digest", "payload")
    ).alias("original")
    originals = valid_originals.groupBy(col("record_id").alias("refers_to_record")).agg(
        original
    )
    revisits = join_skewed(
        captures.where(is_revisit), originals, ["refers_to_record"], "left"
    )
    digest_matches = coalesce("payload_digest", "original.payload_digest") == col(
        "original.payload_digest"
    )
    resolved = revisits.withColumns(
        {
            "payload_bytes": when(digest_matches, col("original.payload_bytes")),
            "payload_digest": coalesce("payload_digest", "original.payload_digest"),
            "payload": when(digest_matches, col("original.payload")),
            "problem": when(digest_matches, None).otherwise(
                "no original with this payload"
            ),
            "refers_to": col("original.page_id"),
        }
    )
    return captures.where(~is_revisit).unionByName(
        resolved.drop("original"), allowMissingColumns=True
    )


def _encode_page_batches(
    layout: ArchiveLayout,
    date: str,
    crawl: uuid.UUID,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Encode records as gzip members. Members stay below 16 MB so that the last byte of their size field is zero."""
    for batch in slice_batches(batches, "payload"):
        records = (
            record
            for page in batch.to_pylist()
            for record in _encode_page_records(page, layout, date, crawl)
        )
        parts = (
            record[start : start + 2**23]
            for record in records
            for start in range(0, len(record), 2**23)
        )
        yield pa.record_batch(
            {"member": [zlib.compress(part, level=1, wbits=31)[:-1] for part in parts]}
        )


def _encode_page_records(
    page: Row, layout: ArchiveLayout, date: str, crawl: uuid.UUID
) -> Iterator[bytes]:
    def make_record_id(page_id: int, segment_number: int = 1) -> str:
        return f"<{uuid.uuid5(crawl, f'{page_id}/{segment_number}').urn}>"

    url = INVALID_URI_CHAR_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", page["url"] or "about:blank"
    )
    common_fields = {"WARC-Date": date, "WARC-Target-URI": url}
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        **common_fields,
        "WARC-Payload-Digest": f"sha1:{warc_records.payload_digest(page['payload'])}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if page["original"] is not None:
        fields |= {"WARC-Type": "revisit", "WARC-Profile": REVISIT_PROFILE}
        yield warc_records.encode_record(
            fields | {"WARC-Refers-To": make_record_id(page["original"])}, HTTP_HEAD
        )
        return

    block = HTTP_HEAD + warc_records.encode_chunks(page["payload"], layout.chunk_bytes)
    first, *continuations = (
        block[start : start + layout.segment_bytes]
        for start in range(0, len(block), layout.segment_bytes)
    )
    yield warc_records.encode_record(
        fields | {"WARC-Segment-Number": 1} if continuations else fields, first
    )
    for number, segment in enumerate(continuations, 2):
        segment_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": make_record_id(page["page_id"], number),
            **common_fields,
        }
        segment_fields |= {
            "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
            "WARC-Segment-Number": number,
        }
        if number == len(continuations) + 1:
            segment_fields["WARC-Segment-Total-Length"] = len(block)
        yield warc_records.encode_record(segment_fields, segment)


def _read_archive_batches(
    payloads: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    archives = (
        archive for batch in batches for archive in zip(batch["path"], batch["content"])
    )
    rows = (
        row
        for path, content in archives
        for row in _read_archive(path.as_py(), content.as_py(), payloads)
    )
    return _to_record_batches(rows, STORED_RECORD_SCHEMA)


def _read_archive(path: str, content: bytes, payloads: bool) -> Iterator[Row]:
    try:
        for record in warc_records.decode_records(content):
            row = _extract_record_metadata(record)
            if row["record_type"] == "revisit":
                yield row | {"segment": None}
            elif row["segment"] is not None:
                yield row | {"block": record.block}
            elif row["record_type"] in ("response", "resource"):
                yield _decode_payload(row, record.block, payloads)
    except CorruptRecordError as error:
        yield {"url": path, "problem": str(error)}


def _extract_record_metadata(record: Record) -> Row:
    get_field = record.fields.get
    algorithm, _, digest = get_field("warc-payload-digest", "").partition(":")
    is_continuation = get_field("warc-type") == "continuation"
    return {
        "record_id": is_continuation
        and get_field("warc-segment-origin-id")
        or get_field("warc-record-id"),
        "record_type": get_field("warc-type"),
        "page_id": record.number("page-id"),
        "url": get_field("warc-target-uri"),
        "refers_to_record": get_field("warc-refers-to"),
        "payload_digest": (
            digest.upper()
            if algorithm.lower() == "sha1" and len(digest) == 32
            else None
        ),
        "segment": record.number("warc-segment-number")
        or (0 if is_continuation else None),
        "total_length": record.number("warc-segment-total-length"),
    }


def _decode_payload(row: Row, block: bytes, payloads: bool) -> Row:
    try:
        payload = (
            warc_records.extract_http_payload(block)
            if row["record_type"] == "response"
            else block
        )
    except CorruptRecordError as error:
        return row | {"problem": str(error)}
    digest = warc_records.payload_digest(payload)
    if row["payload_digest"] not in (None, digest):
        return row | {"problem": "payload digest differs"}
    return row | {
        "payload_bytes": len(payload),
        "payload_digest": digest,
        "payload": payload if payloads else None,
    }


def _reassemble_batches(
    payloads: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return _to_record_batches(
        (
            _reassemble_segments(segments.as_py(), payloads)
            for batch in batches
            for segments in batch["segments"]
        ),
        CAPTURE_SCHEMA,
    )


def _reassemble_segments(segments: list[Row], payloads: bool) -> Row:
    segments.sort(key=lambda row: (row["segment"], row["block"]))
    first = segments[0]
    segment_numbers = [row["segment"] for row in segments]
    if len(set(segment_numbers)) < len(segment_numbers):
        return first | {"problem": "segments conflict"}
    if (
        segment_numbers != list(range(1, len(segment_numbers) + 1))
        or segments[-1]["total_length"] is None
    ):
        return first | {"problem": "segments are missing"}
    block = b"".join(row["block"] for row in segments)
    if len(block) != segments[-1]["total_length"]:
        return first | {"problem": "total length differs"}
    return _decode_payload(first, block, payloads)


def _to_record_batches(
    rows: Iterable[Row], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += 512 + len(row.get("payload") or row.get("block") or b"")
        if buffered_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)
