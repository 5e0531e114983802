"""A WARC writer for web pages, and a reader that reassembles segmented records.

A long record is stored as a first segment plus continuation records, which may appear in any file
and in any order. The reader groups them by origin id, sorts them by segment number and validates
the total length. HTTP framing is decoded only after reassembly, since a chunk may span segments.
Unsegmented records are never shuffled.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tastegrid.functions.batches import register_pickle_by_value
from tastegrid.llm.corpus import prepare_join_keys, null_to_empty
from tastegrid.llm.files import write_binary
from tastegrid.llm.warc_format import (
    BLANK_LINE,
    build_record,
    build_http_response,
    parse_records,
    parse_response,
    whole_number,
)
from tastegrid.operators.skew import lookup
from tastegrid.workspace import materialize

# The WARC standard's profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Map the reader's columns to their source WARC header fields.
_TEXT_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "declared_digest": "warc-payload-digest",
    "refers_to_record": "warc-refers-to",
    "origin_id": "warc-segment-origin-id",
}
_NUMBER_FIELDS = {
    "page_id": "page-id",
    "segment": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_RAW_RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(_TEXT_FIELDS, pa.string()),
        **dict.fromkeys(_NUMBER_FIELDS, pa.int64()),
        "block": pa.binary(),
        "intact": pa.bool_(),
    }
)
_METADATA_COLUMNS = [name for name in _TEXT_FIELDS if name != "origin_id"] + ["page_id"]

_ROWS_PER_BATCH = 256
_BYTES_PER_BATCH = 4 << 20


@dataclass(frozen=True)
class WarcLayout:
    """Writer settings for segment size, HTTP chunk size, records per file and compression."""

    segment_bytes: int = 8_192
    chunk_bytes: int = 4_096
    records_per_file: int = 250_000
    gzip_level: int = 1

    def __post_init__(self) -> None:
        # A gzip member ends in the high byte of its length, which `write_binary` requires to be 0.
        if not 0 < self.segment_bytes <= 8 << 20:
            raise ValueError("segment_bytes must be between 1 and 8 MiB")


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, _ROWS_PER_BATCH))
            )


def _batch_rows(
    rows: Iterable[tuple], schema: pa.Schema, binary_col: str
) -> Iterator[pa.RecordBatch]:
    """Group rows into record batches, bounded by the number of bytes in `binary_col`."""
    buffer = []
    n_bytes = 0
    col_index = schema.get_field_index(binary_col)
    for row in rows:
        buffer.append(row)
        n_bytes += len(row[col_index]) + 512
        if n_bytes >= _BYTES_PER_BATCH:
            yield pa.record_batch(list(zip(*buffer)), schema)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema)


def _record_id(*key_cols: str) -> Column:
    """Build a deterministic name-based UUID, so that a retried task writes the same records."""
    digest = F.md5(F.to_json(F.struct(*key_cols)))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Map the `record_id` of each page with a duplicate payload to the original's (`refers_to`)."""
    large_pages = pages.where(F.length("payload") >= min_bytes)
    digests = materialize(large_pages.select("page_id", "record_id", "digest"))
    sort_key = F.struct(F.col("page_id").isNull(), "page_id", "record_id")
    originals = (
        digests.groupBy("digest")
        .agg(F.min(sort_key)["record_id"].alias("refers_to"), F.count("*").alias("n"))
        .where("n > 1")
    )
    duplicates = lookup(digests, materialize(originals), ["digest"]).where(
        "record_id <> refers_to"
    )
    return duplicates.select("record_id", "refers_to").distinct()


def _build_page_records(
    page: tuple, date: str, layout: WarcLayout
) -> Iterator[tuple[dict, bytes]]:
    """Yield the header fields and content block of each WARC record for a page."""
    record_id, page_id, url, payload, digest, refers_to = page
    target_uri = re.sub(
        r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank"
    )
    common_fields = {"WARC-Date": date, "WARC-Target-URI": target_uri}
    page_fields = {
        "WARC-Record-ID": record_id,
        **common_fields,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
    }
    if refers_to:
        revisit_fields = {"WARC-Refers-To": refers_to, "WARC-Profile": _REVISIT_PROFILE}
        yield {"WARC-Type": "revisit", **page_fields, **revisit_fields}, b""
        return

    block = build_http_response(payload, layout.chunk_bytes)
    size = layout.segment_bytes
    response_fields = {
        "WARC-Type": "response",
        **page_fields,
        "Content-Type": "application/http;msgtype=response",
        "WARC-Segment-Number": 1 if len(block) > size else None,
    }
    yield response_fields, block[:size]
    for number, offset in enumerate(range(size, len(block), size), start=2):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<{uuid.uuid3(uuid.NAMESPACE_URL, f'{record_id}{number}').urn}>",
            **common_fields,
            "WARC-Segment-Origin-ID": record_id,
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": (
                len(block) if offset + size >= len(block) else None
            ),
        }
        yield continuation_fields, block[offset : offset + size]


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 100,
    layout: WarcLayout = WarcLayout(),
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) to the new directory `path`.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the smallest id (nulls last) is written as a
    response and the rest as revisits. A missing URL is written as about:blank, and spaces and
    control characters in URLs are percent-encoded. Duplicate rows produce identical records.
    """
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    payload = null_to_empty(pages["html"]).cast("binary")
    keyed_pages = (
        pages.select(
            pages["page_id"].cast("bigint"), pages["url"].cast("string"), payload
        )
        .toDF("page_id", "url", "payload")
        .withColumn("digest", F.sha2("payload", 256))
        .withColumn("record_id", _record_id("page_id", "url", "digest"))
    )
    revisits, _ = prepare_join_keys(_find_revisits(keyed_pages, min_revisit_bytes))

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for page in _iter_rows(batches)
            for record in _build_page_records(page, date, layout)
        )
        gzip_members = (
            (build_record(*record, layout.gzip_level),) for record in records
        )
        return _batch_rows(gzip_members, pa.schema({"content": pa.binary()}), "content")

    gzip_members = keyed_pages.join(revisits, "record_id", "left").mapInArrow(
        serialize, "content binary"
    )
    write_binary(
        gzip_members,
        path,
        layout.records_per_file,
        lambda: (f"{n:08}.warc.gz" for n in count()),
    )


def _read_file_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Read each archive's bytes as consecutive rows within a single partition.

    Spark streams a compressed file sequentially in one task, so it can be any size. An uncompressed
    file would be split across tasks, so it is read as a single row instead.
    """
    compressed = spark.read.text(
        path,
        lineSep=BLANK_LINE.decode(),
        pathGlobFilter="*.warc.gz",
        recursiveFileLookup=True,
    )
    uncompressed = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc", recursiveFileLookup=True
    )
    chunk = F.concat(F.col("value").cast("binary"), F.lit(BLANK_LINE))
    return uncompressed.select("path", "content").union(
        compressed.select("_metadata.file_path", chunk)
    )


def _parse_raw_records(chunks: DataFrame, segmented: bool) -> DataFrame:
    """Parse raw records, keeping only segments if `segmented` and only non-segments otherwise."""

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for _, rows in groupby(_iter_rows(batches), key=itemgetter(0)):
            for fields, block, is_intact in parse_records(map(itemgetter(1), rows)):
                if ("warc-segment-number" in fields) == segmented:
                    numbers = map(
                        whole_number, map(fields.get, _NUMBER_FIELDS.values())
                    )
                    yield *map(
                        fields.get, _TEXT_FIELDS.values()
                    ), *numbers, block, is_intact

    return chunks.mapInArrow(
        lambda batches: _batch_rows(iter_records(batches), _RAW_RECORD_SCHEMA, "block"),
        from_arrow_schema(_RAW_RECORD_SCHEMA),
    )


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Reassemble segments into one row per origin record.

    Identical segments are deduplicated before the shuffle, which bounds the size of each group.
    """
    segment_struct = F.struct(
        "segment", "total_length", "intact", *_METADATA_COLUMNS, "block"
    )
    # Cast blocks to strings, which hold any bytes, compare by value and concatenate in linear time.
    grouped = (
        segments.withColumn("block", F.col("block").cast("string"))
        .groupBy(F.coalesce("origin_id", "record_id").alias("origin"))
        .agg(F.sort_array(F.collect_set(segment_struct)).alias("parts"))
        .withColumn("block", F.array_join("parts.block", "").cast("binary"))
    )
    first = F.element_at("parts", 1)
    last = F.element_at("parts", -1)
    in_sequence = F.col("parts.segment") == F.sequence(
        F.lit(1).cast("bigint"), F.size("parts")
    )
    error_reason = (
        F.when(F.array_contains("parts.intact", False), "truncated")
        .when(~in_sequence | last["total_length"].isNull(), "broken_sequence")
        .when(F.length("block") != last["total_length"], "wrong_total_length")
    )
    return grouped.select(
        F.col("origin").alias("record_id"),
        *(first[name].alias(name) for name in _METADATA_COLUMNS[1:]),
        F.size("parts").alias("n_segments"),
        error_reason.alias("problem"),
        "block",
    )


def _parse_responses(blocks: pa.Array) -> pa.Array:
    parsed = [parse_response(block) for block in blocks.to_pylist()]
    return pa.array(parsed, pa.struct({"status": pa.int32(), "payload": pa.binary()}))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the `.warc.gz` and `.warc` files under `path`, returning one row per logical record.

    The columns are `record_id`, `record_type`, `url`, `date`, `declared_digest`,
    `refers_to_record`, `page_id`, `n_segments`, `http_status`, `payload` and `problem`. A corrupt
    record has a null payload and `problem` set to "truncated", "broken_sequence" (a segment is
    missing or has conflicting versions), "wrong_total_length" or "broken_chunks". Identical
    segments are deduplicated. A revisit record has no payload of its own; see `resolve_revisits`.
    """
    chunks = _read_file_chunks(spark, path)
    unsegmented = _parse_raw_records(chunks, segmented=False).select(
        *_METADATA_COLUMNS,
        F.lit(1).alias("n_segments"),
        F.when(~F.col("intact"), "truncated").alias("problem"),
        "block",
    )
    records = unsegmented.unionByName(
        _reassemble_segments(_parse_raw_records(chunks, segmented=True))
    )
    http_response = F.arrow_udf(_parse_responses, "status int, payload binary")("block")
    error_reason = F.coalesce(
        "problem", F.when(F.col("http.payload").isNull(), "broken_chunks")
    )
    return records.withColumn("http", http_response).select(
        *_METADATA_COLUMNS,
        "n_segments",
        F.col("http.status").alias("http_status"),
        F.when(error_reason.isNull(), F.col("http.payload")).alias("payload"),
        error_reason.alias("problem"),
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's `columns` from its original record, adding that page id as `refers_to`.

    These values are null if the original is missing. Records are deduplicated by `record_id`.
    `records` is read once and materialized, so select only the columns you need first.
    """
    deduplicated = materialize(records.dropDuplicates(["record_id"]))
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    originals = deduplicated.where(~is_revisit)
    targets = originals.select(
        F.col("record_id").alias("refers_to_record"),
        F.col("page_id").alias("refers_to"),
        *columns,
    )
    revisits = deduplicated.where(is_revisit).drop(*columns)
    resolved = lookup(revisits, targets, ["refers_to_record"], "left")
    return originals.unionByName(resolved, allowMissingColumns=True)


register_pickle_by_value(__name__)
