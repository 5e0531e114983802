"""Tests for WARC round trips and hand-built archives. All pages and corruption are synthetic."""

import gzip
import zlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tastegrid.llm import warc_format
from tastegrid.llm.warc import read_warc
from tests.support import collect_sorted

CHUNKED_RESPONSE = (
    b"HTTP/1.1 404 Not Found\r\ntransfer-encoding: Chunked\r\n\r\n"
    b"4;note=x\r\n\xff\xfe\r\n\r\nA\r\n0123456789\r\n0\r\nTrailer: y\r\n\r\n"
)


def make_record(block, **fields):
    lines = [
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    ]
    header = f"WARC/1.0\r\n{''.join(lines)}content-length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def make_segmented_records(record_id, block, total=None):
    continuation_fields = {"Type": "continuation", "Segment_Origin_ID": record_id}
    return [
        make_record(block[:30], Type="response", Record_ID=record_id, Segment_Number=1),
        make_record(block[30:66], **continuation_fields, Segment_Number=2),
        make_record(
            block[66:],
            **continuation_fields,
            Segment_Number=3,
            Segment_Total_Length=total or len(block),
        ),
    ]


@given(st.binary(max_size=200), st.integers(1, 40))
def test_chunked_encoding_round_trips(payload, chunk_bytes):
    response = warc_format.build_http_response(payload, chunk_bytes)
    assert warc_format.parse_response(response) == (200, payload)


@given(
    st.lists(st.sampled_from([b"", b"\r\n", b"\r\n\r\nWARC/1.1\r\n\r\n"])),
    st.integers(1, 99),
)
def test_parses_records_across_chunk_boundaries(blocks, chunk_bytes):
    stream = b"".join(make_record(block, Type="resource") for block in blocks)
    records = warc_format.parse_records(
        stream[i : i + chunk_bytes] for i in range(0, len(stream), chunk_bytes)
    )
    assert [(block, intact) for _, block, intact in records] == [
        (block, True) for block in blocks
    ]


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    valid, gap, unfinished = (
        make_segmented_records(record_id, CHUNKED_RESPONSE)
        for record_id in ("good", "gap", "unfinished")
    )
    wrong_length = make_segmented_records("short", CHUNKED_RESPONSE, total=999)
    missing_first = make_segmented_records("headless", CHUNKED_RESPONSE)
    uncompressed = [
        valid[2],
        *gap[::2],
        *unfinished[:2],
        *wrong_length,
        *missing_first[1:],
        valid[1],
    ]
    unsegmented = [
        make_record(b"note", Record_ID="whole"),
        make_record(CHUNKED_RESPONSE[:-20], Record_ID="chunks"),
    ]
    (tmp_path / "a.warc").write_bytes(
        b"".join(uncompressed) + make_record(b"x" * 50, Record_ID="cut")[:-20]
    )
    (tmp_path / "deeper").mkdir()
    (tmp_path / "deeper/b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, valid[:2] + unsegmented))
    )

    records_df = read_warc(spark, str(tmp_path))
    assert collect_sorted(
        records_df.select("record_id", "n_segments", "payload", "problem")
    ) == [
        ("chunks", 1, None, "broken_chunks"),
        ("cut", 1, None, "truncated"),
        ("gap", 2, None, "broken_sequence"),
        ("good", 3, b"\xff\xfe\r\n0123456789", None),
        ("headless", 2, None, "broken_sequence"),
        ("short", 3, None, "wrong_total_length"),
        ("unfinished", 2, None, "broken_sequence"),
        ("whole", 1, b"note", None),
    ]
