"""Tests for SimHash fingerprints and groups against Python and all-pairs references."""

import random

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from tastegrid.llm import simhash
from tests.llm.samples import documents, sort_rows, edge_case_rows, generate_text
from tests.support import collect_sorted


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return to_signed_int64(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def unary_counts(bits):
    return sum(
        (1 << (bits >> shift & 3).bit_count()) - 1 << shift for shift in range(0, 64, 2)
    )


def reference_components(fingerprints, max_distance):
    bits = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    labels = np.arange(len(bits))
    while (
        labels != (min_labels := np.where(adjacency, labels, len(bits)).min(axis=1))
    ).any():
        labels = min_labels
    return labels.tolist()


def test_fingerprints_match_reference_for_edge_case_rows(spark):
    rows = [*edge_case_rows(), (200, "five words make a tie"), (201, "x y " * 9)]
    fingerprints_df = simhash.compute_fingerprints(documents(spark, rows)).drop(
        "text_key"
    )
    assert collect_sorted(fingerprints_df) == sort_rows(
        [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    )


@given(
    st.integers(0, 2**64 - 1),
    st.sets(st.integers(0, 63), max_size=4),
    st.integers(5, 9),
)
def test_similar_fingerprints_share_grid_cell_and_satisfy_distance_bound(
    bits, flipped_bits, cell_size
):
    diff_bits = unary_counts(bits) ^ unary_counts(
        bits ^ sum(1 << bit for bit in flipped_bits)
    )
    assert diff_bits.bit_count() <= len(flipped_bits)
    assert any(
        diff_bits & mask == 0 for mask in simhash.grid_boundary_masks(cell_size, 4)
    )


def test_cell_size_scales_with_corpus_size():
    assert [simhash.choose_cell_size(10**power, 4) for power in (0, 6, 8, 10)] == [
        6,
        6,
        7,
        10,
    ]


def test_keeps_one_document_per_near_duplicate_group(spark):
    text = generate_text(8, 3000)
    rows = [(3, text), (3, text), (4, text.upper()), (5, text + " More."), (None, text)]
    docs_df = documents(
        spark,
        [*rows, (6, generate_text(9, 3000)), (7, None), (8, " "), (None, "alone")],
    )
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted(deduped_df.select("doc_id")) == [(None,), (3,), (6,), (7,)]
