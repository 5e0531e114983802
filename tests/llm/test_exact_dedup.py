"""Tests for exact deduplication against a pure-Python grouping reference."""

import pytest
from pyspark.sql import functions as F

from tastegrid.llm import corpus
from tastegrid.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.samples import documents
from tests.support import collect_sorted


def reference_duplicate_groups(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(text or "", []).append(doc_id)
    for ids in groups.values():
        keep_id = min(
            (member_id for member_id in ids if member_id is not None), default=None
        )
        yield from (
            (member_id, keep_id, len(ids), member_id == keep_id) for member_id in ids
        )


def test_supports_ascii_only_case_folding_and_keeping_max_id(spark):
    rows = list(enumerate(["ÉCOLE", "École", "école", "ABC", "abc", "abc "]))
    groups_df = find_exact_duplicates(
        documents(spark, rows), corpus.lower_ascii, keep=F.max
    )
    assert collect_sorted(groups_df.select("doc_id", "keep_id")) == list(
        enumerate([1, 1, 2, 4, 4, 5])
    )


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_keeps_one_row_per_text_and_preserves_columns(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", broadcast_rows)
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (2, "b"),
        (None, "b"),
        (None, "c"),
        (3, None),
        (4, ""),
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert [row[:2] for row in collect_sorted(deduped_df)] == [
        (None, "c"),
        (1, "a"),
        (2, "b"),
        (3, None),
    ]


def test_uses_no_python_udfs(spark, written_plans):
    drop_exact_duplicates(documents(spark, [(1, "a"), (2, "a")]))
    assert written_plans
    assert not [plan for plan in written_plans if "Python" in plan or "InArrow" in plan]
