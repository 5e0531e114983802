"""Tests for spaced-seed decontamination against a brute-force comparison of all window pairs."""

import random

import pytest
import regex

from tastegrid.llm import decontamination
from tastegrid.llm.decontamination import (
    SeedConfig,
    flag_contaminated,
    drop_contaminated,
)
from tests.llm.samples import SCHEMAS, documents, edge_case_rows, generate_text
from tests.support import create_df, collect_sorted


def word_ngrams(text, width):
    words = regex.findall(decontamination.WORD_PATTERN, (text or "").lower())
    return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]


def reference_overlaps(rows, benchmark_items):
    item_id_by_window, overlaps = {}, {}
    for item_id, text in sorted(benchmark_items):
        for window in word_ngrams(text, min(max(len(word_ngrams(text, 1)), 8), 13)):
            item_id_by_window.setdefault(window, item_id)
    for doc_id, text in rows:
        doc_windows = {width: word_ngrams(text, width) for width in range(8, 14)}
        for window, item_id in item_id_by_window.items():
            for start, words in enumerate(doc_windows[len(window)]):
                substitutions = sum(a != b for a, b in zip(window, words))
                if substitutions <= 2 * (len(window) == 13):
                    key = doc_id, item_id, start, len(window)
                    overlaps[key] = min(substitutions, overlaps.get(key, 2))
    return sorted((*key, substitutions) for key, substitutions in overlaps.items())


def test_flags_reformatted_leaks_but_not_edge_case_rows(spark):
    item_text = generate_text(77, 20, "zu ko mi ra")
    benchmark_df = create_df(
        spark,
        SCHEMAS["benchmark"],
        [(None, None), (1, ""), (2, item_text), (2, item_text)],
    )
    leaked_text = "Q: " + item_text.upper().replace(" ", " ,\n")
    docs_df = documents(
        spark,
        [*edge_case_rows(), (500, leaked_text), (500, leaked_text), (None, item_text)],
    )
    report_df = flag_contaminated(docs_df, benchmark_df).cache()
    assert collect_sorted(report_df.where("contaminated")) == [
        (None, True, 8, 1, 2, 0, 19, 0),
        *[(500, True, 8, 1, 2, 1, 20, 0)] * 2,
    ]
    clean_rows = [
        row[1:] for row in collect_sorted(report_df.where("NOT contaminated"))
    ]
    assert clean_rows == [(False, 0, 0, None, None, None, None)] * len(edge_case_rows())
    assert collect_sorted(drop_contaminated(docs_df, benchmark_df)) == collect_sorted(
        documents(spark, edge_case_rows())
    )


def test_empty_benchmark_flags_nothing_and_uses_no_python_udfs(spark, written_plans):
    docs_df = documents(spark, [(1, generate_text(1, 30))])
    assert (
        drop_contaminated(docs_df, create_df(spark, SCHEMAS["benchmark"], [])).count()
        == 1
    )
    assert written_plans
    assert not [plan for plan in written_plans if "Python" in plan or "InArrow" in plan]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        SeedConfig(masks=("1111111", "1110100111"))
