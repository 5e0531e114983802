"""Tests for Stupid Backoff scores against hand-computed values and a recursive reference."""

import math
from collections import Counter

import pytest
import regex

from tastegrid.llm.backoff import WORD_PATTERN, BackoffConfig, backoff_scores
from tests.llm.samples import documents, sort_rows, generate_text
from tests.support import collect_sorted


def tokenize_words(text):
    return tuple(regex.findall(WORD_PATTERN, (text or "").lower()))


def ngrams(words, order):
    grams = (
        words[i : i + n] for n in range(1, order + 1) for i in range(len(words) - n + 1)
    )
    return Counter(grams) + Counter({(): len(words)})


def reference_scores(rows, corpus, order):
    counts = Counter()
    for _, text in corpus or rows:
        counts.update(ngrams(tokenize_words(text), order))

    def score(gram, excluded):
        if not gram:
            return 1 / (counts[()] - excluded[()] + 1)
        if counts[gram] > excluded[gram]:
            return (counts[gram] - excluded[gram]) / (
                counts[gram[:-1]] - excluded[gram[:-1]]
            )
        return 0.4 * score(gram[1:], excluded)

    for doc_id, text in rows:
        words = tokenize_words(text)
        excluded = Counter() if corpus else ngrams(words, order)
        grams = (words[max(end - order, 0) : end] for end in range(1, len(words) + 1))
        yield doc_id, len(words), sum(math.log(score(gram, excluded)) for gram in grams)


def assert_scores(actual, expected):
    actual, expected = collect_sorted(
        actual.select("doc_id", "n_words", "log_score")
    ), sort_rows(expected)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2] for row in actual] == pytest.approx([row[2] for row in expected])


def test_scores_each_backoff_level(spark):
    corpus_df = documents(spark, [(1, "a b c"), (2, "a b d"), (3, "c d")])
    scores_df = backoff_scores(
        documents(spark, [(9, "A b c d a x"), (10, None)]), corpus_df
    )
    log_score = math.log(
        2 / 8 * 2 / 2 * 1 / 2 * (0.4 * 1 / 2) * (0.4**2 * 2 / 8) * (0.4**3 / 9)
    )
    assert collect_sorted(scores_df) == [
        pytest.approx((9, 6, 3, 1, log_score, math.exp(-log_score / 6))),
        (10, 0, 0, 0, 0.0, None),
    ]


@pytest.mark.parametrize("order", [1, 5])
def test_scores_match_reference_with_small_corpus(spark, order):
    rows = [(n, generate_text(n, 60, "a b")) for n in range(30)]
    config = BackoffConfig(order, block_bytes=500, grams_per_shard=100, waves=1)
    scores_df = backoff_scores(
        documents(spark, rows), documents(spark, rows[:4]), config
    )
    assert_scores(scores_df, reference_scores(rows, rows[:4], order))


def test_empty_corpus_marks_all_words_unseen(spark):
    result = backoff_scores(
        documents(spark, [(1, "a b")]), documents(spark, [])
    ).first()
    assert (result.n_unseen, result.log_score) == (2, pytest.approx(3 * math.log(0.4)))
