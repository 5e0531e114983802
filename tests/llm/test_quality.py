"""Tests for document statistics, boosted tree predictions and held-out quality accuracy."""

import numpy as np
import pyarrow as pa
import pytest

from tastegrid.llm import queries
from tastegrid.llm.boosting import BoostingConfig, fit_trees
from tastegrid.llm.corpus import bounded_sample, read_table
from tastegrid.llm.quality import drop_low_quality, fit_quality_model, quality_score
from tastegrid.llm.text_statistics import text_statistics
from tests.llm.samples import EDGE_CASE_TEXTS, documents, edge_case_rows, generate_text
from tests.support import collect_as_dict, create_df, collect_sorted

LABELS_SCHEMA = "doc_id bigint, label int"


def test_statistics_match_hand_computed_values():
    stats = text_statistics(pa.array(["other", "Go go go go 42!\nÉté.\n\nÉté."]))
    expected = {
        "n_characters": 26,
        "digit_share": 2 / 26,
        "beyond_ascii_share": 4 / 26,
        "n_words": 7,
        "mean_word_length": 19 / 7,
        "longest_word": 4,
        "repeated_word_share": 3 / 7,
        "top_word_share": 3 / 7,
        "doubled_word_share": 3 / 7,
        "repeated_trigram_share": 0,
        "n_lines": 3,
        "finished_line_share": 1,
        "repeated_line_share": 1 / 3,
    }
    assert {name: stats[name][1] for name in expected} == pytest.approx(expected)


def test_statistics_are_independent_of_other_texts_in_batch():
    texts = [text or "" for text in EDGE_CASE_TEXTS * 2]
    for name, values in text_statistics(pa.array(texts)).items():
        assert values.tolist() == [
            text_statistics(pa.array([text]))[name][0] for text in texts
        ]


def test_boosted_trees_learn_interaction_and_match_reference_traversal():
    examples = np.random.default_rng(1).normal(size=(3000, 4))
    labels = ((examples[:, 0] > 0.3) ^ (examples[:, 1] > -0.4)).astype(int)
    trees = fit_trees(
        examples[:2000], labels[:2000], BoostingConfig(n_trees=30, feature_share=1)
    )
    assert ((trees.predict(examples[2000:]) > 0.5) == labels[2000:]).mean() > 0.97
    for example in examples[:20]:
        log_odds = trees.base
        for feature, threshold, leaves in zip(
            trees.feature, trees.threshold, trees.leaves
        ):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if example[feature[node]] > threshold[node] else 1)
            log_odds += leaves[node - len(feature)]
        assert trees.predict(example[None]) == pytest.approx(
            1 / (1 + np.exp(-log_odds))
        )


def test_held_out_predictions_are_accurate_for_each_class(spark, medium_dir):
    scores_df = queries.quality_scores(spark, medium_dir).where("held_out")
    joined_pdf = scores_df.join(
        read_table(spark, medium_dir, "labels"), "doc_id"
    ).toPandas()
    assert (
        (joined_pdf.predicted == joined_pdf.quality).groupby(joined_pdf.quality).mean()
        >= 0.9
    ).all()


def test_handles_edge_case_rows_and_invalid_labels(spark):
    # The negative examples are synthetic spam.
    rows = [
        (n, generate_text(n, n) if n % 2 else "BUY $$$ " * n) for n in range(200, 240)
    ]
    labels = [(n, n % 2) for n in range(200, 230)] * 2 + [
        (None, 1),
        (0, None),
        (1, 7),
        (404, 0),
    ]
    docs_df = documents(spark, rows + edge_case_rows())
    model = fit_quality_model(docs_df, create_df(spark, LABELS_SCHEMA, labels))
    scores = collect_sorted(
        docs_df.select("doc_id", quality_score(docs_df["text"], model))
    )
    assert len(scores) == docs_df.count()
    assert all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[0] == dict(scores)[1]
    filtered_df = drop_low_quality(docs_df, model).where("doc_id BETWEEN 230 AND 239")
    assert filtered_df.columns == docs_df.columns
    assert [row[0] for row in collect_sorted(filtered_df)] == [231, 233, 235, 237, 239]


def test_scores_default_to_one_half_without_labels(spark):
    docs_df = documents(spark, [(1, "a"), (2, None)])
    model = fit_quality_model(docs_df, create_df(spark, LABELS_SCHEMA, []))
    assert collect_sorted(docs_df.select(quality_score(docs_df["text"], model))) == [
        (0.5,),
        (0.5,),
    ]


def test_sample_is_bounded_per_group_and_independent_of_partitioning(spark):
    df = spark.range(3000).selectExpr("least(id, 1) AS group", "hash(id) AS key")
    sample_df = bounded_sample(df.union(df), 100, 4, ["group"])
    assert collect_as_dict(sample_df.groupBy("group").count()) == {0: 1, 1: 100}
    assert collect_sorted(sample_df) == collect_sorted(
        bounded_sample(df.repartition(5), 100, 4, ["group"])
    )
