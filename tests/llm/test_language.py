"""Tests for language identification features, calibration and held-out accuracy."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tastegrid.llm import language, queries
from tastegrid.llm.corpus import read_table
from tastegrid.llm.language import Training, fit_language_model, predict_language
from tests.llm.samples import documents, edge_case_rows, generate_text, write_corpus
from tests.support import collect_sorted

# Syllables for each synthetic language.
SYLLABLES = {
    "aa": "th er on an re he",
    "bb": "sch ei ung ach zü en",
    "cc": "ко на ли ра то",
}


def labelled_rows(n_rows):
    langs = list(SYLLABLES)
    return [
        (1000 + i, generate_text(i, 30, SYLLABLES[langs[i % 3]]), langs[i % 3])
        for i in range(n_rows)
    ]


def test_ngrams_are_counted_per_text():
    texts = ["Abab é", "", "日本日本"]
    (features,) = language.ngram_counts(pa.array(texts), Training(feature_bits=20))
    for text, counts in zip(texts, np.split(features.values, features.offsets[1:-1])):
        padded = f" {text.lower()} "
        expected = Counter(
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        )
        assert sorted(counts) == sorted(expected.values())
    vectors = language.tf_idf(features, np.full(1 << 20, 3.0))
    np.testing.assert_allclose(vectors.row_sums(vectors.values**2), 1)


def test_fit_temperature_recovers_known_logit_scale():
    rng = np.random.default_rng(3)
    logits = rng.normal(size=(20_000, 4))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert language.fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.05)


def test_held_out_predictions_are_accurate_and_calibrated(spark, medium_dir):
    predictions_df = queries.language_predictions(spark, medium_dir).where("held_out")
    joined_pdf = predictions_df.join(
        read_table(spark, medium_dir, "documents"), "doc_id"
    ).toPandas()
    accuracy = (joined_pdf.lang_pred == joined_pdf.lang).mean()
    assert accuracy >= 0.97
    assert joined_pdf.score.mean() == pytest.approx(accuracy, abs=0.05)


def test_held_out_rows_are_excluded_from_training(spark, tmp_path):
    rows = labelled_rows(45)
    held_out = [zlib.crc32(str(row[0]).encode()) % 4 == 2 for row in rows]
    mislabelled = [
        (*row[:2], "zz") if is_held_out else row
        for row, is_held_out in zip(rows, held_out)
    ]
    predictions_df = queries.language_predictions(
        spark, write_corpus(tmp_path, documents=mislabelled)
    )
    assert collect_sorted(predictions_df.drop("score")) == [
        (r[0], is_held_out, r[2]) for r, is_held_out in zip(rows, held_out)
    ]


def test_model_handles_edge_cases_scores_full_text_and_has_sparse_weights(spark):
    mixed_text = generate_text(1, 2000, SYLLABLES["aa"]) + generate_text(
        2, 30_000, SYLLABLES["cc"]
    )
    docs_df = documents(
        spark,
        [*labelled_rows(60), *edge_case_rows(), (300, mixed_text), (301, None, "dd")],
    )
    model = fit_language_model(docs_df, Training(shards=2, epochs=2, l1=0.05))
    assert model.languages == ("aa", "bb", "cc")
    assert (
        0 < model.weights.any(axis=0).sum() < 0.8 * (model.idf < model.idf.max()).sum()
    )
    predictions = collect_sorted(
        docs_df.select("doc_id", predict_language(docs_df["text"], model))
    )
    assert len(predictions) == docs_df.count()
    assert [doc_id for doc_id, pred in predictions if pred == ("und", 0.0)] == [
        None,
        0,
        1,
        2,
        8,
        12,
        301,
    ]
    assert dict(predictions)[300].lang_pred == "cc"
    assert all(0 <= pred.score <= 1 for _, pred in predictions)


def test_model_without_training_examples_predicts_undetermined(spark):
    docs_df = documents(spark, [(1, "no label")])
    model = fit_language_model(docs_df)
    assert docs_df.select(predict_language(docs_df["text"], model)).first()[0] == (
        "und",
        0.0,
    )


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_WEIGHTS", 2 << 16)
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_language_model(documents(spark, labelled_rows(3)))
