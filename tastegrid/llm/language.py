"""Language identification: multinomial logistic regression on TF-IDF character n-grams.

Feature hashing keeps the model size independent of the corpus. Document frequencies are computed
over all labelled documents. Weights are trained on a bounded sample with FTRL-Proximal (McMahan
et al., 2013), whose elastic-net penalty keeps them sparse. In each epoch, every shard starts from
the shared state and the updates are averaged across shards. A held-out part of the sample is then
used to calibrate the model by temperature scaling (Guo et al., 2017).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.batches import register_pickle_by_value, to_lists, to_matrix
from tastegrid.llm.corpus import bounded_sample, null_to_empty
from tastegrid.llm.ragged import (
    from_ragged,
    lengths_to_offsets,
    row_indices,
    find_runs,
    slice_by_text_bytes,
    to_ragged,
)
from tastegrid.workspace import materialize_bucketed

UNDETERMINED = "und"

# The training state takes 16 bytes per (feature, language) pair, so this caps it at 256 MB.
MAX_WEIGHTS = 1 << 24

# A slice of this size has at most 4096 texts, so a row index and a feature index fit in 32 bits.
_BYTES_AT_ONCE = 1 << 18
_MAX_FEATURE_BITS = 20

# 32-bit golden ratio constant, used as the multiplier of the n-gram hash.
_MIX = np.uint32(0x9E3779B1)
_CALIBRATION_EVERY = 5


@dataclass(frozen=True)
class Training:
    """Training configuration: feature extraction, sample size and FTRL hyperparameters."""

    longest_ngram: int = 3
    feature_bits: int = 16
    max_examples_per_language: int = 4_000
    shards: int = 8
    epochs: int = 3
    alpha: float = 4.0
    beta: float = 0.1
    l1: float = 0.002
    l2: float = 0.01


class CsrMatrix(NamedTuple):
    """A sparse matrix with one row per text: row `i` is the entries `offsets[i]:offsets[i + 1]`."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def row_sums(self, entries: np.ndarray) -> np.ndarray:
        """Sum `entries` by row, given one value per stored matrix entry."""
        sums = np.zeros(len(self.offsets) - 1)
        nonempty_rows = np.flatnonzero(np.diff(self.offsets))
        sums[nonempty_rows] = np.add.reduceat(entries, self.offsets[nonempty_rows])
        return sums


def ngram_counts(strings: pa.Array, settings: Training) -> Iterator[CsrMatrix]:
    """Yield the hashed character n-gram counts of each lowercased text, in batches."""
    bits = settings.feature_bits
    for row_slice in slice_by_text_bytes(strings, _BYTES_AT_ONCE):
        padded = [f" {text} " for text in pc.utf8_lower(strings[row_slice]).to_pylist()]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        row_keys = row_indices([len(text) for text in padded], np.uint32) << bits
        hashes = np.ones(len(code_points) + 1, np.uint32)
        keys = []
        for end_offset in range(settings.longest_ngram):
            hashes = (hashes[:-1] + code_points[end_offset:]) * _MIX
            start_keys = row_keys[: len(hashes)]
            keys.append(
                (start_keys | hashes >> (32 - bits))[
                    start_keys == row_keys[end_offset:]
                ]
            )
        keys = np.sort(np.concatenate(keys))
        starts, counts = find_runs(keys)
        keys = keys[starts]
        offsets = lengths_to_offsets(np.bincount(keys >> bits, minlength=len(padded)))
        yield CsrMatrix(offsets, (keys & (1 << bits) - 1).astype(np.int32), counts)


def tf_idf(counts: CsrMatrix, idf: np.ndarray) -> CsrMatrix:
    """Weight counts by inverse document frequency and L2-normalize each row."""
    values = counts.values * idf[counts.features]
    norms = np.sqrt(counts.row_sums(values**2))
    return counts._replace(values=values / np.repeat(norms, np.diff(counts.offsets)))


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. `weights` has a row per language and a column per hashed n-gram."""

    settings: Training
    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, vectors: CsrMatrix) -> np.ndarray:
        """Return uncalibrated logits, with a row per text and a column per language."""
        products = (
            weights[vectors.features] * vectors.values for weights in self.weights
        )
        return np.column_stack([vectors.row_sums(product) for product in products])

    def probabilities(self, strings: pa.Array) -> np.ndarray:
        """Return the calibrated probability of each language for each text."""
        counts = ngram_counts(strings, self.settings)
        logits = np.concatenate(
            [self.logits(tf_idf(chunk, self.idf)) for chunk in counts]
        )
        return np.exp(_log_softmax(logits / self.temperature))


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _inverse_document_frequencies(
    labelled_df: DataFrame, settings: Training
) -> np.ndarray:
    n_features = 1 << settings.feature_bits

    def count_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra element after the last feature holds the total document count.
        doc_freq = np.zeros(n_features + 1, np.int64)
        for batch in batches:
            doc_freq[-1] += len(batch)
            for chunk in ngram_counts(batch["text"], settings):
                doc_freq += np.bincount(chunk.features, minlength=len(doc_freq))
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freq), "n": doc_freq[doc_freq > 0]}
        )

    partial_counts_df = labelled_df.select("text").mapInArrow(
        count_docs, "feature bigint, n bigint"
    )
    totals = partial_counts_df.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    doc_freq = np.zeros(n_features + 1)
    doc_freq[totals["feature"].to_numpy()] = totals["n"].to_numpy()
    return np.log((1 + doc_freq[-1]) / (1 + doc_freq[:-1])) + 1


def _build_training_examples(labelled_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Sample documents as TF-IDF vectors, bucketed by shard to avoid a shuffle in each epoch.

    Texts are deduplicated to prevent leakage between the training and calibration sets.
    """
    settings, idf = model.settings, model.idf

    def vectorize(strings: pa.Array) -> pa.Array:
        chunks = [tf_idf(chunk, idf) for chunk in ngram_counts(strings, settings)]
        features = pa.concat_arrays(
            [to_ragged(chunk.features, chunk.offsets) for chunk in chunks]
        )
        values = pa.concat_arrays(
            [to_ragged(chunk.values, chunk.offsets) for chunk in chunks]
        )
        values = values.cast(pa.list_(pa.float32()))
        return pa.StructArray.from_arrays([features, values], ["features", "values"])

    keyed_df = labelled_df.withColumn("key", F.xxhash64("text"))
    sample_df = bounded_sample(
        keyed_df, settings.max_examples_per_language, settings.shards, ["lang"]
    )
    vector = F.arrow_udf(vectorize, "features array<int>, values array<float>")("text")
    label = F.array_position(F.lit(list(model.languages)), F.col("lang")) - 1
    n_buckets = 2 * settings.shards
    df = sample_df.repartition(n_buckets, "shard").withColumns(
        {"label": label, "vector": vector}
    )
    return materialize_bucketed(
        df.select("shard", "rank", "label", "vector.*"), "shard", n_buckets
    )


def _to_csr_matrix(examples: pa.Table | pa.RecordBatch) -> CsrMatrix:
    features, offsets = from_ragged(examples["features"])
    return CsrMatrix(offsets, features, from_ragged(examples["values"])[0])


def ftrl_weights(z: np.ndarray, n: np.ndarray, settings: Training) -> np.ndarray:
    """Compute FTRL weights from the adjusted gradient sums `z` and squared gradient sums `n`."""
    thresholded = np.sign(z) * np.maximum(np.abs(z) - settings.l1, 0)
    return -thresholded / ((settings.beta + np.sqrt(n)) / settings.alpha + settings.l2)


def _run_ftrl_epoch(
    train_df: DataFrame, state: np.ndarray, settings: Training
) -> np.ndarray:
    """Run one pass over every shard and return the new `z` and `n` by feature and language."""

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("rank", "descending"), ("label", "ascending")])
        (z, n), vectors = state.copy(), _to_csr_matrix(shard)
        for label, (start, end) in zip(
            shard["label"].to_numpy(), pairwise(vectors.offsets)
        ):
            indices = vectors.features[start:end]
            x = vectors.values[start:end]
            old_n = n[indices]
            weights = ftrl_weights(z[indices], old_n, settings)
            error = np.exp(_log_softmax(x @ weights))
            error[label] -= 1
            gradient = np.outer(x, error)
            n[indices] = new_n = old_n + gradient**2
            z[indices] += (
                gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / settings.alpha * weights
            )
        z = (z - state[0]).ravel()
        n = (n - state[1]).ravel()
        changed = np.flatnonzero(n)
        return pa.table({"at": changed, "z": z[changed], "n": n[changed]})

    deltas_df = train_df.groupBy("shard").applyInArrow(
        train_shard, "at bigint, z double, n double"
    )
    means = (
        deltas_df.groupBy("at")
        .agg(F.avg("z").alias("z"), F.avg("n").alias("n"))
        .toArrow()
    )
    new_state = state.reshape(2, -1).copy()
    new_state[:, means["at"].to_numpy()] += [
        means["z"].to_numpy(),
        means["n"].to_numpy(),
    ]
    return new_state.reshape(state.shape)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimizes cross-entropy, by bisection on its derivative.

    Label smoothing with one pseudo-example prevents overconfidence on a sample with no errors.
    """
    n_examples, n_classes = logits.shape
    targets = (np.eye(n_classes)[labels] * n_examples + 1 / n_classes) / (
        n_examples + 1
    )
    low, high = 0.01, 100.0
    while high / low > 1 + 1e-6:
        middle = (low * high) ** 0.5
        is_overconfident = (
            (np.exp(_log_softmax(logits / middle)) - targets) * logits
        ).sum() > 0
        low, high = (middle, high) if is_overconfident else (low, middle)
    return high


def _calibrate_model(model: LanguageModel, calibration_df: DataFrame) -> LanguageModel:
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = to_lists(model.logits(_to_csr_matrix(batch)))
            yield pa.record_batch({"label": batch["label"], "logits": logits})

    predictions = calibration_df.mapInArrow(
        predict, "label bigint, logits array<double>"
    ).toArrow()
    if not len(predictions):
        return model
    temperature = fit_temperature(
        to_matrix(predictions["logits"]), predictions["label"].to_numpy()
    )
    return replace(model, temperature=temperature)


def fit_language_model(
    docs: DataFrame, settings: Training = Training()
) -> LanguageModel:
    """Train a classifier that predicts `lang` from `text`.

    Rows with a null `lang` or no letters in `text` are ignored. Weights are fitted on at most
    `settings.max_examples_per_language` distinct texts per language, sampled by hash. If there is
    no training data, the returned model has no languages.
    """
    if settings.feature_bits > _MAX_FEATURE_BITS:
        raise ValueError(f"feature_bits must be at most {_MAX_FEATURE_BITS}")
    n_features = 1 << settings.feature_bits
    df = docs.select(docs["lang"].cast("string"), null_to_empty(docs["text"])).toDF(
        "lang", "text"
    )
    labelled_df = df.where(F.col("lang").isNotNull() & _has_letter(F.col("text")))
    lang_rows = (
        labelled_df.select("lang")
        .distinct()
        .orderBy("lang")
        .head(MAX_WEIGHTS // n_features + 1)
    )
    languages = tuple(row.lang for row in lang_rows)
    if len(languages) * n_features > MAX_WEIGHTS:
        raise ValueError(
            f"more than {len(languages) - 1} languages need fewer feature_bits"
        )

    state = np.zeros((2, n_features, len(languages)))
    idf = _inverse_document_frequencies(labelled_df, settings)
    model = LanguageModel(settings, languages, idf, state[0].T)
    if not languages:
        return model
    examples_df = _build_training_examples(labelled_df, model)
    is_held_out = F.col("rank") % _CALIBRATION_EVERY == 0
    for _ in range(settings.epochs):
        state = _run_ftrl_epoch(examples_df.where(~is_held_out), state, settings)
    weights = np.ascontiguousarray(ftrl_weights(*state, settings).T, np.float32)
    return _calibrate_model(
        replace(model, weights=weights), examples_df.where(is_held_out)
    )


def predict_language(text: Column, model: LanguageModel) -> Column:
    """Predict the language of the full text, as a struct of `lang_pred` and probability `score`.

    Ties are broken alphabetically. Returns "und" with score 0 if the text is null or has no
    letters, or if the model has no languages.
    """
    if not model.languages:
        return F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )

    def predict(strings: pa.Array) -> pa.Array:
        probabilities = model.probabilities(strings)
        has_letter = pc.match_substring_regex(strings, r"\p{L}")
        top_language = pa.array(model.languages).take(probabilities.argmax(axis=1))
        lang_pred = pc.if_else(has_letter, top_language, UNDETERMINED)
        score = pc.if_else(has_letter, probabilities.max(axis=1), 0.0)
        return pa.StructArray.from_arrays([lang_pred, score], ["lang_pred", "score"])

    return F.arrow_udf(predict, "lang_pred string, score double")(null_to_empty(text))


register_pickle_by_value(__name__)
