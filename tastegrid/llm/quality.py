"""A quality classifier: gradient-boosted trees over document statistics.

The trees are fitted on a bounded sample of labelled documents. Scoring is one pass over the corpus
with no shuffle, and the model serialized with each task is only a few kilobytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.batches import register_pickle_by_value, to_lists, to_matrix
from tastegrid.llm.boosting import BoostingConfig, TreeEnsemble, fit_trees
from tastegrid.llm.corpus import bounded_sample, null_to_empty, select_texts
from tastegrid.llm.memory import frees_memory
from tastegrid.llm.ragged import slice_by_text_bytes
from tastegrid.llm.text_statistics import text_statistics
from tastegrid.workspace import materialize

_BYTES_PER_BATCH = 1 << 20
_SAMPLE_SHARDS = 64


def _iter_feature_matrices(strings: pa.Array) -> Iterator[np.ndarray]:
    for row_slice in slice_by_text_bytes(strings, _BYTES_PER_BATCH):
        yield np.column_stack(list(text_statistics(strings[row_slice]).values()))


@frees_memory
def _extract_features(strings: pa.Array) -> pa.Array:
    return to_lists(np.concatenate(list(_iter_feature_matrices(strings))))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 32_000,
    config: BoostingConfig = BoostingConfig(),
) -> TreeEnsemble:
    """Train a quality classifier from `labels` (`doc_id`, and `label` 1 for good or 0 for bad).

    At most `max_examples` labelled documents are used, sampled by a hash of their id. Labels with
    any other value, a null id or no matching document are ignored. Labels are deduplicated by id,
    and conflicts resolve to bad. If there is no training data, the model scores every text 0.5.
    """
    texts_df = select_texts(docs)
    valid_labels_df = (
        labels.where(F.col("label").cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"))
        .join(texts_df.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    keyed_df = materialize(valid_labels_df).withColumn("key", F.xxhash64("doc_id"))
    sample_df = bounded_sample(keyed_df, max_examples, _SAMPLE_SHARDS).select(
        "doc_id", "label"
    )
    features = F.arrow_udf(_extract_features, "array<double>")("text")
    examples = (
        texts_df.join(F.broadcast(sample_df), "doc_id")
        .select("doc_id", "label", features.alias("features"))
        .groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    empty_matrix = next(_iter_feature_matrices(pa.array([""])))[:0]
    feature_matrix = to_matrix(examples["features"]) if len(examples) else empty_matrix
    return fit_trees(feature_matrix, examples["label"].to_numpy(), config)


def quality_score(text: Column, model: TreeEnsemble) -> Column:
    """Return the probability that the full text is good. Null is scored as an empty string."""

    @frees_memory
    def score_batch(strings: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [model.predict(chunk) for chunk in _iter_feature_matrices(strings)]
            )
        )

    return F.arrow_udf(score_batch, "double")(null_to_empty(text))


def drop_low_quality(
    docs: DataFrame, model: TreeEnsemble, threshold: float = 0.5
) -> DataFrame:
    """Filter `docs` to rows that score at least `threshold`, keeping all columns."""
    return docs.where(quality_score(docs["text"], model) >= threshold)


register_pickle_by_value(__name__)
