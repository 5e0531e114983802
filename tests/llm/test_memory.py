"""Tests that corpus steps use little memory outside the executor heap. All texts are synthetic."""

import gc
import tracemalloc
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from tastegrid.llm import bpe, quality, simhash, word_blocks
from tastegrid.llm.ragged import regroup
from tastegrid.llm.splitting import matches_of


@pytest.mark.parametrize(
    "step",
    [
        quality._extract_features,
        simhash._majority_bits,
        bpe._group_words_by_block,
        bpe._iter_document_batches,
    ],
)
def test_releases_unused_arrow_memory_when_step_is_garbage_collected(step, monkeypatch):
    gc.collect()
    pool = Mock()
    monkeypatch.setattr(pa, "default_memory_pool", lambda: pool)
    deserialized_step = cloudpickle.loads(cloudpickle.dumps(step))
    pool.release_unused.assert_not_called()
    del deserialized_step
    gc.collect()
    pool.release_unused.assert_called_once()


def test_builds_block_without_unpacking_all_positions_at_once():
    batch = pa.record_batch({"doc_id": range(2000), "text": ["b a a c " * 500] * 2000})
    tracemalloc.start()
    try:
        block = word_blocks._to_block(batch, matches_of(r"\w+"), by_pieces=True)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert block["words"].to_pylist() == [["a", "b", "c"]]
    assert block["lengths"].to_pylist() == [[2000] * 2000]
    np.testing.assert_array_equal(
        word_blocks.decode_slots(block), np.tile([1, 0, 0, 2], 1_000_000)
    )
    assert peak_bytes < 12 * 4_000_000


def test_builds_blocks_from_small_arrow_batches(spark, monkeypatch):
    def check_batch_size(batch):
        if batch.nbytes > 4 << 20:
            raise ValueError(f"a batch of {batch.nbytes} bytes")
        return batch

    monkeypatch.setattr(
        word_blocks,
        "regroup",
        lambda batches, n: regroup(map(check_batch_size, batches), n),
    )
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(conf_key)
    ids_df = spark.range(1000, numPartitions=1)
    docs_df = ids_df.selectExpr("id AS doc_id", "repeat('some word ', 1000) AS text")
    blocks = word_blocks.WordBlocks.of(
        docs_df, matches_of(r"\w+"), 16 << 20, by_pieces=True
    )
    assert (blocks.table.count(), blocks.n_positions) == (1, 2_000_000)
    assert spark.conf.get(conf_key) == original_value
