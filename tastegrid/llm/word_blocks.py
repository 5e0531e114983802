"""A corpus split into words with their positions, and pre-aggregated by block.

A block holds several megabytes of whole documents, dictionary-encoded: `words` lists each distinct
word once, and each position stores its word's index (slot) in that list. Corpus-wide word lookups
shuffle only each block's distinct keys, so a word that makes up a third of the corpus costs one
row per block. Blocks are stored in a bucketed table, so joining results back never shuffles them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tastegrid.functions.batches import register_pickle_by_value
from tastegrid.llm.memory import frees_memory, release_memory
from tastegrid.llm.ragged import (
    regroup,
    slice_by_weight,
    expand_slots,
    slice_by_text_bytes,
    to_ragged,
)
from tastegrid.llm.splitting import SplitFn
from tastegrid.llm.tokenizer_file import TextPieces, split_into_pieces
from tastegrid.operators.sizing import tasks_for
from tastegrid.session import session_settings
from tastegrid.workspace import materialize, materialize_bucketed

# One row of the blocks table.
Block = pa.Table | pa.RecordBatch

_SCHEMA = (
    "n_positions bigint, doc_ids array<bigint>, lengths array<int>, words array<string>, "
    "slots binary"
)
_BYTES_AT_ONCE = 1 << 18
_PIECES_AT_ONCE = 1 << 17

# These settings are session-wide, so threads must hold the lock to override and restore them.
_FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
_SETTING_LOCK = Lock()

# Keep Arrow batches small: each is copied off-heap several times on its way to the Python worker.
_SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20)}

# Slots below this threshold are encoded in one byte; all others take three additional bytes.
_FIRST_WIDE_SLOT = 128


def _encode_slot_byte_planes(slots: np.ndarray) -> list[bytes]:
    """Encode slots as byte planes for better compression. Frequent words have small slots."""
    high_bits = (slots // _FIRST_WIDE_SLOT).astype("<u4")
    low_plane = (slots % _FIRST_WIDE_SLOT).astype(np.uint8)
    low_plane[high_bits > 0] += _FIRST_WIDE_SLOT
    high_planes = high_bits[high_bits > 0].view(np.uint8).reshape(-1, 4).T[:3]
    return [plane.tobytes() for plane in (low_plane, *high_planes)]


def decode_slots(block: Block) -> np.ndarray:
    """Return the dictionary index (slot) of the word at each position in a block."""
    packed = np.frombuffer(block["slots"][0].as_buffer(), np.uint8)
    low_plane, high_planes = np.split(packed, [block["n_positions"][0].as_py()])
    low, middle, high = high_planes.reshape(3, -1).astype(np.int32)
    slots = low_plane.astype(np.int32)
    wide_positions = np.flatnonzero(low_plane >= _FIRST_WIDE_SLOT)
    slots[wide_positions] += ((high << 16 | middle << 8 | low) - 1) * _FIRST_WIDE_SLOT
    return slots


def _dictionary_encode_words(
    pieces: TextPieces, split_fn: SplitFn
) -> tuple[pa.Array, pa.ListArray]:
    """Return the distinct words by descending frequency, and each distinct piece's word slots."""
    chunks = (
        split_fn(pieces.distinct[span])
        for span in slice_by_text_bytes(pieces.distinct, _BYTES_AT_ONCE)
    )
    piece_words = pa.chunked_array(chunks, pa.list_(pa.string())).combine_chunks()
    encoded = piece_words.values.dictionary_encode()
    word_indices = encoded.indices.to_numpy()
    piece_counts = np.zeros(len(pieces.distinct), np.int64)
    np.add.at(piece_counts, pieces.slots, 1)
    word_counts = np.bincount(
        word_indices, np.repeat(piece_counts, np.diff(piece_words.offsets))
    )
    frequency_order = np.argsort(-word_counts, kind="stable")
    slots = np.argsort(frequency_order).astype(np.int32)[word_indices]
    return encoded.dictionary.take(frequency_order), to_ragged(
        slots, piece_words.offsets
    )


def _to_block(
    batch: pa.RecordBatch, split_fn: SplitFn, by_pieces: bool
) -> pa.RecordBatch:
    """Encode a batch of documents as one block.

    Words are counted per piece, so only a few documents' positions are expanded at a time.
    """
    # Arrow and NumPy cannot reuse each other's freed memory, so their peak usage would add up.
    release_memory()
    pieces = split_into_pieces(batch["text"], by_pieces)
    release_memory()
    words, slots_per_piece = _dictionary_encode_words(pieces, split_fn)
    release_memory()
    lengths = np.zeros(len(batch), np.int32)
    planes = []
    for span in slice_by_weight(np.diff(pieces.offsets), _PIECES_AT_ONCE):
        offsets = pieces.offsets[span.start : span.stop + 1]
        slots, word_offsets = expand_slots(
            pieces.slots[offsets[0] : offsets[-1]],
            offsets - offsets[0],
            slots_per_piece,
        )
        lengths[span] = np.diff(word_offsets)
        planes.append(_encode_slot_byte_planes(slots))
    list_columns = {"doc_ids": batch["doc_id"], "lengths": lengths, "words": words}
    return pa.record_batch(
        {
            "n_positions": [int(lengths.sum())],
            **{
                name: to_ragged(values, [0, len(values)])
                for name, values in list_columns.items()
            },
            "slots": [b"".join(part for plane in zip(*planes) for part in plane)],
        }
    )


@dataclass(frozen=True)
class WordBlocks:
    """A materialized `table` with one row per `block`, and the total number of word positions."""

    table: DataFrame
    n_positions: int

    @classmethod
    def of(
        cls, documents: DataFrame, split_fn: SplitFn, block_bytes: int, by_pieces: bool
    ) -> WordBlocks:
        """Split each `text`, which must be non-null, into words and materialize the blocks.

        With `by_pieces`, each distinct piece is split only once per block. This requires that
        `split_into_pieces` never splits inside a word.
        """

        @frees_memory
        def encode_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _to_block(batch, split_fn, by_pieces)
                for batch in regroup(batches, block_bytes)
            )

        blocks = documents.select("doc_id", "text").mapInArrow(encode_blocks, _SCHEMA)
        observation = Observation()
        blocks_with_id = blocks.withColumn("block", F.monotonically_increasing_id())
        observed = blocks_with_id.observe(observation, F.sum("n_positions").alias("n"))
        with _SETTING_LOCK, session_settings(documents.sparkSession, _SMALL_BATCHES):
            table = materialize_bucketed(
                observed, "block", tasks_for(documents), compression="zstd"
            )
        return cls(table, observation.get["n"] or 0)

    def finish(
        self,
        columns: list[str],
        lookup_results: DataFrame,
        combine: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup each block's positions and `columns` with `lookup_results` and apply `combine`."""
        position_columns = ["block", "n_positions", "doc_ids", "lengths", "slots"]
        blocks = self.table.selectExpr(*position_columns, *columns).groupBy("block")
        return blocks.cogroup(lookup_results.groupBy("block")).applyInArrow(
            frees_memory(combine), schema
        )


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize `df` with zstd compression and delete its shuffle files immediately."""
    with _SETTING_LOCK, session_settings(df.sparkSession, _FREE_SHUFFLES):
        return materialize(df, compression="zstd")


def run_in_passes(waves: int, pass_fn: Callable[[int], DataFrame]) -> DataFrame:
    """Run `pass_fn` for each of `waves` passes and union the results.

    Only one pass's shuffle files are on disk at a time.
    """
    return reduce(
        DataFrame.union,
        [materialize_and_clean_shuffle(pass_fn(index)) for index in range(waves)],
    )


register_pickle_by_value(__name__)
