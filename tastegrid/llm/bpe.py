"""Byte-level BPE that encodes each distinct word in the corpus only once.

Texts are exploded into pre-tokens with their positions. The distinct pre-tokens are encoded, their
ids are joined back to the blocks that use them, and each block is reassembled by position. Decoding
explodes the ids, joins them to the token bytes lookup table, and reassembles them in the same way.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.batches import register_pickle_by_value
from tastegrid.llm.corpus import select_texts
from tastegrid.llm.memory import frees_memory
from tastegrid.llm.merging import MergeTable
from tastegrid.llm.ragged import (
    byte_view,
    from_ragged,
    lengths_to_offsets,
    find_runs,
    slice_by_weight,
    expand_slots,
    to_binary,
    to_ragged,
)
from tastegrid.llm.splitting import pre_tokens_of
from tastegrid.llm.word_blocks import (
    WordBlocks,
    run_in_passes,
    decode_slots,
    materialize_and_clean_shuffle,
)
from tastegrid.workspace import materialize

# GPT-2 style pre-tokenization: contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The token bytes table is broadcast, so larger files are rejected. Public ones are a few MB.
MAX_VOCABULARY_BYTES = 64 << 20

_WORDS_PER_BATCH = 1 << 17

# Decode this many consecutive tokens per row, since a row costs far more than a lookup.
_TOKENS_PER_CHUNK = 12


def _find_last_merge(token: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    """Merge a token's bytes in rank order until two parts remain or no pair can be merged."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        candidates = [
            (ranks[a + b], i)
            for i, (a, b) in enumerate(pairwise(parts))
            if a + b in ranks
        ]
        if not candidates:
            break
        i = min(candidates)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: the `tokens` as bytes, their `ids`, and the `merges` that produce them."""

    tokens: pa.Array
    ids: np.ndarray
    byte_ids: np.ndarray
    merges: MergeTable

    @classmethod
    def from_ranks(cls, ranks: Mapping[bytes, int]) -> Vocabulary:
        """Build a vocabulary that uses each token's rank as its id. Every byte must be a token."""
        # A token's bytes merge the same way in any context, so one rule per token is enough.
        last_merges = (
            (_find_last_merge(token, ranks), ranks[token])
            for token in sorted(ranks, key=ranks.get)
        )
        rules = [
            (*map(ranks.get, parts), rank)
            for parts, rank in last_merges
            if len(parts) == 2
        ]
        ids = np.array(list(ranks.values()), np.min_scalar_type(max(ranks.values())))
        byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], ids.dtype)
        return cls(
            pa.array(list(ranks), pa.binary()),
            ids,
            byte_ids,
            MergeTable.from_rules(rules),
        )

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Load a .tiktoken file, which has a base64-encoded token and its rank on each line."""
        if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
            raise ValueError(f"{path} is too large for a vocabulary")
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}
        )

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of each word. Words that are already tokens skip merging."""
        data, offsets = byte_view(words)
        symbols = self.byte_ids[data]
        lengths = np.diff(offsets)
        token_idx = (
            pc.index_in(words.cast(pa.binary()), self.tokens).fill_null(-1).to_numpy()
        )
        is_token = token_idx >= 0
        keep_mask = np.repeat(~is_token, lengths)
        starts = offsets[:-1][is_token]
        symbols[starts], keep_mask[starts] = self.ids[token_idx[is_token]], True
        ids, counts = self.merges.apply(
            symbols[keep_mask], np.where(is_token, 1, lengths)
        )
        return to_binary(ids.astype(self.ids.dtype), lengths_to_offsets(counts))


@frees_memory
def _group_words_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pack consecutive words of a block into one row, which halves their shuffle size."""
    for batch in batches:
        starts, run_lengths = find_runs(batch["block"].to_numpy())
        row_offsets, (data, byte_offsets) = lengths_to_offsets(run_lengths), byte_view(
            batch["ids"]
        )
        yield pa.record_batch(
            {
                "block": batch["block"].take(starts),
                "slots": to_ragged(batch["slot"], row_offsets),
                "sizes": to_ragged(np.diff(byte_offsets).astype(np.int32), row_offsets),
                "ids": to_binary(data, byte_offsets[row_offsets]),
            }
        )


def _reassemble_documents(
    block: pa.Table, lookup_results: pa.Table, id_dtype: np.dtype
) -> pa.Table:
    ids = byte_view(lookup_results["ids"].combine_chunks())[0].view(id_dtype)
    ids_per_word = to_ragged(
        ids,
        lengths_to_offsets(
            from_ragged(lookup_results["sizes"])[0] // id_dtype.itemsize
        ),
    )
    ids_by_slot = ids_per_word.take(np.argsort(from_ragged(lookup_results["slots"])[0]))

    slots = decode_slots(block)
    lengths = from_ragged(block["lengths"])[0]
    offsets = lengths_to_offsets(lengths)
    documents = []
    for span in slice_by_weight(lengths, _WORDS_PER_BATCH):
        span_offsets = offsets[span.start : span.stop + 1]
        ids, id_offsets = expand_slots(
            slots[span_offsets[0] : span_offsets[-1]],
            span_offsets - span_offsets[0],
            ids_by_slot,
        )
        documents.append(to_ragged(ids.astype(np.int32), id_offsets))
    return pa.table(
        {"doc_id": block["doc_ids"][0].values, "ids": pa.chunked_array(documents)}
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    pattern: str = SPLIT_PATTERN,
    block_bytes: int = 16 << 20,
    waves: int = 2,
) -> DataFrame:
    """Tokenize each row into `doc_id` and `ids`, encoding each match of `pattern` independently.

    There are no special tokens. Null or empty text yields no ids. Null ids and duplicate rows pass
    through. The join runs in `waves` passes over hash buckets of words; more passes use less disk.
    """
    id_dtype = vocabulary.ids.dtype
    # Matches of a custom pattern might cross piece boundaries.
    by_pieces = pattern == SPLIT_PATTERN
    blocks = WordBlocks.of(
        select_texts(docs), pre_tokens_of(pattern), block_bytes, by_pieces
    )
    block_words_df = blocks.table.select(
        "block", F.posexplode("words").alias("slot", "word")
    )

    @frees_memory
    def encode_words(words: pa.Array) -> pa.Array:
        return vocabulary.encode_words(words)

    distinct_words_df = block_words_df.select("word").distinct()
    encoded_df = distinct_words_df.withColumn(
        "ids", F.arrow_udf(encode_words, "binary")("word")
    )
    lookup_df = materialize_and_clean_shuffle(encoded_df)

    def join_token_ids(pass_idx: int) -> DataFrame:
        in_pass = F.pmod(F.xxhash64("word"), F.lit(waves)) == pass_idx
        joined_df = block_words_df.where(in_pass).join(
            lookup_df.where(in_pass).hint("shuffle_hash"), "word"
        )
        return (
            joined_df.drop("word")
            .sortWithinPartitions("block")
            .mapInArrow(
                _group_words_by_block,
                "block bigint, slots array<int>, sizes array<int>, ids binary",
            )
        )

    return blocks.finish(
        [],
        run_in_passes(waves, join_token_ids),
        lambda block, lookup_results: _reassemble_documents(
            block, lookup_results, id_dtype
        ),
        "doc_id bigint, ids array<int>",
    )


def _concat_token_chunks(chunks: pa.RecordBatch) -> pa.RecordBatch:
    """Concatenate token chunks into one row per document. Chunks must be complete and in order."""
    chunk_idx = chunks["number"].to_numpy()
    if chunk_idx[0] or ((np.diff(chunk_idx) != 1) & (chunk_idx[1:] != 0)).any():
        raise RuntimeError("the tokens of a document arrived out of order")
    starts = np.flatnonzero(chunk_idx == 0)
    row_offsets = np.append(starts, len(chunks))
    ids = chunks["strip"].flatten().fill_null(-1).to_numpy().astype("<u4")
    id_offsets = lengths_to_offsets(chunks["strip"].value_lengths().to_numpy())
    data, byte_offsets = byte_view(chunks["bytes"])
    has_unknown_id = np.logical_or.reduceat(
        np.asarray(chunks["bytes"].is_null()), starts
    )
    return pa.record_batch(
        {
            "doc_id": chunks["doc_id"].take(starts),
            "packed_ids": to_binary(ids, id_offsets[row_offsets]),
            "content": pc.if_else(
                has_unknown_id, None, to_binary(data, byte_offsets[row_offsets])
            ),
        }
    )


@frees_memory
def _iter_document_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        last_doc_start = len(batch) - 1 - batch["number"][-1].as_py()
        if buffer and last_doc_start >= 0:
            yield _concat_token_chunks(
                pa.concat_batches([*buffer, batch[:last_doc_start]])
            )
            buffer, batch = [], batch[last_doc_start:]
        buffer.append(batch)
    if buffer:
        yield _concat_token_chunks(pa.concat_batches(buffer))


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row of `doc_id` and `ids` into `doc_id`, `packed_ids` and binary `content`.

    Ids are packed as little-endian 32-bit integers, and a null array is treated as empty. `content`
    is null if any id is null or out of vocabulary. Broadcast joins keep each document's tokens
    together, so nothing is shuffled.
    """
    token_table = pa.table(
        {"id": vocabulary.ids.astype(np.int32), "bytes": vocabulary.tokens}
    )
    token_bytes_df = materialize(encoded_df.sparkSession.createDataFrame(token_table))
    ids = F.coalesce(encoded_df["ids"], F.array()).cast("array<int>")
    df = encoded_df.select(encoded_df["doc_id"].cast("bigint"), ids).toDF(
        "doc_id", "ids"
    )
    last_chunk_expr = f"int(greatest(size(ids) - 1, 0) div {_TOKENS_PER_CHUNK})"
    df = df.withColumn("number", F.expr(f"explode(sequence(0, {last_chunk_expr}))"))

    chunk_start = F.col("number") * _TOKENS_PER_CHUNK
    parts = []
    for i in range(_TOKENS_PER_CHUNK):
        lookup_df = F.broadcast(token_bytes_df.toDF(f"id_{i}", f"bytes_{i}"))
        df = df.join(
            lookup_df, F.get("ids", chunk_start + i) == F.col(f"id_{i}"), "left"
        )
        parts.append(
            F.when(chunk_start + i < F.size("ids"), F.col(f"bytes_{i}")).otherwise(
                F.lit(b"")
            )
        )
    chunk_ids = F.slice("ids", chunk_start + 1, _TOKENS_PER_CHUNK).alias("strip")
    return df.select(
        "doc_id", "number", chunk_ids, F.concat(*parts).alias("bytes")
    ).mapInArrow(
        _iter_document_batches, "doc_id bigint, packed_ids binary, content binary"
    )


register_pickle_by_value(__name__)
