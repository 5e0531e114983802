"""Binary token files: one concatenated token id array per file, with Elias-Fano document offsets.

Each file is named after its global token offset (the number of tokens in all preceding files) and
has the following little-endian layout:

    header       "TOKENS01", bytes per token id, null doc_id count, token count, first doc_id
    ids          16 bits each if the vocabulary fits, otherwise 32
    boundaries   Elias-Fano: each document's start offset, then the last document's end offset
    doc_ids      Elias-Fano: each doc_id minus the first doc_id
    end          one zero byte

A training data loader can memory-map a file and use `TokenShard` for random access to documents.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tastegrid.functions.batches import register_pickle_by_value
from tastegrid.llm.corpus import DOCUMENT_KEY, select_texts
from tastegrid.llm.elias_fano import EliasFano
from tastegrid.llm.files import write_binary
from tastegrid.llm.ragged import (
    regroup,
    slice_by_weight,
    expand_slots,
    slice_by_text_bytes,
    to_ragged,
)
from tastegrid.llm.tokenizer_file import BATCH_BYTES, TokenizerFile

_MAGIC = b"TOKENS01"
_HEADER_FORMAT = "<8sIIQq"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_SUFFIX = ".tokens"

_IDS_PER_BATCH = 1 << 19
_DOCUMENTS_PER_BATCH = 4_096
_BYTES_PER_CALL = 1 << 16


@dataclass(frozen=True)
class TokenShard:
    """The contents of one token file. The first `n_unnamed` documents have a null `doc_id`."""

    ids: np.ndarray
    boundaries: EliasFano
    doc_id_steps: EliasFano
    first_doc_id: int
    n_unnamed: int

    @classmethod
    def build(
        cls, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray
    ) -> TokenShard:
        """Build a shard from ascending `doc_ids` (nulls first) and a ragged array of token ids."""
        non_null_ids = doc_ids.drop_null().to_numpy()
        deltas = EliasFano.encode((non_null_ids - non_null_ids[:1]).view(np.uint64))
        first_doc_id = int(non_null_ids[0]) if len(non_null_ids) else 0
        return cls(
            ids, EliasFano.encode(offsets), deltas, first_doc_id, doc_ids.null_count
        )

    @classmethod
    def from_buffer(cls, buffer: bytes) -> TokenShard:
        """Return a zero-copy view of a token file's contents, without decoding them."""
        magic, width, null_count, n_ids, first_doc_id = struct.unpack_from(
            _HEADER_FORMAT, buffer
        )
        if magic != _MAGIC:
            raise ValueError("this is not a token file")
        ids = np.frombuffer(buffer, f"<u{width}", n_ids, _HEADER_BYTES)
        boundaries, pos = EliasFano.from_buffer(buffer, _HEADER_BYTES + ids.nbytes)
        return cls(
            ids,
            boundaries,
            EliasFano.from_buffer(buffer, pos)[0],
            first_doc_id,
            null_count,
        )

    def to_bytes(self) -> bytes:
        """Serialize the shard in the token file format."""
        header = self.ids.itemsize, self.n_unnamed, len(self.ids), self.first_doc_id
        index = self.boundaries.to_bytes() + self.doc_id_steps.to_bytes()
        return b"".join(
            [struct.pack(_HEADER_FORMAT, _MAGIC, *header), self.ids, index, b"\0"]
        )

    def __len__(self) -> int:
        return self.boundaries.count - 1

    def __getitem__(self, index: int) -> np.ndarray:
        start, end = self.boundaries.select([index, index + 1])
        return self.ids[start:end]

    def doc_ids(self, indices: np.ndarray) -> pa.Array:
        """Return the `doc_id` of each document at the given indices."""
        has_id = indices >= self.n_unnamed
        deltas = np.zeros(len(indices), np.uint64)
        deltas[has_id] = self.doc_id_steps.select(indices[has_id] - self.n_unnamed)
        return pa.array(deltas.view(np.int64) + self.first_doc_id, mask=~has_id)


def _encode_batch(pieces: pa.Array, tokenizer: Tokenizer) -> pa.Array:
    encodings = tokenizer.encode_batch_fast(
        pieces.to_pylist(), add_special_tokens=False
    )
    return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))


def _encode_words(
    words: pa.Array, tokenizer: Tokenizer, ends_word: np.ndarray
) -> pa.Array:
    """Encode words as one joined text (twice as fast), then split the ids at end-of-word tokens."""
    text = pc.binary_join(to_ragged(words, [0, len(words)]), " ")
    ids = _encode_batch(text, tokenizer).flatten().to_numpy()
    word_ends = np.flatnonzero(ends_word[ids])
    if len(word_ends) != len(words):
        return _encode_batch(words, tokenizer)
    return to_ragged(ids, np.append(0, word_ends + 1))


def _encode_pieces(pieces: pa.Array, file: TokenizerFile) -> pa.Array:
    """Return the token ids that the tokenizers library produces for each piece."""
    tokenizer = file.load()
    normalized = pc.ascii_ltrim(
        pc.ascii_lower(pieces) if file.ignores_case else pieces, " \n"
    )
    is_word = np.asarray(pc.utf8_is_alpha(normalized)) & file.ends_word.any()
    dict_array = normalized.filter(is_word).dictionary_encode()
    words = dict_array.dictionary
    non_words = pieces.filter(~is_word)
    encoded = [
        _encode_words(words[span], tokenizer, file.ends_word)
        for span in slice_by_text_bytes(words, _BYTES_PER_CALL)
    ] + [
        _encode_batch(non_words[span], tokenizer)
        for span in slice_by_text_bytes(non_words, _BYTES_PER_CALL)
    ]
    indices = len(words) - 1 + (~is_word).cumsum()
    indices[is_word] = dict_array.indices
    return (
        pa.chunked_array(encoded, pa.list_(pa.int32())).combine_chunks().take(indices)
    )


def _to_shard(batch: pa.RecordBatch, file: TokenizerFile, eos_id: int) -> TokenShard:
    distinct, indices, offsets = file.pieces(batch["text"])
    encoded = _encode_pieces(distinct, file)
    id_type = (
        pa.uint16() if max(len(file.ends_word) - 1, eos_id) < 1 << 16 else pa.uint32()
    )
    ids, offsets = expand_slots(indices, offsets, encoded.cast(pa.list_(id_type)))
    ids_with_eos = np.insert(ids, offsets[1:], eos_id)
    return TokenShard.build(
        batch["doc_id"], ids_with_eos, offsets + np.arange(len(offsets))
    )


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    text_bytes_per_file: int = BATCH_BYTES,
) -> None:
    """Tokenize each text, append `eos_id` and write to the new directory `path` in `doc_id` order.

    Each file holds whole documents totaling about `text_bytes_per_file` bytes of text. Null text is
    treated as empty. Null ids sort first, rows with the same id are ordered by a hash of their
    text, and duplicate rows are preserved. Empty input produces no files.
    """
    file = TokenizerFile.read(tokenizer_path)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in regroup(batches, text_bytes_per_file):
            shard = _to_shard(batch, file, eos_id)
            yield pa.record_batch(
                {"n_ids": [len(shard.ids)], "content": [shard.to_bytes()]}
            )

    sorted_docs = select_texts(docs).orderBy(*DOCUMENT_KEY)
    shards = sorted_docs.mapInArrow(encode_partition, "n_ids bigint, content binary")
    # Observe per-file token counts during the write; their cumulative sum gives each file's offset.
    observation = Observation()
    shard_size = F.struct("place", "n_ids")
    indexed = shards.withColumn("place", F.monotonically_increasing_id())

    def iter_file_names() -> Iterator[str]:
        sizes = (n_ids for _, n_ids in sorted(set(observation.get["sizes"])))
        return (f"{start:020}{_SUFFIX}" for start in accumulate(sizes, initial=0))

    write_binary(
        indexed.observe(observation, F.collect_list(shard_size).alias("sizes")),
        path,
        1,
        iter_file_names,
    )


def _iter_document_batches(
    shard: TokenShard, shard_offset: int
) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(shard), _DOCUMENTS_PER_BATCH):
        indices = np.arange(start, min(start + _DOCUMENTS_PER_BATCH, len(shard)) + 1)
        bounds = shard.boundaries.select(indices).view(np.int64)
        for span in slice_by_weight(np.diff(bounds), _IDS_PER_BATCH):
            offsets = bounds[span.start : span.stop + 1]
            ids = to_ragged(
                shard.ids[offsets[0] : offsets[-1]].astype(np.int32),
                offsets - offsets[0],
            )
            doc_ids = shard.doc_ids(indices[span])
            yield pa.record_batch(
                {"doc_id": doc_ids, "start": shard_offset + offsets[:-1], "ids": ids}
            )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document, with its `doc_id`, global token offset `start` and token `ids`."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                shard_offset = int(file_path.rpartition("/")[2].removesuffix(_SUFFIX))
                yield from _iter_document_batches(
                    TokenShard.from_buffer(content.as_buffer()), shard_offset
                )

    files = spark.read.load(path, "binaryFile", pathGlobFilter=f"*{_SUFFIX}")
    return files.select("path", "content").mapInArrow(
        read_partition, "doc_id bigint, start bigint, ids array<int>"
    )


register_pickle_by_value(__name__)
