"""Token counting with vectorized BPE merges over pre-token batches, in one pass with no shuffle.

Text is split by the tokenizer's own normalizer and pre-tokenizer, so their Unicode rules apply
exactly. `MergeTable` then applies the merges, and the remaining symbols are counted.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tastegrid.functions.batches import register_pickle_by_value
from tastegrid.llm.corpus import select_texts
from tastegrid.llm.merging import MergeTable
from tastegrid.llm.ragged import (
    lengths_to_offsets,
    regroup,
    row_sums,
    slice_by_text_bytes,
)
from tastegrid.llm.tokenizer_file import BATCH_BYTES, TokenizerFile

_BYTES_PER_BATCH = 1 << 20

# Unsupported tokenizer options: if set, merges alone would not reproduce the library's tokens.
_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


@dataclass(frozen=True)
class _Vocabulary:
    """A byte-level BPE vocabulary.

    `inside` and `last` map code points to symbol ids for non-final and word-final characters.
    """

    merges: MergeTable
    inside: np.ndarray
    last: np.ndarray
    added_tokens: re.Pattern

    @classmethod
    def of(cls, file: TokenizerFile) -> _Vocabulary:
        definition = json.loads(file.definition)
        model = definition["model"]
        added_tokens = definition["added_tokens"]
        if (
            model["type"] != "BPE"
            or "ByteLevel" not in json.dumps(definition["pre_tokenizer"])
            or any(map(model.get, _MODEL_OPTIONS))
            or any(
                token[option]
                for token in added_tokens
                for option in _ADDED_TOKEN_OPTIONS
            )
            or any(
                token["normalized"] and definition["normalizer"]
                for token in added_tokens
            )
        ):
            raise ValueError("token counts need a plain byte-level BPE tokenizer")

        vocab = model["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = MergeTable.from_rules(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        )
        alphabet = ByteLevel.alphabet()
        suffix = model.get("end_of_word_suffix") or ""
        symbols = np.zeros((2, ord(max(alphabet)) + 1), np.int32)
        for char in alphabet:
            symbols[:, ord(char)] = vocab[char], vocab[char + suffix]
        longest_first = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        return cls(
            merges,
            *symbols,
            re.compile("|".join(map(re.escape, longest_first)) or "(?!)"),
        )

    def count(self, pieces: list[str], tokenizer: Tokenizer) -> np.ndarray:
        """Return the number of tokens in each piece."""
        normalize = (
            tokenizer.normalizer.normalize_str
            if tokenizer.normalizer is not None
            else str
        )
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        words, offsets, n_added_tokens = [], [0], []
        for piece in pieces:
            segments = self.added_tokens.split(piece)
            words += [
                word for text in segments for word, _ in pre_tokenize(normalize(text))
            ]
            offsets.append(len(words))
            n_added_tokens.append(len(segments) - 1)

        lengths = np.fromiter(map(len, words), np.int64, len(words))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbols = self.inside[code_points]
        word_ends = lengths_to_offsets(lengths)[1:] - 1
        symbols[word_ends] = self.last[code_points[word_ends]]
        _, tokens_per_word = self.merges.apply(symbols, lengths)
        return row_sums(tokens_per_word, np.array(offsets)) + n_added_tokens


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` per row, using a byte-level BPE JSON file.

    No tokens are added or truncated, and a special token appearing in the text counts as one token.
    Null text is treated as empty. Null ids and duplicate rows are preserved.
    """
    file = TokenizerFile.read(tokenizer_path)
    vocabulary = _Vocabulary.of(file)

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in regroup(batches, BATCH_BYTES):
            tokenizer, (distinct, indices, offsets) = file.load(), file.pieces(
                batch["text"]
            )
            tokens_per_piece = np.zeros(len(distinct), np.int32)
            for span in slice_by_text_bytes(distinct, _BYTES_PER_BATCH):
                tokens_per_piece[span] = vocabulary.count(
                    distinct[span].to_pylist(), tokenizer
                )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "n_tokens": row_sums(tokens_per_piece[indices], offsets),
                }
            )

    texts = select_texts(docs).select("doc_id", "text")
    return texts.mapInArrow(
        count_partition_tokens, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )


register_pickle_by_value(__name__)
