"""Tokenizer JSON file loading, and splitting of texts into pieces that can be encoded separately.

Words repeat, so a task that tokenizes each distinct piece once does a tenth of the work.
"""

from __future__ import annotations

import os
import string
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tastegrid.functions.batches import register_pickle_by_value
from tastegrid.llm.ragged import byte_view, lengths_to_offsets, slice_by_text_bytes

# Pieces are deduplicated within batches of this many bytes of text.
BATCH_BYTES = 24 << 20

_BYTES_PER_SLICE = 1 << 20

# Covers every split rule, plus whitespace, digits and contractions that tokenizers special-case.
_PROBE_TEXT = (
    "It's 12,345.6 km, isn't it?\nYes!\n\n  Café  naïve; a.b:c (x) 7\t y \nEnd. "
)


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class TextPieces(NamedTuple):
    """Dictionary-encoded pieces of a batch of texts.

    Text `i` is the concatenation of `distinct[slots[offsets[i]:offsets[i + 1]]]`.
    """

    distinct: pa.Array
    slots: np.ndarray
    offsets: np.ndarray


def _build_byte_mask(byte_values: bytes | range) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_VISIBLE = _build_byte_mask(range(0x21, 0x7F))
_LETTER = _build_byte_mask(range(0x41, 0x5B)) | _build_byte_mask(range(0x61, 0x7B))
# UTF-8 leading bytes of U+00C0 to U+07FF, a range that contains no whitespace.
_VISIBLE_PAIR = _build_byte_mask(range(0xC3, 0xE0))
_WHITESPACE = _build_byte_mask(b" \n")
# All punctuation ends a word, but exclude characters used in special tokens to keep those intact.
_PUNCTUATION = "".join(char for char in string.punctuation if char not in "<>[]|_")
_WHITESPACE_OR_PUNCTUATION = _WHITESPACE | _build_byte_mask(_PUNCTUATION.encode())


def _cut(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split where whitespace follows a visible character or punctuation follows a letter.

    Returns the pieces and the number of pieces per text.
    """
    data, offsets = byte_view(texts)
    pos = np.flatnonzero(_WHITESPACE_OR_PUNCTUATION[data[2:]]) + 2
    after_visible = _VISIBLE[data[pos - 1]] | _VISIBLE_PAIR[data[pos - 2]]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[pos] = np.where(
        _WHITESPACE[data[pos]], after_visible, _LETTER[data[pos - 1]]
    )
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary).astype(np.int32)
    pieces = pa.StringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )
    return pieces, np.diff(np.searchsorted(bounds, offsets))


def split_into_pieces(texts: pa.Array, apart: bool) -> TextPieces:
    """Split texts into dictionary-encoded pieces.

    If `apart` is true, split before whitespace and between a letter and punctuation. Otherwise,
    each text is a single piece.
    """
    if apart:
        chunks, counts = zip(
            *(_cut(texts[s]) for s in slice_by_text_bytes(texts, _BYTES_PER_SLICE))
        )
    else:
        chunks = [texts]
        counts = [np.ones(len(texts), int)]
    dict_array = pa.chunked_array(chunks).dictionary_encode().combine_chunks()
    offsets = lengths_to_offsets(np.concatenate(counts))
    return TextPieces(dict_array.dictionary, dict_array.indices.to_numpy(), offsets)


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a `tokenizers` JSON file, serialized to executors with each task.

    `ends_word` is a mask, indexed by token id, of the tokens marked as ending a pre-token.
    """

    definition: str
    encodes_pieces_apart: bool
    ignores_case: bool
    ends_word: np.ndarray

    @classmethod
    def read(cls, path: str) -> TokenizerFile:
        """Load a tokenizer file and check whether encoding pieces separately gives the same ids."""
        definition = Path(path).read_text(encoding="utf-8")
        tokenizer = _load(definition)
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        probe = " a ".join(
            [
                _PROBE_TEXT,
                "word".join(_PUNCTUATION),
                *(token.content for token in added_tokens),
                "",
            ]
        )
        pieces = _cut(pa.array([probe]))[0].to_pylist()

        def encode(*texts: str) -> list[int]:
            encodings = tokenizer.encode_batch(list(texts), add_special_tokens=False)
            return [token_id for encoding in encodings for token_id in encoding.ids]

        vocab = tokenizer.get_vocab()
        ends_word = np.zeros(max(vocab.values()) + 1, bool)
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        if suffix and all(char + suffix in vocab for char in ByteLevel.alphabet()):
            ends_word[
                [
                    token_id
                    for token, token_id in vocab.items()
                    if token.endswith(suffix)
                ]
            ] = True
        ignores_case = encode(string.ascii_uppercase) == encode(string.ascii_lowercase)
        return cls(
            definition, encode(probe) == encode(*pieces), ignores_case, ends_word
        )

    def load(self) -> Tokenizer:
        """Create a `Tokenizer` with truncation and padding disabled."""
        return _load(self.definition)

    def pieces(self, texts: pa.Array) -> TextPieces:
        """Split texts into pieces. If tokens can span words, each text is a single piece."""
        return split_into_pieces(texts, self.encodes_pieces_apart)


def _load(definition: str) -> Tokenizer:
    # Spark already runs one task per core, so the library's threads would oversubscribe the CPU.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Deduplicated pieces do not benefit from the word cache, and its memory outlives the tokenizer.
    if resize_cache := getattr(tokenizer.model, "_resize_cache", None):
        resize_cache(0)
    return tokenizer


register_pickle_by_value(__name__)
