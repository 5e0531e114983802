"""Language-independent statistics of a document's characters, words and lines."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastegrid.functions.batches import register_pickle_by_value
from tastegrid.llm.ragged import byte_view, find_runs

# Character classes, defined by the leading byte of each character's UTF-8 encoding.
_CHARACTER_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "full_stop": b".",
    "pause": b",;:",
    "exclamation": b"!?",
    "quote_or_bracket": b"\"'()-",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
    "control": bytes([*range(0x09), *range(0x0E, 0x20), 0x7F]),
    "beyond_ascii": bytes(range(0xC0, 0x100)),
}
_SHORT_WORD_LENGTH = 3

# 64-bit golden ratio constant, used to combine consecutive word codes into an n-gram hash.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class _TextSegments:
    """Dictionary-encoded non-empty segments (words or lines) of a batch of documents."""

    def __init__(self, segments: pa.Array) -> None:
        values = pc.list_flatten(segments)
        is_non_empty = pc.greater(pc.binary_length(values), 0)
        encoded = values.filter(is_non_empty).dictionary_encode()
        self.distinct = encoded.dictionary
        self.number = encoded.indices.to_numpy()
        self.owner = pc.list_parent_indices(segments).filter(is_non_empty).to_numpy()
        self.length = pc.utf8_length(self.distinct).to_numpy()[self.number]
        self.count = np.bincount(self.owner, minlength=len(segments))

    def mean(self, values: np.ndarray, doc_idx: np.ndarray | None = None) -> np.ndarray:
        """Return the sum of `values` per document, divided by the document's segment count."""
        sums = np.bincount(
            self.owner if doc_idx is None else doc_idx, values, len(self.count)
        )
        return sums / np.maximum(self.count, 1)

    def largest(self, values: np.ndarray, doc_idx: np.ndarray) -> np.ndarray:
        """Return the maximum of `values` per document, or 0 for documents with no values."""
        starts = find_runs(doc_idx)[0]
        maxima = np.zeros(len(self.count))
        maxima[doc_idx[starts]] = np.maximum.reduceat(values, starts)
        return maxima

    def frequencies(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Count each distinct n-gram per document. Return the counts and their document indices."""
        n_starts = max(len(self.number) - n + 1, 0)
        hashes = np.zeros(n_starts, np.uint64)
        for i in range(n):
            hashes = (
                hashes + self.number[i : i + n_starts].astype(np.uint64)
            ) * _HASH_MULTIPLIER
        doc_idx = self.owner[:n_starts]
        keys = (doc_idx << 44 | (hashes >> 20).view(np.int64))[
            doc_idx == self.owner[n - 1 :]
        ]
        keys.sort()
        starts, counts = find_runs(keys)
        return counts, keys[starts] >> 44

    def repeated(self, n: int) -> np.ndarray:
        """Return each document's number of duplicate n-grams, divided by its segment count."""
        counts, doc_idx = self.frequencies(n)
        return self.mean(counts - 1, doc_idx)


def _character_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = byte_view(texts)
    counts = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    class_counts = {
        name: counts[:, list(lead_bytes)].sum(axis=1)
        for name, lead_bytes in _CHARACTER_CLASSES.items()
    }
    total = sum(class_counts.values())
    shares = {
        f"{name}_share": count / np.maximum(total, 1)
        for name, count in class_counts.items()
    }
    return {"n_characters": total, **shares}


def _word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = _TextSegments(pc.ascii_split_whitespace(texts))
    is_alphabetic = pc.utf8_is_alpha(words.distinct).to_numpy(zero_copy_only=False)
    counts, doc_idx = words.frequencies(1)
    starts, run_lengths = find_runs(words.owner, words.number)
    return {
        "n_words": words.count,
        "mean_word_length": words.mean(words.length),
        "longest_word": words.largest(words.length, words.owner),
        "short_word_share": words.mean(words.length <= _SHORT_WORD_LENGTH),
        "alphabetic_word_share": words.mean(is_alphabetic[words.number]),
        "repeated_word_share": words.mean(counts - 1, doc_idx),
        "top_word_share": words.largest(counts, doc_idx) / np.maximum(words.count, 1),
        "doubled_word_share": words.mean(run_lengths - 1, words.owner[starts]),
        "repeated_trigram_share": words.repeated(3),
    }


def _line_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = _TextSegments(pc.split_pattern(texts, "\n"))
    data, offsets = byte_view(lines.distinct)
    has_terminal_punctuation = np.isin(data[offsets[1:] - 1], list(b'.!?"'))
    return {
        "n_lines": lines.count,
        "mean_line_length": lines.mean(lines.length),
        "finished_line_share": lines.mean(has_terminal_punctuation[lines.number]),
        "repeated_line_share": lines.repeated(1),
    }


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return statistics by name for one or more non-null texts. All are 0 for an empty text."""
    return (
        _character_statistics(texts) | _word_statistics(texts) | _line_statistics(texts)
    )


register_pickle_by_value(__name__)
