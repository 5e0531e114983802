"""Utilities for ragged arrays (flat values plus offsets) and size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastegrid.functions.batches import register_pickle_by_value

# Per-row overhead added to the text size, so that a batch of empty texts is bounded too.
_ROW_BYTES = 64


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_indices(lengths: np.ndarray, dtype: type = np.int32) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(lengths), dtype=dtype), lengths)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged integer array."""
    return np.diff(lengths_to_offsets(values)[offsets])


def to_ragged(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array of each row's raw bytes from values and offsets."""
    offsets_buf = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buf, pa.py_buffer(values)]
    )


def from_ragged(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a numeric Arrow list array."""
    lengths = pc.list_value_length(lists).to_numpy()
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(lengths)


def expand_slots(
    indices: np.ndarray, offsets: np.ndarray, lists: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace each index with its entry in `lists`, and return the flat values and row offsets."""
    gathered = lists.take(indices)
    return gathered.values.to_numpy(), gathered.offsets.to_numpy()[offsets].astype(
        np.int64
    )


def byte_view(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string array, which must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, strings.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into slices whose total weight, excluding their last row, is below `limit`."""
    starts, _ = find_runs(lengths_to_offsets(weights)[:-1] // limit)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(weights)])
    )


def slice_by_text_bytes(strings: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split rows into slices with about `target_bytes` of text. A single text is never split."""
    return slice_by_weight(
        pc.binary_length(strings).to_numpy() + _ROW_BYTES, target_bytes
    )


def regroup(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows to about `target_bytes` of `text` per batch, preserving their order."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        for row_slice in slice_by_text_bytes(batch["text"], max(target_bytes // 16, 1)):
            buffered.append(batch[row_slice])
            buffered_bytes += buffered[-1]["text"].nbytes + _ROW_BYTES * len(
                buffered[-1]
            )
            if buffered_bytes >= target_bytes:
                yield pa.concat_batches(buffered)
                buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.concat_batches(buffered)
    # Spark keeps idle workers alive, and Arrow's memory pool would otherwise retain freed memory.
    pa.default_memory_pool().release_unused()


register_pickle_by_value(__name__)
