"""Helpers for processing Arrow batches with NumPy inside Spark tasks."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def rebatch(batches: Iterator[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    """Regroup record batches into tables of `batch_size` rows. The last table may be smaller."""
    buffered = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        buffered = table if buffered is None else pa.concat_tables([buffered, table])
        while len(buffered) >= batch_size:
            yield buffered.slice(0, batch_size)
            buffered = buffered.slice(batch_size)
    if buffered:
        yield buffered


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type | None = np.float64
) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length vectors to a NumPy matrix.

    Accepts list arrays or binary arrays produced by `to_packed_binary`.
    """
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if pa.types.is_binary(vectors.type) or pa.types.is_large_binary(vectors.type):
        packed = vectors.cast(pa.binary(byte_width := len(vectors[0].as_py())))
        data = packed.buffers()[1].slice(
            packed.offset * byte_width, len(packed) * byte_width
        )
        values = np.frombuffer(data, "<f4")
        return np.asarray(values, dtype).reshape(len(vectors), -1)
    return np.asarray(vectors.flatten().to_numpy(), dtype).reshape(len(vectors), -1)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def to_packed_binary(matrix: np.ndarray) -> pa.BinaryArray:
    """Pack each row as float32 bytes, which Spark transfers much faster than an array."""
    n_rows, n_cols = matrix.shape
    offsets = np.arange(n_rows + 1, dtype=np.int32) * (4 * n_cols)
    values = np.ascontiguousarray(matrix, "<f4").ravel()
    return pa.Array.from_buffers(
        pa.binary(), n_rows, [None, *map(pa.py_buffer, (offsets, values))]
    )


def to_bytes(table: pa.Table, compression: str | None = None) -> bytes:
    """Serialize a table to an Arrow IPC stream readable by `from_bytes`."""
    options = pa.ipc.IpcWriteOptions(compression=compression, use_threads=False)
    with pa.ipc.new_stream(
        sink := pa.BufferOutputStream(), table.schema, options=options
    ) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def from_bytes(data: bytes | pa.Buffer) -> pa.Table:
    """Deserialize an Arrow table written by `to_bytes`."""
    return pa.ipc.open_stream(
        data, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


register_pickle_by_value(__name__)
