"""Elias-Fano encoding of a sorted sequence, in about 2 + log2(max value / count) bits per value.

The low bits of each value are bit-packed. For the high bits, value `i` sets the bit at `high + i`
in a bit vector, so selecting that vector's `i`-th set bit recovers them. A rank directory with one
32-bit count per 512 bits locates the block that contains it.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

from tastegrid.functions.batches import register_pickle_by_value

_BLOCK_BYTES = 64

# Header fields: number of values, number of blocks, low bits per value.
_HEADER_FORMAT = "<IIB"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)

# Lookup table for the position of the n-th set bit in each byte.
_SELECT_IN_BYTE = np.argsort(
    ~np.arange(256)[:, None] >> np.arange(8) & 1, axis=1, kind="stable"
)


@dataclass(frozen=True)
class EliasFano:
    """An Elias-Fano encoded sequence.

    `high` has one row of bytes per block, and `ones_before` counts the set bits before each block.
    """

    count: int
    low_bits: int
    ones_before: np.ndarray
    high: np.ndarray
    low: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-decreasing sequence of unsigned 64-bit values."""
        values, count = np.asarray(values, np.uint64), len(values)
        if (values[1:] < values[:-1]).any():
            raise ValueError("the values must not fall")
        max_value = int(values.max(initial=0))
        low_bits = max((max_value // max(count, 1)).bit_length() - 1, 0)
        value_bytes = values.astype("<u8").view(np.uint8).reshape(count, 8)
        low = np.unpackbits(value_bytes, axis=1, count=low_bits, bitorder="little")

        n_blocks = ((max_value >> low_bits) + count) // (8 * _BLOCK_BYTES) + 1
        bit_vector = np.zeros((n_blocks, 8 * _BLOCK_BYTES), bool)
        bit_vector.flat[(values >> low_bits).astype(np.int64) + np.arange(count)] = True
        block_popcounts = bit_vector.sum(axis=1)
        ones_before = (block_popcounts.cumsum() - block_popcounts).astype("<u4")
        high = np.packbits(bit_vector, axis=1, bitorder="little")
        return cls(
            count, low_bits, ones_before, high, np.packbits(low, bitorder="little")
        )

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at `indices`. Each lookup searches the directory and scans a block."""
        indices = np.asarray(indices, np.int64)
        if ((indices < 0) | (indices >= self.count)).any():
            raise IndexError(f"the sequence has {self.count} values")
        block = (
            np.searchsorted(self.ones_before, indices.astype(np.uint32), "right") - 1
        )
        rank_in_block = indices - self.ones_before[block]
        cum_popcounts = np.bitwise_count(self.high[block]).cumsum(
            axis=1, dtype=np.int16
        )
        byte_idx = (cum_popcounts <= rank_in_block[:, None]).sum(axis=1)
        byte = self.high[block, byte_idx]
        rank_in_byte = (
            rank_in_block
            - cum_popcounts[np.arange(len(byte_idx)), byte_idx]
            + np.bitwise_count(byte)
        )
        high = (
            (block * _BLOCK_BYTES + byte_idx) * 8
            + _SELECT_IN_BYTE[byte, rank_in_byte]
            - indices
        )

        values = high.astype(np.uint64) << self.low_bits
        for bit in range(self.low_bits):
            bit_offset = indices * self.low_bits + bit
            values |= (self.low[bit_offset >> 3] >> (bit_offset & 7) & 1).astype(
                np.uint64
            ) << bit
        return values

    def to_bytes(self) -> bytes:
        """Serialize the header, rank directory, high bits and low bits, in that order."""
        header = struct.pack(_HEADER_FORMAT, self.count, len(self.high), self.low_bits)
        return header + b"".join(
            part.tobytes() for part in (self.ones_before, self.high, self.low)
        )

    @classmethod
    def from_buffer(cls, buffer: bytes, offset: int = 0) -> tuple[EliasFano, int]:
        """Return a zero-copy view of the sequence starting at byte `offset`, and its end offset."""
        count, n_blocks, low_bits = struct.unpack_from(_HEADER_FORMAT, buffer, offset)
        section_ends = np.cumsum(
            [4 * n_blocks, _BLOCK_BYTES * n_blocks, (count * low_bits + 7) // 8]
        )
        body = np.frombuffer(buffer, np.uint8, section_ends[-1], offset + _HEADER_BYTES)
        directory, high, low = np.split(body, section_ends[:-1])
        sequence = cls(
            count, low_bits, directory.view("<u4"), high.reshape(n_blocks, -1), low
        )
        return sequence, offset + _HEADER_BYTES + len(body)


register_pickle_by_value(__name__)
