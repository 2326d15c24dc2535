"""Elias-Fano encoding of a sorted sequence: n values up to u take about 2 + log2(u / n) bits each.

The low bits of the values are bit-packed. The high bits are unary-coded: value i sets bit
``(value >> low_bits) + i``. The select operation, which finds the i-th set bit, therefore recovers the high part.
A 32-bit cumulative popcount per 512-bit block lets select read only a single block.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

_BLOCK_BYTES = 64
# Header fields: value count, low bits per value, block count, and the base value subtracted from all values.
_HEADER_FORMAT = "<IIIq"


@dataclass(frozen=True)
class EliasFano:
    """A non-decreasing sequence of 64-bit integers, with random access."""

    size: int
    first: int
    low_bits: int
    ones_before_block: np.ndarray
    blocks: np.ndarray
    lows: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode sorted values, which may include negatives and duplicates."""
        values = np.asarray(values, np.int64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("the values must be sorted")
        size = len(values)
        first = int(values[0]) if len(values) else 0
        offsets = (values - first).view(np.uint64)
        low_bits = max(
            (int(offsets.max(initial=0)) // max(size, 1)).bit_length() - 1, 0
        )
        bits = np.unpackbits(
            offsets.astype("<u8").view(np.uint8).reshape(size, 8),
            axis=1,
            bitorder="little",
        )
        lows = np.packbits(bits[:, :low_bits], bitorder="little")

        bit_positions = (offsets >> np.uint64(low_bits)).astype(np.int64) + np.arange(
            size
        )
        unary = np.zeros(
            (bit_positions.max(initial=0) // (8 * _BLOCK_BYTES) + 1, 8 * _BLOCK_BYTES),
            bool,
        )
        unary.flat[bit_positions] = True
        popcounts = unary.sum(axis=1)
        blocks = np.packbits(unary, axis=1, bitorder="little")
        return cls(
            size,
            first,
            low_bits,
            (popcounts.cumsum() - popcounts).astype("<u4"),
            blocks,
            lows,
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        """Return a zero-copy view of a sequence serialized by :meth:`to_bytes`."""
        size, low_bits, num_blocks, first = struct.unpack_from(_HEADER_FORMAT, data)
        body = np.frombuffer(data, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
        ones_before_block, unary, lows = np.split(
            body, [4 * num_blocks, (4 + _BLOCK_BYTES) * num_blocks]
        )
        return cls(
            size,
            first,
            low_bits,
            ones_before_block.view("<u4"),
            unary.reshape(num_blocks, _BLOCK_BYTES),
            lows,
        )

    def to_bytes(self) -> bytes:
        """Serialize the header, cumulative popcounts, high bits and low bits, all little-endian."""
        header = struct.pack(
            _HEADER_FORMAT, self.size, self.low_bits, len(self.blocks), self.first
        )
        return (
            header
            + self.ones_before_block.tobytes()
            + self.blocks.tobytes()
            + self.lows.tobytes()
        )

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at ``indices``. Each lookup binary-searches the popcounts and scans one block."""
        indices = np.asarray(indices, np.int64)
        if ((indices < 0) | (indices >= self.size)).any():
            raise IndexError(f"the sequence has {self.size} values")
        high = (self._place_of_one(indices) - indices).astype(np.uint64)
        bit_positions = indices[:, None] * self.low_bits + np.arange(self.low_bits)
        bits = ((self.lows[bit_positions >> 3] >> (bit_positions & 7)) & 1).astype(
            np.uint64
        )
        low = (bits << np.arange(self.low_bits, dtype=np.uint64)).sum(
            axis=1, dtype=np.uint64
        )
        return ((high << np.uint64(self.low_bits)) | low).view(np.int64) + self.first

    def _place_of_one(self, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the set bit with each rank by locating its block, then its byte, then the bit."""
        rows = np.arange(len(ranks))
        block_index = np.searchsorted(self.ones_before_block, ranks, side="right") - 1
        ranks = ranks - self.ones_before_block[block_index]
        block_bytes = self.blocks[block_index]
        popcounts = np.bitwise_count(block_bytes)
        cumulative_counts = popcounts.cumsum(axis=1, dtype=np.int16)
        byte_index = (cumulative_counts > ranks[:, None]).argmax(axis=1)
        ranks = (
            ranks - cumulative_counts[rows, byte_index] + popcounts[rows, byte_index]
        )
        bits = np.unpackbits(
            block_bytes[rows, byte_index][:, None], axis=1, bitorder="little"
        )
        return (block_index * _BLOCK_BYTES + byte_index) * 8 + (
            bits.cumsum(axis=1, dtype=np.int16) > ranks[:, None]
        ).argmax(axis=1)
