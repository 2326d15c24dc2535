"""Hands whole texts to NumPy inside tasks, in slices small enough to bound a worker's memory.

A ragged array is a pair ``(values, offsets)``: row i owns ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

# A slice of this size, widened to 64 bits per byte, still fits a core's cache.
SLICE_BYTES = 128 * 1024
# Charged for each row, so that a run of empty texts also ends a slice.
_ROW_OVERHEAD_BYTES = 64
# An odd constant with well-spread bits: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sanitize_text(column: str) -> Column:
    """A text column with null as the empty text, and U+FFFD for any bytes that are not UTF-8."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def map_text(
    column: str, compute: Callable[[pa.Array], pa.Array], returns: str
) -> Column:
    """The column of type ``returns`` that ``compute`` makes from slices of :func:`whole_text`."""

    def per_text(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(texts[rows]) for rows in iter_text_slices(texts)]
        )

    return arrow_udf(per_text, returns)(sanitize_text(column))


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive runs of rows that hold about ``max_bytes``. A text is never cut."""
    return iter_slices_by_size(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES,
        max_bytes,
    )


def iter_slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive runs of rows, each smaller than ``limit`` plus the size of its first row."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1
    return (
        slice(start, stop) for start, stop in pairwise([0, *cuts.tolist(), len(sizes)])
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings as a ragged array, without a copy of them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A ragged array of bytes as an Arrow binary array."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def ragged_to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """A ragged array as an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lists_to_ragged(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Non-null Arrow lists of non-null numbers as a ragged array."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as an Arrow list array."""
    return ragged_to_lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Arrow lists of ``width`` numbers each as a matrix of doubles."""
    return np.asarray(pc.list_flatten(lists), np.float64).reshape(len(lists), width)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """The offsets of a ragged array whose rows have these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """The row of each value of a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values one to one, so that every bit depends on all others."""
    values = values * HASH_MULTIPLIER
    for shift in (32, 29):
        values ^= values >> np.uint64(shift)
        values *= HASH_MULTIPLIER
    return values ^ (values >> np.uint64(32))
