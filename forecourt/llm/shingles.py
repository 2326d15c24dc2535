"""Word hashes, shingle sets (both as ragged arrays) and MinHash signatures for a batch of texts."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from forecourt.llm.batches import (
    HASH_MULTIPLIER,
    mix_hash64,
    lengths_to_offsets,
    offsets_to_row_indices,
    utf8_bytes,
)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word, and row offsets. Splits on ASCII whitespace and lowercases only A-Z."""
    data, offsets = utf8_bytes(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    prev_in_word = np.concatenate([[False], in_word])
    prev_in_word[offsets] = False
    is_word_start = in_word & ~prev_in_word[:-1]

    word_bytes = np.frombuffer(data[in_word].tobytes().lower(), np.uint8)
    starts = np.flatnonzero(is_word_start[in_word])
    positions = np.arange(1, len(word_bytes) + 1) - np.repeat(
        starts, np.diff(starts, append=len(word_bytes))
    )
    word_hashes = np.add.reduceat(
        mix_hash64(((positions << 8) | word_bytes).view(np.uint64)), starts
    )
    return mix_hash64(word_hashes), np.searchsorted(
        np.flatnonzero(is_word_start), offsets
    )


def build_shingle_sets(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct ``width``-word shingle hashes. A shorter text has one, or none if empty."""
    word_counts = np.diff(offsets)
    shingle_offsets = lengths_to_offsets(
        np.maximum(word_counts - width + 1, word_counts > 0)
    )
    row_indices = offsets_to_row_indices(shingle_offsets)
    first_word = np.arange(len(row_indices)) + (offsets - shingle_offsets)[row_indices]
    row_end = offsets[1:][row_indices]
    shingles = np.zeros(len(row_indices), np.uint64)
    for step in range(width):
        shingles = shingles * HASH_MULTIPLIER + word_hashes.take(
            first_word + step, mode="clip"
        ) * (first_word + step < row_end)
    for start, stop in pairwise(shingle_offsets.tolist()):
        shingles[start:stop].sort()
    is_distinct = np.ones(len(row_indices), bool)
    is_distinct[1:] = (shingles[1:] != shingles[:-1]) | (
        row_indices[1:] != row_indices[:-1]
    )
    return shingles[is_distinct], lengths_to_offsets(
        np.bincount(row_indices[is_distinct], minlength=len(word_counts))
    )


def compute_minhash_tokens(
    shingles: np.ndarray, offsets: np.ndarray, num_permutations: int
) -> np.ndarray:
    """Return each set's MinHash signature: 16 bits of its minimum under each permutation, or zeros for an empty set.

    Two sets agree on a token with a probability equal to their Jaccard similarity.
    """
    hashes = (mix_hash64(shingles) >> np.uint64(32)).astype(np.uint32)
    multipliers = (
        mix_hash64(np.arange(1, num_permutations + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )
    non_empty = np.diff(offsets) > 0
    starts = offsets[:-1][non_empty]
    tokens = np.zeros((len(non_empty), num_permutations), np.int16)
    tokens[non_empty] = np.stack(
        [
            np.minimum.reduceat(hashes * multiplier, starts)
            for multiplier in multipliers
        ],
        axis=1,
    )
    return tokens
