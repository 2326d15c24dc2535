"""Deduplicate the words in a batch so that a byte-level BPE tokenizer encodes each only once.

Such a tokenizer never merges a space with a preceding visible character, or a letter with punctuation. Texts can
therefore be split into pieces at those boundaries, and concatenating the pieces' token ids gives the ids of the text.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa

from forecourt.llm.batches import (
    lists_to_ragged,
    iter_text_slices,
    to_binary,
    ragged_to_lists,
    utf8_bytes,
)

Encoder = Callable[[pa.Array], pa.ListArray]

# Bytes of text per deduplication chunk, and per output slice when token ids are reassembled.
_SHARING_BYTES = 32 * 1024 * 1024
_OUTPUT_BYTES = 256 * 1024
# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these.
_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def default_tokenizer_file() -> str:
    """Return the path of the 50,257-token byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            "name a tokenizer file, or set TOKENIZER_DIR to the folder of byte_bpe_50k.json"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_tokenizer_spec(path: str) -> dict:
    """Load a ``tokenizers`` JSON file. Raise ``ValueError`` unless it describes a plain byte-level BPE tokenizer."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    for token in spec["added_tokens"]:
        unsupported += [
            token["lstrip"],
            token["rstrip"],
            token["single_word"],
            set(token["content"]) & set(" \n.,"),
        ]
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or model.get("ignore_merges")
        or any(unsupported)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return spec


def parse_merges(spec: dict) -> list[tuple[str, str]]:
    """Return the BPE merges in order. Older files store each merge as one space-separated string."""
    return [
        tuple(merge.split(" ") if isinstance(merge, str) else merge)
        for merge in spec["model"]["merges"]
    ]


def build_token_bytes(spec: dict) -> list[bytes]:
    """Return the bytes of each token, indexed by id.

    The vocabulary encodes space and non-printable bytes, in order, as code points starting at U+0100.
    """
    escaped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    byte_decoder = {0x100 + index: byte for index, byte in enumerate(escaped_bytes)}
    bytes_by_id = {
        token_id: token.translate(byte_decoder).encode("latin-1")
        for token, token_id in spec["model"]["vocab"].items()
    }
    bytes_by_id |= {
        token["id"]: token["content"].encode() for token in spec["added_tokens"]
    }
    return [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)]


def encode_by_pieces(
    batch: pa.RecordBatch, encode: Encoder
) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
    """Yield consecutive batch slices with the token ids of their ``text``. ``encode`` receives only distinct pieces."""
    for chunk_slice in iter_text_slices(batch["text"], _SHARING_BYTES):
        chunk = batch[chunk_slice]
        pieces, piece_offsets = _split_into_pieces(chunk["text"])
        pieces = pieces.dictionary_encode()
        # Release the hash table's memory, which the worker would otherwise hold on top of what the encoder needs.
        pa.default_memory_pool().release_unused()
        unique_pieces = pieces.dictionary.cast(pa.string())
        piece_token_ids = pa.concat_arrays(
            [
                encode(unique_pieces[piece_slice])
                for piece_slice in iter_text_slices(unique_pieces, _OUTPUT_BYTES)
            ]
        )
        for row_slice in iter_text_slices(chunk["text"], _OUTPUT_BYTES):
            bounds = piece_offsets[row_slice.start : row_slice.stop + 1]
            token_ids, offsets = lists_to_ragged(
                piece_token_ids.take(pieces.indices[bounds[0] : bounds[-1]])
            )
            yield chunk[row_slice], ragged_to_lists(
                token_ids, offsets[bounds - bounds[0]]
            )


def is_safe_boundary(data: np.ndarray) -> np.ndarray:
    """Return a mask over the byte offsets of UTF-8 text, including both ends, marking where it is safe to split.

    An offset is safe if no token can span it or depend on the text on its other side. This holds before a space or
    newline that follows a visible character, between a lowercase letter and a period or comma, and between a single
    newline and an uppercase letter.
    """
    before, after = data[:-1], data[1:]
    follows_visible = before > 0x20
    for byte in _SPACE_BYTES:
        follows_visible[1:] &= (before[1:] < 0x80) | (before[:-1] != byte)
    is_safe = np.zeros(len(data) + 1, bool)
    is_safe[1:-1] = follows_visible & ((after == ord(" ")) | (after == ord("\n")))
    is_safe[1:-1] |= (
        is_safe[:-2] & (before == ord("\n")) & (after >= ord("A")) & (after <= ord("Z"))
    )
    is_safe[1:-1] |= (
        (before >= ord("a"))
        & (before <= ord("z"))
        & ((after == ord(".")) | (after == ord(",")))
    )
    return is_safe


def _split_into_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at safe boundaries and return the pieces as a ragged array."""
    data, offsets = utf8_bytes(texts)
    split_points = [np.int32([0])]
    for row_slice in iter_text_slices(texts):
        bounds = offsets[row_slice.start : row_slice.stop + 1]
        is_boundary = is_safe_boundary(data[bounds[0] : bounds[-1]])
        is_boundary[bounds - bounds[0]] = True
        split_points.append(
            (np.flatnonzero(is_boundary)[1:] + bounds[0]).astype(np.int32)
        )
    split_points = np.concatenate(split_points)
    return to_binary(data, split_points), np.searchsorted(
        split_points, offsets.astype(np.int32)
    )
