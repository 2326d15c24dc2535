"""Exact byte-level BPE encoding by dynamic programming over prefixes, and the matching decoder.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding of its own text.
Each prefix of a word therefore has exactly one valid last token: the one that ends there and is compatible with
the last token of the preceding prefix. An Aho-Corasick automaton lists the tokens that are suffixes of each prefix,
and the ids are recovered by backtracking from the end. No merges are replayed, and time is linear in word length.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Regex, pre_tokenizers

from forecourt.llm.batches import (
    lists_to_ragged,
    iter_slices_by_size,
    to_binary,
    ragged_to_lists,
    utf8_bytes,
    sanitize_text,
)
from forecourt.llm.pieces import (
    Encoder,
    encode_by_pieces,
    parse_merges,
    read_tokenizer_spec,
    build_token_bytes,
)
from forecourt.session import repartition_for_parsing

# The pre-tokenization regex of byte-level tokenizers, and its equivalent for ASCII-only text.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_ASCII_WORD_PATTERN = r"""(?a)'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+"""
# Maximum number of token pair compatibility results cached per task.
_PAIR_CACHE_SIZE = 2**16


class Vocabulary:
    """Lookup tables for a byte-level BPE file. Tokens are indexed internally by rank: bytes, then merges in order."""

    def __init__(self, path: str):
        spec = read_tokenizer_spec(path)
        id_by_token = spec["model"]["vocab"]
        token_bytes = build_token_bytes(spec)
        self._bytes_by_id = pa.array([*token_bytes, b""], pa.binary())
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        id_by_bytes = {
            token_bytes[token_id]: token_id for token_id in id_by_token.values()
        }
        self._ids = [id_by_bytes[bytes([byte])] for byte in range(256)]
        self._parts = [(byte, byte) for byte in range(256)]
        self._merges: dict[tuple[int, int], int] = {}

        rank_by_id = {token_id: rank for rank, token_id in enumerate(self._ids)}
        defined_ids = set(self._ids)
        for left, right in parse_merges(spec):
            if not {id_by_token[left], id_by_token[right]} <= defined_ids:
                raise ValueError(
                    f"{path} merges {left!r} and {right!r} before it has made them"
                )
            defined_ids.add(token_id := id_by_token[left + right])
            pair = rank_by_id.get(id_by_token[left]), rank_by_id.get(id_by_token[right])
            # A merge is unreachable if an earlier merge consumes the bytes at the boundary between its two tokens.
            if None not in pair and self.compatible(*pair):
                rank_by_id[token_id] = self._merges[pair] = len(self._ids)
                self._ids.append(token_id)
                self._parts.append(pair)

        self._lengths = [len(token_bytes[token_id]) for token_id in self._ids]
        self._suffixes = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for rank, token_id in enumerate(self._ids):
            self._suffixes.add_word(token_bytes[token_id].decode("latin-1"), rank)
        self._suffixes.make_automaton()

    def compatible(self, left: int, right: int) -> bool:
        """Return whether BPE encodes the concatenated bytes of two tokens as exactly those two tokens.

        Their merges are undone in reverse order. The pair is incompatible if, at any step, the two boundary tokens
        have a merge that takes priority over the one just undone. Among merges of equal rank, the leftmost wins.
        """
        rank_limit = math.inf
        while self._merges.get((left, right), math.inf) >= rank_limit:
            if max(left, right) < 256:
                return True
            if left > right:
                rank_limit, left = left, self._parts[left][1]
            else:
                rank_limit = right + 1
                right = self._parts[right][0]
        return False

    def encode_word(
        self, word: bytes, is_compatible: Callable[[int, int], bool]
    ) -> list[int]:
        """Return the token ids of one word. ``last_token[i]`` is the last token of the prefix ending at byte i."""
        last_token = [0] * len(word)
        lengths = self._lengths
        resolved_end = -1
        for end, token in self._suffixes.iter(word.decode("latin-1")):
            if end > resolved_end:
                prev_end = end - lengths[token]
                if prev_end < 0 or is_compatible(last_token[prev_end], token):
                    last_token[end], resolved_end = token, end
        ids = []
        while resolved_end >= 0:
            ids.append(self._ids[last_token[resolved_end]])
            resolved_end -= lengths[last_token[resolved_end]]
        return ids[::-1]

    def encoder(self) -> Encoder:
        """Return a function that encodes texts to ids, with its own LRU cache. Special tokens map to their own id."""
        is_compatible = lru_cache(_PAIR_CACHE_SIZE)(self.compatible)
        pretokenize = _build_pretokenizer()
        special_pattern = (
            "|".join(map(re.escape, sorted(self._special, key=len, reverse=True)))
            or "(?!)"
        )
        split_on_special = re.compile(f"({special_pattern})").split

        def encode(texts: pa.Array) -> pa.ListArray:
            ids, offsets = array("i"), [0]
            for text in texts.to_pylist():
                for segment in split_on_special(text):
                    if segment in self._special:
                        ids.append(self._special[segment])
                    else:
                        for word in pretokenize(segment):
                            ids.fromlist(self.encode_word(word.encode(), is_compatible))
                offsets.append(len(ids))
            return ragged_to_lists(np.array(ids, np.int32), np.array(offsets))

        return encode

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD."""
        (ids, offsets), unknown_id = (
            lists_to_ragged(id_lists),
            len(self._bytes_by_id) - 1,
        )
        data, byte_offsets = utf8_bytes(
            self._bytes_by_id.take(
                np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
            )
        )
        texts = to_binary(data, byte_offsets[offsets]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, decode: bool = False
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each row's full text. ``decode`` adds the round-trip ``decoded`` text.

    The ids match those of the tokenizers library without added special tokens. Null text is treated as empty and
    yields no ids. Duplicate rows and null document ids are encoded like any other row. No shuffle is required.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = vocabulary.encoder()
        for batch in batches:
            for rows, ids in encode_by_pieces(batch, encoder):
                decoded_column = {"decoded": vocabulary.decode(ids)} if decode else {}
                yield pa.record_batch(
                    {"doc_id": rows["doc_id"], "ids": ids, **decoded_column}
                )

    texts = repartition_for_parsing(docs).select(
        col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    return texts.mapInArrow(
        encode_batches,
        "doc_id bigint, ids array<int>" + (", decoded string" if decode else ""),
    )


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from ``ids``. Null lists, null ids and unknown ids add no text."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_slices_by_size(
                batch["ids"].value_lengths().to_numpy(), 2**18
            ):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "text": vocabulary.decode(batch["ids"][rows]),
                    }
                )

    id_lists = encoded.selectExpr(
        "CAST(doc_id AS bigint)", "coalesce(array_compact(ids), array()) AS ids"
    )
    return id_lists.mapInArrow(decode_batches, "doc_id bigint, text string")


def _build_pretokenizer() -> Callable[[str], list[str]]:
    """Build a word splitter. Non-ASCII text uses the tokenizers regex engine, as letters vary by Unicode version."""
    split_ascii = re.compile(_ASCII_WORD_PATTERN).findall
    split_unicode = pre_tokenizers.Split(
        Regex(WORD_PATTERN), "isolated"
    ).pre_tokenize_str
    return lambda text: (
        split_ascii(text)
        if text.isascii()
        else [word for word, _ in split_unicode(text)]
    )
