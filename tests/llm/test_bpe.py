"""Tests for the dynamic programming BPE implementation, using the tokenizers library as the reference."""

import json
from hashlib import sha256
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forecourt.llm.bpe import Vocabulary, decode_ids, encode_texts
from forecourt.llm.pieces import (
    default_tokenizer_file,
    encode_by_pieces,
    read_tokenizer_spec,
)
from forecourt.llm.queries import bpe_round_trip
from forecourt.llm.token_files import LibraryTokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.compare import values

WHITESPACE_CHARS = " \n\t\x1c\x85\xa0\N{OGHAM SPACE MARK}\N{EM SPACE}\N{MEDIUM MATHEMATICAL SPACE}\N{IDEOGRAPHIC SPACE}"
FRAGMENTS = [
    *WHITESPACE_CHARS,
    *"aéЁ語7'.,=\0🚗",
    "  ",
    "\n",
    "'ll",
    "'s",
    "The",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(default_tokenizer_file())


@pytest.fixture(scope="module")
def encoders(vocabulary):
    return [vocabulary.encoder(), LibraryTokenizer(default_tokenizer_file()).encoder()]


def encode_texts_by_pieces(texts, encoder):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    return [
        ids
        for _, id_lists in encode_by_pieces(batch, encoder)
        for ids in id_lists.to_pylist()
    ]


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
        min_size=1,
        max_size=30,
    )
)
def test_splitting_into_pieces_preserves_token_ids(encoders, library_ids, texts):
    for encoder in encoders:
        assert encode_texts_by_pieces(texts, encoder) == [
            library_ids(text) for text in texts
        ]


def test_character_classes_match_reference(vocabulary, library_ids):
    code_points = [
        code_point for code_point in range(0x34000) if not 0xD800 <= code_point < 0xE000
    ]
    text = "".join(
        f"{chr(code_point)}'s"
        for code_point in code_points[:0x3100] + code_points[0x3100::7]
    )
    assert encode_texts_by_pieces([text], vocabulary.encoder()) == [library_ids(text)]


@pytest.mark.parametrize(
    "word", ["a" * 100_001, "=-" * 20_000, " " * 30_000, "0" * 50_003], ids=len
)
def test_encodes_very_long_word(vocabulary, library_ids, word):
    assert encode_texts_by_pieces([word], vocabulary.encoder()) == [library_ids(word)]


def test_unreachable_merge_produces_no_token(tmp_path):
    spec = read_tokenizer_spec(default_tokenizer_file())
    path = tmp_path / "small.json"
    merges = [
        ["b", "c"],
        ["a", "b"],
        ["ab", "c"],
        ["a", "a"],
        ["aa", "a"],
        ["aa", "aa"],
        ["c", "ab"],
    ]
    tokens = [token for token in spec["model"]["vocab"] if len(token) == 1] + [
        "".join(pair) for pair in merges
    ]
    spec["model"] |= {
        "merges": merges,
        "vocab": {token: token_id for token_id, token in enumerate(reversed(tokens))},
    }
    path.write_text(json.dumps(spec | {"added_tokens": []}))
    words = ["".join(letters) for letters in product("abc", repeat=7)]
    reference = Tokenizer.from_file(str(path))
    assert encode_texts_by_pieces(words, Vocabulary(str(path)).encoder()) == [
        reference.encode(word).ids for word in words
    ]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        Vocabulary(str(Path(default_tokenizer_file()).with_name("word_bpe_49k.json")))


@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.integers(50_200, 50_300), max_size=8),
        min_size=1,
    )
)
def test_decoding_arbitrary_ids_matches_reference(vocabulary, library, id_lists):
    decoded = vocabulary.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == library.decode_batch(
        id_lists, skip_special_tokens=False
    )


def test_edge_case_rows_round_trip(spark, vocabulary, library_ids):
    docs = create_documents_df(
        spark,
        [*EDGE_CASE_TEXTS, "again", "again"],
        [None, *range(1, len(EDGE_CASE_TEXTS)), 99, 99],
    )
    encoded_df = encode_texts(with_conflicting_columns(docs), vocabulary)
    rows = values(docs, "doc_id", "text")
    assert values(encoded_df, "doc_id", "ids") == [
        (doc_id, library_ids(text)) for doc_id, text in rows
    ]
    assert values(decode_ids(encoded_df, vocabulary), "doc_id", "text") == [
        (doc_id, text or "") for doc_id, text in rows
    ]


def test_handles_null_ids_and_empty_input(spark, vocabulary):
    ids_df = spark.createDataFrame(
        [(1, None), (2, [None, 0, -1])], "doc_id int, ids array<int>"
    )
    assert values(decode_ids(ids_df, vocabulary), "doc_id", "text") == [
        (1, ""),
        (2, "!"),
    ]
    assert encode_texts(
        create_documents_df(spark, []), vocabulary, decode=True
    ).isEmpty()


def test_sample_digests_match_reference(spark, sample, library_ids):
    expected = []
    for doc in read_table_rows(sample, "documents"):
        ids = library_ids(doc["text"])
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), doc["text"] or "")
        )
        expected.append((doc["doc_id"], len(ids), *digests))
    result_df = bpe_round_trip(spark, sample)
    assert values(result_df, *result_df.columns) == sorted(expected)
