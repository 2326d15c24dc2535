"""Tests for Elias-Fano encoding and the token files that use it as an index."""

import math
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from forecourt.llm.elias_fano import EliasFano
from forecourt.llm.pieces import default_tokenizer_file
from forecourt.llm.queries import token_file_index
from forecourt.llm.token_files import (
    LibraryTokenizer,
    TokenFile,
    read_token_files,
    write_token_files,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.compare import values


@pytest.fixture(scope="module")
def tokenizer():
    return LibraryTokenizer(default_tokenizer_file())


@given(
    st.lists(st.integers(-(2**63), 2**63 - 1))
    | st.lists(st.integers(0, 40), max_size=2000)
)
def test_elias_fano_round_trips_sorted_sequences(numbers):
    encoded = EliasFano.from_bytes(EliasFano.encode(sorted(numbers)).to_bytes())
    assert encoded.select(np.arange(len(numbers))[::-1]).tolist() == sorted(
        numbers, reverse=True
    )


def test_encoded_boundaries_use_near_optimal_space():
    lengths = np.random.default_rng(1).geometric(1 / 700, 50_000)
    lengths[20_000] = 30_000_000
    boundaries = lengths.cumsum()
    encoded = EliasFano.encode(boundaries)
    assert (encoded.select(np.arange(len(lengths))) == boundaries).all()
    assert 8 * len(encoded.to_bytes()) / len(lengths) < math.log2(lengths.mean()) + 2.2


def test_rejects_unsorted_values_and_out_of_range_indices():
    with pytest.raises(ValueError, match="sorted"):
        EliasFano.encode([2, 1])
    with pytest.raises(IndexError):
        EliasFano.encode([1, 2]).select([2])


def test_stores_edge_case_rows_in_doc_id_order(spark, tmp_path, tokenizer, library_ids):
    rows = [
        (None, "no id"),
        (-(2**63), "lowest"),
        *enumerate(EDGE_CASE_TEXTS),
        (50, "twice"),
        (50, "twice"),
        (2**63 - 1, ""),
    ]
    doc_ids, texts = zip(*reversed(rows))
    output_dir = str(tmp_path / "token files")
    write_token_files(
        with_conflicting_columns(create_documents_df(spark, texts, doc_ids)),
        output_dir,
        tokenizer,
        end_id=50256,
    )

    tokens = [[*library_ids(text), 50256] for _, text in rows]
    expected = list(
        zip(
            accumulate(map(len, tokens), initial=0),
            (doc_id for doc_id, _ in rows),
            tokens,
        )
    )
    assert (
        values(read_token_files(spark, output_dir), "start", "doc_id", "ids")
        == expected
    )
    with pytest.raises(FileExistsError):
        write_token_files(create_documents_df(spark, texts), output_dir, tokenizer)


def test_range_rolls_over_to_new_files_and_orphan_files_are_ignored(
    spark, tmp_path, tokenizer, as_if_huge
):
    text = "word" + " word" * 119_999
    large_end_id = 70_000
    write_token_files(
        create_documents_df(spark, [text] * 24),
        str(tmp_path),
        tokenizer,
        end_id=large_end_id,
        file_tokens=1,
    )
    assert len(list(tmp_path.glob("*.bin"))) > 8
    # Simulate the partial file a task leaves behind when its executor is lost.
    (tmp_path / "tokens-0000000-0000000-lost.bin").write_bytes(b"half a file")

    stored_df = read_token_files(spark, str(tmp_path)).selectExpr(
        "doc_id", "start", "element_at(ids, -1) AS last"
    )
    assert values(stored_df, *stored_df.columns) == [
        (doc_id, doc_id * 120_001, large_end_id) for doc_id in range(24)
    ]


def test_token_file_supports_random_access_and_flat_array_reads(
    spark, tmp_path, tokenizer, library_ids
):
    texts = [generate_text(seed, seed) for seed in range(80)]
    write_token_files(create_documents_df(spark, texts), str(tmp_path), tokenizer)
    path = min(tmp_path.glob("*.bin"))
    with pa.memory_map(str(path)) as source:
        token_file = TokenFile(source)
        assert len(token_file) > 3 and token_file[3].tolist() == [
            *library_ids(texts[3]),
            0,
        ]
    expected_prefix = [0, *library_ids(texts[1]), 0]
    assert np.fromfile(path, "<u2", len(expected_prefix)).tolist() == expected_prefix
    with pytest.raises(ValueError, match="cut short"):
        TokenFile(pa.BufferReader(path.read_bytes()[:-1]))


def test_empty_input_writes_no_token_files(spark, tmp_path, tokenizer):
    write_token_files(create_documents_df(spark, []), str(tmp_path), tokenizer)
    assert read_token_files(spark, str(tmp_path)).isEmpty() and not list(
        tmp_path.glob("*.bin")
    )


def test_sample_index_has_expected_offsets_and_checksums(spark, sample, library_ids):
    expected, offset = [], 0
    for doc in sorted(
        read_table_rows(sample, "documents"), key=lambda doc: doc["doc_id"]
    ):
        token_ids = np.array([*library_ids(doc["text"]), 0], "<u4")
        expected.append((doc["doc_id"], offset, len(token_ids), crc32(token_ids)))
        offset += len(token_ids)
    index_df = token_file_index(spark, sample)
    assert values(index_df, *index_df.columns) == expected
