"""Flat binary token files for training, with Elias-Fano encoded document boundaries.

A file has four sections, all little-endian:

====================  ==============================================================================
token ids             each document's token ids and end id, as 16-bit or 32-bit unsigned integers
boundaries            Elias-Fano: each document's start offset, then the last one's end offset
document ids          Elias-Fano: the non-null ``doc_id`` values. Rows with a null id come first
footer                the three section sizes in bytes, bytes per id, and the magic bytes ``EFT1``
====================  ==============================================================================

Token ids start at byte 0, so a trainer can memory-map them directly. The Parquet table ``manifest`` lists the
files in order. It is written last, through Spark's commit protocol, and every task attempt uses unique file
names, so orphaned files from a lost executor are never read. Executors access the directory with ``pyarrow.fs``.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from tokenizers import Tokenizer
from tokenizers.models import BPE

from forecourt.llm.batches import (
    lists_to_ragged,
    lengths_to_offsets,
    iter_slices_by_size,
    to_binary,
    ragged_to_lists,
    utf8_bytes,
    sanitize_text,
)
from forecourt.llm.elias_fano import EliasFano
from forecourt.llm.pieces import (
    Encoder,
    encode_by_pieces,
    is_safe_boundary,
    parse_merges,
    read_tokenizer_spec,
    build_token_bytes,
)
from forecourt.operators.ordering import with_running_aggregate
from forecourt.session import get_shuffle_partitions
from forecourt.sources.files import Folder
from forecourt.sources.scratch import materialize, scratch_scope

_FOOTER, _MARK = "<QIII4s", b"EFT1"
_FOOTER_BYTES = struct.calcsize(_FOOTER)
_MANIFEST_SCHEMA = "file string, n_docs bigint, n_tokens bigint, index_bytes bigint, first_doc_id bigint, last_doc_id bigint"
# Read batch sizes: documents per boundary lookup, and the approximate number of token ids held in memory.
_READ_DOCS, _READ_IDS = 2**14, 2**20
# Pieces concatenated per tokenizer input, because the per-call overhead exceeds the cost of encoding a word.
_PIECES_PER_CALL = 64


class LibraryTokenizer:
    """Byte-level BPE tokenizer backed by ``tokenizers``, without added special tokens, padding or truncation."""

    def __init__(self, path: str):
        spec = read_tokenizer_spec(path)
        self._vocab = spec["model"]["vocab"]
        self._merges = parse_merges(spec)
        self._frame = json.dumps(
            spec
            | {
                "truncation": None,
                "padding": None,
                "model": spec["model"] | {"merges": []},
            }
        )
        self._token_lengths = np.array(
            [len(token) for token in build_token_bytes(spec)]
        )
        self.id_count = len(self._token_lengths)

    def encoder(self) -> Encoder:
        """Create a per-task function that encodes distinct pieces to token ids.

        Parallelism is off by default because a task has one core. The library's word cache is disabled, as it is
        not needed and outlives its tokenizer in every thread. Pieces are concatenated where that does not change
        the token ids, and the output is split again by piece length.
        """
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._frame)
        tokenizer.model = BPE(self._vocab, self._merges, cache_capacity=0)

        def encode(pieces: pa.Array) -> pa.ListArray:
            data, offsets = utf8_bytes(pieces)
            is_chunk_boundary = ~is_safe_boundary(data)[offsets]
            is_chunk_boundary[::_PIECES_PER_CALL] = True
            chunks = (
                to_binary(data, offsets[is_chunk_boundary])
                .cast(pa.string())
                .to_pylist()
            )
            encodings = tokenizer.encode_batch_fast(chunks, add_special_tokens=False)
            ids = np.fromiter(
                chain.from_iterable(encoding.ids for encoding in encodings), np.int32
            )
            return ragged_to_lists(
                ids,
                np.searchsorted(lengths_to_offsets(self._token_lengths[ids]), offsets),
            )

        return encode


class TokenFile:
    """Random-access reader for an open token file, with documents indexed from 0. Only the encoded index is loaded."""

    def __init__(self, source: pa.NativeFile):
        footer = source.read_at(_FOOTER_BYTES, max(source.size() - _FOOTER_BYTES, 0))
        if len(footer) < _FOOTER_BYTES or not footer.endswith(_MARK):
            raise ValueError("not a token file, or one that was cut short")
        ids_size, boundaries_size, doc_ids_size, id_bytes, _ = struct.unpack(
            _FOOTER, footer
        )
        self._source = source
        self._id_type = np.dtype(f"<u{id_bytes}")
        self._boundaries = EliasFano.from_bytes(
            source.read_at(boundaries_size, ids_size)
        )
        self._doc_ids = EliasFano.from_bytes(
            source.read_at(doc_ids_size, ids_size + boundaries_size)
        )

    def __len__(self) -> int:
        return self._boundaries.size - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self._ids(*self._boundaries.select([index, index + 1]))

    def scan(self) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield all documents in bounded batches of ``doc_id`` values, boundaries within the file, and token ids."""
        null_id_count = len(self) - self._doc_ids.size
        for start in range(0, len(self), _READ_DOCS):
            doc_indices = np.arange(start, min(start + _READ_DOCS, len(self)))
            boundaries = self._boundaries.select(
                np.append(doc_indices, doc_indices[-1] + 1)
            )
            non_null_ids = pa.array(
                self._doc_ids.select(
                    doc_indices[doc_indices >= null_id_count] - null_id_count
                )
            )
            doc_ids = pa.concat_arrays(
                [
                    pa.nulls(len(doc_indices) - len(non_null_ids), pa.int64()),
                    non_null_ids,
                ]
            )
            for row_slice in iter_slices_by_size(np.diff(boundaries), _READ_IDS):
                bounds = boundaries[row_slice.start : row_slice.stop + 1]
                yield doc_ids[row_slice], bounds, self._ids(bounds[0], bounds[-1])

    def _ids(self, start: int, stop: int) -> np.ndarray:
        id_bytes = self._id_type.itemsize
        return np.frombuffer(
            self._source.read_at((stop - start) * id_bytes, start * id_bytes),
            self._id_type,
        )


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer: LibraryTokenizer,
    end_id: int = 0,
    file_tokens: int = 2**27,
) -> None:
    """Tokenize each full text, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

    Each task writes one ``doc_id`` range and rolls over to a new file soon after ``file_tokens`` tokens. Null text
    is treated as empty, so it produces only the end id. All rows are written: null ids come first, and rows with
    the same id are ordered by a hash of their text. An empty table produces an empty manifest. Raises if
    ``output_dir`` already contains a manifest.
    """
    spark = docs.sparkSession
    output_folder = Folder(docs.sparkSession, output_dir)
    if output_folder.exists("manifest"):
        raise FileExistsError(f"{output_dir} already holds token files")
    uri = _to_pyarrow_uri(output_folder)
    id_type = np.dtype("<u2" if max(tokenizer.id_count - 1, end_id) < 2**16 else "<u4")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (fs, root), encoder = FileSystem.from_uri(uri), tokenizer.encoder()
        chunks = (
            chunk for batch in batches for chunk in encode_by_pieces(batch, encoder)
        )
        for file_index, first_chunk in enumerate(chunks):
            file_name = f"tokens-{TaskContext.get().partitionId():07d}-{file_index:07d}-{uuid4().hex}.bin"
            fs.create_dir(root)
            with fs.open_output_stream(f"{root}/{file_name}") as sink:
                stats = _write_file(
                    sink, chain([first_chunk], chunks), id_type, end_id, file_tokens
                )
            yield pa.record_batch(
                {"file": [file_name]}
                | {key: pa.array([stats[key]], pa.int64()) for key in stats}
            )

    texts_df = docs.select(
        col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    sort_keys = ["doc_id", xxhash64("text")]
    sorted_df = texts_df.repartitionByRange(
        get_shuffle_partitions(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    with scratch_scope(spark):
        files_df = materialize(sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA))
        manifest_df = with_running_aggregate(
            files_df, [], ["file"], F.sum, col("n_tokens"), "start"
        )
        manifest_df.fillna({"start": 0}).write.parquet(f"{output_folder.path}/manifest")


def read_token_files(
    spark: SparkSession, input_dir: str, packed: bool = False
) -> DataFrame:
    """Read all stored documents as ``doc_id``, ``start`` (token offset across all files), ``n_tokens`` and ``ids``.

    ``ids`` includes the trailing end id. It is an array or, if ``packed``, a binary of little-endian 32-bit integers.
    """
    uri = _to_pyarrow_uri(Folder(spark, input_dir))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{root}/{entry['file']}") as source:
                for doc_ids, bounds, ids in TokenFile(source).scan():
                    ids, offsets = ids.astype("<i4"), bounds - bounds[0]
                    ids = (
                        to_binary(ids.view(np.uint8), 4 * offsets)
                        if packed
                        else ragged_to_lists(ids, offsets)
                    )
                    starts = entry["start"] + bounds[:-1]
                    yield pa.record_batch(
                        {
                            "doc_id": doc_ids,
                            "start": starts,
                            "n_tokens": np.diff(bounds),
                            "ids": ids,
                        }
                    )

    manifest_df = spark.read.schema("file string, start bigint").parquet(
        f"{input_dir}/manifest"
    )
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
    return manifest_df.repartition(get_shuffle_partitions(spark)).mapInArrow(
        read_partition, schema
    )


def _write_file(
    sink: pa.NativeFile,
    chunks: Iterator[tuple[pa.RecordBatch, pa.ListArray]],
    id_type: np.dtype,
    end_id: int,
    target_tokens: int,
) -> dict[str, int | None]:
    """Stream chunks of documents to a file until it reaches ``target_tokens``, and return its manifest statistics."""
    lengths, doc_ids, num_tokens = [], [], 0
    for batch, id_lists in chunks:
        ids, offsets = lists_to_ragged(id_lists)
        sink.write(np.insert(ids.astype(id_type), offsets[1:], end_id))
        lengths.append(np.diff(offsets) + 1)
        doc_ids.append(batch["doc_id"].drop_null().to_numpy().copy())
        if (num_tokens := num_tokens + len(ids) + len(batch)) >= target_tokens:
            break
    lengths = np.concatenate(lengths)
    doc_ids = np.concatenate(doc_ids)
    encoded_boundaries = EliasFano.encode(lengths_to_offsets(lengths)).to_bytes()
    encoded_doc_ids = EliasFano.encode(doc_ids).to_bytes()
    footer = struct.pack(
        _FOOTER,
        num_tokens * id_type.itemsize,
        len(encoded_boundaries),
        len(encoded_doc_ids),
        id_type.itemsize,
        _MARK,
    )
    index_bytes = sink.write(encoded_boundaries + encoded_doc_ids + footer)
    first_id, last_id = doc_ids[[0, -1]].tolist() if len(doc_ids) else (None, None)
    return dict(
        n_docs=len(lengths),
        n_tokens=num_tokens,
        index_bytes=index_bytes,
        first_doc_id=first_id,
        last_doc_id=last_id,
    )


def _to_pyarrow_uri(folder: Folder) -> str:
    """Return the folder's URI for ``pyarrow.fs``, which uses the ``s3`` scheme instead of Hadoop's ``s3a``."""
    return quote(folder.full_path().replace("s3a://", "s3://"), safe="/:@")
