"""Tests for extendible-hash sharding against a reference implementation that splits one bucket at a time."""

from collections import Counter

import pytest

from forecourt.llm.queries import document_shards
from forecourt.llm.sharding import (
    HASH_BITS,
    SHARD_COLUMNS,
    ShardingConfig,
    assign_shards,
    build_shard_directory,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.compare import values


def split(rows, max_bytes, shard=1):
    """Recursively split (hash, id, text) rows into shards, returning (id, shard, depth, shard size, overflows) per row."""
    depth = shard.bit_length() - 1
    size = sum(len((text or "").encode()) for _, _, text in rows)
    if size <= max_bytes or len({row_hash for row_hash, _, _ in rows}) == 1:
        return [(doc_id, shard, depth, size, size > max_bytes) for _, doc_id, _ in rows]
    buckets = (
        [row for row in rows if row[0] >> (HASH_BITS - depth - 1) & 1 == bit]
        for bit in (0, 1)
    )
    return [
        assignment
        for bit, bucket in enumerate(buckets)
        for assignment in split(bucket, max_bytes, 2 * shard + bit)
    ]


def assert_shards_match_brute_force(sharded_df, docs_df, config):
    expected = split(
        docs_df.select(config.row_hash(), "doc_id", "text").collect(), config.max_bytes
    )
    assert Counter(values(sharded_df, "doc_id", *SHARD_COLUMNS)) == Counter(expected)


def test_writes_all_edge_case_rows_with_one_file_per_shard(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed) for seed in range(60)),
        *[generate_text(0)] * 20,
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, texts, [None, None, *range(len(texts) - 22), *[-1] * 20]
        )
    )
    stored_df = write_shards(docs_df, str(tmp_path), ShardingConfig(3000))

    assert_shards_match_brute_force(stored_df, docs_df, ShardingConfig(3000))
    assert values(stored_df, "doc_id", "text", "hash") == values(
        docs_df, "doc_id", "text", "hash"
    )
    assert set(values(stored_df.filter("shard_overflows"), "doc_id")) == {
        (-1,),
        (len(EDGE_CASE_TEXTS) - 3,),
    }
    assert len(list(tmp_path.glob("shards/*/*.parquet"))) == len(
        set(values(stored_df, "shard"))
    )


def test_only_oversized_keys_span_multiple_shards(spark, as_if_huge):
    docs_df = create_documents_df(
        spark, [generate_text(seed, 10) for seed in range(600)]
    )
    docs_df = docs_df.selectExpr("*", "if(doc_id % 3 = 0, NULL, doc_id % 50) AS site")
    config = ShardingConfig(2000, ["site"])
    directory_df = build_shard_directory(docs_df, config)
    sharded_df = assign_shards(docs_df, directory_df, config)

    assert_shards_match_brute_force(sharded_df, docs_df, config)
    shards_per_site = Counter(
        site for site, _ in set(values(sharded_df, "site", "shard"))
    )
    assert shards_per_site.pop(None) > 5 and set(shards_per_site.values()) == {1}
    assert (
        directory_df.filter("shard_overflows").isEmpty() and directory_df.count() < 200
    )


def test_adding_rows_moves_existing_rows_only_to_descendant_shards(spark):
    docs_df = create_documents_df(
        spark, [generate_text(seed, 10) for seed in range(500)]
    )
    config = ShardingConfig(2000)
    before, after = (
        dict(
            values(
                assign_shards(df, build_shard_directory(df, config), config),
                "doc_id",
                "shard",
            )
        )
        for df in (docs_df.filter("doc_id < 420"), docs_df)
    )
    assert all(
        bin(after[doc_id]).startswith(bin(shard)) for doc_id, shard in before.items()
    )
    assert {after[doc_id] == shard for doc_id, shard in before.items()} == {True, False}


@pytest.mark.parametrize(
    "texts, shards",
    [([], set()), (["éé", "abcd", None], {(1,)})],
    ids=["empty", "exactly full"],
)
def test_does_not_split_within_size_limit(spark, tmp_path, texts, shards):
    assert (
        set(
            values(
                write_shards(
                    create_documents_df(spark, texts), str(tmp_path), ShardingConfig(8)
                ),
                "shard",
            )
        )
        == shards
    )


def test_stores_each_sample_document_exactly_once(spark, sample):
    expected_sizes = sorted(
        (doc["doc_id"], len((doc["text"] or "").encode()))
        for doc in read_table_rows(sample, "documents")
    )
    assert values(document_shards(spark, sample), "doc_id", "n_bytes") == expected_sizes
