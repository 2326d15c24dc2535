"""Tests for the chosen-path similarity join against a brute-force all-pairs comparison."""

from itertools import combinations, pairwise
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from forecourt.llm.near_duplicates import (
    ChosenPathJoinConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from forecourt.llm.pools import SimilarityRule, verify_candidate_links
from forecourt.llm.queries import near_duplicate_groups
from forecourt.llm.shingles import (
    compute_minhash_tokens,
    build_shingle_sets,
    hash_words,
)
from forecourt.session import MAX_GROUP_ROWS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.compare import values

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def get_shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def deduplicate_brute_force(texts, width):
    shingle_sets = {
        doc_id: set(map(hash, get_shingles(text, width)))
        for doc_id, text in sorted(texts.items())
    }
    components = {doc_id: doc_id for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        overlap = (
            len(left & right)
            if 5 * min(len(left), len(right)) >= 4 * max(len(left), len(right))
            else 0
        )
        if (
            overlap
            and 100 * overlap >= 80 * (len(left) + len(right) - overlap)
            and components[left_id] != components[right_id]
        ):
            root_id, merged_id = sorted((components[left_id], components[right_id]))
            components = {
                doc_id: root_id if component == merged_id else component
                for doc_id, component in components.items()
            }
    return [
        (doc_id, len(shingle_sets[doc_id]), component, doc_id == component)
        for doc_id, component in components.items()
    ]


def apply_random_edits(text, seed, num_edits):
    rng, words = Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


@given(
    st.lists(st.text("aAbÉé \n\x0b\x1c\xa0", max_size=20), min_size=1, max_size=6),
    st.integers(1, 4),
)
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashes, offsets = build_shingle_sets(*hash_words(pa.array(texts)), width)
    hashed_sets = [
        set(hashes[start:stop].tolist()) for start, stop in pairwise(offsets)
    ]
    exact_sets = [get_shingles(text, width) for text in texts]
    assert len(hashes) == sum(map(len, exact_sets))
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in exact_sets for b in exact_sets
    ]


def test_minhash_agreement_estimates_jaccard_similarity():
    texts = [
        text
        for seed in range(200)
        for text in (generate_text(seed, 100), generate_text(seed, 80))
    ]
    tokens = compute_minhash_tokens(
        *build_shingle_sets(*hash_words(pa.array(texts)), 1), 128
    )
    agreement = (tokens[::2] == tokens[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.01)
    assert agreement.std() == pytest.approx((0.8 * 0.2 / 128) ** 0.5, rel=0.2)


def test_higher_recall_requires_more_trees():
    default_config = ChosenPathJoinConfig()
    high_recall_config = ChosenPathJoinConfig(recall=0.9999)
    assert 1 < default_config.trees() < high_recall_config.trees()
    assert default_config.miss_chance(default_config.trees(), 4) < 1e-5


def test_links_pairs_at_similarity_threshold_but_not_below(spark):
    # With a union of 50 shingles, an overlap of 40 meets the 80% Jaccard threshold and 39 does not.
    texts = [
        generate_text(seed, num_words)
        for seed in range(600)
        for num_words in (54, 44 - seed % 2)
    ]
    actual = values(
        group_near_duplicates(create_documents_df(spark, texts)), "doc_id", "kept"
    )
    assert actual == [(doc_id, doc_id % 4 != 1) for doc_id in range(len(texts))]


def test_clusters_chains_and_shared_passages_match_brute_force_with_small_leaves_and_blocks(
    spark, as_if_huge
):
    spark.conf.set(MAX_GROUP_ROWS, 100)
    cluster = [
        apply_random_edits(generate_text(1, 150), seed, seed % 5) for seed in range(200)
    ]
    chain = [
        " ".join(generate_text(2, 400).split()[start : start + 100])
        for start in range(0, 300, 8)
    ]
    shared_prefix = [
        f"{generate_text(3, 60)} {generate_text(100 + seed // 2, 30 + seed % 2)}"
        for seed in range(160)
    ]
    texts = Random(4).sample(
        cluster + chain + shared_prefix, len(cluster + chain + shared_prefix)
    )
    groups_df = group_near_duplicates(
        create_documents_df(spark, texts),
        ChosenPathJoinConfig(leaf_size=12, block_shingles=2000),
    )
    assert values(groups_df, *RESULT_COLUMNS) == deduplicate_brute_force(
        dict(enumerate(texts)), 5
    )


@pytest.mark.parametrize(
    "block_shingles", [3000, 300], ids=["few blocks", "screened by bitmaps"]
)
def test_oversized_pool_preserves_links_across_blocks(spark, block_shingles):
    texts = [
        generate_text(seed, num_words)
        for seed in range(100)
        for num_words in (54, 44 - seed % 2)
    ]
    pooled_df = create_documents_df(spark, texts).selectExpr(
        "*", "array(0L) AS pools", "size(split(text, ' ')) - 4L AS n_shingles"
    )
    links_df = verify_candidate_links(
        pooled_df, SimilarityRule(block_shingles=block_shingles)
    )
    assert set(map(frozenset, values(links_df, "a", "b"))) == {
        frozenset([doc_id, doc_id + 1]) for doc_id in range(0, 200, 4)
    }


def test_handles_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "",
        "X",
        "12\n345 ",
        "12",
        apply_random_edits(EDGE_CASE_TEXTS[-1], 1, 1000),
    ]
    docs_df = create_documents_df(
        spark, [*texts, "x", "twice", "twice"], [*range(len(texts)), None, 99, 99]
    )
    expected = [
        (None, 1, None, True),
        *deduplicate_brute_force(dict(enumerate(texts)), 5),
        *[(99, 1, 99, True)] * 2,
    ]
    assert (
        values(
            group_near_duplicates(with_conflicting_columns(docs_df)), *RESULT_COLUMNS
        )
        == expected
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    texts = [
        apply_random_edits(generate_text(1, 200), 1, 1),
        generate_text(1, 200),
        None,
        None,
        "twice",
        "twice",
        "no id",
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts, [7, 3, 4, 5, 6, 6, None]).select(
            "text", "doc_id"
        )
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert values(deduplicated_df, "doc_id", "kept") == [
        (doc_id, "extra") for doc_id in (None, 3, 4, 5, 6)
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_sample_groups_match_brute_force(spark, sample):
    texts = {doc["doc_id"]: doc["text"] for doc in read_table_rows(sample, "documents")}
    assert values(
        near_duplicate_groups(spark, sample), *RESULT_COLUMNS
    ) == deduplicate_brute_force(texts, 4)
