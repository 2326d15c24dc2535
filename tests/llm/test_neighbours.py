"""Tests for random-projection forest search against brute-force nearest neighbours."""

import math
from itertools import islice

import numpy as np
import pyarrow as pa
import pytest

from forecourt.llm.forest import RandomProjectionForest
from forecourt.llm.neighbours import ForestConfig, build_index, find_nearest_neighbours
from forecourt.llm.queries import embedding_neighbours
from tests.llm.corpus import read_table_rows, with_conflicting_columns
from tests.support.compare import values

RESULT_COLUMNS = ("query_id", "rank", "vec_id", "score")


def l2_normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def create_vectors_df(spark, rows):
    ids = [vec_id for vec_id, _ in rows]
    vectors = [vector for _, vector in rows]
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float64())),
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(2)


def compute_recall(results, matrix, query_ids):
    """Validate ranks and scores, then return recall@5. IDs are row indices into ``matrix``."""
    assert [row[:2] for row in results] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 6)
    ]
    assert results == sorted(results, key=lambda row: (row[0], -row[3], row[2]))
    hits, matrix = 0, l2_normalize(matrix)
    for position, query_id in enumerate(query_ids):
        similarities = (matrix * matrix[query_id]).sum(axis=1)
        similarities[query_id] = -2
        _, _, ids, scores = zip(*results[5 * position : 5 * position + 5])
        assert scores == pytest.approx(similarities[list(ids)], abs=1e-12)
        hits += len(set(ids) & set(np.argsort(-similarities, kind="stable")[:5]))
    return hits / len(results)


def test_search_starts_at_query_leaves_and_visits_each_leaf_once():
    vectors = l2_normalize(np.random.default_rng(1).standard_normal((4096, 6)) + 2)
    forest = RandomProjectionForest.fit(vectors, trees=3, depth=10, seed=0)
    assert (
        list(islice(forest.search(vectors[7]), 3)) == forest.leaves(vectors)[7].tolist()
    )
    visited_leaves = list(forest.search(vectors[7]))
    assert len(visited_leaves) == len(set(visited_leaves)) == 3 * 2**10
    assert np.unique(forest.leaves(vectors), return_counts=True)[1].max() <= 8


def test_clustered_and_duplicate_vectors_reach_high_recall_with_few_probes_and_small_blocks(
    spark,
):
    rng = np.random.default_rng(2)
    matrix = rng.standard_normal((60, 24))[
        rng.integers(60, size=6000)
    ] + 0.2 * rng.standard_normal((6000, 24))
    matrix[::3] = matrix[0]
    vectors_df = create_vectors_df(spark, list(enumerate(matrix)))
    config = ForestConfig(leaf_rows=32, block_rows=200)
    index = build_index(vectors_df, settings=config)
    results = values(
        index.search(vectors_df.filter("vec_id % 20 = 0")), *RESULT_COLUMNS
    )
    assert compute_recall(results, matrix, range(0, 6000, 20)) > 0.95
    assert index.measured_recall >= 0.98 and index.probes * 32 < 6000 / 3


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [math.inf, 1],
        [1, 0, 0],
    ]
    valid_rows = [
        (1, [1, 0]),
        (2, [1e300, 0]),
        (3, [0, 1e-300]),
        (4, [-1, 0]),
        (5, [1, 0]),
        (5, [1, 0]),
    ]
    vectors_df = with_conflicting_columns(
        create_vectors_df(
            spark, [*valid_rows, (None, [1, 0]), *enumerate(invalid_vectors, 10)]
        )
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id IS NULL OR vec_id >= 5")
    )
    assert values(neighbours_df, *RESULT_COLUMNS) == [
        (5, 1, 1, 1),
        (5, 2, 2, 1),
        (5, 3, 3, 0),
        (5, 4, 4, -1),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["empty", "alone"])
def test_returns_no_rows_without_candidates(spark, rows):
    neighbours_df = find_nearest_neighbours(
        create_vectors_df(spark, rows), create_vectors_df(spark, rows)
    )
    assert neighbours_df.isEmpty() and tuple(neighbours_df.columns) == RESULT_COLUMNS


def test_recall_on_sample_data(spark, large_sample):
    rows = sorted(
        read_table_rows(large_sample, "embeddings"), key=lambda row: row["vec_id"]
    )
    results = values(embedding_neighbours(spark, large_sample), *RESULT_COLUMNS)
    assert (
        compute_recall(
            results,
            np.array([row["embedding"] for row in rows]),
            range(0, len(rows), 50),
        )
        > 0.9
    )
