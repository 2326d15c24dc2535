"""Approximate nearest neighbour search by cosine similarity, using a random projection forest.

Each row is assigned to one leaf per tree. Each query probes the most promising leaves across the forest, using a
single priority queue. Rows and queries are then cogrouped by subtree, and rows in the probed leaves are reranked by
exact cosine. The number of probes per query is tuned by measuring recall against brute-force search on a sample.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    dense_rank,
    desc,
    expr,
    row_number,
    shiftright,
    size,
)

from forecourt.llm.batches import (
    lists_to_ragged,
    lists_to_matrix,
    matrix_to_lists,
    lengths_to_offsets,
    offsets_to_row_indices,
    ragged_to_lists,
)
from forecourt.llm.forest import RandomProjectionForest
from forecourt.llm.sampling import collect_sample
from forecourt.operators.joins import broadcast_if_small
from forecourt.sources.scratch import materialize, materialize_result

_SCORED_SCHEMA = "query_id bigint, vec_id bigint, score double"
# A cell is a subtree with this many levels. Queries are replicated once per probed cell rather than once per leaf.
_CELL_LEVELS = 5
# Maximum number of elements that a task holds in one matrix.
_MAX_MATRIX_CELLS = 2**21
# Rounding in matrix products varies by position, so all candidates within this tolerance of the top k are rescored.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class ForestConfig:
    """Parameters for building and searching an index.

    The forest has ``trees`` trees with about ``leaf_rows`` rows per leaf, fitted on a hash-based sample of
    ``sample_rows`` rows. The probe count is tuned so that ``tuning_rows`` of the sampled rows reach ``recall``.
    A task ranks at most about ``block_rows`` rows against at most as many queries.
    """

    trees: int = 8
    leaf_rows: int = 128
    recall: float = 0.98
    sample_rows: int = 8192
    tuning_rows: int = 200
    block_rows: int = 8192
    seed: int = 0


@dataclass(frozen=True)
class ForestIndex:
    """A fitted forest and its indexed rows. ``measured_recall`` is the recall at ``k`` with ``probes`` leaves."""

    forest: RandomProjectionForest
    rows: DataFrame
    k: int
    probes: int
    measured_recall: float
    settings: ForestConfig

    def search(self, queries: DataFrame) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of the nearest rows found, excluding self-matches."""
        queries = _filter_valid_vectors(queries).filter(
            size("embedding") == self.forest.directions.shape[2]
        )
        query_probes = materialize(_explode_probes(queries, self.forest, self.probes))
        index_rows = self.rows.selectExpr(
            "vec_id", "embedding", "explode(leaves) AS leaf"
        )
        index_rows, query_probes = _salt_skewed_cells(
            index_rows.withColumn("cell", shiftright("leaf", _CELL_LEVELS)),
            query_probes,
            self.settings,
        )
        tile_keys = ("cell", "row_block", "query_block")
        k = self.k
        tiles = index_rows.groupBy(*tile_keys).cogroup(query_probes.groupBy(*tile_keys))
        return _keep_top_k(
            tiles.applyInArrow(
                lambda rows, probes: _rerank(rows, probes, k), _SCORED_SCHEMA
            ).distinct(),
            k,
        )


def build_index(
    vectors: DataFrame, k: int = 5, settings: ForestConfig = ForestConfig()
) -> ForestIndex | None:
    """Build a top-``k`` search index over ``vec_id`` and ``embedding``. Return None if there are no valid rows."""
    vectors = _filter_valid_vectors(vectors)
    most_common = (
        vectors.groupBy(size("embedding").alias("size"))
        .count()
        .orderBy(desc("count"), "size")
        .first()
    )
    if most_common is None:
        return None
    dimension = most_common["size"]
    # Among identical vectors, only the k + 1 lowest ids can be returned. Spark applies this limit before the shuffle.
    duplicate_rank = dense_rank().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    vectors = (
        vectors.filter(size("embedding") == dimension)
        .distinct()
        .withColumn("copy", duplicate_rank)
    )
    vectors = materialize(vectors.filter(col("copy") <= k + 1).drop("copy"))

    sample = collect_sample(vectors, settings.sample_rows, "vec_id", "embedding")
    depth = math.ceil(math.log2(max(vectors.count() / settings.leaf_rows, 1)))
    forest = RandomProjectionForest.fit(
        _l2_normalize(_to_scaled_matrix(sample)), settings.trees, depth, settings.seed
    )
    num_probes, recall = _tune_probe_count(
        forest, sample[: settings.tuning_rows], vectors, k, settings.recall
    )

    def assign_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches, _MAX_MATRIX_CELLS // dimension):
            yield batch.append_column(
                "leaves",
                matrix_to_lists(forest.leaves(_l2_normalize(_to_scaled_matrix(batch)))),
            )

    index_rows = materialize(
        vectors.mapInArrow(assign_leaves, f"{_layout(vectors)}, leaves array<bigint>")
    )
    return ForestIndex(forest, index_rows, k, num_probes, recall, settings)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    settings: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and the exact cosine similarity as ``score``.

    Both inputs need ``vec_id`` and ``embedding``. A query never matches its own id, and ties go to the lower id.
    Duplicate rows count once. A row is ignored if its id is null, or if its vector is null, is all zeros, contains
    a null or non-finite value, or does not have the most common dimension.
    """

    def search() -> DataFrame:
        index = build_index(vectors, k, settings)
        return (
            index.search(queries)
            if index
            else vectors.sparkSession.createDataFrame([], _SCORED_SCHEMA).transform(
                _keep_top_k, k
            )
        )

    return materialize_result(vectors.sparkSession, search)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    valid_vectors = vectors.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    return valid_vectors.select(col("vec_id").cast("bigint"), "embedding")


def _tune_probe_count(
    forest: RandomProjectionForest,
    queries: pa.Table,
    vectors: DataFrame,
    k: int,
    target_recall: float,
) -> tuple[int, float]:
    """Return a probe count that reaches ``target_recall`` on ``queries`` and its recall, using one brute-force scan."""
    query_ids = queries["vec_id"].to_numpy()
    query_vectors = _to_scaled_matrix(queries)

    def scan_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(
            batches, _MAX_MATRIX_CELLS // max(query_vectors.shape)
        ):
            ids = batch["vec_id"].to_numpy()
            matrix = _to_scaled_matrix(batch)
            query_idx, row_idx, scores = _top_k_by_cosine(
                query_vectors, matrix, ids, query_ids[:, None] != ids, k
            )
            leaves = pa.array(
                forest.leaves(_l2_normalize(matrix[row_idx])).tolist(),
                pa.list_(pa.int64()),
            )
            yield pa.record_batch(
                {
                    "query_id": query_idx,
                    "vec_id": ids[row_idx],
                    "score": scores,
                    "leaves": leaves,
                }
            )

    ground_truth = _keep_top_k(
        vectors.mapInArrow(scan_exact, f"{_SCORED_SCHEMA}, leaves array<bigint>"), k
    )
    probes_needed = []
    for query_idx, neighbours in (
        ground_truth.groupBy("query_id").agg(collect_list("leaves")).collect()
    ):
        for probe_count, leaf in enumerate(
            forest.search(_l2_normalize(query_vectors[query_idx])), start=1
        ):
            probes_needed += [probe_count for leaves in neighbours if leaf in leaves]
            if not (
                neighbours := [leaves for leaves in neighbours if leaf not in leaves]
            ):
                break
    probes_needed = np.array(probes_needed or [1])
    num_probes = max(
        int(np.quantile(probes_needed, target_recall, method="higher")),
        2 * len(forest.directions),
    )
    return num_probes, float((probes_needed <= num_probes).mean())


def _explode_probes(
    queries: DataFrame, forest: RandomProjectionForest, num_probes: int
) -> DataFrame:
    """Return one row per query and probed ``cell``, with the ``leaves`` probed in that cell."""

    def probe_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(
            batches, _MAX_MATRIX_CELLS // (num_probes * forest.directions.shape[2])
        ):
            leaves = np.sort(
                [
                    list(islice(forest.search(query), num_probes))
                    for query in _l2_normalize(_to_scaled_matrix(batch))
                ]
            )
            cell_starts = np.flatnonzero(np.diff(leaves >> _CELL_LEVELS, prepend=-1))
            exploded = batch.take(cell_starts // leaves.shape[1])
            exploded = exploded.append_column(
                "cell", pa.array(leaves.flat[cell_starts] >> _CELL_LEVELS)
            )
            yield exploded.append_column(
                "leaves",
                ragged_to_lists(leaves.ravel(), np.append(cell_starts, leaves.size)),
            )

    return queries.mapInArrow(
        probe_leaves, f"{_layout(queries)}, cell bigint, leaves array<bigint>"
    )


def _salt_skewed_cells(
    index_rows: DataFrame, query_probes: DataFrame, settings: ForestConfig
) -> tuple[DataFrame, DataFrame]:
    """Salt the rows and queries of skewed cells into blocks, replicating each side across the other's blocks."""
    combined = index_rows.selectExpr("cell", "true AS is_row").unionByName(
        query_probes.selectExpr("cell", "false AS is_row")
    )
    block_counts = combined.groupBy("cell").agg(
        expr(
            f"greatest(ceil(count_if(is_row) / {settings.block_rows}), 1) AS row_blocks"
        ),
        expr(
            f"greatest(ceil(count_if(NOT is_row) / {settings.block_rows}), 1) AS query_blocks"
        ),
    )
    skewed_cells = broadcast_if_small(
        materialize(block_counts.filter("row_blocks * query_blocks > 1"))
    )

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return df.join(skewed_cells, "cell", "left").selectExpr(
            *df.columns,
            f"pmod(xxhash64(vec_id), coalesce({side}_blocks, 1)) AS {side}_block",
            f"explode(sequence(0L, coalesce({other_side}_blocks, 1) - 1)) AS {other_side}_block",
        )

    return add_salt(index_rows, "row", "query"), add_salt(query_probes, "query", "row")


def _rerank(rows: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` rows within a tile, considering only the leaves that the query probes."""
    results = [
        pa.table(
            {"query_id": np.int64([]), "vec_id": np.int64([]), "score": np.float64([])}
        )
    ]
    if len(rows) and len(queries):
        ids = rows["vec_id"].to_numpy()
        matrix = _to_scaled_matrix(rows)
        leaf_mask = 2**_CELL_LEVELS - 1
        for batch in _split_batches(
            queries.to_batches(), _MAX_MATRIX_CELLS // len(rows)
        ):
            query_ids, (leaves, offsets) = batch["vec_id"].to_numpy(), lists_to_ragged(
                batch["leaves"]
            )
            is_probed = np.zeros((len(batch), leaf_mask + 1), bool)
            is_probed[offsets_to_row_indices(offsets), leaves & leaf_mask] = True
            eligible = is_probed[:, rows["leaf"].to_numpy() & leaf_mask] & (
                query_ids[:, None] != ids
            )
            query_idx, row_idx, scores = _top_k_by_cosine(
                _to_scaled_matrix(batch), matrix, ids, eligible, k
            )
            results.append(
                pa.table(
                    {
                        "query_id": query_ids[query_idx],
                        "vec_id": ids[row_idx],
                        "score": scores,
                    }
                )
            )
    return pa.concat_tables(results)


def _top_k_by_cosine(
    queries: np.ndarray, rows: np.ndarray, ids: np.ndarray, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, row index and cosine of each query's top ``k`` eligible rows.

    Scores are deterministic: a given pair scores the same in any batch.
    """
    approx_scores = np.where(
        eligible, _l2_normalize(queries) @ _l2_normalize(rows).T, -np.inf
    )
    kth_score = np.partition(approx_scores, -min(k, len(rows)), axis=1)[
        :, [-min(k, len(rows))]
    ]
    query_idx, row_idx = np.nonzero(
        eligible & (approx_scores >= kth_score - _ROUNDING_TOLERANCE)
    )
    offsets = lengths_to_offsets(np.bincount(query_idx, minlength=len(queries)))
    dot_products = [
        (rows[row_idx[offsets[i] : offsets[i + 1]]] * query).sum(axis=1)
        for i, query in enumerate(queries)
    ]
    scores = np.concatenate(dot_products) / (
        _l2_norms(queries)[query_idx] * _l2_norms(rows)[row_idx]
    )
    top_k = np.lexsort((ids[row_idx], -scores, query_idx))[
        np.arange(len(query_idx)) - offsets[query_idx] < k
    ]
    return query_idx[top_k], row_idx[top_k], scores[top_k]


def _keep_top_k(scored: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return scored.select("query_id", rank.alias("rank"), *scored.columns[1:]).filter(
        col("rank") <= k
    )


def _split_batches(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    max_rows = max(max_rows, 1)
    return (
        batch[start : start + max_rows]
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def _layout(vectors: DataFrame) -> str:
    return f"vec_id bigint, embedding {dict(vectors.dtypes)['embedding']}"


def _to_scaled_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return the embeddings as doubles, each scaled by a power of two to prevent overflow without changing cosines."""
    matrix = lists_to_matrix(rows["embedding"], len(rows["embedding"][0]))
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(matrix).sum(axis=-1))


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / _l2_norms(matrix)[..., None]
