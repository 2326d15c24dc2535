"""All-pairs verification within candidate pools of any size, using Jaccard similarity on full shingle sets.

Only connectivity matters, so each task returns a spanning forest of its links, and pairs already known to be
connected can be skipped. A pool too large for one task is processed in up to three steps:

1. It is hash-partitioned into blocks, each compared with itself and the pool's minimum-id member. At linear cost,
   this merges most of a large cluster of near-duplicates into one component.
2. If there are many blocks, a bitmap filter with a few bits per shingle prunes members that cannot link to another
   component (Sandes, Teodoro and Melo, "Bitmap filter", 2020). The filter has no false negatives.
3. Each block of the remaining members outside the largest component is compared with every other block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, explode, expr, least, lit

from forecourt.llm.batches import offsets_to_row_indices, iter_text_slices, utf8_bytes
from forecourt.llm.shingles import build_shingle_sets, hash_words
from forecourt.operators.components import connected_components
from forecourt.operators.joins import broadcast_if_small, lookup_join
from forecourt.sources.scratch import materialize

# Each document counts as at least 1/N of a block, which bounds the number of pairs per task as well as the shingles.
_DOCUMENTS_PER_BLOCK = 500
# Step 1 uses this many times more blocks. Smaller blocks are cheaper, and that step does not need to find every link.
_INITIAL_SPLIT = 4
# Above this many blocks, building bitmaps is cheaper than replicating each text to that many tasks.
_MAX_UNSCREENED_BLOCKS = 12
# Bits per block of bitmaps, minimum bits per bitmap, and minimum bits per shingle.
_BLOCK_BITS = 2**23
_MIN_BITS = 1024
_BITS_PER_SHINGLE = 4
# Maximum number of matrix elements that a task fills at a time.
_MAX_MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class SimilarityRule:
    """Links two documents if the Jaccard similarity of their shingle sets is at least ``percent`` percent.

    A shingle has ``shingle_words`` words. A task compares at most two blocks of about ``block_shingles`` shingles.
    """

    shingle_words: int = 5
    percent: int = 80
    block_shingles: int = 200_000

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted shingle set of each text as a ragged array."""
        return build_shingle_sets(*hash_words(texts), self.shingle_words)


def verify_candidate_links(members: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return verified links (``a``, ``b``) with the same connectivity as an all-pairs comparison of each pool.

    ``members`` has ``doc_id``, ``text``, ``n_shingles`` and ``pools``. Each pool is identified by its minimum id.
    """

    def compare_tiles(tiles: DataFrame) -> DataFrame:
        grouped = tiles.select("pool", "tile", "doc_id", "text").groupBy("pool", "tile")
        return materialize(
            grouped.applyInArrow(
                lambda tile: _compare_tile(tile, rule), "a bigint, b bigint"
            )
        )

    weight = least(
        col("n_shingles") / rule.block_shingles + 1 / _DOCUMENTS_PER_BLOCK, lit(0.5)
    )
    pool_members = members.select(
        "doc_id",
        "text",
        "n_shingles",
        weight.alias("weight"),
        explode("pools").alias("pool"),
    )
    large_pools = materialize(_blocks(pool_members).filter("blocks > 1"))
    if large_pools.isEmpty():
        return compare_tiles(pool_members.withColumn("tile", lit(0)))
    with_blocks = lookup_join(pool_members, large_pools, ["pool"]).withColumn(
        "blocks", expr(f"coalesce({_INITIAL_SPLIT} * blocks, 1)")
    )
    block_ids_expr = "if(doc_id = pool, sequence(0L, blocks - 1), array(pmod(xxhash64(pool, doc_id), blocks)))"
    links = compare_tiles(with_blocks.withColumn("tile", explode(expr(block_ids_expr))))

    large_pool_members = with_blocks.filter("blocks > 1").drop("text")
    candidates = _merge_candidate_pools(
        materialize(
            connected_components(
                large_pool_members, "doc_id", links, "component_id", "size"
            )
        )
    )
    texts = members.select("doc_id", "text").join(
        broadcast_if_small(candidates.select("doc_id")), "doc_id", "left_semi"
    )
    # Force a sort-merge join: near-duplicates compress so well that Spark would underestimate and broadcast the texts.
    texts = texts.hint("merge")
    if not _blocks(candidates).filter(col("blocks") > _MAX_UNSCREENED_BLOCKS).isEmpty():
        candidates = materialize(
            candidates.join(
                _prefilter_candidates(candidates, texts, rule),
                ["pool", "doc_id"],
                "left_semi",
            )
        )
    return links.unionByName(
        compare_tiles(_assign_comparison_tiles(candidates).join(texts, "doc_id"))
    )


def _blocks(members: DataFrame) -> DataFrame:
    return members.groupBy("pool").agg(ceil(F.sum("weight")).alias("blocks"))


def _merge_candidate_pools(members: DataFrame) -> DataFrame:
    """Keep pools with several components and re-key each by its largest, merging pools dominated by the same one."""
    component_sizes = members.groupBy("pool", "component_id").agg(
        count("*").alias("members")
    )
    largest = expr("max(struct(members, component_id)).component_id AS largest")
    disconnected_pools = materialize(
        component_sizes.groupBy("pool")
        .agg(largest, count("*").alias("parts"))
        .filter("parts > 1")
    )
    rekeyed = lookup_join(members, disconnected_pools, ["pool"], "inner").withColumn(
        "pool", col("largest")
    )
    return materialize(
        rekeyed.select(
            "pool", "doc_id", "n_shingles", "weight", "component_id"
        ).distinct()
    )


def _assign_comparison_tiles(candidates: DataFrame) -> DataFrame:
    """Replicate each member to every ``tile`` (pair of blocks) that it belongs to.

    Members outside the pool's largest component are assigned to the lowest-numbered blocks.
    """
    candidates = candidates.withColumn("is_inside", expr("component_id = pool"))
    block_counts = candidates.groupBy("pool").agg(
        expr("ceil(sum(if(is_inside, 0, weight))) AS outside"),
        expr("ceil(sum(if(is_inside, weight, 0))) AS inside"),
    )
    replicated = lookup_join(
        candidates, materialize(block_counts.filter("outside > 0")), ["pool"], "inner"
    ).selectExpr(
        "*",
        "if(is_inside, outside + pmod(xxhash64(doc_id), inside), pmod(xxhash64(doc_id), outside)) AS block",
        "explode(sequence(0L, outside + if(is_inside, 0, inside) - 1)) AS other",
    )
    return replicated.withColumn(
        "tile", expr("shiftleft(least(block, other), 32) + greatest(block, other)")
    )


def _prefilter_candidates(
    candidates: DataFrame, texts: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Return members whose bitmap is close to one from another component. Each shingle toggles one bit of a bitmap."""

    def build_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch["text"])
        ):
            (shingles, offsets), bitmaps = rule.sets(chunk["text"]), []
            for (start, stop), num_bits in zip(
                pairwise(offsets), chunk["bits"].to_pylist()
            ):
                toggle_counts = np.bincount(
                    (shingles[start:stop] >> 32).view(np.int64) % num_bits,
                    minlength=num_bits,
                )
                bitmaps.append(np.packbits(toggle_counts & 1).tobytes())
            yield chunk.drop_columns("text").append_column(
                "bitmap", pa.array(bitmaps, pa.binary())
            )

    bits_expr = f"8 * ceil(least(greatest({_BITS_PER_SHINGLE} * avg(n_shingles), {_MIN_BITS}), {_BLOCK_BITS // 2}) / 8)"
    with_bits = lookup_join(
        candidates,
        materialize(candidates.groupBy("pool").agg(expr(bits_expr).alias("bits"))),
        ["pool"],
    )
    columns = ["pool", "doc_id", "n_shingles", "component_id", "bits"]
    schema = ", ".join([*(f"{name} bigint" for name in columns), "bitmap binary"])
    bitmaps = materialize(
        with_bits.join(texts, "doc_id")
        .select(*columns, "text")
        .mapInArrow(build_bitmaps, schema)
    )
    tiles = _assign_comparison_tiles(
        bitmaps.withColumn("weight", col("bits") / _BLOCK_BITS)
    ).groupBy("pool", "tile")
    return tiles.applyInArrow(
        lambda tile: _screen_tile_by_bitmap(tile, rule), "pool bigint, doc_id bigint"
    ).distinct()


def _screen_tile_by_bitmap(tile: pa.Table, rule: SimilarityRule) -> pa.Table:
    """Return the members of a tile that may link to another component.

    The Hamming distance of two bitmaps is a lower bound on the size of their sets' symmetric difference, which the
    similarity threshold limits for any true link.
    """
    packed = utf8_bytes(tile["bitmap"].combine_chunks())[0].reshape(len(tile), -1)
    bits = np.unpackbits(packed, axis=1).astype(np.float32)
    component_ids = tile["component_id"].to_numpy()
    distance_budget = np.ceil(
        tile["n_shingles"].to_numpy() * (100 - rule.percent) / (100 + rule.percent)
    )
    min_overlap = ((bits.sum(axis=1) - distance_budget) / 2).astype(np.float32)
    outside_idx = np.flatnonzero(component_ids != tile["pool"].to_numpy())
    is_candidate = np.zeros(len(tile), bool)
    for chunk_idx in np.array_split(
        outside_idx, len(outside_idx) * len(tile) // _MAX_MATRIX_CELLS + 1
    ):
        is_close = (
            bits[chunk_idx] @ bits.T >= min_overlap[chunk_idx, None] + min_overlap
        ) & (component_ids[chunk_idx, None] != component_ids)
        is_candidate |= is_close.any(axis=0)
        is_candidate[chunk_idx] |= is_close.any(axis=1)
    return tile.select(["pool", "doc_id"]).filter(is_candidate)


def _compare_tile(tile: pa.Table, rule: SimilarityRule) -> pa.Table:
    shingles, offsets = rule.sets(tile["text"].combine_chunks())
    intersections = _count_intersections(shingles, offsets)
    sizes = np.diff(offsets)
    adjacency = 100 * intersections >= rule.percent * (
        sizes[:, None] + sizes - intersections
    )
    edges = np.array(list(_spanning_forest(adjacency)), np.int64).reshape(-1, 2)
    return pa.table(
        {"a": tile["doc_id"].take(edges[:, 0]), "b": tile["doc_id"].take(edges[:, 1])}
    )


def _count_intersections(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return pairwise intersection sizes, computed as the incidence matrix times its transpose. The diagonal is 0."""
    num_rows = len(offsets) - 1
    order = np.argsort(shingles)
    adjacent_equal = np.diff(shingles[order]) == 0
    equals_prev = np.append(False, adjacent_equal)
    equals_next = np.append(adjacent_equal, False)
    is_shared = equals_prev | equals_next
    row_idx = offsets_to_row_indices(offsets)[order[is_shared]]
    col_idx = np.cumsum(~equals_prev[is_shared]) - 1

    counts = np.zeros((num_rows, num_rows), np.int64)
    num_cols = col_idx.max(initial=-1) + 1
    step = _MAX_MATRIX_CELLS // num_rows
    for start in range(0, num_cols, step):
        entries = slice(*np.searchsorted(col_idx, [start, start + step]))
        incidence = np.zeros((num_rows, min(step, num_cols - start)), np.float32)
        incidence[row_idx[entries], col_idx[entries] - start] = 1
        counts += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(counts, 0)
    return counts


def _spanning_forest(adjacency: np.ndarray) -> Iterator[tuple[int, int]]:
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        queue = [int(unvisited.argmax())]
        unvisited[queue] = False
        for node in queue:
            neighbours = np.flatnonzero(adjacency[node] & unvisited).tolist()
            unvisited[neighbours] = False
            queue.extend(neighbours)
            yield from ((node, neighbour) for neighbour in neighbours)
