"""Near-duplicate detection using the Chosen Path similarity join.

The method follows Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (2018).

1. Documents with identical shingle sets are deduplicated, and each distinct set gets a MinHash signature.
2. Each of several independent trees starts with all documents in its root. A node samples ``1 / threshold`` token
   positions on average and has a child for each distinct value at each position. Two documents at the threshold
   therefore share one child on average, while less similar pairs are quickly separated.
3. A node becomes a leaf once it is small, or so uniform that splitting would only replicate its members.
4. All pairs in a leaf are verified on their full shingle sets. Each task emits only a spanning forest of the links.

The same documents co-occur in many leaves, so leaves with the same minimum id are merged into one candidate pool
and compared once.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_set, expr

from forecourt.llm.batches import map_text, matrix_to_lists, sanitize_text
from forecourt.llm.pools import SimilarityRule, verify_candidate_links
from forecourt.llm.shingles import compute_minhash_tokens
from forecourt.operators.components import connected_components
from forecourt.operators.joins import broadcast_if_small, lookup_join, union_all
from forecourt.operators.skew import find_hot_keys
from forecourt.session import repartition_for_parsing
from forecourt.sources.scratch import materialize, materialize_result

NUM_MINHASH_TOKENS = 128
# Tree levels expanded before node sizes are counted, which avoids a shuffle at every level.
LEVELS_PER_PASS = 4
# A node is uniform if the mean pairwise similarity of its members reaches this fraction of the threshold.
_UNIFORM_SHARE = 0.75
# Number of MinHash tokens used to estimate that mean.
_PROBED_TOKENS = 48


@dataclass(frozen=True)
class ChosenPathJoinConfig(SimilarityRule):
    """A similarity rule plus the parameters that control the recall and cost of the join.

    ``recall`` is the probability of finding a worst-case pair: one exactly at the threshold, whose paths all reach
    ``max_depth``. A typical pair at the threshold reaches a leaf after four levels and, with the defaults, is missed
    less than once in 100,000 times. More similar pairs are missed far less often. Nodes with at most ``leaf_size``
    documents are leaves.
    """

    recall: float = 0.99
    max_depth: int = 12
    leaf_size: int = 250

    def __post_init__(self) -> None:
        if not (50 <= self.percent <= 100 and 0 < self.recall < 1):
            raise ValueError(
                "percent must lie from 50 to 100, and recall between 0 and 1"
            )
        if self.max_depth <= 0 or self.max_depth % LEVELS_PER_PASS:
            raise ValueError(
                f"max_depth must be a positive multiple of {LEVELS_PER_PASS}"
            )

    def miss_chance(self, num_trees: int, depth: int) -> float:
        """Return the probability that a pair exactly at the threshold shares no node at ``depth`` in any tree."""
        threshold = self.percent / 100
        num_matches = np.arange(NUM_MINHASH_TOKENS + 1)
        binomial_coeffs = np.array(
            [
                float(math.comb(NUM_MINHASH_TOKENS, k))
                for k in range(NUM_MINHASH_TOKENS + 1)
            ]
        )
        match_pmf = (
            binomial_coeffs
            * threshold**num_matches
            * (1 - threshold) ** (NUM_MINHASH_TOKENS - num_matches)
        )
        (min_branches, p_extra_branch), p_collision = divmod(1 / threshold, 1), np.ones(
            NUM_MINHASH_TOKENS + 1
        )
        for _ in range(depth):
            p_branch_miss = 1 - p_collision * num_matches / NUM_MINHASH_TOKENS
            p_collision = 1 - p_branch_miss**min_branches * (
                1 - p_extra_branch + p_extra_branch * p_branch_miss
            )
        return float(match_pmf @ (1 - p_collision) ** num_trees)

    def trees(self) -> int:
        """Return the minimum number of trees needed to reach the target recall."""
        return next(
            n
            for n in count(1)
            if self.miss_chance(n, self.max_depth) <= 1 - self.recall
        )

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return the size, 128-bit digest and MinHash tokens of each text's shingle set."""
        shingles, offsets = self.sets(texts)
        digests = [
            hashlib.blake2b(shingles[start:stop], digest_size=16).digest()
            for start, stop in pairwise(offsets)
        ]
        tokens = matrix_to_lists(
            compute_minhash_tokens(shingles, offsets, NUM_MINHASH_TOKENS)
        )
        columns = [pa.array(np.diff(offsets)), pa.array(digests, pa.binary()), tokens]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "digest", "tokens"])


def group_near_duplicates(
    docs: DataFrame, config: ChosenPathJoinConfig = ChosenPathJoinConfig()
) -> DataFrame:
    """Assign every row to a group of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the connected component) and ``kept``.

    Text is split on ASCII whitespace, with A-Z lowercased, and shingles are compared by their 64-bit hashes.
    A text shorter than one shingle counts as a single shingle. Null or blank texts never match. Rows with a null id
    never match either; they have no component and are kept. Rows that share an id are assumed to be duplicates.
    """
    return materialize_result(
        docs.sparkSession, lambda: _assign_components(docs, config)
    )


def drop_near_duplicates(
    docs: DataFrame, config: ChosenPathJoinConfig = ChosenPathJoinConfig()
) -> DataFrame:
    """Keep the document with the lowest id in each group, with all its columns. Repeated ids are deduplicated."""
    groups = group_near_duplicates(docs, config).filter("doc_id IS NOT NULL")
    id_stats = groups.groupBy("doc_id").agg(
        bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    duplicates = materialize(id_stats.filter("NOT kept OR rows > 1"))
    deduplicated = docs.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_ids = duplicates.filter("kept").select("doc_id")
    if not repeated_ids.isEmpty():
        repeated_rows = docs.join(
            broadcast_if_small(repeated_ids), "doc_id", "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            repeated_rows.dropDuplicates(["doc_id"])
        )
    return deduplicated.select(*(f"`{name}`" for name in docs.columns))


def _assign_components(docs: DataFrame, config: ChosenPathJoinConfig) -> DataFrame:
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    sketch = map_text(
        "text",
        config.sketch,
        "struct<n_shingles:bigint,digest:binary,tokens:array<smallint>>",
    )
    sketches = materialize(
        repartition_for_parsing(docs)
        .select(doc_id, sketch.alias("sketch"))
        .select("doc_id", "sketch.*")
    )
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    unique_docs = materialize(
        valid_sketches.groupBy("digest", "n_shingles", "tokens").agg(
            F.min("doc_id").alias("doc_id")
        )
    )

    leaf_members = union_all(
        _iter_leaf_members(unique_docs.select("doc_id", "tokens"), config)
    )
    doc_pools = leaf_members.groupBy("doc_id").agg(collect_set("pool").alias("pools"))
    doc_pools = broadcast_if_small(
        materialize(
            doc_pools.join(unique_docs.select("doc_id", "n_shingles"), "doc_id")
        )
    )
    texts = docs.select(doc_id, sanitize_text("text").alias("text"))
    links = verify_candidate_links(materialize(texts.join(doc_pools, "doc_id")), config)

    components = connected_components(
        unique_docs.select("digest", "doc_id"), "doc_id", links, "component_id", "size"
    )
    components = materialize(components.select("digest", "component_id"))
    component_expr = "if(doc_id IS NULL, NULL, coalesce(component_id, doc_id))"
    return lookup_join(sketches.drop("tokens"), components, ["digest"]).selectExpr(
        "doc_id",
        "n_shingles",
        f"{component_expr} AS component_id",
        f"doc_id <=> {component_expr} AS kept",
    )


def _iter_leaf_members(
    signatures: DataFrame, config: ChosenPathJoinConfig
) -> Iterator[DataFrame]:
    """Build all trees, yielding per pass the members of non-singleton leaves. ``pool`` is the leaf's minimum id."""
    frontier = signatures.withColumn(
        "node", expr(f"explode(sequence(1L, {config.trees()}L))")
    )
    for depth in count(LEVELS_PER_PASS, LEVELS_PER_PASS):
        members = materialize(
            _with_node_sizes(
                materialize(_expand_nodes(frontier, config.percent))
            ).filter("size > 1")
        )
        oversized = members.filter(col("size") > config.leaf_size)
        if depth == config.max_depth or oversized.isEmpty():
            break
        similarities = _estimate_mean_similarities(oversized, signatures)
        nodes_to_split = materialize(
            similarities.filter(
                col("similarity") < _UNIFORM_SHARE * config.percent / 100
            )
        )
        if nodes_to_split.isEmpty():
            break
        yield lookup_join(members, nodes_to_split, ["node"], "left_anti")
        frontier = signatures.join(
            lookup_join(oversized, nodes_to_split, ["node"], "left_semi").select(
                "doc_id", "node"
            ),
            "doc_id",
        )
    yield members


def _expand_nodes(members: DataFrame, percent: int) -> DataFrame:
    """Expand each ``node`` by ``LEVELS_PER_PASS`` levels. Its random choices are derived from the node's hash."""
    branches = expr(
        f"explode(sequence(1, CAST((100 + pmod(xxhash64(node), {percent})) DIV {percent} AS int)))"
    )
    child = expr(
        f"xxhash64(node, branch, tokens[CAST(pmod(xxhash64(node, branch), {NUM_MINHASH_TOKENS}) AS int)])"
    )
    for _ in range(LEVELS_PER_PASS):
        members = (
            members.withColumn("branch", branches)
            .withColumn("node", child)
            .drop("branch")
        )
    return members.select("doc_id", "node")


def _with_node_sizes(members: DataFrame) -> DataFrame:
    """Add each node's ``size`` and its minimum id as ``pool``. Hot nodes use partial aggregation to avoid skew."""
    aggs = {"size": F.count("*"), "pool": F.min("doc_id")}
    window_aggs = {
        name: agg.over(Window.partitionBy("node")) for name, agg in aggs.items()
    }
    if (hot_nodes := find_hot_keys(members, ["node"])) is None:
        return members.withColumns(window_aggs)
    regular_rows, hot_rows = hot_nodes.split(members)
    hot_stats = materialize(
        hot_rows.groupBy("node").agg(*(agg.alias(name) for name, agg in aggs.items()))
    )
    return regular_rows.withColumns(window_aggs).unionByName(
        lookup_join(hot_rows, hot_stats, ["node"])
    )


def _estimate_mean_similarities(members: DataFrame, signatures: DataFrame) -> DataFrame:
    """Estimate each node's mean pairwise ``similarity`` without a self-join.

    Each token is mapped to +1 or -1 by its lowest bit, so unequal tokens cancel out on average.
    """
    signs_expr = " + ".join(
        f"shiftleft(tokens[{index}] & 1L, {index})" for index in range(_PROBED_TOKENS)
    )
    sum_of_squares = " + ".join(
        f"pow(avg(getbit(signs, {index})) * 2 - 1, 2)"
        for index in range(_PROBED_TOKENS)
    )
    with_signs = members.join(
        signatures.selectExpr("doc_id", f"{signs_expr} AS signs"), "doc_id"
    )
    return with_signs.groupBy("node").agg(
        expr(f"({sum_of_squares}) / {_PROBED_TOKENS} AS similarity")
    )
