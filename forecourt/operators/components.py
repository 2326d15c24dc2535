"""Connected components by randomised contraction.

The method follows Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
Each node is merged into the neighbour with the lowest hash. This shrinks any graph by a constant fraction,
so long chains need only O(log n) iterations, and a high-degree node costs one partially aggregated minimum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from forecourt.operators.joins import lookup_join, lookup_join_all
from forecourt.session import get_max_group_rows
from forecourt.sources.scratch import materialize


def connected_components(
    df: DataFrame, key: str, edges: DataFrame, label_col: str, size_col: str
) -> DataFrame:
    """Add the minimum ``key`` of each row's component as ``label_col``, and the component size as ``size_col``.

    ``edges`` has two bigint columns of keys. A row without edges forms a singleton component.
    """
    node_components = materialize(_compute_components(edges.toDF("a", "b"), seed=0))
    component_stats = node_components.groupBy("component").agg(
        F.min("node").alias(label_col), count("*").alias(size_col)
    )
    labelled_nodes = lookup_join(
        node_components, component_stats, ["component"]
    ).selectExpr(f"node AS {key}", label_col, size_col)
    return df.join(labelled_nodes, key, "left").selectExpr(
        *df.columns,
        f"coalesce({label_col}, {key}) AS {label_col}",
        f"coalesce({size_col}, 1) AS {size_col}",
    )


def _compute_components(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` that has an edge to an arbitrary representative of its ``component``."""
    edges = materialize(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    if edges.count() <= get_max_group_rows(edges.sparkSession):
        return _solve_in_single_task(edges)

    neighbours = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
    )
    leader_expr = expr(f"min_by(neighbour, xxhash64({seed}, neighbour)) AS leader")
    leaders = materialize(neighbours.groupBy("node").agg(leader_expr))
    contracted_edges = lookup_join_all(
        edges,
        [
            (leaders.toDF(endpoint, f"{endpoint}_leader"), [endpoint])
            for endpoint in ("a", "b")
        ],
    )
    leader_components = _compute_components(
        contracted_edges.selectExpr("a_leader AS a", "b_leader AS b"), seed + 1
    )
    node_components = lookup_join(
        leaders, materialize(leader_components).toDF("leader", "component"), ["leader"]
    )
    return node_components.selectExpr(
        "node", "coalesce(component, leader) AS component"
    )


def _solve_in_single_task(edges: DataFrame) -> DataFrame:
    """Compute components in memory for a graph known to fit in one task, skipping the last distributed iterations."""

    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_arrays = [
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        ]
        if not edge_arrays:
            return
        nodes, indices = np.unique(np.hstack(edge_arrays), return_inverse=True)
        src, dst = indices.reshape(2, -1)
        parent = np.arange(len(nodes))
        while (parent[src] != parent[dst]).any():
            np.minimum.at(
                parent,
                np.maximum(parent[src], parent[dst]),
                np.minimum(parent[src], parent[dst]),
            )
            while (parent != parent[parent]).any():
                parent = parent[parent]
        yield pa.record_batch({"node": nodes, "component": nodes[parent]})

    return edges.coalesce(1).mapInArrow(union_find, "node bigint, component bigint")
