"""Distributed row numbering and key generation. An unpartitioned window would move all rows into one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id, shiftright

from forecourt.operators.joins import lookup_join
from forecourt.operators.ordering import with_running_aggregate
from forecourt.sources.scratch import materialize

# monotonically_increasing_id stores the row number in this many low bits, and the partition id above them.
_ROW_BITS = 33
# Keys that differ only in this many low bits belong to the same key range.
_KEY_RANGE_BITS = 16


def with_row_number(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add a 1-based bigint row number as ``output_col``, sorted by ``order_by``, which must not have ties.

    Each task numbers its own sorted partition. Only the partition sizes are collected, to compute offsets.
    """
    observation = Observation()
    numbered_df = df.orderBy(*order_by).withColumn(
        output_col, monotonically_increasing_id()
    )
    partition_id_sql = f"CAST(shiftright({output_col}, {_ROW_BITS}) AS int)"
    offset_sql = "0"
    materialized_df = materialize(
        numbered_df.observe(observation, expr(f"max({partition_id_sql}) AS last_part"))
    )
    if max_partition_id := observation.get["last_part"]:
        partition_sizes = dict(
            materialized_df.groupBy(expr(partition_id_sql)).count().collect()
        )
        offsets = accumulate(
            (
                partition_sizes.get(partition_id, 0)
                for partition_id in range(max_partition_id)
            ),
            initial=0,
        )
        offset_sql = f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id_sql}]"
    return materialized_df.withColumn(
        output_col, expr(f"{offset_sql} + {output_col} % {1 << _ROW_BITS} + 1")
    )


def with_compact_index(df: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Add ``slot``, a positive index that increases with the unique bigint ``key``, and also return its maximum.

    Occupied key ranges are mapped to contiguous slots. Consecutive keys therefore get their rank, gaps
    between ranges use no slots, and the rows themselves are neither sorted nor copied.
    """
    bucketed_df = df.withColumn("_stretch", shiftright(key, _KEY_RANGE_BITS))
    key_ranges = bucketed_df.groupBy("_stretch").agg(
        F.min(key).alias("_first"), F.max(key).alias("_last")
    )
    range_width = expr("_last - _first + 1")
    observation = Observation()
    range_offsets = with_running_aggregate(
        key_ranges, [], ["_stretch"], F.sum, range_width, "slot"
    )
    range_offsets = materialize(
        range_offsets.observe(observation, F.sum(range_width).alias("slots"))
    )
    joined_df = lookup_join(bucketed_df, range_offsets, ["_stretch"])
    indexed_df = joined_df.selectExpr(
        *df.columns, f"coalesce(slot, 0) + ({key} - _first) + 1 AS slot"
    )
    return indexed_df, observation.get["slots"] or 0
