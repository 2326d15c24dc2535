"""Detect hot keys: keys with too many rows for one task, such as a pinned ad or a large dealer.

Detection only affects how work is partitioned. A misclassified key costs time but never changes results.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit, pmod, xxhash64

from forecourt.session import (
    estimate_size_bytes,
    get_max_group_rows,
    get_shuffle_partitions,
)

# Low estimate of a row's on-disk size, used to identify small inputs from file sizes alone.
_ROW_BYTES = 16
# The sampling fraction is chosen so that a key at the group size limit appears about this many times.
_MIN_SAMPLE_HITS = 100
# Keys are hashed into this many slots, which bounds the broadcast table size regardless of the number of hot keys.
_NUM_HASH_SLOTS = 2**20


def fits_one_task(df: DataFrame) -> bool:
    """Return whether the estimated input size of ``df`` is small enough to rule out hot keys."""
    return estimate_size_bytes(df) <= get_max_group_rows(df.sparkSession) * _ROW_BYTES


@dataclass(frozen=True)
class HotKeys:
    """The number of splits (``_ways``) per hash ``_slot``. Keys that collide with a hot key are split as well."""

    slot: Column
    ways: DataFrame

    def with_ways(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add ``output_col``, the number of tasks each row's key needs, to any DataFrame with the key columns."""
        joined_df = df.join(broadcast(self.ways), self.slot == col("_slot"), "left")
        return joined_df.withColumn(output_col, coalesce("_ways", lit(1))).drop(
            "_slot", "_ways"
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with regular keys and rows with hot keys, in that order."""
        return tuple(
            df.join(broadcast(self.ways), self.slot == col("_slot"), how)
            for how in ("anti", "semi")
        )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Sample ``df`` for keys that need multiple tasks, returning None if there are none. Null counts as a key."""
    if fits_one_task(df):
        return None
    max_group_rows = get_max_group_rows(df.sparkSession)
    dtypes = dict(df.dtypes)
    sample_threshold = min(_MIN_SAMPLE_HITS, max_group_rows)
    max_splits = 4 * get_shuffle_partitions(df.sparkSession)
    # Cast the keys, because equal values only hash identically when their types match.
    key_hash = xxhash64(lit(0), *(col(key).try_cast(dtypes[key]) for key in keys))
    sample_counts = (
        df.select(*keys)
        .sample(sample_threshold / max_group_rows, seed=1)
        .groupBy(key_hash.alias("hash"))
        .count()
    )
    hot_slots = sample_counts.filter(f"count > {sample_threshold}").groupBy(
        pmod("hash", lit(_NUM_HASH_SLOTS)).alias("_slot")
    )
    split_counts = hot_slots.agg(
        expr(
            f"CAST(least(ceil(max(count) / {sample_threshold}), {max_splits}) AS int) AS _ways"
        )
    ).toArrow()
    return (
        HotKeys(
            pmod(key_hash, lit(_NUM_HASH_SLOTS)),
            df.sparkSession.createDataFrame(split_counts),
        )
        if len(split_counts)
        else None
    )
