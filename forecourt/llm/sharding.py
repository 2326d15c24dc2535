"""Size-bounded sharding with extendible hashing, implemented in pure Spark SQL.

A bucket holds the rows that share a hash prefix. Starting from a single bucket, only oversized buckets are split
on the next bit. When a corpus grows, a row therefore moves only if its own shard splits.

The directory is a table indexed by hash prefix, in which a shallow shard occupies several slots. Buckets that must
split beyond its depth get an extra directory level, so one deep bucket does not double the slots of all the others.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from forecourt.operators.joins import broadcast_if_small, lookup_join, union_all
from forecourt.sources.scratch import materialize, materialize_result

# A row hash's high bits come from the shard key. The rest come from the id and text, so a hot key can be split.
KEY_BITS, HASH_BITS = 32, 62
# Number of hash bits resolved by each additional directory level.
_LEVEL_BITS = 8
SHARD_COLUMNS = ("shard", "shard_depth", "shard_bytes", "shard_overflows")


@dataclass(frozen=True)
class ShardingConfig:
    """Shards hold at most ``max_bytes`` of UTF-8 text. Rows with equal ``keys`` are co-located as long as they fit."""

    max_bytes: int = 16 * 1024 * 1024
    keys: Sequence[str] = ("doc_id",)

    def row_hash(self) -> Column:
        """Return the non-negative hash of :data:`HASH_BITS` bits that determines a row's shard."""
        row_bits = HASH_BITS - KEY_BITS
        key_hash = shiftleft(
            shiftrightunsigned(xxhash64(*self.keys), 64 - KEY_BITS), row_bits
        )
        return key_hash + shiftrightunsigned(
            xxhash64(lit(1), "doc_id", "text"), 64 - row_bits
        )


def text_bytes() -> Column:
    """Return the size of a row's text in UTF-8 bytes, or 0 if it is null."""
    return coalesce(octet_length("text"), lit(0)).cast("bigint")


def build_shard_directory(
    docs: DataFrame, config: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Build the directory that maps each ``slot`` (a hash prefix of ``slot_bits`` bits) to its :data:`SHARD_COLUMNS`.

    ``shard`` is a leading 1 bit followed by the bucket's ``shard_depth``-bit prefix, so shard n splits into 2n and
    2n + 1. Empty buckets have no slots. Rows with the same hash cannot be split: an oversized text, or duplicates
    of one row that together exceed the limit, get a dedicated shard flagged by ``shard_overflows``.
    """
    if config.max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    sizes_df = docs.select(config.row_hash().alias("hash"), text_bytes().alias("bytes"))
    return materialize_result(
        docs.sparkSession,
        lambda: union_all(
            _iter_directory_levels(materialize(sizes_df), config.max_bytes)
        ),
    )


def assign_shards(
    docs: DataFrame, directory: DataFrame, config: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Add the :data:`SHARD_COLUMNS` to the rows that ``directory`` was built from, overwriting any that exist."""
    depths = sorted(
        bits for (bits,) in directory.select("slot_bits").distinct().collect()
    ) or [0]
    data_columns = docs.drop(*SHARD_COLUMNS).columns
    hashed_df = docs.select(
        struct(*(f"`{name}`" for name in data_columns)).alias("row"),
        config.row_hash().alias("hash"),
    )
    # Shards do not overlap, so each row matches a slot on exactly one level.
    probes_df = hashed_df.withColumn("slot_bits", explode(lit(depths))).withColumn(
        "slot", _hash_prefix("hash", "slot_bits")
    )
    return probes_df.join(broadcast_if_small(directory), ["slot_bits", "slot"]).select(
        "row.*", *SHARD_COLUMNS
    )


def write_shards(
    docs: DataFrame, output_dir: str, config: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Write one Parquet file per shard to ``output_dir/shards``, then ``output_dir/directory``, and read the rows back.

    All rows are written, including duplicates, and null is treated as a regular key. An empty table produces
    no shards. Raises if ``output_dir`` already contains shards.
    """
    directory = build_shard_directory(docs, config)
    sharded_df = assign_shards(docs, directory, config)
    sharded_df.repartition("shard").write.partitionBy("shard").parquet(
        f"{output_dir}/shards"
    )
    directory.write.parquet(f"{output_dir}/directory")
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(
        f"{output_dir}/shards"
    )


def _iter_directory_levels(df: DataFrame, max_bytes: int) -> Iterator[DataFrame]:
    """Yield the directory level by level. The first goes slightly deeper than uniformly distributed rows would need."""
    total_bytes = df.agg(F.sum("bytes")).first()[0] or 0
    min_depth = 0
    max_depth = min((total_bytes // max_bytes).bit_length() + 2, HASH_BITS)
    while True:
        buckets = materialize(_split_buckets(df, min_depth, max_depth, max_bytes))
        level_depth, num_oversized = buckets.selectExpr(
            "max(if(settled, depth, 0))", "count_if(NOT settled)"
        ).first()
        shift_sql = f"{level_depth or 0} - depth"
        yield buckets.filter("settled").selectExpr(
            f"{level_depth or 0} AS slot_bits",
            f"explode(sequence(shiftleft(prefix, {shift_sql}), shiftleft(prefix + 1, {shift_sql}) - 1)) AS slot",
            "shiftleft(1L, depth) + prefix AS shard",
            "depth AS shard_depth",
            "bytes AS shard_bytes",
            f"bytes > {max_bytes} AS shard_overflows",
        )
        if not num_oversized:
            return
        oversized_df = buckets.filter("NOT settled").select("prefix")
        df = materialize(
            lookup_join(
                df.withColumn("prefix", _hash_prefix("hash", max_depth)),
                oversized_df,
                ["prefix"],
                "inner",
            )
        )
        min_depth = max_depth + 1
        max_depth = min(max_depth + _LEVEL_BITS, HASH_BITS)


def _split_buckets(
    df: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return the leaf buckets after splitting down to ``max_depth``, computed in a single pass over the rows.

    A bucket is ``settled`` if it fits in ``max_bytes`` or cannot be split. It exists only if its parent is not settled.
    """
    agg_exprs = [
        F.sum("bytes").alias("bytes"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    ]
    finest_buckets = (
        df.selectExpr("bytes", "hash AS lowest", "hash AS highest")
        .groupBy(_hash_prefix("lowest", max_depth))
        .agg(*agg_exprs)
    )
    ancestors = finest_buckets.withColumn(
        "depth", explode(sequence(lit(min_depth), lit(max_depth)))
    )
    buckets = ancestors.groupBy(
        "depth", _hash_prefix("lowest", "depth").alias("prefix")
    ).agg(*agg_exprs)

    sibling_window = Window.partitionBy("depth", shiftright("prefix", 1))
    parent_too_large = F.sum("bytes").over(sibling_window) > max_bytes
    parent_splits = parent_too_large & (
        F.min("lowest").over(sibling_window) < F.max("highest").over(sibling_window)
    )
    return (
        buckets.withColumns(
            {
                "reached": parent_splits,
                "settled": expr(f"bytes <= {max_bytes} OR lowest = highest"),
            }
        )
        .filter(f"(reached OR depth = 0) AND (settled OR depth = {max_depth})")
        .select("depth", "prefix", "bytes", "settled")
    )


def _hash_prefix(column: str, bits: int | str) -> Column:
    return expr(f"shiftright({column}, {HASH_BITS} - {bits})")
