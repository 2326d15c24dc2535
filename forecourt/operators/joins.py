"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from forecourt.operators.skew import HotKeys, find_hot_keys
from forecourt.session import (
    estimate_size_bytes,
    get_max_broadcast_bytes,
    get_max_measured_broadcast_bytes,
)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``df`` if its measured in-memory size is within the limit.

    A larger DataFrame gets a sort-merge join hint, however well its files compress. Measuring
    costs an extra scan, so materialize ``df`` if it is expensive to compute.
    """
    return df.hint("broadcast" if all(_check_broadcastable([df])) else "merge")


def filter_by_ids(df: DataFrame, ids: DataFrame, how: str = "semi") -> DataFrame:
    """Filter ``df`` with a ``semi`` or ``anti`` join on the single bigint column of ``ids``.

    Ids are packed into 64-bit bitmaps, so up to 64 times as many can be broadcast, which avoids shuffling ``df``.
    Larger sets fall back to a shuffle join. ``ids`` may be scanned twice, so materialize it if it is expensive.
    """
    (key,) = ids.columns
    word_index_sql = f"shiftright({key}, 6)"
    bit_mask_sql = f"shiftleft(1L, CAST({key} & 63 AS int))"
    bitmaps = ids.groupBy(F.expr(f"{word_index_sql} AS _word")).agg(
        F.expr(f"bit_or({bit_mask_sql}) AS _bits")
    )
    if estimate_size_bytes(bitmaps) > get_max_broadcast_bytes(df.sparkSession):
        bitmaps = broadcast_if_small(bitmaps)
    return df.join(
        bitmaps,
        F.expr(f"{word_index_sql} = _word AND ({bit_mask_sql} & _bits) != 0"),
        how,
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with one or a few rows per key. The result is the same as a plain join.

    If Spark estimates ``lookup_df`` to be small, it is measured and broadcast if within the limit. Otherwise hot
    keys in ``df`` are detected by sampling and salted. This scans ``df`` twice, so materialize it if it is expensive.
    """
    return lookup_join_all(df, [(lookup_df, keys)], how)


def lookup_join_all(
    df: DataFrame,
    lookups: Sequence[tuple[DataFrame, Sequence[str]]],
    how: str = "left",
    sizes: Sequence[int] = (),
) -> DataFrame:
    """Apply :func:`lookup_join` for several lookup tables. Hot keys are always sampled from the unjoined ``df``.

    Pass the table ``sizes``, as sums of :func:`row_bytes_sql`, if an earlier pass has already measured them.
    """
    spark, joined_df = df.sparkSession, df
    if sizes:
        max_bytes = get_max_measured_broadcast_bytes(spark)
        broadcastable = {index: size <= max_bytes for index, size in enumerate(sizes)}
    else:
        threshold = get_max_broadcast_bytes(spark)
        candidates = {
            index: lookup_df
            for index, (lookup_df, _) in enumerate(lookups)
            if estimate_size_bytes(lookup_df) <= threshold
        }
        broadcastable = dict(
            zip(candidates, _check_broadcastable(list(candidates.values())))
        )
    for index, (lookup_df, keys) in enumerate(lookups):
        can_broadcast = broadcastable.get(index, False)
        if can_broadcast or (hot_keys := find_hot_keys(df, keys)) is None:
            joined_df = joined_df.join(
                lookup_df.hint("broadcast" if can_broadcast else "merge"),
                list(keys),
                how,
            )
        else:
            joined_df = _salted_join(joined_df, lookup_df, keys, hot_keys, how)
    return joined_df


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys,
    how: str,
) -> DataFrame:
    """Salt hot keys to spread their rows across tasks, replicating the matching lookup rows for each salt value."""
    # Salt by partition id so that a retried task produces the same salts regardless of row order.
    salted_df = hot_keys.with_ways(df, "_salt").withColumn(
        "_salt", F.expr("spark_partition_id() % _salt")
    )
    replicated_df = hot_keys.with_ways(lookup_df, "_salt").withColumn(
        "_salt", F.expr("explode(sequence(0, _salt - 1))")
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def _check_broadcastable(dfs: Sequence[DataFrame]) -> list[bool]:
    """Return whether each DataFrame is within the broadcast limit, measuring all of them in one pass."""
    if (
        not dfs
        or (max_bytes := get_max_measured_broadcast_bytes(dfs[0].sparkSession)) < 0
    ):
        return [False] * len(dfs)
    row_sizes = union_all(
        df.selectExpr(f"{index} AS number", f"{row_bytes_sql(df.schema)} AS bytes")
        for index, df in enumerate(dfs)
    )
    observation = Observation()
    indices = range(len(dfs))
    size_exprs = (
        F.expr(f"sum(if(number = {index}, bytes, 0)) AS `{index}`") for index in indices
    )
    row_sizes.observe(observation, *size_exprs).write.format("noop").mode(
        "append"
    ).save()
    return [(observation.get.get(str(index)) or 0) <= max_bytes for index in indices]


def row_bytes_sql(schema: StructType, prefix: str = "") -> str:
    """Return SQL that estimates a row's size in Spark's row format: 8 bytes per value plus variable-length data."""
    return " + ".join(
        [
            "8L",
            *(
                _value_bytes_sql(f"{prefix}`{field.name}`", field.dataType)
                for field in schema
            ),
        ]
    )


def _value_bytes_sql(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return row_bytes_sql(data_type, f"{expr}.")
    if isinstance(data_type, MapType):
        element_types = {
            "map_keys": data_type.keyType,
            "map_values": data_type.valueType,
        }
        return " + ".join(
            _value_bytes_sql(f"{accessor}({expr})", ArrayType(element_type))
            for accessor, element_type in element_types.items()
        )
    if isinstance(data_type, ArrayType):
        return f"coalesce(aggregate({expr}, 24L, (size, item) -> size + {_value_bytes_sql('item', data_type.elementType)}), 8)"
    return (
        f"8 + coalesce(octet_length({expr}), 0)"
        if isinstance(data_type, (StringType, BinaryType))
        else "8"
    )
