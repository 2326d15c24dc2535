"""Running aggregates and exact quantiles over groups of any size.

A Spark window processes each group in a single task. These operators range-partition large groups,
process the ranges in parallel, and give each range the aggregate of the preceding ones.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from forecourt.operators.skew import find_hot_keys, fits_one_task
from forecourt.session import get_shuffle_partitions
from forecourt.sources.scratch import materialize

# The columns to group, join or partition by after with_link_hash.
LINK_KEY = ("link_hash", "link")
PARTITION_BY_LINK_SQL = f"PARTITION BY {', '.join(LINK_KEY)}"


def with_link_hash(df: DataFrame) -> DataFrame:
    """Add ``link_hash``. Spark sorts fastest on a key's first eight bytes, and all links share a prefix."""
    return df.withColumn("link_hash", expr("xxhash64(link)"))


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    agg_func: Callable[[str], Column],
    value: Column,
    output_col: str,
    total: str | None = None,
) -> DataFrame:
    """Add ``output_col``: ``agg_func`` of ``value`` over the preceding rows of each group, null for the first row.

    ``agg_func`` is ``F.sum``, ``F.min`` or ``F.max``; the maximum of a struct that starts with the
    ordering columns is the previous row. ``total``, if given, names a column for the whole-group aggregate.
    """
    df = df.withColumn(output_col, value)
    running_agg = _RunningAggregate(agg_func, output_col, total)
    if not fits_one_task(df):
        df = materialize(df)
        if (hot_keys := find_hot_keys(df, keys)) is not None:
            regular_df, hot_df = hot_keys.split(df)
            return running_agg.in_window(regular_df, keys, order_by).unionByName(
                running_agg.in_ranges(hot_df, keys, order_by)
            )
    return running_agg.in_window(df, keys, order_by)


@dataclass(frozen=True)
class _RunningAggregate:
    """Replaces column ``name`` with the aggregate ``fold`` over preceding rows, optionally adding a group ``total``."""

    fold: Callable[[str], Column]
    name: str
    total: str | None

    def in_window(
        self, df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
    ) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        agg_expr = self.fold(self.name)
        columns = {
            self.name: agg_expr.over(window.rowsBetween(Window.unboundedPreceding, -1))
        }
        if self.total:
            columns[self.total] = agg_expr.over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            )
        return df.withColumns(columns)

    def in_ranges(
        self, df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
    ) -> DataFrame:
        """Aggregate per range partition, padding each with two summary rows for all preceding and following rows."""
        num_partitions = get_shuffle_partitions(df.sparkSession)
        partitioned_df = materialize(
            df.repartitionByRange(num_partitions, *keys, *order_by).selectExpr(
                "*", "spark_partition_id() AS _range"
            )
        )
        window = Window.partitionBy(*keys).orderBy("_range")
        agg_expr = self.fold(self.name)
        summary_rows = (
            partitioned_df.groupBy(*keys, "_range")
            .agg(agg_expr.alias(self.name))
            .withColumn(
                "_before",
                agg_expr.over(window.rowsBetween(Window.unboundedPreceding, -1)),
            )
            .withColumn(
                "_after",
                agg_expr.over(window.rowsBetween(1, Window.unboundedFollowing)),
            )
            .selectExpr(
                *keys,
                "_range",
                f"stack(2, -1, _before, 1, _after) AS (_side, {self.name})",
            )
        )
        padded_df = partitioned_df.withColumn("_side", lit(0)).unionByName(
            summary_rows, allowMissingColumns=True
        )
        # Force one task per range. Otherwise Spark would hash several ranges to the same partition
        # and coalesce partitions that compress well.
        padded_df = padded_df.repartitionById(num_partitions, "_range")
        return (
            self.in_window(padded_df, [*keys, "_range"], ["_side", *order_by])
            .filter("_side = 0")
            .drop("_range", "_side")
        )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: dict[str, int],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute exact quantiles of the non-null values of ``value_col`` per group.

    Uses the nearest-rank method: the p-th percentile of n ascending values is the one at position
    ceil(p * n / 100). The result has the keys, n as ``count``, one column per entry of ``percentiles``,
    and the min or max aggregates in ``extra_aggs``. A large ``df`` is scanned up to three times, so
    select only the required columns, and materialize it if it is expensive to compute.
    """
    scaled_rank_sql = "(coalesce(_below, 0) + count) * 100"
    quantile_exprs = [
        f"min(if({scaled_rank_sql} >= _size * {p}, {value_col}, NULL)) AS {name}"
        for name, p in percentiles.items()
    ]

    def compute_quantiles(
        counts_df: DataFrame, running_sum_func: Callable[..., DataFrame]
    ) -> DataFrame:
        cumulative_df = running_sum_func(
            counts_df.withColumn("_below", col("count")), keys, [value_col]
        )
        return cumulative_df.groupBy(*keys).agg(
            expr("sum(count) AS count"), *map(expr, quantile_exprs), *extra_aggs
        )

    df = df.filter(f"{value_col} IS NOT NULL")
    running_agg = _RunningAggregate(F.sum, "_below", total="_size")
    unit_counts_df = df.withColumn("count", expr("1L"))
    if (hot_keys := find_hot_keys(df, keys)) is None:
        return compute_quantiles(unit_counts_df, running_agg.in_window)
    regular_df, hot_df = hot_keys.split(unit_counts_df)
    # Range partitioning cannot split equal values, so pre-aggregate hot groups into counts per value.
    return compute_quantiles(regular_df, running_agg.in_window).unionByName(
        compute_quantiles(hot_df.groupBy(*df.columns).count(), running_agg.in_ranges)
    )
