"""Approximate aggregates using mergeable sketches, which scan the data once and shuffle only summaries."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from forecourt.functions.money import UNKNOWN
from forecourt.operators.star import with_dimension_attributes
from forecourt.schemas import BODY_STYLE, Table
from forecourt.session import get_shuffle_partitions

DAILY_SKETCHES = Table(
    "daily_sketches", "batch_date date, links binary, sellers binary"
)

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
_HLL_BITS = 14
# Keeps the rank error of a quantile near 0.07% of the rows.
_KLL_SIZE = 4096
# Keeps the error of a frequent value's count below 0.03% of the rows.
_MAX_TRACKED_ITEMS = 10_000


def build_daily_sketches(raw: DataFrame) -> DataFrame:
    """Build daily HyperLogLog sketches of distinct links and distinct sellers."""
    sketch_exprs = (
        f"hll_sketch_agg(nullif({name}, ''), {_HLL_BITS}) AS {name}s"
        for name in ("link", "seller")
    )
    return raw.groupBy("batch_date").agg(*map(expr, sketch_exprs))


def _hll_estimate_sql(sketch_column: str) -> str:
    return f"hll_sketch_estimate(hll_union_agg({sketch_column}, true))"


def estimate_distinct_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct link and seller counts over an inclusive date range."""
    sketches_in_range = sketches.filter(col("batch_date").between(start_date, end_date))
    return sketches_in_range.selectExpr(
        f"{_hll_estimate_sql('links')} AS links",
        f"{_hll_estimate_sql('sellers')} AS sellers",
    )


def estimate_daily_and_weekly_distinct(sketches: DataFrame) -> DataFrame:
    """Estimate distinct link and seller counts for each day and its trailing seven-day window."""
    sketch_columns = ("links", "sellers")
    return (
        sketches.selectExpr("*", "explode(sequence(0, 6)) AS age")
        .groupBy(expr("date_add(batch_date, age) AS batch_date"))
        .agg(
            *(
                expr(
                    f"max(if(age = 0, hll_sketch_estimate({name}), NULL)) AS {name}_day"
                )
                for name in sketch_columns
            ),
            *(
                expr(f"{_hll_estimate_sql(name)} AS {name}_week")
                for name in sketch_columns
            ),
        )
        .filter("links_day IS NOT NULL")
    )


def estimate_price_quantiles(
    fact: DataFrame,
    dim_body_style: DataFrame,
    percentiles: Sequence[int] = (10, 50, 90, 99),
) -> DataFrame:
    """Estimate price quantiles per run and body style. KLL stores bigints exactly, so each is an observed price."""
    prices = fact.filter("price_vnd IS NOT NULL").select(
        "run_id", "body_style_sk", "price_vnd"
    )
    quantile_exprs = (
        f"kll_sketch_get_quantile_bigint(sketch, {percentile / 100}D) AS p{percentile}"
        for percentile in percentiles
    )
    return (
        with_dimension_attributes(prices, {BODY_STYLE: dim_body_style})
        .fillna(UNKNOWN, ["body_style"])
        .groupBy("run_id", "body_style")
        .agg(
            expr("count(*) AS listings"),
            expr(f"kll_sketch_agg_bigint(price_vnd, {_KLL_SIZE}) AS sketch"),
        )
        .selectExpr("run_id", "body_style", "listings", *quantile_exprs)
    )


def find_heavy_hitters(
    raw: DataFrame,
    columns: Sequence[str] = ("link", "seller", "model_name"),
    min_share: float = 0.005,
) -> DataFrame:
    """Find values that appear in at least ``min_share`` of the rows, with their estimated counts.

    The threshold is 10% below ``min_share``, so underestimates cannot cause false negatives. Per-task sketches
    are merged in two stages, so no task receives much more than the square root of the total sketch count.
    """
    threshold = 0.9 * min_share
    num_candidates = math.ceil(1 / threshold) + 2
    max_tracked = max(_MAX_TRACKED_ITEMS, 40 * num_candidates)
    sketch_exprs = (
        f"approx_top_k_accumulate(coalesce({name}, ''), {max_tracked}) AS {name}"
        for name in columns
    )
    top_k_exprs = (
        f"approx_top_k_estimate(approx_top_k_combine({c}, {max_tracked}), {num_candidates}) AS {c}"
        for c in columns
    )
    return (
        raw.withColumn(
            "salt",
            spark_partition_id()
            % (math.isqrt(get_shuffle_partitions(raw.sparkSession)) + 1),
        )
        .groupBy("salt")
        .agg(expr("count(*) AS rows"), *map(expr, sketch_exprs))
        # Group by a constant so empty input yields no rows; a global aggregate would emit an empty sketch.
        .groupBy(lit("all").alias("feed"))
        .agg(expr("sum(rows) AS rows"), *map(expr, top_k_exprs))
        .unpivot("rows", list(columns), "column_name", "top")
        .selectExpr("rows", "column_name", "inline(top)")
        .filter(f"item != '' AND count >= rows * {threshold}D")
        .selectExpr("column_name", "item AS value", "count AS sightings")
    )
