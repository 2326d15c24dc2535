"""Listing lifecycle metrics derived from sightings: time on market, price changes and odometer rollbacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, product, struct

from forecourt.functions.money import price_band
from forecourt.operators.ordering import (
    PARTITION_BY_LINK_SQL,
    LINK_KEY,
    with_running_aggregate,
    with_link_hash,
)

# An ad with no sightings for more than this many days is considered delisted.
MAX_GAP_DAYS = 7

_ORDER_COLUMNS = ["batch_date", "seq"]


def build_listing_spells(
    sightings: DataFrame, max_gap_days: int = MAX_GAP_DAYS
) -> DataFrame:
    """Sessionize sightings into one row per link and listing period, with its duration and first and last price.

    Sightings are pre-aggregated per link and day, so window partitions are bounded by the number of days.
    """
    daily_sightings = (
        sightings.selectExpr(
            "link", "batch_date", "seq", "nullif(price_vnd, 0) AS price"
        )
        .distinct()
        .groupBy("link", "batch_date")
        .agg(
            expr("count(*) AS sightings"),
            expr("min_by(price, seq) FILTER (WHERE price IS NOT NULL) AS opening"),
            expr("max_by(price, seq) FILTER (WHERE price IS NOT NULL) AS closing"),
        )
    )
    date_window = f"OVER ({PARTITION_BY_LINK_SQL} ORDER BY batch_date)"
    return (
        with_link_hash(daily_sightings)
        .selectExpr("*", f"datediff(batch_date, lag(batch_date) {date_window}) AS gap")
        .selectExpr("*", f"count_if(gap > {max_gap_days}) {date_window} AS spell")
        .groupBy(*LINK_KEY, "spell")
        .agg(
            expr("min(batch_date) AS first_seen"),
            expr("max(batch_date) AS last_seen"),
            expr("datediff(max(batch_date), min(batch_date)) + 1 AS days_listed"),
            expr("sum(sightings) AS sightings"),
            expr("CAST(count(*) AS int) AS days_seen"),
            expr(
                "min_by(opening, batch_date) FILTER (WHERE opening IS NOT NULL) AS first_price"
            ),
            expr(
                "max_by(closing, batch_date) FILTER (WHERE closing IS NOT NULL) AS last_price"
            ),
        )
        .drop("link_hash", "spell")
    )


def estimate_listing_survival(
    sightings: DataFrame, max_gap_days: int = MAX_GAP_DAYS
) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of days listed for each initial price band.

    Links are pre-aggregated by band, duration and last-seen date, so the size of the window input
    depends on the date range rather than the number of ads.
    """
    cohorts = (
        with_link_hash(sightings)
        .groupBy(*LINK_KEY)
        .agg(
            expr("min(struct(batch_date, seq, price_vnd)) AS first"),
            expr("max(batch_date) AS last_seen"),
        )
        .groupBy(
            price_band("nullif(first.price_vnd, 0)").alias("bucket_label"),
            expr("datediff(last_seen, first.batch_date) + 1 AS days_listed"),
            "last_seen",
        )
        .count()
    )
    survival = product(expr("1 - ended / at_risk")).over(
        Window.partitionBy("bucket_label").orderBy("days_listed")
    )
    return (
        cohorts.selectExpr(
            "*",
            f"datediff(max(last_seen) OVER (), last_seen) > {max_gap_days} AS has_ended",
        )
        .groupBy("bucket_label", "days_listed")
        .agg(expr("sum(count) AS links"), expr("sum(if(has_ended, count, 0)) AS ended"))
        .selectExpr(
            "bucket_label",
            "days_listed",
            "sum(links) OVER (PARTITION BY bucket_label ORDER BY days_listed DESC) AS at_risk",
            "ended",
        )
        .withColumn("survival", survival)
    )


def find_odometer_rollbacks(sightings: DataFrame) -> DataFrame:
    """Return links whose mileage fell below an earlier reading, with the largest drop for each."""
    # Duplicates do not affect a running maximum, so deduplicate only the few rows that show a drop. Until then,
    # the input partition id breaks ties, so heavily duplicated rows can also be split into ranges.
    readings = sightings.filter("km > 0").selectExpr(
        "link", *_ORDER_COLUMNS, "seller", "km", "spark_partition_id() AS part"
    )
    largest_drop = (
        "min(struct(km - earlier_km, batch_date, seq, seller, km, earlier_km)) AS worst"
    )
    return (
        with_running_aggregate(
            with_link_hash(readings),
            LINK_KEY,
            [*_ORDER_COLUMNS, "part"],
            F.max,
            col("km"),
            "earlier_km",
        )
        .filter("km < earlier_km")
        .drop("part")
        .distinct()
        .groupBy(*LINK_KEY)
        .agg(expr(largest_drop), expr("count(*) AS low_sightings"))
        .selectExpr(
            "link",
            *(
                f"worst.{name}"
                for name in (*_ORDER_COLUMNS, "seller", "km", "earlier_km")
            ),
            "low_sightings",
        )
    )


def detect_price_changes(prices: DataFrame) -> DataFrame:
    """Filter deduplicated, priced sightings to price changes. Each link's first row is kept with a null ``old_price``."""
    return (
        with_running_aggregate(
            with_link_hash(prices),
            LINK_KEY,
            _ORDER_COLUMNS,
            F.max,
            struct(*_ORDER_COLUMNS, "price_vnd"),
            "previous",
        )
        .filter("NOT price_vnd <=> previous.price_vnd")
        .selectExpr(
            *prices.columns, "previous.price_vnd AS old_price", "price_vnd AS new_price"
        )
    )
