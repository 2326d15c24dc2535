"""Streaming market metrics computed from raw sightings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from forecourt.analytics.lifecycle import detect_price_changes
from forecourt.functions.money import UNKNOWN, exact_mean, price_band, wide_sum
from forecourt.functions.time import date_in_days
from forecourt.operators.joins import lookup_join, union_all
from forecourt.operators.ordering import LINK_KEY, with_link_hash
from forecourt.operators.validation import get_accepted_sightings, get_linked_sightings
from forecourt.schemas import Table
from forecourt.session import run_concurrently
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import TableStore
from forecourt.streaming.link_state import (
    LinkState,
    get_bucket_count,
    distinct_values,
    with_bucket,
)
from forecourt.streaming.runner import start_job

_WEEK_START_EXPR = "date_sub(batch_date, weekday(batch_date)) AS week_start"

_PRICE_DDL = "link string, batch_date date, seq bigint, price_vnd bigint, bucket int"
LATEST_PRICES = LinkState(Table("latest_prices", _PRICE_DDL, partition="bucket"), F.max)
LIVE_PRICE_BANDS = Table(
    "live_price_bands",
    "bucket_label string, listings_count bigint, avg_price decimal(18,2), price_sum decimal(38,0)",
)

PRICED_SIGHTINGS = Table("priced_sightings", _PRICE_DDL, partition="bucket")
# Each partition holds the price steps of one link bucket in one period: part = period * num_buckets + bucket.
PRICE_STEPS = Table(
    "price_steps",
    "batch_date date, seq bigint, link string, old_price bigint, new_price bigint, part bigint",
    partition="part",
)
_PERIOD_DAYS = 28

_SIGHTING_DDL = "link string, batch_date date, seq bigint, location string, week_start date, bucket int"
_WEEKLY_GROUP_KEYS = ["week_start", "location"]
WEEKLY_SIGHTINGS = Table("weekly_sightings", _SIGHTING_DDL, partition="bucket")
FIRST_SIGHTINGS = LinkState(
    Table("first_sightings", _SIGHTING_DDL, partition="bucket"), F.min
)
WEEKLY_ACTIVITY = Table(
    "weekly_activity",
    "week_start date, location string, sightings bigint, active_ads bigint, new_ads bigint",
    partition="week_start",
)


def track_price_bands(
    store: TableStore, raw: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain the listing count and mean price per price band, using the latest price of each link.

    A newer sighting adds its link to the new band and retracts it from the band of the previous sighting.
    """

    def update_price_bands(deltas: DataFrame) -> None:
        band_deltas = deltas.groupBy(price_band("price_vnd").alias("bucket_label")).agg(
            expr("sum(weight) AS listings_count"),
            wide_sum("weight * price_vnd").alias("price_sum"),
        )
        bands = (
            band_deltas.unionByName(store.read(LIVE_PRICE_BANDS).drop("avg_price"))
            .groupBy("bucket_label")
            .agg(
                expr("sum(listings_count) AS listings_count"),
                expr("sum(price_sum) AS price_sum"),
            )
            .filter("listings_count > 0")
            .withColumn(
                "avg_price",
                exact_mean(
                    "price_sum", f"if(bucket_label = '{UNKNOWN}', 0, listings_count)"
                ),
            )
        )
        store.replace(LIVE_PRICE_BANDS, bands)

    def process_batch(batch_df: DataFrame) -> None:
        deltas = LATEST_PRICES.moves(store, materialize(batch_df))
        run_concurrently(
            store.spark,
            [
                lambda: LATEST_PRICES.record(store, deltas),
                lambda: update_price_bands(deltas),
            ],
        )

    prices = get_accepted_sightings(raw).selectExpr(
        "link", "batch_date", "seq", "nullif(price_vnd, 0) AS price_vnd"
    )
    return start_job(
        store, "price_bands", with_bucket(store, prices), process_batch, interval
    )


def track_price_changes(
    store: TableStore, raw: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain the data behind :func:`read_price_changes`, correcting it when sightings arrive out of order.

    A link's price steps are recomputed from its earliest new sighting onward, with earlier steps supplying the
    previous price. A micro-batch therefore reads no older sightings and touches only its own links' buckets.
    If a link has only ever had one price, its later sightings cannot be price changes and are not sorted.
    """
    position = "struct(batch_date, seq)"
    num_buckets = get_bucket_count(store)
    needs_recompute = f"{position} >= since"

    def process_batch(batch_df: DataFrame) -> None:
        new_sightings, min_day_by_bucket = _append_priced_sightings(store, batch_df)
        if not min_day_by_bucket:
            return
        bucket_partitions = [
            part
            for part in map(int, store.partitions(PRICE_STEPS))
            if part % num_buckets in min_day_by_bucket
        ]
        affected_partitions = [
            part
            for part in bucket_partitions
            if part // num_buckets
            >= min_day_by_bucket[part % num_buckets] // _PERIOD_DAYS
        ]
        steps = store.read(PRICE_STEPS).filter(col("part").isin(bucket_partitions))
        affected_steps = steps.filter(col("part").isin(affected_partitions))
        is_recent = expr(
            f"batch_date >= date_from_unix_date({min(min_day_by_bucket.values())})"
        )
        recent_prices = (
            store.read(PRICED_SIGHTINGS)
            .filter(col("bucket").isin(*min_day_by_bucket) & is_recent)
            .drop("bucket")
        )
        older_prices = steps.filter(~is_recent).selectExpr(
            "link", "batch_date", "seq", "new_price AS price_vnd"
        )

        affected_links = materialize(
            _summarize_affected_links(
                new_sightings,
                affected_steps,
                all_steps=affected_partitions == bucket_partitions,
            )
        )
        price_history = lookup_join(
            recent_prices.unionByName(older_prices), affected_links, ["link"], "inner"
        )
        prices = (
            with_link_hash(
                price_history.filter(f"NOT is_steady OR {position} <= since")
            )
            .groupBy(
                *LINK_KEY, expr(f"if({needs_recompute}, {position}, NULL) AS open_at")
            )
            .agg(expr("max(struct(batch_date, seq, price_vnd)) AS last"))
            .selectExpr("link", "last.*", "open_at IS NOT NULL AS is_open")
        )
        partition_expr = f"floor(unix_date(batch_date) / {_PERIOD_DAYS}) * {num_buckets} + bucket AS part"
        recomputed_steps = with_bucket(
            store, detect_price_changes(prices).filter("is_open")
        ).selectExpr("*", partition_expr)
        existing_steps = lookup_join(affected_steps, affected_links, ["link"])
        merged_steps = union_all(
            map(
                PRICE_STEPS.conform,
                (
                    recomputed_steps,
                    existing_steps.filter(f"({needs_recompute}) IS NOT TRUE"),
                ),
            )
        )
        store.replace_partitions(
            PRICE_STEPS,
            merged_steps.hint("rebalance", "part"),
            also=affected_partitions,
        )

    priced_sightings = PRICED_SIGHTINGS.conform(
        with_bucket(store, get_linked_sightings(raw).filter("price_vnd > 0"))
    )
    return start_job(store, "price_changes", priced_sightings, process_batch, interval)


def _append_priced_sightings(
    store: TableStore, batch_df: DataFrame
) -> tuple[DataFrame, dict[int, int]]:
    """Append a micro-batch and return its rows and each bucket's earliest epoch day, observed during the write."""
    observation = Observation()
    bucket_days = expr("collect_set(array(bucket, unix_date(batch_date))) AS days")
    new_sightings = store.append_and_read(
        PRICED_SIGHTINGS,
        batch_df.hint("rebalance", "bucket").observe(observation, bucket_days),
    )
    bucket_days_desc = sorted(observation.get["days"] or (), reverse=True)
    return new_sightings, dict(bucket_days_desc)


def _summarize_affected_links(
    new_sightings: DataFrame, steps: DataFrame, all_steps: bool
) -> DataFrame:
    """Return each link in the batch, its earliest new position (``since``) and a constant-price flag (``is_steady``).

    ``steps`` covers the history from some day onward. Unless ``all_steps`` is true, a link can be marked steady
    only if its first step is in ``steps``.
    """
    new_prices = new_sightings.selectExpr(
        "link", "struct(batch_date, seq) AS arrival", "price_vnd AS new_price"
    )
    prices = new_prices.unionByName(
        steps.select("link", "old_price", "new_price"), allowMissingColumns=True
    )
    is_steady = f"min(new_price) = max(new_price) AND count(old_price) = 0 AND ({all_steps} OR any(arrival IS NULL))"
    return (
        with_link_hash(prices)
        .groupBy(*LINK_KEY)
        .agg(expr("min(arrival) AS since"), expr(f"{is_steady} AS is_steady"))
        .filter("since IS NOT NULL")
        .drop("link_hash")
    )


def read_price_changes(store: TableStore) -> DataFrame:
    """Return the price cuts and rises committed so far, excluding each link's initial price."""
    changes = store.read(PRICE_STEPS).filter("old_price IS NOT NULL").drop("part")
    return changes.selectExpr(
        "*", "if(new_price < old_price, 'cut', 'rise') AS direction"
    )


def track_weekly_activity(
    store: TableStore, raw: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain counts of sightings, active ads and new ads per week and location.

    A micro-batch looks up only its own links and weeks, and increments the counts for unseen rows. An ad counts
    as new in the week and location of its first sighting, and is reassigned if an earlier sighting arrives late.
    """

    def update_weekly_activity(
        existing_df: DataFrame, new_df: DataFrame, deltas: DataFrame
    ) -> None:
        weeks = distinct_values(
            new_df.select("week_start").union(deltas.select("week_start")),
            "unix_date(week_start)",
        )
        in_weeks = date_in_days("week_start", weeks)
        existing_df = existing_df.filter(
            in_weeks & col("bucket").isin(distinct_values(new_df, "bucket"))
        )
        existing_df = lookup_join(
            existing_df, new_df.select("link").distinct(), ["link"], "semi"
        )
        activity_deltas = (
            union_all(
                [
                    existing_df.selectExpr("*", "false AS is_new"),
                    new_df.selectExpr("*", "true AS is_new"),
                ]
            )
            .groupBy(*_WEEKLY_GROUP_KEYS, "link", "batch_date", "seq")
            .agg(expr("every(is_new) AS is_new"))
            .groupBy(*_WEEKLY_GROUP_KEYS, "link")
            .agg(
                expr("count_if(is_new) AS sightings"),
                expr("CAST(every(is_new) AS int) AS active_ads"),
            )
            .selectExpr(*_WEEKLY_GROUP_KEYS, "sightings", "active_ads", "0 AS new_ads")
        )
        new_ad_deltas = deltas.selectExpr(
            *_WEEKLY_GROUP_KEYS,
            "0 AS sightings",
            "0 AS active_ads",
            "weight AS new_ads",
        )
        partial_counts = union_all(
            [
                store.read(WEEKLY_ACTIVITY).filter(in_weeks),
                activity_deltas,
                new_ad_deltas,
            ]
        )
        sum_exprs = (
            expr(f"sum({name}) AS {name}")
            for name in ("sightings", "active_ads", "new_ads")
        )
        store.replace_partitions(
            WEEKLY_ACTIVITY, partial_counts.groupBy(*_WEEKLY_GROUP_KEYS).agg(*sum_exprs)
        )

    def process_batch(batch_df: DataFrame) -> None:
        existing_df = store.read(WEEKLY_SIGHTINGS)
        new_df = store.append_and_read(
            WEEKLY_SIGHTINGS, batch_df.hint("rebalance", "bucket")
        )
        deltas = FIRST_SIGHTINGS.moves(store, new_df)
        writes = [
            lambda: FIRST_SIGHTINGS.record(store, deltas),
            lambda: update_weekly_activity(existing_df, new_df, deltas),
        ]
        run_concurrently(store.spark, writes)

    sightings = (
        with_bucket(store, raw.filter("link != ''"))
        .fillna(UNKNOWN, ["location"])
        .selectExpr("*", _WEEK_START_EXPR)
    )
    return start_job(
        store,
        "weekly_activity",
        WEEKLY_SIGHTINGS.conform(sightings),
        process_batch,
        interval,
    )
