"""Rebuild staging and the star schema from the raw history.

Replaying the days one by one would rewrite staging once per day. Instead, each link's daily versions
are computed once, along with the range of runs in which each is current, and every table is derived
from them. Versions are selected using only links and positions, so the text columns are sorted only once.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime
from math import ceil

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
)

from forecourt.functions.money import wide_sum
from forecourt.functions.text import blank
from forecourt.functions.time import timestamp_literal
from forecourt.operators.joins import filter_by_ids, union_all
from forecourt.operators.ordering import PARTITION_BY_LINK_SQL, LINK_KEY, with_link_hash
from forecourt.operators.staging import (
    deduplicate_sightings,
    to_upsert_candidates,
    get_rejected_rows,
    with_first_seen_index,
)
from forecourt.operators.star import (
    cleanse,
    build_dimension_rows,
    resolve_surrogate_keys,
    extract_dimension_members,
)
from forecourt.operators.validation import IS_ACCEPTED, IS_REJECTED, validate
from forecourt.plans.raw_layer import read_archive
from forecourt.plans.runs import clear_run_metadata
from forecourt.plans.warehouse import read_dimensions
from forecourt.schemas import (
    DIMENSIONS,
    FACT,
    FEED_ORDER,
    FILE_ORDER,
    LOCATION,
    MODEL,
    REJECTS,
    SELLER,
    STAGING,
)
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import TableStore

log = logging.getLogger(__name__)

# Each task writes fact rows for about this many links and runs, so it sorts under 100 MB and writes one file per run.
_LINKS_PER_TASK, _RUNS_PER_TASK = 50_000, 7


def backfill(
    store: TableStore,
    raw_df: DataFrame,
    run_time: datetime,
    order_columns: Sequence[str] = FEED_ORDER,
) -> DataFrame:
    """Overwrite the store's warehouse with one run per day in ``raw_df``, numbered from 1.

    Returns one row per run with its batch date, fact totals and the model, seller and location counts after that run.
    """
    sightings_df, epoch_days = _materialize_validated(raw_df)
    runs_df, last_run_id = _assign_daily_run_ids(store.spark, epoch_days)
    daily_ids_df = with_first_seen_index(
        _get_latest_daily_ids(sightings_df, order_columns)
    )
    listings_df = to_upsert_candidates(
        filter_by_ids(sightings_df, daily_ids_df.select("sighting_id")), order_columns
    )
    versions_df, block_size = _build_versions(
        listings_df.join(broadcast(runs_df), "batch_date"), daily_ids_df, last_run_id
    )
    # Reserve a block of keys for each run, large enough to cover the range of staging ids.
    row_key = expr(f"(run_id - 1) * {block_size} + id")
    timestamped_df = versions_df.withColumns(
        {
            "slot": row_key,
            "updated_at": timestamp_literal(run_time),
            "loaded_at": timestamp_literal(run_time),
        }
    )
    cleansed_df = cleanse(timestamped_df)
    members_df = materialize(
        extract_dimension_members(
            cleansed_df, age="slot", recency=f"last_run * {block_size} + id"
        )
    )
    dimension_dfs = {
        d.table: build_dimension_rows(members_df, d, col("first_id"), run_time)
        for d in DIMENSIONS
    }

    with store.atomic():
        latest_df = timestamped_df.filter(f"last_run = {last_run_id}")
        rejects_df = get_rejected_rows(
            deduplicate_sightings(sightings_df.filter(IS_REJECTED), order_columns)
        )
        row_counts = store.replace_all(
            {REJECTS: rejects_df, STAGING: latest_df, **dimension_dfs}
        )
        keyed_df = resolve_surrogate_keys(cleansed_df, read_dimensions(store))
        snapshots_df = _explode_snapshots(
            keyed_df, row_counts[STAGING.name], last_run_id
        )
        fact_row_count = store.replace(
            FACT, snapshots_df.withColumn("fact_id", row_key)
        )
        clear_run_metadata(store)
    log.info("backfill wrote %d runs with %d fact rows", last_run_id, fact_row_count)
    return _build_run_report(store, runs_df, block_size)


def backfill_from_files(store: TableStore, run_time: datetime) -> DataFrame:
    """Rebuild the warehouse from the store's archive of delivered files. Raises if there is no archive.

    Returns one row per day with its file, record and reject counts, its run id and its fact totals.
    """
    records_df = read_archive(store.spark, store.root, FILE_ORDER)
    runs_df = backfill(store, records_df, run_time, FILE_ORDER)
    daily_counts_df = records_df.groupBy("batch_date").agg(
        expr("count(DISTINCT file_id) AS files"), expr("count(*) AS records")
    )
    reject_counts_df = (
        store.read(REJECTS).groupBy("batch_date").agg(expr("count(*) AS rejected"))
    )
    report_df = daily_counts_df.join(reject_counts_df, "batch_date", "left").fillna(
        {"rejected": 0}
    )
    return report_df.join(
        runs_df.select("batch_date", "run_id", "fact_rows", "price_sum", "views_sum"),
        "batch_date",
    )


def _materialize_validated(raw_df: DataFrame) -> tuple[DataFrame, list[int]]:
    """Return a compressed copy of the validated sightings with a ``sighting_id``, and their batch dates as epoch days."""
    observation = Observation()
    # Wrap each date in an array: collect_set ignores nulls, so sightings without a date would be dropped silently.
    validated_df = validate(raw_df).observe(
        observation, expr("collect_set(array(unix_date(batch_date))) AS days")
    )
    sightings_df = materialize(
        validated_df.withColumn("sighting_id", monotonically_increasing_id()), "zstd"
    )
    return sightings_df, sorted(day for (day,) in observation.get["days"] or ())


def _assign_daily_run_ids(
    spark: SparkSession, epoch_days: list[int]
) -> tuple[DataFrame, int]:
    """Return each batch date with its ``run_id``, and the run count. One row per day is small enough to broadcast."""
    days_df = spark.range(1).select(posexplode(lit(epoch_days).cast("array<int>")))
    return days_df.selectExpr(
        "CAST(pos + 1 AS bigint) AS run_id", "date_from_unix_date(col) AS batch_date"
    ), len(epoch_days)


def _get_latest_daily_ids(
    sightings_df: DataFrame, order_columns: Sequence[str]
) -> DataFrame:
    """Return the ``sighting_id`` of the latest accepted sighting per link and day.

    The link is the only listing text column read.
    """
    keys_df = sightings_df.filter(IS_ACCEPTED).select(
        "sighting_id", "link", "batch_date", *order_columns, "reasons"
    )
    daily_df = deduplicate_sightings(keys_df, order_columns, per_day=True)
    return daily_df.select(
        "sighting_id", blank("link").alias("link"), "batch_date", "first_seen"
    )


def _build_versions(
    daily_df: DataFrame, daily_ids_df: DataFrame, num_runs: int
) -> tuple[DataFrame, int]:
    """Return the daily versions with their staging ``id`` and the ``last_run`` they are current in, and their count.

    The ids are joined after the window so that the join reuses the window's shuffle and sort by link.
    """
    last_run_sql = f"lead(run_id, 1, {num_runs + 1}L) OVER ({PARTITION_BY_LINK_SQL} ORDER BY run_id) - 1 AS last_run"
    staging_ids_df = (
        with_link_hash(daily_ids_df).groupBy(*LINK_KEY).agg(expr("min(slot) AS id"))
    )
    versions_df = (
        with_link_hash(daily_df)
        .selectExpr("*", last_run_sql)
        .join(staging_ids_df.hint("merge"), list(LINK_KEY))
    )
    observation = Observation()
    return (
        materialize(versions_df.observe(observation, expr("count(*) AS versions"))),
        observation.get["versions"],
    )


def _explode_snapshots(
    versions_df: DataFrame, num_links: int, num_runs: int
) -> DataFrame:
    """Explode each version into one row per ``run_id`` in which it is current.

    Each task sorts its output by run, so a partition holds one hash bucket of links for one period of runs, which keeps
    its size bounded as history grows. Repartitioning first shuffles a version once per period instead of once per run.
    """
    num_buckets = ceil(num_links / _LINKS_PER_TASK) or 1
    num_periods = ceil(num_runs / _RUNS_PER_TASK) or 1
    periods_sql = f"sequence((run_id - 1) div {_RUNS_PER_TASK}, (last_run - 1) div {_RUNS_PER_TASK})"
    partition_id = expr(
        f"CAST(period * {num_buckets} + pmod(xxhash64(id), {num_buckets}) AS int)"
    )
    start_run_sql = f"greatest(run_id, period * {_RUNS_PER_TASK} + 1)"
    end_run_sql = f"least(last_run, (period + 1) * {_RUNS_PER_TASK})"
    return (
        versions_df.withColumn("period", expr(f"explode({periods_sql})"))
        .repartitionById(num_periods * num_buckets, partition_id)
        .withColumn(
            "run_id", expr(f"explode(sequence({start_run_sql}, {end_run_sql}))")
        )
    )


def _build_run_report(
    store: TableStore, runs_df: DataFrame, block_size: int
) -> DataFrame:
    """Aggregate the written tables per run. A member's surrogate key block identifies the run that inserted it."""
    report_dimensions = {"models": MODEL, "sellers": SELLER, "locations": LOCATION}
    totals_df = (
        store.read(FACT)
        .groupBy("run_id")
        .agg(
            expr("count(*) AS fact_rows"),
            expr("count(price_vnd) AS priced_rows"),
            wide_sum("price_vnd").alias("price_sum"),
            expr("sum(views) AS views_sum"),
        )
    )
    members_df = union_all(
        store.read(d.table).selectExpr(
            f"({d.sk} - 1) div {block_size or 1} + 1 AS run_id", f"'{name}' AS kind"
        )
        for name, d in report_dimensions.items()
    )
    new_member_counts_df = members_df.groupBy("run_id").agg(
        *(expr(f"count_if(kind = '{name}') AS {name}") for name in report_dimensions)
    )
    return (
        runs_df.join(totals_df, "run_id", "left")
        .join(new_member_counts_df, "run_id", "left")
        .selectExpr(
            "run_id",
            "batch_date",
            *(f"coalesce({name}, 0) AS {name}" for name in totals_df.columns[1:]),
            *(
                f"sum(coalesce({name}, 0)) OVER (ORDER BY run_id) AS {name}"
                for name in report_dimensions
            ),
        )
    )
