"""Streaming jobs for the extraction, staging and warehouse load steps.

If no ``run_time`` is given, rows are timestamped with the processing time of their micro-batch.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from forecourt.functions.time import utc_now
from forecourt.operators.extraction import (
    get_linked_cards,
    build_raw_sightings,
    asof_join_next_detail,
)
from forecourt.operators.joins import lookup_join
from forecourt.operators.numbering import with_compact_index
from forecourt.operators.star import (
    cleanse,
    build_fact_snapshot,
    extract_dimension_members,
)
from forecourt.plans.runs import (
    RunMetadata,
    get_max_fact_id,
    record_run,
    get_run_row_count,
)
from forecourt.plans.staging import load_sightings
from forecourt.plans.warehouse import member_changes, write_dimensions
from forecourt.schemas import FACT, PAGE_ORDER, RAW_COLUMNS, Table, string_columns_ddl
from forecourt.session import run_concurrently
from forecourt.sources.markup import SiteLayout
from forecourt.sources.pages import PARSED_PAGES, parse_pages
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import TableStore
from forecourt.streaming.link_state import distinct_values
from forecourt.streaming.runner import start_job

# Fetch time in whole hours since the Unix epoch.
_FETCH_HOUR_SQL = "CAST(floor(CAST(fetched_at - TIMESTAMP_NTZ '1970-01-01' AS bigint) / 3600) AS bigint) AS fetch_hour"

FETCHED_PAGES = Table(
    "fetched_pages", f"{PARSED_PAGES.ddl}, fetch_hour bigint", partition="fetch_hour"
)
EXTRACTED_LISTINGS = Table(
    "extracted_listings",
    f"page_id bigint, card_pos int, detail_page_id bigint, {string_columns_ddl(RAW_COLUMNS)}, batch_date date, "
    "fetch_hour bigint",
    partition="fetch_hour",
)
MEMBER_SOURCES = Table(
    "member_sources",
    "dimension string, business_key string, source_id bigint, run_id bigint",
    partition="run_id",
)


def extract_listings(
    store: TableStore,
    pages: DataFrame,
    layout: SiteLayout = SiteLayout(),
    patience: timedelta = timedelta(minutes=10),
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain one raw row per listing card, enriched from the first detail fetch within ``patience`` of it.

    Each card is appended immediately and updated if a better matching fetch arrives. Each page is parsed once.
    A micro-batch reads only the hourly partitions near its pages and overwrites only those with updated cards.
    """
    if not timedelta(0) <= patience <= timedelta(days=1):
        raise ValueError("patience must lie between zero and one day")
    window_hours = math.ceil(patience / timedelta(hours=1))

    def process_batch(batch_df: DataFrame) -> None:
        existing_pages = store.read(FETCHED_PAGES)
        new_pages = store.append_and_read(FETCHED_PAGES, batch_df)
        hours = {
            hour + offset
            for hour in distinct_values(new_pages, "fetch_hour")
            for offset in range(-window_hours, window_hours + 1)
        }
        nearby_pages = existing_pages.filter(col("fetch_hour").isin(hours))
        detail_pages = new_pages.filter("page_kind = 'detail'")

        affected_cards = lookup_join(
            get_linked_cards(nearby_pages, layout),
            detail_pages.selectExpr("url AS link").distinct(),
            ["link"],
            "semi",
        )
        cards = get_linked_cards(new_pages, layout).selectExpr("*", "true AS is_new")
        cards = cards.unionByName(affected_cards.selectExpr("*", "false AS is_new"))
        joined_df = asof_join_next_detail(
            cards, nearby_pages.union(new_pages), patience
        )
        sightings = materialize(
            build_raw_sightings(
                joined_df,
                *PAGE_ORDER,
                "detail_page_id",
                "batch_date",
                _FETCH_HOUR_SQL,
                "is_new",
            )
        )

        new_detail_ids = detail_pages.selectExpr("page_id AS detail_page_id")
        updates_df = EXTRACTED_LISTINGS.conform(
            lookup_join(
                sightings.filter("NOT is_new"),
                new_detail_ids,
                ["detail_page_id"],
                "semi",
            )
        )
        if updated_hours := distinct_values(updates_df, "fetch_hour"):
            target_df = store.read(EXTRACTED_LISTINGS).filter(
                col("fetch_hour").isin(updated_hours)
            )
            store.replace_partitions(
                EXTRACTED_LISTINGS,
                target_df.join(updates_df, list(PAGE_ORDER), "anti").unionByName(
                    updates_df
                ),
            )
        store.append(EXTRACTED_LISTINGS, sightings.filter("is_new"))

    return start_job(
        store,
        "extract_listings",
        parse_pages(pages, layout).selectExpr("*", _FETCH_HOUR_SQL),
        process_batch,
        interval,
    )


def ingest_staging(
    store: TableStore,
    raw: DataFrame,
    run_time: datetime | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert sightings into staging. Each row's position is stored, so the result is independent of arrival order.

    A small micro-batch writes only the rows that it inserts or updates.
    """

    def process_batch(batch_df: DataFrame) -> None:
        load_sightings(store, batch_df, run_time or utc_now())

    return start_job(store, "ingest_staging", raw, process_batch, interval)


def load_warehouse(
    store: TableStore,
    staging_df: DataFrame,
    run_id: int,
    run_time: datetime | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Load one warehouse run from staging rows that each arrive exactly once, in any order.

    Dimension members and the fact rows that reference them are committed atomically. The highest staging id
    seen for each member is tracked, so a late row cannot overwrite one with a higher id.
    """

    def process_batch(batch_df: DataFrame) -> None:
        indexed_df, num_slots = with_compact_index(materialize(batch_df), "id")
        clean_df = cleanse(indexed_df)
        max_fact_id = get_max_fact_id(store)
        load_time = run_time or utc_now()
        members = materialize(extract_dimension_members(clean_df))
        existing_sources = (
            store.read(MEMBER_SOURCES).filter(col("run_id") == run_id).alias("old")
        )
        is_stale = "new.dimension = old.dimension AND new.business_key = old.business_key AND last_id < source_id"
        latest_members = members.alias("new").join(
            existing_sources, expr(is_stale), "anti"
        )
        new_sources = members.selectExpr(
            "*", "last_id AS source_id", f"{run_id} AS run_id"
        )
        changes = member_changes(store, latest_members, load_time)
        inserted_count, *_ = run_concurrently(
            store.spark,
            [
                lambda: store.append(
                    FACT,
                    build_fact_snapshot(
                        clean_df, changes, run_id, load_time, max_fact_id
                    ),
                ),
                lambda: write_dimensions(store, changes),
                lambda: store.append(MEMBER_SOURCES, new_sources),
            ],
        )
        record_run(
            store,
            run_id,
            RunMetadata(
                get_run_row_count(store, run_id) + inserted_count,
                max_fact_id + num_slots,
            ),
        )

    return start_job(
        store, f"load_warehouse_run_{run_id}", staging_df, process_batch, interval
    )
