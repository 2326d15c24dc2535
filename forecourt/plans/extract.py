"""Step 1: extract sightings from stored pages into the raw store."""

from __future__ import annotations

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from forecourt.operators.extraction import (
    get_linked_cards,
    build_raw_sightings,
    join_same_day_detail,
)
from forecourt.plans.raw_layer import archive_sightings
from forecourt.schemas import PAGE_ORDER
from forecourt.session import run_concurrently
from forecourt.sources.markup import SiteLayout
from forecourt.sources.pages import parse_pages
from forecourt.sources.scratch import materialize

log = logging.getLogger(__name__)


class ExtractionStats(NamedTuple):
    """The number of sightings extracted, their batch dates, and the number newly added to the raw store."""

    rows: int
    days: list[date]
    added: int


def extract_to_raw_store(
    pages: DataFrame, path: str, layout: SiteLayout = SiteLayout()
) -> ExtractionStats:
    """Append one sighting per linked card to the raw store at ``path``. Re-extracting the same pages adds no rows."""
    parsed_df = materialize(parse_pages(pages, layout))
    cards_df = get_linked_cards(parsed_df, layout)
    daily_counts, cards_with_detail_df = run_concurrently(
        pages.sparkSession,
        [
            cards_df.groupBy("batch_date").count().collect,
            lambda: join_same_day_detail(cards_df, parsed_df),
        ],
    )
    batch_dates = sorted(day for day, _ in daily_counts)
    added_count = archive_sightings(
        build_raw_sightings(cards_with_detail_df, *PAGE_ORDER, "batch_date"),
        path,
        PAGE_ORDER,
        batch_dates,
    )
    log.info("extraction wrote %d rows to %s", added_count, path)
    return ExtractionStats(
        sum(row_count for _, row_count in daily_counts), batch_dates, added_count
    )
