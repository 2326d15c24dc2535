"""Extract raw sightings from parsed pages: join listing cards to detail pages and build the 18 raw columns."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, desc_nulls_last, expr

from forecourt.functions.text import resolve_url, format_type_year
from forecourt.operators.joins import lookup_join
from forecourt.operators.ordering import with_running_aggregate
from forecourt.schemas import CARD_COLUMNS, HEADERS, NOTE_COLUMNS
from forecourt.sources.markup import SiteLayout

_DETAIL_STRUCT_SQL = "struct(page_id, has_html, posted_raw, views_raw, specs)"


def explode_cards(
    parsed_pages: DataFrame, layout: SiteLayout = SiteLayout()
) -> DataFrame:
    """Return one row per card on each list page, with the fetch time and an absolute link."""
    return (
        parsed_pages.filter("page_kind = 'list'")
        .selectExpr("page_id", "fetched_at", "inline(cards)")
        .withColumns(
            {
                "type_year": format_type_year("car_type", "car_year"),
                "link": resolve_url("href", layout.base_url),
            }
        )
        .selectExpr("page_id", "card_pos", "fetched_at", *CARD_COLUMNS)
    )


def get_linked_cards(
    parsed_pages: DataFrame, layout: SiteLayout = SiteLayout()
) -> DataFrame:
    """Return the cards with a non-empty link, adding the fetch date as ``batch_date``."""
    return (
        explode_cards(parsed_pages, layout)
        .filter("link != ''")
        .selectExpr("*", "CAST(fetched_at AS date) AS batch_date")
    )


def explode_specs(parsed_pages: DataFrame) -> DataFrame:
    """Return one row per detail page and label, with the label's zero-based position on the page as ``place``."""
    return parsed_pages.selectExpr(
        "page_id", "url", "fetched_at", "posexplode(specs) AS (place, label, value)"
    )


def join_same_day_detail(cards: DataFrame, parsed_pages: DataFrame) -> DataFrame:
    """Add ``detail``, the latest same-day fetch of the card's link, and ``fetches``, that day's fetch count.

    Both are null if the page was not fetched. Fetches are deduplicated by date and URL
    first, to avoid join fan-out on pinned ads.
    """
    details = (
        parsed_pages.filter("page_kind = 'detail'")
        .groupBy(expr("CAST(fetched_at AS date) AS batch_date"), expr("url AS link"))
        .agg(
            expr(f"max_by({_DETAIL_STRUCT_SQL}, page_id) AS detail"),
            expr("count(*) AS fetches"),
        )
    )
    return lookup_join(cards, details, ["batch_date", "link"])


def asof_join_next_detail(
    cards: DataFrame, parsed_pages: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Add ``detail``, the first fetch of the card's link at or after the card's time, within ``tolerance``.

    This is a forward as-of join. Cards and fetches are unioned and scanned in reverse time order,
    because a range join would pair every card of a pinned ad with every fetch of it.
    """
    details = parsed_pages.filter("page_kind = 'detail'")
    timeline = cards.unionByName(
        details.selectExpr("url AS link", "fetched_at", "page_id AS detail_page_id"),
        allowMissingColumns=True,
    )
    newest_first = [
        desc("fetched_at"),
        desc_nulls_last("detail_page_id"),
        "page_id",
        "card_pos",
    ]
    detail_fetch = expr(
        "if(detail_page_id IS NOT NULL, struct(fetched_at, detail_page_id), NULL)"
    )
    within_tolerance = f"_next.fetched_at <= fetched_at + INTERVAL {tolerance.total_seconds():f} SECONDS"
    cards_with_detail_id = (
        with_running_aggregate(
            timeline, ["link"], newest_first, F.min, detail_fetch, "_next"
        )
        .filter("detail_page_id IS NULL")
        .selectExpr(
            *cards.columns,
            f"if({within_tolerance}, _next.detail_page_id, NULL) AS detail_page_id",
        )
    )
    return lookup_join(
        cards_with_detail_id,
        details.selectExpr(
            "page_id AS detail_page_id", f"{_DETAIL_STRUCT_SQL} AS detail"
        ),
        ["detail_page_id"],
    )


def build_raw_sightings(cards: DataFrame, *keep_cols: str) -> DataFrame:
    """Build the raw columns from cards that have a ``detail`` column.

    Each column takes the detail spec whose label matches its header, falling back to the value from
    the card or the notes, then to ``''``. Specs with other labels are dropped.
    """
    fallbacks = {column: column for column in CARD_COLUMNS} | {
        column: f"detail.{column}" for column in NOTE_COLUMNS
    }
    raw_exprs = (
        f"coalesce(detail.specs['{header}'], {fallbacks.get(column, 'NULL')}, '') AS {column}"
        for column, header in HEADERS.items()
    )
    return cards.selectExpr(*keep_cols, *raw_exprs)
