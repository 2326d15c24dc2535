"""Crawl quality checks: blocked fetches, missing detail pages and site layout drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from forecourt.operators.extraction import (
    get_linked_cards,
    explode_specs,
    join_same_day_detail,
)
from forecourt.schemas import HEADERS
from forecourt.sources.markup import SiteLayout
from forecourt.sources.pages import parse_pages
from forecourt.sources.scratch import materialize


def compute_crawl_yield(
    pages_df: DataFrame, layout: SiteLayout = SiteLayout()
) -> DataFrame:
    """For each list page, count all cards, cards with a link, and cards whose detail page was fetched."""
    # Skip parsing detail pages, since only their fetch status is needed.
    parsed_df = materialize(parse_pages(pages_df, layout, kinds=["list"]))
    card_counts_df = (
        join_same_day_detail(get_linked_cards(parsed_df, layout), parsed_df)
        .groupBy("page_id")
        .agg(
            expr("count(*) AS written"),
            expr("count_if(detail.has_html) AS with_detail"),
        )
    )
    return (
        parsed_df.filter("page_kind = 'list'")
        .selectExpr("page_id", "url", "CAST(size(cards) AS bigint) AS cards")
        .join(card_counts_df, "page_id", "left")
        .fillna(0, ["written", "with_detail"])
    )


def find_missing_detail_pages(
    pages_df: DataFrame, layout: SiteLayout = SiteLayout()
) -> DataFrame:
    """Return, per day, the links whose latest detail fetch is missing, failed or has no label-value pairs."""
    parsed_df = materialize(parse_pages(pages_df, layout))
    links_df = (
        get_linked_cards(parsed_df, layout)
        .groupBy("batch_date", "link")
        .agg(expr("count(*) AS sightings"))
    )
    return (
        join_same_day_detail(links_df, parsed_df)
        .filter("detail IS NULL OR size(detail.specs) = 0")
        .selectExpr(
            "batch_date",
            "link",
            "CASE WHEN detail IS NULL THEN 'not_fetched' WHEN detail.has_html THEN 'no_specs' ELSE 'failed' END"
            " AS reason",
            "sightings",
            "coalesce(fetches, 0) AS fetches",
        )
    )


def detect_spec_label_drift(
    pages_df: DataFrame, layout: SiteLayout = SiteLayout()
) -> DataFrame:
    """Profile each spec label per day: its frequency, its cardinality and whether it maps to a raw column."""
    parsed_df = parse_pages(pages_df.filter("page_kind = 'detail'"), layout)
    label_stats_df = materialize(
        explode_specs(parsed_df)
        .groupBy(expr("CAST(fetched_at AS date) AS fetch_date"), "label")
        .agg(
            expr("count(*) AS pages"),
            expr("count(DISTINCT value) AS distinct_values"),
            # Each page has exactly one spec at index 0, so these counts sum to the day's page count.
            expr("count_if(place = 0) AS first_on_page"),
        )
    )
    daily_totals_df = label_stats_df.groupBy("fetch_date").agg(
        expr("sum(first_on_page) AS day_pages")
    )
    return label_stats_df.join(broadcast(daily_totals_df), "fetch_date").select(
        "fetch_date",
        "label",
        "pages",
        expr("pages / day_pages AS share"),
        "distinct_values",
        col("label").isin(*HEADERS.values()).alias("mapped"),
    )
