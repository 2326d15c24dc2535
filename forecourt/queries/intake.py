"""Ingestion queries on crawled pages and delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators.extraction import explode_cards, explode_specs
from forecourt.plans.extract import extract_to_raw_store
from forecourt.plans.staging import read_delivered
from forecourt.quality import crawl, feed
from forecourt.queries.common import open_output_store, read_input
from forecourt.schemas import (
    CRAWL_PAGES,
    PAGE_ORDER,
    RAW_COLUMNS,
    RAW_FILES,
    RAW_LISTINGS,
)
from forecourt.sources import raw_csv
from forecourt.sources.pages import parse_pages
from forecourt.sources.scratch import new_scratch_path


def _read_parsed_pages(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    return parse_pages(
        read_input(spark, folder, CRAWL_PAGES).filter(f"page_kind = '{kind}'")
    )


def extract_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the ad cards from every list page, with absolute links."""
    return explode_cards(_read_parsed_pages(spark, folder, "list")).drop("fetched_at")


def extract_notes(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the unparsed posting date and view count from every detail page."""
    return _read_parsed_pages(spark, folder, "detail").select(
        "page_id", "url", "posted_raw", "views_raw"
    )


def extract_specs(spark: SparkSession, folder: str) -> DataFrame:
    """Extract all label-value pairs from every detail page, including labels not in the raw schema."""
    return explode_specs(_read_parsed_pages(spark, folder, "detail")).select(
        "page_id", "url", "label", "value"
    )


def extract_listings(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Extract raw ads from crawled pages into daily CSV partitions, and return all rows of the affected partitions."""
    path = target or new_scratch_path(spark, "raw")
    extraction = extract_to_raw_store(read_input(spark, folder, CRAWL_PAGES), path)
    written_df = raw_csv.read_raw_csv(spark, path, PAGE_ORDER, extraction.days)
    return written_df.selectExpr(
        "page_id", "CAST(card_pos AS int) AS card_pos", "batch_date", *RAW_COLUMNS
    )


def crawl_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Count the cards found, written and enriched per list page, to detect blocked fetches and layout changes."""
    return crawl.compute_crawl_yield(read_input(spark, folder, CRAWL_PAGES))


def missing_detail_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Find ads whose detail page needs to be refetched, with the reason."""
    return crawl.find_missing_detail_pages(read_input(spark, folder, CRAWL_PAGES))


def spec_label_drift(spark: SparkSession, folder: str) -> DataFrame:
    """List each day's spec labels, flagging those that do not map to a raw column."""
    return crawl.detect_spec_label_drift(read_input(spark, folder, CRAWL_PAGES))


def read_raw_files(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Read delivered CSV files into the fixed raw schema, quarantining corrupt files."""
    return read_delivered(
        open_output_store(spark, target), read_input(spark, folder, RAW_FILES)
    )


def audit_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    """Check each delivered file for corruption, header drift and duplicate delivery before a load."""
    return feed.audit_files(read_input(spark, folder, RAW_FILES))


CSV_READ_BACK_SQL = f"""
SELECT seq, batch_date, {", ".join(f"coalesce({name}, '') AS {name}" for name in RAW_COLUMNS)}
FROM raw_listings
"""


def write_raw_csv(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Append the raw sightings to daily CSV partitions, then read the partitions back."""
    path = target or new_scratch_path(spark, "raw")
    raw_csv.write_raw_csv(read_input(spark, folder, RAW_LISTINGS), path)
    return raw_csv.read_raw_csv(spark, path)
