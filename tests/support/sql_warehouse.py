"""Reference pipeline run in DuckDB: applies each step's SQL to rows from the brute-force parsers."""

from __future__ import annotations

from collections.abc import Sequence
from operator import itemgetter
from pathlib import Path

from forecourt.queries.staging import MERGED_STAGING_SQL
from forecourt.queries.warehouse import MERGED_MODELS_SQL, NEW_SNAPSHOT_SQL
from forecourt.schemas import (
    CRAWL_PAGES,
    FILE_ORDER,
    PAGE_ORDER,
    RAW_FILES,
    RAW_LISTINGS,
)
from tests.support import brute_force
from tests.support.compare import load_into_duckdb
from tests.support.rows import read_rows, write_rows

# Higher than any stored seq, because rows from files and pages overwrite a stored row with the same batch date.
_FIRST_SEQ = 10**9


def build_warehouse_from_files(folder: str, temp_dir: Path):
    """Load the delivered files into staging, the model dimension and the fact table, and return the connection."""
    rows = [
        row
        for file in read_rows(folder, RAW_FILES)
        for row in brute_force.parse_file_sightings(file)
    ]
    return _build_warehouse(folder, rows, FILE_ORDER, temp_dir)


def build_warehouse_from_pages(folder: str, temp_dir: Path):
    """Load the crawled pages into staging, the model dimension and the fact table, and return the connection."""
    rows = [
        brute_force.enrich_card(*pair)
        for pair in brute_force.pair_cards_with_details(read_rows(folder, CRAWL_PAGES))
    ]
    return _build_warehouse(folder, rows, PAGE_ORDER, temp_dir)


def _build_warehouse(
    folder: str, rows: list[dict], sort_columns: Sequence[str], temp_dir: Path
):
    numbered_rows = enumerate(
        sorted(rows, key=itemgetter("batch_date", *sort_columns)), _FIRST_SEQ
    )
    path = write_rows(
        temp_dir / "sightings.parquet",
        RAW_LISTINGS,
        (row | {"seq": seq} for seq, row in numbered_rows),
    )
    connection = load_into_duckdb(folder)
    connection.execute(
        f"CREATE OR REPLACE TABLE raw_listings AS FROM read_parquet('{path}')"
    )
    connection.execute(f"CREATE OR REPLACE TABLE stg_listing AS {MERGED_STAGING_SQL}")
    connection.execute(f"CREATE OR REPLACE TABLE dim_model AS {MERGED_MODELS_SQL}")
    connection.execute(f"""
        INSERT INTO fact_listing BY NAME
        SELECT fact_id, run_id, link, model_sk, price_vnd, views
        FROM ({NEW_SNAPSHOT_SQL}) JOIN dim_model ON business_key = model_key
    """)
    return connection
