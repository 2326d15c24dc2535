"""End-to-end tests for the daily run, including restart after a failure."""

import pytest

from forecourt.operators.run_log import build_run_log
from forecourt.plans import daily
from forecourt.plans.backfill import backfill_from_files
from forecourt.plans.daily import DailyRun, get_unused_run_id
from forecourt.plans.raw_layer import read_raw_history
from forecourt.queries.common import RUN_TIME
from forecourt.queries.staging import load_staging
from forecourt.queries.warehouse import backfill_warehouse, run_daily_etl
from forecourt.schemas import CRAWL_PAGES, FACT, STAGING
from forecourt.sources.control_log import ControlLog
from forecourt.sources.tables import TableStore, read_table
from tests.support.compare import (
    assert_same_rows,
    replace_key_with_rank,
    query_records,
    values,
)
from tests.support.rows import day
from tests.support.sql_warehouse import build_warehouse_from_files

parametrize_datasets = pytest.mark.parametrize(
    "folder", ["sample", "odd", "empty"], indirect=True
)


def read_control_rows(spark, root, *columns):
    return [
        row[1:]
        for row in values(
            build_run_log(ControlLog(spark, root).events()), "log_id", *columns
        )
    ]


@parametrize_datasets
def test_load_staging_from_files_matches_reference(spark, folder, tmp_path):
    staging_df = load_staging(spark, folder)
    expected = query_records(
        build_warehouse_from_files(folder, tmp_path),
        "SELECT * EXCLUDE (seq) FROM stg_listing",
    )
    assert_same_rows(
        replace_key_with_rank(staging_df, "id"), replace_key_with_rank(expected, "id")
    )
    assert set(values(read_table(spark, folder, STAGING), "id", "link")) <= set(
        values(staging_df, "id", "link")
    )


def test_resumed_extraction_does_not_duplicate_raw_rows(spark, odd, store, monkeypatch):
    pages_df = read_table(spark, odd, CRAWL_PAGES)
    original_extract = daily.extract_to_raw_store

    def extract_and_fail(*args):
        original_extract(*args)
        raise OSError("made to fail")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(daily, "extract_to_raw_store", extract_and_fail)
        DailyRun(store, 1, RUN_TIME).from_pages(pages_df)
    written_count = read_raw_history(spark, store.root).count()
    assert DailyRun(store, 1, RUN_TIME).from_pages(pages_df)["extract"] == written_count
    assert read_raw_history(spark, store.root).count() == written_count


def test_backfill_without_raw_history_fails_and_leaves_facts_unchanged(
    spark, odd, store
):
    store.adopt(odd)
    with pytest.raises(FileNotFoundError, match="no raw history"):
        backfill_warehouse(spark, store.root, store.root)
    with pytest.raises(FileNotFoundError, match="no raw history"):
        backfill_from_files(store, RUN_TIME)
    assert_same_rows(
        TableStore(spark, store.root).read(FACT), read_table(spark, odd, FACT)
    )
