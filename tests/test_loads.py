"""Tests for load step guarantees: idempotency, size limits and key assignment."""

from pathlib import Path
from random import Random

from pyspark.sql.functions import col, expr, input_file_name, lit, regexp_extract
from forecourt.operators.validation import validate
from forecourt.plans import runs
from forecourt.plans.backfill import backfill
from forecourt.queries.staging import ACCEPTED_SQL, MERGED_STAGING_SQL, load_staging_day
from forecourt.schemas import (
    FACT,
    MAX_CHARS,
    RAW_LISTINGS,
    REJECTS,
    STAGING,
    Table,
)
from forecourt.sources.raw_csv import read_raw_csv, write_raw_csv
from forecourt.sources.tables import read_table
from forecourt.sources.upserts import apply_changes
from tests.support.compare import assert_same_rows, to_records, values
from tests.support.disk import track_shuffle_bytes
from tests.support.rows import day, create_df, get_nightly_run_time, make_sighting


def snapshot_tables(store, tables):
    return {table: to_records(store.read(table)) for table in tables}


def assert_unchanged(store, snapshot):
    for table, rows in snapshot.items():
        assert_same_rows(store.read(table), rows)


def test_length_limits_are_inclusive(spark):
    max_length_values = {name: "ồ" * limit for name, limit in MAX_CHARS.items()} | {
        "seller": "ồ" * 21_845
    }
    max_length_values["posted_raw"] = "5/3/2024".ljust(MAX_CHARS["posted_raw"])
    valid_row = make_sighting(1, 0, "") | max_length_values
    rows = [
        valid_row,
        *(
            valid_row | {"seq": 1, name: text + " "}
            for name, text in max_length_values.items()
        ),
    ]
    assert values(validate(create_df(spark, RAW_LISTINGS, rows)), "seq", "reasons") == [
        (0, ""),
        *[(1, "too_long")] * 18,
    ]


def test_all_reject_reasons_are_listed_in_order(spark):
    row = make_sighting(
        1,
        1,
        "",
        price_raw="9" * 20 + " tr",
        km_raw="9" * 51,
        views_raw="2147483648",
        posted_raw="hôm qua",
    )
    reasons = "too_long,price_overflow,km_overflow,views_overflow,bad_date"
    assert values(validate(create_df(spark, RAW_LISTINGS, [row])), "reasons") == [
        (reasons,)
    ]


def test_reloading_day_does_not_duplicate_archived_rows(spark, odd, store):
    for _ in range(2):
        load_staging_day(spark, odd, store.root)
    assert (
        read_raw_csv(spark, f"{store.root}/feed").count()
        == read_table(spark, odd, RAW_LISTINGS).count()
    )


def test_small_upserts_are_appended_until_compaction_threshold(
    spark, store, monkeypatch
):
    monkeypatch.setattr("forecourt.sources.upserts.MAX_APPENDS", 2)
    table = Table("keyed", "id bigint, value bigint", key="id")
    store.replace(table, spark.range(9000).selectExpr("id", "0 AS value"))
    for value, (key, expected_appends) in enumerate([(1, 1), (1, 2), (-1, 0)], 1):
        apply_changes(
            store,
            table,
            spark.range(key, key + 1, numPartitions=1).withColumn("value", lit(value)),
        )
        assert store.folder_count(table.changes) == expected_appends
        assert values(store.read(table).filter(col("id") == key), "value") == [(value,)]
    assert values(store.read(table).groupBy("value").count(), "value", "count") == [
        (0, 8999),
        (2, 1),
        (3, 1),
    ]


def test_backfill_limits_links_and_runs_per_task(spark, store, monkeypatch):
    monkeypatch.setattr("forecourt.plans.backfill._LINKS_PER_TASK", 100, raising=False)
    rows = [make_sighting(1, seq, f"ad {seq}") for seq in range(299)] + [
        make_sighting(day_number, 299, "pinned") for day_number in range(1, 17)
    ]
    backfill(store, create_df(spark, RAW_LISTINGS, rows), get_nightly_run_time(1))

    fact_df = store.read(FACT).withColumn(
        "task", regexp_extract(input_file_name(), r"part-(\d+)", 1)
    )
    links = sorted({row["link"] for row in rows})
    assert values(fact_df, "run_id", "link") == [
        (run_id, link) for run_id in range(1, 17) for link in links
    ]
    task_counts_df = fact_df.groupBy("task").agg(
        expr("count(DISTINCT run_id) AS runs"), expr("count(DISTINCT link) AS links")
    )
    assert all(
        run_count <= 7 and link_count < 130
        for run_count, link_count in values(task_counts_df, "runs", "links")
    )


def test_backfill_shuffles_text_of_latest_daily_records_once(spark, store):
    texts = [Random(seq).randbytes(120).hex() for seq in range(6000)]
    rows = [
        make_sighting(1, seq, str(seq % 3000), type_year=text)
        for seq, text in enumerate(texts)
    ]
    with track_shuffle_bytes(spark) as shuffle_bytes:
        backfill(store, create_df(spark, RAW_LISTINGS, rows), get_nightly_run_time(1))
    assert values(store.read(STAGING), "id", "type_year") == list(
        enumerate(texts[3000:], 1)
    )
    assert 0 < sum(shuffle_bytes) < sum(map(len, texts))


def test_backfill_handles_missing_links_duplicates_and_fully_rejected_day(spark, store):
    missing_link_rows = [
        make_sighting(2, 1, None, views_raw="1"),
        make_sighting(2, 3, "N/A", views_raw="2", seller=None),
    ]
    rows = [
        make_sighting(1, 1, "a", posted_raw="31/2/2024"),
        *missing_link_rows,
        make_sighting(2, 2, "a"),
        make_sighting(3, 1, "a"),
    ]
    report_df = backfill(
        store, create_df(spark, RAW_LISTINGS, rows * 2), get_nightly_run_time(1)
    )

    assert values(report_df, "run_id", "fact_rows", "views_sum", "sellers") == [
        (1, 0, 0, 0),
        (2, 2, 2, 1),
        (3, 2, 2, 1),
    ]
    assert values(store.read(STAGING), "id", "link", "batch_date", "seq") == [
        (1, "", day(2), 3),
        (2, "a", day(3), 1),
    ]
    assert values(store.read(FACT), "fact_id", "link") == [
        (4, ""),
        (5, "a"),
        (7, ""),
        (8, "a"),
    ]
    assert values(store.read(REJECTS), "batch_date", "link", "reasons") == [
        (day(1), "a", "bad_date")
    ]
