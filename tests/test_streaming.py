"""Tests for the streaming jobs, with out-of-order input and a restart for every batch."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import batched, pairwise
from operator import itemgetter
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from forecourt.plans.runs import get_next_run_id
from forecourt.queries import staging, warehouse
from forecourt.queries.common import RUN_TIME
from forecourt.queries.control import EXECUTIONS_SQL
from forecourt.schemas import (
    CRAWL_PAGES,
    MODEL,
    RAW_LISTINGS,
    REJECTS,
    RUN_EVENTS,
    STAGING,
    Table,
)
from forecourt.sources.files import Folder
from forecourt.sources.raw_csv import stream_feed_files, write_feed_files
from forecourt.sources.tables import TableStore
from forecourt.streaming import loading, market, monitor
from forecourt.streaming.link_state import LinkState
from forecourt.streaming.runner import start_job
from tests.support import brute_force
from tests.support.compare import (
    assert_same_rows,
    load_into_duckdb,
    query_records,
    values,
)
from tests.support.disk import track_rows_scanned
from tests.support.rows import (
    day,
    create_df,
    get_nightly_run_time,
    read_rows,
    make_sighting,
    write_rows,
)

EVENT_ORDER_KEY = itemgetter("batch_date", "seq")


@pytest.fixture
def deliver(spark, store, tmp_path):
    """Return a function that writes rows to the input directory, runs a job to completion, and reopens the store."""
    input_dir = tmp_path / "inbox"

    def run_batch(job, table, rows):
        write_rows(input_dir / f"{len(list(input_dir.glob('*')))}.parquet", table, rows)
        job(
            TableStore(spark, store.root),
            spark.readStream.schema(table.ddl).parquet(str(input_dir)),
        ).awaitTermination()
        return TableStore(spark, store.root)

    return run_batch


def shuffled_thirds(rows):
    rows = Random(5).sample(rows, len(rows))
    return [rows[start::3] for start in range(3)]


def mostly_in_order(sightings):
    rng = Random(6)
    rows = sorted(
        sightings,
        key=lambda row: row["batch_date"].toordinal() + rng.choice([0, 0, 0, 9]),
    )
    return batched(rows, len(rows) // 3 + 1)


def test_streaming_ingest_matches_batch_upsert(spark, odd, store, tmp_path):
    store.adopt(odd)
    ids = dict(values(store.read(STAGING), "link", "id"))
    for rows in shuffled_thirds(read_rows(odd, RAW_LISTINGS)):
        write_feed_files(create_df(spark, RAW_LISTINGS, rows), str(tmp_path / "inbox"))
        store = TableStore(spark, store.root)
        loading.ingest_staging(
            store, stream_feed_files(spark, str(tmp_path / "inbox")), RUN_TIME
        ).awaitTermination()
        previous_ids, ids = ids, dict(values(store.read(STAGING), "link", "id"))
        assert previous_ids.items() <= ids.items() and len(set(ids.values())) == len(
            ids
        )
        assert all(
            ids[link] > max(previous_ids.values())
            for link in ids.keys() - previous_ids.keys()
        )

    conn = load_into_duckdb(odd)
    expected_staging = query_records(
        conn, f"SELECT * EXCLUDE (id) FROM ({staging.MERGED_STAGING_SQL})"
    )
    assert_same_rows(store.read(STAGING).drop("id"), expected_staging)
    expected_rejects = query_records(
        conn, f"SELECT batch_date, seq, reasons FROM ({staging.REJECTED_SQL})"
    )
    assert_same_rows(
        store.read(REJECTS).select("batch_date", "seq", "reasons"), expected_rejects
    )


@pytest.mark.parametrize("huge", [False, True])
def test_cards_join_to_next_detail_fetch_across_midnight(request, odd, deliver, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    pages = read_rows(odd, CRAWL_PAGES)
    late_pages = [
        page
        for page in pages
        if page["page_kind"] == "detail" and page["fetched_at"].hour == 0
    ]
    for rows in ([page for page in pages if page not in late_pages], late_pages):
        store = deliver(loading.extract_listings, CRAWL_PAGES, rows)
    expected = [
        brute_force.enrich_card(card, detail)
        | {"detail_page_id": detail and detail["page_id"]}
        for card, detail in brute_force.pair_cards_with_details(
            pages, brute_force.next_in_ten_minutes
        )
    ]
    assert_same_rows(
        store.read(loading.EXTRACTED_LISTINGS).drop("fetch_hour"), expected
    )


def test_empty_price_band_is_removed(deliver):
    for day_num, price, band in [
        (2, "150 Tr", "<200M"),
        (3, "250 Tr", "200-500M"),
        (1, "2 Tỷ", "200-500M"),
    ]:
        store = deliver(
            market.track_price_bands,
            RAW_LISTINGS,
            [make_sighting(day_num, 1, "a", price_raw=price)],
        )
        assert values(
            store.read(market.LIVE_PRICE_BANDS), "bucket_label", "listings_count"
        ) == [(band, 1)]


def test_state_compaction_removes_superseded_sightings(spark, store):
    state = LinkState(
        market.LATEST_PRICES.table, market.LATEST_PRICES.best, max_appends=2
    )
    for day_num, links in [(1, "ab"), (2, "a"), (3, "a")]:
        batch_df = create_df(
            spark,
            state.table,
            [make_sighting(day_num, 1, link) | {"bucket": 0} for link in links],
        )
        state.record(store, state.moves(store, batch_df))
    assert values(store.read(state.table), "link", "batch_date") == [
        ("a", day(3)),
        ("b", day(1)),
    ]


@pytest.mark.parametrize("split", [shuffled_thirds, mostly_in_order])
def test_price_changes_do_not_depend_on_arrival_order(odd, deliver, split):
    for rows in split(read_rows(odd, RAW_LISTINGS)):
        store = deliver(market.track_price_changes, RAW_LISTINGS, rows)
    priced_sql = f"FROM ({staging.ACCEPTED_SQL}) WHERE price_vnd > 0 AND link != '' ORDER BY link, batch_date, seq"
    expected = [
        (*EVENT_ORDER_KEY(new), new["link"], old["price_vnd"], new["price_vnd"])
        for old, new in pairwise(query_records(load_into_duckdb(odd), priced_sql))
        if old["link"] == new["link"] and old["price_vnd"] != new["price_vnd"]
    ]
    changes_df = market.read_price_changes(store)
    assert values(
        changes_df, "batch_date", "seq", "link", "old_price", "new_price"
    ) == sorted(expected)


def test_late_sighting_retracts_invalidated_price_change(deliver):
    def ingest_and_get_changes(*daily_prices):
        rows = [
            make_sighting(day_num, 1, "a", price_raw=price)
            for day_num, price in daily_prices
        ]
        store = deliver(market.track_price_changes, RAW_LISTINGS, rows)
        return values(market.read_price_changes(store), "batch_date", "direction")

    assert ingest_and_get_changes((2, "500 Tr"), (20, "450 Tr")) == [(day(20), "cut")]
    assert ingest_and_get_changes((12, "450 Tr")) == [(day(12), "cut")]
    assert ingest_and_get_changes((3, "450 Tr"), (1, "400 Tr")) == [
        (day(2), "rise"),
        (day(3), "cut"),
    ]


def test_unchanged_price_sightings_are_scanned_at_most_three_times(spark, deliver):
    unchanged_rows = [
        make_sighting(2, seq, "a", price_raw="500 Tr") for seq in range(2000)
    ]
    price_cut_rows = [
        make_sighting(1, 1, "b", price_raw="500 Tr"),
        make_sighting(3, 1, "b", price_raw="450 Tr"),
    ]
    with track_rows_scanned(spark) as scanned_row_counts:
        store = deliver(
            market.track_price_changes, RAW_LISTINGS, unchanged_rows + price_cut_rows
        )
    assert values(market.read_price_changes(store), "link", "direction") == [
        ("b", "cut")
    ]
    assert 2000 < sum(scanned_row_counts) < 4 * 2000


def test_single_price_batch_is_compared_with_all_earlier_periods(deliver):
    def ingest_and_get_changes(price, *link_days):
        rows = [
            make_sighting(day_num, seq, link, price_raw=price)
            for seq, (link, day_num) in enumerate(link_days)
        ]
        store = deliver(market.track_price_changes, RAW_LISTINGS, rows * 2)
        return values(
            market.read_price_changes(store), "link", "batch_date", "direction"
        )

    assert ingest_and_get_changes(None, ("old", 2)) == []
    assert (
        ingest_and_get_changes(
            "500 Tr",
            ("old", 1),
            ("old", 91),
            ("new", 91),
            ("new", 93),
            (None, 3),
            ("", 4),
        )
        == []
    )
    assert ingest_and_get_changes(
        "450 Tr", ("old", 90), ("old", 92), ("new", 92), (None, 94), ("", 95)
    ) == [
        ("new", day(92), "cut"),
        ("new", day(93), "rise"),
        ("old", day(90), "cut"),
        ("old", day(91), "rise"),
        ("old", day(92), "cut"),
    ]


def test_weekly_activity_is_correct_after_every_batch(odd, deliver):
    ingested = {}
    for rows in shuffled_thirds(read_rows(odd, RAW_LISTINGS)) + [
        [make_sighting(-30, 1, "https://cars.example/xe-0")]
    ]:
        store = deliver(market.track_weekly_activity, RAW_LISTINGS, rows)
        ingested |= {EVENT_ORDER_KEY(row): row for row in rows if row["link"]}
        links_by_group, first_group_by_link = defaultdict(list), {}
        for (batch_date, _), row in sorted(ingested.items()):
            group_key = (
                batch_date - timedelta(days=batch_date.weekday()),
                "Unknown" if row["location"] is None else row["location"],
            )
            links_by_group[group_key].append(row["link"])
            first_group_by_link.setdefault(row["link"], group_key)
        new_ad_counts = Counter(first_group_by_link.values())
        expected = sorted(
            (*group_key, len(links), len(set(links)), new_ad_counts[group_key])
            for group_key, links in links_by_group.items()
        )
        assert (
            values(store.read(market.WEEKLY_ACTIVITY), *market.WEEKLY_ACTIVITY.columns)
            == expected
        )


@pytest.mark.parametrize(
    "job, source, result",
    [
        (loading.ingest_staging, RAW_LISTINGS, STAGING),
        (
            lambda store, stream_df: loading.load_warehouse(store, stream_df, 1),
            STAGING,
            MODEL.table,
        ),
        (loading.extract_listings, CRAWL_PAGES, loading.EXTRACTED_LISTINGS),
        (market.track_price_bands, RAW_LISTINGS, market.LATEST_PRICES.table),
        (market.track_price_changes, RAW_LISTINGS, market.PRICE_STEPS),
        (market.track_weekly_activity, RAW_LISTINGS, market.FIRST_SIGHTINGS.table),
    ],
    ids=[
        "staging",
        "warehouse",
        "extraction",
        "price bands",
        "price changes",
        "weekly activity",
    ],
)
def test_single_row_batch_has_low_write_amplification(
    sample, deliver, job, source, result
):
    rows = read_rows(sample, source)
    store = deliver(job, source, rows)
    existing_files = set(Path(store.root).rglob("*.parquet"))
    late_row = make_sighting(
        1, 10**9, "https://cars.example/late", price_raw="77 Tr", model_name="Vela Sóc"
    )
    deliver(
        job,
        source,
        [
            rows[0]
            | late_row
            | {"id": 10**9, "page_id": 10**9, "page_kind": "detail", "url": "no card's"}
        ],
    )
    rows_written = sum(
        pq.read_metadata(file).num_rows
        for file in set(Path(store.root).rglob("*.parquet")) - existing_files
    )
    assert 0 < rows_written < 0.1 * store.read(result).count()


def test_overdue_steps_do_not_depend_on_arrival_order(odd, deliver):
    events = read_rows(odd, RUN_EVENTS)
    for rows in shuffled_thirds(events):
        store = deliver(monitor.watch_overdue_steps, RUN_EVENTS, rows)
    max_event_time = max(event["event_time"] for event in events)
    steps = [
        (
            step["log_id"],
            step["status"],
            ((step["end_time"] or max_event_time) - step["start_time"])
            // timedelta(seconds=1),
        )
        for step in query_records(load_into_duckdb(odd), EXECUTIONS_SQL)
    ]
    overdue_steps = values(
        store.read(monitor.OVERDUE_STEPS), "log_id", "status", "elapsed_seconds"
    )
    assert overdue_steps == sorted(step for step in steps if step[2] >= 3600)


def test_advancing_event_time_raises_alert_and_late_end_event_clears_it(deliver):
    for log_id, status, minutes, expected in [
        (1, "RUNNING", 0, []),
        (2, "SUCCESS", 60, [(1,)]),
        (1, "FAILED", 59, []),
    ]:
        event = {
            "log_id": log_id,
            "status": status,
            "event_time": get_nightly_run_time(1) + timedelta(minutes=minutes),
        }
        store = deliver(monitor.watch_overdue_steps, RUN_EVENTS, [event])
        assert values(store.read(monitor.OVERDUE_STEPS), "log_id") == expected


@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
def test_batch_is_applied_exactly_once_after_crash(deliver, monkeypatch, published):
    table = Table("numbers", "id bigint")
    original_create_json = Folder.create_json

    def start_copy_job(store, stream_df):
        return start_job(
            store, "copy", stream_df, lambda rows: store.append(table, rows)
        )

    def simulate_crash(*args):
        if published:
            original_create_json(*args)
        raise OSError("made to fail")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made to fail"
    ):
        patch.setattr(Folder, "create_json", simulate_crash)
        deliver(start_copy_job, table, [{"id": 1}])
    assert values(deliver(start_copy_job, table, [{"id": 2}]).read(table), "id") == [
        (1,),
        (2,),
    ]
