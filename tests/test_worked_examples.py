"""Test report queries against small, hand-computed examples on both sides of each rule's boundary. Phone numbers are fictitious."""

import pytest

from forecourt.queries import entities, history, market, quality, staging
from forecourt.schemas import FACT, LOCATION, MODEL, RAW_LISTINGS, SELLER, STAGING
from tests.support.compare import values
from tests.support.rows import day, make_sighting, write_tables

MILLION = 10**6
BASE_CAR_FIELDS = {
    "model_name": "Vela Sóc",
    "year_raw": "2020",
    "exterior_color": "Đen",
    "interior_color": "Kem",
}


@pytest.fixture
def result_of(spark, tmp_path):
    """Return a helper that runs a query on the given tables and returns the selected columns as sorted rows."""
    return lambda query, tables, *columns: values(
        query(spark, write_tables(tmp_path, tables)), *columns
    )


def make_records(column_names, *rows):
    return [dict(zip(column_names.split(), row)) for row in rows]


def test_change_feed_skips_stale_and_unchanged_records(result_of):
    staging_rows = [make_sighting(2, 5, "a", location="Huế") | {"id": 1}]
    raw_rows = [
        *(
            make_sighting(1, 9, "a", location="Vinh"),
            make_sighting(2, 5, "a", location="Vinh"),
        ),
        *(
            make_sighting(3, 1, "a", location="Vinh"),
            make_sighting(3, 2, "a", location="Huế"),
        ),
        *(
            make_sighting(4, 1, "a", location="huế", km_raw="0"),
            make_sighting(4, 2, "a", posted_raw="31/2/2024"),
        ),
        *(make_sighting(4, 3, "b"), make_sighting(5, 1, "b")),
    ]
    tables = {STAGING: staging_rows, RAW_LISTINGS: raw_rows}
    columns = ("link", "batch_date", "seq", "action", "changed_columns")
    expected = [
        ("a", day(4), 1, "update", "km,location"),
        ("b", day(4), 3, "insert", ""),
    ]
    assert result_of(staging.staging_change_feed, tables, *columns) == expected


def test_comparables_returns_five_nearest_by_mileage_with_ties_broken_by_lower_id(
    result_of,
):
    km_by_id = {1: 100, 2: 130, 3: 70, 4: 100, 5: 110, 6: 90, 7: 0, 8: 70, 9: -1}
    listings = [
        BASE_CAR_FIELDS | {"id": listing_id, "km": km, "price_vnd": 10 * listing_id}
        for listing_id, km in km_by_id.items()
    ]
    listings += [
        listings[0] | {"id": 10, "price_vnd": 0},
        listings[0] | {"id": 11, "year_raw": "2021"},
    ]
    actual = result_of(
        market.comparable_listings,
        {STAGING: listings},
        "id",
        "rank_no",
        "other_id",
        "km_gap",
        "price_gap",
    )
    assert actual[:5] == [
        (1, 1, 4, 0, 30),
        (1, 2, 5, 10, 40),
        (1, 3, 6, 10, 50),
        (1, 4, 2, 30, 10),
        (1, 5, 3, 30, 20),
    ]
    assert [row[0] for row in actual] == sorted([*range(1, 9)] * 5)


def test_relisted_cars_are_matched_transitively_within_1000_km(result_of):
    listings = make_records(
        "id seller location km",
        *[
            (1, "An", "Huế", 5000),
            (2, "An", "", 6000),
            (3, "An", "Vinh", 7000),
            (4, "An", "", 8001),
        ],
        *[
            (5, "Bo", "Vinh", 7000),
            (6, "Cu", "Huế", 5001),
            (7, "", "", 6000),
            (8, "Du", "Huế", 0),
            (9, "Du", "Huế", 0),
        ],
    )
    actual = result_of(
        entities.relisted_cars,
        {STAGING: [BASE_CAR_FIELDS | listing for listing in listings]},
        "id",
        "car_id",
        "ads",
    )
    assert actual == [
        (
            (listing_id, 1, 4)
            if listing_id in (1, 2, 3, 5)
            else (listing_id, listing_id, 1)
        )
        for listing_id in range(1, 10)
    ]


def test_sellers_are_linked_transitively_by_shared_ten_digit_phone_numbers(result_of):
    contacts = [
        "0001 111 111",
        "0001.111.111 / 0002-222-222",
        "0002222222, 0002222222",
        "00022222220",
        "0001  111 111",
    ]
    sellers = make_records("seller_sk seller", *enumerate([*contacts, None], 1))
    columns = ("seller_sk", "phones", "network_id", "network_size")
    expected = [
        (1, 1, 1, 3),
        (2, 2, 1, 3),
        (3, 1, 1, 3),
        (4, 0, 4, 1),
        (5, 0, 5, 1),
        (6, 0, 6, 1),
    ]
    assert (
        result_of(entities.seller_networks, {SELLER.table: sellers}, *columns)
        == expected
    )


def test_listing_ends_only_when_unseen_for_more_than_seven_days(result_of):
    days_by_link = {
        "ended": (11, 12),
        "maybe": (12, 13),
        "ended later": (1, 5),
        "live": (1, 20),
    }
    raw_rows = [
        make_sighting(batch_day, seq, link, price_raw="100 Tr")
        for seq, link in enumerate(days_by_link)
        for batch_day in days_by_link[link]
    ]
    actual = result_of(
        history.listing_survival,
        {RAW_LISTINGS: raw_rows},
        "days_listed",
        "at_risk",
        "ended",
        "survival",
    )
    assert [row[:3] for row in actual] == [(2, 4, 1), (5, 2, 1), (20, 1, 0)]
    assert [row[3] for row in actual] == pytest.approx([3 / 4, 3 / 8, 3 / 8])


def test_listing_spell_splits_only_when_gap_exceeds_seven_days(result_of):
    prices = [(1, 1, "Liên hệ"), (1, 2, "500 Tr"), (8, 1, "450 Tr"), (16, 1, "")]
    raw_rows = [
        make_sighting(batch_day, seq, "a", price_raw=price)
        for batch_day, seq, price in prices
    ]
    columns = (
        "first_seen",
        "days_listed",
        "sightings",
        "days_seen",
        "first_price",
        "last_price",
    )
    expected = [
        (day(1), 8, 3, 2, 500 * MILLION, 450 * MILLION),
        (day(16), 1, 1, 1, None, None),
    ]
    assert (
        result_of(history.listing_spells, {RAW_LISTINGS: raw_rows}, *columns)
        == expected
    )


def test_price_history_spans_missing_runs_and_starts_new_period_when_price_reverts(
    result_of,
):
    price_by_run = {1: 500, 3: 500, 4: None, 5: None, 6: 500}
    fact_rows = make_records(
        "link run_id price_vnd",
        ("b", 2, 500),
        *(("a", *item) for item in price_by_run.items()),
    )
    columns = (
        "link",
        "first_run",
        "last_run",
        "snapshots",
        "price_vnd",
        "previous_price",
        "is_last",
    )
    assert result_of(history.price_history, {FACT: fact_rows}, *columns) == [
        ("a", 1, 3, 2, 500, None, False),
        ("a", 4, 5, 2, None, 500, False),
        ("a", 6, 6, 1, 500, None, True),
        ("b", 2, 2, 1, 500, None, True),
    ]


def test_view_growth_skips_null_counts_and_treats_resets_as_zero_gain(result_of):
    view_counts = [(1, 1, 10), (2, 1, None), (3, 2, 25), (4, 2, 25), (5, 9, 3)]
    fact_rows = [
        row | {"link": "a"}
        for row in make_records("run_id location_sk views", *view_counts)
    ]
    tables = {
        FACT: fact_rows,
        LOCATION.table: make_records("location_sk location", (1, "hue"), (2, "Huế")),
    }
    actual = result_of(
        history.view_growth,
        tables,
        "run_id",
        "location",
        "compared",
        "resets",
        "views_gained",
    )
    expected_before_reset = [
        (1, "Huế", 0, 0, 0),
        (2, "Huế", 0, 0, 0),
        (3, "Huế", 1, 0, 15),
        (4, "Huế", 1, 0, 0),
    ]
    assert actual == [*expected_before_reset, (5, "Unknown", 1, 1, 0)]


def test_price_index_ignores_listings_unmatched_between_runs(result_of):
    fact_rows = make_records(
        "run_id link price_vnd",
        (1, "a", 100),
        (1, "b", 100),
        (4, "a", 50),
        (4, "b", 800),
        (4, "c", 9),
    )
    fact_rows += make_records("run_id link price_vnd", (5, "a", 0), (5, "d", 7))
    actual = result_of(
        history.matched_price_index,
        {FACT: fact_rows},
        "run_id",
        "matched",
        "cuts",
        "rises",
        "price_index",
    )
    assert [(*row[:4], round(row[4], 6)) for row in actual] == [
        (1, 0, 0, 0, 100),
        (4, 2, 1, 1, 200),
        (5, 0, 0, 0, 200),
    ]


def test_price_equal_to_iqr_bound_is_not_an_outlier(result_of):
    prices = [69, 70, 100, 110, 110, 110, 120, 150, 151]
    listings = [
        BASE_CAR_FIELDS | {"id": listing_id, "price_vnd": price}
        for listing_id, price in enumerate(prices)
    ]
    actual = result_of(
        market.price_outliers,
        {STAGING: listings},
        "price_vnd",
        "q1_price",
        "q3_price",
        "side",
    )
    assert actual == [(69, 100, 120, "low"), (151, 100, 120, "high")]


def test_find_orphans_ignores_null_keys_and_flags_keys_from_other_dimensions(result_of):
    fact_rows = make_records(
        "fact_id model_sk location_sk seller_sk",
        (1, 1, 2, None),
        (2, 2, 1, None),
        (3, None, None, 0),
    )
    tables = {
        FACT: fact_rows,
        MODEL.table: [{"model_sk": 1}],
        LOCATION.table: [{"location_sk": 2}],
    }
    expected = [("location", 2, 1), ("model", 2, 2), ("seller", 3, 0)]
    assert (
        result_of(quality.find_orphans, tables, "dimension", "fact_id", "sk")
        == expected
    )
