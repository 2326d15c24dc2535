"""Tests that compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from forecourt.analytics.sketches import DAILY_SKETCHES, estimate_distinct_between
from forecourt.queries import estimates
from forecourt.schemas import BODY_STYLE, FACT, RAW_LISTINGS
from forecourt.sources.tables import TableStore
from tests.support.rows import day, read_rows

pytestmark = pytest.mark.parametrize(
    "folder", ["large_sample", "odd", "empty"], indirect=True
)


def test_distinct_counts_are_within_five_percent(spark, folder, tmp_path):
    values_by_date = defaultdict(lambda: {"link": set(), "seller": set()})
    for row in read_rows(folder, RAW_LISTINGS):
        for column, distinct_values in values_by_date[row["batch_date"]].items():
            distinct_values.add(row[column])

    def get_expected_count(column, end_date, window_days):
        daily_sets = (
            by_column[column]
            for batch_date, by_column in values_by_date.items()
            if 0 <= (end_date - batch_date).days < window_days
        )
        window_values = set().union(*daily_sets) - {None, ""}
        return pytest.approx(len(window_values), rel=0.05, abs=2)

    daily_estimates = estimates.approx_distinct_listings(
        spark, folder, str(tmp_path)
    ).collect()
    assert sorted(row.batch_date for row in daily_estimates) == sorted(values_by_date)
    for batch_date, *counts in daily_estimates:
        assert counts == [
            get_expected_count(column, batch_date, window_days)
            for window_days in (1, 7)
            for column in ("link", "seller")
        ]
    range_estimate_df = estimate_distinct_between(
        TableStore(spark, str(tmp_path)).read(DAILY_SKETCHES), day(2), day(19)
    )
    assert list(range_estimate_df.first()) == [
        get_expected_count("link", day(19), 18),
        get_expected_count("seller", day(19), 18),
    ]


def test_quantiles_are_observed_prices_within_half_percent_rank_error(spark, folder):
    styles = {
        row["body_style_sk"]: row["body_style"]
        for row in read_rows(folder, BODY_STYLE.table)
    }
    prices_by_group = defaultdict(list)
    for row in read_rows(folder, FACT):
        style = styles.get(row["body_style_sk"])
        if row["price_vnd"] is not None:
            prices_by_group[
                row["run_id"], "Unknown" if style is None else style
            ].append(row["price_vnd"])

    for run_id, style, listing_count, *quantiles in estimates.approx_price_quantiles(
        spark, folder
    ).collect():
        prices = sorted(prices_by_group.pop((run_id, style)))
        assert listing_count == len(prices) and quantiles == sorted(quantiles)
        for probability, price in zip((0.1, 0.5, 0.9, 0.99), quantiles):
            ranks = range(
                bisect_left(prices, price) + 1, bisect_right(prices, price) + 1
            )
            assert any(
                abs(rank - probability * listing_count) <= 0.005 * listing_count + 1
                for rank in ranks
            )
    assert not prices_by_group


def test_all_heavy_hitters_are_found_with_counts_within_tolerance(spark, folder):
    rows = read_rows(folder, RAW_LISTINGS)
    exact_counts = Counter(
        (column, row[column])
        for row in rows
        for column in ("link", "seller", "model_name")
        if row[column]
    )
    approx_counts = {
        (column, value): count
        for column, value, count in estimates.approx_heavy_hitters(
            spark, folder
        ).collect()
    }

    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * len(rows)
    } <= approx_counts.keys()
    for key, count in approx_counts.items():
        assert exact_counts[key] >= 0.004 * len(rows)
        assert abs(count - exact_counts[key]) <= 0.001 * len(rows)
