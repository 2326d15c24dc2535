"""Compare the queries on crawled pages with the brute-force reference implementation."""

from collections import Counter, defaultdict

import pytest

from forecourt.queries import intake
from forecourt.schemas import CRAWL_PAGES, HEADERS
from tests.support import brute_force
from tests.support.compare import assert_same_rows
from tests.support.rows import read_rows

parametrize_datasets = pytest.mark.parametrize(
    "folder", ["sample", "odd", "empty"], indirect=True
)


def read_crawl_pages(folder, page_kind=None):
    return [
        page
        for page in read_rows(folder, CRAWL_PAGES)
        if page_kind in (None, page["page_kind"])
    ]


def get_page_identifiers(page):
    return {"page_id": page["page_id"], "url": page["url"]}


def get_expected_listings(folder):
    return [
        brute_force.enrich_card(*pair)
        for pair in brute_force.pair_cards_with_details(read_crawl_pages(folder))
    ]


@parametrize_datasets
def test_extract_cards(spark, folder):
    expected = [
        card for page in read_crawl_pages(folder) for card in brute_force.cards(page)
    ]
    assert_same_rows(intake.extract_cards(spark, folder), expected)


@parametrize_datasets
def test_extract_notes(spark, folder):
    expected = [
        get_page_identifiers(page) | brute_force.notes(page["html"])
        for page in read_crawl_pages(folder, "detail")
    ]
    assert_same_rows(intake.extract_notes(spark, folder), expected)


@parametrize_datasets
def test_extract_specs(spark, folder):
    expected = [
        get_page_identifiers(page) | {"label": label, "value": value}
        for page in read_crawl_pages(folder, "detail")
        for label, value in brute_force.extract_specs(page["html"]).items()
    ]
    assert_same_rows(intake.extract_specs(spark, folder), expected)


@parametrize_datasets
def test_extract_listings(spark, folder):
    assert_same_rows(
        intake.extract_listings(spark, folder), get_expected_listings(folder)
    )


def test_extract_listings_with_skewed_link_at_simulated_scale(spark, odd, as_if_huge):
    assert_same_rows(intake.extract_listings(spark, odd), get_expected_listings(odd))


@parametrize_datasets
def test_crawl_yield(spark, folder):
    has_detail_by_page = defaultdict(list)
    for card, detail in brute_force.pair_cards_with_details(read_crawl_pages(folder)):
        has_detail_by_page[card["page_id"]].append(bool(detail and detail["html"]))
    expected = [
        get_page_identifiers(page)
        | {"cards": len(brute_force.cards(page))}
        | {
            "written": len(has_detail_by_page[page["page_id"]]),
            "with_detail": sum(has_detail_by_page[page["page_id"]]),
        }
        for page in read_crawl_pages(folder, "list")
    ]
    assert_same_rows(intake.crawl_yield(spark, folder), expected)


@parametrize_datasets
def test_missing_detail_pages(spark, folder):
    fetch_counts = Counter(
        (page["fetched_at"].date(), page["url"])
        for page in read_crawl_pages(folder, "detail")
    )
    sighting_counts = Counter(
        (
            card["batch_date"],
            card["link"],
            "not_fetched" if not detail else "no_specs" if detail["html"] else "failed",
        )
        for card, detail in brute_force.pair_cards_with_details(
            read_crawl_pages(folder)
        )
        if not (detail and brute_force.extract_specs(detail["html"]))
    )
    expected = [
        {
            "batch_date": day,
            "link": link,
            "reason": reason,
            "sightings": count,
            "fetches": fetch_counts[day, link],
        }
        for (day, link, reason), count in sighting_counts.items()
    ]
    assert_same_rows(intake.missing_detail_pages(spark, folder), expected)


@parametrize_datasets
def test_spec_label_drift(spark, folder):
    values_by_day_and_label = defaultdict(list)
    page_counts = Counter()
    for page in read_crawl_pages(folder, "detail"):
        day, specs = page["fetched_at"].date(), brute_force.extract_specs(page["html"])
        page_counts[day] += bool(specs)
        for label, value in specs.items():
            values_by_day_and_label[day, label].append(value)
    expected = [
        {
            "fetch_date": day,
            "label": label,
            "pages": len(values),
            "share": len(values) / page_counts[day],
        }
        | {"distinct_values": len(set(values)), "mapped": label in HEADERS.values()}
        for (day, label), values in values_by_day_and_label.items()
    ]
    assert_same_rows(intake.spec_label_drift(spark, folder), expected)
