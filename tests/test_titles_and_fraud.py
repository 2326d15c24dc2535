"""Tests for title canonicalization and the fraud review queue. All ads and phone numbers are synthetic."""

import re
from decimal import Decimal
from unicodedata import normalize

import pytest

from forecourt.analytics.fraud import score_fraud_risk
from forecourt.analytics.titles import (
    canonicalize_models,
    aggregate_prices_by_canonical_model,
)
from forecourt.models.price_cut import compute_roc_auc
from forecourt.queries import entities
from forecourt.queries.common import LATEST_SNAPSHOT_SQL
from forecourt.queries.history import LINKED_SIGHTINGS_SQL
from forecourt.schemas import (
    AD_REVIEWS,
    FACT,
    MODEL,
    RAW_LISTINGS,
    STAGING,
    TITLE_LABELS,
)
from forecourt.sources.tables import read_table
from tests.support.compare import load_into_duckdb, to_records, query_records, values
from tests.support.rows import create_df, read_rows, make_sighting

TITLE_CASES = {
    "Toyota Vios 1.5 G": ("Toyota", "Vios", "1.5 G", None),
    "Toyota Vios 1.5 G ": ("Toyota", "Vios", "1.5 G", None),
    " TOYOTA  VIOS 1,5 g": ("Toyota", "Vios", "1.5 G", None),
    "Cần bán xe Toyota Vios 1.5 G - chính chủ": (
        "Toyota",
        "Vios",
        "1.5 G",
        "chính chủ",
    ),
    "Toyota Vios 1.5 G sơn zin": ("Toyota", "Vios", "1.5 G", "sơn zin"),
    "Toyota Land Cruiser 4.6 Black Edition": (
        "Toyota",
        "Land Cruiser",
        "4.6 Black Edition",
        None,
    ),
    "Land Rover Defender 2.0 Black Edition": (
        "Land Rover",
        "Defender",
        "2.0 Black Edition",
        None,
    ),
    "Land Rover Defender 2.0 son zin": ("Land Rover", "Defender", "2.0", "son zin"),
    "Kia Sóc 1.2 Black Edition": ("Kia", "Sóc", "1.2 Black Edition", None),
    "Kia Sóc AT SƠN ZIN": ("Kia", "Sóc", "AT", "SƠN ZIN"),
    normalize("NFD", "kia sóc"): ("Kia", "Sóc", None, None),
    "Mazda 3": ("Mazda", "3", None, None),
    "Mazda": ("Mazda", None, None, None),
    **dict.fromkeys(["", "  ", None], (None, None, None, None)),
}


def test_titles_are_parsed_and_normalized(spark):
    model_rows = [
        {"model_sk": key, "model_name": title} for key, title in enumerate(TITLE_CASES)
    ]
    rows_by_title = {
        row.model_name: row
        for row in canonicalize_models(
            create_df(spark, MODEL.table, model_rows)
        ).collect()
    }
    assert {
        title: (row.make, row.model, row.trim, row.sales_phrase)
        for title, row in rows_by_title.items()
    } == TITLE_CASES
    assert [rows_by_title[title].canonical_sk for title in TITLE_CASES] == [
        0,
        0,
        0,
        0,
        0,
        *range(5, 13),
        None,
        None,
        None,
    ]


def create_model_dimension_df(spark, titles):
    return create_df(
        spark,
        MODEL.table,
        [{"model_sk": key, "model_name": title} for key, title in enumerate(titles)],
    )


def test_canonicalization_ignores_spaces_hyphens_and_years_and_separates_trim_from_model(
    spark,
):
    titles_by_car = {
        ("Toyota", "Vios", "1.5 G"): [
            "Toyota Vios 1.5 G",
            "Toyota Vios 1.5G 2019",
            "Toyota Vios đời 2020 1.5-G",
        ],
        ("Mazda", "CX-5", "2.0"): [
            "Mazda CX-5 2.0",
            "SX 2018 Mazda CX-5 2.0",
            "Mazda CX5 2.0",
            "Mazda CX 5 2.0",
        ],
        ("Mazda", "CX 8", "2.5"): ["Mazda CX 8 2.5"],
        ("Ford", "Ranger", "Wildtrak 2.0 AT"): ["Ford Ranger Wildtrak 2.0 AT"],
        ("Ford", "Ranger", "XLS 2.2 AT"): [
            "Chính chủ cần bán gấp Ford Ranger XLS 2.2AT"
        ],
        ("Peugeot", "2008", "1.2"): ["Peugeot 2008 1.2", "Peugeot 2008 1.2 2021"],
    }
    canonical_df = canonicalize_models(
        create_model_dimension_df(
            spark, [title for titles in titles_by_car.values() for title in titles]
        )
    )
    expected = sorted(
        (title, *car) for car, titles in titles_by_car.items() for title in titles
    )
    assert values(canonical_df, "model_name", "make", "model", "trim") == expected
    assert len(set(values(canonical_df, "canonical_sk"))) == len(titles_by_car)


def test_editor_labels_generalize_to_holdout_titles(spark, large_sample):
    def normalize_name(name):
        return re.sub("[ -]", "", name or "").lower()

    labels_df = read_table(spark, large_sample, TITLE_LABELS)
    holdout_labels = to_records(
        labels_df.filter("label_id % 4 = 0 AND model IS NOT NULL")
    )
    models_df = create_model_dimension_df(
        spark, [row["title"] for row in holdout_labels]
    )
    canonical_df = canonicalize_models(models_df, labels_df.filter("label_id % 4 > 0"))
    pairs = list(zip(holdout_labels, canonical_df.orderBy("model_sk").collect()))
    for columns in (["make", "model"], ["trim"]):
        num_correct = sum(
            all(
                normalize_name(label[column]) == normalize_name(row[column])
                for column in columns
            )
            for label, row in pairs
        )
        assert num_correct > 0.95 * len(pairs)


def test_known_models_match_despite_abbreviated_missing_or_misspelled_names(spark):
    known_models = [
        ("Toyota", "Fortuner"),
        ("Mercedes-Benz", "GLC"),
        ("Mazda", "CX-30"),
        ("Kia", "Sport"),
        ("Fiat", "Sport"),
    ]
    labels = [
        {"title": f"{make} {model}", "make": make, "model": model}
        for make, model in known_models * 3
    ]
    expected = {
        "Toyta Fortner 2.4 G": ("Toyota", "Fortuner", "2.4 G"),
        "Fortuner 2019 2.4 G": ("Toyota", "Fortuner", "2.4 G"),
        "Mer GLC 2.0": ("Mercedes-Benz", "GLC", "2.0"),
        "Mazda CX-3 1.5": ("Mazda", "CX-3", "1.5"),
        "Toy Story 1.0": ("Toy", "Story", "1.0"),
        "Sport Van 1.0": ("Sport", "Van", "1.0"),
    }
    canonical_df = canonicalize_models(
        create_model_dimension_df(spark, expected),
        create_df(spark, TITLE_LABELS, labels),
    )
    assert {
        row.model_name: (row.make, row.model, row.trim)
        for row in canonical_df.collect()
    } == expected


def test_prices_are_aggregated_across_title_variants(spark):
    titles = [
        "Kia K3 1.6 AT",
        "KIA K3 1.6AT chính chủ",
        "Kia K3 1.6 AT ",
        "Kia K3 2.0 AT",
    ]
    model_rows = [
        {"model_sk": key, "model_name": titles[key], "model_year": 2020 + (key == 2)}
        for key in range(4)
    ]
    ads = [(0, 500), (0, None), (1, 400), (1, 301), (2, 700), (3, None), (None, 9)]
    fact_df = create_df(
        spark, FACT, [{"model_sk": key, "price_vnd": price} for key, price in ads]
    )
    report_df = aggregate_prices_by_canonical_model(
        fact_df, canonicalize_models(create_df(spark, MODEL.table, model_rows))
    )
    assert values(report_df, *report_df.columns) == [
        ("Kia", "K3", "1.6 AT", 2020, 2, 4, Decimal("400.33"), 301, 500),
        ("Kia", "K3", "1.6 AT", 2021, 1, 1, 700, 700, 700),
        ("Kia", "K3", "2.0 AT", 2020, 1, 1, None, None, None),
        ("Unknown", "", "", 0, 0, 1, 9, 9, 9),
    ]


def test_only_sales_phrases_are_stripped_from_sample_titles(spark, large_sample):
    """Car names in the sample data have five tokens, the last of which is a code such as ``YTV79``."""
    model_rows = to_records(entities.canonical_models(spark, large_sample))
    name_matches = [
        (re.match(r"(\S+ ){4}[a-z]{3}\d\d", (row["model_name"] or "").lower()), row)
        for row in model_rows
    ]
    is_correct = [
        name_match[0] == row["canonical_name"].lower()
        for name_match, row in name_matches
        if name_match
    ]
    assert len(is_correct) > 0.95 * len(model_rows)
    assert sum(is_correct) > 0.99 * len(is_correct)


@pytest.mark.parametrize("folder", ["odd", "empty"], indirect=True)
def test_canonicalization_preserves_all_dimension_members_and_current_ads(
    spark, folder
):
    expected_keys = sorted((row["model_sk"],) for row in read_rows(folder, MODEL.table))
    assert values(entities.canonical_models(spark, folder), "model_sk") == expected_keys
    report_rows = to_records(entities.price_by_canonical_model(spark, folder))
    assert sum(row["listings"] for row in report_rows) == len(
        query_records(load_into_duckdb(folder), LATEST_SNAPSHOT_SQL)
    )


def test_synthetic_fraud_cases_rank_first_with_expected_reasons(spark):
    def make_ad(link, km, price=500, seller=None, day_num=1):
        car = {
            "model_name": "Vela Sóc",
            "year_raw": "2018",
            "exterior_color": "Đen",
            "interior_color": "Kem",
        }
        contact = {"seller": seller or f"{link} 0001 234 567", "location": "Huế"}
        return make_sighting(
            day_num,
            0,
            link,
            km_raw=str(km),
            price_raw=f"{price} Triệu",
            **car,
            **contact,
        )

    ads = [
        *(
            make_ad(f"honest-{letter}", 60_000 + 5000 * i, 490 + 5 * i)
            for i, letter in enumerate("abcdef")
        ),
        make_ad("bait", 41_000, price=200, seller="Salon X 0002 000 111"),
        make_ad("same-seller-as-bait", 47_000, seller="Salon X 0002 000 111"),
        *(make_ad("clocked", 150_000), make_ad("clocked", 30_000, day_num=2)),
        *(
            make_ad("clocked-bait", 160_000, price=210),
            make_ad("clocked-bait", 20_000, price=210, day_num=2),
        ),
        *(make_ad("original", 99_000), make_ad("copied", 99_000)),
        make_ad("anonymous", 110_000, seller="Anh B"),
    ]
    raw_df = create_df(
        spark, RAW_LISTINGS, [row | {"seq": seq} for seq, row in enumerate(ads)]
    )
    queue = values(
        score_fraud_risk(raw_df, create_df(spark, STAGING, [])),
        "queue_rank",
        "link",
        "reasons",
    )
    assert [entry[1:] for entry in queue] == [
        ("clocked-bait", "bait_price,mileage_rolled_back"),
        ("bait", "bait_price"),
        ("clocked", "mileage_rolled_back"),
        ("copied", "several_sellers,reposted"),
        ("original", "several_sellers,reposted"),
        ("same-seller-as-bait", "seller_record"),
        ("anonymous", "no_phone"),
        *((f"honest-{letter}", "") for letter in "abcdef"),
    ]


@pytest.mark.parametrize("folder", ["odd", "empty"], indirect=True)
def test_every_ad_is_ranked_exactly_once(spark, folder):
    queue = values(
        entities.flag_suspect_ads(spark, folder), "queue_rank", "score", "link"
    )
    links_sql = f"SELECT link FROM ({LINKED_SIGHTINGS_SQL}) UNION SELECT link FROM stg_listing WHERE link != ''"
    assert sorted(entry[2:] for entry in queue) == sorted(
        load_into_duckdb(folder).sql(links_sql).fetchall()
    )
    assert [rank for rank, _, _ in queue] == list(range(1, len(queue) + 1))
    scores = [1, *(score for _, score, _ in queue), 0]
    assert scores == sorted(scores, reverse=True)


def test_training_on_reviews_improves_holdout_auc(spark, large_sample):
    raw_df, staging_df, reviews_df = (
        read_table(spark, large_sample, table)
        for table in (RAW_LISTINGS, STAGING, AD_REVIEWS)
    )
    holdout_df = reviews_df.filter("md5(link) < '4'").selectExpr(
        "link", "verdict = 'fraud' AS is_fraud"
    )
    baseline_auc, trained_auc = (
        compute_roc_auc(
            score_fraud_risk(raw_df, staging_df, train_df).join(holdout_df, "link"),
            "score",
            "is_fraud",
        )
        .first()
        .auc
        for train_df in (reviews_df.limit(0), reviews_df.filter("md5(link) >= '4'"))
    )
    assert trained_auc > baseline_auc + 0.05 > 0.6
