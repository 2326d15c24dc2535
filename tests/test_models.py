"""Tests for the ML models: holdout accuracy, label leakage, and prediction coverage on edge-case rows."""

import math
from collections import Counter
from hashlib import md5
from statistics import fmean, median

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from forecourt.analytics.location_effects import estimate_location_effects
from forecourt.models import body_style, price, price_cut
from forecourt.models.segments import SEGMENT_CENTRES, assign_segments
from forecourt.queries import estimates, market
from forecourt.queries.common import LATEST_SNAPSHOT_SQL, normalize_text_sql
from forecourt.queries.warehouse import CLEANSED_STAGING_SQL
from forecourt.schemas import FACT, LOCATION, MODEL, STAGING
from forecourt.sources.tables import TableStore, read_table
from tests.support.compare import (
    assert_same_rows,
    load_into_duckdb,
    to_records,
    query_records,
    values,
)
from tests.support.rows import create_df, read_rows

parametrize_datasets = pytest.mark.parametrize(
    "folder", ["large_sample", "odd", "empty"], indirect=True
)


def get_expected_split(link):
    return "test" if md5(link.encode()).hexdigest()[0] in "012" else "train"


def join_with_staging(folder, predictions):
    ads_by_id, predictions = {
        ad["id"]: ad for ad in read_rows(folder, STAGING)
    }, to_records(predictions)
    assert sorted(row["id"] for row in predictions) == sorted(ads_by_id)
    return [ads_by_id[row["id"]] | row for row in predictions]


def filter_by_role(rows, role):
    return [row for row in rows if row["role"] == role]


@parametrize_datasets
def test_price_predictions(spark, folder, large_sample, tmp_path):
    ads = join_with_staging(
        folder, estimates.predict_price(spark, folder, str(tmp_path))
    )
    for ad in ads:
        assert ad["role"] == (
            get_expected_split(ad["link"]) if (ad["price_vnd"] or 0) > 0 else "unpriced"
        )
        assert 0 < ad["predicted_price"] < math.inf

    store = TableStore(spark, str(tmp_path))
    unlabeled_df = read_table(spark, folder, STAGING).drop(
        "price_raw", "price_vnd", "link"
    )
    rescored_df = price.predict(price.load_model(store), unlabeled_df).select(
        "id", "predicted_price"
    )
    assert_same_rows(
        rescored_df,
        [{"id": ad["id"], "predicted_price": ad["predicted_price"]} for ad in ads],
    )
    if folder == large_sample:
        median_price = median(ad["price_vnd"] for ad in filter_by_role(ads, "train"))
        test_ads = filter_by_role(ads, "test")
        error = median(
            abs(math.log(ad["predicted_price"] / ad["price_vnd"])) for ad in test_ads
        )
        baseline_error = median(
            abs(math.log(median_price / ad["price_vnd"])) for ad in test_ads
        )
        assert error < 0.3 * baseline_error
        expected_metrics = {
            "ads": len(test_ads),
            "error": error,
            "baseline_error": baseline_error,
        }
        assert store.note("price_scores") == pytest.approx(expected_metrics, rel=0.01)


@parametrize_datasets
def test_body_style_imputation(spark, folder, large_sample, tmp_path):
    ads = join_with_staging(
        folder, estimates.impute_body_style(spark, folder, str(tmp_path))
    )
    ads = [ad | {"label": (ad["body_style"] or "").lower().strip(" ")} for ad in ads]
    label_counts = Counter(ad["label"] for ad in filter_by_role(ads, "train"))
    for ad in ads:
        assert ad["role"] == (
            get_expected_split(ad["link"]) if ad["label"] else "missing"
        )
        assert ad["predicted_style"] in label_counts
    if folder == large_sample:
        test_ads = filter_by_role(ads, "test")
        error = fmean(ad["predicted_style"] != ad["label"] for ad in test_ads)
        baseline_error = fmean(
            label_counts.most_common(1)[0][0] != ad["label"] for ad in test_ads
        )
        assert error < 0.25 * baseline_error
        expected_metrics = {
            "ads": len(test_ads),
            "error": error,
            "baseline_error": baseline_error,
        }
        assert TableStore(spark, str(tmp_path)).note(
            "body_style_scores"
        ) == pytest.approx(expected_metrics)


@pytest.mark.parametrize(
    "job, table, answer, other_answer",
    [
        (price.price_ads, price.PREDICTED_PRICES, "price_vnd", 1),
        (body_style.impute_styles, body_style.PREDICTED_STYLES, "body_style", "boat"),
    ],
    ids=["price", "body style"],
)
def test_holdout_labels_do_not_leak_into_training(
    spark, odd, store, job, table, answer, other_answer
):
    staging_df = read_table(spark, odd, STAGING)
    is_test = F.md5("link") < "3"

    def train_and_predict(ads_df):
        job(store, ads_df)
        return to_records(
            store.read(table).select("id", col(table.columns[-1]).alias("prediction"))
        )

    relabeled_df = staging_df.withColumn(
        answer, when(is_test, other_answer).otherwise(col(answer))
    )
    assert_same_rows(train_and_predict(relabeled_df), train_and_predict(staging_df))
    assert {
        row["prediction"] for row in train_and_predict(staging_df.filter(is_test))
    } == {None}


def test_price_and_style_models_distinguish_titles_by_last_token(spark, store):
    cars = {"Evoque": (1_500_000_000, "coupe"), "Autobiography": (9_000_000_000, "suv")}
    ads = [
        {
            "id": ad_id,
            "link": str(ad_id),
            "model_name": f"Land Rover Range Rover {ad_id} {name}",
        }
        | {"price_vnd": price_vnd, "body_style": style}
        for ad_id, (name, (price_vnd, style)) in enumerate(list(cars.items()) * 300)
    ]
    assert price.price_ads(store, create_df(spark, STAGING, ads))["error"] < 0.05
    assert body_style.impute_styles(store, create_df(spark, STAGING, ads))["error"] == 0


def test_price_premium_is_relative_to_full_title(spark, store):
    model_rows = [
        {"model_sk": key, "model_name": f"Land Rover Series {key}", "model_year": 2020}
        for key in range(10)
    ]
    fact_rows = [
        {
            "link": str(ad_id),
            "run_id": run_id,
            "model_sk": ad_id % 10,
            "price_vnd": (100 + 10 * is_overpriced) * 2 ** (ad_id % 10),
        }
        for ad_id in range(400)
        for run_id, is_overpriced in ((1, ad_id >= 200), (2, False))
    ]
    assert (
        price_cut.predict_cuts(
            store,
            create_df(spark, FACT, fact_rows),
            create_df(spark, MODEL.table, model_rows),
        )["auc"]
        > 0.95
    )


@parametrize_datasets
def test_price_cut_predictions(spark, folder, large_sample, tmp_path):
    labels_sql = """
        SELECT link, min(price_vnd) < first(price_vnd ORDER BY run_id) AS was_cut,
               min(run_id) = (SELECT max(run_id) FROM fact_listing) AS is_new
        FROM fact_listing WHERE price_vnd > 0 GROUP BY link
    """
    expected = [
        {
            "link": row["link"],
            "was_cut": row["was_cut"],
            "role": "new" if row["is_new"] else get_expected_split(row["link"]),
        }
        for row in query_records(load_into_duckdb(folder), labels_sql)
    ]
    scored_df = estimates.predict_price_cut(spark, folder, str(tmp_path))
    assert_same_rows(scored_df.drop("cut_probability"), expected)
    predictions = to_records(scored_df)
    assert all(0 <= row["cut_probability"] <= 1 for row in predictions)
    if folder == large_sample:
        test_rows = filter_by_role(predictions, "test")
        positive_scores, negative_scores = (
            [row["cut_probability"] for row in test_rows if row["was_cut"] is label]
            for label in (True, False)
        )
        auc = (
            np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1
        ) / 2
        assert auc > 0.65
        reported_metrics = TableStore(spark, str(tmp_path)).note("price_cut_scores")
        assert reported_metrics == pytest.approx({"links": len(test_rows), "auc": auc})


@parametrize_datasets
def test_market_segment_clustering(spark, folder, large_sample, tmp_path):
    features_sql = f"""
        SELECT id, ln(s.price_vnd) AS price, model_year, ln(s.km + 1.0) AS km
        FROM stg_listing s JOIN ({CLEANSED_STAGING_SQL}) USING (id)
        WHERE s.price_vnd > 0 AND s.km >= 0 AND model_year BETWEEN 1950 AND 2030 ORDER BY id
    """
    ads = load_into_duckdb(folder).sql(features_sql).fetchall()
    assignments = values(
        estimates.market_segments(spark, folder, str(tmp_path)), "id", "segment"
    )
    segments = np.array([segment for _, segment in assignments])
    assert [ad_id for ad_id, _ in assignments] == [ad[0] for ad in ads]
    assert len({(*ad[1:], segment) for ad, segment in zip(ads, segments)}) == len(
        {ad[1:] for ad in ads}
    )
    segment_sizes = values(
        TableStore(spark, str(tmp_path)).read(SEGMENT_CENTRES), "segment", "ads"
    )
    assert segment_sizes == sorted(Counter(segments).items()) and set(segments) <= set(
        range(1, 9)
    )
    if folder == large_sample:
        points = np.array(ads)[:, 1:]
        points = (points - points.mean(axis=0)) / points.std(axis=0)
        centroids = np.array(
            [points[segments == segment].mean(axis=0) for segment in range(1, 9)]
        )
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assigned_distances = distances[np.arange(len(points)), segments - 1]
        assert (assigned_distances == distances.min(axis=1)).mean() >= 0.95
        assert assigned_distances.sum() <= 0.4 * (points**2).sum()


@pytest.mark.parametrize(
    "prices, expected", [([7, 7], [1, 1]), ([900, 7, 900, 80], [3, 1, 3, 2])]
)
def test_fewer_distinct_ads_than_segments(spark, prices, expected):
    ads = [
        {"id": ad_id, "price_vnd": price_vnd, "km": 0, "year_raw": "2020"}
        for ad_id, price_vnd in enumerate(prices)
    ]
    assert values(
        assign_segments(create_df(spark, STAGING, ads)), "id", "segment"
    ) == list(enumerate(expected))


@pytest.mark.parametrize("folder", ["sample", "odd", "empty"], indirect=True)
def test_location_effects_match_penalized_least_squares(spark, folder):
    priced_ads_sql = f"""
        SELECT model_sk, min(place) OVER (PARTITION BY {normalize_text_sql("place")}), ln(price_vnd)
        FROM (SELECT *, coalesce(location, 'Unknown') AS place
              FROM ({LATEST_SNAPSHOT_SQL}) LEFT JOIN dim_location USING (location_sk))
        WHERE price_vnd > 0 AND model_sk IS NOT NULL
    """
    ads = load_into_duckdb(folder).sql(priced_ads_sql).fetchall()
    listing_counts = Counter(location for _, location, _ in ads)
    unknowns = [*listing_counts, *{model for model, _, _ in ads}]
    equations = [*ads, *((None, location, 0) for location in listing_counts)]
    design_matrix = np.array(
        [[unknown in equation[:2] for unknown in unknowns] for equation in equations],
        float,
    )
    effects = (
        np.linalg.lstsq(design_matrix, [equation[2] for equation in equations])[0]
        if ads
        else []
    )
    expected = [
        {"location": location, "listings": count, "price_factor": math.exp(effect)}
        for (location, count), effect in zip(listing_counts.items(), effects)
    ]
    assert_same_rows(market.location_price_effects(spark, folder), expected)


def test_iterative_location_solver_matches_direct_solver(spark):
    rows = [
        (1, 1, 100),
        (1, 1, 110),
        (1, 2, 150),
        (2, 2, 900),
        (2, None, 700),
        (3, 3, 50),
    ]
    ads_df = spark.createDataFrame(
        rows, "model_sk bigint, location_sk bigint, price_vnd bigint"
    )
    locations_df = create_df(
        spark,
        LOCATION.table,
        [{"location_sk": key, "location": f"Place {key}"} for key in (1, 2, 3)],
    )
    iterative_df = estimate_location_effects(ads_df, locations_df, max_direct=0)
    assert_same_rows(iterative_df, estimate_location_effects(ads_df, locations_df))
    assert dict(values(iterative_df, "location", "price_factor"))["Place 3"] == 1
