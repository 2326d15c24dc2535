"""Queries for sketch-based approximations and ML model predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.analytics import sketches
from forecourt.models import body_style, price, price_cut, segments
from forecourt.queries.common import open_output_store, read_input
from forecourt.schemas import BODY_STYLE, FACT, MODEL, RAW_LISTINGS, STAGING


def approx_distinct_listings(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate distinct ad and seller counts per day and week."""
    store = open_output_store(spark, target)
    store.replace(
        sketches.DAILY_SKETCHES,
        sketches.build_daily_sketches(read_input(spark, folder, RAW_LISTINGS)),
    )
    return sketches.estimate_daily_and_weekly_distinct(
        store.read(sketches.DAILY_SKETCHES)
    )


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate price quantiles per run and body style."""
    return sketches.estimate_price_quantiles(
        read_input(spark, folder, FACT), read_input(spark, folder, BODY_STYLE.table)
    )


def approx_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent links, sellers and titles in the feed, such as pinned ads and large dealers."""
    return sketches.find_heavy_hitters(read_input(spark, folder, RAW_LISTINGS))


def predict_price(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Train and save a price model, then predict a fair asking price for every ad, including unpriced ones."""
    store = open_output_store(spark, target)
    price.price_ads(store, read_input(spark, folder, STAGING))
    return store.read(price.PREDICTED_PRICES).drop("price_vnd")


def impute_body_style(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Train a classifier on titles and details, then predict a body style for every ad, including unlabelled ones."""
    store = open_output_store(spark, target)
    body_style.impute_styles(store, read_input(spark, folder, STAGING))
    return store.read(body_style.PREDICTED_STYLES).drop("label")


def predict_price_cut(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Train a model on each ad's first snapshot to predict the probability of a later price cut."""
    store = open_output_store(spark, target)
    price_cut.predict_cuts(
        store, read_input(spark, folder, FACT), read_input(spark, folder, MODEL.table)
    )
    return store.read(price_cut.CUT_PROBABILITIES)


def market_segments(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Cluster the current ads into eight segments by price, year and mileage, and save the centroids."""
    store = open_output_store(spark, target)
    segments.segment_market(store, read_input(spark, folder, STAGING))
    return store.read(segments.SEGMENTS)
