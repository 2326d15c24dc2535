"""Entity resolution queries for sellers, cars and models, plus fraud scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.analytics import entities, titles
from forecourt.analytics.fraud import score_fraud_risk
from forecourt.queries.common import read_labels, read_input, read_latest_snapshot
from forecourt.schemas import (
    AD_REVIEWS,
    MODEL,
    RAW_LISTINGS,
    SELLER,
    STAGING,
    TITLE_LABELS,
)

SELLER_NETWORKS_SQL = """
WITH RECURSIVE stretches AS (
    SELECT seller_sk, unnest(regexp_extract_all(seller, '[0-9](?:[ .-]?[0-9])*')) AS stretch FROM dim_seller),
phones AS (
    SELECT DISTINCT seller_sk, regexp_replace(stretch, '[^0-9]', '', 'g') AS phone FROM stretches
    WHERE regexp_full_match(phone, '0[0-9]{9}')),
reach (seller_sk, other) AS (
    SELECT seller_sk, seller_sk FROM dim_seller
    UNION
    SELECT r.seller_sk, b.seller_sk
    FROM reach r JOIN phones a ON a.seller_sk = r.other JOIN phones b ON a.phone = b.phone)
SELECT seller_sk, CAST((SELECT count(*) FROM phones p WHERE p.seller_sk = r.seller_sk) AS INT) AS phones,
       min(other) AS network_id, count(*) AS network_size
FROM reach r GROUP BY seller_sk
"""


def seller_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Group seller contacts into businesses by shared phone numbers."""
    return entities.build_seller_networks(read_input(spark, folder, SELLER.table))


RELISTED_CARS_SQL = """
WITH RECURSIVE ads AS (
    SELECT * FROM stg_listing
    WHERE km > 0 AND model_name != '' AND year_raw != '' AND exterior_color != '' AND interior_color != ''),
matches AS (
    SELECT a.id, b.id AS other
    FROM ads a JOIN ads b USING (model_name, year_raw, exterior_color, interior_color)
    WHERE (a.seller = b.seller AND a.seller != '' AND abs(a.km - b.km) <= 1000)
       OR (a.location = b.location AND a.location != '' AND a.km = b.km)),
reach (id, other) AS (
    SELECT id, id FROM stg_listing
    UNION
    SELECT r.id, m.other FROM reach r JOIN matches m ON m.id = r.other)
SELECT id, link, min(other) AS car_id, count(*) AS ads FROM stg_listing JOIN reach USING (id) GROUP BY id, link
"""


def relisted_cars(spark: SparkSession, folder: str) -> DataFrame:
    """Group reposted ads by physical car, so that each car can be counted once."""
    return entities.group_relisted_cars(read_input(spark, folder, STAGING))


def canonical_models(spark: SparkSession, folder: str) -> DataFrame:
    """Map each ad title to a canonical make, model and trim, ignoring spelling variants, years and marketing text.

    If the folder contains ``title_labels``, the makes and models labelled there by editors are matched first.
    """
    return titles.canonicalize_models(
        read_input(spark, folder, MODEL.table), read_labels(spark, folder, TITLE_LABELS)
    )


def price_by_canonical_model(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate current listings and prices by canonical make, model, trim and year."""
    snapshot_df = read_latest_snapshot(spark, folder)
    return titles.aggregate_prices_by_canonical_model(
        snapshot_df, canonical_models(spark, folder)
    )


def flag_suspect_ads(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all ads by fraud risk, using price, mileage, reposting and seller behaviour signals.

    If the folder contains ``ad_reviews``, the signal weights are learned from the moderators' labels.
    """
    raw_df = read_input(spark, folder, RAW_LISTINGS)
    staging_df = read_input(spark, folder, STAGING)
    return score_fraud_risk(raw_df, staging_df, read_labels(spark, folder, AD_REVIEWS))
