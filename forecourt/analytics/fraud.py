"""Build a review queue of ads ranked by fraud risk.

When moderator reviews are available, the score is a fraud probability from a model trained on their verdicts.
Otherwise each signal has a fixed weight, interpreted as the probability that it alone indicates fraud, and signals
are combined as independent evidence (noisy-OR).
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    nullif,
    size,
    year,
)

from forecourt.analytics.entities import group_relisted_cars
from forecourt.analytics.pricing import PEER_GROUP_KEYS, compute_peer_quartiles
from forecourt.functions.parsing import plain_year
from forecourt.functions.text import phone_numbers
from forecourt.models.features import signed_log_sql
from forecourt.models.probability import fit_probability_column
from forecourt.operators.joins import lookup_join, lookup_join_all
from forecourt.operators.numbering import with_row_number
from forecourt.operators.ordering import LINK_KEY, with_link_hash
from forecourt.operators.validation import get_linked_sightings
from forecourt.sources.scratch import materialize


class FraudSignal(NamedTuple):
    """A fraud indicator with its weight and the SQL predicate that triggers it."""

    weight: float
    rule: str


FRAUD_SIGNALS = {
    "bait_price": FraudSignal(0.5, "price_vnd > 0 AND price_vnd < 0.6 * median_price"),
    "mileage_rolled_back": FraudSignal(
        0.5, "km > 0 AND highest_km - km > greatest(1000, 0.05 * highest_km)"
    ),
    "several_sellers": FraudSignal(0.35, "has_several_sellers"),
    "price_collapsed": FraudSignal(
        0.25,
        "price_vnd > 0 AND price_vnd < 0.6 * least(highest_price, median_price * 1.3)",
    ),
    "low_mileage_for_age": FraudSignal(0.2, "age >= 4 AND km > 0 AND km < 1500 * age"),
    "reposted": FraudSignal(0.15, "ads > 1"),
    "no_phone": FraudSignal(0.1, "phones = 0"),
}
# Ads scoring at or above this threshold count as suspect when computing seller risk.
_SUSPECT_SCORE_THRESHOLD = 0.35
# Seller risk is the suspect rate of the seller's other ads, smoothed with a pseudo-count of clean ads.
# It is applied with this weight only once it reaches a minimum set well above the market rate.
_SELLER_WEIGHT = 0.6
_SELLER_CREDIT = 4
_SELLER_MIN_SHARE = 0.15

# Prior strength, in reviews, for smoothing the fraud rate of a seller's other ads towards the market rate.
_MARKET_REVIEWS = 8


def score_fraud_risk(
    raw: DataFrame, staging: DataFrame, reviews: DataFrame | None = None
) -> DataFrame:
    """Return one row per ad with its ``score`` from 0 to 1, ``reasons`` and ``queue_rank``.

    Uses the fixed weights unless ``reviews`` contains both clean and fraud verdicts for these ads.
    """
    ads = materialize(_get_latest_ads(raw, staging))
    relisted_ads = materialize(
        group_relisted_cars(ads)
        .join(ads.select("id", "seller"), "id")
        .filter("ads > 1")
    )
    multi_seller_flags = relisted_ads.groupBy("car_id").agg(
        expr(
            "min(nullif(seller, '')) != max(nullif(seller, '')) AS has_several_sellers"
        )
    )
    enriched = lookup_join_all(
        ads,
        [
            (relisted_ads.select("id", "car_id", "ads"), ["id"]),
            (compute_peer_quartiles(ads), PEER_GROUP_KEYS),
        ],
    )
    clean_probability = " * ".join(
        f"if({signal.rule}, {1 - signal.weight}D, 1D)"
        for signal in FRAUD_SIGNALS.values()
    )
    reasons = ", ".join(
        f"if({signal.rule}, '{name}', NULL)" for name, signal in FRAUD_SIGNALS.items()
    )
    output_columns = ["link", "model_name", "seller", "price_vnd", "km"]
    scored = materialize(
        lookup_join(enriched, multi_seller_flags, ["car_id"]).selectExpr(
            *output_columns,
            "median_price AS peer_price",
            f"1 - {clean_probability} AS score",
            f"concat_ws(',', {reasons}) AS reasons",
        )
    )
    rule_scores = _with_seller_risk(scored)
    final_scores = (
        rule_scores if reviews is None else _with_learned_scores(rule_scores, reviews)
    )
    queue = with_row_number(final_scores, [desc("score"), "link"], "queue_rank")
    return queue.selectExpr("queue_rank", *scored.columns)


def _get_latest_ads(raw: DataFrame, staging: DataFrame) -> DataFrame:
    """Return each link's latest state and maximum price and mileage. The ``id`` is stable only once materialized.

    Prefers the latest sighting with details, if any, because a failed fetch has no information about the car.
    """
    state_columns = [
        "model_name",
        "year_raw",
        "exterior_color",
        "interior_color",
        "seller",
        "location",
        "price_vnd",
        "km",
    ]
    columns = ["link", "batch_date", "seq", *state_columns]
    sightings = (
        get_linked_sightings(raw)
        .select(columns)
        .union(staging.filter("link != ''").select(columns))
    )
    by_link = with_link_hash(sightings).groupBy(*LINK_KEY)
    ads = by_link.agg(
        expr(
            f"max(struct(km IS NOT NULL, batch_date, seq, {', '.join(state_columns)})) AS last"
        ),
        expr("max(price_vnd) AS highest_price"),
        expr("max(km) AS highest_km"),
    )
    flattened = ads.selectExpr(
        "link",
        "highest_price",
        "highest_km",
        "last.batch_date",
        *(f"last.{c}" for c in state_columns),
    )
    return flattened.withColumns(
        {
            "id": monotonically_increasing_id(),
            "age": year("batch_date") - plain_year("year_raw").cast("bigint"),
            "phones": size(phone_numbers("seller")),
        }
    )


def _with_seller_risk(scored: DataFrame) -> DataFrame:
    """Increase each score based on the suspect rate of the same seller's other ads."""
    is_suspect = f"score >= {_SUSPECT_SCORE_THRESHOLD}"
    seller_stats = (
        scored.filter("seller != ''")
        .groupBy("seller")
        .agg(expr("count(*) AS stock"), expr(f"count_if({is_suspect}) AS suspects"))
        .filter("suspects > 0")
    )
    suspect_rate = (
        f"(suspects - CAST({is_suspect} AS int)) / (stock - 1 + {_SELLER_CREDIT})"
    )
    return (
        lookup_join(scored, seller_stats, ["seller"])
        .withColumn(
            "record",
            expr(f"if({suspect_rate} >= {_SELLER_MIN_SHARE}D, {suspect_rate}, 0)"),
        )
        .withColumn(
            "score",
            expr(f"round(1 - (1 - score) * (1 - {_SELLER_WEIGHT}D * record), 6)"),
        )
        .withColumn(
            "reasons",
            expr(
                "concat_ws(',', nullif(reasons, ''), if(record > 0, 'seller_record', NULL))"
            ),
        )
    )


def _with_learned_scores(scored: DataFrame, reviews: DataFrame) -> DataFrame:
    """Score ads with a model trained on the signals, the discount, and leave-one-out fraud rates per contact and phone.

    A link's label is its latest clean or fraud verdict. It is excluded from that link's features to avoid target leakage.
    """
    reviews_by_link = reviews.filter("verdict IN ('clean', 'fraud')").groupBy("link")
    verdicts = reviews_by_link.agg(
        expr("max_by(verdict = 'fraud', review_id) AS is_fraud")
    )
    seller_keys = {
        "contact": nullif("seller", lit("")),
        "phone": array_min(phone_numbers("seller")),
    }
    ads = materialize(scored.join(verdicts, "link", "left").withColumns(seller_keys))
    fraud_count, reviewed_count = ads.selectExpr(
        "count_if(is_fraud)", "count(is_fraud)"
    ).first()
    if not 0 < fraud_count < reviewed_count:
        return ads

    features = {
        name: f"sign(find_in_set('{name}', reasons))"
        for name in (*FRAUD_SIGNALS, "seller_record")
    }
    features["discount"] = signed_log_sql(
        "greatest(ln(peer_price) - ln(price_vnd) - 0.1D, 0)", 0.1
    )
    lookups = []
    base_rate = fraud_count / reviewed_count
    for key in seller_keys:
        totals = expr(f"count_if(is_fraud) AS {key}_frauds"), expr(
            f"count(is_fraud) AS {key}_reviews"
        )
        lookups.append((ads.groupBy(key).agg(*totals), [key]))
        other_frauds = (
            f"{key}_frauds - if(is_fraud, 1, 0) + {_MARKET_REVIEWS * base_rate}D"
        )
        other_reviews = (
            f"{key}_reviews - if(is_fraud IS NULL, 0, 1) + {_MARKET_REVIEWS}"
        )
        features[f"{key}_rate"] = (
            f"coalesce(({other_frauds}) / ({other_reviews}), {base_rate}D)"
        )
    features_df = materialize(
        lookup_join_all(ads, lookups).withColumns(
            {name: expr(sql) for name, sql in features.items()}
        )
    )
    probability = fit_probability_column(
        features_df.filter("is_fraud IS NOT NULL"),
        list(features),
        "is_fraud",
        reviewed_count,
    )
    verdict_reason = f"if(greatest(contact_rate, phone_rate) > {2 * base_rate}D, 'seller_verdicts', NULL)"
    reasons = expr(f"concat_ws(',', nullif(reasons, ''), {verdict_reason})")
    return features_df.withColumns(
        {"score": F.round(probability, 6), "reasons": reasons}
    )
