"""Entity resolution: group seller contacts into businesses and ads into physical cars.

Rows that share a match key are linked to the group's minimum id instead of pairwise, so the edge
count stays linear in the row count regardless of group size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from forecourt.functions.text import phone_numbers
from forecourt.operators.components import connected_components
from forecourt.operators.joins import lookup_join
from forecourt.sources.scratch import materialize

KM_TOLERANCE = 1000

_CAR_MATCH_COLUMNS = ("model_name", "year_raw", "exterior_color", "interior_color")


def build_seller_networks(dim_seller: DataFrame) -> DataFrame:
    """Group seller contacts that share a phone number, directly or transitively."""
    contacts = dim_seller.select("seller_sk", phone_numbers("seller").alias("numbers"))
    seller_phones = contacts.selectExpr(
        "seller_sk", "explode_outer(numbers) AS phone"
    ).filter("phone IS NOT NULL")
    shared_phones = materialize(
        seller_phones.groupBy("phone")
        .agg(expr("min(seller_sk) AS first"), expr("count(*) AS users"))
        .filter("users > 1")
    )
    edges = lookup_join(seller_phones, shared_phones, ["phone"], "inner").select(
        "seller_sk", "first"
    )
    vertices = contacts.selectExpr("seller_sk", "size(numbers) AS phones")
    return connected_components(
        vertices, "seller_sk", edges, "network_id", "network_size"
    )


def group_relisted_cars(
    staging: DataFrame, km_tolerance: int = KM_TOLERANCE
) -> DataFrame:
    """Group ads for the same car, including transitive matches.

    Ads with the same title, year and colours match if they have the same seller and mileages within
    ``km_tolerance``, or the same location and equal mileages. Each seller's mileages are bucketed by
    the tolerance. All ads in a bucket match, and adjacent buckets match if the lower one's maximum is
    within the tolerance of the upper one's minimum, which avoids pairwise comparisons.
    """
    non_empty_filter = " AND ".join(f"{name} != ''" for name in _CAR_MATCH_COLUMNS)
    match_rules = f"stack(2, 'seller', seller, km div {km_tolerance + 1}, 'location', location, CAST(km AS bigint))"
    bucket_keys = ["traits", "rule", "step"]
    bucketed_ads = (
        staging.filter(f"km > 0 AND {non_empty_filter}")
        .selectExpr(
            "id", "km", *_CAR_MATCH_COLUMNS, f"{match_rules} AS (rule, party, step)"
        )
        .filter("party != ''")
        .selectExpr(
            "id",
            "km",
            f"struct({', '.join(_CAR_MATCH_COLUMNS)}, party) AS traits",
            "rule",
            "step",
        )
    )
    buckets = materialize(
        bucketed_ads.groupBy(*bucket_keys).agg(
            expr("min(id) AS first"),
            expr("count(*) AS members"),
            expr("min(km) AS low"),
            expr("max(km) AS high"),
        )
    )
    intra_bucket_edges = lookup_join(
        bucketed_ads, buckets.filter("members > 1"), bucket_keys, "inner"
    ).select("id", "first")
    lower = buckets.filter("rule = 'seller'")
    upper = lower.selectExpr(
        "traits", "rule", "step - 1 AS step", "first AS next", "low AS next_low"
    )
    inter_bucket_edges = (
        lower.join(upper, bucket_keys)
        .filter(f"next_low - high <= {km_tolerance}")
        .select("next", "first")
    )
    return connected_components(
        staging.select("id", "link"),
        "id",
        intra_bucket_edges.union(inter_bucket_edges),
        "car_id",
        "ads",
    )
