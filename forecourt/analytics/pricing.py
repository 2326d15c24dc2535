"""Peer-group price comparisons and depreciation estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from forecourt.functions.parsing import plain_year
from forecourt.operators.joins import lookup_join
from forecourt.operators.ordering import exact_quantiles, with_running_aggregate
from forecourt.session import get_max_group_rows

PEER_GROUP_KEYS = ["model_name", "year_raw"]
MAX_AGE = 50
MIN_PEERS = 5


def _filter_comparable_ads(staging: DataFrame) -> DataFrame:
    return staging.filter("price_vnd > 0 AND model_name != '' AND year_raw != ''")


def estimate_depreciation_by_make(staging: DataFrame) -> DataFrame:
    """Estimate the annual value retention factor and new-car price for each make.

    Both come from a least-squares regression of log price on age.
    """
    return (
        staging.withColumn("model_year", plain_year("year_raw"))
        .selectExpr(
            "lower(substring_index(ltrim(model_name), ' ', 1)) AS make",
            "year(posted_date) - CAST(model_year AS bigint) AS age",
            "price_vnd",
        )
        .filter(f"price_vnd > 0 AND make != '' AND age BETWEEN 0 AND {MAX_AGE}")
        .groupBy("make")
        .agg(
            expr("count(*) AS listings"),
            expr("exp(regr_slope(ln(price_vnd), age)) AS yearly_factor"),
            expr("exp(regr_intercept(ln(price_vnd), age)) AS new_price"),
            expr("min(age) < max(age) AS has_slope"),
        )
        .filter("has_slope")
        .drop("has_slope")
    )


def compute_peer_quartiles(staging: DataFrame) -> DataFrame:
    """Compute exact price quartiles for each title and year with at least ``MIN_PEERS`` ads."""
    prices = _filter_comparable_ads(staging).select(*PEER_GROUP_KEYS, "price_vnd")
    quartiles = exact_quantiles(
        prices,
        PEER_GROUP_KEYS,
        "price_vnd",
        {"q1_price": 25, "median_price": 50, "q3_price": 75},
    )
    return quartiles.filter(f"count >= {MIN_PEERS}").drop("count")


def find_price_outliers(staging: DataFrame) -> DataFrame:
    """Return ads priced more than 1.5 interquartile ranges outside their peer group's quartiles."""
    margin = "1.5 * CAST(q3_price - q1_price AS decimal(19,0))"
    side = f"CASE WHEN q1_price - price_vnd > {margin} THEN 'low' WHEN price_vnd - q3_price > {margin} THEN 'high' END"
    ads = _filter_comparable_ads(staging).select(
        "id", "link", "price_vnd", *PEER_GROUP_KEYS
    )
    return (
        lookup_join(ads, compute_peer_quartiles(staging), PEER_GROUP_KEYS, "inner")
        .selectExpr(
            "id", "link", "price_vnd", "q1_price", "q3_price", f"{side} AS side"
        )
        .filter("side IS NOT NULL")
    )


def find_comparable_listings(staging: DataFrame, k: int = 5) -> DataFrame:
    """Find each ad's ``k`` nearest peers by mileage, breaking ties by lowest id.

    Avoids a pairwise self-join. Peers with the same mileage share one candidate list, drawn from the
    lowest ids at the nearest mileages on either side, and each ad then excludes itself.
    """
    mileage_keys = [*PEER_GROUP_KEYS, "km"]
    ads = (
        _filter_comparable_ads(staging)
        .filter("km >= 0")
        .selectExpr(*PEER_GROUP_KEYS, "CAST(km AS bigint) AS km", "id", "price_vnd")
    )
    mileage_groups = (
        ads.selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY {', '.join(mileage_keys)} ORDER BY id) AS place",
        )
        .filter(f"place <= {k + 1}")
        .groupBy(*mileage_keys)
        .agg(expr("collect_list(struct(km, id, price_vnd)) AS lowest"))
    )
    sorted_by_gap = "sort_array(transform(flatten(nearby), ad -> struct(abs(ad.km - km) AS km_gap, ad.id, ad.price_vnd)))"
    candidates = _with_nearby_values(mileage_groups, "lowest", k).selectExpr(
        *mileage_keys, f"slice({sorted_by_gap}, 1, {k + 1}) AS closest"
    )
    nearest_peers = f"slice(filter(closest, ad -> ad.id != id), 1, {k})"
    return (
        lookup_join(ads, candidates, mileage_keys)
        .selectExpr("id", "price_vnd", f"posexplode({nearest_peers}) AS (place, other)")
        .selectExpr(
            "id",
            "place + 1 AS rank_no",
            "other.id AS other_id",
            "other.km_gap",
            "other.price_vnd - price_vnd AS price_gap",
        )
    )


def _with_nearby_values(
    mileage_groups: DataFrame, column: str, radius: int
) -> DataFrame:
    """Add ``nearby``: the values of ``column`` from ``radius`` rows before to ``radius`` rows after, in mileage order.

    Large peer groups are split into blocks, and rows near a boundary are replicated into the adjacent block.
    """
    block_size = max(
        get_max_group_rows(mileage_groups.sparkSession) // (2 * radius + 1), radius
    )
    numbered = with_running_aggregate(
        mileage_groups, PEER_GROUP_KEYS, ["km"], F.sum, lit(1), "place"
    ).fillna(0, ["place"])
    blocks = f"explode(sequence(greatest(place - {radius}, 0) div {block_size}, (place + {radius}) div {block_size})) AS block"
    window_spec = f"PARTITION BY {', '.join(PEER_GROUP_KEYS)}, block ORDER BY km ROWS BETWEEN {radius} PRECEDING AND {radius} FOLLOWING"
    return (
        numbered.selectExpr("*", blocks)
        .selectExpr("*", f"collect_list({column}) OVER ({window_spec}) AS nearby")
        .filter(f"block = place div {block_size}")
    )
