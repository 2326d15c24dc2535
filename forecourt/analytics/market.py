"""Point-in-time market reports. Each report takes a single snapshot, so every ad is counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from forecourt.functions.money import UNKNOWN, exact_mean, wide_sum
from forecourt.operators.marts import (
    aggregate_totals_by,
    with_location,
    with_model,
    lookup_dimension_name,
)
from forecourt.operators.ordering import exact_quantiles
from forecourt.operators.star import Dimensions, with_dimension_attributes
from forecourt.sources.scratch import materialize


def build_price_guide(snapshot: DataFrame, dim_model: DataFrame) -> DataFrame:
    """Compute exact price quartiles per ad title and model year."""
    group_keys = ["model_name_group", "model_year"]
    priced = snapshot.filter("price_vnd > 0").select("model_sk", "price_vnd")
    ads = materialize(with_model(priced, dim_model).drop("model_sk"))
    quartiles = {"q1_price": 25, "median_price": 50, "q3_price": 75}
    guide = exact_quantiles(
        ads, group_keys, "price_vnd", quartiles, expr("min(model_name) AS model_name")
    )
    return guide.selectExpr("model_name", "model_year", "count AS listings", *quartiles)


def build_market_cube(snapshot: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Build a cube of listing counts, views and mean price over single-attribute dimensions; null marks a subtotal.

    The snapshot is pre-aggregated by dimension keys, so the cube expands only the aggregated rows.
    """
    dimension_columns = [dimension.name for dimension in dimensions]
    return (
        with_dimension_attributes(
            aggregate_totals_by(snapshot, *(dimension.sk for dimension in dimensions)),
            dimensions,
        )
        .fillna(UNKNOWN, dimension_columns)
        .cube(*dimension_columns)
        .agg(
            expr("sum(listings) AS listings"),
            expr("sum(views_sum) AS total_views"),
            exact_mean("sum(price_sum)", "sum(priced)").alias("avg_price"),
        )
    )


def build_seller_scorecard(snapshot: DataFrame, dim_seller: DataFrame) -> DataFrame:
    """Summarize each seller's listings, models, locations, prices and views, and rank sellers by listing count."""
    listings = snapshot.filter("seller_sk IS NOT NULL")
    per_seller = listings.groupBy("seller_sk").agg(
        expr("count(*) AS listings"),
        expr("count(DISTINCT model_sk) AS models"),
        expr("count(DISTINCT location_sk) AS locations"),
        wide_sum("price_vnd").alias("stock_value"),
        expr("sum(coalesce(views, 0)) AS total_views"),
    )
    totals = materialize(per_seller)
    medians = exact_quantiles(
        listings.select("seller_sk", "price_vnd"),
        ["seller_sk"],
        "price_vnd",
        {"median_price": 50},
    )
    # Rank the distinct listing counts to keep the global window small: N ads yield fewer than sqrt(2N) of them.
    count_histogram = totals.groupBy("listings").count()
    ranks = count_histogram.selectExpr(
        "listings", "sum(count) OVER (ORDER BY listings DESC) - count + 1 AS stock_rank"
    )
    return (
        totals.join(medians, "seller_sk", "left")
        .join(dim_seller, "seller_sk", "left")
        .join(broadcast(ranks), "listings")
        .selectExpr(
            "seller_sk", "seller", *totals.columns[1:], "median_price", "stock_rank"
        )
    )


def get_top_ads_by_location(
    snapshot: DataFrame, dim_location: DataFrame, dim_model: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` most viewed ads per location. Each task shuffles only its local top rows."""
    ads = snapshot.selectExpr(
        "location_sk",
        "model_sk",
        "fact_id",
        "link",
        "price_vnd",
        "coalesce(views, 0) AS views",
    )
    top_ads = materialize(
        with_location(ads, dim_location)
        .drop("location")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY location_group ORDER BY views DESC, fact_id) AS rank_no",
        )
        .filter(f"rank_no <= {top_n}")
    )
    canonical_locations = (
        with_location(snapshot.select("location_sk").distinct(), dim_location)
        .groupBy("location_group")
        .agg(expr("min(location) AS location"))
    )
    return (
        lookup_dimension_name(top_ads, dim_model, "model_sk", "model_name")
        .join(canonical_locations, "location_group")
        .selectExpr(
            "location", "rank_no", "fact_id", "link", "model_name", "price_vnd", "views"
        )
    )
