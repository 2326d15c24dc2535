"""Queries on the current market: prices, locations and sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.analytics import market, pricing
from forecourt.analytics.location_effects import estimate_location_effects
from forecourt.queries.common import (
    LATEST_SNAPSHOT_SQL,
    read_dimensions,
    normalize_text_sql,
    mean_sql,
    quantile_sql,
    read_input,
    read_latest_snapshot,
)
from forecourt.queries.warehouse import CLEANSED_STAGING_SQL
from forecourt.schemas import (
    BODY_STYLE,
    CONDITION,
    LOCATION,
    MODEL,
    ORIGIN,
    SELLER,
    STAGING,
)

PRICE_GUIDE_SQL = f"""
SELECT min(title) AS model_name, model_year, count(*) AS listings, {quantile_sql("price_vnd", 25)} AS q1_price,
       {quantile_sql("price_vnd", 50)} AS median_price, {quantile_sql("price_vnd", 75)} AS q3_price
FROM (SELECT coalesce(model_name, 'Unknown') AS title, coalesce(model_year, 0) AS model_year, price_vnd
      FROM ({LATEST_SNAPSHOT_SQL}) LEFT JOIN dim_model USING (model_sk) WHERE price_vnd > 0)
GROUP BY {normalize_text_sql("title")}, model_year
"""


def current_price_guide(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact price quartiles per model and year, using the latest snapshot so that each ad counts once."""
    return market.build_price_guide(
        read_latest_snapshot(spark, folder), read_input(spark, folder, MODEL.table)
    )


_CUBE_DIMENSIONS = (LOCATION, BODY_STYLE, ORIGIN, CONDITION)
MARKET_CUBE_SQL = f"""
SELECT location, body_style, origin, condition, count(*) AS listings,
       CAST(sum(coalesce(views, 0)) AS BIGINT) AS total_views, {mean_sql("price_vnd")} AS avg_price
FROM (SELECT {", ".join(f"coalesce({d.name}, 'Unknown') AS {d.name}" for d in _CUBE_DIMENSIONS)}, views, price_vnd
      FROM ({LATEST_SNAPSHOT_SQL}) {" ".join(f"LEFT JOIN {d.table.name} USING ({d.sk})" for d in _CUBE_DIMENSIONS)})
GROUP BY CUBE (location, body_style, origin, condition) HAVING count(*) > 0
"""


def market_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate current inventory and prices by location, body style, origin and condition, with all subtotals."""
    return market.build_market_cube(
        read_latest_snapshot(spark, folder),
        read_dimensions(spark, folder, _CUBE_DIMENSIONS),
    )


SELLER_SCORECARD_SQL = f"""
SELECT seller_sk, seller, count(*) AS listings, count(DISTINCT model_sk) AS models,
       count(DISTINCT location_sk) AS locations, CAST(coalesce(sum(price_vnd), 0) AS DECIMAL(38,0)) AS stock_value,
       CAST(coalesce(sum(views), 0) AS BIGINT) AS total_views, {quantile_sql("price_vnd", 50)} AS median_price,
       rank() OVER (ORDER BY count(*) DESC) AS stock_rank
FROM ({LATEST_SNAPSHOT_SQL}) LEFT JOIN dim_seller USING (seller_sk)
WHERE seller_sk IS NOT NULL GROUP BY seller_sk, seller
"""


def seller_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Rank sellers by current listing count, with inventory value, views, and distinct model and location counts."""
    return market.build_seller_scorecard(
        read_latest_snapshot(spark, folder), read_input(spark, folder, SELLER.table)
    )


TOP_BY_LOCATION_SQL = f"""
SELECT min(place) OVER (PARTITION BY {normalize_text_sql("place")}) AS location,
       CAST(row_number() OVER (PARTITION BY {normalize_text_sql("place")} ORDER BY seen DESC, fact_id) AS INT) AS rank_no,
       fact_id, link, coalesce(model_name, '') AS model_name, price_vnd, seen AS views
FROM (SELECT *, coalesce(location, 'Unknown') AS place, coalesce(views, 0) AS seen
      FROM ({LATEST_SNAPSHOT_SQL}) LEFT JOIN dim_location USING (location_sk) LEFT JOIN dim_model USING (model_sk))
QUALIFY rank_no <= 10
"""


def top_listings_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most viewed current ads in each location."""
    locations_df = read_input(spark, folder, LOCATION.table)
    models_df = read_input(spark, folder, MODEL.table)
    return market.get_top_ads_by_location(
        read_latest_snapshot(spark, folder), locations_df, models_df
    )


DEPRECIATION_SQL = f"""
SELECT make, count(*) AS listings, exp(regr_slope(ln(price), age)) AS yearly_factor,
       exp(regr_intercept(ln(price), age)) AS new_price
FROM (SELECT lower(regexp_extract(s.model_name, '[^ ]+')) AS make, year(s.posted_date) - c.model_year AS age,
             s.price_vnd AS price
      FROM stg_listing s JOIN ({CLEANSED_STAGING_SQL}) c USING (id))
WHERE price > 0 AND make != '' AND age BETWEEN 0 AND 50
GROUP BY make HAVING count(DISTINCT age) > 1
"""


def depreciation_by_make(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each make's annual value retention by regressing log price on age."""
    return pricing.estimate_depreciation_by_make(read_input(spark, folder, STAGING))


_PEERS_SQL = "SELECT * FROM stg_listing WHERE price_vnd > 0 AND model_name != '' AND year_raw != ''"
PRICE_OUTLIERS_SQL = f"""
WITH quartiles AS (
    SELECT model_name, year_raw,
           {quantile_sql("price_vnd", 25)} AS q1_price, {quantile_sql("price_vnd", 75)} AS q3_price
    FROM ({_PEERS_SQL}) GROUP BY model_name, year_raw HAVING count(*) >= 5)
SELECT id, link, price_vnd, q1_price, q3_price, CASE WHEN price_vnd < q1_price THEN 'low' ELSE 'high' END AS side
FROM ({_PEERS_SQL}) JOIN quartiles USING (model_name, year_raw)
WHERE CAST(greatest(q1_price - price_vnd, price_vnd - q3_price) AS HUGEINT) * 2
      > CAST(q3_price - q1_price AS HUGEINT) * 3
"""


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find price outliers per model and year using the 1.5 * IQR rule, such as typos and bait prices."""
    return pricing.find_price_outliers(read_input(spark, folder, STAGING))


COMPARABLE_LISTINGS_SQL = f"""
WITH ads AS ({_PEERS_SQL} AND km >= 0)
SELECT a.id, CAST(row_number() OVER (PARTITION BY a.id ORDER BY abs(a.km - b.km), b.id) AS INT) AS rank_no,
       b.id AS other_id, CAST(abs(a.km - b.km) AS BIGINT) AS km_gap, b.price_vnd - a.price_vnd AS price_gap
FROM ads a JOIN ads b ON a.model_name = b.model_name AND a.year_raw = b.year_raw AND a.id != b.id
QUALIFY rank_no <= 5
"""


def comparable_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Find each ad's five nearest neighbours by mileage within the same model and year, for price comparison."""
    return pricing.find_comparable_listings(read_input(spark, folder, STAGING))


def location_price_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each location's price premium, controlling for the mix of cars that confounds its mean price."""
    return estimate_location_effects(
        read_latest_snapshot(spark, folder), read_input(spark, folder, LOCATION.table)
    )
