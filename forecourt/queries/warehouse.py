"""Queries that load, rebuild and export the star schema."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forecourt.operators.joins import union_all
from forecourt.operators.star import cleanse, with_business_keys
from forecourt.plans import warehouse as plan
from forecourt.plans.backfill import backfill
from forecourt.plans.daily import DailyRun, get_unused_run_id
from forecourt.plans.runs import get_next_run_id
from forecourt.queries.common import (
    RUN_TIME,
    RUN_TIME_SQL,
    open_output_store,
    read_input,
    open_warehouse_store,
)
from forecourt.queries.staging import ACCEPTED_SQL
from forecourt.schemas import (
    BODY_STYLE,
    CONDITION,
    CRAWL_PAGES,
    DIMENSIONS,
    FACT,
    LOCATION,
    MODEL,
    ORIGIN,
    PRICE_BY_MODEL,
    RAW_LISTINGS,
    SELLER,
    STAGING,
    Dimension,
)

_BUSINESS_KEYS = [dimension.key for dimension in DIMENSIONS]
_SMALL_DIMENSIONS = (LOCATION, ORIGIN, CONDITION, BODY_STYLE)

_CLEANSED_COLUMNS = [
    *"id link price_vnd km views posted_date model_year seats doors seller".split(),
    *_BUSINESS_KEYS,
]
CLEAN_ROWS_SQL = f"""
SELECT * REPLACE (
           nullif(TRY_CAST(abs(CAST(price_vnd AS HUGEINT)) AS BIGINT), 0) AS price_vnd,
           nullif(abs(CAST(km AS BIGINT)), 0) AS km,
           nullif(TRY_CAST(abs(CAST(views AS BIGINT)) AS INT), 0) AS views,
           left(seller, 255) AS seller),
       CASE WHEN regexp_full_match(year_raw, ' *[0-9]+ *') THEN TRY_CAST(year_raw AS INT) END AS model_year,
       nullif(TRY_CAST(regexp_replace(seats_raw, '[^0-9]', '', 'g') AS INT), 0) AS seats,
       nullif(TRY_CAST(regexp_replace(doors_raw, '[^0-9]', '', 'g') AS INT), 0) AS doors,
       md5(concat(model_name, '_', year_raw)) AS model_key,
       md5(coalesce(location, '')) AS location_key,
       md5(coalesce(left(seller, 255), '')) AS seller_key,
       md5(coalesce(origin, '')) AS origin_key,
       md5(coalesce(condition, '')) AS condition_key,
       md5(coalesce(body_style, '')) AS body_style_key
FROM stg_listing
"""
CLEANSED_STAGING_SQL = f"SELECT {', '.join(_CLEANSED_COLUMNS)} FROM ({CLEAN_ROWS_SQL})"


def cleanse_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Cleanse staging for the warehouse: normalize numbers, truncate the seller and add the six business keys."""
    return cleanse(read_input(spark, folder, STAGING)).selectExpr(*_CLEANSED_COLUMNS)


def _merged_dimension_sql(dimension: Dimension) -> str:
    table = dimension.table.name
    attributes = dimension.attributes
    is_unchanged = " AND ".join(
        f"s.{name} IS NOT DISTINCT FROM d.{name}" for name in attributes
    )
    return f"""
    WITH staged AS (
        SELECT *, min(id) OVER (PARTITION BY {dimension.key}) AS first_id FROM ({CLEAN_ROWS_SQL})
        QUALIFY id = max(id) OVER (PARTITION BY {dimension.key}))
    SELECT coalesce(d.{dimension.sk}, (SELECT greatest(max({dimension.sk}), 0) FROM {table})
                    + row_number() OVER (PARTITION BY d.{dimension.sk} ORDER BY first_id)) AS {dimension.sk},
           s.{dimension.key} AS business_key, {", ".join(f"s.{name}" for name in attributes)},
           CASE WHEN d.business_key IS NOT NULL AND {is_unchanged} THEN d.updated_at ELSE {RUN_TIME_SQL} END AS updated_at
    FROM staged s LEFT JOIN {table} d ON d.business_key = s.{dimension.key}
    UNION ALL
    SELECT * FROM {table} WHERE business_key NOT IN (SELECT {dimension.key} FROM staged)
    """


MERGED_MODELS_SQL = _merged_dimension_sql(MODEL)


def merge_dim_model(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Merge staging into the model dimension (SCD Type 1, with stable surrogate keys) and return it."""
    store = open_warehouse_store(spark, folder, target)
    plan.merge_dimensions(store, [MODEL], run_time)
    return store.read(MODEL.table)


MERGED_SELLERS_SQL = _merged_dimension_sql(SELLER)


def merge_dim_seller(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Insert new sellers from staging into the seller dimension, keeping surrogate keys stable, and return it."""
    store = open_warehouse_store(spark, folder, target)
    plan.merge_dimensions(store, [SELLER], run_time)
    return store.read(SELLER.table)


MERGED_SMALL_DIMENSIONS_SQL = " UNION ALL ".join(
    f"SELECT '{d.name}' AS dimension, {d.sk} AS sk, business_key, {d.name} AS value, updated_at"
    f" FROM ({_merged_dimension_sql(d)})"
    for d in _SMALL_DIMENSIONS
)


def merge_small_dims(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Merge staging into the location, origin, condition and body style dimensions, and return their union."""
    store = open_warehouse_store(spark, folder, target)
    plan.merge_dimensions(store, _SMALL_DIMENSIONS, run_time)
    return union_all(
        store.read(d.table).selectExpr(
            f"'{d.name}' AS dimension",
            f"{d.sk} AS sk",
            "business_key",
            f"{d.name} AS value",
            "updated_at",
        )
        for d in _SMALL_DIMENSIONS
    )


# Fact ids may have gaps, so only their order is comparable.
NEW_SNAPSHOT_SQL = f"""
SELECT link, (SELECT greatest(max(fact_id), 0) FROM fact_listing) + row_number() OVER (ORDER BY id) AS fact_id,
       (SELECT coalesce(max(run_id), 0) + 1 FROM fact_listing) AS run_id, {", ".join(_BUSINESS_KEYS)},
       price_vnd, km, posted_date, views, {RUN_TIME_SQL} AS loaded_at
FROM ({CLEAN_ROWS_SQL})
"""


def load_warehouse(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load staging into the star schema as a new run, and return its fact rows with dimension business keys."""
    store = open_warehouse_store(spark, folder, target)
    run_id = get_next_run_id(store)
    plan.load_warehouse(store, run_id, run_time)
    return with_business_keys(
        store.read(FACT).filter(col("run_id") == run_id), plan.read_dimensions(store)
    )


def run_daily_etl(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
    run_id: int | None = None,
) -> DataFrame:
    """Run the extract, staging, warehouse and mart steps with a control log, and return the price-by-model mart.

    Calling it again with the same ``target`` and ``run_id`` resumes an interrupted run.
    """
    store = open_warehouse_store(spark, folder, target)
    run = DailyRun(
        store, get_unused_run_id(store) if run_id is None else run_id, run_time
    )
    run.from_pages(read_input(spark, folder, CRAWL_PAGES))
    return store.read(PRICE_BY_MODEL).drop("updated_at")


BACKFILLED_RUNS_SQL = f"""
WITH runs AS (
    SELECT batch_date, row_number() OVER (ORDER BY batch_date) AS run_id FROM raw_listings GROUP BY batch_date),
snapshots AS (
    SELECT run_id, link, nullif(price_vnd, 0) AS price, views,
           model_name || '_' || year_raw AS model, left(seller, 255) AS seller, location
    FROM runs r JOIN ({ACCEPTED_SQL}) a ON a.batch_date <= r.batch_date
    QUALIFY row_number() OVER (PARTITION BY run_id, link ORDER BY a.batch_date DESC, seq DESC) = 1),
totals AS (
    SELECT run_id, batch_date, count(link) AS fact_rows, count(price) AS priced_rows,
           CAST(coalesce(sum(price), 0) AS DECIMAL(38,0)) AS price_sum,
           CAST(coalesce(sum(views), 0) AS BIGINT) AS views_sum
    FROM runs LEFT JOIN snapshots USING (run_id) GROUP BY ALL)
SELECT t.*, count(DISTINCT model) AS models, count(DISTINCT seller) AS sellers, count(DISTINCT location) AS locations
FROM totals t LEFT JOIN snapshots s ON s.run_id <= t.run_id GROUP BY ALL
"""


def backfill_warehouse(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Rebuild the warehouse from raw history as if each day had been loaded on time. Return one row per run."""
    return backfill(
        open_output_store(spark, target),
        read_input(spark, folder, RAW_LISTINGS),
        run_time,
    )


FLAT_STAR_SQL = f"""
SELECT {", ".join(plan.FLAT_STAR.columns)}
FROM fact_listing {" ".join(f"LEFT JOIN {d.table.name} USING ({d.sk})" for d in DIMENSIONS)}
"""


def flatten_star(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Export the fact table joined to all six dimensions as one denormalized table, and return it."""
    store = open_warehouse_store(spark, folder, target)
    plan.export_flat_star(store)
    return store.read(plan.FLAT_STAR)
