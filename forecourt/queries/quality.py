"""Queries that audit the raw feed and the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.quality import distortions, feed, integrity
from forecourt.queries.common import (
    LATEST_SNAPSHOT_SQL,
    read_dimensions,
    normalize_text_sql,
    read_input,
    read_latest_snapshot,
)
from forecourt.queries.staging import ACCEPTED_SQL, VALIDATED_SQL
from forecourt.queries.warehouse import CLEAN_ROWS_SQL, CLEANSED_STAGING_SQL
from forecourt.schemas import (
    DIMENSIONS,
    FACT,
    RAW_COLUMNS,
    RAW_LISTINGS,
    SPEC_COLUMNS,
    STAGING,
)

ORPHANS_SQL = " UNION ALL ".join(
    f"SELECT '{d.name}' AS dimension, fact_id, {d.sk} AS sk FROM fact_listing"
    f" WHERE {d.sk} IS NOT NULL AND {d.sk} NOT IN (SELECT {d.sk} FROM {d.table.name})"
    for d in DIMENSIONS
)


def find_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Find fact rows whose foreign keys match no dimension member. Empty when referential integrity holds."""
    return integrity.find_orphans(
        read_input(spark, folder, FACT), read_dimensions(spark, folder)
    )


_KEYED_TABLES = {
    RAW_LISTINGS: "link",
    STAGING: "link",
    **{d.table: "business_key" for d in DIMENSIONS},
}
DUPLICATE_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{table.name}' AS table_name, {key} AS key_value, count(*) AS row_count FROM {table.name}"
    f" WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1"
    for table, key in _KEYED_TABLES.items()
)


def find_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate links and business keys in the raw feed and in the tables where they must be unique."""
    tables = {
        table.name: (read_input(spark, folder, table), key)
        for table, key in _KEYED_TABLES.items()
    }
    return integrity.find_duplicate_keys(tables)


LINK_COLLISIONS_SQL = f"""
SELECT id, link, min(id) OVER w AS first_id, count(*) OVER w AS group_size
FROM stg_listing WINDOW w AS (PARTITION BY {normalize_text_sql("left(link, 700)")})
QUALIFY group_size > 1
"""


def link_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find staged ads whose links would collide under a 700-character, case- and accent-insensitive database key."""
    return integrity.link_key_collisions(read_input(spark, folder, STAGING))


TABLE_COUNTS_SQL = " UNION ALL ".join(
    [
        f"SELECT '{d.table.name}' AS table_name, count(*) AS row_count,"
        f" count(*) FILTER (NOT EXISTS (FROM fact_listing f WHERE f.{d.sk} = d.{d.sk})) AS unused FROM {d.table.name} d"
        for d in DIMENSIONS
    ]
    + [
        f"SELECT '{table.name}', count(*), NULL FROM {table.name}"
        for table in (STAGING, FACT)
    ]
)


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows of each warehouse table and the dimension members that no fact row references."""
    staging_df = read_input(spark, folder, STAGING)
    fact_df = read_input(spark, folder, FACT)
    return integrity.table_counts(staging_df, fact_df, read_dimensions(spark, folder))


LOAD_STATS_SQL = f"""
SELECT batch_date, count(*) AS delivered, count(*) - count(DISTINCT seq) AS repeated,
       count(DISTINCT seq) FILTER (reasons != '') AS rejected, count(DISTINCT seq) FILTER (reasons = '') AS accepted,
       count(DISTINCT link) FILTER (reasons = '') AS links,
       count(DISTINCT link) FILTER (batch_date = first_day AND link NOT IN (SELECT link FROM stg_listing)) AS new_links
FROM (SELECT *, min(batch_date) FILTER (reasons = '') OVER (PARTITION BY link) AS first_day FROM ({VALIDATED_SQL}))
GROUP BY batch_date
"""


def load_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each day's raw rows into duplicate, rejected and accepted counts, and count new ads."""
    return feed.compute_load_stats(
        read_input(spark, folder, RAW_LISTINGS), read_input(spark, folder, STAGING)
    )


_DIFFERING_COLUMNS_SQL = ", ".join(
    f"CASE WHEN s.{name} IS DISTINCT FROM f.{name} THEN '{name}' END"
    for name in ("km", "posted_date", "price_vnd", "views")
)
SNAPSHOT_DIFFERENCES_SQL = f"""
SELECT coalesce(s.link, f.link) AS link,
       CASE WHEN f.link IS NULL THEN 'not_loaded' WHEN s.link IS NULL THEN 'not_staged' ELSE 'changed' END AS state,
       CASE WHEN s.link = f.link THEN concat_ws(',', {_DIFFERING_COLUMNS_SQL}) ELSE '' END AS changed_columns,
       s.price_vnd AS staged_price, f.price_vnd AS fact_price
FROM ({CLEANSED_STAGING_SQL}) s FULL JOIN ({LATEST_SNAPSHOT_SQL}) f ON s.link = f.link
WHERE state != 'changed' OR changed_columns != ''
"""


def reconcile_staging_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile staging with the latest fact snapshot, returning the links that are missing or differ."""
    return integrity.reconcile(
        read_input(spark, folder, STAGING), read_latest_snapshot(spark, folder)
    )


FIELD_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT batch_date, '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
           count(*) FILTER ({name} = '') AS empty_count, count(DISTINCT {name}) AS distinct_values,
           CAST(max(length({name})) AS INT) AS max_length
    FROM raw_listings GROUP BY batch_date
    """ for name in RAW_COLUMNS)


def profile_raw_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every raw column per day, to detect when the source stops populating one."""
    return feed.profile_fields(read_input(spark, folder, RAW_LISTINGS))


BLANKED_DETAILS_SQL = f"""
WITH judged AS (
    SELECT *, posted_date IS NULL AND views IS NULL AND km IS NULL AND concat({", ".join(SPEC_COLUMNS)}) = '' AS is_bare
    FROM ({ACCEPTED_SQL}) WHERE link != ''),
last_rows AS (FROM judged QUALIFY row_number() OVER (PARTITION BY link ORDER BY batch_date DESC, seq DESC) = 1)
SELECT l.link, l.batch_date AS blanked_date, g.batch_date AS good_date, g.seq AS good_seq,
       g.posted_date, g.views, g.km, {", ".join(f"g.{name}" for name in SPEC_COLUMNS)}
FROM last_rows l JOIN judged g ON l.link = g.link WHERE l.is_bare AND NOT g.is_bare
QUALIFY row_number() OVER (PARTITION BY l.link ORDER BY g.batch_date DESC, g.seq DESC) = 1
"""


def recover_blanked_details(spark: SparkSession, folder: str) -> DataFrame:
    """Find ads whose details were blanked by a failed fetch, with the last known good values to restore."""
    return feed.find_blanked_details(read_input(spark, folder, RAW_LISTINGS))


def misread_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Find price strings that the loader misparses, such as ``1.5 Tỷ``, with their correct value and frequency."""
    return distortions.find_misparsed_prices(read_input(spark, folder, RAW_LISTINGS))


_AD_ATTRIBUTES_SQL = " UNION ALL ".join(
    f"SELECT id, model_key, '{name}' AS attribute, nullif(CAST({name} AS VARCHAR), '') AS value FROM clean"
    for name in distortions.CAR_ATTRIBUTES
)
MODEL_CONFLICTS_SQL = f"""
WITH clean AS ({CLEAN_ROWS_SQL})
SELECT model_key, attribute, member_value,
       first(value ORDER BY votes DESC, value) FILTER (value IS NOT NULL) AS commonest_value, count(*) AS ads,
       count(value) FILTER (value IS DISTINCT FROM member_value) AS misdescribed_ads
FROM (SELECT *, first_value(value) OVER (PARTITION BY model_key, attribute ORDER BY id DESC) AS member_value,
             count(*) OVER (PARTITION BY model_key, attribute, value) AS votes
      FROM ({_AD_ATTRIBUTES_SQL}))
GROUP BY model_key, attribute, member_value HAVING misdescribed_ads > 0
"""


def model_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find attributes, such as colour or engine, that conflict between ads of the same model dimension member."""
    return distortions.find_model_conflicts(read_input(spark, folder, STAGING))
