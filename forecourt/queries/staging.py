"""Queries that cast, validate and stage raw listing records."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forecourt.functions.text import NULL_TOKENS, blank
from forecourt.operators.validation import (
    select_listing_columns,
    with_prices,
    with_typed_columns,
)
from forecourt.plans import staging as plan
from forecourt.plans.raw_layer import archive_sightings
from forecourt.queries.common import (
    RUN_TIME,
    RUN_TIME_SQL,
    open_output_store,
    read_input,
    open_warehouse_store,
)
from forecourt.schemas import (
    DATA_COLUMNS,
    FEED_ORDER,
    LISTING,
    MAX_CHARS,
    RAW_COLUMNS,
    RAW_FILES,
    RAW_LISTINGS,
    REJECTS,
    STAGING,
)
from forecourt.sources.raw_csv import list_stored_days

_LISTING_COLUMNS_SQL = ", ".join(LISTING.columns)


def _to_hugeint_sql(digits: str) -> str:
    """Return SQL that casts digits to a 128-bit integer. Long values are truncated but still overflow a bigint."""
    return f"CAST('0' || left(ltrim({digits}, '0'), 20) AS HUGEINT)"


def _parse_digits_sql(text: str) -> str:
    digits = _to_hugeint_sql(f"regexp_replace({text}, '[^0-9]', '', 'g')")
    return f"CASE WHEN regexp_matches({text}, '[0-9]') THEN {digits} END"


_BILLIONS_SQL = _to_hugeint_sql("regexp_extract(price_raw, '(?i)([0-9]+) *t[ỷy]', 1)")
_MILLIONS_SQL = _to_hugeint_sql("regexp_extract(price_raw, '(?i)([0-9]+) *tr', 1)")
_HUGEINT_PRICE_SQL = f"""
CASE WHEN trim(price_raw, ' ') = '' THEN NULL
     WHEN {_BILLIONS_SQL} + {_MILLIONS_SQL} > 0 THEN {_BILLIONS_SQL} * 1000000000 + {_MILLIONS_SQL} * 1000000
     WHEN NOT regexp_matches(price_raw, '[0-9]') THEN 0
     WHEN price_raw ILIKE '%tr%' THEN {_parse_digits_sql("price_raw")} * 1000000
END
"""
PARSED_PRICES_SQL = f"""
SELECT seq, batch_date, price_raw, TRY_CAST(wide AS BIGINT) AS price_vnd,
       coalesce(wide > 9223372036854775807, false) AS overflow
FROM (SELECT *, {_HUGEINT_PRICE_SQL} AS wide FROM raw_listings)
"""


def parse_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each raw record's Vietnamese price text into an integer VND amount."""
    return with_prices(
        read_input(spark, folder, RAW_LISTINGS).select("seq", "batch_date", "price_raw")
    )


_MISSING_TO_EMPTY_SQL = ", ".join(
    f"CASE WHEN {c} NOT IN {NULL_TOKENS} THEN {c} ELSE '' END AS {c}"
    for c in RAW_COLUMNS
)
VALIDATED_SQL = f"""
WITH blanked AS (SELECT seq, batch_date, {_MISSING_TO_EMPTY_SQL} FROM raw_listings),
parsed AS (
    SELECT *, {_HUGEINT_PRICE_SQL} AS wide_price, {_parse_digits_sql("km_raw")} AS wide_km, {_parse_digits_sql("views_raw")} AS wide_views,
           CASE WHEN regexp_full_match(posted_raw, ' *[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} *')
                 AND posted_raw NOT LIKE '%/0000%'
                THEN CAST(try_strptime(trim(posted_raw, ' '), '%d/%m/%Y') AS DATE) END AS posted_date
    FROM blanked)
SELECT *, TRY_CAST(wide_price AS BIGINT) AS price_vnd, TRY_CAST(wide_km AS INT) AS km,
       TRY_CAST(wide_views AS INT) AS views,
       concat_ws(',',
           CASE WHEN strlen(seller) > 65535 OR {" OR ".join(f"length({c}) > {n}" for c, n in MAX_CHARS.items())}
                THEN 'too_long' END,
           CASE WHEN wide_price > 9223372036854775807 THEN 'price_overflow' END,
           CASE WHEN wide_km > 2147483647 THEN 'km_overflow' END,
           CASE WHEN wide_views > 2147483647 THEN 'views_overflow' END,
           CASE WHEN trim(posted_raw, ' ') != '' AND posted_date IS NULL THEN 'bad_date' END) AS reasons
FROM parsed
"""
TYPED_LISTINGS_SQL = (
    f"SELECT seq, batch_date, {_LISTING_COLUMNS_SQL} FROM ({VALIDATED_SQL})"
)


def transform_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Convert raw records to typed rows. Unparseable values become null, and no rows are dropped."""
    return select_listing_columns(
        with_typed_columns(read_input(spark, folder, RAW_LISTINGS)), "seq", "batch_date"
    )


ACCEPTED_SQL = f"SELECT DISTINCT seq, batch_date, {_LISTING_COLUMNS_SQL} FROM ({VALIDATED_SQL}) WHERE reasons = ''"
REJECTED_SQL = f"SELECT DISTINCT batch_date, seq, link, reasons FROM ({VALIDATED_SQL}) WHERE reasons != ''"


def quarantine_rejects(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write accepted and rejected records to separate tables, and return the rejects with their reasons."""
    store = open_output_store(spark, target)
    plan.sort_out(store, read_input(spark, folder, RAW_LISTINGS))
    return store.read(REJECTS).select(
        "batch_date", "seq", blank("link").alias("link"), "reasons"
    )


MERGED_STAGING_SQL = f"""
WITH accepted AS ({ACCEPTED_SQL}),
first_rows AS (FROM accepted QUALIFY row_number() OVER (PARTITION BY link ORDER BY batch_date, seq) = 1),
new_ids AS (
    SELECT link, (SELECT greatest(max(id), 0) FROM stg_listing) + row_number() OVER (ORDER BY batch_date, seq) AS id
    FROM first_rows WHERE link NOT IN (SELECT link FROM stg_listing)),
candidates AS (
    SELECT * EXCLUDE (id), true AS is_stored FROM stg_listing
    UNION ALL BY NAME
    SELECT *, {RUN_TIME_SQL} AS updated_at, false AS is_stored FROM accepted)
SELECT id, {_LISTING_COLUMNS_SQL}, updated_at, batch_date, seq
FROM candidates JOIN (SELECT link, id FROM stg_listing UNION ALL SELECT link, id FROM new_ids) USING (link)
QUALIFY row_number() OVER (PARTITION BY link ORDER BY batch_date DESC, seq DESC, is_stored DESC) = 1
"""


def upsert_staging(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Upsert all raw records, including late-arriving and duplicate ones, and return the staging table."""
    store = open_warehouse_store(spark, folder, target)
    plan.load_sightings(store, read_input(spark, folder, RAW_LISTINGS), run_time)
    return store.read(STAGING)


def load_staging(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load the delivered CSV files into the staging table and return it."""
    store = open_warehouse_store(spark, folder, target)
    plan.load_files(store, read_input(spark, folder, RAW_FILES), run_time)
    return store.read(STAGING).selectExpr(
        "id", *LISTING.columns, "batch_date", "updated_at"
    )


LAST_DAY_WRITES_SQL = f"""
WITH last_rows AS (
    SELECT * FROM ({ACCEPTED_SQL}) WHERE batch_date = (SELECT max(batch_date) FROM raw_listings)
    QUALIFY row_number() OVER (PARTITION BY link ORDER BY seq DESC) = 1)
SELECT r.link, CASE WHEN s.id IS NULL THEN 'insert' ELSE 'update' END AS action,
       r.batch_date, r.seq, r.model_name, r.price_vnd, r.posted_date, r.views, r.km
FROM last_rows r LEFT JOIN stg_listing s ON r.link = s.link
WHERE s.id IS NULL OR (r.batch_date, r.seq) > (s.batch_date, s.seq)
"""


def load_staging_day(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
    day: date | None = None,
) -> DataFrame:
    """Archive any unarchived days, load one day (the latest by default), and return the upserted rows."""
    store = open_warehouse_store(spark, folder, target)
    raw_df = read_input(spark, folder, RAW_LISTINGS)
    raw_path = f"{store.root}/feed"
    day = day or raw_df.selectExpr("max(batch_date)").first()[0] or run_time.date()
    other_archived_days = list(list_stored_days(spark, raw_path) - {str(day)})
    archive_sightings(
        raw_df.filter(~col("batch_date").cast("string").isin(other_archived_days)),
        raw_path,
        FEED_ORDER,
        [day],
    )
    output_columns = [
        "link",
        "action",
        "batch_date",
        "seq",
        "model_name",
        "price_vnd",
        "posted_date",
        "views",
        "km",
    ]
    return plan.load_day(store, raw_path, day, run_time).written.select(output_columns)


_CHANGED_COLUMNS_SQL = ", ".join(
    f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END"
    for c in sorted(DATA_COLUMNS)
)
STAGING_CHANGES_SQL = f"""
WITH versions AS (
    SELECT a.*, false AS is_stored
    FROM ({ACCEPTED_SQL}) a LEFT JOIN stg_listing s ON a.link = s.link
    WHERE s.id IS NULL OR (a.batch_date, a.seq) > (s.batch_date, s.seq)
    QUALIFY row_number() OVER (PARTITION BY a.link, a.batch_date ORDER BY a.seq DESC) = 1
    UNION ALL BY NAME
    SELECT *, true AS is_stored FROM stg_listing),
compared AS (
    SELECT *, lag(link) OVER w IS NULL AS is_first, concat_ws(',', {_CHANGED_COLUMNS_SQL}) AS changed
    FROM versions WINDOW w AS (PARTITION BY link ORDER BY batch_date, seq))
SELECT link, batch_date, seq, CASE WHEN is_first THEN 'insert' ELSE 'update' END AS action,
       CASE WHEN is_first THEN '' ELSE changed END AS changed_columns
FROM compared WHERE NOT is_stored AND (is_first OR changed != '')
"""


def staging_change_feed(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Publish and return the change feed of inserts and updates that each daily batch makes to staging."""
    store = open_warehouse_store(spark, folder, target)
    plan.publish_change_feed(store, read_input(spark, folder, RAW_LISTINGS))
    return store.read(plan.CHANGE_FEED)
