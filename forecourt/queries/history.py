"""Queries on how ads change over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.analytics import history, lifecycle
from forecourt.operators.validation import get_linked_sightings
from forecourt.queries.common import normalize_text_sql, open_output_store, read_input
from forecourt.queries.marts import band_sql
from forecourt.queries.staging import ACCEPTED_SQL
from forecourt.schemas import FACT, LOCATION, RAW_LISTINGS

PRICE_HISTORY_SQL = """
WITH stretches AS (
    SELECT link, min(run_id) AS first_run, max(run_id) AS last_run, count(*) AS snapshots, price_vnd
    FROM (SELECT *, row_number() OVER (PARTITION BY link ORDER BY run_id)
                    - row_number() OVER (PARTITION BY link, price_vnd ORDER BY run_id) AS island FROM fact_listing)
    GROUP BY link, price_vnd, island)
SELECT *, lag(price_vnd) OVER (PARTITION BY link ORDER BY first_run) AS previous_price,
       last_run = max(last_run) OVER (PARTITION BY link) AS is_last
FROM stretches
"""


def price_history(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write and return the price history, collapsing per-run snapshots into one row per ad and price period."""
    store = open_output_store(spark, target)
    store.replace(
        history.PRICE_HISTORY,
        history.build_price_history(read_input(spark, folder, FACT)),
    )
    return store.read(history.PRICE_HISTORY)


VIEW_GROWTH_SQL = f"""
WITH rises AS (
    SELECT fact_id, CAST(views AS BIGINT) - lag(views) OVER (PARTITION BY link ORDER BY run_id) AS rise
    FROM fact_listing WHERE views IS NOT NULL),
placed AS (
    SELECT run_id, rise, coalesce(location, 'Unknown') AS place
    FROM fact_listing LEFT JOIN rises USING (fact_id) LEFT JOIN dim_location USING (location_sk))
SELECT run_id, location, count(*) AS listings, count(rise) AS compared, count(*) FILTER (rise < 0) AS resets,
       CAST(coalesce(sum(rise) FILTER (rise > 0), 0) AS BIGINT) AS views_gained
FROM (SELECT *, min(place) OVER (PARTITION BY {normalize_text_sql("place")}) AS location FROM placed)
GROUP BY run_id, location
"""


def view_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the views gained per run and location from the cumulative view counters."""
    return history.compute_view_growth(
        read_input(spark, folder, FACT), read_input(spark, folder, LOCATION.table)
    )


MATCHED_PRICE_INDEX_SQL = """
WITH runs AS (SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS previous FROM fact_listing GROUP BY run_id),
pairs AS (
    SELECT r.run_id, a.price_vnd AS earlier, b.price_vnd AS later
    FROM runs r JOIN fact_listing a ON a.run_id = r.previous
                JOIN fact_listing b ON b.run_id = r.run_id AND a.link = b.link
    WHERE a.price_vnd > 0 AND b.price_vnd > 0)
SELECT *, 100 * product(ratio) OVER (ORDER BY run_id) AS price_index
FROM (SELECT run_id, count(later) AS matched, count(*) FILTER (later < earlier) AS cuts,
             count(*) FILTER (later > earlier) AS rises, coalesce(geomean(later / earlier), 1) AS ratio
      FROM runs LEFT JOIN pairs USING (run_id) GROUP BY run_id)
"""


def matched_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a chained price index over ads matched between runs, unaffected by changes in the mix of cars."""
    return history.compute_matched_price_index(read_input(spark, folder, FACT))


LINKED_SIGHTINGS_SQL = f"SELECT * FROM ({ACCEPTED_SQL}) WHERE link != ''"
LISTING_SPELLS_SQL = f"""
WITH gaps AS (
    SELECT *, batch_date - lag(batch_date) OVER (PARTITION BY link ORDER BY batch_date, seq) AS gap
    FROM ({LINKED_SIGHTINGS_SQL}))
SELECT link, min(batch_date) AS first_seen, max(batch_date) AS last_seen,
       CAST(max(batch_date) - min(batch_date) + 1 AS INT) AS days_listed, count(*) AS sightings,
       CAST(count(DISTINCT batch_date) AS INT) AS days_seen,
       first(price_vnd ORDER BY batch_date, seq) FILTER (price_vnd > 0) AS first_price,
       last(price_vnd ORDER BY batch_date, seq) FILTER (price_vnd > 0) AS last_price
FROM (SELECT *, count(*) FILTER (gap > 7) OVER (PARTITION BY link ORDER BY batch_date, seq) AS spell FROM gaps)
GROUP BY link, spell
"""


def listing_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each ad's sightings into listing spells, with their duration and first and last price."""
    return lifecycle.build_listing_spells(
        get_linked_sightings(read_input(spark, folder, RAW_LISTINGS))
    )


LISTING_SURVIVAL_SQL = f"""
WITH links AS (
    SELECT nullif(first(price_vnd ORDER BY batch_date, seq), 0) AS price,
           CAST(max(batch_date) - min(batch_date) + 1 AS INT) AS days_listed,
           max(max(batch_date)) OVER () - max(batch_date) > 7 AS has_ended
    FROM ({LINKED_SIGHTINGS_SQL}) GROUP BY link),
banded AS (SELECT *, {band_sql("price")} AS bucket_label FROM links),
steps AS (
    SELECT s.bucket_label, s.days_listed, count(*) AS at_risk,
           count(*) FILTER (b.has_ended AND b.days_listed = s.days_listed) AS ended
    FROM (SELECT DISTINCT bucket_label, days_listed FROM banded) s
    JOIN banded b ON b.bucket_label = s.bucket_label AND b.days_listed >= s.days_listed GROUP BY ALL)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY bucket_label ORDER BY days_listed) AS survival FROM steps
"""


def listing_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate a Kaplan-Meier curve of days listed per price band, treating active ads as right-censored."""
    return lifecycle.estimate_listing_survival(
        get_linked_sightings(read_input(spark, folder, RAW_LISTINGS))
    )


ODOMETER_ROLLBACKS_SQL = f"""
SELECT link, batch_date, seq, seller, km, earlier_km, count(*) OVER (PARTITION BY link) AS low_sightings
FROM (SELECT *, max(km) OVER (PARTITION BY link ORDER BY batch_date, seq) AS earlier_km
      FROM ({LINKED_SIGHTINGS_SQL}) WHERE km > 0)
WHERE km < earlier_km
QUALIFY row_number() OVER (PARTITION BY link ORDER BY earlier_km - km DESC, batch_date, seq) = 1
"""


def odometer_rollbacks(spark: SparkSession, folder: str) -> DataFrame:
    """Find ads whose stated mileage decreased between sightings."""
    return lifecycle.find_odometer_rollbacks(
        get_linked_sightings(read_input(spark, folder, RAW_LISTINGS))
    )
