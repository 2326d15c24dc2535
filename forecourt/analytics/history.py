"""Track changes to ads across snapshots.

Links are unique within a run, so a window partition over one link's fact rows is bounded by the number of runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from forecourt.operators.marts import with_location
from forecourt.operators.ordering import PARTITION_BY_LINK_SQL, LINK_KEY, with_link_hash
from forecourt.schemas import Table

PRICE_HISTORY = Table(
    "price_history",
    "link string, first_run bigint, last_run bigint, snapshots bigint, price_vnd bigint, "
    "previous_price bigint, is_last boolean",
)

_RUN_ORDER_WINDOW = f"OVER ({PARTITION_BY_LINK_SQL} ORDER BY run_id, fact_id)"


def build_price_history(fact: DataFrame) -> DataFrame:
    """Return one row per link and interval of consecutive snapshots with the same price."""
    return (
        with_link_hash(fact)
        .selectExpr(
            *LINK_KEY,
            "run_id",
            "fact_id",
            "price_vnd",
            f"lag(price_vnd) {_RUN_ORDER_WINDOW} AS before",
        )
        .selectExpr(
            "*", f"count_if(NOT price_vnd <=> before) {_RUN_ORDER_WINDOW} AS stretch"
        )
        .groupBy(*LINK_KEY, "stretch", "price_vnd")
        .agg(
            expr("min(run_id) AS first_run"),
            expr("max(run_id) AS last_run"),
            expr("count(*) AS snapshots"),
        )
        .selectExpr(
            "link",
            "first_run",
            "last_run",
            "snapshots",
            "price_vnd",
            f"lag(price_vnd) OVER ({PARTITION_BY_LINK_SQL} ORDER BY stretch) AS previous_price",
            f"lead(stretch) OVER ({PARTITION_BY_LINK_SQL} ORDER BY stretch) IS NULL AS is_last",
        )
    )


def compute_view_growth(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Compute views gained per run and location. A decrease is treated as a counter reset and contributes zero."""
    metric_columns = ("listings", "compared", "resets", "views_gained")
    per_location_sk = (
        with_link_hash(fact)
        .selectExpr(
            "run_id",
            "location_sk",
            f"CAST(views AS bigint) - lag(views) IGNORE NULLS {_RUN_ORDER_WINDOW} AS rise",
        )
        .groupBy("run_id", "location_sk")
        .agg(
            expr("count(*) AS listings"),
            expr("count(rise) AS compared"),
            expr("count_if(rise < 0) AS resets"),
            expr("sum(greatest(rise, 0)) AS views_gained"),
        )
    )
    return (
        with_location(per_location_sk, dim_location)
        .groupBy("run_id", "location_group")
        .agg(
            expr("min(location) AS location"),
            *(expr(f"sum({name}) AS {name}") for name in metric_columns),
        )
        .selectExpr(
            "run_id",
            "min(location) OVER (PARTITION BY location_group) AS location",
            *metric_columns,
        )
    )


def compute_matched_price_index(fact: DataFrame) -> DataFrame:
    """Compute a chained index of asking prices from ads priced in two consecutive runs."""
    price_changes = (
        with_link_hash(fact)
        .filter("price_vnd > 0")
        .selectExpr(
            "run_id",
            "price_vnd",
            f"lag(run_id) {_RUN_ORDER_WINDOW} AS since",
            f"lag(price_vnd) {_RUN_ORDER_WINDOW} AS before",
        )
        .groupBy("run_id", "since")
        .agg(
            expr("count(*) AS matched"),
            expr("count_if(price_vnd < before) AS cuts"),
            expr("count_if(price_vnd > before) AS rises"),
            expr("avg(ln(price_vnd / before)) AS log_ratio"),
        )
    )
    runs = (
        fact.select("run_id")
        .distinct()
        .selectExpr("run_id", "lag(run_id) OVER (ORDER BY run_id) AS since")
    )
    return (
        runs.join(price_changes, ["run_id", "since"], "left")
        .fillna(0)
        .selectExpr(
            "run_id",
            "matched",
            "cuts",
            "rises",
            "exp(log_ratio) AS ratio",
            "100 * exp(sum(log_ratio) OVER (ORDER BY run_id)) AS price_index",
        )
    )
