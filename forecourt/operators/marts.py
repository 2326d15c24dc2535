"""Build the five reporting marts.

Four are computed from totals per surrogate key, date or price band. This pre-aggregates the fact table
before any join, and lets a new run's totals be merged incrementally into those of earlier runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr

from forecourt.functions.money import (
    UNKNOWN,
    band_bounds,
    exact_mean,
    price_band,
    wide_sum_sql,
)
from forecourt.functions.text import fold, fold_sql
from forecourt.operators.joins import lookup_join
from forecourt.operators.numbering import with_row_number
from forecourt.schemas import Table

TOP_LISTINGS_SIZE = 100

# Column name -> (aggregate over fact rows, function that merges partial aggregates).
_AGGREGATES = {
    "listings": ("count(*)", "sum"),
    "priced": ("count(price_vnd)", "sum"),
    "price_sum": (wide_sum_sql("price_vnd"), "sum"),
    "lowest_price": ("min(price_vnd)", "min"),
    "highest_price": ("max(price_vnd)", "max"),
    "views_sum": ("sum(coalesce(views, 0))", "sum"),
}
_GRAINS = ("model_sk", "location_sk", "posted_date", "bucket_label")
MART_TOTALS = Table(
    "mart_totals",
    "grain string, model_sk bigint, location_sk bigint, posted_date date, bucket_label string, run_id bigint, "
    "listings bigint, priced bigint, price_sum decimal(38,0), lowest_price bigint, highest_price bigint, "
    "views_sum bigint",
)
MOST_VIEWED = Table(
    "mart_most_viewed",
    "fact_id bigint, model_sk bigint, location_sk bigint, price_vnd bigint, posted_date date, views int, link string",
)


def _aggregate_exprs() -> list[Column]:
    return [expr(f"{agg_sql} AS {name}") for name, (agg_sql, _) in _AGGREGATES.items()]


def _merge_exprs() -> list[Column]:
    return [
        expr(f"{merge_func}({name}) AS {name}")
        for name, (_, merge_func) in _AGGREGATES.items()
    ]


def aggregate_totals_by(fact: DataFrame, *keys: str) -> DataFrame:
    """Compute totals grouped by ``keys``, which are fact columns or ``bucket_label``."""
    return (
        fact.withColumn("bucket_label", price_band("price_vnd"))
        .groupBy(*keys)
        .agg(*_aggregate_exprs())
    )


def build_mart_totals(fact: DataFrame) -> DataFrame:
    """Compute the totals for all four aggregate marts in one scan.

    ``grain`` names each row's grouping key. Price bands are also grouped by run.
    """
    grouping_sets = [
        [key, "run_id"] if key == "bucket_label" else [key] for key in _GRAINS
    ]
    grain_cases = " ".join(f"WHEN grouping({key}) = 0 THEN '{key}'" for key in _GRAINS)
    banded_df = fact.withColumn("bucket_label", price_band("price_vnd"))
    return banded_df.groupingSets(grouping_sets, *_GRAINS, "run_id").agg(
        expr(f"CASE {grain_cases} END AS grain"), *_aggregate_exprs()
    )


def merge_totals(existing_totals: DataFrame, new_totals: DataFrame) -> DataFrame:
    """Merge the :func:`build_mart_totals` results of two disjoint sets of fact rows."""
    return (
        existing_totals.unionByName(new_totals)
        .groupBy("grain", *_GRAINS, "run_id")
        .agg(*_merge_exprs())
    )


def _with_dimension_name(
    df: DataFrame, dimension: DataFrame, sk_col: str, name_col: str
) -> DataFrame:
    joined_df = lookup_join(
        df, dimension.withColumn(f"{name_col}_group", fold(name_col)), [sk_col]
    )
    default_sql = f"'{UNKNOWN}'"
    return joined_df.withColumns(
        {
            name_col: expr(f"coalesce({name_col}, {default_sql})"),
            f"{name_col}_group": expr(
                f"coalesce({name_col}_group, {fold_sql(default_sql)})"
            ),
        }
    )


def with_model(df: DataFrame, dim_model: DataFrame) -> DataFrame:
    """Add ``model_name``, ``model_year`` and ``model_name_group``, a normalised key shared by spelling variants."""
    joined_df = _with_dimension_name(
        df,
        dim_model.select("model_sk", "model_name", "model_year"),
        "model_sk",
        "model_name",
    )
    return joined_df.withColumn("model_year", expr("coalesce(model_year, 0)"))


def with_location(df: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Add ``location`` and ``location_group``, a normalised key shared by spelling variants."""
    return _with_dimension_name(
        df, dim_location.select("location_sk", "location"), "location_sk", "location"
    )


def build_price_by_model(totals: DataFrame, dim_model: DataFrame) -> DataFrame:
    """Return listing count and mean, min and max price per ad title and model year, from totals by ``model_sk``."""
    report = (
        with_model(totals, dim_model)
        .groupBy("model_name_group", "model_year")
        .agg(expr("min(model_name) AS model_name"), *_merge_exprs())
        .withColumn("avg_price", exact_mean("price_sum", "priced"))
        .selectExpr(
            "model_name",
            "model_year",
            "listings AS listings_count",
            "avg_price",
            "try_cast(lowest_price AS decimal(18,2)) AS min_price",
            "try_cast(highest_price AS decimal(18,2)) AS max_price",
        )
    )
    order_by = [desc("listings_count"), "model_name", "model_year"]
    return with_row_number(report, order_by, "id").selectExpr("id", *report.columns)


def build_count_by_location(totals: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Return listing count and mean price per location, from totals by ``location_sk``."""
    report = (
        with_location(totals, dim_location)
        .groupBy("location_group")
        .agg(expr("min(location) AS location"), *_merge_exprs())
        .withColumn("avg_price", exact_mean("price_sum", "priced"))
        .selectExpr("location", "listings AS listings_count", "avg_price")
    )
    return with_row_number(
        report, [desc("listings_count"), "location"], "id"
    ).selectExpr("id", *report.columns)


def build_views_by_day(totals: DataFrame) -> DataFrame:
    """Return listing count and views per posting date, from totals by ``posted_date`` (at most one row per day)."""
    return totals.withColumn(
        "mean", exact_mean("views_sum", "listings", precision=12)
    ).selectExpr(
        "CAST(row_number() OVER (ORDER BY posted_date DESC NULLS LAST) AS bigint) AS id",
        "posted_date",
        "listings AS total_listings",
        "views_sum AS total_views",
        "mean AS avg_views_per_listing",
    )


def build_price_histogram(totals: DataFrame) -> DataFrame:
    """Return listing count and mean price per price band, from totals by ``bucket_label``."""
    return (
        totals.groupBy("bucket_label")
        .agg(*_merge_exprs())
        .withColumns(
            {
                **band_bounds("bucket_label"),
                "avg_price": exact_mean("price_sum", "priced"),
            }
        )
        .selectExpr(
            "CAST(row_number() OVER (ORDER BY listings DESC, bucket_label) AS bigint) AS id",
            "bucket_label",
            "bucket_min",
            "bucket_max",
            "listings AS listings_count",
            "avg_price",
        )
    )


def get_most_viewed(fact: DataFrame, limit: int = TOP_LISTINGS_SIZE) -> DataFrame:
    """Return the most viewed fact rows. Null views count as 0, and ties are broken by the lowest fact id."""
    candidates = fact.select(MOST_VIEWED.columns).fillna(0, ["views"])
    return candidates.orderBy(desc("views"), "fact_id").limit(limit)


def lookup_dimension_name(
    top_k_df: DataFrame, dimension: DataFrame, sk_col: str, name_col: str
) -> DataFrame:
    """Add the dimension's stored name (``''`` if missing) to a top-k result, without shuffling the dimension."""
    matched_members = dimension.select(sk_col, name_col).join(
        top_k_df.select(sk_col), sk_col, "semi"
    )
    return top_k_df.join(matched_members, sk_col, "left").withColumn(
        name_col, expr(f"coalesce({name_col}, '')")
    )


def build_top_listings(
    most_viewed: DataFrame, dim_model: DataFrame, dim_location: DataFrame
) -> DataFrame:
    """Rank the :func:`get_most_viewed` rows and add their model and location names."""
    joined_df = lookup_dimension_name(most_viewed, dim_model, "model_sk", "model_name")
    return lookup_join(
        joined_df, dim_location.select("location_sk", "location"), ["location_sk"]
    ).selectExpr(
        "CAST(row_number() OVER (ORDER BY views DESC, fact_id) AS bigint) AS id",
        "fact_id AS source_fact_id",
        "model_name",
        "price_vnd",
        "views",
        "posted_date",
        "coalesce(location, '') AS location",
        "link",
    )
