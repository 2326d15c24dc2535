"""Star schema operators: staging cleansing, SCD Type 1 dimension merges and fact snapshots."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_first, coalesce, col, expr, lit, xxhash64

from forecourt.functions.parsing import abs_or_null, plain_year, positive_count
from forecourt.functions.text import business_key, build_natural_key
from forecourt.functions.time import timestamp_literal
from forecourt.operators.joins import lookup_join_all, row_bytes_sql, union_all
from forecourt.operators.numbering import with_row_number
from forecourt.schemas import DIMENSIONS, FACT, SELLER_MAX_CHARS, Dimension

Dimensions = Mapping[Dimension, DataFrame]


def cleanse(staging_df: DataFrame) -> DataFrame:
    """Clean the numeric columns, truncate ``seller`` to its dimension column's width and add the six business keys."""
    cleansed_df = staging_df.withColumns(
        {
            "price_vnd": abs_or_null("price_vnd"),
            "km": abs_or_null("CAST(km AS bigint)"),
            "views": abs_or_null("views"),
            "model_year": plain_year("year_raw"),
            "seats": positive_count("seats_raw"),
            "doors": positive_count("doors_raw"),
            "seller": expr(f"left(seller, {SELLER_MAX_CHARS})"),
        }
    )
    return cleansed_df.withColumns(
        {dimension.key: business_key(*dimension.identity) for dimension in DIMENSIONS}
    )


def extract_dimension_members(
    cleansed_df: DataFrame,
    dimensions: Sequence[Dimension] = DIMENSIONS,
    age: str = "id",
    recency: str = "id",
) -> DataFrame:
    """Extract the distinct members of several dimensions from cleansed staging into one DataFrame.

    Each row has the ``dimension`` name, the ``business_key``, the minimum ``age`` as ``first_id``, the ``last_id``, and
    the most recent row's ``attributes`` as an array of strings. All single-attribute dimensions share one scan.
    """
    ranked_df = cleansed_df.selectExpr("*", f"{age} AS age", f"{recency} AS recency")

    def aggregate_members(
        df: DataFrame, natural_key: Column, latest_value_sql: str, attributes_sql: str
    ) -> DataFrame:
        members_df = df.groupBy(
            xxhash64(natural_key), "dimension", natural_key.alias("text")
        ).agg(
            expr("min(age) AS first_id"),
            expr("max(id) AS last_id"),
            expr(f"max_by({latest_value_sql}, recency) AS last"),
        )
        return members_df.selectExpr(
            "dimension",
            "md5(text) AS business_key",
            "first_id",
            "last_id",
            attributes_sql,
        )

    member_dfs = [
        aggregate_members(
            ranked_df.withColumn("dimension", lit(d.name)),
            build_natural_key(*d.identity),
            _attribute_array_sql(d),
            "last AS attributes",
        )
        for d in dimensions
        if len(d.attributes) > 1
    ]
    if single_attribute_names := [d.name for d in dimensions if len(d.attributes) == 1]:
        # The value can be derived from the key, except that null and '' share a key. Aggregating only an is-null
        # flag lets Spark use a hash aggregate, whereas a string would force it to sort all of staging.
        unpivoted_df = ranked_df.unpivot(
            ["id", "age", "recency"], single_attribute_names, "dimension", "value"
        )
        member_dfs.append(
            aggregate_members(
                unpivoted_df,
                build_natural_key("value"),
                "value IS NULL",
                "array(if(last, NULL, text)) AS attributes",
            )
        )
    return union_all(member_dfs)


def build_dimension_rows(
    members_df: DataFrame,
    dimension: Dimension,
    surrogate_key: Column,
    run_time: datetime,
) -> DataFrame:
    """Return one dimension's rows from :func:`extract_dimension_members` in its table schema, keyed by ``surrogate_key``."""
    attribute_columns = {
        name: col("attributes")[index]
        for index, name in enumerate(dimension.attributes)
    }
    metadata_columns = {
        dimension.sk: surrogate_key,
        "updated_at": timestamp_literal(run_time),
    }
    return dimension.table.conform(
        members_df.filter(f"dimension = '{dimension.name}'").withColumns(
            attribute_columns | metadata_columns
        )
    )


class DimensionChange(NamedTuple):
    """The result of merging members into one dimension.

    ``rows`` holds the new or changed rows, or None if there are none. After the merge the dimension has
    ``size`` members, whose business and surrogate ``keys`` take up ``key_bytes`` in memory.
    """

    rows: DataFrame | None
    size: int
    keys: DataFrame
    key_bytes: int


DimensionChanges = Mapping[Dimension, DimensionChange]


def compute_dimension_changes(
    stored_dimensions: Dimensions, members_df: DataFrame, run_time: datetime
) -> DimensionChanges:
    """Compute the changes from merging the output of :func:`extract_dimension_members` into each dimension.

    Existing surrogate keys never change. New members get sequential keys after the highest, in ``first_id`` order.
    """
    existing_df = union_all(
        df.selectExpr(
            f"'{d.name}' AS dimension",
            "business_key",
            f"{d.sk} AS sk",
            f"{_attribute_array_sql(d)} AS stored",
        )
        for d, df in stored_dimensions.items()
    )
    changed_df = members_df.join(
        existing_df, ["business_key", "dimension"], "left"
    ).filter("NOT attributes <=> stored")
    changed_df = with_row_number(
        changed_df.drop("stored"),
        ["dimension", asc_nulls_first("sk"), "first_id"],
        "slot",
    )
    # Count each member once: stored members from ``existing_df`` and new members from ``changed_df``.
    member_bytes_sql = f"if(sk IS NULL OR slot IS NULL, {row_bytes_sql(existing_df.select('business_key', 'sk').schema)}, NULL)"
    agg_exprs = (
        "min(slot)",
        "greatest(max(sk), 0)",
        "any(sk IS NULL)",
        f"count({member_bytes_sql})",
        f"sum({member_bytes_sql})",
    )
    stats_df = (
        changed_df.select("dimension", "business_key", "sk", "slot")
        .union(existing_df.selectExpr("dimension", "business_key", "sk", "NULL"))
        .groupBy("dimension")
        .agg(*map(expr, agg_exprs))
    )
    stats_by_dimension = {name: values for name, *values in stats_df.collect()}
    changes = {}
    for dimension, stored_df in stored_dimensions.items():
        first_row_number, max_key, has_new_members, size, key_bytes = (
            stats_by_dimension.get(dimension.name, (None, 0, False, 0, 0))
        )
        surrogate_key = coalesce("sk", col("slot") - first_row_number + 1 + max_key)
        upserts_df = first_row_number and build_dimension_rows(
            changed_df, dimension, surrogate_key, run_time
        )
        keys_df = stored_df.select("business_key", dimension.sk)
        if has_new_members:
            keys_df = keys_df.union(
                upserts_df.filter(col(dimension.sk) > max_key).select(keys_df.columns)
            )
        changes[dimension] = DimensionChange(upserts_df, size, keys_df, key_bytes)
    return changes


def _attribute_array_sql(dimension: Dimension) -> str:
    return f"array({', '.join(f'CAST({name} AS string)' for name in dimension.attributes)})"


def resolve_surrogate_keys(
    cleansed_df: DataFrame, dimensions: Dimensions, key_bytes: Sequence[int] = ()
) -> DataFrame:
    """Look up the surrogate key for each business key. Pass ``key_bytes`` to skip measuring the dimension sizes."""
    lookups = [
        (df.selectExpr(f"business_key AS {d.key}", d.sk), [d.key])
        for d, df in dimensions.items()
    ]
    return lookup_join_all(cleansed_df, lookups, sizes=key_bytes)


def build_fact_snapshot(
    cleansed_df: DataFrame,
    changes: DimensionChanges,
    run_id: int,
    run_time: datetime,
    id_offset: int,
) -> DataFrame:
    """Build one fact row per cleansed staging row, with ids above ``id_offset``. ``changes`` need not be written yet."""
    dimension_keys = {d: change.keys for d, change in changes.items()}
    key_bytes = [c.key_bytes for c in changes.values()]
    metadata_columns = {
        "fact_id": col("slot") + id_offset,
        "run_id": lit(run_id),
        "loaded_at": timestamp_literal(run_time),
    }
    return FACT.conform(
        resolve_surrogate_keys(cleansed_df, dimension_keys, key_bytes).withColumns(
            metadata_columns
        )
    )


def get_latest_snapshot(fact_df: DataFrame) -> DataFrame:
    """Return the fact rows with the highest run id. The id is collected first so the scan can prune other runs."""
    return fact_df.filter(col("run_id") == fact_df.selectExpr("max(run_id)").first()[0])


def with_dimension_attributes(fact_df: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Left join each dimension's attributes. Rows with a null or orphaned key are kept, with null attributes."""
    return lookup_join_all(
        fact_df,
        [(df.selectExpr(d.sk, *d.attributes), [d.sk]) for d, df in dimensions.items()],
    )


def with_business_keys(fact_df: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Replace surrogate keys with business keys, which are comparable across copies of the warehouse."""
    joined_df = lookup_join_all(
        fact_df,
        [
            (df.selectExpr(d.sk, f"business_key AS {d.key}"), [d.sk])
            for d, df in dimensions.items()
        ],
    )
    key_columns = (dimension.key for dimension in dimensions)
    return joined_df.selectExpr(
        "link",
        "fact_id",
        "run_id",
        *key_columns,
        "price_vnd",
        "km",
        "posted_date",
        "views",
        "loaded_at",
    )
