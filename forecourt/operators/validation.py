"""Parse raw sightings into typed columns and validate them for loading into staging."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, struct

from forecourt.functions.parsing import (
    MAX_INT,
    MAX_MILLIONS,
    day_month_year,
    joined_digits,
    parse_price_millions,
    millions_to_vnd,
)
from forecourt.functions.text import blank_sql
from forecourt.schemas import LISTING, MAX_CHARS, SELLER_MAX_BYTES

IS_ACCEPTED = "reasons = ''"
IS_REJECTED = "reasons != ''"

_RAW_NUMERIC_COLUMNS = ("price_raw", "km_raw", "views_raw")
_LENGTH_CHECKS = (
    f"octet_length(seller) > {SELLER_MAX_BYTES}",
    *(f"length({name}) > {n}" for name, n in MAX_CHARS.items()),
)
_REJECTION_RULES = {
    "too_long": f"CASE {' '.join(f'WHEN {check} THEN true' for check in _LENGTH_CHECKS)} END",
    "price_overflow": f"_millions > {MAX_MILLIONS}",
    "km_overflow": f"_km > {MAX_INT}",
    "views_overflow": f"_views > {MAX_INT}",
    "bad_date": f"posted_date IS NULL AND trim({blank_sql('posted_raw')}) != ''",
}


def with_prices(raw_df: DataFrame, column: str = "price_raw") -> DataFrame:
    """Add ``price_vnd``, parsed from ``column``, and an ``overflow`` flag for prices that do not fit in a bigint."""
    overflow = expr(f"coalesce({_REJECTION_RULES['price_overflow']}, false)")
    parsed_df = raw_df.withColumn("_millions", parse_price_millions(column))
    return parsed_df.withColumns(
        {"price_vnd": millions_to_vnd("_millions"), "overflow": overflow}
    ).drop("_millions")


def with_typed_columns(raw_df: DataFrame) -> DataFrame:
    """Add ``price_vnd``, ``km``, ``views`` and ``posted_date``, each null if its raw value cannot be parsed."""
    return _parse_raw_columns(raw_df).select(*raw_df.columns, *_typed_columns())


def validate(raw_df: DataFrame) -> DataFrame:
    """Add the columns from :func:`with_typed_columns` and a comma-separated list of rejection ``reasons``.

    The raw text columns are left unchanged. Also supports streaming DataFrames.
    """
    reasons_sql = ", ".join(
        f"if({rule}, '{reason}', NULL)" for reason, rule in _REJECTION_RULES.items()
    )
    return _select_with_optimizer_barrier(
        _parse_raw_columns(raw_df),
        raw_df.columns,
        *_typed_columns(),
        expr(f"concat_ws(',', {reasons_sql}) AS reasons"),
    )


def select_listing_columns(typed_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``extra_columns`` and the typed listing columns, replacing null listing strings with ``''``."""
    listing_columns = (
        f"{blank_sql(name)} AS {name}" if data_type == "string" else name
        for name, data_type in LISTING.types.items()
    )
    return typed_df.selectExpr(*extra_columns, *listing_columns)


def get_accepted_sightings(raw_df: DataFrame) -> DataFrame:
    """Return the typed sightings that pass validation. Duplicates are kept, as they do not affect most consumers."""
    return select_listing_columns(
        validate(raw_df).filter(IS_ACCEPTED), "seq", "batch_date"
    )


def get_linked_sightings(raw_df: DataFrame) -> DataFrame:
    """Return the accepted sightings that have a link identifying their ad."""
    return get_accepted_sightings(raw_df).filter("link != ''")


def _parse_raw_columns(raw_df: DataFrame) -> DataFrame:
    return _select_with_optimizer_barrier(
        raw_df.selectExpr(
            "*", *(f"{blank_sql(name)} AS _{name}" for name in _RAW_NUMERIC_COLUMNS)
        ),
        raw_df.columns,
        parse_price_millions("_price_raw").alias("_millions"),
        joined_digits("_km_raw").alias("_km"),
        joined_digits("_views_raw").alias("_views"),
        day_month_year("posted_raw").alias("posted_date"),
    )


def _typed_columns() -> list[Column]:
    int_columns = (
        expr(f"if(_{name} <= {MAX_INT}, CAST(_{name} AS int), NULL) AS {name}")
        for name in ("km", "views")
    )
    return [
        millions_to_vnd("_millions").alias("price_vnd"),
        *int_columns,
        col("posted_date"),
    ]


def _select_with_optimizer_barrier(
    df: DataFrame, passthrough_columns: list[str], *derived_columns: Column
) -> DataFrame:
    """Select columns through a single-row generator that acts as an optimizer barrier.

    This stops Spark from inlining the expressions into each downstream filter, and makes codegen emit
    them as a separate method. A single combined method would be too large for the JVM to JIT-compile.
    """
    return df.select(inline(array(struct(*passthrough_columns, *derived_columns))))
