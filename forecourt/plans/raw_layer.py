"""The raw layer, which stores every sighting ingested from a page or file exactly once and unmodified."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from forecourt.operators.joins import union_all
from forecourt.operators.staging import seq_sql
from forecourt.schemas import FILE_ORDER, PAGE_ORDER, RAW_LISTINGS
from forecourt.sources.files import Folder
from forecourt.sources.raw_csv import read_raw_csv, list_stored_days, write_raw_csv

_RAW_STORE_FOLDERS = {PAGE_ORDER: "raw", FILE_ORDER: "raw_delivered"}


def get_raw_store_path(root: str, order_columns: Sequence[str] = PAGE_ORDER) -> str:
    """Return the raw store path under ``root`` for page or file sightings, depending on ``order_columns``."""
    return f"{root}/{_RAW_STORE_FOLDERS[order_columns]}"


def archive_sightings(
    sightings_df: DataFrame,
    path: str,
    order_columns: Sequence[str],
    batch_dates: Sequence[date] | None = None,
) -> int:
    """Append the sightings whose position is not yet in the raw store at ``path``, and return their count.

    This is idempotent, so an interrupted load can be retried. Only the input's ``batch_dates`` are read from the store.
    """
    spark = sightings_df.sparkSession
    if stored_dates := list_stored_days(spark, path):
        batch_dates = (
            [day for (day,) in sightings_df.select("batch_date").distinct().collect()]
            if batch_dates is None
            else batch_dates
        )
        stored_df = read_raw_csv(
            spark, path, order_columns, stored_dates.intersection(map(str, batch_dates))
        )
        sightings_df = sightings_df.join(
            stored_df, ["batch_date", *order_columns], "anti"
        )
    return write_raw_csv(sightings_df, path, order_columns)


def read_archive(
    spark: SparkSession, root: str, order_columns: Sequence[str]
) -> DataFrame:
    """Read the archived page or file sightings with their position columns. Raises if the archive does not exist."""
    if not Folder(spark, get_raw_store_path(root, order_columns)).exists():
        raise FileNotFoundError(f"the store {root} has no raw history")
    return read_raw_csv(spark, get_raw_store_path(root, order_columns), order_columns)


def read_raw_history(spark: SparkSession, root: str) -> DataFrame:
    """Read all archived sightings in the feed schema, with a stable ``seq``. Raises if no archive exists."""
    source_orders = [
        order_columns
        for order_columns in _RAW_STORE_FOLDERS
        if Folder(spark, get_raw_store_path(root, order_columns)).exists()
    ] or [PAGE_ORDER]
    range_error_sql = "raise_error('a page or file number is too large for a seq')"
    return RAW_LISTINGS.conform(
        union_all(
            read_archive(spark, root, order_columns)
            .withColumn(
                "seq", expr(f"coalesce({seq_sql(order_columns)}, {range_error_sql})")
            )
            .drop(*order_columns)
            for order_columns in source_orders
        )
    )
