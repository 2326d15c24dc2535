"""Read and write sightings as UTF-8 CSV with the site's headers, in a dialect that round-trips losslessly.

Each file contains the 18 text columns, followed by the columns that order its rows within a day. The raw
store is partitioned by day. Feed files, which are consumed by a stream, may mix late-arriving rows from
many days, so they include ``batch_date`` as their last column.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt.schemas import (
    FEED_ORDER,
    HEADERS,
    RAW_COLUMNS,
    Table,
    string_columns_ddl,
)
from forecourt.sources.files import Folder
from forecourt.sources.tables import write_and_count

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # With the default value, the reader drops NUL characters from values that contain a quote.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Values may contain line breaks, so files are not splittable and must stay small.
_WRITE_OPTIONS = {**_CSV_OPTIONS, "quoteAll": True, "maxRecordsPerFile": 250_000}
_READ_OPTIONS = {**_CSV_OPTIONS, "multiLine": True, "mode": "FAILFAST"}


def _layout(order_columns: Sequence[str]) -> Table:
    order_ddl = ", ".join(f"{column} bigint" for column in order_columns)
    return Table(
        "raw", f"{string_columns_ddl(RAW_COLUMNS)}, {order_ddl}, batch_date date"
    )


def _select_sighting_columns(df: DataFrame, order_columns: Sequence[str]) -> DataFrame:
    return df.selectExpr(
        *order_columns,
        "batch_date",
        *(f"coalesce({name}, '') AS {name}" for name in RAW_COLUMNS),
    )


def _append_csv(
    raw_df: DataFrame,
    path: str,
    extra_columns: Sequence[str],
    partition_columns: Sequence[str],
) -> int:
    text_exprs = (
        f"coalesce({column}, '') AS `{header}`" for column, header in HEADERS.items()
    )
    # Use a unique attempt ID, or this write would also commit the files left behind by a crashed write.
    attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
    return write_and_count(
        raw_df.selectExpr(*text_exprs, *extra_columns, *partition_columns),
        lambda writer: writer.options(**_WRITE_OPTIONS, **attempt_options)
        .partitionBy(*partition_columns)
        .mode("append")
        .csv(path),
    )


def write_raw_csv(
    raw_df: DataFrame, path: str, order_columns: Sequence[str] = FEED_ORDER
) -> int:
    """Append sightings to their daily partitions and return the row count. Only nulls are altered, to ``''``."""
    return _append_csv(raw_df, path, order_columns, ["batch_date"])


def list_stored_days(spark: SparkSession, path: str) -> set[str]:
    """Return the days that have a partition in the raw store, as ``yyyy-mm-dd``."""
    return {name.partition("=")[2] for name in Folder(spark, path).glob("batch_date=*")}


def read_raw_csv(
    spark: SparkSession,
    path: str,
    order_columns: Sequence[str] = FEED_ORDER,
    days: Iterable[date | str] | None = None,
) -> DataFrame:
    """Read the raw store, or only the partitions for ``days``. Days without a partition return no rows."""
    root = Folder(spark, path)
    subdirs = [""] if days is None else [f"batch_date={day}" for day in days]
    paths = [f"{root.path}/{name}" for name in subdirs if root.exists(name)]
    reader = spark.read.schema(_layout(order_columns).ddl).options(
        basePath=root.path, **_READ_OPTIONS
    )
    return _select_sighting_columns(
        reader.csv(paths) if paths else _layout(order_columns).empty(spark),
        order_columns,
    )


def write_feed_files(
    raw_df: DataFrame, path: str, partition_columns: Sequence[str] = ()
) -> int:
    """Write sightings as feed files, partitioned by ``partition_columns``."""
    return _append_csv(raw_df, path, [*FEED_ORDER, "batch_date"], partition_columns)


def stream_feed_files(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream feed files as they arrive in a directory, or in the directories matching a glob pattern."""
    reader = spark.readStream.schema(_layout(FEED_ORDER).ddl).options(**_READ_OPTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _select_sighting_columns(reader.csv(path), FEED_ORDER)
