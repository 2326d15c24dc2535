"""Build test tables from dictionaries. Columns omitted from a row are null."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from forecourt.schemas import (
    CRAWL_PAGES,
    RAW_COLUMNS,
    RAW_FILES,
    RAW_LISTINGS,
    RUN_EVENTS,
    WAREHOUSE_TABLES,
    Table,
)

INPUT_TABLES = (CRAWL_PAGES, RAW_FILES, RAW_LISTINGS, RUN_EVENTS, *WAREHOUSE_TABLES)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(day_number: int) -> date:
    """Return the date of a test day, where day 1 is Friday, 1 March 2024."""
    return date(2024, 3, 1) + timedelta(days=day_number - 1)


def get_nightly_run_time(day_number: int) -> datetime:
    """Return the timestamp of the nightly run at the end of the given test day."""
    return datetime(2024, 3, 1, 23) + timedelta(days=day_number - 1)


def make_sighting(on: int, seq: int, link: str | None, **fields: str | None) -> dict:
    """Build a raw listing row dated ``day(on)``. Unspecified text columns default to empty strings."""
    return {
        **dict.fromkeys(RAW_COLUMNS, ""),
        "batch_date": day(on),
        "seq": seq,
        "link": link,
        **fields,
    }


def _to_arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in table.types.items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


def create_df(spark: SparkSession, table: Table, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(table, rows), table.ddl)


def write_rows(path: Path, table: Table, rows: Iterable[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table, rows), path)
    return str(path)


def write_tables(folder: Path, rows_by_table: Mapping[Table, Iterable[dict]]) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    for table in INPUT_TABLES:
        write_rows(
            folder / f"{table.name}.parquet", table, rows_by_table.get(table, [])
        )
    return str(folder)


def read_rows(folder: str, table: Table) -> list[dict]:
    return pq.read_table(f"{folder}/{table.name}.parquet").to_pylist()
