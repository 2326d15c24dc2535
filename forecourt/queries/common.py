"""Shared query helpers: input readers, output stores and reusable SQL fragments."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators.star import Dimensions, get_latest_snapshot
from forecourt.plans.raw_layer import read_raw_history
from forecourt.plans.runs import get_max_recorded_run_id
from forecourt.schemas import (
    DIMENSIONS,
    FACT,
    RAW_LISTINGS,
    RUN_EVENTS,
    Dimension,
    Table,
)
from forecourt.sources.control_log import ControlLog
from forecourt.sources.files import Folder
from forecourt.sources.scratch import new_scratch_path
from forecourt.sources.tables import TableStore, is_store, read_table

# Timestamp for written rows unless a query overrides it. A fixed default keeps results reproducible.
RUN_TIME = datetime(2024, 4, 8)
RUN_TIME_SQL = f"TIMESTAMP '{RUN_TIME}'"


def read_input(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table from ``folder``, which holds either ``<name>.parquet`` inputs or the daily run's table store."""
    if not is_store(spark, folder):
        return read_table(spark, folder, table)
    if table == RAW_LISTINGS:
        return read_raw_history(spark, folder)
    if table == RUN_EVENTS:
        return table.conform(ControlLog(spark, folder).events())
    store = TableStore(spark, folder)
    if not store.holds(table):
        raise FileNotFoundError(f"the store {folder} has no table {table.name}")
    return store.read(table)


def read_latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Read the fact rows with the highest run ID. A store records that ID, so earlier runs are not scanned."""
    if is_store(spark, folder):
        store = TableStore(spark, folder)
        if (run_id := get_max_recorded_run_id(store)) is not None:
            return store.read(FACT).filter(f"run_id = {run_id}")
    return get_latest_snapshot(read_input(spark, folder, FACT))


def read_labels(spark: SparkSession, folder: str, table: Table) -> DataFrame | None:
    """Read a table of manual labels, or return None if it does not exist in ``folder``."""
    return (
        read_table(spark, folder, table)
        if Folder(spark, folder).exists(f"{table.name}.parquet")
        else None
    )


def open_output_store(spark: SparkSession, target: str | None = None) -> TableStore:
    """Open the store at ``target``, or a new one in the shared scratch directory."""
    return TableStore(spark, target or new_scratch_path(spark, "store"))


def open_warehouse_store(
    spark: SparkSession, folder: str, target: str | None = None
) -> TableStore:
    """Open an output store, initialising any missing warehouse tables from ``folder``."""
    if is_store(spark, folder):
        raise ValueError(
            f"{folder} is a store; load it with the jobs in forecourt.plans or their commands"
        )
    store = open_output_store(spark, target)
    store.adopt(folder)
    return store


def read_dimensions(
    spark: SparkSession, folder: str, dimensions: Iterable[Dimension] = DIMENSIONS
) -> Dimensions:
    """Read the given dimension tables from ``folder``, by default all six."""
    return {
        dimension: read_input(spark, folder, dimension.table)
        for dimension in dimensions
    }


def normalize_text_sql(expr: str) -> str:
    """Build SQL that lowercases a string and strips its accents and trailing spaces."""
    return f"rtrim(strip_accents(lower({expr})), ' ')"


def mean_sql(column: str, precision: int = 18) -> str:
    """Build SQL for the exact mean of a column, rounded half up to four decimals and then to two."""
    total = f"sum({column})"
    count = f"nullif(count({column}), 0)"
    cents = f"sign({total}) * (((20000 * abs({total}) + {count}) // (2 * {count}) + 50) // 100)"
    return f"TRY_CAST(CAST({cents} AS DECIMAL(30,0)) * 0.01 AS DECIMAL({precision},2))"


def quantile_sql(column: str, percentile: int) -> str:
    """Build SQL for a nearest-rank percentile: the non-null value at rank ``ceil(percentile * n / 100)``."""
    return f"(list({column} ORDER BY {column}) FILTER ({column} IS NOT NULL))[({percentile} * count({column}) + 99) // 100]"


LATEST_SNAPSHOT_SQL = (
    "SELECT * FROM fact_listing WHERE run_id = (SELECT max(run_id) FROM fact_listing)"
)
