"""Merge-on-read upserts for keyed tables, whose cost scales with the number of changes rather than table size.

Parquet cannot be updated in place. Small sets of changed rows are therefore appended to a change log table,
merged at read time, and compacted into the base table once enough have accumulated.
"""

from __future__ import annotations

from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from forecourt.operators.joins import filter_by_ids
from forecourt.schemas import Table
from forecourt.session import estimate_size_bytes

if TYPE_CHECKING:
    from forecourt.sources.tables import TableStore

# Compact the table after this many appends, or once the changes reach this fraction of its size.
MAX_APPENDS, MAX_SHARE = 16, 0.5


def upsert_rows(table: Table, target_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return ``target_df`` with ``updates_df`` upserted by the table's key."""
    return table.conform(
        target_df.join(updates_df.select(table.key), table.key, "anti")
    ).union(table.conform(updates_df))


def get_latest_changes(table: Table, change_log_df: DataFrame) -> DataFrame:
    """Return the latest change for each key. A key has at most :data:`MAX_APPENDS` versions."""
    recency_rank = expr(
        f"row_number() OVER (PARTITION BY {table.key} ORDER BY change_no DESC)"
    )
    return change_log_df.withColumn("age", recency_rank).filter("age = 1")


def apply_changes(
    store: TableStore,
    table: Table,
    updates_df: DataFrame,
    source_df: DataFrame | None = None,
    replaced_keys_df: DataFrame | None = None,
) -> None:
    """Upsert rows by the table's key, either by appending to the change log or by rewriting the table.

    The choice depends on the size of the files behind ``updates_df``, or behind ``source_df`` when the updates
    come from a join. Readers see the same rows either way. Passing ``replaced_keys_df`` lets a rewrite avoid
    shuffling the unchanged rows.
    """
    current_df = store.read(table)
    append_count = store.folder_count(table.changes)
    pending_bytes = (
        estimate_size_bytes(store.read(table.changes)) if append_count else 0
    )
    change_bytes = pending_bytes + estimate_size_bytes(
        updates_df if source_df is None else source_df
    )
    if append_count < MAX_APPENDS and change_bytes < MAX_SHARE * estimate_size_bytes(
        current_df
    ):
        store.append(
            table.changes, updates_df.withColumn("change_no", lit(append_count))
        )
    elif replaced_keys_df is None:
        store.replace(table, upsert_rows(table, current_df, updates_df))
    else:
        store.replace(
            table,
            table.conform(filter_by_ids(current_df, replaced_keys_df, "anti")).union(
                table.conform(updates_df)
            ),
        )
