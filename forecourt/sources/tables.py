"""Parquet table I/O: plain input directories and the transactional store that jobs commit to."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import expr, lit

from forecourt.schemas import WAREHOUSE_TABLES, Table
from forecourt.session import run_concurrently
from forecourt.sources.files import Folder
from forecourt.sources.upserts import get_latest_changes, upsert_rows

_MANIFESTS_DIR = "manifests"


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(table.ddl).parquet(f"{folder}/{table.name}.parquet")


def write_and_count(df: DataFrame, write_fn: Callable[[DataFrameWriter], None]) -> int:
    """Write ``df`` with ``write_fn`` and return the row count, without a second pass over the data."""
    observation = Observation()
    write_fn(df.observe(observation, expr("count(*) AS written")).write)
    return observation.get["written"]


def is_store(spark: SparkSession, folder: str) -> bool:
    """Return whether a :class:`TableStore` has committed anything in ``folder``."""
    return Folder(spark, folder).exists(_MANIFESTS_DIR)


@dataclass
class _Manifest:
    """A snapshot of a store's contents.

    Keyed by table name, ``folders`` lists the current data directories, ``adopted`` gives the external
    directory the table was registered from, and ``superseded`` lists the external partitions overwritten since.
    """

    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    adopted: dict[str, str] = field(default_factory=dict)
    superseded: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


class TableStore:
    """A directory of Parquet tables with atomic commits, so a failed job never exposes partial writes.

    Parquet cannot be updated in place, so every write goes to a new directory. A small manifest lists
    the current directories, and writing the next manifest commits them. Nothing is ever deleted.
    A store supports one writer job at a time, and an instance sees the snapshot that was current
    when it was opened, plus its own writes.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folder = Folder(spark, root)
        self.root = self._folder.path
        self._manifests = Folder(spark, f"{self.root}/{_MANIFESTS_DIR}")
        latest_manifest = self._manifests.last("*.json")
        self._current = (
            _Manifest(**self._manifests.read_json(latest_manifest))
            if latest_manifest
            else _Manifest()
        )
        self._pending = False

    @contextmanager
    def atomic(self) -> Iterator[None]:
        """Commit all writes in the block atomically, or roll them back if it raises. Blocks may be nested."""
        if self._pending:
            yield
            return
        previous_manifest, self._pending = deepcopy(self._current), True
        try:
            yield
            self._current.number += 1
            self._manifests.create_json(
                f"{self._current.number:010d}.json", asdict(self._current)
            )
        except BaseException:
            self._current = previous_manifest
            raise
        finally:
            self._pending = False

    def adopt(
        self, folder: str, tables: Iterable[Table] = WAREHOUSE_TABLES
    ) -> list[str]:
        """Register missing tables from ``<folder>/<name>.parquet`` without copying or modifying the files.

        Returns the names of the newly registered tables.
        """
        source = Folder(self.spark, folder)
        names = [
            table.name
            for table in tables
            if not self.holds(table) and source.exists(f"{table.name}.parquet")
        ]
        with self.atomic():
            self._current.adopted.update(dict.fromkeys(names, source.full_path()))
        return names

    def holds(self, table: Table) -> bool:
        """Return whether the table has been written or registered with :meth:`adopt`."""
        return (
            table.name in self._current.folders or table.name in self._current.adopted
        )

    def folder_count(self, table: Table) -> int:
        """Return the table's number of data directories. Appends increase it, and :meth:`replace` resets it."""
        return len(self._folders(table))

    def partitions(self, table: Table) -> Counter[str]:
        """Return the number of data directories for each written partition value."""
        return Counter(map(_partition_value, self._folders(table)))

    def read(self, table: Table) -> DataFrame:
        """Read the table's current rows. A missing table returns an empty DataFrame."""
        df = self._read_adopted(table)
        folders = self._folders(table)
        if df is None:
            df = self._read_written(table, folders)
        elif folders:
            df = df.unionByName(self._read_written(table, folders))
        if self._folders(table.changes):
            return upsert_rows(
                table, df, get_latest_changes(table, self.read(table.changes))
            )
        return df

    def replace(self, table: Table, df: DataFrame) -> int:
        """Overwrite the table with ``df``. Like the other write methods, returns the number of rows written."""
        with self.atomic():
            self._current.folders[table.name], row_count = self._write(table, df)
            self._current.adopted.pop(table.name, None)
            self._current.folders.pop(table.changes.name, None)
        return row_count

    def replace_all(self, dfs_by_table: Mapping[Table, DataFrame]) -> dict[str, int]:
        """Overwrite several tables concurrently and commit them atomically."""
        with self.atomic():
            row_counts = run_concurrently(
                self.spark,
                (partial(self.replace, *item) for item in dfs_by_table.items()),
            )
        return {
            table.name: row_count for table, row_count in zip(dfs_by_table, row_counts)
        }

    def replace_partitions(
        self, table: Table, df: DataFrame, also: Iterable[object] = ()
    ) -> int:
        """Overwrite the partitions present in ``df``, plus those listed in ``also`` even if they end up empty."""
        with self.atomic():
            new_folders, row_count = self._write(table, df)
            replaced_partitions = {*map(_partition_value, new_folders), *map(str, also)}
            retained_folders = [
                folder
                for folder in self._folders(table)
                if _partition_value(folder) not in replaced_partitions
            ]
            self._current.folders[table.name] = retained_folders + new_folders
            if table.name in self._current.adopted:
                superseded = self._current.superseded
                superseded[table.name] = sorted(
                    replaced_partitions.union(superseded.get(table.name, []))
                )
        return row_count

    def append(self, table: Table, df: DataFrame) -> int:
        """Append ``df`` to the table."""
        with self.atomic():
            new_folders, row_count = self._write(table, df)
            self._current.folders[table.name] = self._folders(table) + (
                new_folders if row_count else []
            )
        return row_count

    def append_and_read(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df`` and return only the appended rows, read back from their files to avoid recomputation."""
        previous_folder_count = self.folder_count(table)
        self.append(table, df)
        return self._read_written(table, self._folders(table)[previous_folder_count:])

    def note(self, key: str, default: Any = None) -> Any:
        """Return a small JSON metadata value committed with the tables, such as a job's progress."""
        return self._current.notes.get(key, default)

    def set_note(self, key: str, value: Any) -> None:
        """Set a :meth:`note` metadata value, committed with the other writes in the current transaction."""
        with self.atomic():
            self._current.notes[key] = value

    def outdated_folders(self) -> list[str]:
        """List the data directories no current table references, for a retention policy to expire between jobs."""
        referenced_folders = {
            f"{name}/{folder}"
            for name, folders in self._current.folders.items()
            for folder in folders
        }
        all_folders = self._folder.glob("*/version=*") + self._folder.glob(
            "*/*/version=*"
        )
        return [
            f"{self.root}/{name}"
            for name in all_folders
            if name not in referenced_folders
        ]

    def _folders(self, table: Table) -> list[str]:
        return self._current.folders.get(table.name, [])

    def _read_adopted(self, table: Table) -> DataFrame | None:
        if table.name not in self._current.adopted:
            return None
        df = read_table(self.spark, self._current.adopted[table.name], table)
        if superseded := self._current.superseded.get(table.name):
            values_sql = ", ".join(
                f"CAST('{value}' AS {table.types[table.partition]})"
                for value in superseded
            )
            return df.filter(f"{table.partition} NOT IN ({values_sql})")
        return df

    def _read_written(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            return table.empty(self.spark)
        table_path = f"{self.root}/{table.name}"
        reader = self.spark.read.schema(table.ddl).option("basePath", table_path)
        return reader.parquet(
            *(f"{table_path}/{folder}" for folder in folders)
        ).selectExpr(*table.columns)

    def _write(self, table: Table, df: DataFrame) -> tuple[list[str], int]:
        table_path = f"{self.root}/{table.name}"
        version = f"v{uuid4().hex}"
        df = table.conform(df)
        if not table.partition:
            return [f"version={version}"], write_and_count(
                df, lambda writer: writer.parquet(f"{table_path}/version={version}")
            )
        row_count = write_and_count(
            df.withColumn("version", lit(version)),
            lambda writer: writer.parquet(
                table_path, mode="append", partitionBy=[table.partition, "version"]
            ),
        )
        return Folder(self.spark, table_path).glob(f"*/version={version}"), row_count


def _partition_value(folder: str) -> str:
    return folder.split("/")[0].split("=")[1]
