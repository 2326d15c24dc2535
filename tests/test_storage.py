"""Tests for the table store and scratch storage."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from forecourt.plans.runs import get_next_run_id
from forecourt.schemas import Table
from forecourt.session import run_concurrently
from forecourt.sources.scratch import materialize, scratch_scope, get_checkpoint_dir
from forecourt.sources.tables import TableStore, read_table
from tests.support.compare import values

UNPARTITIONED_TABLE = Table("plain", "id bigint")
PARTITIONED_TABLE = Table("split", "id bigint, part int", partition="part")


def ids(store, table):
    return [
        row_id
        for (row_id,) in values(TableStore(store.spark, store.root).read(table), "id")
    ]


def create_partitioned_df(spark, start, end):
    return spark.range(start, end).selectExpr("id", "CAST(id div 10 AS int) AS part")


def create_failing_df(spark):
    return spark.range(8).selectExpr(
        "if(id < 7, id, raise_error('made to fail')) AS id", "0 AS part"
    )


def test_missing_table_reads_as_empty_with_declared_schema(store):
    assert store.read(PARTITIONED_TABLE).dtypes == [("id", "bigint"), ("part", "int")]
    assert ids(store, PARTITIONED_TABLE) == []


def test_table_can_be_overwritten_by_query_that_reads_it(spark, store):
    store.replace(UNPARTITIONED_TABLE, spark.range(2))
    assert (
        store.replace(
            UNPARTITIONED_TABLE,
            store.read(UNPARTITIONED_TABLE).selectExpr("id + 10 AS id"),
        )
        == 2
    )
    assert store.append(UNPARTITIONED_TABLE, spark.range(1)) == 1
    assert ids(store, UNPARTITIONED_TABLE) == [0, 10, 11]
    (stale_dir,) = store.outdated_folders()
    assert values(spark.read.parquet(stale_dir), "id") == [(0,), (1,)]


def test_dynamic_partition_overwrite_on_imported_table(spark, store, tmp_path):
    create_partitioned_df(spark, 8, 12).write.parquet(str(tmp_path / "split.parquet"))
    assert store.adopt(str(tmp_path), [UNPARTITIONED_TABLE, PARTITIONED_TABLE]) == [
        "split"
    ]
    store.replace_partitions(PARTITIONED_TABLE, create_partitioned_df(spark, 19, 22))
    store.replace_partitions(PARTITIONED_TABLE, create_partitioned_df(spark, 25, 26))
    store.append(PARTITIONED_TABLE, create_partitioned_df(spark, 0, 1))
    assert ids(store, PARTITIONED_TABLE) == [0, 8, 9, 19, 25]
    assert read_table(spark, str(tmp_path), PARTITIONED_TABLE).count() == 4


def test_failed_multi_table_write_commits_nothing(spark, store):
    store.replace_all(
        {
            UNPARTITIONED_TABLE: spark.range(1),
            PARTITIONED_TABLE: create_partitioned_df(spark, 0, 1),
        }
    )
    with pytest.raises(Exception, match="made to fail"):
        store.replace_all(
            {
                UNPARTITIONED_TABLE: spark.range(5),
                PARTITIONED_TABLE: create_failing_df(spark),
            }
        )
    store.append(PARTITIONED_TABLE, create_partitioned_df(spark, 9, 10))
    assert (ids(store, UNPARTITIONED_TABLE), ids(store, PARTITIONED_TABLE)) == (
        [0],
        [0, 9],
    )


def test_concurrent_write_is_rejected_to_prevent_lost_update(spark, store):
    concurrent_store = TableStore(spark, store.root)
    store.replace(UNPARTITIONED_TABLE, spark.range(1))
    with pytest.raises(FileExistsError):
        concurrent_store.replace(UNPARTITIONED_TABLE, spark.range(5))
    assert ids(store, UNPARTITIONED_TABLE) == [0]


def test_scratch_scope_deletes_only_its_own_files(spark):
    def materialize_to_path(df):
        return Path(urlparse(materialize(df).inputFiles()[0]).path)

    unscoped_file = materialize_to_path(spark.range(1))
    with scratch_scope(spark):
        scoped_files = [
            materialize_to_path(spark.range(1)),
            *run_concurrently(spark, [lambda: materialize_to_path(spark.range(1))]),
        ]
        assert all(
            file.is_relative_to(urlparse(get_checkpoint_dir(spark)).path)
            for file in scoped_files
        )
    assert unscoped_file.exists() and not any(file.exists() for file in scoped_files)
