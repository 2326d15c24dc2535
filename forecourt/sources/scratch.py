"""Materialize intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from forecourt.sources.files import Folder

# Small row groups let the output of one oversized task be read by many tasks in parallel.
_ROW_GROUP_BYTES = 16 * 1024 * 1024

_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory set by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="forecourt-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete everything :func:`materialize` wrote in this block on exit. Commit all results inside the block."""
    with Folder(spark, get_checkpoint_dir(spark)).temporary_subfolder() as path:
        token = _scratch_scope.set(path)
        try:
            yield
        finally:
            _scratch_scope.reset(token)


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Compute ``rows`` once and store them as Parquet, which provides size statistics and column pruning.

    For large text columns, use a stronger ``compression`` codec than the session default, such as ``zstd``.
    """
    return _write_and_read_back(rows, _new_table_path(rows.sparkSession), compression)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate tables it materialized."""
    path = _new_table_path(spark)
    with scratch_scope(spark):
        return _write_and_read_back(compute(), path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``, computing them once and preserving their partitioning."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def _new_table_path(spark: SparkSession) -> str:
    return f"{_scratch_scope.get() or get_checkpoint_dir(spark)}/rows-{uuid4().hex}"


def _write_and_read_back(
    rows: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    rows.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
        path, compression=compression
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
