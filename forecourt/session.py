"""Spark session setup, size estimates and limits, and concurrent job submission."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

MAX_GROUP_ROWS = "spark.forecourt.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000
MAX_MEASURED_BROADCAST = "spark.forecourt.maxMeasuredBroadcast"
DEFAULT_MAX_MEASURED_BROADCAST = "64m"

# HTML and ad text compress about 10x, so this many bytes on disk are enough to justify a task.
_BYTES_PER_PARSING_TASK = 128 * 1024


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("forecourt").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            # One run compiles several hundred generated classes, and a streaming job reuses them for each delivery.
            "spark.sql.codegen.cache.maxEntries": "2000",
            # Capturing each column's call site costs several JVM calls per expression.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task processes. Larger groups are split."""
    return int(spark.conf.get(MAX_GROUP_ROWS, str(DEFAULT_MAX_GROUP_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return _get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")


def get_max_measured_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes for data of measured size, or -1 if broadcasting is disabled."""
    if get_max_broadcast_bytes(spark) < 0:
        return -1
    return _get_conf_bytes(
        spark, MAX_MEASURED_BROADCAST, DEFAULT_MAX_MEASURED_BROADCAST
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame, derived from its files without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition an input that is too small for Spark to split across cores. Other inputs are not shuffled."""
    if df.isStreaming:
        return df
    spark = df.sparkSession
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _BYTES_PER_PARSING_TASK
    )
    num_splits = max(
        size_bytes // _get_conf_bytes(spark, "spark.sql.files.openCostInBytes"), 1
    )
    improves_parallelism = num_partitions > 2 * num_splits and num_partitions > 2 * len(
        df.inputFiles()
    )
    return df.repartition(num_partitions) if improves_parallelism else df


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that small writes do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def _get_conf_bytes(spark: SparkSession, key: str, *default: str) -> int:
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(key, *default).strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
