"""Context managers for measuring disk reads and writes in a local Spark session."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import SparkSession

from forecourt.sources.scratch import get_checkpoint_dir


@contextmanager
def disk_use(spark: SparkSession) -> Iterator[dict[str, int]]:
    """Yield a dict populated on exit with the total bytes of new ``shuffle`` and ``scratch`` files."""
    disk_block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(str(local_dir)) for local_dir in disk_block_manager.localDirs()]
    checkpoint_dir = Path(urlparse(get_checkpoint_dir(spark)).path)

    def list_files() -> dict[str, set[Path]]:
        shuffle_files = {
            file
            for local_dir in local_dirs
            for file in local_dir.rglob("shuffle_*.data")
        }
        return {
            "shuffle": shuffle_files,
            "scratch": set(checkpoint_dir.rglob("*.parquet")),
        }

    files_before, bytes_used = list_files(), {}
    yield bytes_used
    bytes_used.update(
        {
            kind: sum(map(_get_file_size, files - files_before[kind]))
            for kind, files in list_files().items()
        }
    )


def track_rows_scanned(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Yield a list populated on exit with the number of rows each stage read from files."""
    return _track_stage_metric(spark, "inputRecords")


def track_shuffle_bytes(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Yield a list populated on exit with shuffle write bytes per stage, even if the shuffle files were cleaned up."""
    return _track_stage_metric(spark, "shuffleWriteBytes")


@contextmanager
def _track_stage_metric(spark: SparkSession, name: str) -> Iterator[list[int]]:
    sc = spark.sparkContext._jsc.sc()
    metric_values = []
    first_stage_id = sc.dagScheduler().nextStageId()
    yield metric_values
    sc.listenerBus().waitUntilEmpty()
    stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo,
        range(first_stage_id, sc.dagScheduler().nextStageId()),
    )
    metric_values.extend(
        getattr(sc.statusStore().lastStageAttempt(stage_id), name)()
        for stage_id in stage_ids
    )


def _get_file_size(file: Path) -> int:
    """Return the file size in bytes, or 0 if the file is missing, since Spark may clean up shuffle files at any time."""
    try:
        return file.stat().st_size
    except FileNotFoundError:
        return 0
