"""Control log for the daily run: a start and an end event per step, each stored as a small JSON file."""

from __future__ import annotations

import logging
import traceback
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forecourt.functions.time import utc_now
from forecourt.schemas import RUN_EVENTS, STEPS, Table
from forecourt.sources.files import Folder

log = logging.getLogger(__name__)

_EVENTS_TABLE = Table(RUN_EVENTS.name, f"{RUN_EVENTS.ddl}, run_id bigint")


class ControlLog:
    """Step event log, written without a Spark job so that failures are recorded even if all executors are lost."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        job_name: str = "daily_etl",
        log_file: str = "",
    ):
        self._spark = spark
        self._folder = Folder(spark, f"{root}/{_EVENTS_TABLE.name}")
        self._job_name = job_name
        self._log_file = log_file

    def events(self) -> DataFrame:
        """Return all events, each with its ``run_id``."""
        if not self._folder.exists():
            return _EVENTS_TABLE.empty(self._spark)
        return self._spark.read.schema(_EVENTS_TABLE.ddl).json(self._folder.path)

    def highest_run_id(self) -> int:
        """Return the highest id of any started run, or 0 if there is none."""
        return (
            self.events().selectExpr("coalesce(max(run_id), 0)").first()[0]
            if self._folder.exists()
            else 0
        )

    def finished_steps(self, run_id: int) -> set[str]:
        """Return the names of a run's successful steps."""
        run_events_df = self.events().filter(
            (col("run_id") == run_id) & (col("job_name") == self._job_name)
        )
        return {
            name
            for (name,) in run_events_df.filter("status = 'SUCCESS'")
            .select("step_name")
            .collect()
        }

    def record(self, run_id: int, step: str, action: Callable[[], int]) -> int:
        """Run a step, logging its start and end. ``action`` returns its record count; exceptions propagate."""
        last_start_file = self._folder.last("*-RUNNING.json")
        execution = {
            "log_id": int(last_start_file.split("-")[0]) + 1 if last_start_file else 1,
            "run_id": run_id,
            "job_name": self._job_name,
            "step_name": step,
            "step_order": STEPS.index(step) + 1,
        }
        self._add(execution, "RUNNING")
        try:
            record_count = action()
        except Exception:
            self._add(
                execution,
                "FAILED",
                error_message=traceback.format_exc(),
                log_file_path=self._log_file,
            )
            raise
        self._add(
            execution,
            "SUCCESS",
            records_processed=record_count,
            log_file_path=self._log_file,
        )
        return record_count

    def _add(self, execution: dict, status: str, **outcome) -> None:
        event = {
            **execution,
            "status": status,
            "event_time": utc_now().isoformat(timespec="milliseconds"),
            **outcome,
        }
        self._folder.create_json(f"{execution['log_id']:010d}-{status}.json", event)
        log.info("run %s, %s: %s", execution["run_id"], execution["step_name"], status)
