"""Monitor control events for steps that exceed a timeout or never finish."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from forecourt.functions.time import seconds_between, timestamp_literal
from forecourt.operators.run_log import to_executions, pair_start_end_events
from forecourt.schemas import Table
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import TableStore
from forecourt.streaming.runner import start_job

STEP_TIMEOUT = timedelta(hours=1)

_STEP_DDL = "log_id bigint, job_name string, step_name string, start_time timestamp_ntz, status string"
WATCHED_STEPS = Table("watched_steps", f"{_STEP_DDL}, end_time timestamp_ntz")
OVERDUE_STEPS = Table("overdue_steps", f"{_STEP_DDL}, elapsed_seconds bigint")
_LATEST_EVENT_TIME_KEY = "latest_event_time"


def watch_overdue_steps(
    store: TableStore,
    events: DataFrame,
    limit: timedelta = STEP_TIMEOUT,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a table of finished or running executions whose elapsed time is at least ``limit``.

    Running executions are measured against the latest event time seen. A streaming aggregation pairs start and
    end events and emits only the executions updated by each micro-batch. Executions that finish within the limit
    are evicted from the watch list, so it stays small as the log grows.
    """
    timeout_seconds = int(limit.total_seconds())

    def process_batch(batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        (batch_max_time,) = batch_df.selectExpr("max(last_event)").first()
        if batch_max_time is None:
            return
        max_event_time = max(
            batch_max_time,
            datetime.fromisoformat(
                store.note(_LATEST_EVENT_TIME_KEY, batch_max_time.isoformat())
            ),
        )
        watched_df = (
            store.read(WATCHED_STEPS)
            .join(batch_df, "log_id", "anti")
            .unionByName(WATCHED_STEPS.conform(to_executions(batch_df)))
            .withColumn("clock", timestamp_literal(max_event_time))
            .withColumn(
                "elapsed_seconds",
                seconds_between("start_time", "coalesce(end_time, clock)"),
            )
        )
        is_overdue = f"elapsed_seconds >= {timeout_seconds}"
        running_or_overdue_df = watched_df.filter(f"end_time IS NULL OR {is_overdue}")
        store.replace_all(
            {
                WATCHED_STEPS: running_or_overdue_df,
                OVERDUE_STEPS: watched_df.filter(is_overdue),
            }
        )
        store.set_note(_LATEST_EVENT_TIME_KEY, max_event_time.isoformat())

    # Null out the unused message columns to keep the aggregation state small.
    pruned_events = events.withColumns(
        {name: lit(None).cast("string") for name in ("error_message", "log_file_path")}
    )
    return start_job(
        store,
        "overdue_steps",
        pair_start_end_events(pruned_events),
        process_batch,
        interval,
    )
