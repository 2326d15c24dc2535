"""Build the control table: one row per step execution, aggregated from its start and end events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

ERROR_MAX_CHARS = 2000


def pair_start_end_events(events: DataFrame) -> DataFrame:
    """Return the ``start`` event, final ``end`` event and ``last_event`` time for each ``log_id``.

    The latest end event is used, with failures taking precedence on ties. The aggregates are unaffected
    by event order and duplicates, so this also runs as a streaming aggregation.
    """
    start_sql = "struct(event_time, job_name, step_name, step_order)"
    end_sql = "struct(event_time, status = 'FAILED' AS failed, status, records_processed, error_message, log_file_path)"
    return (
        events.withColumn(
            "error_message", expr(f"right(error_message, {ERROR_MAX_CHARS})")
        )
        .groupBy("log_id")
        .agg(
            expr(f"max(if(status = 'RUNNING', {start_sql}, NULL)) AS start"),
            expr(f"max(if(status IN ('SUCCESS', 'FAILED'), {end_sql}, NULL)) AS `end`"),
            expr("max(event_time) AS last_event"),
        )
    )


def to_executions(paired_events: DataFrame) -> DataFrame:
    """Convert paired events to control table rows, dropping end events that have no start event."""
    return paired_events.filter("start IS NOT NULL").selectExpr(
        "log_id",
        "start.job_name",
        "start.step_name",
        "start.step_order",
        "start.event_time AS start_time",
        "`end`.event_time AS end_time",
        "coalesce(`end`.status, 'RUNNING') AS status",
        "coalesce(`end`.records_processed, 0) AS records_processed",
        "if(`end` IS NULL, NULL, coalesce(`end`.error_message, '')) AS error_message",
        "if(`end` IS NULL, NULL, coalesce(`end`.log_file_path, '')) AS log_file_path",
    )


def build_run_log(events: DataFrame) -> DataFrame:
    """Build the control table from an event log."""
    return to_executions(pair_start_end_events(events))
