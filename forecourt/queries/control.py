"""Queries on the control log of the load jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators.run_log import build_run_log
from forecourt.quality import jobs
from forecourt.queries.common import open_output_store, quantile_sql, read_input
from forecourt.schemas import RUN_EVENTS, RUN_LOG

EXECUTIONS_SQL = """
WITH starts AS (SELECT DISTINCT * FROM run_events WHERE status = 'RUNNING'),
ends AS (
    SELECT * FROM run_events WHERE status IN ('SUCCESS', 'FAILED')
    QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY event_time DESC, status) = 1)
SELECT s.log_id, s.job_name, s.step_name, s.step_order, s.event_time AS start_time, e.event_time AS end_time,
       coalesce(e.status, 'RUNNING') AS status, coalesce(e.records_processed, 0) AS records_processed,
       CASE WHEN e.log_id IS NOT NULL THEN coalesce(right(e.error_message, 2000), '') END AS error_message,
       CASE WHEN e.log_id IS NOT NULL THEN coalesce(e.log_file_path, '') END AS log_file_path
FROM starts s LEFT JOIN ends e ON s.log_id = e.log_id
"""


def fold_run_log(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write and return the control table: one row per step execution, with its outcome."""
    store = open_output_store(spark, target)
    store.replace(RUN_LOG, build_run_log(read_input(spark, folder, RUN_EVENTS)))
    return store.read(RUN_LOG)


STEP_HEALTH_SQL = f"""
WITH timed AS (
    SELECT *, CASE WHEN status = 'SUCCESS' AND end_time >= start_time
                   THEN (epoch_us(end_time) - epoch_us(start_time)) // 1000000 END AS duration,
           row_number() OVER (PARTITION BY job_name, step_name ORDER BY log_id)
           - row_number() OVER (PARTITION BY job_name, step_name, status ORDER BY log_id) AS island
    FROM ({EXECUTIONS_SQL}))
SELECT job_name, step_name, count(*) AS executions, count(*) FILTER (status = 'FAILED') AS failed,
       count(*) FILTER (status = 'RUNNING') AS running,
       {quantile_sql("duration", 50)} AS median_seconds, {quantile_sql("duration", 95)} AS p95_seconds,
       max(CASE WHEN status = 'FAILED' THEN streak ELSE 0 END) AS longest_failure_streak
FROM (SELECT *, count(*) OVER (PARTITION BY job_name, step_name, status, island) AS streak FROM timed)
GROUP BY job_name, step_name
"""


def step_health(spark: SparkSession, folder: str) -> DataFrame:
    """Report failure counts, durations and the longest failure streak per job and step."""
    return jobs.compute_step_health(
        build_run_log(read_input(spark, folder, RUN_EVENTS))
    )


RUN_OUTCOMES_SQL = f"""
WITH marked AS (
    SELECT *, coalesce(step_order <= lag(step_order) OVER (PARTITION BY job_name ORDER BY log_id), true) AS begins
    FROM ({EXECUTIONS_SQL})),
runs AS (
    SELECT min(log_id) AS first_log_id, job_name, count(*) AS executions, min(start_time) AS start_time,
           max(end_time) AS end_time, bool_or(status = 'FAILED') AS failed,
           list(CASE WHEN status = 'SUCCESS' THEN step_order ELSE 0 END) AS done
    FROM (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY job_name ORDER BY log_id) AS run FROM marked)
    GROUP BY job_name, run)
SELECT first_log_id, job_name, executions, start_time, end_time,
       CASE WHEN failed THEN 'FAILED' WHEN restart_step IS NULL THEN 'SUCCESS' ELSE 'INCOMPLETE' END AS outcome,
       restart_step
FROM (SELECT *, list_min([step FOR step IN [1, 2, 3, 4] IF NOT list_contains(done, step)]) AS restart_step FROM runs)
"""


def run_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Group step executions into runs, each with its outcome and the step to restart from."""
    return jobs.compute_run_outcomes(
        build_run_log(read_input(spark, folder, RUN_EVENTS))
    )
