"""Health metrics for the load jobs, computed from the executions in the control table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from forecourt.functions.time import seconds_between
from forecourt.operators.ordering import exact_quantiles, with_running_aggregate
from forecourt.schemas import STEPS
from forecourt.sources.scratch import materialize


def compute_step_health(executions_df: DataFrame) -> DataFrame:
    """Compute status counts, median and p95 durations, and the longest failure streak per job and step."""
    step_keys = ["job_name", "step_name"]
    timed_df = materialize(
        executions_df.select(
            *step_keys,
            "log_id",
            "status",
            seconds_between("start_time", "end_time").alias("seconds"),
        )
    )
    # Consecutive failures share the same running count of non-failed executions, which identifies the streak.
    non_failure_flag = expr("if(status = 'FAILED', 0L, 1L)")
    outcomes_df = (
        with_running_aggregate(
            timed_df.drop("seconds"),
            step_keys,
            ["log_id"],
            F.sum,
            non_failure_flag,
            "streak",
        )
        .groupBy(*step_keys, expr("if(status = 'FAILED', coalesce(streak, 0), NULL)"))
        .agg(
            expr("count(*) AS executions"),
            expr("count_if(status = 'FAILED') AS failed"),
            expr("count_if(status = 'RUNNING') AS running"),
        )
        .groupBy(*step_keys)
        .agg(
            *(
                expr(f"sum({name}) AS {name}")
                for name in ("executions", "failed", "running")
            ),
            expr("max(failed) AS longest_failure_streak"),
        )
    )
    durations_df = timed_df.filter("status = 'SUCCESS'").select(*step_keys, "seconds")
    quantiles_df = exact_quantiles(
        durations_df, step_keys, "seconds", {"median_seconds": 50, "p95_seconds": 95}
    )
    return outcomes_df.join(quantiles_df, step_keys, "left").selectExpr(
        *step_keys,
        "executions",
        "failed",
        "running",
        "median_seconds",
        "p95_seconds",
        "longest_failure_streak",
    )


def compute_run_outcomes(executions_df: DataFrame) -> DataFrame:
    """Group each job's executions into runs, with the outcome and the step to restart from.

    A new run starts whenever the step order does not increase.
    """
    steps_df = executions_df.select(
        "job_name", "log_id", "step_order", "status", "start_time", "end_time"
    )
    steps_df = with_running_aggregate(
        steps_df,
        ["job_name"],
        ["log_id"],
        F.max,
        struct("log_id", "step_order"),
        "previous",
    )
    run_start_id = "if(step_order > previous.step_order, NULL, log_id)"
    steps_df = with_running_aggregate(
        steps_df, ["job_name"], ["log_id"], F.max, expr(run_start_id), "last_start"
    )
    restart_step_cases = " ".join(
        f"WHEN NOT any(step_order = {order} AND status = 'SUCCESS') THEN {order}"
        for order in range(1, len(STEPS) + 1)
    )
    return (
        steps_df.groupBy(
            expr(f"coalesce({run_start_id}, last_start) AS first_log_id"), "job_name"
        )
        .agg(
            expr("count(*) AS executions"),
            expr("min(start_time) AS start_time"),
            expr("max(end_time) AS end_time"),
            expr("any(status = 'FAILED') AS failed"),
            expr(f"CASE {restart_step_cases} END AS restart_step"),
        )
        .selectExpr(
            "first_log_id",
            "job_name",
            "executions",
            "start_time",
            "end_time",
            "CASE WHEN failed THEN 'FAILED' WHEN restart_step IS NULL THEN 'SUCCESS' ELSE 'INCOMPLETE' END AS outcome",
            "restart_step",
        )
    )
