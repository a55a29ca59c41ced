"""Reports on transform run history. The data is heavily skewed towards a few jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    col,
    count_if,
    desc,
    expr,
    try_divide,
    when,
)

from lakewarden.functions.columns import alias_columns
from lakewarden.functions.rules import has_ended, has_succeeded
from lakewarden.functions.times import month_start, seconds_between
from lakewarden.operators.graphs import trace_roots
from lakewarden.operators.joins import lookup
from lakewarden.operators.ordered import OrderedGroups, after, before
from lakewarden.operators.ranking import top_per_group
from lakewarden.plans.audit import JOB_SCHEME

ERROR_PREVIEW_LENGTH = 60
NO_ERROR = "No error message"


def compute_batch_progress(job_runs: DataFrame) -> DataFrame:
    """Count ended and successful runs per batch. A `done` batch may still contain failures."""
    run_counts = alias_columns(
        runs="count(*)",
        ended_runs=count_if(has_ended()),
        succeeded_runs=count_if(has_succeeded()),
    )
    return (
        job_runs.groupBy("batch_id")
        .agg(*run_counts)
        .selectExpr(
            "*", "ended_runs = runs AS done", "succeeded_runs = runs AS all_succeeded"
        )
    )


def get_latest_runs(job_runs: DataFrame, limit: int = 3) -> DataFrame:
    """Return each job's latest `limit` runs with truncated error messages."""
    order_by = [desc("started_on"), asc("run_id")]
    return top_per_group(
        job_runs, ["job_name"], order_by, limit, rank="recency"
    ).selectExpr(
        "job_name",
        "recency",
        "run_id",
        "run_state",
        "substring_index(string(started_on), '.', 1) AS started",
        f"left(coalesce(error_message, ''), {ERROR_PREVIEW_LENGTH}) AS error_start",
    )


def status_of_started_runs(job_runs: DataFrame, audit_runs: DataFrame) -> DataFrame:
    """Return the state and error message of each run marked as triggered in the audit log."""
    triggered = (
        audit_runs.filter("status = 'triggered'").select("target_location").distinct()
    )
    run_uri = expr(f"concat('{JOB_SCHEME}', job_name, '/', run_id)")
    return job_runs.join(
        triggered, run_uri == col("target_location"), "left_semi"
    ).select(
        "run_id",
        "job_name",
        "run_state",
        *alias_columns(
            error_text=f"coalesce(error_message, '{NO_ERROR}')", ended=has_ended()
        ),
    )


def compute_reliability(job_runs: DataFrame) -> DataFrame:
    """Compute each job's monthly success rate and exact median and max successful run duration."""
    group_keys = ["job_name", "month_start"]
    is_valid_success = has_succeeded() & expr("completed_on >= started_on")
    runs = job_runs.withColumns(
        {
            "month_start": month_start("started_on"),
            "seconds": when(
                is_valid_success, seconds_between("started_on", "completed_on")
            ),
        }
    )
    stats = runs.groupBy(*group_keys).agg(
        *alias_columns(
            runs="count(*)",
            ended_runs=count_if(has_ended()),
            success_rate=try_divide(count_if(has_succeeded()), count_if(has_ended())),
            max_seconds="max(seconds)",
        )
    )
    # The median averages the one or two durations with at most half of the runs on either side.
    duration_counts = (
        runs.filter("seconds IS NOT NULL").groupBy(*group_keys, "seconds").count()
    )
    medians = (
        OrderedGroups(group_keys, ["seconds"])
        .scan(
            duration_counts, faster=before(F.sum, "count"), slower=after(F.sum, "count")
        )
        .filter("abs(faster - slower) <= count")
        .groupBy(*group_keys)
        .agg(*alias_columns(median_seconds="avg(seconds)"))
    )
    return stats.join(medians, group_keys, "left").selectExpr(
        "* EXCEPT (max_seconds)", "max_seconds"
    )


def compute_daily_peak_concurrency(
    job_runs: DataFrame, max_concurrency: int = 4, timeout: str = "10 minutes"
) -> DataFrame:
    """Compute peak concurrency and the number of starts over `max_concurrency` per job and day.

    A run with no end time is treated as active for `timeout`. Concurrency is a running sum of start
    and end events, which avoids a self-join.
    """
    deltas = (
        job_runs.withColumn(
            "until", expr(f"coalesce(completed_on, started_on + INTERVAL {timeout})")
        )
        .filter("until > started_on")
        .selectExpr("job_name", "stack(2, started_on, 1, until, -1) AS (at, step)")
        .groupBy("job_name", "at")
        .agg(*alias_columns(starts="count_if(step = 1)", change="sum(step)"))
    )
    return (
        OrderedGroups(["job_name"], ["at"])
        .scan(deltas, active=before(F.sum, "change"))
        .filter("starts > 0")
        .groupBy("job_name", *alias_columns(run_date="date(at)"))
        .agg(
            *alias_columns(
                runs_started="sum(starts)",
                peak_runs="max(active + change)",
                starts_over_limit=f"sum(if(active + change > {max_concurrency}, starts, 0))",
            )
        )
    )


def trace_retry_chains(job_runs: DataFrame) -> DataFrame:
    """Return each run's root run, attempt number and whether any run in its retry chain succeeded.

    These columns are null if the run's earlier attempts form a cycle.
    """
    roots = trace_roots(
        job_runs.selectExpr("run_id AS node", "previous_run_id AS parent")
    )
    attempts = roots.selectExpr(
        "node AS run_id", "root AS root_run_id", "depth + 1 AS attempt"
    )
    runs = job_runs.select("run_id", "run_state").join(attempts, "run_id", "left")
    chain_stats = runs.groupBy("root_run_id").agg(
        *alias_columns(chain_runs="count(*)", chain_succeeded=bool_or(has_succeeded()))
    )
    return lookup(runs, chain_stats, ["root_run_id"], spread_by=["run_id"]).select(
        "run_id", "root_run_id", "attempt", "chain_runs", "chain_succeeded"
    )
