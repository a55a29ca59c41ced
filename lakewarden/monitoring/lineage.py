"""Extract freshness metrics and raw file lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from lakewarden.functions.columns import alias_columns
from lakewarden.functions.keys import is_arrival, object_uri
from lakewarden.functions.rules import has_succeeded
from lakewarden.functions.times import seconds_between
from lakewarden.operators.ordered import OrderedGroups, after
from lakewarden.plans.audit import EXTRACT_PREFIX
from lakewarden.sources.notifications import announced_objects


def compute_freshness(audit_runs: DataFrame) -> DataFrame:
    """Return each extract's last success, later failures and longest gap between successes."""
    extract_runs = audit_runs.filter(
        col("pipeline_name").startswith(EXTRACT_PREFIX) & col("started_at").isNotNull()
    ).selectExpr(
        "pipeline_name",
        "run_id",
        "started_at",
        "records_extracted",
        "if(status = 'success', started_at, NULL) AS succeeded_at",
        "status <=> 'failed' AS has_failed",
    )
    # A failure sorts before a success with the same timestamp, so `failures_since` excludes it.
    timeline = OrderedGroups(
        ["pipeline_name"], ["started_at", "succeeded_at", "run_id"]
    )
    return (
        timeline.scan(extract_runs, next_success_at=after(F.min, "succeeded_at"))
        .groupBy("pipeline_name")
        .agg(
            *alias_columns(
                successes="count(succeeded_at)",
                failures="count_if(has_failed)",
                last_success_at="max(succeeded_at)",
                last_records="""max_by(records_extracted, struct(started_at, run_id))
                                FILTER (WHERE succeeded_at IS NOT NULL)""",
                failures_since="count_if(has_failed AND next_success_at IS NULL)",
                longest_gap_seconds=F.max(
                    seconds_between("succeeded_at", "next_success_at")
                ),
            )
        )
    )


def trace_files(
    objects: DataFrame,
    notifications: DataFrame,
    audit_runs: DataFrame,
    job_runs: DataFrame,
    env: str,
) -> DataFrame:
    """Return each raw file's notification, trigger and success times and last stage `reached`.

    Each source is aggregated to one row per file before joining. File contents are never read.
    """
    notified = (
        announced_objects(notifications)
        .groupBy("bucket_name", "object_key")
        .agg(*alias_columns(notified_at="min(sent_at)"))
    )
    triggered = (
        audit_runs.filter("status = 'triggered'")
        .groupBy("source_table")
        .agg(*alias_columns(triggered_at="min(started_at)"))
    )
    succeeded_at = when(has_succeeded(), col("completed_on"))
    run_stats = job_runs.groupBy(*alias_columns(object_key="source_key")).agg(
        *alias_columns(runs="count(*)", succeeded_at=F.min(succeeded_at))
    )
    last_stage_expr = """CASE WHEN succeeded_at IS NOT NULL THEN 'processed'
                      WHEN runs > 0 THEN 'started'
                      WHEN triggered_at IS NOT NULL THEN 'triggered'
                      WHEN notified_at IS NOT NULL THEN 'notified'
                      ELSE 'landed' END"""
    return (
        objects.filter(is_arrival(env))
        .join(notified, ["bucket_name", "object_key"], "left")
        .join(run_stats, "object_key", "left")
        .join(triggered, object_uri() == col("source_table"), "left")
        .select(
            "object_key",
            "notified_at",
            "triggered_at",
            *alias_columns(
                runs="coalesce(runs, 0)",
                succeeded_at="succeeded_at",
                reached=last_stage_expr,
                seconds_to_processed=seconds_between("last_modified", "succeeded_at"),
            ),
        )
    )
