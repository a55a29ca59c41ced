"""File arrival handling: validate incoming files, gate notifications and dispatch jobs."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from lakewarden.functions.keys import is_arrival, is_parquet
from lakewarden.lake import Lake, Run
from lakewarden.operators.routing import ROUTES, route_files, start_error
from lakewarden.operators.validation import gate_notifications, build_validation_report
from lakewarden.plans import audit
from lakewarden.session import run_concurrently
from lakewarden.sources.notifications import announced_objects
from lakewarden.sources.objects import Fetch, profile_objects
from lakewarden.sources.sinks import read_batches, write_batch
from lakewarden.sources.storage import materialize

log = logging.getLogger(__name__)

JOB_ARGUMENTS = ["source_bucket", "source_key", "domain", "table_name", "env"]
REQUEST_COLUMNS = ["run_id", "job_name", *JOB_ARGUMENTS]


def get_arriving_files(notifications: DataFrame, env: str) -> DataFrame:
    """Return the incoming Parquet files for `env`, deduplicating redelivered notifications."""
    return (
        announced_objects(notifications)
        .filter(is_arrival(env))
        .drop("sent_at")
        .distinct()
    )


def write_validation_report(
    files: DataFrame, profiles: DataFrame, lake: Lake, run: Run, batch_id: str
) -> DataFrame:
    """Write and return the validation report for the incoming `files`."""
    report = build_validation_report(files, profiles).withColumn(
        "validated_at", lit(run.iso_time)
    )
    return write_batch(report, lake.control_path("validation"), batch_id)


def validate(notifications: DataFrame, fetch: Fetch, lake: Lake, run: Run) -> DataFrame:
    """Validate each incoming file, decoding it once even if several notifications reference it."""
    files = materialize(get_arriving_files(notifications, lake.env))
    return write_validation_report(
        files, profile_objects(fetch(files)), lake, run, run.id
    )


def gate(
    notifications: DataFrame, report: DataFrame, lake: Lake, batch_id: str
) -> DataFrame:
    """Write and return the gate decision for each notification, leaving its payload unchanged.

    Notifications marked `forwarded` are the input to `dispatch`. Files that failed validation are
    written to the ``blocked`` table with their errors.
    """
    decisions = gate_notifications(notifications.distinct(), report)
    stored_decisions, _ = run_concurrently(
        report.sparkSession,
        lambda: write_batch(decisions, lake.control_path("gate"), batch_id),
        lambda: write_batch(
            report.filter("NOT passed"), lake.control_path("blocked"), batch_id
        ),
    )
    return stored_decisions


def dispatch(
    notifications: DataFrame,
    lake: Lake,
    run: Run,
    routes: Mapping[str, str] = ROUTES,
    deployed_jobs: Collection[str] | None = None,
    own_env_only: bool = False,
) -> DataFrame:
    """Start a transform job for each forwarded Parquet file; return its arguments and audit entry.

    Jobs are started by queueing their arguments in the ``job_requests`` table, which `run_requests`
    consumes. A start fails if the job is not in `deployed_jobs` (by default, all jobs count as
    deployed) or the request cannot be written. Files from unmapped domains are recorded in the
    ``unrouted`` table. Audit write failures are only logged, as the jobs have already been started.
    """
    file_filter = is_arrival(lake.env) if own_env_only else is_parquet()
    routed_files = route_files(
        announced_objects(notifications).filter(file_filter).distinct(), routes
    )
    job_starts = routed_files.filter("job_name IS NOT NULL").withColumns(
        {
            "run_id": concat_ws("-", lit(run.id), "notification_id", "record_pos"),
            "source_bucket": col("bucket_name"),
            "source_key": col("object_key"),
            "env": lit(lake.env),
            "error_message": start_error(deployed_jobs),
        }
    )
    job_starts, _ = run_concurrently(
        notifications.sparkSession,
        lambda: _request_jobs(job_starts, lake, run),
        lambda: write_batch(
            routed_files.filter("job_name IS NULL"),
            lake.control_path("unrouted"),
            run.id,
        ),
    )
    audit_entries = job_starts.withColumns(audit.job_start_columns(run))
    try:
        audit.append_audit(audit_entries, lake, f"{run.id}-starts")
    except (PySparkException, Py4JJavaError) as error:
        log.warning("Jobs were started but could not be audited: %s", error)
    return audit_entries


def validate_and_dispatch(
    notifications: DataFrame,
    fetch: Fetch,
    lake: Lake,
    run: Run,
    routes: Mapping[str, str] = ROUTES,
) -> DataFrame:
    """Run `validate`, `gate` and `dispatch` in sequence.

    Files from other environments are not validated here, so no jobs are started for them.
    """
    decisions = gate(
        notifications, validate(notifications, fetch, lake, run), lake, run.id
    )
    return dispatch(decisions.filter("forwarded"), lake, run, routes, own_env_only=True)


def dispatch_new(
    notifications: DataFrame,
    fetch: Fetch,
    lake: Lake,
    run: Run,
    routes: Mapping[str, str] = ROUTES,
) -> DataFrame:
    """Run `validate_and_dispatch` on notifications with no job request, retrying blocked ones."""
    dispatched_ids = read_requests(notifications.sparkSession, lake).select(
        "notification_id"
    )
    pending_notifications = materialize(
        notifications.join(dispatched_ids, "notification_id", "left_anti")
    )
    return validate_and_dispatch(pending_notifications, fetch, lake, run, routes)


def read_requests(spark: SparkSession, lake: Lake) -> DataFrame:
    schema = ", ".join(
        ["notification_id bigint", *(f"{name} string" for name in REQUEST_COLUMNS)]
    )
    return read_batches(spark, lake.control_path("job_requests"), schema)


def _request_jobs(job_starts: DataFrame, lake: Lake, run: Run) -> DataFrame:
    """Write the job requests. If the write fails, fill null `error_message` values with the cause."""
    requests = job_starts.filter("error_message IS NULL")
    try:
        stored_requests = write_batch(
            requests, lake.control_path("job_requests"), run.id
        )
    except (PySparkException, Py4JJavaError) as error:
        log.error("Job requests could not be stored: %s", error)
        cause = error.java_exception if isinstance(error, Py4JJavaError) else error
        return job_starts.fillna(
            f"The request could not be stored: {cause}", "error_message"
        )
    return stored_requests.union(job_starts.filter("error_message IS NOT NULL"))
