"""Stream file arrival notifications and load the files into the processed zone."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from lakewarden.lake import Lake, Run
from lakewarden.operators.routing import ROUTES, route_files, start_error
from lakewarden.plans import arrivals, audit, history, processed_files
from lakewarden.schemas import TABLES
from lakewarden.session import run_concurrently
from lakewarden.sources.objects import Fetch, profile_objects
from lakewarden.sources.sinks import write_batch
from lakewarden.streaming.ledgers import store_batch_and_read_history
from lakewarden.streaming.runner import Stream

UPLOAD_KEY_COLUMNS = ["bucket_name", "object_key", "last_modified"]


def process_arrivals(
    stream: Stream,
    notifications: DataFrame,
    fetch: Fetch,
    routes: Mapping[str, str] = ROUTES,
    copy_unknown: bool = True,
    deployed_jobs: Collection[str] | None = None,
) -> StreamingQuery:
    """Validate, filter, route, transform and audit the files listed in `notifications`.

    Each upload is processed once, even with duplicate notifications; a re-uploaded file is
    processed again. A notification is a single row, so its validation gate result is independent
    of micro-batch boundaries. Files for unknown tables cannot be masked and are skipped unless
    `copy_unknown` is set. If a file's job is not in `deployed_jobs` (default: all jobs), a failed
    run is recorded so that a rerun can pick it up.

    `fetch` is called for every micro-batch and must see files that landed since the previous one.
    """
    lake = stream.lake
    is_allowed = col("job_name").isNotNull() & (
        col("table_name").isin(*TABLES) | copy_unknown
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run, batch_name = Run(), stream.batch(batch_id)
        arriving_files = arrivals.get_arriving_files(batch_df, lake.env)
        files = write_batch(arriving_files, lake.control_path("announced"), batch_name)
        objects = fetch(files)
        profiles = write_batch(
            profile_objects(objects), stream.path("profiles"), batch_name
        )
        accepted = _validate_uploads(batch_df, files, profiles, lake, run, batch_name)
        routed = route_files(accepted, routes).filter(is_allowed)
        current_df, history_df = store_batch_and_read_history(
            stream, routed, batch_id, time="last_modified"
        )
        job_starts = current_df.join(history_df, UPLOAD_KEY_COLUMNS, "left_anti")
        job_starts = job_starts.withColumn("start_error", start_error(deployed_jobs))
        _transform_files(objects, job_starts, lake, run, batch_name, routes)

    return stream.start(notifications, process_batch)


def read_file_audit(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return each audited transform outcome with the file's row count in the processed zone."""
    audit_entries = audit.read_audit(spark, lake).filter(
        col("pipeline_name").startswith(audit.TRANSFORM_PREFIX)
    )
    files = processed_files.read_manifest(spark, lake).selectExpr(
        "run_id", "object_key AS source_key", "table_name"
    )
    row_counts = processed_files.read_rows(spark, lake).groupBy("source_key").count()
    return (
        audit_entries.join(files, "run_id", "left")
        .join(row_counts, "source_key", "left")
        .selectExpr(
            "source_key", "table_name", "status", "coalesce(count, 0) AS rows_in_zone"
        )
    )


def _validate_uploads(
    notifications: DataFrame,
    files: DataFrame,
    profiles: DataFrame,
    lake: Lake,
    run: Run,
    batch_name: str,
) -> DataFrame:
    """Write the validation report and gate decisions, and return the forwarded files' profiles."""
    report = arrivals.write_validation_report(files, profiles, lake, run, batch_name)
    forwarded = arrivals.gate(notifications, report, lake, batch_name).filter(
        "forwarded"
    )
    accepted = report.join(
        forwarded.select("notification_id"), "notification_id", "left_semi"
    )
    accepted_keys = accepted.select("object_key").distinct()
    return profiles.join(accepted_keys, "object_key", "left_semi")


def _transform_files(
    objects: DataFrame,
    job_starts: DataFrame,
    lake: Lake,
    run: Run,
    batch_name: str,
    routes: Mapping,
) -> None:
    """Write the files in `job_starts`, audit each start and outcome, and record the job runs."""
    start_entries = job_starts.withColumns(
        {
            "run_id": processed_files.file_run_id(batch_name),
            "error_message": col("start_error"),
        }
    ).withColumns(audit.job_start_columns(run))
    _, manifest = run_concurrently(
        job_starts.sparkSession,
        lambda: audit.append_audit(start_entries, lake, f"{batch_name}-starts"),
        lambda: processed_files.write_files(objects, job_starts, lake, run, batch_name),
    )
    outcomes = manifest.withColumns(audit.outcome_columns(run))
    runs = history.manifest_to_runs(manifest, routes)
    run_concurrently(
        job_starts.sparkSession,
        lambda: audit.append_audit(outcomes, lake, f"{batch_name}-files"),
        lambda: history.record_runs(runs, lake, run, batch_name, "stream"),
    )
