"""Batch processing of stored raw files: full backfills, pending requests and reruns of failures."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from lakewarden.functions.columns import alias_columns
from lakewarden.functions.keys import is_parquet, is_in_folder
from lakewarden.functions.rules import FAILURE_STATES
from lakewarden.lake import Lake, Run
from lakewarden.operators.joins import lookup
from lakewarden.operators.routing import ROUTES
from lakewarden.plans import arrivals, audit, processed_files
from lakewarden.plans.history import read_job_runs, record_runs, manifest_to_runs
from lakewarden.session import run_concurrently
from lakewarden.sources.objects import (
    Fetch,
    key_range_aggregates,
    profile_objects,
    select_objects,
)
from lakewarden.sources.storage import materialize

FILE_OUTCOME_COLUMNS = (
    "object_key AS source_key",
    "outcome",
    "rows_written",
    "error_message",
)


def backfill(
    objects: DataFrame, lake: Lake, run: Run, domains: Iterable[str] = ROUTES
) -> DataFrame:
    """Transform all Parquet files in `domains` with no validation gate; return the manifest rows."""
    in_domains = reduce(or_, (is_in_folder(lake.env, domain) for domain in domains))
    manifest = _transform(objects.filter(in_domains & is_parquet()), lake, run)
    _record_outcomes(manifest, manifest_to_runs(manifest), lake, run, "backfill")
    return manifest


def find_unprocessed_objects(objects: DataFrame, job_runs: DataFrame) -> DataFrame:
    """Return the `objects` with no run in `job_runs`. Only keys are joined against the history."""
    attempted_keys = job_runs.selectExpr("source_key AS object_key").distinct()
    keys = materialize(
        objects.select("object_key").join(attempted_keys, "object_key", "left_anti")
    )
    return select_objects(
        objects, keys, keys.agg(*key_range_aggregates()).dropna().collect()
    )


def run_requests(spark: SparkSession, fetch: Fetch, lake: Lake, run: Run) -> DataFrame:
    """Run the dispatched requests that are still pending, and return their run history rows.

    The requests run as one batch, and a file that was requested twice is transformed once.
    """
    requests = arrivals.read_requests(spark, lake)
    pending = materialize(
        requests.join(read_job_runs(spark, lake), "run_id", "left_anti")
    )
    requested_keys = pending.selectExpr(
        "source_bucket AS bucket_name", "source_key AS object_key"
    )
    manifest = _transform(fetch(requested_keys), lake, run)
    outcomes = manifest.selectExpr(
        "bucket_name AS source_bucket", *FILE_OUTCOME_COLUMNS
    )
    runs = lookup(
        pending, outcomes, ["source_bucket", "source_key"], spread_by=["run_id"]
    )
    batched_runs = runs.withColumn("batch_id", xxhash64("batch"))
    return _record_outcomes(manifest, batched_runs, lake, run, "request").drop(
        "launched_by", "rows_written"
    )


def find_failed_transforms(job_runs: DataFrame) -> DataFrame:
    """Return the files whose latest run failed, was stopped or timed out.

    Ties on start time are broken by choosing the smallest run ID.
    """
    negated_start = "TIMESTAMP_NTZ '1970-01-01 00:00:00' - started_on"
    return (
        job_runs.filter("source_key IS NOT NULL")
        .groupBy("source_key")
        .agg(
            *alias_columns(
                last=f"min(struct({negated_start}, run_id, run_state, job_name))",
                earlier_runs="count(*)",
            )
        )
        .filter(col("last.run_state").isin(*FAILURE_STATES))
        .selectExpr(
            "source_key",
            "last.run_id AS last_run_id",
            "last.run_state AS last_state",
            "earlier_runs",
            "last.job_name",
        )
    )


def rerun_failed(job_runs: DataFrame, fetch: Fetch, lake: Lake, run: Run) -> DataFrame:
    """Reprocess the files from `find_failed_transforms`, regardless of their keys' environment.

    New output supersedes a file's previous output, and each new run is recorded as a retry of the
    previous run. Returns each file's `outcome`: 'succeeded', 'failed', or 'missing'.
    """
    failed = materialize(find_failed_transforms(job_runs))
    manifest = _transform(
        fetch(failed.selectExpr("source_key AS object_key")), lake, run
    )
    reruns = failed.join(
        manifest.selectExpr(*FILE_OUTCOME_COLUMNS), "source_key", "left"
    )
    run_id = processed_files.file_run_id(run.id, "source_key")
    retries = reruns.withColumns(
        {"run_id": run_id, "previous_run_id": col("last_run_id")}
    )
    _record_outcomes(manifest, retries, lake, run, "rerun")
    return reruns.selectExpr(
        "source_key",
        "last_run_id",
        "last_state",
        "earlier_runs",
        "if(outcome <> 'failed', 'succeeded', coalesce(outcome, 'missing')) AS outcome",
        "coalesce(rows_written, 0) AS rows_written",
    )


def _transform(objects: DataFrame, lake: Lake, run: Run) -> DataFrame:
    profiles = materialize(profile_objects(objects))
    return processed_files.write_files(objects, profiles, lake, run, run.id)


def _record_outcomes(
    manifest: DataFrame, runs: DataFrame, lake: Lake, run: Run, launcher: str
) -> DataFrame:
    """Write each file's outcome to the audit log, add `runs` to the history and return them."""
    write_history = partial(record_runs, runs, lake, run, run.id, launcher)
    entries = manifest.withColumns(audit.outcome_columns(run))
    write_audit = partial(audit.append_audit, entries, lake, f"{run.id}-files")
    return run_concurrently(manifest.sparkSession, write_history, write_audit)[0]
