"""The lake's transform run history, in the schema used by the monitoring reports and reruns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, xxhash64

from lakewarden.functions.columns import alias_columns
from lakewarden.functions.rules import SUCCEEDED
from lakewarden.functions.times import timestamp_literal
from lakewarden.lake import Lake, Run, utc_now
from lakewarden.operators.routing import ROUTES, route_files
from lakewarden.operators.validation import MISSING_OBJECT_ERROR
from lakewarden.plans.process import ProcessedSnapshot, process_snapshot
from lakewarden.session import run_concurrently
from lakewarden.sources.sinks import read_batches, write_batch
from lakewarden.sources.tables import SCHEMAS, create_single_partition_df

# Fallback job name for a file that was transformed without a matching route.
UNROUTED_JOB = "transform"
OUTCOMES_SCHEMA = (
    "run_id string, job_name string, source_key string, outcome string, rows_written bigint, "
    "error_message string"
)
HISTORY_SCHEMA = f"{SCHEMAS['job_runs']}, launched_by string, rows_written bigint"
SNAPSHOT_ARGUMENTS = ("source_bucket", "source_key", "domain", "table_name")


def read_history(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read all runs, including the `rows_written` and `launched_by` columns.

    `launched_by` is 'stream', 'backfill', 'rerun', 'request' (a dispatched file), or 'direct'.
    """
    return read_batches(spark, lake.control_path("job_runs"), HISTORY_SCHEMA).drop(
        "batch"
    )


def read_job_runs(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the history with only the columns of the ``job_runs`` table."""
    return read_history(spark, lake).drop("launched_by", "rows_written")


def record_runs(
    runs: DataFrame, lake: Lake, run: Run, batch: str, launcher: str
) -> DataFrame:
    """Add `runs` (`OUTCOMES_SCHEMA`) to the history. A null `outcome` means the file was missing.

    `runs` may also include a `batch_id` and, for retries, a `previous_run_id`.
    """
    defaults = {
        "batch_id": xxhash64(lit(batch)),
        "previous_run_id": expr("string(NULL)"),
    }
    runs = runs.withColumns(
        {name: defaults[name] for name in defaults if name not in runs.columns}
    )
    completed_runs = runs.select(
        "run_id",
        "batch_id",
        *alias_columns(
            job_name=f"coalesce(job_name, '{UNROUTED_JOB}')",
            run_state=f"if(outcome <> 'failed', '{SUCCEEDED}', 'FAILED')",
            started_on=timestamp_literal(run.started_at),
            completed_on=timestamp_literal(max(run.started_at, utc_now())),
        ),
        "source_key",
        "previous_run_id",
        *alias_columns(
            error_message=f"if(outcome IS NULL, '{MISSING_OBJECT_ERROR}', error_message)",
            launched_by=lit(launcher),
            rows_written="coalesce(rows_written, 0)",
        ),
    )
    return write_batch(completed_runs, lake.control_path("job_runs"), batch)


def manifest_to_runs(
    manifest: DataFrame, routes: Mapping[str, str] = ROUTES
) -> DataFrame:
    """Convert a processed zone `manifest` to one run record per file."""
    return route_files(manifest, routes).withColumnRenamed("object_key", "source_key")


def process_and_record(
    spark: SparkSession, lake: Lake, run: Run, requests: Sequence[Mapping[str, str]]
) -> list[ProcessedSnapshot]:
    """Process the snapshots of a few job requests concurrently, and add their runs to the history.

    A failure does not stop the other requests. The first error is raised once all are recorded.
    """

    def try_process(request: Mapping[str, str]) -> ProcessedSnapshot | Exception:
        try:
            return process_snapshot(
                spark, lake, run, *map(request.get, SNAPSHOT_ARGUMENTS)
            )
        except Exception as error:
            return error

    def to_outcome(result: ProcessedSnapshot | Exception) -> dict:
        if isinstance(result, Exception):
            return {
                "outcome": "failed",
                "error_message": f"{type(result).__name__}: {result}",
            }
        return {"outcome": "transformed", "rows_written": result.records}

    results = run_concurrently(
        spark, *(partial(try_process, request) for request in requests)
    )
    runs = [
        dict(request) | to_outcome(result) for request, result in zip(requests, results)
    ]
    record_runs(
        create_single_partition_df(spark, runs, OUTCOMES_SCHEMA),
        lake,
        run,
        run.id,
        "direct",
    )
    for result in results:
        if isinstance(result, Exception):
            raise result
    return results
