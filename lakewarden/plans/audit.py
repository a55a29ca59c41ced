"""Append-only audit log of extracts, job starts and transforms, plus the dataset tag manifest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from lakewarden.functions.keys import object_uri
from lakewarden.functions.times import timestamp_literal
from lakewarden.lake import Lake, Run, utc_now
from lakewarden.operators.tags import DATASETS, classify_datasets
from lakewarden.schemas import Table
from lakewarden.sources.sinks import read_batches, write_batch
from lakewarden.sources.tables import create_single_partition_df

AUDIT_SCHEMA = (
    "run_id string, pipeline_name string, source_table string, target_location string, "
    "records_extracted bigint, status string, started_at timestamp_ntz, "
    "completed_at timestamp_ntz, error_message string"
)

# Prefixes for pipeline names and job run URIs in the audit log.
EXTRACT_PREFIX = "rds_extract_"
START_PREFIX = "glue_trigger_"
TRANSFORM_PREFIX = "transform_"
JOB_SCHEME = "glue://"


def append_audit(entries: DataFrame, lake: Lake, batch: str) -> DataFrame:
    """Cast `entries` to the audit schema and write them to the log as one batch."""
    columns = [
        f"CAST({name} AS {data_type}) AS {name}"
        for name, data_type in map(str.split, AUDIT_SCHEMA.split(","))
    ]
    return write_batch(entries.selectExpr(*columns), lake.control_path("audit"), batch)


def read_audit(spark: SparkSession, lake: Lake) -> DataFrame:
    return read_batches(spark, lake.control_path("audit"), AUDIT_SCHEMA).drop("batch")


def job_start_columns(run: Run) -> dict[str, Column]:
    """Return audit columns for a routed file's job start; an `error_message` marks it as failed."""
    is_started = "error_message IS NULL"
    return {
        "pipeline_name": expr(f"concat('{START_PREFIX}', domain, '_', table_name)"),
        "source_table": object_uri(),
        "target_location": expr(
            f"concat('{JOB_SCHEME}', job_name, if({is_started}, concat('/', run_id), ''))"
        ),
        "records_extracted": expr("bigint(NULL)"),
        "status": expr(f"if({is_started}, 'triggered', 'failed')"),
        "started_at": timestamp_literal(run.started_at),
        "completed_at": timestamp_literal(run.started_at),
    }


def outcome_columns(run: Run) -> dict[str, Column]:
    """Return audit columns for a file's transform outcome, from its processed zone manifest row."""
    return {
        "pipeline_name": expr(f"concat('{TRANSFORM_PREFIX}', domain, '_', table_name)"),
        "source_table": object_uri(),
        "target_location": col("location"),
        "records_extracted": col("rows_written"),
        "status": expr("if(outcome = 'failed', 'failed', 'success')"),
        "started_at": timestamp_literal(run.started_at),
        "completed_at": timestamp_literal(max(run.started_at, utc_now())),
    }


def dataset(
    location: str,
    zone_name: str,
    data_format: str,
    table: Table,
    record_count: int | None = None,
) -> dict:
    """Build the metadata that `tag_datasets` requires for one output dataset."""
    return {
        "location": location,
        "zone_name": zone_name,
        "data_format": data_format,
        "domain": table.domain,
        "table_name": table.name,
        "record_count": record_count,
    }


def tag_datasets(
    spark: SparkSession, lake: Lake, run: Run, datasets: Sequence[dict], batch: str
) -> DataFrame:
    """Add the compliance tags of `datasets` to the manifest, and return them."""
    rows = [
        metadata | {"env": lake.env, "written_at": run.started_at}
        for metadata in datasets
    ]
    tags = classify_datasets(create_single_partition_df(spark, rows, DATASETS))
    return write_batch(tags, lake.control_path("tags"), batch)


def read_tags(spark: SparkSession, lake: Lake) -> DataFrame:
    schema = f"{DATASETS}, tag_name string, tag_value string"
    return read_batches(spark, lake.control_path("tags"), schema).drop("batch")
