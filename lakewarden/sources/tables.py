"""Read Parquet tables from a data directory, each a file or directory named ``{name}.parquet``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakewarden.lake import safe_join_path
from lakewarden.schemas import TABLES
from lakewarden.sources.storage import exists

DOCUMENT_SCHEMA = "file_id bigint, received_at timestamp_ntz, json_text string"

SCHEMAS = {name: table.ddl for name, table in TABLES.items()} | {
    "load_rows": (
        "load_seq bigint, target_table string, submitted_at timestamp_ntz, row_json string"
    ),
    "claim_feed": DOCUMENT_SCHEMA,
    "event_feed": DOCUMENT_SCHEMA,
    "raw_objects": (
        "object_key string, bucket_name string, last_modified timestamp_ntz, tagging string, "
        "file_bytes binary"
    ),
    "notifications": "notification_id bigint, sent_at timestamp_ntz, payload string",
    "audit_runs": (
        "run_id bigint, pipeline_name string, source_table string, target_location string, "
        "records_extracted bigint, status string, started_at timestamp_ntz, "
        "completed_at timestamp_ntz, error_message string"
    ),
    "job_runs": (
        "run_id string, batch_id bigint, job_name string, run_state string, "
        "started_on timestamp_ntz, completed_on timestamp_ntz, source_key string, "
        "previous_run_id string, error_message string"
    ),
    "stage_logs": "log_stream string, stage string, seq bigint, ts_ms bigint, message string",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        safe_join_path(data_dir, f"{table_name}.parquet")
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in table_names]


def read_source_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in TABLES}


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a file stream, oldest files first."""
    if not exists(spark, safe_join_path(data_dir, f"{table_name}.parquet")):
        raise FileNotFoundError(f"There is no table {table_name} in {data_dir}")
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A file stream accepts a single file only through a glob pattern.
    return reader.parquet(safe_join_path(data_dir, f"{{{table_name}}}.parquet"))


def create_single_partition_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few metadata rows. Missing fields are null."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(1)
