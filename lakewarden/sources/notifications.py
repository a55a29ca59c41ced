"""Read and parse object store arrival notifications (`notification_id`, `sent_at`, `payload`)."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, posexplode

from lakewarden.functions.json_values import from_strict_json, evaluate_once
from lakewarden.functions.times import from_epoch_millis
from lakewarden.sources.folders import read_files

# Schema of the fields that identify the object in each element of a payload's `Records` array.
RECORD_SCHEMA = (
    "struct<s3:struct<bucket:struct<name:string>,object:struct<key:string>>>"
)


def read_event_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file under `path` as a notification whose ID is a hash of its path and payload."""
    files = read_files(spark, path)
    return _as_notifications(
        files.selectExpr("file_path", "last_modified", "string(content)")
    )


def stream_event_files(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming version of `read_event_files`. Skips file names that start with '.' or '_'."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.text(path, wholetext=True, recursiveFileLookup=True)
    modified_at = from_epoch_millis("unix_millis(_metadata.file_modification_time)")
    return _as_notifications(files.select("_metadata.file_path", modified_at, "value"))


def build_payload(bucket: str, key: str) -> str:
    """Build the notification payload for a single object."""
    return json.dumps(
        {"Records": [{"s3": {"bucket": {"name": bucket}, "object": {"key": key}}}]}
    )


def parse_payload_records() -> Column:
    """Return the payload's `Records` as JSON strings, or null if missing or the JSON is malformed.

    Spark's parser ignores anything after the first JSON value. To detect trailing content, parse
    ``[payload, sentinel]`` and check that the sentinel is the second element.
    """
    sentinel = "string(xxhash64(payload))"
    elements = from_strict_json(
        f"'[' || payload || ',' || {sentinel} || ']'", "array<string>"
    )
    parsed_payload = from_strict_json("payload", "struct<Records:array<string>>")
    return expr(f"if(get({elements}, 1) = {sentinel}, {parsed_payload}.Records, NULL)")


def announced_objects(notifications: DataFrame) -> DataFrame:
    """Return one row per payload record, with `record_pos`, `bucket_name` and `object_key`.

    Supports batch and streaming input. Keys are preserved exactly as sent, and redelivered
    notifications are not deduplicated.
    """
    records = posexplode(parse_payload_records()).alias("record_pos", "record")
    return (
        notifications.select("notification_id", "sent_at", records)
        .withColumn(
            "record", evaluate_once(expr(from_strict_json("record", RECORD_SCHEMA)))
        )
        .selectExpr(
            "notification_id",
            "sent_at",
            "record_pos",
            "record.s3.bucket.name AS bucket_name",
            "record.s3.object.key AS object_key",
        )
    )


def _as_notifications(files: DataFrame) -> DataFrame:
    return files.toDF("file_path", "sent_at", "payload").selectExpr(
        "xxhash64(file_path, payload) AS notification_id", "sent_at", "payload"
    )
