"""Reports on stage log events. Events delivered more than once are deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, dense_rank, desc

from lakewarden.functions.columns import alias_columns
from lakewarden.functions.rules import is_error_message
from lakewarden.functions.text import strip_whitespace
from lakewarden.functions.times import from_epoch_millis
from lakewarden.operators.ranking import last_per_key

STREAM_KEYS = ["stage", "log_stream"]


def get_latest_activity(logs: DataFrame) -> DataFrame:
    """Return each stage's most recently active log stream and its last event time."""
    latest = last_per_key(
        logs.select(*STREAM_KEYS, "ts_ms"), ["stage"], ["ts_ms", "log_stream"]
    )
    return latest.select(
        *STREAM_KEYS, from_epoch_millis("ts_ms").alias("last_event_at")
    )


def tail_streams(logs: DataFrame, limit: int = 50) -> DataFrame:
    """Take each stream's latest `limit` events, then trim messages and drop blank ones."""
    # Duplicates share a dense rank, so each task can drop its older events before the shuffle.
    recency_window = Window.partitionBy(*STREAM_KEYS).orderBy(
        desc("ts_ms"), desc("seq")
    )
    return (
        logs.withColumn("recency", dense_rank().over(recency_window))
        .filter(col("recency") <= limit)
        .select(
            *STREAM_KEYS, "seq", "ts_ms", strip_whitespace("message").alias("message")
        )
        .filter("message <> ''")
        .distinct()
    )


def requests(logs: DataFrame) -> DataFrame:
    """Return the duration, error count and completion status of each request ID in the logs."""
    parsed_columns = alias_columns(
        request_id="regexp_extract(message, 'request=([0-9a-f]*)', 1)",
        is_error=is_error_message(),
        is_end="startswith(message, 'END ')",
    )
    return (
        logs.select(*STREAM_KEYS, "seq", "ts_ms", *parsed_columns)
        .filter("request_id <> ''")
        .distinct()
        .groupBy(*STREAM_KEYS, "request_id")
        .agg(
            *alias_columns(
                log_events="count(*)",
                error_events="count_if(is_error)",
                started_at=from_epoch_millis("min(ts_ms)"),
                duration_ms="max(ts_ms) - min(ts_ms)",
                finished="bool_or(is_end)",
            )
        )
    )
