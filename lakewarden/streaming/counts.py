"""Running counts over adverse event and log event streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, window
from pyspark.sql.streaming import StreamingQuery

from lakewarden.functions.columns import alias_columns
from lakewarden.functions.rules import is_error_message, is_ongoing, is_severe
from lakewarden.functions.times import from_epoch_millis, week_start
from lakewarden.operators.joins import lookup
from lakewarden.streaming.ledgers import IncrementalTable, store_batch_and_read_history
from lakewarden.streaming.runner import Stream

# Each batch stores cumulative counts, which never decrease, so they are merged with max.
SEVERE_COUNTS = IncrementalTable(
    "manufacturer string, week_start date, severe_reports bigint, ongoing_reports bigint",
    {"severe_reports": "max", "ongoing_reports": "max"},
)

ERROR_WINDOWS = IncrementalTable(
    "stage string, window_start timestamp_ntz, log_events bigint, error_events bigint",
    {"log_events": "sum", "error_events": "sum"},
)


def count_severe_events(
    stream: Stream, events: DataFrame, drugs: DataFrame
) -> StreamingQuery:
    """Maintain `SEVERE_COUNTS`. Streaming state holds one row per manufacturer and week."""
    severe_events = events.filter(is_severe())
    manufacturers = drugs.select("ndc_code", "manufacturer")
    counts = (
        lookup(severe_events, manufacturers, ["ndc_code"], spread_by=["event_id"])
        .groupBy("manufacturer", week_start("report_date").alias("week_start"))
        .agg(
            *alias_columns(
                severe_reports="count(*)", ongoing_reports=count_if(is_ongoing())
            )
        )
    )
    return stream.start(
        counts,
        lambda changes, batch_id: SEVERE_COUNTS.update(stream, changes, batch_id),
        "update",
    )


def count_log_errors(
    stream: Stream, logs: DataFrame, length: str = "1 hour", slide: str = "15 minutes"
) -> StreamingQuery:
    """Maintain `ERROR_WINDOWS`, deduplicating events no matter how late a duplicate arrives."""
    events = logs.select(
        "stage",
        "log_stream",
        "seq",
        *alias_columns(at=from_epoch_millis("ts_ms"), is_error=is_error_message()),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        current_df, history_df = store_batch_and_read_history(
            stream, batch_df.distinct(), batch_id, time="at"
        )
        changes = (
            current_df.join(history_df, ["stage", "log_stream", "seq"], "left_anti")
            .groupBy(
                "stage", window("at", length, slide)["start"].alias("window_start")
            )
            .agg(
                *alias_columns(log_events="count(*)", error_events="count_if(is_error)")
            )
        )
        ERROR_WINDOWS.update(stream, changes, batch_id)

    return stream.start(events, process_batch)


def read_error_rates(spark: SparkSession, stream: Stream) -> DataFrame:
    return ERROR_WINDOWS.read(spark, stream).selectExpr(
        "*", "error_events / log_events AS error_rate"
    )
