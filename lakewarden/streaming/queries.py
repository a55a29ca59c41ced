"""Streaming queries that process all available data in a table directory, using a scratch lake."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lakewarden.lake import safe_join_path
from lakewarden.plans import processed_files
from lakewarden.schemas import ADVERSE_EVENTS
from lakewarden.sources.objects import fetch_objects
from lakewarden.sources.sinks import RangePartitionedTable
from lakewarden.sources.storage import create_scratch_lake
from lakewarden.sources.tables import read_table, stream_table
from lakewarden.streaming import counts, deliveries, feeds
from lakewarden.streaming.arrivals import process_arrivals
from lakewarden.streaming.runner import Stream


def stream_arrivals_to_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process arriving files and return the key, masked name and flag of each written row."""
    stream = Stream(create_scratch_lake(spark), "arrivals")
    notifications = stream_table(spark, data_dir, "notifications")
    process_arrivals(
        stream, notifications, partial(fetch_objects, data_dir)
    ).awaitTermination()
    return processed_files.read_record_keys(spark, stream.lake)


def stream_claims_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw and masked claim records and return totals by received date and status."""
    stream = Stream(create_scratch_lake(spark), "claims")
    feeds.ingest_claims(
        stream, stream_table(spark, data_dir, "claim_feed")
    ).awaitTermination()
    return feeds.DAILY_CLAIMS.read(spark, stream)


def stream_insert_events_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load adverse event documents into a copy of the table and return the inserted events."""
    stream = Stream(create_scratch_lake(spark), "event-inserts")
    events_table = RangePartitionedTable(
        spark,
        safe_join_path(stream.lake.raw, "tables", "adverse_events"),
        ADVERSE_EVENTS,
    )
    events_table.publish(read_table(spark, data_dir, "adverse_events"))
    documents = stream_table(spark, data_dir, "event_feed")
    feeds.insert_events(stream, documents, events_table).awaitTermination()
    appended_df = events_table.read("file_id bigint", "record_pos int", added=True)
    inserted_df = appended_df.filter("file_id IS NOT NULL")
    detail_columns = ["report_date", "drug_name", "severity", "outcome", "country"]
    return inserted_df.select("event_id", "file_id", "record_pos", *detail_columns)


def stream_severe_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count severe adverse events, and how many are ongoing, per manufacturer and week."""
    stream = Stream(create_scratch_lake(spark), "severe-events")
    events = stream_table(spark, data_dir, "adverse_events")
    drugs = read_table(spark, data_dir, "drugs")
    counts.count_severe_events(stream, events, drugs).awaitTermination()
    return counts.SEVERE_COUNTS.read(spark, stream)


def stream_log_error_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stage's error rate over one-hour windows that slide every 15 minutes."""
    stream = Stream(create_scratch_lake(spark), "log-errors")
    counts.count_log_errors(
        stream, stream_table(spark, data_dir, "stage_logs")
    ).awaitTermination()
    return counts.read_error_rates(spark, stream)


def stream_distinct_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery registry, with total deliveries and distinct notifications per object."""
    stream = Stream(create_scratch_lake(spark), "register")
    notifications = stream_table(spark, data_dir, "notifications")
    deliveries.keep_register(stream, notifications).awaitTermination()
    return deliveries.DELIVERY_REGISTRY.read(spark, stream)


def stream_arrival_run_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each arrival with the first job run for its file within ten minutes, if any."""
    stream = Stream(create_scratch_lake(spark), "run-match")
    notifications = stream_table(spark, data_dir, "notifications")
    job_runs = stream_table(spark, data_dir, "job_runs")
    deliveries.match_runs(stream, notifications, job_runs).awaitTermination()
    return deliveries.read_run_matches(spark, stream)
