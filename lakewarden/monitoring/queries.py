"""Entry points that run each monitoring report on a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakewarden.lake import DEFAULT_ENV
from lakewarden.monitoring import lineage, logs, runs
from lakewarden.sources.tables import read_table, read_tables


def batch_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether all runs in each batch have ended and whether all succeeded."""
    return runs.compute_batch_progress(read_table(spark, data_dir, "job_runs"))


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most recent runs of each job."""
    return runs.get_latest_runs(read_table(spark, data_dir, "job_runs"))


def run_status_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state and error message of each run marked as triggered in the audit log."""
    return runs.status_of_started_runs(
        *read_tables(spark, data_dir, "job_runs", "audit_runs")
    )


def job_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's monthly success rate and run durations."""
    return runs.compute_reliability(read_table(spark, data_dir, "job_runs"))


def peak_concurrent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each job's daily peak concurrency against the limit of four runs."""
    return runs.compute_daily_peak_concurrency(read_table(spark, data_dir, "job_runs"))


def run_retry_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each run back to its first attempt."""
    return runs.trace_retry_chains(read_table(spark, data_dir, "job_runs"))


def latest_log_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stage's most recently active log stream."""
    return logs.get_latest_activity(read_table(spark, data_dir, "stage_logs"))


def log_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take each log stream's last 50 events, then trim messages and drop blank ones."""
    return logs.tail_streams(read_table(spark, data_dir, "stage_logs"))


def log_request_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stage logs to one row per request."""
    return logs.requests(read_table(spark, data_dir, "stage_logs"))


def extract_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the freshness and reliability of each table's extracts."""
    return lineage.compute_freshness(read_table(spark, data_dir, "audit_runs"))


def file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw file's last stage and processing latency in the development environment."""
    tables = read_tables(
        spark, data_dir, "raw_objects", "notifications", "audit_runs", "job_runs"
    )
    return lineage.trace_files(*tables, env=DEFAULT_ENV)
