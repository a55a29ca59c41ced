"""Batch jobs that read a directory of input tables and write to their own scratch lake."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lakewarden.lake import Lake, Run, safe_join_path
from lakewarden.operators import constraints, summaries
from lakewarden.operators.joins import lookup
from lakewarden.operators.masking import mask_records
from lakewarden.operators.routing import explain_routing
from lakewarden.plans import (
    arrivals,
    audit,
    backfill,
    consolidate,
    ingest,
    load,
    processed_files,
)
from lakewarden.plans.chain import run_chain
from lakewarden.plans.history import read_job_runs
from lakewarden.plans.process import process_snapshot
from lakewarden.schemas import ADVERSE_EVENTS, CLAIMS, DRUGS, POLICIES, TABLES, Table
from lakewarden.session import repartition_small_scan, run_concurrently
from lakewarden.sources import feeds
from lakewarden.sources.feeds import CLAIM_FEED, EVENT_FEED, Feed
from lakewarden.sources.folders import find_objects
from lakewarden.sources.notifications import announced_objects, read_event_files
from lakewarden.sources.objects import fetch_objects
from lakewarden.sources.sinks import RangePartitionedTable
from lakewarden.sources.storage import materialize, qualify_path, create_scratch_lake
from lakewarden.sources.tables import read_source_tables, read_table


def load_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load submitted rows into copies of the four source tables and return per-table counts."""
    return _load_copies(spark, data_dir, create_scratch_lake(spark))


def insert_policies_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the policies table with new policies inserted and tagged by `load_seq`."""
    lake = create_scratch_lake(spark)
    policies = _create_table_copy(spark, data_dir, lake, POLICIES)
    load.insert_if_absent(
        read_table(spark, data_dir, "load_rows"), policies, lake, Run()
    )
    return policies.read("load_seq bigint")


def upsert_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the claims table with submitted rows upserted, skipping stale versions."""
    lake = create_scratch_lake(spark)
    claims = _create_table_copy(spark, data_dir, lake, CLAIMS)
    return load.upsert(read_table(spark, data_dir, "load_rows"), claims, lake, Run())


def conform_claim_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid submitted claims, cast to the schema and with defaults applied."""
    load_rows = read_table(spark, data_dir, "load_rows")
    return load.validate_rows(load_rows, CLAIMS, create_scratch_lake(spark), Run()).rows


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load and return every reason a submitted row would be rejected or skipped."""
    load_rows = repartition_small_scan(read_table(spark, data_dir, "load_rows"))
    return constraints.list_violations(load_rows, read_source_tables(spark, data_dir))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each source table and the overall total."""
    return summaries.count_rows(read_source_tables(spark, data_dir))


def process_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims with claimant PII masked and the period and high-value flag added."""
    return _process(spark, data_dir, CLAIMS)


def process_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return policies with the policy holder masked and the duration added."""
    return _process(spark, data_dir, POLICIES)


def process_adverse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return adverse events with the period and the severity and outcome flags added."""
    return _process(spark, data_dir, ADVERSE_EVENTS)


def process_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drug catalogue with names uppercased and classes lowercased."""
    return _process(spark, data_dir, DRUGS)


def ingest_claims_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land raw and masked claim documents and return their counts and exposure."""
    documents = read_table(spark, data_dir, CLAIM_FEED.name)
    return ingest.ingest_feed(documents, CLAIM_FEED, create_scratch_lake(spark), Run())


def ingest_adverse_event_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land adverse-event documents in both zones and return counts by severity and drug."""
    documents = read_table(spark, data_dir, EVENT_FEED.name)
    return ingest.ingest_feed(documents, EVENT_FEED, create_scratch_lake(spark), Run())


def read_claims_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed claim feed records with their source file ID and position."""
    return _read_feed(spark, data_dir, CLAIM_FEED, create_scratch_lake(spark))


def read_adverse_event_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land typed adverse-event feed records as JSON and read them back."""
    lake = create_scratch_lake(spark)
    landing_path, _ = ingest.landing_folders(lake, EVENT_FEED, Run().stamp)
    return feeds.store_as_json(
        _read_feed(spark, data_dir, EVENT_FEED, lake), landing_path
    )


def mask_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the masked PII fields of each claim record."""
    parsed = feeds.parse_documents(
        repartition_small_scan(read_table(spark, data_dir, CLAIM_FEED.name))
    )
    masked = mask_records(feeds.get_readable_records(parsed), CLAIMS.personal)
    typed = feeds.with_typed_fields(masked, CLAIM_FEED)
    return typed.select("file_id", "record_pos", CLAIMS.key, *CLAIMS.personal)


def severe_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the severe events in the adverse-event feed."""
    documents = repartition_small_scan(read_table(spark, data_dir, EVENT_FEED.name))
    return summaries.severe_events(feeds.read_records(documents, EVENT_FEED))


def explode_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode notifications into one row per referenced object."""
    return announced_objects(read_table(spark, data_dir, "notifications"))


def parse_object_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored object's domain and table, and whether it would be routed on arrival."""
    return explain_routing(read_table(spark, data_dir, "raw_objects"))


def validate_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each Parquet file referenced by a notification."""
    notifications = read_table(spark, data_dir, "notifications")
    fetch = partial(fetch_objects, data_dir)
    report = arrivals.validate(notifications, fetch, create_scratch_lake(spark), Run())
    return report.drop("bucket_name", "validated_at")


def gate_arrival_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each notification's files pass the quality gate for processing."""
    notifications = read_table(spark, data_dir, "notifications")
    fetch = partial(fetch_objects, data_dir)
    lake, run = create_scratch_lake(spark), Run()
    report = arrivals.validate(notifications, fetch, lake, run)
    return arrivals.gate(notifications, report, lake, run.id).drop("sent_at", "payload")


def dispatch_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job, arguments and audit entry for each arriving file in a mapped domain."""
    notifications = read_table(spark, data_dir, "notifications")
    return arrivals.dispatch(notifications, create_scratch_lake(spark), Run()).select(
        "notification_id",
        "record_pos",
        "job_name",
        *arrivals.JOB_ARGUMENTS,
        "pipeline_name",
        "source_table",
        "target_location",
        "status",
    )


def run_dispatched_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, gate and dispatch all notifications, run the jobs and return their run history."""
    notifications = read_table(spark, data_dir, "notifications")
    lake = create_scratch_lake(spark)
    fetch = partial(fetch_objects, data_dir)
    arrivals.validate_and_dispatch(notifications, fetch, lake, Run())
    return backfill.run_requests(spark, fetch, lake, Run())


def transform_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the processed zone from all stored raw files and return the outcome per file."""
    objects = read_table(spark, data_dir, "raw_objects")
    manifest = backfill.backfill(objects, create_scratch_lake(spark), Run())
    columns_expr = "array_join(output_columns, ',') AS output_columns"
    return manifest.selectExpr(
        "object_key", "table_name", "outcome", "rows_written", columns_expr
    )


def rerun_failed_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess files whose latest transform failed and return the new outcome per file."""
    job_runs = read_table(spark, data_dir, "job_runs")
    fetch = partial(fetch_objects, data_dir)
    return backfill.rerun_failed(job_runs, fetch, create_scratch_lake(spark), Run())


def read_claim_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw claims files into one DataFrame with the declared schema."""
    objects = read_table(spark, data_dir, "raw_objects")
    snapshots = consolidate.read_snapshots(
        objects, CLAIMS, create_scratch_lake(spark), Run()
    )
    return snapshots.withColumnRenamed("last_modified", "snapshot_at").drop("row_pos")


def claim_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each claim's status history, as validity intervals, from the raw claims files."""
    objects = read_table(spark, data_dir, "raw_objects")
    lake = create_scratch_lake(spark)
    target_path = safe_join_path(lake.raw, "tables", "claim_status_history")
    return consolidate.write_status_history(objects, CLAIMS, lake, Run(), target_path)


def compact_policy_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw policy files to the latest version of each policy."""
    objects = read_table(spark, data_dir, "raw_objects")
    lake = create_scratch_lake(spark)
    target_path = safe_join_path(lake.raw, "tables", "current_policies")
    return consolidate.compact(objects, POLICIES, lake, Run(), target_path)


def _load_copies(spark: SparkSession, data_dir: str, lake: Lake) -> DataFrame:
    targets = [_get_stored_table(spark, lake, table) for table in TABLES.values()]
    validated, *initial_counts = run_concurrently(
        spark,
        lambda: load.validate_submission(
            read_table(spark, data_dir, "load_rows"), lake, Run()
        ),
        *(
            partial(target.publish, read_table(spark, data_dir, target.table.name))
            for target in targets
        ),
    )
    return load.load_tables(validated, targets, dict(zip(TABLES, initial_counts)))


def _tables_path(lake: Lake) -> str:
    return safe_join_path(lake.raw, "tables")


def _get_stored_table(
    spark: SparkSession, lake: Lake, table: Table
) -> RangePartitionedTable:
    return RangePartitionedTable(
        spark, safe_join_path(_tables_path(lake), table.name), table
    )


def _create_table_copy(
    spark: SparkSession, data_dir: str, lake: Lake, table: Table
) -> RangePartitionedTable:
    table_copy = _get_stored_table(spark, lake, table)
    table_copy.publish(read_table(spark, data_dir, table.name))
    return table_copy


def _process(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    bucket = qualify_path(spark, data_dir)
    key = f"{table.name}.parquet"
    lake = create_scratch_lake(spark)
    return process_snapshot(
        spark, lake, Run(), bucket, key, table.domain, table.name
    ).rows


def _read_feed(spark: SparkSession, data_dir: str, feed: Feed, lake: Lake) -> DataFrame:
    documents = repartition_small_scan(read_table(spark, data_dir, feed.name))
    typed = feeds.with_typed_fields(feeds.parse_documents(documents), feed)
    parsed = materialize(typed.drop("record_text", "record"))
    ingest.quarantine_unreadable(parsed.drop(*feed.fields), feed, lake, Run().id)
    return parsed.filter("record_pos IS NOT NULL").select(
        "file_id", "record_pos", *feed.fields
    )
