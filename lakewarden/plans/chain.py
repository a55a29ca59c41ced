"""End-to-end pipeline from the source tables to the processed zone, in one run."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from lakewarden.functions.columns import alias_columns
from lakewarden.lake import Lake, Run
from lakewarden.plans import arrivals
from lakewarden.plans.extract import Snapshot, Source, announcements, extract_tables
from lakewarden.plans.history import process_and_record
from lakewarden.plans.process import ProcessedSnapshot
from lakewarden.schemas import TABLES
from lakewarden.sources import objects, storage
from lakewarden.sources.tables import create_single_partition_df

FLAG_COLUMNS = {"claims": "is_high_value", "adverse_events": "is_severe"}
# Input to the run summary: one row per table for its job start, plus one per processed row.
FACTS_SCHEMA = (
    "table_name string, extracted_rows bigint, passed boolean, job_name string, "
    "is_flagged boolean, mask string"
)


def run_chain(spark: SparkSession, source: Source, lake: Lake, run: Run) -> DataFrame:
    """Run extraction, notification, validation, gating, routing and processing for each table.

    Returns one row per table with its extracted, processed and flagged (high-value or severe) row
    counts, and its minimum masked name as evidence that masking was applied. Each snapshot gets
    its own notification, so a validation failure does not block the others.

    Validation uses the row count and columns committed by the snapshot's write. A snapshot is
    decoded only once, by its transform, which fails if the snapshot is corrupt.
    """
    snapshots = extract_tables(spark, source, lake, run)
    notifications = announcements(spark, snapshots)
    profiles = [_profile(spark, snapshot) for snapshot in snapshots]
    report = arrivals.write_validation_report(
        arrivals.get_arriving_files(notifications, lake.env),
        create_single_partition_df(
            spark, profiles, f"{objects.ORIGIN_SCHEMA}, {objects.PROFILE_SCHEMA}"
        ),
        lake,
        run,
        run.id,
    )
    forwarded = arrivals.gate(notifications, report, lake, run.id).filter("forwarded")
    # Safe to collect: at most one job request per source table.
    requests = (
        arrivals.dispatch(forwarded, lake, run)
        .select(*arrivals.REQUEST_COLUMNS)
        .collect()
    )
    outputs = process_and_record(
        spark, lake, run, [request.asDict() for request in requests]
    )

    row_facts = [
        _select_flag_and_mask(request.table_name, output)
        for request, output in zip(requests, outputs)
    ]
    job_names = {request.table_name: request.job_name for request in requests}
    table_facts = [
        {
            "table_name": snapshot.table.name,
            "extracted_rows": snapshot.records,
            "passed": snapshot.table.name in job_names,
            "job_name": job_names.get(snapshot.table.name),
        }
        for snapshot in snapshots
    ]
    aggregates = alias_columns(
        **{name: f"max({name})" for name in ("extracted_rows", "passed", "job_name")},
        processed_rows="count(is_flagged)",
        flagged_rows="count_if(is_flagged)",
        least_mask="min(mask)",
    )
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    facts = reduce(
        union_by_name,
        row_facts,
        create_single_partition_df(spark, table_facts, FACTS_SCHEMA),
    )
    return facts.groupBy("table_name").agg(*aggregates)


def _profile(spark: SparkSession, snapshot: Snapshot) -> dict:
    return {
        "bucket_name": snapshot.bucket,
        "object_key": snapshot.key,
        "size_bytes": storage.get_size_in_bytes(spark, snapshot.location),
        "row_count": snapshot.records,
        "columns": snapshot.columns,
    }


def _select_flag_and_mask(table_name: str, output: ProcessedSnapshot) -> DataFrame:
    name_column = next(iter(TABLES[table_name].name_columns), "string(NULL)")
    return output.rows.selectExpr(
        f"'{table_name}' AS table_name",
        f"{FLAG_COLUMNS.get(table_name, 'false')} AS is_flagged",
        f"{name_column} AS mask",
    )
