"""Compare queries over raw files with reference implementations that process one file at a time."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import Decimal
from itertools import groupby

import pyarrow as pa

from lakewarden.governance import queries as governance
from lakewarden.plans import queries as plans
from lakewarden.schemas import CLAIMS, POLICIES, TABLES, Table
from lakewarden.statements import load_sql
from lakewarden.streaming import queries as streaming
from tests.plain_zone import (
    list_accepted_files,
    get_announced_files,
    reference_mask,
    read_rows,
    list_stored_files,
)
from tests.support import assert_rows_equal, run_sql

DERIVED_COLUMNS = {
    "claims": ["claim_year", "claim_month", "is_high_value"],
    "policies": ["policy_duration_days"],
    "adverse_events": ["is_severe", "is_ongoing", "report_year", "report_month"],
    "drugs": [],
}


def get_declared_values(row: dict, table: Table) -> list:
    values = (row.get(name) for name in table.columns)
    return [
        Decimal(f"{value:.2f}") if isinstance(value, float) else value
        for value in values
    ]


def test_validate_arrivals(spark, data_dir):
    expected = []
    for notification_id, records in get_announced_files(data_dir).items():
        for position, (key, file) in records.items():
            details = [None] * 5
            if file and file.readable:
                errors = ["Row count 0 below minimum 1"] * (not file.rows)
                errors += [f"Missing required columns: {file.missing}"] * bool(
                    file.missing
                )
                size_kb = round(file.size / 1024, 2)
                details = [
                    file.table,
                    len(file.rows),
                    ",".join(file.columns),
                    size_kb,
                    "; ".join(errors),
                ]
            passed = bool(file and file.passes)
            has_read_error = details[0] is None
            expected.append(
                (notification_id, position, key, *details, passed, has_read_error)
            )
    report = plans.validate_arrivals(spark, data_dir).collect()
    assert_rows_equal([(*row[:-1], bool(row.read_error)) for row in report], expected)


def test_gate_arrival_batches(spark, data_dir):
    files_by_notification = get_announced_files(data_dir)
    _, records = run_sql(load_sql("plans/explode_notifications"), data_dir)
    record_counts = Counter(notification_id for notification_id, *_ in set(records))
    expected = []
    for notification_id in {
        row["notification_id"] for row in read_rows(data_dir, "notifications")
    }:
        passed = [
            bool(file and file.passes)
            for _, file in files_by_notification[notification_id].values()
        ]
        counts = record_counts[notification_id], len(passed), passed.count(False)
        expected.append((notification_id, *counts, bool(passed) and all(passed)))
    assert_rows_equal(plans.gate_arrival_batches(spark, data_dir), expected)


def test_transform_raw_files(spark, data_dir):
    expected = []
    for file in list_stored_files(data_dir):
        if not file.transforms:
            outcome = "failed", 0, None
        elif file.table in DERIVED_COLUMNS:
            columns = [
                *file.columns,
                *DERIVED_COLUMNS[file.table],
                "processed_at",
                "pii_masked",
            ]
            outcome = "transformed", len(file.rows), ",".join(columns)
        else:
            outcome = "copied", len(file.rows), ",".join(file.columns)
        if file.is_routed:
            expected.append((file.key, file.table, *outcome))
    assert_rows_equal(plans.transform_raw_files(spark, data_dir), expected)


def test_rerun_failed_transforms(spark, data_dir):
    files = {file.key: file for file in list_stored_files(data_dir, suffix="")}
    runs_by_key = defaultdict(list)
    for run in sorted(read_rows(data_dir, "job_runs"), key=lambda run: run["run_id"]):
        runs_by_key[run["source_key"]].append(run)
    expected = []
    for key, runs in runs_by_key.items():
        latest_run = max(runs, key=lambda run: run["started_on"])
        if key is None or latest_run["run_state"] not in (
            "FAILED",
            "STOPPED",
            "TIMEOUT",
        ):
            continue
        if key not in files:
            outcome = "missing", 0
        else:
            outcome = (
                ("succeeded", len(files[key].rows))
                if files[key].transforms
                else ("failed", 0)
            )
        expected.append(
            (key, latest_run["run_id"], latest_run["run_state"], len(runs), *outcome)
        )
    assert_rows_equal(plans.rerun_failed_transforms(spark, data_dir), expected)


def test_stream_arrivals_to_processed(spark, data_dir):
    def get_expected_values(table_name: str, row: dict) -> tuple:
        if table_name == "claims":
            is_high_value = (row["amount_claimed"] or 0) > 10000
            return row["claim_id"], reference_mask(row["claimant_name"]), is_high_value
        if table_name == "policies":
            return row["policy_number"], reference_mask(row["policy_holder"]), None
        if table_name == "adverse_events":
            return row["event_id"], None, row["severity"] == "severe"
        return row["ndc_code"] if table_name == "drugs" else None, None, None

    expected = [
        (file.key, file.table, *get_expected_values(file.table, row))
        for file in list_accepted_files(data_dir)
        if file.transforms
        for row in file.rows
    ]
    assert_rows_equal(streaming.stream_arrivals_to_processed(spark, data_dir), expected)


def test_read_claim_snapshots(spark, data_dir):
    expected = [
        (file.key, file.modified, *get_declared_values(row, CLAIMS))
        for file in list_stored_files(data_dir, "dev/insurance/claims/")
        for row in file.rows
    ]
    assert_rows_equal(plans.read_claim_snapshots(spark, data_dir), expected)


def test_claim_status_history(spark, data_dir):
    history_by_claim = defaultdict(list)
    for file in list_stored_files(data_dir, "dev/insurance/claims/"):
        claim_statuses = ((row.get("claim_id"), row.get("status")) for row in file.rows)
        for claim_id, status in dict(
            pair for pair in claim_statuses if None not in pair
        ).items():
            history_by_claim[claim_id].append((status, file.modified))
    expected = []
    for claim_id, history in history_by_claim.items():
        periods = [
            list(group) for _, group in groupby(history, key=lambda entry: entry[0])
        ]
        end_times = [period[0][1] for period in periods[1:]] + [None]
        for version, (period, end_time) in enumerate(zip(periods, end_times), 1):
            expected.append((claim_id, version, *period[0], end_time, len(period)))
    assert_rows_equal(plans.claim_status_history(spark, data_dir), expected)


def test_compact_policy_snapshots(spark, data_dir):
    latest_by_policy = {}
    files_by_policy = defaultdict(set)
    for file in list_stored_files(data_dir, "dev/insurance/policies/"):
        for row in file.rows:
            if not file.missing and row["policy_number"] is not None:
                latest_by_policy[row["policy_number"]] = (
                    *get_declared_values(row, POLICIES),
                    file.key,
                )
                files_by_policy[row["policy_number"]].add(file.key)
    expected = [
        (*values, len(files_by_policy[policy]))
        for policy, values in latest_by_policy.items()
    ]
    assert_rows_equal(plans.compact_policy_snapshots(spark, data_dir), expected)


def test_raw_zone_health(spark, data_dir):
    counts_by_folder = defaultdict(list)
    for file in list_stored_files(data_dir):
        is_empty = file.readable and not file.rows
        has_missing_columns = file.readable and bool(file.missing)
        error_flags = not file.readable, is_empty, has_missing_columns
        counts = 1, file.size, *error_flags, file.passes, file.passes * len(file.rows)
        counts_by_folder[file.env, file.domain, file.table].append(counts)
    expected = [
        (*folder, *map(sum, zip(*counts)))
        for folder, counts in counts_by_folder.items()
    ]
    assert_rows_equal(governance.raw_zone_health(spark, data_dir), expected)


def test_schema_drift_report(spark, data_dir):
    times_by_drift = defaultdict(list)
    for file in list_stored_files(data_dir):
        if file.readable and file.table in TABLES:
            table = TABLES[file.table]
            float_columns = {
                field.name
                for field in file.content.schema
                if pa.types.is_floating(field.type)
            }
            for drift, names in {
                "missing": set(table.columns) - set(file.columns),
                "extra": set(file.columns) - set(table.columns),
                "float_amount": float_columns & set(table.amounts),
            }.items():
                for name in names:
                    times_by_drift[file.table, name, drift].append(file.modified)
    expected = [
        (*drift, len(times), min(times), max(times))
        for drift, times in times_by_drift.items()
    ]
    assert_rows_equal(governance.schema_drift_report(spark, data_dir), expected)


def test_reconcile_audit_with_files(spark, data_dir):
    files = {
        f"s3://{file.bucket}/{file.key}": file for file in list_stored_files(data_dir)
    }
    audit_by_uri = {
        row["target_location"]: (row["run_id"], row["records_extracted"])
        for row in sorted(
            read_rows(data_dir, "audit_runs"), key=lambda row: row["run_id"]
        )
        if row["pipeline_name"].startswith("rds_extract_")
        and row["status"] == "success"
    }
    expected = []
    for uri in (files.keys() | audit_by_uri.keys()) - {None}:
        run_id, audited_count = audit_by_uri.get(uri, (None, None))
        actual_count = (
            len(files[uri].rows) if uri in files and files[uri].readable else None
        )
        findings = {
            "file_missing": uri not in files,
            "not_audited": uri not in audit_by_uri,
            "unreadable": actual_count is None,
            "count_differs": actual_count != audited_count,
            "ok": True,
        }
        expected.append(
            (
                uri,
                run_id,
                audited_count,
                actual_count,
                next(filter(findings.get, findings)),
            )
        )
    assert_rows_equal(governance.reconcile_audit_with_files(spark, data_dir), expected)


def test_unmasked_name_scan(spark, data_dir):
    names = {row["claimant_name"] for row in read_rows(data_dir, "claims")}
    names |= {row["policy_holder"] for row in read_rows(data_dir, "policies")}
    names.discard("")
    masked_columns = {("claims", "claimant_name"), ("policies", "policy_holder")}
    expected = [
        (file.key, column, match_count, len(file.rows))
        for file in list_stored_files(data_dir)
        for column in file.columns
        if (file.table, column) not in masked_columns
        and (match_count := sum(row[column] in names for row in file.rows))
    ]
    assert_rows_equal(governance.unmasked_name_scan(spark, data_dir), expected)
