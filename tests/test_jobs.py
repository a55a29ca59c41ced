"""Tests for batch job outputs, including failure handling and reruns."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from lakewarden import Run
from lakewarden.monitoring.runs import status_of_started_runs
from lakewarden.operators.constraints import as_submission
from lakewarden.plans import (
    arrivals,
    audit,
    backfill,
    consolidate,
    load,
    processed_files,
    queries,
)
from lakewarden.plans.history import read_job_runs
from lakewarden.plans.ingest import ingest_feed
from lakewarden.plans.process import process_snapshot
from lakewarden.schemas import CLAIMS, DRUGS, POLICIES, TABLES
from lakewarden.sources import feeds
from lakewarden.sources.folders import find_objects, list_objects
from lakewarden.sources.notifications import build_payload
from lakewarden.sources.objects import fetch_objects
from lakewarden.sources.sinks import RangePartitionedTable
from lakewarden.sources.tables import read_table, read_tables
from lakewarden.statements import load_sql
from tests.odd_tables import MALFORMED_DOCUMENTS, make_arrow_table, make_source_rows
from tests.plain_zone import (
    list_accepted_files,
    reference_mask,
    read_rows,
    list_stored_files,
)
from tests.support import assert_matches_sql, assert_rows_equal, create_df

MORNING = Run(datetime(2026, 1, 15, 6, 7, 8))
EVENING = Run(datetime(2026, 1, 15, 20, 0))


def read_json_lines(directory: str) -> list[dict]:
    texts = (
        part.read_text(encoding="utf-8") for part in Path(directory).rglob("part-*")
    )
    return [json.loads(line) for text in texts for line in text.split("\n") if line]


def block_directory_creation(path: str) -> None:
    """Create a file at `path` so that a job cannot create a directory there."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).touch()


def fail_first_task_attempts(df: DataFrame) -> DataFrame:
    """Wrap `df` so that each task's first attempt fails after emitting all of its rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    return df.mapInArrow(fail_first_attempt, df.schema)


@pytest.mark.parametrize("feed", feeds.FEEDS.values(), ids=feeds.FEEDS)
def test_ingest_writes_complete_raw_and_masked_records(spark, odd_dir, lake, feed):
    documents = read_table(spark, odd_dir, feed.name)
    ingest_feed(documents, feed, lake, MORNING)

    def mask_record(record: dict) -> dict:
        return record | {
            f: reference_mask(str(record[f]))
            for f in feed.table.personal
            if f in record
        }

    def to_sorted_json(records) -> list[str]:
        return sorted(json.dumps(record, sort_keys=True) for record in records)

    texts = [row["json_text"] for row in read_rows(odd_dir, feed.name)]
    source_records = [
        record
        for text in texts
        if text not in MALFORMED_DOCUMENTS
        for record in json.loads(text)
    ]
    path_parts = feed.table.domain, feed.table.name
    raw_path = lake.raw_path(*path_parts, MORNING.stamp)
    processed_path = lake.processed_path(*path_parts, "processed", MORNING.stamp)
    assert to_sorted_json(read_json_lines(raw_path)) == to_sorted_json(source_records)
    assert to_sorted_json(read_json_lines(processed_path)) == to_sorted_json(
        map(mask_record, source_records)
    )
    typed_df = feeds.read_records(documents, feed).select(*feed.fields)
    assert_rows_equal(
        feeds.read_landed_records(spark, raw_path, feed), typed_df.collect()
    )

    quarantined_df = spark.read.parquet(lake.quarantine_path(feed.name, "documents"))
    assert_rows_equal(
        quarantined_df.select("json_text"),
        [(text,) for text in MALFORMED_DOCUMENTS if text != "[]"],
    )
    classification_tags = audit.read_tags(spark, lake).filter(
        "tag_name = 'classification'"
    )
    assert_rows_equal(
        classification_tags.select("zone_name", "tag_value"),
        [("raw", "sensitive"), ("processed", "internal")],
    )


def test_incremental_and_repeated_loads_match_single_load(
    spark, odd_dir, lake, tmp_path
):
    load_rows = read_table(spark, odd_dir, "load_rows")
    full_table, incremental_table = (
        RangePartitionedTable(spark, str(tmp_path / name), DRUGS)
        for name in ("whole", "parts")
    )
    counts = load.insert_if_absent(load_rows, full_table, lake, Run())
    rejected_df = spark.read.parquet(lake.quarantine_path("load_rows"))
    assert (
        rejected_df.filter("size(violations) > 0 AND row_json <> ''").count()
        == counts.rejected
        > 0
    )
    assert counts.rows_before == 0 < counts.inserted

    for predicate in ("load_seq < 100", "load_seq >= 100"):
        load.insert_if_absent(
            load_rows.filter(predicate), incremental_table, lake, Run()
        )
    assert (
        load.insert_if_absent(load_rows, incremental_table, lake, Run()).inserted == 0
    )
    assert_rows_equal(
        incremental_table.read("load_seq bigint"),
        full_table.read("load_seq bigint").collect(),
    )


def test_defaults_apply_to_omitted_columns_but_not_explicit_nulls(spark, lake):
    now = MORNING.started_at
    base_record = {"ndc_code": "D", "drug_name": "Cy"}
    rows = [
        {
            "load_seq": seq,
            "target_table": "drugs",
            "submitted_at": now,
            "row_json": json.dumps(row),
        }
        for seq, row in enumerate(
            [base_record, base_record | {"status": None, "created_at": None}]
        )
    ]
    valid_df = load.validate_rows(
        create_df(spark, "load_rows", rows), DRUGS, lake, Run()
    ).rows
    assert_rows_equal(
        valid_df.select("status", "created_at"), [("active", now), (None, None)]
    )


def test_dataframe_load_fills_missing_columns_with_defaults(spark, odd_dir, lake):
    claims = read_table(spark, odd_dir, "claims")
    input_df = claims.selectExpr(
        "* EXCEPT (medical_expenses)", "substring(claim_id, 2) AS line"
    )
    submission = as_submission(input_df, CLAIMS, "line", MORNING.started_at)
    valid_df = load.validate_rows(submission, CLAIMS, lake, Run()).rows.filter(
        "medical_expenses = 0"
    )
    assert_rows_equal(
        valid_df.drop("load_seq", "medical_expenses"), input_df.drop("line").collect()
    )


def test_upsert_is_idempotent_and_ignores_uncommitted_files(
    spark, odd_dir, lake, tmp_path
):
    load_rows, claims = read_tables(spark, odd_dir, "load_rows", "claims")
    table = RangePartitionedTable(spark, str(tmp_path / "claims"), CLAIMS)
    table.publish(claims)
    merged_rows = (
        load.upsert(load_rows, table, lake, Run()).drop("merge_action").collect()
    )

    # Simulate a leftover file from a merge that failed before committing.
    block_directory_creation(str(tmp_path / "claims" / "version=3" / "part-0.parquet"))
    assert_rows_equal(table.read(), merged_rows)
    assert_rows_equal(
        load.upsert(load_rows, table, lake, Run()).drop("merge_action"), merged_rows
    )


@pytest.fixture
def three_domains(spark):
    keys = [
        f"prod/{domain}/things/a.parquet"
        for domain in ("insurance", "pharma", "finance")
    ]
    rows = [
        {"notification_id": n, "payload": build_payload("b", key)}
        for n, key in enumerate(keys)
    ]
    return create_df(spark, "notifications", rows)


def test_dispatch_audits_missing_job_and_reports_unmapped_domains(
    spark, lake, three_domains
):
    arrivals.dispatch(
        three_domains, lake, MORNING, deployed_jobs=["insurance-transform"]
    )
    assert_rows_equal(
        audit.read_audit(spark, lake).select(
            "status", "target_location", "error_message"
        ),
        [
            ("triggered", f"glue://insurance-transform/{MORNING.id}-0-0", None),
            (
                "failed",
                "glue://pharma-transform",
                "Job pharma-transform is not deployed",
            ),
        ],
    )
    requests = spark.read.parquet(lake.control_path("job_requests"))
    assert_rows_equal(
        requests.select("domain", "table_name", "env"), [("insurance", "things", "dev")]
    )
    assert_rows_equal(
        spark.read.parquet(lake.control_path("unrouted")).select("domain"),
        [("finance",)],
    )


def test_dispatch_continues_when_audit_write_fails(spark, lake, three_domains):
    block_directory_creation(lake.control_path("audit"))
    dispatched_df = arrivals.dispatch(
        three_domains, lake, Run(), routes={"finance": "books"}
    )
    assert_rows_equal(
        dispatched_df.select("job_name", "status"), [("books", "triggered")]
    )
    assert spark.read.parquet(lake.control_path("job_requests")).count() == 1


def test_dispatch_audits_request_write_failures(spark, lake, three_domains):
    block_directory_creation(lake.control_path("job_requests"))
    arrivals.dispatch(three_domains, lake, Run())
    entries = audit.read_audit(spark, lake).selectExpr("status", "error_message <> ''")
    assert_rows_equal(entries, [("failed", True)] * 2)


def test_each_dispatched_request_is_run_once(spark, odd_dir, lake):
    notifications = read_table(spark, odd_dir, "notifications")
    fetch = partial(fetch_objects, odd_dir)
    dispatched_df = arrivals.validate_and_dispatch(notifications, fetch, lake, Run())
    runs = backfill.run_requests(spark, fetch, lake, Run())
    states = runs.select("source_key", "run_state").distinct()
    files = list_accepted_files(odd_dir)
    expected = [
        (file.key, "SUCCEEDED" if file.transforms else "FAILED") for file in files
    ]
    assert_rows_equal(states, expected)
    query_df = queries.run_dispatched_transforms(spark, odd_dir)
    assert_rows_equal(
        query_df.select(states.columns), runs.select(states.columns).collect()
    )

    assert backfill.run_requests(spark, fetch, lake, Run()).isEmpty()
    history = read_job_runs(spark, lake), audit.read_audit(spark, lake)
    assert_rows_equal(
        status_of_started_runs(*history).select("run_id"),
        dispatched_df.select("run_id").collect(),
    )


def test_backfill_masks_pii_preserves_extra_columns_and_overwrites_on_rerun(
    spark, odd_dir, lake
):
    objects = read_table(spark, odd_dir, "raw_objects")
    files = [
        file
        for file in list_stored_files(odd_dir)
        if file.is_routed and file.transforms
    ]
    rerun_file = next(
        file
        for file in files
        if file.table == "claims" and "payee, in full" in file.columns
    )
    backfill.backfill(objects, lake, MORNING)
    failed_run = {"run_id": "r", "run_state": "TIMEOUT", "source_key": rerun_file.key}
    job_runs = create_df(
        spark, "job_runs", [failed_run | {"started_on": MORNING.started_at}]
    )
    backfill.rerun_failed(job_runs, partial(fetch_objects, odd_dir), lake, EVENING)

    rows = processed_files.read_rows(spark, lake).collect()
    originals = {
        (f.key, row_index): (f, row)
        for f in files
        for row_index, row in enumerate(f.rows)
    }
    assert_rows_equal([(row.source_key, row.source_row) for row in rows], originals)
    for row in rows:
        file, original = originals[row.source_key, row.source_row]
        table = TABLES.get(file.table)
        for column in table.personal if table else ():
            assert row[column] == reference_mask(original[column])
        assert row.processed_at == (
            table and (EVENING if file is rerun_file else MORNING).iso_time
        )
    payees = processed_files.read_file(spark, lake, rerun_file.key).select(
        "`payee, in full`"
    )
    assert_rows_equal(payees, [(row["payee, in full"],) for row in rerun_file.rows])


def write_raw_files(lake, tables_by_key: dict[str, pa.Table]) -> None:
    for key, table in tables_by_key.items():
        Path(lake.raw, key).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(table, Path(lake.raw, key))


def make_claims_table(columns: dict[str, pa.Array]) -> pa.Table:
    claims = make_arrow_table("claims", make_source_rows("claims", 2)).drop_columns(
        "adjuster_id"
    )
    return pa.table(dict(zip(claims.column_names, claims.columns)) | columns)


def test_backfill_matches_single_file_processing(spark, lake):
    extra_columns = {
        "paid, net": pa.array([Decimal("1.005"), None]),
        "doses": pa.array([[{"mg": 5, "on": date(2024, 1, 5)}], []]),
        "photo": pa.array([b"\xff\x00", b""]),
        "batch": pa.array([0.1, 1e300]),
        "took": pa.array([timedelta(seconds=3), None]),
        "notes": pa.array([[("a", 1)], None], pa.map_(pa.string(), pa.int32())),
        "grade": pa.array([255, 0], pa.uint8()),
        "serial": pa.array([2**64 - 1, 0], pa.uint64()),
        "seen": pa.array([1, None], pa.timestamp("ns")),
    }
    drifted_columns = {
        "claim_id": pa.array([b"C0", b"C1"]),
        "claimant_name": pa.array(["Żak".encode(), None]),
        "claim_date": pa.array([datetime(2024, 1, 5), None], pa.timestamp("ns")),
        "amount_approved": pa.array([12.345, 2e10]),
        "medical_expenses": pa.array([7, None]),
        "created_at": pa.array(["2024-01-05 10:00:00", "soon"]),
        "updated_at": pa.nulls(2),
    }
    tables_by_key = {
        "dev/insurance/claims/extras.parquet": make_claims_table(extra_columns),
        "dev/insurance/claims/conflicting.parquet": make_claims_table(
            {"batch": pa.array(["a", "b"])}
        ),
        "dev/insurance/claims/drifted.parquet": make_claims_table(drifted_columns),
        "dev/insurance/payments/a.parquet": make_claims_table(
            extra_columns | drifted_columns
        ),
    }
    write_raw_files(lake, tables_by_key)
    manifest = backfill.backfill(list_objects(spark, lake.raw, lake.env), lake, MORNING)
    for key in tables_by_key:
        single_file_df = process_snapshot(
            spark, lake, MORNING, lake.raw, key, *key.split("/")[1:3]
        ).rows
        backfilled_df = processed_files.read_file(spark, lake, key)
        assert backfilled_df.dtypes == single_file_df.dtypes
        assert_rows_equal(backfilled_df, single_file_df.collect())

    [copied_file] = Path(
        manifest.filter("outcome = 'copied'").first().location
    ).iterdir()
    assert (
        copied_file.read_bytes()
        == Path(lake.raw, "dev/insurance/payments/a.parquet").read_bytes()
    )
    drifted_df = processed_files.read_rows(spark, lake).filter(
        "source_key LIKE '%drifted%'"
    )
    expected = [("C0", 12.345, "2024-01-05 10:00:00", 2024), ("C1", 2e10, "soon", None)]
    assert_rows_equal(
        drifted_df.select("claim_id", "amount_approved", "created_at", "claim_year"),
        expected,
    )


def test_uncastable_value_fails_entire_file(spark, lake):
    amounts = {"sound": ["1.5", None], "wordy": ["1.5", "n/a"], "nested": [[1.5], None]}
    keys = {name: f"dev/insurance/claims/{name}.parquet" for name in amounts}
    write_raw_files(
        lake,
        {
            keys[n]: make_claims_table({"amount_claimed": pa.array(amounts[n])})
            for n in keys
        },
    )
    backfill.backfill(list_objects(spark, lake.raw, lake.env), lake, MORNING)
    assert_rows_equal(
        read_job_runs(spark, lake).select("source_key", "run_state"),
        zip(keys.values(), ["SUCCEEDED", "FAILED", "FAILED"]),
    )
    processed_df = processed_files.read_rows(spark, lake).select(
        "source_key", "amount_claimed"
    )
    assert_rows_equal(processed_df, [(keys["sound"], 1.5), (keys["sound"], None)])


def test_shared_timestamps_and_failed_reruns_do_not_overwrite_output(spark, lake):
    prefix = "insurance/claims/2024/01/02/030405"
    row_counts = {
        f"dev/{prefix}/parts/a.parquet": 5,
        f"dev/{prefix}/parts/b.parquet": 3,
        f"dev/{prefix}/claims.parquet": 20,
        f"tst/{prefix}/claims.parquet": 100,
    }
    write_raw_files(
        lake,
        {
            k: make_arrow_table("claims", make_source_rows("claims", n))
            for k, n in row_counts.items()
        },
    )
    for key in [*row_counts, *row_counts]:
        process_snapshot(spark, lake, Run(), lake.raw, key, "insurance", "claims")
    write_raw_files(
        lake, {key: make_claims_table({"amount_claimed": pa.array(["1", "n/a"])})}
    )
    with pytest.raises(PySparkException):
        process_snapshot(spark, lake, Run(), lake.raw, key, "insurance", "claims")
    assert spark.read.parquet(lake.processed, recursiveFileLookup=True).count() == 128


def test_file_from_another_environment_does_not_bypass_validation(spark, lake):
    keys = [f"{env}/insurance/claims/a.parquet" for env in ("dev", "prod")]
    write_raw_files(
        lake,
        dict(
            zip(
                keys,
                [make_claims_table({}), make_claims_table({}).drop_columns("claim_id")],
            )
        ),
    )
    records = [json.loads(build_payload("raw", key))["Records"][0] for key in keys]
    notification = {"notification_id": 1, "payload": json.dumps({"Records": records})}
    fetch = partial(find_objects, lake.raw, "raw")
    dispatched_df = arrivals.validate_and_dispatch(
        create_df(spark, "notifications", [notification]), fetch, lake, Run()
    )
    assert_rows_equal(dispatched_df.select("source_key"), [(keys[0],)])


def test_upsert_reads_and_rewrites_only_affected_key_range(
    spark, odd_dir, lake, tmp_path
):
    claims = read_table(spark, odd_dir, "claims")
    table = RangePartitionedTable(
        spark, str(tmp_path / "claims"), CLAIMS, range_bytes=4000
    )
    table.publish(claims.filter("claim_id NOT LIKE '%7'"))
    table.append(claims.filter("claim_id LIKE '%7'"))
    for key in ("C17", "C350"):
        single_claim_df = claims.filter(f"claim_id = '{key}'")
        assert table.read(near=single_claim_df).count() < 100
        updated_df = single_claim_df.selectExpr(
            "* EXCEPT (status, updated_at)", "'changed' AS status", "1 AS n"
        )
        submission = as_submission(updated_df, CLAIMS, "n", MORNING.started_at)
        merged_df = load.upsert(submission, table, lake, Run())
        assert_rows_equal(
            merged_df.groupBy("merge_action").count(), [("updated", 1), ("kept", 399)]
        )
    assert len(list(tmp_path.glob("claims/merged=*/key_range=*"))) == 2
    unchanged_predicate = "claim_id NOT IN ('C17', 'C350')"
    assert_rows_equal(
        table.read().filter("status <> 'changed'"),
        claims.filter(unchanged_predicate).collect(),
    )


def test_appended_rows_can_be_read_separately(spark, tmp_path):
    claims = create_df(spark, "claims", make_source_rows("claims", 100))
    table = RangePartitionedTable(
        spark, str(tmp_path / "claims"), CLAIMS, range_bytes=4000
    )
    table.publish(claims.filter("claim_id NOT RLIKE '[78]$'"))
    assert table.read(added=True).isEmpty()
    for digit in "78":
        table.append(claims.filter(f"claim_id LIKE '%{digit}'"))
    assert_rows_equal(
        table.read(added=True), claims.filter("claim_id RLIKE '[78]$'").collect()
    )
    table.publish(table.read())
    assert table.read(added=True).isEmpty()


def test_ingest_writes_severe_events(spark, odd_dir, lake):
    ingest_feed(
        read_table(spark, odd_dir, "event_feed"), feeds.EVENT_FEED, lake, MORNING
    )
    severe_events = spark.read.parquet(
        lake.control_path("event_feed", "severe_events")
    ).drop("batch")
    assert_matches_sql(severe_events, load_sql("plans/severe_event_ids"), odd_dir)


def test_compaction_reports_skipped_files(spark, odd_dir, lake, tmp_path):
    objects = read_table(spark, odd_dir, "raw_objects")
    compacted_df = consolidate.compact(
        objects, POLICIES, lake, Run(), str(tmp_path / "current")
    )
    assert len(compacted_df.inputFiles()) == 1
    skipped_df = spark.read.parquet(lake.control_path("skipped_files")).select(
        "object_key"
    )
    files = list_stored_files(odd_dir, "dev/insurance/policies/")
    assert_rows_equal(skipped_df, [(file.key,) for file in files if file.missing])
