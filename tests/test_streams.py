"""Streaming results are independent of batch boundaries, input order, crashes and restarts."""

from __future__ import annotations

import json
import random
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lakewarden.plans import audit, processed_files
from lakewarden.schemas import ADVERSE_EVENTS
from lakewarden.session import cached
from lakewarden.sources.feeds import CLAIM_FEED, read_landed_records
from lakewarden.sources.folders import find_objects
from lakewarden.sources.notifications import build_payload
from lakewarden.sources.objects import fetch_objects
from lakewarden.sources.sinks import RangePartitionedTable, write_batch
from lakewarden.sources.tables import (
    read_table,
    create_single_partition_df,
    stream_table,
)
from lakewarden.statements import load_sql
from lakewarden.streaming import counts, deliveries, feeds
from lakewarden.streaming.arrivals import read_file_audit, process_arrivals
from lakewarden.streaming.ledgers import IncrementalTable, store_batch_and_read_history
from lakewarden.streaming.queries import stream_insert_events_if_absent
from lakewarden.streaming.runner import Stream
from tests.odd_tables import make_arrow_table, make_source_rows
from tests.plain_zone import list_accepted_files, read_rows
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    get_physical_plan,
    run_sql,
)

NUM_PARTS = 3


class Inbox:
    """A streaming source directory that receives the edge-case tables one part file at a time."""

    def __init__(self, spark, folder: Path, odd_dir: str) -> None:
        self.spark = spark
        self.folder = folder
        self.odd_dir = odd_dir

    def deliver(self, table_name: str, part: int, in_order: bool = False) -> None:
        rows = read_rows(self.odd_dir, table_name)
        if not in_order:
            random.Random(table_name).shuffle(rows)
        part_rows = rows[
            len(rows) * part // NUM_PARTS : len(rows) * (part + 1) // NUM_PARTS
        ]
        self.put(table_name, part, part_rows)

    def put(self, table_name: str, part: int, rows: list[dict]) -> None:
        folder = self.folder / f"{table_name}.parquet"
        folder.mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(table_name, rows), folder / f"part-{part}.parquet"
        )

    def stream(self, table_name: str):
        return stream_table(self.spark, str(self.folder), table_name, files_per_batch=1)


@pytest.fixture
def inbox(spark, tmp_path, odd_dir) -> Inbox:
    return Inbox(spark, tmp_path, odd_dir)


@pytest.fixture
def stream(lake) -> Stream:
    return Stream(lake, "test")


def run_with_restarts_and_crash(
    stream: Stream, inbox: Inbox, start_query, *table_names: str, in_order=False
) -> None:
    """Restart the query after each part, crashing once between processing and committing a batch."""

    class CrashingStream(Stream):
        def start(self, df, process_batch, mode="append"):
            def process_and_crash(batch_df, batch_id):
                process_batch(batch_df, batch_id)
                raise OSError("made-up crash")

            return super().start(df, process_and_crash, mode)

    for part in range(NUM_PARTS):
        for table_name in table_names:
            inbox.deliver(table_name, part, in_order)
        if part == 1:
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                start_query(
                    CrashingStream(**vars(stream)), *map(inbox.stream, table_names)
                ).awaitTermination()
        start_query(stream, *map(inbox.stream, table_names)).awaitTermination()


def test_delivery_registry_survives_restarts(spark, odd_dir, stream, inbox):
    run_with_restarts_and_crash(
        stream, inbox, deliveries.keep_register, "notifications"
    )
    sql = load_sql("streaming/stream_distinct_arrivals")
    assert_matches_sql(deliveries.DELIVERY_REGISTRY.read(spark, stream), sql, odd_dir)


def test_run_matches_survive_restarts(spark, odd_dir, stream, inbox):
    run_with_restarts_and_crash(
        stream, inbox, deliveries.match_runs, "notifications", "job_runs"
    )
    sql = load_sql("streaming/stream_arrival_run_match")
    assert_matches_sql(deliveries.read_run_matches(spark, stream), sql, odd_dir)


def test_windowed_error_rates_survive_restarts(spark, odd_dir, stream, inbox):
    run_with_restarts_and_crash(stream, inbox, counts.count_log_errors, "stage_logs")
    sql = load_sql("streaming/stream_log_error_windows")
    assert_matches_sql(counts.read_error_rates(spark, stream), sql, odd_dir)


def test_severe_event_counts_survive_restarts(spark, odd_dir, stream, inbox):
    def start_query(stream, events_df):
        return counts.count_severe_events(
            stream, events_df, read_table(spark, odd_dir, "drugs")
        )

    run_with_restarts_and_crash(stream, inbox, start_query, "adverse_events")
    sql = load_sql("streaming/stream_severe_event_counts")
    assert_matches_sql(counts.SEVERE_COUNTS.read(spark, stream), sql, odd_dir)


def test_claims_are_ingested_and_counted_exactly_once(
    spark, odd_dir, lake, stream, inbox
):
    run_with_restarts_and_crash(stream, inbox, feeds.ingest_claims, "claim_feed")
    sql = load_sql("streaming/stream_claims_feed")
    assert_matches_sql(feeds.DAILY_CLAIMS.read(spark, stream), sql, odd_dir)
    paths_by_query = {
        "read_claims_feed": lake.raw_path(),
        "mask_feed_records": lake.processed_path(),
    }
    for query, path in paths_by_query.items():
        sql = f"SELECT claimant_name, ssn_last4 FROM ({load_sql(f'plans/{query}')})"
        landed_df = read_landed_records(spark, path, CLAIM_FEED)
        assert_matches_sql(landed_df.select("claimant_name", "ssn_last4"), sql, odd_dir)


def test_events_are_inserted_exactly_once(spark, odd_dir, tmp_path, stream, inbox):
    events_df = read_table(spark, odd_dir, "adverse_events")
    target = RangePartitionedTable(spark, str(tmp_path / "stored"), ADVERSE_EVENTS)
    target.publish(events_df)

    def start_query(stream, documents_df):
        return feeds.insert_events(stream, documents_df, target)

    run_with_restarts_and_crash(stream, inbox, start_query, "event_feed", in_order=True)
    columns, expected_inserts = run_sql(
        load_sql("streaming/stream_insert_events_if_absent"), odd_dir
    )
    result_df = target.read("file_id bigint", "record_pos int")
    assert_rows_equal(
        result_df.filter("file_id IS NOT NULL").select(*columns), expected_inserts
    )
    assert_rows_equal(
        result_df.filter("file_id IS NULL").select(*events_df.columns),
        events_df.collect(),
    )


def test_returns_inserted_events_without_scanning_existing_files(spark, odd_dir):
    inserted_df = stream_insert_events_if_absent(spark, odd_dir)
    assert_matches_sql(
        inserted_df, load_sql("streaming/stream_insert_events_if_absent"), odd_dir
    )
    assert all("/added=" in path for path in inserted_df.inputFiles())


def make_event_json(event_id: str | None, **overrides: str | None) -> str:
    """Return a synthetic event as JSON, applying `overrides` on top of valid defaults."""
    defaults = {"report_date": "2024-02-29", "drug_name": "Zorvex", "severity": "mild"}
    return json.dumps({"event_id": event_id} | defaults | overrides)


def test_cached_batch_is_typed_and_retains_json_only_for_quarantined_records(
    spark, tmp_path, stream, inbox, monkeypatch
):
    cached_rows = []

    def capture_cached_rows(df):
        cached_rows.extend(df.collect())
        return cached(df)

    monkeypatch.setattr(feeds, "cached", capture_cached_rows)
    target = RangePartitionedTable(spark, str(tmp_path / "stored"), ADVERSE_EVENTS)
    inbox.put(
        "event_feed",
        0,
        [{"file_id": 1, "json_text": f"[{make_event_json('E1')}, {{}}]"}],
    )
    feeds.insert_events(stream, inbox.stream("event_feed"), target).awaitTermination()
    assert not any("record" in row for row in cached_rows)
    assert_rows_equal(
        [(row.event_id, row.record_text) for row in cached_rows],
        [("E1", None), (None, "{}")],
    )


def test_inserts_valid_events_and_quarantines_invalid_input_verbatim(
    spark, tmp_path, lake, stream, inbox
):
    target = RangePartitionedTable(spark, str(tmp_path / "stored"), ADVERSE_EVENTS)
    target.publish(
        create_df(spark, "adverse_events", [{"event_id": "E0"}, {"event_id": "E0"}, {}])
    )
    invalid_records = [
        make_event_json(None),
        make_event_json("E1", report_date="2023-02-29"),
        "{}",
    ]
    valid_records = [
        make_event_json("E0"),
        make_event_json("E1", country=None),
        make_event_json("E1"),
        make_event_json("E2"),
    ]
    # The truncated JSON document is synthetic test data.
    json_texts = [
        f"[{', '.join(invalid_records + valid_records)}]",
        f"[{make_event_json('E2')}]",
        "[]",
        '[{"a"',
        None,
    ]
    inbox.put(
        "event_feed",
        0,
        [{"file_id": i, "json_text": text} for i, text in enumerate(json_texts)],
    )
    feeds.insert_events(stream, inbox.stream("event_feed"), target).awaitTermination()

    inserted_df = target.read("file_id bigint", "record_pos int").filter(
        "file_id IS NOT NULL"
    )
    assert_rows_equal(
        inserted_df.select("event_id", "file_id", "record_pos", "country"),
        [("E1", 0, 4, None), ("E2", 0, 6, "US")],
    )
    bad_records_df, bad_documents_df = (
        spark.read.parquet(lake.quarantine_path("event_feed", kind)).drop("batch")
        for kind in ("records", "documents")
    )
    assert_rows_equal(
        bad_records_df,
        [(0, position, text) for position, text in enumerate(invalid_records)],
    )
    assert_rows_equal(bad_documents_df, [(3, None, json_texts[3]), (4, None, None)])


def test_arrivals_recover_from_crash_between_write_and_audit(
    spark, odd_dir, lake, stream, inbox, monkeypatch
):
    def process_available() -> None:
        fetch = partial(fetch_objects, odd_dir)
        process_arrivals(
            stream, inbox.stream("notifications"), fetch
        ).awaitTermination()

    def simulate_crash(run):
        raise OSError("made-up crash")

    inbox.deliver("notifications", 0)
    process_available()
    inbox.deliver("notifications", 1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(audit, "outcome_columns", simulate_crash)
        process_available()
    inbox.deliver("notifications", 2)
    process_available()
    process_available()

    files = list_accepted_files(odd_dir)
    outcomes = [
        ("success", len(file.rows)) if file.transforms else ("failed", 0)
        for file in files
    ]
    expected = [
        (file.key, file.table, *outcome) for file, outcome in zip(files, outcomes)
    ]
    assert_rows_equal(read_file_audit(spark, lake), expected)
    triggered_df = (
        audit.read_audit(spark, lake)
        .filter("status = 'triggered'")
        .select("source_table")
    )
    assert_rows_equal(
        triggered_df, [(f"s3://{file.bucket}/{file.key}",) for file in files]
    )


def test_reprocesses_only_new_uploads_and_can_skip_unknown_tables(
    spark, lake, stream, inbox
):
    keys = [f"dev/pharma/{name}/a.parquet" for name in ("drugs", "unheard_of")]
    fetch = partial(find_objects, lake.raw, "raw")
    for part, num_rows in enumerate([3, None, 2]):
        for key in keys if num_rows else ():
            Path(lake.raw, key).parent.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                make_arrow_table("drugs", make_source_rows("drugs", num_rows)),
                Path(lake.raw, key),
            )
        notifications = [
            {"notification_id": notification_id, "payload": build_payload("raw", key)}
            for notification_id, key in enumerate(keys, 10 * part)
        ]
        inbox.put("notifications", part, notifications)
        notifications_df = inbox.stream("notifications")
        process_arrivals(
            stream, notifications_df, fetch, copy_unknown=False
        ).awaitTermination()
    manifest_df = processed_files.read_manifest(spark, lake).select(
        "batch", "rows_written"
    )
    assert_rows_equal(manifest_df, [(stream.batch(0), 3), (stream.batch(2), 2)])
    assert processed_files.read_rows(spark, lake).count() == 2


def test_history_scans_only_batches_with_overlapping_time_ranges(spark, stream):
    for batch_id, day in enumerate([1, 10, 20, 11]):
        batch_df = spark.sql(f"SELECT TIMESTAMP_NTZ '2024-01-{day:02}' AS at")
        _, history_df = store_batch_and_read_history(
            stream, batch_df, batch_id, "at", margin=timedelta(days=1)
        )
    assert_rows_equal(history_df, [(datetime(2024, 1, 10),)])
    assert all(stream.batch(1) in path for path in history_df.inputFiles())


def test_history_scan_stays_bounded_with_late_data_in_every_batch(spark, stream):
    start = datetime(2024, 1, 1)
    scanned_dir_counts = []
    # Replay two batches to simulate crash recovery.
    for batch_id in sorted([*range(20), 9, 10]):
        timestamps = [
            start + timedelta(days=batch_id + 1),
            start + timedelta(seconds=batch_id),
        ]
        batch_df = create_single_partition_df(
            spark, [{"at": ts} for ts in timestamps], "at timestamp_ntz"
        )
        _, history_df = store_batch_and_read_history(stream, batch_df, batch_id, "at")
        scanned_dir_counts.append(
            len({Path(path).parent for path in history_df.inputFiles()})
        )
    assert max(scanned_dir_counts) == 3
    assert_rows_equal(history_df, [(start + timedelta(seconds=i),) for i in range(19)])


def test_reports_out_of_order_documents(spark, tmp_path, stream, inbox):
    target = RangePartitionedTable(spark, str(tmp_path / "stored"), ADVERSE_EVENTS)
    for part, file_ids in enumerate([[1, 5], [3, 6]]):
        inbox.put(
            "event_feed",
            part,
            [{"file_id": file_id, "json_text": "[{}]"} for file_id in file_ids],
        )
        feeds.insert_events(
            stream, inbox.stream("event_feed"), target
        ).awaitTermination()
    assert_rows_equal(
        spark.read.parquet(stream.path("out_of_order")).drop("batch"), [(3, 5)]
    )


def test_records_latest_file_id_without_rescanning_batch(
    spark, tmp_path, stream, inbox, monkeypatch
):
    plans = {}

    def capture_plan(df, path, batch):
        plans[path] = get_physical_plan(df)
        return write_batch(df, path, batch)

    monkeypatch.setattr(feeds, "write_batch", capture_plan)
    target = RangePartitionedTable(spark, str(tmp_path / "stored"), ADVERSE_EVENTS)
    inbox.put("event_feed", 0, [{"file_id": 1, "json_text": "[{}]"}])
    feeds.insert_events(stream, inbox.stream("event_feed"), target).awaitTermination()
    assert "InMemoryTableScan" not in plans[stream.path("latest")]


def test_latest_file_id_persists_across_empty_batches_and_null_ids(
    spark, tmp_path, stream, inbox
):
    target = RangePartitionedTable(spark, str(tmp_path / "stored"), ADVERSE_EVENTS)
    batches = [
        [],
        [(5, "[{}]"), (5, "[{}]"), (9, "[]")],
        [(None, "[{}]")],
        [],
        [(7, None)],
    ]
    for part, documents in enumerate(batches):
        inbox.put(
            "event_feed",
            part,
            [{"file_id": file_id, "json_text": text} for file_id, text in documents],
        )
        feeds.insert_events(
            stream, inbox.stream("event_feed"), target
        ).awaitTermination()
    expected = [
        (file_id, stream.batch(batch_id))
        for batch_id, file_id in enumerate([None, 5, 5, 5, 7])
    ]
    assert_rows_equal(spark.read.parquet(stream.path("latest")), expected)


def test_stream_with_trigger_interval_stays_active(spark, stream, inbox):
    inbox.deliver("notifications", 0)
    interval_stream = replace(stream, interval="1 second")
    query = deliveries.keep_register(interval_stream, inbox.stream("notifications"))
    try:
        query.processAllAvailable()
        assert (
            query.isActive
            and not deliveries.DELIVERY_REGISTRY.read(spark, interval_stream).isEmpty()
        )
    finally:
        query.stop()


def test_missing_source_path_raises(inbox):
    with pytest.raises(FileNotFoundError):
        inbox.stream("notifications")


def test_incremental_table_carries_totals_across_generations(spark, stream):
    table = IncrementalTable(
        "key string, n bigint", {"n": "sum"}, batches_per_generation=2
    )
    assert table.read(spark, stream).isEmpty()
    for batch_id in (0, 1, 2, 2, 3, 4):
        changes_df = spark.sql(f"SELECT string(NULL) AS key, {10**batch_id}L AS n")
        table.update(stream, changes_df, batch_id)
    totals_df = table.read(spark, stream)
    assert_rows_equal(totals_df, [(None, 11111)])
    assert all("generation=2" in path for path in totals_df.inputFiles())
