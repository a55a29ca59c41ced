"""End-to-end tests that run jobs through the CLI against real directories."""

from __future__ import annotations

import json
from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lakewarden import cli
from lakewarden.plans import audit, processed_files
from lakewarden.plans.history import read_job_runs
from lakewarden.sources.feeds import CLAIM_FEED, read_landed_records
from lakewarden.sources.notifications import build_payload
from lakewarden.streaming import counts
from lakewarden.streaming.runner import Stream
from tests.odd_tables import make_arrow_table, make_source_rows, write_tables
from tests.plain_zone import read_rows


@pytest.fixture
def zones(spark, lake) -> list[str]:
    return ["--raw", lake.raw, "--processed", lake.processed, "--control", lake.control]


def read_run_states(spark, zones: list[str], output_dir: Path) -> list[str]:
    cli.main(["--output", str(output_dir), "status", "started", *zones])
    return [row.run_state for row in spark.read.parquet(str(output_dir)).collect()]


def test_individual_jobs_move_loaded_rows_to_processed_zone(
    spark, odd_dir, lake, zones, tmp_path
):
    store = str(tmp_path / "store")
    load_rows = read_rows(odd_dir, "load_rows")
    for batch in (load_rows[:100], load_rows[100:]):
        data_dir = write_tables(tmp_path, load_rows=batch)
        cli.main(["load", *zones, "--data", data_dir, "--store", store])
    cli.main(["extract", *zones, "--source", store])
    assert len(list(Path(lake.raw).glob("dev/**/claims.parquet/part-*"))) > 1
    for job in ("dispatch", "dispatch", "run-requests"):
        cli.main([job, *zones])
    assert read_run_states(spark, zones, tmp_path / "status") == ["SUCCEEDED"] * 4
    stored_df = spark.read.parquet(store, recursiveFileLookup=True)
    assert processed_files.read_rows(spark, lake).count() == stored_df.count()


def test_event_files_trigger_one_run_per_non_empty_table(spark, zones, tmp_path):
    event_args = ["--events", str(tmp_path / "events")]
    data_dir = write_tables(tmp_path, drugs=make_source_rows("drugs", 3))
    cli.main(["extract", *zones, "--source", data_dir, *event_args])
    payloads = [
        json.loads(file.read_text()) for file in (tmp_path / "events").iterdir()
    ]
    assert [len(payload["Records"]) for payload in payloads] == [1] * 4
    for _ in range(2):
        cli.main(["dispatch", *zones, *event_args])
    cli.main(["run-requests", *zones])
    assert read_run_states(spark, zones, tmp_path / "status") == ["SUCCEEDED"]


def test_chain_leaves_no_pending_work(spark, odd_dir, zones, tmp_path):
    cli.main(["chain", *zones, "--source", odd_dir])
    for job in ("dispatch", "run-requests"):
        cli.main([job, *zones])
    assert read_run_states(spark, zones, tmp_path / "status") == ["SUCCEEDED"] * 4


def test_extracts_are_streamed_processed_and_listed(
    spark, odd_dir, lake, zones, capsys
):
    cli.main(
        ["extract", *zones, "--source", odd_dir, "--table", "drugs", "--bucket", "raw"]
    )
    cli.main(
        ["stream-arrivals", *zones, "--bucket", "raw", "--route", "pharma=catalogue"]
    )
    assert processed_files.read_rows(spark, lake, "drugs").count() == 6

    [key] = (
        path.relative_to(lake.raw) for path in Path(lake.raw).rglob("drugs.parquet")
    )
    source_args = ["--source-bucket", lake.raw, "--source-key", str(key)]
    cli.main(
        ["process", *zones, *source_args, "--domain", "pharma", "--table", "drugs"]
    )
    cli.main(["inventory", "--zone", lake.processed])
    assert f"{key.parent}/part-" in capsys.readouterr().out
    runs_df = read_job_runs(spark, lake).select("job_name", "run_state")
    assert sorted(runs_df.collect()) == [
        ("catalogue", "SUCCEEDED"),
        ("pharma-transform", "SUCCEEDED"),
    ]


@pytest.mark.parametrize("job", ["dispatch", "stream-arrivals"])
def test_rerun_succeeds_after_failed_file_is_fixed(spark, lake, zones, tmp_path, job):
    key = "dev/insurance/claims/a.parquet"
    file = Path(lake.raw, key)
    claims = make_arrow_table("claims", make_source_rows("claims", 2))
    file.parent.mkdir(parents=True)
    pq.write_table(claims.drop_columns("ssn_last4"), file)
    (tmp_path / "events").mkdir()
    (tmp_path / "events" / "a.json").write_text(build_payload("raw", key))
    cli.main([job, *zones, "--events", str(tmp_path / "events"), "--bucket", "raw"])
    cli.main(["run-requests", *zones, "--bucket", "raw"])

    pq.write_table(claims, file)
    for _ in range(2):
        cli.main(["rerun", *zones])
    cli.main(["--output", str(tmp_path / "retries"), "status", "retries", *zones])
    retries_df = spark.read.parquet(str(tmp_path / "retries")).select(
        "attempt", "chain_succeeded"
    )
    assert sorted(retries_df.collect()) == [(1, True), (2, True)]


def test_loads_and_upserts_rows_into_store(spark, odd_dir, zones, tmp_path, capsys):
    for job in ("load", "upsert"):
        cli.main([job, *zones, "--data", odd_dir, "--store", str(tmp_path / "store")])
    load_output, upsert_output = capsys.readouterr().out.split("merge_action")
    assert (
        "|claims" in load_output
        and "|updated" in upsert_output
        and "|inserted" not in upsert_output
    )


def test_ingests_directory_of_json_files(spark, lake, zones, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    records = [
        {"status": "open", "claim_type": "fire", "amount_claimed": a}
        for a in (0.1, 0.2)
    ]
    (input_dir / "_whole.json").write_text(json.dumps(records, indent=2))
    # Simulate a truncated upload.
    (input_dir / "cut.json").write_text(json.dumps(records)[:-9])
    (input_dir / "empty.json").touch()
    output_dir = str(tmp_path / "summary")
    cli.main(
        [
            "--output",
            output_dir,
            "ingest",
            *zones,
            "--table",
            "claims",
            "--input",
            str(input_dir),
        ]
    )
    groups = [("all", None), ("status", "open"), ("claim_type", "fire")]
    assert sorted(spark.read.parquet(output_dir).collect()) == sorted(
        (*group, 2, 0.3) for group in groups
    )
    quarantined_rows = spark.read.parquet(
        lake.quarantine_path("claim_feed", "documents")
    ).collect()
    assert sorted(Path(row.file_path).name for row in quarantined_rows) == [
        "cut.json",
        "empty.json",
    ]


def test_salted_mask_is_consistent_across_jobs(
    spark, lake, zones, tmp_path, monkeypatch
):
    # The salt and name are synthetic.
    monkeypatch.setenv(cli.SALT_ENV_VAR, "pepper")
    claimant = {"claimant_name": "Ada Quill"}
    key = "dev/insurance/claims/a.parquet"
    Path(lake.raw, key).parent.mkdir(parents=True)
    claims = make_arrow_table(
        "claims", [row | claimant for row in make_source_rows("claims", 1)]
    )
    pq.write_table(claims, Path(lake.raw, key))
    (tmp_path / "a.json").write_text(json.dumps([claimant]))

    common_args = [*zones, "--mask-length", "20"]
    table_args = ["--table", "claims"]
    source_args = [
        "--source-bucket",
        lake.raw,
        "--source-key",
        key,
        "--domain",
        "insurance",
    ]
    cli.main(["process", *common_args, *table_args, *source_args])
    processed_dir = lake.processed_path("insurance", "claims")
    snapshot_df = spark.read.parquet(processed_dir, recursiveFileLookup=True)
    cli.main(["ingest", *common_args, *table_args, "--input", str(tmp_path / "a.json")])
    ingested_df = read_landed_records(spark, f"{processed_dir}/processed", CLAIM_FEED)
    cli.main(["backfill", *common_args])
    for df in (snapshot_df, ingested_df, processed_files.read_file(spark, lake, key)):
        assert df.first().claimant_name == sha256(b"pepperAda Quill").hexdigest()[:20]


def test_monitors_run_until_caught_up(spark, odd_dir, lake, zones):
    cli.main(["stream-monitors", *zones, "--data", odd_dir])
    assert not spark.streams.active
    assert not counts.read_error_rates(spark, Stream(lake, "log-errors")).isEmpty()


def test_runs_query_by_name(spark, odd_dir, capsys):
    cli.main(["query", "table_row_counts", "--data", odd_dir])
    assert "|831" in capsys.readouterr().out
    cli.main(["query", "process_claims", "--data", odd_dir])
    assert "350 of 400 rows are left out" in capsys.readouterr().out


def test_extract_fails_fast_on_missing_password(spark, lake, zones, monkeypatch):
    monkeypatch.delenv(cli.PASSWORD_ENV_VAR, raising=False)
    with pytest.raises(ValueError, match="password"):
        cli.main(["extract", *zones, "--source", "jdbc:none", "--user", "tester"])
    assert audit.read_audit(spark, lake).isEmpty()


def test_refresh_release_and_erase(spark, odd_dir, zones, tmp_path):
    def run_and_collect(job: str, *args: str) -> list:
        cli.main(["--output", str(tmp_path / job), job, *args])
        return spark.read.parquet(str(tmp_path / job)).collect()

    old_path = f"{odd_dir}/claims.parquet"
    new_path = str(tmp_path / "new.parquet")
    pq.write_table(pq.read_table(old_path).slice(3), new_path)
    claims_args = [*zones, "--table", "claims"]
    cli.main(["refresh", *claims_args, "--snapshot", old_path])
    assert run_and_collect(
        "refresh", *claims_args, "--previous", old_path, "--snapshot", new_path
    ) == [("delete", 3)]
    assert (
        run_and_collect("release", *zones, "--source", odd_dir, "--least-group", "401")
        == []
    )
    erase_args = [
        "--data",
        odd_dir,
        "--requests",
        old_path,
        "--target",
        str(tmp_path / "cleaned"),
    ]
    assert ("claims", "claims", "erased", 400, 0) in run_and_collect(
        "erase", *erase_args
    )
