"""Tests for incrementally refreshing a processed table from diffs between raw snapshots."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from lakewarden import Run
from lakewarden.operators.transforms import transform_table
from lakewarden.plans.refresh import get_current_table, run_full_refresh, refresh
from lakewarden.schemas import CLAIMS
from lakewarden.sources import storage
from tests.odd_tables import make_arrow_table, make_source_rows
from tests.plain_zone import reference_mask
from tests.support import assert_rows_equal, create_df

FIRST, SECOND, THIRD = (Run(datetime(2026, 1, day)) for day in (1, 2, 3))
OLD_CLAIMS = [
    row | {"adjuster_id": "A1", "incident_location": None}
    for row in make_source_rows("claims", 200)
]
# Update C0 with a synthetic name, shift a C1 value to the next column, delete C2 and insert N1.
NEW_CLAIMS = [
    OLD_CLAIMS[0] | {"claimant_name": "Una Vale"},
    OLD_CLAIMS[1] | {"adjuster_id": None, "incident_location": "A1"},
    OLD_CLAIMS[2] | {"claim_id": "N1"},
    *OLD_CLAIMS[3:],
]


@pytest.fixture
def snapshot(tmp_path):
    def write_snapshot(name: str, rows: list[dict]) -> str:
        pq.write_table(make_arrow_table("claims", rows), tmp_path / f"{name}.parquet")
        return str(tmp_path / f"{name}.parquet")

    return write_snapshot


@pytest.fixture
def old(snapshot) -> str:
    return snapshot("old", OLD_CLAIMS)


@pytest.fixture
def target(spark, lake, old):
    table = replace(get_current_table(spark, lake, CLAIMS), range_bytes=4000)
    run_full_refresh(table, old, lake, FIRST)
    return table


def test_refresh_is_incremental_and_idempotent(spark, lake, target, old, snapshot):
    new = snapshot("new", NEW_CLAIMS)
    changes_df = refresh(target, old, new, lake, SECOND)
    assert_rows_equal(
        changes_df.select(
            "claim_id", "change_type", "changed_columns", "claimant_name"
        ),
        [
            ("C0", "update", "claimant_name", reference_mask("Una Vale")),
            (
                "C1",
                "update",
                "adjuster_id,incident_location",
                reference_mask(OLD_CLAIMS[1]["claimant_name"]),
            ),
            ("C2", "delete", None, reference_mask(OLD_CLAIMS[2]["claimant_name"])),
            ("N1", "insert", None, reference_mask(OLD_CLAIMS[2]["claimant_name"])),
        ],
    )
    upserted_df = transform_table(
        create_df(spark, "claims", NEW_CLAIMS[:3]), "claims", SECOND
    )
    unchanged_df = transform_table(
        create_df(spark, "claims", NEW_CLAIMS[3:]), "claims", FIRST
    )
    assert_rows_equal(target.read(), upserted_df.union(unchanged_df).collect())
    base_ranges, merged_ranges = (
        list(Path(target.path).glob(f"{prefix}=*/key*"))
        for prefix in ("version", "merged")
    )
    assert 0 < len(merged_ranges) < len(base_ranges)

    files_before = set(Path(lake.processed).rglob("*"))
    assert_rows_equal(refresh(target, old, new, lake, THIRD), changes_df.collect())
    assert set(Path(lake.processed).rglob("*")) == files_before
    assert refresh(target, new, new, lake, THIRD).isEmpty()


def test_deletes_can_empty_key_ranges_and_table(lake, target, old, snapshot):
    for name, rows in {
        "few": OLD_CLAIMS[:2],
        "none": [],
        "again": OLD_CLAIMS[5:9],
    }.items():
        refresh(target, old, old := snapshot(name, rows), lake, SECOND)
        assert_rows_equal(
            target.read().select("claim_id"), [[row["claim_id"]] for row in rows]
        )


def test_failed_refresh_leaves_table_unchanged(
    lake, target, old, snapshot, monkeypatch
):
    new = snapshot("new", NEW_CLAIMS)
    rows_before = target.read().collect()
    original_write = storage.write_parquet

    def write_with_error(df, *args):
        return original_write(
            df.withColumn("status", expr("string(raise_error('No space'))")), *args
        )

    with monkeypatch.context() as patch, pytest.raises(Exception, match="No space"):
        patch.setattr(storage, "write_parquet", write_with_error)
        refresh(target, old, new, lake, SECOND)
    assert_rows_equal(target.read(), rows_before)
    refresh(target, old, new, lake, THIRD)
    assert_rows_equal(
        target.read().select("claim_id"), [[row["claim_id"]] for row in NEW_CLAIMS]
    )


@pytest.mark.parametrize(
    "rows",
    [[NEW_CLAIMS[0], *OLD_CLAIMS[1:]], [*OLD_CLAIMS, NEW_CLAIMS[2]], OLD_CLAIMS[1:]],
    ids=["update", "insert", "delete"],
)
def test_joins_new_changes_with_target_once(
    lake, target, old, snapshot, monkeypatch, rows
):
    df_class, join_inputs = type(target.read()), []
    original_join = df_class.join

    def record_join_inputs(left, right, *args):
        join_inputs.append(" ".join(left.inputFiles() + right.inputFiles()))
        return original_join(left, right, *args)

    monkeypatch.setattr(df_class, "join", record_join_inputs)
    refresh(target, old, snapshot("new", rows), lake, SECOND)
    assert sum(target.path in files for files in join_inputs) == 1


def test_skips_changes_already_applied_by_full_refresh(lake, target, old, snapshot):
    new = snapshot("new", NEW_CLAIMS)
    run_full_refresh(target, new, lake, SECOND)
    files_before = set(Path(target.path).rglob("*"))
    assert refresh(target, old, new, lake, THIRD).count() == 4
    assert set(Path(target.path).rglob("*")) == files_before


@pytest.mark.parametrize(
    "held",
    [[NEW_CLAIMS[0], OLD_CLAIMS[1]], [OLD_CLAIMS[0], NEW_CLAIMS[1]]],
    ids=["first", "second"],
)
def test_partially_applied_change_set_is_not_skipped(spark, lake, snapshot, held):
    target = get_current_table(spark, lake, CLAIMS)
    run_full_refresh(target, snapshot("held", held), lake, FIRST)
    refresh(
        target,
        snapshot("old", OLD_CLAIMS[:2]),
        snapshot("new", NEW_CLAIMS[:2]),
        lake,
        SECOND,
    )
    expected_df = transform_table(
        create_df(spark, "claims", NEW_CLAIMS[:2]), "claims", SECOND
    )
    assert_rows_equal(target.read(), expected_df.collect())


def test_refresh_is_idempotent_with_narrower_column_type(lake, target, old, tmp_path):
    arrow_table = make_arrow_table("claims", OLD_CLAIMS)
    new = str(tmp_path / "new.parquet")
    int_amounts = pa.array([7] * len(OLD_CLAIMS), pa.int32())
    pq.write_table(
        arrow_table.drop("amount_approved").append_column(
            "amount_approved", int_amounts
        ),
        new,
    )
    refresh(target, old, new, lake, SECOND)
    files_before = set(Path(target.path).rglob("*"))
    refresh(target, old, new, lake, THIRD)
    assert set(Path(target.path).rglob("*")) == files_before


def test_null_keys_never_match_and_duplicate_keys_fan_out(
    spark, lake, snapshot, as_on_a_cluster
):
    null_key_row = OLD_CLAIMS[5] | {"claim_id": None}
    target = get_current_table(spark, lake, CLAIMS)
    old = snapshot(
        "old",
        [null_key_row, OLD_CLAIMS[0], OLD_CLAIMS[0], OLD_CLAIMS[3], OLD_CLAIMS[3]],
    )
    new = snapshot("new", [null_key_row, {}, NEW_CLAIMS[0], OLD_CLAIMS[3]])
    run_full_refresh(target, old, lake, FIRST)
    assert_rows_equal(
        refresh(target, old, new, lake, SECOND).select("claim_id", "change_type"),
        [(None, "delete"), *[(None, "insert"), ("C0", "update")] * 2],
    )
    unchanged_rows = [(key, FIRST.iso_time) for key in (None, "C3", "C3")]
    upserted_rows = [(key, SECOND.iso_time) for key in (None, None, "C0", "C0")]
    assert_rows_equal(
        target.read().select("claim_id", "processed_at"), unchanged_rows + upserted_rows
    )
