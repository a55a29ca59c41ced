"""Check erasure against an item-by-item reference implementation. All people are fictional."""

from __future__ import annotations

import io
import json
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from lakewarden.governance import erasure
from lakewarden.sources.parquet_bytes import drop_rows
from lakewarden.sources.tables import read_tables
from tests.odd_tables import parquet_bytes
from tests.plain_zone import read_rows, list_stored_files
from tests.support import assert_rows_equal, create_df


def erase(spark, requests: list[dict], data_dir: str, target):
    stores = read_tables(spark, data_dir, "claims", "claim_feed", "raw_objects")
    return erasure.erase_claimants(
        create_df(spark, "claims", requests), *stores, str(target)
    )


def person(claim: dict) -> tuple:
    return claim["claimant_name"], claim["ssn_last4"]


def parse_records(text: str) -> list[dict] | None:
    try:
        records = json.loads(text)
    except ValueError:
        return None
    is_valid = isinstance(records, list) and all(
        isinstance(record, dict) for record in records
    )
    return records if is_valid else None


def read_stored_items(data_dir: str) -> dict[tuple, tuple]:
    """Return the rows (None if unreadable), schema and raw content of each document and object."""
    content_by_key = {
        row["object_key"]: row["file_bytes"]
        for row in read_rows(data_dir, "raw_objects")
    }
    items = {
        ("claim_feed", str(row["file_id"])): (
            parse_records(row["json_text"]),
            None,
            row["json_text"],
        )
        for row in read_rows(data_dir, "claim_feed")
    }
    for file in list_stored_files(data_dir, suffix=""):
        decoded = (file.rows, file.content.schema) if file.readable else (None, None)
        items["raw_objects", file.key] = *decoded, content_by_key[file.key]
    return items


def test_erases_only_requested_claims_from_all_stores(spark, data_dir, tmp_path):
    claims = read_rows(data_dir, "claims")
    target = str(tmp_path / "cleaned")
    requests = [
        claims[0],
        claims[0],
        claims[-1],
        *claims[::150],
        {"claimant_name": "No One"},
    ]
    claimant_keys = set(map(person, requests[:-1]))
    erased_ids = {
        claim["claim_id"] for claim in claims if person(claim) in claimant_keys
    }
    report_df = erase(spark, requests, data_dir, target)

    def drop_erased(rows: list[dict]) -> list[dict]:
        return [row for row in rows if row.get("claim_id") not in erased_ids]

    cleaned_items = read_stored_items(target)
    review_items = read_stored_items(f"{target}/review")
    expected = [
        ("claims", "claims", "erased", len(erased_ids), len(claims) - len(erased_ids))
    ]
    for item, (rows, schema, content) in read_stored_items(data_dir).items():
        if rows is None:
            assert review_items.pop(item)[-1] == content
            expected.append((*item, "unchecked", None, None))
        elif erased_count := len(rows) - len(drop_erased(rows)):
            assert cleaned_items.pop(item)[:-1] == (drop_erased(rows), schema)
            expected.append((*item, "erased", erased_count, len(rows) - erased_count))
        else:
            assert cleaned_items.pop(item)[-1] == content
    assert not cleaned_items and not review_items
    assert len({(row[0], row[2]) for row in expected}) == 5
    assert_rows_equal(report_df, expected)
    assert_rows_equal(
        map(dict.values, read_rows(target, "claims")),
        map(dict.values, drop_erased(claims)),
    )
    assert erase(spark, requests, target, tmp_path / "again").isEmpty()
    with pytest.raises(FileExistsError):
        erase(spark, requests, data_dir, target)


def test_incomplete_erasure_fails_without_leaving_output(
    spark, odd_dir, tmp_path, monkeypatch
):
    noop_store = replace(
        erasure._RAW_ZONE, without=lambda content, positions: col(content)
    )
    monkeypatch.setattr(erasure, "_RAW_ZONE", noop_store)
    with pytest.raises(RuntimeError, match="raw_objects"):
        erase(spark, read_rows(odd_dir, "claims")[:1], odd_dir, tmp_path / "cleaned")
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("positions", [[1], [2, 0, 1]])
def test_drop_rows_preserves_schema_and_purges_dropped_values(positions):
    names = pa.array(["Ada Quill", "Zyx Wuvt", None]).dictionary_encode()
    table = pa.table(
        {
            "name": names,
            "aliases": pa.ListArray.from_arrays([0, 1, 2, 3], names),
            "payee": pa.StructArray.from_arrays([names], ["name"]),
            "seen": pa.array([1, 2, 3], pa.timestamp("ns", "UTC")),
            "visits": pa.array([255, 0, None], pa.uint8()),
        }
    )
    assert b"Zyx Wuvt" in parquet_bytes(table)
    [content] = drop_rows(
        pa.array([parquet_bytes(table)]), pa.array([positions])
    ).to_pylist()
    result = pq.read_table(io.BytesIO(content))
    keep_mask = [i not in positions for i in range(3)]
    assert b"Zyx Wuvt" not in content
    assert result.schema == pq.read_table(io.BytesIO(parquet_bytes(table))).schema
    assert result.to_pylist() == table.filter(keep_mask).to_pylist()
