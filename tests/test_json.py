"""Tests that JSON of any size is parsed and preserved verbatim. All documents are synthetic."""

from __future__ import annotations

import json
import re
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakewarden import Run
from lakewarden.functions.json_values import split_json_arrays
from lakewarden.operators.constraints import check_rows, parse_rows
from lakewarden.plans.ingest import ingest_feed
from lakewarden.schemas import CLAIMS
from lakewarden.sources import feeds
from lakewarden.sources.feeds import CLAIM_FEED, EVENT_FEED, read_records, store_as_json
from lakewarden.sources.notifications import announced_objects
from tests.plain_zone import reference_mask
from tests.support import assert_rows_equal, create_df, get_physical_plan

JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text(),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(), children, max_size=3),
    max_leaves=5,
)


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(st.dictionaries(st.text(), JSON_VALUES, max_size=3), max_size=3),
    st.sampled_from([None, 2]),
    st.integers(min_value=0),
    st.sampled_from([None, "", *',:[]{}"\\ 1']),
)
def test_split_json_arrays_matches_stdlib_parser(records, indent, offset, replacement):
    text = json.dumps(records, indent=indent, ensure_ascii=False)
    if replacement is not None:
        text = text[: offset % len(text)] + replacement + text[offset % len(text) + 1 :]
    try:
        expected = json.loads(text)
    except ValueError:
        expected = None
    [actual] = split_json_arrays(pa.array([text.encode()]))
    if not isinstance(expected, list) or not all(
        isinstance(item, dict) for item in expected
    ):
        assert actual is None
    else:
        assert [json.loads(line) for line, _ in actual] == expected
        assert [
            {k: json.loads(v) for k, v in members.items()} for _, members in actual
        ] == expected


@pytest.mark.parametrize("records, length", [(1400, 100_000), (1, 21_000_000)])
def test_reads_large_documents_and_values(spark, tmp_path, records, length):
    record_expr = (
        rf"""'{{"narrative": "' || repeat('x', {length - 1} + id) || '\\n"}},'"""
    )
    documents = spark.range(1).selectExpr(
        "id AS file_id",
        "localtimestamp() AS received_at",
        f"'[' || repeat({record_expr}, {records}) || '{{}}]' AS json_text",
    )
    landed_df = store_as_json(
        read_records(documents, EVENT_FEED), str(tmp_path / "landed")
    )
    lengths = (
        landed_df.selectExpr("length(narrative) AS length").groupBy("length").count()
    )
    assert_rows_equal(lengths, [(length, records), (None, 1)])


def test_ingest_preserves_original_json_text(spark, lake):
    extra_fields = (
        f'"a":{"1234567890" * 4},"b":1e400,"c":[8500.0,-0],"[d, \\"e\\"]":"\\/ é, x"'
    )
    record = f'{{"claimant_name": "Ada", {extra_fields}, "claimant_name": "Bo"}}'
    documents = create_df(
        spark, "claim_feed", [{"file_id": 1, "json_text": f"[\n  {record}\n]"}]
    )
    ingest_feed(documents, CLAIM_FEED, lake, Run())
    zone_contents = [
        "".join(
            part.read_text("utf-8") for part in Path(zone, "dev").rglob("part-*.json")
        )
        for zone in (lake.raw, lake.processed)
    ]
    assert zone_contents == [
        f"{record}\n",
        f'{{"claimant_name":"{reference_mask("Bo")}",{extra_fields}}}\n',
    ]


def test_to_json_is_used_only_for_keys_that_need_escaping(spark):
    records = feeds.parse_documents(
        create_df(spark, "claim_feed", [{"json_text": "[{}]"}])
    )
    plan = get_physical_plan(records.select(feeds._as_json(records.record)))
    assert re.search("CASE WHEN RLIKE.* THEN .*(to_json|StructsToJson).* ELSE ", plan)


def test_write_preserves_special_keys_and_empty_or_duplicate_records(spark, tmp_path):
    keys = ["", "[a]", "é\u2028😀", *map(chr, range(128))]
    source_records = [{}, {}, *({"plain": None, key: "x"} for key in keys)]
    documents = create_df(
        spark,
        "claim_feed",
        [{"json_text": json.dumps(source_records)}, {"json_text": None}],
    )
    records = feeds.get_readable_records(feeds.parse_documents(documents))
    feeds.write_records(records.drop("record_text"), str(tmp_path / "landed"))
    lines = [
        json.dumps(record, ensure_ascii=False, separators=(",", ":"))
        for record in source_records
    ]
    # Spark writes Unicode escapes with uppercase hex digits.
    expected = [
        [re.sub(r"(?<=\\u)\w{4}", lambda match: match[0].upper(), line)]
        for line in lines
    ]
    assert_rows_equal(spark.read.text(str(tmp_path / "landed")), expected)


def test_parse_rows_preserves_number_text_and_keeps_last_duplicate_key(spark):
    row_json = '{"claim_id": 1.10, "amount_claimed": 1e3, "status": "a", "status": "b"}'
    submission = create_df(
        spark, "load_rows", [{"target_table": "claims", "row_json": row_json}]
    )
    [row] = check_rows(parse_rows(submission), CLAIMS).collect()
    assert (row.claim_id, row.status) == ("1.10", "b")
    assert ("amount_claimed", "malformed") in row.violations


def test_notification_parsing_tolerates_duplicate_keys_and_malformed_records(spark):
    payload = '{"x": 1, "x": 2, "Records": [7, {"s3": {"bucket": [], "object": {"key": "a"}}}]}'
    objects = announced_objects(
        create_df(spark, "notifications", [{"payload": payload}])
    )
    assert_rows_equal(objects.select("record_pos", "object_key"), [(0, None), (1, "a")])
