"""Tests for the physical plan properties needed to scale to large inputs."""

from __future__ import annotations

import re

import pytest

from lakewarden import Run
from lakewarden.catalog import get_all_queries
from lakewarden.operators.constraints import check_rows, parse_rows, get_valid_rows
from lakewarden.operators.transforms import transform_table
from lakewarden.schemas import CLAIMS, TABLES
from lakewarden.session import session_settings
from lakewarden.sources.objects import fetch_objects, profile_objects
from lakewarden.sources.tables import read_table
from tests.support import create_df, get_physical_plan

QUERIES = get_all_queries()


@pytest.fixture(autouse=True)
def whole_plans(spark):
    limits = {
        "spark.sql.maxMetadataStringLength": "9999",
        "spark.sql.debug.maxToStringFields": "999",
    }
    with session_settings(spark, limits):
        yield


@pytest.mark.parametrize("name", TABLES)
def test_transform_compiles_to_single_projection(spark, sample_dir, name):
    plan = get_physical_plan(
        transform_table(read_table(spark, sample_dir, name), name, Run())
    )
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.startswith("*(1) Project")


@pytest.mark.parametrize(
    "name", ["parse_object_keys", "file_lineage", "tag_compliance_audit"]
)
def test_object_key_reports_prune_file_bytes_column(spark, sample_dir, name):
    assert "file_bytes" not in get_physical_plan(QUERIES[name](spark, sample_dir))


def test_environment_filter_is_pushed_down(spark, sample_dir):
    plan = get_physical_plan(QUERIES["zone_inventory"](spark, sample_dir))
    assert "StringStartsWith(object_key,dev/)" in plan


def test_object_key_filter_is_pushed_down(spark, sample_dir):
    keys_df = create_df(
        spark, "raw_objects", [{"object_key": "dev/it's ${a}", "bucket_name": "raw"}]
    )
    assert "LessThanOrEqual(object_key,dev/it's ${a})" in get_physical_plan(
        fetch_objects(sample_dir, keys_df)
    )


@pytest.mark.parametrize("name", ["recent_runs", "log_tail", "top_high_value_claims"])
def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, name):
    lines = get_physical_plan(QUERIES[name](spark, sample_dir)).splitlines()
    [limit_index] = (
        n
        for n, line in enumerate(lines)
        if re.search("WindowGroupLimit.*Partial", line)
    )
    assert not any("Exchange" in line for line in lines[limit_index:])


def test_key_join_does_not_shuffle_file_contents(spark, odd_dir, as_on_a_cluster):
    keys_df = read_table(spark, odd_dir, "raw_objects").select(
        "bucket_name", "object_key"
    )
    assert not re.search(
        r"\bExchange",
        get_physical_plan(profile_objects(fetch_objects(odd_dir, keys_df))),
    )


def test_keys_above_size_limit_are_not_broadcast(
    spark, odd_dir, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr("lakewarden.sources.objects.MOST_BROADCAST_KEY_BYTES", 1000)
    keys_df = read_table(spark, odd_dir, "raw_objects").select("object_key")
    fetched_df = fetch_objects(odd_dir, keys_df)
    assert (
        "Broadcast" not in get_physical_plan(fetched_df)
        and fetched_df.count() == keys_df.count()
    )


@pytest.mark.parametrize("name", ["severe_event_ids", "mask_feed_records"])
def test_documents_are_parsed_once(spark, sample_dir, name):
    assert (
        get_physical_plan(QUERIES[name](spark, sample_dir)).count("_split_documents")
        == 1
    )


def test_key_filters_do_not_reparse_notifications(spark, sample_dir):
    exploded_df = QUERIES["explode_notifications"](spark, sample_dir)
    filtered_df = exploded_df.filter("object_key LIKE 'dev/%' AND bucket_name <> ''")
    assert (
        get_physical_plan(filtered_df).count("from_json")
        == get_physical_plan(exploded_df).count("from_json")
        == 3
    )


def test_submitted_rows_are_parsed_once(spark, sample_dir):
    checked_df = check_rows(
        parse_rows(read_table(spark, sample_dir, "load_rows")), CLAIMS
    )
    assert (
        get_physical_plan(get_valid_rows(checked_df, CLAIMS)).count("parse_objects")
        == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "claims_with_policy_cover",
        "resolve_drug_names",
        "drug_event_signals",
        "loss_ratio",
    ],
)
def test_queries_avoid_forced_broadcasts_and_cartesian_products(
    spark, odd_dir, as_on_a_cluster, name
):
    plan = get_physical_plan(QUERIES[name](spark, odd_dir))
    assert "Broadcast" not in plan and "Cartesian" not in plan
