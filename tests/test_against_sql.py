"""Check that every query expressible in SQL matches its reference SQL statement."""

from __future__ import annotations

from datetime import datetime, timedelta
from importlib.resources import files

import pytest

from lakewarden.catalog import get_all_queries
from lakewarden.plans import queries
from lakewarden.schemas import TABLES
from lakewarden.statements import load_sql
from tests.support import assert_matches_sql

QUERIES = get_all_queries()
PACKAGE_BY_QUERY = {
    name: query.__module__.split(".")[1] for name, query in QUERIES.items()
}
QUERIES_WITH_SQL = [
    name
    for name, package in PACKAGE_BY_QUERY.items()
    if (files("lakewarden") / package / "sql" / f"{name}.sql").is_file()
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    sql = load_sql(f"{PACKAGE_BY_QUERY[name]}/{name}")
    assert_matches_sql(QUERIES[name](spark, data_dir), sql, data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "load_source_tables",
        "table_row_counts",
        "ingest_claims_feed",
        "ingest_adverse_event_feed",
        "claims_exposure_rollup",
        "column_profile",
        "mask_collision_check",
    ],
)
def test_query_returns_totals_for_empty_tables(spark, empty_dir, name):
    result_df = QUERIES[name](spark, empty_dir)
    assert_matches_sql(
        result_df, load_sql(f"{PACKAGE_BY_QUERY[name]}/{name}"), empty_dir
    )


@pytest.mark.parametrize("table_name", TABLES)
def test_processed_snapshot(spark, data_dir, table_name):
    processed_df = QUERIES[f"process_{table_name}"](spark, data_dir)
    sql = load_sql(f"plans/processed_{table_name}")
    assert_matches_sql(processed_df.drop("processed_at"), sql, data_dir)
    assert processed_df.columns[-2:] == ["processed_at", "pii_masked"]
    [[processed_at]] = processed_df.select("processed_at").distinct().collect()
    assert datetime.fromisoformat(processed_at).utcoffset() == timedelta(0)


def test_dispatched_files(spark, data_dir):
    dispatched_df = queries.dispatch_arrivals(spark, data_dir)
    assert_matches_sql(
        dispatched_df.drop("target_location"),
        load_sql("plans/dispatched_files"),
        data_dir,
    )
    rows = dispatched_df.collect()
    assert all(
        row.target_location.startswith(f"glue://{row.job_name}/") for row in rows
    )
    assert len({row.target_location.rsplit("/", 1)[1] for row in rows}) == len(rows)
