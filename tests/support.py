"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from lakewarden.sources.tables import SCHEMAS, create_single_partition_df


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run `sql` in DuckDB over the tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates, with a float tolerance of 1e-9."""
    actual_rows = _sort_rows(
        actual.collect() if isinstance(actual, DataFrame) else actual
    )
    expected_rows = _sort_rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    columns, rows = run_sql(sql, data_dir)
    assert rows, "The tables give this query nothing to return"
    assert actual.columns == columns
    assert_rows_equal(actual, rows)


def create_df(
    spark: SparkSession, table_name: str, rows: Sequence[Mapping]
) -> DataFrame:
    """Create a DataFrame from `rows` with the schema of `table_name`; omitted fields are null."""
    return create_single_partition_df(spark, rows, SCHEMAS[table_name])


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def get_sort_key(row: tuple) -> tuple:
        floats = [value for value in row if isinstance(value, float)]
        return [repr(value) for value in row if not isinstance(value, float)], floats

    return sorted(map(tuple, rows), key=get_sort_key)


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return type(one) is type(other) and one == other
