"""Apply the source tables' types, defaults and constraints to submitted rows.

A submitted row is (`load_seq`, `target_table`, `submitted_at`, `row_json`), where `row_json` is a
JSON object mapping column names to strings or null.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct, to_json

from lakewarden.functions.json_values import json_object_to_map
from lakewarden.functions.times import timestamp_literal
from lakewarden.operators.merge import get_rows_to_insert
from lakewarden.schemas import NOW, TABLES, Field, Table
from lakewarden.session import run_concurrently
from lakewarden.sources.storage import materialize

# Only these formats are accepted. Spark's casts alone would also allow '2024-1-5', ' 12' or '1e3'.
DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TYPE_PATTERNS = {
    "date": DATE_PATTERN,
    "timestamp_ntz": DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?",
}
AMOUNT_PATTERN = "-?[0-9]+([.][0-9]+)?"


def as_submission(
    df: DataFrame, table: Table, seq_col: str, submitted_at: datetime
) -> DataFrame:
    """Convert a DataFrame, such as one read from CSV, to submitted rows for `table`.

    `seq_col` names a column of unique integers that defines the load order. Columns missing from
    `df` are treated as omitted, and null values as explicit nulls.
    """
    json_options = {"ignoreNullFields": "false"}
    string_columns = (df[f"`{name}`"].cast("string").alias(name) for name in df.columns)
    return df.select(
        col(seq_col).cast("bigint").alias("load_seq"),
        lit(table.name).alias("target_table"),
        timestamp_literal(submitted_at).alias("submitted_at"),
        to_json(struct(*string_columns), json_options).alias("row_json"),
    )


def parse_rows(load_rows: DataFrame) -> DataFrame:
    """Parse `row_json` into the string map `given`, or null if it is not a JSON object."""
    return load_rows.withColumn("given", json_object_to_map("row_json"))


def check_rows(parsed_df: DataFrame, table: Table) -> DataFrame:
    """Validate the `parse_rows` output for `table`, adding typed columns and `violations`.

    An omitted column takes its default; an explicit null stays null. `violations` is an array of
    (`column_name`, `violation`) and is empty for valid rows. Only invalid rows keep their
    `row_json`. Key uniqueness is not checked here.
    """
    reasons = {field.name: _violation_reason(field) for field in table.fields}
    structs = ", ".join(
        _violation_struct(name, reason) for name, reason in reasons.items()
    )
    parse_error = _violation_struct("*", "'unreadable'")
    # The second branch lets valid rows skip filter(), which does not support codegen.
    violations_expr = f"""CASE WHEN given IS NULL THEN array({parse_error})
                          WHEN coalesce({", ".join(reasons.values())}) IS NULL THEN array()
                          ELSE filter(array({structs}), found -> found.violation IS NOT NULL) END"""
    return (
        parsed_df.filter(col("target_table") == table.name)
        .selectExpr(
            "*", *(f"{_cast_field(field)} AS {field.name}" for field in table.fields)
        )
        .selectExpr("* EXCEPT (given)", f"{violations_expr} AS violations")
        .withColumn("row_json", expr("if(size(violations) > 0, row_json, NULL)"))
    )


def get_valid_rows(checked_df: DataFrame, table: Table) -> DataFrame:
    return checked_df.filter("size(violations) = 0").select("load_seq", *table.columns)


def get_rejected_rows(checked_df: DataFrame) -> DataFrame:
    """Return invalid rows in their submitted form, along with their constraint violations."""
    return checked_df.filter("size(violations) > 0").select(
        "load_seq", "target_table", "submitted_at", "row_json", "violations"
    )


def get_unknown_table_rows(load_rows: DataFrame) -> DataFrame:
    """Return rows that target an unknown table, with the same schema as `get_rejected_rows`."""
    violation = _violation_struct("*", "'unknown_table'")
    unknown_df = load_rows.filter(~col("target_table").isin(*TABLES))
    return get_rejected_rows(
        unknown_df.withColumn("violations", expr(f"array({violation})"))
    )


def list_violations(
    load_rows: DataFrame, targets: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per violation that would block an insert into the `targets` tables."""
    parsed_df = materialize(parse_rows(load_rows))

    def validate_table(table: Table) -> DataFrame:
        columns = ["load_seq", "target_table", table.key, "violations"]
        checked_df = materialize(check_rows(parsed_df, table).select(*columns))
        valid_df = checked_df.filter("size(violations) = 0")
        inserts_df = get_rows_to_insert(
            valid_df.select(table.key, "load_seq"), targets[table.name], table.key
        )
        # Join on the unique load_seq to avoid skew from frequently submitted keys.
        duplicates_df = valid_df.join(
            inserts_df.select("load_seq"), "load_seq", "left_anti"
        )
        violation = _violation_struct(table.key, "'duplicate_key'")
        duplicates_df = duplicates_df.withColumn(
            "violations", expr(f"array({violation})")
        )
        return checked_df.unionByName(duplicates_df)

    checks = [partial(validate_table, table) for table in TABLES.values()]
    results = [
        get_unknown_table_rows(parsed_df),
        *run_concurrently(load_rows.sparkSession, *checks),
    ]
    exploded = (
        df.selectExpr("load_seq", "inline(violations)", "target_table")
        for df in results
    )
    return reduce(DataFrame.unionByName, exploded)


def _violation_struct(column_name: str, reason_expr: str) -> str:
    return f"named_struct('column_name', '{column_name}', 'violation', {reason_expr})"


def _is_well_formed(field: Field) -> str:
    pattern = AMOUNT_PATTERN if field.is_amount else TYPE_PATTERNS[field.type]
    return rf"given.{field.name} RLIKE r'\A{pattern}\z'"


def _cast_field(field: Field) -> str:
    value = f"given.{field.name}"
    if field.type != "string":
        value = f"if({_is_well_formed(field)}, try_cast({value} AS {field.type}), NULL)"
    if field.default is None:
        return value
    default = "submitted_at" if field.default == NOW else f"'{field.default}'"
    is_omitted = f"NOT map_contains_key(given, '{field.name}')"
    return f"if({is_omitted}, CAST({default} AS {field.type}), {value})"


def _violation_reason(field: Field) -> str:
    """Build a SQL expression for the field's violation reason, which is null for a valid value."""
    raw_value = f"given.{field.name}"
    cases = {f"{raw_value} IS NULL": "string(NULL)" if field.nullable else "'not_null'"}
    if field.length:
        cases[f"length({raw_value}) > {field.length}"] = "'too_long'"
    if field.is_amount:
        cases[f"{field.name} IS NULL AND {_is_well_formed(field)}"] = "'overflow'"
    if field.type != "string":
        cases[f"{field.name} IS NULL"] = "'malformed'"
    return f"CASE {' '.join(f'WHEN {cond} THEN {reason}' for cond, reason in cases.items())} END"
