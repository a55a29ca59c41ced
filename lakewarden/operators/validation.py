"""Validation of incoming file profiles, and the quality gate for forwarding notifications."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_size,
    col,
    expr,
    format_string,
    when,
)

from lakewarden.functions.columns import declared_column_names, alias_columns
from lakewarden.functions.keys import parse_object_key
from lakewarden.operators.joins import lookup
from lakewarden.schemas import TABLES
from lakewarden.sources.notifications import parse_payload_records

DEFAULT_MIN_ROWS = 1

# Validation error messages.
TOO_FEW_ROWS_ERROR = "Row count %s below minimum %s"
MISSING_COLUMNS_ERROR = "Missing required columns: ['%s']"
MISSING_OBJECT_ERROR = "The announced object does not exist"


def missing_required_columns() -> Column:
    """Return the required columns missing from a profile's `columns`, in declared order."""
    return array_except(declared_column_names(lambda table: table.required), "columns")


def missing_transform_columns() -> Column:
    """Return the transform's input columns that are missing from a profile's `columns`."""
    return array_except(declared_column_names(lambda table: table.needed), "columns")


def check_profiles(profiles: DataFrame) -> DataFrame:
    """Validate file profiles, adding the parsed object key fields, `errors` and `passed`.

    The schema check only compares column names, case-sensitively; types, nulls and extra columns
    are ignored. An unreadable file fails with its `read_error` as the only error.
    """
    min_rows_entries = ", ".join(
        f"'{name}', {table.min_rows}" for name, table in TABLES.items()
    )
    min_rows = expr(
        f"coalesce(map({min_rows_entries})[table_name], {DEFAULT_MIN_ROWS})"
    )
    errors = array(
        "read_error",
        when(
            col("row_count") < min_rows,
            format_string(TOO_FEW_ROWS_ERROR, "row_count", min_rows),
        ),
        when(
            array_size("missing_columns") > 0,
            format_string(MISSING_COLUMNS_ERROR, array_join("missing_columns", "', '")),
        ),
    )
    return (
        profiles.withColumns(parse_object_key())
        .withColumn("missing_columns", missing_required_columns())
        .withColumn("errors", array_compact(errors))
        .withColumn("passed", expr("size(errors) = 0"))
    )


def build_validation_report(files: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return one validation result per row of `files`, given one profile per existing object."""
    profiled_files = lookup(
        files.select("notification_id", "record_pos", "bucket_name", "object_key"),
        profiles.select(
            "bucket_name",
            "object_key",
            "size_bytes",
            "row_count",
            "columns",
            "read_error",
        ),
        ["bucket_name", "object_key"],
        spread_by=["notification_id", "record_pos"],
    )
    read_error = expr(
        f"if(row_count IS NULL, coalesce(read_error, '{MISSING_OBJECT_ERROR}'), NULL)"
    )
    return check_profiles(profiled_files.withColumn("read_error", read_error)).select(
        "notification_id",
        "record_pos",
        "bucket_name",
        "object_key",
        *alias_columns(
            table_name="if(read_error IS NULL, table_name, NULL)",
            row_count="row_count",
            column_names="array_join(columns, ',')",
            file_size_kb="if(read_error IS NULL, bround(size_bytes / 1024, 2), NULL)",
            errors="if(read_error IS NULL, array_join(errors, '; '), NULL)",
        ),
        "passed",
        "read_error",
    )


def gate_notifications(notifications: DataFrame, report: DataFrame) -> DataFrame:
    """Add record and file counts and a `forwarded` flag to deduplicated notifications.

    A notification is forwarded only if it references at least one file and all its files passed
    validation, so a group of files sent together is never partially processed.
    """
    file_counts = report.groupBy("notification_id").agg(
        *alias_columns(files="count(*)", failed_files="count_if(NOT passed)")
    )
    return (
        notifications.withColumn(
            "records", array_size(parse_payload_records()).cast("bigint")
        )
        .join(file_counts, "notification_id", "left")
        .fillna(0, ["records", "files", "failed_files"])
        .withColumn("forwarded", expr("files > 0 AND failed_files = 0"))
    )
