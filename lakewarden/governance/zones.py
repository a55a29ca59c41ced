"""Raw zone inventory and consistency checks against the schemas, tagging rules and audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    col,
    explode,
    expr,
    lit,
    map_from_arrays,
    regexp_extract,
)

from lakewarden.functions.columns import declared_column_names, alias_columns
from lakewarden.functions.keys import (
    is_parquet,
    is_in_folder,
    parse_object_key,
    object_uri,
)
from lakewarden.operators.tags import WRITE_TAGS, classify_datasets
from lakewarden.operators.validation import check_profiles
from lakewarden.plans.audit import EXTRACT_PREFIX
from lakewarden.schemas import TABLES
from lakewarden.sources.objects import profile_objects, with_size

FLOAT_TYPES = ("float", "double")


def inventory(objects: DataFrame, env: str) -> DataFrame:
    """List every object in the environment with its size."""
    return with_size(objects.filter(is_in_folder(env))).selectExpr(
        "object_key", "size_bytes", "bround(size_bytes / 1024, 1) AS size_kb"
    )


def summarize_zone_health(objects: DataFrame) -> DataFrame:
    """Summarize volume and validation failures per table folder.

    Validates every Parquet object, whether or not it had an arrival notification.
    """
    validated = check_profiles(profile_objects(objects.filter(is_parquet())))
    return validated.groupBy("env", "domain", "table_name").agg(
        *alias_columns(
            files="count(*)",
            total_bytes="sum(size_bytes)",
            unreadable_files="count(read_error)",
            empty_files="count_if(row_count = 0)",
            incomplete_files="count_if(size(missing_columns) > 0)",
            passed_files="count_if(passed)",
            passed_rows="sum(if(passed, row_count, 0))",
        )
    )


def detect_schema_drift(objects: DataFrame) -> DataFrame:
    """Count files with missing columns, extra columns or float amounts, per table and column."""
    is_known_table_file = is_parquet() & parse_object_key()["table_name"].isin(*TABLES)
    expected_columns = declared_column_names(lambda table: table.columns)
    float_columns = expr(
        f"filter(columns, (name, i) -> column_types[i] IN {FLOAT_TYPES})"
    )
    drifts = {
        "missing": array_except(expected_columns, "columns"),
        "extra": array_except("columns", expected_columns),
        "float_amount": array_intersect(
            declared_column_names(lambda table: table.amounts), float_columns
        ),
    }
    drift_map = map_from_arrays(lit(list(drifts)), array(*drifts.values()))
    return (
        profile_objects(objects.filter(is_known_table_file))
        .select(
            "table_name", "last_modified", explode(drift_map).alias("drift", "names")
        )
        .withColumn("column_name", explode("names"))
        .groupBy("table_name", "column_name", "drift")
        .agg(
            *alias_columns(
                files="count(*)",
                first_seen="min(last_modified)",
                last_seen="max(last_modified)",
            )
        )
    )


def reconcile_extracts(audit_runs: DataFrame, objects: DataFrame) -> DataFrame:
    """Reconcile each location's latest successful extract with the file's actual row count."""
    audited_counts = (
        audit_runs.filter(col("pipeline_name").startswith(EXTRACT_PREFIX))
        .filter("status = 'success' AND target_location IS NOT NULL")
        .groupBy(*alias_columns(file_uri="target_location"))
        .agg(
            *alias_columns(
                audit_run_id="max(run_id)",
                audited_rows="max_by(records_extracted, run_id)",
            )
        )
    )
    actual_counts = profile_objects(objects.filter(is_parquet())).select(
        *alias_columns(file_uri=object_uri(), actual_rows="row_count"), "object_key"
    )
    finding = """CASE WHEN object_key IS NULL THEN 'file_missing'
                      WHEN audit_run_id IS NULL THEN 'not_audited'
                      WHEN actual_rows IS NULL THEN 'unreadable'
                      WHEN audited_rows = actual_rows THEN 'ok'
                      ELSE 'count_differs' END AS finding"""
    return audited_counts.join(actual_counts, "file_uri", "full").selectExpr(
        "* EXCEPT (object_key)", finding
    )


def find_tag_violations(objects: DataFrame) -> DataFrame:
    """Find missing or incorrect tags in `tagging` (``name=value&name=value``).

    Expected values are derived from the object key with the same rules that tag datasets on write.
    """
    datasets = objects.withColumns(
        {
            **parse_object_key(),
            "zone_name": lit("raw"),
            "data_format": regexp_extract("object_key", r"\.(parquet|json)\z", 1),
        }
    ).filter(col("table_name").isin(*TABLES) & expr("data_format <> ''"))
    matching_tags = (
        "filter(split(tagging, '&'), piece -> startswith(piece, tag_name || '='))"
    )
    return (
        classify_datasets(datasets, without=WRITE_TAGS)
        .selectExpr(
            "object_key",
            "tag_name",
            "tag_value AS expected_value",
            f"substring(try_element_at({matching_tags}, -1), length(tag_name) + 2) AS found_value",
        )
        .filter("NOT found_value <=> expected_value")
    )
