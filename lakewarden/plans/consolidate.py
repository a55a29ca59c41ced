"""Consolidate a source table's raw files into all versions, the latest records, or a history.

The results are not masked, so store them in the raw zone or an equally protected location.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, lit

from lakewarden.functions.columns import alias_columns
from lakewarden.functions.keys import is_parquet, is_in_folder
from lakewarden.lake import Lake, Run
from lakewarden.operators.ordered import OrderedGroups, after, before
from lakewarden.operators.ranking import last_per_key
from lakewarden.schemas import Table
from lakewarden.session import repartition_small_scan, run_concurrently
from lakewarden.sources.objects import (
    extract_typed_rows,
    decode_as_text,
    extract_file_profiles,
    unfit_values,
)
from lakewarden.sources.sinks import write_batch
from lakewarden.sources.storage import materialize, store


def read_snapshots(
    objects: DataFrame,
    table: Table,
    lake: Lake,
    run: Run,
    columns: Sequence[str] | None = None,
    must_have: Sequence[str] = (),
) -> DataFrame:
    """Read the given declared `columns` (by default, all) from every raw file of the table.

    Files that are unreadable or lack a `must_have` column are logged to ``skipped_files``. Values
    that cannot be cast to their declared type become null and are logged to ``unfit_values``.
    """
    files = objects.filter(
        is_in_folder(lake.env, table.domain, table.name) & is_parquet()
    )
    decoded = materialize(
        decode_as_text(
            repartition_small_scan(files), columns or table.columns, must_have
        )
    )
    missing_columns = array_except(
        lit(list(must_have)).cast("array<string>"), "columns"
    )
    skipped = (
        extract_file_profiles(decoded)
        .select("object_key", "read_error", missing_columns.alias("missing_columns"))
        .filter("read_error IS NOT NULL OR size(missing_columns) > 0")
    )
    cast_failures = unfit_values(decoded, table)
    batch = f"{run.id}-{table.name}"
    skipped, _ = run_concurrently(
        objects.sparkSession,
        lambda: write_batch(skipped, lake.control_path("skipped_files"), batch),
        lambda: write_batch(cast_failures, lake.control_path("unfit_values"), batch),
    )
    # The readable parts of a corrupt snapshot still produce rows, so filter those out.
    return extract_typed_rows(decoded, table).join(skipped, "object_key", "left_anti")


def compact(
    objects: DataFrame, table: Table, lake: Lake, run: Run, target: str
) -> DataFrame:
    """Write the latest record per key to `target`, in files of Spark's advisory partition size.

    Each row includes its `source_key` and the number of `files` that contain its key.
    """
    rows = read_snapshots(objects, table, lake, run, must_have=table.required)
    latest = last_per_key(
        _deduplicate_per_file(rows, table.key),
        [table.key],
        ["last_modified", "object_key"],
        *alias_columns(files="count(*)"),
    )
    current = latest.selectExpr(*table.columns, "object_key AS source_key", "files")
    return store(current.hint("rebalance"), target)


def write_status_history(
    objects: DataFrame, table: Table, lake: Lake, run: Run, target: str
) -> DataFrame:
    """Apply `compute_status_periods` to the table's raw files and write the result to `target`."""
    rows = read_snapshots(objects, table, lake, run, columns=[table.key, "status"])
    status_rows = _deduplicate_per_file(rows.filter("status IS NOT NULL"), table.key)
    return store(compute_status_periods(materialize(status_rows), table.key), target)


def compute_status_periods(status_rows: DataFrame, key: str) -> DataFrame:
    """Collapse each key's consecutive same-status rows into a period, valid until the next begins."""
    timeline = OrderedGroups([key], ["last_modified", "object_key"])
    changes = (
        timeline.scan(
            status_rows,
            previous=before(F.max, "struct(last_modified, object_key, status)"),
            later=after(F.sum, "1"),
        )
        .filter("NOT status <=> previous.status")
        .selectExpr(
            key, "last_modified", "object_key", "status", "later + 1 AS remaining"
        )
    )
    return timeline.scan(
        materialize(changes),
        earlier=before(F.sum, "1"),
        next=after(F.min, "struct(last_modified, object_key, remaining)"),
    ).selectExpr(
        key,
        "int(earlier + 1) AS period_no",
        "status",
        "last_modified AS valid_from",
        "next.last_modified AS valid_to",
        "remaining - coalesce(next.remaining, 0) AS sightings",
    )


def _deduplicate_per_file(rows: DataFrame, key: str) -> DataFrame:
    """Keep the last row for each non-null key within each file."""
    return last_per_key(
        rows.filter(f"{key} IS NOT NULL"), [key, "object_key"], ["row_pos"]
    )
