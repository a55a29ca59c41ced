"""Incrementally refresh a processed table by applying the diff between full raw snapshots."""

from __future__ import annotations

import hashlib
import json
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, to_json, when

from lakewarden.lake import Lake, Run
from lakewarden.operators.merge import diff_snapshots
from lakewarden.operators.transforms import transform_table
from lakewarden.schemas import TABLES, Field, Table
from lakewarden.session import LIGHT_WORK_BYTES, repartition_small_scan
from lakewarden.sources import storage
from lakewarden.sources.sinks import RangePartitionedTable, get_batch_path
from lakewarden.sources.snapshots import read_snapshot
from lakewarden.sources.tables import create_single_partition_df


def get_current_table(
    spark: SparkSession, lake: Lake, table: Table
) -> RangePartitionedTable:
    """Return the processed version of `table` as of its last refresh."""
    processed = transform_table(
        create_single_partition_df(spark, [], table.ddl), table.name, Run()
    )
    fields = tuple(Field(*column) for column in processed.dtypes)
    path = lake.processed_path(table.domain, table.name, "current")
    return RangePartitionedTable(spark, path, replace(table, fields=fields))


def run_full_refresh(
    target: RangePartitionedTable, snapshot_path: str, lake: Lake, run: Run
) -> int:
    """Transform a raw snapshot, overwrite `target` with the result and return the row count."""
    raw = read_snapshot(target.spark, snapshot_path, target.table.name)
    return target.publish(
        _transform_rows(
            repartition_small_scan(raw, LIGHT_WORK_BYTES), target, lake, run
        )
    )


def refresh(
    target: RangePartitionedTable, old_path: str, new_path: str, lake: Lake, run: Run
) -> DataFrame:
    """Apply the diff between two raw snapshots to `target` and return the changes.

    The changes are processed (and therefore masked) rows with `change_type` and `changed_columns`.
    They are published as a batch of the ``changes`` table, next to the current table. Only affected
    key ranges are rewritten, and unchanged rows keep their `processed_at`. A failed refresh leaves
    the table unchanged, and rerunning a successful one writes nothing.
    """
    if not target.exists():
        raise ValueError(
            f"Nothing to refresh at {target.path}: process a snapshot in full first"
        )
    changes = _get_or_publish_changes(target, old_path, new_path, lake, run)
    key = target.table.key
    existing = target.read(near=changes)
    if not _is_applied(changes, existing, key):
        unchanged = existing.join(changes.select(key), key, "left_anti")
        upserts = changes.filter("change_type <> 'delete'").select(existing.columns)
        target.rewrite(unchanged.unionByName(upserts), near=changes)
    return changes


def _get_or_publish_changes(
    target: RangePartitionedTable, old_path: str, new_path: str, lake: Lake, run: Run
) -> DataFrame:
    """Return the diff between two snapshots, computing and publishing it if not yet committed."""
    spark, table = target.spark, target.table
    versions = [
        (storage.qualify_path(spark, path), storage.get_modification_time(spark, path))
        for path in (old_path, new_path)
    ]
    batch_id = hashlib.sha256(json.dumps(versions, default=str).encode()).hexdigest()[
        :16
    ]
    batch_path = get_batch_path(
        lake.processed_path(table.domain, table.name, "changes"), batch_id
    )
    before, after = (
        read_snapshot(spark, path, table.name) for path in (old_path, new_path)
    )
    columns = TABLES[table.name].columns
    diff = diff_snapshots(before.select(columns), after.select(columns), table.key)
    changes = _transform_rows(diff, target, lake, run, "change_type", "changed_columns")
    if not storage.is_committed(spark, batch_path):
        with storage.replacing(spark, batch_path) as staging_path:
            changes.write.parquet(staging_path)
    return spark.read.schema(changes.schema).parquet(batch_path)


def _is_applied(changes: DataFrame, existing: DataFrame, key: str) -> bool:
    """Return whether `existing` already reflects every delete and upsert, ignoring `processed_at`.

    A single unapplied change is enough to return False, so check the first change with a key
    lookup and run the full join only if that one has been applied.
    """
    compare_schema = existing.drop("processed_at").schema
    row_struct = struct(*compare_schema.names)
    expected = changes.select(
        key, when(col("change_type") != "delete", row_struct).alias("wanted")
    )
    first_change = expected.withColumn(
        "wanted", to_json(col("wanted").try_cast(compare_schema))
    ).first()
    if first_change is None:
        return True
    [actual_json] = (
        existing.filter(col(key) == first_change[key])
        .select(F.max(to_json(row_struct)))
        .first()
    )
    if actual_json != first_change.wanted:
        return False
    actual = existing.join(changes.select(key), key, "left_semi").select(
        key, row_struct.alias("found")
    )
    return (
        expected.join(actual, key, "left")
        .filter("wanted IS DISTINCT FROM found")
        .isEmpty()
    )


def _transform_rows(
    raw: DataFrame,
    target: RangePartitionedTable,
    lake: Lake,
    run: Run,
    *extra_columns: str,
) -> DataFrame:
    processed = transform_table(
        raw, target.table.name, run, lake.mask_salt, lake.mask_length
    )
    return processed.select(*target.table.columns, *extra_columns)
