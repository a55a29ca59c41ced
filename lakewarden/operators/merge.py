"""Merge source rows into a target table by key.

The target is usually far larger than the source, so it is first filtered to the source keys. This
avoids shuffling the target as long as those keys can be broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, concat_ws, expr, struct

from lakewarden.operators.ranking import first_per_key, last_per_key


def get_rows_to_insert(
    source: DataFrame,
    target: DataFrame,
    key: str,
    order_by: Sequence[str] = ("load_seq",),
) -> DataFrame:
    """Return the first source row for each key that is not already in `target`."""
    existing_keys = _filter_to_incoming_keys(target.select(key), source, key)
    return first_per_key(source, [key], order_by).join(existing_keys, key, "left_anti")


def get_rows_to_upsert(
    source: DataFrame,
    target: DataFrame,
    key: str,
    version_col: str,
    tiebreaker: str = "load_seq",
) -> DataFrame:
    """Return each key's latest source row and `merge_action`, unless the target row is newer.

    A null version is treated as the oldest. On equal versions, the source row takes precedence.
    """
    target_versions = target.selectExpr(
        key, f"{version_col} AS stored_version", "true AS is_stored"
    )
    return (
        last_per_key(source, [key], [version_col, tiebreaker])
        .join(_filter_to_incoming_keys(target_versions, source, key), key, "left")
        .filter(f"stored_version IS NULL OR {version_col} >= stored_version")
        .withColumn("merge_action", expr("if(is_stored, 'updated', 'inserted')"))
        .select(*target.columns, "merge_action")
    )


def apply_changes(target: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Return `target` with `changes` upserted by `key`."""
    unchanged = target.join(changes.select(key), key, "left_anti")
    return unchanged.unionByName(changes.select(target.columns))


def diff_snapshots(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Return the rows that differ between two snapshots with the same columns.

    Comparison is null-safe. Rows carry their new values, or their old values if deleted.
    `change_type` is 'insert', 'update' or 'delete'. For updates, `changed_columns` is a
    comma-separated list of the columns that changed.
    """
    before = old.select(key, struct(*old.columns).alias("before"))
    after = new.select(key, struct(*old.columns).alias("after"))
    diff_exprs = (
        f"if(before.{name} <=> after.{name}, NULL, '{name}')" for name in old.columns
    )
    change_type = "if(before IS NULL, 'insert', if(after IS NULL, 'delete', 'update'))"
    return (
        before.join(after, key, "full")
        .filter("before IS DISTINCT FROM after")
        .withColumns(
            {"row": coalesce("after", "before"), "change_type": expr(change_type)}
        )
        .withColumn("differing", concat_ws(",", *map(expr, diff_exprs)))
        .selectExpr(
            "row.*",
            "change_type",
            "if(change_type = 'update', differing, NULL) AS changed_columns",
        )
    )


def _filter_to_incoming_keys(
    target: DataFrame, source: DataFrame, key: str
) -> DataFrame:
    return target.join(source.select(key).distinct(), key, "left_semi")
