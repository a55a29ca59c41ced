"""Read a data lake zone as a DataFrame of objects.

Each object has a `bucket_name`, an `object_key`, a `last_modified` timestamp, and either inline
content in `file_bytes` or a `zone_uri` to read it from (see `lakewarden.sources.folders`).

This scales to millions of files despite schema drift and corruption: a single Spark job decodes
them all, and an unreadable file becomes a row with a `read_error`. Large objects in a zone are
split across tasks by part file and row group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import arrow_udf, broadcast, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakewarden.functions.columns import alias_columns
from lakewarden.functions.keys import parse_object_key
from lakewarden.schemas import TABLES, Table
from lakewarden.session import repartition_small_scan
from lakewarden.sources import folders, parquet_bytes, storage
from lakewarden.sources.tables import read_table

ORIGIN_SCHEMA = "bucket_name string, object_key string, last_modified timestamp_ntz, table_name string"
# `undeclared_types` is a JSON map of Spark types for columns that are undeclared or differ in type.
PROFILE_SCHEMA = (
    "size_bytes bigint, row_count bigint, columns array<string>, column_types array<string>, "
    "undeclared_types string, read_error string"
)
TEXT_COUNTS_SCHEMA = (
    "object_key string, table_name string, column_name string, text string, occurrences bigint, "
    "file_rows bigint"
)
DECLARED_TYPES = {
    name: {field.name: field.type for field in table.fields}
    for name, table in TABLES.items()
}
KEY_RANGES = 32
# Broadcast join keys up to this total size (roughly 500,000 keys) to avoid shuffling file contents.
MOST_BROADCAST_KEY_BYTES = 64 * 2**20

# Looks up the objects for a DataFrame of keys, e.g. `partial(fetch_objects, data_dir)`.
Fetch = Callable[[DataFrame], DataFrame]


def with_size(objects_df: DataFrame) -> DataFrame:
    """Add `size_bytes`, reusing the listing's column if present to avoid reading file contents."""
    if "size_bytes" in objects_df.columns:
        return objects_df
    return objects_df.withColumn("size_bytes", expr("bigint(length(file_bytes))"))


def key_range_aggregates() -> list[Column]:
    """Return the aggregates `select_objects` needs: min and max key in hex, and total key size."""
    return alias_columns(
        low="hex(min(object_key))",
        high="hex(max(object_key))",
        key_bytes="sum(octet_length(object_key) + 64)",
    )


def select_objects(
    objects_df: DataFrame, keys_df: DataFrame, key_ranges: Sequence[Row]
) -> DataFrame:
    """Filter `objects_df` to the keys in `keys_df`.

    `key_ranges` (rows of `key_range_aggregates`) must cover the keys and are pushed down to the
    scan. File contents are shuffled only if the keys are too large to broadcast.
    """
    # Hex literals avoid having to escape special characters in keys.
    predicates = (
        f"object_key BETWEEN string(X'{r.low}') AND string(X'{r.high}')"
        for r in key_ranges
    )
    can_broadcast = (
        sum(key_range.key_bytes for key_range in key_ranges) <= MOST_BROADCAST_KEY_BYTES
    )
    in_range_df = objects_df.where(" OR ".join(predicates) or "false")
    return in_range_df.join(
        broadcast(keys_df) if can_broadcast else keys_df, keys_df.columns, "left_semi"
    )


def fetch_objects(data_dir: str, wanted: DataFrame) -> DataFrame:
    """Return the ``raw_objects`` rows matching `wanted` on object key, and on bucket if present.

    Keys within a table's directory increase over time, so recent objects fall into a few narrow
    key ranges and the scan skips the rest of the zone.
    """
    join_keys = [
        name for name in ("bucket_name", "object_key") if name in wanted.columns
    ]
    keys_df = wanted.select(join_keys).dropna()
    prefix_hash = expr(f"pmod(hash(substring_index(object_key, '/', 3)), {KEY_RANGES})")
    objects_df = read_table(wanted.sparkSession, data_dir, "raw_objects")
    return select_objects(
        objects_df,
        keys_df,
        keys_df.groupBy(prefix_hash).agg(*key_range_aggregates()).collect(),
    )


def profile_objects(objects_df: DataFrame) -> DataFrame:
    """Return one row per object with its size and either its row count and schema or `read_error`.

    Every page is decoded, because a file with a valid footer can still be corrupt.
    """
    schema = StructType.fromDDL(f"{ORIGIN_SCHEMA}, {PROFILE_SCHEMA}")
    if "file_bytes" in objects_df.columns:
        return _map_splits(
            repartition_small_scan(objects_df), parquet_bytes.profile, schema
        )
    return _merge_split_profiles(_map_splits(objects_df, parquet_bytes.profile, schema))


def read_object_rows(objects_df: DataFrame, data_schema: StructType) -> DataFrame:
    """Read one table's objects as `object_key`, `row_pos` and the columns of `data_schema`.

    All values must fit the types in `data_schema`. Columns missing from a file are null.
    Undeclared columns go into the `extra_columns` field, if there is one.
    """
    lineage_schema = StructType.fromDDL("object_key string, row_pos bigint")
    return _map_splits(
        objects_df,
        parquet_bytes.unpack_typed,
        StructType([*lineage_schema, *data_schema]),
    )


def copy_objects(objects_df: DataFrame, target: str, subdir_col: Column) -> None:
    """Copy each object byte for byte into the subdirectory of `target` given by `subdir_col`."""
    target_uri = folders.to_arrow_uri(
        storage.qualify_path(objects_df.sparkSession, target)
    )
    parts_df = (
        _get_splits(objects_df).where("piece = 0").withColumn("folder", subdir_col)
    )
    copied_df = parts_df.mapInArrow(
        partial(parquet_bytes.copy, target=target_uri), "object_key string"
    )
    copied_df.write.save(format="noop", mode="append")


def without_rows(content: str, positions: str) -> Column:
    """Drop the rows at `positions` from a readable object's bytes; null `positions` is a no-op."""
    return arrow_udf(parquet_bytes.drop_rows, "binary")(content, positions)


def decode_as_text(
    objects_df: DataFrame, columns: Sequence[str], must_have: Sequence[str] = ()
) -> DataFrame:
    """Decode `columns` as strings, for use with `extract_file_profiles` and `extract_typed_rows`.

    Columns are matched by exact name. A file missing a `must_have` column yields only its profile.
    """
    fields = [
        ORIGIN_SCHEMA,
        PROFILE_SCHEMA,
        "row_pos bigint",
        *(f"text_{name} string" for name in columns),
    ]
    decode_fn = partial(parquet_bytes.unpack_texts, must_have=must_have)
    return _map_splits(objects_df, decode_fn, StructType.fromDDL(", ".join(fields)))


def extract_file_profiles(decoded_df: DataFrame) -> DataFrame:
    """Return the profiles of the decoded objects, matching the output of `profile_objects`."""
    return _merge_split_profiles(decoded_df.where("row_pos IS NULL"))


def extract_typed_rows(decoded_df: DataFrame, table: Table) -> DataFrame:
    """Return the decoded rows cast to the declared types of `table`, with lineage columns first.

    Columns missing from a file are null, as are values that fail to cast (see `unfit_values`).
    """
    select_exprs = (
        f"{cast_expr} AS {name}"
        for name, cast_expr in _build_cast_exprs(decoded_df, table).items()
    )
    rows_df = decoded_df.where("row_pos IS NOT NULL")
    return rows_df.selectExpr("object_key", "last_modified", "row_pos", *select_exprs)


def unfit_values(decoded_df: DataFrame, table: Table) -> DataFrame:
    """Return the values that fail to cast in `extract_typed_rows`.

    The output columns are `object_key`, `row_pos`, `column_name` and `text`.
    """
    map_entries = (
        f"'{name}', if({cast_expr} IS NULL, text_{name}, NULL)"
        for name, cast_expr in _build_cast_exprs(decoded_df, table).items()
    )
    explode_expr = f"explode(map({', '.join(map_entries)})) AS (column_name, text)"
    return decoded_df.selectExpr("object_key", "row_pos", explode_expr).where(
        "text IS NOT NULL"
    )


def count_text_values(objects_df: DataFrame) -> DataFrame:
    """Count the `occurrences` of each `text` value per readable object and string column.

    The counts are partial and must be summed by the caller.
    """
    counts_df = _map_splits(
        objects_df, parquet_bytes.count_texts, StructType.fromDDL(TEXT_COUNTS_SCHEMA)
    )
    if "file_bytes" in objects_df.columns:
        return counts_df
    # An object's total row count and readability can't be determined from a single split.
    row_counts_df = (
        profile_objects(objects_df)
        .selectExpr("object_key", "row_count AS file_rows")
        .dropna()
    )
    return counts_df.drop("file_rows").join(row_counts_df, "object_key")


def _build_cast_exprs(decoded_df: DataFrame, table: Table) -> dict[str, str]:
    fields = (
        field for field in table.fields if f"text_{field.name}" in decoded_df.columns
    )
    return {
        field.name: f"try_cast(text_{field.name} AS {field.type})" for field in fields
    }


def _merge_split_profiles(split_profiles_df: DataFrame) -> DataFrame:
    """Aggregate split profiles into one profile per object.

    An object is readable only if all of its splits are readable and have the same schema.
    """
    group_cols = [*StructType.fromDDL(ORIGIN_SCHEMA).names, "size_bytes"]
    schema_expr = "struct(columns, column_types, undeclared_types)"
    mismatch_expr = f"if(min({schema_expr}) <> max({schema_expr}), 'The parts differ in their columns', NULL)"
    aggregates = alias_columns(
        rows="sum(row_count)",
        shape=f"min({schema_expr})",
        error=f"coalesce(min(read_error), {mismatch_expr})",
    )
    null_on_error_cols = {
        name: expr(f"if(error IS NULL, {name}, NULL)") for name in ("rows", "shape")
    }
    return (
        split_profiles_df.groupBy(*group_cols)
        .agg(*aggregates)
        .withColumns(null_on_error_cols)
        .selectExpr(*group_cols, "rows AS row_count", "shape.*", "error AS read_error")
    )


def _get_splits(objects_df: DataFrame) -> DataFrame:
    metadata_cols = ["bucket_name", "object_key", "last_modified", "size_bytes"]
    if "file_bytes" in objects_df.columns:
        single_split_exprs = "0 AS part", "0 AS piece", "1 AS pieces"
        splits_df = with_size(objects_df).selectExpr(
            *metadata_cols, "file_bytes", *single_split_exprs
        )
    else:
        splits_df = folders.split_objects(
            objects_df.select(*metadata_cols, "has_parts", "zone_uri")
        )
    return splits_df.withColumn("table_name", parse_object_key()["table_name"])


def _map_splits(
    objects_df: DataFrame, decode_fn: Callable, schema: StructType
) -> DataFrame:
    map_fn = partial(decode_fn, schema=to_arrow_schema(schema), declared=DECLARED_TYPES)
    return _get_splits(objects_df).mapInArrow(map_fn, schema)
