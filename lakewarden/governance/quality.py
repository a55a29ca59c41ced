"""Data quality checks on source table values, which ingestion validation does not cover."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lakewarden.functions.columns import alias_columns
from lakewarden.functions.text import normalize_text
from lakewarden.operators.sketches import approx_top_values
from lakewarden.schemas import Table
from lakewarden.session import shuffle_partitions

DIGEST_HEX_LENGTH = 64
# Per-task memory bounds: bytes buffered before the shuffle, and cells processed after it.
CHUNK_BYTES = 16 * 2**20
CELLS_PER_TASK = 5_000_000


def profile_columns(df: DataFrame, table: Table) -> DataFrame:
    """Compute null and exact distinct counts per column, plus blank count and max length for text.

    Runs a row count to size the shuffle, then scans the values once. Strings at least as long as
    a SHA-256 hex digest are counted by their hash.
    """
    is_string = f"array({', '.join(str(field.type == 'string') for field in table.fields)})[position]"
    num_columns = len(table.columns)
    num_partitions = math.ceil(df.count() * num_columns / CELLS_PER_TASK)
    value_columns = alias_columns(
        value=f"if(length(value) < {DIGEST_HEX_LENGTH}, value, sha2(value, 256))",
        size=f"if({is_string}, length(value), NULL)",
        is_blank="trim(value) <=> ''",
    )
    value_counts = (
        _count_in_chunks(df.select(*table.columns), CHUNK_BYTES)
        .select("position", "count", *value_columns)
        .repartition(
            max(num_partitions, shuffle_partitions(df.sparkSession)),
            "position",
            "value",
        )
        .groupBy("position", "value", "size", "is_blank")
        .agg(*alias_columns(count="sum(count)"))
    )
    # Zero-count placeholders ensure that an empty table still yields one row per column.
    placeholders = df.sparkSession.range(num_columns, numPartitions=1).selectExpr(
        "int(id) AS position", "0L AS count"
    )
    blank_count_expr = "sum(if(is_blank, count, 0))"
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("position")
        .agg(
            *alias_columns(
                table_name=f"'{table.name}'",
                column_name=f"array({', '.join(map(repr, table.columns))})[position]",
                row_count="sum(count)",
                null_count="sum(if(value IS NULL, count, 0))",
                distinct_count="count(value)",
                blank_count=f"if({is_string}, {blank_count_expr}, NULL)",
                max_length="max(size)",
            )
        )
        .drop("position")
    )


def find_orphan_keys(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Find `key` values missing from `parent_df`, suggesting a match that ignores case and spaces."""
    candidates = parent_df.groupBy(normalize_text(key).alias("plain")).agg(
        F.min(key).alias("likely_key")
    )
    return (
        child_df.filter(f"{key} IS NOT NULL")
        .groupBy(key)
        .count()
        .join(parent_df.select(key), key, "left_anti")
        .join(candidates, normalize_text(key) == col("plain"), "left")
        .selectExpr(f"{key} AS missing_key", "count AS orphan_rows", "likely_key")
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], support: float = 0.01
) -> DataFrame:
    """Find all values with a frequency of at least `support` in their column, and none below half.

    Builds a frequent-items sketch per column in one pass, so no raw values are shuffled. A sketch
    of m items has an error below 3.5/m of the row count, here under a quarter of `support`.
    """
    top_k = math.ceil(2 / support)
    max_items_tracked = math.ceil(20 / support)
    return (
        approx_top_values(df, columns, top_k, max_items_tracked)
        .withColumn("column_name", lit(list(columns))[col("position")])
        .selectExpr(
            "column_name", "inline(top) AS (key_value, estimated_rows)", "total_rows"
        )
        .filter(f"estimated_rows >= {0.75 * support}D * total_rows")
    )


def _count_in_chunks(df: DataFrame, chunk_bytes: int) -> DataFrame:
    """Count each `value`, cast to string, by column `position` within each chunk of rows.

    Like a partial aggregation, this keeps frequent values from skewing the shuffle, but it does
    not hold all distinct values of an input split in memory.
    """

    def count_values(chunk: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for position, column in enumerate(pa.Table.from_batches(chunk).columns):
            values, counts = column.value_counts().flatten()
            if pa.types.is_timestamp(values.type):
                values = values.cast(pa.int64())
            positions = pa.repeat(pa.scalar(position, pa.int32()), len(values))
            yield pa.record_batch(
                {
                    "position": positions,
                    "value": values.cast(pa.string()),
                    "count": counts,
                }
            )

    def count_partition_values(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, buffered_bytes = [], 0
        for batch in batches:
            chunk.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= chunk_bytes:
                yield from count_values(chunk)
                chunk, buffered_bytes = [], 0
        if chunk:
            yield from count_values(chunk)

    return df.mapInArrow(
        count_partition_values, "position int, value string, count bigint"
    )
