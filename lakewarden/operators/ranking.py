"""Select the first, last or top N rows of each group.

Rows are reduced map-side before the shuffle, so even a heavily skewed group shuffles only a few
rows per task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, struct


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's first row by `order_by`. Nulls sort first."""
    return _one_per_key(df, keys, order_by, min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggs: Column
) -> DataFrame:
    """Return each key's last row by `order_by`, plus `aggs` computed over all of its rows."""
    return _one_per_key(df, keys, order_by, max_by, *aggs)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank: str,
) -> DataFrame:
    """Return each group's first `limit` rows by `order_by`, numbered from 1 in column `rank`.

    Spark also applies the limit before the shuffle, as long as `limit` is within
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000 by default).
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank, row_number).filter(col(rank) <= limit)


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    select_row: Callable[[Column, Column], Column],
    *aggs: Column,
) -> DataFrame:
    payload = struct(*(name for name in df.columns if name not in keys))
    deduped = df.groupBy(*keys).agg(
        select_row(payload, struct(*order_by)).alias("_row"), *aggs
    )
    return deduped.select(
        *("_row.*" if name == "_row" else name for name in deduped.columns)
    )
