"""Running aggregates and lag/lead values for groups that may be too large for one task.

A window function processes each group in a single task. This module first splits large groups into
blocks of consecutive rows, runs the window per block, and combines the result with the other
blocks' aggregates from a small table with one row per block. If no group is large, it uses a plain
window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    desc,
    expr,
    greatest,
    least,
    lit,
    struct,
    zeroifnull,
)

from lakewarden.functions.columns import to_column
from lakewarden.operators.skew import estimate_frequent_keys, key_hash_in, key_hash
from lakewarden.session import shuffle_partitions

BLOCKS_PER_PARTITION = 8
# Caps both broadcasts: at most this many boundaries, and twice as many blocks from split groups.
MAX_BLOCK_BOUNDARIES = 2**14
# Session config key for the row count at or below which a group is not worth splitting.
BLOCK_ROWS_SETTING = "spark.lakewarden.minBlockRows"
DEFAULT_BLOCK_ROWS = "10000"

_COMBINE = {
    F.sum: lambda in_block, other_blocks: col(in_block) + zeroifnull(other_blocks),
    F.max: greatest,
    F.min: least,
}


@dataclass(frozen=True)
class RunningAggregate:
    """`F.sum`, `F.max` or `F.min` of a value over the rows before or after the current row."""

    aggregate: Callable[[Column], Column]
    value: Column
    direction: Callable[[str], Column]

    def over(
        self, value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(
            *map(self.direction, order_by)
        )
        result = self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return zeroifnull(result) if self.aggregate is F.sum else result


def before(
    aggregate: Callable[[Column], Column], value: Column | str
) -> RunningAggregate:
    """Aggregate all preceding rows. For a lag, use `F.max` on a struct with the sort keys first."""
    return RunningAggregate(aggregate, to_column(value), asc)


def after(
    aggregate: Callable[[Column], Column], value: Column | str
) -> RunningAggregate:
    """Aggregate all following rows. For a lead, use `F.min` on a struct with the sort keys first."""
    return RunningAggregate(aggregate, to_column(value), desc)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted by `order`, which must be unique within a group."""

    keys: Sequence[str]
    order: Sequence[str]

    def scan(self, df: DataFrame, **aggs: RunningAggregate) -> DataFrame:
        """Add a column per running aggregate. On an empty frame, sum is 0 and min/max are null.

        The result keeps its helper columns, so another scan over the same groups reuses the blocks
        without shuffling the rows again.
        """
        if "_block" not in df.columns:
            df = self._with_blocks(df)
        # Partitioning by `_is_cut` lets Spark push a later scan's filter on it below the window.
        block_keys = [
            *self.keys,
            *(name for name in ("_is_cut", "_block") if name in df.columns),
        ]
        windowed = df.withColumns(
            {
                name: spec.over(spec.value, block_keys, self.order)
                for name, spec in aggs.items()
            }
        )
        if "_is_cut" not in block_keys:
            return windowed

        cross_block_aggs = (
            df.filter("_is_cut")
            .groupBy(*block_keys)
            .agg(
                *(spec.aggregate(spec.value).alias(name) for name, spec in aggs.items())
            )
            .select(
                struct(*block_keys).alias("_of_block"),
                *(
                    spec.over(col(name), self.keys, ["_block"]).alias(f"_far_{name}")
                    for name, spec in aggs.items()
                ),
            )
        )
        combined_aggs = {
            name: _COMBINE[spec.aggregate](name, f"_far_{name}")
            for name, spec in aggs.items()
        }
        # Struct equality treats null fields as equal, which makes the join null-safe.
        join_condition = struct(*block_keys) == col("_of_block")
        joined = windowed.join(broadcast(cross_block_aggs), join_condition, "left")
        return joined.withColumns(combined_aggs).drop(*cross_block_aggs.columns)

    def _with_blocks(self, df: DataFrame) -> DataFrame:
        """Add `_block`, the number of the group's block boundaries at or before the row.

        Boundaries are rows sampled by hash from the large groups. They are collected to the driver
        once, so every task and retry sees the same boundaries.
        """
        spark = df.sparkSession
        row_count, key_counts = estimate_frequent_keys(df, self.keys)
        num_blocks = min(
            BLOCKS_PER_PARTITION * shuffle_partitions(spark), MAX_BLOCK_BOUNDARIES // 2
        )
        min_rows = int(spark.conf.get(BLOCK_ROWS_SETTING, DEFAULT_BLOCK_ROWS))
        block_size = max(row_count // num_blocks, 1)
        hot_key_hashes = [
            h for h, count in key_counts.items() if count > max(block_size, min_rows)
        ]
        if not hot_key_hashes:
            return df.withColumn("_block", lit(0))

        keyed_df = df.withColumns(
            {"_group": expr(key_hash(self.keys)), "_place": struct(*self.order)}
        )
        boundaries_df = (
            keyed_df.filter(key_hash_in(self.keys, hot_key_hashes))
            .filter(f"pmod(xxhash64(_group, _place), {block_size}) = 0")
            .limit(MAX_BLOCK_BOUNDARIES)
            .groupBy("_group")
            .agg(expr("sort_array(collect_list(_place)) AS _cuts"))
        )
        boundaries = boundaries_df.toArrow()
        result_df = keyed_df.join(
            broadcast(spark.createDataFrame(boundaries, boundaries_df.schema)),
            "_group",
            "left",
        ).selectExpr("*", "_cuts IS NOT NULL AS _is_cut", "0 AS _block")
        # Binary search that sets one bit per step, unrolled so that it stays within codegen.
        for bit in reversed(
            range(max(map(len, boundaries["_cuts"]), default=0).bit_length())
        ):
            bit_expr = f"if(get(_cuts, _block | {2**bit - 1}) <= _place, {2**bit}, 0)"
            result_df = result_df.withColumn("_block", expr(f"_block | {bit_expr}"))
        return result_df.drop("_group", "_place", "_cuts")
