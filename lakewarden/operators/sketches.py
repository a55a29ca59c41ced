"""Approximate top-k values for tables of any size, using a two-level sketch merge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# Number of input partitions whose sketches are merged in each first-level group.
FAN_IN = 1000


def approx_top_values(
    rows: DataFrame, values: Sequence[str], listed: int, tracked: int
) -> DataFrame:
    """Return (`position`, `total_rows`, `top`) for each expression in `values`, ignoring nulls.

    `top` holds up to `listed` (`item`, `count`) pairs from a sketch of `tracked` items. The scan
    keeps its parallelism, and only the partial sketches are shuffled.
    """
    value_columns = [f"value_{position}" for position in range(len(values))]
    bucketed_df = rows.selectExpr(
        f"spark_partition_id() div {FAN_IN} AS lane",
        *(f"{value} AS {name}" for value, name in zip(values, value_columns)),
    )
    # A task with no sketch to combine fails, so the final merge runs in a single partition and
    # this placeholder row guarantees at least one group.
    placeholder_df = rows.sparkSession.range(1, numPartitions=1).toDF("lane")
    partial_aggs = (
        f"struct(count({name}) AS rows, approx_top_k_accumulate({name}, {tracked})"
        f" FILTER (WHERE {name} IS NOT NULL) AS sketch) AS {name}"
        for name in value_columns
    )
    final_aggs = (
        f"struct({position} AS position, sum({name}.rows) AS total_rows,"
        f" approx_top_k_estimate(approx_top_k_combine({name}.sketch, {tracked}), {listed}) AS top)"
        for position, name in enumerate(value_columns)
    )
    return (
        bucketed_df.unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("lane")
        .agg(*map(expr, partial_aggs))
        .repartition(1)
        .selectExpr(f"array({', '.join(final_aggs)}) AS sketches")
        .selectExpr("inline(sketches)")
    )
