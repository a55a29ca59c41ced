"""Size-balanced sharding that keeps each group of rows in a single shard.

Uses longest-processing-time scheduling (Graham, "Bounds on multiprocessing timing anomalies",
1969): groups are assigned, largest first, to the least-loaded shard. Groups of equal size are
interchangeable, so scheduling runs over a histogram of sizes, and each group is then mapped to a
shard by its rank within its size class.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, lit, octet_length, xxhash64

from lakewarden.llm.rows import pack_row_struct, rank_within, text_or_empty
from lakewarden.operators.joins import lookup
from lakewarden.sources.storage import materialize
from lakewarden.sources.tables import create_single_partition_df

# Sizes sharing this many leading bits (within 0.2%) form a class, giving fewer than 2^15 classes.
SIZE_BITS = 10
ROW_OVERHEAD_BYTES = 16


class ShardAllocation(NamedTuple):
    """Shard assignment for a size class: ``shards[i]`` gets the ranks up to ``end_ranks[i]``."""

    size_class: int
    shards: list[int]
    end_ranks: list[int]


def document_size() -> Column:
    """Return the UTF-8 byte length of `text` (0 if null) plus a fixed per-row overhead."""
    return octet_length(text_or_empty()).cast("bigint") + ROW_OVERHEAD_BYTES


def plan_shard_allocations(
    histogram: Iterable[tuple[int, int, int]], num_shards: int
) -> Iterator[ShardAllocation]:
    """Allocate groups to the least-loaded shard, largest size class first.

    `histogram` holds (size class, group count, total size) tuples. Ties go to the lowest shard
    number. The work per class is bounded by the number of shards, regardless of its group count.
    """
    heap = [(0.0, shard) for shard in range(num_shards)]
    for size_class, num_groups, total_size in sorted(histogram, reverse=True):
        size, group_counts = total_size / num_groups, {}
        if num_groups > num_shards:
            # Assign in bulk: one-by-one scheduling would give each shard at least the groups that
            # keep it below this load.
            target_load = _compute_target_load(
                sorted(load for load, _ in heap), (num_groups - num_shards) * size
            )
            group_counts = {
                shard: max(int((target_load - load) / size), 0) for load, shard in heap
            }
            heap = sorted(
                (load + group_counts[shard] * size, shard) for load, shard in heap
            )
        for _ in range(num_groups - sum(group_counts.values())):
            load, shard = heap[0]
            heapq.heapreplace(heap, (load + size, shard))
            group_counts[shard] = group_counts.get(shard, 0) + 1
        allocation = ShardAllocation(size_class, [], [])
        for shard, count in group_counts.items():
            if count:
                allocation.shards.append(shard)
                allocation.end_ranks.append(count + sum(allocation.end_ranks[-1:]))
        yield allocation


def assign_shards(
    df: DataFrame, num_shards: int, group: Column, size: Column, order: Column
) -> DataFrame:
    """Add each row's 0-based `shard` and its contiguous 0-based `slot` within that shard.

    Rows with the same `group`, including null, share a shard. Shard loads differ by at most the
    size of one group, subject to the 0.2% tolerance within a size class. A null or negative `size`
    counts as 0, and each group counts as at least 1. Slots follow a deterministic pseudo-random
    permutation of `order`; duplicate rows get distinct slots. Existing `shard` and `slot` columns
    are replaced. Empty input produces empty output.

    All columns pass through two shuffles. For wide rows, assign shards to their keys and join back.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    staged = materialize(
        df.select(
            # Hash collisions are harmless: the colliding groups just share a shard.
            xxhash64(group).alias("group_id"),
            greatest(size.cast("bigint"), lit(0)).alias("size"),
            order.alias("place"),
            pack_row_struct(df, replaced=["shard", "slot"]),
        )
    )
    dropped_bits = f"greatest(length(bin(load)) - {SIZE_BITS}, 0)"
    groups = materialize(
        staged.groupBy("group_id")
        .agg(expr("greatest(sum(size), 1) AS load"))
        .selectExpr("*", f"load & shiftleft(-1L, {dropped_bits}) AS size_class")
    )
    histogram = groups.groupBy("size_class").agg(F.count("*"), F.sum("load")).collect()
    plan = create_single_partition_df(
        df.sparkSession,
        [
            allocation._asdict()
            for allocation in plan_shard_allocations(histogram, num_shards)
        ],
        "size_class bigint, shards array<int>, end_ranks array<bigint>",
    )
    ranked = rank_within(groups, "size_class", ["group_id"], "rank")
    assignments = lookup(
        ranked,
        materialize(plan),
        ["size_class"],
        ["group_id"],
        how="inner",
        keys_from=groups,
    ).selectExpr(
        "group_id", "shards[size(filter(end_ranks, end -> end <= rank))] AS shard"
    )
    sharded = materialize(
        lookup(staged, assignments, ["group_id"], ["place"], how="inner")
    )
    return rank_within(sharded, "shard", ["place", "group_id"], "slot").select(
        "row.*", "shard", "slot"
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one ``shard=N`` Parquet partition per shard, sorted by slot in file name order."""
    (
        sharded.repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )


def _compute_target_load(sorted_loads: list[float], load_to_distribute: float) -> float:
    """Return the load the least-loaded shards reach by water-filling with `load_to_distribute`."""
    target_load = float("inf")
    for count, load in enumerate(sorted_loads, start=1):
        if load >= target_load:
            break
        load_to_distribute += load
        target_load = load_to_distribute / count
    return target_load
