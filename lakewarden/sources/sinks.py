"""Parquet sinks that stay consistent when a job is interrupted and rerun."""

from __future__ import annotations

from collections.abc import Collection
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, xxhash64

from lakewarden.lake import safe_join_path
from lakewarden.schemas import Table
from lakewarden.session import estimated_bytes
from lakewarden.sources import storage
from lakewarden.sources.tables import create_single_partition_df

TARGET_RANGE_BYTES = 2**30
MAX_RANGES = 4096
SAMPLED_KEYS_PER_RANGE = 50
# A key range's name is this prefix plus its lower bound in hex, so names sort in key order.
FIRST_RANGE = "x"


def get_batch_path(path: str, batch_id: str) -> str:
    return safe_join_path(path, f"batch={batch_id}")


def write_batch(df: DataFrame, path: str, batch_id: str) -> DataFrame:
    """Write `df` as partition `batch_id` of the table at `path`, and return the stored rows.

    Other batches are never modified. Rewriting a batch replaces the previous attempt, so replaying
    a micro-batch is idempotent and jobs can write different batches concurrently.
    """
    spark = df.sparkSession
    batch_path = get_batch_path(path, batch_id)
    is_replay = storage.exists(spark, batch_path)
    with (
        storage.replacing(spark, batch_path) if is_replay else nullcontext(batch_path)
    ) as write_path:
        df.write.parquet(write_path)
    return spark.read.schema(df.schema).parquet(batch_path)


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all batches of a table with their `batch` column; empty if none has been written."""
    schema = f"{schema}, batch string"
    if not storage.exists(spark, path):
        return create_single_partition_df(spark, [], schema)
    return spark.read.schema(schema).parquet(path)


@dataclass(frozen=True)
class RangePartitionedTable:
    """A source table stored as Parquet and range-partitioned by key. Allows one writer at a time.

    ``version=N`` holds a full snapshot, in ``key_range`` partitions of roughly `range_bytes` each.
    ``merged=N`` holds the partitions rewritten by a later merge, and ``added=N`` the rows appended
    since N. A version or merge is visible only once committed, and superseded data is left to a
    retention policy. Republishing the table rebalances its partitions.
    """

    spark: SparkSession
    path: str
    table: Table
    range_bytes: int = TARGET_RANGE_BYTES

    def exists(self) -> bool:
        return bool(self._numbers("version"))

    def read(
        self, *lineage_fields: str, near: DataFrame | None = None, added: bool = False
    ) -> DataFrame:
        """Read the current rows, plus `lineage_fields` (``"name type"``) where a load stored them.

        With `near`, prune to the partitions that its keys fall in. With `added`, read only the rows
        appended since their partition was last published or rewritten.
        """
        schema, ranges = ", ".join((self.table.ddl, *lineage_fields)), self._ranges()
        if near is not None:
            ranges = {name: ranges[name] for name in self._touched(ranges, near)}
        paths = [
            range_path for range_paths in ranges.values() for range_path in range_paths
        ]
        if added:
            paths = [
                path
                for path in paths
                if path.startswith(safe_join_path(self.path, "added="))
            ]
        if paths:
            return self.spark.read.schema(schema).parquet(*paths)
        return create_single_partition_df(self.spark, [], schema)

    def append(self, df: DataFrame) -> int:
        """Append `df` and return the number of rows written."""
        if not (commit_numbers := self._numbers("version", "merged")):
            return self.publish(df)
        return self._write(
            df, f"added={max(commit_numbers)}", self._ranges(), mode="append"
        )

    def rewrite(self, df: DataFrame, near: DataFrame | None = None) -> int:
        """Overwrite the partitions that `df` has rows for and return the number of rows written.

        Partitions that the keys of `near` fall in are overwritten too, even if they end up empty.
        """
        if not self.exists():
            return self.publish(df)
        subdir = f"merged={self._next_number()}"
        ranges = self._ranges()
        # Create these directories before the merge commits, so each replaces its range even if empty.
        for name in () if near is None else self._touched(ranges, near):
            storage.touch(
                self.spark,
                safe_join_path(self.path, subdir, f"key_range={name}", "_REWRITTEN"),
            )
        return self._write(
            df, subdir, ranges, mode="error" if near is None else "append"
        )

    def publish(self, df: DataFrame) -> int:
        """Write `df` as a new full snapshot of the table and return the number of rows written."""
        return self._write(df, f"version={self._next_number()}", self._even_ranges(df))

    def _write(
        self, df: DataFrame, subdir: str, ranges: Collection, mode: str = "error"
    ) -> int:
        output_df = df.withColumn("key_range", self._range_of(ranges))
        output_df = (
            output_df.hint("rebalance", "key_range") if len(ranges) > 1 else output_df
        )
        return storage.write_parquet(
            output_df, safe_join_path(self.path, subdir), mode, "key_range"
        )

    def _ranges(self) -> dict[str, list[str]]:
        """Map each key range to the directories that hold its current rows."""
        latest_version = max(self._numbers("version"), default=None)
        if latest_version is None:
            return {}
        merge_numbers = sorted(
            number for number in self._numbers("merged") if number > latest_version
        )
        ranges: dict[str, list[str]] = {FIRST_RANGE: []}
        for number in (latest_version, *merge_numbers):
            for prefix in "version" if number == latest_version else "merged", "added":
                commit_dir = safe_join_path(self.path, f"{prefix}={number}")
                for name in storage.list_partition_values(
                    self.spark, commit_dir, "key_range"
                ):
                    existing_paths = ranges[name] if prefix == "added" else []
                    ranges[name] = [
                        *existing_paths,
                        safe_join_path(commit_dir, f"key_range={name}"),
                    ]
        return ranges

    def _touched(self, ranges: Collection[str], df: DataFrame) -> list[str]:
        """Return the `ranges` that may contain keys from `df`."""
        if len(ranges) <= 1:
            return list(ranges)
        return [
            name for [name] in df.select(self._range_of(ranges)).distinct().collect()
        ]

    def _even_ranges(self, df: DataFrame) -> set[str]:
        """Compute key ranges of roughly equal size from a bounded sample of the keys."""
        if estimated_bytes(df) <= self.range_bytes:
            return {FIRST_RANGE}
        # Spark greatly overestimates the size of a join, so measure the actual size.
        [[size_bytes]] = df.selectExpr(
            "zeroifnull(sum(octet_length(string(struct(*)))))"
        ).collect()
        sample_size = (
            min(-(-size_bytes // self.range_bytes), MAX_RANGES) * SAMPLED_KEYS_PER_RANGE
        )
        range_names_df = df.selectExpr(
            f"'{FIRST_RANGE}' || hex(coalesce({self.table.key}, '')) AS name"
        )
        sample = sorted(
            name
            for [name] in range_names_df.orderBy(xxhash64("name")).take(sample_size)
        )
        return {FIRST_RANGE, *sample[SAMPLED_KEYS_PER_RANGE::SAMPLED_KEYS_PER_RANGE]}

    def _range_of(self, ranges: Collection[str]) -> Column:
        def build_search_expr(names: list[str]) -> str:
            if len(names) == 1:
                return f"'{names[0]}'"
            lower = names[: len(names) // 2]
            upper = names[len(names) // 2 :]
            boundary = f"string(X'{upper[0].removeprefix(FIRST_RANGE)}')"
            return f"if({self.table.key} >= {boundary}, {build_search_expr(upper)}, {build_search_expr(lower)})"

        return expr(build_search_expr(sorted(ranges)))

    def _numbers(self, *prefixes: str, complete: bool = True) -> list[int]:
        value_lists = (
            storage.list_partition_values(self.spark, self.path, prefix, complete)
            for prefix in prefixes
        )
        return [
            int(value) for partition_values in value_lists for value in partition_values
        ]

    def _next_number(self) -> int:
        return max(self._numbers("version", "merged", complete=False), default=0) + 1
