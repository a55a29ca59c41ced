"""Parquet-backed streaming state: incremental results and the history of processed rows."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, expr, lit

from lakewarden.functions.columns import alias_columns
from lakewarden.lake import safe_join_path
from lakewarden.sources import storage
from lakewarden.sources.sinks import get_batch_path, read_batches, write_batch
from lakewarden.sources.tables import create_single_partition_df
from lakewarden.streaming.runner import Stream


@dataclass(frozen=True)
class IncrementalTable:
    """A stream's result table, stored as one set of changes per micro-batch.

    `merge` maps each value column to the aggregate function that combines its changes; the other
    columns form the key. A batch therefore writes only the keys it changed. The first batch of
    each generation also includes a snapshot of the running totals, so a read never merges more
    than `batches_per_generation` batches.
    """

    schema: str
    merge: Mapping[str, str]
    name: str = "result"
    batches_per_generation: int = 100

    def update(self, stream: Stream, changes: DataFrame, batch_id: int) -> None:
        generation, offset = divmod(batch_id, self.batches_per_generation)
        if generation > 0 and offset == 0:
            previous_df = self._read(changes.sparkSession, stream, generation - 1)
            changes = self._merged(changes.unionByName(previous_df))
        write_batch(changes, self._folder(stream, generation), str(offset))

    def read(self, spark: SparkSession, stream: Stream) -> DataFrame:
        for generation in storage.list_partition_numbers(
            spark, stream.path(self.name), "generation"
        ):
            if storage.is_committed(
                spark, get_batch_path(self._folder(stream, generation), "0")
            ):
                return self._merged(self._read(spark, stream, generation))
        return create_single_partition_df(spark, [], self.schema)

    def _folder(self, stream: Stream, generation: int) -> str:
        return safe_join_path(stream.path(self.name), f"generation={generation}")

    def _read(self, spark: SparkSession, stream: Stream, generation: int) -> DataFrame:
        return read_batches(spark, self._folder(stream, generation), self.schema).drop(
            "batch"
        )

    def _merged(self, changes: DataFrame) -> DataFrame:
        keys = [name for name in changes.columns if name not in self.merge]
        agg_exprs = {
            name: f"{aggregate}({name})" for name, aggregate in self.merge.items()
        }
        return changes.groupBy(*keys).agg(*alias_columns(**agg_exprs))


# The history index maps each event-time slot to the stored batches that contain its rows. A
# compacted batch (`is_gathered`) contains all rows from earlier batches for the slots it covers.
SLOT_DURATION = timedelta(minutes=15)
MAX_BATCHES_PER_SLOT = 3
SLOT_INDEX = IncrementalTable(
    "slot bigint, batch_id bigint, is_gathered boolean, rows bigint",
    {"rows": "max"},
    name="slots",
)


def store_batch_and_read_history(
    stream: Stream,
    batch_df: DataFrame,
    batch_id: int,
    time: str,
    margin: timedelta = timedelta(),
) -> tuple[DataFrame, DataFrame]:
    """Store a batch and return it with at least the earlier rows within `margin` of any of its rows.

    Only stored batches with rows in the affected time slots are read. Once a slot spans
    `MAX_BATCHES_PER_SLOT` batches, its rows are compacted into one. The cost per batch therefore
    doesn't grow with the stream's age, regardless of how much data arrives late.
    """
    spark = batch_df.sparkSession
    path = stream.path("seen")
    seconds = f"timestampdiff(SECOND, TIMESTAMP_NTZ '0001-01-01', {time})"
    slot = expr(f"coalesce({seconds} DIV {SLOT_DURATION.seconds}, -1)")

    def get_batch_name(stored_batch_id: int, is_compacted: bool) -> str:
        return stream.batch(stored_batch_id) + "-gathered" * is_compacted

    def write_slots(df: DataFrame, is_compacted: bool) -> tuple[DataFrame, DataFrame]:
        written_df = write_batch(
            df.sortWithinPartitions("slot"),
            path,
            get_batch_name(batch_id, is_compacted),
        )
        index_columns = alias_columns(
            batch_id=f"{batch_id}L", is_gathered=lit(is_compacted), rows="count(*)"
        )
        return written_df, written_df.groupBy("slot").agg(*index_columns)

    current_df, index_entries = write_slots(
        batch_df.withColumn("slot", slot), is_compacted=False
    )
    history_df = current_df.filter("false")
    if batch_id > 0:
        slot_batches = _find_batches_for_slots(
            spark, stream, index_entries, batch_id, reach=-(-margin // SLOT_DURATION)
        )
        range_aggs = alias_columns(
            first="min(slot)", last="max(slot)", is_spread="bool_or(is_spread)"
        )
        if (
            batches_to_read := slot_batches.groupBy("batch_id", "is_gathered")
            .agg(*range_aggs)
            .collect()
        ):
            batch_paths = (
                get_batch_path(path, get_batch_name(row.batch_id, row.is_gathered))
                for row in batches_to_read
            )
            slot_filters = {
                f"slot BETWEEN {row.first} AND {row.last}" for row in batches_to_read
            }
            unfiltered_df = spark.read.schema(current_df.schema).parquet(*batch_paths)
            history_df = unfiltered_df.filter(
                " OR ".join(sorted(slot_filters))
            ).distinct()
        if any(row.is_spread for row in batches_to_read):
            rows_to_compact = history_df.join(
                slot_batches.filter("is_spread"), "slot", "left_semi"
            )
            index_entries = index_entries.union(
                write_slots(rows_to_compact, is_compacted=True)[1]
            )
    SLOT_INDEX.update(stream, index_entries, batch_id)
    return current_df.drop("slot"), history_df.drop("slot")


def _find_batches_for_slots(
    spark: SparkSession, stream: Stream, slots: DataFrame, batch_id: int, reach: int
) -> DataFrame:
    """Return the earlier batches to read for each slot within `reach` slots of any in `slots`."""
    affected_slots = slots.selectExpr(
        f"explode(sequence(slot - {reach}, slot + {reach})) AS slot"
    )
    slot_window = Window.partitionBy("slot")
    return (
        SLOT_INDEX.read(spark, stream)
        .filter(col("batch_id") < batch_id)
        .join(affected_slots, "slot", "left_semi")
        .withColumn(
            "since", expr("max(if(is_gathered, batch_id, 0))").over(slot_window)
        )
        .filter("batch_id >= since")
        .withColumn("is_spread", count("*").over(slot_window) >= MAX_BATCHES_PER_SLOT)
    )
