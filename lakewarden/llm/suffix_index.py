"""A log-structured index of sparse suffix arrays over a corpus ingested in batches.

Each batch gets its own suffix array, is merge-joined against the existing levels, and becomes a
new level. Two levels with the same number of batches are merged into one (Bentley and Saxe,
"Decomposable searching problems", 1980), so both the number of levels and the rewrites per suffix
are at most log2(batches). Levels are Parquet tables with identical bucketing and sort order, so
only the new batch is shuffled.

A full suffix array is many times larger than its text, so suffixes are sampled by content
(Grabowski and Raniszewski, "Sampled suffix array with minimizers", 2017). Each window of
`min_length` bytes is represented by its minimizer: the suffix whose first `depth` bytes have the
lowest hash. Identical windows have identical minimizers, so every repeated window appears as two
indexed suffixes with the same `prefix`.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, lag, lead, lit

from lakewarden.lake import safe_join_path
from lakewarden.llm.arrays import concat_ranges, find_run_starts, get_bytes_and_offsets
from lakewarden.llm.rows import document_key, text_or_empty
from lakewarden.session import (
    SHUFFLE_CLEANUP_CONF,
    session_settings,
    repartition_small_scan,
)
from lakewarden.sources.storage import is_committed, archive_existing_output
from lakewarden.sources.tables import create_single_partition_df

WINDOWS_PER_STEP = 2**16
SUFFIXES_PER_SORT = 2**18
# A suffix is the minimizer of `windows` consecutive windows in its document, the first of which
# begins at byte `start`. `lead` is the suffix's byte offset within that first window.
SUFFIX_SCHEMA = "document binary, start bigint, windows int, lead int"
LEVEL_SCHEMA = f"prefix binary, suffix struct<{SUFFIX_SCHEMA}>"
BATCH_SCHEMA = f"{LEVEL_SCHEMA}, is_new boolean, is_matched boolean, earlier struct<{SUFFIX_SCHEMA}>"
# Lets sort-merge joins reuse the sort order in which the levels were written.
MERGE_CONF = SHUFFLE_CLEANUP_CONF | {
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true"
}


@dataclass(frozen=True)
class SuffixSampling:
    """Settings for finding `min_length`-byte repeats via suffixes sorted by `depth`-byte prefix."""

    min_length: int = 200
    depth: int = 32

    def __post_init__(self) -> None:
        if not 0 < self.depth < self.min_length:
            raise ValueError(
                "The depth must lie between 0 and the least length of a repeat"
            )

    @property
    def choices(self) -> int:
        """The number of candidate suffixes per window."""
        return self.min_length - self.depth + 1


class SuffixIndex:
    """A suffix index persisted in `folder`, which later applications can reopen to add batches.

    Supports one writer at a time. Merged levels are left in place for the storage layer to expire.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        num_buckets: int,
        sampling: SuffixSampling = SuffixSampling(),
    ) -> None:
        self.sampling = sampling
        self._spark = spark
        self._buckets = num_buckets
        # Encode the layout in the path so that incompatible tables are never merged.
        self._folder = safe_join_path(
            folder, f"{sampling.min_length}-{sampling.depth}-{num_buckets}"
        )
        self.batches = 0
        while is_committed(spark, self._path(self.batches, 1)):
            self.batches += 1

    @property
    def levels(self) -> list[tuple[int, int]]:
        """The (first batch, batch count) of each level, one per set bit of `batches`."""
        sizes = [
            2**bit
            for bit in range(self.batches.bit_length())
            if self.batches >> bit & 1
        ]
        return [
            (self.batches - self.batches % (2 * size), size) for size in reversed(sizes)
        ]

    def add(self, docs: DataFrame) -> None:
        """Index the batch `docs` (`doc_id`, `text`) and record its matches with all indexed text.

        Levels store one suffix per distinct prefix, so they have no hot keys. Compaction is lazy:
        equal-sized levels left by the previous batch are merged first.
        """
        texts = repartition_small_scan(docs).select(
            document_key().alias("document"),
            text_or_empty().cast("binary").alias("text"),
        )
        # Sort so that a retried task marks the same suffixes as duplicates.
        suffixes = texts.sortWithinPartitions("document").mapInArrow(
            partial(_build_suffix_array, self.sampling),
            f"prefix binary, {SUFFIX_SCHEMA}, is_copy boolean, has_copy boolean",
        )
        # Duplicate prefixes within a task are already matched. Salt them to avoid bucket skew.
        salted_prefix = (
            "if(is_copy, prefix || unhex(hex(hash(document, start))), prefix) AS prefix"
        )
        incoming = suffixes.selectExpr(
            salted_prefix,
            "struct(document, start, windows, lead) AS suffix",
            "is_copy",
            "has_copy",
        ).repartition(self._buckets, "prefix")
        prefix_window = Window.partitionBy("prefix").orderBy("prefix")
        incoming = incoming.withColumns(
            {
                "is_first": lag("is_copy").over(prefix_window).isNull()
                & ~col("is_copy"),
                "has_copy": lead("is_copy").over(prefix_window).isNotNull()
                | col("has_copy"),
                "earlier": lit(None).cast(f"struct<{SUFFIX_SCHEMA}>"),
            }
        )
        for level in self.levels:
            indexed = self._level(*level).toDF("prefix", "indexed").hint("merge")
            joined = incoming.join(indexed, "prefix", "left")
            incoming = joined.withColumn(
                "earlier", coalesce("earlier", "indexed")
            ).drop("indexed")
        is_new = "(is_first AND earlier IS NULL)"
        batch = incoming.selectExpr(
            "prefix",
            "suffix",
            f"{is_new} AS is_new",
            f"has_copy OR NOT {is_new} AS is_matched",
            "if(is_first, earlier, NULL) AS earlier",
        )
        self._write(batch, self._path(self.batches, 1))
        self.batches += 1

    def matches(self) -> DataFrame:
        """Return at least one `SUFFIX_SCHEMA` row per suffix sharing its prefix with another."""
        if not self.batches:
            return create_single_partition_df(self._spark, [], SUFFIX_SCHEMA)
        paths = (self._path(batch_id, 1) for batch_id in range(self.batches))
        matched = (
            self._spark.read.schema(BATCH_SCHEMA).parquet(*paths).filter("is_matched")
        )
        return matched.selectExpr("inline(array_compact(array(suffix, earlier)))")

    def _level(self, first_batch: int, size: int) -> DataFrame:
        """Read the level of `size` batches from `first_batch`, merging its halves if needed."""
        path = self._path(first_batch, size)
        if size == 1:
            return (
                self._read(path, BATCH_SCHEMA)
                .filter("is_new")
                .select("prefix", "suffix")
            )
        if not is_committed(self._spark, path):
            older = self._level(first_batch, size // 2).toDF("prefix", "older")
            newer = self._level(first_batch + size // 2, size // 2).toDF(
                "prefix", "newer"
            )
            merged = older.hint("merge").join(newer, "prefix", "full")
            self._write(
                merged.selectExpr("prefix", "coalesce(older, newer) AS suffix"), path
            )
        return self._read(path, LEVEL_SCHEMA)

    def _path(self, first_batch: int, size: int) -> str:
        return safe_join_path(
            self._folder, f"batches-{first_batch}-{first_batch + size - 1}"
        )

    def _write(self, df: DataFrame, path: str) -> None:
        archive_existing_output(self._spark, path)
        writer = df.write.bucketBy(self._buckets, "prefix").sortBy("prefix")
        with self._table_name() as name, session_settings(self._spark, MERGE_CONF):
            writer.saveAsTable(name, "parquet", path=path, compression="zstd")

    def _read(self, path: str, schema: str) -> DataFrame:
        with self._table_name() as name:
            location = path.replace("\\", "\\\\").replace("'", "\\'")
            self._spark.sql(
                f"CREATE TABLE {name} ({schema}) USING parquet CLUSTERED BY (prefix) "
                f"SORTED BY (prefix) INTO {self._buckets} BUCKETS LOCATION '{location}'"
            )
            return self._spark.table(name)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark stores bucketing metadata only in its catalog. Dropping an external table keeps its
        files.
        """
        name = f"suffixes_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")


def _build_suffix_array(
    sampling: SuffixSampling, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build a partition's suffix array in chunks, flagging duplicate prefixes within each chunk."""
    for batch in batches:
        data, offsets = get_bytes_and_offsets(batch["text"])
        for starts, window_counts, positions in _sample_suffixes(
            sampling, data, offsets
        ):
            prefixes = sliding_window_view(data, sampling.depth)[positions]
            prefixes = prefixes.view(f"S{sampling.depth}").ravel()
            order = np.argsort(prefixes, kind="stable")
            prefixes, starts = prefixes[order], starts[order]
            is_duplicate = np.concatenate(
                [[False], prefixes[1:] == prefixes[:-1], [False]]
            )
            text_indices = np.searchsorted(offsets, starts, side="right") - 1
            fixed_width = pa.Array.from_buffers(
                pa.binary(sampling.depth), len(order), [None, pa.py_buffer(prefixes)]
            )
            yield pa.record_batch(
                {
                    "prefix": fixed_width.cast(pa.binary()),
                    "document": batch["document"].take(text_indices),
                    "start": starts - offsets[text_indices],
                    "windows": window_counts[order].astype(np.int32),
                    "lead": (positions[order] - starts).astype(np.int32),
                    "is_copy": is_duplicate[:-1],
                    "has_copy": is_duplicate[1:],
                }
            )


def _sample_suffixes(
    sampling: SuffixSampling, data: np.ndarray, offsets: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the start, length and suffix position of each run of windows sharing a minimizer."""
    window_size, pending = sampling.min_length, []
    num_windows = len(data) - window_size + 1
    for chunk_start in range(0, num_windows, WINDOWS_PER_STEP):
        chunk = data[chunk_start : chunk_start + WINDOWS_PER_STEP + window_size - 1]
        hashes = _rolling_reduce(chunk.astype(np.uint32), sampling.depth, _hash_pair)
        sort_keys = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
        minimizers = _rolling_reduce(sort_keys, sampling.choices, np.minimum) & (
            2**31 - 1
        )
        # Exclude windows that span a boundary between texts.
        boundaries = (
            offsets[
                slice(
                    *np.searchsorted(
                        offsets, [chunk_start + 1, chunk_start + len(chunk)]
                    )
                )
            ]
            - chunk_start
        )
        invalid_starts = np.maximum(boundaries - window_size + 1, 0)
        minimizers[
            concat_ranges(
                invalid_starts, np.minimum(boundaries, len(minimizers)) - invalid_starts
            )
        ] = -1
        starts = find_run_starts(minimizers)
        window_counts = np.diff(starts, append=len(minimizers))
        runs = np.stack(
            [chunk_start + starts, window_counts, chunk_start + minimizers[starts]]
        )
        pending.append(runs[:, minimizers[starts] >= 0])
        num_pending = sum(part.shape[1] for part in pending)
        if num_pending >= SUFFIXES_PER_SORT or (
            num_pending and chunk_start + WINDOWS_PER_STEP >= num_windows
        ):
            yield np.concatenate(pending, axis=1)
            pending = []


def _rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of `width` values by repeatedly doubling the covered span."""
    steps = [
        min(2**power, width - 2**power) for power in range((width - 1).bit_length())
    ]
    return reduce(lambda acc, step: combine(acc[:-step], acc[step:]), steps, values)


def _hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * np.uint32(0x9E3779B1) + right
    mixed ^= mixed >> np.uint32(15)
    mixed *= np.uint32(0x85EBCA6B)
    return mixed
