"""Exact substring deduplication: remove long strings that occur more than once in a corpus.

Based on Lee et al., "Deduplicating training data makes language models better", 2022. `SuffixIndex`
finds sampled suffixes with a common prefix. This module extends those matches in both directions,
byte by byte, to find the duplicate windows. Window equality never relies on a hash.

A suffix's context is the text around it. Contexts are aligned in a frame with the suffix at a fixed
column, so equal windows start at the same column. Contexts only need to be compared if they match
on the bytes shared by all their windows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    sort_array,
    when,
    xxhash64,
)

from lakewarden.llm.arrays import get_bytes_and_offsets, rebatch_by_group
from lakewarden.llm.rows import pack_row_struct, document_key
from lakewarden.llm.suffix_index import SuffixSampling, SuffixIndex
from lakewarden.operators.joins import lookup
from lakewarden.session import (
    SHUFFLE_CLEANUP_CONF,
    session_settings,
    shuffle_partitions,
)
from lakewarden.sources.storage import materialize, create_scratch_dir

NUM_BATCHES = 4
# Maximum contexts compared as one group. Larger groups are split into `SLICES_PER_SPLIT` slices.
MAX_GROUP_SIZE = 2048
SLICES_PER_SPLIT = 6
CONTEXTS_PER_BATCH = 2**15
# `windows` is the window count. The first window is at document byte `start` and frame column `place`.
CONTEXT_SCHEMA = "document binary, start bigint, place int, windows int, context binary"
SPAN_SCHEMA = "document binary, start bigint, end bigint"


def remove_repeats(
    docs: DataFrame,
    sampling: SuffixSampling = SuffixSampling(),
    batches: int = NUM_BATCHES,
    most_per_group: int = MAX_GROUP_SIZE,
) -> DataFrame:
    """Remove every byte window that occurs more than once in `docs` (`doc_id`, `text`).

    Documents are added to a new index in `batches` parts; the number does not affect the result.
    See `remove_indexed_repeats` for the output columns.
    """
    spark = docs.sparkSession
    index = SuffixIndex(
        spark, create_scratch_dir(spark), shuffle_partitions(spark), sampling
    )
    for batch_id in range(batches):
        index.add(docs.filter(pmod(xxhash64("doc_id"), lit(batches)) == batch_id))
    return remove_indexed_repeats(docs, index, most_per_group)


def remove_indexed_repeats(
    docs: DataFrame, index: SuffixIndex, most_per_group: int = MAX_GROUP_SIZE
) -> DataFrame:
    """Add `removed` and `kept` columns to `docs`, which must be exactly the rows added to `index`.

    Texts are treated as UTF-8 bytes, and null as empty. A byte is removed if it lies in a window of
    `min_length` bytes that also occurs elsewhere, in the same row or another; no copy is retained.
    `removed` lists the maximal spans (`start`, `end`), and `kept` holds the remaining bytes, which
    may split a multi-byte character. Duplicate rows count as separate occurrences. All rows are
    preserved, including those with a null ID, and existing result columns are overwritten.
    """
    keyed_df = docs.select(
        document_key().alias("document"),
        pack_row_struct(docs, replaced=["removed", "kept"]),
    )
    text = coalesce("row.text", lit("")).cast("binary").alias("text")
    suffixes = expr("collect_set(struct(start, windows, lead)) AS suffixes")
    # Materialize this side so Spark can split a join skewed by a heavily duplicated document.
    matches_df = materialize(index.matches().groupBy("document").agg(suffixes))
    contexts_df = (
        keyed_df.select("document", text)
        .join(matches_df, "document")
        .mapInArrow(partial(_extract_contexts, index.sampling), CONTEXT_SCHEMA)
    )
    with session_settings(docs.sparkSession, SHUFFLE_CLEANUP_CONF):
        spans_df = _find_repeated_spans(contexts_df, index.sampling, most_per_group)
        merged_spans_df = materialize(_merge_spans(spans_df))

    @arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, runs: pa.Array) -> pa.Array:
        return pa.array(map(_remove_spans, texts, runs), pa.binary())

    # Only send texts with spans to remove to the Python worker.
    deduplicated_text = coalesce(
        remove_spans_udf(when(col("removed").isNotNull(), text), "removed"), text
    )
    return keyed_df.join(merged_spans_df, "document", "left").select(
        "row.*",
        coalesce("removed", array()).alias("removed"),
        deduplicated_text.alias("kept"),
    )


def _find_repeated_spans(
    contexts_df: DataFrame, sampling: SuffixSampling, most_per_group: int
) -> DataFrame:
    """Return possibly overlapping spans that cover exactly the repeated windows in `contexts_df`."""
    full_span_exprs = [
        "document",
        "start",
        f"start + windows + {sampling.min_length - 1} AS end",
    ]
    span_dfs = []
    candidate_dfs = []
    width = sampling.choices
    while True:
        sliced_df = _slice_contexts(contexts_df, sampling, width)
        marked_df = materialize(
            sliced_df.mapInArrow(
                _mark_duplicate_contexts,
                f"{CONTEXT_SCHEMA}, group bigint, has_copy boolean",
            )
        )
        span_dfs.append(marked_df.filter("has_copy").selectExpr(*full_span_exprs))
        distinct_df = marked_df.filter("group IS NOT NULL").drop("has_copy")
        group_sizes_df = distinct_df.groupBy("group").count()
        skewed_groups_df = materialize(
            group_sizes_df.filter(col("count") > most_per_group).select("group")
        )
        join_skewed_groups = partial(
            lookup, distinct_df, skewed_groups_df, ["group"], ["document", "start"]
        )
        candidate_dfs.append(join_skewed_groups("left_anti"))
        if skewed_groups_df.isEmpty():
            break
        contexts_df = join_skewed_groups("left_semi")
        if width == 1:
            # Each context is now a single window, so counting is enough to find duplicates.
            counts_df = contexts_df.groupBy("context").count().filter("count > 1")
            duplicates_df = lookup(
                contexts_df, counts_df, ["context"], ["document", "start"], "left_semi"
            )
            span_dfs.append(duplicates_df.selectExpr(*full_span_exprs))
            break
        width = -(-width // SLICES_PER_SPLIT)
    matched_spans_df = (
        reduce(DataFrame.union, candidate_dfs)
        .repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(partial(_compare_contexts, sampling), SPAN_SCHEMA)
    )
    return reduce(DataFrame.union, span_dfs, matched_spans_df)


def _slice_contexts(
    contexts_df: DataFrame, sampling: SuffixSampling, width: int
) -> DataFrame:
    """Split contexts every `width` columns. `group` hashes the bytes a slice's windows share."""
    window_length = sampling.min_length
    return (
        contexts_df.selectExpr(
            "*",
            f"explode(sequence(place - place % {width}, place + windows - 1, {width})) AS low",
        )
        .selectExpr(
            "*",
            f"least(low + {width}, {sampling.choices}) - 1 AS high",
            "greatest(low, place) AS first",
            f"least(low + {width}, place + windows) - greatest(low, place) AS count",
        )
        .selectExpr(
            "document",
            "start + first - place AS start",
            "first AS place",
            "count AS windows",
            f"substr(context, first - place + 1, count + {window_length - 1}) AS context",
            f"xxhash64(low, substr(context, high - place + 1, low + {window_length} - high)) AS group",
        )
    )


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    """Return (`document`, `removed`) with spans sorted and overlapping or adjacent ones merged."""

    @arrow_udf("array<struct<start: bigint, end: bigint>>")
    def merge_intervals(starts: pa.Array, ends: pa.Array) -> pa.Array:
        offsets = starts.offsets.to_numpy() - starts.offsets[0].as_py()
        starts = starts.flatten().to_numpy()
        ends = ends.flatten().to_numpy()
        # Starts and ends are sorted independently: a new span begins once all earlier ones end.
        is_boundary = np.concatenate([[True], starts[1:] > ends[:-1], [True]])
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        spans = pa.StructArray.from_arrays(
            [starts[boundaries[:-1]], ends[boundaries[1:] - 1]], ["start", "end"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(boundaries, offsets).astype(np.int32), spans
        )

    sorted_endpoints = (
        sort_array(collect_list(name)).alias(name) for name in ("start", "end")
    )
    per_document_df = spans_df.groupBy("document").agg(*sorted_endpoints)
    return per_document_df.select(
        "document", merge_intervals("start", "end").alias("removed")
    )


def _extract_contexts(
    sampling: SuffixSampling, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = get_bytes_and_offsets(batch["text"])
        all_suffixes, view = batch["suffixes"].flatten(), memoryview(data)
        all_row_indices = pc.list_parent_indices(batch["suffixes"]).to_numpy()
        for chunk_start in range(0, len(all_suffixes), CONTEXTS_PER_BATCH):
            row_indices = all_row_indices[
                chunk_start : chunk_start + CONTEXTS_PER_BATCH
            ]
            suffixes = all_suffixes.slice(chunk_start, CONTEXTS_PER_BATCH)
            starts, window_counts, suffix_offsets = (
                values.to_numpy() for values in suffixes.flatten()
            )
            buffer_starts = offsets[row_indices] + starts
            buffer_ends = buffer_starts + window_counts + sampling.min_length - 1
            contexts = [
                bytes(view[slice(*span)])
                for span in zip(buffer_starts.tolist(), buffer_ends.tolist())
            ]
            yield pa.record_batch(
                {
                    "document": batch["document"].take(row_indices),
                    "start": starts,
                    "place": sampling.choices - 1 - suffix_offsets,
                    "windows": window_counts,
                    "context": pa.array(contexts, pa.binary()),
                }
            )


def _mark_duplicate_contexts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Flag duplicate contexts per batch before the shuffle. Only the first copy keeps its group."""
    for batch in batches:
        context_ids = batch["context"].dictionary_encode().indices.to_numpy()
        _, first_indices, counts = np.unique(
            context_ids, return_index=True, return_counts=True
        )
        is_first = pa.array(first_indices[context_ids] == np.arange(len(context_ids)))
        columns = dict(zip(batch.schema.names, batch.columns))
        masked_columns = {
            name: pc.if_else(is_first, batch[name], None)
            for name in ("context", "group")
        }
        yield pa.record_batch(
            columns | masked_columns | {"has_copy": counts[context_ids] > 1}
        )


def _compare_contexts(
    sampling: SuffixSampling, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of consecutive windows that occur in at least two contexts.

    Contexts are sorted by their suffix, and again by the reversed text before it. Two windows at
    the same column are equal if the longest common prefix (LCP) is long enough in both orders.
    """
    window_length = sampling.min_length
    suffix_column = sampling.choices - 1
    for batch in rebatch_by_group(batches, ["group"]):
        starts, start_columns, window_counts = (
            batch[name].to_numpy() for name in ("start", "place", "windows")
        )
        columns = np.arange(suffix_column + window_length, dtype=np.int32)
        end_columns = start_columns + window_counts
        frames = np.zeros((len(batch), len(columns)), np.uint8)
        in_context = (columns >= start_columns[:, None]) & (
            columns < end_columns[:, None] + window_length - 1
        )
        frames[in_context] = get_bytes_and_offsets(batch["context"])[0]
        left_ranks, left_lcp = _sort_rows(frames[:, suffix_column - 1 :: -1])
        right_ranks, right_lcp = _sort_rows(frames[:, suffix_column:])

        is_repeated = np.zeros((len(batch), sampling.choices + 2), np.int8)
        for column in range(sampling.choices):
            rows = np.flatnonzero((start_columns <= column) & (column < end_columns))
            left_length = suffix_column - column
            left_ids = np.cumsum(left_lcp < left_length)[left_ranks[rows]]
            right_ids = np.cumsum(right_lcp < window_length - left_length)[
                right_ranks[rows]
            ]
            window_keys = left_ids << 32 | right_ids
            _, key_indices, counts = np.unique(
                window_keys, return_inverse=True, return_counts=True
            )
            is_repeated[rows, column + 1] = counts[key_indices] > 1
        rows, boundaries = np.nonzero(np.diff(is_repeated, axis=1))
        positions = starts[rows] - start_columns[rows] + boundaries
        yield pa.record_batch(
            {
                "document": batch["document"].take(rows[::2]),
                "start": positions[::2],
                "end": positions[1::2] + window_length - 1,
            }
        )


def _sort_rows(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's sort rank and, per rank, its common prefix length with the previous one."""
    num_rows, width = strings.shape
    order = np.argsort(np.ascontiguousarray(strings).view(f"S{width}").ravel())
    sorted_rows = strings[order]
    is_mismatch = np.ones((num_rows, width + 1), bool)
    np.not_equal(sorted_rows[1:], sorted_rows[:-1], out=is_mismatch[1:, :-1])
    return np.argsort(order), is_mismatch.argmax(axis=1)


def _remove_spans(text: pa.Scalar, runs: pa.Scalar) -> bytes | None:
    if not text.is_valid:
        return None
    data = text.as_py()
    boundaries = [
        0,
        *(offset for span in runs.as_py() for offset in (span["start"], span["end"])),
        len(data),
    ]
    return b"".join(
        data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
