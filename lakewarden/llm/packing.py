"""Best-fit packing of documents into training sequences, planned from a length histogram.

Best-fit decreasing (Ding et al., "Fewer truncations improve language modeling", 2024) treats pieces
of equal length as interchangeable, so it can run on their counts (Krell et al., "Efficient sequence
packing without cross-contamination", 2021). The plan's size depends only on the sequence length,
and the packing is as efficient as a single-machine run over every piece in the corpus.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, expr, when
from pyspark.sql.pandas.types import from_arrow_schema

from lakewarden.llm.arrays import get_bytes_and_offsets
from lakewarden.llm.rows import pack_row_struct, rank_within, text_or_empty
from lakewarden.llm.tokens import Encoder, read_vocabulary
from lakewarden.session import repartition_small_scan
from lakewarden.sources.storage import materialize
from lakewarden.sources.tables import create_single_partition_df

SEQUENCE_LENGTH = 2048
PIECES_PER_BATCH = 1000
PIECE_ARROW_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


class SlotRange(NamedTuple):
    """Slot assignment for the pieces of `length` with ranks in [`first_rank`, `end_rank`).

    Consecutive sequences each receive `per_sequence` pieces, placed contiguously from `first_offset`.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def tokenize_into_pieces(
    docs: DataFrame,
    vocabulary_path: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each text into pieces (`doc_id`, `piece`, `start`, `length`, `ids`).

    `eos_token_id` is appended to every document, so a null or empty text yields only that token.
    Only documents longer than a sequence are split: the first piece holds the remainder and the
    rest are full length. `start` is the piece's token offset in the document, and `ids` holds
    little-endian uint32 token IDs. Every row produces pieces, including duplicates and rows with a
    null ID. Other columns are ignored.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        read_vocabulary(vocabulary_path)
    )
    eos = np.array([eos_token_id], np.uint32)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, pieces = None, []
        for batch in batches:
            encoder = encoder or Encoder(vocabulary.value)
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
            ):
                ids = np.concatenate([ids, eos]).astype("<u4", copy=False)
                start = 0
                stops = range(
                    (len(ids) - 1) % sequence_length + 1, len(ids) + 1, sequence_length
                )
                for index, stop in enumerate(stops):
                    pieces.append(
                        (doc_id, index, start, stop - start, ids[start:stop].tobytes())
                    )
                    start = stop
                if len(pieces) >= PIECES_PER_BATCH:
                    yield pa.record_batch(list(zip(*pieces)), schema=PIECE_ARROW_SCHEMA)
                    pieces = []
        if pieces:
            yield pa.record_batch(list(zip(*pieces)), schema=PIECE_ARROW_SCHEMA)

    texts_df = repartition_small_scan(docs).select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    return texts_df.mapInArrow(tokenize_batches, from_arrow_schema(PIECE_ARROW_SCHEMA))


def plan_slots(
    length_counts: Mapping[int, int], sequence_length: int
) -> list[SlotRange]:
    """Plan a best-fit decreasing packing of `length_counts[length]` pieces of each length.

    Identically filled sequences form one run. Each length splits at most one run, into three, so
    the number of runs is bounded by twice `sequence_length` regardless of the counts.
    """
    # (free tokens, first sequence, sequence count), fullest first. The last run is still unused.
    runs = [(sequence_length, 0, sum(length_counts.values()))]
    plan = []
    for length in sorted(length_counts, reverse=True):
        rank = 0
        while num_remaining := length_counts[length] - rank:
            free_tokens, first_sequence, num_sequences = runs.pop(
                bisect_left(runs, (length,))
            )
            per_sequence = min(free_tokens // length, num_remaining)
            num_filled = min(num_sequences, num_remaining // per_sequence)
            end_rank = rank + num_filled * per_sequence
            plan.append(
                SlotRange(
                    length,
                    rank,
                    end_rank,
                    first_sequence,
                    per_sequence,
                    sequence_length - free_tokens,
                )
            )
            rank = end_rank
            insort(
                runs, (free_tokens - per_sequence * length, first_sequence, num_filled)
            )
            if num_filled < num_sequences:
                insort(
                    runs,
                    (
                        free_tokens,
                        first_sequence + num_filled,
                        num_sequences - num_filled,
                    ),
                )
    return plan


def pack_pieces(
    pieces_df: DataFrame, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Assign each piece (`doc_id`, `piece`, `length`, ...) a `sequence_id` and an `offset` in it.

    Sequences are numbered from 0 and filled without gaps. Pieces of equal length are assigned in a
    deterministic pseudo-random order, and each duplicate row gets its own slot. Existing result
    columns are overwritten and other columns are preserved. Empty input returns no rows. Raises
    `ValueError` if a length is null or outside 1 to `sequence_length`.
    """
    materialized_df = materialize(
        pieces_df.select(
            col("length").cast("bigint"),
            "doc_id",
            "piece",
            pack_row_struct(pieces_df, replaced=["sequence_id", "offset"]),
        )
    )
    valid_length = when(col("length").between(1, sequence_length), col("length"))
    length_counts = dict(materialized_df.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces do not have 1 to {sequence_length} tokens"
        )
    plan_df = create_single_partition_df(
        pieces_df.sparkSession,
        [slots._asdict() for slots in plan_slots(length_counts, sequence_length)],
        ", ".join(f"{name} bigint" for name in SlotRange._fields),
    )
    return (
        rank_within(materialized_df, "length", ["doc_id", "piece"], "rank")
        .join(broadcast(plan_df), "length")
        .where("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces into sequences (`sequence_id`, `input_ids`, `doc_ids`, `offsets`).

    `offsets` gives the start of each entry in `doc_ids`, for masking attention between documents.
    """

    @arrow_udf("array<int>")
    def unpack_token_ids(ids: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(ids)
        return pa.ListArray.from_arrays(
            (offsets // 4).astype(np.int32), data.view("<i4")
        )

    return (
        packed_df.groupBy("sequence_id")
        .agg(expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"))
        .select(
            "sequence_id",
            unpack_token_ids(expr("reduce(pieces.ids, X'', (a, b) -> a || b)")).alias(
                "input_ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
