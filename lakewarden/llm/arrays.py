"""NumPy views of Arrow text columns and helpers for vectorized batch processing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and n + 1 offsets of a non-null string or binary array."""
    is_large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(
        texts.type
    )
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64 if is_large else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int
) -> Iterator[tuple[int, pa.Array]]:
    """Yield (start row, slice) pairs of about `chunk_bytes` bytes, without splitting any text."""
    if len(texts):
        end_offsets = get_bytes_and_offsets(texts)[1][1:]
        chunk_starts = find_run_starts(end_offsets // chunk_bytes).tolist()
        for start, end in zip(chunk_starts, [*chunk_starts[1:], len(texts)]):
            yield start, texts.slice(start, end - start)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for values in columns:
        is_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert n consecutive run lengths to n + 1 offsets."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the half-open ranges ``[starts[i], starts[i] + counts[i])``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by numeric `keys` so that no group spans multiple batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            combined = pa.concat_batches([*pending, batch])
            last_group_start = find_run_starts(
                *(combined[key].to_numpy() for key in keys)
            )[-1]
            if last_group_start:
                yield combined.slice(0, last_group_start)
            pending = [combined.slice(last_group_start)]
    yield from pending
