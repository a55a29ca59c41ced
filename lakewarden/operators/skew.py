"""Hot key detection for skewed tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from lakewarden.operators.sketches import approx_top_values

MAX_HOT_KEYS = 1000


def key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"


def estimate_frequent_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[int, dict[int, int]]:
    """Return the total row count and estimated counts of the most frequent keys, by `key_hash`.

    Scans the key columns once with a fixed-size sketch. The estimates only affect how work is
    distributed, never the results.
    """
    top_keys_df = approx_top_values(
        df, [key_hash(keys)], MAX_HOT_KEYS, 3 * MAX_HOT_KEYS
    )
    [[_, row_count, key_counts]] = top_keys_df.collect()
    return row_count, dict(key_counts)


def key_hash_in(keys: Sequence[str], hashes: Iterable[int]) -> str:
    return f"{key_hash(keys)} IN ({', '.join(f'{value}L' for value in hashes)})"
