"""A many-to-one join that handles data skew by salting hot keys."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakewarden.operators.skew import estimate_frequent_keys, key_hash_in
from lakewarden.session import estimated_bytes, shuffle_partitions

# Hot keys are split into slices of at most 1 / SLICES_PER_PARTITION of an average partition.
SLICES_PER_PARTITION = 8
STREAM_SALTS = 32
SALT_COLUMN = "_salt"


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to `table`, which must be unique on `keys`. Right and full joins are unsupported.

    If `table` is within the session's broadcast threshold, Spark is left to broadcast it.
    Otherwise, hot keys are salted with a hash of the `spread_by` columns, and only their `table`
    rows are replicated. AQE skew handling alone is not enough: it cannot split a join with an
    aggregate on one side, and it is disabled in stateful streaming queries.

    Detecting hot keys takes an extra scan of the join keys. If `rows` is expensive to compute, pass
    a cheaper DataFrame with the same keys as `keys_from`.
    """
    if fits_broadcast(table):
        return rows.join(table, list(keys), how)

    # A stream's hot keys are not known in advance, so all its keys are salted.
    keys_df = rows if keys_from is None else keys_from
    num_salts = STREAM_SALTS if keys_df.isStreaming else _salts_per_key(keys_df, keys)
    salt_expr = f"pmod(hash({', '.join(spread_by)}), {num_salts})"
    all_salts_expr = f"explode(sequence(0, {num_salts} - 1))"
    return (
        rows.withColumn(SALT_COLUMN, expr(salt_expr))
        .join(
            table.withColumn(SALT_COLUMN, expr(all_salts_expr)),
            [*keys, SALT_COLUMN],
            how,
        )
        .drop(SALT_COLUMN)
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Whether the estimated size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(table) <= threshold


def _salts_per_key(rows: DataFrame, keys: Sequence[str]) -> str:
    """Build a SQL expression for a key's salt count, a power of two that grows with frequency."""
    row_count, key_counts = estimate_frequent_keys(rows, keys)
    num_slices = SLICES_PER_PARTITION * shuffle_partitions(rows.sparkSession)
    hashes_by_num_salts = defaultdict(list)
    for key_hash, count in key_counts.items():
        if count * num_slices > row_count:
            hashes_by_num_salts[
                2 ** (count * num_slices // row_count).bit_length()
            ].append(key_hash)
    cases = " ".join(
        f"WHEN {key_hash_in(keys, hashes)} THEN {num_salts}"
        for num_salts, hashes in hashes_by_num_salts.items()
    )
    return f"CASE {cases} ELSE 1 END" if cases else "1"
