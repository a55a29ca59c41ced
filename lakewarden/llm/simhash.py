"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

Charikar, "Similarity estimation techniques from rounding algorithms", 2002; Manku, Jain and Das
Sarma, "Detecting near-duplicates for web crawling", 2007.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, explode, expr, map_from_arrays

from lakewarden.llm.arrays import find_run_starts, rebatch_by_group
from lakewarden.llm.rows import (
    pack_row_struct,
    document_key,
    union_trees,
    assign_component_ids,
    text_or_empty,
)
from lakewarden.operators.joins import lookup
from lakewarden.session import repartition_small_scan
from lakewarden.sources.storage import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
# Initial bucket keys combine any three of `max_distance` + 3 blocks: about 32 bits, which keeps
# random collisions rare among billions of fingerprints.
BLOCKS_PER_KEY = 3
MAX_BUCKET_SIZE = 512
SHINGLES_PER_STEP = 2**16


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of a non-null text as a signed 64-bit integer.

    Text is split on ASCII whitespace, with A-Z lowercased. Each shingle of `shingle_words` words,
    joined by spaces, is hashed with XXH64; a shorter text forms one shingle. A bit is set if it is
    set in more than half of the hashes, so a text without words has fingerprint 0.
    """

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash(text.cast("binary"))


def link_similar_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as the set of all similar pairs.

    The `fingerprint` values must be distinct. When split into blocks, fingerprints within Hamming
    distance `max_distance` differ in at most that many blocks. They therefore share a bucket, keyed
    by the bits under a mask of whole blocks, where the distance is verified. Buckets larger than
    `max_bucket_size` are split again by the same rule on the bits outside their mask, so no similar
    pair is missed and no task is overloaded.
    """
    if not 0 <= max_distance < max_bucket_size.bit_length():
        raise ValueError("A bucket must be able to hold 2 ** max_distance fingerprints")
    entries = fingerprints.select(
        "fingerprint",
        explode(_refine_masks(0, max_distance, BLOCKS_PER_KEY)).alias("mask"),
    )
    final_buckets = []
    while True:
        keyed = entries.selectExpr("fingerprint", "mask", "fingerprint & mask AS bits")
        bucket_counts = materialize(
            keyed.groupBy("mask", "bits").count().filter("count > 1")
        )
        candidates = materialize(
            lookup(keyed, bucket_counts, ["mask", "bits"], ["fingerprint"], "inner")
        )
        is_oversized = col("count") > max_bucket_size
        final_buckets.append(candidates.filter(~is_oversized).drop("count"))
        masks = [
            mask
            for [mask] in bucket_counts.filter(is_oversized)
            .select("mask")
            .distinct()
            .collect()
        ]
        if not masks:
            break
        refined_masks = map_from_arrays(
            _masks_literal(masks),
            array(*(_refine_masks(mask, max_distance, 1) for mask in masks)),
        )
        entries = (
            candidates.filter(is_oversized)
            .select("fingerprint", explode(refined_masks[col("mask")]).alias("mask"))
            .distinct()
        )
    return (
        reduce(DataFrame.union, final_buckets)
        .repartition("mask", "bits")
        .sortWithinPartitions("mask", "bits")
        .mapInArrow(
            partial(_verify_buckets, max_distance=max_distance), "a bigint, b bigint"
        )
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return (`doc_id`, `fingerprint`, `component_id`) for each row of `docs`.

    Documents within Hamming distance `max_distance` are connected. `component_id` is the smallest
    `doc_id` in the connected component, or null if all its IDs are null. Null and blank texts have
    fingerprint 0 and are matched normally. Duplicate rows are preserved; other columns are ignored.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance)
    return grouped.selectExpr(
        "doc_id", "fingerprint", "component_id.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group found by `find_near_duplicates`.

    The row with the smallest `doc_id` is kept, with nulls ordered last.
    """
    canonical_keys = (
        _assign_duplicate_groups(docs, shingle_words, max_distance)
        .filter("document = component_id.document")
        .select("document")
    )
    return (
        docs.select(document_key().alias("document"), pack_row_struct(docs))
        .dropDuplicates(["document"])
        .join(materialize(canonical_keys), "document", "left_semi")
        .select("row.*")
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's fingerprint and key, plus the ID and key of its group's canonical row."""
    fingerprints = materialize(
        repartition_small_scan(docs).select(
            "doc_id",
            document_key().alias("document"),
            fingerprint(text_or_empty(), shingle_words).alias("fingerprint"),
        )
    )
    # Collapse identical fingerprints into one node before comparing them.
    first_id_expr = (
        "min(struct(doc_id IS NULL AS has_no_id, doc_id, document)) AS first_id"
    )
    nodes = materialize(fingerprints.groupBy("fingerprint").agg(expr(first_id_expr)))
    components = assign_component_ids(
        nodes.withColumnRenamed("fingerprint", "node"),
        link_similar_fingerprints(nodes, max_distance),
    )
    return lookup(
        fingerprints,
        components.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
        ["document"],
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, SHINGLES_PER_STEP):
        shifted = (
            words[start + k : start + k + SHINGLES_PER_STEP] for k in range(width)
        )
        digests = b"".join(
            map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(SEED))
        )
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def _refine_masks(mask: int, max_distance: int, blocks_per_key: int) -> Column:
    """Return extensions of `mask` such that similar pairs matching under it match at least one."""
    free_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    num_blocks = max_distance + blocks_per_key
    blocks = [sum(free_bits[start::num_blocks]) for start in range(num_blocks)]
    return _masks_literal(
        [mask | sum(key_blocks) for key_blocks in combinations(blocks, blocks_per_key)]
    )


def _masks_literal(masks: list[int]) -> Column:
    return expr(
        f"array({', '.join(f'{(mask + 2**63) % 2**64 - 2**63}L' for mask in masks)})"
    )


def _verify_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare fingerprints within each bucket and link each to the smallest in its component."""
    for batch in rebatch_by_group(batches, ["mask", "bits"]):
        fingerprints = batch["fingerprint"].to_numpy()
        nodes, node_indices = np.unique(fingerprints, return_inverse=True)
        offsets = np.append(
            find_run_starts(batch["mask"].to_numpy(), batch["bits"].to_numpy()),
            len(batch),
        )
        bucket_ends = np.repeat(offsets[1:], np.diff(offsets))
        root = np.arange(len(nodes))
        left = np.arange(len(batch))
        gap = 1
        while len(left := left[left + gap < bucket_ends[left]]):
            distance = np.bitwise_count(
                (fingerprints[left] ^ fingerprints[left + gap]).view(np.uint64)
            )
            matches = left[distance <= max_distance]
            root = union_trees(root, node_indices[matches], node_indices[matches + gap])
            gap += 1
        has_parent = root != np.arange(len(nodes))
        yield pa.record_batch({"a": nodes[root[has_parent]], "b": nodes[has_parent]})
