"""Exact near-duplicate detection for embeddings, using tiled 8-bit matrix multiplication.

Distinct vectors are hash-partitioned into tiles and quantised to one byte per component. Every pair
of quantised tiles is multiplied, and each vector's quantisation error gives an upper bound on the
true cosine similarity. Full vectors are fetched only for candidate pairs that might reach the
threshold, and only those pairs are verified in double precision. There are no false negatives, but
the cost is quadratic in the number of distinct vectors, spread evenly over tasks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    count,
    explode,
    expr,
    greatest,
    least,
    monotonically_increasing_id,
    size,
)

from lakewarden.llm.rows import union_trees, assign_component_ids
from lakewarden.operators.joins import lookup
from lakewarden.session import shuffle_partitions
from lakewarden.sources.storage import materialize

COSINE_THRESHOLD = 0.95
# Approximate limits on the vectors and total components per tile. The tighter limit applies.
TILE_ROWS = 8192
TILE_COMPONENTS = 2**22
MIN_TILE_ROWS = 256
STRIP_ROWS = 64
COMPONENTS_PER_STEP = 2**18
MAX_QUANTISED_VALUE = 127
# Covers float32 rounding error in the scales, the margins and the few operations on them.
ROUNDING_MARGIN = 1e-6
TILE_PAIR_KEYS = ("dims", "low", "high")


class QuantisedVectors(NamedTuple):
    """Unit vectors as ``scales * codes``. A pair's cosine error is at most the sum of its `margins`."""

    codes: np.ndarray
    scales: np.ndarray
    margins: np.ndarray


def quantise(unit_vectors: np.ndarray) -> QuantisedVectors:
    """Quantise unit vectors to int8, with a scale and an error margin per vector.

    For error norms e and f, the dot product of two unit vectors changes by at most e + f + ef.
    That follows from the Cauchy-Schwarz inequality, and ef is at most (e² + f²) / 2.
    """
    scales = (np.abs(unit_vectors).max(axis=1) / MAX_QUANTISED_VALUE).astype(np.float32)
    codes = np.rint(unit_vectors / scales[:, None])
    errors = np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
    margins = errors + errors**2 / 2 + ROUNDING_MARGIN
    return QuantisedVectors(codes.astype(np.int8), scales, margins.astype(np.float32))


def find_candidate_pairs(
    left: QuantisedVectors, right: QuantisedVectors, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row indices for all pairs whose cosine similarity may reach `threshold`.

    Comparing a tile with itself yields each pair of distinct rows once.
    """
    # BLAS multiplies the codes exactly as long as every integer sum is representable in the dtype.
    exact_dtype = (
        np.float32
        if left.codes.shape[1] * MAX_QUANTISED_VALUE**2 < 2**24
        else np.float64
    )
    right_codes = right.codes.astype(exact_dtype)
    for start in range(0, len(left.codes), STRIP_ROWS):
        left_slice = slice(start, start + STRIP_ROWS)
        right_slice = slice(start if left is right else 0, None)
        bounds = left.codes[left_slice].astype(exact_dtype) @ right_codes[right_slice].T
        bounds *= left.scales[left_slice, None]
        bounds *= right.scales[right_slice]
        bounds += right.margins[right_slice]
        flat_indices = np.flatnonzero(
            bounds >= threshold - left.margins[left_slice, None]
        )
        rows, columns = np.divmod(flat_indices, bounds.shape[1])
        pair_filter = rows < columns if left is right else slice(None)
        yield start + rows[pair_filter], right_slice.start + columns[pair_filter]


def find_near_duplicate_vectors(
    vectors: DataFrame, threshold: float = COSINE_THRESHOLD, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return (`vec_id`, `n_links`, `component_id`, `kept`) for each (`vec_id`, `embedding`) row.

    Rows are linked if their cosine similarity is at least `threshold`. `component_id` is the
    smallest `vec_id` in the connected component, and `kept` is true if it equals the row's id.
    Vectors that are null, empty, all zero or contain a null or non-finite value are never linked,
    nor are vectors of different dimensions. Duplicate rows are linked to each other. A row with a
    null id can be linked but is never kept. Other columns are ignored.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine lies between -1 and 1")
    is_valid = (
        "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity')) "
        "AND exists(embedding, x -> x <> 0)"
    )
    # Deduplicate identical vectors into one node, keyed by a 96-bit digest.
    digest = "struct(xxhash64(embedding) AS first, hash(embedding) AS second)"
    hashed_vectors = vectors.selectExpr(
        "vec_id", "embedding", f"if({is_valid}, {digest}, NULL) AS digest"
    )
    distinct_vectors = materialize(
        hashed_vectors.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            any_value("embedding").alias("embedding"),
            count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
        )
        .withColumns({"node": monotonically_increasing_id(), "dims": size("embedding")})
    )
    candidates = _screen_candidates(
        _build_tiles(distinct_vectors, tile_rows), threshold
    )
    verified = materialize(_verify_candidates(candidates, distinct_vectors, threshold))
    components = assign_component_ids(
        distinct_vectors, verified.selectExpr("root AS a", "node AS b")
    )
    stats_by_digest = (
        distinct_vectors.select("node", "digest", "copies")
        .join(
            verified.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(components, "node")
        .selectExpr(
            "digest", "copies - 1 + zeroifnull(links) AS n_links", "component_id"
        )
    )
    return (
        lookup(
            hashed_vectors.drop("embedding"),
            stats_by_digest,
            ["digest"],
            spread_by=["vec_id"],
        )
        .selectExpr(
            "vec_id",
            "zeroifnull(n_links) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        .withColumn("kept", expr("(vec_id = component_id) IS TRUE"))
    )


def _build_tiles(distinct_vectors: DataFrame, tile_rows: int) -> DataFrame:
    """Return one row per tile, with its node ids and quantised vectors serialised as bytes."""

    def pack_tile(rows: pa.Table) -> pa.Table:
        arrays = {
            "nodes": rows["node"].to_numpy(),
            **quantise(_to_unit_vectors(rows))._asdict(),
        }
        keys = {name: rows[name][:1] for name in ("dims", "tiles", "tile")}
        return pa.table(
            keys | {name: [values.tobytes()] for name, values in arrays.items()}
        )

    rows_per_tile = f"least({tile_rows}, ceil({TILE_COMPONENTS} / dims))"
    # Use smaller tiles for a small table, so there is a tile pair for each shuffle partition.
    target_tiles = math.isqrt(2 * shuffle_partitions(distinct_vectors.sparkSession))
    num_tiles = f"greatest(count(*) / {rows_per_tile}, least(count(*) / {MIN_TILE_ROWS}, {target_tiles}))"
    tile_counts = distinct_vectors.groupBy("dims").agg(
        expr(f"int(ceil({num_tiles})) AS tiles")
    )
    return (
        lookup(
            distinct_vectors,
            materialize(tile_counts),
            ["dims"],
            spread_by=["node"],
            how="inner",
        )
        .selectExpr(
            "dims",
            "tiles",
            "int(pmod(digest.first, tiles)) AS tile",
            "node",
            "embedding",
        )
        .groupBy("dims", "tile")
        .applyInArrow(
            pack_tile,
            "dims int, tiles int, tile int, "
            "nodes binary, codes binary, scales binary, margins binary",
        )
    )


def _screen_candidates(tiles: DataFrame, threshold: float) -> DataFrame:
    """Return, for each tile pair, the nodes that belong to at least one candidate pair."""

    def screen_tile_pair(pair: pa.Table) -> pa.Table:
        sides = pair.to_pylist()
        quantised = [
            QuantisedVectors(
                np.frombuffer(side["codes"], np.int8).reshape(-1, side["dims"]),
                np.frombuffer(side["scales"], np.float32),
                np.frombuffer(side["margins"], np.float32),
            )
            for side in sides
        ]
        masks = [np.zeros(len(side.codes), bool) for side in quantised]
        for rows, columns in find_candidate_pairs(
            quantised[0], quantised[-1], threshold
        ):
            masks[0][rows] = masks[-1][columns] = True
        nodes = [
            np.frombuffer(side["nodes"], np.int64)[mask]
            for side, mask in zip(sides, masks)
        ]
        candidates = pa.array(nodes, pa.list_(pa.int64()))
        return pair.select([*TILE_PAIR_KEYS, "tile"]).append_column("nodes", candidates)

    return (
        tiles.withColumn("other", expr("explode(sequence(0, tiles - 1))"))
        .withColumns({"low": least("tile", "other"), "high": greatest("tile", "other")})
        # These rows are few but compute-heavy, so AQE must not coalesce their partitions by size.
        .repartition(shuffle_partitions(tiles.sparkSession), *TILE_PAIR_KEYS)
        .groupBy(*TILE_PAIR_KEYS)
        .applyInArrow(
            screen_tile_pair,
            "dims int, low int, high int, tile int, nodes array<bigint>",
        )
        .select(*TILE_PAIR_KEYS, "tile", explode("nodes").alias("node"))
    )


def _verify_candidates(
    candidates: DataFrame, distinct_vectors: DataFrame, threshold: float
) -> DataFrame:
    """Return, per tile pair, each linked `node` with its linked row count and union-find `root`."""

    def verify_tile_pair(pair: pa.Table) -> pa.Table:
        pair = pair.sort_by("tile")
        unit_vectors = _to_unit_vectors(pair)
        nodes = pair["node"].to_numpy()
        copies = pair["copies"].to_numpy()
        high_offset = np.searchsorted(pair["tile"].to_numpy(), pair["high"][0].as_py())
        high_tile = quantise(unit_vectors[high_offset:])
        low_tile = quantise(unit_vectors[:high_offset]) if high_offset else high_tile
        links = np.zeros(len(nodes), np.int64)
        root = np.arange(len(nodes))
        batch_size = max(COMPONENTS_PER_STEP // unit_vectors.shape[1], 1)
        for rows, columns in find_candidate_pairs(low_tile, high_tile, threshold):
            for start in range(0, len(rows), batch_size):
                a = rows[start : start + batch_size]
                b = high_offset + columns[start : start + batch_size]
                is_link = (
                    np.einsum("ij,ij->i", unit_vectors[a], unit_vectors[b]) >= threshold
                )
                a, b = a[is_link], b[is_link]
                np.add.at(links, a, copies[b])
                np.add.at(links, b, copies[a])
                root = union_trees(root, a, b)
        return pa.table({"node": nodes, "links": links, "root": nodes[root]}).filter(
            links > 0
        )

    return (
        candidates.join(distinct_vectors.select("node", "embedding", "copies"), "node")
        .groupBy(*TILE_PAIR_KEYS)
        .applyInArrow(verify_tile_pair, "node bigint, links bigint, root bigint")
    )


def _to_unit_vectors(rows: pa.Table) -> np.ndarray:
    values = rows["embedding"].combine_chunks().flatten().to_numpy()
    vectors = values.astype(np.float64).reshape(rows.num_rows, -1)
    # Rescale first to avoid float64 overflow or underflow when squaring extreme components.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
