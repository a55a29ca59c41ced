"""Row keys, ranking and connected components for tables with heavily skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lpad,
    pmod,
    row_number,
    struct,
    unhex,
    xxhash64,
    zeroifnull,
)

from lakewarden.operators.graphs import connected_components
from lakewarden.operators.joins import lookup
from lakewarden.session import estimated_bytes
from lakewarden.sources.storage import materialize

# Each key is hashed into RANK_BLOCKS blocks, or more if a block could exceed RANK_BLOCK_BYTES.
RANK_BLOCKS = 512
RANK_BLOCK_BYTES = 32 * 2**20


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def document_key() -> Column:
    """Return a binary key that identifies a document even if its `doc_id` is null or duplicated.

    Rows share a key only if they have the same ID and the same text.
    """
    text_hash = lpad(F.hex(xxhash64(text_or_empty())), 16, "0")
    return concat(unhex(coalesce(F.hex("doc_id"), lit(""))), unhex(text_hash))


def pack_row_struct(df: DataFrame, replaced: Sequence[str] = ()) -> Column:
    """Pack the columns of `df` into a `row` struct to avoid name clashes with temporary columns.

    Columns listed in `replaced` are excluded. Select ``row.*`` to unpack the rest.
    """
    names = (name for name in df.columns if name.lower() not in replaced)
    return struct(*(col("`" + name.replace("`", "``") + "`") for name in names)).alias(
        "row"
    )


def rank_within(
    df: DataFrame, key: str, order_cols: Sequence[str], rank_col: str
) -> DataFrame:
    """Add a contiguous 0-based rank per non-null `key`, in a deterministic pseudo-random order.

    Each key's rows are hashed into blocks by `order_cols`, ranked within their block, and offset by
    the row count of the preceding blocks, so each task handles only a small share of any key.
    `df` should be materialized, since its size determines the block count and it is read twice.
    """
    num_blocks = max(RANK_BLOCKS, estimated_bytes(df) // RANK_BLOCK_BYTES)
    blocked = df.withColumn("_block", pmod(xxhash64(*order_cols), lit(num_blocks)))
    preceding_blocks = (
        Window.partitionBy(key)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        blocked.groupBy(key, "_block")
        .count()
        .select(
            key,
            "_block",
            zeroifnull(F.sum("count").over(preceding_blocks)).alias("_start"),
        )
    )
    rank_in_block = (
        row_number().over(Window.partitionBy(key, "_block").orderBy(*order_cols)) - 1
    )
    return (
        blocked.withColumn(rank_col, rank_in_block)
        .join(block_offsets, [key, "_block"])
        .withColumn(rank_col, col("_start") + col(rank_col))
        .drop("_block", "_start")
    )


def assign_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return (`node`, `component_id`), using each connected component's minimum `first_id`.

    `nodes` has one row (`node`, `first_id`) per node, and `edges` (`a`, `b`) connects them.
    """
    string_edges = edges.selectExpr("string(a) AS a", "string(b) AS b")
    components = connected_components(string_edges).withColumnRenamed("node", "name")
    labelled = materialize(
        nodes.selectExpr("node", "first_id", "string(node) AS name")
        .join(components, "name", "left")
        .select("node", "first_id", "component")
    )
    connected = labelled.filter("component IS NOT NULL")
    component_ids = connected.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return (
        lookup(connected, component_ids, ["component"], spread_by=["node"], how="inner")
        .select("node", "component_id")
        .union(labelled.filter("component IS NULL").select("node", "first_id"))
    )


def union_trees(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union each pair (a[i], b[i]) and return the smallest node in each node's component.

    Nodes are indices into the union-find array `root`, initialized with ``arange``. Tasks use this
    to emit a spanning forest instead of every matching pair.
    """
    root = root.copy()
    while (is_disjoint := root[a] != root[b]).any():
        a, b = root[a[is_disjoint]], root[b[is_disjoint]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != (grandparent := root[root])).any():
            root = grandparent
    return root
