"""Connected components and root finding, each in a logarithmic number of iterations."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import coalesce, col, expr, min_by

from lakewarden.operators.joins import lookup
from lakewarden.sources.storage import materialize_and_clean_up, materialize

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of Arrow batches (10,000 edges each by default) a task holds in memory at a time.
BATCHES_PER_CHUNK = 50


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (`node`, `component`) for each node that is connected to another node.

    `edges` is an undirected edge list with string columns `a` and `b`.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020): each iteration relabels every node with the lowest-ranked node known to be
    connected to it, then drops self-loops. The graph shrinks by a constant factor per iteration,
    regardless of its diameter. Each component is labelled with an arbitrary one of its nodes.
    """
    return materialize_and_clean_up(partial(_contract_graph, edges))


def trace_roots(links: DataFrame) -> DataFrame:
    """Return (`node`, `root`, `depth`) for `links` (`node`, `parent`) with one row per node.

    A node whose parent is null or unknown is a root with depth 0. Nodes in a cycle and their
    descendants have no root and are excluded. Uses pointer jumping: each iteration doubles the
    distance from an unresolved node to its known ancestor.
    """
    return materialize_and_clean_up(partial(_run_pointer_jumping, links))


def _contract_graph(edges: DataFrame) -> DataFrame:
    leader_mappings: list[DataFrame] = []
    edges = _normalize_edges(edges)
    while not edges.isEmpty():
        propose_leaders = partial(_propose_leaders, seed=len(leader_mappings))
        leaders = materialize(
            edges.mapInPandas(
                propose_leaders, "node string, leader string, rank bigint"
            )
            .groupBy("node")
            .agg(min_by("leader", "rank").alias("leader"))
        )
        leader_mappings.append(leaders)
        edges = _normalize_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", leaders), "b", leaders)
        )

    if not leader_mappings:
        return edges.toDF("node", "component")
    components = leader_mappings.pop()
    for mapping in reversed(leader_mappings):
        components = materialize(_relabel_nodes(mapping, "leader", components))
    return components.selectExpr("node", "leader AS component")


def _run_pointer_jumping(links: DataFrame) -> DataFrame:
    known_nodes = links.selectExpr("node AS parent", "true AS has_parent")
    pointers = lookup(links, known_nodes, ["parent"], spread_by=["node"]).selectExpr(
        "node",
        "if(has_parent, parent, node) AS ancestor",
        "if(has_parent, 1, 0) AS depth",
        "has_parent IS NULL AS is_rooted",
    )
    resolved: list[DataFrame] = []
    while True:
        # If an iteration resolves no nodes, only cycles and their descendants remain.
        observation = Observation()
        continue_expr = "bool_or(is_rooted) AND NOT bool_and(is_rooted)"
        state = materialize(
            pointers.observe(observation, expr(continue_expr).alias("goes_on"))
        )
        resolved.append(state.where("is_rooted"))
        if not observation.get["goes_on"]:
            break
        unresolved = state.where("NOT is_rooted").drop("is_rooted")
        ancestors = reduce(DataFrame.unionByName, resolved[:-1], state).toDF(
            "ancestor", "next_ancestor", "further", "is_rooted"
        )
        pointers = lookup(
            unresolved, ancestors, ["ancestor"], spread_by=["node"], how="inner"
        ).selectExpr(
            "node", "next_ancestor AS ancestor", "depth + further AS depth", "is_rooted"
        )
    return reduce(DataFrame.unionByName, resolved).selectExpr(
        "node", "ancestor AS root", "depth"
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.where("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(canonical_edges.distinct())


def _relabel_nodes(rows: DataFrame, name: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in column `name` with its leader, if it has one."""
    mapping = leaders.selectExpr(f"node AS {name}", "leader AS new_name")
    # Keep the old label so the next lookup can salt rows that would otherwise be identical.
    return (
        lookup(rows, mapping, [name], spread_by=rows.columns)
        .withColumns({f"old_{name}": col(name), name: coalesce("new_name", name)})
        .drop("new_name")
    )


def _propose_leaders(
    batches: Iterator[pd.DataFrame], seed: int
) -> Iterator[pd.DataFrame]:
    """Map each node in a chunk of edges to the lowest-ranked node reachable within that chunk."""
    while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
        edges = pd.concat(chunk)
        endpoint_codes, nodes = pd.factorize(np.concatenate([edges["a"], edges["b"]]))
        ranks = pd.util.hash_array(nodes, hash_key=f"{seed:016d}").view(np.int64)
        sorted_idx = np.argsort(ranks)
        a, b = np.argsort(sorted_idx)[endpoint_codes].reshape(2, -1)
        leader = np.arange(len(nodes))
        while (leader[a] != leader[b]).any():
            low = np.minimum(leader[a], leader[b])
            high = np.maximum(leader[a], leader[b])
            np.minimum.at(leader, high, low)
            while (leader != leader[leader]).any():
                leader = leader[leader]
        leader_idx = sorted_idx[leader]
        yield pd.DataFrame(
            {
                "node": nodes[sorted_idx],
                "leader": nodes[leader_idx],
                "rank": ranks[leader_idx],
            }
        )
