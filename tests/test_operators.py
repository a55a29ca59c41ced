"""Tests that operators match the equivalent standard join, window or pairwise comparison."""

from __future__ import annotations

import random
from collections import defaultdict
from functools import cache

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewarden.insurance.queries import claimant_policy_networks
from lakewarden.operators import graphs
from lakewarden.operators.joins import lookup
from lakewarden.operators.ordered import OrderedGroups, after, before
from lakewarden.operators.spelling import fuzzy_match_names
from lakewarden.pharma.queries import resolve_drug_names
from lakewarden.session import session_settings
from tests.plain_zone import read_rows
from tests.support import assert_rows_equal


@pytest.fixture
def skewed(spark, as_on_a_cluster):
    """Yield a DataFrame where a third of the keys are 0 and a third null, with AQE coalescing off."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 500 END AS key"
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield spark.range(9000).selectExpr(
            "id", key_expr, "nullif(hash(id) % 9, 0) AS value"
        )


def max_partition_share(df: DataFrame) -> float:
    sizes = df.rdd.glom().map(len).collect()
    return max(sizes) / sum(sizes)


@cache
def edit_distance(one: str, other: str) -> int:
    row = list(range(len(other) + 1))
    for i, source_char in enumerate(one, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(other):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def find_nearest_match(name: str, catalogue: set[str]) -> tuple:
    distance, match = min(
        (edit_distance(name, candidate), candidate) for candidate in catalogue
    )
    return (match, distance) if distance <= 2 else (None, None)


def find_connected_components(edges: list[tuple[str, str]]) -> set[frozenset[str]]:
    component_by_node: dict[str, frozenset[str]] = {}
    for a, b in edges:
        merged = frozenset({a, b}).union(
            component_by_node.get(a, ()), component_by_node.get(b, ())
        )
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_standard_join(spark, skewed, how):
    lookup_df = spark.range(0, 500, 2).selectExpr("id AS key", "-id AS found")
    assert_rows_equal(
        lookup(skewed, lookup_df, ["key"], ["id"], how),
        skewed.join(lookup_df, "key", how).collect(),
    )


def test_lookup_reduces_partition_skew(skewed):
    key_counts = skewed.groupBy("key").count()
    assert max_partition_share(skewed.join(key_counts, "key", "left")) > 0.33
    assert max_partition_share(lookup(skewed, key_counts, ["key"], ["id"])) < 0.2


def test_scan_matches_window_and_reduces_partition_skew(skewed):
    def build_over_clause(direction: str) -> str:
        frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return f"OVER (PARTITION BY key ORDER BY value {direction}, id {direction} {frame})"

    window_df = skewed.selectExpr(
        "id",
        f"coalesce(sum(value) {build_over_clause('ASC')}, 0)",
        f"max(struct(value, id)) {build_over_clause('ASC')}",
        f"min(id) {build_over_clause('DESC')}",
    )
    scan_df = OrderedGroups(["key"], ["value", "id"]).scan(
        skewed,
        total=before(F.sum, "value"),
        previous=before(F.max, "struct(value, id)"),
        least_later=after(F.min, "id"),
    )
    assert_rows_equal(
        scan_df.select("id", "total", "previous", "least_later"), window_df.collect()
    )
    assert max_partition_share(window_df) > 0.33
    assert max_partition_share(scan_df) < 0.2


def test_connected_components_on_path_star_and_random_graphs(
    spark, as_on_a_cluster, monkeypatch
):
    rng = random.Random(3)
    edges = [(f"path{n:03}", f"path{n + 1:03}") for n in range(300)]
    edges += [("hub", f"leaf{n}") for n in range(300)] + [("leaf1", "hub")]
    edges += [(f"a{rng.randrange(200)}", f"b{rng.randrange(200)}") for _ in range(150)]
    # Use small chunks to force multiple iterations, as a large graph would.
    monkeypatch.setattr(graphs, "BATCHES_PER_CHUNK", 2)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}
    ):
        edges_df = spark.createDataFrame(
            [*edges, ("alone", "alone")], "a string, b string"
        )
        assignments = graphs.connected_components(edges_df).collect()
    members = defaultdict(list)
    for node, component in assignments:
        members[component].append(node)
    assert sorted(map(sorted, members.values())) == sorted(
        map(sorted, find_connected_components(edges))
    )


def test_policy_networks(spark, data_dir):
    claims = read_rows(data_dir, "claims")
    first_policy, edges = {}, []
    for claim in claims:
        claimant, policy = (claim["claimant_name"], claim["ssn_last4"]), claim[
            "policy_number"
        ]
        edges.append(
            (
                policy,
                first_policy.setdefault(claimant, policy) if all(claimant) else policy,
            )
        )
    expected = []
    for network in find_connected_components(sorted(set(edges))):
        claim_count = sum(policy in network for policy, _ in edges)
        expected += [
            (policy, min(network), len(network), claim_count) for policy in network
        ]
    assert_rows_equal(claimant_policy_networks(spark, data_dir), expected)


def test_fuzzy_match_agrees_with_brute_force(spark):
    rng = random.Random(5)
    names, catalogue = (
        {"".join(rng.choices("abß😀", k=rng.randrange(9))) for _ in range(count)}
        for count in (300, 40)
    )
    names.add("".join(rng.choices("abc", k=20_000)))
    expected = [(name, *find_nearest_match(name, catalogue)) for name in names]
    tables = (
        spark.createDataFrame(zip(values), "name string")
        for values in (names, catalogue)
    )
    assert_rows_equal(
        fuzzy_match_names(*tables, 2), [row for row in expected if row[1] is not None]
    )


def test_drug_names_are_resolved(spark, data_dir):
    drugs = read_rows(data_dir, "drugs")
    codes = {drug["ndc_code"] for drug in drugs}
    catalogue = {drug["drug_name"].strip(" ").lower() for drug in drugs}
    expected = [
        (
            event["event_id"],
            name := event["drug_name"].strip(" ").lower(),
            *find_nearest_match(name, catalogue),
        )
        for event in read_rows(data_dir, "adverse_events")
        if event["ndc_code"] not in codes
    ]
    assert_rows_equal(resolve_drug_names(spark, data_dir), expected)
