"""Check that estimates are within their documented error bounds of the exact results."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from lakewarden.governance.queries import approx_frequent_keys
from lakewarden.insurance.queries import (
    approx_claim_quantiles,
    approx_distinct_claimants,
)
from lakewarden.pharma.queries import drug_signal_shrinkage
from lakewarden.pharma.signals import compute_shrinkage_ratios
from tests.plain_zone import read_rows
from tests.support import assert_rows_equal, create_df


def test_distinct_claimants(spark, data_dir):
    claimants = defaultdict(list)
    for claim in read_rows(data_dir, "claims"):
        for period in (
            f"{claim['claim_date']:%Y-%m}",
            f"{claim['claim_date']:%Y}",
            "all",
        ):
            claimants[period].append((claim["claimant_name"], claim["ssn_last4"]))
    rows = approx_distinct_claimants(spark, data_dir).collect()
    assert_rows_equal(
        [row[:2] for row in rows],
        [(period, len(keys)) for period, keys in claimants.items()],
    )
    for period, _, estimate in rows:
        assert estimate == pytest.approx(len(set(claimants[period])), rel=0.05, abs=2)


def test_amount_quantiles(spark, data_dir):
    amounts = defaultdict(list)
    for claim in read_rows(data_dir, "claims"):
        for group in (claim["claim_type"], None):
            amounts[group].append(claim["amount_claimed"])
    rows = approx_claim_quantiles(spark, data_dir).collect()
    expected = [
        (group, percentile, len(values))
        for group, values in amounts.items()
        for percentile in (50, 90, 99)
    ]
    assert_rows_equal([row[:3] for row in rows], expected)
    for group, percentile, row_count, amount in rows:
        assert amount in amounts[group]
        assert (
            sum(value < amount for value in amounts[group])
            <= (percentile / 100 + 0.002) * row_count
        )
        assert (
            sum(value <= amount for value in amounts[group])
            >= (percentile / 100 - 0.002) * row_count
        )


def test_empty_claims_return_overall_quantile_rows(spark, empty_dir):
    expected = [(None, percentile, 0, None) for percentile in (50, 90, 99)]
    assert_rows_equal(approx_claim_quantiles(spark, empty_dir), expected)


def test_frequent_keys(spark, data_dir):
    rows = approx_frequent_keys(spark, data_dir).collect()
    table_by_column = {
        "policy_number": "claims",
        "adjuster_id": "claims",
        "drug_name": "adverse_events",
    }
    for column, table in table_by_column.items():
        counts = Counter(
            row[column] for row in read_rows(data_dir, table) if row[column] is not None
        )
        total = counts.total()
        rows_by_key = {row.key_value: row for row in rows if row.column_name == column}
        assert rows_by_key.keys() >= {
            value for value, count in counts.items() if count >= 0.01 * total
        }
        for value, row in rows_by_key.items():
            assert row.total_rows == total and counts[value] >= 0.005 * total
            assert abs(row.estimated_rows - counts[value]) <= 0.005 * total


def test_shrinkage_uses_maximum_likelihood_prior(spark, data_dir):
    pairs = [
        (event["drug_name"].strip(" ").lower(), event["adverse_event_type"])
        for event in read_rows(data_dir, "adverse_events")
        if event["adverse_event_type"] is not None
    ]
    counts, (drug_counts, type_counts) = Counter(pairs), map(Counter, zip(*pairs))
    expected_counts = {
        (d, t): drug_counts[d] * type_counts[t] / len(pairs)
        for d in drug_counts
        for t in type_counts
    }

    def log_likelihood_gradient(k: float) -> float:
        return math.fsum(
            sum(1 / (k + j) for j in range(counts[cell]))
            - math.log1p(e / k)
            + (e - counts[cell]) / (e + k)
            for cell, e in expected_counts.items()
        )

    low, high = 0.01, 1000.0
    for _ in range(50):
        mid = math.sqrt(low * high)
        low, high = (mid, high) if log_likelihood_gradient(mid) > 0 else (low, mid)

    rows = drug_signal_shrinkage(spark, data_dir).collect()
    k = rows[0].prior_strength
    assert k == pytest.approx(low, rel=1e-7)
    expected = [
        (*cell, n, expected_counts[cell], k, (n + k) / (expected_counts[cell] + k))
        for cell, n in counts.items()
    ]
    assert_rows_equal(rows, expected)


def test_uniform_reports_yield_max_prior_strength(spark):
    events = [
        {"drug_name": d, "adverse_event_type": t} for d in "abc" for t in "xy"
    ] * 5
    ratios_df = compute_shrinkage_ratios(create_df(spark, "adverse_events", events))
    assert_rows_equal(
        ratios_df.select("prior_strength", "shrunk_ratio"), [(1000.0, 1.0)] * 6
    )
