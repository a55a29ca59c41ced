"""Leads for fraud review: duplicate claims, policy networks and anomalous claims."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from lakewarden.functions.columns import alias_columns
from lakewarden.functions.text import normalize_text
from lakewarden.insurance.policies import join_policies
from lakewarden.operators.graphs import connected_components
from lakewarden.operators.joins import lookup
from lakewarden.operators.ordered import OrderedGroups, before
from lakewarden.session import limit_sketch_partitions
from lakewarden.sources.storage import materialize

CLAIMANT_KEY_COLUMNS = ["claimant_name", "ssn_last4"]
IS_IDENTIFIED = "claimant_name <> '' AND ssn_last4 <> ''"

# Numeric signals, anomalous when far above the median for the claim type.
NUMERIC_SIGNALS = {
    "large_amount": "log1p(abs(amount_claimed))",
    "late_report": "log1p(greatest(datediff(created_at, claim_date), 0))",
    "frequent_claimant": "ln(coalesce(claimant_claims, 1))",
}
# Boolean rules that score higher the less often they fire within the claim type.
RULE_SIGNALS = {
    "no_positive_amount": "amount_claimed <= 0",
    "entered_before_loss": "date(created_at) < claim_date",
    "unknown_policy": "NOT policy_found",
    "outside_term": "NOT in_term",
    "start_of_term": "datediff(claim_date, start_date) BETWEEN 0 AND 14",
    "above_limit": "over_limit",
}
# The interquartile range of a standard normal distribution.
NORMAL_IQR = 1.349
# Lower bound on a signal's spread, so small deviations in low-variance claim types are not flagged.
MIN_SPREAD = 0.25


def find_duplicate_claims(claims: DataFrame, max_days: int = 30) -> DataFrame:
    """Find claims that repeat a prior claim's policy, claimant, type and amount within `max_days`."""
    text_columns = ["policy_number", *CLAIMANT_KEY_COLUMNS, "claim_type"]
    normalized = claims.select(
        "claim_id",
        "claim_date",
        "amount_claimed",
        *(normalize_text(name).alias(name) for name in text_columns),
    )
    return (
        OrderedGroups([*text_columns, "amount_claimed"], ["claim_date", "claim_id"])
        .scan(normalized, previous=before(F.max, "struct(claim_date, claim_id)"))
        .selectExpr(
            "claim_id",
            "previous.claim_id AS previous_claim_id",
            "datediff(claim_date, previous.claim_date) AS days_apart",
        )
        .filter(col("days_apart") <= max_days)
    )


def find_policy_networks(claims: DataFrame) -> DataFrame:
    """Group policy numbers into networks: connected components linked by shared claimants.

    Each of a claimant's policies is linked to their lowest policy number rather than pairwise, so
    the number of edges never exceeds the number of claims.
    """
    identified_claims = claims.filter(IS_IDENTIFIED)
    hubs = (
        identified_claims.groupBy(*CLAIMANT_KEY_COLUMNS)
        .agg(*alias_columns(a="min(policy_number)", last="max(policy_number)"))
        .filter("a <> last")
    )
    edges = lookup(
        identified_claims,
        hubs,
        CLAIMANT_KEY_COLUMNS,
        spread_by=["claim_id"],
        how="inner",
    )
    components = connected_components(edges.selectExpr("a", "policy_number AS b"))
    members = materialize(
        claims.groupBy("policy_number")
        .count()
        .join(components.toDF("policy_number", "component"), "policy_number", "left")
        .withColumn("component", coalesce("component", "policy_number"))
    )
    networks = members.groupBy("component").agg(
        *alias_columns(
            network_id="min(policy_number)",
            network_policies="count(*)",
            network_claims="sum(count)",
        )
    )
    enriched = lookup(members, networks, ["component"], spread_by=["policy_number"])
    return enriched.drop("component", "count")


def score_anomalies(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Compute each claim's `anomaly_score` within its claim type and its top contributing signal.

    Signals are scaled to standard deviations: a numeric signal uses its robust z-score above the
    median, and a triggered rule with frequency p uses sqrt(-2 ln p). The score is their Euclidean
    norm, so typical claims score about 1 and scores above 4 warrant review.
    """
    claimant_counts = (
        claims.filter(IS_IDENTIFIED)
        .groupBy(*CLAIMANT_KEY_COLUMNS)
        .agg(*alias_columns(claimant_claims="count(*)"))
    )
    repeat_claimants = claimant_counts.filter("claimant_claims > 1")
    enriched = lookup(
        join_policies(claims, policies),
        repeat_claimants,
        CLAIMANT_KEY_COLUMNS,
        ["claim_id"],
        keys_from=claims,
    )
    rule_flags = {
        name: f"coalesce({condition}, false)"
        for name, condition in RULE_SIGNALS.items()
    }
    columns = alias_columns(
        peers=normalize_text("claim_type"), **NUMERIC_SIGNALS, **rule_flags
    )
    signals = materialize(enriched.select("claim_id", *columns))
    quartiles = {
        f"{name}_norm": f"percentile_approx({name}, array(.25, .5, .75), 1000)"
        for name in NUMERIC_SIGNALS
    }
    frequencies = {f"{name}_norm": f"avg(int({name}))" for name in RULE_SIGNALS}
    peer_groups = limit_sketch_partitions(signals).groupBy("peers")
    baselines = materialize(peer_groups.agg(*alias_columns(**quartiles, **frequencies)))
    deviations = {
        name: f"greatest({name} - {name}_norm[1], 0)"
        f" / greatest(({name}_norm[2] - {name}_norm[0]) / {NORMAL_IQR}, {MIN_SPREAD})"
        for name in NUMERIC_SIGNALS
    } | {name: f"if({name}, sqrt(-2 * ln({name}_norm)), 0)" for name in RULE_SIGNALS}
    contributions = ", ".join(
        f"struct({name} AS weight, '{name}' AS reason)" for name in deviations
    )
    return (
        lookup(signals, baselines, ["peers"], spread_by=["claim_id"])
        .select("claim_id", *alias_columns(**deviations))
        .selectExpr(
            "claim_id",
            f"sqrt({' + '.join(f'{name} * {name}' for name in deviations)}) AS anomaly_score",
            f"if(anomaly_score > 0, greatest({contributions}).reason, NULL) AS main_reason",
        )
    )
