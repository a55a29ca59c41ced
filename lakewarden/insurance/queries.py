"""Entry points for the insurance reports and models, each reading tables from a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakewarden.insurance import claims, estimates, fraud, models, policies, reserves
from lakewarden.lake import Run
from lakewarden.session import repartition_small_scan
from lakewarden.sources.feeds import CLAIM_FEED, read_records
from lakewarden.sources.storage import create_scratch_lake, store
from lakewarden.sources.tables import read_table, read_tables

AGING_DATE = date(2026, 1, 1)
RESERVING_DATE = date(2025, 12, 31)
TRAINING_CUTOFF = date(2025, 7, 1)


def claims_exposure_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate claim counts and exposure by month, type and status, with subtotals."""
    return claims.exposure_rollup(read_table(spark, data_dir, "claims"))


def open_claims_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each adjuster's open claims by age as of `AGING_DATE`."""
    return claims.open_claims_by_age(read_table(spark, data_dir, "claims"), AGING_DATE)


def top_high_value_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest high-value claims per type and year."""
    return claims.get_largest_claims(read_table(spark, data_dir, "claims"))


def claim_reporting_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the claim development triangle by loss month and reporting delay."""
    return claims.build_reporting_triangle(read_table(spark, data_dir, "claims"))


def late_claims_reserve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unreported (IBNR) amounts per claim type and loss month as of `RESERVING_DATE`."""
    return reserves.chain_ladder(read_table(spark, data_dir, "claims"), RESERVING_DATE)


def reconcile_feed_with_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find discrepancies between the JSON feed and the claims table."""
    claims_df, feed_df = read_tables(spark, data_dir, "claims", CLAIM_FEED.name)
    return claims.reconcile_with_feed(
        claims_df, read_records(repartition_small_scan(feed_df), CLAIM_FEED)
    )


def claims_with_policy_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each claim against its policy's term, limit and holder."""
    return policies.check_coverage(*read_tables(spark, data_dir, "claims", "policies"))


def loss_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of approved amounts to premiums per policy type and start year."""
    return policies.compute_loss_ratios(
        *read_tables(spark, data_dir, "claims", "policies")
    )


def coverage_erosion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the remaining policy limit after each approved claim."""
    return policies.compute_coverage_erosion(
        *read_tables(spark, data_dir, "claims", "policies")
    )


def monthly_earned_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute in-force policy counts and earned premium per policy type and month."""
    return policies.compute_earned_premium(read_table(spark, data_dir, "policies"))


def repeat_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate claims filed for the same loss within 30 days."""
    return fraud.find_duplicate_claims(read_table(spark, data_dir, "claims"))


def claimant_policy_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group policies that are linked by shared claimants."""
    return fraud.find_policy_networks(read_table(spark, data_dir, "claims"))


def claim_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each claim for amount, timing and claimant anomalies, and report the reasons."""
    return fraud.score_anomalies(*read_tables(spark, data_dir, "claims", "policies"))


def approx_distinct_claimants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly sketches and estimate distinct claimants per month, per year and overall."""
    sketches_df = estimates.build_monthly_claimant_sketches(
        read_table(spark, data_dir, "claims")
    )
    stored_df = store(
        sketches_df,
        create_scratch_lake(spark).processed_path("insurance", "claimant_sketches"),
    )
    return estimates.estimate_distinct_claimants(stored_df)


def approx_claim_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of claimed amounts per claim type."""
    return estimates.estimate_amount_quantiles(read_table(spark, data_dir, "claims"))


def claims_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible stratified sample: 10% of high-value claims and 1% of the rest."""
    return estimates.draw_audit_sample(read_table(spark, data_dir, "claims"))


def claim_denial_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the denial probability for each claim on or after `TRAINING_CUTOFF`."""
    tables = read_tables(spark, data_dir, "claims", "policies")
    return models.score_denials(
        *tables, TRAINING_CUTOFF, create_scratch_lake(spark), Run()
    )


def approved_amount_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the payout, assuming approval, for each claim on or after `TRAINING_CUTOFF`."""
    tables = read_tables(spark, data_dir, "claims", "policies")
    return models.estimate_payouts(
        *tables, TRAINING_CUTOFF, create_scratch_lake(spark), Run()
    )
