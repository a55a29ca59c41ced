"""Claims reports that do not require policy data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc,
    col,
    count_if,
    datediff,
    desc,
    expr,
    greatest,
    lit,
    year,
)

from lakewarden.functions.columns import alias_columns
from lakewarden.functions.masking import mask
from lakewarden.functions.money import total
from lakewarden.functions.rules import HIGH_VALUE_THRESHOLD, is_high_value
from lakewarden.functions.text import normalize_text
from lakewarden.functions.times import month_index, month_start
from lakewarden.operators.ranking import last_per_key, top_per_group
from lakewarden.operators.summaries import aggregate_grouping_sets

OPEN_STATUSES = ("submitted", "in_review")

EXPOSURE_BREAKDOWNS = {
    "detail": ("claim_year", "claim_month", "claim_type", "status"),
    "month": ("claim_year", "claim_month"),
    "claim_type": ("claim_type",),
    "status": ("status",),
}


def exposure_rollup(claims: DataFrame) -> DataFrame:
    """Aggregate counts, exposure and approved amounts overall and by `EXPOSURE_BREAKDOWNS`."""
    period_columns = alias_columns(
        claim_year="year(claim_date)", claim_month="month(claim_date)"
    )
    pre_aggregated = claims.groupBy(*period_columns, "claim_type", "status").agg(
        *alias_columns(
            claims="count(*)",
            high_value=count_if(is_high_value()),
            claimed=total("amount_claimed"),
            approved=total("amount_approved"),
        )
    )
    aggregations = alias_columns(
        claim_count="coalesce(sum(claims), 0)",
        high_value_claims="coalesce(sum(high_value), 0)",
        exposure=total("claimed"),
        approved_total=total("approved"),
    )
    rollup = aggregate_grouping_sets(pre_aggregated, EXPOSURE_BREAKDOWNS, aggregations)
    return rollup.selectExpr("breakdown", "* EXCEPT (breakdown)")


def open_claims_by_age(claims: DataFrame, as_of: date) -> DataFrame:
    """Summarize open claims and exposure by adjuster and age band (days from loss to `as_of`)."""
    band = """CASE WHEN age <= 30 THEN '0-30' WHEN age <= 90 THEN '31-90'
                   WHEN age <= 365 THEN '91-365' ELSE '366+' END"""
    return (
        claims.filter(normalize_text("status").isin(*OPEN_STATUSES))
        .withColumn("age", datediff(lit(as_of), "claim_date"))
        .groupBy("adjuster_id", *alias_columns(age_band=band))
        .agg(
            *alias_columns(
                open_claims="count(*)",
                exposure=total("amount_claimed"),
                high_value_claims=count_if(is_high_value()),
                oldest_days="max(age)",
            )
        )
    )


def get_largest_claims(claims: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` largest high-value claims per type and year, masking only those rows."""
    candidates = claims.filter(col("amount_claimed") > HIGH_VALUE_THRESHOLD)
    group_keys = ["claim_type", "claim_year"]
    ranked = top_per_group(
        candidates.withColumn("claim_year", year("claim_date")),
        group_keys,
        [desc("amount_claimed"), asc("claim_id")],
        top_n,
        rank="amount_rank",
    )
    claimant_mask = mask("claimant_name").alias("claimant_mask")
    return ranked.select(
        *group_keys, "amount_rank", "claim_id", "amount_claimed", claimant_mask
    )


def build_reporting_triangle(claims: DataFrame) -> DataFrame:
    """Build a claims development triangle by loss month and reporting lag, filling gaps in lag."""
    lag = greatest(month_index("created_at") - month_index("claim_date"), lit(0))
    lag_window = "OVER (PARTITION BY loss_month ORDER BY lag)"
    return (
        claims.filter("created_at IS NOT NULL")
        .groupBy(*alias_columns(loss_month=month_start("claim_date"), lag=lag))
        .agg(*alias_columns(claims="count(*)", claimed=total("amount_claimed")))
        .selectExpr(
            "*",
            f"sum(claims) {lag_window} AS all_claims",
            f"sum(claimed) {lag_window} AS all_claimed",
            f"lag(lag, 1, -1) {lag_window} AS previous_lag",
        )
        .withColumn("lag_months", expr("explode(sequence(previous_lag + 1, lag))"))
        .select(
            "loss_month",
            "lag_months",
            *alias_columns(
                new_claims="if(lag_months = lag, claims, 0)",
                claims_so_far="all_claims - if(lag_months = lag, 0, claims)",
                claimed_so_far="(all_claimed - if(lag_months = lag, 0, claimed))::decimal(22,2)",
            ),
        )
    )


def reconcile_with_feed(claims: DataFrame, feed_records: DataFrame) -> DataFrame:
    """Reconcile each claim's stored status and amount with its latest feed record."""
    feed_claims = feed_records.filter("claim_id IS NOT NULL").selectExpr(
        "claim_id",
        "status AS feed_status",
        "amount_claimed AS feed_amount",
        "struct(received_at, file_id, record_pos) AS origin",
    )
    stored_claims = claims.selectExpr(
        "claim_id",
        "status AS table_status",
        "amount_claimed AS table_amount",
        "true AS is_stored",
    )
    finding = """CASE WHEN is_stored IS NULL THEN 'feed_only'
                      WHEN origin IS NULL THEN 'table_only'
                      WHEN feed_status = table_status AND abs(feed_amount - table_amount) < 0.005
                      THEN 'same' ELSE 'differs' END AS finding"""
    return (
        last_per_key(feed_claims, ["claim_id"], ["origin"])
        .join(stored_claims, "claim_id", "full")
        .selectExpr(
            "claim_id",
            finding,
            "feed_status",
            "table_status",
            "feed_amount",
            "table_amount",
        )
    )
