"""Reports that compare claims with policy coverage and premiums.

A group policy can account for a large share of all claims. To avoid data skew, none of these
reports shuffles all of a policy's claims into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, expr

from lakewarden.functions.columns import alias_columns
from lakewarden.functions.masking import mask
from lakewarden.functions.money import total
from lakewarden.functions.times import month_start
from lakewarden.operators.joins import lookup
from lakewarden.operators.ordered import OrderedGroups, before


def join_policies(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Enrich each claim with its policy's attributes, which are null if no policy matches."""
    policy_terms = policies.select(
        "policy_number",
        "policy_type",
        "start_date",
        "end_date",
        "coverage_limit",
        *alias_columns(
            policy_status="status",
            holder_mask=mask("policy_holder"),
            policy_found="true",
        ),
    )
    return lookup(
        claims, policy_terms, ["policy_number"], spread_by=["claim_id"]
    ).withColumns(
        {
            "policy_found": expr("policy_found IS NOT NULL"),
            "in_term": expr("claim_date BETWEEN start_date AND end_date"),
            "over_limit": expr("amount_claimed > coverage_limit"),
        }
    )


def check_coverage(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Check whether each claim is within its policy's term and limit and was filed by the holder."""
    masked = claims.withColumn("claimant_mask", mask("claimant_name"))
    return join_policies(masked, policies).selectExpr(
        "claim_id",
        "policy_number",
        "claimant_mask",
        "policy_found",
        "policy_type",
        "in_term",
        "over_limit",
        "claimant_mask = holder_mask AS claimant_is_holder",
    )


def compute_loss_ratios(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Compute the ratio of approved amounts to premiums per policy type and coverage start year."""
    policy_totals = claims.groupBy("policy_number").agg(
        *alias_columns(
            claims="count(*)",
            claimed=total("amount_claimed"),
            approved=total("amount_approved"),
        )
    )
    return (
        policies.join(policy_totals, "policy_number", "left")
        .groupBy("policy_type", *alias_columns(start_year="year(start_date)"))
        .agg(
            *alias_columns(
                policy_count="count(*)",
                premium_total=total("premium_amount"),
                claim_count="coalesce(sum(claims), 0)",
                claimed_total=total("claimed"),
                approved_total=total("approved"),
            )
        )
        .selectExpr(
            "*",
            "try_divide(double(approved_total), double(premium_total)) AS loss_ratio",
        )
    )


def compute_coverage_erosion(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Compute each policy's running approved total by date and flag the first limit breach.

    Refunds can bring the running total back under the limit, so a breach counts as the first only
    if no earlier running total exceeded the limit.
    """
    policy_history = OrderedGroups(["policy_number"], ["claim_date", "claim_id"])
    approved = claims.filter("amount_approved IS NOT NULL").select(
        "claim_id", "policy_number", "claim_date", "amount_approved"
    )
    with_running_total = policy_history.scan(
        approved, earlier=before(F.sum, "amount_approved")
    ).withColumn("approved_so_far", expr("(earlier + amount_approved)::decimal(22,2)"))
    with_prior_max = policy_history.scan(
        with_running_total, earlier_peak=before(F.max, "approved_so_far")
    )
    limits = policies.select("policy_number", "coverage_limit")
    with_limits = lookup(
        with_prior_max,
        limits,
        ["policy_number"],
        ["claim_id"],
        "inner",
        keys_from=approved,
    )
    return with_limits.select(
        "claim_id",
        "policy_number",
        "approved_so_far",
        *alias_columns(
            limit_left="coverage_limit - approved_so_far",
            first_breach="""approved_so_far > coverage_limit
                            AND coalesce(earlier_peak <= coverage_limit, true)""",
        ),
    )


def compute_earned_premium(policies: DataFrame) -> DataFrame:
    """Compute policies in force, covered days and earned premium per policy type and month.

    Policies are pre-aggregated by start and end month before being exploded into calendar months,
    so even for decades-long terms the cost is bounded by the distinct pairs of months.
    """
    first_month_days = (
        "(datediff(least(end_date, last_day(start_date)), start_date) + 1)"
    )
    term_totals = (
        policies.filter("end_date >= start_date")
        .withColumn(
            "rate",
            expr("double(premium_amount) / (datediff(end_date, start_date) + 1)"),
        )
        .groupBy(
            "policy_type",
            *alias_columns(
                head=month_start("start_date"), tail=month_start("end_date")
            ),
        )
        .agg(
            *alias_columns(
                policies="count(*)",
                daily_premium="sum(rate)",
                in_head=f"struct(sum({first_month_days}) AS days, sum({first_month_days} * rate) AS earned)",
                in_tail="struct(sum(day(end_date)) AS days, sum(day(end_date) * rate) AS earned)",
            )
        )
    )
    days_in_month = "day(last_day(month_start))"
    proration_expr = f"""CASE month_start WHEN head THEN in_head WHEN tail THEN in_tail
                ELSE struct(policies * {days_in_month} AS days, daily_premium * {days_in_month} AS earned) END"""
    return (
        term_totals.withColumn(
            "offset", expr("explode(sequence(0, int(months_between(tail, head))))")
        )
        .withColumn("month_start", add_months("head", "offset"))
        .withColumn("share", expr(proration_expr))
        .groupBy("policy_type", "month_start")
        .agg(
            *alias_columns(
                policies_in_force="sum(policies)",
                covered_days="sum(share.days)",
                earned_premium="sum(share.earned)",
            )
        )
    )
