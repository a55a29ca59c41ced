"""Sketch-based estimates and sampling for claims."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    expr,
    lit,
    percentile_approx,
    posexplode,
    sha2,
    substring,
)

from lakewarden.functions.columns import alias_columns
from lakewarden.functions.masking import mask
from lakewarden.functions.rules import is_high_value
from lakewarden.session import limit_sketch_partitions
from lakewarden.sources.storage import materialize
from lakewarden.sources.tables import create_single_partition_df

# 2^14 registers give a standard error of 0.8% in at most 16 KB.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def build_monthly_claimant_sketches(claims: DataFrame) -> DataFrame:
    """Compute the claim count and a HyperLogLog sketch of hashed claimants for each month."""
    return (
        limit_sketch_partitions(claims)
        .groupBy(*alias_columns(month="left(string(claim_date), 7)"))
        .agg(
            *alias_columns(
                claim_count="count(*)",
                sketch=f"hll_sketch_agg(xxhash64(claimant_name, ssn_last4), {SKETCH_BITS})",
            )
        )
    )


def estimate_distinct_claimants(sketches: DataFrame) -> DataFrame:
    """Estimate distinct claimants per month, per year and overall by merging monthly sketches."""
    return (
        sketches.withColumn(
            "claim_period", expr("explode(array(month, left(month, 4), 'all'))")
        )
        .groupBy("claim_period")
        .agg(
            *alias_columns(
                claim_count="sum(claim_count)",
                claimants="hll_sketch_estimate(hll_union_agg(sketch))",
            )
        )
    )


def estimate_amount_quantiles(
    claims: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the claimed amount per claim type and overall (null `claim_type`).

    For empty input, the overall rows have a count of 0 and a null amount.
    """
    placeholder = create_single_partition_df(
        claims.sparkSession, [{"claim_count": 0}], "claim_count bigint"
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx("amount_claimed", probabilities, QUANTILE_ACCURACY)
    return (
        limit_sketch_partitions(claims)
        .rollup("claim_type")
        .agg(*alias_columns(claim_count="count(*)", amounts=quantiles))
        .unionByName(placeholder, allowMissingColumns=True)
        .groupBy("claim_type")
        .agg(
            *alias_columns(
                claim_count="max(claim_count)", amounts="max_by(amounts, claim_count)"
            )
        )
        .select("*", posexplode(lit(list(percentiles))).alias("position", "percentile"))
        .selectExpr(
            "claim_type", "percentile", "claim_count", "amounts[position] AS amount"
        )
    )


def draw_audit_sample(
    claims: DataFrame, high_value_interval: int = 10, other_interval: int = 100
) -> DataFrame:
    """Draw a 1-in-N sample stratified by claim type and value class, with a sampling `weight`.

    Selects the claims whose IDs have the smallest SHA-256, so the sample is deterministic. Hashes
    are uniform, so claims are bucketed by hash prefix and the counts determine each bucket's quota.
    Only buckets that contribute to the sample are sorted, each independently.
    """
    stratum_keys = "claim_type, is_high_value"
    bucket_keys = ["claim_type", "is_high_value", "bucket"]
    bucketed = claims.withColumns(
        {"is_high_value": is_high_value(), "draw": sha2("claim_id", 256)}
    ).withColumn("bucket", substring("draw", 1, 3))
    quotas = materialize(
        bucketed.groupBy(*bucket_keys)
        .count()
        .selectExpr(
            *bucket_keys,
            f"sum(count) OVER (PARTITION BY {stratum_keys}) AS size",
            f"sum(count) OVER (PARTITION BY {stratum_keys} ORDER BY bucket) - count AS ahead",
        )
        .withColumn(
            "taken",
            expr(
                f"ceil(size / if(is_high_value, {high_value_interval}, {other_interval}))"
            ),
        )
        .filter("ahead < taken")
    )
    rank_expr = (
        f"ahead + row_number() OVER (PARTITION BY {stratum_keys}, bucket ORDER BY draw)"
    )
    return (
        bucketed.join(quotas, bucket_keys)
        .withColumn("position", expr(rank_expr))
        .filter("position <= taken")
        .select(
            "claim_id",
            "claim_type",
            "is_high_value",
            "amount_claimed",
            *alias_columns(claimant_mask=mask("claimant_name"), weight="size / taken"),
        )
    )
