"""Models that predict claim outcomes from the data available when a claim is entered.

Both train on claims dated before a cutoff and score the rest. Outcome fields (status, approved
amount, adjuster, update time) and PII are never used as features.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from lakewarden.functions.columns import alias_columns
from lakewarden.insurance.policies import join_policies
from lakewarden.lake import Lake, Run
from lakewarden.operators import learning
from lakewarden.sources.sinks import write_batch
from lakewarden.sources.storage import materialize

# Numeric features are coarsely binned, so any number of claims reduces to few distinct examples.
NUM_HASH_FEATURES = {
    "kind": "lower(trim(claim_type))",
    "product": "lower(trim(policy_type))",
    "kind_and_product": "lower(concat_ws('/', trim(claim_type), trim(policy_type)))",
    "standing": "coalesce(lower(trim(policy_status)), 'no policy')",
    "outside_term": "double(in_term <=> false)",
    "above_limit": "double(over_limit <=> true)",
    "uncovered_share": (
        "round(if(over_limit AND coverage_limit >= 0, 1 - coverage_limit / claimed, 0), 1)"
    ),
    "size": "round(2 * log1p(greatest(claimed, 0))) / 2",
    "medical_share": "round(least(greatest(try_divide(medical_expenses, claimed), 0), 1), 1)",
    "report_delay": "round(2 * log1p(greatest(datediff(created_at, claim_date), 0))) / 2",
    "delay_unknown": "double(created_at IS NULL)",
}
FEATURE_SLOTS = 2**12

DENIAL_LABEL = "CASE status WHEN 'denied' THEN 1D WHEN 'approved' THEN 0D END"
APPROVED_RATIO_LABEL = (
    "if(status = 'approved' AND claimed > 0, amount_approved / claimed, NULL)"
)


def score_denials(
    claims: DataFrame,
    policies: DataFrame,
    cutoff: date,
    lake: Lake,
    run: Run,
    max_iter: int = learning.MAX_ITERATIONS,
) -> DataFrame:
    """Predict `denial_probability` for claims on or after `cutoff` using logistic regression."""
    train_df, test_df = _split_by_cutoff(claims, policies, cutoff, DENIAL_LABEL)
    model_path = lake.control_path("models", "claim_denial", run.id)
    regression = learning.logistic_regression(1e-4, max_iter).setWeightCol("count")
    weighted_examples = materialize(
        train_df.groupBy(*NUM_HASH_FEATURES, "label").count()
    )
    fit_result = learning.fit_and_save(
        _build_feature_hasher(), regression, weighted_examples, model_path
    )
    scored = learning.predict(model_path, test_df).select(
        "claim_id", "prediction", "label"
    )
    scored = write_batch(scored, lake.control_path("scores", "claim_denial"), run.id)
    auc = learning.area_under_roc(scored)
    learning.report_quality(
        claims.sparkSession, lake, run, "claim_denial", fit_result, area_under_roc=auc
    )
    return scored.selectExpr("claim_id", "prediction AS denial_probability")


def estimate_payouts(
    claims: DataFrame,
    policies: DataFrame,
    cutoff: date,
    lake: Lake,
    run: Run,
    max_iter: int = learning.MAX_ITERATIONS,
) -> DataFrame:
    """Predict the payout, if approved, for claims on or after `cutoff`.

    Fits a linear regression on the ratio of the approved amount to the claimed amount.
    """
    train_df, test_df = _split_by_cutoff(claims, policies, cutoff, APPROVED_RATIO_LABEL)
    model_path = lake.control_path("models", "approved_amount", run.id)
    regression = LinearRegression(
        regParam=1e-4, solver="l-bfgs", maxIter=max_iter, tol=learning.TOLERANCE
    ).setWeightCol("count")
    # Clip ratios to [0, 1], since outliers from mistyped amounts would distort the fit.
    aggregations = alias_columns(
        label="avg(least(greatest(label, 0D), 1D))", count="count(*)"
    )
    weighted_examples = materialize(
        train_df.groupBy(*NUM_HASH_FEATURES).agg(*aggregations)
    )
    fit_result = learning.fit_and_save(
        _build_feature_hasher(), regression, weighted_examples, model_path
    )
    scored = learning.predict(model_path, test_df).selectExpr(
        "claim_id",
        "amount_claimed",
        "least(greatest(prediction, 0D), 1D) AS share",
        "label",
    )
    scored = write_batch(scored, lake.control_path("scores", "approved_amount"), run.id)
    mae = scored.selectExpr("avg(abs(share - label))").first()[0]
    learning.report_quality(
        claims.sparkSession, lake, run, "approved_amount", fit_result, mean_error=mae
    )
    return scored.selectExpr(
        "claim_id",
        "amount_claimed",
        "share * greatest(amount_claimed, 0) AS expected_approved",
    )


def _build_feature_hasher() -> FeatureHasher:
    """Build a feature hasher, which needs no vocabulary and so tolerates new or misspelled values."""
    return FeatureHasher(
        inputCols=list(NUM_HASH_FEATURES),
        outputCol="features",
        numFeatures=FEATURE_SLOTS,
    )


def _split_by_cutoff(
    claims: DataFrame, policies: DataFrame, cutoff: date, label_expr: str
) -> tuple[DataFrame, DataFrame]:
    """Build features and split into labeled claims before `cutoff` and all claims on or after it."""
    enriched = join_policies(claims, policies).withColumn(
        "claimed", expr("double(amount_claimed)")
    )
    columns = alias_columns(**NUM_HASH_FEATURES, label=label_expr)
    is_before_cutoff = col("claim_date") < cutoff
    return (
        enriched.filter(is_before_cutoff).select(*columns).filter("label IS NOT NULL"),
        enriched.filter(~is_before_cutoff).select(
            "claim_id", "amount_claimed", *columns
        ),
    )
