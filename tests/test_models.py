"""Tests for model quality on holdout data and handling of edge-case or empty training data."""

from __future__ import annotations

import random
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql.functions import col, desc, lit, when

from lakewarden import Run
from lakewarden.catalog import get_all_queries
from lakewarden.insurance import fraud
from lakewarden.insurance.models import estimate_payouts, score_denials
from lakewarden.operators import learning
from lakewarden.pharma.models import (
    CASE_FEATURE_COLUMNS,
    cluster_drugs,
    classify_event_types,
    score_severity,
)
from lakewarden.sources.tables import read_table, read_tables
from tests.odd_tables import make_source_rows, write_tables
from tests.support import create_df

CUTOFF = date(2025, 7, 1)


def area_under_roc(scores: pd.Series, is_positive: pd.Series) -> float:
    positives = is_positive.sum()
    negatives = (~is_positive).sum()
    return (scores.rank()[is_positive].mean() - (positives + 1) / 2) / negatives


def join_ground_truth(predictions, data_dir: str, table_name: str) -> pd.DataFrame:
    ground_truth = pd.read_parquet(f"{data_dir}/{table_name}.parquet")
    return predictions.toPandas().merge(ground_truth, validate="one_to_one")


def read_quality_metric(spark, lake) -> float:
    [row] = spark.read.parquet(lake.control_path("model_quality")).collect()
    assert row.converged
    return row.value


def test_denial_model_meets_auc_threshold_without_label_leakage(
    spark, sample_dir, lake
):
    claims, policies = read_tables(spark, sample_dir, "claims", "policies")
    predictions = join_ground_truth(
        score_denials(claims, policies, CUTOFF, lake, Run()), sample_dir, "claims"
    )
    assert len(predictions) == claims.where(col("claim_date") >= CUTOFF).count()
    labelled = predictions[predictions.status.isin(["approved", "denied"])]
    auc = area_under_roc(labelled.denial_probability, labelled.status == "denied")
    assert auc >= 0.72
    assert read_quality_metric(spark, lake) == pytest.approx(auc, abs=0.005)

    masked_status = when(col("claim_date") < CUTOFF, col("status")).otherwise("denied")
    rescored_df = score_denials(
        claims.withColumn("status", masked_status), policies, CUTOFF, lake, Run()
    )
    original_scores = dict(zip(predictions.claim_id, predictions.denial_probability))
    assert dict(rescored_df.collect()) == pytest.approx(original_scores, abs=1e-9)


def test_payout_model_beats_mean_ratio_baseline(spark, sample_dir, lake):
    tables = read_tables(spark, sample_dir, "claims", "policies")
    estimates = estimate_payouts(*tables, CUTOFF, lake, Run()).toPandas()
    claims = pd.read_parquet(f"{sample_dir}/claims.parquet").merge(
        estimates, how="left"
    )
    claims = claims.astype({"amount_claimed": float, "amount_approved": float})
    holdout = claims[claims.claim_date >= CUTOFF]
    assert holdout.expected_approved.between(
        0, holdout.amount_claimed.clip(lower=0)
    ).all()

    labelled = claims.query("status == 'approved' and amount_claimed > 0")
    payout_ratio = labelled.amount_approved / labelled.amount_claimed
    is_holdout = labelled.claim_date >= CUTOFF
    mae = (
        (labelled.expected_approved / labelled.amount_claimed - payout_ratio)[
            is_holdout
        ]
        .abs()
        .mean()
    )
    assert (
        mae
        <= 0.6
        * (payout_ratio[is_holdout] - payout_ratio[~is_holdout].mean()).abs().mean()
    )
    assert read_quality_metric(spark, lake) == pytest.approx(mae)


def test_severity_model_meets_auc_threshold_without_label_leakage(
    spark, sample_dir, lake
):
    events = read_table(spark, sample_dir, "adverse_events")
    predictions = join_ground_truth(
        score_severity(events, CUTOFF, lake, Run()), sample_dir, "adverse_events"
    )
    assert (
        area_under_roc(predictions.severe_probability, predictions.severity == "severe")
        >= 0.78
    )

    masked_severity = when(col("report_date") < CUTOFF, col("severity")).otherwise(
        "severe"
    )
    masked_events = events.withColumns(
        {"severity": masked_severity, "outcome": lit("fatal")}
    )
    rescored_df = score_severity(masked_events, CUTOFF, lake, Run())
    original_scores = dict(zip(predictions.event_id, predictions.severe_probability))
    assert dict(rescored_df.collect()) == pytest.approx(original_scores, abs=1e-9)


def test_event_type_classifier_meets_accuracy_threshold(spark, sample_dir, lake):
    predictions = classify_event_types(
        read_table(spark, sample_dir, "adverse_events"), CUTOFF, lake, Run()
    )
    labelled = join_ground_truth(predictions, sample_dir, "adverse_events").dropna(
        subset="adverse_event_type"
    )
    assert (labelled.report_date >= CUTOFF).all()
    accuracy = (labelled.predicted_type == labelled.adverse_event_type).mean()
    assert accuracy >= 0.62
    assert read_quality_metric(spark, lake) == pytest.approx(accuracy)


def test_clusters_are_compact_and_centroids_are_saved(spark, sample_dir, lake):
    assignments = cluster_drugs(
        read_table(spark, sample_dir, "adverse_events"), lake, Run()
    )
    cluster_ids = assignments.toPandas().set_index("drug").cluster_id.sort_index()
    events = pd.read_parquet(f"{sample_dir}/adverse_events.parquet")
    counts = pd.crosstab(
        events.drug_name.str.strip(" ").str.lower(), events.adverse_event_type
    )
    profiles = counts.div(counts.sum(axis=1), axis=0)[counts.sum(axis=1) >= 10]
    assert list(cluster_ids.index) == list(profiles.index)

    centroids = profiles.groupby(cluster_ids).mean()
    distances = centroids.apply(
        lambda centroid: ((profiles - centroid) ** 2).sum(axis=1), axis=1
    )
    assert (distances.idxmin() == cluster_ids).mean() >= 0.95
    inertia = sum(
        distances.loc[cluster_id, drug] for drug, cluster_id in cluster_ids.items()
    )
    assert inertia <= 0.6 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    for row in spark.read.parquet(lake.control_path("cluster_centres")).collect():
        assert row.share == pytest.approx(
            centroids.loc[row.cluster_id, row.adverse_event_type]
        )


def test_fit_reports_non_convergence_at_iteration_limit(spark, sample_dir, lake):
    events = read_table(spark, sample_dir, "adverse_events")
    score_severity(events, CUTOFF, lake, Run(), most_passes=2)
    [row] = spark.read.parquet(lake.control_path("model_quality")).collect()
    assert (row.passes, row.converged) == (2, False)


def test_large_fit_converges_with_rare_terms(spark, lake):
    events = spark.range(100_000, numPartitions=2).selectExpr(
        "string(id) AS event_id",
        "date(if(id < 99000, '2024-01-01', '2026-01-01')) AS report_date",
        "if(pmod(hash(id), 12) < id % 10, 'severe', 'mild') AS severity",
        "'sign' || id % 10 || ' word' || int(1e6 / (1 + pmod(xxhash64(id), 1e6))) AS narrative",
        *(f"'same' AS {name}" for name in CASE_FEATURE_COLUMNS),
    )
    assert score_severity(events, CUTOFF, lake, Run(), most_passes=50).count() == 1000
    assert read_quality_metric(spark, lake) >= 0.7


def test_large_fit_converges_to_optimum_in_few_iterations(spark, tmp_path):
    rows = [
        ([f"kind{n % 3}", f"word{n}"], float(label), 3**n * (1 + label * (n % 5)))
        for n in range(16)
        for label in (0, 1)
    ]
    train_df = spark.createDataFrame(
        rows, "terms array<string>, label double, count bigint"
    )
    hasher = HashingTF(inputCol="terms", outputCol="features", numFeatures=256)
    reg_param, path = 1e-3, str(tmp_path / "model")
    regression = (
        learning.logistic_regression(reg_param, 50).setWeightCol("count").setTol(1e-9)
    )
    assert learning.fit_and_save(
        hasher, regression, train_df.coalesce(1), path
    ).converged

    predictions = learning.predict(path, train_df).collect()
    features = np.array([[1, *row.features.toArray()] for row in predictions])
    labels, counts = np.array([(row.label, row["count"]) for row in predictions]).T
    sample_weights = counts / counts.sum()
    reg_matrix = np.diag([0] + [reg_param] * 256)
    coefficients = np.zeros(257)
    # Compute a reference solution using Newton's method on the same regularised loss.
    for _ in range(20):
        probs = 1 / (1 + np.exp(-features @ coefficients))
        gradient = (
            features.T @ (sample_weights * (probs - labels)) + reg_matrix @ coefficients
        )
        hessian = (
            features.T * (sample_weights * probs * (1 - probs)) @ features + reg_matrix
        )
        coefficients -= np.linalg.solve(hessian, gradient)
    assert [row.prediction for row in predictions] == pytest.approx(probs, abs=1e-6)


def test_classification_and_clustering_scale_to_50k_event_types(spark, lake):
    events = spark.range(100_000).selectExpr(
        "string(id) AS event_id",
        "date(if(id < 50000, '2024-01-01', '2026-01-01')) AS report_date",
        "'drug' || id % 100 AS drug_name",
        "'type' || id % 50000 AS adverse_event_type",
        "'sign' || id % 50000 || ' site' || id % 10000 AS narrative",
    )
    predictions = classify_event_types(events, CUTOFF, lake, Run())
    assert predictions.where("predicted_type = recorded_type").count() == 50_000
    assert cluster_drugs(events, lake, Run()).count() == 100
    assert spark.read.parquet(lake.control_path("cluster_centres")).count() == 50_000


def test_injected_anomalies_rank_highest_with_expected_reason(spark):
    rng = random.Random(2)
    normal_claims = [
        {
            "claim_id": f"C{i}",
            "policy_number": "P",
            "claimant_name": f"Claimant {i}",
            "ssn_last4": "0000",
            "claim_type": "fire",
            "claim_date": date(2024, 6, 1),
            "created_at": datetime(2024, 6, rng.randint(2, 9)),
            "amount_claimed": Decimal(rng.randint(500, 2000)),
        }
        for i in range(300)
    ]
    anomalies = {
        "large_amount": {"amount_claimed": Decimal(400_000)},
        "late_report": {"created_at": datetime(2025, 6, 1)},
        "unknown_policy": {"policy_number": "gone"},
        "entered_before_loss": {"created_at": datetime(2024, 5, 1)},
    }
    claims = [
        claim | overrides | {"claim_id": reason}
        for claim, (reason, overrides) in zip(normal_claims, anomalies.items())
    ]
    claims += [
        claim | {"claimant_name": "Often"} for claim in normal_claims[4:14]
    ] + normal_claims[14:]
    policy_term = {"start_date": date(2024, 1, 1), "end_date": date(2024, 12, 31)}
    policies = create_df(spark, "policies", [{"policy_number": "P", **policy_term}])
    scores = fraud.score_anomalies(create_df(spark, "claims", claims), policies)
    top_rows = scores.orderBy(desc("anomaly_score")).take(14)
    expected = {reason: reason for reason in anomalies} | {
        f"C{n}": "frequent_claimant" for n in range(4, 14)
    }
    assert {row.claim_id: row.main_reason for row in top_rows} == expected


@pytest.mark.parametrize(
    "name, table, condition",
    [
        ("claim_denial_model", "claims", "claim_date >= '2025-07-01'"),
        ("approved_amount_model", "claims", "claim_date >= '2025-07-01'"),
        ("claim_anomaly_scores", "claims", "true"),
        ("severity_triage_model", "adverse_events", "report_date >= '2025-07-01'"),
    ],
)
def test_all_edge_case_rows_get_finite_scores(
    spark, odd_dir, as_on_a_cluster, name, table, condition
):
    predictions = get_all_queries()[name](spark, odd_dir).toPandas()
    assert (
        len(predictions)
        == read_table(spark, odd_dir, table).where(condition).count()
        > 0
    )
    assert np.isfinite(predictions.select_dtypes(float)).all(axis=None)


def test_models_return_defaults_without_training_data(spark, tmp_path):
    claims = [row | {"claim_date": CUTOFF} for row in make_source_rows("claims", 3)]
    events = [
        row | {"report_date": CUTOFF} for row in make_source_rows("adverse_events", 3)
    ]
    data_dir = write_tables(tmp_path, claims=claims, adverse_events=events)
    expected_by_model = {
        "claim_denial_model": [0.0] * 3,
        "approved_amount_model": [0.0] * 3,
        "severity_triage_model": [0.0] * 3,
        "event_type_coding_model": [None] * 3,
        "drug_profile_clusters": [],
    }
    for name, expected in expected_by_model.items():
        assert [
            row[-1] for row in get_all_queries()[name](spark, data_dir).collect()
        ] == expected


def test_single_training_class_is_always_predicted(spark, lake):
    rows = [
        row | {"adverse_event_type": "skin"}
        for row in make_source_rows("adverse_events", 40)
    ]
    predictions = classify_event_types(
        create_df(spark, "adverse_events", rows), CUTOFF, lake, Run()
    )
    assert {row.predicted_type for row in predictions.collect()} == {"skin"}


@pytest.mark.parametrize("mixes", [["x"], ["xy", "xz", "xyz"]])
def test_fewer_profiles_than_clusters(spark, lake, mixes):
    rows = [
        {"drug_name": f"{mix}-{suffix}", "adverse_event_type": event_type}
        for mix in mixes
        for suffix in "ab"
        for event_type in mix * 10
    ]
    assignments = cluster_drugs(
        create_df(spark, "adverse_events", rows), lake, Run()
    ).collect()
    pairs = {(row.drug[:-2], row.cluster_id) for row in assignments}
    assert len(assignments) == 2 * len(mixes)
    assert len(pairs) == len({cluster_id for _, cluster_id in pairs}) == len(mixes)
