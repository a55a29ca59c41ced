"""Adverse event models: severity triage, event type classification and drug clustering."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, coalesce, col, concat, expr, lit, log
from pyspark.sql.types import StructField, StructType

from lakewarden.functions.columns import alias_columns
from lakewarden.functions.rules import is_severe
from lakewarden.functions.text import words
from lakewarden.lake import Lake, Run, safe_join_path
from lakewarden.operators import learning
from lakewarden.operators.joins import lookup
from lakewarden.operators.ordered import OrderedGroups, before
from lakewarden.pharma.signals import count_reactions
from lakewarden.session import cached, repartition_small_scan
from lakewarden.sources.sinks import write_batch
from lakewarden.sources.storage import materialize, create_scratch_dir, store

# Categorical features used alongside the narrative. Severity and outcome are never features.
CASE_FEATURE_COLUMNS = (
    "drug_name",
    "patient_age_group",
    "adverse_event_type",
    "reporter_type",
)
NUM_TERM_FEATURES = 2**15
# Additive smoothing applied to each (reaction type, term) count in naive Bayes.
SMOOTHING = 0.01


def score_severity(
    events: DataFrame,
    cutoff: date,
    lake: Lake,
    run: Run,
    most_passes: int = learning.MAX_ITERATIONS,
) -> DataFrame:
    """Train on reports before `cutoff` and predict `severe_probability` for those on or after it.

    Uses logistic regression on the tokens of the full narrative and the `CASE_FEATURE_COLUMNS`.
    """
    feature_exprs = (
        f"concat_ws('=', '{name}', lower(trim({name})))"
        for name in CASE_FEATURE_COLUMNS
    )
    terms = concat(words("narrative"), expr(f"array({', '.join(feature_exprs)})"))
    columns = alias_columns(terms=terms, label=is_severe().cast("double"))
    is_training = col("report_date") < cutoff
    model_path = lake.control_path("models", "severity_triage", run.id)
    training_df = events.filter(is_training).select(*columns)
    classifier = learning.logistic_regression(1e-3, most_passes)
    hashing_tf = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=NUM_TERM_FEATURES,
        binary=True,
    )
    fit_summary = learning.fit_and_save(hashing_tf, classifier, training_df, model_path)

    scoring_df = events.filter(~is_training).select("event_id", *columns)
    predictions = learning.predict(model_path, scoring_df).select(
        "event_id", "prediction", "label"
    )
    predictions = write_batch(
        predictions, lake.control_path("scores", "severity_triage"), run.id
    )
    auc = learning.area_under_roc(predictions)
    learning.report_quality(
        events.sparkSession,
        lake,
        run,
        "severity_triage",
        fit_summary,
        area_under_roc=auc,
    )
    return predictions.selectExpr("event_id", "prediction AS severe_probability")


def classify_event_types(
    events: DataFrame, cutoff: date, lake: Lake, run: Run
) -> DataFrame:
    """Return the `predicted_type` of each report that is unlabelled or dated on or after `cutoff`.

    Uses naive Bayes on the narrative tokens. The model is stored as two tables and applied with
    joins, so it scales to any number of types. Only types that share a term with the narrative are
    candidates; if there are none, the prediction falls back to the most frequent type.
    """
    is_training = (col("report_date") < cutoff) & col("adverse_event_type").isNotNull()
    terms = array_distinct(words("narrative"))
    columns = alias_columns(
        event_id="event_id", recorded_type="adverse_event_type", terms=terms
    )
    events = repartition_small_scan(events)
    training_df, scoring_df = (
        events.filter(condition).select(*columns)
        for condition in (is_training, ~is_training)
    )
    term_counts, type_stats = _fit_bayes(
        training_df, lake.control_path("models", "event_type_coding", run.id)
    )

    candidate_scores = (
        scoring_df.selectExpr(
            "event_id", "size(terms) AS length", "explode_outer(terms) AS term"
        )
        .join(term_counts, "term")
        .groupBy("event_id", "length", "type")
        .agg(*alias_columns(evidence=f"sum(log1p(reports / {SMOOTHING}D))"))
    )
    best_candidates = (
        lookup(
            candidate_scores,
            type_stats,
            ["type"],
            spread_by=["event_id"],
            keys_from=term_counts,
        )
        .groupBy("event_id")
        .agg(
            *alias_columns(
                best="max((prior + length * per_unseen_term + evidence, type)).type"
            )
        )
    )
    most_frequent_type = type_stats.selectExpr("max((prior, type)).type").scalar()
    predictions = scoring_df.join(best_candidates, "event_id", "left").select(
        "event_id",
        "recorded_type",
        coalesce("best", most_frequent_type).alias("predicted_type"),
    )
    predictions = write_batch(
        predictions, lake.control_path("scores", "event_type_coding"), run.id
    )
    accuracy = predictions.selectExpr(
        "avg(int(predicted_type = recorded_type))"
    ).first()[0]
    learning.report_quality(
        events.sparkSession,
        lake,
        run,
        "event_type_coding",
        learning.FitSummary(1),
        accuracy=accuracy,
    )
    return predictions


def cluster_drugs(
    events: DataFrame,
    lake: Lake,
    run: Run,
    num_clusters: int = 8,
    min_reports: int = 10,
    most_passes: int = learning.MAX_ITERATIONS,
) -> DataFrame:
    """Cluster drugs by their distribution of reaction types using k-means.

    Centroids are written to ``cluster_centres`` as the mean share per cluster and reaction type.
    """
    counts = count_reactions(events)
    with cached(_build_reaction_profiles(counts, min_reports)) as profiles:
        if profiles.isEmpty():
            return profiles.selectExpr("drug", "reports", "0 AS cluster_id")
        # The block solver fails if there are fewer distinct profiles than clusters.
        kmeans = KMeans(
            k=num_clusters, predictionCol="cluster_id", solver="row", seed=1
        )
        model = kmeans.setMaxIter(most_passes).setTol(1e-3).fit(profiles)
        assignments = model.transform(profiles).drop("features")
        assignments = write_batch(
            assignments, lake.control_path("drug_clusters"), run.id
        )
    num_iterations = model.summary.numIter
    cost = model.summary.trainingCost
    fit_summary = learning.FitSummary(
        num_iterations, converged=num_iterations < most_passes
    )
    learning.report_quality(
        events.sparkSession, lake, run, "drug_clusters", fit_summary, cost=cost
    )

    cluster_sizes = assignments.groupBy("cluster_id").agg(
        *alias_columns(drugs="count(*)")
    )
    centroids = (
        counts.join(assignments.withColumnRenamed("reports", "drug_reports"), "drug")
        .groupBy("cluster_id", "adverse_event_type")
        .agg(*alias_columns(shares="sum(reports / drug_reports)"))
        .join(cluster_sizes, "cluster_id")
        .selectExpr("cluster_id", "adverse_event_type", "shares / drugs AS share")
    )
    write_batch(centroids, lake.control_path("cluster_centres"), run.id)
    return assignments


def _fit_bayes(training_df: DataFrame, model_path: str) -> tuple[DataFrame, DataFrame]:
    """Save and return report counts per (`type`, `term`) and log-scale parameters per `type`."""
    # Append an empty sentinel term, which no narrative contains, to count the reports per type.
    term_counts = store(
        training_df.selectExpr(
            "recorded_type AS type", "explode(array_append(terms, '')) AS term"
        )
        .groupBy("type", "term")
        .agg(*alias_columns(reports="count(*)")),
        safe_join_path(model_path, "terms"),
    )
    vocab_size = term_counts.selectExpr("count(DISTINCT term)").scalar()
    type_stats = (
        term_counts.groupBy("type")
        .agg(
            *alias_columns(
                cases="sum(if(term = '', reports, 0))",
                terms="sum(if(term = '', 0, reports))",
            )
        )
        .select(
            "type",
            log("cases").alias("prior"),
            (-log(col("terms") / SMOOTHING + vocab_size)).alias("per_unseen_term"),
        )
    )
    return term_counts, store(type_stats, safe_join_path(model_path, "types"))


def _build_reaction_profiles(counts: DataFrame, min_reports: int) -> DataFrame:
    """Return each drug's report count and a sparse `features` vector of reaction type shares."""
    event_types = materialize(
        counts.select("adverse_event_type", lit(0).alias("list")).distinct()
    )
    feature_indices = OrderedGroups(["list"], ["adverse_event_type"]).scan(
        event_types, slot=before(F.sum, "1")
    )
    feature_indices = materialize(feature_indices.select("adverse_event_type", "slot"))
    # This struct matches the Parquet layout of a sparse vector, so it can be read back as one.
    vector_expr = f"""named_struct('type', 0Y, 'size', {feature_indices.count()}, 'indices', mix.slot,
                              'values', transform(mix.reports, part -> part / reports))"""
    profiles = (
        lookup(counts, feature_indices, ["adverse_event_type"], spread_by=["drug"])
        .groupBy("drug")
        .agg(
            *alias_columns(
                reports="sum(reports)",
                mix="sort_array(collect_list(struct(int(slot) AS slot, reports)))",
            )
        )
        .filter(col("reports") >= min_reports)
        .selectExpr("drug", "reports", f"{vector_expr} AS features")
    )
    path = safe_join_path(create_scratch_dir(counts.sparkSession), "profiles")
    profiles.write.parquet(path)
    schema = StructType([*profiles.schema[:2], StructField("features", VectorUDT())])
    return counts.sparkSession.read.schema(schema).parquet(path)
