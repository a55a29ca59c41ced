"""Spark ML training, persistence and evaluation, shared by the claim and adverse-event models."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, col, lit

from lakewarden.functions.columns import alias_columns
from lakewarden.lake import Lake, Run
from lakewarden.session import cached
from lakewarden.sources.sinks import write_batch
from lakewarden.sources.tables import create_single_partition_df

log = logging.getLogger(__name__)

QUALITY_SCHEMA = (
    "model string, metric string, value double, passes int, converged boolean"
)
# Training stops when the relative improvement falls below TOLERANCE, or after MAX_ITERATIONS.
TOLERANCE = 1e-4
MAX_ITERATIONS = 500
# Once regParam * example count reaches this value, rare features slow down logistic regression.
ILL_CONDITIONED_PENALTY = 10
CONDITIONING_VALUE = 1e8


@dataclass(frozen=True)
class FitSummary:
    """The number of training iterations and whether the model converged."""

    passes: int
    converged: bool = True


def fit_and_save(
    hasher: Transformer, estimator: Estimator, train_df: DataFrame, path: str
) -> FitSummary:
    """Fit a model to `label`, weighted by `count` if present, and save it to a new `path`.

    If the label is constant, training is skipped and the model always predicts that label (or 0 if
    there are no labels).
    """
    input_cols = [name for name in train_df.columns if name not in ("label", "count")]
    with cached(hasher.transform(train_df).drop(*input_cols)) as vectors:
        weighted = (
            vectors
            if "count" in vectors.columns
            else vectors.withColumn("count", lit(1))
        )
        min_label, max_label, total_weight = weighted.selectExpr(
            "min(label)", "max(label)", "sum(count)"
        ).first()
        if min_label == max_label:
            model = SQLTransformer(
                statement=f"SELECT *, {min_label or 0}D AS prediction FROM __THIS__"
            )
            iterations = 0
        else:
            if _is_ill_conditioned(estimator, total_weight):
                conditioning_df = _build_conditioning_example(
                    train_df.sparkSession,
                    hasher,
                    estimator.getRegParam() * total_weight,
                )
                weighted = weighted.unionByName(conditioning_df)
            model = estimator.fit(weighted, {estimator.weightCol: "count"})
            iterations = model.summary.totalIterations
    PipelineModel([hasher, model]).save(path)
    return FitSummary(iterations, converged=iterations < estimator.getMaxIter())


def logistic_regression(reg_param: float, max_iter: int) -> LogisticRegression:
    """Build an estimator without standardisation, so rare categories and words shrink the most."""
    return LogisticRegression(
        regParam=reg_param, standardization=False, maxIter=max_iter, tol=TOLERANCE
    )


def predict(path: str, df: DataFrame) -> DataFrame:
    """Add the saved model's `prediction`. For a classifier, this is the probability of label 1."""
    scored_df = PipelineModel.load(path).transform(df)
    if "probability" in scored_df.columns:
        return scored_df.withColumn(
            "prediction", vector_to_array(col("probability"))[1]
        )
    return scored_df


def area_under_roc(scored_df: DataFrame) -> float | None:
    """Return the ROC AUC of `prediction` on labelled rows, or None if either class is absent."""
    labelled_df = scored_df.filter("label IS NOT NULL")
    if not labelled_df.selectExpr("min(label) < max(label)").first()[0]:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="prediction").evaluate(
        labelled_df
    )


def report_quality(
    spark: SparkSession,
    lake: Lake,
    run: Run,
    model: str,
    fit: FitSummary,
    **metrics: float | None,
) -> None:
    """Write a model's `metrics` and `fit` summary to the ``model_quality`` table."""
    if not fit.converged:
        log.warning("The model %s had not converged after %d passes", model, fit.passes)
    rows = [
        {"model": model, "metric": name, "value": value}
        for name, value in metrics.items()
    ]
    quality_df = create_single_partition_df(
        spark, [row | asdict(fit) for row in rows], QUALITY_SCHEMA
    )
    write_batch(quality_df, lake.control_path("model_quality"), f"{run.id}-{model}")


def _is_ill_conditioned(estimator: Estimator, num_examples: int) -> bool:
    """Return whether the penalty on a rare feature dominates the loss after Spark's scaling."""
    is_unscaled = (
        isinstance(estimator, LogisticRegression) and not estimator.getStandardization()
    )
    return (
        is_unscaled
        and estimator.getRegParam() * num_examples >= ILL_CONDITIONED_PENALTY
    )


def _build_conditioning_example(
    spark: SparkSession, hasher: Transformer, total_penalty: float
) -> DataFrame:
    """Build a near-zero-weight example that keeps the iteration count from growing with the data.

    Spark's solver always divides a feature by its standard deviation, and hence its penalty by its
    variance. For a word seen once in n examples, this multiplies the penalty by n and shrinks the
    step size accordingly. This example adds four times the penalty to every variance, which bounds
    the scaled penalty by 1/4, the maximum curvature of the logistic loss. A feature value
    contributes quadratically to the variance but only linearly to the loss, so the optimal
    coefficients shift by about 4 / `CONDITIONING_VALUE`.
    """
    features = array_to_vector(
        array_repeat(lit(CONDITIONING_VALUE), hasher.getNumFeatures())
    )
    weight = lit(4 * total_penalty / CONDITIONING_VALUE**2)
    columns = alias_columns(features=features, label="0D", count=weight)
    return spark.range(1, numPartitions=1).select(*columns)
