"""Toxicity scores from a convolutional classifier, with thresholds calibrated by language."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    floor,
    lit,
    octet_length,
    sequence,
    xxhash64,
)

from lakewarden.llm.convnet import ConvNet, TrainingConfig, train
from lakewarden.llm.rows import pack_row_struct, text_or_empty
from lakewarden.operators.joins import lookup
from lakewarden.session import broadcast_with_code, repartition_small_scan
from lakewarden.sources.storage import materialize

SAMPLE_ROWS = 20_000
SAMPLE_BYTES = 32 * 2**20
# Texts are sampled in order of their signed 64-bit hash. The top 20% is held out for calibration.
MAX_SAMPLE_HASH = 2**63 // 5 * 3
DEFAULT_THRESHOLD = 0.5
# Calibration searches whole percentages in this range, for languages with at least
# MIN_EXAMPLES_PER_LABEL examples of each label.
THRESHOLD_PERCENTS = 10, 90
MIN_EXAMPLES_PER_LABEL = 10


@dataclass(frozen=True)
class Classifier:
    network: ConvNet
    # Texts with a hash at or above this value were not used for training.
    first_unseen_draw: int

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the toxicity probability, from 0 to 1, of each full, non-null text."""
        broadcast_network = broadcast_with_code(spark, self.network)

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(broadcast_network.value.scores(texts))

        return toxicity(text)


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    training: TrainingConfig = TrainingConfig(),
) -> Classifier:
    """Train on a deterministic sample of the distinct texts with `labels` (`doc_id`, `toxic`).

    The sample is capped at `sample_rows` untruncated texts and `sample_bytes` of text to bound
    training memory. Null labels are ignored, and conflicting labels resolve to toxic.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", _sample_hash(), text_or_empty().alias("text"))
    candidates = (
        texts.select("doc_id", "draw", octet_length("text").alias("bytes"))
        .filter((col("draw") <= MAX_SAMPLE_HASH) & (col("bytes") <= sample_bytes))
        .join(_deduplicate_labels(labels), "doc_id")
        .groupBy("draw")
        .agg(F.max("toxic").alias("toxic"), F.max("bytes").alias("bytes"))
        .orderBy("draw")
        .limit(sample_rows)
        .toArrow()
    )
    selected = candidates.filter(
        np.cumsum(candidates["bytes"].to_numpy(), dtype=np.int64) <= sample_bytes
    )
    sample = (
        texts.join(
            broadcast(spark.createDataFrame(selected.drop_columns("bytes"))), "draw"
        )
        .select("draw", "toxic", "text")
        .distinct()
        .orderBy("draw")
        .toArrow()
    )
    examples = sample["text"].combine_chunks()
    targets = np.array(sample["toxic"])
    del sample
    network = train(examples, targets, training)
    return Classifier(network, max(selected["draw"].to_pylist(), default=-(2**63)) + 1)


def calibrate_thresholds(scored: DataFrame) -> DataFrame:
    """Return (`language`, `threshold`) with the threshold that minimizes errors per language.

    `scored` has columns (`language`, `score`, `toxic`). Ties go to the threshold closest to
    `DEFAULT_THRESHOLD`. Languages with too few examples of either label are omitted.
    """
    histogram = scored.groupBy(
        "language", "toxic", floor(col("score") * 100).alias("percent")
    )
    return (
        histogram.count()
        .withColumn("cut", explode(sequence(*map(lit, THRESHOLD_PERCENTS))))
        .groupBy("language", (col("cut") / 100).alias("threshold"))
        .agg(
            expr("sum(if((percent >= cut) = (toxic = 1), 0, count)) AS errors"),
            expr(
                "least(sum(toxic * count), sum((1 - toxic) * count)) AS of_rarer_label"
            ),
        )
        .filter(col("of_rarer_label") >= MIN_EXAMPLES_PER_LABEL)
        .groupBy("language")
        .agg(
            expr(
                f"min_by(threshold, (errors, abs(threshold - {DEFAULT_THRESHOLD}), threshold))"
            ).alias("threshold")
        )
    )


def classify_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    classifier: Classifier | None = None,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Return the selected `columns` of `docs` with `score`, `threshold` and `rejected` added.

    The score depends only on the text; null is treated as empty. Thresholds are calibrated per
    `lang` on all held-out labelled texts, with null treated as its own language. Without labels,
    nothing is rejected. All rows are preserved, including duplicates, and existing columns with the
    same names as the outputs are replaced.
    """
    classifier = classifier or fit_classifier(docs, labels)
    scored = materialize(
        repartition_small_scan(docs).select(
            "doc_id",
            _sample_hash(),
            coalesce("lang", lit("")).alias("language"),
            classifier.score(docs.sparkSession, text_or_empty()).alias("score"),
            pack_row_struct(
                docs.select(*columns), replaced=["score", "threshold", "rejected"]
            ),
        )
    )
    holdout = scored.filter(col("draw") >= classifier.first_unseen_draw)
    thresholds = materialize(
        calibrate_thresholds(holdout.join(_deduplicate_labels(labels), "doc_id"))
    )
    return (
        lookup(scored, thresholds, ["language"], spread_by=["doc_id"])
        .fillna({"threshold": DEFAULT_THRESHOLD})
        .selectExpr("row.*", "score", "threshold", "score >= threshold AS rejected")
    )


def drop_toxic(
    docs: DataFrame, labels: DataFrame, classifier: Classifier | None = None
) -> DataFrame:
    """Filter out the rows of `docs` rejected by `classify_toxicity`, leaving the rest unchanged."""
    packed = docs.select(
        "doc_id", "text", "lang", pack_row_struct(docs).alias("source_row")
    )
    classified = classify_toxicity(packed, labels, classifier, columns=["source_row"])
    return classified.filter("NOT rejected").select("source_row.*")


def _sample_hash() -> Column:
    return xxhash64(text_or_empty()).alias("draw")


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    return valid_labels.groupBy("doc_id").agg(expr("int(max(int(toxic)) > 0) AS toxic"))
