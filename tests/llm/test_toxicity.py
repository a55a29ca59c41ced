"""Tests for the toxicity classifier. The toxic terms are invented words."""

from __future__ import annotations

import random
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from lakewarden.llm import convnet, queries, toxicity
from lakewarden.llm.tables import SCHEMAS
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, write_corpus
from tests.support import assert_rows_equal

FAST_TRAINING = convnet.TrainingConfig(steps=150)


def make_text_with_phrases(rng: random.Random, *phrases: str) -> str:
    return " ".join(
        [
            generate_text(rng, 15),
            *(f"{phrase} {generate_text(rng, 15)}" for phrase in phrases),
        ]
    )


@pytest.fixture(scope="module")
def labelled() -> list[tuple[int, str, str, int]]:
    rng = random.Random(10)
    toxic_terms = {"en": "Grubnik!", "de": "zorgwicht"}
    languages = rng.choices(list(toxic_terms), k=600)
    rows = []
    for doc_id, lang in enumerate(languages):
        is_toxic = rng.random() < 0.2
        text = make_text_with_phrases(rng, toxic_terms[lang] if is_toxic else "a")
        rows.append((doc_id, text, lang, int(is_toxic)))
    return rows


def create_labels_df(spark, rows):
    return spark.createDataFrame([(row[0], row[-1]) for row in rows], SCHEMAS["labels"])


def test_gradients_match_finite_differences(labelled):
    texts = pa.array([row[1] for row in labelled])
    labels = np.array([row[3] for row in labelled])
    network = convnet.train(texts, labels, replace(FAST_TRAINING, steps=5))
    network.filters = network.filters.astype(np.float64)
    examples = list(convnet.hash_texts(texts[:20], FAST_TRAINING))
    *_, dense_gradients = convnet.compute_gradients(
        [network] * 20, examples, labels[:20]
    )

    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels[:20] - network.scores(texts[:20]))).mean()

    dense_params = network.filters, network.filter_biases, network.weights, network.bias
    for param, gradient in zip(dense_params, dense_gradients):
        max_index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        base_loss = compute_loss()
        param[max_index] += 1e-3
        assert (compute_loss() - base_loss) / 1e-3 == pytest.approx(
            gradient[max_index], rel=0.05
        )
        param[max_index] -= 1e-3


def test_wider_filters_learn_toxic_phrase_of_non_toxic_words():
    rng = random.Random(11)
    labels = np.arange(1200) % 2
    texts = pa.array(
        (
            make_text_with_phrases(rng, "blue fish", "a")
            if label
            else make_text_with_phrases(rng, "a blue", "fish")
        )
        for label in labels
    )
    scores = convnet.train(texts[:1000], labels[:1000]).scores(texts[1000:])
    assert np.mean((scores >= 0.5) == labels[1000:]) >= 0.95


def test_classifies_held_out_documents_without_label_leakage(spark, tmp_path, labelled):
    def is_held_out(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % 5 == 0

    corrupted_labels = [(row[0], row[3] ^ is_held_out(row[0])) for row in labelled]
    tables = {
        "documents": documents(spark, labelled),
        "labels": create_labels_df(spark, corrupted_labels),
    }
    scores_df = queries.toxicity_scores(spark, write_corpus(spark, tmp_path, **tables))
    expected = [
        (doc_id, is_held_out(doc_id), toxic, bool(toxic))
        for doc_id, *_, toxic in labelled
    ]
    assert_rows_equal(
        scores_df.select("doc_id", "held_out", "predicted", "rejected"), expected
    )


def test_drop_toxic_keeps_edge_case_rows_and_detects_terms_at_any_position(
    spark, labelled, as_on_a_cluster
):
    labels_df = create_labels_df(
        spark, [*labelled, *labelled[:9], (None, 1), (3, None), (123456, 1)]
    )
    classifier = toxicity.fit_classifier(
        documents(spark, labelled), labels_df, training=FAST_TRAINING
    )
    long_text = generate_text(random.Random(12), 50_000)
    docs_df = documents(
        spark,
        [
            *make_edge_case_rows(),
            (1, f"{long_text} grubnik"),
            (2, f"ZORGWICHT {long_text}"),
        ],
    )
    filtered_df = toxicity.drop_toxic(docs_df, labels_df, classifier)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        filtered_df.select("doc_id", "text", "score"),
        [(*row, "extra") for row in make_edge_case_rows()],
    )


@pytest.mark.parametrize("rows, size", [(7, 10**6), (600, 1000)])
def test_training_sample_respects_row_and_byte_limits(
    spark, labelled, monkeypatch, rows, size
):
    monkeypatch.setattr(toxicity, "train", lambda texts, *_: texts.to_pylist())
    docs_df = documents(spark, labelled * 2)
    sample = toxicity.fit_classifier(
        docs_df, create_labels_df(spark, labelled), rows, size
    ).network
    assert (
        0 < len(set(sample)) == len(sample) <= rows
        and len("".join(sample).encode()) <= size
    )


def test_calibrates_threshold_per_language(spark):
    scores = {"shy": (0.1, 0.305), "loud": (0.795, 0.95), "plain": (0.1, 0.9)}
    rows = [
        (lang, pair[toxic], toxic) for lang, pair in scores.items() for toxic in (0, 1)
    ] * 10
    rows += [("rare", 0.2, 1), ("rare", 0.1, 0)]
    scored_df = spark.createDataFrame(rows, "language string, score double, toxic int")
    thresholds_df = toxicity.calibrate_thresholds(scored_df)
    assert_rows_equal(thresholds_df, [("shy", 0.3), ("loud", 0.8), ("plain", 0.5)])


@pytest.mark.parametrize("rows", [[], [(1, "a"), (2, None)]])
def test_rejects_no_documents_without_labels(spark, rows):
    classified_df = toxicity.classify_toxicity(
        documents(spark, rows), create_labels_df(spark, [])
    )
    assert_rows_equal(
        classified_df.select("score", "rejected"), [(0.25, False)] * len(rows)
    )
