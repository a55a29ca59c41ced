"""A small convolutional text classifier in NumPy.

Based on Kim, "Convolutional neural networks for sentence classification", 2014: filters of several
widths are convolved over word embeddings, max-pooled and passed to a logistic output layer.

Each word has several hashes: two of the full word, so that a single collision cannot confuse it
with another word, and one per stem (byte prefix), shared by inflected forms. Its embedding is the
sum of one learned vector per hash, concatenated with fixed evidence channels that measure how
strongly each hash indicates the positive class (similar to the word weighting in Wang and Manning,
2012). Max pooling only backpropagates through the highest-activation window, so without these
channels the filters would overfit to rare words long before finding the predictive ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from lakewarden.llm.arrays import mix64
from lakewarden.llm.words import LOW_BYTE_MASKS, iter_word_chunks

HASH_BITS = 21
# Hash value reserved for padding both ends of a text. Its embedding is zero.
PADDING = 0
WINDOWS_PER_STEP = 2**14


@dataclass(frozen=True)
class TrainingConfig:
    """Network architecture and training hyperparameters."""

    widths: tuple[int, ...] = (1, 2, 3)
    stem_bytes: tuple[int, ...] = (4, 6, 8)
    filters_per_width: int = 8
    embedding_rows: int = 2**17
    embedding_size: int = 8
    steps: int = 500
    batch_size: int = 32
    learning_rate: float = 0.02
    embedding_rate: float = 0.05
    weight_decay: float = 1e-4
    seed: int = 0


@dataclass
class ConvNet:
    plan: TrainingConfig
    embeddings: np.ndarray
    evidence: np.ndarray
    # Axes: (filter, window position, channel). Narrower filters are zero-padded on the right.
    filters: np.ndarray
    filter_biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Predict the positive-class probability of each non-null text, without truncation."""
        pooled = np.zeros((len(texts), len(self.filters)), np.float32)
        for i, hashes in enumerate(hash_texts(texts, self.plan)):
            pooled[i] = self.peaks(hashes)[0]
        return _sigmoid(
            np.maximum(pooled + self.filter_biases, 0) @ self.weights + self.bias
        )

    def embed(self, hashes: np.ndarray) -> np.ndarray:
        """Look up word vectors. The first axis of `hashes` indexes each word's hashes."""
        learned = self.embeddings.take(hashes % len(self.embeddings), axis=0).sum(
            axis=0
        )
        first, second, *stems = self.evidence.take(hashes)[..., None]
        return np.concatenate(
            [learned, np.minimum(first, second), np.maximum(first, second), *stems],
            axis=-1,
        )

    def peaks(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's maximum activation on a padded text and its window's start index."""
        n_filters, width, _ = self.filters.shape
        pooled = np.full(n_filters, -np.inf, np.float32)
        positions = np.zeros(n_filters, np.int64)
        for start in range(0, hashes.shape[1] - width + 1, WINDOWS_PER_STEP):
            vectors = self.embed(
                hashes[:, start : start + WINDOWS_PER_STEP + width - 1]
            )
            n_windows = len(vectors) - width + 1
            stacked = np.concatenate(
                [vectors[k : k + n_windows] for k in range(width)], axis=1
            )
            activations = self.filters.reshape(n_filters, -1) @ stacked.T
            chunk_argmax = activations.argmax(axis=1)
            chunk_max = activations[np.arange(n_filters), chunk_argmax]
            positions = np.where(chunk_max > pooled, start + chunk_argmax, positions)
            pooled = np.maximum(chunk_max, pooled)
        return pooled, positions


def hash_texts(texts: pa.Array, config: TrainingConfig) -> Iterator[np.ndarray]:
    """Yield a hash matrix per text, with one column per word and a padding window at each end."""
    padding = np.full(
        (2 + len(config.stem_bytes), max(config.widths)), PADDING, np.int32
    )
    for _, words in iter_word_chunks(texts):
        stems = (
            mix64(~(words.heads & LOW_BYTE_MASKS[size]) * (2 * size + 1))
            for size in config.stem_bytes
        )
        bits = np.stack([words.hashes, words.hashes << np.uint64(HASH_BITS), *stems])
        hashes = np.maximum(
            (bits >> np.uint64(64 - HASH_BITS)).astype(np.int32), PADDING + 1
        )
        for i in range(len(words.borders) - 1):
            yield np.concatenate(
                [padding, hashes[:, words.of_text(i)], padding], axis=1
            )


def train(
    texts: pa.Array, labels: np.ndarray, config: TrainingConfig = TrainingConfig()
) -> ConvNet:
    """Train a network on 0/1 labels, using Adam for dense parameters and SGD for embeddings.

    If either class is missing, skip training and predict the smoothed positive rate for every text.
    """
    rng = np.random.default_rng(config.seed)
    doc_freqs = np.zeros((2, 2**HASH_BITS), np.float32)
    for hashes, label in zip(hash_texts(texts, config), labels):
        # NumPy increments repeated indices only once, so this counts documents, not occurrences.
        doc_freqs[label, hashes] += 1
    prior = (labels.sum() + 0.5) / (len(labels) + 2)
    network = _init_network(
        config, _compute_wilson_evidence(*doc_freqs, prior), prior, rng
    )
    if len(set(labels)) < 2:
        return replace(network, weights=np.zeros_like(network.weights))

    # Use leave-one-out evidence to avoid target leakage: a text's label is unknown at inference.
    views = [
        replace(
            network,
            evidence=_compute_wilson_evidence(
                doc_freqs[0] - (1 - label), doc_freqs[1] - label, prior
            ),
        )
        for label in (0, 1)
    ]
    dense_params = [
        network.filters,
        network.filter_biases,
        network.weights,
        network.bias,
    ]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in dense_params] for _ in range(2)
    )
    for step in range(1, config.steps + 1):
        batch_indices = rng.integers(len(texts), size=config.batch_size)
        examples = list(hash_texts(texts.take(batch_indices), config))
        windows, vector_grads, dense_grads = compute_gradients(
            [views[label] for label in labels[batch_indices]],
            examples,
            labels[batch_indices],
        )
        lr_decay = 1 - (step - 1) / config.steps
        for param, grad, m, v in zip(
            dense_params, dense_grads, first_moments, second_moments
        ):
            grad = grad + config.weight_decay * param
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            scale = np.sqrt(v / (1 - 0.999**step)) + 1e-8
            param -= lr_decay * config.learning_rate * m / (1 - 0.9**step) / scale
        update = (
            lr_decay
            * config.embedding_rate
            * vector_grads[..., : config.embedding_size]
        ).astype("f4")
        for hashes in windows:
            np.subtract.at(network.embeddings, hashes % config.embedding_rows, update)
        network.embeddings[PADDING] = 0
    return network


def compute_gradients(
    views: Sequence[ConvNet], examples: Sequence[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the windows selected by max pooling and the gradients of the batch's mean log loss.

    Gradients are with respect to the windows' word vectors and the dense parameters (filters,
    filter biases, weights and bias). Each example is evaluated with its own view of the network;
    the views differ only in their `evidence`.
    """
    network = views[0]
    offsets = np.arange(network.filters.shape[1])
    windows = [
        hashes[:, view.peaks(hashes)[1][:, None] + offsets]
        for view, hashes in zip(views, examples)
    ]
    vectors = np.stack([view.embed(hashes) for view, hashes in zip(views, windows)])
    pooled = np.maximum(
        (vectors * network.filters).sum(axis=(2, 3)) + network.filter_biases, 0
    )
    logit_grads = (_sigmoid(pooled @ network.weights + network.bias) - labels) / len(
        labels
    )
    activation_grads = np.outer(logit_grads, network.weights) * (pooled > 0)
    filter_grads = np.einsum("bf,bfwc->fwc", activation_grads, vectors) * (
        network.filters != 0
    )
    return (
        np.stack(windows, axis=1),
        activation_grads[:, :, None, None] * network.filters,
        [
            filter_grads,
            activation_grads.sum(axis=0),
            logit_grads @ pooled,
            logit_grads.sum(keepdims=True),
        ],
    )


def _init_network(
    config: TrainingConfig, evidence: np.ndarray, prior: float, rng: np.random.Generator
) -> ConvNet:
    widths = np.repeat(config.widths, config.filters_per_width)
    width_mask = np.arange(widths.max()) < widths[:, None]
    filters = rng.normal(
        0, 0.3, (*width_mask.shape, config.embedding_size + 2 + len(config.stem_bytes))
    )
    # Start with positive weights on the evidence channels so that every filter responds to them.
    filters[..., config.embedding_size :] = np.abs(
        filters[..., config.embedding_size :]
    )
    return ConvNet(
        plan=config,
        embeddings=np.zeros((config.embedding_rows, config.embedding_size), np.float32),
        evidence=evidence,
        filters=(filters * width_mask[..., None] / widths[:, None, None]).astype(
            np.float32
        ),
        filter_biases=np.zeros(len(widths)),
        weights=np.full(len(widths), 0.1),
        bias=np.array([np.log(prior / (1 - prior))]),
    )


def _compute_wilson_evidence(
    neg_counts: np.ndarray, pos_counts: np.ndarray, prior: float
) -> np.ndarray:
    """Score how far the Wilson lower bound (z = 2) on each hash's positive rate exceeds `prior`."""
    evidence = np.zeros(len(pos_counts), np.float32)
    indices = np.flatnonzero(pos_counts > 0)
    neg_counts = np.maximum(neg_counts[indices], 0)
    pos_counts = pos_counts[indices]
    total = neg_counts + pos_counts
    lower_bound = (
        pos_counts + 2 - 2 * np.sqrt(pos_counts * neg_counts / total + 1)
    ) / (total + 4)
    evidence[indices] = np.maximum(
        (lower_bound - np.float32(prior)) / np.float32(1 - prior), 0
    )
    evidence[PADDING] = 0
    return evidence


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
