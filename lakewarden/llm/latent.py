"""TF-IDF passage vectors and their distributed randomised singular value decomposition."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from lakewarden.llm.arrays import counts_to_offsets, concat_ranges
from lakewarden.llm.words import Words, iter_word_chunks
from lakewarden.session import SPLIT_BYTES, estimated_bytes

PASSAGE_WORDS = 64
STRIDE = PASSAGE_WORDS // 2
TERM_BITS = 20
NUM_TERMS = 2**TERM_BITS
PASSAGES_PER_STEP = 2048
SUBLINEAR_TF = np.append(0, 1 + np.log(np.arange(1, PASSAGE_WORDS + 1))).astype(
    np.float32
)
# Partial sums are shuffled in slices of this many values. A task merges about `FAN_IN` per slice.
SLICE_SIZE = 2**14
FAN_IN = 1000


class SparseMatrix(NamedTuple):
    """A sparse matrix of `height` rows in coordinate (COO) format, with entries sorted by row."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Return ``self @ dense``, accumulating the k-th entry of every row in step k."""
        counts = np.bincount(self.rows, minlength=self.height)
        row_order = np.argsort(-counts)
        row_starts = counts_to_offsets(counts)[row_order]
        product = np.zeros((self.height, dense.shape[1]), np.float32)
        for offset, num_rows in enumerate(
            self.height - np.cumsum(np.bincount(counts))[:-1]
        ):
            entries = row_starts[:num_rows] + offset
            terms = dense.take(self.columns[entries], axis=0)
            terms *= self.values[entries, None]
            product[:num_rows] += terms
        return product.take(np.argsort(row_order), axis=0)

    def add_gram_times(self, dense: np.ndarray, total: np.ndarray) -> None:
        """Add ``self.T @ self @ dense`` to `total`."""
        order = np.argsort(self.columns)
        used_columns, inverse = np.unique(self.columns[order], return_inverse=True)
        transposed = SparseMatrix(
            len(used_columns), inverse, self.rows[order], self.values[order]
        )
        total[used_columns] += transposed.times(self.times(dense))


class Passages(NamedTuple):
    """Sliding windows over `Words`, each with a text index, start and end offsets, and term counts."""

    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: SparseMatrix

    def tf_idf(
        self, idf: np.ndarray, column_of_term: np.ndarray
    ) -> tuple[SparseMatrix, np.ndarray]:
        """Return L2-normalised TF-IDF vectors, omitting terms mapped to -1, and their original norms."""
        height, rows, terms, counts = self.counts
        weights = SUBLINEAR_TF[counts] * idf[terms]
        row_starts = np.searchsorted(rows, np.arange(height))
        norms = np.sqrt(np.add.reduceat(weights * weights, row_starts))
        columns = column_of_term[terms]
        mapped = np.flatnonzero(columns >= 0)
        return (
            SparseMatrix(
                height,
                rows[mapped],
                columns[mapped],
                weights[mapped] / norms[rows[mapped]],
            ),
            norms,
        )


def hashes_to_terms(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - TERM_BITS)).astype(np.int32)


def iter_passages(
    words: Words, per_step: int = PASSAGES_PER_STEP
) -> Iterator[Passages]:
    """Yield half-overlapping windows of `PASSAGE_WORDS` covering all words, in batches of `per_step`."""
    lengths = np.diff(words.borders)
    passage_counts = np.maximum((lengths - 1) // STRIDE, lengths > 0)
    all_texts = np.repeat(np.arange(len(lengths)), passage_counts)
    all_starts = words.borders[all_texts] + STRIDE * concat_ranges(
        np.zeros_like(passage_counts), passage_counts
    )
    padding = np.full(PASSAGE_WORDS, NUM_TERMS, np.int32)
    windows = sliding_window_view(
        np.concatenate([hashes_to_terms(words.hashes), padding]), PASSAGE_WORDS
    )
    for offset in range(0, len(all_texts), per_step):
        texts = all_texts[offset : offset + per_step]
        starts = all_starts[offset : offset + per_step]
        ends = np.minimum(starts + PASSAGE_WORDS, words.borders[texts + 1])
        terms = windows[starts]
        terms[np.arange(PASSAGE_WORDS) >= (ends - starts)[:, None]] = NUM_TERMS
        terms.sort(axis=1)
        is_run_start = np.ones(terms.shape, bool)
        np.not_equal(terms[:, 1:], terms[:, :-1], out=is_run_start[:, 1:])
        run_starts = np.flatnonzero(is_run_start)
        counts = np.diff(run_starts, append=terms.size)
        distinct_terms = terms.take(run_starts)
        is_term = distinct_terms < NUM_TERMS
        entries = (
            run_starts[is_term] // PASSAGE_WORDS,
            distinct_terms[is_term].astype(np.intp),
            counts[is_term],
        )
        yield Passages(texts, starts, ends, SparseMatrix(len(texts), *entries))


def count_passage_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    """Return the total passage count of the `text` column and how many passages contain each term."""

    def accumulate(passages: Passages, total: np.ndarray) -> None:
        np.add.at(total, passages.counts.columns, 1.0)
        total[NUM_TERMS] += passages.counts.height

    total = sum_over_passages(texts, accumulate, (NUM_TERMS + 1,))
    return int(total[NUM_TERMS]), total[:NUM_TERMS]


def sum_over_passages(
    texts: DataFrame,
    accumulate: Callable[[Passages, np.ndarray], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Aggregate all passages of the `text` column into an array of `shape` using `accumulate`.

    Each task computes a partial sum. These are merged slice by slice on the executors, in two
    stages if there are many, and only the final total is collected to the driver.
    """

    def to_record_batch(slices: dict[int, np.ndarray]) -> pa.RecordBatch:
        values = pa.array([values.tobytes() for values in slices.values()], pa.binary())
        return pa.record_batch(
            {"start": pa.array(list(slices), pa.int64()), "values": values}
        )

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for _, words in iter_word_chunks(batch["text"]):
                for passages in iter_passages(words):
                    accumulate(passages, total)
        starts = range(0, total.size, SLICE_SIZE)
        slices = {start: total.ravel()[start : start + SLICE_SIZE] for start in starts}
        yield to_record_batch(
            {start: values for start, values in slices.items() if values.any()}
        )

    def merge_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = {}
        for batch in batches:
            for start, values in zip(batch["start"].to_pylist(), batch["values"]):
                slices[start] = slices.get(start, 0) + np.frombuffer(values.as_buffer())
        yield to_record_batch(slices)

    sums = texts.mapInArrow(compute_partial_sums, "start bigint, values binary")
    if max_salt := min(estimated_bytes(texts) // (SPLIT_BYTES * FAN_IN), FAN_IN):
        salted_sums = sums.repartition("start", spark_partition_id() % (max_salt + 1))
        sums = salted_sums.mapInArrow(merge_sums, sums.schema)
    total = np.zeros(shape)
    for start, values in (
        sums.repartition("start").mapInArrow(merge_sums, sums.schema).collect()
    ):
        total.ravel()[start : start + SLICE_SIZE] = np.frombuffer(values)
    return total


def randomised_svd(
    gram_matmul: Callable[[np.ndarray], np.ndarray],
    columns: int,
    rank: int,
    oversampling: int = 16,
    power_iterations: int = 0,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leading singular values and right singular vectors of a tall matrix A.

    `gram_matmul(X)` computes ``A.T @ A @ X`` in one pass over A. The Nyström method needs a single
    pass, plus one per power iteration (Halko, Martinsson and Tropp, "Finding structure with
    randomness", 2011; Tropp et al., "Fixed-rank approximation of a positive-semidefinite matrix
    from streaming data", 2017). Fewer than `rank` components are returned if A has a lower rank.
    """
    sketch_size = min(rank + oversampling, columns)
    sketch = np.random.default_rng(0).standard_normal((columns, sketch_size))
    for _ in range(power_iterations + 1):
        test_matrix = np.linalg.qr(sketch)[0]
        sketch = gram_matmul(test_matrix.astype(np.float32))
    eigenvalues, eigenvectors = np.linalg.eigh(test_matrix.T @ sketch)
    is_significant = eigenvalues > 1e-5 * eigenvalues[-1]
    gram_factor = (
        sketch @ eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
    vectors, values, _ = np.linalg.svd(gram_factor, full_matrices=False)
    return values[:rank], np.ascontiguousarray(vectors[:, :rank], np.float32)
