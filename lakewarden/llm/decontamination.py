"""Detect verbatim and paraphrased benchmark contamination in documents.

Documents and benchmark items are split into TF-IDF passages. A randomised SVD over both defines a
latent space, where each corpus passage is compared with the items by cosine similarity. A candidate
is confirmed if enough of the item's words appear in order nearby (longest common subsequence), with
a lower threshold when the answer is also present. Reordered phrases count as in order. A single
long n-gram match is sufficient and is found by hash lookup, regardless of cosine similarity or word
frequency. The corpus is scanned three times and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    concat,
    exists,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from lakewarden.llm import latent
from lakewarden.llm.arrays import counts_to_offsets, concat_ranges, find_run_starts
from lakewarden.llm.latent import (
    PASSAGE_WORDS,
    STRIDE,
    NUM_TERMS,
    Passages,
    iter_passages,
    hashes_to_terms,
)
from lakewarden.llm.rows import pack_row_struct, text_or_empty
from lakewarden.llm.words import Words, split_words, iter_word_chunks
from lakewarden.session import broadcast_with_code, repartition_small_scan
from lakewarden.sources.storage import materialize

LEAKS_TYPE = "array<struct<item_id: bigint, overlap: double, has_answer: boolean>>"
LEAKS_ARROW_TYPE = pa.list_(
    pa.struct(
        {"item_id": pa.int64(), "overlap": pa.float64(), "has_answer": pa.bool_()}
    )
)
# The latent space uses the items' key terms: the top terms covering this fraction of passage weight.
KEY_TERM_WEIGHT_FRACTION = 0.9
# Smooths passage frequencies, so an item's leaked words do not weigh far less than its other words.
IDF_PRIOR = 10
# Number of trailing words used as the answer when an item has none.
TRAILING_WORDS = 4
PHRASE_WORDS = 4
NGRAM_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
# Template phrases do not identify an item. A template phrase must occur in more than this fraction
# of all items, and in at least `MIN_TEMPLATE_ITEMS` of them.
TEMPLATE_ITEM_FRACTION = 0.5
MIN_TEMPLATE_ITEMS = 6


@dataclass(frozen=True)
class LeakSearchConfig:
    """Thresholds and tuning parameters for leak detection."""

    rank: int = 128
    power_iterations: int = 0
    # Minimum candidate cosine similarity, as a fraction of what a verbatim match would score.
    least_cosine_share: float = 0.1
    # Overlap is the fraction of an item passage's words, and of its key words, matched in order.
    least_overlap: float = 0.6
    least_overlap_with_answer: float = 0.4
    # Matches with fewer words are indistinguishable from chance.
    least_words: int = 6
    # An n-gram match of this length is a leak regardless of overlap (Brown et al., 2020).
    quotation_words: int = 13
    # Approximate text size of each broadcast block of the benchmark.
    block_bytes: int = 2**20


class _TargetPassage(NamedTuple):
    """A benchmark item passage, preprocessed for candidate verification."""

    item_id: int | None
    words: list[int]
    telling_words: list[int]
    # Bitmasks over positions in `words`, marking the key words and the start of each phrase.
    telling_places: int
    phrase_places: dict[tuple[int, ...], int]
    template_phrase_places: int
    answer: bytes
    words_to_answer_end: int

    def phrases_in(self, text: Sequence[int]) -> int:
        """Return a bitmask of the starts of phrases found in `text`, excluding template-only runs."""
        starts = sum(
            map(self.phrase_places.get, self.phrase_places.keys() & _iter_phrases(text))
        )
        match_mask = starts & ~self.template_phrase_places
        while adjacent := (match_mask << 1 | match_mask >> 1) & starts & ~match_mask:
            match_mask |= adjacent
        return match_mask


class _NgramIndex(NamedTuple):
    """Sorted hashes of the items' `length`-word n-grams, each with a target passage it starts in."""

    length: int
    hashes: np.ndarray
    targets: np.ndarray
    # Prefilter on the leading hash bits, so most n-grams skip the binary search.
    has_prefix: np.ndarray

    def starting_in(
        self, words: Words, passages: Passages
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (passage row, target indices) for each matching n-gram that starts in a passage."""
        start, end = passages.starts[0], passages.ends[-1]
        hashes = _hash_ngrams(words.hashes[start : end + self.length - 1], self.length)
        candidates = start + np.flatnonzero(self.has_prefix[hashes_to_terms(hashes)])
        rows, positions = _find_ngram_passages(words, passages, candidates, self.length)
        match_starts = np.searchsorted(self.hashes, hashes[positions - start], "left")
        match_ends = np.searchsorted(self.hashes, hashes[positions - start], "right")
        for i in np.flatnonzero(match_starts < match_ends).tolist():
            yield rows[i], self.targets[match_starts[i] : match_ends[i]]


@dataclass(frozen=True)
class _BenchmarkIndex:
    search: LeakSearchConfig
    idf: np.ndarray
    column_of_term: np.ndarray
    basis: np.ndarray
    # The targets' latent vectors as columns, scaled so that each has cosine 1 with its own passage.
    directions: np.ndarray
    norms: np.ndarray
    targets: list[_TargetPassage]
    quotations: _NgramIndex

    def leaks(self, texts: pa.Array) -> pa.Array:
        matches_by_text: list[dict] = [{} for _ in range(len(texts))]
        for text_offset, words in iter_word_chunks(texts):
            for passages in iter_passages(words):
                for row, target, has_ngram_match in self._candidates(words, passages):
                    best = matches_by_text[text_offset + passages.texts[row]]
                    if match := self._check(
                        target, words, passages, row, has_ngram_match
                    ):
                        best[target.item_id] = max(
                            match, best.get(target.item_id, match)
                        )
        rows = [
            [(item_id, *match) for item_id, match in best.items()]
            for best in matches_by_text
        ]
        return pa.array(rows, LEAKS_ARROW_TYPE)

    def _candidates(
        self, words: Words, passages: Passages
    ) -> Iterator[tuple[int, _TargetPassage, bool]]:
        vectors, norms = passages.tf_idf(self.idf, self.column_of_term)
        cosines = vectors.times(self.basis) @ self.directions
        # The cosine of a verbatim match is the item vector's norm divided by the passage's norm.
        is_similar = cosines >= np.outer(
            self.search.least_cosine_share / norms, self.norms
        )
        has_ngram_match = np.zeros(is_similar.shape, bool)
        for row, target_indices in self.quotations.starting_in(words, passages):
            has_ngram_match[row, target_indices] = True
        for flat_index in np.flatnonzero(is_similar | has_ngram_match).tolist():
            row, target_index = divmod(flat_index, len(self.targets))
            yield row, self.targets[target_index], has_ngram_match.item(flat_index)

    def _check(
        self,
        target: _TargetPassage,
        words: Words,
        passages: Passages,
        row: int,
        has_ngram_match: bool,
    ) -> tuple[float, bool] | None:
        text_span = words.of_text(passages.texts[row])
        start = max(passages.starts[row] - STRIDE, text_span.start)
        end = passages.ends[row] + STRIDE
        context = words.hashes[start : min(end, text_span.stop)].tolist()
        phrase_mask = _phrase_coverage(target.phrases_in(context))
        key_overlap = max(
            lcs_length(target.telling_words, context),
            (phrase_mask & target.telling_places).bit_count(),
        ) / len(target.telling_words)
        min_overlap = min(
            self.search.least_overlap, self.search.least_overlap_with_answer
        )
        if not has_ngram_match and key_overlap < min_overlap:
            return None
        num_matched = max(lcs_length(target.words, context), phrase_mask.bit_count())
        overlap = min(num_matched / len(target.words), key_overlap)
        answer_window = words.hashes[
            start : min(end + target.words_to_answer_end + STRIDE, text_span.stop)
        ]
        has_answer = target.answer in answer_window.tobytes()
        threshold = (
            self.search.least_overlap_with_answer
            if has_answer
            else self.search.least_overlap
        )
        is_leak = has_ngram_match or (
            num_matched >= self.search.least_words and overlap >= threshold
        )
        return (overlap, has_answer) if is_leak else None


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Add a `leaks` column listing the `benchmark` items (`item_id`, `text`) found in each document.

    Each leak has the `item_id`, its best `overlap` from 0 to 1, and `has_answer`. The answer comes
    from the benchmark's `answer` column, falling back to the item's trailing words. Matching one
    passage or a long n-gram of an item also counts, unless the match is entirely template text: a
    short word sequence shared by most benchmark items. Case and punctuation are ignored. Null or
    empty texts and items never match, and items with the same id count as one. All rows of `docs`
    are preserved, and any existing `leaks` column is replaced.
    """
    spark = docs.sparkSession
    texts = repartition_small_scan(docs).select(text_or_empty().alias("text"))
    answer = col("answer") if "answer" in benchmark.columns else lit(None)
    items = benchmark.select(
        col("item_id").cast("bigint"),
        text_or_empty().alias("text"),
        coalesce(answer.cast("string"), lit("")).alias("answer"),
    ).distinct()
    [[total_bytes]] = items.selectExpr(
        "zeroifnull(sum(octet_length(text || answer)))"
    ).collect()
    num_blocks = -(-total_bytes // config.block_bytes)
    frequencies = latent.count_passage_frequencies(texts) if num_blocks else None
    common_phrases = _find_common_phrases(items) if num_blocks else None

    result = repartition_small_scan(docs).select(
        pack_row_struct(docs, replaced=["leaks"]),
        text_or_empty().alias("text"),
        array().cast(LEAKS_TYPE).alias("leaks"),
    )
    for block in range(num_blocks):
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block
        )
        if index := _build_index(
            texts, *frequencies, block_items.toArrow(), common_phrases, config
        ):
            # Materialize between blocks so a task holds only one block's index in memory at a time.
            result = materialize(result) if block else result
            result = result.withColumn(
                "leaks", concat("leaks", _search_index(spark, index, col("text")))
            )
    return result.select("row.*", _best_per_item(col("leaks")).alias("leaks"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the rows of `docs` that `find_leaks` flags and return the rest unchanged."""
    wrapped = docs.select("text", pack_row_struct(docs).alias("source_row"))
    return (
        find_leaks(wrapped, benchmark, config)
        .filter("size(leaks) = 0")
        .select("source_row.*")
    )


def lcs_length(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the longest common subsequence length (bit-parallel; Crochemore et al., 2001)."""
    position_masks: dict[int, int] = {}
    for position, word in enumerate(pattern):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    unmatched = full_mask = (1 << len(pattern)) - 1
    for word in filter(position_masks.__contains__, text):
        matches = unmatched & position_masks[word]
        unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
    return len(pattern) - unmatched.bit_count()


def _iter_phrases(words: Sequence[int]) -> Iterator[tuple[int, ...]]:
    return zip(*(words[shift:] for shift in range(PHRASE_WORDS)))


def _phrase_coverage(phrase_starts: int) -> int:
    """Expand a bitmask of phrase starts to all word positions those phrases cover."""
    if not phrase_starts:
        return 0
    coverage_mask = 0
    for shift in range(PHRASE_WORDS):
        coverage_mask |= phrase_starts << shift
    return coverage_mask


def _hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of each `length`-word n-gram, indexed by start position."""
    ngram_hashes = np.zeros(max(len(hashes) - length + 1, 0), np.uint64)
    for shift in range(length):
        ngram_hashes *= NGRAM_HASH_BASE
        ngram_hashes += hashes[shift : shift + len(ngram_hashes)]
    return ngram_hashes


def _find_ngram_passages(
    words: Words, passages: Passages, positions: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (passage rows, positions) for the n-grams at `positions` that fit within their text."""
    first_rows = np.searchsorted(passages.ends, positions, "right")
    counts = np.searchsorted(passages.starts, positions, "right") - first_rows
    rows = concat_ranges(first_rows, counts)
    positions = np.repeat(positions, counts)
    is_complete = positions + length <= words.borders[passages.texts[rows] + 1]
    return rows[is_complete], positions[is_complete]


def _search_index(spark: SparkSession, index: _BenchmarkIndex, text: Column) -> Column:
    broadcast_index = broadcast_with_code(spark, index)

    @arrow_udf(LEAKS_TYPE)
    def detect_leaks(texts: pa.Array) -> pa.Array:
        return broadcast_index.value.leaks(texts)

    # Keeps the optimiser from re-evaluating the UDF for each filter on its result.
    return detect_leaks.asNondeterministic()(text)


def _best_per_item(leaks: Column) -> Column:
    def is_best(leak: Column) -> Column:
        same_item = leak["item_id"].eqNullSafe
        return ~exists(
            leaks, lambda other: same_item(other["item_id"]) & (other > leak)
        )

    return sort_array(array_distinct(F.filter(leaks, is_best)))


def _find_common_phrases(items: DataFrame) -> np.ndarray:
    """Return the hashes of phrases shared by most `items`, deduplicating items by word sequence.

    The result size is below the mean phrase count per item divided by `TEMPLATE_ITEM_FRACTION`.
    """

    @arrow_udf("array<bigint>")
    def extract_phrases(texts: pa.Array) -> pa.Array:
        counts, _, hashes = _hash_phrases(split_words(texts))
        return pa.ListArray.from_arrays(
            counts_to_offsets(counts).astype(np.int32), hashes.view(np.int64)
        )

    item_phrases = items.select(
        extract_phrases.asNondeterministic()("text").alias("phrases")
    )
    item_phrases = item_phrases.filter("size(phrases) > 0").distinct()
    min_items = max(
        int(TEMPLATE_ITEM_FRACTION * item_phrases.count()) + 1, MIN_TEMPLATE_ITEMS
    )
    exploded = item_phrases.selectExpr("explode(array_distinct(phrases)) AS phrase")
    common_phrases = (
        exploded.groupBy("phrase").count().filter(col("count") >= min_items)
    )
    return np.array([row.phrase for row in common_phrases.collect()], np.int64).view(
        np.uint64
    )


def _hash_phrases(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the phrase count per text, and the start position and hash of every phrase."""
    counts = np.maximum(np.diff(words.borders) - PHRASE_WORDS + 1, 0)
    positions = concat_ranges(words.borders[:-1], counts)
    return counts, positions, _hash_ngrams(words.hashes, PHRASE_WORDS)[positions]


def _starts_template_phrase(
    words: Words, common_phrases: np.ndarray, config: LeakSearchConfig
) -> np.ndarray:
    """Return a boolean mask of the item words that start a template phrase.

    A run of `common_phrases` long enough to be a leak by overlap alone is treated as content, such
    as a reading passage, no matter how many items contain it.
    """
    _, positions, hashes = _hash_phrases(words)
    is_common = np.zeros(len(words.hashes), bool)
    is_common[positions] = np.isin(hashes, common_phrases)
    run_lengths = np.diff(find_run_starts(is_common), append=len(is_common))
    is_short = run_lengths + PHRASE_WORDS - 1 < config.least_overlap * PASSAGE_WORDS
    return is_common & np.repeat(is_short, run_lengths)


def _build_index(
    texts: DataFrame,
    passage_count: int,
    frequencies: np.ndarray,
    items: pa.Table,
    common_phrases: np.ndarray,
    config: LeakSearchConfig,
) -> _BenchmarkIndex | None:
    items = items.sort_by([("item_id", "ascending"), ("text", "ascending")])
    words, answers = (
        split_words(items[name].combine_chunks()) for name in ("text", "answer")
    )
    if not (len(words.hashes) and passage_count):
        return None
    [passages] = iter_passages(words, per_step=len(words.hashes))
    idf = np.log((passage_count + 2 * IDF_PRIOR) / (frequencies + IDF_PRIOR)).astype(
        np.float32
    )
    key_terms = _select_key_terms(passages, idf)
    column_of_term = np.full(NUM_TERMS, -1, np.int32)
    column_of_term[key_terms] = np.arange(len(key_terms))
    vectors, norms = passages.tf_idf(idf, column_of_term)

    def gram_matmul(dense: np.ndarray) -> np.ndarray:
        """Weight corpus and benchmark equally, so the latent space also represents the items."""
        broadcast = broadcast_with_code(
            texts.sparkSession, (idf, column_of_term, dense)
        )

        def accumulate(corpus_passages: Passages, total: np.ndarray) -> None:
            corpus_passages.tf_idf(*broadcast.value[:2])[0].add_gram_times(
                broadcast.value[2], total
            )

        item_product = np.zeros(dense.shape)
        vectors.add_gram_times(dense, item_product)
        corpus_product = latent.sum_over_passages(texts, accumulate, dense.shape)
        broadcast.destroy()
        return corpus_product / passage_count + item_product / vectors.height

    _, basis = latent.randomised_svd(
        gram_matmul,
        len(key_terms),
        config.rank,
        power_iterations=config.power_iterations,
    )
    projected = vectors.times(basis)
    directions = projected.T / np.maximum((projected**2).sum(axis=1), 1e-12)
    item_ids = items["item_id"].to_pylist()
    is_template = _starts_template_phrase(words, common_phrases, config)
    targets = list(
        _build_targets(item_ids, words, answers, passages, column_of_term, is_template)
    )
    ngram_index = _build_ngram_index(
        words, passages, is_template, config.quotation_words
    )
    return _BenchmarkIndex(
        config, idf, column_of_term, basis, directions, norms, targets, ngram_index
    )


def _build_ngram_index(
    words: Words, passages: Passages, is_template: np.ndarray, length: int
) -> _NgramIndex:
    hashes = _hash_ngrams(words.hashes, length)
    targets, positions = _find_ngram_passages(
        words, passages, np.arange(len(hashes)), length
    )
    content_prefix_sums = counts_to_offsets(~is_template)
    phrases_per_ngram = max(length - PHRASE_WORDS + 1, 1)
    has_content = (
        content_prefix_sums[positions + phrases_per_ngram]
        > content_prefix_sums[positions]
    )
    targets = targets[has_content]
    positions = positions[has_content]
    order = np.argsort(hashes[positions])
    has_prefix = np.zeros(NUM_TERMS, bool)
    has_prefix[hashes_to_terms(hashes[positions])] = True
    return _NgramIndex(length, hashes[positions[order]], targets[order], has_prefix)


def _select_key_terms(passages: Passages, idf: np.ndarray) -> np.ndarray:
    (_, rows, terms, weights), _ = passages.tf_idf(idf, np.arange(NUM_TERMS))
    weight_order = np.lexsort((-weights, rows))
    weight_fractions = weights[weight_order].astype(np.float64) ** 2
    # The weight fractions of each passage sum to 1.
    preceding_weight = np.cumsum(weight_fractions) - weight_fractions - rows
    return np.unique(terms[weight_order][preceding_weight < KEY_TERM_WEIGHT_FRACTION])


def _build_targets(
    item_ids: list,
    words: Words,
    answers: Words,
    passages: Passages,
    column_of_term: np.ndarray,
    is_template: np.ndarray,
) -> Iterator[_TargetPassage]:
    for item, start, end in zip(passages.texts, passages.starts, passages.ends):
        item_span = words.of_text(item)
        passage_hashes = words.hashes[start:end]
        answer = answers.hashes[answers.of_text(item)]
        key_positions = np.flatnonzero(
            column_of_term[hashes_to_terms(passage_hashes)] >= 0
        )
        phrase_masks: dict[tuple[int, ...], int] = {}
        for position, phrase in enumerate(_iter_phrases(passage_hashes.tolist())):
            phrase_masks[phrase] = phrase_masks.get(phrase, 0) | 1 << position
        yield _TargetPassage(
            item_ids[item],
            passage_hashes.tolist(),
            passage_hashes[key_positions].tolist(),
            sum(1 << position for position in key_positions.tolist()),
            phrase_masks,
            sum(
                1 << position
                for position in np.flatnonzero(is_template[start:end]).tolist()
            ),
            (
                answer if len(answer) else words.hashes[item_span][-TRAILING_WORDS:]
            ).tobytes(),
            item_span.stop - end + len(answer),
        )
