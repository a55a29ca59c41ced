"""All benchmark items in these tests are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakewarden.llm import latent, queries
from lakewarden.llm.decontamination import (
    LeakSearchConfig,
    lcs_length,
    drop_contaminated,
    find_leaks,
)
from lakewarden.llm.tables import SCHEMAS
from lakewarden.llm.words import split_words
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.plain_zone import read_rows
from tests.support import assert_rows_equal

BENCHMARK_SCHEMA_WITH_ANSWERS = f"{SCHEMAS['benchmark']}, answer string"
EXHAUSTIVE_SEARCH = LeakSearchConfig(least_cosine_share=-np.inf)


def perturb_text(text: str, interval: int) -> str:
    words = text.split()
    words[::interval] = ["in other words"] * len(words[::interval])
    return " ".join(words)


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(0, 4), max_size=80), st.lists(st.integers(0, 4), max_size=80)
)
def test_lcs_length_matches_dynamic_programming_reference(pattern, text):
    row = [0] * (len(text) + 1)
    for word in pattern:
        prev_row, row = row, [0]
        for i, text_word in enumerate(text):
            row.append(
                prev_row[i] + 1 if word == text_word else max(prev_row[i + 1], row[-1])
            )
    assert lcs_length(pattern, text) == row[-1]


@pytest.mark.parametrize("power_iterations, noise", [(0, 0), (2, 0.02)])
def test_randomised_svd_finds_the_leading_singular_vectors(power_iterations, noise):
    rng = np.random.default_rng(13)
    matrix = (rng.random((300, 5)) < 0.2) @ (
        rng.random((5, 80)) * (rng.random((5, 80)) < 0.3)
    )
    matrix += noise * (rng.random(matrix.shape) < 0.1)
    sparse = latent.SparseMatrix(
        300, *np.nonzero(matrix), matrix[matrix != 0].astype(np.float32)
    )

    def multiply_by_gram(dense: np.ndarray) -> np.ndarray:
        sparse.add_gram_times(dense, product := np.zeros(dense.shape))
        return product

    values, vectors = latent.randomised_svd(
        multiply_by_gram, 80, 5, power_iterations=power_iterations
    )
    _, exact_values, exact_vectors = np.linalg.svd(matrix)
    assert values == pytest.approx(exact_values[:5], rel=1e-3)
    assert np.abs(np.diag(exact_vectors[:5] @ vectors)) == pytest.approx(1, rel=1e-3)


@pytest.mark.parametrize("estimated_size", [0, 10**14])
def test_passage_frequencies_are_aggregated_across_tasks(
    spark, monkeypatch, estimated_size
):
    monkeypatch.setattr(latent, "estimated_bytes", lambda texts: estimated_size)
    rng = random.Random(14)
    expected = Counter()
    expected_count = 0
    texts = [generate_text(rng, size) for size in (0, 1, 32, 33, 64, 65, 500)]
    for text in texts:
        terms = latent.hashes_to_terms(split_words(pa.array([text])).hashes).tolist()
        for start in range(0, max(len(terms) - 32, bool(terms)), 32):
            expected.update(set(terms[start : start + 64]))
            expected_count += 1
    count, frequencies = latent.count_passage_frequencies(
        documents(spark, enumerate(texts))[["text"]]
    )
    assert count == expected_count
    assert {term: frequencies[term] for term in np.flatnonzero(frequencies)} == expected


@pytest.mark.parametrize(
    "search", [LeakSearchConfig(), LeakSearchConfig(rank=24, block_bytes=6000)]
)
def test_flags_only_quoted_and_paraphrased_items(spark, search):
    rng = random.Random(15)
    items = [generate_text(rng, rng.randrange(30, 60)) for _ in range(40)] + [
        generate_text(rng, 300)
    ]
    shuffled = " ".join(rng.sample(items[6].split(), k=len(items[6].split())))
    leaks_by_snippet = {
        items[0]: [(0, False)],
        f"{items[1].upper().replace(' ', ',  ')} So: Answer-1": [(1, True)],
        f"{items[2]} {items[3]}": [(2, False), (3, False)],
        perturb_text(items[4], 6): [(4, False)],
        f"{perturb_text(items[5], 2)} answer 5": [(5, True)],
        f"{perturb_text(items[5], 2)} answer 6": [],
        f"{shuffled} answer 6": [],
        " ".join(items[40].split()[100:200]): [(40, False)],
    }
    rows = [
        (n, f"{generate_text(rng, 37 * n)} {text} {generate_text(rng, 50)}")
        for n, text in enumerate(leaks_by_snippet)
    ]
    clean_rows = [
        *make_edge_case_rows(),
        *((n, generate_text(rng, 300)) for n in range(100, 300)),
    ]
    edge_case_items = [
        (None, None, None),
        (90, "", "x"),
        (91, "?!", None),
        (92, "ka", None),
    ]
    item_rows = [(n, text, f"answer {n}") for n, text in enumerate(items)]
    benchmark_df = spark.createDataFrame(
        [*item_rows, item_rows[0], *edge_case_items], BENCHMARK_SCHEMA_WITH_ANSWERS
    )
    actual = find_leaks(
        documents(spark, rows + clean_rows), benchmark_df, search
    ).collect()
    assert_rows_equal(
        [
            (row.doc_id, [(leak.item_id, leak.has_answer) for leak in row.leaks])
            for row in actual
        ],
        [
            *enumerate(leaks_by_snippet.values()),
            *((doc_id, []) for doc_id, _ in clean_rows),
        ],
    )


def collect_leaked_pairs(
    docs_df, items: list[str], search: LeakSearchConfig = LeakSearchConfig()
) -> set[tuple[int, int]]:
    benchmark_df = docs_df.sparkSession.createDataFrame(
        list(enumerate(items)), SCHEMAS["benchmark"]
    )
    leaks_df = find_leaks(docs_df, benchmark_df, search).selectExpr(
        "doc_id", "explode(leaks.item_id)"
    )
    return set(map(tuple, leaks_df.collect()))


def test_flags_reordered_clauses_and_quotations_but_not_shared_templates(spark):
    rng = random.Random(16)
    item_words = [generate_text(rng, 60).split() for _ in range(4)]
    template = generate_text(rng, 16)
    items = [
        *map(" ".join, item_words),
        *(f"{template} {generate_text(rng, 45)}" for _ in range(10)),
    ]
    snippets = [
        item_words[0][40:] + item_words[0][20:40] + item_words[0][:20],
        item_words[1][20:33],
        item_words[2][20:32],
        item_words[3][:8] + ["aside"] + item_words[3][8:16],
        template.split(),
    ]
    texts = [
        f"{generate_text(rng, 90)} quote {' '.join(snippet)} end {generate_text(rng, 90)}"
        for snippet in snippets
    ]
    assert collect_leaked_pairs(documents(spark, enumerate(texts)), items) == {
        (0, 0),
        (1, 1),
    }


def test_flags_quotation_shared_by_many_documents(spark):
    rng = random.Random(18)
    items = [generate_text(rng, 55) for _ in range(20)]
    quotation = " ".join(items[0].split()[20:33])
    texts = [
        f"{generate_text(rng, 20)} {quotation * (n % 3 == 0)} {generate_text(rng, 20)}"
        for n in range(900)
    ]
    actual = collect_leaked_pairs(documents(spark, enumerate(texts)), items)
    assert actual == {(n, 0) for n in range(0, 900, 3)}


@pytest.mark.parametrize("length", [13, 70])
def test_quotations_need_no_latent_match_and_respect_text_boundaries(spark, length):
    rng = random.Random(19)
    item = generate_text(rng, 150).split()
    next_item = generate_text(rng, 80).split()
    contaminated = [
        ["aside"] * (n % 67) + item[n : n + length] for n in range(151 - length)
    ]
    contaminated.append(
        ["aside"] * (latent.PASSAGES_PER_STEP * latent.STRIDE - 5) + item[:length]
    )
    clean = [item[: length - 1], item[-6:] + next_item[: length - 6]]
    texts = map(" ".join, contaminated + clean + [item[:6], item[6:length]] * 20)
    search = LeakSearchConfig(least_cosine_share=np.inf, quotation_words=length)
    items = [" ".join(item), " ".join(next_item)]
    actual = collect_leaked_pairs(documents(spark, enumerate(texts)), items, search)
    assert actual == {(n, 0) for n in range(len(contaminated))}


@pytest.mark.parametrize(
    "others, search",
    [
        (0, LeakSearchConfig()),
        (30, LeakSearchConfig()),
        (30, LeakSearchConfig(block_bytes=4000)),
    ],
)
def test_flags_quoted_or_reordered_passage_shared_by_multiple_items(
    spark, others, search
):
    rng = random.Random(20)
    passage = generate_text(rng, 64).split()
    items = [f"{' '.join(passage)} {generate_text(rng, 12)}" for _ in range(6)]
    items += [generate_text(rng, 40) for _ in range(others)]
    snippets = [
        passage[20:33],
        passage[5:35],
        passage[44:] + passage[22:44] + passage[:22],
    ]
    texts = [
        f"{generate_text(rng, 90)} quote {' '.join(snippet)} end {generate_text(rng, 90)}"
        for snippet in snippets
    ]
    actual = collect_leaked_pairs(documents(spark, enumerate(texts)), items, search)
    assert actual == {(doc_id, item_id) for doc_id in range(3) for item_id in range(6)}


@pytest.mark.parametrize(
    "search", [LeakSearchConfig(), LeakSearchConfig(block_bytes=1200)]
)
def test_template_counts_only_within_a_quotation_regardless_of_block_size(
    spark, search
):
    rng = random.Random(21)
    template = generate_text(rng, 16)
    boilerplate = "which of the following"
    items = [
        f"{template} {generate_text(rng, 20)} {boilerplate} {generate_text(rng, 20)}"
        for _ in range(10)
    ]
    snippets = [" ".join(items[3].split()[32:45]), template, boilerplate]
    texts = [
        f"{generate_text(rng, 90)} quote {snippet} end {generate_text(rng, 90)}"
        for snippet in snippets
    ]
    assert collect_leaked_pairs(documents(spark, enumerate(texts)), items, search) == {
        (0, 3)
    }


def test_latent_search_has_high_recall_against_exhaustive_search(spark):
    rng = random.Random(17)
    items = [generate_text(rng, rng.randrange(20, 60)) for _ in range(300)]
    transforms = (
        str,
        lambda item: perturb_text(item, 4),
        lambda item: " ".join(item.split()[3:18]),
    )
    texts = [
        f"{generate_text(rng, 40)} {transforms[n % 3](items[n])} {generate_text(rng, 40)}"
        for n in range(90)
    ]
    docs_df = documents(spark, enumerate(texts))
    approximate, exact = (
        collect_leaked_pairs(docs_df, items, search)
        for search in (LeakSearchConfig(), EXHAUSTIVE_SEARCH)
    )
    assert len(exact) >= 85 and all(doc_id == item_id for doc_id, item_id in exact)
    assert approximate <= exact and len(approximate) >= 0.9 * len(exact)


def test_benchmark_leaks_query_matches_brute_force(spark, sample_dir):
    items, doc_rows = (
        read_rows(sample_dir, name) for name in ("benchmark", "documents")
    )

    def get_shingles(text: str) -> set[tuple]:
        words = text.lower().split()
        return set(zip(words, words[1:], words[2:]))

    item_shingles = [get_shingles(item["text"]) for item in items]
    expected = [
        (
            row["doc_id"],
            any(2 * len(doc_shingles & item) > len(item) for item in item_shingles),
        )
        for row in doc_rows
        for doc_shingles in [get_shingles(row["text"])]
    ]
    assert any(is_leak for _, is_leak in expected)
    result_df = queries.benchmark_leaks(spark, sample_dir)
    assert_rows_equal(result_df.select("doc_id", "contaminated"), expected)


@pytest.mark.parametrize(
    "rows, items", [([], [(1, "a b")]), ([(1, "a b")], []), ([(1, "a")], [(1, "?")])]
)
def test_empty_corpus_or_benchmark_drops_no_rows(spark, rows, items):
    docs_df = documents(spark, rows)
    clean_df = drop_contaminated(
        docs_df, spark.createDataFrame(items, SCHEMAS["benchmark"])
    )
    assert_rows_equal(clean_df, docs_df.collect())
