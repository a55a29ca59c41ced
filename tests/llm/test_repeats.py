from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256

import pytest

from lakewarden.llm import queries
from lakewarden.llm.repeats import remove_indexed_repeats, remove_repeats
from lakewarden.llm.suffix_index import SuffixSampling, SuffixIndex
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, write_corpus
from tests.support import assert_rows_equal, get_physical_plan


def reference_repeats(rows: list[tuple], length: int) -> list[tuple]:
    """Return (`doc_id`, removed spans, remaining bytes) per row by counting every sliding window."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[n : n + length] for text in texts for n in range(len(text) - length + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                mask[start : start + length] = b"x" * length
        remaining = bytes(byte for byte, is_repeat in zip(text, mask) if not is_repeat)
        results.append(
            (doc_id, [match.span() for match in re.finditer(b"x+", mask)], remaining)
        )
    return results


def collect_repeats(result_df) -> list[tuple]:
    rows = result_df.collect()
    return [
        (row.doc_id, list(map(tuple, row.removed)), bytes(row.kept)) for row in rows
    ]


def test_removes_only_repeats_of_at_least_200_bytes(spark, tmp_path, as_on_a_cluster):
    rng = random.Random(7)

    def random_string(size: int) -> str:
        return "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ", k=size))

    short = random_string(199)
    exact = random_string(200)
    long = generate_text(rng, 150)
    split_passage = random_string(300)
    texts = [
        *(
            f"{n}{passage}{n}{random_string(n * 40)}"
            for n in range(3)
            for passage in (short, exact, long)
        ),
        *(random_string(250) * 2, random_string(7) * 30, "y" * 200, "z" * 201, exact),
        *(split_passage, split_passage[:150], split_passage[150:]),
        *(long[:offset] + "#" + long[offset:] for offset in range(0, len(long), 37)),
    ]
    rows = [*make_edge_case_rows(), *enumerate(texts)]
    expected = []
    for doc_id, spans, remaining in reference_repeats(rows, 200):
        num_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                len(remaining) + num_removed,
                num_removed,
                len(spans),
                sha256(remaining).hexdigest(),
            )
        )
    corpus_dir = write_corpus(spark, tmp_path, documents=documents(spark, rows))
    assert_rows_equal(queries.repeated_passages(spark, corpus_dir), expected)


@pytest.mark.parametrize("most_per_group", [2, 4096])
def test_dense_random_repeats_match_reference_regardless_of_group_size(
    spark, most_per_group
):
    rng = random.Random(8)
    rows = [
        (n, "".join(rng.choices("a\x00", k=rng.randrange(120)))) for n in range(150)
    ]
    docs_df = documents(spark, rows)
    result_df = remove_repeats(
        docs_df, SuffixSampling(17, 5), batches=1, most_per_group=most_per_group
    )
    assert set(result_df.columns) == set(docs_df.columns)
    assert_rows_equal(collect_repeats(result_df), reference_repeats(rows, 17))


def test_reopened_index_supports_incremental_batches(
    spark, tmp_path, monkeypatch, as_on_a_cluster
):
    rng = random.Random(9)
    sampling = SuffixSampling(30, 8)
    rows = []
    levels = []
    plans = []
    passages = [generate_text(rng, 12) for _ in range(30)]
    original_write = SuffixIndex._write
    monkeypatch.setattr(
        SuffixIndex,
        "_write",
        lambda *args: (plans.append(get_physical_plan(args[1])), original_write(*args)),
    )
    for batch in range(5):
        batch_rows = [
            (10 * batch + n, f"{generate_text(rng, 9)} {rng.choice(passages)}")
            for n in range(6)
        ]
        index = SuffixIndex(spark, str(tmp_path / "it's an index"), 2, sampling)
        index.add(spark.createDataFrame(batch_rows, "doc_id bigint, text string"))
        rows += batch_rows
        levels.append([size for _, size in index.levels])
    assert levels == [[1], [2], [2, 1], [4], [4, 1]]
    # Each new batch is shuffled once; merging levels never requires a shuffle.
    assert [plan.count("Exchange") for plan in plans] == [1, 1, 0, 1, 1, 0, 0, 1]
    assert_rows_equal(
        collect_repeats(remove_indexed_repeats(documents(spark, rows), index)),
        reference_repeats(rows, 30),
    )
    assert not spark.catalog.listTables(pattern="suffixes_*")


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, []), batches=2).collect() == []
