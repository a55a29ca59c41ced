from __future__ import annotations

import random
import re

import pytest
import xxhash

from lakewarden.llm import queries, simhash
from tests.llm.corpus import (
    documents,
    find_connected_components,
    make_edge_case_rows,
    generate_text,
    get_min_id,
    write_corpus,
)
from tests.support import assert_rows_equal


def reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


@pytest.fixture(scope="module")
def corpus() -> tuple[list[tuple], list[int], list[set[int]]]:
    """Return test rows with their expected fingerprints and near-duplicate groups."""
    rng, rows = random.Random(5), make_edge_case_rows()
    for base_id in range(0, 200, 20):
        words = generate_text(rng, 600).split()
        for step in range(20):
            words[rng.randrange(len(words))] = "changed"
            rows.append((base_id + step, " ".join(words)))
    rows += [
        (300, "One\tTWO"),
        (301, "one two"),
        (None, "one two"),
        (302, "É a b"),
        (303, "é a b"),
    ]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    return (
        rows,
        fingerprints,
        find_connected_components(
            len(rows), lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
        ),
    )


def test_simhash_groups_query_matches_brute_force(
    spark, tmp_path, corpus, as_on_a_cluster
):
    rows, fingerprints, groups = corpus
    ids = [doc_id for doc_id, _ in rows]
    assert any(len({fingerprints[member] for member in group}) > 3 for group in groups)
    expected = zip(
        ids,
        map("{:016x}".format, fingerprints),
        (get_min_id(ids, group) for group in groups),
    )
    corpus_dir = write_corpus(spark, tmp_path, documents=documents(spark, rows))
    assert_rows_equal(queries.simhash_groups(spark, corpus_dir), expected)


def test_deduplication_keeps_one_full_row_per_group(spark, corpus):
    rows, _, groups = corpus
    docs_df = documents(spark, rows)
    ids = [doc_id for doc_id, _ in rows]
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [
        (get_min_id(ids, group), "extra") for group in set(map(frozenset, groups))
    ]
    assert_rows_equal(deduplicated_df.select("doc_id", "document"), expected)


@pytest.mark.parametrize("distance, most_per_bucket", [(3, 16), (1, 512)])
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, distance, most_per_bucket
):
    rng = random.Random(6)
    base_fingerprint = rng.getrandbits(64)
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        for _ in range(700)
    )
    values = list({(base_fingerprint ^ mask) - 2**63 for mask in flip_masks})
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint bigint"
    )
    pairs = simhash.link_similar_fingerprints(
        fingerprints_df, distance, most_per_bucket
    ).collect()
    edges = set(map(frozenset, pairs))

    def is_within_distance(a: int, b: int) -> bool:
        return ((values[a] ^ values[b]) % 2**64).bit_count() <= distance

    actual = find_connected_components(
        len(values), lambda a, b: frozenset((values[a], values[b])) in edges
    )
    assert actual == find_connected_components(len(values), is_within_distance)


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []
