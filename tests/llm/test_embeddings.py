from __future__ import annotations

import numpy as np
import pytest

from lakewarden.llm import queries
from lakewarden.llm.embeddings import (
    find_near_duplicate_vectors,
    find_candidate_pairs,
    quantise,
)
from lakewarden.llm.tables import SCHEMAS
from lakewarden.statements import load_sql
from tests.llm.corpus import find_connected_components, get_min_id, write_corpus
from tests.support import assert_matches_sql, assert_rows_equal


def make_vector_chains(dims: int, count: int) -> np.ndarray:
    """Generate chains of ten unit vectors, with neighbours' cosine similarity just above or below 0.95."""
    rng = np.random.default_rng(dims)
    vectors = rng.standard_t(2, (count, dims))
    for i, vector in enumerate(vectors):
        if i % 10:
            previous = vectors[i - 1]
            cosine = 0.95 + rng.choice([-1e-5, 1e-5, 1e-5, 0.04])
            vector -= vector @ previous * previous
            vector[:] = cosine * previous + np.sqrt(
                1 - cosine**2
            ) * vector / np.linalg.norm(vector)
        vector /= np.linalg.norm(vector)
    return vectors


@pytest.mark.parametrize("dims", [2, 64, 1500])
def test_candidates_include_all_true_pairs_and_no_dissimilar_pairs(dims):
    unit_vectors = make_vector_chains(dims, 200)
    tile = quantise(unit_vectors)
    cosines = np.triu(unit_vectors @ unit_vectors.T, 1)
    candidates = {
        pair for batch in find_candidate_pairs(tile, tile, 0.95) for pair in zip(*batch)
    }
    true_pairs, near_pairs = (
        set(zip(*np.nonzero(cosines >= threshold))) for threshold in (0.95, 0.75)
    )
    assert true_pairs <= candidates <= near_pairs


def test_link_counts_and_groups_match_brute_force(spark, as_on_a_cluster):
    valid = [
        *(make_vector_chains(16, 150) * 3).astype("f").tolist(),
        *make_vector_chains(5, 20).astype("f").tolist(),
    ]
    valid += [valid[0]] * 60 + [[2 * x for x in valid[0]], [1e-38] * 5, [3e38] * 5]
    invalid = [
        None,
        [],
        [0.0] * 16,
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ] * 2
    rows = [
        *enumerate(valid + invalid, -3),
        (7, valid[10]),
        (None, valid[20]),
        (None, None),
    ]
    unit_vectors = [
        np.array(v) / np.linalg.norm(v) if v in valid else np.empty(0) for _, v in rows
    ]

    def is_linked(a: int, b: int) -> bool:
        return (
            a != b
            and len(unit_vectors[a]) == len(unit_vectors[b])
            and bool(unit_vectors[a] @ unit_vectors[b] >= 0.95)
        )

    ids, expected = [vec_id for vec_id, _ in rows], []
    for i, group in enumerate(find_connected_components(len(rows), is_linked)):
        link_count = sum(is_linked(i, j) for j in group)
        min_id = get_min_id(ids, group)
        expected.append(
            (ids[i], link_count, min_id, min_id is not None and ids[i] == min_id)
        )
    vectors_df = spark.createDataFrame(rows, SCHEMAS["embeddings"])
    extra_columns_df = vectors_df.selectExpr(
        "*", "0 AS node", "0 AS digest", "0 AS kept"
    )
    assert_rows_equal(
        find_near_duplicate_vectors(extra_columns_df, tile_rows=30), expected
    )


def test_embedding_groups_query_matches_sql(spark, tmp_path):
    vectors_df = spark.createDataFrame(
        enumerate(make_vector_chains(64, 100).tolist()), SCHEMAS["embeddings"]
    )
    corpus_dir = write_corpus(spark, tmp_path, embeddings=vectors_df)
    sql = load_sql("llm/embedding_groups")
    assert_matches_sql(queries.embedding_groups(spark, corpus_dir), sql, corpus_dir)


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(
            spark.createDataFrame([], SCHEMAS["embeddings"])
        ).collect()
        == []
    )
