from __future__ import annotations

import heapq
import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from lakewarden.llm import queries, sharding
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, write_corpus
from tests.support import assert_rows_equal


def reference_shard_loads(sizes: list[int], num_shards: int) -> list[int]:
    loads = [0] * num_shards
    for size in sorted(sizes, reverse=True):
        heapq.heapreplace(loads, loads[0] + size)
    return sorted(loads)


def assign_shards_by_text(docs_df, num_shards: int):
    size = sharding.document_size()
    return sharding.assign_shards(docs_df, num_shards, col("text"), size, col("doc_id"))


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.dictionaries(st.integers(1, 300), st.integers(1, 40), max_size=12),
    st.integers(1, 7),
)
def test_size_class_allocation_matches_per_group_greedy_assignment(counts, num_shards):
    loads = [0] * num_shards
    for allocation in sharding.plan_shard_allocations(
        [(n, count, n * count) for n, count in counts.items()], num_shards
    ):
        assert allocation.end_ranks[-1] == counts[allocation.size_class]
        for shard, start, end in zip(
            allocation.shards, [0, *allocation.end_ranks], allocation.end_ranks
        ):
            loads[shard] += (end - start) * allocation.size_class
    assert sorted(loads) == reference_shard_loads(
        list(Counter(counts).elements()), num_shards
    )


def test_size_class_with_a_trillion_groups_is_allocated_in_bulk():
    [allocation] = sharding.plan_shard_allocations([(5, 10**12, 5 * 10**12)], 4)
    assert allocation.end_ranks == [10**12 // 4 * n for n in (1, 2, 3, 4)]


def test_shard_loads_match_reference_and_files_are_sorted_by_slot(spark, tmp_path):
    rng = random.Random(3)
    texts = [generate_text(rng, rng.randrange(1, 12)) for _ in range(300)]
    texts += texts[:50]
    sharded_df = assign_shards_by_text(documents(spark, enumerate(texts)), 5)
    sizes = [
        count * (len(text.encode()) + 16) for text, count in Counter(texts).items()
    ]
    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    loads = []
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        rows = pq.read_table(sorted(shard_dir.glob("part-*"))).to_pylist()
        assert all(
            (row["slot"], row["size"]) == (n, "extra") for n, row in enumerate(rows)
        )
        loads.append(sum(len(row["text"].encode()) + 16 for row in rows))
    assert sorted(loads) == reference_shard_loads(sizes, 5)


def test_assigns_all_rows_including_edge_cases_and_a_skewed_key(
    spark, tmp_path, as_on_a_cluster
):
    rng = random.Random(4)
    rows = [
        *make_edge_case_rows(),
        *((n, "hot" if n % 3 == 0 else generate_text(rng, 30)) for n in range(3000)),
    ]
    corpus_dir = write_corpus(spark, tmp_path, documents=documents(spark, rows))
    assignments = queries.balanced_shards(spark, corpus_dir).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes") for doc_id, text in encoded
    ]
    assert_rows_equal([row[:4] for row in assignments], expected)
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in assignments:
        slots_by_shard[row.shard].append(row.slot)
        shards_by_text[row.text_crc32].add(row.shard)
    assert sorted(slots_by_shard) == list(range(40))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())


def test_empty_input_returns_no_rows(spark):
    assert assign_shards_by_text(documents(spark, []), 3).collect() == []
