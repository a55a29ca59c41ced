from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lakewarden.llm import packing, queries
from lakewarden.llm.tokens import Encoder, read_vocabulary
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, write_corpus
from tests.plain_zone import read_rows
from tests.support import assert_rows_equal

WHITESPACE = [" ", "  ", "\n", "\t", *map(chr, (0x1C, 0x85, 0xA0, 0x2003, 0x3000))]
EDGE_CASE_TEXTS = st.lists(
    st.sampled_from(
        [*WHITESPACE, "<|endoftext|>", "'s", "'", "the", "é", "漢", "😀", "12", "."]
    )
    | st.sampled_from([",", "ß", "÷", "×", "É", "ÿ", "\r"])
).map("".join)


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_str(read_vocabulary())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder(read_vocabulary())


def reference_best_fit_loads(lengths: list[int], capacity: int) -> list[int]:
    loads: list[int] = []
    for length in sorted(lengths, reverse=True):
        best_fit = max(
            (load for load in loads if load + length <= capacity), default=None
        )
        if best_fit is not None:
            loads.remove(best_fit)
        loads.append((best_fit or 0) + length)
    return sorted(loads)


@settings(database=None, deadline=None, max_examples=300)
@given(texts=st.lists(EDGE_CASE_TEXTS | st.text(), max_size=5))
def test_per_word_encoding_matches_reference_tokenizer(encoder, plain_ids, texts):
    encoded = encoder.encode(pa.array(["skipped", *texts])[1:])
    assert [ids.tolist() for ids in encoded] == list(map(plain_ids, texts))


def test_sample_document_encoding_matches_reference_tokenizer(
    encoder, plain_ids, sample_dir
):
    texts = [row["text"] for row in read_rows(sample_dir, "documents")]
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == list(
        map(plain_ids, texts)
    )


def test_other_tokenizer_types_fall_back_to_whole_text_encoding():
    vocabulary = read_vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    [ids] = Encoder(vocabulary).encode(pa.array(["Two  Words"]))
    expected = Tokenizer.from_str(vocabulary).encode(
        "Two  Words", add_special_tokens=False
    )
    assert ids.tolist() == expected.ids


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=80))
def test_packing_plan_matches_best_fit_decreasing(lengths):
    loads, assigned_ranks = Counter(), []
    for slots in packing.plan_slots(Counter(lengths), 20):
        for rank in range(slots.first_rank, slots.end_rank):
            sequence_id, position = divmod(rank - slots.first_rank, slots.per_sequence)
            sequence_id += slots.first_sequence
            assert loads[sequence_id] == slots.first_offset + position * slots.length
            loads[sequence_id] += slots.length
            assigned_ranks.append((slots.length, rank))
    expected_ranks = [
        (length, rank)
        for length, count in Counter(lengths).items()
        for rank in range(count)
    ]
    assert sorted(assigned_ranks) == sorted(expected_ranks)
    assert sorted(loads.values()) == reference_best_fit_loads(lengths, 20)


def test_packing_plan_stays_small_for_trillions_of_pieces():
    rng = random.Random(1)
    counts = {length: rng.randrange(10**10) for length in range(1, 2049)}
    assert len(packing.plan_slots(counts, 2048)) < 20_000


def test_packed_sequences_preserve_all_tokens(spark, plain_ids, as_on_a_cluster):
    rng, capacity = random.Random(2), 512
    boundary_rows = [(500 + size, " a" * size) for size in (510, 511, 512, 1023)]
    rows = [
        *make_edge_case_rows(),
        *boundary_rows,
        *((n, generate_text(rng, n % 90)) for n in range(200)),
    ]
    packed_df = packing.pack_pieces(
        packing.tokenize_into_pieces(documents(spark, rows), None, capacity), capacity
    )
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    pieces = packed_df.collect()

    expected = []
    for doc_id, text in rows:
        ids = [*plain_ids(text), 0]
        bounds = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
        expected += [
            (doc_id, n, start, ids[start:end])
            for n, (start, end) in enumerate(zip(bounds, bounds[1:]))
        ]
    actual, offsets = [], defaultdict(list)
    for piece in pieces:
        ids = sequences[piece.sequence_id].input_ids[piece.offset :][: piece.length]
        actual.append((piece.doc_id, piece.piece, piece.start, ids))
        offsets[piece.sequence_id].append(piece.offset)
    assert_rows_equal(actual, expected)
    assert all(
        sorted(offsets[sequence_id]) == row.offsets
        for sequence_id, row in sequences.items()
    )
    loads = sorted(len(row.input_ids) for row in sequences.values())
    assert loads == reference_best_fit_loads(
        [piece.length for piece in pieces], capacity
    )


def test_packed_sequences_query_returns_checksum_per_piece(spark, tmp_path, plain_ids):
    corpus_dir = write_corpus(
        spark, tmp_path, documents=documents(spark, [(7, " a" * 2050)])
    )
    ids = np.array([*plain_ids(" a" * 2050), 0], "<u4")
    expected = [
        (7, 0, 0, 3, zlib.crc32(ids[:3]), 1, 0),
        (7, 1, 3, 2048, zlib.crc32(ids[3:]), 0, 0),
    ]
    assert_rows_equal(queries.packed_sequences(spark, corpus_dir), expected)


def test_pack_pieces_preserves_extra_columns_and_rejects_oversized_pieces(spark):
    pieces_df = spark.sql(
        "SELECT 1 AS doc_id, 0 AS piece, 3 AS length, 'x' AS rank, 'y' AS offset"
    )
    assert_rows_equal(packing.pack_pieces(pieces_df, 3), [(1, 0, 3, "x", 0, 0)])
    with pytest.raises(ValueError, match="1 pieces"):
        packing.pack_pieces(pieces_df, 2)


def test_empty_input_returns_no_pieces(spark):
    assert (
        packing.pack_pieces(
            packing.tokenize_into_pieces(documents(spark, []))
        ).collect()
        == []
    )
