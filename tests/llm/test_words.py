from __future__ import annotations

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lakewarden.llm.words import split_words

TEXT_FRAGMENTS = [*"aB1 ,_\n\x00éÉЖж漢の😀—«", "abcdefgh", "abcdefghabcdefgh"]


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), max_size=4))
def test_hashes_match_iff_words_are_equal(texts):
    words = split_words(pa.array(texts, pa.string()))
    expected_tokens = [
        re.findall(r"[漢の😀]|[a-z1éж]+", text.lower()) for text in texts
    ]
    assert [len(words.hashes[words.of_text(i)]) for i in range(len(texts))] == list(
        map(len, expected_tokens)
    )
    all_tokens = [token for tokens in expected_tokens for token in tokens]
    assert (
        len(set(zip(all_tokens, words.hashes)))
        == len(set(all_tokens))
        == len(set(words.hashes))
    )
