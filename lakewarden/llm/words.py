"""Vectorized word splitting and hashing that avoids creating a Python object per word."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakewarden.llm.arrays import (
    counts_to_offsets,
    mix64,
    concat_ranges,
    get_bytes_and_offsets,
    iter_text_chunks,
)

# Small enough for the intermediate arrays to fit in the CPU cache.
CHUNK_BYTES = 2**19
SEPARATOR, LETTER, OWN_WORD = range(3)
# Kana and ideographs, which are written without spaces.
CJK_CODE_POINTS = range(0x3040, 0xA000)
CHARACTER_KINDS = np.array(
    [
        (OWN_WORD if code_point in CJK_CODE_POINTS else LETTER)
        * (unicodedata.category(chr(code_point))[0] in "LMN")
        for code_point in range(2**16)
    ],
    np.uint8,
)
LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Flattened words of a batch of texts. Text i spans ``borders[i]:borders[i + 1]``."""

    hashes: np.ndarray
    # The first eight bytes of each word, as a little-endian integer.
    heads: np.ndarray
    borders: np.ndarray

    def of_text(self, index: int) -> slice:
        return slice(self.borders[index], self.borders[index + 1])


def iter_word_chunks(texts: pa.Array) -> Iterator[tuple[int, Words]]:
    """Apply `split_words` to chunks of whole texts, yielding (first text index, words)."""
    return (
        (start, split_words(chunk))
        for start, chunk in iter_text_chunks(texts, CHUNK_BYTES)
    )


def split_words(texts: pa.Array) -> Words:
    """Split non-null `texts` into lowercase alphanumeric words and compute their 64-bit hashes.

    Each kana, ideograph and character beyond U+FFFF, such as an emoji, counts as a separate word.
    """
    data, offsets = get_bytes_and_offsets(pc.utf8_lower(texts))
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    starts, ends = _find_word_spans(padded, offsets)
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def read_block(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return uint64_view[start] & LOW_BYTE_MASKS[np.minimum(end - start, 8)]

    heads = read_block(starts, ends)
    long_words = np.flatnonzero(ends - starts > 8)
    tail_counts = (ends[long_words] - starts[long_words] - 1) // 8
    block_indices = concat_ranges(np.ones_like(tail_counts), tail_counts)
    tails = read_block(
        np.repeat(starts[long_words], tail_counts) + 8 * block_indices,
        np.repeat(ends[long_words], tail_counts),
    )
    sums = heads.copy()
    weighted = mix64(tails) * (2 * block_indices + 1).astype(np.uint64)
    sums[long_words] += np.add.reduceat(weighted, counts_to_offsets(tail_counts)[:-1])
    return Words(mix64(sums), heads, np.searchsorted(starts, offsets))


def _find_word_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the words in lowercase, zero-padded UTF-8 `data`."""
    in_word = (
        (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data >= 0x80)
    )
    # Characters with lead byte 0xC3 are the accented letters of Latin-1 and need no lookup.
    char_starts = np.flatnonzero((data == 0xC2) | (data > 0xC3))
    byte1, byte2, byte3 = (data[char_starts + k].astype(np.int32) for k in range(3))
    sizes = 2 + (byte1 >= 0xE0) + (byte1 >= 0xF0)
    code_points = (byte1 & 0x1F) << 6 | byte2 & 0x3F
    code_points = np.where(sizes == 3, code_points << 6 | byte3 & 0x3F, code_points)
    kinds = np.where(sizes == 4, OWN_WORD, CHARACTER_KINDS[code_points])
    in_word[
        concat_ranges(char_starts[kinds == SEPARATOR], sizes[kinds == SEPARATOR])
    ] = False

    continues_word = np.concatenate([[False], in_word[:-1] & in_word[1:], [False]])
    is_standalone = kinds == OWN_WORD
    continues_word[
        np.concatenate(
            [
                offsets,
                char_starts[is_standalone],
                char_starts[is_standalone] + sizes[is_standalone],
            ]
        )
    ] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )
