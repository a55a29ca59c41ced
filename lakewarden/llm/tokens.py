"""Batch encoding of texts to token IDs, using a `tokenizers` vocabulary file."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from lakewarden.llm.arrays import (
    counts_to_offsets,
    concat_ranges,
    find_run_starts,
    get_bytes_and_offsets,
    iter_text_chunks,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
# Each distinct word is encoded once per chunk, so larger chunks save more work.
CHUNK_BYTES = 32 * 2**20
BYTES_PER_STEP = 2**18
WORDS_PER_CALL = 256
SPACE, LINE_FEED, COMMA, FULL_STOP = CUT_AT = b" \n,."
# Matches words that the tokenizer's own regex would not split.
SINGLE_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"


def read_vocabulary(path: str | None = None) -> str:
    """Read a vocabulary file, defaulting to `DEFAULT_VOCABULARY` in ``$TOKENIZER_DIR``."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "Name a vocabulary file, or set TOKENIZER_DIR to the folder of one"
            )
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    return Path(path).read_text(encoding="utf-8")


class Encoder:
    """Produces the IDs of ``Tokenizer.encode(text, add_special_tokens=False)`` several times faster.

    A byte-level tokenizer never merges whitespace or punctuation with the preceding letters. Texts
    are split at those boundaries, and each distinct word is encoded once. Other tokenizers fall
    back to encoding one text at a time.
    """

    def __init__(self, vocabulary: str) -> None:
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _supports_word_level_encoding(json.loads(vocabulary))
        self._without_pattern = Tokenizer(self._tokenizer.model)
        self._without_pattern.pre_tokenizer = ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        token_to_id = self._tokenizer.get_vocab()
        # Byte-level tokens use one character per byte, so string length equals byte length.
        self._token_bytes = np.zeros(max(token_to_id.values()) + 1, np.int32)
        self._token_bytes[list(token_to_id.values())] = list(map(len, token_to_id))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield a uint32 array of token IDs for each text. `texts` must not contain nulls."""
        if not self._by_word:
            yield from (_encode_text(self._tokenizer, text.as_py()) for text in texts)
            return
        for _, chunk in iter_text_chunks(texts, CHUNK_BYTES):
            words, text_offsets = _pretokenize(chunk)
            token_ids, starts, counts = self._encode_words(words.dictionary)
            dictionary_indices = words.indices.to_numpy()
            for start, end in zip(text_offsets, text_offsets[1:]):
                word_indices = dictionary_indices[start:end]
                yield token_ids[
                    concat_ranges(starts[word_indices], counts[word_indices])
                ]

    def _encode_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode each word separately; return flat token IDs and per-word offsets and counts."""
        is_single_word = np.array(
            pc.match_substring_regex(words, SINGLE_WORD_PATTERN), bool
        )
        parts, num_tokens = [np.empty(0, np.uint32)], 0
        starts, counts = np.zeros((2, len(words)), np.int32)
        for tokenizer, mask in (self._without_pattern, is_single_word), (
            self._tokenizer,
            ~is_single_word,
        ):
            word_indices = np.flatnonzero(mask)
            for start in range(0, len(word_indices), WORDS_PER_CALL):
                batch_indices = word_indices[start : start + WORDS_PER_CALL]
                batch = words.take(batch_indices)
                parts.append(
                    _encode_text(
                        tokenizer, batch.to_numpy(zero_copy_only=False).tolist()
                    )
                )
                byte_offsets = counts_to_offsets(self._token_bytes[parts[-1]])
                offsets = num_tokens + np.searchsorted(
                    byte_offsets, get_bytes_and_offsets(batch)[1]
                )
                starts[batch_indices], counts[batch_indices], num_tokens = (
                    offsets[:-1],
                    np.diff(offsets),
                    offsets[-1],
                )
        return np.concatenate(parts), starts, counts


def _encode_text(tokenizer: Tokenizer, text: str | list[str]) -> np.ndarray:
    [encoding] = tokenizer.encode_batch_fast(
        [text], is_pretokenized=isinstance(text, list), add_special_tokens=False
    )
    return np.array(encoding.ids, np.uint32)


def _supports_word_level_encoding(config: dict) -> bool:
    """Return whether per-word encoding matches whole-text encoding and covers every byte."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(
            token["content"].isascii()
            and set(CUT_AT).isdisjoint(token["content"].encode())
            and not (token["content"].isalpha() or token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
    )


def _pretokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, list[int]]:
    """Return the dictionary-encoded words, with leading spaces, and the n + 1 text offsets."""
    data, offsets = get_bytes_and_offsets(texts)
    parts = []
    for start in range(0, len(data) + 1, BYTES_PER_STEP):
        text_starts = offsets[
            slice(*np.searchsorted(offsets, [start, start + BYTES_PER_STEP]))
        ]
        positions = np.sort(
            np.concatenate([*_cuts(data, start), text_starts]).astype(np.int32)
        )
        parts.append(positions[find_run_starts(positions)])
    word_offsets = np.concatenate(parts)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    # The system allocator frees the hash table immediately; Arrow's default pool would retain it.
    encoded = pc.dictionary_encode(words, memory_pool=pa.system_memory_pool())
    return encoded, np.searchsorted(word_offsets, offsets.astype(np.int32)).tolist()


def _cuts(data: np.ndarray, start: int) -> Iterator[np.ndarray]:
    """Yield guaranteed token boundaries in the chunk of UTF-8 `data` beginning at `start`."""
    chunk = data[start : start + BYTES_PER_STEP]

    def is_in_byte_range(positions: np.ndarray, low: int, high: int) -> np.ndarray:
        return data.take(positions, mode="clip") - np.uint8(low) <= high - low

    # Split after visible ASCII or a two-byte character from U+00C0 up; neither can be whitespace.
    whitespace = start + np.flatnonzero((chunk == SPACE) | (chunk == LINE_FEED))
    yield whitespace[
        is_in_byte_range(whitespace - 1, 0x21, 0x7E)
        | is_in_byte_range(whitespace - 2, 0xC3, 0xDF)
    ]
    # Split at punctuation that follows a lowercase letter: a to z, or U+00DF to U+00F6.
    punctuation = start + np.flatnonzero((chunk == COMMA) | (chunk == FULL_STOP))
    is_accented = is_in_byte_range(punctuation - 2, 0xC3, 0xC3) & is_in_byte_range(
        punctuation - 1, 0x9F, 0xB6
    )
    yield punctuation[
        is_in_byte_range(punctuation - 1, ord("a"), ord("z")) | is_accented
    ]
