"""Represent texts as arrays of word hashes to avoid creating a Python object per word.

A word is a lowercased run of letters and digits, or a single Chinese or Japanese character. Matching therefore
ignores case, punctuation and whitespace.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from countyworks.llm.batches import get_text_buffers, expand_run_indices

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function for 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class WordBatch:
    """The words of a batch of texts, stored in flat arrays. Text ``t`` occupies ``bounds[t]:bounds[t + 1]``."""

    def __init__(self, texts: pa.Array) -> None:
        data, self._text_starts = get_text_buffers(pc.utf8_lower(texts))
        self._data = np.concatenate([data, np.zeros(8, np.uint8)])
        self._starts, self._ends = _find_word_boundaries(self._data, self._text_starts)
        self.bounds = np.searchsorted(self._starts, self._text_starts)
        self.text_of = np.repeat(np.arange(len(texts)), np.diff(self.bounds))

        self._heads = self._eight_bytes(self._starts, self._ends)
        self.hashes = mix64(self._heads)
        word_indices, block_indices = expand_run_indices(
            (self._ends - self._starts - 1) >> 3
        )
        tail_blocks = self._eight_bytes(
            self._starts[word_indices] + 8 * (block_indices + 1),
            self._ends[word_indices],
        )
        np.add.at(
            self.hashes,
            word_indices,
            mix64(tail_blocks + (block_indices + 1).astype(np.uint64) * _GOLDEN_RATIO),
        )

    def of_text(self, text_index: int) -> np.ndarray:
        return self.hashes[self.bounds[text_index] : self.bounds[text_index + 1]]

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every word n-gram that lies within a single text."""
        count = max(len(self.hashes) - n + 1, 0)
        keys = self.hashes[:count]
        for shift in range(1, n):
            keys = keys * _GOLDEN_RATIO + self.hashes[shift : shift + count]
        starts = np.flatnonzero(self.text_of[:count] == self.text_of[n - 1 :])
        return starts, keys[starts]

    def stems(self, n_bytes: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and ``n_bytes``-byte prefix hash of each word at least that long. Requires ``n_bytes <= 8``."""
        word_indices = np.flatnonzero(self._ends - self._starts >= n_bytes)
        return word_indices, mix64(
            ~(self._heads[word_indices] & _LOW_BYTE_MASKS[n_bytes])
        )

    def spans(
        self, text_index: int, word_ranges: list[tuple[int, int]]
    ) -> list[list[int]]:
        """Convert word ranges in a text to code point ranges. End offsets are exclusive."""
        start_words, end_words = self.bounds[text_index] + np.transpose(word_ranges)
        start, end = self._text_starts[text_index : text_index + 2]
        char_offsets = start + np.flatnonzero(self._data[start:end] & 0xC0 != 0x80)
        return np.searchsorted(
            char_offsets,
            np.column_stack([self._starts[start_words], self._ends[end_words - 1]]),
        ).tolist()

    def _eight_bytes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sliding_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        return sliding_view[starts] & _LOW_BYTE_MASKS[np.minimum(ends - starts, 8)]


def _find_word_boundaries(
    data: np.ndarray, text_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    in_word = (
        (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data >= 0x80)
    )
    # Classify by UTF-8 lead byte: Latin-1 symbols, then general punctuation and symbols, then ideographs and kana.
    latin1_symbols = np.flatnonzero(data == 0xC2)
    three_byte_starts = np.flatnonzero(data - np.uint8(0xE2) < 8)
    is_symbol = (data[three_byte_starts] == 0xE2) | (
        (data[three_byte_starts] == 0xE3) & (data[three_byte_starts + 1] == 0x80)
    )
    in_word[latin1_symbols[:, None] + np.arange(2)] = False
    in_word[three_byte_starts[is_symbol, None] + np.arange(3)] = False

    continues_word = np.concatenate([[False], in_word[1:] & in_word[:-1], [False]])
    continues_word[
        np.concatenate([text_starts, three_byte_starts, three_byte_starts + 3])
    ] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


class KeySet:
    """A sorted set of 64-bit hashes, with a bitmap prefilter that rejects most non-members in one lookup."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = np.unique(keys)
        n_bits = min(len(self.keys).bit_length() + 5, 24)
        self._shift = np.uint64(64 - n_bits)
        self._may_hold = np.zeros(1 << n_bits, bool)
        self._may_hold[self.keys >> self._shift] = True

    def __len__(self) -> int:
        return len(self.keys)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the hashes that are in the set, and their positions in ``keys``."""
        candidates = np.flatnonzero(
            self._may_hold[(hashes >> self._shift).view(np.int64)]
        )
        key_indices = np.minimum(
            np.searchsorted(self.keys, hashes[candidates]), len(self.keys) - 1
        )
        is_match = self.keys[key_indices] == hashes[candidates]
        return candidates[is_match], key_indices[is_match]
