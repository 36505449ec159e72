"""Encode texts as token ids with a ``tokenizers`` vocabulary."""

from __future__ import annotations

import string
from itertools import chain
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from countyworks.llm.batches import sizes_to_offsets

_IDS = pa.large_list(pa.uint32())
_REMEMBERED_BYTES = 32 << 20
_WORDS_PER_STEP = 256

# Latin-1 and Russian letters, which normalization never merges or splits, and ASCII punctuation that ends a word.
_LETTERS = "".join(
    filter(
        str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100), *range(0x410, 0x450)])
    )
)
_SIGNS = string.punctuation.replace("'", "")


class Encoder:
    """A tokenizer loaded from a JSON file. The file only needs to exist on the machine that submits the job."""

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, without adding special tokens."""
        ids = (
            self._tokenizer.encode(text.as_py(), add_special_tokens=False).ids
            for text in texts
        )
        return pa.array([np.array(token_ids, np.uint32) for token_ids in ids], _IDS)


class WordEncoder(Encoder):
    """A much faster ``Encoder`` for tokenizers that ignore case and whitespace and split letters from punctuation.

    It returns the same ids, but encodes each distinct word once and caches it within a fixed memory budget. Words
    made only of plain letters skip normalization and pre-tokenization and go directly to the tokenizer's model.
    """

    def __init__(self, path: str) -> None:
        super().__init__(path)
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        self._spelling = {
            ord(letter): pre_tokenize(letter)[0][0] for letter in _LETTERS
        }
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _IDS)
        probe = pa.array(
            [" One  two,\nthree's\t4 ", _LETTERS, *(f"Word{char}." for char in _SIGNS)]
        )
        if self.encode(probe) != super().encode(probe):
            raise ValueError(
                f"{path} heeds case or white space, so it cannot be applied word by word"
            )

    def encode(self, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        encoded = words.flatten().dictionary_encode()
        parts = _split_trailing_punctuation(encoded.dictionary).dictionary_encode()
        word_ids = _concat_lists(
            self._recall(parts.dictionary).take(parts.indices),
            np.arange(0, len(parts) + 1, 2),
        )
        return _concat_lists(word_ids.take(encoded.indices), words.offsets)

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words, encoding any cache misses."""
        positions = pc.index_in(self._words, value_set=words)
        hits = positions.drop_null().to_numpy()
        cached_ids = self._ids.filter(positions.is_valid())
        misses = np.delete(np.arange(len(words)), hits)
        is_plain = np.asarray(pc.equal(pc.utf8_ltrim(words.take(misses), _LETTERS), ""))
        plain = misses[is_plain]
        fallback = misses[~is_plain]
        new_ids = [
            *self._encode_plain(words.take(plain)),
            super().encode(words.take(fallback)),
        ]
        if self._words.nbytes + self._ids.nbytes < _REMEMBERED_BYTES:
            self._words = pa.concat_arrays(
                [self._words, words.take(plain), words.take(fallback)]
            )
            self._ids = pa.concat_arrays([self._ids, *new_ids])
        return pa.concat_arrays([cached_ids, *new_ids]).take(
            np.argsort(np.concatenate([hits, plain, fallback]))
        )

    def _encode_plain(self, words: pa.Array) -> list[pa.Array]:
        tokenize = self._tokenizer.model.tokenize
        chunks = []
        for start in range(0, len(words), _WORDS_PER_STEP):
            text = " ".join(
                words[start : start + _WORDS_PER_STEP].to_numpy(zero_copy_only=False)
            )
            tokens = list(map(tokenize, text.translate(self._spelling).split(" ")))
            ids = np.fromiter(
                map(attrgetter("id"), chain.from_iterable(tokens)), np.uint32
            )
            chunks.append(
                pa.LargeListArray.from_arrays(
                    sizes_to_offsets(list(map(len, tokens))), ids
                )
            )
        return chunks


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into (lowercased letters, trailing punctuation), or (word, "") if it has any other form."""
    suffix = pc.utf8_ltrim(words, _LETTERS)
    is_plain = pc.equal(pc.ascii_rtrim(suffix, _SIGNS), "")
    letters = pc.utf8_lower(pc.ascii_rtrim(words, _SIGNS))
    parts = pa.concat_arrays(
        [pc.if_else(is_plain, letters, words), pc.if_else(is_plain, suffix, "")]
    )
    return parts.take(np.arange(len(parts)).reshape(2, -1).T.ravel())


def _concat_lists(lists: pa.Array, offsets: pa.Array | np.ndarray) -> pa.Array:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.LargeListArray.from_arrays(lists.offsets.take(offsets), lists.values)
