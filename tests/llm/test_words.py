"""Test word hashing and alignment against plain Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from countyworks.llm.alignment import GAP, MATCH, MISMATCH, align, window_minima
from countyworks.llm.batches import iter_slices
from countyworks.llm.words import KeySet, WordBatch

fast_settings = settings(database=None, deadline=None, max_examples=150)
symbol_lists = st.lists(st.integers(1, 4), min_size=1, max_size=12)


@fast_settings
@given(
    st.lists(st.text("abAB1é É,’ 中\n", max_size=30) | st.just("a" * 17), max_size=5)
)
def test_word_hashes_and_spans_match_regex_tokenization(texts):
    batch = WordBatch(pa.array(texts, pa.string()))
    hashes = {}
    for text_index, text in enumerate(texts):
        matches = list(re.finditer("[ab1é]+|中", text.lower()))
        assert len(batch.of_text(text_index)) == len(matches)
        for pos, match in enumerate(matches):
            assert batch.spans(text_index, [(pos, pos + 1)]) == [list(match.span())]
            assert (
                hashes.setdefault(match[0], batch.of_text(text_index)[pos])
                == batch.of_text(text_index)[pos]
            )
    assert len(set(hashes.values())) == len(hashes)


def test_ngrams_do_not_cross_text_boundaries():
    starts, keys = WordBatch(pa.array(["a b", "", "c", "A, b a"])).ngrams(2)
    assert starts.tolist() == [0, 3, 4] and keys[0] == keys[1] != keys[2]


def test_key_set_finds_matching_keys():
    keys = np.random.default_rng(0).integers(0, 2**64, 1000, np.uint64)
    key_set = KeySet(keys[::3])
    positions, key_indices = key_set.find(keys)
    assert (
        positions.tolist() == list(range(0, 1000, 3))
        and (key_set.keys[key_indices] == keys[::3]).all()
    )
    assert not len(KeySet(keys[:0]).find(keys)[0])


def test_slices_cover_all_texts():
    texts = pa.array(["", "abc", "d" * 20, "", "ef", ""])
    assert [
        text for batch_slice in iter_slices(texts, 4) for text in texts[batch_slice]
    ] == list(texts)


@fast_settings
@given(symbol_lists, symbol_lists, st.integers(-12, 6), st.integers(0, 24))
def test_banded_alignment_matches_reference(passage, text, band_start, width):
    scores = {}
    for i, j in (
        (i, j)
        for i in range(len(passage))
        for j in range(len(text))
        if band_start <= j - i <= band_start + width
    ):
        diagonal_score = scores.get((i - 1, j - 1), 0) + (
            MATCH if passage[i] == text[j] else MISMATCH
        )
        scores[i, j] = max(
            0,
            diagonal_score,
            scores.get((i - 1, j), 0) + GAP,
            scores.get((i, j - 1), 0) + GAP,
        )
    result = align(
        np.array(passage, np.uint64),
        np.array(text, np.uint64),
        band_start,
        band_start + width,
    )
    assert result.score == max(scores.values(), default=0)
    if result.score:
        aligned_tokens = iter(text[result.start : result.end])
        assert all(passage[pos] in aligned_tokens for pos in result.matched)
        assert (text[result.start], text[result.end - 1]) == (
            passage[result.matched[0]],
            passage[result.matched[-1]],
        )


@fast_settings
@given(symbol_lists, st.integers(1, 5))
def test_window_minima_selects_rightmost_minimum_per_window(values, window_size):
    windows = (
        range(start, min(start + window_size, len(values)))
        for start in range(max(len(values) - window_size, 0) + 1)
    )
    expected = {
        min(reversed(positions), key=values.__getitem__) for positions in windows
    }
    assert set(np.flatnonzero(window_minima(np.array(values), window_size))) == expected
