"""Seed-and-extend search for known passages, using an inverted n-gram index and word-level local alignment."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from countyworks.llm.batches import expand_run_indices
from countyworks.llm.words import KeySet, WordBatch

MATCH, MISMATCH, GAP = 2, -1, -1

# Measured in diagonals: how far an alignment may deviate from its seeds, and the maximum span of one seed band.
_BAND_MARGIN = 32
_BAND_WIDTH = 256
# Approximate limit on hits held in memory at once, since a seed shared by many passages multiplies its hits.
HITS_PER_STEP = 1 << 20


class Alignment(NamedTuple):
    """The best local alignment: its score, its word range in the text, and the indices of matched passage words."""

    score: int
    start: int
    end: int
    matched: list[int]


def align(passage: np.ndarray, text: np.ndarray, low: int, high: int) -> Alignment:
    """Run banded Smith-Waterman, where passage word ``i`` may align with text words ``i + low`` to ``i + high``."""
    width = high - low + 1
    text_indices = np.arange(low, high + len(passage))
    window = np.where(
        (text_indices >= 0) & (text_indices < len(text)),
        text.take(text_indices, mode="clip"),
        0,
    )
    is_equal = (
        np.lib.stride_tricks.sliding_window_view(window, width) == passage[:, None]
    )
    match_scores = np.where(is_equal, np.int32(MATCH), np.int32(MISMATCH))

    # Row i + 1 holds the best scores ending at passage word i, indexed by diagonal. The last column stays zero.
    scores = np.zeros((len(passage) + 1, width + 1), np.int32)
    gap_costs = GAP * np.arange(width, dtype=np.int32)
    for prev_row, row, match_row in zip(scores, scores[1:], match_scores):
        candidate_scores = np.maximum(
            np.maximum(prev_row[:-1] + match_row, prev_row[1:] + GAP), 0
        )
        row[:-1] = np.maximum.accumulate(candidate_scores - gap_costs) + gap_costs

    i, diagonal = divmod(int(scores.argmax()), width + 1)
    best_score = int(scores[i, diagonal])
    end = i + diagonal + low
    matched = []
    while score := scores.item(i, diagonal):
        if score == scores.item(i - 1, diagonal) + match_scores.item(i - 1, diagonal):
            i -= 1
            if is_equal.item(i, diagonal):
                matched.append(i)
        elif score == scores.item(i - 1, diagonal + 1) + GAP:
            i, diagonal = i - 1, diagonal + 1
        else:
            diagonal -= 1
    return Alignment(best_score, i + diagonal + low, end, matched[::-1])


def _score_upper_bound(passage: np.ndarray, text: np.ndarray) -> int:
    """Bound the alignment score by the best span of the text, counting any word found in the passage as a match."""
    sorted_words = np.sort(passage)
    is_shared = sorted_words.take(sorted_words.searchsorted(text), mode="clip") == text
    prefix_sums = np.where(is_shared, MATCH, max(MISMATCH, GAP)).cumsum()
    return int(
        (prefix_sums - np.minimum.accumulate(np.minimum(prefix_sums, 0))).max(initial=0)
    )


class SeedIndex:
    """Passages with an inverted index from their seed n-grams to the positions where they occur.

    ``is_seed`` is a mask over ``passages.ngrams(n)``. A seed repeated in a passage is indexed at its first occurrence.
    """

    def __init__(self, passages: WordBatch, n: int, is_seed: np.ndarray) -> None:
        self._n = n
        self._words = passages.hashes
        self._bounds = passages.bounds
        self.lengths = np.diff(passages.bounds)
        ngram_starts, keys = (values[is_seed] for values in passages.ngrams(n))
        self._seeds = KeySet(keys)
        seed_ids = self._seeds.find(keys)[1]
        passage_ids = passages.text_of[ngram_starts]
        self._posting_keys, postings = np.unique(
            seed_ids * len(self.lengths) + passage_ids, return_index=True
        )
        self._owners = passage_ids[postings]
        self._places = ngram_starts[postings] - passages.bounds[self._owners]

    def search(
        self, texts: WordBatch, min_hits: np.ndarray, min_scores: np.ndarray | float = 0
    ) -> Iterator[tuple[int, int, Alignment]]:
        """Yield ``(text_id, passage_id, alignment)`` wherever ``min_hits[passage_id]`` seeds lie on nearby diagonals.

        Results are ordered by text, then passage. A text span in which no alignment can reach
        ``min_scores[passage_id]`` may be skipped.
        """
        min_scores = np.broadcast_to(min_scores, self.lengths.shape)
        ngram_starts, keys = texts.ngrams(self._n)
        found, seed_ids = self._seeds.find(keys)
        for word_indices, postings in self._hits(
            texts, ngram_starts[found], seed_ids, range(len(self.lengths))
        ):
            yield from self._align_hits(
                texts, word_indices, postings, min_hits, min_scores
            )

    def _hits(
        self,
        texts: WordBatch,
        word_indices: np.ndarray,
        seed_ids: np.ndarray,
        passage_ids: range,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pair each word with its seed's postings, in batches that never split the hits of a text-passage pair."""
        keys = seed_ids * len(self.lengths)
        starts, ends = np.searchsorted(
            self._posting_keys, [keys + passage_ids.start, keys + passage_ids.stop]
        )
        n_hits = (ends - starts).sum()
        text_ids = texts.text_of[word_indices]
        if n_hits > HITS_PER_STEP and text_ids[0] < text_ids[-1]:
            in_first_half = text_ids <= (text_ids[0] + text_ids[-1]) // 2
            for half in (in_first_half, ~in_first_half):
                yield from self._hits(
                    texts, word_indices[half], seed_ids[half], passage_ids
                )
        elif n_hits > HITS_PER_STEP and (middle := len(passage_ids) // 2):
            for half in (passage_ids[:middle], passage_ids[middle:]):
                yield from self._hits(texts, word_indices, seed_ids, half)
        elif n_hits:
            run_indices, offsets = expand_run_indices(ends - starts)
            yield word_indices[run_indices], starts[run_indices] + offsets

    def _align_hits(
        self,
        texts: WordBatch,
        word_indices: np.ndarray,
        postings: np.ndarray,
        min_hits: np.ndarray,
        min_scores: np.ndarray,
    ) -> Iterator[tuple[int, int, Alignment]]:
        pair_keys = (
            texts.text_of[word_indices] * len(self.lengths) + self._owners[postings]
        )
        positions = word_indices - texts.bounds[texts.text_of[word_indices]]
        diagonals = positions - self._places[postings]
        order = np.lexsort((diagonals, pair_keys))
        pair_keys = pair_keys[order]
        diagonals = diagonals[order]
        positions = positions[order]

        boundaries = (
            np.flatnonzero(
                (np.diff(pair_keys) != 0) | (np.diff(diagonals) > _BAND_MARGIN)
            )
            + 1
        )
        starts = np.append(0, boundaries)
        ends = np.append(boundaries, len(pair_keys))
        is_candidate = ends - starts >= min_hits[pair_keys[starts] % len(self.lengths)]
        for start, end in zip(starts[is_candidate], ends[is_candidate]):
            text_id, passage_id = divmod(int(pair_keys[start]), len(self.lengths))
            text_words = texts.of_text(text_id)
            while start < end:
                band = slice(
                    start,
                    start
                    + np.searchsorted(
                        diagonals[start:end], diagonals[start] + _BAND_WIDTH
                    ),
                )
                for alignment in self._extend(
                    passage_id,
                    text_words,
                    diagonals[band],
                    positions[band],
                    min_scores[passage_id],
                ):
                    yield text_id, passage_id, alignment
                start = band.stop

    def _extend(
        self,
        passage_id: int,
        text: np.ndarray,
        diagonals: np.ndarray,
        positions: np.ndarray,
        min_score: float,
    ) -> Iterator[Alignment]:
        """Yield alignments around the seeds, best first, masking each aligned span until no seeds remain."""
        passage_words = self._words[
            self._bounds[passage_id] : self._bounds[passage_id + 1]
        ]
        low = int(diagonals[0]) - _BAND_MARGIN
        high = int(diagonals[-1]) + _BAND_MARGIN
        offset = max(low, 0)
        span = text[offset : high + len(passage_words)].copy()
        positions = positions - offset
        if _score_upper_bound(passage_words, span) < min_score:
            return
        while (
            len(positions)
            and (
                alignment := align(passage_words, span, low - offset, high - offset)
            ).score
        ):
            yield alignment._replace(
                start=offset + alignment.start, end=offset + alignment.end
            )
            span[alignment.start : alignment.end] = 0
            positions = positions[
                (positions + self._n <= alignment.start) | (positions >= alignment.end)
            ]


def window_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return a mask marking the minimum of each sliding window, choosing the rightmost on ties.

    An input shorter than ``window_size`` is treated as a single window.
    """
    is_minimum = np.zeros(len(values), bool)
    if len(values):
        reversed_windows = np.lib.stride_tricks.sliding_window_view(
            values[::-1], min(window_size, len(values))
        )
        is_minimum[::-1][
            np.arange(len(reversed_windows)) + reversed_windows.argmin(axis=1)
        ] = True
    return is_minimum
