"""Find licence texts and notices in documents.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects a few word n-gram fingerprints from each template for an
inverted index. Documents probe the index with all their n-grams, and each hit is verified by a banded alignment
around its diagonal. The index depends only on the templates, so a scan is a single pass with no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from countyworks.llm.alignment import Alignment, SeedIndex, window_minima
from countyworks.llm.batches import map_text_batches, share
from countyworks.llm.license_templates import DEFAULT_TEMPLATES, LicenseTemplate
from countyworks.llm.words import WordBatch

_MATCHES_SCHEMA = "array<struct<license: string, form: string, coverage: double, start: bigint, end: bigint>>"
# The winnowing window shrinks for short templates so that they span at least this many windows where possible.
_MIN_WINDOWS = 8


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = DEFAULT_TEMPLATES,
    *,
    min_coverage: float = 0.6,
    min_excerpt_words: int = 30,
    ngram_size: int = 3,
    window_size: int = 4,
) -> DataFrame:
    """Return ``doc_id`` and the licence ``matches``, ordered by position, for every row of ``doc_id`` and ``text``.

    A match has its template's ``license`` and ``form``, the ``coverage`` of the template's words, and ``start`` and
    ``end`` offsets in code points. It must reach ``min_coverage`` or match at least ``min_excerpt_words`` words.
    Any run of ``window_size + ngram_size - 1`` template words is guaranteed to be checked, regardless of case and
    punctuation. Overlapping matches are resolved by alignment score, then coverage, then template order. Null and
    empty texts have no matches, duplicate rows are preserved, ids may be null, and other columns are ignored.
    """
    scanner = share(
        documents.sparkSession,
        _LicenseScanner(
            templates, min_coverage, min_excerpt_words, ngram_size, window_size
        ),
    )
    matches = map_text_batches(
        "text", lambda texts: scanner.value.scan(texts), _MATCHES_SCHEMA
    )
    return documents.select("doc_id", matches.alias("matches"))


class _LicenseScanner:
    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        min_coverage: float,
        min_excerpt_words: int,
        ngram_size: int,
        window_size: int,
    ) -> None:
        words = WordBatch(
            pa.array([template.text for template in templates], pa.string())
        )
        ngram_counts = np.diff(words.bounds) - ngram_size + 1
        if not templates or ngram_counts.min() < 1:
            raise ValueError(
                f"there must be templates, each of at least {ngram_size} words"
            )
        ngram_hashes = np.split(
            words.ngrams(ngram_size)[1], np.cumsum(ngram_counts)[:-1]
        )
        winnowed = [
            window_minima(hashes, np.clip(len(hashes) // _MIN_WINDOWS, 1, window_size))
            for hashes in ngram_hashes
        ]
        self._index = SeedIndex(words, ngram_size, np.concatenate(winnowed))
        self._names = [(template.license, template.form) for template in templates]
        self._required = [
            _get_required_word_indices(template.text) for template in templates
        ]
        self._min_coverage = min_coverage
        self._excerpt_words = min_excerpt_words

    def scan(self, texts: pa.Array) -> list[list[tuple]]:
        words = WordBatch(texts)
        matches = [[] for _ in range(len(texts))]
        for text_idx, candidates in groupby(
            self._index.search(words, np.ones(len(self._names))), itemgetter(0)
        ):
            if selected := self._choose(
                [hit[1:] for hit in candidates], len(words.of_text(text_idx))
            ):
                spans = words.spans(
                    text_idx,
                    [(alignment.start, alignment.end) for _, alignment in selected],
                )
                matches[text_idx] = [
                    (
                        *self._names[template_idx],
                        self._coverage(template_idx, alignment),
                        *span,
                    )
                    for (template_idx, alignment), span in zip(selected, spans)
                ]
        return matches

    def _coverage(self, template_idx: int, alignment: Alignment) -> float:
        return len(alignment.matched) / self._index.lengths[template_idx]

    def _choose(
        self, candidates: list[tuple[int, Alignment]], n_words: int
    ) -> list[tuple[int, Alignment]]:
        selected, is_covered = [], np.zeros(n_words, bool)
        for template_idx, alignment in sorted(
            candidates, key=lambda pair: (-pair[1].score, -self._coverage(*pair))
        ):
            has_required_words = self._required[template_idx].issubset(
                alignment.matched
            )
            is_long_match = len(alignment.matched) >= self._excerpt_words
            if has_required_words and (
                is_long_match
                or self._coverage(template_idx, alignment) >= self._min_coverage
            ):
                if not is_covered[alignment.start : alignment.end].any():
                    is_covered[alignment.start : alignment.end] = True
                    selected.append((template_idx, alignment))
        return sorted(selected, key=lambda pair: pair[1].start)


def _get_required_word_indices(text: str) -> set[int]:
    """Return the indices of the words enclosed in braces."""
    parts = WordBatch(pa.array(re.split("[{}]", text)))
    return set(np.flatnonzero(parts.text_of % 2).tolist())
