"""Detect benchmark contamination in training documents, including edited or reworded copies.

Every word n-gram of a benchmark item is a seed. Passages are joined to items on those seeds, pruned with a cheap
upper bound on the score, and scored by Smith-Waterman alignment. Each document's result is therefore independent of
the other documents. The corpus is never shuffled. The benchmark is broadcast in shards of bounded size, and each
shard requires one pass over the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, octet_length, pmod, size, xxhash64

from countyworks.llm.alignment import MATCH, Alignment, SeedIndex
from countyworks.llm.batches import map_text_batches, share, sanitize_text
from countyworks.llm.words import WordBatch
from countyworks.operators.frames import union_by_name
from countyworks.scratch import materialize


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for leak detection. Alignments score +2 per matching word and -1 per substitution or gap word.

    An alignment must match at least ``min_words`` words, so shorter items never match. It must also reach either
    ``min_similarity`` times the score of a verbatim copy, or the score of ``verbatim_words`` consecutive matches.
    Any exact match of ``seed_words`` consecutive words is a candidate, regardless of its document frequency.
    """

    seed_words: int = 3
    min_words: int = 5
    min_similarity: float = 0.5
    verbatim_words: int = 13
    shard_bytes: int = 8 << 20

    def needed_score(self, n_item_words: int | np.ndarray) -> float | np.ndarray:
        return MATCH * np.minimum(
            self.min_similarity * n_item_words, self.verbatim_words
        )

    def accepts(self, alignment: Alignment, n_item_words: int) -> bool:
        return (
            alignment.score >= self.needed_score(n_item_words)
            and len(alignment.matched) >= self.min_words
        )


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return one row per matching pair of document (``doc_id``, ``text``) and benchmark item (``item_id``, ``text``).

    Each row describes the highest-scoring match, taking the first on ties: ``doc_id``, ``item_id``, ``similarity``
    from 0 to 1, the alignment ``score``, ``matched_words``, and the ``start`` and ``end`` code point offsets.

    Clean documents produce no rows, and null or empty texts never match. Duplicate document rows produce duplicate
    matches. IDs may be null, and other columns are ignored.
    """
    return union_by_name(
        documents.select("doc_id", inline(leaks))
        for leaks in _iter_leak_columns(benchmark, rules)
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the documents that ``find_leaks`` would flag, preserving all columns."""
    first_predicate, *other_predicates = (
        size(leaks) == 0 for leaks in _iter_leak_columns(benchmark, rules)
    )
    clean_documents = documents.filter(first_predicate)
    for predicate in other_predicates:
        # Materialize between filters so that each task holds only one shard at a time.
        clean_documents = materialize(clean_documents).filter(predicate)
    return clean_documents


def _iter_leak_columns(benchmark: DataFrame, rules: LeakRules) -> Iterator[Column]:
    """Yield one array column per benchmark shard, containing that shard's matches in the ``text`` column."""
    items = benchmark.select("item_id", sanitize_text("text").alias("text"))
    n_bytes = items.agg(F.sum(octet_length("text") + 16)).first()[0] or 1
    n_shards = math.ceil(n_bytes / rules.shard_bytes)
    for shard in range(n_shards):
        yield _find_shard_leaks(
            items.filter(pmod(xxhash64("item_id", "text"), n_shards) == shard), rules
        )


def _find_shard_leaks(items: DataFrame, rules: LeakRules) -> Column:
    shard = items.distinct().toArrow().sort_by("item_id")
    words = WordBatch(shard["text"].combine_chunks())
    index = SeedIndex(
        words, rules.seed_words, np.ones(len(words.ngrams(rules.seed_words)[0]), bool)
    )
    shard_broadcast = share(items.sparkSession, (shard["item_id"].to_pylist(), index))

    def find_batch_leaks(texts: pa.Array) -> list[list[tuple]]:
        return _find_best_matches(texts, *shard_broadcast.value, rules)

    id_type = items.schema["item_id"].dataType.simpleString()
    leak_schema = f"item_id: {id_type}, similarity: double, score: int, matched_words: int, start: bigint, end: bigint"
    return map_text_batches("text", find_batch_leaks, f"array<struct<{leak_schema}>>")


def _find_best_matches(
    texts: pa.Array, item_ids: list, index: SeedIndex, rules: LeakRules
) -> list[list[tuple]]:
    words = WordBatch(texts)
    leaks = [[] for _ in range(len(texts))]
    alignments = index.search(
        words, np.ones(len(item_ids)), rules.needed_score(index.lengths)
    )
    for text_index, candidates in groupby(alignments, itemgetter(0)):
        best: dict[int, Alignment] = {}
        for _, item, match in candidates:
            if rules.accepts(match, index.lengths[item]) and (
                item not in best or match.score > best[item].score
            ):
                best[item] = match
        if best:
            spans = words.spans(
                text_index, [(match.start, match.end) for match in best.values()]
            )
            leaks[text_index] = [
                (
                    item_ids[item],
                    match.score / (MATCH * index.lengths[item]),
                    match.score,
                    len(match.matched),
                    *span,
                )
                for (item, match), span in zip(best.items(), spans)
            ]
    return leaks
