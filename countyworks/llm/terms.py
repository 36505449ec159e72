"""Select the terms that predict a label, using a bounded sample.

A term is a whole word or a word prefix of four to seven bytes. Each has two variants: present in a text, and
frequent in it. Spark counts all terms in the sample and selects those most strongly associated with the label, then
selects more for the positive documents that are not yet covered. Only a bit-packed term-document matrix of the
selected terms is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, pmod, sqrt, struct, xxhash64

from countyworks.llm.batches import map_text_batches, iter_slices, get_text_buffers
from countyworks.llm.label_model import sigmoid
from countyworks.llm.words import KeySet, WordBatch
from countyworks.scratch import materialize

STEM_BYTES = (4, 5, 6, 7)
# A term is high-frequency in a text if it occurs more than once and in at least this fraction of the words.
HIGH_FREQUENCY_THRESHOLD = 0.005

_SLICE_BYTES = 2 << 20
_SWEEPS = 40
_SWEEPS_PER_SEARCH = 10
# The lowest bit of a term's key marks the high-frequency variant.
_HIGH_FREQUENCY_FLAG = np.uint64(1)


def whole_word_keys(words: str) -> np.ndarray:
    """Return the term key of each space-separated word, with the high-frequency flag cleared."""
    return WordBatch(pa.array([words])).hashes & ~_HIGH_FREQUENCY_FLAG


class Vocabulary(KeySet):
    """A set of terms, indexed in key order."""

    def __init__(self, keys: np.ndarray) -> None:
        super().__init__(keys)
        self._in_any_strength = KeySet(keys & ~_HIGH_FREQUENCY_FLAG)

    def in_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, term index) matches as two parallel arrays."""
        words = WordBatch(texts)
        text_chunks = []
        term_chunks = []
        for text_indices, keys in _iter_term_occurrences(words):
            matches = self._in_any_strength.find(keys)[0]
            text_indices, keys = _deduplicate_terms(
                words, text_indices[matches], keys[matches]
            )
            matches, term_indices = self.find(keys)
            text_chunks.append(text_indices[matches])
            term_chunks.append(term_indices)
        return np.concatenate(text_chunks), np.concatenate(term_chunks)


class TermMatrix(NamedTuple):
    """Row ``t`` of ``bits`` flags the documents that contain term ``t``. Document labels and weights are in [0, 1]."""

    terms: Vocabulary
    bits: np.ndarray
    labels: np.ndarray
    weights: np.ndarray

    def holders(self, term: int) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(self.bits[term]).view(bool))


class LinearClassifier(NamedTuple):
    """A logistic regression model over binary term features."""

    terms: Vocabulary
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        text_indices, term_indices = self.terms.in_texts(texts)
        return sigmoid(
            self.bias
            + np.bincount(text_indices, self.weights[term_indices], len(texts))
        )


def build_term_matrix(
    sample: DataFrame, known_keys: np.ndarray, terms_per_pass: int, min_precision: float
) -> TermMatrix:
    """Build the term-document matrix for a materialized sample of ``text``, ``label`` and ``weight``.

    The result does not depend on row order. It includes ``known_keys``, plus a high-precision term for every positive
    document that contains one. A term is high-precision if the labels of its documents sum to more than 1 and their
    weighted mean is at least ``min_precision`` and above the sample's base rate.
    """
    terms = Vocabulary(
        np.concatenate(
            [
                known_keys,
                *_select_discriminative_terms(sample, terms_per_pass, min_precision),
            ]
        )
    )

    def encode_bitmaps(texts: pa.Array) -> list[bytes]:
        has_term = np.zeros((len(texts), len(terms)), bool)
        has_term[terms.in_texts(texts)] = True
        return list(map(bytes, np.packbits(has_term, axis=1)))

    table = sample.select(
        "label",
        "weight",
        map_text_batches("text", encode_bitmaps, "binary").alias("bitmap"),
    ).toArrow()
    table = table.sort_by(
        [("label", "ascending"), ("bitmap", "ascending"), ("weight", "ascending")]
    )
    by_document = get_text_buffers(table["bitmap"].combine_chunks())[0].reshape(
        len(table), (len(terms) + 7) // 8
    )
    by_term = [
        np.packbits(np.unpackbits(column[None], axis=0), axis=1)
        for column in by_document.T
    ]
    bits = np.concatenate([np.zeros((0, (len(table) + 7) // 8), np.uint8), *by_term])
    return TermMatrix(
        terms, bits[: len(terms)], table["label"].to_numpy(), table["weight"].to_numpy()
    )


def mine_lexicons(
    matrix: TermMatrix, n_lexicons: int, min_precision: float
) -> list[np.ndarray]:
    """Mine disjoint lexicons, each a greedy set cover of the positive documents by terms with few false positives.

    Documents that are already covered add no gain, so common words from a heavily duplicated document
    do not dominate a lexicon. Terms whose gain could be due to chance at this sample size are skipped.
    """
    positives = np.packbits(matrix.labels >= 0.5)
    n_documents = max(len(matrix.labels), 1)
    n_positive = _popcount(matrix.bits & positives)
    n_total = _popcount(matrix.bits)
    postings = map(matrix.holders, range(len(matrix.terms)))
    weights = (
        np.bincount(matrix.labels[docs] >= 0.5, matrix.weights[docs], 2)
        for docs in postings
    )
    unused = np.flatnonzero(
        [by_label[1] >= min_precision * by_label.sum() for by_label in weights]
    )
    lexicons = []
    for _ in range(n_lexicons):
        selected, candidates, uncovered = [], unused, positives
        while True:
            gains = (
                _popcount(matrix.bits[candidates] & uncovered)
                - (n_total - n_positive)[candidates]
            )
            chance_probability = (_popcount(uncovered) / n_documents) ** gains.clip(0)
            is_significant = (gains > 1) & (chance_probability <= 1 / n_documents)
            candidates = candidates[is_significant]
            gains = gains[is_significant]
            if not len(candidates):
                break
            selected.append(candidates[np.lexsort((n_positive[candidates], gains))[-1]])
            uncovered = uncovered & ~matrix.bits[selected[-1]]
        if selected:
            lexicons.append(matrix.terms.keys[selected])
            # Drop terms that match the same documents as a selected term; they would make the next lexicon redundant.
            used_bitmaps = {matrix.bits[term].tobytes() for term in selected}
            unused = unused[
                [matrix.bits[term].tobytes() not in used_bitmaps for term in unused]
            ]
    return lexicons


def fit_classifier(
    matrix: TermMatrix, l1_penalty: float, l2_penalty: float
) -> LinearClassifier:
    """Fit elastic-net logistic regression to soft labels by coordinate descent, with non-negative term weights."""
    labels = matrix.labels
    weights = np.zeros(len(matrix.terms))
    bias = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 1)))
    log_odds = np.full(len(labels), bias)
    term_scores = np.array(
        [(labels[matrix.holders(term)] - 0.5).sum() for term in range(len(weights))]
    )
    ranked_terms = np.argsort(-term_scores, stable=True)
    for sweep in range(_SWEEPS):
        is_active = (weights[ranked_terms] > 0) | (sweep % _SWEEPS_PER_SEARCH == 0)
        for term in ranked_terms[is_active]:
            doc_indices = matrix.holders(term)
            predicted = sigmoid(log_odds[doc_indices])
            gradient = (
                (labels[doc_indices] - predicted).sum()
                - l1_penalty
                - l2_penalty * weights[term]
            )
            step = max(
                min(gradient / (predicted @ (1 - predicted) + l2_penalty), 2.0),
                -1.0,
                -weights[term],
            )
            weights[term] += step
            log_odds[doc_indices] += step
        # One negative pseudo-observation keeps the bias finite and stops an untrained model from predicting positives.
        predicted = sigmoid(np.append(log_odds, bias))
        step = float(
            np.clip(
                (labels.sum() + 0.1 - predicted.sum()) / (predicted @ (1 - predicted)),
                -1,
                1,
            )
        )
        bias, log_odds = bias + step, log_odds + step
    return LinearClassifier(
        Vocabulary(matrix.terms.keys[weights > 0]), weights[weights > 0], bias
    )


def _select_discriminative_terms(
    sample: DataFrame, terms_per_pass: int, min_precision: float
) -> Iterator[np.ndarray]:
    """Yield the top-scoring terms, then high-precision terms for uncovered positive documents until none remain."""

    def collect_top_terms(candidates: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        table = (
            candidates.orderBy(desc("excess"), "term").limit(terms_per_pass).toArrow()
        )
        return table["term"].to_numpy().view(np.uint64), np.asarray(
            table["is_precise"], bool
        )

    base_rate = sample.agg(expr("sum(label * weight) / sum(weight)")).first()[0] or 0.0
    excess = ((col("marked") - base_rate * col("n")) / sqrt("n")).alias("excess")
    meets_precision = (col("marked") >= min_precision * col("n")).alias("is_precise")
    scored_terms = (
        _term_counts(sample)
        .filter("support > 1")
        .select("term", excess, meets_precision)
    )
    scored_terms = materialize(scored_terms.filter("excess > 0"))
    keys, is_precise = collect_top_terms(scored_terms)
    yield keys
    if len(keys) < terms_per_pass:
        return

    # Use a text hash as the label: terms in the same documents get equal sums, so a shared passage yields one term.
    text_hash = pmod(xxhash64("text"), 1 << 32).cast("double").alias("label")
    uncovered = sample.filter("label >= 0.5").select(
        "text", text_hash, lit(1.0).alias("weight")
    )
    while len(keys) == terms_per_pass:
        uncovered = materialize(
            uncovered.filter(_contains_no_terms(Vocabulary(keys[is_precise])))
        )
        candidates = _term_counts(uncovered).join(
            scored_terms.filter("is_precise"), "term"
        )
        best = F.max(struct("excess", "term", "is_precise")).alias("best")
        keys, is_precise = collect_top_terms(
            candidates.groupBy("n", "marked").agg(best).select("best.*")
        )
        yield keys


def _contains_no_terms(terms: Vocabulary) -> Column:
    return map_text_batches(
        "text",
        lambda texts: np.bincount(terms.in_texts(texts)[0], minlength=len(texts)) == 0,
        "boolean",
    )


def _term_counts(sample: DataFrame) -> DataFrame:
    """Sum the weights (``n``), labels (``support``) and weighted labels (``marked``) of each term's documents."""
    counts = sample.mapInArrow(
        _count_terms, "term bigint, n double, support double, marked double"
    )
    return counts.groupBy("term").sum("n", "support", "marked").toDF(*counts.columns)


def _popcount(bits: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bits).sum(axis=-1, dtype=int)


def _iter_term_occurrences(words: WordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text indices and keys of all occurrences, first for whole words and then for each stem length."""
    yield words.text_of, words.hashes & ~_HIGH_FREQUENCY_FLAG
    for n_bytes in STEM_BYTES:
        word_indices, stems = words.stems(n_bytes)
        yield words.text_of[word_indices], stems & ~_HIGH_FREQUENCY_FLAG


def _deduplicate_terms(
    words: WordBatch, text_indices: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate (text index, key) pairs and append the high-frequency variant of each pair that qualifies."""
    encoded = pa.array(keys).dictionary_encode()
    pairs, counts = np.unique(
        text_indices << 32 | encoded.indices.to_numpy(), return_counts=True
    )
    text_indices = pairs >> 32
    keys = encoded.dictionary.to_numpy()[pairs & 0xFFFFFFFF]
    is_frequent = (counts > 1) & (
        counts >= HIGH_FREQUENCY_THRESHOLD * np.diff(words.bounds)[text_indices]
    )
    return np.append(text_indices, text_indices[is_frequent]), np.append(
        keys, keys[is_frequent] | _HIGH_FREQUENCY_FLAG
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"], _SLICE_BYTES)
    ):
        words = WordBatch(chunk["text"])
        labels = chunk["label"].to_numpy()
        weights = chunk["weight"].to_numpy()
        measures = {"n": weights, "support": labels, "marked": labels * weights}
        for occurrences in _iter_term_occurrences(words):
            text_indices, keys = _deduplicate_terms(words, *occurrences)
            encoded = pa.array(keys.view(np.int64)).dictionary_encode()
            term_indices = encoded.indices.to_numpy()
            sums = {
                name: np.bincount(term_indices, values[text_indices]).astype(float)
                for name, values in measures.items()
            }
            yield pa.record_batch({"term": encoded.dictionary, **sums})
