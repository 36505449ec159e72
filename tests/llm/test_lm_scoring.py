"""Test context-tree weighting against its definition, and the unigram baseline against reference counts."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, median

from countyworks.llm import jobs
from countyworks.llm.lm_scoring import score_texts
from tests.llm.made_up import generate_text, with_clashing_columns
from tests.support.compare import assert_same_rows, tuples
from tests.support.tables import read_rows


def iter_bit_contexts(text, depth):
    data = b"\xff" * depth + (text or "").encode().lower() + b"\xff"
    for end in range(depth, len(data)):
        bits = f"{data[end]:08b}"
        yield from (
            (bits[:bit_idx], data[end - depth : end], int(bits[bit_idx]))
            for bit_idx in range(8)
        )


def log_weighted(events) -> float:
    """Compute the weighted log probability of (context, bit) pairs directly from the recursive definition."""
    bit_counts = [0, 0]
    node_log_prob = 0.0
    children = defaultdict(list)
    for context, bit in events:
        node_log_prob += math.log((bit_counts[bit] + 0.5) / (sum(bit_counts) + 1))
        bit_counts[bit] += 1
        children[context[-1:]].append((context[:-1], bit))
    if not events or b"" in children:
        return node_log_prob
    return math.log(
        (math.exp(node_log_prob) + math.exp(sum(map(log_weighted, children.values()))))
        / 2
    )


def reference_baseline(rows, is_training):
    tokenized_docs = [
        [*(text or "").encode().lower().split(), None] for _, text in rows
    ]
    counts = Counter(
        token
        for row, tokens in zip(rows, tokenized_docs)
        if is_training(row[0])
        for token in tokens
    )
    total = counts.total()
    for (doc_id, _), tokens in zip(rows, tokenized_docs):
        score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        yield doc_id, not is_training(doc_id), len(tokens), sum(
            token in counts for token in tokens
        ), total, score


@pytest.mark.parametrize(("depth", "broadcast_keys"), [(2, 0), (4, 20)])
def test_scores_match_recursive_definition(
    documents, dice, small_batches, monkeypatch, depth, broadcast_keys
):
    monkeypatch.setattr("countyworks.llm.context_tree._GRAMS_PER_TASK", 30)
    texts = [
        "Unseen 中",
        generate_text(dice, 12),
        None,
        generate_text(dice, 8),
        "abab ABAB abab abab",
        "a",
        "abab ab",
    ]
    events_by_prefix = defaultdict(list)
    for prefix, *event in (
        bit_context
        for doc_id, text in enumerate(texts)
        if doc_id % 3
        for bit_context in iter_bit_contexts(text, depth)
    ):
        events_by_prefix[prefix].append(event)

    def compute_reference_score(text):
        bit_contexts = iter_bit_contexts(text, depth)
        log_probs = (
            log_weighted([*events_by_prefix[bit_prefix], event])
            - log_weighted(events_by_prefix[bit_prefix])
            for bit_prefix, *event in bit_contexts
        )
        return sum(log_probs) / math.log(10)

    baseline = reference_baseline(
        list(enumerate(texts)), lambda doc_id: doc_id % 3 != 0
    )
    scored_df = score_texts(
        documents(texts),
        col("doc_id") % 3 != 0,
        depth=depth,
        broadcast_keys=broadcast_keys,
    )
    assert_same_rows(
        scored_df.drop("bits_per_byte"),
        [(*row, compute_reference_score(text)) for row, text in zip(baseline, texts)],
    )


def test_job_matches_reference_counts_and_compresses_held_out_text(
    spark, small_location
):
    scored_df = jobs.language_model_scores(spark, small_location)
    held_out = dict(
        tuples(scored_df.selectExpr("doc_id", "crc32(string(doc_id)) % 7 = 2"))
    )
    rows = [
        (row["doc_id"], row["text"]) for row in read_rows(small_location, "documents")
    ]
    assert_same_rows(
        scored_df.drop("score", "bits_per_byte"),
        list(reference_baseline(rows, lambda doc_id: not held_out[doc_id])),
    )
    assert scored_df.filter("held_out").agg(median("bits_per_byte")).first()[0] < 3


def test_handles_edge_case_rows(documents, odd_rows):
    scored_df = score_texts(
        with_clashing_columns(documents(odd_rows)), col("doc_id") % 2 == 0
    )
    expected = reference_baseline(
        odd_rows, lambda doc_id: doc_id is not None and doc_id % 2 == 0
    )
    assert_same_rows(
        scored_df.filter("score < 0").drop("score", "bits_per_byte"), list(expected)
    )


@pytest.mark.parametrize("texts", [[], ["some text", ""]])
def test_untrained_model_scores_eight_bits_per_byte(documents, texts):
    assert_same_rows(
        score_texts(documents(texts), lit(False)).select("bits_per_byte"),
        [(8.0,)] * len(texts),
    )
