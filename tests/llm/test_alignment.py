"""Test that hit batching and score pruning do not change the alignments found by the seed index."""

import numpy as np
import pyarrow as pa
import pytest

from countyworks.llm import alignment
from countyworks.llm.words import WordBatch
from tests.llm.made_up import generate_text


@pytest.mark.parametrize("hits_per_step", [1, 50, 400])
def test_shared_prefix_search_is_independent_of_batch_size(
    monkeypatch, dice, hits_per_step
):
    instruction = generate_text(dice, 10)
    items = [f"{instruction} {generate_text(dice, 20)}" for _ in range(12)]
    passages = WordBatch(pa.array(items))
    texts = WordBatch(
        pa.array(
            [
                items[3],
                "",
                generate_text(dice, 30),
                f"{instruction} {generate_text(dice, 90)} " * 3,
                items[7],
            ]
        )
    )
    index = alignment.SeedIndex(passages, 3, np.ones(len(passages.ngrams(3)[0]), bool))
    baseline = list(index.search(texts, np.full(len(items), 2)))
    assert [
        (text_idx, item_idx)
        for text_idx, item_idx, match in baseline
        if len(match.matched) == 30
    ] == [(0, 3), (4, 7)]

    monkeypatch.setattr(alignment, "HITS_PER_STEP", hits_per_step)
    assert list(index.search(texts, np.full(len(items), 2))) == baseline


@pytest.mark.parametrize("min_score", [6, 15, 26])
def test_score_pruning_preserves_qualifying_alignments(dice, min_score):
    def apply_random_edits(item):
        return " ".join(
            word if dice.random() < 0.6 else generate_text(dice, dice.randrange(3))
            for word in item.split()
        )

    def find_qualifying_alignments(*search_args):
        return [
            result
            for result in index.search(texts, np.ones(len(items)), *search_args)
            if result[2].score >= min_score
        ]

    items = [generate_text(dice, dice.randint(5, 60)) for _ in range(40)]
    passages = WordBatch(pa.array(items))
    texts = WordBatch(
        pa.array(
            [
                f"{generate_text(dice, dice.randrange(3))} {apply_random_edits(item)}"
                for item in items * 10
            ]
        )
    )
    index = alignment.SeedIndex(passages, 3, np.ones(len(passages.ngrams(3)[0]), bool))
    assert find_qualifying_alignments(min_score) == find_qualifying_alignments() != []
