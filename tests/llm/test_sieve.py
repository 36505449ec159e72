"""Test that the bitmap filter has no false negatives, even when the bitmap is saturated."""

import pytest

from countyworks.llm import sieve
from tests.support.compare import tuples


@pytest.mark.parametrize(
    ("max_bits", "most_kept"), [(sieve.MAX_BITS, 1300), (2000, 6000), (500, 10_000)]
)
def test_split_preserves_all_rows_without_false_negatives(
    spark, monkeypatch, max_bits, most_kept
):
    monkeypatch.setattr(sieve, "MAX_BITS", max_bits)
    df = spark.range(10_000)
    keys_df = spark.range(0, 10_000, 10)
    unmatched_rows, candidate_rows = map(
        tuples, sieve.split_by_bitmap_filter(df, keys_df, "id")
    )
    assert sorted(unmatched_rows + candidate_rows) == tuples(df)
    assert (
        set(tuples(keys_df)) <= set(candidate_rows) and len(candidate_rows) <= most_kept
    )
