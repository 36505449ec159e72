"""Test SimHash deduplication against a brute-force pairwise comparison."""

from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from countyworks.llm import jobs, simhash
from tests.llm.made_up import generate_text, with_clashing_columns, words
from tests.support.compare import assert_same_rows, tuples
from tests.support.plain_maps import build_adjacency, connected_components
from tests.support.tables import read_rows


def reference_fingerprint(text):
    tokens = (text or "").encode().lower().split()
    shingles = [
        b" ".join(tokens[start : start + 3])
        for start in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        (2 * sum(value >> bit & 1 for value in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_components(fingerprints, radius):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]
    return connected_components(fingerprints, build_adjacency(edges))


def reference_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    group_by_fp = {
        fp: group
        for group in reference_components({fp for _, fp in fingerprints}, 2)
        for fp in group
    }
    docs_with_id = [(doc_id, fp) for doc_id, fp in fingerprints if doc_id is not None]
    return [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in docs_with_id
                    if other_fp in group_by_fp[fp]
                ),
                default=None,
            ),
        )
        for doc_id, fp in fingerprints
    ]


def test_simhash_job_matches_brute_force_reference(spark, small_location):
    rows = [
        (row["doc_id"], row["text"]) for row in read_rows(small_location, "documents")
    ]
    expected = [
        (doc_id, f"{fp:016x}", min_id) for doc_id, fp, min_id in reference_groups(rows)
    ]
    assert_same_rows(jobs.simhash_groups(spark, small_location), expected)


def test_deduplicates_edge_case_rows_and_near_duplicates(documents, odd_rows, dice):
    original = words(dice, 1500)
    rows = odd_rows + [
        (pos, " ".join([*original[:pos], "EDIT", *original[pos:]]))
        for pos in range(0, 900, 60)
    ]
    expected = reference_groups(rows)
    df = with_clashing_columns(documents(rows))
    expected_signed = [
        (doc_id, fp - (fp >> 63 << 64), min_id) for doc_id, fp, min_id in expected
    ]
    assert_same_rows(simhash.find_near_duplicate_groups(df), expected_signed)

    deduplicated_df = simhash.drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    canonical_rows = {
        row for row, (doc_id, _, min_id) in zip(rows, expected) if doc_id == min_id
    }
    assert_same_rows(deduplicated_df.select("doc_id", "text"), list(canonical_rows))


@pytest.mark.parametrize(
    ("radius", "bucket_limit"), [(0, 4096), (2, 4096), (2, 40), (5, 4096)]
)
def test_fingerprint_edges_match_brute_force_components(
    spark, dice, small_batches, radius, bucket_limit
):
    fingerprints = {-1, 0, 2**63 - 1, -(2**63)}
    for center in (dice.getrandbits(63), -dice.getrandbits(63)):
        fingerprints |= {
            center ^ sum(1 << bit for bit in dice.sample(range(40), dice.randint(1, 7)))
            for _ in range(350)
        }
    df = spark.createDataFrame([(fp,) for fp in fingerprints], "fingerprint bigint")
    edges = tuples(simhash.build_fingerprint_edges(df, radius, bucket_limit))
    actual = connected_components(fingerprints, build_adjacency(edges))
    expected = reference_components(fingerprints, radius)
    assert sorted(map(sorted, actual)) == sorted(map(sorted, expected))


def test_deduplicates_when_a_third_of_rows_are_identical(documents, dice):
    duplicate = generate_text(dice, 30)
    deduplicated_df = simhash.drop_near_duplicates(
        documents([generate_text(dice, 30) if i % 3 else duplicate for i in range(900)])
    )
    assert tuples(deduplicated_df, "doc_id") == [
        (i,) for i in range(900) if i % 3 or not i
    ]


def test_empty_input_returns_no_groups(documents):
    assert simhash.find_near_duplicate_groups(documents([])).count() == 0
