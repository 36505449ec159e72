"""Test that copies of benchmark items are detected without false positives. All items are synthetic."""

import re

import pytest

from countyworks.llm import jobs
from countyworks.llm.decontamination import LeakRules, drop_contaminated, find_leaks
from tests.llm.made_up import generate_text, with_clashing_columns, words
from tests.support.compare import assert_same_rows, records, tuples
from tests.support.tables import read_rows

SCHEMA = "item_id bigint, text string"

EDITS = {
    "verbatim": lambda item: item,
    "shouted": lambda item: [f"{word.upper()}!," for word in item],
    "reworded": lambda item: [
        "other" if i % 4 == 3 else word for i, word in enumerate(item)
    ],
    "shortened": lambda item: [word for i, word in enumerate(item) if i % 6 != 3],
    "padded": lambda item: [
        f"{word} well now" if i % 5 == 0 else word for i, word in enumerate(item)
    ],
    "reordered": lambda item: item[20:] + item[:20],
    "quoted in part": lambda item: item[10:24],
}


@pytest.fixture
def items(dice):
    return [words(dice, 40) for _ in EDITS]


@pytest.fixture
def benchmark(spark, items):
    return spark.createDataFrame(
        [(item_id, " ".join(item)) for item_id, item in enumerate(items)], SCHEMA
    )


def test_job_finds_all_verbatim_copies(spark, data_root):
    def read_normalized_texts(table):
        return [
            f" {' '.join(re.findall(r'\w+', row['text'].lower()))} "
            for row in read_rows(location, table)
        ]

    location = str(data_root / "sf0.01")
    texts = read_normalized_texts("documents")
    items = read_normalized_texts("benchmark")
    expected = [
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, passage in enumerate(items)
        if passage in text
    ]
    assert expected
    verbatim_df = jobs.benchmark_leaks(spark, location).filter("similarity = 1")
    assert_same_rows(verbatim_df.select("doc_id", "item_id"), expected)


@pytest.mark.parametrize(
    "rules",
    [LeakRules(), LeakRules(shard_bytes=900)],
    ids=["one shard", "several shards"],
)
def test_detects_edited_copies_and_ignores_short_overlaps(
    documents, benchmark, items, dice, rules
):
    copies = [edit(item) for edit, item in zip(EDITS.values(), items)]
    near_misses = [item[:7] for item in items] + [
        dice.sample(item, len(item)) for item in items
    ]
    df = documents(
        [
            f"{generate_text(dice, 300)} {' '.join(passage)} {generate_text(dice, 50)}"
            for passage in copies + near_misses
        ]
    )
    assert tuples(find_leaks(df, benchmark, rules), "doc_id", "item_id") == [
        (n, n) for n in range(len(copies))
    ]
    assert drop_contaminated(df, benchmark, rules).count() == len(near_misses)


def test_retains_seeds_of_frequently_leaked_items(documents, benchmark, items, dice):
    passages = [items[0], items[1][:15], []] * 150
    df = documents(
        [f"{generate_text(dice, 20)} {' '.join(passage)}" for passage in passages]
    )
    assert tuples(find_leaks(df, benchmark).groupBy("item_id").count()) == [
        (0, 150),
        (1, 150),
    ]


@pytest.mark.parametrize("n_copies", [2, 20, 1000])
def test_detects_reworded_copies_regardless_of_document_frequency(
    documents, benchmark, items, dice, n_copies
):
    single_trigram_copy = [
        "other" if i % 3 == 0 and i else word for i, word in enumerate(items[1])
    ]
    passages = [
        EDITS["reworded"](items[0]),
        single_trigram_copy,
        items[2][:7],
    ] * n_copies
    df = documents(
        [
            f"{generate_text(dice, 20)} {' '.join(passage)} {generate_text(dice, 20)}"
            for passage in passages
        ]
    )
    assert tuples(find_leaks(df, benchmark).groupBy("item_id").count()) == [
        (0, n_copies),
        (1, n_copies),
    ]
    assert drop_contaminated(df, benchmark).count() == n_copies


def test_handles_edge_case_rows_and_leak_at_end_of_long_text(
    spark, documents, odd_rows, items, dice
):
    item = " ".join(items[0])
    prefix = f"İ \N{GRINNING FACE} {generate_text(dice, 50_000)} «"
    edge_case_items = [
        (None, item),
        (None, item),
        (1, None),
        (2, ""),
        (3, "of the"),
        (4, "la " * 500),
    ]
    benchmark_df = with_clashing_columns(spark.createDataFrame(edge_case_items, SCHEMA))
    df = with_clashing_columns(documents([*odd_rows, (7, f"{prefix}{item}» {item}")]))
    (leak,) = records(find_leaks(df, benchmark_df))
    assert list(leak.values()) == [
        7,
        None,
        1.0,
        80,
        40,
        len(prefix),
        len(prefix + item),
    ]
    assert_same_rows(drop_contaminated(df, benchmark_df), df.filter("NOT doc_id <=> 7"))


def test_empty_tables(spark, documents, benchmark):
    assert find_leaks(documents([]), benchmark).count() == 0
    assert (
        drop_contaminated(
            documents(["a b c d e f"]), spark.createDataFrame([], SCHEMA)
        ).count()
        == 1
    )
