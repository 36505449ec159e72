"""Test the effect of each corpus pipeline stage. The toxic text and the credential are synthetic."""

import pytest

import corpus_pipeline
from countyworks.scratch import materialize
from tests.llm.made_up import generate_text, with_clashing_columns
from tests.support.compare import tuples
from tests.support.plans import UNSCALABLE_PLAN_PATTERN, capture_physical_plans


@pytest.fixture
def corpus(spark, tmp_path):
    def write_corpus(rows, labels=(), items=()):
        tables = {
            "documents": (
                [
                    (doc_id, text, None, "web", None if text is None else len(text))
                    for doc_id, text in rows
                ],
                "doc_id bigint, text string, lang string, source string, n_chars bigint",
            ),
            "labels": (list(labels), "doc_id bigint, toxic int"),
            "benchmark": (list(enumerate(items)), "item_id bigint, text string"),
        }
        for name, table in tables.items():
            with_clashing_columns(spark.createDataFrame(*table)).coalesce(
                2
            ).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write_corpus


def test_each_stage_processes_previous_stage_output(spark, corpus, odd_rows, dice):
    benchmark_item = generate_text(dice, 30)
    original_text = generate_text(dice, 3000)
    rows = [
        (i, generate_text(dice, 40) + " you stupid worthless scum" * (i < 20))
        for i in range(200)
    ]
    rows += [
        (200, original_text),
        (201, f"{original_text.upper().swapcase()} more"),
        (202, f"{generate_text(dice, 99)} {benchmark_item}"),
    ]
    rows += [(203, "the password=madeup123 here"), *odd_rows]
    location = corpus(
        rows, [(i, int(i < 20)) for i in range(0, 200, 2)], [benchmark_item]
    )

    docs_df = spark.read.parquet(f"{location}/documents.parquet")
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(20), [201, 1001, 1002, 1010], [202], []]
    ):
        expected_ids = tuples(docs_df, "doc_id")
        expected_dtypes = docs_df.dtypes
        for doc_id in dropped_ids:
            expected_ids.remove((doc_id,))
        docs_df = materialize(stage(spark, docs_df, location))
        assert (tuples(docs_df, "doc_id"), docs_df.dtypes) == (
            expected_ids,
            expected_dtypes,
        )
    assert tuples(docs_df.filter("doc_id = 203"), "text", "n_chars") == [
        ("the password=[REDACTED] here", 28)
    ]
    assert tuples(
        corpus_pipeline.pack(spark, docs_df, location).filter("start = 0"), "doc_id"
    ) == tuples(docs_df, "doc_id")


def test_full_pipeline_has_scalable_plans(spark, small_location):
    plans = capture_physical_plans(
        spark, lambda: corpus_pipeline.run(spark, small_location).count()
    )
    assert plans and not any(map(UNSCALABLE_PLAN_PATTERN.search, plans))


def test_empty_corpus(spark, corpus):
    assert corpus_pipeline.run(spark, corpus([])).count() == 0
