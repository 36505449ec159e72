"""Fixtures for the corpus operators."""

import random

import pytest

from tests.llm.made_up import generate_text


@pytest.fixture
def dice():
    return random.Random(3)


@pytest.fixture
def documents(spark):
    """Build a DataFrame from (doc_id, text) pairs or from plain texts, which get their zero-based index as the ID."""

    def create_df(rows):
        pairs = [
            row if isinstance(row, tuple) else (doc_id, row)
            for doc_id, row in enumerate(rows)
        ]
        return spark.createDataFrame(pairs, "doc_id bigint, text string").coalesce(3)

    return create_df


@pytest.fixture
def odd_rows(dice):
    """Return edge-case rows: null, empty, blank, very long and duplicate texts, plus null and duplicate IDs."""
    duplicate_text = generate_text(dice, 60)
    texts = [
        None,
        "",
        " \t\r\n",
        "x",
        "Ünï çode \N{GRINNING FACE} 中文\x00",
        "y" * 70_000,
        generate_text(dice, 40_000),
    ]
    return [
        *enumerate(texts, 1000),
        (1010, duplicate_text),
        (1010, duplicate_text),
        (1010, generate_text(dice, 60)),
        (None, generate_text(dice, 60)),
    ]


@pytest.fixture
def small_batches(configure):
    """Split small inputs across multiple tasks and Arrow batches to mimic large inputs."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 3,
        }
    )
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 37})
