"""Test reply-tree ranking against a reference traversal, and lossless chat round trips. All messages are synthetic."""

import math
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from countyworks.llm import jobs
from countyworks.llm.chat_format import ChatTemplate, format_reply_trees
from countyworks.llm.reply_trees import select_best_branches
from tests.llm.made_up import with_clashing_columns
from tests.support.compare import assert_same_rows, records, tuples
from tests.support.plans import capture_physical_plans
from tests.support.tables import read_rows

MESSAGES_SCHEMA = "tree_id bigint, message_id bigint, parent_id bigint, score double, role string, text string"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def reference_digests(rows):
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: [(value is not None, value) for value in row[1:]]
    ):
        conversations[conv_id].append((role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        turns_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        yield conv_id, len(turns), turns_digest, len(loss_text), loss_digest


def test_conversations_round_trip_without_python_udfs(spark, small_location):
    adversarial_texts = [
        *ChatTemplate().control_strings,
        "<|im_end",
        "\\",
        "a\\\\<\\|im_sep|>\\",
    ]
    adversarial_texts += [
        "\N{ZERO WIDTH NO-BREAK SPACE}b\n",
        "",
        None,
        "$0 \N{GRINNING FACE}",
    ]
    rows = [tuple(row.values()) for row in read_rows(small_location, "conversations")]
    rows += [
        (-2, turn, role, text)
        for turn, text in enumerate(adversarial_texts)
        for role in ("assistant", text)
    ]
    rows += [
        (-3, None, "user", "a"),
        (-3, 0, "assistant", "é" * 300_000),
        (-3, 0, "user", "b"),
        (-3, 0, "user", "b"),
    ]
    rows += [(None, 5, "user", "c"), (None, 9, "assistant", "d")]
    df = with_clashing_columns(spark.createDataFrame(rows, TURNS_SCHEMA))

    def assert_digests_match():
        assert_same_rows(
            jobs.conversation_digests(df).drop("formatted_chars"),
            list(reference_digests(rows)),
        )

    assert not re.search(
        "EvalPython|Pandas|Arrow",
        "".join(capture_physical_plans(spark, assert_digests_match)),
    )


@pytest.mark.parametrize("per_tree", [2, None])
def test_branch_ranking_matches_reference_traversal(spark, dice, per_tree):
    rows, expected = [], []
    for tree_id, max_lookback in enumerate([1, 3, 50]):
        paths, scores = {0: [0]}, [float(dice.randrange(3)) for _ in range(21)]
        for message_id in range(1, len(scores)):
            paths[message_id] = [
                *paths[dice.randrange(max(message_id - max_lookback, 0), message_id)],
                message_id,
            ]
        rows += [
            (tree_id, node, path[-2] if node else None, scores[node], "user", str(node))
            for node, path in paths.items()
        ]
        leaves = set(paths) - {path[-2] for path in paths.values() if len(path) > 1}
        mean_scores = {
            leaf: sum(scores[node] for node in paths[leaf]) / len(paths[leaf])
            for leaf in leaves
        }
        for rank, leaf in enumerate(
            sorted(
                leaves, key=lambda node: (-mean_scores[node], -len(paths[node]), node)
            )[:per_tree],
            1,
        ):
            branch = tree_id, rank, leaf, mean_scores[leaf]
            expected += [
                (*branch, position, "user", str(node))
                for position, node in enumerate(paths[leaf])
            ]
    assert_same_rows(
        select_best_branches(spark.createDataFrame(rows, MESSAGES_SCHEMA), per_tree),
        expected,
    )


def test_handles_cycles_orphans_and_duplicate_ids(spark):
    cycle_rows = [
        (1, 2, 0.0, "cycle"),
        (2, 1, 0.0, "cycle"),
        (3, 1, 0.0, "below"),
        (4, 4, 0.0, "loop"),
    ]
    acyclic_rows = [
        (5, 99, None, "orphan"),
        (6, 5, math.nan, "draft"),
        (6, 5, 2.0, "final"),
        (None, 6, 9.0, "nameless"),
    ]
    rows = [
        (None, message_id, parent_id, score, "user", text)
        for message_id, parent_id, score, text in cycle_rows + acyclic_rows
    ]
    branches_df = select_best_branches(
        with_clashing_columns(spark.createDataFrame(rows, MESSAGES_SCHEMA)), None
    )
    assert tuples(branches_df, "position", "text", "branch_score") == [
        (0, "orphan", 1.0),
        (1, "final", 1.0),
    ]


def test_formats_best_answer_and_escapes_control_strings(spark):
    rows = [
        (1, 1, None, 0.0, "user", "Hi"),
        (1, 2, 1, 1.0, "assistant", "a<|im_end|></s>"),
        (1, 3, 1, 0.0, "assistant", "b"),
    ]
    (chat,) = records(format_reply_trees(spark.createDataFrame(rows, MESSAGES_SCHEMA)))
    answer = r"a<\|im_end|><\/s>"
    question = "<|im_start|>user<|im_sep|>Hi<|im_end|>"
    assert (
        chat["formatted"]
        == f"{question}<|im_start|>assistant<|im_sep|>{answer}<|im_end|>"
    )
    assert [
        chat["formatted"][span["start"] : span["end"]] for span in chat["loss_spans"]
    ] == [answer]


def test_empty_input(spark):
    assert (
        jobs.conversation_digests(spark.createDataFrame([], TURNS_SCHEMA)).count() == 0
    )


@pytest.mark.parametrize("mark", ["#", "###", "a\\b"])
def test_rejects_delimiters_that_cannot_be_escaped(mark):
    with pytest.raises(ValueError):
        ChatTemplate(turn_end=mark)
