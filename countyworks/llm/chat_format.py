"""Format conversations for training in a lossless, parseable form, using only DataFrame operations."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    length,
    lit,
    regexp_replace,
    sort_array,
    split,
    split_part,
    struct,
    transform,
    when,
)

from countyworks.llm.batches import sanitize_text
from countyworks.llm.reply_trees import select_best_branches
from countyworks.llm.spans import extract_spans


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``turn_start``, role, ``role_end``, text and ``turn_end``.

    Within roles and texts, delimiters and ``reserved`` strings are escaped with a backslash after their first
    character, and existing backslashes are doubled. This prevents message content from injecting a turn.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    # Strings that common tokenizers and other templates treat as control tokens.
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|endoftext|>",
    )
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if any(len(token) < 2 or "\\" in token for token in self.control_strings):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        delimiters = self.turn_start, self.role_end, self.turn_end
        if any(
            other.startswith(delim[i:])
            for delim in delimiters
            for other in delimiters
            for i in range(1, len(delim))
        ):
            raise ValueError(
                "no mark may end the way a mark begins, or a text could complete it"
            )

    @property
    def control_strings(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self.control_strings
        )
        return regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_turns(self, formatted: Column | str) -> Column:
        """Parse a formatted conversation into an array of (``role``, ``text``) structs."""

        def parse_turn(turn: Column) -> Column:
            role, text = (
                split_part(turn, lit(self.role_end), lit(part)) for part in (1, 2)
            )
            text = split_part(text, lit(self.turn_end), lit(1))
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            F.filter(split(formatted, re.escape(self.turn_start)), lambda _, i: i > 0),
            parse_turn,
        )

    def read_spans(self, formatted: Column | str, spans: Column | str) -> Column:
        """Extract and unescape the text of each span in a formatted conversation."""
        return transform(extract_spans(formatted, spans), self.unescape)


def format_reply_trees(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    branches_per_tree: int | None = 1,
) -> DataFrame:
    """Format each branch returned by ``select_best_branches`` as one conversation.

    Returns ``tree_id``, ``rank``, ``leaf_id``, ``branch_score``, the ``formatted`` text and its ``loss_spans``:
    the ``start`` and ``end`` code point offsets of each message body whose role is in ``trained_roles``.

    Null roles and texts are treated as empty strings; see ``select_best_branches`` for how malformed messages
    are handled. Each conversation is a single value and must fit in task memory, but a whole tree need not.
    """
    branch_cols = ["tree_id", "rank", "leaf_id", "branch_score"]
    header = concat(
        lit(template.turn_start),
        template.escape(sanitize_text("role")),
        lit(template.role_end),
    )
    body = template.escape(sanitize_text("text"))
    turns = select_best_branches(messages, branches_per_tree).withColumns(
        {"header": header, "body": body}
    )

    window = (
        Window.partitionBy("tree_id", "rank")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end = F.sum(length("header") + length("body") + len(template.turn_end)).over(
        window
    ) - len(template.turn_end)
    span = struct((col("end") - length("body")).alias("start"), "end")
    turn = struct(
        "position", concat("header", "body", lit(template.turn_end)).alias("text")
    )
    return (
        turns.withColumn("end", end)
        .groupBy(branch_cols)
        .agg(
            array_join(sort_array(collect_list(turn))["text"], "").alias("formatted"),
            sort_array(
                collect_list(when(col("role").isin(*template.trained_roles), span))
            ).alias("loss_spans"),
        )
    )
