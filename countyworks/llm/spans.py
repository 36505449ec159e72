"""Cut and replace spans of a text with built-in functions, at a cost that is linear in the text.

A span is a struct of ``start`` and ``end`` in code points, counted from 0 with the end exclusive.
"""

from __future__ import annotations

import codecs

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    decode,
    encode,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    zip_with,
)

from countyworks.functions.expressions import as_column, let


def extract_spans(text: Column | str, spans: Column | str) -> Column:
    """The text of each span. The text must be valid UTF-8."""

    # In UTF-32 a span is found without walking the text before it. The decoder swallows a leading byte-order
    # mark, so it is given one that is not the span's.
    def cut(wide: Column, span: Column) -> Column:
        piece = substring(
            wide, 4 * span["start"] + 1, 4 * (span["end"] - span["start"])
        )
        return decode(concat(lit(codecs.BOM_UTF32_BE), piece), "UTF-32")

    return let(
        encode(text, "UTF-32"),
        lambda wide: transform(spans, lambda span: cut(wide, span)),
    )


def replace_spans(text: Column | str, spans: Column | str, replacement: str) -> Column:
    """The text with its spans replaced. They may come in any order; those that overlap or adjoin count as one."""
    # With starts and ends sorted apart, what no span covers lies between an end and the next start.
    spans = as_column(spans)
    gap_starts = concat(array(lit(0)), sort_array(spans["end"]))
    gap_ends = concat(sort_array(spans["start"]), array(length(text)))
    gaps = zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    kept = F.filter(
        gaps,
        lambda gap, at: (gap["start"] < gap["end"]) | (at == 0) | (at == size(spans)),
    )
    return array_join(extract_spans(text, kept), replacement)
