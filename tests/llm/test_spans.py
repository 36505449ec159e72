"""Test span extraction and replacement against plain Python slicing."""

from itertools import groupby

from countyworks.llm.spans import extract_spans, replace_spans

SCHEMA = "text string, spans array<struct<start: bigint, end: bigint>>"


def reference_replacement(text, spans):
    covered = {pos for start, end in spans for pos in range(start, end)}
    runs = groupby(range(len(text)), covered.__contains__)
    return "".join(
        "#" if is_covered else "".join(text[pos] for pos in positions)
        for is_covered, positions in runs
    )


def test_handles_unsorted_nested_overlapping_and_adjacent_spans(spark, dice):
    rows = [("", [])]
    for _ in range(300):
        text = "".join(
            dice.choices(
                "ab é中\ufeff\ufffe\x00\N{GRINNING FACE}", k=dice.randint(1, 14)
            )
        )
        rows.append(
            (
                text,
                [
                    tuple(sorted(dice.sample(range(len(text) + 1), 2)))
                    for _ in range(dice.randint(0, 4))
                ],
            )
        )
    df = spark.createDataFrame(rows, SCHEMA)
    results = df.select(
        extract_spans("text", "spans"), replace_spans("text", "spans", "#")
    ).collect()
    for (text, spans), (extracted, replaced) in zip(rows, results, strict=True):
        assert extracted == [text[start:end] for start, end in spans]
        assert replaced == reference_replacement(text, spans)


def test_replaces_span_on_every_line_of_long_text(spark):
    n_lines, line = 100_000, "é 0123456789\n"
    spans = [(i * len(line) + 2, i * len(line) + 12) for i in range(n_lines)]
    df = spark.createDataFrame([(line * n_lines, spans)], SCHEMA)
    assert (
        df.select(replace_spans("text", "spans", "#")).collect()[0][0]
        == "é #\n" * n_lines
    )
