"""An exact similarity join that avoids comparing all pairs.

It uses the prefix and position filters of Xiao, Wang, Lin and Yu, "Efficient similarity joins for near
duplicate detection" (2008): with tokens sorted by ascending frequency, two similar sets must share a token
in their prefixes. Frequent tokens, which would approach a cross join, are never used as join keys.
The bitmap filter of Sandes, Teodoro and Melo (2020) then prunes most candidates with a single bit count.
None of the filters produces false negatives. Tokens that are still hot keys within a scope are salted.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    concat,
    explode,
    expr,
    least,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    substring,
    transform,
    xxhash64,
)

from countyworks.functions.text import trigrams
from countyworks.operators.frames import evaluate_once, repartition_full_parallelism
from countyworks.operators.joins import fan_out_join
from countyworks.scratch import materialize

_FREQUENCY_BUCKETS = 1 << 14


def similar_texts(
    df: DataFrame, scope_col: str, text_col: str, threshold: Fraction
) -> DataFrame:
    """Find pairs of distinct texts in the same scope whose trigram Jaccard similarity is at least ``threshold``.

    Returns one row per pair, with ``scope_col``, ``text_a``, ``text_b`` and ``similarity``. Texts must have
    at least three characters.
    """
    p, q = threshold.as_integer_ratio()
    texts = df.select(scope_col, col(text_col).alias("text")).distinct()
    tokenized = evaluate_once(
        repartition_full_parallelism(texts, "text", scope_col),
        tokens=_sort_trigrams_by_frequency(texts),
    )

    def prefix_length(min_overlap: Fraction) -> Column:
        return (
            col("size")
            - ceil(col("size") * min_overlap.numerator / min_overlap.denominator)
            + 1
        )

    postings = materialize(
        tokenized.withColumn("size", size("tokens"))
        .withColumn(
            "bits",
            expr("aggregate(tokens, 0L, (bits, one) -> bits ^ (1L << hash(one)))"),
        )
        .select(
            "*",
            posexplode(F.slice("tokens", 1, prefix_length(threshold))).alias(
                "position", "token"
            ),
        )
        .select(
            scope_col,
            xxhash64("token").alias("token"),
            "text",
            "bits",
            "size",
            "position",
        )
    )

    def select_prefix_postings(side: str, min_overlap: Fraction) -> DataFrame:
        prefix_postings = postings.filter(col("position") < prefix_length(min_overlap))
        prefix_postings = prefix_postings.withColumn(
            "rest", col("size") - col("position")
        )
        columns = (
            col(name).alias(f"{name}_{side}")
            for name in ("text", "bits", "size", "rest")
        )
        return prefix_postings.select(scope_col, "token", *columns)

    # Side a is the smaller set, so a larger fraction of its tokens must overlap and its prefix is shorter.
    join_inputs = select_prefix_postings(
        "a", 2 * threshold / (1 + threshold)
    ), select_prefix_postings("b", threshold)
    total_size = col("size_a") + col("size_b")
    candidates = (
        fan_out_join(*join_inputs, [scope_col, "token"], spread_by="text_a")
        .filter(expr("bit_count(bits_a ^ bits_b)") * (q + p) <= total_size * (q - p))
        .filter(least("rest_a", "rest_b") * (p + q) >= total_size * p)
        .filter("size_a < size_b OR (size_a = size_b AND text_a < text_b)")
        .select(scope_col, "text_a", "text_b", "size_a", "size_b")
        .distinct()
    )
    overlap = col("overlap")
    return (
        evaluate_once(
            candidates,
            overlap=size(array_intersect(trigrams("text_a"), trigrams("text_b"))),
        )
        .filter(overlap * (p + q) >= total_size * p)
        .select(
            scope_col,
            "text_a",
            "text_b",
            (overlap / (total_size - overlap)).alias("similarity"),
        )
    )


def _sort_trigrams_by_frequency(texts: DataFrame) -> Column:
    """Return the trigrams of ``text`` in a global sort order, each prefixed with a byte encoding its frequency.

    Trigrams are counted in a fixed number of hash buckets. Collisions weaken pruning but do not affect correctness.
    """

    def hash_bucket(trigram: Column | str) -> Column:
        return pmod(F.hash(trigram), lit(_FREQUENCY_BUCKETS))

    counts = (
        texts.select(explode(trigrams("text")).alias("trigram"))
        .groupBy(hash_bucket("trigram"))
        .count()
    )
    frequencies = bytearray(_FREQUENCY_BUCKETS)
    for index, count in counts.collect():
        frequencies[index] = round(4 * math.log2(count))

    def prepend_frequency(trigram: Column) -> Column:
        return concat(
            substring(lit(frequencies), hash_bucket(trigram) + 1, 1),
            trigram.cast("binary"),
        )

    return sort_array(transform(trigrams("text"), prepend_frequency))
