"""Count text keys, such as words or n-grams, across a corpus, and sum their weights for each text.

The key table grows with the corpus and is never collected to the driver. A bounded number of the most frequent
keys is broadcast, which resolves nearly all occurrences and all hot keys during the scan. The remaining keys are
looked up with a join, so every sum is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from countyworks.llm.batches import map_text_batches, share, iter_slices, sanitize_text
from countyworks.operators.frames import union_by_name
from countyworks.operators.joins import lookup_join
from countyworks.scratch import materialize

BROADCAST_KEYS = 500_000

_BROADCAST_KEY_BYTES = 64
_MAX_BUFFERED_KEYS = 1_500_000
_SLICE_BYTES = 2 << 20


class KeyExtractor(NamedTuple):
    """``split`` returns the flattened keys of a batch of texts (at least one per text) and each text's offsets."""

    split: Callable[[pa.Array], tuple[pa.Array, np.ndarray]]
    sql_type: str


class Weights(NamedTuple):
    """A lookup table of ``key``, its corpus ``count``, and numeric ``columns`` to sum. Missing keys have zero weight."""

    kind: KeyExtractor
    table: DataFrame
    columns: list[str]


def count_keys(
    documents: DataFrame, is_training: Column, extractor: KeyExtractor
) -> DataFrame:
    """Return the total ``count`` and the ``training_count`` of each ``key`` extracted from the ``text`` column."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for rows in (
            batch[part]
            for batch in batches
            for part in iter_slices(batch["text"], _SLICE_BYTES)
        ):
            keys, offsets = extractor.split(rows["text"])
            keys = keys.dictionary_encode()
            key_ids = keys.indices.to_numpy()
            is_held_out = np.repeat(~np.asarray(rows["trains"]), np.diff(offsets))
            counts = np.bincount(key_ids)
            buffer.append(
                (
                    keys.dictionary,
                    counts,
                    counts - np.bincount(key_ids[is_held_out], minlength=len(counts)),
                )
            )
            if sum(len(entry[0]) for entry in buffer) > _MAX_BUFFERED_KEYS:
                yield _merge_counts(buffer)
                buffer = []
        if buffer:
            yield _merge_counts(buffer)

    texts = documents.select(
        sanitize_text("text").alias("text"),
        coalesce(is_training, lit(False)).alias("trains"),
    )
    counts = texts.mapInArrow(
        count_partition,
        f"key {extractor.sql_type}, count bigint, training_count bigint",
    )
    # Counts are already pre-aggregated within each task, so a second partial aggregation would not help.
    totals = (F.sum(name).alias(name) for name in ("count", "training_count"))
    return counts.repartition("key").groupBy("key").agg(*totals)


def sum_key_weights(
    documents: DataFrame,
    keep_columns: list[Column],
    weights: list[Weights],
    broadcast_keys: int,
) -> DataFrame:
    """Return ``keep_columns`` for every row, plus each weight column summed over the keys in the row's ``text``."""
    weights_by_name = {f"part_{i}": weight for i, weight in enumerate(weights)}
    scanned = materialize(
        documents.select(
            struct(*keep_columns).alias("kept"),
            *(
                _sum_frequent_key_weights(weight, broadcast_keys).alias(name)
                for name, weight in weights_by_name.items()
            ),
        ).withColumn("row", monotonically_increasing_id())
    )
    contributions = [
        scanned.select("row", "kept", *(f"{name}.sums.*" for name in weights_by_name))
    ]
    for name, weight in weights_by_name.items():
        rare_keys = scanned.select("row", explode(f"{name}.rest").alias("key"))
        contributions.append(
            lookup_join(rare_keys, weight.table, ["key"]).select("row", *weight.columns)
        )
    columns = [column for weight in weights for column in weight.columns]
    sums = (
        union_by_name(contributions)
        .groupBy("row")
        .agg(*(F.sum(column).alias(column) for column in columns))
    )
    return scanned.join(sums, "row").select("kept.*", *columns)


def _merge_counts(
    partial_counts: list[tuple[pa.Array, np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    keys, *counts = zip(*partial_counts)
    keys = pa.concat_arrays(keys).dictionary_encode()
    totals = (
        np.bincount(keys.indices.to_numpy(), np.concatenate(column)).astype(np.int64)
        for column in counts
    )
    return pa.record_batch(
        [keys.dictionary, *totals], ["key", "count", "training_count"]
    )


def _sum_frequent_key_weights(weights: Weights, broadcast_keys: int) -> Column:
    """Return a struct with the weight ``sums`` of a text's broadcast keys, and its unmatched keys in ``rest``."""
    extractor, table, columns = weights
    short_keys = table.filter(
        octet_length(col("key").cast("string")) <= _BROADCAST_KEY_BYTES
    )
    frequent_keys = short_keys.filter(
        col("count") >= _find_frequency_threshold(table, broadcast_keys)
    ).select("key", *columns)
    lookup = share(table.sparkSession, frequent_keys.toArrow().combine_chunks())

    def sum_batch_weights(texts: pa.Array) -> pa.Array:
        keys, offsets = extractor.split(texts)
        encoded = keys.dictionary_encode()
        key_ids = encoded.indices.to_numpy().astype(np.intp)
        n_distinct = len(encoded.dictionary)
        indices = pc.index_in(lookup.value["key"], value_set=encoded.dictionary)
        matched, indices = (
            lookup.value.filter(indices.is_valid()),
            indices.drop_null().to_numpy(),
        )
        key_weights = (
            np.bincount(indices, matched[column].to_numpy(), n_distinct).astype(float)
            for column in columns
        )
        sums = pa.StructArray.from_arrays(
            [np.add.reduceat(values[key_ids], offsets[:-1]) for values in key_weights],
            columns,
        )
        rare_positions = np.flatnonzero(
            (np.bincount(indices, minlength=n_distinct) == 0)[key_ids]
        )
        rare_keys = pa.ListArray.from_arrays(
            np.searchsorted(rare_positions, offsets), keys.take(rare_positions)
        )
        return pa.StructArray.from_arrays([sums, rare_keys], ["sums", "rest"])

    sums_schema = ", ".join(f"{column}: double" for column in columns)
    return map_text_batches(
        "text",
        sum_batch_weights,
        f"struct<sums: struct<{sums_schema}>, rest: array<{extractor.sql_type}>>",
        _SLICE_BYTES,
    )


def _find_frequency_threshold(table: DataFrame, key_budget: int) -> int:
    """Return the smallest power-of-two count threshold met by at most ``key_budget`` keys, or 0 if all keys fit."""
    histogram = (
        table.groupBy(length(F.bin("count")).alias("n_digits"))
        .agg(count("*"))
        .collect()
    )
    for bit_length, n_keys in sorted(histogram, reverse=True):
        key_budget -= n_keys
        if key_budget < 0:
            return 2**bit_length
    return 0
