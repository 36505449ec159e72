"""Near-duplicate detection using SimHash and bit-sliced fingerprint comparison.

Fingerprints within Hamming distance ``r`` match in at least one of any ``r + 1`` bands, so only those that share
a band are compared. Identical fingerprints are deduplicated, and oversized buckets are split recursively on their
unmasked bits. No bucket exceeds ``bucket_limit``, and no match is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    map_from_arrays,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from countyworks.llm.batches import map_text_batches
from countyworks.llm.bit_planes import BITS, cluster_by_hamming_distance
from countyworks.llm.sieve import split_by_bitmap_filter
from countyworks.operators.frames import union_by_name
from countyworks.operators.graphs import component_labels, relabel
from countyworks.operators.joins import lookup_join
from countyworks.scratch import materialize

SHINGLE_SEED = 42
BUCKET_LIMIT = 4096


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash: each bit is set if it is set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace with A-Z lowercased, and repeated shingles count each time. A text shorter
    than ``shingle_words`` words forms a single shingle. Null or blank text has fingerprint zero.
    """

    def compute_simhash(content: bytes) -> int:
        words = content.lower().split()
        shingles = zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(SHINGLE_SEED)), "<u8"
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        return int.from_bytes(
            np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
        )

    return map_text_batches(
        text,
        lambda texts: list(
            map(compute_simhash, texts.cast(pa.large_binary()).to_pylist())
        ),
        "bigint",
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``doc_id`` and ``text``.

    Fingerprints are connected if they differ in at most ``max_distance`` bits, and each connected component is
    labeled with its smallest id. Null and blank texts are matched like any other. Duplicate rows are preserved,
    null ids are skipped when choosing a label, and other columns are ignored.
    """
    fingerprints = materialize(
        documents.select(
            "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    component_ids = _min_per_component(
        fingerprints, "doc_id", max_distance, bucket_limit
    )
    groups = lookup_join(
        fingerprints,
        component_ids.withColumnRenamed("least", "component_id"),
        ["fingerprint"],
    )
    return groups.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_near_duplicate_groups``, with all its columns.

    Exactly one row per group is kept, even with null ids or duplicate rows.
    """
    hash_columns = [
        xxhash64("doc_id").alias("id_hash"),
        xxhash64("text").alias("text_hash"),
    ]
    sort_key = struct(
        isnull("doc_id").alias("is_unnamed"), "doc_id", *hash_columns
    ).alias("row")
    fingerprints = materialize(
        documents.select(
            sort_key, fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    groups = lookup_join(
        fingerprints,
        _min_per_component(fingerprints, "row", max_distance, bucket_limit),
        ["fingerprint"],
    )
    keep_flags = groups.filter("n_rows > 1").select(
        "row.id_hash", "row.text_hash", expr("row = least").alias("stays")
    )
    keep_flags = materialize(keep_flags)

    # Shuffle only the texts that may have duplicates.
    unique_rows, candidates = split_by_bitmap_filter(
        documents.select(*hash_columns, struct("*").alias("row")), keep_flags, "id_hash"
    )
    keys = ["id_hash", "text_hash"]
    deduplicated = candidates.dropDuplicates(keys).join(
        keep_flags.filter("NOT stays").select(keys).distinct(), keys, "left_anti"
    )
    return unique_rows.unionByName(deduplicated).select("row.*")


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Build edges (``a``, ``b``) between distinct fingerprints.

    The edges form the same connected components as the full set of pairs within ``max_distance``.
    """
    if not 0 <= max_distance < BITS or bucket_limit < 2**max_distance:
        raise ValueError(
            "max_distance must be from 0 to 63, and bucket_limit at least 2 ** max_distance"
        )
    bucket_key = ["mask", "masked"]
    members, masks, finalized = (
        fingerprints.select("fingerprint", lit(0).cast("bigint").alias("mask")),
        {0},
        [],
    )
    while True:
        refined_masks = {mask: _refine_mask(mask, max_distance + 1) for mask in masks}
        mask_lookup = map_from_arrays(
            _long_array_literal(list(refined_masks)),
            array(*map(_long_array_literal, refined_masks.values())),
        )
        members = members.select(
            "fingerprint", explode(mask_lookup[col("mask")]).alias("mask")
        )
        members = members.withColumn(
            "masked", col("fingerprint").bitwiseAND(col("mask"))
        )
        if finalized:
            members = materialize(members.distinct())
        oversized_buckets = materialize(
            members.groupBy(bucket_key).count().filter(col("count") > bucket_limit)
        )
        if oversized_buckets.isEmpty():
            break
        finalized.append(
            lookup_join(members, oversized_buckets, bucket_key, "left_anti")
        )
        members = lookup_join(members, oversized_buckets, bucket_key, "left_semi")
        masks = {
            row.mask for row in oversized_buckets.select("mask").distinct().collect()
        }

    sorted_members = (
        union_by_name([*finalized, members])
        .repartition(*bucket_key)
        .sortWithinPartitions(*bucket_key, "fingerprint")
    )
    return sorted_members.mapInArrow(
        partial(_find_partition_edges, max_distance=max_distance), "a bigint, b bigint"
    )


def _min_per_component(
    fingerprints: DataFrame, column: str, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Return each ``fingerprint`` with its component's minimum of ``column`` (``least``) and row count (``n_rows``)."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(column).alias("own"), count("*").alias("n_own")
        )
    )
    labels = component_labels(
        build_fingerprint_edges(distinct, max_distance, bucket_limit)
    )
    members = relabel(distinct.withColumn("label", col("fingerprint")), "label", labels)
    components = members.groupBy("label").agg(
        F.min("own").alias("least"), F.sum("n_own").alias("n_rows")
    )
    return lookup_join(members, components, ["label"]).select(
        "fingerprint", "least", "n_rows"
    )


def _refine_mask(mask: int, n_bands: int) -> list[int]:
    """Split the unmasked bits into ``n_bands`` and return the mask extended by each, as signed 64-bit integers."""
    unmasked_bits = [
        1 << bit if bit < BITS - 1 else -1 << bit
        for bit in range(BITS)
        if not mask >> bit & 1
    ]
    return [mask + sum(unmasked_bits[band::n_bands]) for band in range(n_bands)]


def _long_array_literal(values: list[int]) -> Column:
    return lit(np.array(values, np.int64))


def _find_partition_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield the edges in a sorted partition, buffering each batch's last bucket as it may continue in the next."""
    buffered_rows = np.empty((0, 3), np.int64)
    for batch in batches:
        batch_rows = np.column_stack(
            [batch[name].to_numpy() for name in ("mask", "masked", "fingerprint")]
        )
        rows = np.concatenate([buffered_rows, batch_rows])
        in_last_bucket = (rows[:, :2] == rows[-1:, :2]).all(axis=1)
        buffered_rows = rows[in_last_bucket]
        yield from _find_bucket_edges(rows[~in_last_bucket], max_distance)
    yield from _find_bucket_edges(buffered_rows, max_distance)


def _find_bucket_edges(rows: np.ndarray, max_distance: int) -> Iterator[pa.RecordBatch]:
    for mask in np.unique(rows[:, 0]).tolist():
        _, masked, fingerprints = rows[rows[:, 0] == mask].T
        unmasked_bits = [bit for bit in range(BITS) if not mask >> bit & 1]
        representatives = fingerprints[
            cluster_by_hamming_distance(
                fingerprints,
                np.searchsorted(masked, masked, "right"),
                unmasked_bits,
                max_distance,
            )
        ]
        yield pa.record_batch({"a": fingerprints, "b": representatives}).filter(
            fingerprints != representatives
        )
