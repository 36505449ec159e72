"""Downweight near-duplicates in a bounded training sample so that each cluster counts as one example.

Texts are compared by MinHash signatures of their word trigrams, so the texts are never collected to the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from countyworks.llm.batches import map_text_batches, get_text_buffers
from countyworks.llm.words import WordBatch, mix64

_SHINGLE_WORDS = 3
_N_HASHES = 48
_HASHES_PER_BAND = 3
# Minimum fraction of matching signature values for near-duplicates. This estimates trigram Jaccard similarity.
_MIN_SIMILARITY = 0.5
# Weights are rounded up to multiples of this, so that floating-point sums do not depend on the order of addition.
_WEIGHT_STEP = 2.0**-20


def add_near_duplicate_weights(sample: DataFrame) -> DataFrame:
    """Add a ``weight`` of 1 / near-duplicate cluster size to a materialized sample of distinct ``text`` and ``label``.

    Texts with different labels are never clustered together, since their differences are what the model must learn.
    The weights do not depend on row order.
    """
    keyed = sample.select(xxhash64("text", "label").alias("key"), "text", "label")
    rows = keyed.select(
        "key",
        "label",
        map_text_batches("text", _compute_minhash_signatures, "binary").alias(
            "signature"
        ),
    ).toArrow()
    rows = rows.sort_by("key")
    signatures = (
        get_text_buffers(rows["signature"].combine_chunks())[0]
        .view(np.uint32)
        .reshape(len(rows), _N_HASHES)
    )
    cluster_ids = _cluster_signatures(signatures, rows["label"].to_pylist())
    weights = (
        np.ceil(1 / np.bincount(cluster_ids)[cluster_ids] / _WEIGHT_STEP) * _WEIGHT_STEP
    )
    weights_df = sample.sparkSession.createDataFrame(
        pa.table({"key": rows["key"], "weight": weights})
    )
    return keyed.join(broadcast(weights_df), "key").drop("key")


def _compute_minhash_signatures(texts: pa.Array) -> list[bytes]:
    """Return a MinHash signature for each text. Texts too short for a trigram get an all-zero signature."""
    words = WordBatch(texts)
    shingle_starts, shingles = words.ngrams(_SHINGLE_WORDS)
    text_indices, offsets = np.unique(words.text_of[shingle_starts], return_index=True)
    shingles = mix64(shingles).astype(np.uint32)
    signatures = np.zeros((len(texts), _N_HASHES), np.uint32)
    for hash_idx, multiplier in enumerate(
        mix64(np.arange(_N_HASHES, dtype=np.uint64)).astype(np.uint32) | 1
    ):
        signatures[text_indices, hash_idx] = np.minimum.reduceat(
            shingles * multiplier, offsets
        )
    return list(map(bytes, signatures))


def _cluster_signatures(signatures: np.ndarray, labels: list[float]) -> np.ndarray:
    """Map each row to the first row of its cluster, comparing against at most one earlier cluster per LSH band."""
    cluster_ids, cluster_by_band = np.arange(len(labels)), {}
    for row in np.flatnonzero(signatures.any(axis=1)).tolist():
        bands = [
            hash((labels[row], *band))
            for band in signatures[row].reshape(-1, _HASHES_PER_BAND).tolist()
        ]
        candidates = [
            cluster_by_band[band] for band in bands if band in cluster_by_band
        ]
        if (
            candidates
            and (
                similarities := (signatures[candidates] == signatures[row]).mean(axis=1)
            ).max()
            >= _MIN_SIMILARITY
        ):
            cluster_ids[row] = candidates[similarities.argmax()]
        else:
            cluster_by_band |= {
                band: row for band in bands if band not in cluster_by_band
            }
    return cluster_ids
