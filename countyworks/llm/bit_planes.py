"""Bit-sliced Hamming distance comparison of 64 fingerprints at a time.

Fingerprints are transposed into bit planes in blocks of 64: word ``b`` of plane ``p`` holds bit ``p`` of each
fingerprint in block ``b``, one per lane. A single XOR compares one bit of a probe against the whole block, and the
64 distances are accumulated in bit-sliced counters.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import zip_longest

import numpy as np

from countyworks.llm.batches import expand_run_indices

BITS = LANES = 64

_ALL_LANES = ~np.uint64(0)
_PROBES_PER_STEP = 1024


def cluster_by_hamming_distance(
    fingerprints: np.ndarray, bucket_ends: np.ndarray, bits: Sequence[int], radius: int
) -> np.ndarray:
    """Label each fingerprint with the lowest index in its connected component.

    Each fingerprint is compared with those after it, up to its exclusive bound in ``bucket_ends``. A pair is
    connected if it differs in at most ``radius`` of the given ``bits``.
    """
    planes = _to_bit_planes(fingerprints)
    roots = np.arange(len(fingerprints))
    probes = np.flatnonzero(roots + 1 < bucket_ends)
    for start in range(0, len(probes), _PROBES_PER_STEP):
        batch = probes[start : start + _PROBES_PER_STEP]
        first_blocks = (batch + 1) // LANES
        probe_indices, block_offsets = expand_run_indices(
            (bucket_ends[batch] - 1) // LANES - first_blocks + 1
        )
        probe = batch[probe_indices]
        block = first_blocks[probe_indices] + block_offsets
        lanes = _lane_mask_from(probe + 1 - block * LANES) & ~_lane_mask_from(
            bucket_ends[probe] - block * LANES
        )

        matched_pairs, lanes = _find_lanes_within_radius(
            planes, fingerprints[probe], block, lanes, bits, radius
        )
        hit, lane = np.nonzero(
            np.unpackbits(lanes.view(np.uint8), bitorder="little").reshape(-1, LANES)
        )
        roots = _union_components(
            roots, probe[matched_pairs[hit]], block[matched_pairs[hit]] * LANES + lane
        )
    return roots


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    padded = np.concatenate(
        [fingerprints, np.zeros(-len(fingerprints) % LANES, np.int64)]
    )
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, BITS)
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        np.uint64
    )


def _lane_mask_from(start: np.ndarray) -> np.ndarray:
    return np.where(
        start < LANES,
        _ALL_LANES << np.clip(start, 0, LANES - 1).astype(np.uint64),
        np.uint64(0),
    )


def _find_lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    bits: Sequence[int],
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of the (probe, block) pairs with at least one lane within ``radius``."""
    # Bias the counters so that they overflow as soon as the distance exceeds the radius.
    width = max(radius.bit_length(), 1)
    bias = (1 << width) - 1 - radius
    counters = [
        np.full(len(lanes), _ALL_LANES * np.uint64(bias >> digit & 1))
        for digit in range(width)
    ]
    pairs = np.arange(len(lanes))

    def get_mismatch_mask(bit: int | None) -> np.ndarray:
        if bit is None:
            return np.zeros_like(lanes)
        return planes[bit, blocks[pairs]] ^ (-(probes[pairs] >> bit & 1)).view(
            np.uint64
        )

    for first_bit, second_bit in zip_longest(bits[::2], bits[1::2]):
        # A carry-save adder adds two planes to the lowest digit, so only one carry has to propagate.
        a = get_mismatch_mask(first_bit)
        b = get_mismatch_mask(second_bit)
        partial_sum = counters[0] ^ a
        carry, counters[0] = (counters[0] & a) | (partial_sum & b), partial_sum ^ b
        for digit in range(1, width):
            carry, counters[digit] = counters[digit] & carry, counters[digit] ^ carry
        lanes = lanes & ~carry
        if not lanes.all():
            active = np.flatnonzero(lanes)
            pairs, lanes, counters = (
                pairs[active],
                lanes[active],
                [digits[active] for digits in counters],
            )
        if not len(pairs):
            break
    return pairs, lanes


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots
