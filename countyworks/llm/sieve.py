"""Prefilter a selective join with a broadcast bitmap to avoid shuffling texts that cannot match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    broadcast,
    conv,
    floor,
    getbit,
    lit,
    pmod,
    substring,
    xxhash64,
)

from countyworks.operators.frames import empty_frame

# Caps the broadcast size at 64 MB.
MAX_BITS = 1 << 29

_BITS_PER_KEY = 64
_BITS_PER_BITMAP = 1 << 15


def split_by_bitmap_filter(
    rows: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``key`` is definitely not in ``keys``, and candidates for an exact join.

    ``keys`` should be materialized, and is hashed into a bitmap of bounded size. The false positive rate rises as
    the bitmap fills, and with more keys than bits every row is a candidate.
    """
    n_keys = keys.count()
    if n_keys > MAX_BITS:
        return empty_frame(rows.sparkSession, rows.schema), rows
    bit_index = pmod(xxhash64(key), lit(min(n_keys * _BITS_PER_KEY + 1, MAX_BITS)))
    page = floor(bit_index / _BITS_PER_BITMAP).alias("_page")
    bit_offset = bit_index % _BITS_PER_BITMAP
    # Repartition the keys first; otherwise every task would build and shuffle a partial bitmap for every page.
    keys_by_page = (
        keys.select(page, bit_offset.alias("bit")).repartition("_page").groupBy("_page")
    )
    bitmaps = keys_by_page.agg(bitmap_construct_agg("bit").alias("_bitmap"))

    byte = conv(F.hex(substring("_bitmap", floor(bit_offset / 8) + 1, 1)), 16, 10).cast(
        "int"
    )
    is_set = getbit(byte, (bit_offset % 8).cast("int")).eqNullSafe(1)
    joined = rows.select("*", page).join(broadcast(bitmaps), "_page", "left")
    return joined.filter(~is_set).select(rows.columns), joined.filter(is_set).select(
        rows.columns
    )
