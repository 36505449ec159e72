"""Utilities for passing text batches and small models to NumPy and Arrow code in Spark tasks."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from countyworks.functions.expressions import as_column

SLICE_BYTES = 1 << 20


def sanitize_text(text: Column | str) -> Column:
    """Convert a column to valid UTF-8, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(as_column(text).cast("string")), lit(""))


def map_text_batches(
    text: Column | str,
    batch_fn: Callable[[pa.Array], Any],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``batch_fn`` as an Arrow UDF. It receives a slice of whole texts and must return one value per text."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def compute_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(batch_fn(texts[rows]), arrow_type)
                for rows in iter_slices(texts, slice_bytes)
            ]
        )

    return arrow_udf(compute_batch, result_type)(sanitize_text(text))


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of roughly ``slice_bytes`` to limit memory use. Individual texts are never split."""
    starts = get_text_buffers(texts)[1][:-1]
    split_indices = np.flatnonzero(np.diff(starts // slice_bytes)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_indices.tolist(), len(texts)])
    )


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the text bytes and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_run_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        run_indices,
        np.arange(len(run_indices)) - sizes_to_offsets(sizes)[run_indices],
    )


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a bounded-size object and its class using cloudpickle. Each Python worker deserializes it once."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


class _CloudpickleWrapper:
    def __init__(self, model: Any) -> None:
        self._model = model

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._model),)
