"""Small DataFrame helpers that control how a query plan executes rather than what it returns."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, struct
from pyspark.sql.types import StructType


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame. ``limit(0)`` lets the optimizer see that it is empty and eliminate joins against it."""
    return spark.createDataFrame([], schema).limit(0)


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows and filling missing columns with null."""
    frames = list(frames)
    if not frames:
        raise ValueError("there are no frames to stack")
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def evaluate_once(frame: DataFrame, **expressions: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    Catalyst inlines a projected column's expression into every filter it pushes down, so a file
    would be parsed again for each check on it. A generator blocks this predicate pushdown.
    """
    record = struct(
        *(expression.alias(name) for name, expression in expressions.items())
    )
    return frame.select("*", inline(array(record)))


def spread(scan: DataFrame, n_scans: int = 1) -> DataFrame:
    """Repartition a file scan across all cores unless it already has more partitions than cores.

    Intended for rows that are expensive to decode. The few splits of a small input may all fall in one row group,
    which a single task reads. Large inputs are not shuffled. For a union, ``n_scans`` is the number of scans in it.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(cores)
        if scan.rdd.getNumPartitions() <= n_scans * cores
        else scan
    )


def repartition_full_parallelism(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key into ``spark.sql.shuffle.partitions`` partitions before a compute-heavy step on small input.

    Without an explicit count, adaptive query execution would coalesce the partitions based on input size.
    """
    return frame.repartition(
        int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def hint_shuffle_join(frame: DataFrame) -> DataFrame:
    """Request a shuffle sort-merge join for this DataFrame's next join, regardless of either side's estimated size.

    A broadcast collects one side to the driver. That is cheap once, but adds up over every join in every iteration.
    """
    return frame.hint("merge")


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a deterministic DataFrame for reuse across actions, and unpersist it on exit."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
