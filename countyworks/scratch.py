"""Working space in the shared folder named by ``spark.checkpoint.dir``.

What is written here survives the loss of any executor, and is removed when the application ends,
or earlier if it was written inside a ``scratch_scope``.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from countyworks.filesystem import Folder

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to the SQL warehouse folder in local mode."""
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return spark.conf.get("spark.sql.warehouse.dir")


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty scratch folder in shared storage and return its location."""
    name = _generate_unique_name()
    scope = _scope_folder.get()
    parent = Folder(spark, scope or get_checkpoint_folder(spark))
    if scope:
        parent.create(name)
    else:
        parent.create_temporary(name)
    return parent.resolve(name)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch folders on exit, so that they do not accumulate in a long-running stream."""
    with Folder(spark, get_checkpoint_folder(spark)).temporary(
        _generate_unique_name()
    ) as location:
        token = _scope_folder.set(location)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(frame: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, truncating its lineage.

    This persists results that must not be recomputed, such as downloads and random IDs. Unlike
    ``checkpoint()``, it also allows downstream column pruning and gives the optimizer the actual size,
    so estimation errors do not compound in iterative jobs.
    """
    spark = frame.sparkSession
    location = f"{scratch_folder(spark)}/rows"
    frame.write.parquet(location, partitionBy=partition_by)
    return spark.read.schema(frame.schema).parquet(location)


def _generate_unique_name() -> str:
    return f"countyworks-{uuid.uuid4().hex}"
