"""List and read files recursively on the executors, scaling to any number of files."""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Iterator
from contextlib import suppress
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from countyworks.filesystem import Folder
from countyworks.operators.frames import union_by_name
from countyworks.scratch import materialize
from countyworks.sources.landing import repartition_by_file_size, read_landed_content

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# File and directory names that Spark's file sources ignore.
_HIDDEN_NAME_PATTERN = re.compile(r"\A\.|\A_[^=]*\Z|\._COPYING_\Z")
_ENTRIES_PER_BATCH = 10_000


def read_whole_files(spark: SparkSession, path: str, prefix: str) -> DataFrame:
    """Recursively read ``path`` and ``content`` for non-hidden, non-empty files whose names start with ``prefix``.

    Spark's built-in file source collects the full listing in one process before filtering it, so it is only a fallback
    for paths that PyArrow cannot open as a directory: a single file, a glob pattern, or a Hadoop-only file system.
    """
    folder = Folder(spark, path)
    if not _is_directory(folder.uri):
        pattern = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", prefix) + "*"
        files = spark.read.load(
            path, format="binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
        )
        return files.select("path", "content")
    return repartition_by_file_size(_walk(spark, folder.uri, prefix)).select(
        concat(lit(folder.resolve("")), "path").alias("path"),
        read_landed_content(lit(folder.uri), "path").alias("content"),
    )


def _is_directory(uri: str) -> bool:
    try:
        filesystem, root = FileSystem.from_uri(uri)
        return filesystem.get_file_info(root).type == FileType.Directory
    except (pa.ArrowException, OSError):
        return False


def _walk(spark: SparkSession, root_uri: str, prefix: str) -> DataFrame:
    """Return the relative ``path`` and ``n_bytes`` of matching files, listing each directory level in parallel."""

    def iter_matching_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        filesystem, root = FileSystem.from_uri(root_uri)
        for parent in (
            parent for batch in batches for parent in batch["path"].to_pylist()
        ):
            for name, is_dir, n_bytes in _iter_directory_entries(
                filesystem, f"{root}/{parent}"
            ):
                if not _HIDDEN_NAME_PATTERN.search(name) and (
                    is_dir or (n_bytes and name.startswith(prefix))
                ):
                    yield {
                        "path": f"{parent}{name}/" if is_dir else parent + name,
                        "n_bytes": n_bytes,
                    }

    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = iter_matching_entries(batches)
        while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk)

    directories = spark.range(1, numPartitions=1).select(lit("").alias("path"))
    files_by_level = []
    is_dir_path = col("path").endswith("/")
    while True:
        listing = materialize(
            directories.mapInArrow(list_directories, "path string, n_bytes bigint")
        )
        files_by_level.append(listing.filter(~is_dir_path))
        if (subdirectories := listing.filter(is_dir_path).select("path")).isEmpty():
            return union_by_name(files_by_level)
        directories = subdirectories.repartition(
            spark.sparkContext.defaultParallelism, "path"
        )


def _iter_directory_entries(
    filesystem: FileSystem, directory: str
) -> Iterator[tuple[str, bool, int]]:
    """Yield ``(name, is_dir, size)`` for each entry. Local listings are streamed rather than loaded into memory."""
    if isinstance(filesystem, LocalFileSystem):
        with os.scandir(directory) as entries:
            for entry in entries:
                # A file that is still being written may be renamed during the listing.
                with suppress(FileNotFoundError):
                    yield entry.name, entry.is_dir(), (
                        entry.stat().st_size if entry.is_file() else 0
                    )
    else:
        for entry in filesystem.get_file_info(FileSelector(directory)):
            yield entry.base_name, entry.type == FileType.Directory, entry.size or 0
