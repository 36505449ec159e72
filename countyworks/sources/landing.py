"""Read landed files as rows of ``file_id``, ``bucket_name``, ``file_name``, ``landed_at`` and ``content``.

Files come from the archive tables, which retain every version, or, if the location is ``landing:<folder>``,
from a landing folder that holds each file's current version as ``<bucket>/<file name>``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, timestamp_micros, xxhash64

from countyworks.filesystem import Folder
from countyworks.operators.frames import empty_frame
from countyworks.operators.grouping import max_row_per_key
from countyworks.scratch import materialize
from countyworks.sinks.landing import decode_path_segment
from countyworks.sources.tables import read_table

LANDING_PREFIX = "landing:"
FILE_KEY = ("bucket_name", "file_name")
VERSION_ORDER = ("landed_at", "file_id")

_SCHEMA = "file_id bigint, bucket_name string, file_name string, landed_at timestamp, content binary"
_BYTES_PER_TASK = 128 << 20
_FILE_OPEN_COST_BYTES = 64 << 10
_FILES_PER_BATCH = 10_000


def landed_text_files(spark: SparkSession, location: str) -> DataFrame:
    if location.startswith(LANDING_PREFIX):
        return read_landing_folder(spark, location.removeprefix(LANDING_PREFIX)).filter(
            ~_is_workbook()
        )
    files_df = read_table(spark, location, "landed_files")
    return files_df.withColumn("content", col("body").cast("binary")).drop("body")


def landed_workbooks(spark: SparkSession, location: str) -> DataFrame:
    if location.startswith(LANDING_PREFIX):
        return read_landing_folder(spark, location.removeprefix(LANDING_PREFIX)).filter(
            _is_workbook()
        )
    return read_table(spark, location, "landed_workbooks")


def read_all_landed_files(spark: SparkSession, location: str) -> DataFrame:
    """Read both text files and workbooks. A version is identified by ``is_workbook`` and ``file_id``."""
    if location.startswith(LANDING_PREFIX):
        files_df = read_landing_folder(spark, location.removeprefix(LANDING_PREFIX))
        return files_df.withColumn("is_workbook", _is_workbook())
    workbooks_df = landed_workbooks(spark, location).withColumn(
        "is_workbook", lit(True)
    )
    return (
        landed_text_files(spark, location)
        .withColumn("is_workbook", lit(False))
        .unionByName(workbooks_df)
    )


def get_latest_versions(files_df: DataFrame) -> DataFrame:
    """Return the bucket, name, timestamp and ID of each file's latest version, without reading its content."""
    return max_row_per_key(files_df, FILE_KEY, VERSION_ORDER)


def resolve_current_files(
    spark: SparkSession, location: str, landing_folder: str
) -> DataFrame:
    """Return one file per bucket and name: the landing folder's, else the latest at ``location``, preferring workbooks."""
    columns = ["file_id", *FILE_KEY, "content"]
    version_keys = ["is_workbook", "file_id"]
    landed_df = read_landing_folder(spark, landing_folder).select(columns)
    existing_df = read_all_landed_files(spark, location)
    fallback_df = max_row_per_key(
        existing_df, FILE_KEY, ["is_workbook", *VERSION_ORDER]
    ).join(landed_df, [*FILE_KEY], "left_anti")
    return landed_df.union(
        join_file_contents(
            fallback_df.select(version_keys), existing_df, version_keys
        ).select(columns)
    )


def join_file_contents(
    metadata_df: DataFrame, files_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join metadata rows to the files they reference, shuffling and reading as little content as possible.

    Materializing the metadata gives Spark its size, so it can broadcast a small input rather than shuffle content.
    Spark does not push a join below a Python UDF, so files in a folder are explicitly read after the join.
    """
    joined_df = files_df.join(materialize(metadata_df), list(join_keys))
    return (
        joined_df.withColumn("content", read_landed_content("folder_uri", "path"))
        if "path" in files_df.columns
        else joined_df
    )


def read_landing_folder(spark: SparkSession, landing_folder: str) -> DataFrame:
    """Read all non-hidden files in a landing folder's buckets. An overwritten file gets a new ``file_id``.

    Buckets are listed on the executors, and a file is opened only if a downstream step needs its content. Spark's
    built-in file source would hold the whole listing on the driver and skip empty files, which must be rejected.
    """
    folder = Folder(spark, landing_folder)
    if not folder.exists(""):
        return empty_frame(spark, _SCHEMA)
    files_df = repartition_by_file_size(
        materialize(_list_files(spark, folder.uri))
    ).select(
        xxhash64("path", "modified").alias("file_id"),
        *FILE_KEY,
        timestamp_micros("modified").alias("landed_at"),
        lit(folder.uri).alias("folder_uri"),
        "path",
    )
    return files_df.withColumn("content", read_landed_content("folder_uri", "path"))


def repartition_by_file_size(listing_df: DataFrame) -> DataFrame:
    """Repartition a materialized listing of ``path`` and ``n_bytes``, scaling the partition count to total file size."""
    total_bytes = (
        listing_df.agg(F.sum(col("n_bytes") + _FILE_OPEN_COST_BYTES)).first()[0] or 0
    )
    n_partitions = max(
        listing_df.sparkSession.sparkContext.defaultParallelism,
        total_bytes // _BYTES_PER_TASK,
    )
    return listing_df.repartition(n_partitions, "path")


def read_landed_content(folder_uri: Column | str, path: Column | str) -> Column:
    """Read the file at ``path``, relative to ``folder_uri``, as a binary column."""

    def read_files(folder_uris: pa.Array, paths: pa.Array) -> pa.Array:
        filesystems_by_uri = {
            uri: FileSystem.from_uri(uri) for uri in folder_uris.unique().to_pylist()
        }
        contents = []
        for uri, relative_path in zip(folder_uris.to_pylist(), paths.to_pylist()):
            filesystem, root = filesystems_by_uri[uri]
            with filesystem.open_input_file(f"{root}/{relative_path}") as file:
                contents.append(file.read())
        return pa.array(contents, pa.binary())

    return arrow_udf(read_files, "binary")(folder_uri, path)


def _list_files(spark: SparkSession, root_uri: str) -> DataFrame:
    hidden_pattern = re.compile("(^|/)[._]")

    def list_buckets(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = FileSystem.from_uri(root_uri)
        names = [
            entry.base_name
            for entry in filesystem.get_file_info(FileSelector(root))
            if not entry.is_file
        ]
        yield pa.record_batch(
            {
                "bucket": pa.array(
                    [name for name in names if not hidden_pattern.match(name)],
                    pa.string(),
                )
            }
        )

    def iter_bucket_files(bucket: str) -> Iterator[dict]:
        filesystem, root = FileSystem.from_uri(root_uri)
        bucket_name = decode_path_segment(filesystem, root, bucket)
        for entry in filesystem.get_file_info(
            FileSelector(f"{root}/{bucket}", recursive=True)
        ):
            if entry.is_file and not hidden_pattern.search(
                name := entry.path.removeprefix(f"{root}/{bucket}/")
            ):
                file_key = {
                    "bucket_name": bucket_name,
                    "file_name": decode_path_segment(filesystem, root, name),
                }
                yield {
                    **file_key,
                    "path": f"{bucket}/{name}",
                    "modified": entry.mtime_ns // 1000,
                    "n_bytes": entry.size,
                }

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (
            file
            for batch in batches
            for bucket in batch["bucket"].to_pylist()
            for file in iter_bucket_files(bucket)
        )
        while chunk := list(islice(files, _FILES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk)

    return (
        spark.range(1, numPartitions=1)
        .mapInArrow(list_buckets, "bucket string")
        .repartition(spark.sparkContext.defaultParallelism, "bucket")
        .mapInArrow(
            list_files,
            "bucket_name string, file_name string, path string, modified bigint, n_bytes bigint",
        )
    )


def _is_workbook() -> Column:
    return col("file_name").endswith(".xlsx")
