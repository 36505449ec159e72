"""Write downloads to a landing folder as ``<bucket>/<file name>``, directly from the executors."""

from __future__ import annotations

import hashlib
import sys
import urllib.parse
import uuid
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from countyworks.filesystem import Folder

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_NAME_LENGTH = 240

# Hidden folder that stores the original name of each truncated path segment.
_LONG_NAMES_DIR = ".names"
_MAX_CACHED_FOLDERS = 100_000


def land_files(files_df: DataFrame, landing_folder: str) -> None:
    """Write each row's ``content`` unchanged under its ``bucket_name`` and ``file_name``.

    Each file is written to a hidden temporary file and then renamed, so readers never see a partial
    write and task retries are idempotent.
    """
    root_uri = Folder(files_df.sparkSession, landing_folder).uri

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = FileSystem.from_uri(root_uri)

        @lru_cache(_MAX_CACHED_FOLDERS)
        def ensure_folder(segment: str) -> str:
            filesystem.create_dir(f"{root}/{segment}")
            return f"{root}/{segment}"

        for batch in batches:
            for row in batch.to_pylist():
                names = row["bucket_name"], row["file_name"]
                segments = [encode_path_segment(name) for name in names]
                for name, segment in zip(names, segments):
                    if len(segment) > MAX_NAME_LENGTH:
                        _write_file_atomically(
                            filesystem,
                            ensure_folder(_LONG_NAMES_DIR),
                            segment,
                            name.encode(),
                        )
                _write_file_atomically(
                    filesystem, ensure_folder(segments[0]), segments[1], row["content"]
                )
            yield pa.record_batch({"n_files": [batch.num_rows]})

    file_counts_df = files_df.select("bucket_name", "file_name", "content").mapInArrow(
        write_batches, "n_files bigint"
    )
    file_counts_df.write.format("noop").mode("append").save()


def encode_path_segment(name: str) -> str:
    """Encode a name from a message as a single non-hidden path segment, preventing path traversal.

    Special characters are percent-encoded. A name too long for the file system is truncated and suffixed with
    its hash, giving a segment of exactly ``MAX_NAME_LENGTH + 1`` characters.
    """
    segment = urllib.parse.quote(name, safe=" ") or "%"
    if segment[0] in "._":
        segment = f"%{ord(segment[0]):02X}{segment[1:]}"
    if len(segment) > MAX_NAME_LENGTH:
        digest = hashlib.sha256(name.encode()).hexdigest()
        segment = f"{segment[: MAX_NAME_LENGTH - len(digest)]}~{digest}"
    return segment


def decode_path_segment(filesystem: FileSystem, root: str, segment: str) -> str:
    """Return the original name of a path segment in a landing folder. Inverse of ``encode_path_segment``."""
    if (
        len(segment) == MAX_NAME_LENGTH + 1
        and filesystem.get_file_info(f"{root}/{_LONG_NAMES_DIR}/{segment}").is_file
    ):
        with filesystem.open_input_file(f"{root}/{_LONG_NAMES_DIR}/{segment}") as file:
            return file.read().decode()
    return "" if segment == "%" else urllib.parse.unquote(segment)


def _write_file_atomically(
    filesystem: FileSystem, folder: str, name: str, content: bytes
) -> None:
    temp_path = f"{folder}/.partial-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    filesystem.move(temp_path, f"{folder}/{name}")
