"""Directory operations on the session's configured Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. All methods take paths relative to it."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        path = self._as_path(location)
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        qualified_path = self._files.makeQualified(path)
        self.location: str = qualified_path.toString()
        self.uri: str = qualified_path.toUri().toASCIIString()

    def resolve(self, relative_path: str) -> str:
        """Return the fully qualified path for use with Spark readers and writers."""
        return f"{self.location}/{relative_path}"

    def exists(self, relative_path: str) -> bool:
        return self._files.exists(self._path(relative_path))

    def children(self, relative_path: str = "") -> list[str]:
        """Return the sorted names of a path's direct children, or an empty list if it is missing or moved concurrently."""
        try:
            statuses = (
                self._files.listStatus(self._path(relative_path))
                if self.exists(relative_path)
                else []
            )
        except Py4JJavaError:
            if self.exists(relative_path):
                raise
            return []
        return sorted(status.getPath().getName() for status in statuses)

    def create(self, relative_path: str) -> None:
        self._files.mkdirs(self._path(relative_path))

    def create_temporary(self, relative_path: str) -> None:
        """Create a new directory that is deleted when the Spark application exits."""
        if self.exists(relative_path):
            raise FileExistsError(self.resolve(relative_path))
        self.create(relative_path)
        self._files.deleteOnExit(self._path(relative_path))

    @contextmanager
    def temporary(self, relative_path: str) -> Iterator[str]:
        """Create a temporary directory, yield its location, and delete it on exit."""
        self.create_temporary(relative_path)
        try:
            yield self.resolve(relative_path)
        finally:
            self._files.delete(self._path(relative_path), True)
            self._files.cancelDeleteOnExit(self._path(relative_path))

    def move(self, source: str, target: str) -> None:
        """Rename a directory to a path that does not exist yet. Tolerates another job making the same move concurrently."""
        target_path, cause = self._path(target), None
        try:
            self._files.mkdirs(target_path.getParent())
            if not self.exists(target) and self._files.rename(
                self._path(source), target_path
            ):
                return
        except Py4JJavaError as error:
            cause = error
        if self.exists(source) or not self.exists(target):
            raise OSError(
                f"cannot move {self.resolve(source)} to {self.resolve(target)}"
            ) from cause

    def _path(self, relative_path: str):
        return self._as_path(self.resolve(relative_path))
