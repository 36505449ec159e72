"""A folder of Parquet tables with atomic multi-table commits.

Spark writes a commit's tables to a staging folder. A single rename is the commit point, and further
renames publish each table's data::

    <table>/batch=<label>/              one per append; the table is an ordinary partitioned Parquet folder
    <table>/version=<number>-<label>/   one per overwrite; the last in sort order is current
    _staging/  _ready/  _done/          in-progress, committed but unpublished, and published commits

A job that fails before the commit point changes nothing. If it fails afterwards, the next job that opens
the warehouse rolls the commit forward. This requires a file system with atomic folder renames.

Jobs may run concurrently. Commits never share a target folder, and overwrites with the same version number
are ordered by label, consistently across all their tables. However, a job that does a read-modify-write,
such as an upsert or a load with a load log, must be that table's only writer.
Committed data is never deleted, so readers of older versions are unaffected.
"""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from enum import Enum
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from countyworks.concurrency import map_concurrently
from countyworks.filesystem import Folder
from countyworks.operators.frames import empty_frame
from countyworks.scratch import scratch_folder
from countyworks.sinks import catalog

_log = logging.getLogger(__name__)


class WriteMode(Enum):
    """How a write treats a table's existing rows."""

    APPEND = "keep them"
    REPLACE = "replace all of them"
    REPLACE_PARTITIONS = "replace those in the partitions that the write has rows for"


@dataclass(frozen=True)
class Table:
    """A table definition. If ``columns`` is omitted, the schema comes from the data being written."""

    name: str
    columns: str | None = None
    mode: WriteMode = WriteMode.APPEND
    partition_by: str | None = None
    properties: Mapping[str, str] = field(default_factory=dict, compare=False)

    @cached_property
    def schema(self) -> StructType | None:
        return StructType.fromDDL(self.columns) if self.columns else None


@dataclass(frozen=True)
class StagedWrite:
    """Rows already written to staging. They are readable until a commit moves their folder into the table."""

    rows: DataFrame
    folder: str


class Warehouse:
    """A collection of tables under one root folder.

    If ``database`` is given, every commit also registers or updates its tables in that catalog database.
    """

    def __init__(
        self, spark: SparkSession, root: str, database: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, root)
        self.database = (
            database
            or f"countyworks_{hashlib.sha256(self.folder.location.encode()).hexdigest()[:12]}"
        )
        self._registers_commits = database is not None
        self._finish_decided_commits()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty temporary warehouse for the lifetime of the Spark application."""
        return cls(spark, scratch_folder(spark))

    def has(self, table: Table) -> bool:
        """Return whether the table has any commits."""
        self._finish_decided_commits(table)
        return self.folder.exists(table.name)

    def is_committed(self, label: str) -> bool:
        self._finish_decided_commits()
        return self.folder.exists(f"_ready/{label}") or self.folder.exists(
            f"_done/{label}"
        )

    def read(self, table: Table, labels: Sequence[str] | None = None) -> DataFrame:
        """Read the table's current snapshot, or only the batches appended under the given commit ``labels``.

        Later commits do not affect the returned DataFrame.
        """
        parts = (
            self._current_parts(table)
            if labels is None
            else [f"{table.name}/batch={label}" for label in labels]
        )
        if not parts:
            if table.schema is None:
                raise LookupError(f"table {table.name} has not been written yet")
            return empty_frame(self.spark, table.schema)
        reader = self.spark.read.option("basePath", self.folder.resolve(table.name))
        paths = [self.folder.resolve(part) for part in parts]
        if table.schema is None:
            return reader.parquet(*paths).drop(
                "batch" if table.mode is WriteMode.APPEND else "version"
            )
        return reader.schema(table.schema).parquet(*paths).to(table.schema)

    def read_stream(self, table: Table, max_files_per_trigger: int = 1000) -> DataFrame:
        """Stream the rows appended to an unpartitioned table with a declared schema."""
        self._finish_decided_commits(table)
        return (
            self.spark.readStream.schema(table.schema)
            .options(maxFilesPerTrigger=max_files_per_trigger, recursiveFileLookup=True)
            .parquet(self.folder.resolve(f"{table.name}/batch=*"))
        )

    @contextmanager
    def staged(self, table: Table, df: DataFrame) -> Iterator[StagedWrite]:
        """Stage rows for a table with a declared schema, so a job can read them and then commit the same files."""
        staging_dir = f"_staging/{uuid.uuid4().hex}"
        with self.folder.temporary(staging_dir) as location:
            self._write(table, df, f"{staging_dir}/rows")
            yield StagedWrite(
                self.spark.read.schema(table.schema).parquet(f"{location}/rows"),
                f"{staging_dir}/rows",
            )

    def commit(
        self, writes: Mapping[Table, DataFrame | StagedWrite], label: str | None = None
    ) -> None:
        """Write multiple tables atomically. Reusing an already committed ``label`` is a no-op."""
        label = label or uuid.uuid4().hex
        if not label.replace("-", "").replace("_", "").isalnum():
            raise ValueError(
                f"a commit label consists of letters, digits, '-' and '_': {label!r}"
            )
        if self.is_committed(label):
            return
        staging_dir = f"_staging/{uuid.uuid4().hex}"
        staged_writes = {
            table: write
            for table, write in writes.items()
            if isinstance(write, StagedWrite)
        }

        def stage_table(table: Table) -> None:
            self._write(table, writes[table], f"{staging_dir}/{table.name}")

        with self.folder.temporary(staging_dir):
            map_concurrently(
                self.spark,
                stage_table,
                [table for table in writes if table not in staged_writes],
            )
            # Move previously staged data last, since the other writes may read from it.
            for table, write in staged_writes.items():
                self.folder.move(write.folder, f"{staging_dir}/{table.name}")
            version = 1 + max(map(self._last_version, writes), default=0)
            for position, table in enumerate(writes):
                part = (
                    f"batch={label}"
                    if table.mode is WriteMode.APPEND
                    else f"version={version:09d}-{label}"
                )
                self.folder.create(
                    f"{staging_dir}/_manifest/{position:06d}.{table.name}.{part}"
                )
            if not self.is_committed(label):
                self.folder.move(staging_dir, f"_ready/{label}")
        self._finish_decided_commits(*writes)
        if self._registers_commits:
            for table in writes:
                self.register(table)

    def register(self, table: Table) -> str:
        """Register the table's current snapshot in the catalog and return its qualified name."""
        qualified_name = f"{self.database}.{table.name}"
        registered_parts = None
        # Recheck after registering, since a concurrent job may publish and register a newer version.
        while (parts := self._current_parts(table)) != registered_parts:
            self._point_catalog_at(qualified_name, table, registered_parts := parts)
        return qualified_name

    def superseded(self, table: Table) -> list[str]:
        """Return the paths of versions that hold no current rows, for a retention job to delete."""
        if table.mode is WriteMode.APPEND:
            return []
        active_versions = {part.split("/")[1] for part in self._current_parts(table)}
        older_versions = self.folder.children(table.name)[:-1]
        return [
            self.folder.resolve(f"{table.name}/{version}")
            for version in older_versions
            if version not in active_versions
        ]

    def _point_catalog_at(
        self, qualified_name: str, table: Table, parts: list[str]
    ) -> None:
        schema = self.read(table).schema
        partition_by = [table.partition_by] if table.partition_by else []
        if table.mode is WriteMode.APPEND:
            schema = StructType([StructField("batch", StringType()), *schema])
            partition_by = ["batch", *partition_by]
        location = self.folder.resolve(
            parts[0] if table.mode is WriteMode.REPLACE else table.name
        )

        catalog.create_database(self.spark, self.database, self.folder.location)
        catalog.set_table_location(
            self.spark, qualified_name, location, schema, partition_by
        )
        catalog.set_properties(self.spark, qualified_name, table.properties)
        if table.mode is WriteMode.REPLACE_PARTITIONS:
            partition_locations = {
                unquote(part.rpartition("=")[2]): self.folder.resolve(part)
                for part in parts
            }
            catalog.set_partition_locations(
                self.spark, qualified_name, table.partition_by, partition_locations
            )
        elif partition_by:
            self.spark.catalog.recoverPartitions(qualified_name)

    def _write(self, table: Table, df: DataFrame, target_dir: str) -> None:
        if table.schema is not None:
            missing_columns = set(table.schema.names) - set(df.columns)
            if missing_columns:
                raise ValueError(
                    f"rows for {table.name} lack the columns {sorted(missing_columns)}"
                )
            df = df.to(table.schema)
        if table.partition_by:
            # Rebalance to avoid small files while still splitting large partitions across tasks.
            writer = df.hint("rebalance", table.partition_by).write.partitionBy(
                table.partition_by
            )
        else:
            writer = df.write
        writer.parquet(self.folder.resolve(target_dir))

    def _last_version(self, table: Table) -> int:
        versions = (
            self.folder.children(table.name)
            if table.mode is not WriteMode.APPEND and self.has(table)
            else []
        )
        return (
            int(versions[-1].removeprefix("version=").partition("-")[0])
            if versions
            else 0
        )

    def _current_parts(self, table: Table) -> list[str]:
        if not self.has(table):
            return []
        if table.mode is WriteMode.APPEND:
            return [table.name]
        versions = [
            f"{table.name}/{version}" for version in self.folder.children(table.name)
        ]
        if table.mode is WriteMode.REPLACE:
            return versions[-1:]
        latest_partition_paths = {
            partition: f"{version}/{partition}"
            for version in versions
            for partition in self.folder.children(version)
            if partition.startswith(f"{table.partition_by}=")
        }
        return list(latest_partition_paths.values())

    def _finish_decided_commits(self, *required_tables: Table) -> None:
        """Publish the commits in ``_ready`` by moving their data into the target tables, in manifest order.

        A commit that fails to publish is retried on the next call. Until then it blocks only its own tables.
        """
        for label in self.folder.children("_ready"):
            manifest = dict(
                entry.split(".")[1:]
                for entry in self.folder.children(f"_ready/{label}/_manifest")
            )
            if self.folder.exists(f"_done/{label}"):
                continue
            try:
                for table_name, part in manifest.items():
                    self.folder.move(
                        f"_ready/{label}/{table_name}", f"{table_name}/{part}"
                    )
                self.folder.move(f"_ready/{label}", f"_done/{label}")
            except OSError as error:
                if any(table.name in manifest for table in required_tables):
                    raise
                _log.warning(
                    "commit %s to %s is unfinished: %s",
                    label,
                    ", ".join(manifest),
                    error,
                )
