"""Load landed files into their dataset's table.

Each function commits the rows together with the dataset's file log, and leaves out the versions that
the log already has. A rerun therefore loads nothing twice, and a stop leaves nothing half loaded.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, inline, lit, size, when

from countyworks.concurrency import map_concurrently
from countyworks.functions.dates import hour_label
from countyworks.ingest.datasets import Dataset
from countyworks.ingest.intake import accepted
from countyworks.operators.frames import cached, empty_frame, spread, union_by_name
from countyworks.operators.grouping import max_row_per_key
from countyworks.operators.joins import lookup_join
from countyworks.scratch import materialize
from countyworks.sinks.warehouse import Table, Warehouse
from countyworks.sources.landing import (
    FILE_KEY,
    VERSION_ORDER,
    get_latest_versions,
    join_file_contents,
)

_VERSION_KEY = [*FILE_KEY, "file_id"]


def append_each_version(
    warehouse: Warehouse, dataset: Dataset, files: DataFrame
) -> None:
    """Append every file version as a load of its own, stamped with the time it landed."""
    with cached(_parse_new_versions(warehouse, dataset, files)) as parsed:
        warehouse.commit(build_load_writes(dataset, parsed))


def append_each_bucket(
    warehouse: Warehouse, dataset: Dataset, files: DataFrame
) -> None:
    """Append the current files of each bucket as one load, whenever one of them is new.

    The load is stamped with the time its last file landed, and one bad file rejects all of it.
    """
    due = get_latest_versions(files)
    if warehouse.has(dataset.file_log):
        changed = (
            _find_unprocessed_versions(warehouse, dataset, due)
            .select("bucket_name")
            .distinct()
        )
        due = lookup_join(due, changed, ["bucket_name"], "left_semi")
    with cached(
        dataset.parse(
            join_file_contents(due.select(*_VERSION_KEY), spread(files), _VERSION_KEY)
        )
    ) as parsed:
        at_fault = F.min(
            when(col("reject_reason").isNotNull(), col("file_name"))
        ).alias("at_fault")
        loads = materialize(
            parsed.groupBy("bucket_name").agg(
                F.max("landed_at").alias("ingestion_time"), at_fault
            )
        )
        reason = coalesce(
            "reject_reason",
            concat(lit("in one load with the rejected file "), "at_fault"),
        )
        judged = lookup_join(parsed, loads, ["bucket_name"]).withColumn(
            "reject_reason", reason
        )
        warehouse.commit(build_load_writes(dataset, judged))


def replace_each_bucket(
    warehouse: Warehouse, dataset: Dataset, files: DataFrame
) -> None:
    """Make each bucket's rows those of its last accepted file version, in whatever order versions come."""
    with cached(_parse_new_versions(warehouse, dataset, files)) as parsed:
        if warehouse.has(dataset.table) and parsed.isEmpty():
            return
        entries = _build_log_entries(parsed)
        known = warehouse.read(dataset.file_log).unionByName(entries)
        in_force = max_row_per_key(
            accepted(known), ["bucket_name"], VERSION_ORDER
        ).drop("landed_at")
        kept = warehouse.read(dataset.table).join(
            in_force, in_force.columns, "left_semi"
        )
        added = explode_parsed_rows(
            dataset, parsed.join(in_force, in_force.columns, "left_semi")
        )
        warehouse.commit(
            {dataset.table: kept.unionByName(added), dataset.file_log: entries}
        )


def parse_by_source(files: DataFrame, datasets: Mapping[str, Dataset]) -> DataFrame:
    """Parse each file as the dataset of its ``source_id``, and store ``n_rows``, ``reject_reason`` and its rows.

    The rows are in a column named after the dataset; a source without files has none. The contents are scanned
    once and stay on the executors while the sources' parsers run side by side.
    """

    def parse(source_id: str) -> DataFrame:
        dataset = datasets[source_id]
        own = files.filter(col("source_id") == source_id)
        parsed = materialize(dataset.parse(own).withColumn("n_rows", _n_rows()))
        # As a constant, the source lets a filter on it skip the other sources' tables.
        return parsed.withColumnRenamed("rows", dataset.name).withColumn(
            "source_id", lit(source_id)
        )

    with cached(files):
        present = [
            source_id for (source_id,) in files.select("source_id").distinct().collect()
        ]
        tables = map_concurrently(files.sparkSession, parse, present)
    verdicts = empty_frame(files.sparkSession, "n_rows bigint, reject_reason string")
    return union_by_name(tables or [files.drop("content").limit(0), verdicts])


def build_load_writes(dataset: Dataset, parsed: DataFrame) -> dict[Table, DataFrame]:
    """What to commit for parsed files that have their ``ingestion_time``."""
    return {
        dataset.table: explode_parsed_rows(dataset, accepted(parsed)),
        dataset.file_log: _build_log_entries(parsed),
    }


def explode_parsed_rows(dataset: Dataset, parsed: DataFrame) -> DataFrame:
    """Unnest the ``rows`` of parsed files into the columns of the dataset's table."""
    message_id = (
        "message_id"
        if "message_id" in parsed.columns
        else lit(None).cast("bigint").alias("message_id")
    )
    if dataset.by_hour:
        parsed = parsed.withColumn("ingestion_hour", hour_label("ingestion_time"))
    stamps = [
        name for name in ("ingestion_time", "ingestion_hour") if name in parsed.columns
    ]
    return parsed.select(*_VERSION_KEY, message_id, inline("rows"), *stamps)


def _parse_new_versions(
    warehouse: Warehouse, dataset: Dataset, files: DataFrame
) -> DataFrame:
    due = spread(files)
    if warehouse.has(dataset.file_log):
        due = join_file_contents(
            _find_unprocessed_versions(warehouse, dataset, files), due, _VERSION_KEY
        )
    return dataset.parse(due).withColumn("ingestion_time", col("landed_at"))


def _find_unprocessed_versions(
    warehouse: Warehouse, dataset: Dataset, files: DataFrame
) -> DataFrame:
    return files.select(*_VERSION_KEY).join(
        warehouse.read(dataset.file_log), _VERSION_KEY, "left_anti"
    )


def _build_log_entries(parsed: DataFrame) -> DataFrame:
    return parsed.select(
        *_VERSION_KEY,
        "landed_at",
        "ingestion_time",
        _n_rows().alias("n_rows"),
        "reject_reason",
    )


def _n_rows() -> Column:
    return when(col("reject_reason").isNull(), size("rows")).otherwise(0).cast("bigint")
