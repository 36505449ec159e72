"""Second stage of the service: append each notice's files to a history table as an all-or-nothing load."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    lit,
    struct,
    to_json,
    when,
)

from countyworks.ingest.fetching import DOWNLOADED_CONTENTS, DOWNLOADS, NOTICES
from countyworks.ingest.file_loads import parse_by_source, explode_parsed_rows
from countyworks.ingest.intake import (
    REJECTED_NOTICES,
    accepted,
    filter_unprocessed,
    read_notices,
    rejected,
    with_field_columns,
)
from countyworks.ingest.source_list import (
    INCOME,
    PRIMARY_CARE,
    SOURCES,
    expand_files,
    target_table,
)
from countyworks.operators.frames import spread, union_by_name
from countyworks.operators.joins import fan_out_join, lookup_join, prefix_join
from countyworks.operators.sequences import add_global_row_number
from countyworks.scratch import materialize
from countyworks.sinks.warehouse import Table, Warehouse
from countyworks.sources.landing import FILE_KEY, VERSION_ORDER, join_file_contents

LOADS = Table(
    "loads",
    "message_id bigint, publish_time timestamp, source_id string, target_table string, "
    "outcome string, n_rows bigint, file_at_fault string, reject_reason string",
)
NOTIFIED_FILES = Table(
    "notified_files",
    "message_id bigint, bucket_name string, file_name string, file_id bigint, "
    "outcome string, n_rows bigint, reject_reason string",
)

_DATASETS_BY_SOURCE = {
    source_id: source.dataset for source_id, source in SOURCES.items() if source.dataset
}
_NOTICE_COLUMNS = ["message_id", "publish_time", "source_id", "bucket_name"]
_BYTES_PER_VALUE = 16


class LoadResults(NamedTuple):
    """Per-notice outcomes, per-file validation results with their notice's outcome, and history table rows."""

    outcomes: DataFrame
    files: DataFrame
    history: dict[Table, DataFrame]

    def writes(self) -> dict[Table, DataFrame]:
        return {**self.history, NOTIFIED_FILES: self.files, LOADS: self.outcomes}


def load_from_buckets(
    warehouse: Warehouse, deliveries: DataFrame, files: DataFrame
) -> None:
    """Process new notices using the versions of the landed ``files`` as of each notice's publish time."""
    validated = materialize(
        read_notices(
            filter_unprocessed(deliveries, warehouse, LOADS, REJECTED_NOTICES)
        ).drop("fields")
    )
    warehouse.commit(
        {
            **build_loads_as_of_publish_time(accepted(validated), files).writes(),
            REJECTED_NOTICES: rejected(validated),
        }
    )


def load_from_downloads(warehouse: Warehouse, notices: DataFrame) -> None:
    """Process new entries in the first stage's notice log using the exact bytes downloaded for each."""
    notices = materialize(
        filter_unprocessed(
            notices.select(*_NOTICE_COLUMNS, "fetch_run"), warehouse, LOADS
        )
    )
    # Safe to collect: there is at most one fetch run per log file in this batch.
    fetch_runs = [
        row.fetch_run for row in notices.select("fetch_run").distinct().collect()
    ]
    content_key = col("download_key").alias("content_key")
    downloads = warehouse.read(DOWNLOADS, labels=fetch_runs).select(
        "message_id", "file_name", content_key
    )
    notice_files = notices.join(downloads, "message_id").withColumn(
        "file_id", lit(None).cast("bigint")
    )
    contents = warehouse.read(DOWNLOADED_CONTENTS, labels=fetch_runs).select(
        content_key, "content"
    )
    warehouse.commit(_loads(notices, notice_files, contents).writes())


def load_from_current_files(warehouse: Warehouse, files: DataFrame) -> None:
    """Process new entries in the first stage's notice log using ``files``, which holds one version per file."""
    logged_notices = with_field_columns(warehouse.read(NOTICES), "attributes").drop(
        "attributes"
    )
    notices = materialize(filter_unprocessed(logged_notices, warehouse, LOADS))
    contents = files.withColumn("content_key", to_json(array(*FILE_KEY)))
    listing = materialize(contents.drop("content"))
    notice_files = lookup_join(
        expand_notice_files(notices, listing, *_NOTICE_COLUMNS),
        listing,
        FILE_KEY,
        "left",
    )
    warehouse.commit(_loads(notices, notice_files, contents).writes())


def build_loads_as_of_publish_time(notices: DataFrame, files: DataFrame) -> LoadResults:
    """Build the load results for stored notices from the file versions current at their ``publish_time``."""
    notice_files = resolve_file_versions(notices, files).withColumn(
        "content_key", version_key()
    )
    return _loads(notices, notice_files, files.withColumn("content_key", version_key()))


def version_key() -> Column:
    """Return a file version key that is unique across text files and workbooks."""
    return concat(col("is_workbook").cast("string"), col("file_id").cast("string"))


def expand_notice_files(
    notices: DataFrame, text_files: DataFrame, *columns: str
) -> DataFrame:
    """Return one row per notice and referenced file, with ``columns``, ``file_name`` and ``is_workbook``.

    An income notice specifies a prefix, which expands to all matching ``text_files`` in its bucket.
    """
    is_income = col("source_id") == INCOME
    prefix_notices = notices.filter(is_income)
    matches = prefix_join(
        prefix_notices, text_files, "bucket_name", "filename", "file_name"
    )
    return union_by_name(
        df.select(
            *columns,
            "file_name",
            (col("source_id") == PRIMARY_CARE).alias("is_workbook"),
        )
        for df in (
            lookup_join(prefix_notices, matches, ["bucket_name", "filename"]),
            expand_files(notices.filter(~is_income)),
        )
    )


def resolve_file_versions(notices: DataFrame, files: DataFrame) -> DataFrame:
    """Return one row per notice and referenced file, with the ``file_id`` as of the notice's publish time.

    ``file_id`` is null if no version had landed yet. A prefix matches only files that existed at that time.
    """
    notice_files = expand_notice_files(
        notices, files.filter("NOT is_workbook"), *_NOTICE_COLUMNS
    )
    join_keys = ["is_workbook", *FILE_KEY]
    resolved = add_global_row_number(
        materialize(notice_files),
        files,
        join_keys,
        probe_time="publish_time",
        event_order=VERSION_ORDER,
    )
    return resolved.filter(col("file_id").isNotNull() | (col("source_id") != INCOME))


def parse_referenced_contents(file_refs: DataFrame, contents: DataFrame) -> DataFrame:
    """Scan ``contents`` and parse each distinct ``source_id`` and ``content_key`` pair in ``file_refs``."""
    referenced_keys = (
        file_refs.filter(col("source_id").isin(*_DATASETS_BY_SOURCE))
        .select("source_id", "content_key")
        .distinct()
    )
    files = join_file_contents(
        referenced_keys, spread(contents, n_scans=2), ["content_key"]
    )
    return parse_by_source(
        files.select(*referenced_keys.columns, "content"), _DATASETS_BY_SOURCE
    )


def _loads(
    notices: DataFrame, notice_files: DataFrame, contents: DataFrame
) -> LoadResults:
    """Build the load results, parsing each file once regardless of how many notices reference it.

    ``notice_files`` lists each notice's files. Its ``content_key`` references ``contents`` and is null for a
    missing file.
    """
    notice_files = materialize(
        notice_files.select(*_NOTICE_COLUMNS, "file_name", "file_id", "content_key")
    )
    # Key order matters: Spark sorts on a prefix of the first key and compares full rows only on ties.
    parsed = parse_referenced_contents(notice_files, contents)
    join_keys = ["content_key", "source_id"]
    reason = when(col("content_key").isNull(), "the file has not landed").otherwise(
        col("reject_reason")
    )
    parse_results = parsed.select(*join_keys, "n_rows", "reject_reason")
    validated = lookup_join(notice_files, parse_results, join_keys, "left").withColumn(
        "reject_reason", reason
    )
    outcomes = materialize(_build_load_outcomes(notices, validated))
    files = materialize(
        lookup_join(validated, outcomes.select("message_id", "outcome"), ["message_id"])
    )

    datasets = {
        source_id: dataset
        for source_id, dataset in _DATASETS_BY_SOURCE.items()
        if dataset.name in parsed.columns
    }
    column_counts = (
        when(col("source_id") == source_id, len(dataset.columns))
        for source_id, dataset in datasets.items()
    )
    loads = fan_out_join(
        files.filter("outcome = 'loaded'")
        .drop("n_rows")
        .withColumnRenamed("publish_time", "ingestion_time"),
        accepted(parsed).drop("reject_reason"),
        join_keys,
        payload_bytes=col("n_rows")
        * coalesce(*column_counts, lit(0))
        * float(_BYTES_PER_VALUE),
        spread_by="message_id",
    )
    history = {
        dataset.table: explode_parsed_rows(
            dataset,
            loads.filter(col("source_id") == source_id).withColumnRenamed(
                dataset.name, "rows"
            ),
        )
        for source_id, dataset in datasets.items()
    }
    return LoadResults(outcomes, files, history)


def _build_load_outcomes(notices: DataFrame, files: DataFrame) -> DataFrame:
    is_missing = col("content_key").isNull()
    reason = col("reject_reason")
    file_error = when(
        reason.isNotNull(), struct(~is_missing, "file_name", reason.alias("reason"))
    )
    notice_stats = (
        files.filter(col("source_id").isin(*_DATASETS_BY_SOURCE))
        .groupBy("message_id")
        .agg(
            bool_or(is_missing).alias("lacks_file"),
            F.min(file_error).alias("fault"),
            F.sum("n_rows").alias("n_rows"),
        )
    )
    outcome = (
        when(col("target_table").isNull(), "skipped")
        .when(coalesce("lacks_file", col("source_id") == INCOME), "missing")
        .when(col("fault").isNotNull(), "rejected")
        .otherwise("loaded")
    )
    return (
        notices.select(
            "message_id",
            "publish_time",
            "source_id",
            target_table().alias("target_table"),
        )
        .join(notice_stats, "message_id", "left")
        .withColumns(
            {
                "outcome": outcome,
                "n_rows": coalesce(when(outcome == "loaded", col("n_rows")), lit(0)),
                "file_at_fault": col("fault.file_name"),
                "reject_reason": col("fault.reason"),
            }
        )
        .drop("lacks_file", "fault")
    )
