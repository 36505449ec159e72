"""Streaming ingestion service. Reuses the batch jobs' stages, which process each message once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from countyworks.functions.dates import hour_label
from countyworks.ingest.datasets import COUNTY_CASES
from countyworks.ingest.fetching import NOTICES, REQUESTS, land_requests
from countyworks.ingest.file_loads import append_each_version
from countyworks.ingest.intake import (
    accepted,
    filter_unprocessed,
    read_notices,
    rejected,
)
from countyworks.ingest.notice_loads import LOADS, load_from_downloads
from countyworks.ingest.polling import CASE_FILE_NAME
from countyworks.ingest.source_list import PRIMARY_CARE, target_table
from countyworks.operators.frames import cached, union_by_name
from countyworks.plans.loads import load_county_cases
from countyworks.plans.service import load_recorded_publishers
from countyworks.sinks.warehouse import Table, Warehouse
from countyworks.sources.landing import LANDING_PREFIX
from countyworks.sources.publishers import Publishers
from countyworks.sources.tables import stream_table
from countyworks.streaming.runner import Stage, run_stages

ROUTED_NOTICES = Table(
    "routed_notices",
    "message_id bigint, publish_time timestamp, bucket_name string, file_ref string, target_table string",
    partition_by="target_table",
)
DEAD_LETTERS = Table(
    "dead_letters",
    "message_id bigint, publish_time timestamp, reject_reason string, envelope string",
)


def stream_completion_notices(
    spark: SparkSession,
    location: str,
    warehouse: Warehouse | None = None,
    publishers: Publishers | None = None,
    landing_folder: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Land each incoming request's files, then publish a completion notice with all of the request's fields."""
    warehouse = warehouse or Warehouse.scratch(spark)
    run_stages(
        warehouse,
        _landing_stage(location, warehouse, publishers, landing_folder),
        interval=interval,
    )
    return warehouse.read(NOTICES).select("message_id", "attributes", "n_files")


def stream_requests_to_tables(
    spark: SparkSession,
    location: str,
    warehouse: Warehouse | None = None,
    publishers: Publishers | None = None,
    landing_folder: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Run end to end: one stream lands files and publishes notices, another reads the notice log and loads tables.

    Returns the outcome of every valid request; it is ``incomplete`` if a file could not be downloaded.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    landing_stage = _landing_stage(location, warehouse, publishers, landing_folder)
    load_stage = Stage(
        "load_notices",
        warehouse.read_stream(NOTICES),
        lambda batch_df, _: load_from_downloads(warehouse, batch_df),
    )
    run_stages(warehouse, landing_stage, load_stage, interval=interval)

    loads_df = warehouse.read(LOADS).select("message_id", "outcome", "n_rows")
    return (
        warehouse.read(REQUESTS)
        .select("message_id", "source_id", target_table().alias("target_table"))
        .join(loads_df, "message_id", "left")
        .fillna({"outcome": "incomplete", "n_rows": 0})
    )


def stream_route_notices(
    spark: SparkSession,
    location: str,
    warehouse: Warehouse | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Route incoming notices by target table. Invalid ones go to the dead-letter table with their envelope."""
    warehouse = warehouse or Warehouse.scratch(spark)
    file_ref = when(col("source_id") == PRIMARY_CARE, col("fileprefix")).otherwise(
        col("filename")
    )

    def route_batch(batch_df: DataFrame, _: int) -> None:
        with cached(
            read_notices(
                filter_unprocessed(batch_df, warehouse, ROUTED_NOTICES, DEAD_LETTERS)
            )
        ) as notices_df:
            routed_df = accepted(notices_df).withColumns(
                {"target_table": target_table(), "file_ref": file_ref}
            )
            warehouse.commit(
                {ROUTED_NOTICES: routed_df, DEAD_LETTERS: rejected(notices_df)}
            )

    messages_df = stream_table(spark, location, "topic_messages")
    run_stages(
        warehouse, Stage("route_notices", messages_df, route_batch), interval=interval
    )
    output_df = union_by_name(map(warehouse.read, [ROUTED_NOTICES, DEAD_LETTERS]))
    return output_df.select(
        "message_id", "target_table", "bucket_name", "file_ref", "reject_reason"
    )


def stream_county_case_files(
    spark: SparkSession,
    location: str,
    warehouse: Warehouse | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append each incoming version of the daily case file to its hourly partition and return a summary per version."""
    warehouse = warehouse or Warehouse.scratch(spark)
    run_stages(warehouse, _case_file_stage(location, warehouse), interval=interval)

    file_totals_df = (
        warehouse.read(COUNTY_CASES.table)
        .groupBy("file_id")
        .agg(count("*").alias("n_rows"), F.sum("cases").alias("total_cases"))
    )
    file_status_df = warehouse.read(COUNTY_CASES.file_log).select(
        "file_id",
        "bucket_name",
        hour_label("ingestion_time").alias("ingestion_hour"),
        col("reject_reason").isNull().alias("accepted"),
    )
    return file_status_df.join(file_totals_df, "file_id", "left").fillna(
        {"n_rows": 0, "total_cases": 0}
    )


def _case_file_stage(location: str, warehouse: Warehouse) -> Stage:
    spark = warehouse.spark
    if location.startswith(LANDING_PREFIX):
        # File streams ignore overwritten files, so list the folder on each trigger and use the file log to find new versions.
        trigger_df = (
            spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
        )
        return Stage(
            "landed_case_files",
            trigger_df,
            lambda *_: load_county_cases(spark, location, warehouse),
        )
    case_files_df = (
        stream_table(spark, location, "landed_files")
        .filter(col("file_name") == CASE_FILE_NAME)
        .withColumn("content", col("body").cast("binary"))
        .drop("body")
    )
    return Stage(
        "case_files",
        case_files_df,
        lambda batch_df, _: append_each_version(warehouse, COUNTY_CASES, batch_df),
    )


def _landing_stage(
    location: str,
    warehouse: Warehouse,
    publishers: Publishers | None,
    folder: str | None,
) -> Stage:
    publishers = publishers or load_recorded_publishers(warehouse.spark, location)
    messages_df = stream_table(warehouse.spark, location, "topic_messages")
    return Stage(
        "land_requests",
        messages_df,
        lambda batch_df, _: land_requests(warehouse, batch_df, publishers, folder),
    )
