"""The ingestion service as batch jobs over a backlog of messages.

Downloads use the recorded responses in the ``source_responses`` table unless ``publishers`` is provided.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, count_if, sha2, trim, when

from countyworks.ingest import recovery
from countyworks.ingest.fetching import (
    DOWNLOADS,
    NOTICES,
    default_landing_folder,
    download_distinct,
    land_requests,
    get_latest_downloads,
)
from countyworks.ingest.intake import (
    Defaults,
    accepted,
    decode_requests,
    filter_unprocessed,
    read_requests,
    rejected,
)
from countyworks.ingest.notice_loads import (
    LOADS,
    NOTIFIED_FILES,
    load_from_buckets,
    load_from_current_files,
    load_from_downloads,
)
from countyworks.ingest.polling import CASE_FILE_NAME, poll_feeds
from countyworks.ingest.source_list import candidate_urls, expand_files
from countyworks.operators.frames import cached
from countyworks.operators.grouping import max_row_per_key
from countyworks.operators.joins import lookup_join
from countyworks.scratch import materialize, scratch_folder
from countyworks.sinks.landing import land_files
from countyworks.sinks.warehouse import Table, Warehouse
from countyworks.sources.landing import (
    FILE_KEY,
    read_all_landed_files,
    resolve_current_files,
)
from countyworks.sources.publishers import Publishers, RecordedPublishers
from countyworks.sources.tables import read_table

# When the responses in source_responses were recorded.
RECORDED_AT = datetime(2020, 10, 29, 18, tzinfo=timezone.utc)

_DECODED = (
    "message_id bigint, source_id string, gcs_bucket string, url string, filename string, fileprefix string, "
    "reject_reason string, publish_time timestamp"
)
DECODED_REQUESTS = Table("decoded_requests", _DECODED)
UNDECODED_REQUESTS = Table("undecoded_requests", f"{_DECODED}, envelope string")


def load_recorded_publishers(spark: SparkSession, location: str) -> Publishers:
    return RecordedPublishers(read_table(spark, location, "source_responses"))


def decode_request_messages(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Decode requests, storing invalid ones in a dead-letter table with their rejection reason and envelope."""
    warehouse = warehouse or Warehouse.scratch(spark)
    messages = read_table(spark, location, "topic_messages")
    unprocessed = filter_unprocessed(
        messages, warehouse, DECODED_REQUESTS, UNDECODED_REQUESTS
    )
    with cached(
        decode_requests(unprocessed)
        .withColumnRenamed("bucket_name", "gcs_bucket")
        .drop("fields")
    ) as requests:
        warehouse.commit(
            {
                DECODED_REQUESTS: accepted(requests),
                UNDECODED_REQUESTS: rejected(requests),
            }
        )
    rejected_requests = warehouse.read(UNDECODED_REQUESTS).drop("envelope")
    return (
        warehouse.read(DECODED_REQUESTS)
        .unionByName(rejected_requests)
        .drop("publish_time")
    )


def fetch_manifest(spark: SparkSession, location: str) -> DataFrame:
    """List the downloads needed to refresh every bucket, with one row per file taken from its latest request."""
    requested_files = expand_files(
        accepted(read_requests(read_table(spark, location, "topic_messages")))
    )
    order_cols = ["publish_time", "message_id", "source_id", "urls", "query_string"]
    return max_row_per_key(
        requested_files, FILE_KEY, order_cols, count("*").alias("n_requests")
    ).drop("publish_time")


def first_answering_addresses(
    spark: SparkSession, location: str, publishers: Publishers | None = None
) -> DataFrame:
    """Return each manifest file's first responding candidate URL and its 1-based position, without landing files."""
    manifest = materialize(fetch_manifest(spark, location))
    responses = download_manifest(
        manifest, publishers or load_recorded_publishers(spark, location)
    )
    return responses.select(
        *FILE_KEY,
        "address",
        array_position("candidates", col("address")).alias("candidate_no"),
    )


def refresh_landing_folder(
    spark: SparkSession,
    location: str,
    publishers: Publishers | None = None,
    landing_folder: str | None = None,
) -> DataFrame:
    """Land every file in the manifest without publishing notices, e.g. to restore a lost landing folder."""
    manifest = materialize(fetch_manifest(spark, location))
    responses = download_manifest(
        manifest, publishers or load_recorded_publishers(spark, location)
    )
    land_files(responses.filter("landed"), landing_folder or scratch_folder(spark))
    return responses.select(*FILE_KEY, "landed", "n_bytes", "error")


def land_requested_files(
    spark: SparkSession,
    location: str,
    warehouse: Warehouse | None = None,
    publishers: Publishers | None = None,
    landing_folder: str | None = None,
    defaults: Defaults | None = None,
) -> DataFrame:
    """Download and land the files of every new request, and publish a notice for each completed request.

    Returns the outcome for each request and file. ``defaults`` supplies values for missing request fields, by source:
    ``{"PRIMARY_CARE_ACCESS": {"url": "https://example.org/rankings", "states": "Alpha,Beta"}}``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    publishers = publishers or load_recorded_publishers(spark, location)
    land_requests(
        warehouse,
        read_table(spark, location, "topic_messages"),
        publishers,
        landing_folder,
        defaults,
    )
    return warehouse.read(DOWNLOADS).drop(
        "error", "download_key", "fetch_run", "publish_time"
    )


def load_notified_files(
    spark: SparkSession,
    location: str,
    warehouse: Warehouse | None = None,
    files_location: str | None = None,
) -> DataFrame:
    """Append the files referenced by each new notice to its source's history table.

    Returns each notice's outcome: loaded, rejected, skipped or missing a file. Pass ``files_location`` if the
    landed files are stored separately from the messages. Notices that ``land_requested_files`` wrote to this
    warehouse are also processed, each using the content downloaded for it.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    files = read_all_landed_files(spark, files_location or location)
    load_from_buckets(warehouse, read_table(spark, location, "topic_messages"), files)
    if warehouse.has(NOTICES):
        load_from_downloads(warehouse, warehouse.read(NOTICES))
    return warehouse.read(LOADS).select(
        "message_id", "source_id", "target_table", "outcome", "n_rows"
    )


def serve_request_backlog(
    spark: SparkSession,
    location: str,
    warehouse: Warehouse | None = None,
    publishers: Publishers | None = None,
    landing_folder: str | None = None,
    defaults: Defaults | None = None,
) -> DataFrame:
    """Land all newly requested files on top of the existing buckets, then load history from their current contents.

    Returns one row per file in the buckets: the request that downloaded it, if any, its SHA-256 digest, how many
    notices from the landing step reference it, how many of those were loaded, and how many of its rows they appended.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    land_requested_files(
        spark, location, warehouse, publishers, landing_folder, defaults
    )
    files = resolve_current_files(
        spark, location, landing_folder or default_landing_folder(warehouse)
    )
    load_from_current_files(warehouse, files)

    is_loaded = col("outcome") == "loaded"
    load_stats = (
        warehouse.read(NOTIFIED_FILES)
        .groupBy(*FILE_KEY)
        .agg(
            count("*").alias("n_notices"),
            count_if(is_loaded).alias("n_loads"),
            F.sum(when(is_loaded, col("n_rows"))).alias("n_rows"),
        )
    )
    count_cols = load_stats.drop(*FILE_KEY).columns
    return (
        files.select(*FILE_KEY, sha2("content", 256).alias("sha256"))
        .join(get_latest_downloads(warehouse.read(DOWNLOADS)), [*FILE_KEY], "left")
        .join(load_stats, [*FILE_KEY], "left")
        .select(*FILE_KEY, "message_id", "sha256", *count_cols)
        .fillna(0, count_cols)
    )


def replay_refused_requests(
    spark: SparkSession,
    location: str,
    warehouse: Warehouse | None = None,
    publishers: Publishers | None = None,
    landing_folder: str | None = None,
    defaults: Defaults | None = None,
) -> DataFrame:
    """Repair rejected requests that have a source and bucket, then land files and publish a notice once per request.

    Missing fields are filled from ``defaults`` (see ``land_requested_files``), falling back to the latest valid
    request for that source and bucket, identified by ``defaults_from``. The outcome of each rejected request is
    ``unusable``, ``no_defaults``, ``announced``, or ``incomplete`` if a file could not be downloaded.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    publishers = publishers or load_recorded_publishers(spark, location)
    messages = read_table(spark, location, "topic_messages")
    recovery.replay_requests(warehouse, messages, publishers, landing_folder, defaults)
    replayed = warehouse.read(recovery.REPLAYED_REQUESTS)
    return replayed.union(
        warehouse.read(recovery.UNREPAIRED_REQUESTS).select(replayed.columns)
    )


def retry_failed_loads(
    spark: SparkSession,
    location: str,
    warehouse: Warehouse | None = None,
    files_location: str | None = None,
    backoff_seconds: int = 30,
) -> DataFrame:
    """Process new notices, then retry each failed load as of the earliest time when all its files were valid.

    That time is ``loaded_at``, and is at least ``backoff_seconds`` after the notice. Returns every notice that
    initially failed. Those that still fail are stored with the offending files and retried on the next run.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    messages = read_table(spark, location, "topic_messages")
    files = read_all_landed_files(spark, files_location or location)
    load_from_buckets(warehouse, messages, files)
    recovery.retry_loads(warehouse, messages, files, backoff_seconds)
    return warehouse.read(recovery.RECOVERED_LOADS).union(
        warehouse.read(recovery.PENDING_LOADS)
    )


def poll_case_feeds(
    spark: SparkSession,
    location: str,
    warehouse: Warehouse | None = None,
    publishers: Publishers | None = None,
    polled_at: datetime | None = None,
    feed_list: str | None = None,
) -> DataFrame:
    """Download every known case feed, land it and append it to the hourly partition for the poll time.

    ``polled_at`` defaults to the current time for live publishers and to ``RECORDED_AT`` for recorded
    responses. Pass the scheduled time to make retries of the same poll idempotent.
    ``feed_list`` is a text file with one URL per line, to poll instead of the recorded feeds.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    polled_at = polled_at or (datetime.now(timezone.utc) if publishers else RECORDED_AT)
    if feed_list:
        feeds = (
            spark.read.text(feed_list)
            .select(trim("value").alias("address"))
            .filter("address != ''")
        )
    else:
        feeds = read_table(spark, location, "source_responses").filter(
            col("address").endswith(f"/{CASE_FILE_NAME}")
        )
    outcomes = poll_feeds(
        warehouse,
        feeds,
        publishers or load_recorded_publishers(spark, location),
        polled_at,
    )
    return outcomes.select(
        "address", "outcome", "n_bytes", "n_rows", "total_cases", "total_deaths"
    )


def download_manifest(manifest: DataFrame, publishers: Publishers) -> DataFrame:
    """Download the files in a materialized manifest and join the response to each row."""
    requested_files = manifest.withColumn("candidates", candidate_urls())
    return lookup_join(
        requested_files, download_distinct(publishers, requested_files), ["candidates"]
    )
