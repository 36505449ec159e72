"""The first ingestion stage: download requested files, write them to the landing zone and publish notices."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    length,
    lit,
    map_filter,
    sha2,
    to_json,
)

from countyworks.ingest.intake import (
    REJECTED_REQUESTS,
    Defaults,
    accepted,
    get_source_defaults,
    fill_missing_fields,
    filter_unprocessed,
    read_requests,
    rejected,
)
from countyworks.ingest.source_list import candidate_urls, expand_files
from countyworks.operators.grouping import max_row_per_key
from countyworks.operators.joins import lookup_join
from countyworks.operators.sequences import start_time_filter
from countyworks.scratch import materialize
from countyworks.sinks.landing import land_files
from countyworks.sinks.warehouse import Table, Warehouse
from countyworks.sources.landing import FILE_KEY
from countyworks.sources.publishers import Publishers

REQUESTS = Table(
    "requests",
    "message_id bigint, publish_time timestamp, source_id string, bucket_name string, "
    "n_files bigint, n_failed bigint",
)
DOWNLOADS = Table(
    "downloads",
    "message_id bigint, source_id string, bucket_name string, file_name string, landed boolean, "
    "address string, n_bytes bigint, sha256 string, error string, download_key string, fetch_run string, "
    "publish_time timestamp",
)
# A later request may overwrite a landed file before it is loaded, so the load stage reads from this table.
DOWNLOADED_CONTENTS = Table(
    "downloaded_contents",
    "download_key string, content binary, fetch_run string, candidates array<string>, landed boolean, "
    "address string, n_bytes bigint, sha256 string, error string",
)
NOTICES = Table(
    "notices",
    "message_id bigint, publish_time timestamp, source_id string, bucket_name string, "
    "attributes map<string,string>, n_files bigint, fetch_run string",
)


def default_landing_folder(warehouse: Warehouse) -> str:
    return warehouse.folder.resolve("landing")


def land_requests(
    warehouse: Warehouse,
    deliveries: DataFrame,
    publishers: Publishers,
    landing_folder: str | None = None,
    defaults: Defaults | None = None,
) -> None:
    """Process the unprocessed requests in ``deliveries`` and record the rejected ones."""
    requests = read_requests(
        filter_unprocessed(deliveries, warehouse, REQUESTS, REJECTED_REQUESTS)
    )
    requests = materialize(
        fill_missing_fields(requests, get_source_defaults(defaults))
        if defaults
        else requests
    )
    rejection_writes = {REJECTED_REQUESTS: rejected(requests)}
    process_requests(
        warehouse,
        accepted(requests),
        publishers,
        landing_folder,
        lambda _: rejection_writes,
    )


def process_requests(
    warehouse: Warehouse,
    requests: DataFrame,
    publishers: Publishers,
    landing_folder: str | None,
    build_extra_writes: Callable[[DataFrame], Mapping[Table, DataFrame]],
) -> None:
    """Download and land the files for materialized, valid requests, and publish a notice per fully landed request.

    Downloads are deduplicated across requests and staged directly in the contents table. Logs and notices are
    committed after the files land, so a failure in between only causes the next run to land them again.
    ``build_extra_writes`` takes the requests with ``n_files``, ``n_failed`` and ``n_bytes``, and returns
    additional writes for the same commit.
    """
    run_id = uuid.uuid4().hex
    requested_files = expand_files(requests).select(
        "message_id",
        "publish_time",
        "source_id",
        *FILE_KEY,
        candidate_urls().alias("candidates"),
    )
    # Join on a hash: the URLs are long and share prefixes, which makes them expensive to shuffle and sort.
    keyed_files = requested_files.withColumn(
        "download_key", _download_key(run_id)
    ).drop("candidates")
    with (
        warehouse.staged(
            DOWNLOADED_CONTENTS, _fetch_responses(publishers, requested_files, run_id)
        ) as staged_contents,
        warehouse.staged(
            DOWNLOADS, lookup_join(keyed_files, staged_contents.rows, ["download_key"])
        ) as staged_downloads,
    ):
        downloads = staged_downloads.rows
        files_to_land = lookup_join(
            _filter_latest_downloads(warehouse, downloads, run_id),
            staged_contents.rows,
            ["download_key"],
        )
        land_files(files_to_land, landing_folder or default_landing_folder(warehouse))

        request_stats = downloads.groupBy("message_id").agg(
            count("*").alias("n_files"),
            count_if(~col("landed")).alias("n_failed"),
            F.sum("n_bytes").alias("n_bytes"),
        )
        processed = requests.join(request_stats, "message_id", "left").fillna(
            0, request_stats.columns[1:]
        )
        notices = processed.filter("n_failed = 0").withColumns(
            {
                "attributes": map_filter("fields", lambda _, value: value.isNotNull()),
                "fetch_run": lit(run_id),
            }
        )
        # Commit notices last so the downloads are already visible to downstream consumers.
        writes = {
            REQUESTS: processed,
            DOWNLOADS: staged_downloads,
            DOWNLOADED_CONTENTS: staged_contents,
            NOTICES: notices,
        }
        warehouse.commit({**build_extra_writes(processed), **writes}, label=run_id)


def get_latest_downloads(downloads: DataFrame) -> DataFrame:
    """Return each file's latest successful download in request order, which is the version stored in its bucket."""
    order_columns = ["publish_time", "message_id", "download_key", "fetch_run"]
    return max_row_per_key(downloads.filter("landed"), FILE_KEY, order_columns)


def download_distinct(
    publishers: Publishers, requested_files: DataFrame, run_id: str = ""
) -> DataFrame:
    """Download each distinct ``candidates`` list and materialize the responses so later steps do not refetch them."""
    return materialize(_fetch_responses(publishers, requested_files, run_id))


def _fetch_responses(
    publishers: Publishers, requested_files: DataFrame, run_id: str
) -> DataFrame:
    return publishers.download(requested_files).withColumns(
        {
            "landed": col("address").isNotNull(),
            "n_bytes": length("content").cast("bigint"),
            "sha256": sha2("content", 256),
            "download_key": _download_key(run_id),
            "fetch_run": lit(run_id),
        }
    )


def _download_key(run_id: str) -> Column:
    return sha2(concat(lit(run_id), to_json("candidates")), 256)


def _filter_latest_downloads(
    warehouse: Warehouse, downloads: DataFrame, run_id: str
) -> DataFrame:
    """Return the files whose latest request belongs to this run. An earlier run may have processed a newer request."""
    if warehouse.has(DOWNLOADS):
        downloads = downloads.unionByName(
            warehouse.read(DOWNLOADS).filter(
                start_time_filter(downloads, "publish_time")
            )
        )
    return (
        get_latest_downloads(downloads)
        .filter(col("fetch_run") == run_id)
        .select(*FILE_KEY, "download_key")
    )
