"""Poll the daily case feeds: download each, land it, and append it to the hour-partitioned case table."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    sha2,
    when,
    xxhash64,
)

from countyworks.filesystem import Folder
from countyworks.functions.dates import load_timestamp
from countyworks.ingest.datasets import COUNTY_CASES
from countyworks.ingest.fetching import download_distinct
from countyworks.ingest.file_loads import build_load_writes
from countyworks.operators.frames import cached, spread
from countyworks.sinks.landing import land_files
from countyworks.sinks.warehouse import Table, Warehouse
from countyworks.sources.landing import read_landed_content
from countyworks.sources.publishers import Publishers

CASE_FILE_NAME = "county_cases.csv"

POLLS = Table(
    "case_feed_polls",
    "address string, outcome string, n_bytes bigint, n_rows bigint, total_cases bigint, total_deaths bigint, "
    "reason string, bucket_name string, polled_at timestamp",
)


def poll_feeds(
    warehouse: Warehouse, feeds: DataFrame, publishers: Publishers, polled_at: datetime
) -> DataFrame:
    """Poll every ``address`` in ``feeds`` and return the outcome for each.

    ``polled_at`` must be timezone-aware and is the idempotency key: rerunning with the same value is a no-op,
    while a later value appends again. Each poll lands in its own folder, with one bucket per feed.
    """
    if polled_at.tzinfo is None:
        raise ValueError("the time of a poll needs a time zone")
    label = f"poll-{polled_at.astimezone(timezone.utc):%Y%m%dT%H%M%S%f}"
    poll_time = load_timestamp(polled_at)
    if not warehouse.is_committed(label):
        address = col("candidates")[0]
        fetched = download_distinct(
            publishers, feeds.select(array("address").alias("candidates")), label
        ).withColumns(
            {
                "address": address,
                "bucket_name": concat(lit("feed-"), sha2(address, 256)),
                "file_name": lit(CASE_FILE_NAME),
            }
        )
        folder = warehouse.folder.resolve(f"case_feeds/{label}")
        land_files(fetched.filter("landed"), folder)
        path = concat_ws("/", "bucket_name", "file_name")
        landed = (
            fetched.filter("landed")
            .select("bucket_name", "file_name")
            .transform(spread)
            .withColumns(
                {
                    "file_id": xxhash64(path, poll_time),
                    "landed_at": poll_time,
                    "ingestion_time": poll_time,
                    "content": read_landed_content(
                        lit(Folder(warehouse.spark, folder).uri), path
                    ),
                }
            )
        )
        with cached(COUNTY_CASES.parse(landed)) as parsed:
            outcomes = _build_poll_outcomes(fetched, parsed).withColumn(
                "polled_at", poll_time
            )
            warehouse.commit(
                {**build_load_writes(COUNTY_CASES, parsed), POLLS: outcomes}, label
            )
    return warehouse.read(POLLS, labels=[label])


def _build_poll_outcomes(fetched: DataFrame, parsed: DataFrame) -> DataFrame:
    valid_rows = when(col("reject_reason").isNull(), col("rows"))

    def sum_field(field: str) -> Column:
        return aggregate(
            array_compact(valid_rows[field]),
            lit(0).cast("bigint"),
            lambda acc, x: acc + x,
        )

    totals = {
        "n_rows": array_size(valid_rows),
        "total_cases": sum_field("cases"),
        "total_deaths": sum_field("deaths"),
    }
    outcome = (
        when(~col("landed"), "failed")
        .when(col("reject_reason").isNull(), "loaded")
        .otherwise("rejected")
    )
    return (
        fetched.join(
            parsed.withColumns(totals).select("bucket_name", "reject_reason", *totals),
            "bucket_name",
            "left",
        )
        .withColumns({"outcome": outcome, "reason": coalesce("error", "reject_reason")})
        .fillna(dict.fromkeys(totals, 0))
    )
