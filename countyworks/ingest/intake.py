"""Deduplicate, decode and validate incoming messages, recording a reject reason for invalid ones."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    from_json,
    lit,
    map_concat,
    map_contains_key,
    map_filter,
    when,
)

from countyworks.ingest.source_list import PRIMARY_CARE, SOURCES
from countyworks.operators.frames import union_by_name
from countyworks.operators.sequences import time_range_filter
from countyworks.sinks.warehouse import Table, Warehouse
from countyworks.sources.messages import (
    NOTICE,
    REQUEST,
    decode_notice_envelopes,
    decode_request_envelopes,
)

# Message field name -> output column name.
MESSAGE_FIELDS = {
    "id": "source_id",
    "gcs_bucket": "bucket_name",
    "url": "url",
    "filename": "filename",
    "fileprefix": "fileprefix",
    "states": "states",
}

# Source id -> default values for the fields its requests may omit.
Defaults = Mapping[str, Mapping[str, str]]

_REJECTED_SCHEMA = (
    "message_id bigint, publish_time timestamp, reject_reason string, envelope string"
)
REJECTED_REQUESTS = Table("rejected_requests", _REJECTED_SCHEMA)
REJECTED_NOTICES = Table("rejected_notices", _REJECTED_SCHEMA)


def decode_requests(deliveries: DataFrame) -> DataFrame:
    """Return one row per request, marked rejected if it cannot be decoded or lacks a known source or a bucket."""
    return _with_named_fields(
        decode_request_envelopes(_decode_distinct_messages(deliveries, REQUEST))
    )


def read_requests(deliveries: DataFrame) -> DataFrame:
    """Like ``decode_requests``, but also reject requests that lack a file reference or a URL."""
    return decode_requests(deliveries).withColumn(
        "reject_reason", coalesce("reject_reason", _missing_field_reason())
    )


def has_known_source_and_bucket() -> Column:
    """Return whether a request has a known source and a bucket, so defaults can supply the other fields."""
    return _is_known_source() & col("bucket_name").isNotNull()


def missing_fields() -> Column:
    """Return the missing required fields, in order, of a request that has a known source and a bucket."""
    workbook_fields = lit(["fileprefix", "states", "url"])
    other_fields = lit(["filename", "url"])
    required_fields = when(col("source_id") == PRIMARY_CARE, workbook_fields).otherwise(
        other_fields
    )
    return F.filter(
        required_fields,
        lambda field: has_known_source_and_bucket() & col("fields")[field].isNull(),
    )


def get_source_defaults(defaults: Defaults | None) -> Column:
    """Return the map of default field values for each row's ``source_id``."""
    return from_json(lit(json.dumps(defaults or {})), "map<string,map<string,string>>")[
        col("source_id")
    ]


def fill_missing_fields(requests: DataFrame, fill_values: Column) -> DataFrame:
    """Fill missing request fields from a map and revalidate. Existing values are preserved, even empty strings."""
    existing_fields = map_filter("fields", lambda _, value: value.isNotNull())
    added_fields = map_filter(
        fill_values, lambda field, _: array_contains(missing_fields(), field)
    )
    filled = with_field_columns(
        requests.withColumn(
            "fields", coalesce(map_concat(existing_fields, added_fields), "fields")
        )
    )
    return filled.withColumn(
        "reject_reason",
        when(has_known_source_and_bucket(), _missing_field_reason()).otherwise(
            col("reject_reason")
        ),
    )


def with_field_columns(messages: DataFrame, map_column: str = "fields") -> DataFrame:
    """Extract a map of message fields into the columns defined by ``MESSAGE_FIELDS``."""
    return messages.withColumns(
        {column: col(map_column)[field] for field, column in MESSAGE_FIELDS.items()}
    )


def read_notices(deliveries: DataFrame) -> DataFrame:
    """Return one row per notice, marked rejected unless it specifies a known source, a bucket and the files to load."""
    notices = _with_named_fields(
        decode_notice_envelopes(_decode_distinct_messages(deliveries, NOTICE))
    )
    return notices.withColumn(
        "reject_reason",
        coalesce("reject_reason", when(~_has_file_reference(), "no_file")),
    )


def accepted(validated: DataFrame) -> DataFrame:
    return validated.filter(col("reject_reason").isNull())


def rejected(validated: DataFrame) -> DataFrame:
    return validated.filter(col("reject_reason").isNotNull())


def get_valid_messages(deliveries: DataFrame) -> DataFrame:
    """Return the topic, id, publish time, source and bucket of every valid request and notice."""
    columns = ("topic", "message_id", "publish_time", "source_id", "bucket_name")
    return union_by_name(
        accepted(read(deliveries)).select(*columns)
        for read in (read_requests, read_notices)
    )


def filter_unprocessed(
    deliveries: DataFrame, warehouse: Warehouse, *logs: Table
) -> DataFrame:
    """Return the deliveries whose ``message_id`` is not in any of the log tables.

    Redeliveries keep their publish time, so the log scan is limited to the time range of these deliveries.
    """
    if not any(warehouse.has(log) for log in logs):
        return deliveries
    in_time_range = time_range_filter(deliveries, "publish_time")
    processed_ids = union_by_name(
        warehouse.read(log).filter(in_time_range).select("message_id") for log in logs
    )
    return deliveries.distinct().join(processed_ids, "message_id", "left_anti")


def _decode_distinct_messages(deliveries: DataFrame, topic: str) -> DataFrame:
    """Filter deliveries to one topic and deduplicate them.

    Redeliveries are exact duplicates, so they are combined before the shuffle and decoded only once.
    """
    return deliveries.filter(col("topic") == topic).distinct()


def _with_named_fields(decoded: DataFrame) -> DataFrame:
    has_required_keys = map_contains_key("fields", "id") & map_contains_key(
        "fields", "gcs_bucket"
    )
    reason = coalesce(
        "defect",
        when(~has_required_keys, "missing_field").when(
            ~_is_known_source(), "unknown_id"
        ),
    )
    return (
        with_field_columns(decoded).withColumn("reject_reason", reason).drop("defect")
    )


def _is_known_source() -> Column:
    return coalesce(col("source_id").isin(*SOURCES), lit(False))


def _missing_field_reason() -> Column:
    return when(~_has_file_reference(), "no_file").when(col("url").isNull(), "no_url")


def _has_file_reference() -> Column:
    has_workbook_fields = col("fileprefix").isNotNull() & col("states").isNotNull()
    has_file_fields = when(
        col("source_id") == PRIMARY_CARE, has_workbook_fields
    ).otherwise(col("filename").isNotNull())
    return col("bucket_name").isNotNull() & has_file_fields
