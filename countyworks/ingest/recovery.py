"""Replay rejected requests that had missing fields, and retry loads whose files were missing or invalid."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    isnotnull,
    lead,
    lit,
    map_from_arrays,
    sha2,
    size,
    timestamp_add,
    to_json,
    when,
)

from countyworks.ingest import intake
from countyworks.ingest.fetching import REQUESTS, process_requests
from countyworks.ingest.intake import (
    Defaults,
    accepted,
    fill_missing_fields,
    missing_fields,
    rejected,
)
from countyworks.ingest.notice_loads import (
    LOADS,
    build_loads_as_of_publish_time,
    expand_notice_files,
    parse_referenced_contents,
    version_key,
)
from countyworks.ingest.source_list import INCOME
from countyworks.operators.frames import union_by_name
from countyworks.operators.grouping import max_row_per_key
from countyworks.operators.joins import lookup_join
from countyworks.operators.sequences import add_global_row_number, with_previous
from countyworks.scratch import materialize
from countyworks.sinks.warehouse import WriteMode, Table, Warehouse
from countyworks.sources.landing import FILE_KEY, VERSION_ORDER
from countyworks.sources.publishers import Publishers

_REPLAY_SCHEMA = (
    "message_id bigint, source_id string, bucket_name string, missing_fields array<string>, defaults_from bigint, "
    "n_files bigint, n_landed bigint, n_bytes bigint, outcome string"
)
REPLAYED_REQUESTS = Table("replayed_requests", _REPLAY_SCHEMA)
UNREPAIRED_REQUESTS = Table(
    "unrepaired_requests",
    f"{_REPLAY_SCHEMA}, reject_reason string, envelope string",
    WriteMode.REPLACE,
)

_RETRY_SCHEMA = (
    "message_id bigint, source_id string, bucket_name string, first_outcome string, final_outcome string, "
    "loaded_at timestamp, n_rows bigint"
)
RECOVERED_LOADS = Table("recovered_loads", _RETRY_SCHEMA)
PENDING_LOADS = Table("waiting_loads", _RETRY_SCHEMA, WriteMode.REPLACE)
BLOCKING_FILES = Table(
    "files_at_fault",
    "message_id bigint, bucket_name string, file_name string, file_id bigint, reject_reason string",
    WriteMode.REPLACE,
)

_FILLABLE_FIELDS = ["filename", "fileprefix", "states", "url"]
_FILE_KEY_COLUMNS = ["is_workbook", *FILE_KEY]
_MAX_TIMESTAMP = datetime(9000, 1, 1, tzinfo=timezone.utc)


def replay_requests(
    warehouse: Warehouse,
    deliveries: DataFrame,
    publishers: Publishers,
    landing_folder: str | None,
    defaults: Defaults | None,
) -> None:
    """Fill the missing fields of rejected requests that were never processed, and process those that become valid."""
    requests = materialize(intake.read_requests(deliveries))
    join_keys = ["source_id", "bucket_name"]
    fill_values = map_from_arrays(lit(_FILLABLE_FIELDS), array(*_FILLABLE_FIELDS))
    latest_valid = max_row_per_key(
        accepted(requests), join_keys, ["publish_time", "message_id", *_FILLABLE_FIELDS]
    )
    latest_valid = latest_valid.select(
        *join_keys, col("message_id").alias("example_id"), fill_values.alias("example")
    )

    unprocessed = rejected(requests).join(
        warehouse.read(REQUESTS), "message_id", "left_anti"
    )
    with_defaults = fill_missing_fields(
        unprocessed.withColumn("missing_fields", missing_fields()),
        intake.get_source_defaults(defaults),
    )
    fallback_message_id = when(size(missing_fields()) > 0, col("example_id"))
    matched = lookup_join(with_defaults, latest_valid, join_keys, "left").withColumn(
        "defaults_from", fallback_message_id
    )
    filled = materialize(fill_missing_fields(matched, col("example")))

    def build_log_writes(processed: DataFrame) -> dict[Table, DataFrame]:
        return {
            REPLAYED_REQUESTS: processed.withColumns(
                {
                    "n_landed": col("n_files") - col("n_failed"),
                    "outcome": when(col("n_failed") == 0, "announced").otherwise(
                        "incomplete"
                    ),
                }
            ),
            UNREPAIRED_REQUESTS: rejected(filled).withColumns(
                {
                    **dict.fromkeys(["n_files", "n_landed", "n_bytes"], lit(0)),
                    "outcome": when(
                        intake.has_known_source_and_bucket(), "no_defaults"
                    ).otherwise("unusable"),
                }
            ),
        }

    process_requests(
        warehouse, accepted(filled), publishers, landing_folder, build_log_writes
    )


def retry_loads(
    warehouse: Warehouse, deliveries: DataFrame, files: DataFrame, backoff_seconds: int
) -> None:
    """Retry each failed load as of the earliest time after the backoff at which all its files were valid.

    Individual attempts are not simulated. Loadable intervals are computed once per distinct file set, and each
    notice looks up its first eligible interval.
    """
    failed = warehouse.read(LOADS).filter("outcome IN ('missing', 'rejected')")
    failed = failed.join(warehouse.read(RECOVERED_LOADS), "message_id", "left_anti")
    first_outcomes = failed.selectExpr("message_id", "outcome AS first_outcome")
    notices = intake.read_notices(
        lookup_join(deliveries, first_outcomes, ["message_id"])
    )
    pending = materialize(
        notices.drop("fields", "envelope").withColumns(
            {
                "file_set": sha2(
                    to_json(array("source_id", "bucket_name", *_FILLABLE_FIELDS)), 256
                ),
                "earliest": timestamp_add(
                    "SECOND", lit(backoff_seconds), "publish_time"
                ),
            }
        )
    )
    intervals = materialize(_find_loadable_intervals(pending, files))
    with_interval = add_global_row_number(
        pending,
        intervals,
        ["file_set"],
        probe_time="earliest",
        event_order=["until", "since"],
        forward=True,
    )
    loaded_at = when(isnotnull("since"), greatest("since", "earliest"))
    attempted_at = coalesce(loaded_at, lit(_MAX_TIMESTAMP))
    attempts = materialize(
        with_interval.withColumns(
            {"loaded_at": loaded_at, "publish_time": attempted_at}
        )
    )

    loads = build_loads_as_of_publish_time(attempts, files)
    retries = attempts.join(
        loads.outcomes.selectExpr("message_id", "outcome AS final_outcome", "n_rows"),
        "message_id",
    )
    warehouse.commit(
        {
            **loads.history,
            RECOVERED_LOADS: retries.filter("final_outcome = 'loaded'"),
            PENDING_LOADS: retries.filter("final_outcome != 'loaded'"),
            BLOCKING_FILES: rejected(loads.files),
        }
    )


def _find_loadable_intervals(notices: DataFrame, files: DataFrame) -> DataFrame:
    """Return the inclusive ``[since, until]`` intervals in which each ``file_set`` would load successfully."""
    file_set_columns = ["file_set", "source_id", "bucket_name"]
    file_sets = notices.select(*file_set_columns, *_FILLABLE_FIELDS).distinct()
    member_files = materialize(
        expand_notice_files(
            file_sets, files.filter("NOT is_workbook"), *file_set_columns
        )
    )
    contents = files.withColumn("content_key", version_key())
    file_keys = ["source_id", *_FILE_KEY_COLUMNS]
    listing = contents.select(*_FILE_KEY_COLUMNS, *VERSION_ORDER, "content_key")
    versions = materialize(
        lookup_join(
            listing, member_files.select(file_keys).distinct(), _FILE_KEY_COLUMNS
        )
    )
    parse_results = parse_referenced_contents(versions, contents).join(
        versions, ["source_id", "content_key"]
    )
    error_flag = isnotnull("reject_reason").cast("int").alias("faults")
    parse_results = materialize(
        parse_results.select(*file_keys, *VERSION_ORDER, error_flag)
    )

    # An explicitly named file counts as an error until it first lands. A prefix-matched file is ignored until then.
    is_required = col("source_id") != INCOME
    error_delta = col("faults") - coalesce("previous.faults", is_required.cast("int"))
    changes = with_previous(
        parse_results, file_keys, VERSION_ORDER, ["faults"]
    ).withColumn("step", error_delta)
    changes = lookup_join(
        changes.filter("step != 0 OR previous IS NULL"), member_files, file_keys
    )
    deltas = union_by_name(
        [changes, member_files.filter(is_required).withColumn("step", lit(1))]
    )

    window = Window.partitionBy("file_set").orderBy("since")
    until = coalesce(
        timestamp_add("MICROSECOND", lit(-1), lead("since").over(window)),
        lit(_MAX_TIMESTAMP),
    )
    return (
        deltas.groupBy("file_set", col("landed_at").alias("since"))
        .agg(F.sum("step").alias("step"))
        .withColumns({"faults": F.sum("step").over(window), "until": until})
        .filter("faults = 0")
    )
