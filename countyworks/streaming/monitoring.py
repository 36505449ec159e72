"""Streaming tables that monitor the ingestion service: traffic, latency and refresh runs.

Late data must never be dropped, and tracking every message in a state store would cause unbounded state
growth. Instead, new records are appended to log tables, and each micro-batch reads back only the affected time range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    lit,
    octet_length,
    sequence,
    timestamp_add,
    when,
)

from countyworks.functions import dates
from countyworks.ingest.intake import filter_unprocessed, get_valid_messages
from countyworks.operators.frames import union_by_name
from countyworks.operators.joins import lookup_join
from countyworks.operators.sequences import (
    add_global_row_number,
    start_time_filter,
    time_range_filter,
)
from countyworks.scratch import materialize
from countyworks.sinks.upsert import (
    read_affected_rows,
    merge_with_existing,
    build_upsert_rows,
    shard_for_key,
)
from countyworks.sinks.warehouse import WriteMode, Table, Warehouse
from countyworks.sources.messages import NOTICE, REQUEST
from countyworks.sources.tables import stream_table
from countyworks.streaming.runner import write_stream_to_tables

RESPONSE_TIMEOUT_SECONDS = dates.HOUR
SESSION_GAP_SECONDS = 30 * dates.MINUTE

DELIVERY_LOG = Table(
    "delivery_log", "message_id bigint, publish_time timestamp, n_deliveries bigint"
)
HOURLY_COUNTS = Table(
    "hourly_message_counts",
    "topic string, hour_start timestamp, n_deliveries bigint, n_messages bigint, n_redelivered bigint, week date",
    WriteMode.REPLACE_PARTITIONS,
    "week",
)
MESSAGE_LOG = Table(
    "valid_message_log",
    "topic string, message_id bigint, publish_time timestamp, source_id string, bucket_name string",
)
LATENCIES = Table(
    "request_latency",
    "message_id bigint, source_id string, bucket_name string, notice_id bigint, latency_seconds bigint, week date",
    WriteMode.REPLACE_PARTITIONS,
    "week",
)
ARRIVAL_LOG = Table(
    "arrival_log",
    "bucket_name string, file_name string, landed_at timestamp, n_bytes bigint",
)
SESSIONS = Table(
    "landing_sessions",
    "bucket_name string, first_landed_at timestamp, last_landed_at timestamp, "
    "n_versions bigint, n_names bigint, n_bytes bigint, shard int",
    WriteMode.REPLACE_PARTITIONS,
    "shard",
)


def stream_hourly_message_counts(
    spark: SparkSession,
    location: str,
    warehouse: Warehouse | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Count deliveries, distinct messages and redelivered messages per topic and hour, with no lateness limit."""
    warehouse = warehouse or Warehouse.scratch(spark)

    def sum_hourly_counts(counts: DataFrame) -> DataFrame:
        totals = (
            F.sum(name).alias(name)
            for name in ("n_deliveries", "n_messages", "n_redelivered")
        )
        return counts.groupBy("topic", "hour_start", "week").agg(*totals)

    def count_deliveries(batch: DataFrame) -> dict[Table, DataFrame]:
        new_deliveries = materialize(
            batch.groupBy(batch.columns).agg(count("*").alias("n_deliveries"))
        )
        logged_deliveries = warehouse.read(DELIVERY_LOG).filter(
            time_range_filter(new_deliveries, "publish_time")
        )
        prior_counts = logged_deliveries.groupBy("message_id").agg(
            F.sum("n_deliveries").alias("n_earlier")
        )
        n_prior = coalesce("n_earlier", lit(0))
        increments = new_deliveries.join(
            prior_counts, "message_id", "left"
        ).withColumns(
            {
                "hour_start": dates.time_bucket_start("publish_time", dates.HOUR),
                "week": _publish_week(),
                "n_messages": (n_prior == 0).cast("bigint"),
                "n_redelivered": (
                    (n_prior < 2) & (n_prior + col("n_deliveries") >= 2)
                ).cast("bigint"),
            }
        )
        counts = merge_with_existing(
            warehouse, HOURLY_COUNTS, increments, sum_hourly_counts
        )
        return {DELIVERY_LOG: new_deliveries, HOURLY_COUNTS: counts}

    deliveries = stream_table(spark, location, "topic_messages").drop("envelope")
    write_stream_to_tables(
        warehouse, HOURLY_COUNTS.name, deliveries, count_deliveries, interval
    )
    return warehouse.read(HOURLY_COUNTS).drop("week")


def stream_request_latency(
    spark: SparkSession,
    location: str,
    warehouse: Warehouse | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Compute the latency from each request to the next notice for its source and bucket within an hour, if any."""
    warehouse, join_keys = warehouse or Warehouse.scratch(spark), [
        "source_id",
        "bucket_name",
    ]
    timeout = RESPONSE_TIMEOUT_SECONDS

    def compute_latencies(batch: DataFrame) -> dict[Table, DataFrame]:
        new_messages = materialize(
            get_valid_messages(filter_unprocessed(batch, warehouse, MESSAGE_LOG))
        )
        all_messages = warehouse.read(MESSAGE_LOG).unionByName(new_messages)
        requests, notices = (
            all_messages.filter(col("topic") == topic) for topic in (REQUEST, NOTICE)
        )
        # A new notice can match a request from the preceding hour, and a request can match a notice up to an hour later.
        requests = requests.filter(
            time_range_filter(new_messages, "publish_time", seconds_before=timeout)
        )
        notices = notices.filter(
            time_range_filter(
                new_messages,
                "publish_time",
                seconds_before=timeout,
                seconds_after=timeout,
            )
        )
        matched = add_global_row_number(
            requests,
            notices.withColumnsRenamed(
                {"message_id": "notice_id", "publish_time": "noticed_at"}
            ),
            join_keys,
            probe_time="publish_time",
            event_order=["noticed_at", "notice_id"],
            forward=True,
        )
        latency_seconds = (
            dates.micros_between("publish_time", "noticed_at") / dates.MICROS_PER_SECOND
        )
        latencies = matched.select(
            "message_id",
            *join_keys,
            when(latency_seconds <= timeout, col("notice_id")).alias("notice_id"),
            when(latency_seconds <= timeout, floor(latency_seconds)).alias(
                "latency_seconds"
            ),
            _publish_week().alias("week"),
        )
        return {
            MESSAGE_LOG: new_messages,
            LATENCIES: build_upsert_rows(
                warehouse, LATENCIES, latencies, ["message_id"]
            ),
        }

    write_stream_to_tables(
        warehouse,
        LATENCIES.name,
        stream_table(spark, location, "topic_messages"),
        compute_latencies,
        interval,
    )
    return warehouse.read(LATENCIES).drop("week")


def stream_landing_sessions(
    spark: SparkSession,
    location: str,
    warehouse: Warehouse | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Sessionize file arrivals per bucket, splitting on gaps over 30 minutes. A late file can merge two sessions."""
    warehouse = warehouse or Warehouse.scratch(spark)
    bounds = ["first_landed_at", "last_landed_at"]

    def update_sessions(batch: DataFrame) -> dict[Table, DataFrame]:
        new_arrivals = materialize(batch)
        shard = shard_for_key("bucket_name")
        existing = read_affected_rows(
            warehouse, SESSIONS, new_arrivals.withColumn("shard", shard)
        ).drop("shard")
        lookback_start = timestamp_add("SECOND", lit(-SESSION_GAP_SECONDS), "landed_at")
        cutoffs = new_arrivals.select(lookback_start.alias("last_landed_at"))
        updated_bounds = materialize(
            _get_updated_session_bounds(
                existing.filter(start_time_filter(cutoffs, "last_landed_at")),
                new_arrivals,
            )
        )
        # Sessions are more than one time slot apart, so each (bucket_name, slot) key matches at most one session.
        slots = updated_bounds.withColumn(
            "slot", explode(sequence(*map(_session_slot, bounds)))
        )
        in_time_range = time_range_filter(
            updated_bounds.select(explode(array(*bounds)).alias("landed_at")),
            "landed_at",
        )
        candidate_arrivals = (
            warehouse.read(ARRIVAL_LOG).filter(in_time_range).unionByName(new_arrivals)
        )
        recomputed = (
            lookup_join(
                candidate_arrivals.withColumn("slot", _session_slot("landed_at")),
                slots,
                ["bucket_name", "slot"],
            )
            .groupBy("bucket_name", *bounds)
            .agg(
                count("*").alias("n_versions"),
                count_distinct("file_name").alias("n_names"),
                F.sum("n_bytes").alias("n_bytes"),
            )
        )
        unchanged = existing.withColumn("slot", _session_slot("first_landed_at")).join(
            slots, ["bucket_name", "slot"], "left_anti"
        )
        return {
            ARRIVAL_LOG: new_arrivals,
            SESSIONS: unchanged.drop("slot")
            .unionByName(recomputed)
            .withColumn("shard", shard),
        }

    n_bytes = octet_length("body").cast("bigint").alias("n_bytes")
    arrivals = stream_table(spark, location, "landed_files").select(
        "bucket_name", "file_name", "landed_at", n_bytes
    )
    write_stream_to_tables(
        warehouse, SESSIONS.name, arrivals, update_sessions, interval
    )
    return warehouse.read(SESSIONS).drop("shard")


def _get_updated_session_bounds(sessions: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return the bounds of the sessions that new arrivals create, extend or merge.

    A time slot is as long as the session gap, so arrivals in the same slot always share a session. They are
    pre-aggregated so the window processes one row per slot or existing session rather than one per file.
    """
    slot_bounds = arrivals.groupBy(
        "bucket_name", _session_slot("landed_at").alias("slot")
    ).agg(
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    bucket_window = Window.partitionBy("bucket_name").orderBy("first_landed_at")
    previous_end = F.max("last_landed_at").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = dates.micros_between(previous_end, "first_landed_at")
    return (
        union_by_name([sessions, slot_bounds])
        .withColumn(
            "after_pause", gap_micros > SESSION_GAP_SECONDS * dates.MICROS_PER_SECOND
        )
        .withColumn("session_no", count_if("after_pause").over(bucket_window))
        .groupBy("bucket_name", "session_no")
        .agg(
            F.min("first_landed_at").alias("first_landed_at"),
            F.max("last_landed_at").alias("last_landed_at"),
            count("slot").alias("n_bursts"),
        )
        .filter("n_bursts > 0")
        .drop("session_no", "n_bursts")
    )


def _session_slot(instant: str) -> Column:
    return dates.time_bucket(instant, SESSION_GAP_SECONDS)


def _publish_week() -> Column:
    return dates.week_start(dates.utc_date("publish_time"))
