"""Stored tables are unaffected by arrival order, batch boundaries, reruns and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark import TaskContext

from countyworks.ingest import datasets
from countyworks.plans import case_history, derived, loads, service
from countyworks.sinks.warehouse import Warehouse
from countyworks.sources.landing import read_landing_folder
from countyworks.sources.tables import SCHEMAS
from countyworks.streaming import case_feed, monitoring
from countyworks.streaming import service as streams
from tests.support.compare import assert_same_rows, tuples
from tests.support.plain_messages import make_delivery
from tests.support.tables import append_rows, at, read_rows

# Synthetic test data: a file name over the file system's length limit, and two publisher responses.
LONG_NAME = "é" * 295 + ".json"
RESPONSES = [
    {
        "address": f"{url}?get=NAME&for=state:*",
        "http_status": 200,
        "content": f'[["NAME","state"],["{url}","01"]]'.encode(),
    }
    for url in ("old", "new")
]


@contextmanager
def stopped(monkeypatch, after_commit: bool, n_commits: int = 1):
    """Inject a failure into the enclosed job just before or just after its nth commit."""
    original_commit, calls = Warehouse.commit, []

    def failing_commit(self, *args, **kwargs):
        calls.append(args)
        if after_commit or len(calls) < n_commits:
            original_commit(self, *args, **kwargs)
        if len(calls) == n_commits:
            raise InterruptedError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(Warehouse, "commit", failing_commit)
        yield


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (streams.stream_completion_notices, "topic_messages"),
        (streams.stream_route_notices, "topic_messages"),
        (streams.stream_county_case_files, "landed_files"),
        (monitoring.stream_hourly_message_counts, "topic_messages"),
        (monitoring.stream_request_latency, "topic_messages"),
        (monitoring.stream_landing_sessions, "landed_files"),
        (case_feed.stream_latest_county_counts, "case_reports"),
        (case_feed.stream_case_rate_alerts, "case_reports"),
        (case_feed.stream_feed_health, "case_reports"),
        (service.decode_request_messages, "topic_messages"),
        (service.load_notified_files, "topic_messages"),
        (loads.load_county_cases, "landed_files"),
        (loads.replace_care_facilities, "landed_files"),
        (case_history.upsert_daily_cases, "case_reports"),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_shuffled_input_with_restarts_matches_single_run(
    spark, small_location, tables, warehouse, monkeypatch, job, table
):
    rng = random.Random(5)
    input_tables = {name: read_rows(small_location, name) for name in SCHEMAS}
    rows = input_tables.pop(table)
    rows += [] if table == "landed_files" else rng.choices(rows, k=len(rows) // 2)
    rng.shuffle(rows)

    location = tables(**input_tables)
    for batch_index, after_commit in enumerate((True, False)):
        append_rows(location, table, rows[batch_index::3])
        with stopped(monkeypatch, after_commit):
            job(spark, location, warehouse)
    append_rows(location, table, rows[2::3])
    assert_same_rows(job(spark, location, warehouse), job(spark, location))


@pytest.mark.parametrize(
    "job",
    [
        derived.deaths_with_facilities_literal,
        loads.load_county_cases,
        service.land_requested_files,
    ],
)
def test_write_task_retries_do_not_lose_or_duplicate_rows(
    spark, small_location, monkeypatch, job
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    def flaky_write(self, table, df, target):
        original_write(
            self, table, df.mapInArrow(fail_first_attempt, df.schema), target
        )

    expected = job(spark, small_location)
    original_write = Warehouse._write
    monkeypatch.setattr(Warehouse, "_write", flaky_write)
    assert_same_rows(job(spark, small_location).drop("uuid"), expected.drop("uuid"))


def test_both_service_stages_resume_after_failure(
    spark, small_location, tables, warehouse, monkeypatch
):
    messages = read_rows(small_location, "topic_messages")
    location = tables(
        topic_messages=messages[50:],
        source_responses=read_rows(small_location, "source_responses"),
    )
    with stopped(monkeypatch, after_commit=True, n_commits=2):
        streams.stream_requests_to_tables(spark, location, warehouse)
    append_rows(location, "topic_messages", messages[:70])
    resumed_df = streams.stream_requests_to_tables(spark, location, warehouse)

    baseline_warehouse = Warehouse.scratch(spark)
    assert_same_rows(
        resumed_df,
        streams.stream_requests_to_tables(spark, small_location, baseline_warehouse),
    )
    for dataset in (
        datasets.STATE_NAMES,
        datasets.HOUSEHOLD_INCOME,
        datasets.PRIMARY_CARE_ACCESS,
    ):
        assert_same_rows(
            warehouse.read(dataset.table), baseline_warehouse.read(dataset.table)
        )


def test_running_service_loads_new_requests_until_a_query_stops(
    spark, tables, warehouse
):
    # Synthetic test data: a request and its publisher's response.
    fields = {"id": "STATE_NAMES", "gcs_bucket": "b", "filename": "f", "url": "u"}
    response = {
        "address": "u?get=NAME&for=state:*",
        "http_status": 200,
        "content": b'[["NAME","state"],["A","01"]]',
    }
    location = tables(source_responses=[response])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            streams.stream_requests_to_tables,
            spark,
            location,
            warehouse,
            interval="1 second",
        )
        try:
            for n_requests in (1, 2):
                append_rows(
                    location,
                    "topic_messages",
                    [make_delivery(n_requests, "request", fields)],
                )
                deadline = time.monotonic() + 120
                while warehouse.read(datasets.STATE_NAMES.table).count() < n_requests:
                    assert not future.done() and time.monotonic() < deadline
                    time.sleep(0.5)
        finally:
            for query in spark.streams.active[:1]:
                query.stop()
    assert tuples(future.result(), "message_id", "outcome") == [
        (1, "loaded"),
        (2, "loaded"),
    ]
    assert not spark.streams.active


def make_names_request(message_id, minutes, url="old", **overrides):
    fields = {
        "id": "STATE_NAMES",
        "gcs_bucket": "b",
        "filename": LONG_NAME,
        "url": url,
        **overrides,
    }
    return make_delivery(message_id, "request", fields, minutes)


@pytest.mark.parametrize(
    "runs", [[["new", "old"]], [["new"], ["old"]]], ids=["together", "older one later"]
)
def test_latest_request_determines_landed_content(
    spark, tables, warehouse, tmp_path, runs
):
    requests = {"old": make_names_request(1, 0), "new": make_names_request(2, 5, "new")}
    location = tables(source_responses=RESPONSES)
    folder = str(tmp_path / "landing")
    for run in runs:
        append_rows(location, "topic_messages", [requests[name] for name in run])
        service.land_requested_files(spark, location, warehouse, landing_folder=folder)
    assert tuples(read_landing_folder(spark, folder), "file_name", "content") == [
        (LONG_NAME, RESPONSES[1]["content"])
    ]

    assert (
        tuples(service.load_notified_files(spark, location, warehouse), "outcome")
        == [("loaded",)] * 2
    )
    assert tuples(
        warehouse.read(datasets.STATE_NAMES.table), "message_id", "state_name"
    ) == [(1, "old"), (2, "new")]


def test_backlog_resumes_after_failure_between_stages(
    spark, tables, warehouse, monkeypatch
):
    location = tables(
        source_responses=RESPONSES, topic_messages=[make_names_request(2, 5, "new")]
    )
    with stopped(monkeypatch, after_commit=False, n_commits=2):
        service.serve_request_backlog(spark, location, warehouse)
    append_rows(
        location,
        "topic_messages",
        [make_names_request(1, 0), make_names_request(2, 5, "new")],
    )
    for _ in range(2):
        served_df = service.serve_request_backlog(spark, location, warehouse)
        assert tuples(served_df.drop("sha256")) == [("b", LONG_NAME, 2, 2, 2, 2)]
    assert (
        tuples(warehouse.read(datasets.STATE_NAMES.table), "state_name")
        == [("new",)] * 2
    )


def test_caller_defaults_fill_missing_request_fields(spark, tables, warehouse):
    request = make_delivery(
        1,
        "request",
        {"id": "PRIMARY_CARE_ACCESS", "gcs_bucket": "b", "fileprefix": "care"},
    )
    responses = [
        {"address": f"u {state} Data - v1.xlsx", "http_status": 200, "content": b"xy"}
        for state in "AB"
    ]
    location = tables(topic_messages=[request], source_responses=responses)
    defaults = {
        "PRIMARY_CARE_ACCESS": {"url": "u", "states": "A,B", "fileprefix": "unused"}
    }
    landed_df = service.land_requested_files(spark, location, defaults=defaults)
    assert tuples(landed_df, "file_name", "landed") == [
        ("care-A.xlsx", True),
        ("care-B.xlsx", True),
    ]

    assert tuples(
        service.replay_refused_requests(spark, location, warehouse), "outcome"
    ) == [("no_defaults",)]
    replayed_df = service.replay_refused_requests(
        spark, location, warehouse, defaults=defaults
    )
    assert tuples(replayed_df) == [
        (1, "PRIMARY_CARE_ACCESS", "b", ["states", "url"], None, 2, 2, 4, "announced")
    ]


def test_pending_notice_is_loaded_exactly_once_after_file_is_fixed(
    spark, tables, warehouse, monkeypatch
):
    def make_version(minutes, body):
        return {
            "file_id": minutes,
            "bucket_name": "b",
            "file_name": "f",
            "landed_at": at(minutes),
            "body": body,
        }

    notice = make_delivery(
        1, "notice", {"id": "STATE_NAMES", "gcs_bucket": "b", "filename": "f"}
    )
    location = tables(topic_messages=[notice], landed_files=[make_version(1, "<html>")])
    assert tuples(
        service.retry_failed_loads(spark, location, warehouse), "final_outcome"
    ) == [("rejected",)]
    append_rows(
        location,
        "landed_files",
        [make_version(2, RESPONSES[0]["content"].decode()), make_version(3, "")],
    )
    with stopped(monkeypatch, after_commit=True, n_commits=2):
        service.retry_failed_loads(spark, location, warehouse)
    retried_df = service.retry_failed_loads(spark, location, warehouse)
    assert tuples(retried_df) == [
        (1, "STATE_NAMES", "b", "missing", "loaded", at(2), 1)
    ]
    assert tuples(warehouse.read(datasets.STATE_NAMES.table), "ingestion_time") == [
        (at(2),)
    ]


@pytest.mark.parametrize(
    ("job", "source", "table"),
    [
        (
            case_feed.stream_latest_county_counts,
            "case_reports",
            case_feed.LATEST_COUNTS,
        ),
        (case_feed.stream_case_rate_alerts, "case_reports", case_feed.ALERTS),
        (monitoring.stream_landing_sessions, "landed_files", monitoring.SESSIONS),
    ],
    ids=["counts", "alerts", "sessions"],
)
def test_single_row_batch_rewrites_one_shard(
    spark, tables, warehouse, job, source, table
):
    def make_row(index, minutes):
        file = {
            "file_id": index + minutes,
            "bucket_name": str(index),
            "file_name": "f",
            "body": "",
        }
        report = {
            "fips": 1000 + index,
            "date": at().date(),
            "cases": 50 + minutes,
            "ingestion_time": at(minutes),
        }
        return {**file, **report, "landed_at": at(minutes)}

    county = {"state_fips_code": "01", "pop_total": 100, "ingestion_time": at()}
    population_rows = [
        {**county, "county_fips_code": f"{index:03d}"} for index in range(20)
    ]
    location = tables(
        population_history=population_rows,
        **{source: [make_row(index, 0) for index in range(20)]},
    )
    n_rows = job(spark, location, warehouse).count()
    append_rows(location, source, [make_row(7, 25)])
    assert job(spark, location, warehouse).count() == n_rows
    versions = sorted(
        Path(warehouse.folder.resolve(table.name).removeprefix("file:")).iterdir()
    )
    n_initial_shards, n_rewritten_shards = (
        len(list(version.glob("shard=*"))) for version in versions
    )
    assert n_initial_shards > 10 and n_rewritten_shards == 1


def test_late_file_merges_two_sessions(spark, tables, warehouse):
    def make_file(minutes, name="a"):
        return {
            "file_id": minutes,
            "bucket_name": "b",
            "file_name": name,
            "landed_at": at(minutes),
            "body": "é",
        }

    location = tables(landed_files=[make_file(0), make_file(60), make_file(91)])
    assert monitoring.stream_landing_sessions(spark, location, warehouse).count() == 3
    append_rows(location, "landed_files", [make_file(30, "A")])
    assert tuples(monitoring.stream_landing_sessions(spark, location, warehouse)) == [
        ("b", at(0), at(60), 3, 2, 6),
        ("b", at(91), at(91), 1, 1, 2),
    ]


def test_late_notice_matches_requests_within_preceding_hour_inclusive(
    spark, tables, warehouse
):
    fields = {"id": "STATE_NAMES", "gcs_bucket": "b", "filename": "f", "url": "u"}
    times = {1: -0.001, 2: 0, 3: 60, 4: 60.001}
    location = tables(
        topic_messages=[
            make_delivery(key, "request", fields, minutes)
            for key, minutes in times.items()
        ]
    )
    monitoring.stream_request_latency(spark, location, warehouse)
    append_rows(
        location,
        "topic_messages",
        [make_delivery(key, "notice", fields, 60) for key in (9, 8)],
    )
    latency_df = monitoring.stream_request_latency(spark, location, warehouse).drop(
        "source_id", "bucket_name"
    )
    assert tuples(latency_df) == [
        (1, None, None),
        (2, 8, 3600),
        (3, 8, 0),
        (4, None, None),
    ]


def test_later_poll_appends_and_retried_poll_is_idempotent(
    spark, small_location, warehouse
):
    next_poll_time = service.RECORDED_AT + timedelta(hours=6)
    for polled_at in (service.RECORDED_AT, service.RECORDED_AT, next_poll_time):
        outcomes_df = service.poll_case_feeds(
            spark, small_location, warehouse, polled_at=polled_at
        )
    n_rows = sum(count for (count,) in tuples(outcomes_df, "n_rows"))
    hourly_counts_df = (
        warehouse.read(datasets.COUNTY_CASES.table).groupBy("ingestion_hour").count()
    )
    assert tuples(hourly_counts_df) == [("2020102918", n_rows), ("2020103000", n_rows)]


def test_reports_with_null_keys_are_quarantined_once(spark, tables, warehouse):
    report = {"fips": 1001, "date": at().date(), "cases": 5, "ingestion_time": at(2)}
    location = tables(
        case_reports=[report, report | {"fips": None}, report | {"fips": None}]
    )
    case_history.upsert_daily_cases(spark, location, warehouse)
    append_rows(
        location,
        "case_reports",
        [report | {"cases": 9, "ingestion_time": at(1)}, report | {"date": None}],
    )
    daily_df = case_history.upsert_daily_cases(spark, location, warehouse)
    assert tuples(daily_df) == [(1001, at().date(), 5, None, at(1), at(2))]
    assert warehouse.read(case_history.QUARANTINED_REPORTS).count() == 3
