"""Compare the ingestion service with a plain Python reference that processes one message at a time."""

import base64
import hashlib
import json
import re
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import timedelta
from functools import cache
from itertools import pairwise
from operator import itemgetter

import pytest

from countyworks.ingest import fetching, intake, recovery
from countyworks.ingest.source_list import SOURCES
from countyworks.plans import quality, service, steps, upkeep
from countyworks.sources.landing import read_landing_folder
from countyworks.sources.publishers import WebPublishers
from countyworks.sources.tables import SCHEMAS
from countyworks.streaming import monitoring
from countyworks.streaming import service as streams
from tests.support import plain_files
from tests.support.compare import assert_same_rows, tuples
from tests.support.plain_files import attempt, current, read_file_versions
from tests.support.plain_messages import (
    SOURCE_TARGETS,
    make_delivery,
    messages,
    read_successful_responses,
    read_valid_messages,
)
from tests.support.plans import capture_physical_plans
from tests.support.tables import at, read_rows, write_tables

# Synthetic test data: fields, payloads and envelopes that are each malformed or malicious in one way.
VALID_REQUEST = {
    "id": "STATE_NAMES",
    "gcs_bucket": "odd",
    "filename": "states.json",
    "url": "https://example.org/s",
}
PRIMARY_CARE_REQUEST = {
    **VALID_REQUEST,
    "id": "PRIMARY_CARE_ACCESS",
    "fileprefix": "care",
}
EDGE_CASE_FIELDS = [
    *(
        {**VALID_REQUEST, name: value}
        for name in VALID_REQUEST
        for value in (None, 7, {"a": "b"}, "")
    ),
    *(
        {key: value for key, value in VALID_REQUEST.items() if key != name}
        for name in VALID_REQUEST
    ),
    *(
        {**PRIMARY_CARE_REQUEST, "states": states}
        for states in ("", ",", "A,,A, A", None)
    ),
    *(
        {**VALID_REQUEST, "filename": name}
        for name in ("../../escape", "_hidden", "a:b+c%20=é", "é" * 295 + ".json")
    ),
    {**VALID_REQUEST, "gcs_bucket": "b" * 300},
    {**VALID_REQUEST, "gcs_bucket": "never served", "url": None},
    {**VALID_REQUEST, "ID": "other", "note": "é\n", "count": 1, "gcs_bucket": ".."},
    {**VALID_REQUEST, "url": "https://example.org/latin", "filename": "latin.json"},
    {**VALID_REQUEST, "id": "state_names"},
]
EDGE_CASE_PAYLOADS = [
    "{} {}",
    "{},{}",
    "{'id': 'x'}",
    "null",
    '"text"',
    "",
    '{"id": "x", ' + json.dumps(VALID_REQUEST)[1:],
]
DUPLICATE_KEY_PAYLOAD = (
    json.dumps(VALID_REQUEST)[:-1]
    + ', "x": "1", "x": "2", "extra": {"k": 1, "k": 2}, "$": "$", "big": 1e999}'
)
JSON_SUFFIXES = ["", ",null] junk", ',{"end":0}] junk', "]", ' "', "\\"]
EDGE_CASE_PAYLOADS += [
    *(DUPLICATE_KEY_PAYLOAD + suffix for suffix in JSON_SUFFIXES),
    "1," + DUPLICATE_KEY_PAYLOAD,
]
EDGE_CASE_ENVELOPES = [
    *(
        None,
        "",
        "null",
        "[]",
        '{"message": 1}',
        '{"message": "{}"}',
        '{"Message": {}}',
        '[{"message": {}}]',
    ),
    *(
        '{"message": {}} x',
        '{"message": {"data": null, "attributes": null}}',
        '{"message": {"data": "e30"}}',
    ),
    *(
        '{"message": {"data": 1234, "attributes": "{}"}}',
        '{"message": {"data": "e30=", "attributes": {}}}',
    ),
    *(
        f'{{"message": 1, "message": {{"attributes": {DUPLICATE_KEY_PAYLOAD}}}}}{suffix}'
        for suffix in JSON_SUFFIXES
    ),
    *(
        make_delivery(0, "request", VALID_REQUEST)["envelope"] + suffix
        for suffix in JSON_SUFFIXES
    ),
    *(
        json.dumps({"message": {"data": base64.b64encode(payload.encode()).decode()}})
        for payload in EDGE_CASE_PAYLOADS
    ),
]
EDGE_CASE_RESPONSES = {
    "s": b'[["NAME","state"],["Alpha","01"]]',
    "latin": b'[["NAME","state"],["Pe\xf1a","01"]]',
}

cached_parse = cache(attempt)


@pytest.fixture(scope="module")
def location(location, tmp_path_factory):
    """Return the location of a copy of the input tables with the edge-case messages added."""
    rows = {table: read_rows(location, table) for table in SCHEMAS}
    edge_cases = [
        make_delivery(0, topic, fields)
        for topic in ("request", "notice")
        for fields in EDGE_CASE_FIELDS
    ]
    edge_cases += [
        {"topic": topic, "envelope": envelope}
        for topic in ("request", "notice")
        for envelope in EDGE_CASE_ENVELOPES
    ]
    rows["topic_messages"] += [
        {**message, "message_id": -index, "publish_time": at(30 * (index % 5))}
        for index, message in enumerate(edge_cases, 1)
    ]
    rows["source_responses"] += [
        {
            "address": f"https://example.org/{path}?get=NAME&for=state:*",
            "http_status": 399,
            "content": content,
        }
        for path, content in EDGE_CASE_RESPONSES.items()
    ]
    landed_file = {
        "file_id": -1,
        "bucket_name": "odd",
        "file_name": "states.json",
        "landed_at": at(30),
    }
    rows["landed_files"].append(
        {**landed_file, "body": EDGE_CASE_RESPONSES["s"].decode()}
    )
    return write_tables(tmp_path_factory.mktemp("messages"), rows)


def expected_loads(loads, missing_outcome):
    """Return the expected outcome rows and per-table history rows for (message, file contents) pairs."""
    outcomes, rows_by_table = [], defaultdict(list)
    for message, contents in loads:
        table, parser = SOURCE_TARGETS[message.source]
        rows = []
        if None in contents:
            outcome = missing_outcome
        elif table is None:
            outcome = "skipped"
        elif None in (
            parsed := [cached_parse(parser, content) for content in contents]
        ):
            outcome = "rejected"
        else:
            outcome = "loaded"
            rows = [
                (message.id, *row, message.time)
                for file_rows in parsed
                for row in file_rows
            ]
        outcomes.append((message.id, message.source, table, outcome, len(rows)))
        rows_by_table[table] += rows
    return outcomes, rows_by_table


def assert_history(warehouse, rows_by_table):
    for dataset in filter(None, (source.dataset for source in SOURCES.values())):
        history_df = warehouse.read(dataset.table).select(
            "message_id", *dataset.columns, "ingestion_time"
        )
        assert_same_rows(history_df, rows_by_table[dataset.name])


def get_latest_requests(location):
    requests = sorted(
        read_valid_messages(location, "request"),
        key=lambda request: (request.time, request.id),
    )
    return {
        (request.bucket, name): request
        for request in requests
        for name in request.files()
    }


def test_decodes_requests_and_quarantines_failures(spark, location, warehouse):
    field_names = ("id", "gcs_bucket", "url", "filename", "fileprefix")
    requests = messages(location, "request")
    expected = [
        (request.id, *map(request.fields.get, field_names), request.reason)
        for request in requests
    ]
    assert_same_rows(
        service.decode_request_messages(spark, location, warehouse), expected
    )

    envelopes = {
        row["message_id"]: row["envelope"]
        for row in read_rows(location, "topic_messages")
    }
    undecoded_df = warehouse.read(service.UNDECODED_REQUESTS).select(
        "message_id", "envelope"
    )
    assert_same_rows(
        undecoded_df,
        [(request.id, envelopes[request.id]) for request in requests if request.reason],
    )


def test_only_valid_messages_pass_validation(spark, location):
    valid_df = (
        steps.message_verdicts(spark, location)
        .filter("reject_reason IS NULL")
        .drop("reject_reason")
    )
    assert_same_rows(
        valid_df,
        [
            (msg.id, topic)
            for topic in ("request", "notice")
            for msg in read_valid_messages(location, topic)
        ],
    )


def test_manifest_lists_latest_request_per_file(spark, location):
    counts = Counter(
        (request.bucket, name)
        for request in read_valid_messages(location, "request")
        for name in request.files()
    )
    expected = [
        (*key, request.id, request.source, *request.files()[key[1]], counts[key])
        for key, request in get_latest_requests(location).items()
    ]
    assert_same_rows(service.fetch_manifest(spark, location), expected)


def test_downloads_manifest_files_from_first_successful_url(spark, location, tmp_path):
    responses = read_successful_responses(location)
    resolved_urls = {
        key: request.winners(responses)[key[1]]
        for key, request in get_latest_requests(location).items()
    }
    expected = [
        (*key, url, url and 1 + url.endswith("v1.xlsx"))
        for key, url in resolved_urls.items()
    ]
    assert_same_rows(service.first_answering_addresses(spark, location), expected)

    outcomes_df = service.refresh_landing_folder(
        spark, location, landing_folder=str(tmp_path)
    )
    failures_df = outcomes_df.filter("error IS NOT NULL").select(
        "bucket_name", "file_name"
    )
    assert_same_rows(
        failures_df, [key for key, url in resolved_urls.items() if not url]
    )
    landed_df = read_landing_folder(spark, str(tmp_path)).select(
        "bucket_name", "file_name", "content"
    )
    assert_same_rows(
        landed_df, [(*key, responses[url]) for key, url in resolved_urls.items() if url]
    )


def test_lands_requested_files(spark, location, warehouse, tmp_path):
    responses = read_successful_responses(location)
    requests = read_valid_messages(location, "request")
    expected = []
    on_disk = {}
    for request in sorted(requests, key=lambda request: (request.time, request.id)):
        for name, url in request.winners(responses).items():
            size_and_hash = (None, None)
            if url:
                content = on_disk[request.bucket, name] = responses[url]
                size_and_hash = (len(content), hashlib.sha256(content).hexdigest())
            expected.append(
                (
                    request.id,
                    request.source,
                    request.bucket,
                    name,
                    bool(url),
                    url,
                    *size_and_hash,
                )
            )

    folder = str(tmp_path / "landing area")
    assert_same_rows(
        service.land_requested_files(spark, location, warehouse, landing_folder=folder),
        expected,
    )
    landed_df = read_landing_folder(spark, folder).select(
        "bucket_name", "file_name", "content"
    )
    assert_same_rows(landed_df, [(*key, content) for key, content in on_disk.items()])
    completed_ids = [
        (request.id,)
        for request in requests
        if all(request.winners(responses).values())
    ]
    assert_same_rows(
        warehouse.read(fetching.NOTICES).select("message_id"), completed_ids
    )
    assert warehouse.read(intake.REJECTED_REQUESTS).count() == len(
        messages(location, "request")
    ) - len(requests)


def make_file_resolver(location):
    """Return two lookups for a notice: its file contents as of its timestamp, and the times they may change."""
    buckets = defaultdict(list)
    for table in ("landed_files", "landed_workbooks"):
        for file in read_file_versions(location, table):
            buckets[table, file["bucket_name"]].append(file)

    def get_bucket_files(notice):
        return buckets[
            (
                "landed_workbooks"
                if notice.source == "PRIMARY_CARE_ACCESS"
                else "landed_files"
            ),
            notice.bucket,
        ]

    def get_contents(notice):
        latest_files = current(
            [
                file
                for file in get_bucket_files(notice)
                if file["landed_at"] <= notice.time
            ]
        )
        contents = {name: file["content"] for (_, name), file in latest_files.items()}
        if notice.source == "HOUSEHOLD_INCOME":
            return [
                contents[name]
                for name in contents
                if name.startswith(notice.fields["filename"])
            ] or [None]
        return [
            contents.get(name)
            for name in notice.files()
            if notice.source != "URGENT_CARE_FACILITIES"
        ]

    return get_contents, lambda notice: {
        file["landed_at"] for file in get_bucket_files(notice)
    }


def test_loads_notified_files(spark, location, warehouse):
    get_contents, _ = make_file_resolver(location)
    outcomes, rows_by_table = expected_loads(
        [
            (notice, get_contents(notice))
            for notice in read_valid_messages(location, "notice")
        ],
        "missing",
    )
    assert_same_rows(service.load_notified_files(spark, location, warehouse), outcomes)
    assert_history(warehouse, rows_by_table)
    assert warehouse.read(intake.REJECTED_NOTICES).count() == len(
        messages(location, "notice")
    ) - len(outcomes)


def test_failed_loads_are_retried(spark, location, warehouse):
    def simulate_load(notice):
        return expected_loads([(notice, get_contents(notice))], "missing")[0][0][3:]

    (get_contents, get_landing_times), expected, last_attempts = (
        make_file_resolver(location),
        [],
        [],
    )
    for notice in read_valid_messages(location, "notice"):
        if (first_outcome := simulate_load(notice)[0]) in ("missing", "rejected"):
            earliest_retry = notice.time + timedelta(seconds=30)
            for retry_time in sorted(
                {
                    max(ts, earliest_retry)
                    for ts in {earliest_retry, *get_landing_times(notice)}
                }
            ):
                final_outcome, n_rows = simulate_load(
                    notice := replace(notice, time=retry_time)
                )
                if final_outcome == "loaded":
                    break
            loaded_at = retry_time if final_outcome == "loaded" else None
            expected.append(
                (
                    notice.id,
                    notice.source,
                    notice.bucket,
                    first_outcome,
                    final_outcome,
                    loaded_at,
                    n_rows,
                )
            )
        last_attempts.append((notice, get_contents(notice)))
    assert_same_rows(service.retry_failed_loads(spark, location, warehouse), expected)
    assert_history(warehouse, expected_loads(last_attempts, "missing")[1])
    blocked_ids = {
        message_id
        for (message_id,) in tuples(
            warehouse.read(recovery.BLOCKING_FILES), "message_id"
        )
    }
    assert (
        {row[0] for row in expected if row[4] == "rejected"}
        <= blocked_ids
        <= {row[0] for row in expected if not row[5]}
    )


def test_backlog_is_landed_and_loaded(spark, location, warehouse):
    responses = read_successful_responses(location)
    requests = read_valid_messages(location, "request")
    initial_files = current(
        [
            *read_file_versions(location),
            *read_file_versions(location, "landed_workbooks"),
        ]
    )
    files = {key: (None, file["content"]) for key, file in initial_files.items()}
    for request in sorted(requests, key=lambda request: (request.time, request.id)):
        resolved_urls = request.winners(responses).items()
        files |= {
            (request.bucket, name): (request.id, responses[url])
            for name, url in resolved_urls
            if url
        }

    file_stats, loads = defaultdict(Counter), []
    for request in (
        request for request in requests if all(request.winners(responses).values())
    ):
        keys = [(request.bucket, name) for name in request.files()]
        if request.source == "HOUSEHOLD_INCOME":
            keys = [
                key
                for key in files
                if key[0] == request.bucket
                and key[1].startswith(request.fields["filename"])
            ]
        loads.append((request, [files[key][1] for key in keys]))
        is_loaded = expected_loads(loads[-1:], "missing")[0][0][3] == "loaded"
        for key in keys:
            n_rows = is_loaded and len(
                cached_parse(SOURCE_TARGETS[request.source][1], files[key][1])
            )
            file_stats[key].update(notices=1, loads=int(is_loaded), rows=int(n_rows))
    expected = [
        (
            *key,
            message_id,
            hashlib.sha256(content).hexdigest(),
            *itemgetter("notices", "loads", "rows")(file_stats[key]),
        )
        for key, (message_id, content) in files.items()
    ]
    assert_same_rows(
        service.serve_request_backlog(spark, location, warehouse), expected
    )
    assert_history(warehouse, expected_loads(loads, "missing")[1])


def test_rejected_requests_are_replayed_once(spark, location, warehouse):
    responses = read_successful_responses(location)
    valid_requests = read_valid_messages(location, "request")
    expected = []
    expected_notices = []
    latest_valid = {
        (msg.source, msg.bucket): msg
        for msg in sorted(valid_requests, key=lambda msg: (msg.time, msg.id))
    }
    for request in (
        request
        for request in messages(location, "request")
        if request not in valid_requests
    ):
        key, required_fields = (request.source, request.bucket), ["filename", "url"]
        if request.source == "PRIMARY_CARE_ACCESS":
            required_fields = ["fileprefix", "states", "url"]
        missing_fields = [
            name for name in required_fields if name not in request.fields
        ]
        if request.source not in SOURCE_TARGETS or request.bucket is None:
            expected.append((request.id, *key, [], None, 0, 0, 0, "unusable"))
        elif key not in latest_valid:
            expected.append(
                (request.id, *key, missing_fields, None, 0, 0, 0, "no_defaults")
            )
        else:
            request.fields |= {
                name: latest_valid[key].fields[name] for name in missing_fields
            }
            resolved_urls = list(request.winners(responses).values())
            sizes = [len(responses[url]) for url in resolved_urls if url]
            summary = (
                len(resolved_urls),
                len(sizes),
                sum(sizes),
                "announced" if all(resolved_urls) else "incomplete",
            )
            expected.append(
                (request.id, *key, missing_fields, latest_valid[key].id, *summary)
            )
            expected_notices += [(request.id, request.fields)] * all(resolved_urls)
    for _ in range(2):
        assert_same_rows(
            service.replay_refused_requests(spark, location, warehouse), expected
        )
    assert_same_rows(
        warehouse.read(fetching.NOTICES).select("message_id", "attributes"),
        expected_notices,
    )


def test_finds_file_versions_without_a_notice(spark, location):
    versions = defaultdict(list)
    referenced_keys = set()
    notified_versions = set()
    for file in (
        *read_file_versions(location),
        *read_file_versions(location, "landed_workbooks"),
    ):
        versions[file["bucket_name"], file["file_name"]].append(
            (file["landed_at"], file["file_id"])
        )
    for notice in read_valid_messages(location, "notice"):
        by_prefix = notice.source == "HOUSEHOLD_INCOME"
        for key in (key for key in versions if key[0] == notice.bucket):
            as_of_version = max(
                (version for version in versions[key] if version[0] <= notice.time),
                default=None,
            )
            if (
                (as_of_version and key[1].startswith(notice.fields["filename"]))
                if by_prefix
                else key[1] in notice.files()
            ):
                referenced_keys.add(key)
                notified_versions.add((key, as_of_version))
    expected = [
        (version[1], *key, version[0], version == max(versions[key]))
        for key in referenced_keys
        for version in versions[key]
        if (key, version) not in notified_versions
    ]
    assert expected
    assert_same_rows(upkeep.unannounced_files(spark, location), expected)


def test_preview_compares_downloads_with_landed_files(spark, location):
    responses = read_successful_responses(location)
    expected = []
    latest_files = current(
        [
            *read_file_versions(location),
            *read_file_versions(location, "landed_workbooks"),
        ]
    )
    for key, request in get_latest_requests(location).items():
        parser = SOURCE_TARGETS[request.source][1] or plain_files.facilities
        existing, incoming = latest_files.get(key, {}).get("content"), responses.get(
            request.winners(responses)[key[1]]
        )
        parsed = [
            content is not None and cached_parse(parser, content)
            for content in (existing, incoming)
        ]
        effect = {(True, False): "breaks", (False, True): "repairs"}.get(
            tuple(rows is not None for rows in parsed)
        )
        if incoming is None or existing in (None, incoming):
            effect = (
                "unreachable"
                if incoming is None
                else "new" if existing is None else "unchanged"
            )
        row_counts = (None if rows is False else len(rows or []) for rows in parsed)
        expected.append(
            (*key, request.source, effect or "changes", *row_counts, parsed[1] is None)
        )
    preview_df = upkeep.preview_downloads(spark, location)
    assert_same_rows(
        preview_df.withColumn("reject_reason", preview_df.reject_reason.isNotNull()),
        expected,
    )


def test_streams_requests_to_target_tables(spark, location, warehouse):
    responses = read_successful_responses(location)
    fetched = [
        (msg, [*map(responses.get, msg.winners(responses).values())])
        for msg in read_valid_messages(location, "request")
    ]
    outcomes, rows_by_table = expected_loads(fetched, "incomplete")
    assert_same_rows(
        streams.stream_requests_to_tables(spark, location, warehouse), outcomes
    )
    assert_history(warehouse, rows_by_table)

    expected_notices = [
        (request.id, request.fields, len(files))
        for request, files in fetched
        if None not in files
    ]
    assert_same_rows(
        streams.stream_completion_notices(spark, location, warehouse), expected_notices
    )


def test_routes_notices_to_target_tables(spark, location):
    def route(notice):
        if notice.reason or not notice.names_files():
            return notice.id, None, None, None, notice.reason or "no_file"
        file_ref = notice.fields[
            "fileprefix" if notice.source == "PRIMARY_CARE_ACCESS" else "filename"
        ]
        return (
            notice.id,
            SOURCE_TARGETS[notice.source][0],
            notice.bucket,
            file_ref,
            None,
        )

    assert_same_rows(
        streams.stream_route_notices(spark, location),
        [*map(route, messages(location, "notice"))],
    )


def test_polling_reports_outcome_per_feed(spark, location):
    def summarize_feed(content):
        rows = attempt(plain_files.cases, content)
        totals = (
            sum(row[col_index] or 0 for row in rows or []) for col_index in (4, 5)
        )
        return (
            "rejected" if rows is None else "loaded",
            len(content),
            len(rows or []),
            *totals,
        )

    responses = read_successful_responses(location)
    urls = [row["address"] for row in read_rows(location, "source_responses")]
    expected = [
        (
            url,
            *(
                summarize_feed(responses[url])
                if url in responses
                else ("failed", None, 0, 0, 0)
            ),
        )
        for url in urls
        if url.endswith("/county_cases.csv")
    ]
    assert_same_rows(service.poll_case_feeds(spark, location), expected)


def test_polling_downloads_urls_from_feed_list(spark, tmp_path):
    (tmp_path / "cases.csv").write_text(
        "," * 9 + "\n2020-10-05,Ash,Alpha,01001,7,1,,,,\n"
    )
    valid_url, missing_url = (
        (tmp_path / name).as_uri() for name in ("cases.csv", "gone.csv")
    )
    (tmp_path / "feeds.txt").write_text(f"{valid_url}\n\n{missing_url}\n{valid_url}\n")
    publishers = WebPublishers(connections=2, retry_delays=(0,), schemes=("file",))
    outcomes_df = service.poll_case_feeds(
        spark, str(tmp_path), publishers=publishers, feed_list=f"{tmp_path}/feeds.txt"
    )
    assert_same_rows(
        outcomes_df,
        [(valid_url, "loaded", 45, 1, 7, 1), (missing_url, "failed", None, 0, 0, 0)],
    )


def test_streams_county_case_files(spark, location):
    expected = []
    for file in (
        file
        for file in read_file_versions(location)
        if file["file_name"] == "county_cases.csv"
    ):
        rows = attempt(plain_files.cases, file["content"])
        summary = (
            rows is not None,
            len(rows or []),
            sum(row[4] or 0 for row in rows or []),
        )
        expected.append(
            (
                file["file_id"],
                file["bucket_name"],
                f"{file['landed_at']:%Y%m%d%H}",
                *summary,
            )
        )
    assert_same_rows(streams.stream_county_case_files(spark, location), expected)


def test_latency_uses_first_notice_within_one_hour(spark, location):
    notices, expected = defaultdict(list), []
    for notice in read_valid_messages(location, "notice"):
        notices[notice.source, notice.bucket].append(notice)
    for request in read_valid_messages(location, "request"):
        delays = [
            (notice.time - request.time, notice.id)
            for notice in notices[request.source, request.bucket]
        ]
        earliest = min(
            (
                delay
                for delay in delays
                if timedelta(0) <= delay[0] <= timedelta(hours=1)
            ),
            default=None,
        )
        match = (earliest[1], earliest[0].seconds) if earliest else (None, None)
        expected.append((request.id, request.source, request.bucket, *match))
    assert_same_rows(monitoring.stream_request_latency(spark, location), expected)


def test_reports_freshness_per_bucket_and_source(spark, location):
    publish_times = defaultdict(lambda: ([], []))
    expected = []
    for index, topic in enumerate(("request", "notice")):
        for message in read_valid_messages(location, topic):
            publish_times[message.bucket, message.source][index].append(message.time)
    now = max(row["publish_time"] for row in read_rows(location, "topic_messages"))
    for key, (request_times, notice_times) in publish_times.items():
        gaps = [
            (later - earlier) // timedelta(hours=1)
            for earlier, later in pairwise(sorted(notice_times))
        ]
        is_stale = not notice_times or now - max(notice_times) > timedelta(hours=168)
        latest_times = max(request_times, default=None), max(notice_times, default=None)
        expected.append(
            (
                *key,
                len(request_times),
                len(notice_times),
                *latest_times,
                max(gaps, default=None),
                is_stale,
            )
        )
    assert_same_rows(quality.source_freshness(spark, location), expected)


def test_requests_join_downloads_on_hashed_key(spark, small_location):
    plans = capture_physical_plans(
        spark, lambda: service.land_requested_files(spark, small_location)
    )
    first_join_keys = {
        key
        for plan in plans
        for key in re.findall(r"Left keys \[\d+\]: \[(\w+)#", plan)
    }
    assert "download_key" in first_join_keys and "candidates" not in first_join_keys
