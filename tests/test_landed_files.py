"""Test the file audits against Python reference code, using sample files and synthetic malformed files."""

import json
import random
import re
from collections import Counter, defaultdict
from datetime import datetime, time, timezone

import pytest

from countyworks.ingest import undeclared
from countyworks.plans import landed_files, loads
from tests.support import plain_files
from tests.support.compare import assert_same_rows
from tests.support.plain_files import (
    attempt,
    csv_grid,
    current,
    infer_type,
    json_grid,
    read_file_versions,
)
from tests.support.plain_messages import YEARS
from tests.support.tables import at, read_rows, write_tables

# Synthetic test data: fragments for generating fuzzed files, and edge cases for type inference.
CSV_FRAGMENTS = [
    *("a", "B c", "b-c", ",", ",", '"', '""', '"x,\ny"'),
    *("\n", "\n", "\r\n", "\r", " ", "é", "1", "NA", "\ufeff"),
]
JSON_CORRUPTIONS = [
    "",
    "",
    "",
    "",
    " ",
    "\n",
    "x",
    "]",
    "[",
    ",",
    "1",
    "'",
    '"',
    "\\",
    "\\u00e9",
    "\t",
    "null,",
    "\ufeff",
]
EDGE_VALUES = [
    *(
        "0",
        "-0",
        "007",
        "+1",
        " 1",
        "1 ",
        "1\n",
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808",
    ),
    *(
        "1.5",
        "1.",
        ".5",
        "-1.5e-3",
        "1E+3",
        "1e",
        "1f",
        "Infinity",
        "１",
        "TRUE",
        "false",
        "yes",
        "",
        "NaN",
        "nan",
    ),
    *(
        "2020-02-29",
        "2021-02-29",
        "2020-1-1",
        "2020-01-01 00:00",
        "0000-01-01",
        "2020-10-05 01:02:03.5 UTC",
    ),
    *(
        "2020-10-05T01:02:03Z",
        "2020-10-05 01:02:03",
        "2020-02-30 01:02:03",
        "2020-10-05 25:00:00",
        "n/a",
        "+-1",
        ".",
    ),
]


@pytest.fixture(scope="module")
def location(location, tmp_path_factory):
    """Extend the base location's files with several hundred small, randomly corrupted files."""
    rng, bodies = random.Random(3), []
    for _ in range(400):
        bodies.append(
            ("fuzz.csv", "".join(rng.choices(CSV_FRAGMENTS, k=rng.randint(0, 8))))
        )
        n_columns = rng.randint(0, 2)
        text = json.dumps(
            [
                rng.choices(["a", "A", "b", None, 'q"'], k=n_columns)
                for _ in range(rng.randint(0, 3))
            ]
        )
        offset = rng.randint(0, len(text))
        bodies.append(
            ("fuzz.json", text[:offset] + rng.choice(JSON_CORRUPTIONS) + text[offset:])
        )
    names = [f"c{index}" for index in range(len(EDGE_VALUES))]
    bodies.append(
        (
            "edges.csv",
            ",".join(names) + "\n" + ",".join(f'"{value}"' for value in EDGE_VALUES),
        )
    )
    bodies.append(("SAIPE_1989.json", json.dumps([names, EDGE_VALUES])))
    bodies += [
        ("SAIPE_1993.json", '[["alone"]]'),
        ("notes.txt", "a"),
        ("UPPER.CSV", "a\n1"),
    ]
    bodies.append(
        ("long.csv", 'a,b\n"' + 'x""\n' * 100_000 + '",1\n' + '"y",2\n' * 50_000)
    )
    bodies.append(
        ("long.json", json.dumps([["a"], ['x"' * 100_000], *[["y"]] * 20_000]))
    )
    fuzzed = [
        {
            "file_id": -index,
            "bucket_name": "fuzz",
            "file_name": name,
            "landed_at": at(index // 4),
            "body": body,
        }
        for index, (name, body) in enumerate(bodies, 1)
    ]
    files = {
        table: read_rows(location, table)
        for table in ("landed_files", "landed_workbooks")
    }
    return write_tables(
        tmp_path_factory.mktemp("fuzzed"),
        files | {"landed_files": files["landed_files"] + fuzzed},
    )


def reference_grid(file):
    readers = {"json": json_grid, "csv": csv_grid}
    reader = readers.get(file["file_name"].rpartition(".")[2])
    return reader and attempt(reader, file["content"])


def test_json_cells_and_malformed_files(spark, location, warehouse):
    grids = {
        file["file_id"]: reference_grid(file)
        for file in read_file_versions(location)
        if file["file_name"].endswith(".json")
    }
    expected = [
        (file_id, row_no, name, value)
        for file_id, grid in grids.items()
        if grid
        for row_no, record in enumerate(grid[1], 1)
        for name, value in zip(grid[0], record)
    ]
    assert_same_rows(
        landed_files.scan_values_json(spark, location, warehouse), expected
    )
    malformed_df = warehouse.read(landed_files.MALFORMED_JSON_FILES).select("file_id")
    assert_same_rows(
        malformed_df, [(file_id,) for file_id, grid in grids.items() if not grid]
    )


def test_workbook_cells_and_unreadable_files(spark, location, warehouse):
    files = read_file_versions(location, "landed_workbooks")
    workbooks = {
        file["file_id"]: attempt(plain_files.workbook_cells, file["content"])
        for file in files
    }
    expected = [
        (file_id, sheet, *cell)
        for file_id, book in workbooks.items()
        for sheet in book or {}
        for cell in book[sheet]
    ]
    assert_same_rows(
        landed_files.scan_workbook_cells(spark, location, warehouse), expected
    )
    unreadable_df = warehouse.read(landed_files.UNREADABLE_WORKBOOKS).select("file_id")
    assert_same_rows(
        unreadable_df,
        [(file_id,) for file_id, book in workbooks.items() if book is None],
    )


def test_audit_landed_files(spark, location):
    def audit_file(file):
        if not file["body"] or file["body"][0] == "<":
            return "html" if file["body"] else "empty", len(file["content"]), None, None
        if not (grid := reference_grid(file)):
            status = (
                "malformed"
                if file["file_name"].endswith((".json", ".csv"))
                else "unknown_format"
            )
            return status, len(file["content"]), None, None
        return (
            "ok" if grid[1] else "header_only",
            len(file["content"]),
            len(grid[0]),
            len(grid[1]),
        )

    files = read_file_versions(location)
    current_ids = {file["file_id"] for file in current(files).values()}
    expected = [
        (file["file_id"], *audit_file(file), file["file_id"] in current_ids)
        for file in files
    ]
    assert_same_rows(landed_files.audit_landed_files(spark, location), expected)


def test_header_drift(spark, location):
    def intersect(columns, other_columns):
        return [name for name in dict.fromkeys(columns) if name in other_columns]

    last_seen, expected = {}, []
    for file in read_file_versions(location):
        if not file["body"].startswith("<") and (grid := reference_grid(file)):
            key = (file["bucket_name"], file["file_name"])
            new = grid[0]
            previous_id, old = last_seen.get(key, (None, new))
            if old != new:
                changes = (
                    sorted({*new} - {*old}),
                    sorted({*old} - {*new}),
                    intersect(old, new) != intersect(new, old),
                )
                expected.append((file["file_id"], previous_id, *key, *changes))
            last_seen[key] = file["file_id"], new
    assert_same_rows(landed_files.header_drift(spark, location), expected)


def test_detects_row_count_drops(spark, location):
    last_seen, expected = {}, []
    for file in read_file_versions(location):
        if not file["body"].startswith("<") and (grid := reference_grid(file)):
            key = (file["bucket_name"], file["file_name"])
            n_rows = len(grid[1])
            previous_id, previous_n_rows = last_seen.get(key, (None, 0))
            if previous_n_rows and 10 * n_rows <= 9 * previous_n_rows:
                expected.append(
                    (file["file_id"], previous_id, *key, n_rows, previous_n_rows)
                )
            last_seen[key] = file["file_id"], n_rows
    assert_same_rows(landed_files.shrunken_files(spark, location), expected)


def test_infer_csv_schemas(spark, location):
    expected = []
    for file in read_file_versions(location):
        if file["file_name"].endswith(".csv") and (
            grid := attempt(csv_grid, file["content"], plain_files.NULL_TOKENS)
        ):
            names = [plain_files.normalized(raw_name) for raw_name in grid[0]]
            for index, (raw_name, name) in enumerate(zip(grid[0], names)):
                values = [
                    record[index] for record in grid[1] if record[index] is not None
                ]
                dtype = (
                    "string"
                    if raw_name in ("fipscounty", "fipsneighbor")
                    else infer_type(values)
                )
                n_missing = len(grid[1]) - len(values)
                expected.append(
                    (
                        file["file_id"],
                        index,
                        raw_name,
                        name,
                        names.count(name) > 1,
                        dtype,
                        n_missing,
                    )
                )
    assert_same_rows(landed_files.infer_csv_schemas(spark, location), expected)


def test_infer_income_types(spark, location):
    columns, n_rows = defaultdict(list), Counter()
    for (bucket, name), file in current(read_file_versions(location)).items():
        if name.startswith("SAIPE") and (grid := attempt(json_grid, file["content"])):
            n_rows[bucket] += len(grid[1])
            for index, column in enumerate(grid[0]):
                columns[bucket, column] += [
                    record[index] for record in grid[1] if record[index] is not None
                ]

    def get_dtype(values):
        has_leading_zero = any(
            len(value) > 1 and value.isdigit() and value[0] == "0" for value in values
        )
        return "string" if has_leading_zero else infer_type(values)

    expected = [
        (*key, get_dtype(values), len(values), n_rows[key[0]] - len(values))
        for key, values in columns.items()
    ]
    assert_same_rows(landed_files.infer_income_types(spark, location), expected)


def test_load_undeclared_files(spark, location, warehouse):
    rows_by_table = defaultdict(list)
    skipped = []
    expected = []
    for file in read_file_versions(location):
        header, records = reference_grid(file) or ([], [])
        if not records or len(set(header) - {""}) < len(header):
            skipped.append((file["file_id"],))
            continue
        metadata = {"ingestion_time": f"{file['landed_at']:%Y-%m-%d %H:%M:%S.%f} UTC"}
        table = re.sub(r"(_\d{4})?\.\w+$", "", file["file_name"])
        rows_by_table[table] += [
            dict(zip(header, record)) | metadata for record in records
        ]
    for table, rows in rows_by_table.items():
        for column in {name for row in rows for name in row}:
            non_null_values = [
                row[column]
                for row in rows
                if row.get(column) not in plain_files.EXTENDED_NULL_TOKENS
            ]
            dtype, values = plain_files.infer_column(non_null_values)
            values = (
                [datetime.combine(value, time(), timezone.utc) for value in values]
                if dtype == "date"
                else values
            )
            numeric_range = (
                (float(min(values)), float(max(values)))
                if dtype in ("bigint", "double")
                else (None, None)
            )
            time_range = (
                (min(values), max(values))
                if dtype in ("date", "timestamp")
                else (None, None)
            )
            expected.append(
                (
                    table,
                    column,
                    dtype,
                    len(values),
                    len(rows) - len(values),
                    *numeric_range,
                    *time_range,
                )
            )
    assert_same_rows(loads.load_undeclared_files(spark, location, warehouse), expected)
    assert_same_rows(
        warehouse.read(undeclared.SKIPPED_FILES).select("file_id"), skipped
    )


def test_facility_changes(spark, location):
    last_seen, expected = {}, []
    for file in (
        file
        for file in read_file_versions(location)
        if file["file_name"] == "Urgent_Care_Facilities.csv"
    ):
        if (
            new := attempt(plain_files.facility_descriptions, file["content"])
        ) is not None:
            previous_id, old = last_seen.get(file["bucket_name"], (None, new))
            for facility in (
                facility
                for facility in old | new
                if old.get(facility) != new.get(facility)
            ):
                change = (
                    "opened"
                    if facility not in old
                    else "closed" if facility not in new else "edited"
                )
                expected.append(
                    (
                        file["bucket_name"],
                        file["file_id"],
                        previous_id,
                        facility,
                        change,
                    )
                )
            last_seen[file["bucket_name"]] = file["file_id"], new
    assert_same_rows(landed_files.facility_file_changes(spark, location), expected)


def test_missing_income_years(spark, location):
    files = current(read_file_versions(location))
    expected = []
    for bucket in {bucket for bucket, _ in files}:
        for year in YEARS:
            if not (file := files.get((bucket, f"SAIPE_{year}.json"))):
                expected.append((bucket, year, "absent", None))
            elif not (grid := reference_grid(file)) or not grid[1]:
                expected.append(
                    (bucket, year, "no_rows" if grid else "malformed", file["file_id"])
                )
    assert_same_rows(landed_files.missing_income_years(spark, location), expected)
