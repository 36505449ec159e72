"""Test that jobs return the same rows whether files are read from a landing folder or from tables."""

import os

import pytest

from countyworks.plans import landed_files, loads, service, upkeep
from countyworks.sources.landing import read_landing_folder
from tests.support.compare import assert_same_rows, records
from tests.support.plain_files import current, read_file_versions
from tests.support.tables import read_rows, write_tables


@pytest.fixture(scope="module")
def landing(small_location, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("landing")
    files = [
        *read_file_versions(small_location),
        *read_file_versions(small_location, "landed_workbooks"),
    ]
    for (bucket, name), file in current(files).items():
        path = folder / bucket / name
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(file["content"])
        os.utime(path, (file["landed_at"].timestamp(),) * 2)
    return str(folder)


@pytest.fixture(scope="module")
def archived(spark, landing, small_location, tmp_path_factory) -> str:
    files = records(read_landing_folder(spark, landing))
    workbooks = [file for file in files if file["file_name"].endswith(".xlsx")]
    rows_by_table = {
        "landed_files": [
            {**file, "body": file["content"].decode()}
            for file in files
            if file not in workbooks
        ],
        "landed_workbooks": workbooks,
        **{
            table: read_rows(small_location, table)
            for table in ("topic_messages", "source_responses")
        },
    }
    return write_tables(tmp_path_factory.mktemp("archived"), rows_by_table)


@pytest.mark.parametrize(
    "job",
    [
        loads.load_county_adjacency,
        loads.load_household_income,
        loads.load_primary_care_access,
        loads.load_undeclared_files,
        loads.replace_death_counts,
        landed_files.audit_landed_files,
        landed_files.header_drift,
        landed_files.infer_csv_schemas,
        landed_files.infer_income_types,
        landed_files.missing_income_years,
        landed_files.scan_values_json,
        landed_files.scan_workbook_cells,
        landed_files.unchanged_downloads,
    ],
)
def test_file_jobs(spark, landing, archived, job):
    assert_same_rows(job(spark, f"landing:{landing}"), job(spark, archived))


@pytest.mark.parametrize("job", [service.load_notified_files, upkeep.preview_downloads])
def test_message_jobs(spark, landing, archived, job):
    assert_same_rows(
        job(spark, archived, files_location=f"landing:{landing}"), job(spark, archived)
    )
