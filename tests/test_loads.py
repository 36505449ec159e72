"""Check file ingestion against plain Python reference parsers run on the same files."""

from collections import defaultdict

import pytest

from countyworks.ingest import datasets
from countyworks.plans import (
    care_access,
    census_history,
    derived,
    incidence,
    loads,
    steps,
    upkeep,
)
from countyworks.sources.tables import INCOME_COLUMNS
from tests.support import plain_files
from tests.support.compare import assert_same_rows, records, tuples
from tests.support.plain_files import attempt, current, read_file_versions
from tests.support.tables import read_rows


def parse_versions(location, file_name, parser):
    return [
        (file, attempt(parser, file["content"]))
        for file in read_file_versions(location)
        if file["file_name"] == file_name
    ]


def assert_log_lists_rejects(warehouse, dataset, parsed):
    log_df = warehouse.read(dataset.file_log).selectExpr(
        "file_id", "n_rows", "reject_reason IS NOT NULL"
    )
    assert_same_rows(
        log_df,
        [(file["file_id"], len(rows or []), rows is None) for file, rows in parsed],
    )


def income_loads(location) -> list[tuple]:
    parsed_by_bucket = defaultdict(list)
    for (bucket, name), file in current(read_file_versions(location)).items():
        if name.startswith("SAIPE"):
            parsed_by_bucket[bucket].append(
                (file, attempt(plain_files.income, file["content"]))
            )
    return [
        (
            bucket,
            file["file_id"],
            *row,
            max(bucket_file["landed_at"] for bucket_file, _ in parsed),
        )
        for bucket, parsed in parsed_by_bucket.items()
        if all(rows is not None for _, rows in parsed)
        for file, rows in parsed
        for row in rows
    ]


@pytest.mark.parametrize(
    ("job", "dataset", "file_name", "read"),
    [
        (
            loads.load_state_names,
            datasets.STATE_NAMES,
            "state_names.json",
            plain_files.state_names,
        ),
        (
            loads.load_county_names,
            datasets.COUNTY_NAMES,
            "county_names.json",
            plain_files.county_names,
        ),
        (
            loads.load_population_by_race,
            datasets.POPULATION_BY_RACE,
            "population_by_race.json",
            plain_files.population,
        ),
        (
            loads.load_county_adjacency,
            datasets.COUNTY_ADJACENCY,
            "county_adjacency.csv",
            plain_files.adjacency,
        ),
        (
            loads.load_covid_deaths,
            datasets.COVID_DEATHS,
            "covid_deaths.csv",
            plain_files.covid_deaths,
        ),
    ],
)
def test_each_version_is_appended_or_logged_as_rejected(
    spark, location, warehouse, job, dataset, file_name, read
):
    parsed = parse_versions(location, file_name, read)
    expected = [
        (file["file_id"], *row, file["landed_at"])
        for file, rows in parsed
        for row in rows or []
    ]
    assert_same_rows(job(spark, location, warehouse), expected)
    assert_log_lists_rejects(warehouse, dataset, parsed)


def test_cases_are_appended_by_hour(spark, location, warehouse):
    parsed = parse_versions(location, "county_cases.csv", plain_files.cases)
    expected = [
        (file["file_id"], *row, f"{file['landed_at']:%Y%m%d%H}")
        for file, rows in parsed
        for row in rows or []
    ]
    assert_same_rows(loads.load_county_cases(spark, location, warehouse), expected)
    assert_log_lists_rejects(warehouse, datasets.COUNTY_CASES, parsed)


def test_workbooks_are_appended(spark, location, warehouse):
    files = [
        file
        for file in read_file_versions(location, "landed_workbooks")
        if file["file_name"].startswith("primary-care-")
    ]
    parsed = [
        (file, attempt(plain_files.physicians, file["content"])) for file in files
    ]
    expected = [
        (file["file_id"], *row, file["landed_at"])
        for file, rows in parsed
        for row in rows or []
    ]
    assert_same_rows(
        loads.load_primary_care_access(spark, location, warehouse), expected
    )
    assert_log_lists_rejects(warehouse, datasets.PRIMARY_CARE_ACCESS, parsed)


def test_income_is_loaded_as_one_batch_per_bucket(spark, location):
    assert_same_rows(
        loads.load_household_income(spark, location), income_loads(location)
    )


@pytest.mark.parametrize(
    ("job", "dataset", "file_name", "read"),
    [
        (
            loads.replace_care_facilities,
            datasets.CARE_FACILITIES,
            "Urgent_Care_Facilities.csv",
            plain_files.facilities,
        ),
        (
            loads.replace_death_counts,
            datasets.PROVISIONAL_DEATHS,
            "covid_19_pdccr.csv",
            plain_files.provisional_deaths,
        ),
    ],
)
def test_latest_valid_version_overwrites_bucket_rows(
    spark, location, warehouse, job, dataset, file_name, read
):
    parsed = parse_versions(location, file_name, read)
    latest_by_bucket = {
        file["bucket_name"]: (file["file_id"], rows)
        for file, rows in parsed
        if rows is not None
    }
    expected = [
        (bucket, file_id, *row)
        for bucket, (file_id, rows) in latest_by_bucket.items()
        for row in rows
    ]
    assert_same_rows(job(spark, location, warehouse), expected)
    assert_log_lists_rejects(warehouse, dataset, parsed)


def test_income_merge_is_idempotent(spark, location, warehouse):
    def get_latest_estimates(rows):
        def get_estimates(row):
            values = (row[name] for name in census_history.POINT_ESTIMATES)
            return tuple(
                value if value is not None and abs(value) < float("inf") else None
                for value in values
            )

        def sort_key(row):
            return row["ingestion_time"], [
                (value is not None, value) for value in get_estimates(row)
            ]

        valid_rows = (
            row for row in rows if row["geoid"] is not None and row["year"] is not None
        )
        return {
            (row["geoid"], row["year"]): get_estimates(row)
            for row in sorted(valid_rows, key=sort_key)
        }

    def get_merge_action(key):
        if key in old and key in new:
            return "unchanged" if old[key] == new[key] else "updated"
        return "kept" if key in old else "inserted"

    old = get_latest_estimates(read_rows(location, "income_history"))
    new = get_latest_estimates(
        dict(zip([*INCOME_COLUMNS, "ingestion_time"], row[2:]))
        for row in income_loads(location)
    )
    first_df = census_history.merge_landed_income(spark, location, warehouse)
    assert_same_rows(
        first_df,
        [(*key, *values, get_merge_action(key)) for key, values in (old | new).items()],
    )

    second_df = census_history.merge_landed_income(spark, location, warehouse)
    assert_same_rows(second_df.drop("merge_action"), first_df.drop("merge_action"))
    assert set(tuples(second_df, "merge_action")) <= {("kept",), ("unchanged",)}


def test_reports_run_on_the_refreshed_warehouse(
    spark, small_location, warehouse, tables
):
    summary = tuples(upkeep.refresh_warehouse(spark, small_location, warehouse))
    assert tuples(upkeep.refresh_warehouse(spark, small_location, warehouse)) == summary
    for name, _, _, n_rows, _ in summary:
        assert spark.table(f"{warehouse.database}.{name}").count() == n_rows > 0

    parsed = parse_versions(
        small_location, "county_adjacency.csv", plain_files.adjacency
    )
    adjacency = [row for _, rows in parsed for row in rows or []]
    n_rejected = sum(rows is None for _, rows in parsed)
    assert (
        "county_adjacency",
        len(parsed),
        n_rejected,
        len(adjacency),
        parsed[-1][0]["landed_at"],
    ) in summary

    def read_dataset(dataset):
        return records(warehouse.read(dataset.table))

    file_location = tables(
        population_history=read_dataset(datasets.POPULATION_BY_RACE),
        income_history=read_dataset(datasets.HOUSEHOLD_INCOME),
        physician_history=read_dataset(datasets.PRIMARY_CARE_ACCESS),
        case_reports=read_dataset(datasets.COUNTY_CASES),
        care_facilities=read_dataset(datasets.CARE_FACILITIES),
        death_counts=read_dataset(datasets.PROVISIONAL_DEATHS),
        county_neighbors=[
            {"fipscounty": a, "fipsneighbor": b}
            for a, neighbors in dict(adjacency).items()
            for b in neighbors
        ],
        county_boundaries=read_rows(small_location, "county_boundaries"),
    )
    for report in (
        care_access.county_profile,
        incidence.neighbor_case_rates,
        derived.deaths_with_facilities,
    ):
        actual_df, expected_df = (
            report(spark, source).drop("uuid")
            for source in (f"catalog:{warehouse.database}", file_location)
        )
        assert not expected_df.isEmpty()
        assert_same_rows(actual_df, expected_df)


def assert_skipped_files_recorded(warehouse, table, parsed):
    skipped = [(file["file_id"],) for file, rows in parsed if rows is None]
    assert_same_rows(warehouse.read(table).select("file_id"), skipped)


def test_measure_sheet_steps(spark, location, warehouse):
    workbooks = read_file_versions(location, "landed_workbooks")
    sheets = [
        (file, attempt(plain_files.measure_rows, file["content"])) for file in workbooks
    ]
    rows = [
        (file["file_id"], row_index, cells)
        for file, sheet in sheets
        for row_index, cells in enumerate(sheet or [])
    ]
    dense_rows = [
        (*key, [cells.get(column) for column in range(max(cells) + 1)])
        for *key, cells in rows
    ]
    assert_same_rows(
        steps.measure_sheet_records(spark, location, warehouse), dense_rows
    )
    assert_skipped_files_recorded(warehouse, steps.UNREADABLE_MEASURE_SHEETS, sheets)
    selected_cells = [
        (file_id, *map(cells.get, (0, 1, 2, 108, 109, 110)))
        for file_id, _, cells in rows
    ]
    assert_same_rows(steps.physician_cells(spark, location), selected_cells)


def test_column_steps_on_source_files(spark, location, warehouse):
    def assert_records(result_df, grids, rename):
        expected = [
            {"file_id": file["file_id"], **dict(zip(map(rename, grid[0]), record))}
            for file, grid in grids
            if grid
            for record in grid[1]
        ]
        assert {name for record in expected for name in record} - {None} <= set(
            result_df.columns
        )
        assert_same_rows(
            result_df,
            [tuple(map(record.get, result_df.columns)) for record in expected],
        )

    death_grids = [
        (
            file,
            (
                grid
                if grid and len({*map(plain_files.normalized, grid[0])}) == len(grid[0])
                else None
            ),
        )
        for file, grid in parse_versions(
            location, "covid_deaths.csv", plain_files.csv_grid
        )
    ]
    assert_records(
        steps.death_records(spark, location, warehouse),
        death_grids,
        plain_files.normalized,
    )
    assert_skipped_files_recorded(warehouse, steps.MALFORMED_DEATH_FILES, death_grids)

    files = [
        file
        for file in read_file_versions(location)
        if file["file_name"].startswith("SAIPE")
    ]
    income_df = steps.income_records(spark, location)
    query_param_columns = {"state", "county", "time"}
    assert query_param_columns.isdisjoint(income_df.columns)
    income_grids = [
        (file, attempt(plain_files.json_grid, file["content"])) for file in files
    ]
    assert_records(
        income_df,
        income_grids,
        lambda name: None if name in query_param_columns else name,
    )

    parsed_population = parse_versions(
        location, "population_by_race.json", plain_files.population
    )
    counts = [
        (file["file_id"], *row[10:], *row[:9])
        for file, rows in parsed_population
        for row in rows or []
    ]
    assert_same_rows(steps.population_counts(spark, location, warehouse), counts)
    assert_skipped_files_recorded(
        warehouse, steps.REJECTED_POPULATION_FILES, parsed_population
    )


def test_facility_registry_steps(spark, location):
    registries = parse_versions(
        location, loads.FACILITY_FILE_NAME, plain_files.facilities
    )
    parsed = [(file["file_id"], rows) for file, rows in registries]
    names = [(file_id, rows[0][1] if rows else None) for file_id, rows in parsed]
    assert_same_rows(
        steps.first_facility_names(spark, location).drop("reject_reason"), names
    )
    row_counts = [None if rows is None else len(rows) for _, rows in parsed]
    expected = [
        (file_id, n_rows, 0 if name is None else n_rows)
        for (file_id, name), n_rows in zip(names, row_counts)
    ]
    assert_same_rows(
        steps.legacy_facility_counts(spark, location).drop("reject_reason"), expected
    )


def test_income_steps(spark, location, warehouse):
    files = [
        file
        for file in read_file_versions(location)
        if file["file_name"].startswith("SAIPE")
    ]
    landed_rows = [
        (*row, file["landed_at"], file["file_id"])
        for file in files
        for row in attempt(plain_files.income, file["content"]) or []
    ]
    columns = [*INCOME_COLUMNS, "ingestion_time"]
    history_rows = [
        (*(row[name] for name in columns), None)
        for row in read_rows(location, "income_history")
    ]
    assert_same_rows(
        steps.all_income_estimates(spark, location, warehouse),
        landed_rows + history_rows,
    )
    parsed = [(file, attempt(plain_files.income, file["content"])) for file in files]
    assert_skipped_files_recorded(warehouse, steps.REJECTED_INCOME_FILES, parsed)

    grids = filter(
        None, (attempt(plain_files.json_grid, file["content"]) for file in files)
    )
    raw_records = [dict(zip(header, row)) for header, rows in grids for row in rows]
    raw_columns = (
        [record.get(name.upper()) for record in raw_records] for name in INCOME_COLUMNS
    )
    typed_columns = [plain_files.infer_column(column)[1] for column in raw_columns]
    assert_same_rows(
        steps.archive_income_files(spark, location).drop("ingestion_time"),
        list(zip(*typed_columns)),
    )
