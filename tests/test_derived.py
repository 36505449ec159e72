"""Tests for the derived table that joins death counts with care facilities."""

import uuid

import pytest

from countyworks.operators.columns import normalize_names
from countyworks.plans import derived, derived_sql, loads, steps
from countyworks.sinks.replacement import replace_table
from countyworks.sinks.warehouse import Warehouse
from countyworks.sources.files import read_csv
from countyworks.sources.tables import read_table
from tests.support.compare import assert_same_rows, records, tuples
from tests.support.tables import read_rows, run_sql


@pytest.fixture
def four_counties(tables):
    return tables(
        county_boundaries=[
            {"county_fips_code": code, "state_fips_code": code[:-3]}
            for code in ("01001", "48003", "48005", "480051")
        ],
        death_counts=[
            {"fips_code": code}
            for code in (1001, 1001, 48003, 48005, 480051, 99999, None)
        ],
        care_facilities=[
            {"id": 1, "name": "Ash Clinic", "fips": 1001, "x_26": -86.5, "y_27": 32.5},
            {
                "id": 5,
                "name": "Elm Clinic",
                "fips": 48005,
                "x_26": 31.25,
                "y_27": -94.25,
            },
            {"id": 4, "fips": 48005},
            {"id": 6, "name": "Fir Clinic", "fips": 480051},
        ],
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (derived.deaths_with_facilities, derived_sql.DERIVED_ROWS),
        (derived.deaths_with_facilities_literal, derived_sql.LEGACY_DERIVED_ROWS),
    ],
    ids=["current", "legacy"],
)
def test_rows_match_reference_sql_with_stable_unique_ids(
    spark, location, job, statement
):
    result_df = job(spark, location)
    assert_same_rows(result_df.drop("uuid"), run_sql(location, statement))
    ids = tuples(result_df, "uuid")
    assert len({uuid.UUID(row_id) for (row_id,) in ids}) == len(ids)
    assert tuples(result_df, "uuid") == ids


def test_legacy_output_has_three_known_differences(spark, four_counties):
    columns = ("fips", "ucf_count", "ucf_ids.id")
    assert tuples(derived.deaths_with_facilities(spark, four_counties), *columns) == [
        ("01001", 1, [1]),
        ("01001", 1, [1]),
        ("48003", 0, []),
        ("48005", 2, [4, 5]),
        ("480051", 1, [6]),
    ]
    assert tuples(
        derived.deaths_with_facilities_literal(spark, four_counties), *columns
    ) == [
        ("01001", 0, [None]),
        ("01001", 0, [None]),
        ("48003", 0, [None]),
        ("48005", 0, [4, 5]),
        ("480051", 1, [6]),
    ]


def test_arbitrary_death_columns_pass_through(
    spark, four_counties, warehouse, tmp_path
):
    (tmp_path / "deaths.csv").write_text(
        "Urban Code,FIPS Code,Share 0.5-4\nmetro,01001,0.25\n"
    )
    deaths_df = replace_table(
        warehouse, "deaths", normalize_names(read_csv(spark, f"{tmp_path}/deaths.csv"))
    )
    lookup_dfs = (
        read_table(spark, four_counties, name)
        for name in ("county_boundaries", "care_facilities")
    )
    (row,) = records(derived.join_deaths_and_facilities(deaths_df, *lookup_dfs))
    assert list(row.items())[3:-1] == [
        ("fips", "01001"),
        ("urban_code", "metro"),
        ("fips_code", 1001),
        ("share_0.5_4", 0.25),
        ("ucf_count", 1),
    ]


def test_table_property_is_set_and_invalid_latitudes_are_reported(
    spark, four_counties, warehouse
):
    first_ids = tuples(
        derived.deaths_with_facilities(spark, four_counties, warehouse), "uuid"
    )
    derived.deaths_with_facilities(spark, four_counties, warehouse)
    table_name = f"{warehouse.database}.pdccr_ucf_joined"
    assert ("derived-table", "yes") in tuples(
        spark.sql(f"SHOW TBLPROPERTIES {table_name}")
    )
    assert (
        len(set(tuples(spark.table(table_name), "uuid")) - set(first_ids))
        == spark.table(table_name).count()
        == 5
    )
    assert tuples(warehouse.read(derived.IMPOSSIBLE_LATITUDES), "id") == [(5,)]


def test_rebuild_uses_reloaded_tables(spark, location, warehouse, tables):
    result_df = derived.rebuild_derived_table(spark, location, warehouse)
    reloaded_location = tables(
        death_counts=records(loads.replace_death_counts(spark, location)),
        care_facilities=records(loads.replace_care_facilities(spark, location)),
        county_boundaries=read_rows(location, "county_boundaries"),
    )
    assert_same_rows(
        result_df.drop("uuid"), run_sql(reloaded_location, derived_sql.DERIVED_ROWS)
    )


def test_failed_rebuild_preserves_existing_table(
    spark, small_location, warehouse, monkeypatch
):
    original_rows = tuples(
        derived.rebuild_derived_table(spark, small_location, warehouse)
    )
    original_write = Warehouse._write

    def fail_after_derived_table(self, table, df, target):
        original_write(self, table, df, target)
        if table == derived.DEATHS_WITH_FACILITIES:
            raise OSError("storage is gone")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Warehouse, "_write", fail_after_derived_table)
        derived.rebuild_derived_table(spark, small_location, warehouse)
    assert (
        tuples(spark.table(f"{warehouse.database}.pdccr_ucf_joined")) == original_rows
    )
    rebuilt_df = derived.rebuild_derived_table(spark, small_location, warehouse)
    assert_same_rows(rebuilt_df.drop("uuid"), [row[1:] for row in original_rows])


def test_death_ids_are_unique_and_stable_after_repartition(spark, four_counties):
    deaths_df = steps.identified_deaths(spark, four_counties)
    assert len(set(tuples(deaths_df, "uuid"))) == 5
    assert tuples(deaths_df.repartition(3)) == tuples(deaths_df)
