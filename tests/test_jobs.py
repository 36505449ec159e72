"""Tests for invariants shared by all jobs and for the CLI."""

import re

import pytest
from pyspark.sql.functions import udf

from countyworks import cli
from countyworks.jobs import discover_jobs
from countyworks.operators import graphs, joins, skew
from countyworks.plans import (
    care_access,
    case_history,
    derived,
    facilities,
    geography,
    incidence,
    loads,
    quality,
)
from tests.support.compare import assert_same_rows
from tests.support.plans import UNSCALABLE_PLAN_PATTERN, capture_physical_plans
from tests.support.tables import write_dirty_copy

# These jobs return rows even on empty input: a grand total, one row per table, and one row per rule, respectively.
EMPTY_INPUT_ROW_COUNTS = {
    "approx_reporting_coverage": 1,
    "refresh_warehouse": 10,
    "rule_violations": 13,
}


@pytest.mark.parametrize("name", discover_jobs())
def test_job_runs_on_empty_tables_with_scalable_plans(spark, tables, configure, name):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    rows = []
    plans = capture_physical_plans(
        spark, lambda: rows.extend(discover_jobs()[name](spark, tables()).collect())
    )
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
    assert plans
    for plan in plans:
        assert not UNSCALABLE_PLAN_PATTERN.search(plan)
        assert (
            "BroadcastExchange" not in plan
        ), "a broadcast is forced, whatever the size"


@pytest.mark.parametrize(
    "job",
    [
        care_access.impute_physician_rates,
        case_history.compact_case_history,
        derived.deaths_with_facilities,
        facilities.similar_facility_names,
        geography.adjacency_components,
        geography.state_outlines,
        quality.source_freshness,
    ],
)
def test_large_and_skewed_input_paths_scale_and_match_default(
    spark, data_root, tmp_path, configure, monkeypatch, job
):
    location = write_dirty_copy(data_root / "sf0.001", tmp_path)
    expected = job(spark, location).drop("uuid").toArrow()
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(skew, "CROWDED_ROWS", 5)
    monkeypatch.setattr(graphs, "EDGES_PER_CHUNK", 15)
    monkeypatch.setattr(joins, "MIN_OUTPUT_BYTES_PER_TASK", 1)
    plans = capture_physical_plans(
        spark, lambda: assert_same_rows(job(spark, location).drop("uuid"), expected)
    )
    assert expected and not any(
        UNSCALABLE_PLAN_PATTERN.search(plan) or "BroadcastExchange" in plan
        for plan in plans
    )


def test_plan_check_detects_arrow_optimized_python_udfs(spark):
    (plan,) = capture_physical_plans(
        spark,
        spark.range(1).select(udf(lambda x: x, "bigint", useArrow=True)("id")).collect,
    )
    assert UNSCALABLE_PLAN_PATTERN.search(plan)


def test_scans_are_pruned_and_rank_limit_is_applied_before_shuffle(
    spark, small_location
):
    (plan,) = capture_physical_plans(
        spark, incidence.top_counties_by_incidence(spark, small_location).collect
    )
    assert (
        "ReadSchema: struct<date:date,fips:bigint,cases:bigint,ingestion_time:timestamp>"
        in plan
    )
    assert "IsNotNull(cases)" in plan
    assert "row_number(), 3, Partial" in plan


def test_file_filter_is_pushed_down_and_hour_partitions_are_pruned(
    spark, small_location
):
    def count_one_hour():
        loads.load_county_cases(spark, small_location).filter(
            "ingestion_hour = '2020102618'"
        ).count()

    plans = "".join(capture_physical_plans(spark, count_one_hour))
    assert "EqualTo(file_name,county_cases.csv)" in plans
    assert re.search(r"PartitionFilters: .*= 2020102618", plans)


def test_cli_runs_jobs(spark, small_location, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    cli.main(
        [
            "top_counties_by_incidence",
            small_location,
            "--count",
            "1",
            "--output",
            f"{tmp_path}/top",
        ]
    )
    expected = incidence.top_counties_by_incidence(spark, small_location, count=1)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/top"), expected)

    cli.main(["load_state_names", small_location, "--warehouse", f"{tmp_path}/kept"])
    assert "state_fips_code" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/kept/state_names").count() > 0


def test_cli_report_reads_from_warehouse(spark, small_location, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    cli.main(
        [
            "refresh_warehouse",
            small_location,
            "--warehouse",
            f"{tmp_path}/kept",
            "--database",
            "kept",
        ]
    )
    cli.main(
        [
            "current_population",
            f"warehouse:{tmp_path}/kept",
            "--output",
            f"{tmp_path}/people",
        ]
    )
    loaded_df = spark.sql(
        "SELECT DISTINCT state_fips_code, county_fips_code FROM kept.population_by_race"
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/people").select(loaded_df.columns), loaded_df
    )
    with pytest.raises(LookupError, match="not been written"):
        cli.main(["current_population", f"warehouse:{tmp_path}/mistyped"])
