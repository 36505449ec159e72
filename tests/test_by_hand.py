"""Test statistics on small inputs against hand-computed expected values."""

from math import sqrt

import pytest

from countyworks.plans import care_access, equity, quality, surveillance
from tests.support.compare import assert_same_rows, tuples
from tests.support.tables import at


def report(fips: int, day: int, cases: int, deaths: int = 0) -> dict:
    """Build a ``case_reports`` row. Day 0 is a Monday."""
    return {
        "fips": fips,
        "date": at(days=day).date(),
        "cases": cases,
        "deaths": deaths,
        "ingestion_time": at(),
    }


def people(fips: int, total: int, **counts: int) -> dict:
    codes = {"state_fips_code": "01", "county_fips_code": f"{fips % 1000:03d}"}
    return {**codes, "pop_total": total, "ingestion_time": at(), **counts}


def test_quality_rules_pass_at_boundary_and_fail_beyond_it(spark, tables):
    def make_row(columns: str, *values) -> dict:
        return dict(zip(columns.split(), values, strict=True))

    case_cols = (
        "cases confirmed_cases probable_cases deaths confirmed_deaths probable_deaths"
    )
    death_cols = "covid_19_deaths total_deaths non_hispanic_white non_hispanic_black non_hispanic_asian hispanic other_race"
    population_cols = "pop_total pop_his_or_lat pop_whi_only_nonhis pop_bla_only_nonhis pop_asi_only_nonhis pop_other"
    income_cols = "saemhi_lb90 saemhi_pt saemhi_ub90 saepovall_lb90 saepovall_pt saepovall_ub90 saepovu_all saepovrtall_pt"
    shares = 0.5, 0.2, 0.1, 0.15
    location = tables(
        case_reports=[
            *[make_row(case_cols, 3, 2, 1, 3, 1, 2)] * 2,
            make_row(case_cols, -1, 2, 1, 0, 1, 2),
            {},
        ],
        death_counts=[
            *[make_row(death_cols, 10, 10, *shares, 0.055)] * 2,
            make_row(death_cols, 9, 8, *shares, 0.03),
            {},
        ],
        population_history=[
            *[make_row(population_cols, 31, 1, 2, 4, 8, 16)] * 2,
            make_row(population_cols, 0, 1, 0, 0, 0, 0),
            {},
        ],
        income_history=[
            *[make_row(income_cols, 5, 5, 9, 1, 20, 20, 200, 10.5)] * 2,
            make_row(income_cols, 5, 4, 9, 1, 21, 20, 200, 11.1),
            {},
        ],
        care_facilities=[
            *[{"x_26": -180.0, "y_27": 90.0}] * 2,
            {"x_26": 30.0, "y_27": -90.5},
            {},
        ],
    )
    assert (
        tuples(
            quality.rule_violations(spark, location), "n_rows", "n_broken", "n_unknown"
        )
        == [(4, 1, 1)] * 13
    )


def test_case_fatality_ratio_uses_two_week_case_lag(spark, tables):
    reports = [report(1001, 2, 10), report(1001, 6, 60), report(1001, 20, 150, 7)]
    reports += [report(1002, 5, 40), report(1002, 14, 50, 3), report(1003, 20, 900, 90)]
    ((*values, low, high),) = tuples(
        surveillance.case_fatality_ratios(spark, tables(case_reports=reports))
    )
    assert values == ["01", at(days=14).date(), 2, 10, 200, 100, 0.05, 0.1]
    # Standard Wilson score interval for 10 out of 100.
    assert (low, high) == pytest.approx((0.0552, 0.1744), abs=1e-4)


def test_hot_spot_z_scores_for_six_counties_in_a_line(spark, tables):
    rates = dict(zip(range(1001, 1007), [300, 300, 0, 0, 0, 0]))
    location = tables(
        case_reports=[
            report(fips, day, cases)
            for fips in rates
            for day, cases in ((6, 0), (13, rates[fips]))
        ],
        population_history=[people(fips, 100_000) for fips in rates],
        county_neighbors=[
            {"fipscounty": f"0{fips}", "fipsneighbor": f"0{fips + 1}"}
            for fips in range(1001, 1006)
        ],
    )
    # The rates have mean 100 and variance 20,000, so the local mean has variance 8,000 for 2 counties and 4,000 for 3.
    scores = [sqrt(5), sqrt(2.5), 0.0, -sqrt(2.5), -sqrt(2.5), -sqrt(1.25)]
    expected = [
        (f"0{fips}", score, "hot" if fips == 1001 else "ordinary")
        for fips, score in zip(rates, scores)
    ]
    assert_same_rows(
        surveillance.case_hot_spots(spark, location).select("geoid", "z_score", "spot"),
        expected,
    )


def test_vulnerability_is_mean_percent_rank_across_indicators(spark, tables):
    estimates = {
        "01001": (60_000, 5.0),
        "01002": (40_000, 20.0),
        "01003": (30_000, 20.0),
    }
    white_population = {1001: 90, 1002: 10, 1003: 50}
    location = tables(
        income_history=[
            {
                "geoid": code,
                "year": 2018,
                "saemhi_pt": income,
                "saepovrtall_pt": poverty,
                "ingestion_time": at(),
            }
            for code, (income, poverty) in estimates.items()
        ],
        population_history=[
            people(fips, 100, pop_whi_only_nonhis=count)
            for fips, count in white_population.items()
        ],
        physician_history=[
            {
                "county_fips_code": code,
                "primary_care_physicians_rate": rate,
                "ingestion_time": at(),
            }
            for code, rate in (("01001", 20.0), ("01002", 80.0))
        ],
    )
    expected = [
        ("01001", 0.0, 0.0, 0.0, 1.0, 4, 0.25),
        ("01002", 0.5, 0.5, 1.0, 0.0, 4, 0.5),
        ("01003", 0.5, 1.0, 0.5, None, 3, 2 / 3),
    ]
    assert_same_rows(equity.county_vulnerability(spark, location), expected)


def test_facility_site_gains_along_the_equator(spark, tables):
    # A tenth of a degree is 11 km, so a site covers its own county and the adjacent one on each side.
    populations = dict(zip(range(1000, 1005), [1, 10, 100, 1000, 10_000]))
    location = tables(
        county_boundaries=[
            {
                "county_fips_code": f"0{fips}",
                "int_point_lon": fips % 10 / 10,
                "int_point_lat": 0.0,
            }
            for fips in populations
        ],
        population_history=[people(*county) for county in populations.items()],
        care_facilities=[{"id": 1, "x_26": 0.0, "y_27": 0.0}],
    )
    expected = [
        ("01001", 1, 100),
        ("01002", 2, 1100),
        ("01003", 3, 11_100),
        ("01004", 2, 11_000),
    ]
    assert_same_rows(care_access.facility_site_gains(spark, location), expected)


def test_reproduction_numbers_retain_low_count_weeks_with_wide_intervals(spark, tables):
    location = tables(case_reports=[report(1001, day, day) for day in range(28)])
    weeks = (
        surveillance.reproduction_numbers(spark, location)
        .orderBy("week_start")
        .collect()
    )
    assert [(week.new_cases, week.is_reliable) for week in weeks] == [
        (None, False),
        *[(7, False)] * 3,
    ]
    assert weeks[3].reproduction_number == pytest.approx((7 + 1) / (7 + 0.2))
    assert weeks[3].low < 0.5 and weeks[3].high > 2
