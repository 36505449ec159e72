"""Shared measures in DuckDB SQL, defined as common table expressions (CTEs) to prepend to other queries."""


def geoid(fips_expr: str) -> str:
    return f"lpad({fips_expr}::VARCHAR, greatest(5, length({fips_expr}::VARCHAR))::INTEGER, '0')"


def finite_or_null(value_expr: str) -> str:
    return f"(CASE WHEN isfinite({value_expr}) THEN {value_expr} END)"


def utc_day(timestamp_expr: str) -> str:
    return f"make_timestamp(epoch_us({timestamp_expr}))::DATE"


def normalize_name(name_expr: str) -> str:
    return f"regexp_replace(trim(lower({name_expr}), ' '), ' +', ' ', 'g')"


WITH_MEASURES = f"""
WITH RECURSIVE
counted AS (SELECT * FROM case_reports WHERE fips IS NOT NULL AND date IS NOT NULL AND cases IS NOT NULL),
county_days AS (
    SELECT fips, {geoid("fips")} AS geoid, date, cases FROM counted
    QUALIFY row_number() OVER (PARTITION BY fips, date ORDER BY ingestion_time DESC, cases DESC) = 1),
population_loads AS (SELECT DISTINCT state_fips_code || county_fips_code AS geoid, * FROM population_history),
latest_population AS (
    SELECT * FROM population_loads QUALIFY ingestion_time = max(ingestion_time) OVER (PARTITION BY geoid)),
populations AS (SELECT geoid, state_fips_code, pop_total AS population FROM latest_population WHERE pop_total > 0),
populated_days AS (SELECT * FROM county_days JOIN populations USING (geoid)),
weekly_rises AS (
    SELECT now.*, now.cases - earlier.cases AS new_cases_7d
    FROM populated_days now JOIN county_days earlier ON now.fips = earlier.fips AND now.date = earlier.date + 7),
income_loads AS (SELECT DISTINCT * REPLACE ({finite_or_null("saepovrtall_pt")} AS saepovrtall_pt) FROM income_history),
latest_income AS (
    SELECT * FROM income_loads QUALIFY ingestion_time = max(ingestion_time) OVER (PARTITION BY geoid, year)),
physician_rates AS (
    SELECT county_fips_code AS geoid, {finite_or_null("primary_care_physicians_rate")} AS physician_rate FROM physician_history
    QUALIFY row_number() OVER (PARTITION BY geoid ORDER BY ingestion_time DESC, physician_rate DESC NULLS LAST) = 1),
county_deaths AS (SELECT {geoid("fips_code")} AS geoid, max(covid_19_deaths) AS deaths FROM death_counts GROUP BY 1),
facility_counts AS (
    SELECT {geoid("fips")} AS geoid, count(DISTINCT id) AS n_facilities FROM care_facilities GROUP BY 1),
counties AS (SELECT county_fips_code AS geoid, * FROM county_boundaries),
neighbors AS (
    SELECT fipscounty AS a, fipsneighbor AS b FROM county_neighbors WHERE fipscounty <> fipsneighbor
    UNION SELECT fipsneighbor, fipscounty FROM county_neighbors WHERE fipscounty <> fipsneighbor)
"""
