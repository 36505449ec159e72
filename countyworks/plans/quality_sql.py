"""The data quality jobs in DuckDB SQL."""

from countyworks.plans.measures_sql import WITH_MEASURES, normalize_name, geoid
from countyworks.plans.quality import RULES

COUNTY_KEY_COVERAGE = f"""
SELECT geoid, bool_or(origin = 'boundary') AS has_boundary, count(*) FILTER (origin = 'neighbor') AS neighbor_rows,
       count(*) FILTER (origin = 'population') AS population_rows, count(*) FILTER (origin = 'income') AS income_rows,
       count(*) FILTER (origin = 'physician') AS physician_rows, count(*) FILTER (origin = 'death') AS death_rows,
       count(*) FILTER (origin = 'facility') AS facility_rows, count(*) FILTER (origin = 'case') AS case_rows
FROM (
    SELECT county_fips_code AS geoid, 'boundary' AS origin FROM county_boundaries
    UNION ALL SELECT fipscounty, 'neighbor' FROM county_neighbors
    UNION ALL SELECT state_fips_code || county_fips_code, 'population' FROM population_history
    UNION ALL SELECT geoid, 'income' FROM income_history
    UNION ALL SELECT county_fips_code, 'physician' FROM physician_history
    UNION ALL SELECT {geoid("fips_code")}, 'death' FROM death_counts
    UNION ALL SELECT {geoid("fips")}, 'facility' FROM care_facilities
    UNION ALL SELECT {geoid("fips")}, 'case' FROM case_reports)
GROUP BY geoid
"""

RESOLVE_MISSING_FIPS = f"""
SELECT state_key, county_key, n_reports, count(county_fips_code) AS n_candidates,
       CASE WHEN n_candidates = 1 THEN min(county_fips_code) END AS geoid
FROM (
    SELECT coalesce({normalize_name("state")}, '') AS state_key, coalesce({normalize_name("county")}, '') AS county_key,
           count(*) AS n_reports
    FROM case_reports WHERE fips IS NULL GROUP BY 1, 2)
LEFT JOIN county_boundaries
    ON state_key = nullif({normalize_name("state_name")}, '') AND county_key = nullif({normalize_name("county_name")}, '')
GROUP BY 1, 2, 3
"""

ADJACENCY_DEFECTS = f"""{WITH_MEASURES},
listed AS (
    SELECT fipscounty, fipsneighbor, count(*) AS n_listed FROM county_neighbors
    WHERE fipscounty IS NOT NULL AND fipsneighbor IS NOT NULL GROUP BY 1, 2)
SELECT fipscounty, fipsneighbor, 'repeated' AS defect, n_listed FROM listed WHERE n_listed > 1
UNION ALL SELECT fipscounty, fipsneighbor, 'one_way', n_listed FROM listed
    ANTI JOIN listed back ON back.fipscounty = listed.fipsneighbor AND back.fipsneighbor = listed.fipscounty
UNION ALL SELECT fipscounty, fipsneighbor, 'unknown_county', n_listed FROM listed
    WHERE fipscounty NOT IN (SELECT geoid FROM counties) OR fipsneighbor NOT IN (SELECT geoid FROM counties)
UNION ALL SELECT geoid, geoid, 'no_self_edge', 0 FROM counties
    ANTI JOIN listed ON geoid = fipscounty AND geoid = fipsneighbor
"""

RECONCILE_DEATH_SOURCES = """
SELECT fips_code, data_as_of, provisional_deaths, date AS feed_date, deaths AS feed_deaths,
       provisional_deaths - deaths AS difference
FROM (
    SELECT fips_code, data_as_of, max(covid_19_deaths) AS provisional_deaths FROM death_counts
    WHERE fips_code IS NOT NULL AND data_as_of IS NOT NULL GROUP BY 1, 2)
LEFT JOIN case_reports ON fips = fips_code AND date <= data_as_of AND deaths IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY fips_code, data_as_of ORDER BY date DESC, ingestion_time DESC, deaths DESC) = 1
"""

RULE_VIOLATIONS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) AS n_rows,
           count(*) FILTER (NOT holds) AS n_broken, count(*) - count(holds) AS n_unknown
    FROM (SELECT {condition} AS holds FROM {table})"""
    for table, rules in RULES.items()
    for rule, condition in rules.items()
)
