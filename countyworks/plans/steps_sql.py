"""DuckDB SQL equivalents of the individual pipeline steps."""

from countyworks.plans.derived_sql import FACILITY_RECORD, SORTED_FACILITIES
from countyworks.plans.measures_sql import WITH_MEASURES, geoid
from countyworks.sources.tables import SMALL_GROUP_COUNTS

_INGESTION_TIME_EXPR = "(SELECT max(landed_at) FROM landed_files) AS ingestion_time"

EDGE_CODES = "SELECT fipscounty, fipsneighbor FROM county_neighbors"
EDGES_BY_GEOID = "SELECT * RENAME (fipscounty AS county_geoid, fipsneighbor AS neighbor_geoid) FROM county_neighbors"
NEIGHBOR_LISTS = """
SELECT fipscounty AS county_geoid,
       coalesce(list(fipsneighbor ORDER BY place) FILTER (fipsneighbor IS NOT NULL), []) AS neighbor_geoids
FROM (SELECT *, row_number() OVER () AS place FROM county_neighbors) WHERE fipscounty IS NOT NULL GROUP BY 1
"""
OTHER_POPULATION_SUMS = f"""
SELECT state_fips_code || county_fips_code AS geoid, ingestion_time, pop_other,
       {" + ".join(SMALL_GROUP_COUNTS)} AS sum_of_parts
FROM population_history
"""

STAMPED_DEATHS = f"""
SELECT *, strftime(make_timestamp(epoch_us(ingestion_time)), '%Y%m%d%H') AS ingestion_hour
FROM (SELECT *, {_INGESTION_TIME_EXPR} FROM death_counts)
"""
ARCHIVE_DEATHS_BY_HOUR = STAMPED_DEATHS
ARCHIVE_FACILITIES = f"SELECT *, {_INGESTION_TIME_EXPR} FROM care_facilities"
ARCHIVE_NEIGHBOR_LISTS = f"SELECT *, {_INGESTION_TIME_EXPR} FROM ({NEIGHBOR_LISTS})"

CASE_REPORT_GEOIDS = f"SELECT fips, count(*) AS n_reports, {geoid('fips')} AS geoid FROM case_reports GROUP BY fips"
KEYED_DEATHS = f"SELECT {geoid('fips_code')} AS geoid, *, left(geoid, -3) AS state_fips_code FROM death_counts"
DEATHS_IN_KNOWN_COUNTIES = f"""
SELECT deaths.*, lsad_name FROM ({KEYED_DEATHS}) deaths JOIN county_boundaries ON geoid = county_fips_code
"""
DEATHS_WITH_FACILITY_COUNTS = f"""{WITH_MEASURES}
SELECT * REPLACE (coalesce(n_facilities, 0) AS n_facilities)
FROM ({DEATHS_IN_KNOWN_COUNTIES}) LEFT JOIN facility_counts USING (geoid)
"""
LATEST_RELEASE_DEATHS = f"""
SELECT geoid, data_as_of, * EXCLUDE (geoid, data_as_of) FROM ({DEATHS_IN_KNOWN_COUNTIES})
QUALIFY data_as_of = max(data_as_of) OVER (PARTITION BY geoid)
"""
STORE_STATE_DEATH_TOTALS = f"""
SELECT state_fips_code, data_as_of, count(covid_19_deaths) AS n_counties, sum(covid_19_deaths)::BIGINT AS deaths
FROM (
    SELECT DISTINCT ON (geoid, data_as_of) * FROM ({DEATHS_IN_KNOWN_COUNTIES}) ORDER BY covid_19_deaths DESC NULLS LAST)
GROUP BY 1, 2
"""

FACILITY_POINTS = f"SELECT id, x_26, y_27, ({FACILITY_RECORD}).geog_pt AS geog_pt FROM care_facilities ucf"
FACILITY_RECORDS = f"SELECT {geoid('fips')} AS geoid, {FACILITY_RECORD} AS facility FROM care_facilities ucf"
FACILITIES_BY_COUNTY = f"""
SELECT geoid, {SORTED_FACILITIES} AS ucf_ids FROM ({FACILITY_RECORDS}) WHERE geoid IS NOT NULL GROUP BY geoid
"""
LEGACY_FACILITY_MATCHES = """
SELECT county_fips_code AS geoid, id, name
FROM county_boundaries LEFT JOIN care_facilities ON county_fips_code = fips::VARCHAR
"""
