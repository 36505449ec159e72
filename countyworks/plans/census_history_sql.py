"""DuckDB SQL reference queries for the population and income history jobs."""

from countyworks.plans.measures_sql import WITH_MEASURES
from countyworks.sources.tables import POPULATION_COUNTS

_COUNTS = ", ".join(POPULATION_COUNTS)

CURRENT_POPULATION = f"""{WITH_MEASURES}
SELECT state_fips_code, county_fips_code, geoid, {_COUNTS}, ingestion_time,
       (SELECT count(*) FROM population_loads loads WHERE loads.geoid = latest.geoid) AS n_loads
FROM latest_population latest
"""

POPULATION_VALIDITY_RANGES = f"""{WITH_MEASURES},
changes AS (
    SELECT *, [{_COUNTS}] IS DISTINCT FROM lag([{_COUNTS}]) OVER (PARTITION BY geoid ORDER BY ingestion_time) AS changed
    FROM population_loads),
numbered AS (
    SELECT *, (count_if(changed) OVER (PARTITION BY geoid ORDER BY ingestion_time))::INTEGER AS version_no FROM changes)
SELECT geoid, version_no, {_COUNTS}, min(ingestion_time) AS valid_from,
       lead(min(ingestion_time)) OVER (PARTITION BY geoid ORDER BY version_no) AS valid_to, count(*) AS n_loads
FROM numbered GROUP BY geoid, version_no, {_COUNTS}
"""

INCOME_REVISIONS = f"""{WITH_MEASURES},
estimates AS (
    SELECT geoid, year, unnest(['saemhi_pt', 'saepovall_pt', 'saepovrtall_pt']) AS measure, ingestion_time,
           unnest([saemhi_pt::DOUBLE, saepovall_pt::DOUBLE, saepovrtall_pt]) AS new_value
    FROM income_loads)
SELECT geoid, year, measure, ingestion_time,
       lag(ingestion_time) OVER loads AS previous_time, lag(new_value) OVER loads AS old_value, new_value
FROM estimates WINDOW loads AS (PARTITION BY geoid, year, measure ORDER BY ingestion_time)
QUALIFY previous_time IS NOT NULL AND old_value IS DISTINCT FROM new_value
"""

INCOME_TRENDS = f"""{WITH_MEASURES}
SELECT geoid, count(*) AS n_years, min(year) AS first_year, max(year) AS last_year,
       arg_min(saemhi_pt, year) AS first_income, arg_max(saemhi_pt, year) AS last_income,
       CASE WHEN count(*) > 1 THEN regr_slope(saemhi_pt, year) END AS income_slope,
       avg(saepovrtall_pt) AS mean_poverty_rate, count(*) FILTER (saepovrtall_pt >= 20) AS high_poverty_years
FROM latest_income WHERE saemhi_pt IS NOT NULL AND saepovrtall_pt IS NOT NULL GROUP BY geoid
"""

SIGNIFICANT_INCOME_CHANGES = f"""{WITH_MEASURES},
kept AS (SELECT * FROM latest_income WHERE saemhi_pt IS NOT NULL AND saemhi_moe IS NOT NULL)
SELECT now.geoid, now.year, earlier.year AS previous_year, now.saemhi_pt - earlier.saemhi_pt AS income_change,
       sqrt(now.saemhi_moe ** 2 + earlier.saemhi_moe ** 2) AS margin,
       CASE WHEN income_change > margin THEN 'up' WHEN income_change < -margin THEN 'down' ELSE 'flat' END AS direction
FROM kept now ASOF JOIN kept earlier ON now.geoid = earlier.geoid AND now.year > earlier.year
"""
