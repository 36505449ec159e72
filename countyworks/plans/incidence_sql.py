"""DuckDB SQL implementations of the incidence jobs."""

from countyworks.plans.measures_sql import WITH_MEASURES, utc_day

_FILLED_DAYS = """
calendar AS (
    SELECT fips, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM county_days GROUP BY fips),
filled_days AS (
    SELECT calendar.*, geoid, cases, known.date < calendar.date AS is_filled
    FROM calendar ASOF JOIN county_days known ON calendar.fips = known.fips AND calendar.date >= known.date)
"""

DAILY_NEW_CASES = f"""{WITH_MEASURES}, {_FILLED_DAYS}
SELECT fips, date, cases, is_filled, new_cases,
       CASE WHEN count(new_cases) OVER week = 7 THEN avg(new_cases) OVER week END AS mean_7d
FROM (SELECT *, cases - lag(cases) OVER (PARTITION BY fips ORDER BY date) AS new_cases FROM filled_days)
WINDOW week AS (PARTITION BY fips ORDER BY date ROWS 6 PRECEDING)
"""

WEEKLY_INCIDENCE = f"""{WITH_MEASURES},
weeks AS (
    SELECT fips, geoid, date_trunc('week', date)::DATE AS week_start, arg_max(cases, date) AS closing_cases
    FROM county_days GROUP BY ALL)
SELECT now.fips, now.week_start, now.closing_cases, now.closing_cases - earlier.closing_cases AS new_cases,
       CASE WHEN pop_total > 0 THEN pop_total END AS population, 1e5 * new_cases / population AS per_100k
FROM weeks now
LEFT JOIN weeks earlier ON now.fips = earlier.fips AND now.week_start = earlier.week_start + 7
LEFT JOIN population_loads loads ON loads.geoid = now.geoid AND {utc_day("ingestion_time")} < now.week_start + 7
QUALIFY row_number() OVER (PARTITION BY now.fips, now.week_start ORDER BY ingestion_time DESC) = 1
"""

STATE_CASE_ROLLUP = f"""{WITH_MEASURES}
SELECT geo_level, date, state_fips_code, count(*) AS n_counties, sum(cases)::BIGINT AS cases,
       sum(population)::BIGINT AS population, 1e5 * sum(cases) / sum(population) AS cases_per_100k
FROM (
    SELECT 'state' AS geo_level, date, state_fips_code, cases, population FROM populated_days
    UNION ALL SELECT 'nation', date, NULL, cases, population FROM populated_days)
GROUP BY 1, 2, 3
"""

TOP_COUNTIES_BY_INCIDENCE = f"""{WITH_MEASURES}
SELECT date, state_fips_code,
       (row_number() OVER (PARTITION BY date, state_fips_code ORDER BY per_100k DESC, fips))::INTEGER AS place,
       fips, new_cases_7d, per_100k
FROM (SELECT *, 1e5 * new_cases_7d / population AS per_100k FROM weekly_rises) QUALIFY place <= 3
"""

SURGE_EPISODES = f"""{WITH_MEASURES}, {_FILLED_DAYS},
incidences AS (
    SELECT fips, date, 1e5 * (cases - lag(cases, 7) OVER (PARTITION BY fips ORDER BY date)) / population AS incidence
    FROM filled_days JOIN populations USING (geoid)),
stretches AS (
    SELECT *, count(*) FILTER (incidence < 250) OVER (PARTITION BY fips ORDER BY date) AS n_calm_days FROM incidences)
SELECT fips, min(date) AS start_date, max(date) AS end_date, count(*)::INTEGER AS n_days,
       max(incidence) AS peak_per_100k, first(date ORDER BY incidence DESC, date) AS peak_date
FROM stretches WHERE incidence >= 250 GROUP BY fips, n_calm_days
"""

NEIGHBOR_CASE_RATES = f"""{WITH_MEASURES}
SELECT own.geoid, own.date, 1e5 * own.cases / own.population AS own_per_100k, count(other.geoid) AS n_neighbors,
       1e5 * sum(other.cases) / sum(other.population) AS neighbor_per_100k
FROM populated_days own
LEFT JOIN neighbors ON a = own.geoid
LEFT JOIN populated_days other ON other.geoid = b AND other.date = own.date
GROUP BY 1, 2, 3
"""

CASE_RATE_AUTOCORRELATION = f"""{WITH_MEASURES},
deviations AS (
    SELECT geoid, date, cases / population AS rate, rate - avg(rate) OVER (PARTITION BY date) AS z FROM populated_days),
spread AS (
    SELECT date, count(*) AS n_counties, CASE WHEN count(DISTINCT rate) > 1 THEN avg(z * z) END AS variance
    FROM deviations GROUP BY date),
pairs AS (
    SELECT one.date, count(*) AS n_pairs, avg(one.z * other.z) AS product
    FROM neighbors JOIN deviations one ON one.geoid = a
    JOIN deviations other ON other.geoid = b AND other.date = one.date
    WHERE a < b GROUP BY 1)
SELECT date, n_counties, coalesce(n_pairs, 0) AS n_pairs, product / variance AS morans_i
FROM spread LEFT JOIN pairs USING (date)
"""
