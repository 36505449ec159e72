"""DuckDB SQL equivalents of the surveillance jobs."""

from countyworks.plans.measures_sql import WITH_MEASURES, geoid
from countyworks.plans.surveillance import serial_interval_weights

REPAIRED_CASE_SERIES = f"""{WITH_MEASURES},
medians AS (
    SELECT fips, date, cases AS reported_cases,
           greatest(if(count(*) OVER three = 3, quantile_disc(cases, 0.5) OVER three, cases), 0) AS cases
    FROM county_days WINDOW three AS (PARTITION BY fips ORDER BY date ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING)),
rising AS (
    SELECT * REPLACE ((SELECT min(cases) FROM medians WHERE fips = now.fips AND date >= now.date) AS cases)
    FROM medians now),
calendar AS (
    SELECT fips, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM rising GROUP BY fips)
SELECT day.fips, day.date, CASE WHEN earlier.date = day.date THEN earlier.reported_cases END AS reported_cases,
       earlier.cases + (later.cases - earlier.cases) * (day.date - earlier.date)
           // greatest(later.date - earlier.date, 1) AS cases
FROM calendar day
ASOF JOIN rising earlier ON day.fips = earlier.fips AND day.date >= earlier.date
ASOF JOIN rising later ON day.fips = later.fips AND day.date <= later.date
"""

REPRODUCTION_NUMBERS = f"""
WITH weights (delay, weight) AS (VALUES {", ".join(map(str, serial_interval_weights().items()))}),
days AS (
    SELECT fips, date, cases - lag(cases) OVER (PARTITION BY fips ORDER BY date) AS new_cases
    FROM ({REPAIRED_CASE_SERIES})),
exposed AS (
    SELECT now.fips, now.date, sum(earlier.new_cases * weight::DOUBLE) AS pressure
    FROM days now JOIN days earlier USING (fips) JOIN weights ON now.date - earlier.date = delay
    GROUP BY ALL HAVING count(earlier.new_cases) = 14),
weeks AS (
    SELECT fips, date_trunc('week', date)::DATE AS week_start,
           if(count(new_cases) = 7, sum(new_cases), NULL)::BIGINT AS n,
           if(count(pressure) = 7, sum(pressure), NULL) AS total
    FROM days LEFT JOIN exposed USING (fips, date) GROUP BY ALL HAVING max(isodow(date)) = 7)
SELECT fips, week_start, n AS new_cases, (n + 1) / (total + 0.2) AS reproduction_number,
       reproduction_number * (1 - 1 / (9 * (n + 1)) - 1.96 / sqrt(9 * (n + 1))) ** 3 AS low,
       reproduction_number * (1 - 1 / (9 * (n + 1)) + 1.96 / sqrt(9 * (n + 1))) ** 3 AS high,
       coalesce(n >= 12 AND total > 0, false) AS is_reliable
FROM weeks
"""

CASE_FATALITY_RATIOS = f"""{WITH_MEASURES},
closing AS (
    SELECT DISTINCT ON (fips, week_start) fips, date_trunc('week', date)::DATE AS week_start, cases, deaths
    FROM counted WHERE cases >= 0 AND deaths >= 0 ORDER BY date DESC, ingestion_time DESC, cases DESC, deaths DESC),
states AS (
    SELECT left({geoid("now.fips")}, -3) AS state_fips_code, now.week_start, count(*) AS n_counties,
           sum(now.deaths)::BIGINT AS deaths, sum(now.cases)::BIGINT AS cases, sum(old.cases)::BIGINT AS earlier_cases
    FROM closing now JOIN closing old ON now.fips = old.fips AND now.week_start = old.week_start + 14
    GROUP BY 1, 2 HAVING earlier_cases > 0),
ratios AS (
    SELECT *, least(deaths / earlier_cases, 1) AS p, 1.96 ** 2 / earlier_cases AS q,
           sqrt(q * p * (1 - p) + q * q / 4) AS margin
    FROM states)
SELECT * EXCLUDE (p, q, margin), deaths / nullif(cases, 0) AS crude_ratio, p AS fatality_ratio,
       (p + q / 2 - margin) / (1 + q) AS low, (p + q / 2 + margin) / (1 + q) AS high
FROM ratios
"""

CASE_HOT_SPOTS = f"""{WITH_MEASURES},
rates AS (
    SELECT geoid, date - 6 AS week_start, 1e5 * new_cases_7d / population AS rate
    FROM weekly_rises WHERE isodow(date) = 7),
overall AS (SELECT week_start, count(*) AS n, avg(rate) AS mean, stddev_pop(rate) AS deviation FROM rates GROUP BY 1),
areas AS (SELECT * FROM neighbors UNION SELECT geoid, geoid FROM rates),
scores AS (
    SELECT own.geoid, own.week_start, own.rate AS per_100k, count(*) AS n_counties, avg(other.rate) AS area_per_100k,
           sum(other.rate - mean) / nullif(deviation * sqrt(n_counties * (n - n_counties) / nullif(n - 1, 0)), 0)
               AS z_score
    FROM rates own JOIN overall USING (week_start) JOIN areas ON a = own.geoid
    JOIN rates other ON other.geoid = b AND other.week_start = own.week_start
    GROUP BY 1, 2, 3, n, deviation)
SELECT *, CASE WHEN z_score >= 1.96 THEN 'hot' WHEN z_score <= -1.96 THEN 'cold' ELSE 'ordinary' END AS spot FROM scores
"""
