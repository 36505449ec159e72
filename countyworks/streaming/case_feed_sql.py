"""DuckDB SQL batch queries that reproduce the final tables of the case feed streams."""

from countyworks.plans.measures_sql import WITH_MEASURES, geoid, utc_day

STREAM_LATEST_COUNTY_COUNTS = f"""{WITH_MEASURES}
SELECT fips, date, cases, deaths, ingestion_time, max(cases) OVER (PARTITION BY fips) AS peak_cases FROM counted
QUALIFY row_number() OVER (
    PARTITION BY fips ORDER BY date DESC, ingestion_time DESC, cases DESC, deaths DESC NULLS LAST) = 1
"""

STREAM_CASE_RATE_ALERTS = f"""{WITH_MEASURES}
SELECT fips, alert_level, ingestion_time AS alerted_at, date, cases, population
FROM counted JOIN populations ON geoid = {geoid("fips")}
JOIN (VALUES (1000), (2000), (4000)) levels(alert_level) ON 100000 * cases >= alert_level * population
QUALIFY row_number() OVER (PARTITION BY fips, alert_level ORDER BY ingestion_time, date, cases DESC) = 1
"""

STREAM_FEED_HEALTH = f"""
SELECT to_timestamp((epoch_us(ingestion_time) // 21600000000 - steps_back) * 21600) AS window_start, state,
       count(*) AS n_rows, count(*) FILTER (fips IS NULL OR date IS NULL) AS n_keyless,
       count(*) FILTER (date < {utc_day("ingestion_time")}) AS n_late,
       count(*) FILTER (cases <> confirmed_cases + probable_cases) AS n_inconsistent
FROM case_reports, range(4) slides(steps_back) GROUP BY 1, 2
"""
