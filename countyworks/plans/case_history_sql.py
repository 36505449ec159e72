"""DuckDB SQL reference queries for the case history jobs."""

from countyworks.plans.measures_sql import WITH_MEASURES, geoid, utc_day

APPEND_REQUIRED_COLUMNS = """
SELECT ingestion_time, count(*) AS n_rows,
       count(*) FILTER (date IS NULL OR county IS NULL OR state IS NULL OR cases IS NULL) AS n_bad_rows,
       if(count(date) < n_rows, ['date'], []) || if(count(county) < n_rows, ['county'], [])
           || if(count(state) < n_rows, ['state'], []) || if(count(cases) < n_rows, ['cases'], []) AS null_columns,
       n_bad_rows = 0 AS appended
FROM case_reports GROUP BY ingestion_time
"""

UPSERT_DAILY_CASES = """
SELECT fips, date, cases, deaths,
       min(ingestion_time) OVER (PARTITION BY fips, date) AS first_seen_at, ingestion_time AS updated_at
FROM case_reports WHERE fips IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY fips, date ORDER BY ingestion_time DESC, cases DESC NULLS LAST, deaths DESC NULLS LAST) = 1
"""

COMPACT_CASE_HISTORY = """
WITH reports AS (
    SELECT * FROM case_reports WHERE fips IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY fips, date, ingestion_time ORDER BY cases DESC NULLS LAST, deaths DESC NULLS LAST) = 1),
kept AS (
    SELECT *, row_number() OVER loads AS report_no, count(*) OVER (PARTITION BY fips, date) AS n_reports
    FROM reports WINDOW loads AS (PARTITION BY fips, date ORDER BY ingestion_time)
    QUALIFY report_no = 1 OR cases IS DISTINCT FROM lag(cases) OVER loads
        OR deaths IS DISTINCT FROM lag(deaths) OVER loads)
SELECT fips, date, ingestion_time, cases, deaths,
       coalesce(lead(report_no) OVER (PARTITION BY fips, date ORDER BY report_no), n_reports + 1) - report_no - 1
           AS n_confirmations
FROM kept
"""

CASES_AS_KNOWN_AT = f"""{WITH_MEASURES},
cutoffs AS (SELECT DATE '2020-08-10' + 7 * week::INTEGER AS cutoff_date FROM range(12) weeks(week)),
known AS (
    SELECT * FROM cutoffs JOIN counted ON {utc_day("ingestion_time")} < cutoff_date
    QUALIFY row_number() OVER (PARTITION BY cutoff_date, fips ORDER BY date DESC, ingestion_time DESC, cases DESC) = 1)
SELECT cutoff_date, fips, date AS latest_date, known.cases AS known_cases, county_days.cases AS final_cases
FROM known JOIN county_days USING (fips, date)
"""

CASE_REPORT_REVISIONS = f"""{WITH_MEASURES},
reports AS (
    SELECT fips, date, ingestion_time,
           max(cases) - lag(max(cases)) OVER (PARTITION BY fips, date ORDER BY ingestion_time) AS change
    FROM counted GROUP BY fips, date, ingestion_time)
SELECT left({geoid("fips")}, -3) AS state_fips_code, ({utc_day("ingestion_time")} - date)::INTEGER AS lag_days,
       count(*) AS n_reports, count(*) - count(change) AS n_first, count(*) FILTER (change > 0) AS n_raised,
       count(*) FILTER (change < 0) AS n_lowered, coalesce(sum(change), 0)::BIGINT AS net_change
FROM reports GROUP BY 1, 2
"""
