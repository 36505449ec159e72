"""The exact feed summaries in DuckDB SQL."""

from countyworks.plans.measures_sql import WITH_MEASURES, utc_day

FREQUENT_REPORT_KEYS = f"""
SELECT {utc_day("ingestion_time")} AS ingestion_day, fips,
       (sum(count(*)) OVER (PARTITION BY ingestion_day))::BIGINT AS day_rows, count(*) AS estimated_rows
FROM case_reports WHERE fips IS NOT NULL GROUP BY 1, 2 QUALIFY 100 * estimated_rows >= day_rows
"""

STRATIFIED_REPORT_SAMPLE = f"""{WITH_MEASURES}
SELECT left(geoid, -3) AS state_fips_code, fips, date, cases, sha256(geoid || '|' || date) AS draw,
       count(*) OVER (PARTITION BY state_fips_code) AS n_county_days
FROM county_days QUALIFY row_number() OVER (PARTITION BY state_fips_code ORDER BY draw) <= 20
"""
