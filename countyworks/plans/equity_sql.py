"""The equity jobs in DuckDB SQL."""

from countyworks.plans.measures_sql import WITH_MEASURES, finite_or_null, geoid

_GROUP_DEATHS = f"""
releases AS (
    SELECT {geoid("fips_code")} AS geoid, data_as_of, max(covid_19_deaths) AS deaths,
           [max({finite_or_null("non_hispanic_white")}), max({finite_or_null("non_hispanic_black")}),
            max({finite_or_null("non_hispanic_asian")}), max({finite_or_null("hispanic")}), max({finite_or_null("other_race")})] AS shares
    FROM death_counts WHERE indicator = 'covid deaths' AND fips_code IS NOT NULL AND data_as_of IS NOT NULL
    GROUP BY 1, 2),
group_deaths AS (
    SELECT geoid, state_fips_code, data_as_of, deaths, pop_total, unnest(shares) AS death_share,
           unnest(['white', 'black', 'asian', 'hispanic', 'other']) AS race_group,
           unnest([pop_whi_only_nonhis, pop_bla_only_nonhis, pop_asi_only_nonhis, pop_his_or_lat, pop_other]) AS people
    FROM releases LEFT JOIN latest_population USING (geoid))
"""

DEATH_DISPARITIES_BY_RACE = f"""{WITH_MEASURES}, {_GROUP_DEATHS}
SELECT geoid, data_as_of, race_group, death_share,
       CASE WHEN people >= 0 AND pop_total > 0 THEN people / pop_total END AS population_share,
       death_share / nullif(population_share, 0) AS disparity
FROM group_deaths
"""

STATE_DEATH_RATES_BY_RACE = f"""{WITH_MEASURES}, {_GROUP_DEATHS},
rates AS (
    SELECT state_fips_code, data_as_of, race_group, count(*) AS n_counties,
           sum(death_share * deaths) AS estimated_deaths, sum(people)::BIGINT AS population,
           1e5 * estimated_deaths / population AS per_100k
    FROM group_deaths WHERE deaths IS NOT NULL AND death_share IS NOT NULL AND people > 0 GROUP BY 1, 2, 3)
SELECT rates.*, rates.per_100k / nullif(white.per_100k, 0) AS rate_ratio
FROM rates LEFT JOIN (FROM rates WHERE race_group = 'white') white USING (state_fips_code, data_as_of)
"""

MORTALITY_BY_POVERTY_DECILE = f"""{WITH_MEASURES},
poverty AS (
    SELECT geoid, first(saepovrtall_pt ORDER BY year DESC, ingestion_time DESC) AS rate
    FROM income_loads WHERE saepovrtall_pt IS NOT NULL GROUP BY geoid),
ranked AS (
    SELECT *, (1 + 10 * (row_number() OVER (ORDER BY rate, geoid) - 1) // count(*) OVER ())::INTEGER AS decile
    FROM poverty JOIN populations USING (geoid) JOIN county_deaths USING (geoid) LEFT JOIN facility_counts USING (geoid)
    WHERE deaths IS NOT NULL)
SELECT *, 1e5 * deaths / population AS deaths_per_100k, 1e5 * n_facilities / population AS facilities_per_100k
FROM (
    SELECT decile, count(*) AS n_counties, min(rate) AS min_poverty, max(rate) AS max_poverty,
           sum(population)::BIGINT AS population, sum(deaths)::BIGINT AS deaths,
           coalesce(sum(n_facilities), 0)::BIGINT AS n_facilities
    FROM ranked GROUP BY decile)
"""

STATE_SEGREGATION = f"""{WITH_MEASURES},
groups AS (
    SELECT state_fips_code, pop_whi_only_nonhis AS white, unnest(['black', 'asian', 'hispanic', 'other']) AS race_group,
           unnest([pop_bla_only_nonhis, pop_asi_only_nonhis, pop_his_or_lat, pop_other]) AS people
    FROM latest_population),
gaps AS (
    SELECT *, people / nullif(sum(people) OVER state, 0) - white / nullif(sum(white) OVER state, 0) AS gap
    FROM groups WHERE people >= 0 AND white >= 0 WINDOW state AS (PARTITION BY state_fips_code, race_group))
SELECT state_fips_code, race_group, count(*) AS n_counties, sum(people)::BIGINT AS group_population,
       sum(white)::BIGINT AS white_population, sum(abs(gap)) / 2 AS dissimilarity
FROM gaps GROUP BY 1, 2
"""

COUNTY_VULNERABILITY = f"""{WITH_MEASURES},
income AS (
    SELECT DISTINCT ON (geoid) * FROM income_loads WHERE saemhi_pt IS NOT NULL AND saepovrtall_pt IS NOT NULL
    ORDER BY year DESC, ingestion_time DESC),
means AS (
    SELECT geoid, percent_rank() OVER (ORDER BY saepovrtall_pt) AS poverty_rank,
           percent_rank() OVER (ORDER BY saemhi_pt DESC) AS income_rank
    FROM income),
minorities AS (
    SELECT geoid, percent_rank() OVER (ORDER BY pop_whi_only_nonhis / pop_total DESC) AS minority_rank
    FROM latest_population WHERE pop_total > 0 AND pop_whi_only_nonhis >= 0),
care AS (
    SELECT geoid, percent_rank() OVER (ORDER BY physician_rate DESC) AS physician_rank
    FROM physician_rates WHERE geoid IS NOT NULL AND physician_rate IS NOT NULL)
SELECT * EXCLUDE (ranks), list_count(ranks) AS n_measures, list_avg(ranks) AS vulnerability
FROM (
    SELECT *, [poverty_rank, income_rank, minority_rank, physician_rank] AS ranks
    FROM means FULL JOIN minorities USING (geoid) FULL JOIN care USING (geoid))
"""
