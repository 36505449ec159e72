"""DuckDB SQL reference queries for the care access jobs. Distances use a cross join of counties and facilities."""

from countyworks.plans.measures_sql import WITH_MEASURES, geoid

COUNTY_PROFILE = f"""{WITH_MEASURES},
income AS (SELECT * FROM latest_income QUALIFY year = max(year) OVER (PARTITION BY geoid)),
peaks AS (SELECT {geoid("fips")} AS geoid, max(cases) AS cases FROM case_reports GROUP BY 1)
SELECT geoid, state_name, lsad_name, population, saemhi_pt AS median_income, saepovrtall_pt AS poverty_rate,
       physician_rate, coalesce(n_facilities, 0) AS n_facilities,
       (SELECT count(DISTINCT fipsneighbor) FROM county_neighbors
        WHERE fipscounty = counties.geoid AND fipsneighbor <> fipscounty) AS n_neighbors,
       deaths AS covid_deaths, cases, 1e5 * deaths / population AS deaths_per_100k
FROM counties LEFT JOIN populations USING (geoid) LEFT JOIN income USING (geoid) LEFT JOIN physician_rates USING (geoid)
LEFT JOIN facility_counts USING (geoid) LEFT JOIN county_deaths USING (geoid) LEFT JOIN peaks USING (geoid)
"""

PHYSICIAN_SHORTAGE = """
WITH latest AS (
    SELECT county_fips_code AS geoid, primary_care_physicians_ratio AS ratio_text,
           replace(trim(ratio_text, ' '), ',', '') AS plain,
           CASE WHEN plain SIMILAR TO '[0-9]{1,15}:[0-9]{1,15}' THEN string_split(plain, ':')::BIGINT[] END AS sides
    FROM physician_history WHERE county_fips_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY geoid ORDER BY ingestion_time DESC, ratio_text DESC NULLS LAST) = 1)
SELECT geoid, ratio_text, sides[1] / nullif(sides[2], 0) AS people_per_physician,
       CASE WHEN sides IS NULL THEN 'unknown' WHEN sides[2] = 0 THEN 'none'
            WHEN people_per_physician >= 3500 THEN 'shortage' ELSE 'adequate' END AS access_level
FROM latest
"""

NEIGHBORHOOD_CARE_ACCESS = f"""{WITH_MEASURES},
areas AS (SELECT a, b AS geoid FROM neighbors SEMI JOIN counties ON a = geoid UNION SELECT geoid, geoid FROM counties)
SELECT a AS geoid, count(*) AS n_counties, coalesce(max(n_facilities) FILTER (a = areas.geoid), 0) AS own_facilities,
       coalesce(sum(n_facilities), 0)::BIGINT AS area_facilities,
       coalesce(sum(population), 0)::BIGINT AS area_population,
       1e5 * area_facilities / nullif(area_population, 0) AS per_100k
FROM areas LEFT JOIN facility_counts USING (geoid) LEFT JOIN populations USING (geoid) GROUP BY a
"""

_DISTANCE_KM = """
2 * 6371 * asin(sqrt(least(sin((y - lat) / 2) ** 2 + cos(lat) * cos(y) * sin((x - lon) / 2) ** 2, 1)))
"""

_DISTANCES = f"""
sites AS (
    SELECT id, radians(x_26) AS x, radians(y_27) AS y FROM care_facilities
    WHERE id IS NOT NULL AND x_26 BETWEEN -180 AND 180 AND y_27 BETWEEN -90 AND 90
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY x_26, y_27) = 1),
centers AS (
    SELECT geoid, radians(int_point_lon) AS lon, radians(int_point_lat) AS lat FROM counties
    WHERE int_point_lon BETWEEN -180 AND 180 AND int_point_lat BETWEEN -90 AND 90),
distances AS (SELECT geoid, id, {_DISTANCE_KM} AS distance_km FROM centers, sites)
"""

NEAREST_FACILITIES = f"""{WITH_MEASURES}, {_DISTANCES},
nearest AS (
    SELECT *, row_number() OVER (PARTITION BY geoid ORDER BY distance_km, id) AS place
    FROM distances WHERE distance_km <= 50 QUALIFY place <= 3)
SELECT geoid, coalesce(place, 0)::INTEGER AS place, id AS facility_id, distance_km
FROM counties LEFT JOIN nearest USING (geoid)
"""

CATCHMENT_ACCESS = f"""{WITH_MEASURES}, {_DISTANCES},
reached AS (
    SELECT geoid, sum(population) OVER (PARTITION BY id) AS demand
    FROM distances JOIN populations USING (geoid) WHERE distance_km <= 30)
SELECT geoid, population, count(demand) AS n_facilities, coalesce(sum(1e5 / demand), 0) AS access_per_100k
FROM centers JOIN populations USING (geoid) LEFT JOIN reached USING (geoid) GROUP BY 1, 2
"""

FACILITY_SITE_GAINS = f"""{WITH_MEASURES}, {_DISTANCES},
unserved AS (
    SELECT lon AS x, lat AS y, population FROM centers JOIN populations USING (geoid)
    WHERE geoid NOT IN (SELECT geoid FROM distances WHERE distance_km <= 15))
SELECT geoid, count(*) AS counties_gained, sum(population)::BIGINT AS people_gained
FROM centers, unserved WHERE {_DISTANCE_KM} <= 15 GROUP BY geoid
"""
