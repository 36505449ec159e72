"""The registry jobs in DuckDB SQL, comparing all pairs of facilities in a county."""

from countyworks.plans.measures_sql import normalize_name

FACILITY_DUPLICATE_GROUPS = f"""
WITH RECURSIVE entries AS (
    SELECT id, fips, nullif({normalize_name("name")}, '') AS name, nullif({normalize_name("address")}, '') AS address
    FROM care_facilities WHERE id IS NOT NULL),
links AS (
    SELECT DISTINCT one.id AS a, other.id AS b FROM entries one JOIN entries other USING (fips)
    WHERE one.name = other.name OR one.address = other.address),
reached AS (SELECT id, id AS member FROM entries UNION SELECT id, b FROM reached JOIN links ON a = member)
SELECT id, min(member) AS group_id, count(DISTINCT member) AS group_size FROM reached GROUP BY id
"""

SIMILAR_FACILITY_NAMES = f"""
WITH named AS (
    SELECT fips, id, min({normalize_name("name")}) AS text FROM care_facilities
    WHERE length({normalize_name("name")}) >= 3 GROUP BY fips, id),
sets AS (SELECT fips, id, list_distinct([text[n:n + 2] FOR n IN range(1, length(text) - 1)]) AS grams FROM named)
SELECT fips, one.id AS id_a, other.id AS id_b,
       len(list_intersect(one.grams, other.grams)) / len(list_distinct(one.grams || other.grams)) AS similarity
FROM sets one JOIN sets other USING (fips) WHERE one.id < other.id AND similarity >= 0.7
"""
