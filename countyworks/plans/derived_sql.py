"""The derived table in DuckDB SQL, without its random ``uuid``. Here facilities are aggregated per death record."""

from countyworks.plans.measures_sql import geoid

FACILITY_RECORD = """struct_pack(
    ucf.id, ucf.name,
    geog_pt := CASE WHEN isfinite(x_26) AND y_27 BETWEEN -90 AND 90 THEN struct_pack(lon := x_26, lat := y_27) END,
    ucf.address, ucf.address2, ucf.city, ucf.state, ucf.zip, ucf.zipp4, ucf.county, ucf.fips, ucf.directions)"""

_FIELD_ORDER = "id name geog_pt.lon geog_pt.lat address address2 city state zip zipp4 county fips directions"
SORTED_FACILITIES = "list(facility ORDER BY {})".format(
    ", ".join(f"facility.{field} NULLS FIRST" for field in _FIELD_ORDER.split())
)


def _build_derived_rows_sql(
    join_key_sql: str, facility_list_sql: str, count_sql: str
) -> str:
    return f"""
WITH base AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, county_geom AS geo_county_geom, lsad_name AS geo_lsad_name,
           county_fips_code AS fips, death_counts.*
    FROM death_counts JOIN county_boundaries ON county_fips_code = {geoid("fips_code")}),
matched AS (
    SELECT row_no, {FACILITY_RECORD} AS facility FROM base LEFT JOIN care_facilities ucf ON base.fips = {join_key_sql}),
nested AS (SELECT row_no, {facility_list_sql} AS ucf_ids FROM matched GROUP BY row_no)
SELECT base.* EXCLUDE (row_no), {count_sql} AS ucf_count, ucf_ids FROM base JOIN nested USING (row_no)
"""


DERIVED_ROWS = _build_derived_rows_sql(
    geoid("ucf.fips"),
    f"coalesce({SORTED_FACILITIES} FILTER (facility.fips IS NOT NULL), [])",
    "len(ucf_ids)",
)
LEGACY_DERIVED_ROWS = _build_derived_rows_sql(
    "ucf.fips::VARCHAR",
    SORTED_FACILITIES,
    "if(ucf_ids[1].name IS NULL, 0, len(ucf_ids))",
)
