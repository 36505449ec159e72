"""Dataset definitions: the parser and target table for each type of landed file."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    exists,
    get,
    isnull,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from countyworks.functions.numbers import row_sum
from countyworks.functions.text import MISSING_TOKENS, normalize_header, decode_utf8
from countyworks.operators.binding import bind_by_name, bind_by_position
from countyworks.operators.frames import evaluate_once
from countyworks.sinks.warehouse import WriteMode, Table
from countyworks.sources import tables
from countyworks.sources.grids import parse_csv, parse_values_json
from countyworks.sources.workbooks import parse_sheet


@dataclass(frozen=True, eq=False)
class Dataset:
    """The schema, reader and write settings for one type of landed file."""

    name: str
    columns: Mapping[str, str]
    reader: Callable[[DataFrame], DataFrame]
    is_workbook: bool = False
    mode: WriteMode = WriteMode.APPEND
    by_hour: bool = False

    def parse(self, files: DataFrame) -> DataFrame:
        """Replace each file's ``content`` with an array of typed ``rows`` or a ``reject_reason``."""
        if self.is_workbook:
            return self.reader(files)
        return self.reader(
            files.withColumn("body", decode_utf8("content")).drop("content")
        ).drop("body")

    @cached_property
    def table(self) -> Table:
        """The target table, with lineage columns for the source file and the triggering message, if any."""
        lineage_ddl = (
            "bucket_name string, file_name string, file_id bigint, message_id bigint"
        )
        schema = (
            f"{lineage_ddl}, {tables.to_ddl(self.columns)}, ingestion_time timestamp"
        )
        if self.by_hour:
            return Table(
                self.name,
                f"{schema}, ingestion_hour string",
                self.mode,
                "ingestion_hour",
            )
        return Table(self.name, schema, self.mode)

    @cached_property
    def file_log(self) -> Table:
        """The audit table recording each processed file version with its row count or reject reason."""
        return Table(
            f"{self.name}_files",
            "bucket_name string, file_name string, file_id bigint, landed_at timestamp, "
            "ingestion_time timestamp, n_rows bigint, reject_reason string",
        )


_STATE_COLUMNS = {"state_fips_code": "string", "state_name": "string"}
_COUNTY_CODES = {"state_fips_code": "string", "county_fips_code": "string"}
_COUNTY_COLUMNS = {"county_name": "string", **_COUNTY_CODES}

# Location of the county columns and the physician count, rate and ratio in the rankings workbooks.
MEASURE_SHEET = "Ranked Measure Data"
MEASURE_TITLE_ROWS = 3
PHYSICIAN_POSITIONS = (0, 1, 2, 108, 109, 110)


def _read_state_names(files: DataFrame) -> DataFrame:
    return bind_by_name(parse_values_json(files), _STATE_COLUMNS, ["state", "NAME"])


def _read_county_names(files: DataFrame) -> DataFrame:
    return bind_by_name(
        parse_values_json(files), _COUNTY_COLUMNS, ["NAME", "state", "county"]
    )


def _read_population(files: DataFrame) -> DataFrame:
    """Parse population counts and sum the four smallest groups into ``pop_other``. All counts are required."""
    count_columns = dict.fromkeys(tables.RACE_VARIABLES.values(), "bigint")
    parsed = bind_by_name(
        parse_values_json(files),
        count_columns | _COUNTY_CODES,
        [*tables.RACE_VARIABLES, "state", "county"],
    )

    def add_pop_other(row: Column) -> Column:
        return row.withField(
            "pop_other", row_sum(row[name] for name in tables.SMALL_GROUP_COUNTS)
        )

    def has_null_count(row: Column) -> Column:
        return exists(array(*(row[name] for name in tables.POPULATION_COUNTS)), isnull)

    null_count_reason = when(
        exists("rows", has_null_count), "a count is missing, or pop_other is too large"
    )
    return parsed.withColumn("rows", transform("rows", add_pop_other)).withColumn(
        "reject_reason", coalesce("reject_reason", null_count_reason)
    )


def _read_income(files: DataFrame) -> DataFrame:
    """Parse income estimates. Case-sensitive matching keeps ``STATE``/``COUNTY`` and drops the echoed ``state``/``county``."""
    source_columns = [name.upper() for name in tables.INCOME_COLUMNS]
    return bind_by_name(
        parse_values_json(files),
        tables.INCOME_COLUMNS,
        source_columns,
        allow_absent=True,
        allow_extra=True,
    )


def _read_adjacency(files: DataFrame) -> DataFrame:
    """Group each file's edges into one adjacency list per county, in file order, without exploding the file's row."""
    edge_columns = {"county": "string", "neighbor": "string"}
    edges = bind_by_name(
        parse_csv(files), edge_columns, ["fipscounty", "fipsneighbor"], allow_extra=True
    )
    indexed_edges = transform(
        "rows", lambda edge, index: struct(edge.county, index, edge.neighbor)
    )
    sorted_edges = evaluate_once(
        edges,
        _edges=sort_array(
            F.filter(indexed_edges, lambda edge: edge.county.isNotNull())
        ),
    )

    def get_county_offset(edge: Column, index: Column) -> Column:
        return when(~edge.county.eqNullSafe(get("_edges", index - 1).county), index)

    def build_adjacency_list(start: Column, next_start: Column) -> Column:
        county_edges = F.slice(
            "_edges", start + 1, coalesce(next_start, size("_edges")) - start
        )
        return struct(
            get("_edges", start).county.alias("county_geoid"),
            array_compact(county_edges.neighbor).alias("neighbor_geoids"),
        )

    adjacency_lists = zip_with(
        "_starts", F.slice("_starts", 2, array_size("_starts")), build_adjacency_list
    )
    offsets = array_compact(transform("_edges", get_county_offset))
    return (
        evaluate_once(sorted_edges, _starts=offsets)
        .withColumn("rows", adjacency_lists)
        .drop("_edges", "_starts")
    )


def _read_covid_deaths(files: DataFrame) -> DataFrame:
    grids = _with_normalized_header(parse_csv(files, MISSING_TOKENS))
    return bind_by_name(grids, tables.DEATH_COLUMNS, allow_absent=True)


def _read_provisional_deaths(files: DataFrame) -> DataFrame:
    return bind_by_name(
        _with_normalized_header(parse_csv(files)),
        tables.DEATH_COLUMNS,
        allow_extra=True,
    )


def _read_facilities(files: DataFrame) -> DataFrame:
    return bind_by_name(parse_csv(files), tables.FACILITY_COLUMNS, allow_extra=True)


def _read_physicians(workbooks: DataFrame) -> DataFrame:
    grids = parse_sheet(
        workbooks, MEASURE_SHEET, MEASURE_TITLE_ROWS, PHYSICIAN_POSITIONS
    )
    return bind_by_position(grids, tables.PHYSICIAN_COLUMNS)


def _read_cases(files: DataFrame) -> DataFrame:
    return bind_by_position(parse_csv(files), tables.CASE_COLUMNS)


def _with_normalized_header(grids: DataFrame) -> DataFrame:
    return grids.withColumn("header", transform("header", normalize_header))


STATE_NAMES = Dataset("state_names", _STATE_COLUMNS, _read_state_names)
COUNTY_NAMES = Dataset("county_names", _COUNTY_COLUMNS, _read_county_names)
POPULATION_BY_RACE = Dataset(
    "population_by_race",
    dict.fromkeys(tables.POPULATION_COUNTS, "bigint") | _COUNTY_CODES,
    _read_population,
)
HOUSEHOLD_INCOME = Dataset(
    "SAIPE_household_income_poverty_estimates", tables.INCOME_COLUMNS, _read_income
)
COUNTY_ADJACENCY = Dataset(
    "county_adjacency",
    {"county_geoid": "string", "neighbor_geoids": "array<string>"},
    _read_adjacency,
)
COVID_DEATHS = Dataset("covid_deaths", tables.DEATH_COLUMNS, _read_covid_deaths)
PRIMARY_CARE_ACCESS = Dataset(
    "primary_care_access", tables.PHYSICIAN_COLUMNS, _read_physicians, is_workbook=True
)
COUNTY_CASES = Dataset("county_cases", tables.CASE_COLUMNS, _read_cases, by_hour=True)
CARE_FACILITIES = Dataset(
    "ucf", tables.FACILITY_COLUMNS, _read_facilities, mode=WriteMode.REPLACE
)
PROVISIONAL_DEATHS = Dataset(
    "cdc_pdccr", tables.DEATH_COLUMNS, _read_provisional_deaths, mode=WriteMode.REPLACE
)
