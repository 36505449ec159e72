"""Registry of the sources a message can reference, with their files, download URLs and target tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    col,
    concat,
    concat_ws,
    inline,
    lit,
    map_from_arrays,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from countyworks.ingest import datasets
from countyworks.sources.tables import INCOME_COLUMNS, RACE_VARIABLES


@dataclass(frozen=True)
class Source:
    """A source's target ``dataset`` for notice loads, and the ``query`` string appended to its request URL."""

    dataset: datasets.Dataset | None
    query: str | None = None


def _county_query(variables) -> str:
    return f"get={','.join(variables)}&for=county:*&in=state:*"


INCOME = "HOUSEHOLD_INCOME"
PRIMARY_CARE = "PRIMARY_CARE_ACCESS"

# The source ids used in messages. Facility files are landed on request but loaded by a separate job.
SOURCES = {
    "STATE_NAMES": Source(datasets.STATE_NAMES, "get=NAME&for=state:*"),
    "COUNTY_NAMES": Source(datasets.COUNTY_NAMES, _county_query(["NAME"])),
    "POPULATION_BY_RACE": Source(
        datasets.POPULATION_BY_RACE, _county_query(RACE_VARIABLES)
    ),
    INCOME: Source(
        datasets.HOUSEHOLD_INCOME,
        _county_query(name.upper() for name in INCOME_COLUMNS),
    ),
    PRIMARY_CARE: Source(datasets.PRIMARY_CARE_ACCESS),
    "COUNTY_ADJACENCY": Source(datasets.COUNTY_ADJACENCY),
    "CDC_COVID_DEATHS": Source(datasets.COVID_DEATHS),
    "URGENT_CARE_FACILITIES": Source(None),
}

# The years for which income and poverty estimates were published.
INCOME_YEARS = (1989, 1993, *range(1995, 2019))

# File name suffixes a state's workbook may be published under, in the order they are tried.
WORKBOOK_SUFFIXES = (" Data - v1_0.xlsx", " Data - v1.xlsx")


def _lookup_by_source(values: Mapping[str, str]) -> Column:
    return try_element_at(
        map_from_arrays(lit(list(values)), lit(list(values.values()))), "source_id"
    )


def target_table() -> Column:
    """Return the target table name for each row's ``source_id``, or null if it has none."""
    return _lookup_by_source(
        {
            source_id: source.dataset.name
            for source_id, source in SOURCES.items()
            if source.dataset
        }
    )


def expand_files(messages: DataFrame) -> DataFrame:
    """Explode valid messages into one row per file, with ``file_name``, ``urls`` and ``query_string``.

    Income has one file per year, primary care has one workbook per listed state, and other sources have one file.
    """
    query = _lookup_by_source(
        {
            source_id: source.query
            for source_id, source in SOURCES.items()
            if source.query
        }
    )

    def build_file_struct(name: Column, urls: Column, query_string: Column) -> Column:
        return struct(
            name.alias("file_name"),
            urls.alias("urls"),
            query_string.alias("query_string"),
        )

    def build_yearly_file(year: Column) -> Column:
        name = concat("filename", lit("_"), year, lit(".json"))
        return build_file_struct(name, array("url"), concat(query, lit("&time="), year))

    def build_state_workbook(state: Column) -> Column:
        urls = transform(
            lit(list(WORKBOOK_SUFFIXES)),
            lambda suffix: concat("url", lit(" "), state, suffix),
        )
        return build_file_struct(
            concat("fileprefix", lit("-"), state, lit(".xlsx")), urls, query
        )

    years = lit([str(year) for year in INCOME_YEARS])
    states = array_remove(array_distinct(split("states", ",")), "")
    files = (
        when(col("source_id") == INCOME, transform(years, build_yearly_file))
        .when(col("source_id") == PRIMARY_CARE, transform(states, build_state_workbook))
        .otherwise(array(build_file_struct(col("filename"), array("url"), query)))
    )
    return messages.select("*", inline(files))


def candidate_urls() -> Column:
    """Return the URLs to try, in order, for a row of ``expand_files``."""
    return transform("urls", lambda url: concat_ws("?", url, "query_string"))
