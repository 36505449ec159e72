"""Measures shared by all reports, each reducing a raw table to one row per county or county-day.

The raw tables contain every load, including duplicates and corrections, and may be heavily skewed toward one county.
All of these reductions use partial aggregation before the shuffle. Their output has at most one row per county and
date, so the size of downstream per-county window partitions is bounded by the number of dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    count_distinct,
    expr,
    greatest,
    least,
    struct,
)

from countyworks.functions.dates import week_start, weekday
from countyworks.functions.keys import format_geoid
from countyworks.functions.numbers import finite_or_null
from countyworks.operators.grouping import max_row_per_key
from countyworks.operators.weeks import WEEKDAYS, week_over_week_diff, explode_days
from countyworks.sources.tables import read_table

# Minimum 7-day new cases per 100,000 people for incidence to be classified as high.
HIGH_INCIDENCE_THRESHOLD = 250


def read_counties(spark: SparkSession, location: str) -> DataFrame:
    """Read the county boundary table, keyed by ``geoid``."""
    return read_table(spark, location, "county_boundaries").withColumnRenamed(
        "county_fips_code", "geoid"
    )


def read_county_points(spark: SparkSession, location: str) -> DataFrame:
    """Read each county's ``geoid`` and the ``lon`` and ``lat`` of its internal point."""
    return (
        read_counties(spark, location)
        .select("geoid", "int_point_lon", "int_point_lat")
        .toDF("geoid", "lon", "lat")
    )


def filter_complete_reports(reports: DataFrame) -> DataFrame:
    """Keep case reports with a non-null county, date and case count."""
    return reports.filter("fips IS NOT NULL AND date IS NOT NULL AND cases IS NOT NULL")


def county_days(spark: SparkSession, location: str) -> DataFrame:
    """Return the latest reported cumulative ``cases`` per ``fips`` and ``date``, breaking ties by highest count."""
    reports = filter_complete_reports(read_table(spark, location, "case_reports"))
    return max_row_per_key(reports, ["fips", "date"], ["ingestion_time", "cases"]).drop(
        "ingestion_time"
    )


def county_weeks_with_population(spark: SparkSession, location: str) -> DataFrame:
    """Return the ``county_days`` counts as one array per county-week, inner-joined to ``read_populations``."""
    reports = filter_complete_reports(
        read_table(spark, location, "case_reports")
    ).select(
        "fips",
        week_start("date").alias("week_start"),
        weekday("date").alias("weekday"),
        struct("ingestion_time", "cases").alias("report"),
    )
    daily_counts = (
        expr(f"max(report) FILTER (WHERE weekday = {day})")["cases"] for day in WEEKDAYS
    )
    county_weeks = reports.groupBy("fips", "week_start").agg(
        array(*daily_counts).alias("cases")
    )
    return county_weeks.withColumn("geoid", format_geoid("fips")).join(
        read_populations(spark, location), "geoid"
    )


def county_days_with_population(spark: SparkSession, location: str) -> DataFrame:
    """Return daily cumulative cases for counties with a known population, with the ``read_populations`` columns."""
    return explode_days(county_weeks_with_population(spark, location), "cases")


def weekly_rises(spark: SparkSession, location: str) -> DataFrame:
    """Return county-weeks with ``cases`` replaced by ``new_cases_7d``, an array of each day's week-over-week change."""
    county_weeks = county_weeks_with_population(spark, location)
    return county_weeks.withColumn(
        "new_cases_7d", week_over_week_diff("cases", "geoid")
    ).drop("cases")


def population_loads(spark: SparkSession, location: str) -> DataFrame:
    """Read the population history and add ``geoid``, since its county codes are only unique within a state."""
    history = read_table(spark, location, "population_history")
    return history.withColumn("geoid", concat("state_fips_code", "county_fips_code"))


def latest_population(
    spark: SparkSession, location: str, *count_columns: str
) -> DataFrame:
    """Return ``geoid``, ``state_fips_code`` and ``count_columns`` from each county's latest load."""
    fields = ["ingestion_time", "state_fips_code", *count_columns]
    return max_row_per_key(population_loads(spark, location), ["geoid"], fields).drop(
        "ingestion_time"
    )


def read_populations(spark: SparkSession, location: str) -> DataFrame:
    """Return ``geoid``, ``state_fips_code`` and ``population`` for counties whose latest total is positive."""
    latest = latest_population(spark, location, "pop_total")
    return latest.filter("pop_total > 0").withColumnRenamed("pop_total", "population")


def income_loads(spark: SparkSession, location: str) -> DataFrame:
    """Read the income history, replacing non-finite poverty rates with null."""
    return read_table(spark, location, "income_history").withColumn(
        "saepovrtall_pt", finite_or_null("saepovrtall_pt")
    )


def latest_income(
    spark: SparkSession, location: str, *estimate_columns: str
) -> DataFrame:
    """Return ``geoid``, ``year`` and ``estimate_columns`` from the latest load for each county and year."""
    fields = ["ingestion_time", *estimate_columns]
    return max_row_per_key(
        income_loads(spark, location), ["geoid", "year"], fields
    ).drop("ingestion_time")


def get_latest_estimates(
    income_history: DataFrame, *estimate_columns: str
) -> DataFrame:
    """Return ``geoid`` and ``estimate_columns`` from each county's latest income record, by year then ingestion time."""
    return max_row_per_key(
        income_history, ["geoid"], ["year", "ingestion_time", *estimate_columns]
    ).select("geoid", *estimate_columns)


def physician_rates(spark: SparkSession, location: str) -> DataFrame:
    """Return the latest ``physician_rate`` per ``geoid``, even if it is null, breaking ties by highest rate."""
    rate = finite_or_null("primary_care_physicians_rate").alias("physician_rate")
    history = read_table(spark, location, "physician_history").withColumnRenamed(
        "county_fips_code", "geoid"
    )
    return max_row_per_key(history, ["geoid"], ["ingestion_time", rate]).drop(
        "ingestion_time"
    )


def covid_deaths(spark: SparkSession, location: str) -> DataFrame:
    """Return the maximum published ``deaths`` per ``geoid``. Suppressed counts are excluded, not treated as zero."""
    return (
        read_table(spark, location, "death_counts")
        .filter("fips_code IS NOT NULL AND covid_19_deaths IS NOT NULL")
        .groupBy(format_geoid("fips_code").alias("geoid"))
        .agg(F.max("covid_19_deaths").alias("deaths"))
    )


def facility_counts(spark: SparkSession, location: str) -> DataFrame:
    """Count the registry's distinct facility IDs per ``geoid`` as ``n_facilities``."""
    facilities = read_table(spark, location, "care_facilities").filter(
        "fips IS NOT NULL AND id IS NOT NULL"
    )
    return facilities.groupBy(format_geoid("fips").alias("geoid")).agg(
        count_distinct("id").alias("n_facilities")
    )


def read_borders(spark: SparkSession, location: str) -> DataFrame:
    """Read county adjacency as deduplicated undirected edges with ``a`` < ``b``, excluding self-loops."""
    edges = read_table(spark, location, "county_neighbors").filter(
        "fipscounty != fipsneighbor"
    )
    endpoints = ("fipscounty", "fipsneighbor")
    return edges.select(
        least(*endpoints).alias("a"), greatest(*endpoints).alias("b")
    ).distinct()
