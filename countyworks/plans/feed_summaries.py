"""Compact summaries of the high-volume case feed: sketches, heavy hitters and a deterministic sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    percentile_approx,
    sha2,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unix_micros,
    xxhash64,
)

from countyworks.functions.dates import utc_date, week_start
from countyworks.functions.keys import format_geoid, extract_state_fips
from countyworks.functions.numbers import per_100k
from countyworks.operators.grouping import top_n_per_key
from countyworks.operators.joins import lookup_join
from countyworks.plans import measures
from countyworks.sources.tables import read_table

# Distinct counts are exact up to 2**14 values; above that, the standard error is about 0.8%.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_reporting_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Estimate distinct counties, county-days and loads per ingestion week and overall (null week).

    A theta sketch retains the smallest hashes, so its estimate is independent of row order and duplicates. The overall
    row merges the weekly sketches instead of rescanning the reports.
    """
    distinct_keys = {
        "n_counties": col("fips"),
        "n_county_days": xxhash64("fips", "date"),
        "n_loads": unix_micros("ingestion_time"),
    }
    sketches = (
        theta_sketch_agg(key, _SKETCH_BITS).alias(name)
        for name, key in distinct_keys.items()
    )
    weekly = (
        read_table(spark, location, "case_reports")
        .filter("fips IS NOT NULL AND date IS NOT NULL")
        .groupBy(week_start(utc_date("ingestion_time")).alias("week_start"))
        .agg(count("*").alias("n_rows"), *sketches)
    )
    merged_sketches = (
        theta_union_agg(name, _SKETCH_BITS).alias(name) for name in distinct_keys
    )
    overall = weekly.agg(
        coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"), *merged_sketches
    )
    estimates = {name: theta_sketch_estimate(name) for name in distinct_keys}
    return weekly.unionByName(overall, allowMissingColumns=True).withColumns(estimates)


def approx_case_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate daily quantiles of cumulative county case rates, for use as map class breaks."""
    quantiles = percentile_approx(
        per_100k("cases", "population"), list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        measures.county_days_with_population(spark, location)
        .groupBy("date")
        .agg(count("*").alias("n_counties"), quantiles.alias("breaks"))
        .select(
            "date",
            "n_counties",
            *(
                col("breaks")[index].alias(name)
                for index, name in enumerate(_QUANTILES)
            ),
        )
    )


def frequent_report_keys(
    spark: SparkSession, location: str, min_percent: int = 1
) -> DataFrame:
    """Return the counties that account for at least ``min_percent`` percent of an ingestion day's reports.

    Counts are exact. Partial aggregation runs before the shuffle and reduces hot keys the most.
    """
    counts = (
        read_table(spark, location, "case_reports")
        .filter("fips IS NOT NULL AND ingestion_time IS NOT NULL")
        .groupBy(utc_date("ingestion_time").alias("ingestion_day"), "fips")
        .agg(count("*").alias("estimated_rows"))
    )
    totals = counts.groupBy("ingestion_day").agg(
        F.sum("estimated_rows").alias("day_rows")
    )
    return (
        lookup_join(counts, totals, ["ingestion_day"])
        .filter(col("estimated_rows") * 100 >= col("day_rows") * min_percent)
        .select("ingestion_day", "fips", "day_rows", "estimated_rows")
    )


def stratified_report_sample(
    spark: SparkSession, location: str, rows_per_state: int = 20
) -> DataFrame:
    """Sample county-days deterministically for manual review, taking the smallest key hashes in each state."""
    geoid = format_geoid("fips")
    county_days = measures.county_days(spark, location).withColumn(
        "state_fips_code", extract_state_fips(geoid)
    )
    hashed = county_days.withColumn(
        "draw", sha2(concat_ws("|", geoid, col("date").cast("string")), 256)
    )
    stratum_sizes = county_days.groupBy("state_fips_code").agg(
        count("cases").alias("n_county_days")
    )
    return (
        top_n_per_key(hashed, ["state_fips_code"], ["draw"], rows_per_state)
        .join(stratum_sizes, "state_fips_code")
        .select("state_fips_code", "fips", "date", "cases", "draw", "n_county_days")
    )
