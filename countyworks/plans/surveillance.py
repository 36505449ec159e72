"""Outbreak surveillance: cleaned case series, reproduction numbers, case fatality ratios and hot spots."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    sort_array,
    sqrt,
    try_divide,
    unix_date,
    var_pop,
    when,
)

from countyworks.functions.dates import week_start, weekday
from countyworks.functions.keys import format_geoid, extract_state_fips
from countyworks.functions.numbers import per_100k
from countyworks.operators.graphs import symmetrize_edges
from countyworks.operators.grouping import max_row_per_key
from countyworks.operators.joins import lookup_join
from countyworks.plans import measures
from countyworks.scratch import materialize
from countyworks.sources.tables import read_table

SUNDAY = 6
# Critical z-value for a two-sided 95% interval.
Z_95 = 1.96

# Serial interval: days between successive cases in a transmission chain (Nishiura, Linton and Akhmetzhanov, 2020).
SERIAL_MEAN_DAYS = 4.7
SERIAL_DEVIATION_DAYS = 2.9
SERIAL_MAX_DAYS = 14
# Gamma prior for the reproduction number, and the weekly case count below which the prior dominates the data.
PRIOR_SHAPE = 1.0
PRIOR_RATE = 0.2
MIN_WEEKLY_CASES = 12


def repaired_case_series(spark: SparkSession, location: str) -> DataFrame:
    """Return reported cases alongside a non-decreasing daily cumulative series, for models that require one.

    A three-point rolling median removes one-day spikes and dips. A sustained drop is treated as a
    correction to earlier counts. Missing days are linearly interpolated and rounded down.
    """
    by_date = Window.partitionBy("fips").orderBy("date")
    reported = col("reported_cases")
    adjacent_counts = [
        coalesce(shift(reported).over(by_date), reported) for shift in (lag, lead)
    ]
    # A window frame ending at the current row runs in linear time, so sort descending to aggregate later counts.
    by_date_desc = Window.partitionBy("fips").orderBy(desc("date"))
    return (
        measures.county_days(spark, location)
        .withColumnRenamed("cases", "reported_cases")
        .withColumn(
            "cases", greatest(sort_array(array(reported, *adjacent_counts))[1], lit(0))
        )
        .withColumn("cases", F.min("cases").over(by_date_desc))
        .withColumns(
            {
                "rise": coalesce(
                    lag("cases").over(by_date_desc) - col("cases"), lit(0)
                ),
                "n_days": coalesce(
                    datediff(lag("date").over(by_date_desc), "date"), lit(1)
                ),
            }
        )
        .withColumn("offset", explode(sequence(lit(0), col("n_days") - 1)))
        .select(
            "fips",
            date_add("date", "offset").alias("date"),
            when(col("offset") == 0, reported).alias("reported_cases"),
            expr("cases + (rise * offset) DIV n_days").alias("cases"),
        )
    )


def reproduction_numbers(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the reproduction number per county and week, with a 95% interval. Values above 1 indicate growth.

    Applies the method of Cori, Ferguson, Fraser and Cauchemez (2013) to the repaired series: weekly cases
    divided by those of the weeks ending 1 to 14 days earlier, weighted by the serial interval. Weeks with
    few cases or no preceding cases have a wide interval and ``is_reliable`` set to false. Weeks with less
    than three weeks of report history have no estimate and are also flagged as unreliable.
    """
    by_date = Window.partitionBy("fips").orderBy("date")
    infection_pressure = sum(
        lag("new_cases", days).over(by_date) * weight
        for days, weight in serial_interval_weights().items()
    )
    shape = col("new_cases") + PRIOR_SHAPE
    rate = col("pressure") + PRIOR_RATE

    def gamma_quantile(z: float) -> Column:
        """Approximate the gamma quantile for a z-score using the Wilson-Hilferty transformation."""
        return shape / rate * F.pow(1 - 1 / (9 * shape) + z / (3 * sqrt(shape)), 3)

    return (
        repaired_case_series(spark, location)
        .withColumn("new_cases", col("cases") - lag("cases", 7).over(by_date))
        .withColumn("pressure", infection_pressure)
        .filter(weekday("date") == SUNDAY)
        .select(
            "fips",
            week_start("date").alias("week_start"),
            "new_cases",
            (shape / rate).alias("reproduction_number"),
            gamma_quantile(-Z_95).alias("low"),
            gamma_quantile(Z_95).alias("high"),
            ((col("new_cases") >= MIN_WEEKLY_CASES) & (col("pressure") > 0))
            .eqNullSafe(True)
            .alias("is_reliable"),
        )
    )


def serial_interval_weights() -> dict[int, float]:
    """Return the share of secondary cases at each lag in days, from a discretized gamma distribution."""
    scale = SERIAL_DEVIATION_DAYS**2 / SERIAL_MEAN_DAYS
    days = range(1, SERIAL_MAX_DAYS + 1)
    densities = [
        day ** (SERIAL_MEAN_DAYS / scale - 1) * math.exp(-day / scale) for day in days
    ]
    return {day: density / sum(densities) for day, density in zip(days, densities)}


def case_fatality_ratios(
    spark: SparkSession, location: str, lag_weeks: int = 2
) -> DataFrame:
    """Divide cumulative deaths by cases ``lag_weeks`` earlier, per state and week, with a 95% Wilson interval.

    Deaths lag cases, so the same-week ``crude_ratio`` understates the risk while cases are growing.
    A county is included if it has both counts in both weeks, using its last report date in each week.
    """
    reports = measures.filter_complete_reports(
        read_table(spark, location, "case_reports")
    ).filter("cases >= 0 AND deaths >= 0")
    latest_per_week = max_row_per_key(
        reports,
        ["fips", week_start("date").alias("week_start")],
        ["date", "ingestion_time", "cases", "deaths"],
    )
    lag_window = (
        Window.partitionBy("fips")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7 * lag_weeks, -7 * lag_weeks)
    )
    n = col("earlier_cases")
    ratio = col("fatality_ratio")

    def wilson_bound(z: float) -> Column:
        return (
            n * ratio + z * z / 2 + z * sqrt(n * ratio * (1 - ratio) + z * z / 4)
        ) / (n + z * z)

    return (
        latest_per_week.withColumn("earlier_cases", F.max("cases").over(lag_window))
        .filter(n.isNotNull())
        .groupBy(
            extract_state_fips(format_geoid("fips")).alias("state_fips_code"),
            "week_start",
        )
        .agg(
            count("*").alias("n_counties"),
            *(F.sum(name).alias(name) for name in ("deaths", "cases", "earlier_cases")),
        )
        .filter(n > 0)
        .withColumns(
            {
                "crude_ratio": try_divide("deaths", "cases"),
                "fatality_ratio": least(col("deaths") / n, lit(1.0)),
            }
        )
        .withColumns({"low": wilson_bound(-Z_95), "high": wilson_bound(Z_95)})
    )


def case_hot_spots(spark: SparkSession, location: str) -> DataFrame:
    """Classify weekly incidence in each county and its neighbours as ``hot``, ``cold`` or ``ordinary``.

    ``z_score`` is the Getis-Ord Gi* statistic: the difference between the neighbourhood and global mean rates,
    in standard errors. It is null if all rates are equal or the neighbourhood includes every county.
    """
    weekly_cases = measures.weekly_rises(spark, location)
    rate = per_100k(col("new_cases_7d")[SUNDAY], "population").alias("per_100k")
    rates = materialize(weekly_cases.select("geoid", "week_start", rate).dropna())
    global_stats = rates.groupBy("week_start").agg(
        count("*").alias("n"),
        avg("per_100k").alias("mean"),
        var_pop("per_100k").alias("variance"),
    )
    neighbor_rates = lookup_join(
        symmetrize_edges(measures.read_borders(spark, location)).toDF(
            "geoid", "center"
        ),
        rates,
        ["geoid"],
    )
    local_stats = (
        neighbor_rates.unionByName(rates.withColumn("center", col("geoid")))
        .withColumn("own_rate", when(col("center") == col("geoid"), col("per_100k")))
        .groupBy(col("center").alias("geoid"), "week_start")
        .agg(
            F.max("own_rate").alias("per_100k"),
            count("*").alias("n_counties"),
            avg("per_100k").alias("area_per_100k"),
        )
        .dropna()
    )
    n = col("n")
    k = col("n_counties")
    z = col("z_score")
    standard_error = sqrt(try_divide(col("variance") * (n - k) / k, n - 1))
    return (
        lookup_join(local_stats, global_stats, ["week_start"])
        .select(
            *local_stats.columns,
            try_divide(col("area_per_100k") - col("mean"), standard_error).alias(
                "z_score"
            ),
        )
        .withColumn(
            "spot",
            when(z >= Z_95, "hot").when(z <= -Z_95, "cold").otherwise("ordinary"),
        )
    )
