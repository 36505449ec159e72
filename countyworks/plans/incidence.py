"""Daily and weekly case time series, incidence rates and county rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    covar_pop,
    date_add,
    datediff,
    desc,
    explode,
    grouping,
    lag,
    last,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    try_divide,
    unix_date,
    var_pop,
    when,
)

from countyworks.functions.dates import utc_date, week_start
from countyworks.functions.keys import format_geoid
from countyworks.functions.numbers import per_100k, positive_or_null
from countyworks.operators.frames import union_by_name
from countyworks.operators.graphs import symmetrize_edges
from countyworks.operators.grouping import max_row_per_key, top_n_per_key
from countyworks.operators.joins import lookup_join
from countyworks.operators.weeks import map_weekdays, explode_days
from countyworks.plans import measures
from countyworks.scratch import materialize
from countyworks.sources.tables import read_table


def daily_new_cases(spark: SparkSession, location: str) -> DataFrame:
    """Compute gap-filled daily new cases per county and their 7-day mean. Corrections can produce negative values."""
    date_window = Window.partitionBy("fips").orderBy("date")
    return _fill_missing_days(
        measures.county_days(spark, location), "fips"
    ).withColumns(
        {
            "new_cases": col("cases") - lag("cases").over(date_window),
            "mean_7d": (col("cases") - lag("cases", 7).over(date_window)) / 7,
        }
    )


def weekly_incidence(spark: SparkSession, location: str) -> DataFrame:
    """Compute new cases per 100,000 by county and calendar week, using the population known as of the week's end."""
    reports = measures.filter_complete_reports(
        read_table(spark, location, "case_reports")
    ).withColumn("week_start", week_start("date"))
    weekly_cases = max_row_per_key(
        reports, ["fips", "week_start"], ["date", "ingestion_time", "cases"]
    )
    population_history = measures.population_loads(spark, location).withColumn(
        "week_start", week_start(utc_date("ingestion_time"))
    )
    weekly_populations = max_row_per_key(
        population_history, ["geoid", "week_start"], ["ingestion_time", "pop_total"]
    )

    week_window = Window.partitionBy("geoid").orderBy("day")
    return (
        union_by_name(
            [weekly_cases.withColumn("geoid", format_geoid("fips")), weekly_populations]
        )
        .withColumn("day", unix_date("week_start"))
        .select(
            "fips",
            "week_start",
            col("cases").alias("closing_cases"),
            (
                col("cases") - F.max("cases").over(week_window.rangeBetween(-7, -7))
            ).alias("new_cases"),
            positive_or_null(
                last("pop_total", ignorenulls=True).over(week_window)
            ).alias("population"),
        )
        .filter(col("fips").isNotNull())
        .withColumn("per_100k", per_100k("new_cases", "population"))
    )


def state_case_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Roll up daily cumulative cases and rates to state and national level, including only reporting counties."""
    geo_level = when(grouping("state_fips_code") == 1, "nation").otherwise("state")
    return (
        measures.county_days_with_population(spark, location)
        .groupingSets(
            [["date", "state_fips_code"], ["date"]], "date", "state_fips_code"
        )
        .agg(
            geo_level.alias("geo_level"),
            F.count("*").alias("n_counties"),
            F.sum("cases").alias("cases"),
            F.sum("population").alias("population"),
        )
        .select(
            "geo_level", "date", "state_fips_code", "n_counties", "cases", "population"
        )
        .withColumn("cases_per_100k", per_100k("cases", "population"))
    )


def top_counties_by_incidence(
    spark: SparkSession, location: str, count: int = 3
) -> DataFrame:
    """Return the top ``count`` counties by 7-day new cases per 100,000 for each date and state."""
    daily_cases = explode_days(measures.weekly_rises(spark, location), "new_cases_7d")
    daily_incidence = daily_cases.withColumn(
        "per_100k", per_100k("new_cases_7d", "population")
    )
    top_counties = top_n_per_key(
        daily_incidence, ["date", "state_fips_code"], [desc("per_100k"), "fips"], count
    )
    return top_counties.select(
        "date", "state_fips_code", "place", "fips", "new_cases_7d", "per_100k"
    )


def surge_episodes(
    spark: SparkSession,
    location: str,
    threshold: int = measures.HIGH_INCIDENCE_THRESHOLD,
) -> DataFrame:
    """Find each county's runs of consecutive days with 7-day incidence at or above ``threshold``, and their peaks."""
    date_window = Window.partitionBy("geoid").orderBy("date")
    # Gaps and islands: date minus row number is constant across consecutive days, so it identifies the episode.
    episode_id = unix_date("date") - row_number().over(date_window)
    return (
        _fill_missing_days(
            measures.county_days_with_population(spark, location), "geoid"
        )
        .withColumn(
            "incidence",
            per_100k(col("cases") - lag("cases", 7).over(date_window), "population"),
        )
        .filter(col("incidence") >= threshold)
        .withColumn("episode", episode_id)
        .groupBy("geoid", "episode", "fips")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").cast("int").alias("n_days"),
            F.max("incidence").alias("peak_per_100k"),
            F.min(struct(-col("incidence"), "date"))["date"].alias("peak_date"),
        )
        .drop("geoid", "episode")
    )


def neighbor_case_rates(spark: SparkSession, location: str) -> DataFrame:
    """Compute each county's daily case rate and the pooled rate of its neighbors that reported that day."""
    join_keys = ["geoid", "week_start"]
    county_weeks = materialize(
        measures.county_weeks_with_population(spark, location).select(
            *join_keys, "population", "cases"
        )
    )

    def compute_pooled_rate(cases: Column) -> Column:
        return per_100k(F.sum(cases), F.sum(when(cases.isNotNull(), col("population"))))

    neighbor_rates = (
        lookup_join(
            symmetrize_edges(measures.read_borders(spark, location)).toDF(
                "geoid", "neighbor"
            ),
            county_weeks,
            ["geoid"],
        )
        .groupBy(col("neighbor").alias("geoid"), "week_start")
        .agg(
            map_weekdays("cases", F.count).alias("n_neighbors"),
            map_weekdays("cases", compute_pooled_rate).alias("neighbor_per_100k"),
        )
    )
    return (
        explode_days(
            county_weeks.join(neighbor_rates, join_keys, "left"),
            "cases",
            "n_neighbors",
            "neighbor_per_100k",
        )
        .withColumn("own_per_100k", per_100k("cases", "population"))
        .select("geoid", "date", "own_per_100k", "n_neighbors", "neighbor_per_100k")
        .fillna({"n_neighbors": 0})
    )


def case_rate_autocorrelation(spark: SparkSession, location: str) -> DataFrame:
    """Compute daily Moran's I of county case rates: near 1 when neighbors are similar, near 0 when uncorrelated."""
    daily_rates = map_weekdays("cases", lambda cases: cases / col("population")).alias(
        "rate"
    )
    rates = materialize(
        measures.county_weeks_with_population(spark, location).select(
            "geoid", "week_start", daily_rates
        )
    )
    daily_stats = (
        explode_days(rates, "rate")
        .groupBy("date")
        .agg(
            F.count("*").alias("n_counties"),
            avg("rate").alias("mean"),
            when(F.min("rate") < F.max("rate"), var_pop("rate")).alias("variance"),
        )
    )
    edges_with_rate_a = lookup_join(
        measures.read_borders(spark, location),
        rates.toDF("a", "week_start", "rate_a"),
        ["a"],
    )
    edges_with_rates = lookup_join(
        edges_with_rate_a, rates.toDF("b", "week_start", "rate_b"), ["b", "week_start"]
    )
    pair_stats = (
        explode_days(edges_with_rates, "rate_a", "rate_b")
        .filter(col("rate_b").isNotNull())
        .groupBy("date")
        .agg(
            F.count("*").alias("n_pairs"),
            avg("rate_a").alias("mean_a"),
            avg("rate_b").alias("mean_b"),
            covar_pop("rate_a", "rate_b").alias("covariance"),
        )
    )
    # Recenter the covariance from the pair means to the daily mean to avoid joining that mean onto every pair.
    mean_product = col("covariance") + (col("mean_a") - col("mean")) * (
        col("mean_b") - col("mean")
    )
    return (
        daily_stats.join(pair_stats, "date", "left")
        .select(
            "date",
            "n_counties",
            "n_pairs",
            try_divide(mean_product, "variance").alias("morans_i"),
        )
        .fillna({"n_pairs": 0})
    )


def _fill_missing_days(df: DataFrame, county_col: str) -> DataFrame:
    """Forward-fill the date gaps between each county's reports, flagging the added rows with ``is_filled``."""
    next_date = lead("date").over(Window.partitionBy(county_col).orderBy("date"))
    return (
        df.withColumn("n_missing", coalesce(datediff(next_date, "date") - 1, lit(0)))
        .withColumn("offset", explode(sequence(lit(0), "n_missing")))
        .withColumns(
            {"date": date_add("date", "offset"), "is_filled": col("offset") > 0}
        )
        .drop("n_missing", "offset")
    )
