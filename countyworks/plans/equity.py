"""Mortality and access to care by race and poverty level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from countyworks.functions.keys import format_geoid
from countyworks.functions.numbers import finite_or_null, per_100k, positive_or_null
from countyworks.operators.joins import lookup_join
from countyworks.operators.sequences import number_globally, percent_ranks
from countyworks.plans import measures
from countyworks.sources.tables import read_table

# Maps each race group to its share column in the death counts and its count column in the population history.
RACE_GROUPS = {
    "white": ("non_hispanic_white", "pop_whi_only_nonhis"),
    "black": ("non_hispanic_black", "pop_bla_only_nonhis"),
    "asian": ("non_hispanic_asian", "pop_asi_only_nonhis"),
    "hispanic": ("hispanic", "pop_his_or_lat"),
    "other": ("other_race", "pop_other"),
}
GROUP_SHARES = [share_col for share_col, _ in RACE_GROUPS.values()]
GROUP_COUNTS = [count_col for _, count_col in RACE_GROUPS.values()]


def death_releases(spark: SparkSession, location: str) -> DataFrame:
    """Return COVID ``deaths`` and race group shares per geoid and release, taking the maximum of amended values."""
    return (
        read_table(spark, location, "death_counts")
        .filter(
            "indicator = 'covid deaths' AND fips_code IS NOT NULL AND data_as_of IS NOT NULL"
        )
        .groupBy(format_geoid("fips_code").alias("geoid"), "data_as_of")
        .agg(
            F.max("total_deaths").alias("total_deaths"),
            F.max("covid_19_deaths").alias("deaths"),
            *(
                F.max(finite_or_null(share_col)).alias(share_col)
                for share_col in GROUP_SHARES
            ),
        )
    )


def unpivot_race_groups(counties: DataFrame) -> DataFrame:
    """Unpivot the share and count columns into one row per ``race_group`` with ``death_share`` and ``people``."""
    group_structs = (
        struct(
            lit(group).alias("race_group"),
            col(share_col).alias("death_share"),
            col(count_col).alias("people"),
        )
        for group, (share_col, count_col) in RACE_GROUPS.items()
    )
    return counties.select("*", inline(array(*group_structs))).drop(
        *GROUP_SHARES, *GROUP_COUNTS
    )


def death_disparities_by_race(spark: SparkSession, location: str) -> DataFrame:
    """Compute each group's ratio of death share to population share per county. Suppressed shares stay null."""
    population = measures.latest_population(spark, location, "pop_total", *GROUP_COUNTS)
    population_share = when(
        col("people") >= 0, col("people") / positive_or_null("pop_total")
    )
    return (
        unpivot_race_groups(
            death_releases(spark, location).join(population, "geoid", "left")
        )
        .select(
            "geoid",
            "data_as_of",
            "race_group",
            "death_share",
            population_share.alias("population_share"),
        )
        .withColumn("disparity", try_divide("death_share", "population_share"))
    )


def state_death_rates_by_race(spark: SparkSession, location: str) -> DataFrame:
    """Compute death rates per state, release and group from the counties that published the group's share."""
    population = measures.latest_population(spark, location, *GROUP_COUNTS)
    return aggregate_state_rates(
        unpivot_race_groups(death_releases(spark, location).join(population, "geoid"))
    )


def aggregate_state_rates(county_groups: DataFrame) -> DataFrame:
    """Aggregate county race groups into state death rates and rate ratios relative to the white group.

    Only rows with non-null deaths, a non-null share and a positive population are included.
    """
    white_rate = F.max(when(col("race_group") == "white", col("per_100k")))
    release_window = Window.partitionBy("state_fips_code", "data_as_of")
    return (
        county_groups.filter(
            "deaths IS NOT NULL AND death_share IS NOT NULL AND people > 0"
        )
        .groupBy("state_fips_code", "data_as_of", "race_group")
        .agg(
            count("*").alias("n_counties"),
            F.sum(col("death_share") * col("deaths")).alias("estimated_deaths"),
            F.sum("people").alias("population"),
        )
        .withColumn("per_100k", per_100k("estimated_deaths", "population"))
        .withColumn(
            "rate_ratio", try_divide("per_100k", white_rate.over(release_window))
        )
    )


def mortality_by_poverty_decile(spark: SparkSession, location: str) -> DataFrame:
    """Compute death rates and urgent-care supply per national county poverty decile, where 1 is the least poor."""
    poverty_estimates = measures.income_loads(spark, location).filter(
        col("saepovrtall_pt").isNotNull()
    )
    counties = (
        measures.get_latest_estimates(poverty_estimates, "saepovrtall_pt")
        .join(
            measures.read_populations(spark, location).drop("state_fips_code"), "geoid"
        )
        .join(measures.covid_deaths(spark, location), "geoid")
        .join(measures.facility_counts(spark, location), "geoid", "left")
    )
    ranked, n_counties = number_globally(
        counties, ["saepovrtall_pt", "geoid"], "position"
    )
    return (
        ranked.groupBy(
            expr(f"1 + (10 * position) DIV {max(n_counties, 1)}")
            .cast("int")
            .alias("decile")
        )
        .agg(
            count("*").alias("n_counties"),
            F.min("saepovrtall_pt").alias("min_poverty"),
            F.max("saepovrtall_pt").alias("max_poverty"),
            F.sum("population").alias("population"),
            F.sum("deaths").alias("deaths"),
            coalesce(F.sum("n_facilities"), lit(0)).alias("n_facilities"),
        )
        .withColumns(
            {
                "deaths_per_100k": per_100k("deaths", "population"),
                "facilities_per_100k": per_100k("n_facilities", "population"),
            }
        )
    )


def county_vulnerability(spark: SparkSession, location: str) -> DataFrame:
    """Rank counties by poverty, low income, minority share and physician shortage to prioritize aid.

    Each percent rank is the share of counties that are less vulnerable, from 0 to 1. ``vulnerability`` is the mean
    of a county's non-null ranks; ``n_measures`` is their count.
    """
    income = measures.income_loads(spark, location).dropna(
        subset=["saemhi_pt", "saepovrtall_pt"]
    )
    population = measures.latest_population(
        spark, location, "pop_total", "pop_whi_only_nonhis"
    )
    counties = (
        measures.get_latest_estimates(income, "saemhi_pt", "saepovrtall_pt")
        .join(population.filter("pop_whi_only_nonhis >= 0"), "geoid", "full")
        .join(measures.physician_rates(spark, location), "geoid", "full")
    )
    risk_factors = {
        "poverty_rank": col("saepovrtall_pt"),
        "income_rank": -col("saemhi_pt"),
        "minority_rank": -col("pop_whi_only_nonhis") / positive_or_null("pop_total"),
        "physician_rank": -col("physician_rate"),
    }
    unpivoted = counties.withColumns(risk_factors).unpivot(
        "geoid", list(risk_factors), "measure", "burden"
    )
    return (
        percent_ranks(unpivoted.dropna(), "measure", "burden", "rank")
        .groupBy("geoid")
        .agg(
            *(
                F.max(when(col("measure") == name, col("rank"))).alias(name)
                for name in risk_factors
            ),
            count("*").alias("n_measures"),
            avg("rank").alias("vulnerability"),
        )
    )


def state_segregation(spark: SparkSession, location: str) -> DataFrame:
    """Compute the dissimilarity index per state and race group.

    This is the fraction of a group that would have to change county to match the white population's distribution.
    """
    group_keys = ["state_fips_code", "race_group"]
    counties = (
        measures.latest_population(spark, location, *GROUP_COUNTS)
        .withColumnsRenamed(dict(zip(GROUP_COUNTS, RACE_GROUPS)))
        .drop("geoid")
        .unpivot(["state_fips_code", "white"], None, "race_group", "people")
        .filter("people >= 0 AND white >= 0")
    )
    totals = counties.groupBy(*group_keys).agg(
        count("*").alias("n_counties"),
        F.sum("people").alias("group_population"),
        F.sum("white").alias("white_population"),
    )
    share_diff = F.abs(
        try_divide("people", "group_population")
        - try_divide("white", "white_population")
    )
    return (
        lookup_join(counties, totals, group_keys)
        .groupBy(totals.columns)
        .agg((F.sum(share_diff) / 2).alias("dissimilarity"))
    )
