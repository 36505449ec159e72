"""Current values, versions and revisions in the append-only population and income histories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    regr_slope,
    sqrt,
    struct,
    when,
)

from countyworks.operators.grouping import max_row_per_key
from countyworks.operators.sequences import collapse_runs, with_previous
from countyworks.plans import measures
from countyworks.plans.loads import load_household_income
from countyworks.sinks.warehouse import WriteMode, Table, Warehouse
from countyworks.sources.tables import POPULATION_COUNTS

# Median household income, number of people in poverty, and poverty rate (percent).
POINT_ESTIMATES = ("saemhi_pt", "saepovall_pt", "saepovrtall_pt")
HIGH_POVERTY_PERCENT = 20

CURRENT_INCOME = Table(
    "current_income",
    "geoid string, year bigint, saemhi_pt bigint, saepovall_pt bigint, saepovrtall_pt double, merge_action string",
    WriteMode.REPLACE,
)


def current_population(spark: SparkSession, location: str) -> DataFrame:
    """Return each county's latest population row, unmodified, with the number of loads containing the county."""
    return max_row_per_key(
        measures.population_loads(spark, location),
        ["state_fips_code", "county_fips_code", "geoid"],
        ["ingestion_time", *POPULATION_COUNTS],
        count_distinct("ingestion_time").alias("n_loads"),
    ).select(
        "state_fips_code",
        "county_fips_code",
        "geoid",
        *POPULATION_COUNTS,
        "ingestion_time",
        "n_loads",
    )


def population_validity_ranges(spark: SparkSession, location: str) -> DataFrame:
    """Collapse snapshots into numbered SCD Type 2 versions with contiguous validity ranges, for point-in-time joins."""
    loads = measures.population_loads(spark, location)
    return collapse_runs(loads, ["geoid"], "ingestion_time", POPULATION_COUNTS).select(
        "geoid",
        col("run_no").cast("int").alias("version_no"),
        *POPULATION_COUNTS,
        col("run_start").alias("valid_from"),
        col("run_end").alias("valid_to"),
        col("run_length").alias("n_loads"),
    )


def income_revisions(spark: SparkSession, location: str) -> DataFrame:
    """Return every point estimate that differs from the previous load for the same county and year."""

    def build_comparison(measure: str) -> Column:
        return struct(
            lit(measure).alias("measure"),
            "ingestion_time",
            col("previous.ingestion_time").alias("previous_time"),
            col(f"previous.{measure}").cast("double").alias("old_value"),
            col(measure).cast("double").alias("new_value"),
        )

    return (
        with_previous(
            measures.income_loads(spark, location),
            ["geoid", "year"],
            ["ingestion_time"],
            POINT_ESTIMATES,
        )
        .filter(col("previous").isNotNull())
        .select("geoid", "year", inline(array(*map(build_comparison, POINT_ESTIMATES))))
        .filter("old_value IS DISTINCT FROM new_value")
    )


def merge_landed_income(
    spark: SparkSession,
    location: str,
    warehouse: Warehouse | None = None,
    files_location: str | None = None,
) -> DataFrame:
    """Upsert the landed income files into the current estimates table, recording each row's ``merge_action``.

    The first run seeds the table from the income history. Rows are never deleted.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    merge_keys = ["geoid", "year"]
    if not warehouse.has(CURRENT_INCOME):
        initial_estimates = measures.latest_income(spark, location, *POINT_ESTIMATES)
        warehouse.commit(
            {CURRENT_INCOME: initial_estimates.withColumn("merge_action", lit("kept"))}
        )

    landed = load_household_income(spark, files_location or location, warehouse).dropna(
        subset=merge_keys
    )
    estimates = struct(*POINT_ESTIMATES)
    source = max_row_per_key(
        landed, merge_keys, ["ingestion_time", estimates.alias("new")]
    )
    target = warehouse.read(CURRENT_INCOME).select(*merge_keys, estimates.alias("old"))
    action = (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "kept")
        .when(col("old") == col("new"), "unchanged")
        .otherwise("updated")
    )
    merged = target.join(source, merge_keys, "full").withColumn(
        "merged", coalesce("new", "old")
    )
    warehouse.commit(
        {
            CURRENT_INCOME: merged.select(
                *merge_keys, "merged.*", action.alias("merge_action")
            )
        }
    )
    return warehouse.read(CURRENT_INCOME)


def income_trends(spark: SparkSession, location: str) -> DataFrame:
    """Summarize each county's median income (first, last and slope) and poverty rate across all estimate years."""
    annual_estimates = measures.latest_income(
        spark, location, "saemhi_pt", "saepovrtall_pt"
    ).dropna()
    return annual_estimates.groupBy("geoid").agg(
        count("*").alias("n_years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        min_by("saemhi_pt", "year").alias("first_income"),
        max_by("saemhi_pt", "year").alias("last_income"),
        regr_slope("saemhi_pt", "year").alias("income_slope"),
        avg("saepovrtall_pt").alias("mean_poverty_rate"),
        count_if(col("saepovrtall_pt") >= HIGH_POVERTY_PERCENT).alias(
            "high_poverty_years"
        ),
    )


def significant_income_changes(spark: SparkSession, location: str) -> DataFrame:
    """Classify each median income change as up or down if it exceeds the combined margin of error, otherwise flat."""
    annual_estimates = measures.latest_income(
        spark, location, "saemhi_pt", "saemhi_moe"
    ).dropna()
    by_year = Window.partitionBy("geoid").orderBy("year")
    moe_squared = F.pow("saemhi_moe", 2)
    change = col("income_change")
    margin = col("margin")
    return (
        annual_estimates.select(
            "geoid",
            "year",
            lag("year").over(by_year).alias("previous_year"),
            (col("saemhi_pt") - lag("saemhi_pt").over(by_year)).alias("income_change"),
            sqrt(moe_squared + lag(moe_squared).over(by_year)).alias("margin"),
        )
        .filter(col("previous_year").isNotNull())
        .withColumn(
            "direction",
            when(change > margin, "up")
            .when(change < -margin, "down")
            .otherwise("flat"),
        )
    )
