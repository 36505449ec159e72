"""Maintain and audit the daily case load history, which contains overlapping, late-arriving and duplicate reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    lead,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    trunc,
    unix_date,
)

from countyworks.functions.dates import DAY, utc_date, week_start
from countyworks.functions.keys import format_geoid, extract_state_fips
from countyworks.operators.grouping import max_row_per_key
from countyworks.operators.sequences import collapse_runs, with_previous
from countyworks.plans import measures
from countyworks.sinks.history import append_complete_loads
from countyworks.sinks.upsert import merge_with_existing
from countyworks.sinks.warehouse import WriteMode, Table, Warehouse
from countyworks.sources.tables import CASE_COLUMNS, SCHEMAS, read_table

REQUIRED_CASE_COLUMNS = ("date", "county", "state", "cases")

DAILY_CASES = Table(
    "daily_cases",
    "fips bigint, date date, cases bigint, deaths bigint, first_seen_at timestamp, updated_at timestamp, week date",
    WriteMode.REPLACE_PARTITIONS,
    "week",
)
QUARANTINED_REPORTS = Table(
    "daily_cases_quarantine",
    f"{SCHEMAS['case_reports']}, increment date",
    WriteMode.REPLACE_PARTITIONS,
    "increment",
)
COMPACTED_CASES = Table(
    "compacted_case_history",
    "fips bigint, date date, ingestion_time timestamp, cases bigint, deaths bigint, n_confirmations bigint",
    WriteMode.REPLACE,
)

_HAS_KEY = "fips IS NOT NULL AND date IS NOT NULL"


def append_required_columns(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append case loads with no nulls in required columns and quarantine the rest. Return one row per load."""
    reports = read_table(spark, location, "case_reports", as_stored=True)
    warehouse = warehouse or Warehouse.scratch(spark)
    return append_complete_loads(
        warehouse, "checked_case_reports", reports, CASE_COLUMNS, REQUIRED_CASE_COLUMNS
    )


def upsert_daily_cases(
    spark: SparkSession,
    location: str,
    warehouse: Warehouse | None = None,
    period: str = "month",
) -> DataFrame:
    """Upsert reports into one row per county and day, processing loads one ``period`` (week or month) at a time.

    Each increment's commit label includes its period and row count. A rerun skips committed increments and
    reprocesses any period that has new loads, which is safe because the upsert is idempotent.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    load_date = utc_date("ingestion_time")
    reports = read_table(spark, location, "case_reports").withColumn(
        "increment", trunc(load_date, period)
    )
    load_day = unix_date(load_date)
    increments = reports.groupBy("increment").agg(
        count("*"), F.min(load_day), F.max(load_day)
    )
    for start, n_rows, first_day, last_day in sorted(increments.collect()):
        label = f"{DAILY_CASES.name}-{start}-{n_rows}"
        if warehouse.is_committed(label):
            continue
        # A range filter on ingestion_time is pushed down to Parquet; a filter on the derived period is not.
        start_ts, end_ts = (
            timestamp_seconds(lit(day * DAY)) for day in (first_day, last_day + 1)
        )
        increment = reports.filter(
            (col("ingestion_time") >= start_ts) & (col("ingestion_time") < end_ts)
        )
        null_key_rows = increment.filter(f"NOT ({_HAS_KEY})")
        warehouse.commit(
            {
                DAILY_CASES: merge_case_reports(warehouse, increment),
                QUARANTINED_REPORTS: null_key_rows,
            },
            label,
        )
    return warehouse.read(DAILY_CASES).drop("week")


def merge_case_reports(warehouse: Warehouse, reports: DataFrame) -> DataFrame:
    """Return the affected week partitions of the daily cases table with ``reports`` merged in."""

    def keep_latest(df: DataFrame) -> DataFrame:
        first_seen = F.min("first_seen_at").alias("first_seen_at")
        return max_row_per_key(
            df, ["fips", "date", "week"], ["updated_at", "cases", "deaths"], first_seen
        )

    changes = reports.filter(_HAS_KEY).withColumns(
        {
            "week": week_start("date"),
            "first_seen_at": col("ingestion_time"),
            "updated_at": col("ingestion_time"),
        }
    )
    return merge_with_existing(warehouse, DAILY_CASES, changes, keep_latest)


def compact_case_history(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write only the reports that changed a county-day's counts, each with its number of unchanged repeats."""
    warehouse = warehouse or Warehouse.scratch(spark)
    reports = read_table(spark, location, "case_reports").filter(_HAS_KEY)
    changes = collapse_runs(
        reports, ["fips", "date"], "ingestion_time", ["cases", "deaths"]
    ).withColumns(
        {
            "ingestion_time": col("run_start"),
            "n_confirmations": col("run_length") - 1,
        }
    )
    warehouse.commit({COMPACTED_CASES: changes})
    return warehouse.read(COMPACTED_CASES)


def cases_as_known_at(
    spark: SparkSession,
    location: str,
    first_cutoff: date = date(2020, 8, 10),
    n_weeks: int = 12,
) -> DataFrame:
    """Return each county's latest count as of each weekly cutoff (00:00 UTC), with that report date's final count."""
    # A report first becomes visible at the first cutoff after its ingestion date.
    day_offset = datediff(utc_date("ingestion_time"), lit(first_cutoff))
    first_visible = greatest(floor(day_offset / 7) + 1, lit(0)).cast("int")
    reports = measures.filter_complete_reports(
        read_table(spark, location, "case_reports")
    ).withColumn("week", first_visible)

    by_week = Window.partitionBy("fips").orderBy("week")
    as_of_counts = (
        reports.filter(col("week") < n_weeks)
        .groupBy("fips", "week")
        .agg(F.max(struct("date", "ingestion_time", "cases")).alias("newest"))
        .withColumns(
            {
                "newest": F.max("newest").over(by_week),
                "next_week": lead("week", 1, n_weeks).over(by_week),
            }
        )
        .select(
            "fips",
            "week",
            "next_week",
            "newest.date",
            col("newest.cases").alias("known_cases"),
        )
    )
    return (
        as_of_counts.join(measures.county_days(spark, location), ["fips", "date"])
        .withColumn("week", explode(sequence("week", col("next_week") - 1)))
        .select(
            date_add(lit(first_cutoff), col("week") * 7).alias("cutoff_date"),
            "fips",
            col("date").alias("latest_date"),
            "known_cases",
            col("cases").alias("final_cases"),
        )
    )


def case_report_revisions(spark: SparkSession, location: str) -> DataFrame:
    """Summarize report counts and revisions to previously reported cases, by state and reporting lag in days."""
    reports = measures.filter_complete_reports(
        read_table(spark, location, "case_reports")
    )
    change = col("cases") - col("previous.cases")
    return (
        with_previous(reports, ["fips", "date"], ["ingestion_time"], ["cases"])
        .groupBy(
            extract_state_fips(format_geoid("fips")).alias("state_fips_code"),
            datediff(utc_date("ingestion_time"), "date").alias("lag_days"),
        )
        .agg(
            count("*").alias("n_reports"),
            count_if(change.isNull()).alias("n_first"),
            count_if(change > 0).alias("n_raised"),
            count_if(change < 0).alias("n_lowered"),
            coalesce(F.sum(change), lit(0)).alias("net_change"),
        )
    )
