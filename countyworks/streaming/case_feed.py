"""Streaming tables derived from case reports.

Late reports must always be counted, so there are no watermarks. State still stays small: it has one
entry per county, or per US state and window, and reports are pre-aggregated before reaching the state store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
    window,
)

from countyworks.functions.dates import utc_date, week_start
from countyworks.functions.keys import format_geoid
from countyworks.functions.numbers import min_count_for_rate
from countyworks.operators.grouping import max_row_per_key
from countyworks.operators.joins import lookup_join
from countyworks.plans import measures
from countyworks.scratch import materialize
from countyworks.sinks.upsert import (
    merge_with_existing,
    build_upsert_rows,
    shard_for_key,
)
from countyworks.sinks.warehouse import WriteMode, Table, Warehouse
from countyworks.sources.tables import stream_table
from countyworks.streaming.runner import write_stream_to_tables

# Alert thresholds, in cumulative cases per 100,000 people.
ALERT_LEVELS = (1000, 2000, 4000)

LATEST_COUNTS = Table(
    "latest_county_counts",
    "fips bigint, date date, cases bigint, deaths bigint, ingestion_time timestamp, peak_cases bigint, shard int",
    WriteMode.REPLACE_PARTITIONS,
    "shard",
)
ALERTS = Table(
    "case_rate_alerts",
    "fips bigint, alert_level int, alerted_at timestamp, date date, cases bigint, population bigint, shard int",
    WriteMode.REPLACE_PARTITIONS,
    "shard",
)
FEED_HEALTH = Table(
    "feed_health",
    "window_start timestamp, state string, n_rows bigint, n_keyless bigint, n_late bigint, "
    "n_inconsistent bigint, week date",
    WriteMode.REPLACE_PARTITIONS,
    "week",
)


def stream_latest_county_counts(
    spark: SparkSession,
    location: str,
    warehouse: Warehouse | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the latest counts and peak cases per county. A late correction never overwrites a newer date."""
    warehouse = warehouse or Warehouse.scratch(spark)
    reports = measures.filter_complete_reports(
        stream_table(spark, location, "case_reports")
    )
    order_columns = ["date", "ingestion_time", "cases", "deaths"]
    latest = max_row_per_key(
        reports, ["fips"], order_columns, F.max("cases").alias("peak_cases")
    )
    _upsert_aggregates(
        latest.withColumn("shard", shard_for_key("fips")),
        warehouse,
        LATEST_COUNTS,
        ["fips"],
        interval,
    )
    return warehouse.read(LATEST_COUNTS).drop("shard")


def stream_case_rate_alerts(
    spark: SparkSession,
    location: str,
    warehouse: Warehouse | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain one alert per county and level, based on the earliest report that reached the threshold.

    The population join runs inside each micro-batch, where a skewed county can be split across tasks.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    thresholds = {
        f"cases_at_{level}": min_count_for_rate("population", level)
        for level in ALERT_LEVELS
    }
    counties = materialize(
        measures.read_populations(spark, location)
        .select("geoid", "population")
        .withColumns(thresholds)
    )
    report = struct(
        "alerted_at", "date", (-col("cases")).alias("rank"), "cases", "population"
    )

    def get_earliest_alerts(alerts: DataFrame) -> DataFrame:
        earliest_alerts = alerts.groupBy("fips", "alert_level", "shard").agg(
            F.min(report).alias("first")
        )
        return earliest_alerts.select("fips", "alert_level", "shard", "first.*").drop(
            "rank"
        )

    def get_first_report_at_level(level: int) -> Column:
        first_report = F.min(when(col("cases") >= col(f"cases_at_{level}"), report))
        return struct(lit(level).alias("alert_level"), first_report.alias("first"))

    def build_alerts(batch: DataFrame) -> dict[Table, DataFrame]:
        alerts = materialize(
            lookup_join(
                batch.withColumn("geoid", format_geoid("fips")), counties, ["geoid"]
            )
            .filter(col("cases") >= col(f"cases_at_{min(ALERT_LEVELS)}"))
            .groupBy("fips")
            .agg(array(*map(get_first_report_at_level, ALERT_LEVELS)).alias("levels"))
            .select("fips", inline("levels"))
            .filter(col("first").isNotNull())
            .select(
                "fips", "alert_level", "first.*", shard_for_key("fips").alias("shard")
            )
        )
        return {
            ALERTS: merge_with_existing(warehouse, ALERTS, alerts, get_earliest_alerts)
        }

    reports = measures.filter_complete_reports(
        stream_table(spark, location, "case_reports")
    )
    projected_reports = reports.select(
        "fips", "date", "cases", col("ingestion_time").alias("alerted_at")
    )
    write_stream_to_tables(
        warehouse, ALERTS.name, projected_reports, build_alerts, interval
    )
    return warehouse.read(ALERTS).drop("shard")


def stream_feed_health(
    spark: SparkSession,
    location: str,
    warehouse: Warehouse | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Count null-key, late and inconsistent reports per state over a 24-hour window that slides every six hours."""
    warehouse = warehouse or Warehouse.scratch(spark)
    quality_flags = {
        "n_keyless": col("fips").isNull() | col("date").isNull(),
        "n_late": col("date") < utc_date("ingestion_time"),
        "n_inconsistent": col("cases")
        != col("confirmed_cases").cast("decimal(20,0)") + col("probable_cases"),
    }
    health_metrics = (
        stream_table(spark, location, "case_reports")
        .withColumns(quality_flags)
        .groupBy(window("ingestion_time", "24 hours", "6 hours"), "state")
        .agg(
            count("*").alias("n_rows"),
            *(count_if(flag).alias(flag) for flag in quality_flags),
        )
        .withColumns(
            {
                "window_start": col("window.start"),
                "week": week_start(utc_date("window.start")),
            }
        )
        .drop("window")
    )
    _upsert_aggregates(
        health_metrics, warehouse, FEED_HEALTH, ["window_start", "state"], interval
    )
    return warehouse.read(FEED_HEALTH).drop("week")


def _upsert_aggregates(
    aggregates: DataFrame,
    warehouse: Warehouse,
    table: Table,
    keys: list[str],
    interval: str | None,
) -> None:
    def upsert(updates: DataFrame) -> dict[Table, DataFrame]:
        return {table: build_upsert_rows(warehouse, table, updates, keys)}

    write_stream_to_tables(
        warehouse, table.name, aggregates, upsert, interval, output_mode="update"
    )
