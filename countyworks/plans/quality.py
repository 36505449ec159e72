"""Data quality checks for inconsistencies between datasets and rows that a join would drop."""

from __future__ import annotations

from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    floor,
    inline,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
)

from countyworks.functions.dates import (
    HOUR,
    MICROS_PER_SECOND,
    micros_between,
    time_bucket,
)
from countyworks.functions.keys import format_geoid
from countyworks.functions.text import normalize_name
from countyworks.ingest.intake import get_valid_messages
from countyworks.operators.frames import union_by_name
from countyworks.operators.grouping import max_row_per_key
from countyworks.operators.joins import lookup_join
from countyworks.plans import measures
from countyworks.sources.messages import NOTICE
from countyworks.sources.tables import read_table

# Row-level validation rules for each table, as SQL predicates.
RULES = {
    "case_reports": {
        "counts_are_not_negative": "least(cases, deaths) >= 0",
        "deaths_within_cases": "deaths <= cases",
        "cases_add_up": "cases = CAST(confirmed_cases AS DOUBLE) + probable_cases",
        "deaths_add_up": "deaths = CAST(confirmed_deaths AS DOUBLE) + probable_deaths",
    },
    "death_counts": {
        "covid_within_all_deaths": "covid_19_deaths <= total_deaths",
        "small_counts_are_withheld": "covid_19_deaths NOT BETWEEN 1 AND 9",
        "shares_add_up": "abs(non_hispanic_white + non_hispanic_black + non_hispanic_asian + hispanic + other_race - 1)"
        " <= 0.01",
    },
    "population_history": {
        "total_is_known": "pop_total > 0",
        "groups_add_up": "pop_total = CAST(pop_his_or_lat AS DOUBLE) + pop_whi_only_nonhis + pop_bla_only_nonhis"
        " + pop_asi_only_nonhis + pop_other",
    },
    "income_history": {
        "income_within_bounds": "saemhi_pt BETWEEN saemhi_lb90 AND saemhi_ub90",
        "poverty_within_bounds": "saepovall_pt BETWEEN saepovall_lb90 AND saepovall_ub90",
        "poverty_rate_matches_counts": "abs(saepovrtall_pt - 1e2 * saepovall_pt / nullif(saepovu_all, 0)) <= 0.5",
    },
    "care_facilities": {"point_is_on_earth": "abs(x_26) <= 180 AND abs(y_27) <= 90"},
}


def rule_violations(spark: SparkSession, location: str) -> DataFrame:
    """Count the rows that violate each rule and those where it evaluates to null. Scans each table once."""

    def build_rule_metrics(rule: str, condition: str) -> Column:
        is_valid = expr(condition)
        return struct(
            lit(rule).alias("rule"),
            count("*").alias("n_rows"),
            count_if(~is_valid).alias("n_broken"),
            count_if(is_valid.isNull()).alias("n_unknown"),
        )

    return union_by_name(
        read_table(spark, location, table)
        .agg(array(*starmap(build_rule_metrics, rules.items())).alias("tallies"))
        .select(lit(table).alias("table_name"), inline("tallies"))
        for table, rules in RULES.items()
    )


def county_key_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Count each table's rows per geoid, after normalizing the county keys to a common format."""
    key_sources = {
        "has_boundary": ("county_boundaries", col("county_fips_code")),
        "neighbor_rows": ("county_neighbors", col("fipscounty")),
        "population_rows": (
            "population_history",
            concat("state_fips_code", "county_fips_code"),
        ),
        "income_rows": ("income_history", col("geoid")),
        "physician_rows": ("physician_history", col("county_fips_code")),
        "death_rows": ("death_counts", format_geoid("fips_code")),
        "facility_rows": ("care_facilities", format_geoid("fips")),
        "case_rows": ("case_reports", format_geoid("fips")),
    }
    tagged_keys = union_by_name(
        read_table(spark, location, table).select(
            geoid.alias("geoid"), lit(source_index).alias("origin")
        )
        for source_index, (table, geoid) in enumerate(key_sources.values())
    )
    counts = (
        count_if(col("origin") == source_index).alias(name)
        for source_index, name in enumerate(key_sources)
    )
    return (
        tagged_keys.groupBy("geoid")
        .agg(*counts)
        .withColumn("has_boundary", col("has_boundary") > 0)
    )


def source_freshness(
    spark: SparkSession, location: str, stale_after_hours: int = 168
) -> DataFrame:
    """Return the latest request and notice times and a staleness flag for each bucket and source.

    Staleness is measured against the latest message of any kind, so that reruns are deterministic.
    """
    messages = read_table(spark, location, "topic_messages")
    as_of_micros = messages.agg(unix_micros(F.max("publish_time"))).first()[0] or 0
    micros_per_hour = HOUR * MICROS_PER_SECOND

    # Gaps within an hourly bucket round down to zero, so only each hour's first and last notice are needed.
    group_keys = ["bucket_name", "source_id"]
    notified_at = when(col("topic") == NOTICE, col("publish_time"))
    requested_at = when(col("topic") != NOTICE, col("publish_time"))
    hourly_stats = (
        get_valid_messages(messages)
        .groupBy(*group_keys, time_bucket("publish_time", HOUR).alias("hour"))
        .agg(
            count(requested_at).alias("n_requests"),
            count(notified_at).alias("n_notices"),
            F.max(requested_at).alias("last_request_at"),
            F.min(notified_at).alias("first_notice_at"),
            F.max(notified_at).alias("last_notice_at"),
        )
    )
    preceding_window = (
        Window.partitionBy(*group_keys)
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = floor(
        micros_between(
            F.max("last_notice_at").over(preceding_window), "first_notice_at"
        )
        / micros_per_hour
    )
    is_fresh = (
        unix_micros(F.max("last_notice_at"))
        >= as_of_micros - stale_after_hours * micros_per_hour
    )
    return (
        hourly_stats.withColumn("gap", coalesce(gap, lit(0)))
        .groupBy(*group_keys)
        .agg(
            F.sum("n_requests").alias("n_requests"),
            F.sum("n_notices").alias("n_notices"),
            F.max("last_request_at").alias("last_request_at"),
            F.max("last_notice_at").alias("last_notice_at"),
            when(F.sum("n_notices") > 1, F.max("gap")).alias("longest_gap_hours"),
            coalesce(~is_fresh, lit(True)).alias("is_stale"),
        )
    )


def resolve_missing_fips(spark: SparkSession, location: str) -> DataFrame:
    """Look up the geoid by state and county name for reports with no FIPS code. Ambiguous matches stay null."""

    def build_join_keys(state_col: str, county_col: str) -> list[Column]:
        name_cols = {"state_key": state_col, "county_key": county_col}
        return [
            coalesce(normalize_name(name), lit("")).alias(key)
            for key, name in name_cols.items()
        ]

    missing_fips_counts = (
        read_table(spark, location, "case_reports")
        .filter(col("fips").isNull())
        .groupBy(build_join_keys("state", "county"))
        .agg(count("*").alias("n_reports"))
    )
    candidates = (
        measures.read_counties(spark, location)
        .groupBy(build_join_keys("state_name", "county_name"))
        .agg(
            count("*").alias("n_candidates"),
            when(count("*") == 1, F.min("geoid")).alias("geoid"),
        )
        .filter("state_key != '' AND county_key != ''")
    )
    return missing_fips_counts.join(
        candidates, ["state_key", "county_key"], "left"
    ).fillna({"n_candidates": 0})


def adjacency_defects(spark: SparkSession, location: str) -> DataFrame:
    """Find duplicate, one-way and dangling edges, and counties that are missing a self edge."""
    edge_cols = ["fipscounty", "fipsneighbor"]
    counties = measures.read_counties(spark, location).select("geoid")
    edges = read_table(spark, location, "county_neighbors").select(*edge_cols).dropna()
    # Union the listed edges, reversed edges and every county's expected self edge to check them in one aggregation.
    tagged_edges = union_by_name(
        [
            edges.withColumn("listed", lit(True)),
            edges.toDF(*reversed(edge_cols)).withColumn("mirrored", lit(True)),
            counties.select([col("geoid").alias(key) for key in edge_cols]),
        ]
    )
    pairs = tagged_edges.groupBy(*edge_cols).agg(
        count("listed").alias("n_listed"), count("mirrored").alias("n_reverse")
    )
    for key in edge_cols:
        pairs = lookup_join(
            pairs,
            counties.select(col("geoid").alias(key), lit(True).alias(f"has_{key}")),
            [key],
            "left",
        )

    n_listed = col("n_listed")
    defects = array(
        when(n_listed > 1, "repeated"),
        when((n_listed > 0) & (col("n_reverse") == 0), "one_way"),
        when(
            (n_listed > 0) & (isnull("has_fipscounty") | isnull("has_fipsneighbor")),
            "unknown_county",
        ),
        when(
            (n_listed == 0) & (col("fipscounty") == col("fipsneighbor")), "no_self_edge"
        ),
    )
    return pairs.select(
        *edge_cols, explode(array_compact(defects)).alias("defect"), "n_listed"
    )


def reconcile_death_sources(spark: SparkSession, location: str) -> DataFrame:
    """Compare each provisional death release with the daily feed's latest count on or before the release date."""
    releases = (
        read_table(spark, location, "death_counts")
        .filter("fips_code IS NOT NULL AND data_as_of IS NOT NULL")
        .groupBy("fips_code", "data_as_of")
        .agg(F.max("covid_19_deaths").alias("provisional_deaths"))
    )
    reports = read_table(spark, location, "case_reports").dropna(
        subset=["fips", "date", "deaths"]
    )
    daily_feed = max_row_per_key(
        reports, ["fips", "date"], ["ingestion_time", "deaths"]
    ).select(
        col("fips").alias("fips_code"),
        col("date").alias("data_as_of"),
        struct(
            col("date").alias("feed_date"), col("deaths").alias("feed_deaths")
        ).alias("figure"),
    )
    as_of_window = Window.partitionBy("fips_code").orderBy("data_as_of")
    return (
        union_by_name([releases, daily_feed])
        .withColumn("last_figure", F.max("figure").over(as_of_window))
        .filter(col("figure").isNull())
        .select("fips_code", "data_as_of", "provisional_deaths", "last_figure.*")
        .withColumn("difference", col("provisional_deaths") - col("feed_deaths"))
    )
